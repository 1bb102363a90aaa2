"""Command-line jobs: read the source files, run a job and write its result.

Run ``python -m tesserae.jobs <job> --help`` (or ``spark-submit`` this module) for the options of
each job. Report outputs are new folders of text part files and fail if the target exists; tables
are written as Parquet. Streaming jobs need a checkpoint folder on storage shared by the cluster;
they resume from it after a stop without losing or repeating output.

Examples::

    python -m tesserae.jobs top-common-words --books books/ --out out/common
    python -m tesserae.jobs top-sector-per-year --trades trades.csv --companies companies.tsv --out out/sectors
    python -m tesserae.jobs top-title-per-genre --catalog games.csv --out out/genres --raw
    python -m tesserae.jobs source-window-counts --input feed/ --format text --out out/windows --checkpoint ckpt/
    python -m tesserae.jobs table-job --name genre_rating_summary --tables /data/tables --out out/genres
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tesserae.operators.quality import Checked
from tesserae.plans import books, feed, films, games, market, posts, store
from tesserae.settings import builder_with_settings, size_shuffles
from tesserae.sources.fetch import fetch_documents
from tesserae.sources.files import read_corpus, read_csv, read_delimited, read_json, write_key_value, write_report, write_table
from tesserae.streaming.runners import run_for, run_to_completion

TRADE_FIELDS = {0: ("exchange", "string"), 1: ("symbol", "string"), 2: ("trade_date", "string"), 7: ("volume", "bigint")}
#: Options that name source files or folders.
INPUTS = ("books", "posts", "trades", "companies", "movies", "ratings", "catalog", "recommendations", "games", "users", "metadata", "tables", "input")
COMPANY_FIELDS = {0: ("symbol", "string"), 3: ("sector", "string")}


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")


def _catalog(spark: SparkSession, path: str) -> DataFrame:
    # A multi-line CSV file is read by one task; spread its rows before the list parsing.
    return read_csv(spark, path, multiline=True, partitions=spark.sparkContext.defaultParallelism)


def _write_checked(checked: Checked, out: str, quarantine: str) -> None:
    write_table(checked.valid, out)
    write_table(checked.quarantine, quarantine)


TRADE_TYPES = {**{name: "double" for name in ("price_open", "price_high", "price_low", "price_close", "price_adj_close")}, "volume": "bigint"}


def _table(spark: SparkSession, path: str, fmt: str, types: dict[str, str]) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    return read_csv(spark, path, types=types)


def _stream(query, args: argparse.Namespace) -> None:
    if args.time_limit is not None:
        run_for(query, args.time_limit)
    elif args.once:
        run_to_completion(query)
    else:
        query.awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tesserae.jobs", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)

    def job(name: str, help_text: str, run: Callable[[SparkSession, argparse.Namespace], None]) -> argparse.ArgumentParser:
        p = sub.add_parser(name, help=help_text)
        p.set_defaults(run=run)
        return p

    p = job("load-book-corpus", "read a folder of text books (plain or .gz) into a doc, text table",
            lambda s, a: write_table(read_corpus(s, a.books), a.out))
    p.add_argument("--books", required=True)
    p.add_argument("--out", required=True)

    p = job("fetch-books", "download every URL of a manifest into a url, doc, content, error table",
            lambda s, a: write_table(fetch_documents(s.read.text(a.manifest).withColumnRenamed("value", "url"), partitions=a.partitions), a.out))
    p.add_argument("--manifest", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--partitions", type=int, default=None)

    p = job("top-common-words", "most frequent long words common to every book, as JSON key/value lines",
            lambda s, a: write_key_value(books.top_common_words(read_corpus(s, a.books), a.min_len, a.k), a.out, "word", "total"))
    p.add_argument("--books", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--min-len", type=int, default=6)
    p.add_argument("--k", type=int, default=20)

    p = job("author-counts", "author header lines per author, as JSON key/value lines",
            lambda s, a: write_key_value(books.author_counts(read_corpus(s, a.books)), a.out, "author", "n"))
    p.add_argument("--books", required=True)
    p.add_argument("--out", required=True)

    p = job("hourly-post-counts", "posts per UTC hour from semicolon-separated lines, as JSON key/value lines",
            lambda s, a: write_key_value(posts.hourly_post_counts(_lines(s, a.posts)), a.out, "hour", "n"))
    p.add_argument("--posts", required=True)
    p.add_argument("--out", required=True)

    p = job("mean-post-length", "mean post text length, as one key/value line with a null key",
            lambda s, a: write_key_value(posts.mean_post_length(_lines(s, a.posts)), a.out, None, "avg_length"))
    p.add_argument("--posts", required=True)
    p.add_argument("--out", required=True)

    p = job("parse-post-lines", "typed posts table and quarantine of unparsable lines",
            lambda s, a: _write_checked(posts.parse_post_lines(_lines(s, a.posts)), a.out, a.quarantine))
    p.add_argument("--posts", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--quarantine", required=True)

    def sectors(s: SparkSession, a: argparse.Namespace) -> None:
        trades = read_delimited(s, a.trades, ",", TRADE_FIELDS)
        companies = read_delimited(s, a.companies, "\t", COMPANY_FIELDS)
        write_report(market.top_sector_per_year(trades, companies), a.out, ["year", "sector", "volume"])

    p = job("top-sector-per-year", "largest known sector by traded volume per year, from positional trade and company files", sectors)
    p.add_argument("--trades", required=True)
    p.add_argument("--companies", required=True)
    p.add_argument("--out", required=True)

    p = job("parse-trade-records", "typed trades with real dates and a quarantine of unusable rows",
            lambda s, a: _write_checked(market.parse_trade_records(_table(s, a.trades, a.format, TRADE_TYPES)), a.out, a.quarantine))
    p.add_argument("--trades", required=True)
    p.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    p.add_argument("--out", required=True)
    p.add_argument("--quarantine", required=True)

    def genre_ratings(s: SparkSession, a: argparse.Namespace) -> None:
        movies = read_csv(s, a.movies, {"movieId": "bigint"})
        ratings = read_csv(s, a.ratings, {"movieId": "bigint", "rating": "double"})
        write_report(films.genre_rating_summary(ratings, movies), a.out, ["genre", "avg_rating", "n_movies"])

    p = job("genre-rating-summary", "mean rating and number of films per genre, from film and rating CSV files", genre_ratings)
    p.add_argument("--movies", required=True)
    p.add_argument("--ratings", required=True)
    p.add_argument("--out", required=True)

    for name, fn, key in (("top-title-per-genre", games.top_title_per_genre, "genre"), ("top-title-per-team", games.top_title_per_team, "team")):
        p = job(name, f"most-played title per {key} from the catalogue CSV",
                lambda s, a, fn=fn, key=key: write_report(fn(_catalog(s, a.catalog), "raw" if a.raw else "parsed"), a.out, [key, "title"]))
        p.add_argument("--catalog", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--raw", action="store_true", help="split lists on every comma and compare plays as text")

    p = job("genre-review-summary", "mean rating and review length per genre from the catalogue CSV",
            lambda s, a: write_report(games.genre_review_summary(_catalog(s, a.catalog), "raw" if a.raw else "parsed"), a.out,
                                      ["genre", "avg_rating", "avg_length"]))
    p.add_argument("--catalog", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--raw", action="store_true")

    p = job("parse-game-catalog", "typed catalogue table and quarantine of rows with unreadable lists",
            lambda s, a: _write_checked(games.parse_game_catalog(_catalog(s, a.catalog)), a.out, a.quarantine))
    p.add_argument("--catalog", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--quarantine", required=True)

    def features(s: SparkSession, a: argparse.Namespace) -> None:
        table = store.recommendation_features(
            read_csv(s, a.recommendations, infer=True), read_csv(s, a.games, infer=True),
            read_csv(s, a.users, infer=True), read_json(s, a.metadata, "app_id bigint, description string, tags array<string>"),
        )
        write_table(table, a.out)

    p = job("recommendation-features", "review feature table with game, user, description and tag flags", features)
    for opt in ("--recommendations", "--games", "--users", "--metadata", "--out"):
        p.add_argument(opt, required=True)

    def table_job(s: SparkSession, a: argparse.Namespace) -> None:
        from tesserae import tables

        run = getattr(tables, a.name.replace("-", "_"), None)
        if run is None or a.name.startswith("_") or a.name in ("run_folder",):
            raise SystemExit(f"unknown job {a.name!r}")
        run(s, a.tables).write.mode("errorifexists").format(a.format).save(a.out)

    p = job("table-job", "run any job of tesserae.tables over a folder of <table>.parquet files and write its result", table_job)
    p.add_argument("--name", required=True, help="job name, e.g. top_sector_per_year")
    p.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    p.add_argument("--out", required=True)
    p.add_argument("--format", choices=["parquet", "json", "orc"], default="parquet")

    def stream_args(p: argparse.ArgumentParser) -> None:
        p.add_argument("--input", required=True, help="folder receiving new files")
        p.add_argument("--glob", default=None)
        p.add_argument("--format", choices=["parquet", "json", "text"], default="parquet")
        p.add_argument("--out", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--once", action="store_true", help="process what is there, then stop")
        p.add_argument("--interval", default=None, help="micro-batch interval, e.g. '30 seconds'")
        p.add_argument("--max-files", type=int, default=None, help="new files per micro-batch")
        p.add_argument("--time-limit", type=float, default=None, help="stop after so many seconds; the next start goes on from there")

    p = job("source-window-counts", "final sliding-window counts per client source, appended as text lines",
            lambda s, a: _stream(feed.start_source_window_counts(
                s, a.input, a.out, a.checkpoint, a.glob, a.window, a.slide, a.delay, a.once, a.interval, a.format, a.time, a.max_files), a))
    stream_args(p)
    p.add_argument("--time", choices=["arrival", "posted"], default="arrival", help="event time of the windows")
    p.add_argument("--window", default="60 seconds")
    p.add_argument("--slide", default="30 seconds")
    p.add_argument("--delay", default="30 seconds")

    p = job("stream-record-archive", "append every unpacked feed record once to a Parquet table",
            lambda s, a: _stream(feed.start_stream_record_archive(
                s, a.input, a.out, a.checkpoint, a.glob, a.once, a.interval, a.format, a.max_files), a))
    stream_args(p)

    p = job("feed-post-archive", "append every full feed post, text and language included, once to a Parquet table; stops after 25 minutes by default",
            lambda s, a: _stream(feed.start_post_archive(
                feed.feed_stream(s, a.input, a.glob, a.format, a.max_files), a.out, a.checkpoint, a.once, a.interval), a))
    stream_args(p)
    p.set_defaults(time_limit=25 * 60.0)

    p = job("source-running-totals","publish per-source record totals after every batch",
            lambda s, a: _stream(feed.start_source_running_totals(
                s, a.input, a.out, a.checkpoint, a.glob, a.once, a.interval, a.format, a.max_files), a))
    stream_args(p)

    p = job("hourly-post-counts-stream", "publish per-hour post counts after every batch of new post files",
            lambda s, a: _stream(posts.start_hourly_post_counts_stream(
                s, a.input, a.out, a.checkpoint, a.glob, a.format, a.once, a.interval, a.max_files), a))
    stream_args(p)
    return parser


def main(argv: list[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = builder_with_settings(SparkSession.builder.appName(f"tesserae {args.job}")).getOrCreate()
    size_shuffles(spark, [path for name, path in vars(args).items() if name in INPUTS])
    args.run(spark, args)


if __name__ == "__main__":
    main()
