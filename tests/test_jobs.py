"""Command-line jobs end to end: source files in, report lines or tables out."""

from __future__ import annotations

import os

import pytest

from tesserae import jobs


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def _out_lines(spark, path: str) -> list[str]:
    return sorted(r.value for r in spark.read.text(path).collect())


def test_top_common_words_and_authors(spark, tmp_out):
    # Made-up books.
    _write(f"{tmp_out}/books/a.txt", "Author: Ana Ruiz\nGarden garden WINTER canción short\n")
    _write(f"{tmp_out}/books/b.txt", "Author: Ana Ruiz\ngarden winter's Canción planet\n")
    _write(f"{tmp_out}/books/c.txt", "Author: Li Wei and Sam Oke\ngarden, winter; canción short\n")
    jobs.main(["top-common-words", "--books", f"{tmp_out}/books", "--out", f"{tmp_out}/common"])
    assert _out_lines(spark, f"{tmp_out}/common") == ['"author"\t3', '"canción"\t3', '"garden"\t4', '"winter"\t3']
    jobs.main(["author-counts", "--books", f"{tmp_out}/books", "--out", f"{tmp_out}/authors"])
    assert _out_lines(spark, f"{tmp_out}/authors") == ['"Ana Ruiz"\t2', '"Li Wei and Sam Oke"\t1']


def test_post_jobs(spark, tmp_out):
    # Made-up post export lines.
    _write(f"{tmp_out}/posts.txt", "1704067200000;x;x;hello\n1704070799999;x;x;hi\n1704114000000;x;x;ab;cd\n1704153600000;x;x;\n")
    jobs.main(["hourly-post-counts", "--posts", f"{tmp_out}/posts.txt", "--out", f"{tmp_out}/hours"])
    assert _out_lines(spark, f"{tmp_out}/hours") == ['"00"\t3', '"13"\t1']
    jobs.main(["mean-post-length", "--posts", f"{tmp_out}/posts.txt", "--out", f"{tmp_out}/mean"])
    assert _out_lines(spark, f"{tmp_out}/mean") == ["null\t2.25"]


def test_top_sector_per_year_from_positional_files(spark, tmp_out):
    # Made-up trade and company lines.
    trades = "\n".join([
        "x,AAA,2020-01-02,0,0,0,0,2000000000", "x,AAA,2020-06-01,0,0,0,0,1000000000", "x,BBB,2020-01-02,0,0,0,0,5",
        "x,AAA,2021-01-04,0,0,0,0,7", "x,BBB,2021-01-04,0,0,0,0,7", "x,CCC,2021-01-04,0,0,0,0,99", "x,ZZZ,2022-01-03,0,0,0,0,99",
    ]) + "\n"
    _write(f"{tmp_out}/trades.csv", trades)
    _write(f"{tmp_out}/companies.tsv", "AAA\tx\tx\tEnergy\nBBB\tx\tx\tRetail\nCCC\tx\tx\tn/a\n")
    out = f"{tmp_out}/sectors"
    jobs.main(["top-sector-per-year", "--trades", f"{tmp_out}/trades.csv", "--companies", f"{tmp_out}/companies.tsv", "--out", out])
    assert _out_lines(spark, out) == ["2020, Energy, 3000000000", "2021, Retail, 7"]
    with pytest.raises(Exception):
        jobs.main(["top-sector-per-year", "--trades", f"{tmp_out}/trades.csv", "--companies", f"{tmp_out}/companies.tsv", "--out", out])


def test_genre_rating_summary_from_csv(spark, tmp_out):
    _write(f"{tmp_out}/movies.csv", "movieId,title,genres\n1,A,Drama|Comedy\n2,B,Drama\n3,C,Drama\n4,D,Western\n5,E,(no genres listed)\n")
    _write(f"{tmp_out}/ratings.csv", "userId,movieId,rating\n1,1,5.0\n1,1,4.0\n1,2,1.5\n1,5,2.0\n1,9,3.0\n")
    jobs.main(["genre-rating-summary", "--movies", f"{tmp_out}/movies.csv", "--ratings", f"{tmp_out}/ratings.csv", "--out", f"{tmp_out}/g"])
    assert _out_lines(spark, f"{tmp_out}/g") == ["(no genres listed), 2.0, 1", "Comedy, 4.5, 1", "Drama, 3.5, 3"]


def test_catalog_jobs(spark, tmp_out):
    # Made-up catalogue rows.
    csv = (
        "Title,Team,Genres,Plays,Rating,Reviews\n"
        "Alpha,\"['Acme, Inc.']\",\"['RPG', 'Indie']\",992,4.0,\"['good, fun', 'ok']\"\n"
        "Beta,\"[\"\"Jo's Lab\"\"]\",['RPG'],17K,1.0,['bad']\n"
        "Gamma,,[],5,3.0,[]\n"
    )
    _write(f"{tmp_out}/games.csv", csv)
    jobs.main(["top-title-per-genre", "--catalog", f"{tmp_out}/games.csv", "--out", f"{tmp_out}/parsed"])
    assert _out_lines(spark, f"{tmp_out}/parsed") == ["Indie, Alpha", "RPG, Beta"]
    jobs.main(["top-title-per-genre", "--catalog", f"{tmp_out}/games.csv", "--out", f"{tmp_out}/raw", "--raw"])
    assert _out_lines(spark, f"{tmp_out}/raw") == ["'Indie', Alpha", "'RPG', Alpha", ", Gamma"]
    jobs.main(["parse-game-catalog", "--catalog", f"{tmp_out}/games.csv", "--out", f"{tmp_out}/typed", "--quarantine", f"{tmp_out}/q"])
    assert spark.read.parquet(f"{tmp_out}/typed").count() == 3
    assert spark.read.parquet(f"{tmp_out}/q").count() == 0


def test_table_job(spark, sf_dir, tmp_out):
    from tesserae import tables
    from tests.conftest import rows

    jobs.main(["table-job", "--name", "genre_rating_summary", "--tables", sf_dir, "--out", f"{tmp_out}/g"])
    assert rows(spark.read.parquet(f"{tmp_out}/g").collect()) == rows(tables.genre_rating_summary(spark, sf_dir).collect())
    with pytest.raises(SystemExit):
        jobs.main(["table-job", "--name", "no_such_job", "--tables", sf_dir, "--out", f"{tmp_out}/x"])


def test_shuffle_partitions_follow_the_input(spark, tmp_out):
    from tesserae.settings import size_shuffles

    key = "spark.sql.shuffle.partitions"
    _write(f"{tmp_out}/in/a.txt", "x" * 3000)
    given = spark.conf.get(key)
    size_shuffles(spark, [f"{tmp_out}/in"], target_bytes=10)
    assert spark.conf.get(key) == given
    other = spark.newSession()
    other.conf.unset(key)
    size_shuffles(other, [f"{tmp_out}/in", f"{tmp_out}/i*/*.txt", f"{tmp_out}/none"], target_bytes=10)
    assert other.conf.get(key) == "600"


def test_checked_jobs_keep_rejected_rows_with_their_reason(spark, tmp_out):
    # Made-up post lines and trades, one of each unusable.
    _write(f"{tmp_out}/posts.txt", "1704067200000;u;en;hello\nsoon;u;en;hi\n")
    jobs.main(["parse-post-lines", "--posts", f"{tmp_out}/posts.txt", "--out", f"{tmp_out}/p", "--quarantine", f"{tmp_out}/pq"])
    _write(f"{tmp_out}/trades.csv", "exchange,symbol,trade_date,price_open,price_high,price_low,price_close,volume,price_adj_close\n"
           "N,AAA,2020-01-02,1,1,1,1,10,1\nN,AAA,2020-01-03,1,1,1,1,lots,1\n")
    jobs.main(["parse-trade-records", "--format", "csv", "--trades", f"{tmp_out}/trades.csv", "--out", f"{tmp_out}/t", "--quarantine", f"{tmp_out}/tq"])
    for valid, rejected in (("p", "pq"), ("t", "tq")):
        assert spark.read.parquet(f"{tmp_out}/{valid}").count() == 1
        rows = spark.read.parquet(f"{tmp_out}/{rejected}").collect()
        assert len(rows) == 1 and rows[0].reason


def test_book_jobs_read_and_fetch_whole_books(spark, tmp_out):
    book = _write(f"{tmp_out}/books/a.txt", "one\n\ntwo\n")  # A made-up book.
    jobs.main(["load-book-corpus", "--books", f"{tmp_out}/books", "--out", f"{tmp_out}/lines"])
    assert sorted(r.text for r in spark.read.parquet(f"{tmp_out}/lines").collect()) == ["", "one", "two"]
    _write(f"{tmp_out}/urls.txt", f"file://{book}\nfile://{book}.missing\n")
    jobs.main(["fetch-books", "--manifest", f"{tmp_out}/urls.txt", "--out", f"{tmp_out}/fetched"])
    got = {r.doc: (r.content, r.error is None) for r in spark.read.parquet(f"{tmp_out}/fetched").collect()}
    assert got == {"a.txt": ("one\n\ntwo\n", True), "a.txt.missing": (None, False)}


def test_catalog_report_jobs(spark, tmp_out):
    # Made-up catalogue rows; the last one has no reviews.
    catalog = _write(f"{tmp_out}/games.csv", (
        "Title,Team,Genres,Plays,Rating,Reviews\n"
        "Alpha,\"['Acme, Inc.']\",\"['RPG', 'Indie']\",992,4.0,\"['good, fun', 'ok']\"\n"
        "Beta,\"[\"\"Jo's Lab\"\"]\",['RPG'],17K,1.0,['bad']\n"
        "Gamma,,['Puzzle'],5,3.0,[]\n"
    ))
    jobs.main(["genre-review-summary", "--catalog", catalog, "--out", f"{tmp_out}/reviews"])
    assert _out_lines(spark, f"{tmp_out}/reviews") == ["Indie, 4.0, 5.5", "RPG, 3.0, 4.666666666666667"]
    jobs.main(["top-title-per-team", "--catalog", catalog, "--out", f"{tmp_out}/teams"])
    assert _out_lines(spark, f"{tmp_out}/teams") == ["Acme, Inc., Alpha", "Jo's Lab, Beta"]


def test_recommendation_features_job(spark, tmp_out):
    # Made-up store files; the second review's game is not in the store.
    files = {
        "recommendations": "review_id,app_id,helpful,funny,date,is_recommended,hours,user_id\n1,10,0,0,2020-01-02,true,3.5,7\n2,99,0,0,2020-01-02,true,1.0,7\n",
        "games": "app_id,title,win,mac,linux,rating,positive_ratio,user_reviews,price_original\n10,Alpha,true,false,false,Mixed,50,12,9.99\n",
        "users": "user_id,products,reviews\n7,3,2\n",
        "metadata": '{"app_id": 10, "description": "A game", "tags": ["FPS", "Quiet"]}\n',
    }
    options = [part for name, text in files.items() for part in (f"--{name}", _write(f"{tmp_out}/{name}.txt", text))]
    jobs.main(["recommendation-features", *options, "--out", f"{tmp_out}/features"])
    row, = spark.read.parquet(f"{tmp_out}/features").collect()
    assert (row.review_id, row.hours, row.title, row.products, row.description) == (1, 3.5, "Alpha", 3, "A game")
    assert (row["FPS"], row["Action"]) == (1, 0)


def test_feed_post_archive_goes_on_where_it_stopped(spark, tmp_out):
    args = ["feed-post-archive", "--input", f"{tmp_out}/feed", "--format", "text", "--out", f"{tmp_out}/posts", "--checkpoint", f"{tmp_out}/ckpt", "--once"]
    # Made-up feed lines; a comma in the text cuts it.
    _write(f"{tmp_out}/feed/a.txt", "b'7,t,u,web,hello,en' b'8,t,u,app,one, two,en'\nkeepalive\n")
    jobs.main(args)
    _write(f"{tmp_out}/feed/b.txt", "b'9,t,u,web'\n")
    jobs.main([*args, "--time-limit", "120"])
    got = sorted((row.id, row.text, row.language) for row in spark.read.parquet(f"{tmp_out}/posts").collect())
    assert got == [("7", "hello", "en"), ("8", "one", " two"), ("9", None, None)]
