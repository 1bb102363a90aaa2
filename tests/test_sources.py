"""Readers and writers: positional files, CSV, JSON, report lines, URL fetching."""

from __future__ import annotations

import os

from tesserae.sources.fetch import content_lines, fetch_documents
from tesserae.sources.files import read_corpus, read_csv, read_delimited, read_json, report_lines, write_report, write_table
from tests.conftest import rows


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_read_delimited_short_and_bad_fields(spark, tmp_out):
    path = _write(os.path.join(tmp_out, "t.csv"), "x,AAA,2020-01-02,0,0,0,0,7\nx,BBB\nx,CCC,2021-01-01,0,0,0,0,lots\n")
    df = read_delimited(spark, path, ",", {1: ("symbol", "string"), 2: ("trade_date", "string"), 7: ("volume", "bigint")})
    assert rows(df.collect()) == [("AAA", "2020-01-02", 7), ("BBB", None, None), ("CCC", "2021-01-01", None)]


def test_read_csv_casts_by_name_and_multiline(spark, tmp_out):
    path = _write(os.path.join(tmp_out, "m.csv"), 'genres,movieId,title\nDrama,1,"A, ""quoted""\nline"\nComedy,x,B\n')
    df = read_csv(spark, path, {"movieId": "bigint"}, multiline=True)
    assert rows(df.select("movieId", "title", "genres").collect()) == [(1, 'A, "quoted"\nline', "Drama"), (None, "B", "Comedy")]


def test_read_json_with_schema(spark, tmp_out):
    path = _write(os.path.join(tmp_out, "m.json"), '{"app_id": 1, "tags": ["FPS", "Co-op"]}\n{"app_id": 2, "tags": null}\n')
    df = read_json(spark, path, "app_id bigint, description string, tags array<string>")
    assert rows(df.collect()) == [(1, None, ("FPS", "Co-op")), (2, None, None)]


def test_report_lines_keep_null_fields(spark, tmp_out):
    df = spark.createDataFrame([("Drama", None, 3), ("Comedy", 4.5, None)], "genre string, avg double, n bigint")
    assert sorted(r.value for r in report_lines(df, ["genre", "avg", "n"]).collect()) == ["Comedy, 4.5, ", "Drama, , 3"]
    out = os.path.join(tmp_out, "report")
    write_report(df, out, ["genre", "avg", "n"], single_file=True)
    assert len([f for f in os.listdir(out) if f.startswith("part-")]) == 1


def test_table_round_trip(spark, sf_dir, tmp_out):
    src = spark.read.parquet(f"{sf_dir}/companies.parquet")
    out = os.path.join(tmp_out, "companies")
    write_table(src, out)
    assert rows(spark.read.parquet(out).collect()) == rows(src.collect())


def test_fetch_documents_continues_after_failures(spark, tmp_out):
    # Made-up documents served from the local file system.
    _write(os.path.join(tmp_out, "a.txt"), "first line\nsecond line\n")
    _write(os.path.join(tmp_out, "empty.txt"), "")
    urls = [f"file://{tmp_out}/a.txt", f"file://{tmp_out}/missing.txt", f"file://{tmp_out}/empty.txt", "", "not a url"]
    fetched = fetch_documents(spark.createDataFrame([(u,) for u in urls], "url string"), partitions=2).cache()
    by_doc = {r.doc: r for r in fetched.collect()}
    assert set(by_doc) == {"a.txt", "missing.txt", "empty.txt", "not a url"}  # the empty URL is skipped
    assert by_doc["a.txt"].content == "first line\nsecond line\n" and by_doc["a.txt"].error is None
    assert by_doc["missing.txt"].error is not None and by_doc["missing.txt"].content is None
    assert by_doc["not a url"].error is not None
    assert rows(content_lines(fetched).collect()) == [("a.txt", "first line"), ("a.txt", "second line")]


def test_large_documents_come_in_parts(spark, tmp_out):
    # Made-up documents served from the local file system.
    text = "".join(f"línea {i}\r{'x' * (i % 90)}\r\n" for i in range(200)) + "last"
    os.makedirs(f"{tmp_out}/books")
    with open(f"{tmp_out}/books/long.txt", "w", newline="", encoding="utf-8") as f:
        f.write(text)
    urls = spark.createDataFrame([(f"file://{tmp_out}/books/long.txt",)], "url string")
    fetched = fetch_documents(urls, part_bytes=1000).orderBy("part").collect()
    assert len(fetched) > 5 and [r.part for r in fetched] == list(range(len(fetched)))
    assert "".join(r.content for r in fetched) == text and all(len(r.content) < 1200 for r in fetched)
    assert rows(content_lines(fetch_documents(urls, part_bytes=1000)).collect()) == rows(read_corpus(spark, f"{tmp_out}/books").collect())
    limited = fetch_documents(urls, part_bytes=1000, max_bytes=5000)
    assert limited.where("error IS NOT NULL").count() == 1 and content_lines(limited).count() == 0


def test_catalog_csv_round_trip(spark, odd_dir, tmp_out):
    src = spark.read.parquet(f"{odd_dir}/game_catalog.parquet")
    out = os.path.join(tmp_out, "catalog_csv")
    src.write.option("header", "true").option("quote", '"').option("escape", '"').option("quoteAll", "true").csv(out)
    back = read_csv(spark, out, multiline=True)
    assert back.columns == src.columns
    assert rows(back.collect()) == rows(src.collect())


def test_positional_files_give_the_same_sector_leaders(spark, any_dir, tmp_out):
    from pyspark.sql import functions as F

    from tesserae.jobs import COMPANY_FIELDS, TRADE_FIELDS
    from tesserae.plans import market

    trades = spark.read.parquet(f"{any_dir}/trades.parquet")
    companies = spark.read.parquet(f"{any_dir}/companies.parquet")
    as_text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in trades.columns]
    trades.select(F.concat_ws(",", *as_text).alias("value")).write.text(f"{tmp_out}/trades")
    company_fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("symbol", "name", "industry", "sector")]
    companies.select(F.concat_ws("\t", *company_fields).alias("value")).write.text(f"{tmp_out}/companies")
    from_files = market.top_sector_per_year(
        read_delimited(spark, f"{tmp_out}/trades", ",", TRADE_FIELDS), read_delimited(spark, f"{tmp_out}/companies", "\t", COMPANY_FIELDS)
    )
    assert rows(from_files.collect()) == rows(market.top_sector_per_year(trades, companies).collect())
