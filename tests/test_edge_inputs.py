"""Inputs that are legal but rare: tables stored as folders, huge times, odd line breaks, years without volume."""

from __future__ import annotations

import os

import pytest

from tesserae import tables
from tesserae.functions.lists import parse_list_literal
from tesserae.plans import market, posts
from tesserae.sources.fetch import content_lines
from tesserae.sources.files import key_value_lines, read_corpus
from tests.conftest import rows


@pytest.mark.parametrize("name, table", [
    ("source_window_counts", "post_stream"), ("source_window_counts_half_hour", "post_stream"), ("source_running_totals", "post_stream"),
    ("stream_record_archive", "post_stream"), ("hourly_post_counts_stream", "post_lines"),
])
def test_streams_read_a_table_in_several_parts(spark, sf_dir, tmp_out, name, table):
    spark.read.parquet(f"{sf_dir}/{table}.parquet").coalesce(1).repartition(3).write.parquet(f"{tmp_out}/{table}.parquet")
    job = getattr(tables, name)
    from_parts, from_file = rows(job(spark, tmp_out).collect()), rows(job(spark, sf_dir).collect())
    assert from_parts and from_parts == from_file


def test_times_beyond_the_calendar(spark):
    lines = spark.createDataFrame([("9223372036854775807;u;en;text",), ("1700000000000;u;en;text",)], "line string")
    checked = posts.parse_post_lines(lines)
    assert checked.valid.count() == 1
    assert [r["reason"] for r in checked.quarantine.collect()] == ["bad or missing time"]
    assert [r["n"] for r in posts.day_hour_post_counts(lines).collect()] == [1]


def test_carriage_return_inside_a_line(spark, tmp_out):
    with open(os.path.join(tmp_out, "a.txt"), "w", newline="", encoding="utf-8") as f:
        f.write("one\rtwo\r\nthree\n\n")
    assert sorted(r["text"] for r in read_corpus(spark, tmp_out).collect()) == ["", "one\rtwo", "three"]


def test_trailing_blank_lines_of_a_download_stay(spark):
    fetched = spark.createDataFrame([("u", "d", "a\n\n\n", None)], "url string, doc string, content string, error string")
    assert [r["text"] for r in content_lines(fetched).collect()] == ["a", "", ""]


def test_keys_with_unicode_line_breaks(spark):
    df = spark.createDataFrame([("a b\u0085c", 2)], "k string, v int")
    assert key_value_lines(df, "k", "v").first()["value"] == '"a b\u0085c"\t2'


def test_list_literal_ends_at_its_bracket(spark):
    df = spark.createDataFrame([("['a']",), ("['a']\n",)], "c string")
    assert [r[0] for r in df.select(parse_list_literal(df["c"])).collect()] == [["a"], None]


def test_year_without_volume_has_no_share(spark):
    trades = spark.createDataFrame([("A", "2001-01-02", 0)], "symbol string, trade_date string, volume long")
    companies = spark.createDataFrame([("A", "Energy")], "symbol string, sector string")
    assert [r["share"] for r in market.sector_share_per_year(trades, companies).collect()] == [None]
