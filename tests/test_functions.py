"""Scalar expressions on edge values: instants before 1970, suffixed counts, impossible dates, tokens."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tesserae.functions.text import text_after, words
from tesserae.functions.time import utc_day, utc_hour_text
from tesserae.functions.values import to_count, to_decimal_number, to_iso_date, to_long, to_month_day_year, year_prefix


def test_utc_hour_and_day(spark):
    df = spark.createDataFrame([(-1,), (0,), (3_599_999,), (3_600_000,), (1704153600000,)], "ms bigint")
    got = [(r.h, r.d) for r in df.select(utc_hour_text(F.col("ms")).alias("h"), utc_day(F.col("ms")).alias("d")).collect()]
    assert got == [
        ("23", dt.date(1969, 12, 31)), ("00", dt.date(1970, 1, 1)), ("00", dt.date(1970, 1, 1)),
        ("01", dt.date(1970, 1, 1)), ("00", dt.date(2024, 1, 2)),
    ]


def test_counts_and_numbers(spark):
    texts = ["17", "17K", "2.3M", "1.0005K", "0.5K", ".5K", "12.5", "1,234", "17k", " 17", "", None, "99999999999999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.c for r in df.select(to_count(F.col("t")).alias("c")).collect()]
    assert got == [17, 17000, 2300000, 1001, 500, 500, None, None, None, None, None, None, None]
    nums = [r.n for r in df.select(to_decimal_number(F.col("t")).alias("n")).collect()]
    assert nums[0] == 17.0 and nums[6] == 12.5 and nums[1] is None and nums[7] is None
    longs = spark.createDataFrame([("+5",), ("-7",), ("5x",), ("NaN",), ("",)], "t string").select(to_long(F.col("t")).alias("v"))
    assert [r.v for r in longs.collect()] == [5, -7, None, None, None]


def test_dates_and_years(spark):
    texts = ["2010-02-28", "2010-02-30", "0000-00-00", "28-02-2010", "2010-2-3", "n/a", "", "1999-12-31x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r.d, r.y) for r in df.select(to_iso_date(F.col("t")).alias("d"), year_prefix(F.col("t")).alias("y")).collect()]
    assert got == [
        (dt.date(2010, 2, 28), "2010"), (None, "2010"), (None, "0000"), (None, None), (None, "2010"),
        (None, None), (None, None), (None, "1999"),
    ]
    release = spark.createDataFrame([("Mar 05, 2011",), ("releases on TBD",), ("Feb 30, 2011",)], "t string")
    assert [r.d for r in release.select(to_month_day_year(F.col("t")).alias("d")).collect()] == [dt.date(2011, 3, 5), None, None]


def test_words_and_header_values(spark):
    df = spark.createDataFrame([("Canción — winter's  x_1 ², 42",), (None,)], "t string")
    assert [r.w for r in df.select(words(F.col("t")).alias("w")).collect()] == [["Canción", "winter", "s", "x_1", "42"], []]
    heads = spark.createDataFrame([("x Author:  A  B ",), ("Author:",), ("no marker",)], "t string")
    assert [r.a for r in heads.select(text_after(F.col("t"), "Author:").alias("a")).collect()] == ["A  B", "", None]
