"""Generic operators on small hand-made tables, including odd rows (NULLs, repeats, ties)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tesserae.operators import collections, relational
from tesserae.settings import shuffle_partitions_for
from tesserae.sources.files import split_delimited
from tests.conftest import rows


@pytest.fixture()
def sales(spark):
    return spark.createDataFrame(
        [("a", 1, 2.0), ("a", 1, None), ("a", 3, 4.0), ("b", None, 1.0), ("b", 2, 3.0), (None, 5, 5.0)],
        "k string, v int, w double",
    )


def test_count_sum_mean(sales):
    assert rows(relational.count_by(sales, "k").collect()) == [("a", 3), ("b", 2), (None, 1)]
    assert rows(relational.count_by(sales, "k", column="w").collect()) == [("a", 2), ("b", 2), (None, 1)]
    assert rows(relational.sum_by(sales, "k", "v").collect()) == [("a", 5), ("b", 2), (None, 5)]
    means = relational.mean_by(sales, "k", {"mv": F.col("v"), "mw": F.col("w")})
    assert rows(means.collect()) == rows([("a", 5 / 3, 3.0), ("b", 2.0, 2.0), (None, 5.0, 5.0)])
    weighted = sales.groupBy("k").agg(relational.weighted_mean(F.col("w"), F.col("v")).alias("m"))
    assert rows(weighted.collect()) == rows([("a", (2.0 + 12.0) / 4), ("b", 3.0), (None, 5.0)])


def test_argmax_and_top_per_group_ties(spark):
    df = spark.createDataFrame([("g", "x", 5), ("g", "y", 5), ("g", "z", 1), ("h", "q", None)], "g string, label string, m int")
    assert rows(relational.argmax_by(df, "g", "label", "m").collect()) == [("g", "y"), ("h", None)]
    top = relational.top_per_group(df.where("m is not null"), "g", [F.col("m").desc(), F.col("label").desc()], 2)
    assert rows(top.select("g", "rank", "label").collect()) == [("g", 1, "y"), ("g", 2, "x")]
    assert [tuple(r) for r in relational.top_k(df, [F.col("label").desc()], 2).select("label").collect()] == [("z",), ("y",)]


def test_star_join_and_exclude(spark):
    fact = spark.createDataFrame([(1, 10, "n/a"), (2, 20, "x"), (3, 30, None)], "a int, b int, s string")
    dim_a = spark.createDataFrame([(1, "A1"), (2, "A2")], "a int, an string")
    dim_b = spark.createDataFrame([(10, "B10"), (20, "B20"), (30, "B30")], "b int, bn string")
    joined = relational.star_join(fact, [(dim_a, "a"), (dim_b, "b")])
    assert rows(joined.select("a", "an", "bn").collect()) == [(1, "A1", "B10"), (2, "A2", "B20")]
    assert rows(relational.exclude_values(fact, "s", ["n/a"]).select("a").collect()) == [(2,), (3,)]


def test_lookup_never_multiplies(spark):
    fact = spark.createDataFrame([("AAA", 1), ("AAA", 1), ("ZZZ", 2), (None, 3)], "symbol string, v int")
    dim = spark.createDataFrame([("AAA", "Energy"), ("AAA", "Apparel"), ("AAA", None), ("BBB", None)], "symbol string, sector string")
    out = relational.lookup(fact, dim, "symbol", "sector", default="Unknown")
    assert out.columns == ["symbol", "v", "sector"]
    assert rows(out.collect()) == [("AAA", 1, "Energy"), ("AAA", 1, "Energy"), ("ZZZ", 2, "Unknown"), (None, 3, "Unknown")]


def test_list_and_delimited_explodes(spark):
    df = spark.createDataFrame([(1, "A||B", "[' x ', \"y,z\"]"), (2, "(none)", "[]"), (3, "C", None)], "id int, g string, l string")
    assert rows(collections.explode_delimited(df, "g", "|", "piece").select("id", "piece").collect()) == [
        (1, ""), (1, "A"), (1, "B"), (2, "(none)"), (3, "C")
    ]
    assert rows(collections.explode_list(df, "l", "item").select("id", "item").collect()) == [(1, "x"), (1, "y,z")]
    raw = collections.explode_list(df, "l", "item", mode="raw").select("id", "item")
    assert rows(raw.collect()) == rows([(1, "' x '"), (1, "\"y"), (1, "z\""), (2, "")])


def test_multi_hot_and_vocabulary(spark):
    df = spark.createDataFrame([(1, ["FPS", "fps", "FPS"]), (1, ["Co-op"]), (2, []), (3, None)], "app_id bigint, tags array<string>")
    flags = collections.multi_hot(df, "tags", ["FPS", "Co-op"]).select("app_id", "FPS", "Co-op")
    assert rows(flags.collect()) == [(1, 0, 1), (1, 1, 0), (2, 0, 0), (3, None, None)]
    assert rows(collections.tag_vocabulary(df, "app_id", "tags").collect()) == [("Co-op", 1), ("FPS", 1), ("fps", 1)]


def test_split_delimited_on_a_stream_shaped_table(spark):
    df = spark.createDataFrame([("1;u;en;hi;extra",), ("x;u",), ("",)], "line string")
    out = split_delimited(df, "line", ";", {0: ("ms", "bigint"), 3: ("text", "string")})
    assert rows(out.collect()) == [(1, "hi"), (None, None), (None, None)]


def test_shuffle_partitions_for():
    assert shuffle_partitions_for(0) == 1
    assert shuffle_partitions_for(256 * 1024 * 1024) == 1
    assert shuffle_partitions_for(100 * 1024**4) == 409600


def test_skewed_join_is_split_at_run_time(spark, tmp_path):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        # One key holds a third of the rows.
        row = F.sha2(F.col("id").cast("string"), 256).alias("row")
        fact = spark.range(0, 60000, 1, 8).select(F.when(F.col("id") % 3 == 0, F.lit("0")).otherwise(F.col("id").cast("string")).alias("k"), row)
        dim = spark.range(60000).select(F.col("id").cast("string").alias("k"), F.lit("v").alias("v"))
        joined = relational.lookup(fact, dim, "k", "v")
        spread = joined.select("k", F.spark_partition_id().alias("p")).groupBy("k").agg(F.count_distinct("p").alias("n"))
        assert spread.where("k = '0'").first()["n"] > 1
        assert joined.count() == 60000
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
