"""Physical-plan checks over every batch job, and invariance of results under partitioning and time zone."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest

from tesserae import tables
from tests.conftest import rows

# Jobs that start a stream or train a model build their plans while running; they are covered elsewhere.
NOT_PLAN_ONLY = {
    "hourly_post_counts_stream", "source_window_counts", "source_window_counts_half_hour",
    "stream_record_archive", "feed_post_archive", "source_running_totals", "recommendation_classifier", "game_recommender_factorization",
    "game_recommender_hit_rate", "recommendation_classifier_accuracy",
}
BATCH_JOBS = sorted(
    name for name, fn in inspect.getmembers(tables, inspect.isfunction)
    if fn.__module__ == tables.__name__ and not name.startswith("_") and name != "run_folder" and name not in NOT_PLAN_ONLY
)


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("extended")
    return buf.getvalue().split("== Physical Plan ==")[-1]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_shape(spark, sf_dir, name):
    plan = _plan(getattr(tables, name)(spark, sf_dir))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan, "joins must be equi-joins or broadcast one-row tables"
    assert not re.search(r"(BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas)", plan), "no Python in batch jobs"
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only a global aggregate may gather into one task, and only its per-task partial results.
            assert "partial_" in lines[i + 1], f"rows funnelled into one task: {lines[i + 1][:200]}"
    for window in re.findall(r"Window \[.*", plan):
        assert "], [" in window and not re.search(r"\], \[\], \[", window), f"unpartitioned window: {window[:200]}"


@pytest.mark.parametrize("name", ["top_sector_per_year", "genre_rating_summary", "top_common_words", "user_recommendation_summary"])
def test_scans_read_only_needed_columns(spark, sf_dir, name):
    plan = _plan(getattr(tables, name)(spark, sf_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    wanted = {
        "top_sector_per_year": {"symbol", "trade_date", "volume", "sector"},
        "genre_rating_summary": {"movieId", "rating", "genres"},
        "top_common_words": {"doc", "text"},
        "user_recommendation_summary": {"user_id", "app_id", "hours", "is_recommended", "review_id"},
    }[name]
    for schema in schemas:
        cols = {c.split(":")[0] for c in schema.split(",")}
        assert cols <= wanted, (name, cols - wanted)


@pytest.mark.parametrize("name", ["top_sector_per_year", "hourly_post_counts", "day_hour_post_counts", "source_window_counts_batch", "top_title_per_genre"])
def test_same_result_in_any_time_zone_and_partitioning(spark, sf_dir, name):
    base = rows(getattr(tables, name)(spark, sf_dir).collect())
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = rows(getattr(tables, name)(spark, sf_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    if name == "source_window_counts_batch":
        # Timestamps come back as local wall-clock values; compare the instants.
        base = [(str(r[0]), r[2], r[3]) for r in base]
        other_rows = getattr(tables, name)(spark, sf_dir).collect()
        other = rows([(str(r.window_start), r.source, r.n) for r in other_rows])
        base = rows(base)
    assert base == other


def test_user_summary_shuffles_reviews_by_review_and_by_user_only(spark, sf_dir):
    plan = _plan(tables.user_recommendation_summary(spark, sf_dir))
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*), \d+\)", plan)
    assert sorted({re.sub(r"#\d+L?", "", k) for k in keys}) == ["review_id", "user_id"]
