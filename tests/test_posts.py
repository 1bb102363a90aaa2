"""Post activity jobs: checked against DuckDB and on hand-made lines."""

from __future__ import annotations

from tesserae.plans import posts
from tests.conftest import assert_same, table


def _lines(spark, folder):
    return table(spark, folder, "post_lines")


def test_hourly_post_counts(spark, any_dir):
    assert_same(posts.hourly_post_counts(_lines(spark, any_dir)), any_dir, posts.HOURLY_POST_COUNTS_SQL)


def test_mean_post_length(spark, any_dir):
    assert_same(posts.mean_post_length(_lines(spark, any_dir)), any_dir, posts.MEAN_POST_LENGTH_SQL)


def test_post_length_by_hour(spark, any_dir):
    assert_same(posts.post_length_by_hour(_lines(spark, any_dir)), any_dir, posts.POST_LENGTH_BY_HOUR_SQL)


def test_day_hour_post_counts(spark, any_dir):
    assert_same(posts.day_hour_post_counts(_lines(spark, any_dir)), any_dir, posts.DAY_HOUR_POST_COUNTS_SQL)


def test_parse_post_lines(spark, any_dir):
    lines = _lines(spark, any_dir)
    checked = posts.parse_post_lines(lines)
    assert_same(checked.valid, any_dir, posts.PARSE_POST_LINES_SQL)
    assert checked.valid.count() + checked.quarantine.count() == lines.count()


def test_fixture_lines_in_any_time_zone(spark):
    # Made-up post lines: a header, a bad time, a short line and a text cut at ';'.
    data = [
        ("1704067200000;x;x;hello",), ("1704070799999;x;x;hi\U0001f600",), ("1704114000000;x;x;ab;cd",),
        ("1704153600000;x;x;",), ("time;user;lang;text",), ("17x;a;b;c",), ("1704067200000",), ("",),
    ]
    lines = spark.createDataFrame(data, "line string")
    for zone in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        hours = sorted(tuple(r) for r in posts.hourly_post_counts(lines).collect())
        assert hours == [("00", 4), ("13", 1)]
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # lengths 5, 3, 2 and 0, plus 4 and 1 from the header and the bad-time line, whose time is not checked
    assert posts.mean_post_length(lines).first().avg_length == (5 + 3 + 2 + 0 + 4 + 1) / 6
    empty = spark.createDataFrame([], "line string")
    assert posts.mean_post_length(empty).first().avg_length is None


def test_post_language_counts(spark, any_dir):
    assert_same(posts.post_language_counts(_lines(spark, any_dir)), any_dir, posts.POST_LANGUAGE_COUNTS_SQL)


def test_trending_post_words(spark, any_dir):
    assert_same(posts.trending_post_words(_lines(spark, any_dir)), any_dir, posts.TRENDING_POST_WORDS_SQL)


def test_trending_words_need_the_day_before(spark):
    day = 86_400_000
    # Made-up posts: day 1 follows day 0, day 3 follows no day with posts.
    data = [(f"{day * n};ann;en;{text}",) for n, text in [
        (0, "steady words"), (0, "steady"), (1, "Eclipse eclipse tonight steady"), (1, "ECLIPSE steady"), (1, "short"), (1, ""),
        (3, "eclipse eclipse"), (3, "eclipse")]] + [(f"{day};ann;en",), ("x;ann;en;eclipse",)]
    got = posts.trending_post_words(spark.createDataFrame(data, "line string")).collect()
    # "steady" is in 2 of 4 posts after 2 of 2, so it isn't trending.
    assert [(r.day.day, r.rank, r.word, r.n_posts, r.expected, r.score) for r in got] == [
        (2, 1, "eclipse", 2, 0.0, 2.0), (2, 2, "tonight", 1, 0.0, 1.0)]


def test_user_posting_sessions(spark, any_dir):
    assert_same(posts.user_posting_sessions(_lines(spark, any_dir)), any_dir, posts.USER_POSTING_SESSIONS_SQL)
