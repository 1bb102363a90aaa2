"""Game-store review jobs: DuckDB checks, tag flags on hand-made rows, and sketch error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from tesserae.operators.sketches import daily_sketches, distinct_in_ranges
from tesserae.plans import store
from tests.conftest import assert_same, table


def _t(spark, folder, name):
    return table(spark, folder, name)


def test_game_tag_vocabulary(spark, any_dir):
    assert_same(store.game_tag_vocabulary(_t(spark, any_dir, "game_metadata")), any_dir, store.GAME_TAG_VOCABULARY_SQL)


def test_game_recommendation_summary(spark, any_dir):
    result = store.game_recommendation_summary(_t(spark, any_dir, "recommendations"), _t(spark, any_dir, "store_games"))
    assert_same(result, any_dir, store.GAME_RECOMMENDATION_SUMMARY_SQL)


def test_user_recommendation_summary(spark, any_dir):
    result = store.user_recommendation_summary(_t(spark, any_dir, "recommendations"), _t(spark, any_dir, "store_users"))
    assert_same(result, any_dir, store.USER_RECOMMENDATION_SUMMARY_SQL)


def test_user_summary_of_odd_reviews(spark):
    # Made-up reviews: a repeated one, two of one game, some without a game or a user, and a user with no known value.
    recs = spark.createDataFrame(
        [(1, 7, 10, True, 1.0), (1, 7, 10, True, 1.0), (2, 7, 10, False, 2.0), (3, 7, None, True, None), (4, 7, None, None, 4.0),
         (5, None, 10, True, 5.0), (6, 8, None, None, None)],
        "review_id bigint, user_id bigint, app_id bigint, is_recommended boolean, hours double")
    users = spark.createDataFrame([(7,), (7,), (9,), (None,)], "user_id bigint")
    got = {r.user_id: tuple(r)[1:] for r in store.user_recommendation_summary(recs, users).collect()}
    assert got == {7: (4, 2, 7.0, 0.5, True), None: (1, 1, 5.0, 1.0, False), 8: (1, 1, None, None, False)}
    assert store.user_recommendation_summary(recs.where("false"), users).count() == 0


def test_tag_recommendation_rates(spark, any_dir):
    result = store.tag_recommendation_rates(_t(spark, any_dir, "recommendations"), _t(spark, any_dir, "game_metadata"))
    assert result.count() == 10
    assert_same(result, any_dir, store.TAG_RECOMMENDATION_RATES_SQL)


def test_top_games_per_tag(spark, any_dir):
    result = store.top_games_per_tag(
        _t(spark, any_dir, "recommendations"), _t(spark, any_dir, "game_metadata"), _t(spark, any_dir, "store_games")
    )
    assert_same(result, any_dir, store.TOP_GAMES_PER_TAG_SQL)


def test_platform_recommendation_rates(spark, any_dir):
    result = store.platform_recommendation_rates(_t(spark, any_dir, "recommendations"), _t(spark, any_dir, "store_games"))
    assert result.count() == 4
    assert_same(result, any_dir, store.PLATFORM_RECOMMENDATION_RATES_SQL)


def test_reviewer_retention(spark, any_dir):
    recs = _t(spark, any_dir, "recommendations")
    result = store.reviewer_retention(recs)
    assert_same(result, any_dir, store.REVIEWER_RETENTION_SQL)
    first = result.where("months_later = 0").agg(F.sum("cohort_size"), F.min("share")).first()
    assert tuple(first) == (recs.select("user_id").distinct().count(), 1.0)


def test_approx_distinct_reviewers(spark, any_dir):
    recs = _t(spark, any_dir, "recommendations")
    approx = {r.app_id: r.n_users for r in store.approx_distinct_reviewers_per_game(recs).collect()}
    exact = {r.app_id: r.n for r in recs.groupBy("app_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for app, n in exact.items():
        assert abs(approx[app] - n) <= (5 if n < 100 else 0.2 * n), (app, approx[app], n)


def test_hours_quantiles_nearest_rank(spark, any_dir):
    recs = _t(spark, any_dir, "recommendations")
    got = {r.app_id: (r.p50, r.p90) for r in store.approx_hours_quantiles_per_game(recs).collect()}
    values: dict = {}
    for r in store.unique_reviews(recs).select("app_id", "hours").collect():
        values.setdefault(r.app_id, []).append(r.hours)
    assert got.keys() == values.keys()
    for app, vs in values.items():
        vs.sort()
        n = len(vs)
        p50, p90 = got[app]
        assert p50 <= p90
        for p, q in ((0.5, p50), (0.9, p90)):
            if n < 100:
                import math

                assert q == vs[max(math.ceil(p * n), 1) - 1], (app, p, q)
            else:
                lo = vs.index(q) + 1
                hi = n - vs[::-1].index(q)
                assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n


def test_feature_table_flags(spark):
    recs = spark.createDataFrame(
        [(1, 1, 10, 0, 0, True, 1.0), (2, 2, 10, 0, 0, False, 2.0), (3, 3, 10, 0, 0, True, 3.0), (4, 4, 10, 0, 0, True, 4.0),
         (5, 1, 99, 0, 0, True, 5.0), (1, 1, 10, 0, 0, True, 1.0)],
        "review_id bigint, app_id bigint, user_id bigint, helpful bigint, funny bigint, is_recommended boolean, hours double",
    )
    games = spark.createDataFrame(
        [(a, f"g{a}", True, False, False, "Mixed", 50, 10, 9.99) for a in (1, 2, 3, 4)],
        "app_id bigint, title string, win boolean, mac boolean, linux boolean, rating string, positive_ratio int, user_reviews bigint, price_original double",
    )
    users = spark.createDataFrame([(10, 3, 1)], "user_id bigint, products int, reviews int")
    meta = spark.createDataFrame(
        [(1, "d", ["Action", "Co-op", "fps"]), (2, "d", []), (3, "d", None), (1, "d", ["Action", "Co-op", "fps"])],
        "app_id bigint, description string, tags array<string>",
    )
    out = {r.review_id: r for r in store.recommendation_features(recs, games, users, meta).collect()}
    assert sorted(out) == [1, 2, 3]
    assert out[1]["Action"] == 1 and out[1]["Co-op"] == 1 and out[1]["FPS"] == 0
    assert all(out[2][t] == 0 for t in store.COMMON_TAGS)
    assert all(out[3][t] is None for t in store.COMMON_TAGS)
    assert "tags" not in out[1].asDict()


def test_game_review_history(spark, any_dir):
    assert_same(store.game_review_history(_t(spark, any_dir, "recommendations")), any_dir, store.GAME_REVIEW_HISTORY_SQL)


def test_catalog_store_comparison(spark, any_dir):
    result = store.catalog_store_comparison(*[_t(spark, any_dir, name) for name in ("game_catalog", "store_games", "recommendations")])
    assert_same(result, any_dir, store.CATALOG_STORE_COMPARISON_SQL)


def test_titles_match_by_letters_and_numbers(spark):
    titles = spark.createDataFrame([("Räuber: Teil 2!",), ("RÄUBER teil-2",), ("...",)], "title string")
    assert [row[0] for row in titles.select(store.title_key(F.col("title"))).collect()] == ["räuberteil2", "räuberteil2", ""]


def test_active_reviewers(spark, any_dir):
    recs = _t(spark, any_dir, "recommendations")
    users: dict = {}
    for r in recs.select("date", "user_id").distinct().collect():
        users.setdefault(r.date, set()).add(r.user_id)
    got = {r.day: r for r in store.active_reviewers(store.daily_reviewers(recs)).collect()}
    assert got.keys() == users.keys()
    for day in sorted(users)[::20]:
        for span in (1, 30, 365):
            exact = len(set().union(*[u for d, u in users.items() if 0 <= (day - d).days < span]))
            assert abs(got[day][f"users_{span}"] - exact) <= max(5, 0.2 * exact if exact >= 100 else 0)


def test_any_range_of_days_is_made_of_whole_blocks(spark):
    days = spark.range(-1200, 1300).select(F.date_from_unix_date(F.col("id").cast("int")).alias("day"), "id").where("id % 7 <> 0")
    bounds = [(-1200, 1299), (-3, 3), (0, 0), (5, 518), (-700, -189), (1, 1024), (2, 1), (9000, 9001)]
    ranges = spark.createDataFrame(bounds, "a int, b int").select(F.date_from_unix_date("a").alias("first"), F.date_from_unix_date("b").alias("last"))
    found = distinct_in_ranges(daily_sketches(days, "day", "id", 14), ranges)
    got = {tuple(r) for r in found.select(F.unix_date("first"), F.unix_date("last"), "n").collect()}
    want = {(a, b): sum(i % 7 != 0 for i in range(a, b + 1) if -1200 <= i < 1300) for a, b in bounds}
    assert {(a, b) for a, b, _ in got} == {r for r, n in want.items() if n}
    assert all(abs(n - want[a, b]) <= 0.03 * want[a, b] for a, b, n in got)
