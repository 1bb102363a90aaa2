"""Game-store review jobs over ``recommendations``, ``store_games``, ``store_users`` and ``game_metadata``.

Rows repeating a ``review_id`` are copies and count once. A few games carry a large share of the
reviews, so every job reduces reviews per game (or per user) with partial aggregation
before joining game attributes; the joined sides then have one row per game. Adaptive execution picks
each join by measured size and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tesserae.functions.values import to_decimal_number
from tesserae.operators.collections import multi_hot, tag_vocabulary
from tesserae.operators.relational import top_per_group
from tesserae.operators.sketches import daily_sketches, distinct_in_ranges
from tesserae.plans.games import distinct_games

# The ten user tags the feature table and tag reports flag, matched exactly (case-sensitive).
COMMON_TAGS = (
    "Action", "Multiplayer", "Singleplayer", "Adventure", "First-Person",
    "Co-op", "Open World", "Atmospheric", "FPS", "Shooter",
)
PLATFORMS = ("win", "mac", "linux", "steam_deck")


def unique_reviews(recs: DataFrame) -> DataFrame:
    """One row per ``review_id`` (copies removed); the shuffle is on the review id, which is never skewed."""
    return recs.dropDuplicates(["review_id"])


def per_game_reviews(recs: DataFrame) -> DataFrame:
    """Per game: distinct reviews, positive ones, summed hours and helpful votes."""
    return unique_reviews(recs).groupBy("app_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum(F.col("is_recommended").cast("int")).cast("bigint").alias("n_positive"),
        F.sum("hours").alias("hours_sum"),
        F.count("hours").alias("n_hours"),
        F.sum("helpful").alias("helpful_total"),
    )


def game_tag_vocabulary(metadata: DataFrame) -> DataFrame:
    """Every distinct tag as stored, with the number of games carrying it."""
    return tag_vocabulary(metadata, "app_id", "tags", "tag", "n_games")


GAME_TAG_VOCABULARY_SQL = """
WITH t AS (SELECT DISTINCT app_id, unnest(tags) AS tag FROM game_metadata)
SELECT tag, count(DISTINCT app_id) AS n_games FROM t GROUP BY tag
"""


def game_recommendation_summary(recs: DataFrame, games: DataFrame) -> DataFrame:
    """Per reviewed game: title, reviews, positives, positive share, mean hours and helpful votes."""
    titles = games.select("app_id", "title")
    g = per_game_reviews(recs).join(titles, "app_id", "left")
    return g.select(
        "app_id", "title", "n_reviews", "n_positive",
        (F.col("n_positive") / F.col("n_reviews")).alias("positive_share"),
        F.try_divide(F.col("hours_sum"), F.col("n_hours")).alias("avg_hours"),
        "helpful_total",
    )


_UNIQUE_SQL = "WITH u AS (SELECT DISTINCT ON (review_id) * FROM recommendations ORDER BY review_id)\n"

GAME_RECOMMENDATION_SUMMARY_SQL = _UNIQUE_SQL + """
SELECT u.app_id, g.title, count(*) AS n_reviews, count(*) FILTER (WHERE is_recommended) AS n_positive,
       (count(*) FILTER (WHERE is_recommended)) / count(*) AS positive_share, avg(hours) AS avg_hours,
       sum(helpful)::BIGINT AS helpful_total
FROM u LEFT JOIN store_games g ON u.app_id = g.app_id GROUP BY u.app_id, g.title
"""


def user_recommendation_summary(recs: DataFrame, users: DataFrame) -> DataFrame:
    """Per reviewing user: reviews, distinct games, total hours, positive share and whether the user is listed.

    Most users write few reviews, so a shuffle by user and game to count the games would carry nearly every
    review once more. The set of a user's games is never larger than the catalogue.
    """
    per_user = unique_reviews(recs).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.collect_set("app_id").alias("games"),
        F.bool_or(F.col("app_id").isNull()).alias("unknown_game"),
        F.sum("hours").alias("total_hours"),
        F.sum(F.col("is_recommended").cast("int")).alias("n_pos"),
    )
    # Sets hold no NULL; reviews without a game count as one game.
    n_games = F.size("games") + F.col("unknown_game").cast("int")
    per_user = per_user.withColumn("n_games", n_games.cast("bigint")).drop("games", "unknown_game")
    listed = users.select("user_id").distinct().withColumn("__listed", F.lit(True))
    out = per_user.join(listed, "user_id", "left")
    return out.select(
        "user_id", "n_reviews", "n_games", "total_hours",
        (F.col("n_pos") / F.col("n_reviews")).alias("positive_share"),
        F.coalesce(F.col("__listed"), F.lit(False)).alias("known"),
    )


USER_RECOMMENDATION_SUMMARY_SQL = _UNIQUE_SQL + """
SELECT user_id, count(*) AS n_reviews, count(DISTINCT app_id) AS n_games, sum(hours) AS total_hours,
       (count(*) FILTER (WHERE is_recommended)) / count(*) AS positive_share,
       user_id IN (SELECT user_id FROM store_users) AS known
FROM u GROUP BY user_id
"""


def _tag_list(df: DataFrame, tags: tuple[str, ...]) -> DataFrame:
    return df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(t) for t in tags])).alias("tag"))


def game_common_tags(metadata: DataFrame, tags: tuple[str, ...] = COMMON_TAGS) -> DataFrame:
    """Distinct (app_id, tag) pairs for games whose metadata lists one of ``tags`` (exact match)."""
    pairs = metadata.select("app_id", F.explode(F.col("tags")).alias("tag")).where(F.col("tag").isin(list(tags)))
    return pairs.distinct()


def tag_recommendation_rates(recs: DataFrame, metadata: DataFrame, tags: tuple[str, ...] = COMMON_TAGS) -> DataFrame:
    """For each tag (always all of them): distinct reviews of games carrying it and the share recommending."""
    per_tag = game_common_tags(metadata, tags).join(per_game_reviews(recs), "app_id").groupBy("tag").agg(
        F.sum("n_reviews").alias("n"), F.sum("n_positive").alias("p")
    )
    out = _tag_list(recs, tags).join(F.broadcast(per_tag), "tag", "left")
    return out.select(
        "tag",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_reviews"),
        F.try_divide(F.col("p"), F.col("n").cast("double")).alias("positive_share"),
    )


_TAGS_SQL = (
    "WITH tags(tag) AS (VALUES " + ", ".join(f"('{t}')" for t in COMMON_TAGS) + "),\n"
    "gt AS (SELECT DISTINCT app_id, tag FROM (SELECT app_id, unnest(tags) AS tag FROM game_metadata) WHERE tag IN (SELECT tag FROM tags)),\n"
    "u AS (SELECT DISTINCT ON (review_id) * FROM recommendations ORDER BY review_id)\n"
)

TAG_RECOMMENDATION_RATES_SQL = _TAGS_SQL + """
SELECT tags.tag, count(u.review_id) AS n_reviews,
       CASE WHEN count(u.review_id) > 0 THEN (count(*) FILTER (WHERE u.is_recommended)) / count(u.review_id) END AS positive_share
FROM tags LEFT JOIN gt ON tags.tag = gt.tag LEFT JOIN u ON gt.app_id = u.app_id
GROUP BY tags.tag
"""


def top_games_per_tag(recs: DataFrame, metadata: DataFrame, games: DataFrame, k: int = 5, tags: tuple[str, ...] = COMMON_TAGS) -> DataFrame:
    """The ``k`` most-reviewed games carrying each tag; ties go to the greater app_id."""
    counts = per_game_reviews(recs).select("app_id", "n_reviews")
    candidates = game_common_tags(metadata, tags).join(counts, "app_id")
    ranked = top_per_group(candidates, "tag", [F.col("n_reviews").desc(), F.col("app_id").desc()], k)
    titles = games.select("app_id", "title")
    return ranked.join(titles, "app_id", "left").select("tag", F.col("rank").cast("int"), "app_id", "title", "n_reviews")


TOP_GAMES_PER_TAG_SQL = _TAGS_SQL + """
, n AS (SELECT app_id, count(*) AS n_reviews FROM u GROUP BY app_id),
r AS (SELECT gt.tag, gt.app_id, n.n_reviews,
             row_number() OVER (PARTITION BY gt.tag ORDER BY n.n_reviews DESC, gt.app_id DESC) AS rank
      FROM gt JOIN n ON gt.app_id = n.app_id)
SELECT r.tag, r.rank::INT AS rank, r.app_id, g.title, r.n_reviews
FROM r LEFT JOIN store_games g ON r.app_id = g.app_id WHERE r.rank <= 5
"""


def platform_recommendation_rates(recs: DataFrame, games: DataFrame) -> DataFrame:
    """For each platform flag of the store (always four rows): reviews of supporting games, positive share, mean hours."""
    flags = games.select("app_id", *PLATFORMS)
    g = per_game_reviews(recs).join(flags, "app_id")
    sums = []
    for p in PLATFORMS:
        on = F.coalesce(F.col(p), F.lit(False))
        sums += [
            F.coalesce(F.sum(F.when(on, F.col("n_reviews"))), F.lit(0)).alias(f"{p}__n"),
            F.sum(F.when(on, F.col("n_positive"))).alias(f"{p}__p"),
            F.sum(F.when(on, F.col("hours_sum"))).alias(f"{p}__h"),
            F.sum(F.when(on, F.col("n_hours"))).alias(f"{p}__nh"),
        ]
    wide = g.agg(*sums)
    long = wide.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(p).alias("platform"), F.col(f"{p}__n").alias("n"), F.col(f"{p}__p").alias("p"),
                         F.col(f"{p}__h").alias("h"), F.col(f"{p}__nh").alias("nh"))
                for p in PLATFORMS
            ])
        ).alias("r")
    ).select("r.*")
    return long.select(
        "platform",
        F.col("n").cast("bigint").alias("n_reviews"),
        F.try_divide(F.col("p"), F.col("n").cast("double")).alias("positive_share"),
        F.try_divide(F.col("h"), F.col("nh")).alias("avg_hours"),
    )


PLATFORM_RECOMMENDATION_RATES_SQL = _UNIQUE_SQL + ", j AS (SELECT u.*, g.win, g.mac, g.linux, g.steam_deck FROM u JOIN store_games g ON u.app_id = g.app_id)\n" + "\nUNION ALL\n".join(
    f"""SELECT '{p}' AS platform, count(*) FILTER (WHERE {p}) AS n_reviews,
       CASE WHEN count(*) FILTER (WHERE {p}) > 0 THEN (count(*) FILTER (WHERE {p} AND is_recommended)) / count(*) FILTER (WHERE {p}) END AS positive_share,
       avg(hours) FILTER (WHERE {p}) AS avg_hours FROM j"""
    for p in PLATFORMS
)


def game_review_history(recs: DataFrame) -> DataFrame:
    """Per game and month with reviews: the month's reviews and their positive share, and the same over all reviews so far.

    Reviews are counted per month first, so the running totals go over one row per game and month.
    """
    month = F.trunc("date", "month").alias("month")
    months = unique_reviews(recs).groupBy("app_id", month).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum(F.col("is_recommended").cast("int")).alias("n_positive"))
    so_far = Window.partitionBy("app_id").orderBy("month")
    total = F.sum("n_reviews").over(so_far)
    return months.select(
        "app_id", "month", "n_reviews", (F.col("n_positive") / F.col("n_reviews")).alias("positive_share"),
        total.alias("total_reviews"), (F.sum("n_positive").over(so_far) / total).alias("total_positive_share"),
    )


GAME_REVIEW_HISTORY_SQL = _UNIQUE_SQL + """
, m AS (SELECT app_id, date_trunc('month', date)::DATE AS month, count(*) AS n, count(*) FILTER (WHERE is_recommended) AS p
        FROM u GROUP BY ALL)
SELECT app_id, month, n AS n_reviews, p / n AS positive_share, (sum(n) OVER so_far)::BIGINT AS total_reviews,
       (sum(p) OVER so_far) / (sum(n) OVER so_far) AS total_positive_share
FROM m WINDOW so_far AS (PARTITION BY app_id ORDER BY month)
"""


def reviewer_retention(recs: DataFrame) -> DataFrame:
    """Of the users who wrote their first review in a month, how many write reviews in each later month.

    A user's reviews become a set of months inside each task first, so one shuffle by user is enough however
    many reviews one user has. Months in which no one of a cohort wrote a review have no row.
    """
    users = recs.where("user_id IS NOT NULL").groupBy("user_id").agg(F.collect_set(F.trunc("date", "month")).alias("months"))
    active = users.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    later = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = active.groupBy("cohort", later.alias("months_later")).agg(F.count(F.lit(1)).alias("n_users"))
    # Every user of a cohort wrote a review in its first month.
    size = F.max(F.when(F.col("months_later") == 0, F.col("n_users"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).withColumn("share", F.col("n_users") / F.col("cohort_size"))


REVIEWER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT user_id, date_trunc('month', date)::DATE AS month FROM recommendations),
c AS (SELECT user_id, min(month) AS cohort FROM m GROUP BY user_id),
n AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT cohort, date_diff('month', cohort, month)::INT AS months_later, count(*) AS n_users, cohort_size, count(*) / cohort_size AS share
FROM m JOIN c USING (user_id) JOIN n USING (cohort) GROUP BY cohort, month, cohort_size
"""


def title_key(title: Column) -> Column:
    """A title's lower-cased letters and numbers, so that case, spaces and punctuation don't matter."""
    return F.regexp_replace(F.lower(title), r"[^\p{L}\p{N}]", "")


def catalog_store_comparison(catalog: DataFrame, games: DataFrame, recs: DataFrame) -> DataFrame:
    """Mean catalogue rating next to the positive share of store reviews, for titles that both know.

    Titles are matched by their letters and numbers, and games that share them are pooled. Identical
    catalogue rows and copies of a review count once.
    """
    listed = distinct_games(catalog, "Title", "Rating").groupBy(title_key(F.col("Title")).alias("title_key")).agg(
        F.count(F.lit(1)).alias("n_catalog"), F.avg(to_decimal_number(F.col("Rating"))).alias("catalog_rating"))
    sold = games.select("app_id", title_key(F.col("title")).alias("title_key")).join(per_game_reviews(recs), "app_id", "left")
    sold = sold.groupBy("title_key").agg(
        F.count(F.lit(1)).alias("n_store"), F.coalesce(F.sum("n_reviews"), F.lit(0)).alias("n_reviews"), F.sum("n_positive").alias("n_positive"))
    return listed.where(F.col("title_key") != "").join(sold, "title_key").select(
        "title_key", "n_catalog", "catalog_rating", "n_store", "n_reviews",
        F.try_divide(F.col("n_positive"), F.col("n_reviews")).alias("positive_share"))


CATALOG_STORE_COMPARISON_SQL = _UNIQUE_SQL + r"""
, c AS (
  SELECT regexp_replace(lower(Title), '[^\p{L}\p{N}]', '', 'g') AS title_key, count(*) AS n_catalog,
         avg(CASE WHEN regexp_full_match(Rating, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(Rating AS DOUBLE) END) AS catalog_rating
  FROM (SELECT DISTINCT * FROM game_catalog) GROUP BY 1),
g AS (SELECT app_id, regexp_replace(lower(title), '[^\p{L}\p{N}]', '', 'g') AS title_key FROM store_games),
s AS (
  SELECT title_key, count(DISTINCT g.app_id) AS n_store, count(u.review_id) AS n_reviews, avg(u.is_recommended::INT) AS positive_share
  FROM g LEFT JOIN u ON g.app_id = u.app_id GROUP BY title_key)
SELECT title_key, n_catalog, catalog_rating, n_store, n_reviews, positive_share FROM c JOIN s USING (title_key) WHERE title_key <> ''
"""


def approx_distinct_reviewers_per_game(recs: DataFrame, precision: int = 12) -> DataFrame:
    """Estimated distinct reviewers per game, by a HyperLogLog sketch of ``2 ** precision`` registers; copies change nothing."""
    sketch = F.hll_sketch_agg("user_id", precision)
    return recs.groupBy("app_id").agg(F.hll_sketch_estimate(sketch).alias("n_users"))


def approx_hours_quantiles_per_game(recs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of hours per game over distinct reviews (exact for small games)."""
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    per_game = unique_reviews(recs).groupBy("app_id").agg(q.alias("q"))
    return per_game.select("app_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


GAME_COLUMNS = ("app_id", "title", "win", "mac", "linux", "rating", "positive_ratio", "user_reviews", "price_original")
RECOMMENDATION_COLUMNS = ("review_id", "app_id", "helpful", "funny", "is_recommended", "hours", "user_id")


def recommendation_features(
    recs: DataFrame,
    games: DataFrame,
    users: DataFrame,
    metadata: DataFrame,
    tags: tuple[str, ...] = COMMON_TAGS,
    keep_tags: bool = False,
    how: str = "inner",
) -> DataFrame:
    """One wide row per review whose game, user and metadata are all known: review, game and user columns,
    the game description and a 0/1 flag per tag (NULL flags when the game's tag list is NULL).

    With ``how="left"`` every distinct review is kept and unknown sides give NULL columns. A few games
    and users carry a large share of reviews; Spark splits their partitions. Metadata copies are removed
    first so a review is never multiplied.
    """
    meta = multi_hot(metadata.dropDuplicates(["app_id"]).select("app_id", "description", "tags"), "tags", tags)
    if not keep_tags:
        meta = meta.drop("tags")
    facts = unique_reviews(recs).select(*RECOMMENDATION_COLUMNS)
    return facts.join(games.select(*GAME_COLUMNS), "app_id", how).join(meta, "app_id", how).join(users, "user_id", how)


def daily_reviewers(recs: DataFrame) -> DataFrame:
    """One small summary per day of the users who wrote reviews; store it to answer :func:`active_reviewers`."""
    return daily_sketches(recs, "date", "user_id")


def active_reviewers(summaries: DataFrame, spans: tuple[int, ...] = (1, 30, 365)) -> DataFrame:
    """Estimated different reviewers in the last day, month and year up to each day with reviews.

    Reads the stored :func:`daily_reviewers` only; ``distinct_in_ranges`` answers any other range from them.
    """
    days = summaries.select("day", F.explode(F.array(*map(F.lit, spans))).alias("span"))
    ranges = days.select(F.date_sub("day", F.col("span") - 1).alias("first"), F.col("day").alias("last"))
    length = F.date_diff("last", "first") + 1
    return distinct_in_ranges(summaries, ranges).groupBy(F.col("last").alias("day")).agg(
        *[F.max(F.when(length == span, F.col("n"))).alias(f"users_{span}") for span in spans])
