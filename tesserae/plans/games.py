"""Game-catalogue jobs over a scraped catalogue whose columns are all text.

``Team``, ``Genres`` and ``Reviews`` hold Python-style list literals; ``Plays`` and the other counts
may carry ``K`` / ``M`` suffixes. Two readings exist:

- ``parsed`` (default): list literals are decoded (quoted items may hold commas and the other quote,
  escapes are decoded), keys are trimmed of spaces, counts are compared as numbers;
- ``raw``: brackets are deleted and lists split on every comma with quotes kept, and ``Plays`` is
  compared as text, reproducing results computed that way.

The catalogue is narrow in rows but wide in text (reviews); plans reduce each row's review list to a
count and a summed length before exploding keys, so no (review x key) product is built.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tesserae.functions.lists import parse_list_literal
from tesserae.functions.values import to_count, to_decimal_number, to_month_day_year
from tesserae.operators.collections import list_items
from tesserae.operators.quality import Checked
from tesserae.operators.relational import argmax_by, top_per_group

LIST_COLUMNS = ("Team", "Genres", "Reviews")
COUNT_COLUMNS = {
    "plays": "Plays", "playing": "Playing", "backlogs": "Backlogs", "wishlist": "Wishlist",
    "times_listed": "Times_Listed", "n_reviews": "Number_of_Reviews",
}


def parse_game_catalog(catalog: DataFrame) -> Checked:
    """Typed catalogue (one row per input row) and the quarantine of rows with an unreadable list cell.

    Each list cell is parsed once; a cell that is present but gives no list marks the row for the
    quarantine, which keeps the raw row plus ``reason`` naming the first unreadable column.
    """

    def col(name: str) -> Column:
        # A catalogue file may lack some of the scraped columns; those read as NULL.
        return F.col(name) if name in catalog.columns else F.lit(None).cast("string")

    parsed = {name: f"__{name}" for name in LIST_COLUMNS}
    with_lists = catalog.select("*", *[parse_list_literal(col(name)).alias(alias) for name, alias in parsed.items()])
    reason = None
    for name, alias in parsed.items():
        failed = col(name).isNotNull() & F.col(alias).isNull()
        label = F.lit(f"unreadable {name}")
        reason = F.when(failed, label) if reason is None else reason.when(failed, label)
    tagged = with_lists.withColumn("__reason", reason)
    typed = tagged.select(
        col("Title").alias("title"),
        to_month_day_year(col("Release_Date")).alias("release_date"),
        F.col(parsed["Team"]).alias("teams"),
        F.col(parsed["Genres"]).alias("genres"),
        to_decimal_number(col("Rating")).alias("rating"),
        *[to_count(col(src)).alias(dst) for dst, src in COUNT_COLUMNS.items()],
        col("Summary").alias("summary"),
        F.col(parsed["Reviews"]).alias("reviews"),
    )
    quarantine = tagged.where(F.col("__reason").isNotNull()).select(*catalog.columns, F.col("__reason").alias("reason"))
    return Checked(typed, quarantine)


def _plays(mode: str) -> Column:
    return to_count(F.col("Plays")) if mode == "parsed" else F.col("Plays")


def _top_title(catalog: DataFrame, column: str, key: str, mode: str) -> DataFrame:
    pairs = catalog.select(F.explode(list_items(F.col(column), mode)).alias(key), F.col("Title"), _plays(mode).alias("plays"))
    return argmax_by(pairs, key, "Title", "plays", name="title")


def top_title_per_genre(catalog: DataFrame, mode: str = "parsed") -> DataFrame:
    """For each genre, the title with the most plays; ties go to the greater title; NULL plays never win."""
    return _top_title(catalog, "Genres", "genre", mode)


def top_title_per_team(catalog: DataFrame, mode: str = "parsed") -> DataFrame:
    """For each development team, the title with the most plays."""
    return _top_title(catalog, "Team", "team", mode)


def _raw_top_title_sql(column: str, key: str) -> str:
    return f"""
WITH p AS (
  SELECT trim(unnest(string_split(regexp_replace("{column}", '[\\[\\]]', '', 'g'), ',')), ' ') AS {key}, Title, Plays
  FROM game_catalog WHERE "{column}" IS NOT NULL)
SELECT {key}, max(CASE WHEN Plays IS NOT NULL THEN struct_pack(p := Plays, t := Title) END).t AS title
FROM p GROUP BY {key}
"""


TOP_TITLE_PER_GENRE_RAW_SQL = _raw_top_title_sql("Genres", "genre")
TOP_TITLE_PER_TEAM_RAW_SQL = _raw_top_title_sql("Team", "team")


def _review_summary(catalog: DataFrame, column: str, key: str, mode: str) -> DataFrame:
    """Means over (review, key) pairs computed from per-row review counts and summed lengths.

    Keys without any review are dropped after the aggregate: a filter on the count before it would have
    Spark decode every review list twice.
    """
    none = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("length"))
    rows = catalog.select(
        list_items(F.col(column), mode).alias("__keys"),
        F.aggregate(
            list_items(F.col("Reviews"), mode, trim=False), none,
            lambda acc, r: F.struct((acc["n"] + 1).alias("n"), (acc["length"] + F.length(r)).alias("length")),
        ).alias("__reviews"),
        to_decimal_number(F.col("Rating")).alias("__rating"),
    )
    pairs = rows.select(F.explode("__keys").alias(key), "__reviews.n", "__reviews.length", "__rating")
    rated_n = F.when(F.col("__rating").isNotNull(), F.col("n"))
    sums = pairs.groupBy(key).agg(
        F.try_divide(F.sum(F.col("__rating") * F.col("n")), F.sum(rated_n)).alias("avg_rating"),
        F.sum("length").alias("length"), F.sum("n").alias("n"),
    )
    return sums.where(F.col("n") > 0).select(key, "avg_rating", (F.col("length") / F.col("n")).alias("avg_length"))


def genre_review_summary(catalog: DataFrame, mode: str = "parsed") -> DataFrame:
    """Per genre: mean rating and mean review length over every (review, genre) pair."""
    return _review_summary(catalog, "Genres", "genre", mode)


def team_review_summary(catalog: DataFrame, mode: str = "parsed") -> DataFrame:
    """Per team: mean rating and mean review length over every (review, team) pair."""
    return _review_summary(catalog, "Team", "team", mode)


def _raw_review_summary_sql(column: str, key: str) -> str:
    return f"""
WITH g AS (
  SELECT CASE WHEN regexp_full_match(Rating, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN try_cast(Rating AS DOUBLE) END AS rating,
         string_split(regexp_replace(Reviews, '[\\[\\]]', '', 'g'), ',') AS frags,
         string_split(regexp_replace("{column}", '[\\[\\]]', '', 'g'), ',') AS keys
  FROM game_catalog WHERE Reviews IS NOT NULL AND "{column}" IS NOT NULL),
f AS (SELECT rating, unnest(frags) AS frag, keys FROM g),
p AS (SELECT rating, frag, trim(unnest(keys), ' ') AS {key} FROM f)
SELECT {key}, avg(rating) AS avg_rating, avg(length(frag)) AS avg_length FROM p GROUP BY {key}
"""


GENRE_REVIEW_SUMMARY_RAW_SQL = _raw_review_summary_sql("Genres", "genre")
TEAM_REVIEW_SUMMARY_RAW_SQL = _raw_review_summary_sql("Team", "team")


def distinct_games(catalog: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the catalogue, identical rows once.

    Rows are told apart by a hash of all their columns, so long texts stay out of the shuffle.
    """
    row = F.sha2(F.to_json(F.struct(*catalog.columns)), 256)
    return catalog.select(*columns, row.alias("__row")).dropDuplicates(["__row"]).drop("__row")


def top_titles_per_genre_k(catalog: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most-played games of each genre, ranked; identical catalogue rows count once.

    A genre listed twice in one row still gives that game one candidate, so a game never takes two ranks.
    """
    rows = distinct_games(catalog, "Title", "Genres", "Plays")
    genres = F.array_distinct(list_items(F.col("Genres")))
    pairs = rows.select(
        F.explode(genres).alias("genre"), F.col("Title").alias("title"), to_count(F.col("Plays")).alias("plays")
    ).where(F.col("plays").isNotNull())
    ranked = top_per_group(pairs, "genre", [F.col("plays").desc(), F.col("title").desc()], k)
    return ranked.select("genre", F.col("rank").cast("int"), "title", "plays")


def genre_game_counts(catalog: DataFrame) -> DataFrame:
    """Per genre: distinct catalogue rows listing it and the sum of their plays (NULL when none has plays)."""
    rows = distinct_games(catalog, "Genres", "Plays")
    pairs = rows.select(F.explode(F.array_distinct(list_items(F.col("Genres")))).alias("genre"), to_count(F.col("Plays")).alias("plays"))
    return pairs.groupBy("genre").agg(F.count(F.lit(1)).alias("n_games"), F.sum("plays").alias("total_plays"))
