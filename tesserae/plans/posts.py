"""Social-post activity jobs over raw semicolon-separated export lines.

A line is ``epoch_ms;user;lang;text[;...]`` with no quoting, so a ``;`` inside the text cuts it there.
Hours and days are UTC by integer arithmetic on the milliseconds, whatever the session time zone.
Every job is one scan and at most one shuffle with partial aggregation before it; the hour key has
at most 24 values, so the shuffle carries at most 24 rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tesserae.functions.text import field, fields, words
from tesserae.functions.time import in_calendar, utc_day, utc_hour_text
from tesserae.functions.values import to_long
from tesserae.operators.quality import Checked, split_checked
from tesserae.operators.relational import top_per_group
from tesserae.streaming.runners import handle_batches, publish_snapshots, read_batches, read_folder_stream, write_batch

SEP = ";"


def split_post_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Positional fields of each line: ``posted_ms`` (NULL unless base-10), ``user``, ``lang``, ``text``, ``n_fields``."""
    parts = fields(F.col(line), SEP)
    return lines.select(
        F.col(line),
        to_long(field(parts, 0)).alias("posted_ms"),
        field(parts, 1).alias("user"),
        field(parts, 2).alias("lang"),
        field(parts, 3).alias("text"),
        F.size(parts).alias("n_fields"),
    )


def hourly_post_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Posts per UTC hour of day (``"00"``-``"23"``), pooled over days; lines without a valid time are skipped."""
    posts = split_post_lines(lines, line).where(F.col("posted_ms").isNotNull())
    return posts.groupBy(utc_hour_text(F.col("posted_ms")).alias("hour")).agg(F.count(F.lit(1)).alias("n"))


_FIELDS_SQL = """
WITH p AS (
  SELECT line, string_split(line, ';') AS parts FROM post_lines),
f AS (
  SELECT line, len(parts) AS n_fields, parts[4] AS text,
         CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+') THEN try_cast(parts[1] AS BIGINT) END AS ms
  FROM p)
"""

HOURLY_POST_COUNTS_SQL = _FIELDS_SQL + """
SELECT lpad(CAST(((ms % 86400000 + 86400000) % 86400000) // 3600000 AS VARCHAR), 2, '0') AS hour, count(*) AS n
FROM f WHERE ms IS NOT NULL GROUP BY 1
"""


def mean_post_length(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row: mean code-point length of the text field over lines with at least 4 fields (NULL if none)."""
    posts = split_post_lines(lines, line).where(F.col("n_fields") >= 4)
    return posts.agg(F.avg(F.length("text")).alias("avg_length"))


MEAN_POST_LENGTH_SQL = _FIELDS_SQL + "SELECT avg(length(text)) AS avg_length FROM f WHERE n_fields >= 4"


def post_length_by_hour(lines: DataFrame, line: str = "line") -> DataFrame:
    """Per UTC hour: posts with a valid time and a text field, and their mean text length."""
    posts = split_post_lines(lines, line).where(F.col("posted_ms").isNotNull() & (F.col("n_fields") >= 4))
    return posts.groupBy(utc_hour_text(F.col("posted_ms")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.avg(F.length("text")).alias("avg_length")
    )


POST_LENGTH_BY_HOUR_SQL = _FIELDS_SQL + """
SELECT lpad(CAST(((ms % 86400000 + 86400000) % 86400000) // 3600000 AS VARCHAR), 2, '0') AS hour,
       count(*) AS n_posts, avg(length(text)) AS avg_length
FROM f WHERE ms IS NOT NULL AND n_fields >= 4 GROUP BY 1
"""


def day_hour_post_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Posts per UTC calendar day and hour of day; times outside the years 1 to 9999 are left out."""
    posts = split_post_lines(lines, line).where(in_calendar(F.col("posted_ms")))
    ms = F.col("posted_ms")
    return posts.groupBy(utc_day(ms).alias("day"), utc_hour_text(ms).alias("hour")).agg(F.count(F.lit(1)).alias("n"))


DAY_HOUR_POST_COUNTS_SQL = _FIELDS_SQL + """
SELECT (DATE '1970-01-01' + CAST((ms - ((ms % 86400000 + 86400000) % 86400000)) // 86400000 AS INTEGER)) AS day,
       lpad(CAST(((ms % 86400000 + 86400000) % 86400000) // 3600000 AS VARCHAR), 2, '0') AS hour, count(*) AS n
FROM f WHERE ms IS NOT NULL GROUP BY 1, 2
"""


def post_language_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """Per language field: posts with a valid time and distinct user handles posting in it.

    Posts are counted per (language, user) first, so the distinct-user count needs no second pass.
    """
    posts = split_post_lines(lines, line).where(F.col("posted_ms").isNotNull() & (F.col("n_fields") >= 3))
    per_user = posts.groupBy("lang", "user").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("lang").agg(F.sum("n").alias("n_posts"), F.count("user").alias("n_users"))


POST_LANGUAGE_COUNTS_SQL = """
WITH p AS (SELECT string_split(line, ';') AS parts FROM post_lines),
f AS (SELECT parts, CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+') THEN try_cast(parts[1] AS BIGINT) END AS ms FROM p)
SELECT parts[3] AS lang, count(*) AS n_posts, count(DISTINCT parts[2]) AS n_users
FROM f WHERE ms IS NOT NULL AND len(parts) >= 3 GROUP BY 1
"""


def parse_post_lines(lines: DataFrame, line: str = "line") -> Checked:
    """Typed posts from valid lines; the rest go to the quarantine as ``line, reason``."""
    split = split_post_lines(lines, line)
    checked = split_checked(
        split,
        [("bad or missing time", F.col("posted_ms").isNotNull() & in_calendar(F.col("posted_ms"))), ("fewer than 4 fields", F.col("n_fields") >= 4)],
    )
    valid = checked.valid.select(
        "posted_ms",
        F.timestamp_millis(F.col("posted_ms")).alias("posted_at"),
        "user",
        "lang",
        "text",
    )
    return Checked(valid, checked.quarantine.select(F.col(line).alias("line"), "reason"))


PARSE_POST_LINES_SQL = """
WITH p AS (SELECT string_split(line, ';') AS parts FROM post_lines),
f AS (SELECT parts, CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+') THEN try_cast(parts[1] AS BIGINT) END AS ms FROM p)
SELECT ms AS posted_ms, make_timestamp(ms * 1000) AS posted_at, parts[2] AS user, parts[3] AS lang, parts[4] AS text
FROM f WHERE ms IS NOT NULL AND len(parts) >= 4
"""


def trending_post_words(lines: DataFrame, line: str = "line", min_len: int = 6, k: int = 10) -> DataFrame:
    """The ``k`` words of each UTC day that posts use more than the day before leads to expect.

    ``n_posts`` counts the day's posts that hold a word, in any case. ``expected`` is that number for the day
    before, scaled to the day's posts, and the score is ``(n_posts - expected) / sqrt(expected + 1)``, so a
    rare word needs more than one or two new posts to lead. Scores equal to six decimals count as ties, which
    go to the greater word. A day has no rows if there are no posts on the day before.
    """
    posts = parse_post_lines(lines, line).valid.select(utc_day(F.col("posted_ms")).alias("day"), "text")
    totals = posts.groupBy("day").agg(F.count(F.lit(1)).alias("posts"))
    before = totals.select(F.date_add("day", 1).alias("day"), F.col("posts").alias("posts_before"))
    growth = totals.join(before, "day").select("day", (F.col("posts") / F.col("posts_before")).alias("growth"))

    long_words = F.filter(words(F.col("text")), lambda w: F.length(w) >= min_len)
    used = posts.select("day", F.explode(F.array_distinct(F.transform(long_words, F.lower))).alias("word"))
    used = used.groupBy("day", "word").agg(F.count(F.lit(1)).alias("n_posts"))
    days = Window.partitionBy("word").orderBy("day")
    follows = F.lag("day").over(days) == F.date_sub("day", 1)
    used = used.withColumn("n_before", F.when(follows, F.lag("n_posts").over(days)).otherwise(0))

    scored = used.join(growth, "day").withColumn("expected", F.col("n_before") * F.col("growth"))
    scored = scored.withColumn("score", (F.col("n_posts") - F.col("expected")) / F.sqrt(F.col("expected") + 1)).where("score > 0")
    best = top_per_group(scored, "day", [F.round("score", 6).desc(), F.col("word").desc()], k)
    return best.select("day", "rank", "word", "n_posts", "expected", "score")


TRENDING_POST_WORDS_SQL = """
WITH p AS (SELECT string_split(line, ';') AS parts FROM post_lines),
f AS (SELECT parts[4] AS text, CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+') THEN try_cast(parts[1] AS BIGINT) END AS ms
      FROM p WHERE len(parts) >= 4),
v AS (SELECT row_number() OVER () AS id, make_timestamp(ms * 1000)::DATE AS day, text FROM f WHERE ms IS NOT NULL),
d AS (SELECT day, count(*) AS posts FROM v GROUP BY day),
t AS (SELECT id, day, unnest(regexp_extract_all(text, '[\\p{L}\\p{Nd}_]+')) AS tok FROM v),
w AS (SELECT day, lower(tok) AS word, count(DISTINCT id) AS n_posts FROM t WHERE length(tok) >= 6 GROUP BY ALL),
e AS (SELECT w.day, w.word, w.n_posts, coalesce(y.n_posts, 0) * d.posts / b.posts AS expected
      FROM w JOIN d ON d.day = w.day JOIN d b ON b.day = w.day - 1 LEFT JOIN w y ON y.word = w.word AND y.day = w.day - 1),
s AS (SELECT *, (n_posts - expected) / sqrt(expected + 1) AS score FROM e),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY round(score, 6) DESC, word DESC) AS rank FROM s WHERE score > 0)
SELECT day, rank, word, n_posts, expected, score FROM r WHERE rank <= 10
"""


def start_hourly_post_counts_stream(
    spark: SparkSession,
    folder: str,
    output: str,
    checkpoint: str,
    glob: str | None = None,
    fmt: str = "parquet",
    available_now: bool = False,
    interval: str | None = None,
    max_files: int | None = None,
) -> StreamingQuery:
    """Stream raw post lines from the files of ``folder`` and publish the full per-hour counts to ``output``.

    ``fmt`` is ``parquet`` for a table with a ``line`` column or ``text`` for plain line files. The
    checkpoint keeps both the file progress and the counts, so a restart never counts a line twice.
    """
    schema = "line string" if fmt == "parquet" else "value string"
    lines = read_folder_stream(spark, folder, schema, fmt=fmt, glob=glob, max_files_per_trigger=max_files)
    column = "line" if fmt == "parquet" else "value"
    return publish_snapshots(hourly_post_counts(lines, column), output, checkpoint, available_now=available_now, interval=interval)


SESSION_GAP_MS = 30 * 60 * 1000
SESSION_SCHEMA = "user string, first_ms bigint, last_ms bigint, n_posts bigint"


def merge_sessions(parts: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Join the parts of each user's sessions that are at most ``gap_ms`` apart.

    Parts may overlap and come in any order; merged sessions are parts again.
    """
    ordered = Window.partitionBy("user").orderBy("first_ms", "last_ms")
    pause = F.try_subtract(F.col("first_ms"), F.max("last_ms").over(ordered.rowsBetween(Window.unboundedPreceding, -1)))
    starts = parts.withColumn("starts", F.coalesce(pause > gap_ms, F.lit(True)).cast("int"))
    return starts.withColumn("session", F.sum("starts").over(ordered)).groupBy("user", "session").agg(
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"), F.sum("n_posts").alias("n_posts")).drop("session")


def user_posting_sessions(lines: DataFrame, line: str = "line", gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Each user's posts grouped into sessions, in which every post follows the one before by at most ``gap_ms``.

    Lines without a valid time or a user are skipped. Posts of the same stretch of ``gap_ms`` are put together
    inside each task first, so a very busy user costs one row per stretch rather than one per post.
    """
    posts = split_post_lines(lines, line).where("posted_ms IS NOT NULL AND user IS NOT NULL")
    stretch = F.try_subtract(F.col("posted_ms"), F.pmod("posted_ms", F.lit(gap_ms))).alias("stretch")
    parts = posts.groupBy("user", stretch).agg(
        F.min("posted_ms").alias("first_ms"), F.max("posted_ms").alias("last_ms"), F.count(F.lit(1)).alias("n_posts"))
    return merge_sessions(parts.drop("stretch"), gap_ms)


USER_POSTING_SESSIONS_SQL = """
WITH p AS (SELECT string_split(line, ';') AS parts FROM post_lines),
f AS (SELECT parts[2] AS user, CASE WHEN regexp_full_match(parts[1], '[+-]?[0-9]+') THEN try_cast(parts[1] AS BIGINT) END AS ms
      FROM p WHERE len(parts) >= 2),
g AS (SELECT user, ms, coalesce(ms::HUGEINT - lag(ms) OVER w > 1800000, true)::INT AS starts FROM f WHERE ms IS NOT NULL
      WINDOW w AS (PARTITION BY user ORDER BY ms)),
s AS (SELECT user, ms, sum(starts) OVER (PARTITION BY user ORDER BY ms) AS session FROM g)
SELECT user, min(ms) AS first_ms, max(ms) AS last_ms, count(*) AS n_posts FROM s GROUP BY user, session
"""


def start_posting_sessions(
    lines: DataFrame, output: str, checkpoint: str, line: str = "line", available_now: bool = False, interval: str | None = None
) -> StreamingQuery:
    """Keep the users' posting sessions up to date from a stream of post lines, late posts included.

    Each batch adds its own sessions to the table ``output`` once; a late post may so lengthen a session or join
    two when :func:`read_posting_sessions` puts the parts together.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        write_batch(user_posting_sessions(batch, line), output, batch_id)

    return handle_batches(lines, add, checkpoint, available_now, interval)


def read_posting_sessions(spark: SparkSession, output: str) -> DataFrame:
    return merge_sessions(read_batches(spark, output, SESSION_SCHEMA).drop("batch"))
