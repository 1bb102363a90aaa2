"""Distinct counts over any range of days from one stored sketch per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketches are merged to blocks of 2, 4, ... 2 ** LEVELS days, so a year takes at most 18 of them instead of 365.
LEVELS = 9


def daily_sketches(df: DataFrame, day: str, value: str, precision: int = 12) -> DataFrame:
    """``day, sketch``: a HyperLogLog sketch of ``2 ** precision`` registers of each day's distinct values."""
    return df.groupBy(F.col(day).alias("day")).agg(F.hll_sketch_agg(value, precision).alias("sketch"))


def _pieces(first: str, last: str):
    """``(level, block)`` of the fewest aligned blocks of days that make up a range."""
    begin, end = F.unix_date(first), F.unix_date(last) + 1
    pieces = []
    for level in range(LEVELS):
        left, right = F.ceil(begin / 2**level), F.floor(end / 2**level)
        odd = F.pmod(left, F.lit(2)) == 1
        after = F.when(odd, left + 1).otherwise(left)
        for taken, block in ((odd & (left < right), left), ((F.pmod(right, F.lit(2)) == 1) & (after < right), right - 1)):
            pieces.append(F.when(taken, F.struct(F.lit(level).alias("level"), block.cast("long").alias("block"))))
    left, right = F.ceil(begin / 2**LEVELS), F.floor(end / 2**LEVELS)
    whole = F.when(left < right, F.sequence(left, right - 1)).otherwise(F.array().cast("array<bigint>"))
    return F.concat(F.array_compact(F.array(*pieces)), F.transform(whole, lambda b: F.struct(F.lit(LEVELS).alias("level"), b.alias("block"))))


def distinct_in_ranges(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimated distinct values in each range of days, ``first`` and ``last`` included, as ``first, last, n``.

    Only the daily ``sketches`` are read. Ranges without any sketch have no row.
    """
    blocks = sketches.select("sketch", F.unix_date("day").alias("number"), F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")).groupBy(
        "level", F.floor(F.col("number") / F.pow(F.lit(2), "level")).alias("block")).agg(F.hll_union_agg("sketch").alias("sketch"))
    pieces = ranges.select("first", "last").distinct().select("first", "last", F.inline(_pieces("first", "last")))
    return pieces.join(blocks, ["level", "block"]).groupBy("first", "last").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n"))
