"""Relational operators: keyed lookups, grouped aggregates, arg-max and top-k per group.

All operators are lazy and keep the work inside Spark's optimiser:

- Grouped aggregates use built-in aggregate functions, so Spark combines partial results before the
  shuffle and a hot key costs one partial row per task, not one row per record.
- Ranking per group uses ``row_number`` with a ``<= k`` filter, which Spark plans as a group limit on
  both sides of the shuffle.
- Lookups first reduce the dimension to one row per key, so a fact row is never multiplied. Joins carry
  no hints: Spark broadcasts a side by its measured bytes and splits skewed partitions itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def one_row_per_key(dim: DataFrame, key: str, value: str, pick: str = "max") -> DataFrame:
    """Reduce a dimension to one row per key, choosing the greatest (or least) non-NULL value."""
    agg = F.max if pick == "max" else F.min
    return dim.groupBy(key).agg(agg(value).alias(value))


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    on: str,
    value: str,
    default: str | None = None,
    dim_key: str | None = None,
) -> DataFrame:
    """Attach ``dim.value`` to every fact row by key, with a default; never multiplies fact rows.

    Repeated keys in ``dim`` are resolved to the greatest non-NULL value. The fact keeps its columns
    and order of columns, with ``value`` appended.
    """
    dim_key = dim_key or on
    reduced = one_row_per_key(dim.select(F.col(dim_key).alias(on), F.col(value)), on, value)
    out = fact.join(reduced, on, "left").select(*fact.columns, value)
    if default is not None:
        out = out.withColumn(value, F.coalesce(F.col(value), F.lit(default)))
    return out


def exclude_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Drop rows whose ``column`` is one of ``values`` (placeholders such as ``n/a``); NULLs stay."""
    return df.where(~F.col(column).isin(list(values)) | F.col(column).isNull())


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "n", column: str | None = None) -> DataFrame:
    """Rows per key, or non-NULL values of ``column`` per key."""
    counted = F.count(F.lit(1)) if column is None else F.count(F.col(column))
    return df.groupBy(*_cols(keys)).agg(counted.alias(name))


def sum_by(df: DataFrame, keys: str | Sequence[str], value: str, name: str | None = None) -> DataFrame:
    """64-bit sum of ``value`` per key."""
    return df.groupBy(*_cols(keys)).agg(F.sum(F.col(value).cast("bigint")).alias(name or value))


def argmax_by(df: DataFrame, keys: str | Sequence[str], label: str, measure: str | Column, name: str | None = None) -> DataFrame:
    """Per key, the ``label`` of the row with the greatest ``measure``; ties go to the greatest label.

    Rows whose measure is NULL never win; a group where every measure is NULL gets a NULL label. The
    aggregate is ``max`` over a (measure, label) struct, which combines partially before the shuffle.
    """
    m = F.col(measure) if isinstance(measure, str) else measure
    best = F.max(F.when(m.isNotNull(), F.struct(m.alias("m"), F.col(label).alias("l"))))
    return df.groupBy(*_cols(keys)).agg(best.getField("l").alias(name or label))


def top_per_group(
    df: DataFrame,
    keys: str | Sequence[str],
    order_by: Sequence[Column],
    k: int = 1,
    rank: str | None = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in the given order, numbered 1..k in column ``rank``.

    ``order_by`` must be a total order (include a tie-break) for the result to be deterministic.
    """
    w = Window.partitionBy(*_cols(keys)).orderBy(*order_by)
    numbered = df.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= k)
    if rank is None:
        return numbered.drop("__rank")
    return numbered.withColumnRenamed("__rank", rank)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """Global top ``k`` rows; planned as a partial top-k per task and one small final merge."""
    return df.orderBy(*order_by).limit(k)


def mean_by(df: DataFrame, keys: str | Sequence[str], values: dict[str, Column]) -> DataFrame:
    """One or several means per key, each skipping its own NULLs; ``values`` maps output name to expression."""
    return df.groupBy(*_cols(keys)).agg(*[F.avg(expr).alias(name) for name, expr in values.items()])


def weighted_mean(value: Column, weight: Column) -> Column:
    """sum(value * weight) / sum(weight) over rows with a value, as an aggregate expression.

    A row whose value is NULL is skipped with its weight; the result is NULL when the weights sum to 0.
    """
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str]], how: str = "inner") -> DataFrame:
    """Join a fact to several dimensions on their keys; each key column appears once.

    Joins that share a key are adjacent in the order given, so Spark reuses one partitioning for them.
    """
    out = fact
    for dim, key in dims:
        out = out.join(dim, on=key, how=how)
    return out
