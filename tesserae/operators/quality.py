"""Validation with a quarantine: split a table into usable rows and rejected rows with a reason."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Checked(NamedTuple):
    """Rows that passed every check, and the rejected rows with a ``reason`` column."""

    valid: DataFrame
    quarantine: DataFrame


def first_failure(checks: Sequence[tuple[str, Column]]) -> Column:
    """The reason of the first failing check, NULL when every check passes (a NULL check counts as a failure)."""
    reason = None
    for name, ok in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    return reason


def split_checked(df: DataFrame, checks: Sequence[tuple[str, Column]]) -> Checked:
    """Tag every row with its first failing check and split on it; both sides come from one lazy plan.

    Valid plus quarantined rows equal the input rows. Callers that write both sides should persist or
    write the tagged table once to avoid reading the input twice.
    """
    tagged = df.withColumn("reason", first_failure(checks))
    return Checked(tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull()))
