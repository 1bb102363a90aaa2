"""UTC calendar fields from epoch milliseconds, by integer arithmetic.

``hour(timestamp_millis(ms))`` follows the session time zone; these expressions do not, so results are
the same wherever the job runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def utc_hour(epoch_ms: Column) -> Column:
    """floor(ms / 3,600,000) mod 24 as an INT 0-23, also right for instants before 1970."""
    return (F.pmod(epoch_ms, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")


def utc_hour_text(epoch_ms: Column) -> Column:
    """The UTC hour of day as two-digit text ``"00"``-``"23"``."""
    return F.lpad(utc_hour(epoch_ms).cast("string"), 2, "0")


def utc_day(epoch_ms: Column) -> Column:
    """The UTC calendar date of an epoch-millisecond instant, null outside the years 1 to 9999."""
    held = F.when(in_calendar(epoch_ms), epoch_ms)
    days = ((held - F.pmod(held, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def in_calendar(epoch_ms: Column) -> Column:
    """Whether an epoch-millisecond instant lies in the years 1 to 9999, which dates and timestamps can hold."""
    return epoch_ms.between(-62_135_596_800_000, 253_402_300_799_999)
