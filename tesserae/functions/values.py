"""Typed readings of text fields: integers, decimals, suffixed counts, dates and year prefixes.

Spark 4 runs in ANSI mode, where a bad ``cast`` throws; every reading here uses ``try_cast`` or a
pattern check first, so bad text becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BASE10_INT = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"
_SUFFIXED = r"^([0-9]+(?:\.[0-9]*)?|\.[0-9]+)([KM])$"


def to_long(text: Column) -> Column:
    """A base-10 integer as BIGINT, else NULL (also NULL when it overflows 64 bits)."""
    return F.when(text.rlike(BASE10_INT), text.try_cast("bigint"))


def to_decimal_number(text: Column) -> Column:
    """A plain decimal number such as ``4.5`` or ``3`` as DOUBLE, else NULL."""
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def to_count(text: Column) -> Column:
    """A count written as digits or with a K / M suffix (``17K``, ``2.3M``), rounded to BIGINT; else NULL."""
    number = F.regexp_extract(text, _SUFFIXED, 1).try_cast("decimal(38,6)")
    suffix = F.regexp_extract(text, _SUFFIXED, 2)
    scaled = F.when(suffix == "K", number * 1000).when(suffix == "M", number * 1000000)
    return (
        F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))
        .when(suffix != "", F.round(scaled, 0).try_cast("bigint"))
    )


def to_month_day_year(text: Column) -> Column:
    """A date written ``Mon DD, YYYY`` (``Mar 05, 2011``) as DATE, else NULL."""
    return F.try_to_date(text, "MMM dd, yyyy")


def to_iso_date(text: Column) -> Column:
    """A real calendar date written ``YYYY-MM-DD`` as DATE, else NULL (``0000-00-00``, day first, Feb 30...)."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def year_prefix(text: Column) -> Column:
    """The first four characters as the year when they are four ASCII digits, else NULL; the date is not parsed."""
    head = F.substring(text, 1, 4)
    return F.when(head.rlike(r"^[0-9]{4}$"), head)
