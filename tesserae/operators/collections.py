"""Operators over multi-valued columns: exploding delimited text and lists, multi-hot flags, vocabularies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tesserae.functions.lists import parse_list_literal, split_list_raw, trim_items
from tesserae.functions.text import fields


def explode_delimited(df: DataFrame, column: str, sep: str, name: str, outer: bool = False) -> DataFrame:
    """One row per piece of ``column`` split on every literal ``sep``; pieces are kept exactly, empty ones too."""
    gen = F.explode_outer if outer else F.explode
    return df.withColumn(name, gen(fields(F.col(column), sep)))


def list_items(cell: Column, mode: str = "parsed", trim: bool = True) -> Column:
    """Items of a list-literal cell: decoded (``parsed``) or split on every comma (``raw``)."""
    if mode == "parsed":
        items = parse_list_literal(cell)
    elif mode == "raw":
        items = split_list_raw(cell)
    else:
        raise ValueError(f"unknown list mode {mode!r}")
    return trim_items(items) if trim else items


def explode_list(df: DataFrame, column: str, name: str, mode: str = "parsed", trim: bool = True) -> DataFrame:
    """One row per item of a list-literal column; NULL, empty or unreadable lists give no rows."""
    return df.withColumn(name, F.explode(list_items(F.col(column), mode, trim)))


def multi_hot(df: DataFrame, column: str, vocabulary: Sequence[str]) -> DataFrame:
    """One 0/1 INT column per vocabulary entry, named after it, telling whether the array holds it.

    Matching is exact (case-sensitive). A NULL array gives NULL flags, an empty one gives 0.
    """
    return df.withColumns({tag: F.array_contains(F.col(column), tag).cast("int") for tag in vocabulary})


def tag_vocabulary(df: DataFrame, key: str, column: str, tag: str = "tag", name: str = "n_games") -> DataFrame:
    """Every distinct array element with the number of distinct ``key`` values whose arrays hold it."""
    pairs = df.select(F.col(key), F.explode(F.array_distinct(F.col(column))).alias(tag)).distinct()
    return pairs.groupBy(tag).agg(F.count(F.lit(1)).alias(name))
