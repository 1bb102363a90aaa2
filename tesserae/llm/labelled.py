"""Bounded samples of labelled documents to train classifiers on."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """A stable fold number of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, train_on: Column, per_class: int) -> DataFrame:
    """``doc_id, label, text`` of at most ``per_class`` labelled documents of either class.

    The rows with the smallest hash of their id are taken, so the sample is the same on every run.
    ``train_on`` says which label rows may be used. Labels other than 0 and 1 are left out; a document
    labelled twice counts once, as the higher label.
    """
    known = (
        labels.where(F.col(label).isin(0, 1) & train_on)
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    )
    chosen = reduce(DataFrame.unionByName, [
        known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)
    ])
    # At most 2 * per_class small rows, so a broadcast is always safe.
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
