"""Whitened principal components of embeddings from exact integer sums.

Components of a vector are turned into whole steps, so that sums don't depend on the order in which tasks
finish. Covariances come from variances alone: the variance of the sum of two dimensions is both variances
plus twice the covariance. The squared, centred values of every dimension and of every sum of two are added
up exactly on the cluster; only the small matrix of totals is taken apart on the driver.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.llm.storage import saved
from tesserae.llm.vectors import matrix, usable
from tesserae.sources.files import read_table

STEPS = 256
BLOCK = 1024
LOW = 26


class Whitening(NamedTuple):
    """What the distinct vectors have in common: their number, sums per dimension, and leading components."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def whole_vectors(embeddings: DataFrame, steps: int = STEPS) -> DataFrame:
    """``vec_id, x`` with every component as its number of whole steps of ``1 / steps``, rounded down.

    Vectors that are null, empty, or hold null or non-finite components are left out, and so are vectors
    of another length than most.
    """
    x = F.transform("embedding", lambda c: F.floor(F.lit(steps) * c.cast("double")).cast("long"))
    kept = embeddings.where(usable("embedding")).select("vec_id", x.alias("x"))
    lengths = kept.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).limit(1)
    return kept.where(F.size("x") == lengths.select("length").scalar())


def _square_sums(z: np.ndarray) -> list[int]:
    """Exact sum of squares of each column of whole numbers below 2**50, added in two halves of their bits."""
    high, low = z >> LOW, z & ((1 << LOW) - 1)
    parts = [np.einsum("ij,ij->j", a, b).tolist() for a, b in ((high, high), (high, low), (low, low))]
    return [(hh << 2 * LOW) + (hl << LOW + 1) + ll for hh, hl, ll in zip(*parts)]


def _centred_squares(count: int, sums: np.ndarray):
    """Task that adds up the squares of ``count * x - sums``, for each dimension and each sum of two dimensions."""
    first, second = np.triu_indices(len(sums))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [0] * len(first)
        for batch in batches:
            values = matrix(batch.column("x"))
            for start in range(0, len(values), BLOCK):
                z = count * values[start:start + BLOCK] - sums
                squares: list[int] = []
                for i in range(len(sums)):
                    pairs = z[:, i:] + z[:, i:i + 1]
                    pairs[:, 0] = z[:, i]
                    squares += _square_sums(pairs)
                totals = [a + b for a, b in zip(totals, squares)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(first, pa.int32()), pa.array(second, pa.int32()),
             pa.array([decimal.Decimal(t) for t in totals], pa.decimal128(38, 0))], ["first", "second", "squares"])

    return task


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Leading principal components of the distinct vectors in ``x``; ``None`` if there are no vectors.

    Covariances are divided by the number of vectors. Directions without variance are no components, so
    there may be fewer than asked for.
    """
    sums = vectors.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s"), F.count("col").alias("n")).orderBy("pos").collect()
    if not sums:
        return None
    count, size = sums[0]["n"], len(sums)
    total = np.array([r["s"] for r in sums], dtype=np.int64)
    squares = vectors.select("x").mapInArrow(_centred_squares(count, total), "first int, second int, squares decimal(38,0)")
    found = {(r["first"], r["second"]): int(r["total"])
             for r in squares.groupBy("first", "second").agg(F.sum("squares").alias("total")).collect()}
    covariance = np.empty((size, size))
    for (i, j), value in found.items():
        exact = value if i == j else Fraction(value - found[i, i] - found[j, j], 2)
        covariance[i, j] = covariance[j, i] = float(Fraction(exact, count**3))
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > np.finfo(float).eps * size * variances.max()]
    return Whitening(count, total, directions[:, order], variances[order], float(np.trace(covariance)))


def _projections(model: Whitening):
    """Task that gives each vector its exact squared distance from the mean, times ``count`` squared, and its components."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                rows = batch.slice(start, BLOCK)
                z = model.count * matrix(rows.column("x")) - model.sums
                whitened = (z / model.count) @ model.components / np.sqrt(model.variances)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("vec_id"), pa.array([decimal.Decimal(s) for s in _square_sums(z.T)], pa.decimal128(38, 0)),
                     pa.array(list(whitened), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    return task


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened`` of every vector: uncorrelated components of variance 1 over the fitted vectors.

    ``deviation`` is the exact squared length of ``count * x - sums``.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "x").mapInArrow(_projections(model), f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = whitened.agg(*[F.covar_pop(F.get("whitened", i), F.get("whitened", j)) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for (i, j), value in zip(pairs, found))


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per usable vector and component, up to four, of the ``embeddings`` table.

    Repeated vectors count once in the fit and all get rows. ``deviation`` is null where it doesn't fit 64 bits.
    Vectors that are all alike have no component and so no rows.
    """
    vectors = saved(whole_vectors(read_table(spark, folder, "embeddings")), "whole-vectors")
    distinct = saved(vectors.select("x").distinct().withColumn("vec_id", F.lit(0)), "distinct-vectors")
    model = fit_whitening(distinct)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], WHITENED)
    error = identity_error(whiten(distinct, model), len(model.variances))
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    return whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("pos", "whitened")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        F.get(explained, F.col("pos")).alias("explained"), F.lit(error).alias("identity_error"))
