"""Exact search for the vectors with the largest inner products, by ball trees.

The table is cut into shards of limited size, and the queries into blocks. For every shard and block a
task builds a ball tree over the shard and visits its nodes in the order of the largest inner product
that they could hold. A node is skipped for all queries whose k-th best score so far is higher. A first
search through one shard gives every query a score to start from, and all other shards share it.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesserae.llm.vectors import matrix, usable
from tesserae.sources.files import read_table

#: Rows of a shard and of a block of queries.
ROWS = 4096
LEAF = 64
#: Components are scaled by this and rounded down before they are multiplied.
SCALE = 256


class BallTree:
    """Points in nested balls. Node 0 is the root; ``spans`` holds each ball's part of ``order``."""

    def __init__(self, points: np.ndarray) -> None:
        self.order = np.arange(len(points))
        self.spans = [(0, len(points))]
        self.children: list[tuple[int, ...]] = []
        centres, radii = [], []
        for start, stop in self.spans:
            rows = points[self.order[start:stop]]
            centre = rows.mean(0)
            distance = np.sqrt(((rows - centre) ** 2).sum(1))
            centres.append(centre)
            radii.append(distance.max())
            if stop - start <= LEAF:
                self.children.append(())
                continue
            # Split at the median along the line from the farthest point to the one farthest from it.
            one = rows[distance.argmax()]
            other = rows[((rows - one) ** 2).sum(1).argmax()]
            half = (stop - start) // 2
            self.order[start:stop] = self.order[start:stop][np.argpartition(rows @ (other - one), half)]
            self.children.append((len(self.spans), len(self.spans) + 1))
            self.spans += [(start, start + half), (start + half, stop)]
        self.centres, self.radii = np.array(centres), np.array(radii)


def _best(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """Of hits ``(query, id, score)``, the ``k`` best per query, ties to the smaller id."""
    query, ids, score = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    first = np.searchsorted(query, query)
    keep = np.arange(len(query)) - first < k
    return query[keep], ids[keep], score[keep]


def search_shard(ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray,
                 k: int) -> tuple[np.ndarray, ...]:
    """``(query number, id, score)`` of every query's ``k`` best points that score ``least`` or more, itself left out.

    Points and queries hold whole numbers. Scores are exact as long as they fit 64-bit integers.
    """
    exact = float(np.abs(points).max(initial=0)) * float(np.abs(queries).max(initial=0)) * points.shape[1] < 2**53
    kind = np.float64 if exact else np.int64
    whole_points, whole_queries = points.astype(kind), queries.astype(kind)
    tree, lengths = BallTree(points), np.sqrt((queries**2).sum(1))
    kth, best = least.astype(np.float64), np.full((len(queries), k), -np.inf)
    none = np.empty(0, np.int64)
    hits, held = [(none, none, none)], 0

    def bounds(node: int, some: np.ndarray) -> np.ndarray:
        bound = queries[some] @ tree.centres[node] + lengths[some] * tree.radii[node]
        return bound + 1e-9 * np.abs(bound) + 1e-6

    everyone = np.arange(len(queries))
    first = bounds(0, everyone)
    heap = [(-first.max(initial=-np.inf), 0, everyone, first)]
    while heap:
        _, node, some, bound = heapq.heappop(heap)
        some = some[bound >= kth[some]]
        if not len(some):
            continue
        children = tree.children[node]
        for child in children:
            bound = bounds(child, some)
            heapq.heappush(heap, (-bound.max(), child, some, bound))
        if children:
            continue
        start, stop = tree.spans[node]
        rows = tree.order[start:stop]
        scores = whole_queries[some] @ whole_points[rows].T
        own = query_ids[some][:, None] == ids[rows]
        rated = np.where(own, -np.inf, scores)
        merged = np.concatenate([best[some], rated], axis=1)
        best[some] = np.partition(merged, merged.shape[1] - k, axis=1)[:, -k:]
        kth[some] = np.maximum(kth[some], best[some].min(1))
        q, p = np.nonzero(~own & (rated >= kth[some][:, None]))
        hits.append((some[q], ids[rows[p]], scores[q, p].astype(np.int64)))
        held += len(q)
        if held > 1_000_000:
            hits = [_best(hits, k)]
            held = len(hits[0][0])
    return _best(hits, k)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every query the ``k`` vectors with the largest inner product.

    Both tables have ``vec_id`` and ``embedding``. Every component x counts as floor(256 * x), so scores are
    whole numbers; ties go to the smaller ``vec_id``. A query is not compared with the vector of its own
    id, nor with vectors of another length. Fewer than ``k`` candidates are all returned. Vectors that are
    null, empty, or hold a null or non-finite component take no part; other columns are ignored. An id on
    several rows counts once, with the greatest of its vectors.
    """
    def valid(table: DataFrame, name: str, vector: str) -> DataFrame:
        rows = table.where(usable() & F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
        return rows.select(F.col("vec_id").alias(name), F.col("embedding").alias(vector), F.size("embedding").alias("size"))

    points, asked = valid(vectors, "vec_id", "embedding"), valid(queries, "query_id", "asked")
    shards, blocks = (max(1, -(-table.count() // ROWS)) for table in (points, asked))
    points = points.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))

    def search(key: tuple, candidates: pa.Table, block: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64)] * 3
        if candidates.num_rows and block.num_rows:
            rows, wanted = (
                np.floor(SCALE * matrix(c).astype(np.float64)) for c in (candidates.column("embedding"), block.column("asked")))
            query_ids = block.column("query_id").to_numpy()
            query, ids, score = search_shard(
                candidates.column("vec_id").to_numpy(), rows, query_ids, wanted, block.column("least").to_numpy(), k)
            found = [query_ids[query], ids, score]
        return pa.table(found, names=["query_id", "vec_id", "score"])

    def searched(some_points: DataFrame, some_queries: DataFrame, first: int, last: int) -> DataFrame:
        left = some_points.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        right = some_queries.withColumn("shard", F.explode(F.sequence(F.lit(first), F.lit(last))))
        keys = ("size", "shard", "block")
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")

    unknown = F.lit(float("-inf"))
    pilot = searched(points.where("shard = 0"), asked.withColumn("least", unknown), 0, 0)
    least = pilot.groupBy("query_id").agg(
        F.when(F.count("*") >= k, F.min("score").cast("double")).otherwise(unknown).alias("least"))
    started = asked.join(least, "query_id", "left").withColumn("least", F.coalesce("least", unknown))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        searched(points, started, 0, shards - 1).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def largest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, over the whole table, of every vector whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))
