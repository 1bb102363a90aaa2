"""Approximate nearest neighbours by inner product: a neighbour graph from NN-descent, searched greedily.

The graph starts from vectors that share a cell of random hyperplanes. Each round then joins every
vector's neighbours with each other, since neighbours of a neighbour are likely neighbours, and keeps the
best. A search starts at the query's place in the graph and keeps moving to the best vectors it can see.
For building and searching, vectors travel as 8-bit components; the final scores use the originals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesserae.llm.storage import saved
from tesserae.llm.vectors import usable, whole_groups
from tesserae.sources.files import read_table

#: Neighbours of each vector in the graph.
DEGREE = 32
#: Rows of a cell, on average, the number of random partitions into cells, and neighbours kept from each.
CELL_ROWS = 5000
PARTITIONS = 9
FROM_CELL = 12
#: Vectors with a common neighbour that are compared with each other.
TOGETHER = 256
#: Neighbours that a vector may get from one of the places where its neighbours meet.
FROM_HUB = 8
#: Joining ends when fewer than this share of the graph's links are new, or after so many rounds.
STILL = 0.05
ROUNDS = 12
#: Moves of a search, and the number of places it expands at a time.
MOVES = 2
EXPAND = 16

EDGES = "id long, neighbour long, score float"


def compact(vectors: DataFrame) -> DataFrame:
    """``id, vector`` with 8-bit components after a 32-bit scale, from ``vec_id, embedding``."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vector in batch.column("embedding"):
                values = np.array(vector.as_py(), np.float64)
                scale = np.abs(values).max() / 127
                rows.append(np.float32(scale).tobytes() + np.rint(values / scale).astype(np.int8).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(rows, pa.binary())], names=["id", "vector"])

    return vectors.select("vec_id", "embedding").mapInArrow(convert, "id long, vector binary")


def unpacked(column: pa.Array) -> np.ndarray:
    """The rows of a column of compact vectors of one length."""
    raw = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)
    scale = np.ascontiguousarray(raw[:, :4]).view(np.float32)
    return raw[:, 4:].view(np.int8).astype(np.float32) * scale


def _met(members: DataFrame, vectors: DataFrame, best: int, together: int, seed: int) -> DataFrame:
    """Compare the vectors that are members of one group and return each one's ``best`` others above its ``least``.

    ``members`` has ``hub, id`` and ``vectors`` has ``id, vector, least``. A hub with more than ``together``
    members is dealt at random into groups of that size, so a popular one is shared by many tasks; other
    members meet under another ``seed``.
    """
    crowds = members.groupBy("hub").count().where(F.col("count") > together).select("hub", F.ceil(F.col("count") / together).alias("parts"))
    part = F.coalesce(F.pmod(F.xxhash64("id", F.lit(seed)), "parts"), F.lit(0))
    placed = members.join(crowds, "hub", "left").select("id", F.xxhash64("hub", part).alias("group"))
    rows = placed.join(vectors, "id").select("group", "id", "vector", "least").repartition("group").sortWithinPartitions("group")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "group"):
            groups, ids, least = (batch.column(c).to_numpy() for c in ("group", "id", "least"))
            vectors = unpacked(batch.column("vector"))
            starts = np.flatnonzero(np.diff(groups, prepend=~groups[0]))
            found = []
            for low, high in zip(starts.tolist(), [*starts[1:].tolist(), len(groups)]):
                own, those, keep = ids[low:high], vectors[low:high], min(best, high - low)
                for first in range(0, high - low, 1024):
                    some = slice(first, first + 1024)
                    scores = those[some] @ those.T
                    scores[own[some, None] == own] = -np.inf
                    picked = np.argpartition(scores, len(own) - keep, axis=1)[:, -keep:]
                    top = np.take_along_axis(scores, picked, 1)
                    i, j = np.nonzero(top > least[low:high][some, None])
                    found.append((own[some][i], own[picked[i, j]], top[i, j]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["id", "neighbour", "score"])

    return rows.mapInArrow(compare, EDGES)


def _best_edges(edges: DataFrame, degree: int) -> DataFrame:
    """Each id's ``degree`` best distinct neighbours; equal scores are told apart by a hash, so none attracts everyone."""
    order = Window.partitionBy("id").orderBy(F.desc("score"), F.hash("id", "neighbour"), "neighbour")
    best = edges.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= degree)
    others = [F.max(c).alias(c) for c in edges.columns if c not in ("id", "neighbour")]
    return best.groupBy("id", "neighbour").agg(*others)


def neighbour_graph(vectors: DataFrame, count: int, dimensions: int, degree: int = DEGREE, rounds: int = ROUNDS, seed: int = 5) -> DataFrame:
    """``id, neighbour, score`` for ``id, vector`` rows of compact vectors.

    The first neighbours come from random cells of about ``CELL_ROWS`` vectors at any number of rows. Smaller
    cells do where vectors form clusters; where they point everywhere alike, the rounds that follow need a
    good start to find most neighbours.
    """
    bits = max(0, round(math.log2(max(1, count / CELL_ROWS))))
    planes = np.random.default_rng(seed).standard_normal((PARTITIONS, bits, dimensions)).astype(np.float32)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = unpacked(batch.column("vector"))
            for number, normals in enumerate(planes):
                cell = ((rows @ normals.T > 0) @ (1 << np.arange(bits))).astype(np.int64) * PARTITIONS + number
                yield pa.RecordBatch.from_arrays([pa.array(cell), batch.column("id")], names=["hub", "id"])

    anything = vectors.withColumn("least", F.lit(float("-inf")).cast("float"))
    edges = _met(vectors.mapInArrow(cells, "hub long, id long"), anything, FROM_CELL, 2 * CELL_ROWS, seed)
    graph = saved(_best_edges(edges, degree), "neighbour-graph").withColumn("old", F.lit(True))
    for number in range(rounds):
        least = graph.groupBy("id").agg(F.when(F.count("*") >= degree, F.min("score")).otherwise(float("-inf")).cast("float").alias("least"))
        members = graph.select(F.col("id").alias("hub"), F.col("neighbour").alias("id")).unionByName(
            graph.select(F.col("neighbour").alias("hub"), "id"))
        found = _met(members, vectors.join(least, "id"), FROM_HUB, TOGETHER, number).withColumn("old", F.lit(False))
        graph = saved(_best_edges(found.unionByName(graph.select("id", "neighbour", "score", F.lit(True).alias("old"))), degree), "neighbour-graph")
        if (graph.agg(F.avg(F.when(graph["old"], 0.0).otherwise(1.0))).first()[0] or 0.0) < STILL:
            break
    return graph.select("id", "neighbour", "score")


def _scored(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """``query, id, score`` of pairs of a query and an id, both among the compact vectors."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                products = np.einsum("ij,ij->i", unpacked(batch.column("asked")), unpacked(batch.column("vector")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("query"), batch.column("id"), pa.array(products)], names=["query", "id", "score"])

    asked = vectors.select(F.col("id").alias("query"), F.col("vector").alias("asked"))
    return pairs.join(vectors, "id").join(asked, "query").select("query", "id", "asked", "vector").mapInArrow(
        score, "query long, id long, score float")


def search_graph(graph: DataFrame, vectors: DataFrame, queries: DataFrame, keep: int, moves: int = MOVES) -> DataFrame:
    """``query, id, score`` of the ``keep`` best vectors that a greedy search finds for each ``query``.

    Every query is the id of a vector in the graph, and its search starts with that vector's neighbours.
    A move looks at all neighbours of the best vectors found that have not been looked at yet.
    """
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    links = graph.select("id", F.col("neighbour").alias("next"))
    pool = queries.join(graph, F.col("query") == F.col("id")).select(
        "query", F.col("neighbour").alias("id"), "score", F.lit(False).alias("expanded"))
    for _ in range(moves):
        waiting = pool.where("not expanded").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= EXPAND)
        pool = saved(pool.join(waiting.select("query", "id", F.lit(True).alias("now")), ["query", "id"], "left").select(
            "query", "id", "score", F.col("expanded").alias("before"), (F.col("expanded") | F.col("now").isNotNull()).alias("expanded")),
            "search-pool")
        reached = pool.where("expanded and not before").select("query", "id").join(links, "id").select("query", F.col("next").alias("id")).distinct()
        new = reached.where("id != query").join(pool, ["query", "id"], "left_anti")
        found = pool.drop("before").unionByName(_scored(new, vectors).withColumn("expanded", F.lit(False)))
        pool = saved(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep).drop("rank"), "search-pool")
    return pool.select("query", "id", "score")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query, by inner product.

    ``vectors`` has unique ``vec_id`` and ``embedding``; ``queries`` has the ``vec_id`` of some of them. The
    score is the inner product of the original vectors in double precision, ties go to the smaller id, and
    a query is not its own neighbour. Vectors that are null, empty, all zero, or hold a null or non-finite
    component take no part, nor do those of another length than the most common one.
    """
    there = vectors.where(usable() & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
    sizes = there.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    there = there.where(F.size("embedding") == sizes["size"]).dropDuplicates(["vec_id"])
    small = saved(compact(there), "compact-vectors")
    graph = neighbour_graph(small, sizes["count"], sizes["size"])
    asked = queries.select(F.col("vec_id").alias("query")).distinct()
    found = search_graph(graph, small, asked, keep=max(2 * k, DEGREE)).select(F.col("query").alias("query_id"), F.col("id").alias("vec_id"))
    originals = there.select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("embedding"))
    both = found.join(originals, "vec_id").join(
        originals.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("asked")), "query_id")
    product = F.aggregate(F.zip_with("asked", "embedding", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        both.select("query_id", "vec_id", product.alias("score")).withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found, over the whole table, for every vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
