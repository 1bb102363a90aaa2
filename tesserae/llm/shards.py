"""Shards of limited size by extendible hashing.

A directory maps the leading bits of a document's hash to a shard. A shard that would exceed the byte
limit is split on one more bit; all others stay as they are, so shards have hash prefixes of different
lengths. The bytes are summed once per directory entry, at a depth with several entries per shard, and
every shorter prefix is rolled up from those sums.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.llm.storage import saved
from tesserae.sources.files import read_table

SHARD_BYTES = 64 << 20
HASH_BITS = 64
#: Bits of the first directory beyond those that evenly filled shards would need, and of each extension.
SPARE_BITS = 6


def _prefix(depth: int | Column) -> Column:
    """The hash's first ``depth`` bits as text of 0 and 1, the form in which shards are named."""
    return F.substring("bits", F.lit(1), F.lit(depth) if isinstance(depth, int) else depth)


def shard_directory(sizes: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """``entry, shard, shard_bytes, shard_documents`` for rows of ``bits`` (64 of 0 and 1) and ``bytes``.

    ``entry`` is a hash prefix, and every row's bits start with exactly one entry. A shard exceeds the
    limit only if all its rows have the same hash, for then no bit can split it.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    above, below = 0, min(HASH_BITS, max(0, math.ceil(math.log2(max(1, total / limit)))) + SPARE_BITS)
    directory, rest = None, sizes
    while True:
        entries = rest.groupBy(_prefix(below).alias("entry")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("documents"))
        levels = entries.withColumn("depth", F.explode(F.sequence(F.lit(above), F.lit(below))))
        nodes = levels.groupBy(F.substring("entry", F.lit(1), F.col("depth")).alias("node")).agg(
            F.sum("bytes").alias("node_bytes"), F.sum("documents").alias("node_documents"))
        # The shortest prefix that fits is the shard; at the last bit there is nothing left to split on.
        fits = (F.col("node_bytes") <= limit) | (F.length("node") == HASH_BITS)
        placed = levels.select("entry", F.substring("entry", F.lit(1), F.col("depth")).alias("node")).join(nodes, "node").groupBy("entry").agg(
            F.min_by(F.when(fits, F.struct("node", "node_bytes", "node_documents")), F.when(fits, F.length("node"))).alias("shard"))
        placed = saved(placed, "shard-directory")
        done = placed.where("shard is not null").select(
            "entry", F.col("shard.node").alias("shard"), F.col("shard.node_bytes").alias("shard_bytes"),
            F.col("shard.node_documents").alias("shard_documents"))
        directory = done if directory is None else directory.unionByName(done)
        oversized = placed.where("shard is null").select(F.col("entry").alias("full"))
        if below == HASH_BITS or oversized.isEmpty():
            return directory
        rest = rest.join(oversized, _prefix(below) == F.col("full"), "left_semi")
        above, below = below + 1, min(HASH_BITS, below + SPARE_BITS)


def assign_shards(documents: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """``doc_id, bytes, shard, shard_bytes, shard_documents`` of every document, for texts in UTF-8.

    ``shard`` is a hash prefix such as ``0110``, and empty where all documents fit one shard. A null text
    has 0 bytes. Rows with the same ``doc_id`` share a shard. Only a document that is longer than the
    limit by itself, or one id on many rows, makes a shard exceed it. Other columns are ignored.
    """
    bits = F.lpad(F.bin(F.xxhash64("doc_id")), HASH_BITS, "0")
    sizes = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"), bits.alias("bits"))
    directory = shard_directory(sizes, limit)
    depths = sorted(row[0] for row in directory.select(F.length("entry")).distinct().collect())
    # A row's bits start with one entry only, so its prefixes of the few entry lengths meet it once.
    candidates = sizes.withColumn("entry", F.explode(F.array(*[_prefix(d) for d in depths] or [F.lit("")])))
    return candidates.join(directory, "entry").select("doc_id", "bytes", "shard", "shard_bytes", "shard_documents")


def write_shards(documents: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write the documents as Parquet, one folder ``shard=<prefix>`` with one file per shard; an existing path is an error.

    Documents without an id go to one shard together. A column named ``shard`` is replaced.
    """
    places = assign_shards(documents, limit).select(F.col("doc_id").alias("__id"), F.concat(F.lit("s"), "shard").alias("shard")).distinct()
    placed = documents.drop("shard").join(places, F.col("doc_id").eqNullSafe(F.col("__id"))).drop("__id")
    placed.repartition("shard").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, with at most 64 MiB of text in each."""
    return assign_shards(read_table(spark, folder, "documents"))
