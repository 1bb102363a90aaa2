"""Mixing documents to target shares of tokens by iterative proportional fitting.

Token weights of all (source, language, topic) cells are raked in turn until the totals per source, per
language and per topic meet their targets. A document is then drawn with the probability that turns its
cell's tokens into its cell's weight. The draw is a hash of the document's id, so it is repeatable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tesserae.llm.storage import saved
from tesserae.sources.files import read_table

#: Without given targets a category's share is its observed share to this power, so that small ones gain.
SMOOTHING = 0.9

#: Share of the mix that may be missing from cells with too few tokens.
SHORTFALL = 0.01

#: Topics by terms that mark them; the topic with most of them wins, and ``general`` has none.
TOPICS = {
    "legal": ("icensed", "opyright", "ights reserved", "arranty"),
    "contact": ("@", " (555) ", "ontact us"),
    "technical": ("http://", "https://", "password", "{", "="),
}

DIMENSIONS = ("source", "lang", "topic")


def occurrences(text: Column, term: str) -> Column:
    """How often ``term`` occurs in ``text``."""
    return (F.length(text) - F.length(F.replace(text, F.lit(term), F.lit("")))) / len(term)


def topic(text: Column) -> Column:
    """The topic whose terms occur most often in the text, ``general`` if none does."""
    counts = [
        F.struct(reduce(lambda a, b: a + b, [occurrences(text, term) for term in terms]).alias("n"), F.lit(name).alias("name"))
        for name, terms in TOPICS.items()
    ]
    best = F.array_max(F.array(*counts))
    return F.when(best["n"] > 0, best["name"]).otherwise("general")


def rake(cells: DataFrame, targets: dict[str, dict[str, float]], smoothing: float = SMOOTHING,
         tolerance: float = 1e-4, rounds: int = 60) -> DataFrame:
    """Add ``weight`` to cells of ``source, lang, topic, tokens`` so that its totals meet all targets.

    ``targets`` gives shares of tokens per dimension; a category that a given dimension doesn't name gets
    none, and its cells are left out. Fitting stops when every total is within ``tolerance`` of its share,
    or after ``rounds`` rounds if the targets contradict each other. All weights add up to about 1.
    """
    within = {d: Window.partitionBy(d) for d in DIMENSIONS}
    for dimension in DIMENSIONS:
        given = targets.get(dimension)
        if given:
            share = F.coalesce(F.create_map(*[F.lit(x) for pair in given.items() for x in pair])[F.col(dimension)], F.lit(0.0))
        else:
            share = F.pow(F.sum("tokens").over(within[dimension]), F.lit(smoothing))
        cells = cells.withColumn(f"{dimension}_share", share.cast("double"))
    wanted = reduce(lambda a, b: a & b, [F.col(f"{d}_share") > 0 for d in DIMENSIONS])
    cells = cells.where(wanted & (F.col("tokens") > 0))
    cells = saved(cells.withColumns({f"{d}_cells": F.count("*").over(within[d]) for d in DIMENSIONS}), "mixing-cells")
    # Each category counts once in its dimension's total, however many cells it has.
    totals = cells.agg(*[F.sum(F.col(f"{d}_share") / F.col(f"{d}_cells")).alias(d) for d in DIMENSIONS]).first()
    cells = cells.withColumns({f"{d}_share": F.col(f"{d}_share") / F.lit(totals[d] or 1.0) for d in DIMENSIONS})
    cells = cells.withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(0, rounds, 3):
        for dimension in DIMENSIONS * 3:
            total = F.sum("weight").over(within[dimension])
            cells = cells.withColumn("weight", F.col("weight") * F.col(f"{dimension}_share") / total)
        cells = saved(cells, "mixing-weights")
        off = [F.abs(F.sum("weight").over(within[d]) / F.col(f"{d}_share") - 1).alias(d) for d in DIMENSIONS]
        worst = cells.select(*off).agg(F.max(F.greatest(*DIMENSIONS))).first()[0]
        if worst is None or worst <= tolerance:
            break
    return cells.select(*DIMENSIONS, "tokens", "weight")


def mix_scale(cells: DataFrame, shortfall: float) -> float:
    """The factor that turns the ``rate`` of cells of ``weight, tokens`` into a probability, cut off at 1.

    It is the largest one, so that most is drawn, at which the cells whose tokens don't reach their weight
    lack a share of ``shortfall`` of the whole mix at most.
    """
    # Cells of nearly the same rate count together, so there are a few thousand rows at any number of cells.
    level = F.floor(F.log2("rate") * 64)
    rows = cells.groupBy(level.alias("level")).agg(
        F.sum("weight").alias("weight"), F.sum("tokens").alias("tokens"), F.max("rate").alias("rate")).orderBy(F.desc("rate")).collect()
    if not rows:
        return 1.0
    allowed, weight, tokens = shortfall * sum(row["weight"] for row in rows), 0.0, 0
    scale = 1 / rows[0]["rate"]
    if allowed <= 0:
        return scale
    for i, row in enumerate(rows):
        weight, tokens = weight + row["weight"], tokens + row["tokens"]
        # With all cells so far drawn whole, they lack weight - tokens / scale.
        most = tokens / (weight - allowed) if weight > allowed else float("inf")
        following = 1 / rows[i + 1]["rate"] if i + 1 < len(rows) else 1 / row["rate"]
        scale = max(scale, min(most, following))
        if most <= following:
            break
    return scale


def mix_documents(documents: DataFrame, targets: dict[str, dict[str, float]] | None = None,
                  smoothing: float = SMOOTHING, seed: int = 17, shortfall: float = SHORTFALL) -> DataFrame:
    """Draw documents so that the expected shares of tokens meet the targets for source, language and topic.

    Returns the drawn rows with their own columns and a struct ``mixing`` of ``source, lang, topic,
    tokens`` and ``probability``; an input column of that name is replaced. No document is repeated. Cells
    too small for their share are drawn whole, as long as no more than ``shortfall`` of the mix is missing
    for it, so that a tiny category doesn't decide how much is drawn of all others; with a ``shortfall`` of
    0 every target is met exactly, however little that leaves. Tokens are counted as
    blanks and line breaks plus one. A null source or language is a category of its own, named by an empty text. Documents without
    words carry no tokens and are not drawn. Rows with the same ``doc_id`` are drawn together.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.when(F.trim(text) != "", occurrences(text, " ") + occurrences(text, "\n") + 1).otherwise(0).cast("long")
    measured = documents.withColumn("mixing", F.struct(
        F.coalesce("source", F.lit("")).alias("source"), F.coalesce("lang", F.lit("")).alias("lang"),
        topic(text).alias("topic"), words.alias("tokens")))
    cells = measured.groupBy(*[F.col(f"mixing.{d}").alias(d) for d in DIMENSIONS]).agg(F.sum("mixing.tokens").alias("tokens"))
    weights = rake(cells, targets or {}, smoothing).withColumn("rate", F.col("weight") / F.col("tokens"))
    scale = mix_scale(weights, shortfall)
    rates = saved(weights.select(
        F.struct(*DIMENSIONS).alias("__cell"), F.least(F.lit(1.0), F.col("rate") * scale).alias("__probability")), "mixing-rates")
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) / float(1 << 52)
    cell = F.struct(*[F.col(f"mixing.{d}").alias(d) for d in DIMENSIONS])
    return (
        measured.join(rates, cell == F.col("__cell"))
        .where((draw < F.col("__probability")) & (F.col("mixing.tokens") > 0))
        .withColumn("mixing", F.col("mixing").withField("probability", F.col("__probability")))
        .select(*[c for c in documents.columns if c != "mixing"], "mixing")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn for a mix in which small sources, languages and topics gain a little."""
    drawn = mix_documents(read_table(spark, folder, "documents"))
    return drawn.select("doc_id", "mixing.*")
