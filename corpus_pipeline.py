"""From a raw document table to packed training sequences, in five stages.

Low-quality documents go first, then toxic ones, then all but one document of each near-duplicate class.
The rest is mixed to balanced shares of tokens and packed into sequences. Every stage writes its result
as Parquet, and the next one reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.llm.mixing import mix_documents
from tesserae.llm.near_duplicates import near_duplicate_classes
from tesserae.llm.packing import pack_documents
from tesserae.llm.quality import KEEP_FROM, quality_rules, score_quality
from tesserae.llm.storage import saved
from tesserae.llm.toxicity import score_toxicity, toxicity_model
from tesserae.sources.files import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is high enough; the rules are learned from labelled documents."""
    rules = quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, rules, *COLUMNS).where(F.col("score") >= KEEP_FROM).select(*COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below one half; it learns from the labelled ones among them."""
    model = toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model, *COLUMNS).where(F.col("score") < 0.5).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate class."""
    classes = near_duplicate_classes(docs)
    return docs.join(classes.where("doc_id != class_id").select("doc_id"), "doc_id", "left_anti").select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that small sources, languages and topics gain a little."""
    return mix_documents(docs).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents placed in sequences of 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder that also holds ``labels``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
