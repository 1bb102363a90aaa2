"""Allow or block web addresses: explicit rules first, a classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of the host and the path. It
learns from a small table of labelled addresses, so it carries over what blocked addresses have in
common to hosts that no rule names.
"""

from __future__ import annotations

import string
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.sources.files import read_table

NGRAM = 3
FEATURES = 1 << 14


class Rule(NamedTuple):
    """``verdict`` for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: tuple[Rule, ...]) -> Column:
    """Verdict and name of the longest rule that fits the columns ``host`` and ``path``, or null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.name).alias("rule"))).otherwise(found)
    return found


def ngrams(prefix: str, text: Column) -> Column:
    """Runs of three characters of ``text`` between end marks, each with ``prefix`` to tell hosts from paths."""
    marked = F.concat(F.lit("^"), text, F.lit("$"))
    places = F.sequence(F.lit(1), F.greatest(F.length(marked) - (NGRAM - 1), F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.lit(prefix), F.substring(marked, i, F.lit(NGRAM))))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every page by its ``url``.

    The longest rule that fits decides; ``rule`` is null where none does, and the classifier decides.
    ``labelled`` has ``url`` and ``verdict`` (allow or block) and is meant to be small; if it lacks one
    of the two verdicts, the other holds for every page without a rule, and ``allow`` if it is empty.
    Null urls and those without ``://`` have an empty host and path and are judged like any other.
    Repeated rows are judged once each; other columns are ignored.
    """
    parts = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    found = parts.withColumn("found", matching_rule(rules))
    known = {row["verdict"] for row in labelled.select("verdict").where(F.col("verdict").isin("allow", "block")).distinct().collect()}
    if len(known) < 2:
        guessed = found.withColumn("guess", F.lit(next(iter(known), "allow")))
    else:
        hashed = HashingTF(inputCol="ngrams", outputCol="features", numFeatures=FEATURES, binary=True)
        grams = F.concat(ngrams("h", F.col("host")), ngrams("p", F.col("path")))
        examples = labelled.select(
            host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), (F.col("verdict") == "block").cast("double").alias("label")
        ).withColumn("ngrams", grams)
        learned = LogisticRegression(regParam=0.01, maxIter=50).fit(hashed.transform(examples).select("features", "label").cache())
        guessed = learned.transform(hashed.transform(found.withColumn("ngrams", grams))).withColumn(
            "guess", F.when(F.col("prediction") == 1, "block").otherwise("allow"))
    return guessed.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", "guess").alias("verdict"))


def urls_with_rule(pages: DataFrame, rules: tuple[Rule, ...] = RULES, per_verdict: int = 2500) -> DataFrame:
    """A small labelled table: at most ``per_verdict`` distinct urls for either verdict of the rules.

    The urls with the smallest hashes are taken, so the table is the same on every run.
    """
    found = pages.select("url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    labelled = found.select("url", matching_rule(rules)["verdict"].alias("verdict")).where("verdict is not null").distinct()
    return reduce(DataFrame.unionByName, [
        labelled.where(F.col("verdict") == verdict).orderBy(F.xxhash64("url"), "url").limit(per_verdict) for verdict in ("allow", "block")
    ])


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page judged by the default rules; the classifier learns from urls that they decide."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, urls_with_rule(pages).cache())
