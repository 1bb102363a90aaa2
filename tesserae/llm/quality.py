"""Document quality by a sparse ensemble of rules over text statistics.

Shallow trees are grown on the statistics of labelled documents. Every path in them is one rule, a
conjunction of thresholds. A lasso logistic regression keeps the few rules that matter, and those are
compiled into a plain column expression, so scoring a corpus runs no model code at all.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.llm.labelled import fold, labelled_texts
from tesserae.sources.files import read_table

#: A document is kept from this score on.
KEEP_FROM = 0.7
#: Labelled documents of either class to learn from.
PER_CLASS = 5000

def counts(text: Column) -> dict[str, Column]:
    """What is counted in a whole text; everything is 0 for an empty one."""
    def characters(one: str) -> Column:
        return F.length(text) - F.length(F.replace(text, F.lit(one), F.lit("")))

    return {
        "blanks": characters(" "),
        "lines": characters("\n"),
        "bars": characters("|"),
        "exclamations": characters("!"),
        "capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "digits": F.regexp_count(text, F.lit("[0-9]")),
        "symbol_runs": F.regexp_count(text, F.lit(r"([#$%&*<>^~=+_-])\1\1")),
        "repeats": F.regexp_count(text, F.lit(r"\s(\S++)(?=\s\1\s)")),
    }


def statistics(count: Column) -> dict[str, Column]:
    """Statistics from a struct of ``counts``, most of them per word.

    Word lengths are left out, as they would tell languages apart rather than good texts from bad ones.
    """
    words = count["blanks"] + count["lines"] + 1
    shares = {name: count[name] / words for name in ("bars", "exclamations", "capitals", "digits", "symbol_runs", "repeats", "lines")}
    totals = {f"all_{name}": count[name].cast("double") for name in ("bars", "symbol_runs", "repeats")}
    return {"words": F.log(words), **shares, **totals}


def _once(values: dict[str, Column], use: Callable[[Column], Column]) -> Column:
    """``use`` of a struct of ``values``, each computed once however often it is used.

    A filter on the result would otherwise be rewritten to count the text anew for every use.
    """
    named = F.struct(*[value.alias(name) for name, value in values.items()])
    return F.element_at(F.transform(F.array(named), use), 1)


def measured(text: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a struct of a text's statistics; a null text counts as empty."""
    return _once(counts(F.coalesce(text, F.lit(""))), lambda count: _once(statistics(count), use))


class Rule(NamedTuple):
    """All of ``conditions``, each a statistic's name, ``<=`` or ``>``, and a threshold."""

    conditions: tuple[tuple[str, str, float], ...]

    def column(self, statistic: Column) -> Column:
        tests = [statistic[name] <= value if sign == "<=" else statistic[name] > value for name, sign, value in self.conditions]
        return reduce(lambda a, b: a & b, tests).cast("double")


class RuleEnsemble(NamedTuple):
    """Weighted rules and an intercept on the logit scale."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, text: Column) -> Column:
        """Probability of label 1 for a text."""
        def total(statistic: Column) -> Column:
            return reduce(lambda a, b: a + b, [rule.column(statistic) * w for rule, w in self.weights.items()], F.lit(self.intercept))

        return 1 / (1 + F.exp(-measured(text, total)))


def tree_paths(description: str, names: list[str]) -> list[Rule]:
    """Every path from a root to an inner node or leaf of the trees that a model's description prints."""
    rules, path = {}, []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not found:
            continue
        depth = len(found[1])
        path = [*(step for step in path if step[0] < depth), (depth, (names[int(found[2])], found[3], float(found[4])))]
        rules[Rule(tuple(sorted({condition for _, condition in path})))] = None
    return list(rules)


def learn_rules(examples: DataFrame, trees: int = 12, depth: int = 3, lasso: float = 0.0005) -> RuleEnsemble:
    """Fit the ensemble to ``label, text``; with one class only, or no rows, the score is a constant."""
    names = list(statistics(F.col("count")))
    table = examples.select(
        F.col("label").cast("double").alias("label"),
        measured(F.col("text"), lambda s: F.array(*[s[name] for name in names])).alias("values"),
    )
    # All tasks read the texts and only the numbers meet in one; sorted rows make the same trees on every run.
    table = table.repartition(1).sortWithinPartitions("label", "values").cache()
    classes = [row["label"] for row in table.select("label").distinct().collect()]
    if len(classes) < 2:
        return RuleEnsemble({0.0: -10.0, 1.0: 10.0}.get(classes[0] if classes else 1.0, 10.0), {})
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=128, featureSubsetStrategy="0.6", seed=7).fit(
        table.select("label", array_to_vector("values").alias("features")))
    rules = tree_paths(forest.toDebugString, names)
    named = F.struct(*[F.col("values")[i].alias(name) for i, name in enumerate(names)])
    applied = table.select("label", named.alias("statistic")).select(
        "label", array_to_vector(F.array(*[rule.column(F.col("statistic")) for rule in rules])).alias("features"))
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=lasso, maxIter=30, standardization=False).fit(applied)
    table.unpersist()
    return RuleEnsemble(float(fitted.intercept), {r: float(w) for r, w in zip(rules, fitted.coefficients) if w})


def score_quality(documents: DataFrame, rules: RuleEnsemble, *keep: str) -> DataFrame:
    """``doc_id`` or the columns ``keep``, and the ``score`` of every document's whole text.

    A null text counts as empty, and repeated rows are scored once each.
    """
    return documents.select(*(keep or ("doc_id",)), rules.score(F.col("text")).alias("score"))


def quality_rules(documents: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """Rules learned from at most 5,000 labelled documents of either class; fold 2 of 4 is held out."""
    return learn_rules(labelled_texts(documents, labels, "quality", fold(4) != 2, PER_CLASS))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision for every document."""
    documents = read_table(spark, folder, "documents")
    scored = score_quality(documents, quality_rules(documents, read_table(spark, folder, "labels")))
    return scored.select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
