"""Corpus operators: tokens, header values, inverted index and words common to every document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tesserae.functions.text import text_after, words
from tesserae.operators.relational import top_per_group

#: Pairs of neighbouring words in phrases that are sent to every task at most; they take a few MB.
SENT_PAIRS = 50_000


def tokenize(df: DataFrame, text: str = "text", min_len: int = 1, keep: tuple[str, ...] = ("doc",), name: str = "word") -> DataFrame:
    """One row per word token of ``text`` with at least ``min_len`` code points, then lower-cased.

    Length is measured before lower-casing; lower-casing is Unicode and locale-independent. NULL text
    gives no tokens. Columns in ``keep`` are carried along.
    """
    token = F.explode(words(F.col(text))).alias(name)
    out = df.select(*keep, token)
    if min_len > 1:
        out = out.where(F.length(name) >= min_len)
    return out.withColumn(name, F.lower(F.col(name)))


def extract_header(df: DataFrame, text: str = "text", marker: str = "Author:", name: str = "author", keep: tuple[str, ...] = ("doc",)) -> DataFrame:
    """Lines containing ``marker`` (case-sensitive, anywhere), reduced to the trimmed value after it.

    Empty values are dropped. Co-authors joined by " and " stay one value.
    """
    value = text_after(F.col(text), marker)
    return df.select(*keep, value.alias(name)).where(F.col(name).isNotNull() & (F.col(name) != ""))


def word_doc_counts(tokens: DataFrame, word: str = "word", doc: str = "doc", name: str = "n") -> DataFrame:
    """Occurrences of each word in each document (the bag of words)."""
    return tokens.groupBy(doc, word).agg(F.count(F.lit(1)).alias(name))


def inverted_index(tokens: DataFrame, word: str = "word", doc: str = "doc", with_docs: bool = True) -> DataFrame:
    """Per word: total occurrences, number of documents and, optionally, the sorted list of documents.

    Tokens are first counted per (word, document), which Spark combines before the shuffle; the second
    aggregate then sees one row per pair. The document list grows with the corpus, so jobs that only
    need counts pass ``with_docs=False``.
    """
    pairs = word_doc_counts(tokens, word, doc, "__n")
    aggs = [F.sum("__n").alias("total"), F.count(F.lit(1)).alias("n_docs")]
    if with_docs:
        aggs.append(F.sort_array(F.collect_list(doc)).alias("docs"))
    return pairs.groupBy(word).agg(*aggs)


def common_to_all(index: DataFrame, docs: DataFrame, doc: str = "doc") -> DataFrame:
    """Words of an inverted index that occur in every document of ``docs``.

    The document total is a scalar subquery computed once by Spark, so no count passes through Python.
    """
    total = docs.select(F.countDistinct(doc)).scalar()
    return index.where(F.col("n_docs") == total)


def lower_words(text: Column) -> Column:
    """The word tokens of a text, each lower-cased."""
    return F.transform(words(text), F.lower)


def phrase_mentions(df: DataFrame, phrases: DataFrame, text: str = "text", phrase: str = "phrase", doc: str = "doc") -> DataFrame:
    """How often each document mentions each phrase: ``phrase`` (its lower-cased words), ``doc`` and ``n``.

    A mention is a place in one row of ``df`` where all words of the phrase follow one another. Mentions may
    overlap, and repeated rows count each time. Phrases of fewer than two words are left out; phrases with the
    same words are one.

    Each phrase is looked up by its rarest pair of neighbouring words in an index of all pairs and their places;
    only texts with that pair are then compared with the whole phrase. Both lists may be of any size. Short lists
    of phrases are sent to all tasks, which saves shuffling the index; a small job first counts their pairs, and
    beyond ``SENT_PAIRS`` the index is shuffled.
    """
    def pairs(of: str) -> Column:
        second = F.slice(of, 2, F.greatest(F.size(of) - 1, F.lit(0)))
        joined = F.zip_with(of, second, lambda a, b: F.concat(a, F.lit(" "), b))
        return F.posexplode(F.filter(joined, lambda pair: pair.isNotNull())).alias("at", "pair")

    wanted = phrases.select(lower_words(F.col(phrase)).alias("sought")).where(F.size("sought") >= 2).distinct()
    rows = df.select(F.col(doc).alias("doc"), F.xxhash64(doc, text).alias("row"), lower_words(F.col(text)).alias("words"))
    index = rows.select("row", pairs("words"))
    parts = wanted.select("sought", pairs("sought")).withColumnRenamed("at", "offset")
    few = parts.limit(SENT_PAIRS + 1).count() <= SENT_PAIRS

    def places_of(some: DataFrame) -> DataFrame:
        return index.join(F.broadcast(some) if few else some, "pair")

    counts = places_of(parts.select("pair").distinct()).groupBy("pair").agg(F.count(F.lit(1)).alias("places"))
    rarest = top_per_group(parts.join(counts, "pair", "left"), "sought", [F.coalesce("places", F.lit(0)), F.col("offset")], rank=None)

    # Rows are known by a hash; comparing the words themselves makes up for rows that share one.
    found = places_of(rarest.where("places > 0")).select("row", "sought", (F.col("at") - F.col("offset") + 1).alias("start"))
    matches = rows.join(found.where("start > 0").distinct(), "row").where(F.slice("words", F.col("start"), F.size("sought")) == F.col("sought"))
    return matches.groupBy(F.array_join("sought", " ").alias("phrase"), "doc").agg(F.count(F.lit(1)).alias("n"))


def spelling_variants(values: DataFrame, text: str, per: int = 5) -> DataFrame:
    """Pairs of different texts that are alike but for one changed, missing or extra character in ``per``.

    Returns ``text, other, distance``: the smaller and the greater text, and the least number of such changes,
    ignoring case. Distance is at most the length of the longer text, divided by ``per`` and rounded down.

    The longer text is cut into one part more than the changes that it may have, so one part at least stands
    unchanged in the other text, not far from its place. Only texts with such a part in common are compared.
    """
    low = F.lower("value")
    known = values.select(F.col(text).alias("value")).dropna().distinct().select("value", low.alias("low"), F.length(low).alias("size"))

    def band(size: Column) -> Column:
        return F.floor(F.log2(F.greatest(size, F.lit(1))))

    def zone(start: Column) -> Column:
        return F.floor(start / F.ceil(F.pow(F.lit(2), F.col("band") + 1) / per))

    changes = F.floor(F.col("size") / per)
    cut = F.transform(F.sequence(F.lit(0), changes + 1), lambda i: F.floor(i * F.col("size") / (changes + 1)))
    parts = known.select("*", band(F.col("size")).alias("band"), cut.alias("cut"), F.explode(F.sequence(F.lit(1), changes + 1)).alias("part"))
    start, end = F.get("cut", F.col("part") - 1), F.get("cut", F.col("part"))
    longer = parts.select(
        "band", zone(start).alias("zone"), F.substring("low", start + 1, end - start).alias("piece"),
        F.struct("value", "low", "size", start.alias("start")).alias("a"))

    longest = F.floor(F.col("size") * per / (per - 1)) + 1
    shorter = (
        known.select("*", F.explode(F.array_distinct(F.array(band(F.col("size")), band(longest)))).alias("band"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("size"))).alias("start"))
        .select("*", F.explode(F.sequence(F.lit(1), F.least(F.lit(per), F.col("size") - F.col("start")))).alias("length")).where("length > 0 AND start + length <= size")
        .select("band", F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda near: zone(F.col("start")) + near)).alias("zone"),
                F.substring("low", F.col("start") + 1, F.col("length")).alias("piece"), F.struct("value", "low", "size", "start").alias("b")))

    allowed = F.floor(F.col("a.size") / per)
    alike = longer.join(shorter, ["band", "zone", "piece"]).where(
        (F.col("a.value") != F.col("b.value")) & (F.col("b.size") <= F.col("a.size")) & (F.col("a.size") - F.col("b.size") <= allowed)
        & (F.abs(F.col("a.start") - F.col("b.start")) <= allowed))
    pairs = alike.select(F.least("a.value", "b.value").alias("text"), F.greatest("a.value", "b.value").alias("other"), allowed.alias("allowed")).distinct()
    return pairs.withColumn("distance", F.levenshtein(F.lower("text"), F.lower("other"))).where("distance <= allowed").drop("allowed")
