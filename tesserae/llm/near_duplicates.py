"""Classes of near-duplicate documents by weighted Jaccard similarity of their word shingles.

A document is the multiset of its runs of five words. Every shingle weighs its inverse document
frequency, so passages that many documents share count for little. Improved consistent weighted sampling
draws samples from each document such that two documents draw the same one with a probability equal to
their weighted similarity. Samples are joined to bands; documents that share a band are compared exactly.

Within a band each class of documents found so far is first compared with one pivot, so a group of
thousands of copies costs as many comparisons as it has documents. Documents that still share a band with
another class are then joined by their rarest shingles, which finds every similar pair left among them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.llm.storage import saved
from tesserae.llm.words import encode_words, text_slices
from tesserae.sources.files import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 12
BAND_SAMPLES = 4
#: Shingles in a smaller share of all documents than this weigh the same. It also bounds how many have a weight of their own.
RARE_SHARE = 0.01
#: Weights are rounded to so many levels, so a shingle carries its level in four bits.
LEVELS = 16
FILTER_BITS = 1 << 26
#: Samples that find near copies among documents read together.
COPY_SAMPLES = 6
#: Shingles of unsettled documents whose frequency is known when the rarest are chosen.
RANKED_SHINGLES = 1_000_000

_HASH_BITS = 44
_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEPS = [np.uint64(pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) | 1) for i in range(SHINGLE_WORDS)]


def level_weights() -> np.ndarray:
    """The weight of each level, from that of a shingle in all documents to that of a rare one."""
    return np.linspace(np.log(2), np.log(1 + 1 / RARE_SHARE), LEVELS)


def level(share: np.ndarray) -> np.ndarray:
    """The level nearest to the inverse document frequency ln(1 + 1 / share)."""
    weights = level_weights()
    wanted = np.log(1 + 1 / np.clip(share, RARE_SHARE, 1))
    return np.rint((wanted - weights[0]) / (weights[1] - weights[0])).astype(np.uint32)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _ODD
    return values ^ (values >> np.uint64(29))


class Shingles(NamedTuple):
    """Shingles of several texts, sorted by text and hash: ``ends`` per text, 44-bit ``hashes``, and which repetition each is."""

    ends: np.ndarray
    hashes: np.ndarray
    repetition: np.ndarray


def shingles(texts: pa.Array) -> Shingles:
    """Runs of five lower-cased words; a text of fewer words is one run, and one without words has none."""
    words = encode_words(pc.utf8_lower(pc.fill_null(texts, "")))
    real = np.array([bool(w) for w in words.vocabulary])[words.codes]
    starts = np.concatenate([[0], np.cumsum(real)])[words.starts]
    hashes = pd.util.hash_array(np.array(words.vocabulary, object), categorize=False)[words.codes[real]]
    counts = np.diff(starts)
    runs = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(runs)), runs)
    ends = np.cumsum(runs)
    place = starts[text] + np.arange(len(text)) - (ends - runs)[text]
    padded = np.concatenate([hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    run = np.zeros(len(text), np.uint64)
    for i, step in enumerate(_STEPS):
        run += np.where(place + i < starts[text + 1], padded[place + i], np.uint64(0)) * step
    keys = np.sort(text.astype(np.uint64) << np.uint64(_HASH_BITS) | _mixed(run) >> np.uint64(64 - _HASH_BITS))
    new = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    repetition = np.arange(len(keys)) - np.repeat(first, np.diff(np.append(first, len(keys))))
    return Shingles(ends, keys & np.uint64((1 << _HASH_BITS) - 1), repetition)


def without_copies(found: Shingles, similarity: float = SIMILARITY) -> np.ndarray:
    """Marks texts with words such that every other one is a near copy of a marked text, by plain similarity."""
    starts = np.concatenate([[0], found.ends[:-1]]).astype(np.int64)
    marked = found.ends > starts
    if not marked.any():
        return marked
    items = found.hashes + found.repetition.astype(np.uint64) * _ODD
    samples = np.zeros((COPY_SAMPLES, len(starts)), np.uint64)
    for i in range(COPY_SAMPLES):
        samples[i, marked] = np.minimum.reduceat(_mixed(items * _STEPS[i % SHINGLE_WORDS] + np.uint64(i)), starts[marked])
    for i in range(COPY_SAMPLES):
        # Another order each time, so that other texts become the ones to compare with.
        texts = np.random.default_rng(i).permutation(np.flatnonzero(marked))
        _, first, group = np.unique(samples[i, texts] * _ODD + samples[i - 1, texts], return_index=True, return_inverse=True)
        for text, pivot in zip(texts.tolist(), texts[first[group]].tolist()):
            if text != pivot:
                both = np.concatenate([items[starts[text]:found.ends[text]], items[starts[pivot]:found.ends[pivot]]])
                both.sort()
                shared = np.count_nonzero(both[1:] == both[:-1])
                marked[text] = shared < similarity * (len(both) - shared)
    return marked


def common_shingles(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and document shares of the shingles in at least ``RARE_SHARE`` of all documents.

    Near copies count as one document among those that a task reads together, so the text of a large
    group of copies stays as rare as that of a single document. Each task reports the shingles that are as
    common among the documents it has just read; rarer ones are left out there, so a share can be too low
    by ``RARE_SHARE`` at most. The result has no more entries than an average document has shingles, over
    ``RARE_SHARE``.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text", 4 << 20):
            found = shingles(rows.column("text"))
            counted = without_copies(found)
            once = np.repeat(counted, np.diff(found.ends, prepend=0)) & (found.repetition == 0)
            hashes, documents_with = np.unique(found.hashes[once], return_counts=True)
            often = documents_with >= max(2, RARE_SHARE * counted.sum())
            # The number of documents goes under -1, which is no hash.
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(hashes[often].astype(np.int64), -1)), pa.array(np.append(documents_with[often], counted.sum()))],
                names=["shingle", "documents"])

    totals = saved(documents.select("text").mapInArrow(report, "shingle long, documents long").groupBy("shingle").agg(
        F.sum("documents").alias("documents")), "shingle-counts")
    count = totals.where("shingle = -1").agg(F.sum("documents")).first()[0] or 0
    rows = totals.where((F.col("shingle") >= 0) & (F.col("documents") >= max(2, RARE_SHARE * count))).orderBy("shingle").toPandas()
    return rows["shingle"].to_numpy().astype(np.uint64), rows["documents"].to_numpy() / max(1, count)


def elements(found: Shingles, common: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """One 64-bit number per shingle and repetition, its weight's level in the last four bits."""
    own = np.full(len(found.hashes), LEVELS - 1, np.uint64)
    if len(common):
        # Most shingles are rare; a small table rules them out before the search.
        maybe = np.zeros(1 << 16, bool)
        maybe[common & np.uint64(0xFFFF)] = True
        some = np.flatnonzero(maybe[found.hashes & np.uint64(0xFFFF)])
        at = np.minimum(np.searchsorted(common, found.hashes[some]), len(common) - 1)
        hit = common[at] == found.hashes[some]
        own[some[hit]] = levels[at[hit]]
    return _mixed(found.hashes + found.repetition.astype(np.uint64) * _ODD) & ~np.uint64(LEVELS - 1) | own


def gamma_quantiles(count: int = 1 << 16) -> np.ndarray:
    """Evenly spaced quantiles of the gamma distribution with shape 2 and scale 1."""
    x = np.concatenate([[0], np.geomspace(1e-4, 40, 200_000)])
    return np.interp((np.arange(count) + 0.5) / count, 1 - (1 + x) * np.exp(-x), x)


def weighted_samples(items: np.ndarray, starts: np.ndarray, number: int) -> np.ndarray:
    """``number`` consistent weighted samples of each text, 32 bits each; ``starts`` are those of texts with items."""
    gamma = gamma_quantiles()
    scale, log_gamma = gamma.astype(np.float32), np.log(gamma).astype(np.float32)
    log_weight = np.log(level_weights()).astype(np.float32)[items & np.uint64(LEVELS - 1)]
    low = np.uint64(0xFFFF)
    samples = np.empty((len(starts), number), np.uint64)
    for i in range(number):
        # Three independent variates per item come from 16 bits each of one hash.
        drawn = _mixed(items + np.uint64((i + 1) * int(_STEPS[1]) % (1 << 64)))
        r = scale[drawn & low]
        shift = (drawn >> np.uint64(32) & low).astype(np.float32) / np.float32(65536)
        steps = np.floor(log_weight / r + shift)
        order = log_gamma[drawn >> np.uint64(16) & low] - r * (steps - shift + np.float32(1))
        bits = order.view(np.uint32)
        # As unsigned numbers the bits now sort like the floats, so one minimum finds value and item.
        bits = np.where(bits >> np.uint32(31), ~bits, bits | np.uint32(1 << 31))
        named = _mixed(items ^ steps.astype(np.int64).astype(np.uint64) * _ODD) >> np.uint64(32)
        samples[:, i] = np.minimum.reduceat(bits.astype(np.uint64) << np.uint64(32) | named, starts)
    return samples & np.uint64(0xFFFFFFFF)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """Per text, a key for each band and then one for each two neighbouring bands."""
    keys = np.zeros((len(samples), BANDS), np.uint64)
    for i in range(BAND_SAMPLES):
        keys = _mixed(keys * _STEPS[2] + samples[:, i::BAND_SAMPLES] + np.uint64(1))
    keys = _mixed(keys + np.arange(1, BANDS + 1, dtype=np.uint64) * _ODD)
    return np.concatenate([keys, _mixed(keys[:, ::2] * _STEPS[3] + keys[:, 1::2])], axis=1)


def signatures(documents: DataFrame, common: np.ndarray, levels: np.ndarray) -> DataFrame:
    """``doc_id, same, also, bands``; documents with equal shingles have equal ``same`` and ``also``, those without words null."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text", 1 << 20):
            found = shingles(rows.column("text"))
            items = elements(found, common, levels)
            starts = np.concatenate([[0], found.ends[:-1]])
            some = found.ends > starts
            same, also, bands = (np.zeros((rows.num_rows, *shape), np.uint64) for shape in ((), (), (BANDS + BANDS // 2,)))
            if some.any():
                first = starts[some]
                same[some] = np.add.reduceat(_mixed(items), first)
                also[some] = np.add.reduceat(_mixed(items * _STEPS[4]), first)
                bands[some] = band_keys(weighted_samples(items, first, BANDS * BAND_SAMPLES))
            keys = pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), bands.shape[1])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(same.view(np.int64), mask=~some), pa.array(also.view(np.int64), mask=~some),
                 keys.cast(pa.list_(pa.int64()))], names=["doc_id", "same", "also", "bands"])

    return documents.select("doc_id", "text").mapInArrow(sign, "doc_id long, same long, also long, bands array<long>")


def id_filter(ids: DataFrame) -> np.ndarray:
    """Marks the hashed ``doc_id`` of every row in a bitmap of fixed size, 8 MB, at any number of rows."""
    slot = _filter_slot() + 1  # The bitmap functions number bits from 1.
    parts = ids.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    marks = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.collect():
        bits = np.frombuffer(row["bits"], np.uint8)
        marks[(row["part"] - 1) * len(bits):row["part"] * len(bits)] = bits
    return marks


def _filter_slot() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))


def packed_items(documents: DataFrame, marks: np.ndarray, common: np.ndarray, levels: np.ndarray) -> DataFrame:
    """``id, items`` with the sorted elements, in 32 bits each, of every document whose id is marked.

    A few unmarked documents may come along with the same hash. No text is moved between tasks for this.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column("slot").to_numpy()
            wanted = batch.filter(pa.array((marks[slot >> 3] >> (slot & 7) & 1).astype(bool)))
            for rows in text_slices(iter([wanted]), "text"):
                found = shingles(rows.column("text"))
                items = elements(found, common, levels)
                short = ((items >> np.uint64(36) << np.uint64(4)) | (items & np.uint64(LEVELS - 1))).astype(np.uint32)
                values = [np.sort(part).tobytes() for part in np.split(short, found.ends[:-1])]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(values, pa.binary())], names=["id", "items"])

    return documents.select("doc_id", "text", _filter_slot().alias("slot")).mapInArrow(pack, "id long, items binary")


def verified(pairs: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """The ``one, other`` pairs whose weighted Jaccard similarity is ``similarity`` or more."""
    weights = level_weights()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                both = np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in (left, right)])
                both.sort(kind="stable")
                of_each = weights[both & np.uint32(LEVELS - 1)]
                shared = of_each[1:][both[1:] == both[:-1]].sum()
                alike.append(shared >= similarity * (of_each.sum() - shared) - 1e-9)
            yield batch.select(["one", "other"]).filter(pa.array(alike, pa.bool_()))

    left = items.select(F.col("id").alias("one"), F.col("items").alias("left"))
    right = items.select(F.col("id").alias("other"), F.col("items").alias("right"))
    return pairs.join(left, "one").join(right, "other").select("one", "other", "left", "right").mapInArrow(compare, "one long, other long")


def connected(links: DataFrame) -> DataFrame:
    """``id, label`` for every id in the ``one, other`` links, the label being the smallest id it is connected to."""
    both = saved(links.unionByName(links.select(F.col("other").alias("one"), F.col("one").alias("other"))).distinct(), "links")
    labels = both.groupBy(F.col("one").alias("id")).agg(F.least("id", F.min("other")).alias("label"))
    labels = saved(labels, "labels")
    while True:
        spread = both.join(labels.select(F.col("id").alias("other"), "label"), "other").groupBy(F.col("one").alias("id")).agg(F.min("label").alias("near"))
        nearer = labels.join(spread, "id").select("id", F.col("label").alias("before"), F.least("label", "near").alias("label"))
        # Taking over the label's own label halves long chains in every round.
        jump = nearer.select(F.col("id").alias("label"), F.col("label").alias("next"))
        after = saved(nearer.join(jump, "label", "left").select("id", "before", F.least("label", "next").alias("label")), "labels")
        labels = after.select("id", "label")
        if after.where("label != before").isEmpty():
            return labels


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id`` of every document; near duplicates share the class of their smallest ``doc_id``.

    Two documents are linked if their weighted similarity is ``similarity`` or more, and linked documents
    are in one class. Two documents with a similarity of 0.8 share a band with a probability of 0.998,
    more similar ones almost surely. Documents with the same shingles count as copies whatever their
    case and white space. Null and empty texts resemble nothing and stay alone. Other columns are
    ignored, and rows without ``doc_id`` left out.
    """
    documents = documents.where("doc_id is not null").select("doc_id", "text")
    common, shares = common_shingles(documents)
    levels = level(shares)
    signed = saved(signatures(documents, common, levels), "signatures")
    texts = saved(signed.where("same is not null").groupBy("same", "also").agg(
        F.min("doc_id").alias("id"), F.any_value("bands").alias("bands")), "distinct-texts")
    keys = texts.select("id", F.posexplode("bands").alias("place", "band"))
    shared = keys.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("band")
    keys = saved(keys.join(shared, "band"), "shared-bands")
    candidates = keys.select(F.col("id").alias("doc_id"))
    items = saved(packed_items(documents, id_filter(candidates), common, levels), "shingles")

    links, labels = None, None
    # Double bands first: they hold little but true copies, and what they join needs no further comparison.
    for some, pivot in ((F.col("place") >= BANDS, F.min), (F.col("place") < BANDS, F.min), (F.col("place") < BANDS, F.max)):
        pairs = saved(_pairs_with_pivot(keys.where(some), labels, pivot), "pairs")
        found = verified(pairs, items, similarity)
        links = saved(found if links is None else links.unionByName(found), "similar-pairs")
        labels = connected(links)
    pairs = saved(_remaining_pairs(keys.where(F.col("place") < BANDS), labels, items, similarity), "pairs")
    labels = connected(saved(links.unionByName(verified(pairs, items, similarity)), "similar-pairs"))
    classes = texts.select("id", "same", "also").join(labels, "id", "left").select("same", "also", F.coalesce("label", "id").alias("class_id"))
    return signed.select("doc_id", "same", "also").join(classes, ["same", "also"], "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def _pairs_with_pivot(keys: DataFrame, labels: DataFrame | None, pivot) -> DataFrame:
    """Per band, one document of each class so far with the band's pivot, as distinct ``one, other`` pairs."""
    if labels is None:
        members = keys.select("band", "id", F.col("id").alias("label"))
    else:
        named = keys.join(labels, "id", "left").select("band", "id", F.coalesce("label", "id").alias("label"))
        members = named.groupBy("band", "label").agg(F.min("id").alias("id"))
    pivots = members.groupBy("band").agg(pivot("id").alias("pivot"))
    pairs = members.join(pivots, "band").where("id != pivot")
    return pairs.select(F.least("id", "pivot").alias("one"), F.greatest("id", "pivot").alias("other")).distinct()


def _unsettled(keys: DataFrame, labels: DataFrame) -> DataFrame:
    """``id, label`` of the documents that share a band with several others, one of them of another class."""
    named = keys.join(labels, "id", "left").select("band", "id", F.coalesce("label", "id").alias("label"))
    # Two documents alone in a band have been compared already.
    mixed = named.groupBy("band").agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high"))
    return named.join(mixed.where("n > 2 and low < high").select("band"), "band").select("id", "label").distinct()


def _remaining_pairs(keys: DataFrame, labels: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """Pairs of different classes that may be similar, as distinct ``one, other``, among documents that share a band.

    In any common order of shingles, two similar documents share one of those that come first: the lighter
    document among its first ones up to a weight of (1 - s) / (1 + s), the other up to 1 - s. With the
    rarest first, documents that have only a long template in common don't meet. Nor do those of which one has
    so many shingles of its own, found in no other document, that the rest can't make up the similarity. The first
    shingle that two documents share has all others after it in both, so what comes from there on must suffice too.
    """
    unsettled = saved(_with_own_weight(saved(items.join(_unsettled(keys, labels), "id"), "unsettled")), "unsettled")
    ranked, ranks = _frequent_items(unsettled)
    weights = level_weights()

    def first_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, sizes, leading, totals, common = [], [], [], [], []
            alone = batch.column("own_weight").to_numpy()
            for value, own_weight in zip(batch.column("items"), alone):
                own = np.frombuffer(value.as_buffer(), np.uint32)
                rank = np.zeros(len(own), np.int64)
                if len(ranked):
                    at = np.minimum(np.searchsorted(ranked, own), len(ranked) - 1)
                    rank = np.where(ranked[at] == own, ranks[at], 0)
                own = own[np.lexsort((own, rank))]
                after = np.cumsum(weights[own & np.uint32(LEVELS - 1)][::-1])[::-1]
                # The weight from an item on, itself included; the first item is always among those chosen.
                total = after[0] if len(own) else 0.0
                size = np.count_nonzero(after >= similarity * total - 1e-6)
                chosen.append(own[:size])
                sizes.append(size)
                leading.append(np.arange(size) < np.count_nonzero(after >= 2 * similarity / (1 + similarity) * total - 1e-6))
                totals.append(total)
                common.append(np.minimum(after[:size], total - own_weight))
            if sum(sizes):
                row = pa.array(np.repeat(np.arange(len(sizes)), sizes))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(chosen).astype(np.int64)), batch.column("id").take(row), batch.column("label").take(row),
                     pa.array(np.array(totals)).take(row), pa.array(np.concatenate(common)), pa.array(np.concatenate(leading))],
                    names=["item", "id", "label", "weight", "common", "leads"])

    found = unsettled.select("id", "label", "items", "own_weight").mapInArrow(
        first_items, "item long, id long, label long, weight double, common double, leads boolean")
    # Members of a class go together, so that a large one isn't paired with itself one by one.
    part = F.pmod(F.xxhash64("id"), F.lit(1 + unsettled.count() // 1000))
    found = saved(found.groupBy("item", "label", part.alias("part")).agg(
        F.collect_list(F.struct("id", "weight", "common", "leads")).alias("members"),
        F.min("weight").alias("lightest"), F.max("weight").alias("heaviest"), F.max("common").alias("most"),
        F.min(F.when(F.col("leads"), F.col("weight"))).alias("light"), F.max(F.when(F.col("leads"), F.col("common"))).alias("light_most")), "first-shingles")
    several = found.groupBy("item").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("item")
    found = found.join(several, "item")
    lighter = found.where("light is not null").select(
        "item", F.col("label").alias("class"), F.filter("members", lambda m: m["leads"]).alias("leaders"), "light", "light_most")

    def enough(common: Column, other_common: Column, weight: Column, other_weight: Column) -> Column:
        return F.least(common, other_common) * (1 + similarity) >= similarity * (weight + other_weight) - 1e-6

    # Groups of which no two members can match are ruled out as a whole.
    may_meet = (F.col("heaviest") >= F.col("light") - 1e-6) & enough(F.col("most"), F.col("light_most"), F.col("lightest"), F.col("light"))
    met = lighter.join(found.drop("light", "light_most"), "item").where(may_meet & (F.col("class") != F.col("label"))).select(
        F.explode("leaders").alias("light"), "members")
    fits = F.filter("members", lambda m: (m["weight"] >= F.col("light.weight") - 1e-6) & enough(
        m["common"], F.col("light.common"), m["weight"], F.col("light.weight")))
    pairs = met.select(F.col("light.id").alias("id"), F.explode(fits).alias("heavy")).select("id", F.col("heavy.id").alias("with"))
    return pairs.select(F.least("id", "with").alias("one"), F.greatest("id", "with").alias("other")).distinct()


def _with_own_weight(documents: DataFrame) -> DataFrame:
    """Add ``own_weight``, the summed weight of the items that no other of these documents has."""
    weights = level_weights()

    def each_item(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch.column("items")).to_numpy(zero_copy_only=False) // 4
            own = np.frombuffer(b"".join(batch.column("items").to_pylist()), np.uint32)
            yield pa.RecordBatch.from_arrays([pa.array(own.astype(np.int32)), batch.column("id").take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))], names=["item", "id"])

    once = documents.select("items", "id").mapInArrow(each_item, "item int, id long").groupBy("item").agg(
        F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1")
    weight = F.get(F.array(*map(F.lit, weights.tolist())), F.col("item").bitwiseAND(LEVELS - 1))
    return documents.join(once.groupBy("id").agg(F.sum(weight).alias("own_weight")), "id", "left").fillna(0.0, ["own_weight"])


def _frequent_items(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent elements of ``items``, sorted, and in how many documents each is; rare ones may be missing."""
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.frombuffer(value.as_buffer(), np.uint32) for value in batch.column("items")]
            names, number = np.unique(np.concatenate(own or [np.zeros(0, np.uint32)]), return_counts=True)
            often = number > 2
            yield pa.RecordBatch.from_arrays([pa.array(names[often].astype(np.int64)), pa.array(number[often])], names=["item", "n"])

    counted = documents.select("items").mapInArrow(report, "item long, n long").groupBy("item").agg(F.sum("n").alias("n"))
    rows = counted.orderBy(F.desc("n"), "item").limit(RANKED_SHINGLES).toPandas().sort_values("item")
    return rows["item"].to_numpy().astype(np.uint32), rows["n"].to_numpy().astype(np.int64)


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
