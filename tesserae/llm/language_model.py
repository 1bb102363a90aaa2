"""Log-probabilities of whole texts under a smoothed word-pair model of the corpus itself.

Words are known by 64-bit hashes. A pair of a word and the one before it belongs to one cell of a square grid,
by the hashes of both, so that the pairs of a very common word are spread over a row and a column of cells.
Each cell counts its pairs in the texts to learn from, stores the pairs' probabilities in a compact trie, and
looks up all pairs of all texts there. Tables of word counts grow with the corpus and are never held whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.llm.elias_fano import BLOCK, EliasFano, mapped, mapped_zeros
from tesserae.llm.labelled import fold
from tesserae.llm.storage import saved
from tesserae.sources.files import read_table

#: Text bytes per cell, bytes hashed at once, and tokens whose repeated pairs are merged before the shuffle.
CELL_BYTES = 32 << 20
WINDOW = 1 << 20
SLICE_TOKENS = 1_500_000
#: Share of a pair's own frequency in its probability, reached by words that are frequent against RARE.
PAIR_SHARE = 0.3
RARE = 4.0
#: Probabilities are stored as negative decimal logarithms in steps of 1 / PRECISION.
PRECISION = 2048

U64 = np.uint64
SPACE = [0x20, *range(0x09, 0x0E)]
END = U64(0)


def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Whether each byte belongs to a word, and its random value, the same for A to Z as for a to z."""
    inside = np.ones(256, bool)
    inside[SPACE] = False
    values = np.random.default_rng(20).integers(0, 2**64, 256, dtype=U64)
    values[65:91] = values[97:123]
    return inside, values


INSIDE, VALUES = _letters()
BASE = 0x9E3779B97F4A7C13
INVERSE = pow(BASE, -1, 2**64)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count + 1, base, U64)
    steps[0] = 1
    return np.cumprod(steps, dtype=U64)


def _word_end(data: np.ndarray, end: int, limit: int) -> int:
    """The first place from ``end`` on, up to ``limit``, that isn't inside a word."""
    while end < limit:
        gaps = np.flatnonzero(~INSIDE[data[end:min(end + 4096, limit)]])
        if len(gaps):
            return end + int(gaps[0])
        end += 4096
    return limit


def word_hashes(texts: pa.BinaryArray, window: int = WINDOW) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all words of UTF-8 texts and their text's number, in order, in pieces; each text ends with ``END``."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    powers, inverse = _powers(BASE, window), _powers(INVERSE, window)
    begin, closed = int(offsets[0]), 0
    while closed < len(texts):
        end = min(begin + window, int(offsets[-1]))
        end = _word_end(data, end, int(offsets[np.searchsorted(offsets, end)]))
        piece = data[begin:end]
        if len(piece) >= len(powers):
            powers, inverse = _powers(BASE, len(piece)), _powers(INVERSE, len(piece))
        inside = np.concatenate([[False], INSIDE[piece], [False]])
        cut = np.zeros(len(piece) + 1, bool)
        cut[offsets[np.searchsorted(offsets, begin):np.searchsorted(offsets, end, "right")] - begin] = True
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        stops = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        sums = np.concatenate([np.zeros(1, U64), np.cumsum(VALUES[piece] * powers[:len(piece)], dtype=U64)])
        found = (sums[stops] - sums[starts]) * inverse[starts]
        found = (found ^ (found >> U64(32))) * U64(BASE)
        found ^= found >> U64(29)
        found[found == END] = U64(1)
        texts_of = np.searchsorted(offsets, begin + starts, "right") - 1
        done = int(np.searchsorted(offsets[1:], end, "right"))
        ended = np.arange(closed, done)
        places = np.searchsorted(texts_of, ended, "right")
        yield np.insert(found, places, END), np.insert(texts_of, places, ended)
        begin, closed = end, done


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words before, words, and text numbers of some million tokens at a time, of at most 65,536 texts."""
    before = np.full(1, END)
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for start in range(0, batch.num_rows, 1 << 15):
        for words, texts in word_hashes(batch.column("text").slice(start, 1 << 15)):
            held.append((words, (texts + start).astype(np.int32)))
            if sum(len(w) for w, _ in held) >= SLICE_TOKENS:
                yield _joined(before, held)
                before, held = held[-1][0][-1:], []
        if held:
            yield _joined(before, held)
            before, held = np.full(1, END), []


def _joined(before: np.ndarray, held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = np.concatenate([w for w, _ in held])
    return np.concatenate([before, words[:-1]]), words, np.concatenate([t for _, t in held])


def _runs(*sorted_columns: np.ndarray) -> np.ndarray:
    """Starts of the runs of rows that are alike in all columns."""
    new = np.zeros(len(sorted_columns[0]), bool)
    new[:1] = True
    for column in sorted_columns:
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _blobs(arrays: list[np.ndarray], kind: type) -> pa.Array:
    return pa.array([a.astype(kind).tobytes() for a in arrays], pa.binary())


COUNTS = "shard int, words binary, counts binary"


def _count_words(shards: int):
    """Task that counts the words of texts to learn from, by shard."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learn = batch.column("learn").to_numpy(zero_copy_only=False)
            for _, words, texts in _slices(batch):
                found, counts = np.unique(words[learn[texts]], return_counts=True)
                order = np.argsort(found % U64(shards), kind="stable")
                found, counts = found[order], counts[order]
                starts = _runs(found % U64(shards))
                yield pa.RecordBatch.from_arrays(
                    [pa.array((found[starts] % U64(shards)).astype(np.int32)),
                     _blobs(np.split(found, starts[1:]) if len(starts) else [], U64),
                     _blobs(np.split(counts, starts[1:]) if len(starts) else [], np.int64)], ["shard", "words", "counts"])

    return task


def _column(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(v.as_py() for v in table.column(name)), kind)


def _add_counts(part: pa.Table) -> pa.Table:
    words, places = np.unique(_column(part, "words", U64), return_inverse=True)
    counts = np.zeros(len(words), np.int64)
    np.add.at(counts, places, _column(part, "counts", np.int64))
    return pa.table({
        "shard": part.column("shard").slice(0, 1), "words": _blobs([words], U64), "counts": _blobs([counts], np.int64),
        "tokens": pa.array([int(counts.sum())]), "distinct": pa.array([len(words)])})


PAIRS = ("cell int, slice long, part int, before binary, followers binary, words binary, places binary, texts binary, "
         "learn binary, rows binary, ids array<long>")


def _group_pairs(side: int):
    """Task that merges equal pairs of each slice and deals them to cells, with every place where they stand."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy()
            learn = batch.column("learn").to_numpy(zero_copy_only=False)
            for part, (before, words, texts) in enumerate(_slices(batch)):
                first = int(texts[0])
                span = slice(first, int(texts[-1]) + 1)
                cells = (before % U64(side)) * U64(side) + words % U64(side)
                order = np.argsort((before >> U64(32) << U64(32)) | (words >> U64(32)))
                order = order[np.argsort(cells[order].astype(np.uint16 if side < 256 else np.int64), kind="stable")]
                before, words, texts, cells = before[order], words[order], texts[order] - first, cells[order]
                pairs = _runs(cells, before, words)
                heads = _runs(cells[pairs], before[pairs])
                ends = _runs(cells)
                at_pair, at_head = np.searchsorted(pairs, ends[1:]), np.searchsorted(pairs[heads], ends[1:])
                n = len(ends)
                yield pa.RecordBatch.from_arrays([
                    pa.array(cells[ends].astype(np.int32)), pa.array(np.full(n, rows[first])), pa.array(np.full(n, part, np.int32)),
                    _blobs(np.split(before[pairs[heads]], at_head), U64),
                    _blobs(np.split(np.diff(np.append(heads, len(pairs))), at_head), np.uint32),
                    _blobs(np.split(words[pairs], at_pair), U64),
                    _blobs(np.split(np.diff(np.append(pairs, len(words))), at_pair), np.uint32),
                    _blobs(np.split(texts, ends[1:]), np.uint16),
                    _blobs([learn[span]] * n, bool), _blobs([rows[span]] + [rows[:0]] * (n - 1), np.int64),
                    pa.array([batch.column("doc_id")[span].to_pylist()] + [[]] * (n - 1), pa.list_(pa.int64())),
                ], [f.split()[0] for f in PAIRS.split(", ")])

    return task


class PairTrie:
    """Known words with their followers: sorted words, monotone pointers into their followers, quantised probabilities.

    A follower is stored by its number among the followers of all words, counted on from the word before it.
    """

    def __init__(self, words: tuple[np.ndarray, np.ndarray], followers: tuple[np.ndarray, np.ndarray], total: float) -> None:
        """Both arguments hold sorted hashes and counts; ``total`` is what smoothed counts add up to."""
        self.words, self.counts = EliasFano(words[0]), mapped(words[1])
        self.followers, self.follower_counts = EliasFano(followers[0]), mapped(followers[1])
        self.share = mapped(PAIR_SHARE * words[1] / (words[1] + RARE))
        self.back_off = mapped(quantised(1 - self.share))
        self.single = mapped(quantised((followers[1] + 1) / total))
        self.total = total

    def keys(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """One rising number for each pair of a word's and a follower's number; unknown ones count as the first."""
        return np.maximum(before, 0).astype(np.int64) * self.followers.size + np.maximum(after, 0)

    def learn(self, keys: np.ndarray, seen: np.ndarray) -> None:
        """Store pairs and how often they were seen; a pair may come several times."""
        order = np.argsort(keys)
        keys, seen = keys[order], seen[order]
        starts = _runs(keys)
        keys, seen = keys[starts], np.add.reduceat(seen, starts, dtype=np.int64) if len(starts) else seen
        self.pairs = EliasFano(keys)
        self.pointers = EliasFano(np.searchsorted(keys, np.arange(self.words.size + 1) * self.followers.size))
        self.codes = mapped_zeros(len(keys), np.uint16)
        for start in range(0, len(keys), BLOCK):
            block = slice(start, start + BLOCK)
            word, follower = np.divmod(keys[block], self.followers.size)
            single = (self.follower_counts[follower] + 1) / self.total
            self.codes[block] = quantised(self.share[word] * seen[block] / self.counts[word] + (1 - self.share[word]) * single)

    def look_up(self, before: np.ndarray, runs: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Quantised probabilities of words by number (-1: unknown) after the words ``before``, each for a run of them."""
        known = before >= 0
        first, last = np.zeros(len(before), np.int64), np.zeros(len(before), np.int64)
        first[known] = self.pointers[before[known]].astype(np.int64)
        last[known] = self.pointers[before[known] + 1].astype(np.int64)
        word = np.repeat(before, runs)
        at = self.pairs.find(self.keys(word, after).astype(U64), np.repeat(first, runs), np.where(after < 0, 0, np.repeat(last, runs)))
        single = np.append(self.single, quantised(np.array([1 / self.total])))[after]
        codes = np.append(self.back_off, 0)[word].astype(np.int64) + single
        codes[at >= 0] = self.codes[at[at >= 0]]
        return codes


def quantised(chances: np.ndarray) -> np.ndarray:
    """Negative decimal logarithms in whole steps; 16 bits hold all down to 1e-31."""
    return np.minimum(np.rint(-PRECISION * np.log10(chances)), 65535).astype(np.uint16)


SUMS = "slice long, part int, rows binary, ids array<long>, texts binary, tokens binary, known binary, base binary, codes binary"


def _score_cell(total: float):
    """Task that learns the pairs of one cell and adds up what they give to each text."""

    def side(words: pa.Table, which: bool) -> tuple[np.ndarray, np.ndarray]:
        mine = words.filter(pc.equal(words.column("follows"), which))
        hashes, counts = _column(mine, "words", U64), _column(mine, "counts", np.int64)
        order = np.argsort(hashes)
        return hashes[order], counts[order]

    def task(pairs: pa.Table, words: pa.Table) -> pa.Table:
        trie = PairTrie(side(words, False), side(words, True), total)
        parts, learned = [], []
        for row in pairs.select(["before", "followers", "words", "places", "texts", "learn"]).to_batches(max_chunksize=1):
            before, runs, after, places, texts, learn = (
                np.frombuffer(row.column(i)[0].as_buffer(), kind) for i, kind in enumerate((U64, np.uint32, U64, np.uint32, np.uint16, bool)))
            starts = np.cumsum(places, dtype=np.int64) - places
            seen = np.add.reduceat(learn[texts], starts, dtype=np.uint32)
            numbers = trie.words.find(before).astype(np.int32), trie.followers.find(after).astype(np.int32)
            learned.append((trie.keys(np.repeat(numbers[0], runs), numbers[1])[seen > 0], seen[seen > 0]))
            parts.append((numbers[0], runs, numbers[1], places, texts))
        trie.learn(*[np.concatenate([n[i] for n in learned] or [np.zeros(0, np.int64)]) for i in (0, 1)])
        learned.clear()
        counts, sums = np.append(trie.follower_counts, 0), []
        for before, runs, after, places, texts in parts:
            number = counts[after]
            values = (np.ones(len(after)), number > 0, np.log10(number + 1), trie.look_up(before, runs, after))
            found = [np.bincount(texts, weights=np.repeat(v, places)) for v in values]
            used = np.flatnonzero(found[0])
            sums.append([used.astype(np.uint16)] + [f[used] for f in found])
        kinds = (np.uint16, np.uint32, np.uint32, np.float64, np.int64)
        pa.default_memory_pool().release_unused()
        return pa.table([pairs.column("slice"), pairs.column("part"), pairs.column("rows"), pairs.column("ids"),
                         *[_blobs([s[i] for s in sums], kind) for i, kind in enumerate(kinds)]], [f.split()[0] for f in SUMS.split(", ")])

    return task


TEXTS = "row long, doc_id long, n_tokens long, n_known long, base double, codes long"


def _add_texts(part: pa.Table) -> pa.Table:
    """The sums of all cells for the texts of one slice."""
    rows, texts = _column(part, "rows", np.int64), _column(part, "texts", np.uint16)
    sums = {name: np.bincount(texts, weights=_column(part, name, kind), minlength=len(rows)) for name, kind in (
        ("tokens", np.uint32), ("known", np.uint32), ("base", np.float64), ("codes", np.int64))}
    ids = pc.list_flatten(part.column("ids"))
    return pa.table([pa.array(rows), ids, *[pa.array(s if name == "base" else s.astype(np.int64)) for name, s in sums.items()]],
                    [f.split()[0] for f in TEXTS.split(", ")])


def text_scores(documents: DataFrame, learn: Column) -> DataFrame:
    """Word counts and log-probabilities of every text, learning from those where ``learn`` is true.

    Words are what white space separates, with A to Z in lower case; each text ends with one more token.
    One row per document: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen while learning), ``train_tokens``
    (all of those), ``base_score`` (decimal log-probability if words came independently, each count raised by
    one) and ``score`` (the model's). Null texts count as empty and are scored by their end alone. Repeated
    rows are learned from and scored each time. With nothing to learn from, every word is unknown.
    """
    texts = documents.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    side = max(1, math.ceil(math.sqrt(size / CELL_BYTES)))
    counts = saved(
        texts.select("text", "learn").mapInArrow(_count_words(side * side), COUNTS)
        .groupBy("shard").applyInArrow(_add_counts, COUNTS + ", tokens long, distinct long"), "word-counts")
    known = counts.agg(F.sum("tokens").alias("tokens"), F.sum("distinct").alias("distinct")).first()
    tokens, total = known["tokens"] or 0, (known["tokens"] or 0) + (known["distinct"] or 0) + 1
    bucket, other = F.col("shard") % side, F.explode(F.sequence(F.lit(0), F.lit(side - 1))).alias("other")
    first = counts.select("words", "counts", bucket.alias("bucket"), other)
    words = first.select((F.col("bucket") * side + F.col("other")).alias("cell"), F.lit(False).alias("follows"), "words", "counts").unionByName(
        first.select((F.col("other") * side + F.col("bucket")).alias("cell"), F.lit(True).alias("follows"), "words", "counts"))
    # So many partitions that hardly two cells share one; a task sorts all that its partition holds.
    pairs, words = (table.repartition(4 * side * side, "cell") for table in (texts.mapInArrow(_group_pairs(side), PAIRS), words))
    scored = (
        pairs.groupBy("cell").cogroup(words.groupBy("cell")).applyInArrow(_score_cell(float(total)), SUMS)
        .groupBy("slice", "part").applyInArrow(_add_texts, TEXTS)
        .groupBy("row", "doc_id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "codes")]))
    return scored.select(
        "doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * math.log10(total)).alias("base_score"), (F.col("codes") / -float(PRECISION)).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the ``documents`` table; one document in seven, by a hash of its id, is only scored."""
    scores = text_scores(read_table(spark, folder, "documents"), fold(7) != 2)
    return scores.select("doc_id", (fold(7) == 2).alias("held_out"), *scores.columns[1:])
