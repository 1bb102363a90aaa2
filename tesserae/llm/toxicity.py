"""Toxic spans and document scores from a linear-chain conditional random field.

The field tags every word of a text as toxic or not. Its training words get their tags from document
labels: a word, or the beginning of one, that occurs almost only in documents marked as toxic is a toxic
one. Forward-backward marginals give each word's probability in its context; a document's score comes
from its most suspicious words, and the words themselves are returned with their places.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tesserae.llm.labelled import fold, labelled_texts
from tesserae.llm.words import Words, encode_words, text_slices
from tesserae.sources.files import read_table

#: Labelled documents of either class to learn from.
PER_CLASS = 1500
FEATURES = 1 << 20
#: A text's words form chains of this many; the last one is shorter.
CHAIN = 64
#: Words whose weight a task remembers.
KNOWN_WORDS = 1_000_000


def word_features(word: str) -> list[int]:
    """Hashes of a word without its punctuation and case, and of its first three to five letters."""
    bare = re.sub(r"^\W+|\W+$", "", word.lower())
    names = [f"={bare}", *(f"{n}{bare[:n]}" for n in (3, 4, 5) if len(bare) >= n)] if bare else []
    return [zlib.crc32(name.encode("utf-8", "surrogatepass")) for name in names]


class ToxicityModel(NamedTuple):
    """Weights of the hashed features, log-odds of moving to and from the toxic tag, and the document score's weights."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray
    document: np.ndarray

    def word_score(self, word: str) -> float:
        return self.bias + float(sum(self.weights[f % FEATURES] for f in word_features(word)))


def chains(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For chains of up to 64 words of one text: the word number at each place, and whether there is a word."""
    counts = np.diff(words.starts)
    parts = -(-counts // CHAIN)
    text = np.repeat(np.arange(len(counts)), parts)
    first = words.starts[text] + (np.arange(len(text)) - np.repeat(np.cumsum(parts) - parts, parts)) * CHAIN
    places = first[:, None] + np.arange(CHAIN)
    there = places < words.starts[text + 1][:, None]
    return np.where(there, places, 0), there


def marginals(scores: np.ndarray, there: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once.

    ``scores`` are the log-odds of the toxic tag at each place. Returns each place's probability of that
    tag, and the expected number of moves between tags, ``[from, to]``, summed over all chains.
    """
    potentials = np.exp(transitions)
    odds = np.exp(np.clip(scores, -30, 30))
    n, length = scores.shape
    # Normalised probabilities of (clean, toxic) given the words so far, and messages from those that follow.
    forward = np.empty((length, 2, n))
    state = np.ones((2, n)) / 2
    for t in range(length):
        moved = potentials.T @ state if t else state
        state = np.stack([moved[0], moved[1] * odds[:, t]])
        state /= state.sum(0)
        forward[t] = state
    toxic, moves = np.empty((length, n)), np.zeros((2, 2))
    message = np.ones((2, n))
    for t in range(length - 1, -1, -1):
        both = forward[t] * message
        toxic[t] = both[1] / both.sum(0)
        if t:
            ahead = np.stack([message[0], message[1] * odds[:, t]])
            joint = forward[t - 1][:, None, :] * potentials[:, :, None] * ahead[None]
            moves += (joint / joint.sum((0, 1)) * there[:, t]).sum(2)
            # A place without a word lets the message pass as it is.
            message = np.where(there[:, t], potentials @ ahead, message)
            message /= message.sum(0)
    return toxic.T, moves


def document_signals(toxic: np.ndarray, there: np.ndarray, places: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability in order, and per text a constant, the largest one's log-odds and the log of their sum."""
    by_word = np.empty(starts[-1])
    by_word[places[there]] = toxic[there]
    largest = np.clip(np.maximum.reduceat(by_word, starts[:-1]), 1e-9, 1 - 1e-9)
    total = np.add.reduceat(by_word, starts[:-1])
    return by_word, np.stack([np.ones(len(total)), np.log(largest / (1 - largest)), np.log(total + 1e-3)])


def _descend(gradient, size: int, rounds: int, rate: float) -> np.ndarray:
    """Minimise by AdaGrad steps from zero."""
    at, seen = np.zeros(size), np.full(size, 1e-8)
    for _ in range(rounds):
        slope = gradient(at)
        seen += slope * slope
        at -= rate * slope / np.sqrt(seen)
    return at


def toxic_features(features: np.ndarray, owner: np.ndarray, words: Words, labels: np.ndarray, least: int = 5,
                   times: float = 20.0, false_share: float = 0.01) -> np.ndarray:
    """Which of ``features`` occur almost only in toxic documents; ``owner`` is the word that each belongs to.

    What counts is after how many different words a feature occurs, so copies of one toxic document are no
    evidence against its other words. That number must be ``least`` or more, ``times`` as high per document
    as in clean ones, and higher than chance explains: of the features found, a share of ``false_share`` is
    expected to be there by chance (Benjamini and Hochberg's procedure).
    """
    size = len(words.vocabulary)
    names, number = np.unique(features, return_inverse=True)
    first, held = np.searchsorted(owner, np.arange(size)), np.bincount(owner, minlength=size)
    of_text = np.repeat(labels, np.diff(words.starts))
    before = np.concatenate([[0], words.codes[:-1]]).astype(np.int64)
    found, places = [], []
    for label in (0, 1):
        pairs = np.unique((before * size + words.codes)[of_text == label])
        places.append(len(pairs))
        word = pairs % size
        each = held[word]
        place = np.repeat(first[word] - (np.cumsum(each) - each), each) + np.arange(each.sum())
        met = np.unique(np.repeat(pairs // size, each) * len(names) + number[place])
        found.append(np.bincount(met % len(names), minlength=len(names)))
    n_toxic, n_clean = labels.sum(), (1 - labels).sum()
    often = np.flatnonzero(found[1] >= least)
    clean, toxic = found[0][often], found[1][often]
    # Chernoff's bound on the chance of so many toxic places among all; without clean ones it is exact.
    by_chance, share = places[1] / sum(places), toxic / (clean + toxic)
    log_chance = -toxic * np.log(share / by_chance) - clean * np.log(np.maximum(1 - share, 1e-300) / (1 - by_chance))
    log_chance[share <= by_chance] = 0
    order = np.sort(log_chance)
    passed = order[order <= np.log(false_share * np.arange(1, len(order) + 1) / max(1, len(order)))]
    telling = np.zeros(len(names), bool)
    if len(passed):
        telling[often] = (log_chance <= passed[-1]) & (toxic / n_toxic >= times * clean / n_clean)
    return telling[number]


def learn_toxicity(texts: list[str], labels: list[int], rounds: int = 60) -> ToxicityModel:
    """Fit the field to labelled documents; without both classes every document gets the one there is."""
    marks = np.array(labels, np.int64)
    if len(set(labels)) < 2:
        return ToxicityModel(np.zeros(FEATURES), -10.0, np.zeros((2, 2)), np.array([10.0 if marks.sum() else -10.0, 0, 0]))
    words = encode_words(pa.array(texts, pa.string()))
    size = len(words.vocabulary)
    hashes = [np.array(word_features(w), np.int64) for w in words.vocabulary]
    owner, features = np.repeat(np.arange(size), [len(h) for h in hashes]), np.concatenate(hashes)
    del hashes
    tagged = np.bincount(owner, toxic_features(features, owner, words, marks), size) > 0
    text = np.repeat(np.arange(len(marks)), np.diff(words.starts))
    tags = tagged[words.codes] & (marks[text] == 1)
    places, there = chains(words)
    truth = tags[places] & there
    both = there[:, 1:]
    moved = np.array([[(both & (truth[:, :-1] == a) & (truth[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)], float)
    used, local = np.unique(features % FEATURES, return_inverse=True)
    at_place = words.codes[places]

    def slope(at: np.ndarray) -> np.ndarray:
        weights, bias, transitions = at[:-5], at[-5], at[-4:].reshape(2, 2)
        by_word = bias + np.bincount(owner, weights[local], size)
        toxic, moves = marginals(np.where(there, by_word[at_place], 0), there, transitions)
        wrong = np.bincount(at_place[there], (toxic - truth)[there], size)
        return np.concatenate([np.bincount(local, wrong[owner], len(used)) + 0.01 * weights, [wrong.sum()], (moves - moved).ravel() + 0.1 * at[-4:]])

    fitted = _descend(slope, len(used) + 5, rounds, 0.7)
    weights = np.zeros(FEATURES)
    weights[used] = fitted[:-5]
    model = ToxicityModel(weights, float(fitted[-5]), fitted[-4:].reshape(2, 2), np.zeros(3))
    by_word = model.bias + np.bincount(owner, fitted[:-5][local], size)
    toxic, _ = marginals(np.where(there, by_word[at_place], 0), there, model.transitions)
    _, signals = document_signals(toxic, there, places, words.starts)

    def document_slope(at: np.ndarray) -> np.ndarray:
        return signals @ (1 / (1 + np.exp(-np.clip(at @ signals, -30, 30))) - marks) / len(marks) + 0.001 * at

    return model._replace(document=_descend(document_slope, 3, 500, 0.3))


def score_toxicity(documents: DataFrame, model: ToxicityModel, *keep: str, report_from: float = 0.5) -> DataFrame:
    """``doc_id`` or the columns ``keep``, with ``score`` and ``spans`` of every document's whole text.

    ``spans`` lists words with a probability of at least ``report_from``: their ``start`` (from 0) and
    ``end`` in characters, and that ``probability``. A null or empty text has a score and no spans.
    Repeated rows are scored once each.
    """
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("probability", T.DoubleType())])
    kept = keep or ("doc_id",)
    schema = T.StructType([*(documents.schema[name] for name in kept), T.StructField("score", T.DoubleType()), T.StructField("spans", T.ArrayType(span))])
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field, known = ToxicityModel(*shared.value), {}
        for rows in text_slices(batches, "text"):
            words = encode_words(rows.column("text"))
            if len(known) > KNOWN_WORDS:
                known.clear()
            for word in words.vocabulary:
                if word not in known:
                    known[word] = field.word_score(word)
            by_word = np.fromiter((known[w] for w in words.vocabulary), float, len(words.vocabulary))
            places, there = chains(words)
            toxic, _ = marginals(np.where(there, by_word[words.codes[places]], 0), there, field.transitions)
            probability, signals = document_signals(toxic, there, places, words.starts)
            scores = 1 / (1 + np.exp(-np.clip(field.document @ signals, -700, 700)))
            found = np.flatnonzero(probability >= report_from)
            sizes = pc.utf8_length(pa.array(words.vocabulary, pa.string())).to_numpy(zero_copy_only=False).astype(np.int64)[words.codes]
            ends = np.cumsum(sizes + 1)
            text = np.searchsorted(words.starts, found, side="right") - 1
            before = np.concatenate([[0], ends])[words.starts[text]]
            last = ends[found] - 1 - before
            items = pa.StructArray.from_arrays(
                [pa.array(last - sizes[found]), pa.array(last), pa.array(probability[found])], names=["start", "end", "probability"])
            offsets = pa.array(np.searchsorted(found, words.starts).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*(rows.column(name) for name in kept), pa.array(scores), pa.ListArray.from_arrays(offsets, items)], names=[*kept, "score", "spans"])

    return documents.select(*dict.fromkeys((*kept, "text"))).mapInArrow(score, schema)


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit the field to all rows that this task gets; one row per part of the model, the weights without their zeros."""
    texts, marks = [], []
    for batch in batches:
        texts += batch.column("text").to_pylist()
        marks += batch.column("label").to_pylist()
    model = learn_toxicity(texts, marks)
    used = np.flatnonzero(model.weights)
    parts = {"used": used.astype(float), "weights": model.weights[used], "rest": np.concatenate([[model.bias], model.transitions.ravel(), model.document])}
    yield pa.RecordBatch.from_arrays([pa.array(list(parts)), pa.array([p.tobytes() for p in parts.values()], pa.binary())], names=["part", "numbers"])


def toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model learned from at most 1,500 labelled documents of either class; fold 0 of 5 is held out.

    One task gets this bounded sample and learns from it; only the model comes to the driver.
    """
    sample = labelled_texts(documents, labels, "toxic", fold(5) != 0, PER_CLASS).repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
    parts = {r["part"]: np.frombuffer(r["numbers"]) for r in sample.select("label", "text").mapInArrow(_learn, "part string, numbers binary").collect()}
    if not parts:
        return learn_toxicity([], [])
    weights, rest = np.zeros(FEATURES), parts["rest"]
    weights[parts["used"].astype(np.int64)] = parts["weights"]
    return ToxicityModel(weights, float(rest[0]), rest[1:5].reshape(2, 2), rest[5:])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score, decision and offending places for every document."""
    documents = read_table(spark, folder, "documents")
    scored = score_toxicity(documents, toxicity_model(documents, read_table(spark, folder, "labels")))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
