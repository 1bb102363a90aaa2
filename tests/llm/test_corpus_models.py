"""Whitening, word-pair probabilities and conversation repair against plain-Python versions."""

from __future__ import annotations

import heapq
import itertools
import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tesserae.llm import language_model
from tesserae.llm.elias_fano import EliasFano
from tesserae.llm.repair import cheapest_edits, repair_conversations, repair_digests
from tesserae.llm.whitening import fit_whitening, identity_error, whiten, whole_vectors


def test_whitened_vectors_match_plain_principal_components(spark):
    values = np.random.default_rng(3).standard_normal((300, 6)) * [5, 4, 3, 2, 1, 1]
    rows = [(i, [float(x) for x in v], 1.0) for i, v in enumerate(np.concatenate([values, values[:40]]))]
    odd = [(900, None, 1.0), (901, [1.0] * 5 + [None], 1.0), (902, [float("nan")] * 6, 1.0), (903, [], 1.0), (904, [1.0], 1.0)]
    vectors = whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, x double"))
    distinct = vectors.select("x").distinct().withColumn("vec_id", F.lit(0))
    model = fit_whitening(distinct)
    whole = np.floor(256 * values).astype(np.int64)
    variances, directions = np.linalg.eigh(np.cov(whole.T, bias=True))
    assert model.count == 300 and np.allclose(model.variances, variances[::-1][:4])
    assert identity_error(whiten(distinct, model), 4) < 1e-9
    got = {r["vec_id"]: r for r in whiten(vectors, model).collect()}
    assert sorted(got) == list(range(340))
    for i, r in got.items():
        x = whole[i % 300]
        assert int(r["deviation"]) == sum(int(v) ** 2 for v in 300 * x - whole.sum(axis=0))
        want = (x - whole.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
        assert np.allclose(np.abs(r["whitened"]), np.abs(want))
    assert fit_whitening(distinct.where("false")) is None
    assert len(fit_whitening(distinct.limit(1)).variances) == 0


def test_sorted_numbers_are_found_in_place():
    random = np.random.default_rng(5)
    for size, top in ((0, 2), (1, 2), (900, 1000), (900, 2**64 - 1)):
        values = np.unique(random.integers(0, top, size, dtype=np.uint64))
        packed = EliasFano(values)
        assert (packed[np.arange(len(values))] == values).all() and (packed.find(values) == np.arange(len(values))).all()
        others = np.setdiff1d(random.integers(0, top, 500, dtype=np.uint64), values)
        assert (packed.find(others) == -1).all()


TEXTS = ["the cat sat on the mat", "The CAT sat\ton a  hat", None, "", "the cat sat on the mat", "École élan the", "a " * 3000, " unseen words here "]


def test_text_scores_match_plain_counts(spark, monkeypatch):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score string")
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"] for _, t, _ in rows]
    learned = [w for (i, _, _), w in zip(rows, words) if i != 7]
    single, pairs = Counter(itertools.chain(*learned)), Counter(itertools.chain(*[zip(["\n", *w], w) for w in learned]))
    tokens, total = single.total(), single.total() + len(single) + 1

    def chance(before: str, word: str) -> float:
        share = language_model.PAIR_SHARE * single[before] / (single[before] + language_model.RARE)
        return share * pairs[before, word] / max(single[before], 1) + (1 - share) * (single[word] + 1) / total

    want = sorted((i, len(w), sum(single[x] > 0 for x in w), tokens, sum(math.log10((single[x] + 1) / total) for x in w),
                   sum(math.log10(chance(b, x)) for b, x in zip(["\n", *w], w))) for (i, _, _), w in zip(rows, words))
    for cell, window, piece in ((1 << 20, 1 << 20, 1 << 20), (500, 64, 50)):
        monkeypatch.setattr(language_model, "CELL_BYTES", cell)
        monkeypatch.setattr(language_model, "WINDOW", window)
        monkeypatch.setattr(language_model, "SLICE_TOKENS", piece)
        got = sorted(tuple(r) for r in language_model.text_scores(documents, F.col("doc_id") != 7).collect())
        assert [g[:4] for g in got] == [w[:4] for w in want]
        for g, w in zip(got, want):
            assert math.isclose(g[4], w[4], abs_tol=1e-6) and abs(g[5] - w[5]) <= g[1] / language_model.PRECISION
    seen = [chance("the", w) for w in single] + [chance("the", "never seen")]
    assert math.isclose(sum(seen), 1)
    assert {r["n_known"] for r in language_model.text_scores(documents, F.lit(False)).collect()} == {0}
    assert language_model.text_scores(documents.where("false"), F.lit(True)).count() == 0


def _cheapest(symbols: str) -> tuple[int, str]:
    """Cost and edits by plain search over places and states."""
    allowed = {"": "su", "s": "u", "u": "a", "a": "u"}
    waiting, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, place, state = heapq.heappop(waiting)
        if (place, state) in done:
            continue
        done.add((place, state))
        if place == len(symbols) and state in ("", "a"):
            return cost, edits
        turns = [t for t in "ua" if t in allowed[state]]
        steps = [(5, "I", place, t) for t in turns]
        if place < len(symbols):
            symbol = symbols[place]
            steps.append((2, "D", place + 1, state))
            if symbol != "x":
                cut = 5 * symbol.isupper()
                steps += [(cut + 1, "R", place + 1, t) for t in turns]
                if symbol.lower() in allowed[state]:
                    steps.append((cut, "K", place + 1, symbol.lower()))
        for extra, edit, place, state in steps:
            heapq.heappush(waiting, (cost + extra, edits + edit, place, state))


def test_edits_are_the_cheapest():
    random = np.random.default_rng(7)
    sequences = ["", *["".join(random.choice(list("suaoSUAx"), size)) for size in random.integers(1, 30, 400)], "ua" * 300 + "u", "u" * 50]
    assert cheapest_edits(sequences) == [_cheapest(s) for s in sequences]


def test_repaired_conversations(spark):
    # Chat turns made up for the test.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 4, "assistant", "Yes."),
        (2, None, None, None), (2, 7, "user", " \t"), (3, 0, "user", "One."), (3, 1, "user", "Two."), (3, 2, "user", "cut off"),
        (None, 5, "assistant", "Alone!"),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, place string")
    report, repaired = repair_conversations(turns)
    got = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    assert got == {1: (2, 0, 1, 0, 1, 2, "KKDK"), 2: (0, 2, 0, 0, 1, 4, "DD"), 3: (0, 0, 0, 1, 2, 3, "KRD"), None: (0, 0, 0, 0, 0, 2, "D")}
    lines = [(r["conv_id"], r["role"], r["text"]) for r in repaired.orderBy("conv_id", "position").collect()]
    assert lines == [(1, "system", "Be kind."), (1, "user", "Hi?"), (1, "assistant", "Yes."), (3, "user", "One."), (3, "assistant", "Two.")]
    hashes = {r["conv_id"]: r["repaired_sha256"] for r in repair_digests(turns).collect()}
    assert hashes[2] == hashes[None] != hashes[3] and len(hashes) == 4
    assert repair_digests(turns.where("false")).count() == 0
