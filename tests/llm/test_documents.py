"""Operators on documents, on small made-up texts with odd rows: nulls, empty, long and repeated texts."""

from __future__ import annotations

import gc
import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tesserae.llm import packing
from tesserae.llm.labelled import fold, labelled_texts
from tesserae.llm.mixing import mix_documents
from tesserae.llm.near_duplicates import _remaining_pairs, near_duplicate_classes
from tesserae.llm.packing import WordTokens, best_fit_decreasing, pack_documents
from tesserae.llm.quality import learn_rules
from tesserae.llm.shards import assign_shards, write_shards
from tesserae.llm.toxicity import learn_toxicity, score_toxicity, toxicity_model

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, label string"
EMPTY = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Texts made up for the test, with columns whose names clash with those of results."""
    texts = [None, "", " \n ", "one", "<|endoftext|> é́ x y z\t'll", "dup " * 50, "dup " * 50, prose(1, 30000)]
    texts += [prose(i, 5 + 7 * i) for i in range(2, 60)]
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "b"][i % 5 == 0], len(t or ""), 0.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_packing_round_trip(documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = pack_documents(documents).orderBy("doc_id", "piece").collect()
    found: dict[int, list[int]] = {}
    filled: dict[int, list[tuple[int, int]]] = {}
    for r in rows:
        ids = np.frombuffer(r["input_ids"], "<u4").tolist()
        assert r["start"] == len(found.get(r["doc_id"], [])) and r["length"] == len(ids)
        found.setdefault(r["doc_id"], []).extend(ids)
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for r in documents.collect():
        assert found[r["doc_id"]] == [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0]
    for pieces in filled.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048


def test_packing_fills_gaps_from_other_files(spark, tmp_path):
    # One file of long texts and one of short ones; a token of its own for every "a".
    for name, words in (("long", 1100), ("short", 900)):
        texts = [(i, "a " * words) for i in range(words, words + 200)]
        spark.createDataFrame(texts, "doc_id long, text string").coalesce(1).write.parquet(f"{tmp_path}/{name}")
    rows = pack_documents(spark.read.parquet(f"{tmp_path}/long", f"{tmp_path}/short")).select("sequence_id", "length").collect()
    assert len({r["sequence_id"] for r in rows}) < 1.15 * sum(r["length"] for r in rows) / 2048


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_remembered_words_take_little_memory(definition):
    tokens, words = WordTokens(definition), 60_000
    tracemalloc.start()
    before = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes()
    for start in range(0, words, 20_000):
        tokens.ids([f"w{i:05}" for i in range(start, start + 20_000)])
    gc.collect()
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert held < 80 * words


def test_forgotten_words_are_encoded_again(definition, monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 50)
    monkeypatch.setattr(packing, "ENCODED_TOGETHER", 7)
    tokens, tokenizer, rng = WordTokens(definition), Tokenizer.from_str(definition), random.Random(3)
    pool = ["", "\t", "\u00e9", *dict.fromkeys(prose(5, 120).split())]
    for _ in range(20):
        words = rng.sample(pool, rng.randint(0, 60))
        counts, ids = tokens.ids(words)
        expected = [tokenizer.encode(word, add_special_tokens=False).ids for word in words]
        assert counts.tolist() == [len(e) for e in expected]
        assert ids.tolist() == [i for e in expected for i in e]


class RecordingTokenizer:
    """Notes the texts that it is given."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.texts = tokenizer, []

    def encode_batch_fast(self, texts: list[str], **options) -> list:
        self.texts += texts
        return self.tokenizer.encode_batch_fast(texts, **options)


def test_new_words_share_texts_and_common_ones_are_kept(definition, monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 600)
    tokens = WordTokens(definition)
    tokens._tokenizer = recorded = RecordingTokenizer(tokens._tokenizer)
    common = [f"common{i}" for i in range(200)]
    first, _ = tokens.ids(common), tokens.ids(common)
    tokens.ids([f"rare{i}" for i in range(500)])
    assert len(recorded.texts) <= 4
    recorded.texts.clear()
    again = tokens.ids(common)
    assert not recorded.texts
    assert all((a == b).all() for a, b in zip(first, again))


def test_words_that_hold_the_mark_between_words(definition):
    # Control characters put into words for the test.
    words = ["one", packing.END_OF_WORD, f"two{packing.END_OF_WORD}three", "", "four"]
    counts, ids = WordTokens(definition).ids(words)
    expected = [Tokenizer.from_str(definition).encode(word, add_special_tokens=False).ids for word in words]
    assert counts.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


def test_best_fit_takes_the_tightest_open_sequence():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 101, 3000)
    sequence, offset, made = best_fit_decreasing(lengths, 100)
    room: list[int] = []
    for length in sorted(lengths.tolist(), reverse=True):
        fitting = [i for i, left in enumerate(room) if left >= length]
        best = min(fitting, key=lambda i: room[i]) if fitting else None
        if best is None:
            room.append(100 - length)
        else:
            room[best] -= length
    assert made == len(room)
    assert sorted((100 - np.bincount(sequence, lengths, made)).astype(int)) == sorted(room)


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    texts = {}
    for i in range(40):
        words = prose(100 + i, 150).split()
        texts[10 * i] = " ".join(words)
        for copy in range(1, 1 + i % 4):
            changed = list(words)
            changed[rng.randrange(len(words))] = "changed"
            texts[10 * i + copy] = " ".join(changed)
    texts |= {1001: None, 1002: "", 1003: "", 1004: texts[0].upper().replace(" ", "\n"), 1005: "few words", 1006: "few words"}
    got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(
        spark.createDataFrame([(i, t, 7) for i, t in texts.items()], "doc_id long, text string, class_id int").repartition(4)).collect()}

    def shingles(text: str | None) -> Counter:
        words = (text or "").lower().split()
        return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()

    bags, parent = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sorted(texts):
        for j in texts:
            if i < j and bags[i] and (bags[i] & bags[j]).total() >= 0.8 * (bags[i] | bags[j]).total():
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    assert got == {i: root(i) for i in texts}


def test_similar_pages_of_one_template_are_found(spark):
    template = prose(7000, 490)
    pages = []
    for pair in range(60):
        shared = f"{template} {prose(7100 + pair, 55)}"
        pages += [f"{shared} {prose(7300 + 2 * pair + i, 55)}" for i in (0, 1)]
    rows = [*enumerate(pages), *((1000 + i, prose(10000 + i, 8)) for i in range(14000))]
    classes = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    got = {r["doc_id"]: r["class_id"] for r in classes.where("doc_id < 1000").collect()}
    assert got == {i: i - i % 2 for i in range(len(pages))}


def test_a_large_group_of_near_copies_is_one_class(spark):
    words, rows = prose(8000, 150).split(), []
    for i in range(300):
        copy = list(words)
        copy[5 + i * 7 % 140] = f"changed{i}"
        rows += [(i, " ".join(copy)), (1000 + i, prose(8100 + i, 150)), (2000 + i, prose(8500 + i, 150))]
    classes = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert all(r["class_id"] == (0 if r["doc_id"] < 1000 else r["doc_id"]) for r in classes.collect())


def test_pages_whose_shared_part_is_too_small_are_not_compared(spark):
    def packed(*parts) -> bytes:
        return (np.sort(np.concatenate(parts)).astype(np.uint32) << 4 | 15).tobytes()

    template, rows = np.arange(1000, 1095), []
    for i in range(20):
        rows.append((i, packed(template, 2000 + 5 * i + np.arange(5))))
    for i in range(36):
        # Both pages of a pair lack the same ten shingles of the template and share thirteen others.
        pair, cut = i // 2, 10 * (i // 2 % 9)
        rows.append((100 + i, packed(np.delete(template, np.s_[cut:cut + 10]), 5000 + 13 * pair + np.arange(13), 8000 + 2 * i + np.arange(2))))
    items = spark.createDataFrame([(i, bytearray(v)) for i, v in rows], "id long, items binary").coalesce(1)
    keys, labels = items.selectExpr("1L AS band", "id"), spark.createDataFrame([], "id long, label long")
    got = {tuple(row) for row in _remaining_pairs(keys, labels, items, 0.8).collect()}
    assert got == {(i, j) for j in range(20) for i in range(j)} | {(100 + i, 101 + i) for i in range(0, 36, 2)}


def test_quality_rules_tell_lists_from_prose(spark):
    rows = [(1, prose(i, 60)) for i in range(80)] + [(0, prose(i, 60).replace(" ", " | ")) for i in range(100, 180)]
    examples = spark.createDataFrame(rows, "label int, text string")
    rules = learn_rules(examples)
    held = spark.createDataFrame([(1, prose(900, 80)), (0, prose(901, 80).replace(" ", " | "))], "label int, text string")
    assert all((r["s"] >= 0.7) == r["label"] for r in held.select("label", rules.score(F.col("text")).alias("s")).collect())
    odd = spark.createDataFrame([(None,), ("",), ("a" * 100000,)], "text string").select(rules.score(F.col("text")).alias("s"))
    assert all(0 <= r["s"] <= 1 for r in odd.collect())
    assert learn_rules(examples.where("false")).weights == {}


def test_rows_to_learn_from_are_read_by_many_tasks(spark, tmp_path):
    folder = str(tmp_path)

    def noted(batches):
        open(f"{folder}/{TaskContext.get().taskAttemptId()}", "w").close()
        yield from batches

    examples = spark.createDataFrame([(i % 2, prose(i, 60)) for i in range(80)], "label int, text string").repartition(4)
    learn_rules(examples.mapInArrow(noted, examples.schema).where("label = 1"))
    assert len(os.listdir(folder)) >= 4


def test_toxic_words_are_found_where_they_are(spark, documents):
    rng = random.Random(1)
    texts, labels = [], []
    for i in range(200):
        words = prose(2000 + i, 40).split()
        if i % 2:
            words[rng.randrange(40)] = rng.choice(["zorkish", "zorkly", "zorked"])  # invented insults
        texts.append(" ".join(words))
        labels.append(i % 2)
    model = learn_toxicity(texts, labels)
    text = "é " + prose(9, 30) + "\nZorked!  " + prose(10, 100)
    rows = spark.createDataFrame([(1, text), (2, prose(11, 130)), (3, None), (4, ""), (5, prose(11, 129) + " zorkness")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in score_toxicity(rows, model).collect()}
    assert [text[s["start"]:s["end"]] for s in got[1]["spans"]] == ["Zorked!"]
    assert [got[i]["score"] >= 0.5 for i in (1, 2, 3, 4)] == [True, False, False, False]
    assert got[5]["score"] > got[2]["score"]  # A form never seen, told by how it begins.
    assert score_toxicity(documents, model).count() == documents.count()
    assert learn_toxicity([], []).word_score("any") < 0


def test_rare_toxic_words_are_learned():
    rng = random.Random(2)
    common = prose(4000, 3000).split()
    insults = [f"{a}{b}{c}zz" for a in "qvwxy" for b in "qvwxy" for c in "qvwx"]  # invented, each in 1% of the toxic texts
    texts, labels = [], []
    for i in range(3000):
        words = rng.choices(common, k=40)
        if i % 2:
            words[rng.randrange(40)] = insults[i // 2 % len(insults)]
        texts.append(" ".join(words))
        labels.append(i % 2)
    model = learn_toxicity(texts, labels)
    assert min(model.word_score(word) for word in insults) > max(model.word_score(word) for word in common)


def test_shards_stay_below_the_limit(documents):
    rows = assign_shards(documents, 20_000).collect()
    sizes, members = Counter(), Counter(r["shard"] for r in rows)
    for r in rows:
        sizes[r["shard"]] += r["bytes"]
    assert len(rows) == documents.count()
    assert all(r["shard_bytes"] == sizes[r["shard"]] and r["shard_documents"] == members[r["shard"]] for r in rows)
    assert all(size <= 20_000 or members[shard] == 1 for shard, size in sizes.items())
    names = sorted(members)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))


def test_mix_meets_its_targets(spark):
    rows = [(i, prose(i % 50, 20), "en" if i % 4 else "de", "a" if i % 3 else None, 0, "kept") for i in range(6000)]
    documents = spark.createDataFrame(rows, EMPTY + ", mixing string")
    drawn = mix_documents(documents, {"lang": {"en": 0.5, "de": 0.5}})
    assert drawn.columns == documents.columns
    tokens = {r["lang"]: r["n"] for r in drawn.groupBy("lang").agg(F.sum("mixing.tokens").alias("n")).collect()}
    assert abs(tokens["en"] / (tokens["en"] + tokens["de"]) - 0.5) < 0.04


def test_a_tiny_source_leaves_the_others_whole(spark):
    rows = [(i, prose(i % 50, 200), "en", "ab"[i % 2], 0) for i in range(4000)] + [(9999, prose(1, 10), "en", "tiny", 0)]
    drawn = mix_documents(spark.createDataFrame(rows, EMPTY))
    kept = {r["source"]: r["count"] for r in drawn.groupBy("source").count().collect()}
    assert kept["tiny"] == 1 and min(kept["a"], kept["b"]) > 1900


def test_empty_tables(spark):
    none = spark.createDataFrame([], EMPTY)
    for result in (pack_documents(none), near_duplicate_classes(none), assign_shards(none), mix_documents(none)):
        assert result.count() == 0


def test_checksum_is_that_of_the_ids(documents):
    row = pack_documents(documents).select("input_ids", F.crc32("input_ids").alias("c")).first()
    assert row["c"] == zlib.crc32(row["input_ids"])


def test_documents_without_an_id_are_written_too(spark, tmp_path):
    rows = [(1, "one", "x"), (None, "two", "x"), (2, "three", "x"), (1, "one", "x")]
    write_shards(spark.createDataFrame(rows, "doc_id long, text string, shard string"), str(tmp_path / "out"), 4)
    assert sorted(r["text"] for r in spark.read.parquet(str(tmp_path / "out")).collect()) == ["one", "one", "three", "two"]


def test_the_model_learned_by_a_task_is_the_same(spark):
    # Made-up insults.
    texts = [f"{prose(i, 60)} {'snorkwit' if i % 2 else ''} {prose(i + 500, 60)}" for i in range(80)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, toxic int")
    model = toxicity_model(documents, labels)
    rows = labelled_texts(documents, labels, "toxic", fold(5) != 0, 1500).orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    same = learn_toxicity([r["text"] for r in rows], [r["label"] for r in rows])
    assert all(np.array_equal(a, b) for a, b in zip(model, same))
    assert toxicity_model(documents, labels.where("false")).document[0] == learn_toxicity([], []).document[0]
