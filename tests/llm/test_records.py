"""Operators on vectors, chat records and web addresses, against brute force and round trips."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tesserae.llm.chat import canonical_turns, format_turns, learned_text, read_turns
from tesserae.llm.neighbours import nearest_vectors
from tesserae.llm.top_scores import top_inner_products
from tesserae.llm.urls import judge_urls, urls_with_rule
from tesserae.llm.vectors import whole_groups

VECTORS = "vec_id long, embedding array<float>, score string"


def _vectors(spark, count: int, seed: int):
    """Random vectors with repeated ones and rows that take no part."""
    values = np.random.default_rng(seed).standard_normal((count, 8)).astype("f4")
    values[5:25] = values[4]
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(values)]
    odd = [(9000, None, "x"), (9001, [1.0] * 7 + [None], "x"), (9002, [float("nan")] * 8, "x"), (9003, [float("inf")] * 8, "x"), (9004, [], "x")]
    return values.astype("f8"), spark.createDataFrame(rows + odd, VECTORS)


def test_top_scores_are_exact(spark):
    values, table = _vectors(spark, 700, 1)
    whole = np.floor(256 * values).astype(int)
    got: dict[int, list] = {}
    for r in top_inner_products(table, table.where("vec_id % 7 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert sorted(got) == list(range(0, 700, 7))
    for query, found in got.items():
        scores = whole @ whole[query]
        assert found == sorted(((i, int(s)) for i, s in enumerate(scores) if i != query), key=lambda x: (-x[1], x[0]))[:5]
    assert top_inner_products(table.where("vec_id < 3"), table.where("vec_id = 0")).count() == 2
    assert top_inner_products(table.where("false"), table.where("false")).count() == 0


def test_most_nearest_vectors_are_found(spark):
    values, table = _vectors(spark, 1500, 2)
    found: dict[int, list] = {}
    for r in nearest_vectors(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    for query, pairs in found.items():
        scores = values @ values[query]
        assert query not in dict(pairs) and len(pairs) == 20
        assert all(abs(scores[i] - s) < 1e-9 for i, s in pairs)
        least = np.sort(np.delete(scores, query))[-20]
        hits += sum(s >= least - 1e-9 for _, s in pairs)
    assert len(found) == 75 and hits >= 0.9 * 20 * 75
    assert nearest_vectors(table.where("false"), table.where("false")).count() == 0


def test_neighbours_do_not_depend_on_batches(spark):
    values, table = _vectors(spark, 600, 3)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 50)
    try:
        found = nearest_vectors(table, table.where("vec_id % 20 = 0"), k=5).collect()
    finally:
        spark.conf.set(size, before)
    hits = sum(r["score"] >= np.sort(np.delete(values @ values[r["query_id"]], r["query_id"]))[-5] - 1e-9 for r in found)
    assert len(found) == 5 * 30 and hits >= 0.95 * len(found)


def test_groups_stay_whole():
    keys = [1, 1, 2, 3, 3, 3, 3, 4, 5, 5]
    for size in range(1, 11):
        batches = [pa.RecordBatch.from_pydict({"key": pa.array(keys[i:i + size], pa.int64())}) for i in range(0, 10, size)]
        parts = [b.column("key").to_pylist() for b in whole_groups(iter([batches[0].slice(0, 0), *batches]), "key")]
        assert sum(parts, []) == keys and all(a[-1] != b[0] for a, b in zip(parts, parts[1:]))
    assert list(whole_groups(iter([]), "key")) == []


def test_chat_layouts_and_round_trip(spark):
    # Chat turns made up for the test, some full of the template's own marks.
    nasty = "\\### user: </turn>\n\\\\ < # ### ok\\"

    records = [
        (1, json.dumps({"id": 5, "messages": [{"role": "user", "content": nasty}, {"role": "assistant", "content": nasty}]})),
        (2, json.dumps({"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": None}]})),
        (3, json.dumps({"instruction": "do", "input": "", "output": "é\U0001f600"})),
        (4, json.dumps({"prompt": "p", "response": "r", "meta": {"x": 1}})),
        (5, None), (6, "no json"), (7, "{}"),
    ]
    table = spark.createDataFrame(records, "id int, record string")
    rows = {r["id"]: r for r in format_turns(canonical_turns(table)).select(
        "*", read_turns(F.col("formatted")).alias("read"), learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    assert [rows[i]["layout"] for i in range(1, 8)] == ["messages", "conversations", "instruction_input_output", "prompt_response", None, None, None]
    assert all(rows[i]["read"] == rows[i]["turns"] for i in range(1, 8))
    assert [tuple(t) for t in rows[1]["turns"]] == [("user", nasty), ("assistant", nasty)]
    assert [rows[i]["learned"] for i in range(1, 5)] == [nasty, "", "é\U0001f600", "r"]


def test_rules_decide_before_the_classifier(spark):
    urls = {
        1: "https://WWW.Example.com/en/a?b", 2: "http://blog.example.com/en/x", 3: "http://example.com/de/", 4: "http://a.net/es/1",
        5: "http://a.net/de/1", 6: None, 7: "no address", 8: "http://example.com", 9: "http://notexample.com/en/#://x/y",
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in urls.items()], "page_id long, url string, verdict string")
    got = {r["page_id"]: r for r in judge_urls(pages, urls_with_rule(pages)).collect()}
    assert [got[i]["rule"] for i in range(1, 10)] == ["www.example.com/en/", "example.com/en/", "com/", "net/es/", None, None, None, None, "com/"]
    assert [got[i]["verdict"] for i in range(1, 5)] == ["allow", "block", "allow", "block"]
    assert (got[1]["host"], got[1]["path"]) == ("www.example.com", "/en/a") and (got[6]["host"], got[7]["path"]) == ("", "")
    assert all(r["verdict"] in ("allow", "block") for r in got.values())
    assert {r["verdict"] for r in judge_urls(pages.where("page_id = 5"), pages.where("false").select("url", "verdict")).collect()} == {"allow"}


def test_repeated_vectors_are_found_once(spark):
    _, table = _vectors(spark, 60, 4)
    once = top_inner_products(table, table.where("vec_id < 5"))
    assert sorted(map(tuple, top_inner_products(table.union(table), table.union(table).where("vec_id < 5")).collect())) == sorted(map(tuple, once.collect()))


def test_very_long_chat_texts_are_kept(spark):
    record = F.concat(F.lit('{"prompt": "p", "response": "'), F.repeat(F.lit("long "), 4_200_000), F.lit('"}'))
    turns = canonical_turns(spark.range(1).select(record.alias("record")))
    assert turns.select(F.length(F.col("turns")[1]["text"])).first()[0] == 21_000_000
