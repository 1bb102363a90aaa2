"""Cheapest repair of conversations whose turns are blank, repeated, cut off, missing or out of turn.

A sound conversation is empty, or an optional system turn and then pairs of a user and an assistant turn. Each
turn is reduced to one symbol for its role and fault. Repeated neighbours among the symbols of many
conversations become grammar rules; a rule's cheapest edits between any two states of a conversation are worked
out once, as a small matrix, from those of its two halves, and serve every conversation that holds the rule.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tesserae.llm.storage import saved

BLANKS = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: States of a sound conversation: nothing yet, then after a system, user or assistant turn; where each may end,
#: and the role that may come next after any of them.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
STATES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: An audit is a text of edits or a pair of audits, one after the other; a matrix holds (cost, audit) by states.
Audit = str | tuple
Matrix = list[list[tuple[int, Audit] | None]]


class Repair(NamedTuple):
    """``report`` has one row per conversation with its faults and edits, ``turns`` the repaired turns in order."""

    report: DataFrame
    turns: DataFrame


def edits(audit: Audit) -> Iterator[str]:
    """The letters of an audit in order."""
    rest = [audit]
    while rest:
        part = rest.pop()
        if isinstance(part, str):
            yield from part
        else:
            rest += reversed(part)


def _better(one: tuple[int, Audit] | None, other: tuple[int, Audit] | None) -> bool:
    """Whether ``one`` is cheaper, or as cheap with the smaller letters. Equally cheap audits are never prefixes of each other."""
    if one is None or other is None or one[0] != other[0]:
        return other is None if one is not None and other is None else one is not None and one[0] < other[0]
    return next((a < b for a, b in zip(edits(one[1]), edits(other[1])) if a != b), False)


def _put(matrix: Matrix, start: int, end: int, entry: tuple[int, Audit]) -> None:
    if _better(entry, matrix[start][end]):
        matrix[start][end] = entry


def _inserts(start: int) -> Iterator[tuple[int, int, str]]:
    """State, cost and edits after inserting nothing, one turn, or two; more only come back to the same states."""
    state = start
    for count in range(3):
        yield state, INSERT * count, "I" * count
        state = NEXT[state]


def symbol_matrix(symbol: str) -> Matrix:
    """Cheapest edits of one turn, inserted turns before it included. ``x`` must go; capitals are cut off."""
    matrix: Matrix = [[None] * 4 for _ in range(4)]
    kept = CUT_OFF if symbol.isupper() else 0
    for start in range(4):
        for state, cost, before in _inserts(start):
            _put(matrix, start, state, (cost + DELETE, before + "D"))
            if symbol == "x":
                continue
            _put(matrix, start, NEXT[state], (cost + kept + REROLE, before + "R"))
            role = STATES.get(symbol.lower())
            if role is not None and (role == NEXT[state] or (state, role) == (START, SYSTEM)):
                _put(matrix, start, role, (cost + kept, before + "K"))
    return matrix


def _then(first: Matrix, second: Matrix) -> Matrix:
    """Cheapest edits of two stretches in a row."""
    both: Matrix = [[None] * 4 for _ in first]
    for i, row in enumerate(first):
        for middle, one in enumerate(row):
            for end, other in enumerate(second[middle]) if one else ():
                if other:
                    _put(both, i, end, (one[0] + other[0], (one[1], other[1])))
    return both


def pair_rules(sequences: list[np.ndarray], symbols: int) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Replace the most frequent pair of neighbours by a new symbol, again and again; rules, and what is left.

    The first rule makes symbol number ``symbols``. A pair gets a rule if it occurs twice, and in long inputs
    once per 200 symbols.
    """
    text = np.concatenate([np.append(s, -1) for s in sequences] + [np.zeros(0, int)]).astype(np.int64)
    rules: list[tuple[int, int]] = []
    while len(text) > 1:
        keys = np.where((text[:-1] < 0) | (text[1:] < 0), -1, (text[:-1] << 32) | text[1:])
        found, counts = np.unique(keys[keys >= 0], return_counts=True)
        if not len(found) or counts.max() < max(2, len(text) // 200):
            break
        pair = found[np.argmax(counts)]
        places = np.flatnonzero(keys == pair)
        run = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        places = places[(np.arange(len(places)) - np.repeat(run, np.diff(np.append(run, len(places))))) % 2 == 0]
        text[places] = symbols + len(rules)
        text = np.delete(text, places + 1)
        rules.append((int(pair >> 32), int(pair & 0xFFFFFFFF)))
    ends = np.flatnonzero(text < 0)
    return rules, [part[part >= 0] for part in np.split(text, ends[:-1] + 1)] if len(ends) else []


def cheapest_edits(sequences: list[str]) -> list[tuple[int, str]]:
    """Cost and edits (K, R, D, I: keep, rerole, delete, insert) of each sequence of symbols."""
    letters = sorted(set("".join(sequences)))
    number = {letter: i for i, letter in enumerate(letters)}
    rules, left = pair_rules([np.array([number[c] for c in s], dtype=np.int64) for s in sequences], len(letters))
    matrices = [symbol_matrix(letter) for letter in letters]
    for first, second in rules:
        matrices.append(_then(matrices[first], matrices[second]))
    end: Matrix = [[None] for _ in range(4)]
    for state in range(4):
        for last, cost, inserted in _inserts(state):
            if last in COMPLETE:
                _put(end, state, 0, (cost, inserted))
    results = []
    for sequence in left:
        so_far: Matrix = [[(0, ""), None, None, None]]
        for symbol in sequence:
            so_far = _then(so_far, matrices[symbol])
        cost, audit = _then(so_far, end)[0][0]
        results.append((cost, "".join(edits(audit))))
    return results


def kept_turns(symbols: str, audit: str) -> list[dict]:
    """The turns that edits leave: the place of the turn that they keep, if any, and their new role, if they get one."""
    state, place, turns = START, 0, []
    for edit in audit:
        if edit != "D":
            state = STATES[symbols[place].lower()] if edit == "K" else NEXT[state]
            turns.append({"place": None if edit == "I" else place, "role": None if edit == "K" else ROLES[state]})
        place += edit != "I"
    return turns


def _repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("place", pa.int64()), ("role", pa.string())]))
    for batch in batches:
        symbols = batch.column("symbols").dictionary_encode()
        distinct = symbols.dictionary.to_pylist()
        found = cheapest_edits(distinct)
        columns = [pa.array([cost for cost, _ in found], pa.int64()), pa.array([audit for _, audit in found], pa.string()),
                   pa.array([kept_turns(s, audit) for s, (_, audit) in zip(distinct, found)], kind)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *[c.take(symbols.indices) for c in columns]], [*batch.schema.names, "cost", "audit", "kept"])


def turn_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, place, role, text, fault`` and whether the turn before allows this role.

    Turns are ordered by number, a missing one first, then by role and text. The first fault counts: ``blank``,
    ``duplicate`` (role and text came before) or ``truncated`` (no full stop, exclamation or question mark at the end).
    """
    ordered = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    initial, trimmed = F.substring("role", 1, 1), F.rtrim("text", F.lit(BLANKS))
    before = F.lag(initial).over(ordered)
    placed = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).select(
        "*", (F.row_number().over(ordered) - 1).cast("long").alias("place"),
        F.coalesce(~F.concat(before, initial).isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(ordered))).alias("new_turn"))
    return placed.withColumn(
        "fault", F.when(trimmed == "", "blank").when(F.row_number().over(alike) > 1, "duplicate")
        .when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), "truncated"))


def repair_conversations(turns: DataFrame) -> Repair:
    """Find the faults of conversations in rows of ``conv_id, turn, role, text`` and repair them at the least cost.

    Keeping a turn is free, a new role costs 1, deleting 2 (a must for blank and repeated turns), inserting an
    empty turn 5, and each cut-off turn that stays 5. Of equally cheap edits the first in the alphabet win.
    Null roles and texts count as empty; rows without a conversation id form one conversation; other columns
    are ignored.
    """
    rows = saved(turn_faults(turns), "turn-faults")
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin(*STATES), initial).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    ordered = F.sort_array(F.collect_list(F.struct("place", symbol.alias("symbol"))))
    report = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"), F.array_join(F.transform(ordered, lambda r: r["symbol"]), "").alias("symbols"))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in report.schema)
    report = saved(report.mapInArrow(_repairs, f"{fields}, cost long, audit string, kept array<struct<place:long,role:string>>"), "repairs")
    kept = report.select(F.col("conv_id").alias("id"), F.posexplode("kept").alias("position", "kept")).select(
        "id", "position", F.col("kept.place").alias("source"), F.col("kept.role").alias("new_role"))
    repaired = kept.join(rows, F.col("id").eqNullSafe(F.col("conv_id")) & (F.col("source") == F.col("place")), "left").select(
        F.col("id").alias("conv_id"), "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return Repair(report.drop("symbols", "kept"), repaired)


def _line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the lines of each conversation, joined by line breaks; reads sorted rows one after the other."""
    names, current, digest = ["conv_id", "sha256"], None, None
    for batch in batches:
        done = []
        for conversation, line in zip(batch.column("conv_id"), batch.column("line").to_pylist()):
            if digest is not None and conversation == current:
                digest.update(b"\n")
            else:
                if digest is not None:
                    done.append((current.as_py(), digest.hexdigest()))
                current, digest = conversation, hashlib.sha256()
            digest.update(line.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], batch.column("conv_id").type), pa.array([d[1] for d in done])], names)
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current.as_py()], current.type), pa.array([digest.hexdigest()])], names)


def repair_digests(turns: DataFrame) -> DataFrame:
    """The report of :func:`repair_conversations` with a hash of each repaired conversation, written as ``role:text`` lines."""
    report, repaired = repair_conversations(turns)
    lines = repaired.select("conv_id", "position", F.concat_ws(":", "role", "text").alias("line"))
    kind = lines.schema["conv_id"].dataType.simpleString()
    hashes = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "line").mapInArrow(
        _line_hashes, f"conv_id {kind}, sha256 string").withColumnRenamed("conv_id", "id")
    return report.join(hashes, F.col("conv_id").eqNullSafe(F.col("id")), "left").select(
        *report.columns, F.coalesce("sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
