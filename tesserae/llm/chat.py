"""Canonical chat turns and training text from records of many layouts.

Chat data comes as lists of messages, prompt and response pairs, or instructions with an input. The
nested field paths of a record are hashed; the hash selects a declarative mapping that names the
fields of each turn. The turns are written in one template with a mask of the text to learn from,
and can be read back exactly.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "</turn>\n"
#: Without this, texts of more than 20 million characters would be read as null.
WHOLE_TEXTS = {"maxStringLen": str(2**31 - 1)}
TURNS = "array<struct<role:string,text:string>>"


class Messages(NamedTuple):
    """A list field whose items name their role and text; ``roles`` translates role names."""

    field: str
    role: str
    text: str
    roles: dict[str, str] = {}

    def paths(self) -> list[str]:
        return [f"{self.field}[].{self.role}", f"{self.field}[].{self.text}"]

    def schema(self) -> dict[str, str]:
        return {self.field: f"array<struct<`{self.role}`:string,`{self.text}`:string>>"}

    def turns(self, record: Column) -> Column:
        def turn(item: Column) -> Column:
            role = F.coalesce(item[self.role], F.lit(""))
            named = reduce(lambda other, pair: F.when(role == pair[0], pair[1]).otherwise(other), self.roles.items(), role)
            return F.struct(named.alias("role"), F.coalesce(item[self.text], F.lit("")).alias("text"))

        return F.transform(F.filter(record[self.field], lambda item: item.isNotNull()), turn)


class Fields(NamedTuple):
    """One turn per role, its text being the given fields that are not empty, a blank line between them."""

    parts: tuple[tuple[str, tuple[str, ...]], ...]

    def paths(self) -> list[str]:
        return [name for _, names in self.parts for name in names]

    def schema(self) -> dict[str, str]:
        return {name: "string" for name in self.paths()}

    def turns(self, record: Column) -> Column:
        def text(names: tuple[str, ...]) -> Column:
            return F.array_join(F.filter(F.array(*[record[n] for n in names]), lambda part: part != ""), "\n\n")

        return F.array(*[F.struct(F.lit(role).alias("role"), text(names).alias("text")) for role, names in self.parts])


LAYOUTS: dict[str, Messages | Fields] = {
    "messages": Messages("messages", "role", "content"),
    "turns": Messages("turns", "role", "text"),
    "conversations": Messages("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
    "prompt_response": Fields((("user", ("prompt",)), ("assistant", ("response",)))),
    "prompt_completion": Fields((("user", ("prompt",)), ("assistant", ("completion",)))),
    "system_prompt_response": Fields((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
    "instruction_output": Fields((("user", ("instruction",)), ("assistant", ("output",)))),
    "instruction_input_output": Fields((("user", ("instruction", "input")), ("assistant", ("output",)))),
}


def _fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(F.array_distinct(paths)), ","))


def field_paths(record: Column, lists: list[str]) -> Column:
    """Names of the fields of a JSON record, and ``list[].name`` for those inside the given list fields."""
    fields = F.from_json(record, "map<string,string>", WHOLE_TEXTS)

    def inside(name: str) -> Column:
        items = F.filter(F.from_json(fields[name], "array<map<string,string>>", WHOLE_TEXTS), lambda item: item.isNotNull())
        names = F.transform(F.flatten(F.transform(items, F.map_keys)), lambda key: F.concat(F.lit(f"{name}[]."), key))
        return F.coalesce(names, F.array().cast("array<string>"))

    return F.concat(F.map_keys(fields), *map(inside, lists))


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """Add ``layout`` and ``turns`` to JSON records of any known layout, or replace them; other columns stay.

    Fields that no layout uses don't change a record's fingerprint. Null roles and texts become empty.
    Where the record is null, no JSON object, or of an unknown layout, both new columns are null.
    """
    lists = sorted({m.field for m in LAYOUTS.values() if isinstance(m, Messages)})
    known = sorted({path for m in LAYOUTS.values() for path in m.paths()})
    schema = ",".join(f"`{n}` {t}" for n, t in sorted({n: t for m in LAYOUTS.values() for n, t in m.schema().items()}.items()))
    found = records.withColumns({
        "__print": _fingerprint(F.array_intersect(field_paths(F.col(record), lists), F.array(*map(F.lit, known)))),
        "__record": F.from_json(F.col(record), schema, WHOLE_TEXTS),
    })
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for name, mapping in LAYOUTS.items():
        same = F.col("__print") == _fingerprint(F.array(*map(F.lit, mapping.paths())))
        layout = F.when(same, name).otherwise(layout)
        turns = F.when(same, mapping.turns(F.col("__record"))).otherwise(turns)
    return found.withColumns({"layout": layout, "turns": turns}).drop("__print", "__record")


def escape(text: Column) -> Column:
    """Put a backslash before backslashes and into anything that reads like the template's own marks."""
    return F.regexp_replace(text, r"(\\|(?<=<)/(?=turn>)|#(?=## ))", r"\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(records: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` to rows with ``turns``, or replace them; other columns stay.

    A turn reads ``### role: text</turn>`` and a line break. ``loss_spans`` holds ``start`` (from 0) and
    ``length`` in characters of each text of the role to learn from. No turns give an empty text;
    null turns give nulls.
    """
    parts = F.transform("turns", lambda t: F.struct(
        (t["role"] == learn_from).alias("learn"),
        F.concat(F.lit("### "), F.regexp_replace(escape(t["role"]), ":", r"\\:"), F.lit(": ")).alias("head"),
        escape(t["text"]).alias("body")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,length:long>>").alias("spans"))

    def step(so_far: Column, part: Column) -> Column:
        begin, length = so_far["at"] + F.length(part["head"]), F.length(part["body"]).cast("long")
        span = F.array(F.struct(begin.alias("start"), length.alias("length")))
        return F.struct(
            (begin + length + len(TURN_END)).alias("at"),
            F.when(part["learn"], F.concat(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"))

    written = F.array_join(F.transform("__parts", lambda p: F.concat(p["head"], p["body"], F.lit(TURN_END))), "")
    return records.withColumn("__parts", parts).withColumns({
        "formatted": written, "loss_spans": F.aggregate("__parts", start, step, lambda end: end["spans"]),
    }).drop("__parts")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, exactly as they were before formatting."""
    segments = F.filter(F.split(formatted, TURN_END), lambda s: s != "")
    head = r"(?s)^### ((?:[^\\:]|\\.)*+): (.*)$"
    return F.transform(segments, lambda s: F.struct(
        unescape(F.regexp_extract(s, head, 1)).alias("role"), unescape(F.regexp_extract(s, head, 2)).alias("text")))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask in order, as it was before formatting."""
    return F.array_join(F.transform(
        spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def conversation_records(turns: DataFrame) -> DataFrame:
    """One JSON record per conversation from rows of ``conv_id, turn, role, text``.

    Turns are ordered by their number, then by role and text where numbers repeat; a missing number comes first.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    messages = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return ordered.select("conv_id", F.to_json(F.struct(messages.alias("turns"))).alias("record"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and sum up what can be read back from the formatted text."""
    formatted = format_turns(canonical_turns(conversation_records(turns))).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")

    def digest(text: Column) -> Column:
        return F.sha2(F.encode(text, "UTF-8"), 256)

    return formatted.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(lines).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), digest(F.col("learned")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
