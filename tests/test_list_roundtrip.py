"""Round trip of list literals: Python's own repr of random string lists must parse back exactly."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tesserae.functions.lists import parse_list_literal, split_list_raw

# Characters that stress the literal syntax: both quotes, commas, brackets, backslashes, control
# characters, non-breaking space, accents, characters outside the basic plane, and line breaks.
ALPHABET = st.sampled_from(list("ab ,'\"[]\\\n\t\r\x07\x00\xa0é€😀\U0001f1eb x1"))
LISTS = st.lists(st.lists(st.text(ALPHABET, max_size=12), max_size=5), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(LISTS)
def test_python_repr_round_trips(spark, lists):
    cells = [(repr(items),) for items in lists]
    df = spark.createDataFrame(cells, "cell string")
    got = [r.items for r in df.select(parse_list_literal(F.col("cell")).alias("items")).collect()]
    assert got == lists


def test_malformed_cells_are_null(spark):
    # Made-up malformed list cells.
    cells = ["['a'", "['a' 'b']", "[a]", "['a',,]", "'a'", "[\"x']", "", "['a'] trailing"]
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    assert [r.items for r in df.select(parse_list_literal(F.col("cell")).alias("items")).collect()] == [None] * len(cells)


def test_raw_split_keeps_quotes(spark):
    df = spark.createDataFrame([("['Acme, Inc.', \"Jo's\"]",), ("[]",)], "cell string")
    got = [r.items for r in df.select(split_list_raw(F.col("cell")).alias("items")).collect()]
    assert got == [["'Acme", " Inc.'", " \"Jo's\""], [""]]
