"""Readers and writers for the file formats the jobs consume and produce.

Readers return DataFrames with explicit column names and types; writers are distributed (every task
writes its own part file) and never pull rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tesserae.functions.text import field, fields


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_corpus(spark: SparkSession, path: str, with_path: bool = False) -> DataFrame:
    """Every line of every file under ``path`` as ``doc, text``, ``doc`` being the file's base name.

    Line breaks may be ``\\n`` or ``\\r\\n``, and a lone ``\\r`` stays in its line; gzip files (``.gz``) are decompressed on the fly.
    Empty lines are kept as empty strings; empty files give no rows. Base names can collide across
    folders, so ``with_path=True`` adds the full ``path`` as well.
    """
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    cols = [F.col("_metadata.file_name").alias("doc"), F.regexp_replace("value", r"\r\z", "").alias("text")]
    if with_path:
        cols.append(F.col("_metadata.file_path").alias("path"))
    return lines.select(*cols)


def read_delimited(spark: SparkSession, path: str, sep: str, columns: dict[int, tuple[str, str]]) -> DataFrame:
    """Headerless, unquoted records split on every ``sep``; ``columns`` maps a field index to (name, type).

    Short records give NULL fields and text that does not fit the type gives NULL, never an error.
    """
    parts = fields(F.col("value"), sep)
    return spark.read.text(path).select(*[_typed(field(parts, i), t).alias(n) for i, (n, t) in columns.items()])


def split_delimited(df: DataFrame, column: str, sep: str, columns: dict[int, tuple[str, str]]) -> DataFrame:
    """The same positional split as :func:`read_delimited`, for a text column already loaded (batch or stream)."""
    parts = fields(F.col(column), sep)
    return df.select(*[_typed(field(parts, i), t).alias(n) for i, (n, t) in columns.items()])


def _typed(value: Column, type_name: str) -> Column:
    return value if type_name == "string" else value.try_cast(type_name)


def read_csv(
    spark: SparkSession,
    path: str,
    types: dict[str, str] | None = None,
    multiline: bool = False,
    infer: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """CSV with a header. Columns are read by header name as text and then cast by name with ``types``.

    ``multiline`` accepts quoted fields with commas, doubled quotes and line breaks; such a file cannot
    be split, so one file is read by one task, and ``partitions`` then spreads the rows over that many
    tasks before any parsing work. ``infer`` asks Spark to infer types (an extra pass).
    """
    reader = spark.read.option("header", "true").option("quote", '"').option("escape", '"')
    if multiline:
        reader = reader.option("multiLine", "true")
    if infer:
        reader = reader.option("inferSchema", "true")
    df = reader.csv(path)
    for name, type_name in (types or {}).items():
        df = df.withColumn(name, F.col(name).try_cast(type_name))
    if partitions is not None:
        df = df.repartition(partitions)
    return df


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON Lines, with an explicit schema when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def _text_or_empty(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def key_value_lines(df: DataFrame, key: str | None, value: str) -> DataFrame:
    """``JSON key <TAB> JSON value`` lines; a missing key is written as ``null``."""
    def as_json(name: str | None) -> Column:
        if name is None:
            return F.lit("null")
        item = F.to_json(F.array(F.col(name)))
        return F.coalesce(F.substring(item, F.lit(2), F.length(item) - 2), F.lit("null"))

    return df.select(F.concat_ws("\t", as_json(key), as_json(value)).alias("value"))


def write_key_value(df: DataFrame, path: str, key: str | None, value: str) -> None:
    """Write ``JSON key <TAB> JSON value`` text lines to a new folder."""
    key_value_lines(df, key, value).write.mode("errorifexists").text(path)


def report_lines(df: DataFrame, columns: Sequence[str], sep: str = ", ") -> DataFrame:
    """Unquoted, headerless report lines; NULL is written as an empty field so columns never shift."""
    return df.select(F.concat_ws(sep, *[_text_or_empty(F.col(c)) for c in columns]).alias("value"))


def write_report(df: DataFrame, path: str, columns: Sequence[str], sep: str = ", ", single_file: bool = False) -> None:
    """Write report lines to a new folder; fails if the target exists. ``single_file`` funnels into one task."""
    lines = report_lines(df, columns, sep)
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a typed table as Parquet."""
    df.write.mode(mode).parquet(path)
