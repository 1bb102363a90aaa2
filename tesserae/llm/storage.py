"""Intermediate tables on the storage that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage, survives lost executors, and gives the planner the true size of the table.
    """
    spark = df.sparkSession
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
    path = f"{base.rstrip('/')}/tesserae-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
