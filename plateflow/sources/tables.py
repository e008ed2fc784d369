"""Readers for the stored order tables.

Tables are Parquet folders or files named after the table under one root
(``<root>/<name>.parquet``).  Batch reads go through ``spark.read`` so that
column pruning and filter pushdown reach the scan; streaming reads replay the
same files through ``readStream`` with a fixed schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from plateflow import schemas

# Schemas of the stored tables, for streaming reads (which never infer).
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "placed_events": schemas.PLACED,
    "status_events": schemas.STATUS,
    "cancel_events": schemas.CANCELLED,
    "topic_log": schemas.LOG,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table, replaying its Parquet files in order.

    A single-file table is read through its folder with a glob filter, since
    the file source only streams directories.
    """
    path = table_path(root, name)
    schema = TABLE_SCHEMAS.get(name) or read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
