"""Readers and writers for the record log.

The tested path is a Parquet copy of the log (one row per record with
``topic, partition, offset, key, value, timestamp, headers``), read whole
or as a stream of files.  :func:`kafka_log` reads the same shape straight
from Kafka with Spark's Kafka source (the spark-sql-kafka package must be
on the classpath).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow import schemas as S
from plateflow.sources.sinks import kafka_options
from plateflow.sources.tables import read_table, stream_table, table_path


def read_log(spark: SparkSession, root: str, topics: list[str] | None = None) -> DataFrame:
    """The stored log, optionally limited to ``topics`` (the filter reaches the scan)."""
    log = read_table(spark, root, "topic_log")
    return log.filter(F.col("topic").isin(*topics)) if topics else log


def write_log(records: DataFrame, root: str) -> None:
    """Write records so that :func:`read_log` and every log job can read them under ``root``.

    Files hold ranges of one partition each, in offset order, however large
    the partition.  An existing log is never touched: the write fails.
    """
    order = ["topic", "partition", "offset"]
    ordered = records.select(*S.LOG.names).repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.write.mode("errorifexists").parquet(table_path(root, "topic_log"))


def send_log(records: DataFrame, bootstrap: str) -> None:
    """Send records to a Kafka broker (needs the spark-sql-kafka package), each partition in offset order.

    The broker numbers them anew.  A task that is run again sends its records
    again, so consumers must tolerate repeats.
    """
    ordered = records.repartition("topic", "partition").sortWithinPartitions("topic", "partition", "offset")
    ordered.select("topic", "partition", "key", "value", "headers").write.format("kafka").options(**kafka_options(bootstrap)).save()


def stream_log(spark: SparkSession, root: str, topics: list[str] | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored log as a stream, in bounded micro-batches when ``max_files_per_trigger`` is set.

    Each reader keeps its own position in its own checkpoint, so several
    consumers of one log each see every record.
    """
    log = stream_table(spark, root, "topic_log", max_files_per_trigger)
    return log.filter(F.col("topic").isin(*topics)) if topics else log


def kafka_log(
    spark: SparkSession,
    bootstrap: str,
    topics: list[str],
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The same record shape read from Kafka as a stream (headers included)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select("topic", "partition", "offset", "key", "value", "timestamp", "headers")


def text_records(df: DataFrame, topic: str, value_col: str = "value", key_col: str | None = None) -> DataFrame:
    """Plain strings as log records on ``topic``, keyed by ``key_col`` or unkeyed."""
    key = F.col(key_col).cast("binary") if key_col else F.lit(None).cast("binary")
    return df.select(
        F.lit(topic).alias("topic"),
        key.alias("key"),
        F.col(value_col).cast("binary").alias("value"),
        F.array().cast(S.HEADERS).alias("headers"),
    )
