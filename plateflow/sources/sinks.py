"""Sinks with exactly-once commits on plain Parquet folders, without deletes.

Streaming writes go through Spark's file sink (whose ``_spark_metadata`` log
makes each micro-batch visible atomically) or through ``foreachBatch``
writers: every attempt at a batch writes a folder of its own, and a manifest
names the one that counts.  Batch outputs are
published as new versions next to the old ones, made current by a marker
written after the data; nothing the caller points at is ever overwritten
or removed (old versions are left to the table's retention process).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from plateflow.session import ensure_checkpoint_dir

BatchWriter = Callable[[DataFrame, int], None]


def _read_if_there(spark: SparkSession, path: str) -> list[Row] | None:
    """The lines of a text file, or None if no such file exists.

    Any other error is raised: a storage fault must not look like an absent
    table or an uncommitted batch.
    """
    try:
        return spark.read.text(path).collect()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _append_lines(spark: SparkSession, lines: Sequence[str], path: str) -> None:
    """Write a small text file; it appears whole or not at all."""
    spark.createDataFrame([(line,) for line in lines], "line string").coalesce(1).write.mode("errorifexists").text(path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether some attempt at writing ``folder`` with :func:`write_once` counts."""
    return bool(_read_if_there(spark, f"{folder}/_manifest"))


def write_once(df: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> bool:
    """Write ``df`` to ``folder`` unless an earlier attempt already committed it.

    Each attempt writes to ``<folder>/attempt=<id>``; a manifest written
    after the data names the attempt that counts.  A batch that is replayed
    after a crash finds its own manifest and writes nothing.  Files of an
    attempt that broke off are in no manifest, so readers never see them, and
    nothing is ever deleted.  Returns whether it wrote.
    """
    if is_committed(df.sparkSession, folder):
        return False
    attempt = f"attempt={uuid.uuid4().hex}"
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{folder}/{attempt}")
    _append_lines(df.sparkSession, [f"{folder.rstrip('/').rsplit('/', 1)[-1]}/{attempt}"], f"{folder}/_manifest")
    return True


def batch_folder_writer(path: str, partition_by: Sequence[str] = ()) -> BatchWriter:
    """``foreachBatch`` writer: batch ``n`` goes to ``<path>/batch_id=n`` exactly once."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_once(df, f"{path}/batch_id={batch_id}", partition_by)

    return write


def split_writer(routes: dict[str, tuple[Column, str]]) -> BatchWriter:
    """``foreachBatch`` writer sending rows that match each condition to its own folder.

    ``routes`` maps a name to ``(condition, path)``; each output is written
    once per batch id.  The batch is cached so the input is read a single
    time for all routes.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            for cond, path in routes.values():
                write_once(df.filter(cond), f"{path}/batch_id={batch_id}")
        finally:
            df.unpersist()

    return write


def read_batches(spark: SparkSession, path: str, name: str = "batch_id") -> DataFrame:
    """All committed folders ``<path>/<name>=...`` written by :func:`write_once`, with ``name`` as a column."""
    counted: dict[str, str] = {}
    for (line,) in _read_if_there(spark, f"{path}/{name}=*/_manifest") or []:
        folder = line.split("/")[0]
        # Two writers at once may both have signed; every reader takes the same one.
        counted[folder] = min(line, counted.get(folder, line))
    if not counted:
        raise FileNotFoundError(f"no committed {name} under {path}")
    return spark.read.option("basePath", path).parquet(*[f"{path}/{line}" for line in sorted(counted.values())]).drop("attempt")


def latest_per_key(changelog: DataFrame, keys: Sequence[str], order: Sequence[str], tombstone: Column | None = None) -> DataFrame:
    """Compact a changelog to the newest row per key; a tombstone deletes the key.

    One partial aggregation (max of an ordered struct), so a key that
    changes constantly is reduced on every task before the shuffle.
    """
    value_cols = [c for c in changelog.columns if c not in set(keys) | set(order)]
    marked = changelog.withColumn("_dead", tombstone if tombstone is not None else F.lit(False))
    latest = marked.groupBy(*keys).agg(F.max(F.struct(*order, *value_cols, "_dead")).alias("_last"))
    out = [F.col(c) if c in keys else F.col(f"_last.{c}").alias(c) for c in changelog.columns]
    return latest.filter(~F.col("_last._dead")).select(*out)


def _versions(spark: SparkSession, table_path: str) -> list[str]:
    return sorted(r[0] for r in _read_if_there(spark, f"{table_path}/_versions/*") or [])


def _next_version(spark: SparkSession, table_path: str) -> str:
    """A name that sorts after all versions of the table, whatever any machine's clock says."""
    versions = _versions(spark, table_path)
    number = int(versions[-1].split("-")[0]) + 1 if versions else 1
    return f"{number:015d}-{uuid.uuid4().hex}"


def publish_version(df: DataFrame, table_path: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version of a table and make it current.

    Data goes to ``<table>/v=<version>``; only after that write commits is
    a marker ``<table>/_versions/<version>`` written.  Readers take the
    newest marked version, so they see the old table or the new one, never
    a partial write, and nothing is overwritten or deleted.
    """
    version = _next_version(df.sparkSession, table_path)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{table_path}/v={version}")
    _append_lines(df.sparkSession, [version], f"{table_path}/_versions/{version}")
    return version


def read_current(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The current rows of a table written by :func:`publish_version` or :func:`upsert`, or None."""
    buckets = _bucket_versions(spark, table_path)
    if buckets:
        return _read_buckets(spark, table_path, buckets).drop("bucket")
    versions = _versions(spark, table_path)
    return spark.read.parquet(f"{table_path}/v={versions[-1]}") if versions else None


def _bucket_versions(spark: SparkSession, table_path: str) -> dict[int, str]:
    """The newest version that wrote each bucket of a table."""
    lines = [row[0].split() for row in _read_if_there(spark, f"{table_path}/_buckets/*") or []]
    return {int(bucket): version for version, bucket in sorted(lines)}


def _read_buckets(spark: SparkSession, table_path: str, versions: dict[int, str]) -> DataFrame:
    paths = [f"{table_path}/table_version={version}/bucket={bucket}" for bucket, version in versions.items()]
    return spark.read.option("basePath", table_path).parquet(*paths).drop("table_version")


def upsert(spark: SparkSession, table_path: str, changes: DataFrame, keys: Sequence[str], order: Sequence[str], buckets: int = 64) -> list[int]:
    """Merge ``changes`` into a table with one row per key: the newest by ``order`` wins, of equals the one written last.

    The table is split into ``buckets`` by a hash of the keys.  Only buckets
    that hold a changed key are read and written again, so the work follows
    the size of the change; choose ``buckets`` so that one fits a task, and
    keep it for the life of the table.  A manifest written last switches all
    of them over at once.  Returns the buckets written.
    """
    ensure_checkpoint_dir(spark)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    changes = changes.withColumn("bucket", bucket).withColumn("_write", F.lit(1)).checkpoint()
    touched = sorted(row.bucket for row in changes.select("bucket").distinct().collect())
    if not touched:
        return []
    known = _bucket_versions(spark, table_path)
    old = {b: known[b] for b in touched if b in known}
    merged = changes
    if old:
        merged = _read_buckets(spark, table_path, old).withColumn("_write", F.lit(0)).unionByName(changes)
    version = f"{max((int(v.split('-')[0]) for v in known.values()), default=0) + 1:015d}-{uuid.uuid4().hex}"
    merged = latest_per_key(merged, [*keys, "bucket"], [*order, "_write"]).drop("_write")
    merged.repartition("bucket").write.mode("errorifexists").partitionBy("bucket").parquet(f"{table_path}/table_version={version}")
    _append_lines(spark, [f"{version} {b}" for b in touched], f"{table_path}/_buckets/{version}")
    return touched


def replace_days(df: DataFrame, table_path: str, day_col: str = "day") -> str:
    """Publish ``df`` as the new content of the days it covers; other days keep their rows.

    The rows go to a new version partitioned by day; :func:`read_days`
    takes each day from the newest version that holds it.
    """
    return publish_version(df, table_path, [day_col])


def read_days(spark: SparkSession, table_path: str, day_col: str = "day") -> DataFrame | None:
    """A day-partitioned table written by :func:`replace_days`: each day from its newest version."""
    versions = _versions(spark, table_path)
    if not versions:
        return None
    paths = [f"{table_path}/v={v}" for v in versions]
    rows = spark.read.option("basePath", table_path).parquet(*paths).withColumn("v", F.col("v").cast("string"))
    newest = rows.groupBy(day_col).agg(F.max("v").alias("_newest"))
    return rows.join(newest, day_col).filter(F.col("v") == F.col("_newest")).drop("v", "_newest")


def kafka_options(bootstrap: str, topic: str | None = None) -> dict[str, str]:
    """Options for Spark's Kafka source or sink (needs the spark-sql-kafka package).

    The Kafka sink is at-least-once; exactly-once results need the file
    sinks above.
    """
    opts = {"kafka.bootstrap.servers": bootstrap, "includeHeaders": "true"}
    if topic:
        opts["topic"] = topic
    return opts
