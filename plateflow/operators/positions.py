"""Saved positions of consumer groups: what their resets cost, and how they survive a change of record keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateflow import schemas as S
from plateflow.functions.columns import duration_us, key_hash_partition
from plateflow.operators.events import rekey
from plateflow.operators.log import decode_log, decoded_order_id, latest_commit_per_partition
from plateflow.operators.ordered import running_total


def read_ranges(commits: DataFrame) -> DataFrame:
    """The offsets that each commit says were read: ``start`` (null: from the earliest record) up to, not including, ``end``.

    A commit reads from the position the one before it left.  A manual reset
    only moves the position: its range is empty.  ``final`` is where the
    group stands after all its commits.
    """
    place = ["group_id", "topic", "partition"]
    reset = F.coalesce(F.col("metadata") == "manual reset", F.lit(False))
    history = commits.select(*place, "committed_at", "committed_offset", reset.alias("reset")).distinct()
    in_order = Window.partitionBy(*place).orderBy("committed_at", "committed_offset", "reset")
    final = F.last("committed_offset").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    start = F.lag("committed_offset").over(in_order)
    end = F.when(F.col("reset"), start).otherwise(F.col("committed_offset"))
    return history.select(*place, "committed_at", start.alias("start"), end.alias("end"), final.alias("final"))


def consumer_read_audit(log: DataFrame, commits: DataFrame, bucket: int = 1000) -> DataFrame:
    """How often each group read each record of its partitions, and which records a reset made it skip.

    Ranges of offsets are dealt into buckets of ``bucket`` offsets, so a
    record meets only the commits near its own offset, and a partition with
    a third of the log spreads over many tasks.  One more range per group
    and partition covers the whole log and counts as no read; it brings in
    the records that nothing else does.
    """
    place = ["topic", "partition"]
    ends = log.groupBy(*place).agg(F.min("offset").alias("_least"), F.max("offset").alias("_most"))
    ranges = read_ranges(commits)
    every = ranges.groupBy("group_id", *place).agg(F.max("final").alias("final")).withColumns(
        {"committed_at": F.lit(None).cast("timestamp"), "start": F.lit(None).cast("long"), "end": F.lit(None).cast("long")}
    )
    first = F.greatest("start", "_least")
    last = F.when(F.col("committed_at").isNull(), F.col("_most")).otherwise(F.least(F.col("end") - 1, "_most"))
    spans = ranges.filter("end is not null").unionByName(every).join(ends, place).withColumns({"_first": first, "_last": last})
    slot = lambda offset: F.floor(F.col(offset) / bucket).cast("long")
    spans = spans.filter("_first <= _last").withColumn("_bucket", F.explode(F.sequence(slot("_first"), slot("_last"))))
    spans = spans.select("group_id", *place, "_bucket", "committed_at", "_first", "_last", "final")
    met = log.select(*place, "offset", slot("offset").alias("_bucket")).join(spans, [*place, "_bucket"])
    # Grouped by the join's own keys first, so that a shuffled join serves the counts too.
    reads = met.filter(F.col("offset").between(F.col("_first"), F.col("_last"))).groupBy(*place, "_bucket", "group_id", "offset").agg(
        F.count("committed_at").alias("reads"),
        F.min("committed_at").alias("first_read_at"),
        F.max("committed_at").alias("last_read_at"),
        F.max("final").alias("_final"),
    )
    skipped = (F.col("reads") == 0) & (F.col("offset") < F.col("_final"))
    return reads.select("group_id", *place, "offset", "reads", "first_read_at", "last_read_at", skipped.alias("skipped"))


def moved_records(log: DataFrame, n: int = 12) -> DataFrame:
    """Where each placed record goes when its key becomes the order id: ``old_partition, old_offset, key, partition, offset``.

    Records without a readable order id get a null key.  New offsets count
    up from 0 in each of the ``n`` partitions by record time, ties by the old
    coordinates.  Values and headers are left out, so only these few columns
    are sorted.
    """
    records = rekey(decode_log(log, [S.PLACED_TOPIC]), decoded_order_id()).select(
        F.col("partition").alias("old_partition"),
        F.col("offset").alias("old_offset"),
        F.col("key").cast("binary").alias("key"),
        F.unix_micros("timestamp").alias("_t"),
    )
    records = records.withColumn("partition", key_hash_partition("key", n))
    order = ["_t", "old_partition", "old_offset"]
    numbered = running_total(records, ["partition"], order, F.lit(1), "_n", chunk=duration_us("1 hour"))
    return numbered.select("old_partition", "old_offset", "key", "partition", (F.col("_n") - 1).cast("long").alias("offset"))


def rekeyed_log(log: DataFrame, moved: DataFrame) -> DataFrame:
    """The placed topic under its new keys, partitions and offsets; values, headers and times stay as they are."""
    old = log.filter(F.col("topic") == S.PLACED_TOPIC).select(
        "topic", F.col("partition").alias("old_partition"), F.col("offset").alias("old_offset"), "value", "timestamp", "headers"
    )
    return old.join(moved, ["old_partition", "old_offset"]).select(*S.LOG.names)


def translated_positions(moved: DataFrame, commits: DataFrame, n: int = 12) -> DataFrame:
    """Each group's position in each new partition: the least new offset that it has not read.

    So no record is skipped, at the price of ``reread_records`` that the
    group reads again.  Records are first counted between the saved
    positions of their old partition; groups meet only these counts, never
    the records.
    """
    latest = latest_commit_per_partition(commits.filter(F.col("topic") == S.PLACED_TOPIC)).select(
        "group_id", F.col("partition").alias("old_partition"), "committed_offset"
    )
    marks = latest.groupBy("old_partition").agg(F.collect_set("committed_offset").alias("_marks"))
    # The greatest saved position at or below the record; null if there is none.
    passed = F.array_max(F.filter("_marks", lambda mark: mark <= F.col("old_offset")))
    counts = moved.join(marks, "old_partition", "left").groupBy("partition", "old_partition", passed.alias("_passed")).agg(
        F.count(F.lit(1)).alias("_records"), F.min("offset").alias("_least")
    )
    groups = latest.select("group_id").distinct()
    places = groups.withColumn("partition", F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    found = places.join(counts, "partition", "left").join(latest, ["group_id", "old_partition"], "left")
    unread = F.col("committed_offset").isNull() | F.coalesce(F.col("_passed") >= F.col("committed_offset"), F.lit(False))
    totals = found.groupBy("group_id", "partition").agg(
        F.coalesce(F.sum("_records"), F.lit(0)).alias("records"),
        F.min(F.when(unread, F.col("_least"))).alias("_least"),
        F.coalesce(F.sum(F.when(unread, F.col("_records"))), F.lit(0)).alias("_unread"),
    )
    position = F.coalesce("_least", "records")
    # Offsets have no gaps and every unread record lies at or beyond the position.
    return totals.select(
        "group_id", "partition", "records", position.alias("committed_offset"), (F.col("records") - position - F.col("_unread")).alias("reread_records")
    )
