"""Live customer sessions: merge new events into existing sessions and emit the changes.

A late event can bridge two sessions of a customer; the two are then
replaced by one session holding both totals, and the replaced sessions are
retracted.  :func:`stitch` performs one such step for a load of new events
against the current session table, touching only the customers that appear
in the load.  :func:`replay` rebuilds the session table from history one
load at a time and returns every change it made.  The streaming form runs
:func:`stitch` per micro-batch (:mod:`plateflow.streaming.stitching`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions.columns import duration_us

SESSION_COLS = ["customer_id", "session_start", "session_end", "spend", "orders"]
SESSION_SCHEMA = "customer_id string, session_start timestamp, session_end timestamp, spend decimal(28,2), orders bigint"
_SESSION = "struct<session_start: timestamp, session_end: timestamp, spend: decimal(28,2), orders: bigint>"


def merge_intervals(intervals: DataFrame, gap_us: int) -> DataFrame:
    """Merge each customer's intervals whose distance is at most ``gap_us``.

    ``intervals`` has ``customer_id, _s, _e`` (epoch micros), ``spend``,
    ``orders`` and ``session``, the stored session that an interval stands for
    or null.  Returns the session columns and ``merged``, the stored sessions
    that went into each.

    Intervals that start within the same stretch of one gap always belong
    together, so they are summed first.  What is left of a customer is at most
    one row per gap of time, however many orders there are.  Sorted by start,
    such a row opens a new session when it starts more than a gap after the
    latest end before it.
    """
    cells = intervals.groupBy("customer_id", F.floor(F.col("_s") / F.lit(max(gap_us, 1))).alias("_cell")).agg(
        F.min("_s").alias("_s"),
        F.max("_e").alias("_e"),
        F.sum("spend").alias("spend"),
        F.sum("orders").alias("orders"),
        F.collect_list("session").alias("merged"),
    )
    by_start = Window.partitionBy("customer_id").orderBy("_s")
    latest_end = F.max("_e").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col("_s") - latest_end > F.lit(gap_us)).cast("int"), F.lit(1))
    numbered = cells.withColumn("_opens", opens).withColumn("_seq", F.sum("_opens").over(by_start))
    return numbered.groupBy("customer_id", "_seq").agg(
        F.timestamp_micros(F.min("_s")).alias("session_start"),
        F.timestamp_micros(F.max("_e")).alias("session_end"),
        F.sum("spend").cast("decimal(28,2)").alias("spend"),
        F.sum("orders").cast("long").alias("orders"),
        F.flatten(F.collect_list("merged")).alias("merged"),
    ).drop("_seq")


def next_sessions(state: DataFrame, new_events: DataFrame, gap: str = "5 minutes") -> DataFrame:
    """The session table after one load of placed events, with what :func:`session_changes` needs.

    Each session carries ``merged``: the earlier sessions that went into it,
    or null if its customer does not appear in the load.
    """
    gap_us = duration_us(gap)
    points = new_events.filter(F.col("customer_id").isNotNull() & F.col("total_amount").isNotNull()).select(
        "customer_id",
        F.unix_micros("event_time").alias("_s"),
        F.unix_micros("event_time").alias("_e"),
        F.col("total_amount").cast("decimal(28,2)").alias("spend"),
        F.lit(1).cast("long").alias("orders"),
        F.lit(None).cast(_SESSION).alias("session"),
    )
    touched = points.select("customer_id").distinct()
    old = state.join(touched, "customer_id", "left_semi").select(
        "customer_id",
        F.unix_micros("session_start").alias("_s"),
        F.unix_micros("session_end").alias("_e"),
        "spend",
        "orders",
        F.struct(*SESSION_COLS[1:]).alias("session"),
    )
    kept = state.join(touched, "customer_id", "left_anti").withColumn("merged", F.lit(None).cast(f"array<{_SESSION}>"))
    return kept.unionByName(merge_intervals(old.unionByName(points), gap_us))


def session_changes(sessions: DataFrame) -> DataFrame:
    """Upserts and deletes of one load, from its :func:`next_sessions`."""
    now = F.struct(*SESSION_COLS[1:])
    upsert = F.filter(F.array(F.struct(now.alias("s"), F.lit("upsert").alias("change"))), lambda c: ~F.array_contains("merged", c["s"]))
    gone = F.filter("merged", lambda s: s != now)
    deletes = F.transform(gone, lambda s: F.struct(s.alias("s"), F.lit("delete").alias("change")))
    changes = sessions.filter("merged IS NOT NULL").select("customer_id", F.explode(F.concat(upsert, deletes)).alias("_c"))
    return changes.select("customer_id", "_c.s.*", "_c.change")


def stitch(state: DataFrame, new_events: DataFrame, gap: str = "5 minutes") -> tuple[DataFrame, DataFrame]:
    """Apply one load of placed events to the session table.

    Returns ``(new_state, changes)``.  ``changes`` has the session columns
    plus ``change``: ``upsert`` for a new or grown session, ``delete`` for
    every session that was replaced.  A session is identified by customer,
    start and end, so a grown session retracts its earlier extent.
    """
    sessions = next_sessions(state, new_events, gap)
    return sessions.select(*SESSION_COLS), session_changes(sessions)


def replay(placed: DataFrame, out: str, gap: str = "5 minutes", loads: int = 4) -> DataFrame:
    """Rebuild live sessions from the placed log in arrival order; return all changes.

    The log is cut into ``loads`` consecutive offset ranges (the same range
    in every partition, as a stream source reading a bounded number of
    offsets per trigger would), and the loads are applied in order with
    :func:`next_sessions`.  Records that arrived late land in a later load than
    their neighbours in time, which is what makes sessions merge.  The
    session table after each load and each load's changes are written under
    ``out`` (a fresh folder in shared storage), keeping lineage one step
    long.  Changes carry ``load_no``.
    """
    spark = placed.sparkSession
    top = placed.agg(F.max("offset").alias("m")).first()["m"]
    if top is None:
        return spark.createDataFrame([], SESSION_SCHEMA + ", change string, load_no int")
    width = top // loads + 1
    rows = placed.select("customer_id", "event_time", "total_amount", F.floor(F.col("offset") / F.lit(width)).cast("int").alias("_load"))
    state = spark.createDataFrame([], SESSION_SCHEMA)
    for load in range(loads):
        stitched = next_sessions(state, rows.filter(F.col("_load") == F.lit(load)), gap)
        stitched.write.mode("errorifexists").parquet(f"{out}/state/{load}")
        stitched = spark.read.parquet(f"{out}/state/{load}")
        session_changes(stitched).withColumn("load_no", F.lit(load)).write.mode("append").parquet(f"{out}/changes")
        state = stitched.select(*SESSION_COLS)
    return spark.read.parquet(f"{out}/changes")
