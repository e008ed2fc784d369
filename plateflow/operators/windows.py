"""Event-time windows: tumbling counts and sums, sessions, sliding counts, lateness.

Tumbling windows use Spark's ``window`` (epoch-aligned ``[start, end)``,
empty windows absent), so the same functions serve batch tables and
watermarked streams.  Sessions and sliding counts have batch forms built on
:mod:`plateflow.operators.ordered`, which keep a hot customer or courier
from landing in one task; the streaming forms live in
:mod:`plateflow.streaming`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.functions.columns import duration_us
from plateflow.operators.events import outcome_merge, pickup_filter
from plateflow.operators.ordered import range_sum, running_total, sessionize

def windowed_aggregate(
    events: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[Column],
    size: str,
    time_col: str = "event_time",
    session: bool = False,
) -> DataFrame:
    """A fold per key and window: ``groupBy(keys, window).agg(aggs)``.

    ``size`` is the tumbling window length, or the inactivity gap when
    ``session`` is true (Spark session windows; they end one gap after the
    last event).  Spark's partial and final aggregation play the part of the
    adder and merger; output has the keys, ``window_start``, ``window_end``
    and the aggregates.  For per-customer sessions over large tables prefer
    :func:`customer_session_spend`, which never puts one key in one task.
    """
    window = F.session_window(time_col, size) if session else F.window(time_col, size)
    grouped = events.groupBy(*keys, window.alias("w")).agg(*aggs)
    return grouped.select(
        *keys,
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *[c for c in grouped.columns if c not in set(keys) | {"w"}],
    )


def restaurant_throughput(placed: DataFrame, size: str = "1 minute", time_col: str = "event_time") -> DataFrame:
    """Placed events per restaurant and tumbling window (rows, not distinct orders)."""
    return windowed_aggregate(
        placed.filter(F.col("restaurant_id").isNotNull()),
        ["restaurant_id"],
        [F.count(F.lit(1)).alias("order_count")],
        size,
        time_col,
    )


def restaurant_revenue(placed: DataFrame, size: str = "5 minutes", time_col: str = "event_time") -> DataFrame:
    """Exact revenue per restaurant and tumbling window; later cancellations still count."""
    return windowed_aggregate(
        placed.filter(F.col("restaurant_id").isNotNull() & F.col("total_amount").isNotNull()),
        ["restaurant_id"],
        [F.sum("total_amount").cast("decimal(28,2)").alias("revenue")],
        size,
        time_col,
    )


def outcome_counts(status: DataFrame, cancelled: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Outcomes (delivered, failed, cancelled) per tumbling window."""
    return windowed_aggregate(
        outcome_merge(status, cancelled), ["outcome"], [F.count(F.lit(1)).alias("outcome_count")], size
    )


def customer_session_spend(
    placed: DataFrame,
    gap: str = "5 minutes",
    time_col: str = "event_time",
    chunk: str = "20 minutes",
) -> DataFrame:
    """Spend per customer activity session (batch form).

    A session is a maximal run of a customer's orders whose consecutive
    times differ by at most ``gap``; it runs from its first to its last
    order.  Orders at the same instant are summed first (partial
    aggregation), then sessions are numbered with a bounded look-back per
    time chunk and summed again, so no customer's history is ever gathered
    in one task.
    """
    gap_us, chunk_us = duration_us(gap), max(duration_us(chunk), duration_us(gap))
    points = (
        placed.filter(F.col("customer_id").isNotNull() & F.col("total_amount").isNotNull())
        .groupBy("customer_id", F.unix_micros(time_col).alias("_t"))
        .agg(F.sum("total_amount").alias("_spend"), F.count(F.lit(1)).alias("_orders"))
    )
    sessions = sessionize(points, ["customer_id"], "_t", gap_us, chunk_us, ["_spend", "_orders"])
    return sessions.select(
        "customer_id",
        F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"),
        F.col("_spend").cast("decimal(28,2)").alias("spend"),
        F.col("_orders").cast("long").alias("orders"),
    )


def courier_pickups_sliding(
    status: DataFrame,
    size_ms: int = 600_000,
    trailing_only: bool = False,
    chunk_ms: int = 2_400_000,
) -> DataFrame:
    """Pickups per courier in event-anchored sliding windows, both ends inclusive.

    Each pickup at ``t`` (ms) anchors a window ``[t - size, t]`` and, unless
    ``trailing_only``, a window ``[t + 1, t + 1 + size]``.  A window is kept
    when it holds at least one pickup of the courier.  Counts come from a
    range-frame sum over pickups and anchors that share a time chunk (plus a
    one-window halo), never from pairing pickups with each other.
    """
    t_ms = F.floor(F.unix_micros("event_time") / F.lit(1000)).cast("long")
    points = pickup_filter(status).groupBy("courier_id", t_ms.alias("_t")).agg(F.count(F.lit(1)).alias("_w"))
    trailing = points.select("courier_id", "_t")
    anchors = trailing
    if not trailing_only:
        anchors = anchors.unionByName(points.select("courier_id", (F.col("_t") + 1 + size_ms).alias("_t")))
    anchors = anchors.distinct().withColumn("_w", F.lit(0).cast("long")).withColumn("_anchor", F.lit(True))
    rows = points.withColumn("_anchor", F.lit(False)).unionByName(anchors)
    counted = range_sum(rows, ["courier_id"], "_t", "_w", size_ms, max(chunk_ms, size_ms), "pickups")
    return counted.filter(F.col("_anchor") & (F.col("pickups") > 0)).select(
        "courier_id",
        F.timestamp_millis(F.col("_t") - size_ms).alias("window_start"),
        F.timestamp_millis(F.col("_t")).alias("window_end"),
        F.col("pickups").cast("long").alias("pickups"),
    )


def late_data_drop(
    placed: DataFrame,
    size: str = "1 minute",
    grace: str = "0 seconds",
    chunk: int = 1 << 20,
) -> DataFrame:
    """Mark records that arrive after their tumbling window closed (per log partition).

    The stream time of a record is the greatest event time among earlier
    offsets of its partition; a record is late when its window end plus
    ``grace`` is at or before that time.  The running maximum is a
    distributed prefix scan over offset ranges, so one busy partition is
    still read by many tasks.
    """
    return _with_lateness(placed.select("partition", "offset", "event_time"), size, grace, chunk)


def revenue_late_correction(placed: DataFrame, size: str = "5 minutes", grace: str = "0 seconds", chunk: int = 1 << 20) -> DataFrame:
    """Revenue of the windows that lack late records: as published, what came late, and both together.

    The published revenue is that of a stream that drops records as
    :func:`late_data_drop` marks them.  Only windows with a late record of an
    order with restaurant and amount are returned, so the result can replace
    just those in the published table.
    """
    records = placed.select("partition", "offset", "event_time", "restaurant_id", "total_amount")
    known = _with_lateness(records, size, grace, chunk).filter(F.col("restaurant_id").isNotNull() & F.col("total_amount").isNotNull())

    def revenue(counts: Column) -> Column:
        return F.coalesce(F.sum(F.when(counts, F.col("total_amount"))), F.lit(0)).cast("decimal(28,2)")

    windows = known.groupBy("restaurant_id", "window_start").agg(
        revenue(~F.col("late")).alias("published_revenue"),
        revenue(F.col("late")).alias("late_revenue"),
        revenue(F.lit(True)).alias("final_revenue"),
        F.count_if("late").alias("late_orders"),
    )
    return windows.filter("late_orders > 0")


def revenue_in_time(placed: DataFrame, size: str = "5 minutes", grace: str = "0 seconds", chunk: int = 1 << 20) -> DataFrame:
    """Revenue per restaurant and window as a stream publishes it that drops late records."""
    records = placed.select("partition", "offset", "event_time", "restaurant_id", "total_amount")
    known = _with_lateness(records, size, grace, chunk).filter("not late and restaurant_id is not null and total_amount is not null")
    return known.groupBy("restaurant_id", "window_start").agg(F.sum("total_amount").cast("decimal(28,2)").alias("revenue"))


def _with_lateness(records: DataFrame, size: str, grace: str, chunk: int) -> DataFrame:
    """``records`` once per partition and offset, with ``window_start`` and ``late`` instead of the event time."""
    size_us, grace_us = duration_us(size), duration_us(grace)
    others = [c for c in records.columns if c != "event_time"]
    records = records.select(*others, F.unix_micros("event_time").alias("_t")).dropDuplicates(["partition", "offset"])
    with_time = running_total(records, ["partition"], "offset", F.col("_t"), "_stream_t", "max", False, chunk)
    start_us = F.col("_t") - F.pmod(F.col("_t"), F.lit(size_us))
    return with_time.select(
        *others,
        F.timestamp_micros(start_us).alias("window_start"),
        F.coalesce(start_us + F.lit(size_us + grace_us) <= F.col("_stream_t"), F.lit(False)).alias("late"),
    )


def revenue_anomaly_windows(revenue: DataFrame, min_windows: int = 10, z_threshold: float = 3.0) -> DataFrame:
    """Windows whose revenue is more than ``z_threshold`` deviations above the restaurant mean.

    Per-restaurant mean and population deviation come from one aggregation
    (one row per restaurant) joined back to the windows; the join side is a
    per-restaurant summary, small enough for the optimiser to broadcast when
    its measured size allows.
    """
    stats = (
        revenue.groupBy("restaurant_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg(F.col("revenue").cast("double")).alias("mean_revenue"),
            F.stddev_pop(F.col("revenue").cast("double")).alias("stddev_revenue"),
        )
        .filter((F.col("_n") >= min_windows) & (F.col("stddev_revenue") > 0))
    )
    joined = revenue.join(stats, "restaurant_id")
    z = (F.col("revenue").cast("double") - F.col("mean_revenue")) / F.col("stddev_revenue")
    return joined.filter(F.col("revenue").cast("double") > F.col("mean_revenue") + F.lit(z_threshold) * F.col("stddev_revenue")).select(
        "restaurant_id", "window_start", "revenue", "mean_revenue", "stddev_revenue", z.alias("z")
    )


def restaurant_count_changelog(placed: DataFrame, chunk: str = "1 minute") -> DataFrame:
    """Every change of the per-restaurant count, one update per placed event.

    Events are taken in record-time order (ties by partition, offset); each
    carries the restaurant's count after it.  The running count is a
    distributed prefix sum over time chunks, so the busiest restaurant is
    still counted by many tasks.  The last update per restaurant equals
    its all-time count.
    """
    rows = placed.filter(F.col("restaurant_id").isNotNull()).select(
        "restaurant_id", "event_time", "partition", "offset", F.unix_micros("event_time").alias("_t")
    )
    counted = running_total(rows, ["restaurant_id"], ["_t", "partition", "offset"], F.lit(1).cast("long"), "order_count", "sum", True, duration_us(chunk))
    return counted.select("restaurant_id", "event_time", "partition", "offset", F.col("order_count").cast("long").alias("order_count"))


def placed_metrics() -> list[Column]:
    """Health metrics of the placed stream: records, null amounts, amount total, test keys."""
    return [
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("total_amount").isNull().cast("long")).cast("long").alias("null_amounts"),
        F.sum("total_amount").cast("decimal(28,2)").alias("amount_total"),
        F.sum(F.coalesce(F.col("key").startswith("test-"), F.lit(False)).cast("long")).cast("long").alias("test_keys"),
    ]


def stream_observation_metrics(placed: DataFrame) -> DataFrame:
    """The placed-stream metrics over a whole table (one row)."""
    return placed.agg(*placed_metrics())


def split_late(placed: DataFrame, size: str = "1 minute", grace: str = "0 seconds") -> tuple[DataFrame, DataFrame]:
    """Split placed records into those the windowed aggregates keep and the late ones.

    Lateness is decided per record as in :func:`late_data_drop`; the flags
    are joined back on ``(partition, offset)``, one flag row per record.
    """
    flags = late_data_drop(placed, size, grace).select("partition", "offset", "late")
    marked = placed.join(flags, ["partition", "offset"])
    return marked.filter(~F.col("late")).drop("late"), marked.filter("late").drop("late")
