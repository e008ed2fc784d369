"""Per-record transformations of the order event streams.

All of these are projections and filters, so they work unchanged on batch
and streaming DataFrames and never shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.functions.columns import price_tier, status_branch as branch_of
from plateflow.functions.columns import utf8_text
from plateflow.schemas import COMPLETION_STATUSES


def order_enrichment(placed: DataFrame) -> DataFrame:
    """Placed orders as enriched records: the item list dropped, a price tier added.

    One row per input row, nothing filtered; the key is kept.
    """
    return placed.select(
        "key",
        "event_time",
        "order_id",
        "restaurant_id",
        "customer_id",
        "total_amount",
        price_tier("total_amount").alias("price_tier"),
        "placed_at",
    )


def status_branch(status: DataFrame) -> DataFrame:
    """Status updates tagged with their branch: in_progress, completed, failed or other."""
    return status.select(
        "key",
        "event_time",
        "order_id",
        "previous_status",
        "new_status",
        "updated_at",
        "courier_id",
        branch_of("new_status").alias("branch"),
    )


def pickup_filter(status: DataFrame) -> DataFrame:
    """Pickups that name a courier."""
    return status.filter((F.col("new_status") == "PICKED_UP") & F.col("courier_id").isNotNull())


def terminal_filter(status: DataFrame, statuses: list[str] | None = None) -> DataFrame:
    """Status updates that finish an order (delivered or failed; cancellation is separate)."""
    return status.filter(F.col("new_status").isin(*(statuses or COMPLETION_STATUSES)))


def rekey(events: DataFrame, key: Column | str) -> DataFrame:
    """Replace the record key with another id column (order, customer, courier)."""
    return events.withColumn("key", F.col(key) if isinstance(key, str) else key)


def drop_test_keys(log: DataFrame, prefix: str = "test-", key_col: str = "key") -> DataFrame:
    """Drop records whose key, as UTF-8 text, starts with ``prefix``; null keys stay."""
    text = utf8_text(key_col) if dict(log.dtypes)[key_col] == "binary" else F.col(key_col)
    return log.filter(text.isNull() | ~text.startswith(prefix))


def outcome_merge(status: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Delivered, failed and cancelled events as one outcome stream (union all)."""
    finished = terminal_filter(status).select(
        "order_id", F.col("new_status").alias("outcome"), "event_time"
    )
    cancels = cancelled.select("order_id", F.lit("CANCELLED").alias("outcome"), "event_time")
    return finished.unionByName(cancels)


PLACED_FIELDS = ["customer_id", "restaurant_id", "items", "total_amount", "placed_at"]


def placed_dedup(placed: DataFrame, fields: Sequence[str] = PLACED_FIELDS) -> DataFrame:
    """One row per order id: the earliest record (by event time, partition, offset).

    ``fields`` are the payload columns to keep; name only those needed, since
    the rest is then never read.  ``copies`` counts every input row of the
    order.  A single partial aggregation: each task keeps its own earliest row
    per order before the shuffle, so a resent order, however often, never
    gathers in one place.
    """
    # Ties between records beyond time, partition and offset are copies of one record.
    first = F.min(F.struct("event_time", "partition", "offset", *fields)).alias("first")
    found = placed.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(first, F.count(F.lit(1)).alias("copies"))
    return found.select("order_id", *[f"first.{name}" for name in fields], "first.event_time", "copies")


def status_dedup(status: DataFrame) -> DataFrame:
    """One row per (order, previous status, new status): the earliest redelivery.

    Null statuses group together.  Like :func:`placed_dedup` this is one
    partial aggregation, so the health-probe order id that repeats the same
    transition all day costs no more than any other key.
    """
    first = F.min(F.struct("event_time", "partition", "offset", "updated_at", "courier_id")).alias("first")
    return (
        status.filter(F.col("order_id").isNotNull())
        .groupBy("order_id", "previous_status", "new_status")
        .agg(first)
        .select(
            "order_id",
            "previous_status",
            "new_status",
            "first.event_time",
            "first.partition",
            "first.offset",
            "first.updated_at",
            "first.courier_id",
        )
    )
