"""Streaming session stitching: live customer session totals with retractions.

Each customer's live sessions are kept in Spark's state store through
``applyInPandasWithState``: for every micro-batch, the customer's new orders
are merged into its sessions (an order within the gap of a session joins
it; an order that bridges two sessions merges them), and the changes are
emitted as ``upsert`` rows for new or grown sessions and ``delete`` rows for
every session that was replaced (a session is identified by customer, start
and end, so a grown session retracts its earlier extent).  State and read positions are checkpointed
together, so a restarted job neither loses nor repeats changes.  Folding the
change stream by ``(customer_id, session_start)`` gives the live table
(:func:`plateflow.sources.sinks.latest_per_key` with ``change = 'delete'``
as the tombstone).

There is no lateness cutoff: an order for any past session still merges,
so a customer's state holds all of its sessions.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from plateflow.functions.columns import duration_us
from plateflow.streaming.streams import DEFAULT_TRIGGER

CHANGES = (
    "customer_id string, session_start_us long, session_end_us long, spend decimal(28,2), orders long, change string, seq long"
)
STATE = "starts array<long>, ends array<long>, spends array<decimal(28,2)>, counts array<long>, seq long"


def merge_sessions(sessions: list[tuple], points: list[tuple], gap_us: int) -> list[tuple]:
    """Merge ``points`` (time, amount) into ``sessions`` (start, end, spend, orders); both in micros."""
    items = sorted(list(sessions) + [(t, t, a, 1) for t, a in points])
    merged: list[list] = []
    for s, e, spend, n in items:
        if merged and s - merged[-1][1] <= gap_us:
            last = merged[-1]
            last[1] = max(last[1], e)
            last[2] += spend
            last[3] += n
        else:
            merged.append([s, e, spend, n])
    return [tuple(m) for m in merged]


def _stitch_step(gap_us: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            starts, ends, spends, counts, seq = state.get
            old = [(int(s), int(e), Decimal(str(sp)), int(n)) for s, e, sp, n in zip(starts, ends, spends, counts)]
        else:
            old, seq = [], 0
        points = []
        for pdf in batches:
            points.extend((int(t), Decimal(str(a))) for t, a in zip(pdf["_t"], pdf["total_amount"]))
        new = merge_sessions(old, points, gap_us)
        old_set, new_set = set(old), set(new)
        seq += 1
        rows = [(s, e, sp, n, "delete") for s, e, sp, n in old if (s, e, sp, n) not in new_set]
        rows += [(s, e, sp, n, "upsert") for s, e, sp, n in new if (s, e, sp, n) not in old_set]
        state.update(([s for s, *_ in new], [e for _, e, *_ in new], [sp for _, _, sp, _ in new], [n for *_, n in new], seq))
        if rows:
            yield pd.DataFrame(
                {
                    "customer_id": [key[0]] * len(rows),
                    "session_start_us": [r[0] for r in rows],
                    "session_end_us": [r[1] for r in rows],
                    "spend": [r[2] for r in rows],
                    "orders": [r[3] for r in rows],
                    "change": [r[4] for r in rows],
                    "seq": [seq] * len(rows),
                }
            )

    return step


def session_changes(placed: DataFrame, gap: str = "5 minutes") -> DataFrame:
    """The change stream of live customer sessions (upserts and deletes), ordered per customer by ``seq``."""
    rows = placed.filter(F.col("customer_id").isNotNull() & F.col("total_amount").isNotNull()).select(
        "customer_id", F.unix_micros("event_time").alias("_t"), F.col("total_amount").cast("decimal(28,2)").alias("total_amount")
    )
    changes = rows.groupBy("customer_id").applyInPandasWithState(
        _stitch_step(duration_us(gap)), CHANGES, STATE, "append", GroupStateTimeout.NoTimeout
    )
    return changes.select(
        "customer_id",
        F.timestamp_micros("session_start_us").alias("session_start"),
        F.timestamp_micros("session_end_us").alias("session_end"),
        "spend",
        "orders",
        "change",
        "seq",
    )


def start_session_stitch(
    placed: DataFrame,
    changes: str,
    checkpoint: str,
    gap: str = "5 minutes",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each micro-batch's session upserts and deletes to ``changes``."""
    writer = session_changes(placed, gap).writeStream.format("parquet").option("path", changes).outputMode("append")
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start()


def live_sessions(changes: DataFrame) -> DataFrame:
    """Fold a session change stream into the live session table."""
    from plateflow.sources.sinks import latest_per_key

    ordered = changes.withColumn("_o", F.struct("seq", F.when(F.col("change") == "upsert", 1).otherwise(0)))
    folded = latest_per_key(ordered, ["customer_id", "session_start", "session_end"], ["_o"], F.col("change") == "delete")
    return folded.select("customer_id", "session_start", "session_end", "spend", "orders")
