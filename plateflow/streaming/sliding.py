"""Streaming event-anchored sliding pickup counts (per courier).

Window frames are not available on streams, so the sliding count runs as a
per-courier state machine with ``applyInPandasWithState``.  The state keeps
the courier's pickup times that later windows can still contain and the
latest window end already emitted; a window ``[e - size, e]`` is emitted once
the watermark has passed ``e`` (no on-time pickup can still fall inside it),
and an event-time timeout wakes the courier up for its next pending window
even when no new pickups arrive.  Pickups behind the watermark are dropped
by Spark as late, so the delay must cover the stream's lateness.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from plateflow.operators.events import pickup_filter

_OUT = "courier_id string, window_end_ms long, pickups long"
_STATE = "times array<long>, emitted long"
_NEVER = -(2**62)


def _windows(size_ms: int, trailing_only: bool):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            times, emitted = list(state.get[0]), state.get[1]
        else:
            times, emitted = [], _NEVER
        for pdf in batches:
            times.extend(int(t) for t in pdf["_t"])
        times.sort()
        wm = state.getCurrentWatermarkMs()
        anchors = set(times) if trailing_only else set(times) | {t + 1 + size_ms for t in times}
        ready = sorted(e for e in anchors if emitted < e < wm)
        ends, counts = [], []
        for e in ready:
            n = bisect.bisect_right(times, e) - bisect.bisect_left(times, e - size_ms)
            if n > 0:
                ends.append(e)
                counts.append(n)
        emitted = max(emitted, wm - 1)
        keep = [t for t in times if t >= wm - size_ms - 1]
        pending = [e for e in anchors if e > emitted]
        if keep:
            state.update((keep, emitted))
            if pending:
                state.setTimeoutTimestamp(max(min(pending), wm + 1))
        else:
            state.remove()
        if ends:
            yield pd.DataFrame({"courier_id": [key[0]] * len(ends), "window_end_ms": ends, "pickups": counts})

    return step


def courier_pickups_sliding_stream(status: DataFrame, delay: str, size_ms: int = 600_000, trailing_only: bool = False) -> DataFrame:
    """Streaming sliding pickup counts; same rows as the batch operator once the watermark has passed."""
    pickups = pickup_filter(status.withWatermark("event_time", delay)).select(
        "courier_id", "event_time", F.floor(F.unix_micros("event_time") / F.lit(1000)).cast("long").alias("_t")
    )
    counted = pickups.groupBy("courier_id").applyInPandasWithState(
        _windows(size_ms, trailing_only), _OUT, _STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    return counted.select(
        "courier_id",
        F.timestamp_millis(F.col("window_end_ms") - F.lit(size_ms)).alias("window_start"),
        F.timestamp_millis("window_end_ms").alias("window_end"),
        "pickups",
    )
