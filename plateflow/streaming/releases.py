"""Requests that wait for their reply: retried with backoff on record time, then released or dead-lettered.

A request and its replies share one key of a streaming state, so a wait costs
a timer instead of a blocked task.  Timers run on record time: an attempt is due
once the stream's watermark has passed it, when all replies up to then are in.
Results therefore do not depend on when the job runs, how it is cut into
batches, or how often it is stopped.

A quiet log moves no watermark.  Where requests must be settled although nothing
else arrives, let a :func:`heartbeat` join the stream.
"""

from __future__ import annotations

import datetime as dt
import pickle
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from plateflow import schemas as S
from plateflow.functions.columns import last_header
from plateflow.operators.failures import BackoffPolicy, as_dead_letters
from plateflow.sources.sinks import write_once

# Given a request (its record's columns), the time of the attempt and that of its first reply so far (or None, both
# in micros), and the attempt's number from 1 on: what went wrong, or None.  It may run again after a crash.
Attempt = Callable[[dict, int, int | None, int], str | None]

HEARTBEAT_TOPIC = "heartbeat"
RECORD = ["topic", "partition", "offset", "key", "value", "timestamp", "headers"]
_RESULT = "attempts int, outcome string, finished_at timestamp, error string"
_RECORD = "topic string, partition int, offset long, key binary, value binary, timestamp timestamp, headers array<struct<key:string,value:binary>>"


def reply_has_arrived(request: dict, at: int, replied_at: int | None, attempt: int) -> str | None:
    """Succeeds from the first reply on."""
    return None if replied_at is not None and replied_at <= at else f"no reply after {attempt} attempts"


def _settle(handler: Attempt, policy: BackoffPolicy):
    """The state function of one correlation id."""
    delays = [0]
    for wait in policy.waits():
        delays.append(delays[-1] + round(wait * 1e6))

    def settle(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # ``waiting`` holds [request, time, failed attempts]; ``replies`` the times of replies.
        waiting, replies = pickle.loads(state.get[0]) if state.exists else ([], set())
        for batch in batches:
            for row in batch.to_dict("records"):
                time = row.pop("time")
                if row["topic"] == S.REPLY_TOPIC:
                    replies.add(time)
                else:
                    row.pop("id")
                    row["headers"] = [dict(h) if isinstance(h, dict) else h.asDict() for h in row["headers"]]
                    waiting.append([row, time, 0])
        now, done, still = state.getCurrentWatermarkMs() * 1000, [], []
        for request, time, failed in waiting:
            replied_at = min((r for r in replies if r >= time), default=None)
            error = None
            while failed < len(delays) and time + delays[failed] <= now:
                at = time + delays[failed]
                failed += 1
                error = handler(request, at, replied_at, failed)
                if error is None or failed == len(delays):
                    result = {"attempts": failed, "outcome": "dead" if error else "done", "finished_at": pd.Timestamp(at * 1000), "error": error}
                    done.append(request | result)
                    break
            else:
                still.append([request, time, failed])
        # Requests may yet arrive that are older than a reply, but none older than the watermark.
        oldest = min([time for _, time, _ in still] + [now + 1])
        replies = {r for r in replies if r >= oldest}
        if still or replies:
            due = min([time + delays[failed] for _, time, failed in still] or replies)
            state.update((pickle.dumps((still, replies)),))
            state.setTimeoutTimestamp(max(due, now) // 1000 + 1)
        elif state.exists:
            state.remove()
        if done:
            yield pd.DataFrame(done)

    return settle


def request_outcomes(log: DataFrame, handler: Attempt = reply_has_arrived, policy: BackoffPolicy = BackoffPolicy(), delay: str = "10 minutes") -> DataFrame:
    """Every request of the log stream once it is settled: its record, ``attempts, outcome, finished_at, error``.

    Attempts lie at the request's time and after each of the policy's waits.
    A request without a correlation id has no reply.  ``delay`` is how late
    records may arrive; all topics of ``log`` move time on.
    """
    timed = log.select(*RECORD).withWatermark("timestamp", delay)
    known = F.hex(last_header("headers", S.CORRELATION_HEADER))
    alone = F.when(F.col("topic") == S.REQUEST_TOPIC, F.concat_ws("-", F.lit("none"), "partition", "offset"))
    # The condition names the time, or the optimiser would drop all other records before they can move time on.
    wanted = F.when(F.col("timestamp").isNotNull(), F.col("topic").isin(S.REQUEST_TOPIC, S.REPLY_TOPIC))
    keyed = timed.filter(wanted).select(
        F.coalesce(known, alone).alias("id"), *RECORD, F.unix_micros("timestamp").alias("time")
    )
    return keyed.filter(F.when(F.col("timestamp").isNotNull(), F.col("id").isNotNull())).groupBy("id").applyInPandasWithState(
        _settle(handler, policy), f"{_RECORD}, {_RESULT}", "pending binary", "append", GroupStateTimeout.EventTimeTimeout
    )


def start_request_release(
    log: DataFrame,
    out: str,
    checkpoint: str,
    handler: Attempt = reply_has_arrived,
    policy: BackoffPolicy = BackoffPolicy(),
    delay: str = "10 minutes",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Settle requests and write them: ``<out>/released`` and ``<out>/dead`` (records), ``<out>/results`` (what happened).

    Released records are unchanged; dead ones go to partition 0 of the
    dead-letter topic, with their origin and the error in added headers.
    Restarted on the same ``checkpoint``, the job goes on where it stopped.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            dead, done = batch.filter("outcome = 'dead'"), batch.filter("outcome = 'done'")
            write_once(done.select(*RECORD), f"{out}/released/batch_id={batch_id}")
            write_once(as_dead_letters(dead), f"{out}/dead/batch_id={batch_id}")
            write_once(batch.select("partition", "offset", "attempts", "outcome", "finished_at", "error"), f"{out}/results/batch_id={batch_id}")
        finally:
            batch.unpersist()

    settled = request_outcomes(log, handler, policy, delay)
    writer = settled.writeStream.foreachBatch(write).outputMode("append").option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def heartbeat(spark: SparkSession, folder: str, at: dt.datetime) -> None:
    """Add a record to ``folder`` that says nothing but how late it is."""
    beat = spark.createDataFrame([(HEARTBEAT_TOPIC, 0, 0, None, None, at, [])], S.LOG)
    beat.coalesce(1).write.mode("append").parquet(folder)
