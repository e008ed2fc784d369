"""Retries with exponential backoff, and dead letters for records that keep failing.

A handler is a vectorised function ``(batch: pandas.DataFrame, attempt: int)
-> pandas.Series`` of error texts (``None`` where the record succeeded).
:func:`retry_dead_letter` calls it through ``mapInPandas`` on each Spark
partition, retrying only the rows that failed, up to the attempts the
backoff policy allows.  Because a retried Spark task runs the handler again,
handlers must be idempotent.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plateflow import schemas as S
from plateflow.functions.columns import header_int, header_long, header_text
from plateflow.operators.log import decode_log

Handler = Callable[[pd.DataFrame, int], pd.Series]


@dataclass(frozen=True)
class BackoffPolicy:
    """Waits start at ``initial_s`` and grow by ``multiplier`` up to ``max_wait_s``.

    The elapsed time is checked against ``budget_s`` before each wait, so
    the defaults give waits of 1, 2, 4 and 8 s: five attempts in all.
    """

    initial_s: float = 1.0
    multiplier: float = 2.0
    max_wait_s: float = 10.0
    budget_s: float = 10.0

    def waits(self) -> list[float]:
        out, wait, spent = [], self.initial_s, 0.0
        while spent < self.budget_s:
            out.append(wait)
            spent += wait
            wait = min(wait * self.multiplier, self.max_wait_s)
        return out

    @property
    def max_attempts(self) -> int:
        return len(self.waits()) + 1


def retry_dead_letter(
    records: DataFrame,
    handler: Handler,
    policy: BackoffPolicy = BackoffPolicy(),
    sleep: bool = False,
) -> DataFrame:
    """Run ``handler`` over every record with retries; add ``attempts``, ``outcome``, ``error``.

    ``outcome`` is ``done`` or ``dead``; dead records keep the last error.
    ``sleep=True`` really waits between attempts (for handlers that call
    something that may recover); a pure handler needs no waiting.
    """
    waits = policy.waits()
    out_schema = T.StructType(
        records.schema.fields
        + [
            T.StructField("attempts", T.IntegerType()),
            T.StructField("outcome", T.StringType()),
            T.StructField("error", T.StringType()),
        ]
    )

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            attempts = pd.Series(0, index=pdf.index, dtype="int32")
            error = pd.Series([None] * len(pdf), index=pdf.index, dtype=object)
            pending = pd.Series(True, index=pdf.index)
            for attempt in range(1, len(waits) + 2):
                idx = pending[pending].index
                if len(idx) == 0:
                    break
                if attempt > 1 and sleep:
                    time.sleep(waits[attempt - 2])
                result = handler(pdf.loc[idx], attempt)
                attempts.loc[idx] = attempt
                error.loc[idx] = result.values
                pending.loc[idx] = result.notna().values
            out = pdf.copy()
            out["attempts"] = attempts
            out["outcome"] = error.isna().map({True: "done", False: "dead"})
            out["error"] = error.where(error.notna(), None)
            yield out

    return records.mapInPandas(run, out_schema)


def cancellation_handler(batch: pd.DataFrame, attempt: int) -> pd.Series:
    """Stand-in cancellation handler used by the retry job.

    Fails for good when the record did not decode or its reason is blank;
    fails on the first two attempts for offsets with ``offset % 3 == 1``;
    succeeds otherwise.  Expects ``decodes`` and ``reason`` columns.
    """
    err = pd.Series([None] * len(batch), index=batch.index, dtype=object)
    blank = batch["reason"].isna() | (batch["reason"].fillna("").str.strip() == "")
    undecodable = ~batch["decodes"].astype(bool)
    err[blank] = "cancellation has no reason"
    err[undecodable] = "cancellation payload does not decode"
    flaky = ~(blank | undecodable) & (batch["offset"] % 3 == 1) & (attempt <= 2)
    err[flaky] = f"order service unavailable (attempt {attempt})"
    return err


def cancel_retry_dead_letter(
    log: DataFrame, policy: BackoffPolicy = BackoffPolicy(), handler: Handler = cancellation_handler, sleep: bool = False
) -> DataFrame:
    """Cancellation records through ``handler`` with retries; it sees their position, ``decodes`` and ``reason``."""
    decoded = decode_log(log.filter(F.col("topic") == S.CANCELLED_TOPIC), [S.CANCELLED_TOPIC])
    records = decoded.select(
        "topic",
        "partition",
        "offset",
        F.col("reject_reason").isNull().alias("decodes"),
        F.col("cancelled.reason").alias("reason"),
    )
    handled = retry_dead_letter(records, handler, policy, sleep)
    return handled.select("topic", "partition", "offset", "attempts", "outcome", "error")


def _be_bytes(c, width: int):
    """Big-endian two's-complement bytes of an integer column, ``width`` bytes long."""
    hex16 = F.lpad(F.hex(c.cast("long")), 16, "0")
    return F.unhex(F.substring(hex16, 17 - 2 * width, 2 * width))


def dead_letters(handled: DataFrame, log: DataFrame, dlq_topic: str = S.DLQ_TOPIC) -> DataFrame:
    """Log records for the dead outcomes: original bytes and headers, partition 0, origin headers added.

    ``handled`` has ``topic, partition, offset, outcome, error``; the
    original record comes from ``log``.
    """
    dead = handled.filter(F.col("outcome") == "dead").select("topic", "partition", "offset", "error")
    joined = dead.join(log.select("topic", "partition", "offset", "key", "value", "timestamp", "headers"), ["topic", "partition", "offset"])
    return as_dead_letters(joined, dlq_topic)


def as_dead_letters(failed: DataFrame, dlq_topic: str = S.DLQ_TOPIC) -> DataFrame:
    """Failed records with their ``error`` as records of the dead-letter topic."""
    origin = F.array(
        F.struct(F.lit(S.DLT_TOPIC_HEADER).alias("key"), F.col("topic").cast("binary").alias("value")),
        F.struct(F.lit(S.DLT_PARTITION_HEADER).alias("key"), _be_bytes(F.col("partition"), 4).alias("value")),
        F.struct(F.lit(S.DLT_OFFSET_HEADER).alias("key"), _be_bytes(F.col("offset"), 8).alias("value")),
        F.struct(F.lit(S.DLT_ERROR_HEADER).alias("key"), F.col("error").cast("binary").alias("value")),
    )
    own = F.coalesce("headers", F.array().cast(S.HEADERS))
    return failed.select(
        F.lit(dlq_topic).alias("topic"), F.lit(0).alias("partition"), "key", "value", "timestamp", F.concat(own, origin).alias("headers")
    )


def dead_letter_redrive(log: DataFrame, dlq_topic: str = S.DLQ_TOPIC) -> DataFrame:
    """What to do with each dead letter: send it back to its topic, skip it as a duplicate, or park it.

    A letter without an original topic is parked.  Of letters that name the
    same origin in full, the newest is redriven and the others are
    duplicates; a letter that names its topic only is always redriven.  The
    record goes back as it was, without the headers that dead-lettering added.
    ``origin_partition`` and ``origin_offset`` are null where not readable.
    """
    headers = F.col("headers")
    letters = log.filter(F.col("topic") == dlq_topic).select(
        "partition", "offset", "timestamp", "key", "value", "headers",
        header_text(headers, S.DLT_TOPIC_HEADER).alias("origin_topic"),
        header_int(headers, S.DLT_PARTITION_HEADER).alias("origin_partition"),
        header_long(headers, S.DLT_OFFSET_HEADER).alias("origin_offset"),
    )
    origin = ["origin_topic", "origin_partition", "origin_offset"]
    newest = letters.dropna(subset=origin).groupBy(*origin).agg(F.max(F.struct("timestamp", "partition", "offset")).alias("newest"))
    older = F.struct("timestamp", "partition", "offset") < F.col("newest")
    action = F.when(F.col("origin_topic").isNull(), "park").when(older, "duplicate").otherwise("redrive")
    kept = F.filter(headers, lambda h: ~F.coalesce(h["key"].startswith("kafka_dlt-"), F.lit(False)))
    return letters.join(newest, origin, "left").withColumn("action", action).select(
        "partition", "offset", "action", F.when(F.col("action") == "redrive", F.col("origin_topic")).alias("target_topic"),
        "key", "value", F.coalesce(kept, F.array().cast(S.HEADERS)).alias("headers"), "origin_partition", "origin_offset",
    )
