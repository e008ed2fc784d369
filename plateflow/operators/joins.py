"""Interval joins: placed-to-terminal completion and request/reply matching.

In batch, an equi-join on the id alone puts every row of a hot id into one
task.  :func:`band_join` adds a time bucket to the join key: the right side
is bucketed by its own time, the left side is copied into the (at most two)
buckets its band can reach, and the exact band is checked after the join.
Each matching pair meets in exactly one bucket, so no pair is lost or
repeated, and a hot id is spread over its time range.  Streaming inputs use
Spark's symmetric hash join with the same band as a condition, bounded by
the callers' watermarks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.functions.columns import abs_whole_seconds, duration_us, last_header
from plateflow.operators.events import terminal_filter
from plateflow.schemas import CORRELATION_HEADER, REPLY_TOPIC, REQUEST_TOPIC


def band_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_t: str,
    right_t: str,
    lower_us: int,
    upper_us: int,
    how: str = "inner",
) -> DataFrame:
    """Join rows with equal keys and ``lower <= right_t - left_t <= upper`` (micros, inclusive).

    ``left_t`` and ``right_t`` are long epoch-microsecond columns.  Null
    keys never match.
    """
    width = max(upper_us - lower_us, 1)
    lb = F.floor((F.col(left_t) + F.lit(lower_us)) / F.lit(width)).cast("long")
    ub = F.floor((F.col(left_t) + F.lit(upper_us)) / F.lit(width)).cast("long")
    l2 = left.withColumn("_bucket", F.explode(F.sequence(lb, ub)))
    r2 = right.withColumn("_rbucket", F.floor(F.col(right_t) / F.lit(width)).cast("long"))
    diff = F.col(right_t) - F.col(left_t)
    cond = (
        (F.col(left_key) == F.col(right_key))
        & (F.col("_bucket") == F.col("_rbucket"))
        & (diff >= F.lit(lower_us))
        & (diff <= F.lit(upper_us))
    )
    return l2.join(r2, cond, how).drop("_bucket", "_rbucket")


def order_completion(placed: DataFrame, status: DataFrame, within: str = "30 minutes") -> DataFrame:
    """Every (placed, terminal status) pair of one order within ``within`` of each other.

    ``duration_seconds`` is the whole seconds of the absolute difference of
    the payload times (``updated_at`` and ``placed_at``).  Repeated rows on
    either side multiply, as in any inner join.
    """
    w_us = duration_us(within)
    p = placed.filter(F.col("order_id").isNotNull()).select(
        F.col("order_id").alias("p_order_id"),
        "restaurant_id",
        "customer_id",
        "placed_at",
        F.col("event_time").alias("p_time"),
    )
    s = terminal_filter(status).filter(F.col("order_id").isNotNull()).select(
        F.col("order_id").alias("s_order_id"),
        F.col("new_status").alias("outcome"),
        "updated_at",
        F.col("event_time").alias("s_time"),
    )
    if placed.isStreaming or status.isStreaming:
        cond = (
            (F.col("p_order_id") == F.col("s_order_id"))
            & (F.col("s_time") >= F.col("p_time") - F.expr(f"INTERVAL {w_us} MICROSECONDS"))
            & (F.col("s_time") <= F.col("p_time") + F.expr(f"INTERVAL {w_us} MICROSECONDS"))
        )
        joined = p.join(s, cond, "inner")
    else:
        joined = band_join(
            p.withColumn("_pt", F.unix_micros("p_time")),
            s.withColumn("_st", F.unix_micros("s_time")),
            "p_order_id",
            "s_order_id",
            "_pt",
            "_st",
            -w_us,
            w_us,
        )
    return joined.select(
        F.col("p_order_id").alias("order_id"),
        "restaurant_id",
        "customer_id",
        "outcome",
        abs_whole_seconds("updated_at", "placed_at").alias("duration_seconds"),
    )


def _correlated(log: DataFrame, topic: str, prefix: str) -> DataFrame:
    corr = F.lower(F.hex(last_header("headers", CORRELATION_HEADER)))
    return (
        log.filter(F.col("topic") == topic)
        .select(
            corr.alias(f"{prefix}_corr"),
            F.col("partition").alias(f"{prefix}_partition"),
            F.col("offset").alias(f"{prefix}_offset"),
            F.unix_micros("timestamp").alias(f"{prefix}_t"),
        )
        .filter(F.col(f"{prefix}_corr").isNotNull())
    )


def request_reply_match(log: DataFrame, timeout: str = "10 seconds") -> DataFrame:
    """Pair each request with its first reply within ``timeout``, or report a timeout.

    The reply must carry the request's correlation id and arrive no earlier
    than the request and at most ``timeout`` after it; the earliest such
    reply wins, ties going to the lower offset.
    """
    t_us = duration_us(timeout)
    requests = _correlated(log, REQUEST_TOPIC, "q")
    replies = _correlated(log, REPLY_TOPIC, "r")
    pairs = band_join(requests, replies, "q_corr", "r_corr", "q_t", "r_t", 0, t_us, how="left")
    best = pairs.groupBy("q_corr", "q_partition", "q_offset", "q_t").agg(
        F.min(F.when(F.col("r_offset").isNotNull(), F.struct("r_t", "r_offset"))).alias("best")
    )
    matched = F.col("best").isNotNull()
    return best.select(
        F.col("q_corr").alias("correlation_id"),
        F.col("q_offset").alias("request_offset"),
        F.col("best.r_offset").alias("reply_offset"),
        F.floor((F.col("best.r_t") - F.col("q_t")) / F.lit(1000)).cast("long").alias("latency_ms"),
        matched.alias("matched"),
        F.timestamp_micros("q_t").alias("request_time"),
    )


def reply_latency_daily(matches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of request: requests, matched replies, timeouts and approximate latency quantiles."""
    from plateflow.functions.columns import utc_date

    q = F.percentile_approx(F.when(F.col("matched"), F.col("latency_ms")), [0.5, 0.9], accuracy)
    return (
        matches.groupBy(utc_date("request_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum(F.col("matched").cast("long")).cast("long").alias("matched"),
            q.alias("_q"),
        )
        .select(
            "day",
            "requests",
            "matched",
            (F.col("requests") - F.col("matched")).alias("timed_out"),
            ((F.col("requests") - F.col("matched")) / F.col("requests")).alias("timeout_share"),
            F.col("_q")[0].cast("double").alias("p50_latency_ms"),
            F.col("_q")[1].cast("double").alias("p90_latency_ms"),
        )
    )
