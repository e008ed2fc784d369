"""Long-running streaming jobs over the order streams and the record log.

Each ``start_*`` function wires an operator from :mod:`plateflow.operators`
between a streaming source and a sink and returns the running
``StreamingQuery``.  All take an explicit ``checkpoint`` folder: Spark keeps
the read positions and operator state there and commits them together with
the sink's output, so a stopped or crashed job restarted on the same folder
neither loses nor repeats records.  ``trigger`` defaults to
``{"availableNow": True}`` (process what is there, then stop), which suits
scheduled incremental runs; pass ``{"processingTime": "1 minute"}`` for a
continuous job.

Event-time operators need a watermark ``delay``.  It must be positive and at
least as long as records can arrive late (up to 30 minutes for the order
topics), or late records are dropped instead of counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plateflow.functions.columns import duration_us
from plateflow.operators import events, failures, joins, windows
from plateflow.operators import log as L
from plateflow.sources.sinks import batch_folder_writer, split_writer, write_once

DEFAULT_TRIGGER = {"availableNow": True}


def _check_delay(delay: str) -> str:
    if duration_us(delay) <= 0:
        raise ValueError("the watermark delay must be positive; a zero delay drops on-time records")
    return delay


def _start(writer, checkpoint: str, trigger: dict | None, name: str | None = None) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER))
    if name:
        w = w.queryName(name)
    return w.start()


def start_enrichment(placed: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append enriched placed orders to a Parquet folder (exactly once via the file sink log)."""
    enriched = events.order_enrichment(placed)
    return _start(enriched.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, trigger)


def start_status_branches(status: DataFrame, completed_out: str, failed_out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write completed and failed status updates to their own folders."""
    branched = events.status_branch(status)
    writer = split_writer(
        {
            "completed": (F.col("branch") == "completed", completed_out),
            "failed": (F.col("branch") == "failed", failed_out),
        }
    )
    return _start(branched.writeStream.foreachBatch(writer), checkpoint, trigger)


def start_changelog(aggregate: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish every changed row of a streaming aggregate (update mode) as a changelog.

    Each micro-batch's updates land in ``<out>/batch_id=n``, written once;
    a replayed batch finds its folder committed and skips it.  Compact with
    :func:`plateflow.sources.sinks.latest_per_key` ordered by ``batch_id``.
    """
    return _start(aggregate.writeStream.outputMode("update").foreachBatch(batch_folder_writer(out)), checkpoint, trigger)


def restaurant_order_counts(placed: DataFrame) -> DataFrame:
    """Running count of placed events per restaurant (a streaming aggregate without watermark).

    State holds one row per restaurant, so it stays bounded by the number
    of restaurants however long the job runs.
    """
    return placed.filter(F.col("restaurant_id").isNotNull()).groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("order_count")
    )


def watermarked(df: DataFrame, delay: str, time_col: str = "event_time") -> DataFrame:
    return df.withWatermark(time_col, _check_delay(delay))


def start_windowed_updates(
    source: DataFrame,
    operator,
    out: str,
    checkpoint: str,
    delay: str = "1 hour",
    trigger: dict | None = None,
    time_col: str = "event_time",
) -> StreamingQuery:
    """Run a tumbling-window operator (e.g. ``windows.restaurant_revenue``) and publish its updates.

    Windows stay open for updates until the watermark passes their end, so
    records up to ``delay`` late are still counted; the newest update per
    key and window equals the batch result.  ``time_col`` is the column the
    operator windows on (``timestamp`` for the raw log).
    """
    return start_changelog(operator(watermarked(source, delay, time_col)), out, checkpoint, trigger)


def start_forwarding(log: DataFrame, out: str, checkpoint: str, prefix: str = "test-", trigger: dict | None = None) -> StreamingQuery:
    """Append forwarded placed records (test keys dropped, bytes unchanged) to the analytics topic output."""
    forwarded = L.order_forwarding(log, prefix)
    return _start(forwarded.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, trigger)


def start_outcome_counts(status: DataFrame, cancelled: DataFrame, out: str, checkpoint: str, delay: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Outcome counts per five minutes over the merged outcome stream, published as updates."""
    merged = watermarked(events.outcome_merge(status, cancelled), delay)
    counted = windows.windowed_aggregate(merged, ["outcome"], [F.count(F.lit(1)).alias("outcome_count")], "5 minutes")
    return start_changelog(counted, out, checkpoint, trigger)


def start_order_completion(
    placed: DataFrame,
    status: DataFrame,
    out: str,
    checkpoint: str,
    within: str = "30 minutes",
    delay: str = "1 hour",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Stream-stream interval join of placed orders to terminal updates, appended to Parquet.

    Both sides carry a watermark, so Spark drops join state older than the
    band plus the delay.
    """
    joined = joins.order_completion(watermarked(placed, delay), watermarked(status, delay), within)
    return _start(joined.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, trigger)


def session_spend(placed: DataFrame, gap: str = "5 minutes") -> DataFrame:
    """Streaming form of customer session spend: ``session_window`` per customer.

    Spark's session ends one gap after the last event; the reported end is
    the last event itself.  Sessions are emitted once closed (append mode).
    """
    gap_us = duration_us(gap)
    rows = placed.filter(F.col("customer_id").isNotNull() & F.col("total_amount").isNotNull())
    g = rows.groupBy("customer_id", F.session_window("event_time", gap).alias("s")).agg(
        F.sum("total_amount").cast("decimal(28,2)").alias("spend"), F.count(F.lit(1)).alias("orders")
    )
    return g.select(
        "customer_id",
        F.col("s.start").alias("session_start"),
        F.timestamp_micros(F.unix_micros("s.end") - F.lit(gap_us)).alias("session_end"),
        "spend",
        "orders",
    )


def start_session_spend(placed: DataFrame, out: str, checkpoint: str, gap: str = "5 minutes", delay: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Closed customer sessions appended to Parquet."""
    sessions = session_spend(watermarked(placed, delay), gap)
    return _start(sessions.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, trigger)


def start_log_decode(log: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decode the order topics into typed tables and a quarantine, per micro-batch.

    Writes ``<out>/placed``, ``<out>/status``, ``<out>/cancelled`` (typed,
    with key and event time) and ``<out>/quarantine`` (original bytes and a
    reject reason), each in per-batch folders so replays are idempotent.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        decoded = L.decode_log(df).persist()
        try:
            for kind in ("placed", "status", "cancelled"):
                write_once(L.typed_events(decoded, kind), f"{out}/{kind}/batch_id={batch_id}")
            write_once(L.quarantine(decoded), f"{out}/quarantine/batch_id={batch_id}")
        finally:
            decoded.unpersist()

    return _start(log.writeStream.foreachBatch(write), checkpoint, trigger)


def observed(placed: DataFrame, name: str = "placed_metrics") -> DataFrame:
    """The placed stream unchanged, with per-batch metrics attached.

    Metrics (records, null amounts, amount total, test keys) appear in each
    micro-batch's progress under ``observedMetrics[name]``.
    """
    return placed.observe(
        name,
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("total_amount").isNull().cast("long")).alias("null_amounts"),
        F.sum("total_amount").alias("amount_total"),
        F.sum(F.coalesce(F.col("key").startswith("test-"), F.lit(False)).cast("long")).alias("test_keys"),
    )


def start_observed_passthrough(placed: DataFrame, out: str, checkpoint: str, name: str = "placed_metrics", trigger: dict | None = None) -> StreamingQuery:
    """Copy the placed stream unchanged to Parquet while reporting per-batch metrics."""
    return _start(observed(placed, name).writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, trigger)


def start_table_upserts(
    aggregate: DataFrame,
    table: str,
    keys: list[str],
    order: list[str],
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch's changed rows of a streaming aggregate into a versioned table.

    The aggregate runs in update mode, so a batch carries only the keys it
    changed; :func:`plateflow.sources.sinks.upsert` merges them (newest by
    ``order`` wins) and rewrites the buckets that hold them.  A batch replayed after a
    crash merges the same rows again, which leaves the table unchanged.
    """
    from plateflow.sources.sinks import upsert

    def write(df: DataFrame, batch_id: int) -> None:
        upsert(df.sparkSession, table, df, keys, order)

    return _start(aggregate.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


def start_order_state(
    placed: DataFrame,
    status: DataFrame,
    cancelled: DataFrame,
    table: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Maintain the order state table from the three event streams.

    State holds one row per order id and lives as long as the checkpoint: a
    fresh one would forget what earlier events said about an order.  To work
    without it, apply :func:`plateflow.operators.lifecycle.order_state_daily_changes`
    day by day.
    """
    from plateflow.operators.lifecycle import order_current_state

    return start_table_upserts(order_current_state(placed, status, cancelled), table, ["order_id"], ["last_event_time"], checkpoint, trigger)


def start_status_dedup(status: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish the first delivery of each (order, transition) as a changelog; compact by ``batch_id``."""
    return start_changelog(events.status_dedup(status), out, checkpoint, trigger)


def start_dead_letter_report(log: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Report each dead letter once; the checkpoint acknowledges it after it is written."""
    report = L.dead_letter_inspect(log)
    return _start(report.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint, trigger)


def start_batch_revenue(log: DataFrame, out: str, checkpoint: str, prefix: str = "test-", trigger: dict | None = None) -> StreamingQuery:
    """Count and revenue of each micro-batch of forwarded placed orders.

    Read the log with a bound per trigger (``maxOffsetsPerTrigger`` on
    Kafka, ``maxFilesPerTrigger`` on files) to cap the batch size; each
    batch's totals go to ``<out>/batch_id=n``.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        forwarded = events.drop_test_keys(df.filter(F.col("topic") == "food.orders.placed"), prefix)
        decoded = L.decode_log(forwarded, ["food.orders.placed"]).filter(
            F.col("reject_reason").isNull() & F.col("placed.total_amount").isNotNull()
        )
        totals = decoded.agg(
            F.count(F.lit(1)).alias("batch_size"), F.sum("placed.total_amount").cast("decimal(28,2)").alias("total_revenue")
        )
        write_once(totals, f"{out}/batch_id={batch_id}")

    return _start(log.writeStream.foreachBatch(write), checkpoint, trigger)


def start_cancel_retries(
    log: DataFrame,
    results: str,
    dead_letters: str,
    checkpoint: str,
    trigger: dict | None = None,
    handler: failures.Handler = failures.cancellation_handler,
    policy: failures.BackoffPolicy = failures.BackoffPolicy(),
    sleep: bool = False,
) -> StreamingQuery:
    """Handle cancellation records with retries; write outcomes and each dead letter once.

    With ``sleep``, failed records of a batch wait together as ``policy`` says
    before ``handler`` sees them again.  That suits a service that recovers
    within seconds; for longer waits see :mod:`plateflow.streaming.releases`.

    The stream's position is committed only after the batch's outcomes and
    dead letters are written, so a record is never acknowledged before it is
    done or dead; a replayed batch finds its outputs committed.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        cancels = df.filter(F.col("topic") == "food.orders.cancelled").persist()
        try:
            handled = failures.cancel_retry_dead_letter(cancels, policy, handler, sleep).persist()
            write_once(handled, f"{results}/batch_id={batch_id}")
            write_once(failures.dead_letters(handled, cancels), f"{dead_letters}/batch_id={batch_id}")
            handled.unpersist()
        finally:
            cancels.unpersist()

    return _start(log.writeStream.foreachBatch(write), checkpoint, trigger)


def request_reply_stream(log: DataFrame, timeout: str = "10 seconds", delay: str = "1 minute") -> DataFrame:
    """Streaming request/reply matching: each request with its earliest reply, or a timeout.

    A left outer stream-stream interval join pairs requests with replies
    that arrive within ``timeout``; a watermarked aggregation per request
    then keeps the earliest reply (ties by offset).  A request is reported
    once the watermark has passed its timeout, matched or not.
    """
    from plateflow.functions.columns import last_header
    from plateflow.schemas import CORRELATION_HEADER, REPLY_TOPIC, REQUEST_TOPIC

    corr = F.lower(F.hex(last_header("headers", CORRELATION_HEADER)))
    requests = (
        log.filter(F.col("topic") == REQUEST_TOPIC)
        .select(corr.alias("q_corr"), F.col("offset").alias("q_offset"), F.col("timestamp").alias("q_ts"))
        .filter(F.col("q_corr").isNotNull())
        .withWatermark("q_ts", _check_delay(delay))
    )
    replies = (
        log.filter(F.col("topic") == REPLY_TOPIC)
        .select(corr.alias("r_corr"), F.col("offset").alias("r_offset"), F.col("timestamp").alias("r_ts"))
        .filter(F.col("r_corr").isNotNull())
        .withWatermark("r_ts", delay)
    )
    t_us = duration_us(timeout)
    cond = (
        (F.col("q_corr") == F.col("r_corr"))
        & (F.col("r_ts") >= F.col("q_ts"))
        & (F.col("r_ts") <= F.col("q_ts") + F.expr(f"INTERVAL {t_us} MICROSECONDS"))
    )
    joined = requests.join(replies, cond, "leftOuter")
    best = joined.groupBy("q_corr", "q_offset", "q_ts").agg(
        F.min(F.when(F.col("r_offset").isNotNull(), F.struct(F.unix_micros("r_ts").alias("t"), F.col("r_offset").alias("o")))).alias("best")
    )
    return best.select(
        F.col("q_corr").alias("correlation_id"),
        F.col("q_offset").alias("request_offset"),
        F.col("best.o").alias("reply_offset"),
        F.floor((F.col("best.t") - F.unix_micros("q_ts")) / F.lit(1000)).cast("long").alias("latency_ms"),
        F.col("best").isNotNull().alias("matched"),
    )


def _start_file_sink(df: DataFrame, out: str, checkpoint: str, partition_by: list[str], trigger: dict | None) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", out).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start(writer, checkpoint, trigger)


def start_atomic_multi_write(placed: DataFrame, status: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write placed records and acceptance updates to both topics through one file sink.

    Both topics are folders of one sink (``partitionBy("topic")``); the sink's
    metadata log commits each micro-batch's files for both topics at once,
    and Spark readers of ``out`` ignore files of an uncommitted batch.  A
    rerun on the same checkpoint writes each record exactly once.
    """
    return _start_file_sink(L.atomic_multi_write_records(placed, status), out, checkpoint, ["topic"], trigger)


def start_event_publish(
    placed: DataFrame, status: DataFrame, cancelled: DataFrame, out: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Publish typed event streams as JSON records, one folder per topic (asynchronous form)."""
    return _start_file_sink(L.event_publish(placed, status, cancelled), out, checkpoint, ["topic"], trigger)


def start_auto_accept(log: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Answer order requests as they arrive; replies land in their reply topic's folder."""
    replies = L.auto_accept_replies(log).withColumn("topic", F.coalesce("reply_topic", F.lit("food.orders.reply")))
    return _start_file_sink(replies, out, checkpoint, ["topic"], trigger)
