"""Jobs that write their results: daily tables, upserts, log layouts and topic outputs.

Each takes ``(spark, tables_dir, out)`` where ``out`` is the target folder,
and returns what it wrote (or a small report of it).  Every output is
published as a new version of a table under ``out`` (see
:func:`plateflow.sources.sinks.publish_version`): readers see the previous
version until the new one has fully committed, a failed run leaves nothing
visible, and a rerun simply publishes again.  Nothing is deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow import schemas as S
from plateflow.functions.columns import utc_date
from plateflow.operators import events, failures, lifecycle, positions, recommendations, reports, windows
from plateflow.operators import log as L
from plateflow.session import ensure_checkpoint_dir, use_utc
from plateflow.sources import sinks
from plateflow.sources.log import read_log, send_log, write_log
from plateflow.sources.tables import read_table, table_path


def _read(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, root, n) for n in names]


def write_restaurant_daily_kpis(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Recompute the daily KPIs and replace only the days they cover."""
    placed, status, cancelled = _read(spark, root, "placed_events", "status_events", "cancel_events")
    kpis = reports.restaurant_daily_kpis(placed, status, cancelled)
    sinks.replace_days(kpis, out, "day")
    return sinks.read_days(spark, out, "day")


def upsert_customer_summary(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Merge fresh per-customer totals into the customer summary table (one row per customer)."""
    placed, cancelled = _read(spark, root, "placed_events", "cancel_events")
    summary = reports.customer_lifetime_summary(placed, cancelled).withColumn("_written_at", F.current_timestamp())
    sinks.upsert(spark, out, summary, ["customer_id"], ["_written_at"])
    return sinks.read_current(spark, out).drop("_written_at")


def merge_placed_dedup(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Merge the deduplicated placed orders into the clean table; reruns keep one row per order."""
    (placed,) = _read(spark, root, "placed_events")
    clean = events.placed_dedup(placed).withColumn("_written_at", F.current_timestamp())
    sinks.upsert(spark, out, clean, ["order_id"], ["_written_at"])
    return sinks.read_current(spark, out).drop("_written_at")


def upsert_order_state(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Merge each order's current state into the order state table."""
    placed, status, cancelled = _read(spark, root, "placed_events", "status_events", "cancel_events")
    state = lifecycle.order_current_state(placed, status, cancelled)
    sinks.upsert(spark, out, state, ["order_id"], ["last_event_time"])
    return sinks.read_current(spark, out)


def write_keyed_layout(spark: SparkSession, root: str, out: str, n: int = 12) -> DataFrame:
    """Write placed records partitioned by their key-hash partition, ordered inside each."""
    (placed,) = _read(spark, root, "placed_events")
    laid = L.lay_out(L.keyed_partition_layout(placed, n))
    sinks.publish_version(laid, out, ["new_partition"])
    return sinks.read_current(spark, out)


def write_atomic_multi(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write placed records and acceptance updates to both topics as one published version."""
    placed, status = _read(spark, root, "placed_events", "status_events")
    records = L.atomic_multi_write_records(placed, status)
    sinks.publish_version(records, out, ["topic"])
    return sinks.read_current(spark, out)


def write_command_events(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Ingest commands into placed, status and cancelled outputs plus a quarantine.

    Outputs are overwritten from the full command table, and event ids are
    derived from request ids, so a replay writes the same events.
    """
    (commands,) = _read(spark, root, "order_commands")
    ingested = L.command_ingest(commands)
    counts = {}
    for kind in ("placed", "status", "cancelled"):
        part = ingested.filter(F.col("event_type") == kind)
        sinks.publish_version(part, f"{out}/{kind}")
        counts[kind] = sinks.read_current(spark, f"{out}/{kind}").count()
    sinks.publish_version(L.rejected_commands(commands), f"{out}/quarantine")
    counts["quarantine"] = sinks.read_current(spark, f"{out}/quarantine").count()
    return counts


def rewrite_retained_log(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Rewrite the log without the records retention drops."""
    (log,) = _read(spark, root, "topic_log")
    kept = L.retention_trim(log)
    sinks.publish_version(log.join(kept, ["topic", "partition", "offset"], "left_semi"), out, ["topic"])
    return sinks.read_current(spark, out)


def write_dead_letters(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Handle cancellations with retries and write each dead one once to the dead-letter output."""
    (log,) = _read(spark, root, "topic_log")
    cancels = log.filter(F.col("topic") == S.CANCELLED_TOPIC)
    handled = failures.cancel_retry_dead_letter(cancels)
    sinks.publish_version(failures.dead_letters(handled, cancels), out)
    return sinks.read_current(spark, out)


def write_dispatched(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Hand placed, status and unknown records to their own outputs."""
    (log,) = _read(spark, root, "topic_log")
    routes = L.order_event_dispatch(log).select("topic", "partition", "offset", "route")
    routed = log.join(routes, ["topic", "partition", "offset"])
    sinks.publish_version(routed, out, ["route"])
    back = sinks.read_current(spark, out)
    return {r["route"]: r["count"] for r in back.groupBy("route").count().collect()}


def write_forwarded(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Publish the forwarded placed records as the analytics topic output."""
    (log,) = _read(spark, root, "topic_log")
    sinks.publish_version(L.order_forwarding(log), out)
    return sinks.read_current(spark, out)


def write_published(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Write typed events as JSON records, one folder per topic; report the count per topic."""
    placed, status, cancelled = _read(spark, root, "placed_events", "status_events", "cancel_events")
    sinks.publish_version(L.event_publish(placed, status, cancelled), out, ["topic"])
    back = sinks.read_current(spark, out)
    return {r["topic"]: r["count"] for r in back.groupBy("topic").count().collect()}


def write_routed(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Encode by topic rules and write; a record with no rule fails the job and nothing is committed."""
    placed, status, cancelled, log = _read(spark, root, "placed_events", "status_events", "cancel_events", "topic_log")
    routed = L.routed_publish(L.event_publish(placed, status, cancelled), log.filter(F.col("topic") == S.DLQ_TOPIC))
    sinks.publish_version(routed, out, ["topic"])
    return sinks.read_current(spark, out)


def write_replies(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Send each auto-accept reply to its reply topic, carrying the correlation header."""
    (log,) = _read(spark, root, "topic_log")
    replies = L.auto_accept_replies(log)
    payload = F.to_json(
        F.struct(
            F.col("order_id").alias("orderId"),
            F.col("previous_status").alias("previousStatus"),
            F.col("new_status").alias("newStatus"),
            F.col("updated_at").alias("updatedAt"),
            F.col("courier_id").alias("courierId"),
        ),
        {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
    )
    records = replies.select(
        F.coalesce("reply_topic", F.lit(S.REPLY_TOPIC)).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        payload.cast("binary").alias("value"),
        F.array(F.struct(F.lit(S.CORRELATION_HEADER).alias("key"), F.unhex("correlation_id").alias("value"))).alias("headers"),
        "request_offset",
    )
    sinks.publish_version(records, out, ["topic"])
    return sinks.read_current(spark, out)


def write_late_split(spark: SparkSession, root: str, out: str) -> dict[str, int]:
    """Feed on-time placed records to the per-minute throughput and set late ones aside.

    Publishes ``<out>/throughput`` (restaurant counts per minute over kept
    records) and ``<out>/late`` (the late records, unchanged).
    """
    from plateflow.operators import windows

    (placed,) = _read(spark, root, "placed_events")
    kept, late = windows.split_late(placed, "1 minute", "0 seconds")
    sinks.publish_version(windows.restaurant_throughput(kept, "1 minute"), f"{out}/throughput")
    sinks.publish_version(late, f"{out}/late")
    return {name: sinks.read_current(spark, f"{out}/{name}").count() for name in ("throughput", "late")}


def compact_changelog(spark: SparkSession, changelog: str, out: str, keys: list[str]) -> DataFrame:
    """Publish the newest row per key of a batch-id changelog as a compacted table."""
    log = sinks.read_batches(spark, changelog)
    sinks.publish_version(sinks.latest_per_key(log, keys, ["batch_id"]).drop("batch_id"), out)
    return sinks.read_current(spark, out)


def publish_order_log(spark: SparkSession, root: str, out: str, broker: str | None = None) -> DataFrame:
    """Publish all order events as one record log under ``out``, and to a broker if its address is given."""
    placed, status, cancelled = _read(spark, root, "placed_events", "status_events", "cancel_events")
    write_log(L.order_log(placed, status, cancelled), out)
    published = read_log(spark, out)
    if broker:
        send_log(published, broker)
    return published


def redrive_dead_letters(spark: SparkSession, log: DataFrame, out: str) -> dict[str, int]:
    """Send dead letters back to their topics under ``<out>/redriven`` and park the others under ``<out>/parked``.

    Every run writes only what no earlier one has: a letter is known by its
    own position, and by its origin where it names one, so a record that has
    been sent stays sent even if a newer letter for it turns up.  Returns how
    many records this run redrove and parked.
    """
    ensure_checkpoint_dir(spark)
    decided = failures.dead_letter_redrive(log).checkpoint()
    sent = {}
    for action, name in (("redrive", "redriven"), ("park", "parked")):
        letters, path, run = decided.filter(F.col("action") == action).drop("action"), f"{out}/{name}", 0
        try:
            before = sinks.read_batches(spark, path, "run")
        except FileNotFoundError:
            before = None
        if before is not None:
            run = before.agg(F.max("run")).first()[0] + 1
            letters = letters.join(before.select("partition", "offset"), ["partition", "offset"], "left_anti")
            origin = ["target_topic", "origin_partition", "origin_offset"]
            letters = letters.join(before.dropna(subset=origin).select(origin), origin, "left_anti").select(letters.columns)
        letters = letters.checkpoint()
        sent[name] = letters.count()
        if sent[name]:
            sinks.write_once(letters, f"{path}/run={run}")
    return sent


def apply_daily_states(spark: SparkSession, changes: DataFrame, out: str) -> list[int]:
    """Bring an order state table up to date with the changes of one or more days.

    A later day wins, so days may be loaded again or out of order.  Returns
    the buckets that were rewritten.
    """
    return sinks.upsert(spark, out, changes, ["order_id"], ["day"])


def load_order_facts(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Load the raw record log into the order warehouse table ``<out>/orders``; records that do not decode go to ``<out>/quarantine``.

    A repeated load replaces each order's row by the same row.
    """
    log, restaurants, diners, couriers = _read(spark, root, "topic_log", "restaurants", "diners", "couriers")
    decoded = L.decode_log(log)
    sinks.publish_version(L.quarantine(decoded), f"{out}/quarantine")
    sinks.upsert(spark, f"{out}/orders", lifecycle.order_facts(decoded, restaurants, diners, couriers), ["order_id"], [])
    return sinks.read_current(spark, f"{out}/orders")


def publish_revenue(spark: SparkSession, root: str, table: str) -> None:
    """Publish five-minute revenue without the records that came too late for their window."""
    (placed,) = _read(spark, root, "placed_events")
    sinks.upsert(spark, table, windows.revenue_in_time(placed), ["restaurant_id", "window_start"], [])


def correct_revenue(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Replace the windows of a published revenue table that lack late records; returns the corrections.

    ``table`` is that of :func:`publish_revenue`.  A second run writes the same values again.
    """
    ensure_checkpoint_dir(spark)
    (placed,) = _read(spark, root, "placed_events")
    found = windows.revenue_late_correction(placed).checkpoint()
    final = found.select("restaurant_id", "window_start", F.col("final_revenue").alias("revenue"))
    sinks.upsert(spark, table, final, ["restaurant_id", "window_start"], [])
    return found


def rekey_placed_log(spark: SparkSession, root: str, out: str, n: int = 12) -> DataFrame:
    """Write the placed topic keyed by order under ``out``, with every group's position in it; returns the positions.

    ``out`` then holds a log and commits that every log job can read.  The
    table ``<out>/moved_records`` tells where each old record went, for
    positions that are kept elsewhere.
    """
    log, commits = _read(spark, root, "topic_log", "consumer_commits")
    positions.moved_records(log, n).write.mode("errorifexists").parquet(f"{out}/moved_records")
    moved = spark.read.parquet(f"{out}/moved_records")
    write_log(positions.rekeyed_log(log, moved), out)
    translated = positions.translated_positions(moved, commits, n)
    saved_at = commits.filter(F.col("topic") == S.PLACED_TOPIC).groupBy("group_id").agg(F.max("committed_at").alias("committed_at"))
    translated.join(saved_at, "group_id").select(
        "group_id", F.lit(S.PLACED_TOPIC).alias("topic"), "partition", "committed_offset", "committed_at", F.lit("re-keyed").alias("metadata")
    ).write.mode("errorifexists").parquet(table_path(out, "consumer_commits"))
    return translated


def archive_day(log: DataFrame, day: dt.date, out: str) -> bool:
    """Add the records of one UTC date to the archive under ``out``; returns whether it was still missing.

    Run it when the date is over.  A load that broke off can simply run
    again: readers see a date once its load has finished, and only once.
    """
    start = F.timestamp_seconds(F.lit((day - dt.date(1970, 1, 1)).days * 86_400))
    records = log.filter((F.col("timestamp") >= start) & (F.col("timestamp") < start + F.expr("INTERVAL 24 HOURS")))
    return sinks.write_once(records.select(*S.LOG.names), f"{out}/day={day}")


def archive_log(log: DataFrame, out: str) -> list[dt.date]:
    """Archive every UTC date of the log that the archive lacks, oldest first; returns these dates."""
    days = sorted(row[0] for row in log.select(utc_date("timestamp")).distinct().collect())
    return [day for day in days if archive_day(log, day, out)]


def read_archive(spark: SparkSession, out: str) -> DataFrame:
    """All archived records with the ``day`` of their load; a filter on ``day`` reads only those loads."""
    return sinks.read_batches(spark, out, "day").select(F.col("day").cast("date").alias("day"), *S.LOG.names)


def write_recommendations(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Publish ten untried restaurants per customer, and in ``<out>/quality`` how often such a list finds a withheld one."""
    ensure_checkpoint_dir(spark)
    tried = recommendations.tried_restaurants(*_read(spark, root, "placed_events", "restaurants")).checkpoint()
    sinks.publish_version(recommendations.recommendation_quality(tried), f"{out}/quality")
    sinks.publish_version(recommendations.recommend(tried), f"{out}/recommendations")
    return sinks.read_current(spark, f"{out}/recommendations")
