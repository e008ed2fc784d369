"""Jobs over the raw record log: decoding, routing, auditing and log upkeep.

The log has one row per record: ``topic, partition, offset, key, value,
timestamp, headers``.  Everything here is column expressions, small
per-partition summaries, and equi-joins to such summaries; the record
stream itself is never sorted per partition in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateflow import schemas as S
from plateflow.functions.codec import decode_columns, encode_payload, once
from plateflow.functions.columns import (
    duration_us,
    header_int,
    header_long,
    header_text,
    key_hash_partition,
    last_header,
    utf8_text,
)
from plateflow.operators.events import drop_test_keys
from plateflow.operators.ordered import running_total, sessionize
from plateflow.operators.topk import top_k_per_group

# ---------------------------------------------------------------- decoding


def decode_log(log: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Order-topic records with their payload decoded by topic.

    Adds ``kind`` (placed, status, cancelled), one typed struct per kind
    (``placed``, ``status``, ``cancelled``; only the record's own kind is
    filled) and ``reject_reason`` (null when the record decodes).
    """
    topics = topics or S.ORDER_TOPICS
    kind = F.coalesce(*[F.when(F.col("topic") == t, F.lit(k)) for t, k in S.TOPIC_KIND.items()])
    out = log.filter(F.col("topic").isin(*topics)).withColumn("kind", kind)
    out = decode_columns(out, "value", {k: F.col("kind") == k for k in ("placed", "status", "cancelled")})
    reason = F.coalesce(F.col("placed.reject_reason"), F.col("status.reject_reason"), F.col("cancelled.reject_reason"))
    return out.withColumn("reject_reason", reason)


def decoded_order_id() -> Column:
    """Order id of a decoded record, null when it was rejected."""
    oid = F.coalesce(F.col("placed.order_id"), F.col("status.order_id"), F.col("cancelled.order_id"))
    return F.when(F.col("reject_reason").isNull(), oid)


def log_decode_quarantine(log: DataFrame) -> DataFrame:
    """One row per order-topic record: whether it decodes, and its order id."""
    return decode_log(log).select(
        "topic",
        "partition",
        "offset",
        F.col("reject_reason").isNull().alias("accepted"),
        decoded_order_id().alias("order_id"),
    )


def typed_events(decoded: DataFrame, kind: str) -> DataFrame:
    """Accepted records of one kind as a typed event table with key and event time."""
    cols = [c for _, c in S.WIRE_FIELDS[kind]]
    return decoded.filter((F.col("kind") == kind) & F.col("reject_reason").isNull()).select(
        utf8_text("key").alias("key"),
        F.col("timestamp").alias("event_time"),
        "partition",
        "offset",
        *[F.col(f"{kind}.{c}").alias(c) for c in cols],
    )


def quarantine(decoded: DataFrame) -> DataFrame:
    """Rejected records, bytes unchanged, with the reason."""
    return decoded.filter(F.col("reject_reason").isNotNull()).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "headers", "reject_reason"
    )


# ---------------------------------------------------------------- routing


def order_event_dispatch(log: DataFrame, prefix: str = "test-") -> DataFrame:
    """Placed and status records, test keys dropped, routed by payload type.

    The type is the class name after the last '.' of the last type header,
    or the topic's own type without one.  Unknown types (a cancellation
    included) go to the catch-all route.
    """
    kept = drop_test_keys(log.filter(F.col("topic").isin(S.PLACED_TOPIC, S.STATUS_TOPIC)), prefix)
    header = header_text("headers", S.TYPE_HEADER)
    own = F.when(F.col("topic") == S.PLACED_TOPIC, S.EVENT_CLASS["placed"]).otherwise(S.EVENT_CLASS["status"])
    type_name = F.when(header.isNotNull(), F.substring_index(header, ".", -1)).otherwise(own)
    route = (
        F.when(type_name == S.EVENT_CLASS["placed"], "placed")
        .when(type_name == S.EVENT_CLASS["status"], "status")
        .otherwise("unknown")
    )
    return decode_log(kept.withColumn("route", route), [S.PLACED_TOPIC, S.STATUS_TOPIC]).select(
        "topic", "partition", "offset", "route", decoded_order_id().alias("order_id")
    )


def order_forwarding(log: DataFrame, prefix: str = "test-") -> DataFrame:
    """Placed records, test keys dropped, copied byte for byte to the analytics topic."""
    kept = drop_test_keys(log.filter(F.col("topic") == S.PLACED_TOPIC), prefix)
    return kept.select(
        F.lit(S.ANALYTICS_TOPIC).alias("topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        "key",
        "value",
        "headers",
    )


def batch_revenue(log: DataFrame, batch_size: int = 50, prefix: str = "test-") -> DataFrame:
    """Count and exact revenue of each run of ``batch_size`` forwarded placed orders.

    Records are the forwarded ones that decode with an amount; per source
    partition they are numbered in offset order (a distributed running
    count) and cut into batches of ``batch_size``.
    """
    forwarded = drop_test_keys(log.filter(F.col("topic") == S.PLACED_TOPIC), prefix)
    decoded = decode_log(forwarded, [S.PLACED_TOPIC]).filter(
        F.col("reject_reason").isNull() & F.col("placed.total_amount").isNotNull()
    )
    rows = decoded.select("partition", "offset", F.col("placed.total_amount").alias("amount"))
    numbered = running_total(rows, ["partition"], "offset", F.lit(1), "_n", "sum", True)
    return (
        numbered.withColumn("batch_no", F.floor((F.col("_n") - 1) / F.lit(batch_size)).cast("long"))
        .groupBy("partition", "batch_no")
        .agg(F.count(F.lit(1)).alias("batch_size"), F.sum("amount").cast("decimal(28,2)").alias("total_revenue"))
    )


def dead_letter_inspect(log: DataFrame) -> DataFrame:
    """Each dead letter with its origin and error read from its headers.

    The last header of each name wins; a missing topic or error reads
    ``n/a``, a missing partition or offset ``-1``, and a numeric header of
    the wrong length null.
    """
    h = F.col("headers")
    part = F.when(last_header(h, S.DLT_PARTITION_HEADER).isNull(), F.lit(-1)).otherwise(
        header_int(h, S.DLT_PARTITION_HEADER)
    )
    off = F.when(last_header(h, S.DLT_OFFSET_HEADER).isNull(), F.lit(-1).cast("long")).otherwise(
        header_long(h, S.DLT_OFFSET_HEADER)
    )
    return log.filter(F.col("topic") == S.DLQ_TOPIC).select(
        "partition",
        "offset",
        utf8_text("key").alias("key"),
        F.coalesce(header_text(h, S.DLT_TOPIC_HEADER), F.lit("n/a")).alias("original_topic"),
        part.cast("int").alias("original_partition"),
        off.cast("long").alias("original_offset"),
        F.coalesce(header_text(h, S.DLT_ERROR_HEADER), F.lit("n/a")).alias("exception_message"),
        utf8_text("value").alias("payload"),
    )


def record_audit(log: DataFrame, zone: str = "UTC") -> DataFrame:
    """Every record with its coordinates, text key and payload, and local wall-clock time.

    Expects a UTC session time zone (the jobs set it), so that the record
    instant's UTC wall clock can be moved into ``zone``.
    """
    utc_wall = F.col("timestamp").cast("timestamp_ntz")
    return log.select(
        "topic",
        "partition",
        "offset",
        utf8_text("key").alias("key"),
        utf8_text("value").alias("payload"),
        F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall).alias("local_time"),
    )


def text_messages(log: DataFrame) -> DataFrame:
    """The plain-text topics as string messages, unchanged."""
    return log.filter(F.col("topic").isin(S.HELLO_TOPIC, S.INTRO_EVENTS_TOPIC)).select(
        "topic", "partition", "offset", utf8_text("key").alias("key"), utf8_text("value").alias("message")
    )


def idle_gaps(log: DataFrame, threshold: str = "60 seconds", chunk: str = "4 minutes") -> DataFrame:
    """Spells longer than ``threshold`` in which a topic received nothing.

    Record times of a topic are grouped into activity runs (consecutive
    distinct times at most ``threshold`` apart, numbered with a bounded
    look-back per time chunk); a gap runs from the end of one run to the
    start of the next, which an equi-join on the run number pairs up.
    """
    th, ch = duration_us(threshold), max(duration_us(chunk), duration_us(threshold))
    points = log.select("topic", F.unix_micros("timestamp").alias("_t")).distinct()
    runs = sessionize(points, ["topic"], "_t", th, ch)
    nxt = runs.select(
        F.col("topic").alias("_topic"),
        (F.col("session_seq") - 1).alias("_seq"),
        F.col("_start").alias("_next_start"),
    )
    gaps = runs.join(nxt, (runs.topic == nxt._topic) & (runs.session_seq == nxt._seq))
    return gaps.select(
        "topic",
        F.timestamp_micros("_end").alias("gap_start"),
        F.timestamp_micros("_next_start").alias("gap_end"),
        F.floor((F.col("_next_start") - F.col("_end")) / F.lit(1000)).cast("long").alias("idle_ms"),
    )


# ---------------------------------------------------------------- positions, retention


def latest_commit_per_partition(commits: DataFrame) -> DataFrame:
    """The latest saved position per group, topic and partition (ties by larger offset)."""
    latest = F.max(F.struct("committed_at", "committed_offset")).alias("last")
    return commits.groupBy("group_id", "topic", "partition").agg(latest).select(
        "group_id", "topic", "partition", "last.committed_offset", "last.committed_at"
    )


def log_replay(log: DataFrame, commits: DataFrame, group: str = "order-dispatcher", shift: int = 0) -> DataFrame:
    """Records of the group's topics from its saved positions, shifted by ``shift`` records.

    The positions table has one row per topic partition the group has
    committed on, a size bounded by the topics' partition counts, so it is
    broadcast to the scan of the log.
    """
    positions = latest_commit_per_partition(commits.filter(F.col("group_id") == group)).select(
        F.col("topic").alias("_topic"), F.col("partition").alias("_partition"), "committed_offset"
    )
    topics = positions.select(F.col("_topic").alias("topic")).distinct()
    scoped = log.join(F.broadcast(topics), "topic", "left_semi")
    joined = scoped.join(
        F.broadcast(positions),
        (scoped.topic == positions._topic) & (scoped.partition == positions._partition),
        "left",
    )
    keep = F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset") + F.lit(shift))
    return joined.filter(keep).select("topic", "partition", "offset", "key", "value", "timestamp")


def consumer_lag(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Records each group still has to read per topic partition.

    The latest commits (bounded by groups x topic partitions) are broadcast
    to the log scan; each record meets only the commits of its own
    partition, and the counts are partial aggregates.
    """
    latest = latest_commit_per_partition(commits)
    ends = log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end_offset"))
    marks = latest.select(
        "group_id", F.col("topic").alias("_topic"), F.col("partition").alias("_partition"), "committed_offset"
    )
    pending = (
        log.select("topic", "partition", "offset")
        .join(F.broadcast(marks), (F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition")))
        .filter(F.col("offset") >= F.col("committed_offset"))
        .groupBy("group_id", "topic", "partition")
        .agg(F.count(F.lit(1)).alias("lag_records"))
    )
    return (
        latest.join(ends, ["topic", "partition"], "left")
        .join(pending, ["group_id", "topic", "partition"], "left")
        .select(
            "group_id",
            "topic",
            "partition",
            "committed_offset",
            "log_end_offset",
            F.coalesce("lag_records", F.lit(0)).cast("long").alias("lag_records"),
        )
    )


def retention_trim(
    log: DataFrame,
    as_of: Column | None = None,
    order_days: int = 7,
    text_days: int = 1,
    text_bytes: int = 256_000,
) -> DataFrame:
    """Records that topic retention keeps.

    Placed and status topics keep ``order_days``; intro events keep
    ``text_days`` and, per partition from the newest offset back, as many
    records as fit in ``text_bytes`` of values.  Other topics stay whole.
    ``as_of`` defaults to the newest record time, found with one small
    aggregation and passed on as a literal.
    """
    if as_of is None:
        newest = log.agg(F.max(F.unix_micros("timestamp"))).first()[0]
        as_of = F.timestamp_micros(F.lit(newest)) if newest is not None else F.lit(None).cast("timestamp")
    framed = log.withColumn("_as_of", as_of)
    day = F.expr("INTERVAL 1 DAY")
    orders = framed.filter(F.col("topic").isin(S.PLACED_TOPIC, S.STATUS_TOPIC)).filter(
        F.col("timestamp") > F.col("_as_of") - day * order_days
    )
    texts = framed.filter(F.col("topic") == S.INTRO_EVENTS_TOPIC).filter(
        F.col("timestamp") > F.col("_as_of") - day * text_days
    )
    sized = running_total(
        texts.withColumn("_newest_first", -F.col("offset")),
        ["topic", "partition"],
        "_newest_first",
        F.coalesce(F.octet_length("value"), F.lit(0)).cast("long"),
        "_bytes",
        "sum",
        True,
    ).filter(F.col("_bytes") <= text_bytes)
    others = framed.filter(~F.col("topic").isin(S.PLACED_TOPIC, S.STATUS_TOPIC, S.INTRO_EVENTS_TOPIC))
    cols = ["topic", "partition", "offset"]
    return orders.select(*cols).unionByName(sized.select(*cols)).unionByName(others.select(*cols))


# ---------------------------------------------------------------- log health


def partition_skew_report(log: DataFrame) -> DataFrame:
    """Records, bytes and null keys per topic partition, and its share of the topic."""
    per = log.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce(F.octet_length("key"), F.lit(0))).cast("long").alias("key_bytes"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("long").alias("value_bytes"),
        F.sum(F.when(F.col("key").isNull(), 1).otherwise(0)).cast("long").alias("null_keys"),
    )
    topic_total = F.sum("records").over(Window.partitionBy("topic"))
    return per.withColumn("share", F.col("records") / topic_total)


def hot_key_report(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent keys per topic, ties by key bytes."""
    totals = log.groupBy("topic").agg(F.count(F.lit(1)).alias("_topic_records"))
    counts = log.filter(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    top = top_k_per_group(counts, ["topic"], [F.col("records").desc(), F.col("key").asc()], k, F.col("key"))
    return top.join(F.broadcast(totals), "topic").select(
        "topic",
        F.col("rank").cast("int").alias("rank"),
        utf8_text("key").alias("key"),
        "records",
        (F.col("records") / F.col("_topic_records")).alias("share"),
    )


def log_throughput_per_minute(log: DataFrame, size: str = "1 minute") -> DataFrame:
    """Records, value bytes and undecodable order records per topic and minute."""
    decoded = decode_log(log)
    order_part = decoded.select("topic", "timestamp", "value", F.col("reject_reason").isNotNull().alias("_bad"))
    rest = log.filter(~F.col("topic").isin(*S.ORDER_TOPICS)).select(
        "topic", "timestamp", "value", F.lit(False).alias("_bad")
    )
    rows = order_part.unionByName(rest)
    g = rows.groupBy("topic", F.window("timestamp", size).alias("w")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("long").alias("value_bytes"),
        F.sum(F.col("_bad").cast("long")).cast("long").alias("undecodable"),
    )
    return g.select(
        "topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records", "value_bytes", "undecodable"
    )


# ---------------------------------------------------------------- publishing


def _type_header(kind: str, with_header: bool) -> Column:
    if not with_header:
        return F.array().cast(S.HEADERS)
    name = S.TYPE_HEADER_PREFIX + S.EVENT_CLASS[kind]
    return F.array(F.struct(F.lit(S.TYPE_HEADER).alias("key"), F.lit(name).cast("binary").alias("value")))


def event_publish(placed: DataFrame, status: DataFrame, cancelled: DataFrame, type_header: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """Typed events as log records: JSON values on their topics under their keys, and the columns ``carry`` as they are."""

    def records(df: DataFrame, kind: str, topic: str, key_col: str) -> DataFrame:
        return df.select(
            *carry,
            F.lit(topic).alias("topic"),
            F.col(key_col).cast("binary").alias("key"),
            encode_payload(kind).cast("binary").alias("value"),
            _type_header(kind, type_header).alias("headers"),
        )

    return (
        records(placed, "placed", S.PLACED_TOPIC, "restaurant_id")
        .unionByName(records(status, "status", S.STATUS_TOPIC, "order_id"))
        .unionByName(records(cancelled, "cancelled", S.CANCELLED_TOPIC, "order_id"))
    )


def order_log(placed: DataFrame, status: DataFrame, cancelled: DataFrame, partitions: dict[str, int] = S.TOPIC_PARTITIONS) -> DataFrame:
    """All order events as one record log: partitioned by key hash, numbered without gaps in time order.

    Records of one key lie in one partition of their topic.  Offsets count up
    from 0 per topic and partition by timestamp, ties by the input record's
    partition and offset.  They are counted hour by hour, with the totals of
    earlier hours added, so no partition is sorted in one task.
    """
    records = event_publish(placed, status, cancelled, carry=["event_time", "partition", "offset"])
    records = records.withColumnsRenamed({"event_time": "timestamp", "partition": "_partition", "offset": "_offset"})
    size = F.coalesce(*[F.when(F.col("topic") == topic, F.lit(n)) for topic, n in partitions.items()])
    records = records.withColumn("partition", once(key_hash_partition("key", size))).withColumn("_t", F.unix_micros("timestamp"))
    numbered = running_total(records, ["topic", "partition"], ["_t", "_partition", "_offset"], F.lit(1), "_n", chunk=duration_us("1 hour"))
    return numbered.withColumn("offset", (F.col("_n") - 1).cast("long")).select(*S.LOG.names)


# Ordered topic rules of the routing producer: (whole-name pattern, encoding).
ROUTING_RULES = [
    (r"food\.orders\.(placed|status-updated|cancelled)", "json"),
    (r"food\.orders\.dlq", "bytes"),
]


def routed_publish(events: DataFrame, raw: DataFrame, rules: list[tuple[str, str]] | None = None) -> DataFrame:
    """Encode records by the first topic rule whose pattern matches the whole name.

    ``events`` carries a ready JSON ``value`` (from :func:`event_publish`),
    ``raw`` carries bytes to pass through.  A record that matches no rule
    fails the job, so nothing is written.
    """
    rules = rules or ROUTING_RULES
    rows = events.select("topic", "key", F.col("value").alias("_json"), F.lit(None).cast("binary").alias("_raw")).unionByName(
        raw.select("topic", "key", F.lit(None).cast("binary").alias("_json"), F.col("value").alias("_raw"))
    )
    value = None
    for pattern, encoding in rules:
        chosen = F.col("_json") if encoding == "json" else F.col("_raw")
        cond = F.col("topic").rlike(f"^(?:{pattern})$")
        value = F.when(cond, chosen) if value is None else value.when(cond, chosen)
    value = value.otherwise(F.raise_error(F.concat(F.lit("no routing rule for topic "), F.coalesce("topic", F.lit("null")))))
    return rows.select("topic", "key", value.cast("binary").alias("value"))


def keyed_partition_layout(placed: DataFrame, n: int = 12) -> DataFrame:
    """Placed records with the partition the producer's key hash assigns them."""
    return placed.select(
        "key", "order_id", "partition", "offset", key_hash_partition("key", n).alias("new_partition"), "event_time"
    )


def lay_out(records: DataFrame) -> DataFrame:
    """Order records for writing by new partition, then event time, partition, offset.

    Range partitioning splits a busy target partition over several tasks
    while each output file stays a sorted, disjoint slice.  The session's
    shuffle settings decide how many.
    """
    order = ["new_partition", "event_time", "partition", "offset"]
    return records.repartitionByRange(*order).sortWithinPartitions(*order)


def atomic_multi_write_records(placed: DataFrame, status: DataFrame) -> DataFrame:
    """Placed records and their acceptance updates, as one set of records for two topics."""
    accepted = status.filter(F.col("new_status") == "ACCEPTED")
    return placed.select(
        F.lit(S.PLACED_TOPIC).alias("topic"), F.col("restaurant_id").alias("key"), "order_id"
    ).unionByName(accepted.select(F.lit(S.STATUS_TOPIC).alias("topic"), F.col("order_id").alias("key"), "order_id"))


def auto_accept_replies(log: DataFrame) -> DataFrame:
    """A PLACED to ACCEPTED reply for every request that decodes as a placed order."""
    requests = decode_columns(log.filter(F.col("topic") == S.REQUEST_TOPIC), "value", {"placed": F.lit(True)})
    return requests.filter(F.col("placed.reject_reason").isNull()).select(
        F.col("offset").alias("request_offset"),
        header_text("headers", S.REPLY_TOPIC_HEADER).alias("reply_topic"),
        F.lower(F.hex(last_header("headers", S.CORRELATION_HEADER))).alias("correlation_id"),
        F.col("placed.order_id").alias("order_id"),
        F.lit("PLACED").alias("previous_status"),
        F.lit("ACCEPTED").alias("new_status"),
        F.lit(None).cast("string").alias("courier_id"),
        F.col("timestamp").cast("timestamp_ntz").alias("updated_at"),
    )


def command_ingest(commands: DataFrame) -> DataFrame:
    """Place, status-update and cancel requests as timestamped events, replay-safe.

    The earliest row of each request id counts; an unknown command is
    rejected.  New orders get the MD5 of the request id as their id, so a
    replay yields the same events.
    """
    payload = ["command", "order_id", "restaurant_id", "customer_id", "items", "total_amount", "previous_status", "new_status", "reason"]
    first = commands.groupBy("request_id").agg(F.min(F.struct("received_at", *payload)).alias("r"))
    rows = first.select("request_id", "r.*").filter(F.col("command").isin("PLACE", "UPDATE_STATUS", "CANCEL"))
    h = F.md5(F.col("request_id").cast("binary"))
    md5_id = F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )
    is_place, is_update, is_cancel = (F.col("command") == c for c in ("PLACE", "UPDATE_STATUS", "CANCEL"))
    return rows.select(
        "request_id",
        F.when(is_place, "placed").when(is_update, "status").otherwise("cancelled").alias("event_type"),
        F.when(is_place, md5_id).otherwise(F.col("order_id")).alias("order_id"),
        F.col("received_at").alias("event_time"),
        F.when(is_place, F.col("restaurant_id")).alias("restaurant_id"),
        F.when(is_place, F.col("customer_id")).alias("customer_id"),
        F.when(is_place, F.col("items")).alias("items"),
        F.when(is_place, F.col("total_amount")).alias("total_amount"),
        F.when(is_update, F.col("previous_status")).alias("previous_status"),
        F.when(is_update, F.col("new_status")).alias("new_status"),
        F.lit(None).cast("string").alias("courier_id"),
        F.when(is_cancel, F.col("reason")).alias("reason"),
    )


def rejected_commands(commands: DataFrame) -> DataFrame:
    """Commands whose name is not one of PLACE, UPDATE_STATUS, CANCEL."""
    return commands.filter(~F.coalesce(F.col("command").isin("PLACE", "UPDATE_STATUS", "CANCEL"), F.lit(False)))
