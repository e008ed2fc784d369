"""Log jobs checked against plain-Python readings of their rules on the stored log."""

from __future__ import annotations

import collections
import os
from decimal import Decimal

import pytest

from plateflow.plans import log_jobs
from plateflow.sources.tables import read_table
from tests.conftest import data_root
from tests.payloads import decode

SCALES = ["sf0.001", "odd"]
ORDER_TOPICS = ("food.orders.placed", "food.orders.status-updated", "food.orders.cancelled")


def tables(scale):
    path = os.path.join(data_root(), scale)
    if not os.path.isdir(path):
        pytest.skip(f"no {scale} tables")
    return path


def log_rows(spark, root):
    return read_table(spark, root, "topic_log").collect()


def last_header(headers, name):
    vals = [h["value"] for h in headers or [] if h["key"] == name]
    return vals[-1] if vals else None


def is_test_key(key):
    return key is not None and bytes(key).decode("utf-8", "replace").startswith("test-")


@pytest.mark.parametrize("scale", SCALES)
def test_decode_quarantine(spark, scale):
    root = tables(scale)
    want = {}
    for r in log_rows(spark, root):
        if r.topic in ORDER_TOPICS:
            obj = decode(r.topic, r.value)
            oid = None if obj is None or obj.get("orderId") is None else str(obj.get("orderId"))
            want[(r.topic, r.partition, r.offset)] = (obj is not None, oid)
    got = {(r.topic, r.partition, r.offset): (r.accepted, r.order_id) for r in log_jobs.log_decode_quarantine(spark, root).collect()}
    assert got == want
    assert any(not ok for ok, _ in want.values()) and any(ok for ok, _ in want.values())


@pytest.mark.parametrize("scale", SCALES)
def test_dispatch_routes(spark, scale):
    root = tables(scale)
    want = {}
    for r in log_rows(spark, root):
        if r.topic not in ("food.orders.placed", "food.orders.status-updated") or is_test_key(r.key):
            continue
        h = last_header(r.headers, "__TypeId__")
        own = "OrderPlacedEvent" if r.topic == "food.orders.placed" else "OrderStatusUpdatedEvent"
        name = own if h is None else bytes(h).decode("utf-8", "replace").rsplit(".", 1)[-1]
        route = {"OrderPlacedEvent": "placed", "OrderStatusUpdatedEvent": "status"}.get(name, "unknown")
        obj = decode(r.topic, r.value)
        oid = None if obj is None or obj.get("orderId") is None else str(obj["orderId"])
        want[(r.topic, r.partition, r.offset)] = (route, oid)
    got = {(r.topic, r.partition, r.offset): (r.route, r.order_id) for r in log_jobs.order_event_dispatch(spark, root).collect()}
    assert got == want
    assert {v[0] for v in want.values()} >= {"placed", "status"}


@pytest.mark.parametrize("scale", SCALES)
def test_batch_revenue(spark, scale):
    root = tables(scale)
    per_part = collections.defaultdict(list)
    for r in log_rows(spark, root):
        if r.topic != "food.orders.placed" or is_test_key(r.key):
            continue
        obj = decode(r.topic, r.value)
        if obj is None or obj.get("totalAmount") is None:
            continue
        per_part[r.partition].append((r.offset, Decimal(obj["totalAmount"]).quantize(Decimal("0.01"))))
    want = {}
    for p, recs in per_part.items():
        recs.sort()
        for i, (_, amt) in enumerate(recs):
            n, s = want.get((p, i // 50), (0, Decimal(0)))
            want[(p, i // 50)] = (n + 1, s + amt)
    got = {(r.partition, r.batch_no): (r.batch_size, r.total_revenue) for r in log_jobs.batch_revenue(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_cancel_retries(spark, scale):
    root = tables(scale)
    want = {}
    for r in log_rows(spark, root):
        if r.topic != "food.orders.cancelled":
            continue
        obj = decode(r.topic, r.value)
        if obj is None or obj.get("reason") is None or not str(obj["reason"]).strip():
            want[(r.partition, r.offset)] = (5, "dead")
        elif r.offset % 3 == 1:
            want[(r.partition, r.offset)] = (3, "done")
        else:
            want[(r.partition, r.offset)] = (1, "done")
    got = {}
    for r in log_jobs.cancel_retry_dead_letter(spark, root).collect():
        got[(r.partition, r.offset)] = (r.attempts, r.outcome)
        assert (r.outcome == "dead") == bool(r.error)
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_dead_letter_inspect(spark, scale):
    root = tables(scale)

    def num(v, width):
        if v is None:
            return -1
        return int.from_bytes(bytes(v), "big", signed=True) if len(v) == width else None

    def text(v, default=None):
        return default if v is None else bytes(v).decode("utf-8", "replace")

    want = {}
    for r in log_rows(spark, root):
        if r.topic != "food.orders.dlq":
            continue
        h = r.headers
        want[(r.partition, r.offset)] = (
            text(r.key),
            text(last_header(h, "kafka_dlt-original-topic"), "n/a"),
            num(last_header(h, "kafka_dlt-original-partition"), 4),
            num(last_header(h, "kafka_dlt-original-offset"), 8),
            text(last_header(h, "kafka_dlt-exception-message"), "n/a"),
            text(r.value),
        )
    got = {
        (r.partition, r.offset): (r.key, r.original_topic, r.original_partition, r.original_offset, r.exception_message, r.payload)
        for r in log_jobs.dead_letter_inspect(spark, root).collect()
    }
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_record_audit(spark, scale):
    root = tables(scale)
    want = {
        (r.topic, r.partition, r.offset): (
            None if r.key is None else bytes(r.key).decode("utf-8", "replace"),
            None if r.value is None else bytes(r.value).decode("utf-8", "replace"),
        )
        for r in log_rows(spark, root)
    }
    got = {(r.topic, r.partition, r.offset): (r.key, r.payload) for r in log_jobs.record_audit(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_throughput_per_minute(spark, scale):
    root = tables(scale)
    want = collections.Counter()
    size = collections.Counter()
    bad = collections.Counter()
    for r in log_rows(spark, root):
        minute = r.timestamp.replace(second=0, microsecond=0)
        k = (r.topic, minute)
        want[k] += 1
        size[k] += len(r.value or b"")
        if r.topic in ORDER_TOPICS and decode(r.topic, r.value) is None:
            bad[k] += 1
    got = {(r.topic, r.window_start): (r.records, r.value_bytes, r.undecodable) for r in log_jobs.log_throughput_per_minute(spark, root).collect()}
    assert got == {k: (want[k], size[k], bad[k]) for k in want}


@pytest.mark.parametrize("scale", SCALES)
def test_auto_accept_replies(spark, scale):
    root = tables(scale)
    want = {}
    for r in log_rows(spark, root):
        if r.topic != "food.orders.order-request":
            continue
        obj = decode(r.topic, r.value)
        if obj is None:
            continue
        reply = last_header(r.headers, "kafka_replyTopic")
        corr = last_header(r.headers, "kafka_correlationId")
        want[r.offset] = (
            None if reply is None else bytes(reply).decode(),
            None if corr is None else bytes(corr).hex(),
            None if obj.get("orderId") is None else str(obj["orderId"]),
            r.timestamp,
        )
    got = {
        r.request_offset: (r.reply_topic, r.correlation_id, r.order_id, r.updated_at)
        for r in log_jobs.auto_accept_replies(spark, root).collect()
    }
    assert got == want
    assert all(r.previous_status == "PLACED" and r.new_status == "ACCEPTED" for r in log_jobs.auto_accept_replies(spark, root).collect())


@pytest.mark.parametrize("scale", SCALES)
def test_event_publish_round_trip(spark, scale):
    from plateflow.operators import log as L
    from pyspark.sql import functions as F

    root = tables(scale)
    published = log_jobs.event_publish(spark, root)
    counts = {r.topic: r["count"] for r in published.groupBy("topic").count().collect()}
    for topic, table in [("food.orders.placed", "placed_events"), ("food.orders.status-updated", "status_events"), ("food.orders.cancelled", "cancel_events")]:
        assert counts.get(topic, 0) == read_table(spark, root, table).count()
    framed = published.withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0).cast("long")).withColumn("timestamp", F.current_timestamp())
    decoded = L.decode_log(framed)
    # Statuses outside the enum are published as they are but do not decode back.
    status = read_table(spark, root, "status_events")
    odd_status = status.filter(
        (F.col("new_status").isNotNull() & ~F.col("new_status").isin(*L.S.STATUSES))
        | (F.col("previous_status").isNotNull() & ~F.col("previous_status").isin(*L.S.STATUSES))
    ).count()
    assert decoded.filter(F.col("reject_reason").isNotNull()).count() == odd_status
    placed = read_table(spark, root, "placed_events")
    back = L.typed_events(decoded, "placed").select("order_id", "customer_id", "restaurant_id", "items", "total_amount", "placed_at")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(
        map(tuple, placed.select("order_id", "customer_id", "restaurant_id", "items", "total_amount", "placed_at").collect()), key=repr
    )


@pytest.mark.parametrize("scale", SCALES)
def test_routed_publish(spark, scale):
    root = tables(scale)
    out = log_jobs.routed_publish(spark, root)
    dlq = [(bytes(r.key) if r.key else None, bytes(r.value) if r.value else None) for r in log_rows(spark, root) if r.topic == "food.orders.dlq"]
    got_dlq = [(bytes(r.key) if r.key else None, bytes(r.value) if r.value else None) for r in out.filter("topic = 'food.orders.dlq'").collect()]
    assert sorted(got_dlq, key=repr) == sorted(dlq, key=repr)
    assert out.count() == log_jobs.event_publish(spark, root).count() + len(dlq)


def java_hash_partition(key, n=12):
    if key is None or key == "" or n == 0:
        return 0
    h = 1
    for b in key.encode("utf-8"):
        sb = b - 256 if b > 127 else b
        h = (31 * h + sb) & 0xFFFFFFFF
    if h >= 2**31:
        h -= 2**32
    return abs(h) % n


@pytest.mark.parametrize("scale", SCALES)
def test_keyed_partition_layout(spark, scale):
    root = tables(scale)
    got = log_jobs.keyed_partition_layout(spark, root).collect()
    assert len(got) == read_table(spark, root, "placed_events").count()
    assert all(r.new_partition == java_hash_partition(r.key) for r in got)


@pytest.mark.parametrize("scale", SCALES)
def test_command_ingest(spark, scale):
    import hashlib

    root = tables(scale)
    cmds = read_table(spark, root, "order_commands").collect()
    first = {}
    for r in cmds:
        if r.request_id not in first or r.received_at < first[r.request_id].received_at:
            first[r.request_id] = r
    want = {}
    for rid, r in first.items():
        if r.command not in ("PLACE", "UPDATE_STATUS", "CANCEL"):
            continue
        if r.command == "PLACE":
            h = hashlib.md5(rid.encode()).hexdigest()
            oid = f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"
            want[rid] = ("placed", oid, r.received_at)
        else:
            want[rid] = ("status" if r.command == "UPDATE_STATUS" else "cancelled", r.order_id, r.received_at)
    got = {r.request_id: (r.event_type, r.order_id, r.event_time) for r in log_jobs.command_ingest(spark, root).collect()}
    assert got == want
