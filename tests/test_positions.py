"""Saved positions, the daily archive and as-of features, against plain Python versions over the small and the odd tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from plateflow.operators import features, positions
from plateflow.operators.log import consumer_lag
from plateflow.plans import outputs, tables
from plateflow.session import use_utc
from plateflow.sources.log import read_log
from plateflow.sources.tables import read_table
from tests import payloads
from tests.conftest import data_root
from tests.test_tables import key_partition, ordered, rows

PLACED = "food.orders.placed"
HOUR, WEEK = dt.timedelta(hours=1), dt.timedelta(days=7)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, spark):
    use_utc(spark)
    return os.path.join(data_root(), request.param)


def audited(log, commits):
    """Every commit applied in turn to every record of its partition."""
    history, offsets, expected = defaultdict(set), defaultdict(list), []
    for group, topic, partition, offset, at, metadata in commits:
        history[group, topic, partition].add((at, offset, metadata == "manual reset"))
    for topic, partition, offset in log:
        offsets[topic, partition].append(offset)
    for (group, *place), saved in history.items():
        position, reads = float("-inf"), defaultdict(list)
        for at, offset, reset in sorted(saved):
            for record in offsets[tuple(place)] if not reset else []:
                if position <= record < offset:
                    reads[record].append(at)
            position = offset
        for record in offsets[tuple(place)]:
            at = reads[record]
            expected.append((group, *place, record, len(at), at[0] if at else None, at[-1] if at else None, not at and record < position))
    return expected


def test_read_audit(spark, root):
    log = [(r.topic, r.partition, r.offset) for r in rows(spark, root, "topic_log")]
    columns = ["group_id", "topic", "partition", "committed_offset", "committed_at", "metadata"]
    commits = [tuple(r[c] for c in columns) for r in rows(spark, root, "consumer_commits")]
    assert ordered(tables.consumer_read_audit(spark, root).collect()) == ordered(audited(log, commits))


def test_read_audit_of_resets(spark):
    at = [dt.datetime(2026, 3, 2, 12, minute) for minute in range(6)]
    log = [("t", 0, offset) for offset in (3, 4, 7, 8, 9, 12, 15)] + [("u", 0, 1)]
    commits = [
        ("back", "t", 0, 9, at[0], None), ("back", "t", 0, 4, at[1], "manual reset"), ("back", "t", 0, 13, at[2], "rebalance"),
        ("ahead", "t", 0, 8, at[0], None), ("ahead", "t", 0, 12, at[1], "manual reset"), ("ahead", "t", 0, 90, at[2], None),
        ("tie", "t", 0, 8, at[0], "manual reset"), ("tie", "t", 0, 8, at[0], None), ("tie", "t", 0, 8, at[0], None),
        ("only reset", "t", 0, 8, at[0], "manual reset"), ("no records", "v", 0, 8, at[0], None), ("none yet", "t", 0, 0, at[0], None),
    ]
    saved = spark.createDataFrame(commits, "group_id string, topic string, partition int, committed_offset long, committed_at timestamp, metadata string")
    records = spark.createDataFrame(log, "topic string, partition int, offset long")
    for bucket in (2, 1000):
        assert ordered(positions.consumer_read_audit(records, saved, bucket).collect()) == ordered(audited(log, commits))


@pytest.mark.parametrize("n", [12, 5])
def test_rekeyed_log_keeps_records_and_positions(spark, root, tmp_path, n):
    text = lambda b: None if b is None else bytes(b)
    latest, places = {}, defaultdict(list)
    for row in rows(spark, root, "consumer_commits"):
        if row.topic == PLACED:
            place = row.group_id, row.partition
            latest[place] = max(latest.get(place, (row.committed_at, 0)), (row.committed_at, row.committed_offset))
    for row in rows(spark, root, "topic_log"):
        if row.topic == PLACED:
            key = (payloads.decode(row.topic, row.value) or {}).get("orderId")
            places[key_partition(key, n)].append((row.timestamp, row.partition, row.offset, key and key.encode(), text(row.value), row.headers))
    expected = []
    for group in {group for group, _ in latest}:
        for partition in range(n):
            found = sorted(places[partition], key=lambda r: r[:3])
            read = [(group, r[1]) in latest and r[2] < latest[group, r[1]][1] for r in found]
            position = read.index(False) if False in read else len(read)
            expected.append((group, partition, len(read), position, sum(read[position:])))
    out = str(tmp_path)
    found = outputs.rekey_placed_log(spark, root, out, n)
    assert ordered(found.collect()) == ordered(expected)

    moved = defaultdict(list)
    for row in read_log(spark, out).orderBy("partition", "offset").collect():
        assert row.topic == PLACED and row.offset == len(moved[row.partition])
        moved[row.partition].append((row.timestamp, text(row.key), text(row.value), row.headers))
    assert moved == {p: [(r[0], *r[3:]) for r in sorted(found, key=lambda r: r[:3])] for p, found in places.items() if found}
    # The written commits serve the other log jobs.
    lag = consumer_lag(read_log(spark, out), read_table(spark, out, "consumer_commits")).select("group_id", "partition", "lag_records")
    assert ordered(lag.collect()) == ordered((group, partition, size - position) for group, partition, size, position, _ in expected)


def test_archive_holds_each_record_once(spark, root, tmp_path):
    log, out = read_table(spark, root, "topic_log"), str(tmp_path)
    days = sorted({row.timestamp.date() for row in log.select("timestamp").collect()})
    assert outputs.archive_day(log, days[0], out)
    # A load that died after some of its files: no manifest names them.
    log.limit(5).write.parquet(f"{out}/day={days[1]}/attempt=broken")
    assert {row.day for row in outputs.read_archive(spark, out).select("day").collect()} == {days[0]}
    assert outputs.archive_log(log, out) == days[1:]
    assert outputs.archive_log(log, out) == [] and not outputs.archive_day(log, days[-1], out)
    archive = outputs.read_archive(spark, out)
    assert ordered(archive.drop("day").collect()) == ordered(log.select(archive.columns[1:]).collect())
    assert archive.filter(F.col("day") != F.to_date("timestamp")).isEmpty()


def features_one_by_one(placed, status, cancelled):
    orders, delivered, ended, cancels, expected = {}, {}, {}, {}, []
    for row in placed:
        if row.order_id is not None:
            found = (row.event_time, row.partition, row.offset, row.restaurant_id, row.customer_id)
            orders[row.order_id] = min(orders.get(row.order_id, found), found, key=lambda r: r[:3])
    for row in status:
        for name, times in (("DELIVERED", delivered), ("DELIVERED", ended), ("DELIVERY_FAILED", ended)):
            if row.new_status == name:
                times[row.order_id] = min(times.get(row.order_id, row.event_time), row.event_time)
    for row in cancelled:
        cancels[row.order_id] = min(cancels.get(row.order_id, row.event_time), row.event_time)
    never = dt.datetime.max
    for order_id, (t, _, _, restaurant, customer) in orders.items():
        earlier = [(o, p[0], p[3], p[4]) for o, p in orders.items() if p[0] < t]
        here = [(o, at) for o, at, r, _ in earlier if r == restaurant]
        theirs = [o for o, _, _, c in earlier if c == customer]
        micros = [(delivered[o] - at) // dt.timedelta(microseconds=1) for o, at in here if t - WEEK <= delivered.get(o, never) < t]
        of_restaurant = (
            sum(at >= t - HOUR for _, at in here),
            sum(min(ended.get(o, never), cancels.get(o, never)) >= t for o, _ in here),
            sum(micros) / len(micros) / 1e6 if micros else None,
        )
        of_customer = (len(theirs), sum(cancels.get(o, never) < t for o in theirs))
        expected.append((
            order_id, t, *(of_restaurant if restaurant is not None else (None,) * 3), *(of_customer if customer is not None else (None,) * 2),
            (delivered[order_id] - t).total_seconds() if order_id in delivered else None, order_id in cancels,
        ))
    return expected


def test_features_know_only_the_past(spark, root):
    names = ["placed_events", "status_events", "cancel_events"]
    found = tables.order_features_as_of(spark, root)
    assert ordered(found.collect()) == ordered(features_one_by_one(*[rows(spark, root, name) for name in names]))


def test_features_at_equal_times_and_limits(spark):
    t = dt.datetime(2026, 3, 10, 12)
    second = dt.timedelta(seconds=1)
    placed = [("a", t - HOUR), ("b", t - HOUR - second), ("c", t), ("d", t), ("late", t - second), ("old", t - WEEK - HOUR), ("e", t + second)]
    status = [("a", "DELIVERED", t), ("b", "DELIVERY_FAILED", t - second), ("late", "DELIVERED", t - 2 * second), ("old", "DELIVERED", t - WEEK), ("c", "DELIVERED", t + HOUR)]
    cancelled = [("b", t - HOUR), ("d", t), ("a", t - HOUR - second)]
    events = (
        spark.createDataFrame([(o, at, 0, i, "r", "c") for i, (o, at) in enumerate(placed)], "order_id string, event_time timestamp, partition int, offset long, restaurant_id string, customer_id string"),
        spark.createDataFrame(status, "order_id string, new_status string, event_time timestamp"),
        spark.createDataFrame(cancelled, "order_id string, event_time timestamp"),
    )
    found = features.order_features_as_of(*events)
    assert ordered(found.collect()) == ordered(features_one_by_one(*[e.collect() for e in events]))
    assert Counter(row.customer_orders for row in found.collect())[5 - 1] == 2  # c and d do not see each other
