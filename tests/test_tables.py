"""Jobs that keep tables, and interval reports, against plain Python versions over the small and the odd tables."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from plateflow.operators import failures, intervals, windows
from plateflow.operators import log as L
from plateflow.plans import log_jobs, outputs, tables
from plateflow.session import use_utc
from plateflow.sources import sinks
from plateflow.sources.log import read_log
from plateflow.sources.tables import read_table
from tests import payloads
from tests.conftest import data_root

RANK = {"PLACED": 0, "ACCEPTED": 1, "PREPARING": 2, "READY": 3, "PICKED_UP": 4}
DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, spark):
    use_utc(spark)
    return os.path.join(data_root(), request.param)


def rows(spark, root, name):
    return read_table(spark, root, name).collect()


def ordered(found):
    return sorted((tuple(row) for row in found), key=repr)


def midnight(t):
    return t.replace(hour=0, minute=0, second=0, microsecond=0)


def key_partition(key, n):
    h = 1
    for b in (key or "").encode():
        h = (31 * h + (b - 256 if b > 127 else b) + 2**31) % 2**32 - 2**31
    return abs(h) % n if key else 0


def test_published_log_is_numbered_and_read_back(spark, root, tmp_path):
    log = outputs.publish_order_log(spark, root, str(tmp_path))
    found = defaultdict(list)
    for row in log.collect():
        found[row.topic, row.partition].append(row)
    expected = defaultdict(list)
    for name, topic, key, n in [("placed_events", "placed", "restaurant_id", 12), ("status_events", "status-updated", "order_id", 12), ("cancel_events", "cancelled", "order_id", 3)]:
        for row in rows(spark, root, name):
            expected[f"food.orders.{topic}", key_partition(row[key], n)].append((row.event_time, row.partition, row.offset, row[key], row.order_id))
    assert found.keys() == expected.keys()
    for place, records in found.items():
        records.sort(key=lambda row: row.offset)
        assert [row.offset for row in records] == list(range(len(records)))
        text = lambda b: None if b is None else bytes(b).decode()
        written = [(row.timestamp, text(row.key), json.loads(row.value)["orderId"]) for row in records]
        assert written == [(t, key, order) for t, _, _, key, order in sorted(expected[place], key=lambda e: e[:3])]
    # Every log job can read it.
    assert read_log(spark, str(tmp_path), ["food.orders.placed"]).count() == log_jobs.partition_skew_report(spark, str(tmp_path)).filter("topic = 'food.orders.placed'").agg(F.sum("records")).first()[0]
    assert L.log_decode_quarantine(log).filter("not accepted").join(log, ["topic", "partition", "offset"]).filter("topic <> 'food.orders.status-updated'").count() == 0


def test_order_facts_from_the_raw_log(spark, root, tmp_path):
    orders = defaultdict(lambda: defaultdict(list))
    for row in rows(spark, root, "topic_log"):
        if row.topic in payloads.FIELDS and row.topic != "food.orders.order-request":
            payload = payloads.decode(row.topic, row.value)
            if payload and payload.get("orderId") is not None:
                orders[payload["orderId"]][row.topic.rsplit(".", 1)[1]].append(((row.timestamp, row.partition, row.offset), payload))
    names = {t: {r[0]: r[c] for r in rows(spark, root, t)} for t, c in (("restaurants", "name"), ("diners", "name"), ("couriers", "vehicle_type"))}
    expected = []
    for order_id, found in orders.items():
        if "placed" not in found:
            continue
        (placed_at, *_), first = min(found["placed"], key=lambda e: e[0])
        updates = found["status-updated"]
        reached = lambda name: min((at[0] for at, p in updates if p.get("newStatus") == name), default=None)
        courier = min(((at, p["courierId"]) for at, p in updates if p.get("newStatus") == "PICKED_UP" and p.get("courierId")), default=(None, None))[1]
        ends = [(at[0], ["DELIVERED", "DELIVERY_FAILED"].index(p["newStatus"]), p["newStatus"]) for at, p in updates if p.get("newStatus") in ("DELIVERED", "DELIVERY_FAILED")]
        ends += [(at[0], 2, "CANCELLED") for at, _ in found["cancelled"]]
        end = min(ends, default=(None, None, None))
        amount = first.get("totalAmount")
        restaurant, diner = first.get("restaurantId"), first.get("customerId")
        expected.append((
            order_id, restaurant, names["restaurants"].get(restaurant), diner, names["diners"].get(diner), courier, names["couriers"].get(courier),
            None if amount is None else Decimal(amount).quantize(Decimal("0.01")), placed_at, *map(reached, ("ACCEPTED", "PREPARING", "READY", "PICKED_UP")), end[0], end[2],
        ))
    out = str(tmp_path)
    for _ in range(2):
        assert ordered(outputs.load_order_facts(spark, root, out).collect()) == ordered(expected)
    assert sinks.read_current(spark, f"{out}/quarantine").count() == log_jobs.log_decode_quarantine(spark, root).filter("not accepted").count()


def test_late_revenue_is_corrected_once(spark, root, tmp_path):
    width = dt.timedelta(minutes=5)
    newest, windows_ = {}, defaultdict(lambda: [Decimal(0), Decimal(0), 0])
    records = {(row.partition, row.offset): row for row in rows(spark, root, "placed_events")}
    for (partition, _), row in sorted(records.items()):
        start = midnight(row.event_time) + (row.event_time - midnight(row.event_time)) // width * width
        late = partition in newest and start + width <= newest[partition]
        newest[partition] = max(row.event_time, newest.get(partition, row.event_time))
        if row.restaurant_id is not None and row.total_amount is not None:
            window = windows_[row.restaurant_id, start]
            window[late] += row.total_amount
            window[2] += late
    expected = [(*key, on_time, late, on_time + late, n) for key, (on_time, late, n) in windows_.items() if n]
    table = str(tmp_path)
    outputs.publish_revenue(spark, root, table)
    for _ in range(2):
        found = outputs.correct_revenue(spark, root, table)
        assert {tuple(row) for row in found.collect()} == set(expected) and found.count() == len(expected)
        published = {(row.restaurant_id, row.window_start): row.revenue for row in sinks.read_current(spark, table).collect()}
        assert published == {key: on_time + late for key, (on_time, late, _) in windows_.items()}


def test_late_revenue_in_a_small_log(spark):
    times = [(0, 10), (1, 130), (2, 125), (3, 30)]
    data = [(0, n, dt.datetime.fromtimestamp(t, dt.UTC), "r", Decimal("1.50")) for n, t in times]
    placed = spark.createDataFrame(data, "partition int, offset long, event_time timestamp, restaurant_id string, total_amount decimal(18,2)")
    (found,) = windows.revenue_late_correction(placed, "1 minute").collect()
    assert (found.published_revenue, found.late_revenue, found.final_revenue, found.late_orders) == (Decimal("1.50"), Decimal("1.50"), Decimal("3.00"), 1)


def test_kitchen_backlog_matches_a_plain_sweep(spark, root):
    placed, status, cancelled = (rows(spark, root, n) for n in ("placed_events", "status_events", "cancel_events"))
    newest = max(row.event_time for row in [*placed, *status, *cancelled])
    first, updates, left = {}, defaultdict(list), defaultdict(list)
    for row in sorted(placed, key=lambda r: (r.event_time, r.partition, r.offset)):
        first.setdefault(row.order_id, row.restaurant_id)
    for row in status:
        updates[row.order_id, row.new_status].append(row.event_time)
        if row.new_status in ("READY", "PICKED_UP", "DELIVERED", "DELIVERY_FAILED"):
            left[row.order_id].append(row.event_time)
    for row in cancelled:
        left[row.order_id].append(row.event_time)
    stays = defaultdict(list)
    for order_id, restaurant in first.items():
        if order_id is not None and restaurant is not None and updates[order_id, "ACCEPTED"]:
            start = min(updates[order_id, "ACCEPTED"])
            stays[restaurant].append((start, min((t for t in left[order_id] if t >= start), default=newest)))
    expected = []
    for restaurant, spans in stays.items():
        # The number of orders only rises where one starts or a day does.
        instants = {s for s, e in spans if s < e}
        for s, e in spans:
            day = midnight(s) + DAY
            while day < e:
                instants.add(day)
                day += DAY
        best = {}
        for t in sorted(instants):
            n = sum(s <= t < e for s, e in spans)
            if n > best.get(t.date(), (0,))[0]:
                best[t.date()] = (n, t)
        expected += [(restaurant, day, *peak) for day, peak in best.items()]
    assert ordered(tables.kitchen_backlog_daily(spark, root).collect()) == ordered(expected)


def union(spans):
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return merged


def test_shift_utilisation_matches_plain_intervals(spark, root):
    shifts, picked, finished, deliveries = defaultdict(list), {}, defaultdict(list), defaultdict(list)
    for row in rows(spark, root, "courier_shifts"):
        if row.ended_at is not None and row.ended_at > row.started_at:
            shifts[row.courier_id].append((row.started_at, row.ended_at))
    for row in rows(spark, root, "status_events"):
        key = row.courier_id, row.order_id
        if row.new_status == "PICKED_UP" and None not in key:
            picked[key] = min(row.event_time, picked.get(key, row.event_time))
        elif row.new_status in ("DELIVERED", "DELIVERY_FAILED"):
            finished[row.order_id].append(row.event_time)
    for (courier, order_id), start in picked.items():
        ends = [t for t in finished[order_id] if t >= start]
        if ends:
            deliveries[courier].append((start, min(ends)))
    expected = {}
    for courier, spans in shifts.items():
        busy = union(deliveries[courier])
        for start, end in union(spans):
            while start < end:
                stop = min(end, midnight(start) + DAY)
                total = expected.setdefault((courier, start.date()), [0.0, 0.0])
                total[0] += (stop - start).total_seconds()
                total[1] += sum(max((min(stop, e) - max(start, s)).total_seconds(), 0.0) for s, e in busy)
                start = stop
    found = {(row.courier_id, row.day): (row.active_seconds, row.busy_seconds, row.utilisation) for row in tables.courier_shift_utilisation(spark, root).collect()}
    assert found.keys() == expected.keys()
    for key, (active, busy) in expected.items():
        assert found[key] == pytest.approx((active, busy, busy / active), abs=1e-6)


def test_intervals_over_several_midnights(spark):
    data = [("r", 10, 3 * intervals.DAY), ("r", 20, 30), ("r", 2 * intervals.DAY, 2 * intervals.DAY + 5), ("r", 7, 7)]
    found = intervals.peak_per_day(spark.createDataFrame(data, "k string, start long, end long"), ["k"]).collect()
    epoch = dt.date(1970, 1, 1)
    assert sorted((row.day - epoch, row.peak) for row in found) == [(0 * DAY, 2), (DAY, 1), (2 * DAY, 2)]


def test_dead_letters_go_back_once(spark, root, tmp_path):
    log, out = read_table(spark, root, "topic_log"), str(tmp_path)
    inspected = {(r.partition, r.offset): r for r in L.dead_letter_inspect(log).collect()}
    letters = {(r.partition, r.offset): r for r in log.filter("topic = 'food.orders.dlq'").collect()}
    origin = lambda r: (r.original_topic, r.original_partition, r.original_offset)
    full = lambda r: "n/a" not in origin(r) and -1 not in origin(r) and None not in origin(r)
    newest = {}
    for place, row in sorted(inspected.items(), key=lambda item: (letters[item[0]].timestamp, item[0])):
        if full(row):
            newest[origin(row)] = place
    decided = failures.dead_letter_redrive(log).collect()
    assert len(decided) == len(letters)
    for row in decided:
        place, known = (row.partition, row.offset), inspected[row.partition, row.offset]
        action = "park" if known.original_topic == "n/a" else "duplicate" if full(known) and newest[origin(known)] != place else "redrive"
        assert (row.action, row.target_topic) == (action, known.original_topic if action == "redrive" else None)
        assert (row.key, row.value) == (letters[place].key, letters[place].value)
        assert row.headers == [h for h in letters[place].headers if not h.key.startswith("kafka_dlt-")]

    # The first run sees half of the letters; what it sent is not sent again for a newer letter of the same record.
    half = sorted(letters)[len(letters) // 2][1]
    runs = [outputs.redrive_dead_letters(spark, part, out) for part in (log.filter(F.col("offset") < half), log, log)]
    assert runs[0]["redriven"] > 0 and runs[2] == {"redriven": 0, "parked": 0}
    sent = sinks.read_batches(spark, f"{out}/redriven", "run").collect()
    named = [(r.target_topic, r.origin_partition, r.origin_offset) for r in sent if r.origin_partition is not None and r.origin_offset is not None]
    assert len(named) == len(set(named)) == len(newest)
