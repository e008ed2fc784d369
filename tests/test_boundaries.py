"""Small hand-built inputs at the edges of each operator's rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from plateflow import schemas as S
from plateflow.functions.columns import abs_whole_seconds, key_hash_partition
from plateflow.operators import events, failures, joins, windows
from plateflow.operators import log as L

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def ts(ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def placed_rows(spark, rows):
    """rows: (order_id, customer_id, restaurant_id, amount, event_time[, key, partition, offset])."""
    full = []
    for i, r in enumerate(rows):
        oid, cust, rest, amt, t = r[:5]
        key = r[5] if len(r) > 5 else rest
        part = r[6] if len(r) > 6 else 0
        off = r[7] if len(r) > 7 else i
        full.append((key, t, part, off, oid, cust, rest, ["x"], None if amt is None else Decimal(amt), t))
    return spark.createDataFrame(full, S.PLACED)


def status_rows(spark, rows):
    """rows: (order_id, previous, new, event_time, courier[, updated_at])."""
    full = []
    for i, r in enumerate(rows):
        oid, prev, new, t, courier = r[:5]
        upd = r[5] if len(r) > 5 else t
        full.append((oid, t, 0, i, oid, prev, new, upd, courier))
    return spark.createDataFrame(full, S.STATUS)


def cancel_rows(spark, rows):
    return spark.createDataFrame([(oid, t, 0, i, oid, reason, t) for i, (oid, reason, t) in enumerate(rows)], S.CANCELLED)


def test_price_tier_bounds(spark):
    df = placed_rows(spark, [(str(i), "c", "r", a, T0) for i, a in enumerate(["-1", "9.99", "10.00", "24.99", "25.00", None])])
    got = [r.price_tier for r in events.order_enrichment(df).orderBy(F.col("order_id").cast("int")).collect()]
    assert got == ["LOW", "LOW", "MEDIUM", "MEDIUM", "HIGH", None]


def test_status_branch_other(spark):
    df = status_rows(spark, [("o", "x", s, T0, None) for s in ["PLACED", "CANCELLED", None, "delivered", " DELIVERED"]])
    assert {r.branch for r in events.status_branch(df).collect()} == {"other"}


def test_drop_test_keys_is_case_sensitive_and_keeps_null(spark):
    log = spark.createDataFrame([(k,) for k in ["test-1", "Test-1", "a-test-1", None]], "key string").withColumn(
        "key", F.col("key").cast("binary")
    )
    kept = [r.key for r in events.drop_test_keys(log).collect()]
    assert sorted(kept, key=lambda k: (k is None, k)) == [bytearray(b"Test-1"), bytearray(b"a-test-1"), None]


def test_tumbling_window_edges(spark):
    df = placed_rows(spark, [("a", "c", "r", "1.00", ts(0)), ("b", "c", "r", "1.00", ts(59_999)), ("c", "c", "r", "1.00", ts(60_000))])
    got = sorted((r.window_start, r.order_count) for r in windows.restaurant_throughput(df).collect())
    assert got == [(ts(0), 2), (ts(60_000), 1)]


def test_null_restaurant_is_not_a_group(spark):
    df = placed_rows(spark, [("a", "c", "r", "1.00", T0), ("a", "c", "r", "1.00", T0), ("b", "c", None, "1.00", T0)])
    got = windows.restaurant_revenue(df).collect()
    assert [(r.restaurant_id, r.revenue) for r in got] == [("r", Decimal("2.00"))]


def test_sliding_pickups_example(spark):
    df = status_rows(spark, [("o", "READY", "PICKED_UP", ts(t), "k") for t in (0, 300_000, 600_000, 600_001)])
    got = sorted((_ms(r.window_end), r.pickups) for r in windows.courier_pickups_sliding(df).collect())
    assert got == [(0, 1), (300_000, 2), (600_000, 3), (600_001, 3), (900_001, 2), (1_200_001, 1)]
    trailing = windows.courier_pickups_sliding(df, trailing_only=True).collect()
    assert sorted(_ms(r.window_end) for r in trailing) == [0, 300_000, 600_000, 600_001]


def _ms(t: dt.datetime) -> int:
    return round((t - dt.datetime(1970, 1, 1)).total_seconds() * 1000)


def test_sliding_pickups_small_chunks_match_one_chunk(spark):
    times = [0, 1, 599_999, 600_000, 600_001, 1_199_999, 1_800_000, 1_800_000, 5_000_000]
    df = status_rows(spark, [("o", "READY", "PICKED_UP", ts(t), "k") for t in times])
    one = sorted(tuple(r) for r in windows.courier_pickups_sliding(df, chunk_ms=10**9).collect())
    small = sorted(tuple(r) for r in windows.courier_pickups_sliding(df, chunk_ms=600_000).collect())
    assert one == small


def test_sessions_merge_exactly_one_gap_apart(spark):
    df = placed_rows(spark, [("a", "c", "r", "1.00", ts(0)), ("b", "c", "r", "2.00", ts(300_000)), ("d", "c", "r", "4.00", ts(600_001))])
    got = sorted((_ms(r.session_start), _ms(r.session_end), r.spend, r.orders) for r in windows.customer_session_spend(df).collect())
    assert got == [(0, 300_000, Decimal("3.00"), 2), (600_001, 600_001, Decimal("4.00"), 1)]


def test_sessions_do_not_depend_on_chunk_size(spark):
    times = [0, 299_999, 599_998, 900_000, 3_599_999, 3_600_000, 3_900_001, 7_200_000]
    df = placed_rows(spark, [(str(i), "c", "r", "1.00", ts(t)) for i, t in enumerate(times)])
    a = sorted(tuple(r) for r in windows.customer_session_spend(df, chunk="1 hour").collect())
    b = sorted(tuple(r) for r in windows.customer_session_spend(df, chunk="300 seconds").collect())
    c = sorted(tuple(r) for r in windows.customer_session_spend(df, chunk="1000 hours").collect())
    assert a == b == c


def test_completion_band_is_inclusive(spark):
    placed = placed_rows(spark, [("o", "c", "r", "1.00", T0)])
    status = status_rows(
        spark,
        [("o", "PICKED_UP", "DELIVERED", T0 + dt.timedelta(seconds=s), None) for s in (-1801, -1800, 1800, 1801)],
    )
    assert joins.order_completion(placed, status).count() == 2


def test_completion_duration_truncates_after_abs(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1, 12, 0, 0, 900_000), dt.datetime(2026, 1, 1, 12, 0, 2, 100_000))], "a timestamp_ntz, b timestamp_ntz"
    )
    assert df.select(abs_whole_seconds("b", "a"), abs_whole_seconds("a", "b")).first() == (1, 1)


def test_repeats_multiply_and_outcomes_keep_duplicates(spark):
    placed = placed_rows(spark, [("o", "c", "r", "1.00", T0)])
    status = status_rows(spark, [("o", "PICKED_UP", "DELIVERED", T0, None), ("o", "PICKED_UP", "DELIVERED", T0, None)])
    cancelled = cancel_rows(spark, [("o", "late", T0)])
    assert joins.order_completion(placed, status).count() == 2
    assert events.outcome_merge(status, cancelled).count() == 3


@pytest.mark.parametrize(
    "key,expected", [("rest-001", 11), ("rest-002", 10), ("order-demo-1", 5), ("é", 9), (None, 0), ("", 0)]
)
def test_key_hash_partition(spark, key, expected):
    df = spark.createDataFrame([(key,)], "k string")
    assert df.select(key_hash_partition("k", 12)).first()[0] == expected


def test_key_hash_partition_of_any_bytes(spark):
    # Made-up keys with every byte value, each of another length.
    keys = [bytes((7 * i + j) % 256 for j in range(i)) for i in range(1, 300)]

    def expected(key):
        h = 1
        for byte in key:
            h = (31 * h + (byte - 256 if byte > 127 else byte)) % 2**32
        return abs(h - 2**32 if h >= 2**31 else h) % 1009

    found = spark.createDataFrame([(k,) for k in keys], "k binary").select("k", key_hash_partition("k", 1009)).collect()
    assert {bytes(k): p for k, p in found} == {k: expected(k) for k in keys}


def test_key_hash_partition_folds_each_key_once(spark, capsys):
    spark.createDataFrame([("rest-001",)], "k string").select(key_hash_partition("k", 12).alias("p")).explain()
    assert capsys.readouterr().out.count("aggregate(") == 1


def test_key_hash_partition_zero_partitions(spark):
    assert spark.createDataFrame([("rest-001",)], "k string").select(key_hash_partition("k", 0)).first()[0] == 0


def _log(spark, rows):
    """rows: (topic, partition, offset, key, value, ms, headers)."""
    data = [
        (t, p, o, None if k is None else k.encode(), None if v is None else v.encode(), ts(ms), h or [])
        for t, p, o, k, v, ms, h in rows
    ]
    return spark.createDataFrame(data, S.LOG)


def test_decode_rejects(spark):
    # Made-up payloads; several are deliberately corrupted.
    good = '{"orderId":"o1","customerId":"c","restaurantId":"r","items":["a"],"totalAmount":12.50,"placedAt":"2026-03-02T01:02:03.123456789"}'
    rows = [
        good,
        '{bad',
        '{"orderId":"o2","totalAmount":"abc"}',
        '{"orderId":"o3","totalAmount":9.999}',
        '{"orderId":"o4","extra":1}',
        "{}",
        "",
        None,
        '[{"orderId":"o5"}]',
        '{"orderId":"o6","placedAt":"2026-03-02"}',
    ]
    log = _log(spark, [(S.PLACED_TOPIC, 0, i, "k", v, 0, None) for i, v in enumerate(rows)])
    got = {r.offset: (r.accepted, r.order_id) for r in L.log_decode_quarantine(log).collect()}
    assert got == {
        0: (True, "o1"),
        1: (False, None),
        2: (False, None),
        3: (False, None),
        4: (True, "o4"),
        5: (True, None),
        6: (False, None),
        7: (False, None),
        8: (False, None),
        9: (False, None),
    }


def test_decode_status_names_are_exact(spark):
    vals = ['{"orderId":"a","newStatus":"DELIVERED"}', '{"orderId":"b","newStatus":"delivered"}', '{"orderId":"c","previousStatus":"X_READY"}']
    log = _log(spark, [(S.STATUS_TOPIC, 0, i, "k", v, 0, None) for i, v in enumerate(vals)])
    assert [r.accepted for r in L.log_decode_quarantine(log).orderBy("offset").collect()] == [True, False, False]


def test_publish_then_decode_round_trips(spark):
    placed = placed_rows(spark, [("o1", "c", "r", "12.50", dt.datetime(2026, 3, 2, 1, 2, 3, 456789)), ("o2", None, None, None, T0)])
    status = status_rows(spark, [("o1", "PLACED", "ACCEPTED", T0, None), ("o1", "READY", "PICKED_UP", T0, "k")])
    cancelled = cancel_rows(spark, [("o1", "changed my mind", T0)])
    records = L.event_publish(placed, status, cancelled).withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0).cast("long"))
    records = records.withColumn("timestamp", F.lit(T0).cast("timestamp"))
    decoded = L.decode_log(records)
    assert decoded.filter(F.col("reject_reason").isNotNull()).count() == 0
    back = {(r.order_id, r.customer_id, r.restaurant_id, r.total_amount, r.placed_at) for r in L.typed_events(decoded, "placed").collect()}
    assert back == {(r.order_id, r.customer_id, r.restaurant_id, r.total_amount, r.placed_at) for r in placed.collect()}
    st = sorted((r.order_id, r.previous_status, r.new_status, r.courier_id) for r in L.typed_events(decoded, "status").collect())
    assert st == [("o1", "PLACED", "ACCEPTED", None), ("o1", "READY", "PICKED_UP", "k")]


def test_routing_fails_on_unknown_topic(spark):
    events_df = spark.createDataFrame([("food.orders.placed", b"k", b"{}"), ("food.orders.unknown", b"k", b"{}")], "topic string, key binary, value binary")
    empty = events_df.limit(0)
    with pytest.raises(Exception, match="no routing rule"):
        L.routed_publish(events_df, empty).collect()
    ok = L.routed_publish(events_df.filter("topic = 'food.orders.placed'"), empty)
    assert ok.count() == 1


def test_backoff_gives_five_attempts(spark):
    # Made-up cancellations; offset 4 is deliberately corrupted.
    log = _log(spark, [(S.CANCELLED_TOPIC, 0, o, "k", '{"orderId":"o","reason":"x"}', 0, None) for o in (0, 1, 2)]
               + [(S.CANCELLED_TOPIC, 0, 3, "k", '{"orderId":"o","reason":"  "}', 0, None), (S.CANCELLED_TOPIC, 0, 4, "k", "{bad", 0, None)])
    got = {r.offset: (r.attempts, r.outcome, bool(r.error)) for r in failures.cancel_retry_dead_letter(log).collect()}
    assert got == {0: (1, "done", False), 1: (3, "done", False), 2: (1, "done", False), 3: (5, "dead", True), 4: (5, "dead", True)}


def test_dead_letter_headers_round_trip(spark):
    # A made-up, deliberately corrupted cancellation.
    log = _log(spark, [(S.CANCELLED_TOPIC, 2, 4, "k", "{bad", 0, None)])
    handled = failures.cancel_retry_dead_letter(log)
    dead = failures.dead_letters(handled, log).withColumn("offset", F.lit(0).cast("long"))
    report = L.dead_letter_inspect(dead).first()
    assert (report.original_topic, report.original_partition, report.original_offset) == (S.CANCELLED_TOPIC, 2, 4)
    assert report.exception_message == "cancellation payload does not decode"


def test_dead_letter_inspect_missing_and_repeated_headers(spark):
    # Made-up dead-letter headers, one repeated and one of the wrong length.
    h = [
        ("kafka_dlt-original-partition", bytes([0, 0, 0, 1])),
        ("kafka_dlt-original-partition", bytes([255, 255, 255, 254])),
        ("kafka_dlt-original-offset", bytes([0, 0, 1])),
    ]
    log = _log(spark, [(S.DLQ_TOPIC, 0, 0, None, "x", 0, None), (S.DLQ_TOPIC, 0, 1, None, "x", 0, h)])
    rows = {r.offset: r for r in L.dead_letter_inspect(log).collect()}
    a, b = rows[0], rows[1]
    assert (a.original_topic, a.original_partition, a.original_offset, a.exception_message) == ("n/a", -1, -1, "n/a")
    assert (b.original_partition, b.original_offset) == (-2, None)


def test_late_data_example(spark):
    df = placed_rows(spark, [(str(i), "c", "r", "1.00", ts(s * 1000), "k", 0, i) for i, s in enumerate((10, 130, 125, 30))])
    got = {r.offset: r.late for r in windows.late_data_drop(df).collect()}
    assert got == {0: False, 1: False, 2: False, 3: True}


def test_late_data_small_chunks(spark):
    df = placed_rows(spark, [(str(i), "c", "r", "1.00", ts(s * 1000), "k", 0, i) for i, s in enumerate((10, 130, 125, 30, 200, 61, 500, 499))])
    a = sorted(tuple(r) for r in windows.late_data_drop(df, chunk=2).collect())
    b = sorted(tuple(r) for r in windows.late_data_drop(df).collect())
    assert a == b


def test_request_reply_timeouts(spark):
    # Made-up requests and replies with one-byte correlation ids.
    def corr(c):
        return [(S.CORRELATION_HEADER, bytes([c]))]

    log = _log(
        spark,
        [
            (S.REQUEST_TOPIC, 0, 0, None, "{}", 0, corr(1)),
            (S.REQUEST_TOPIC, 0, 1, None, "{}", 0, corr(2)),
            (S.REQUEST_TOPIC, 0, 2, None, "{}", 0, corr(3)),
            (S.REPLY_TOPIC, 0, 0, None, "{}", 10_000, corr(1)),
            (S.REPLY_TOPIC, 0, 1, None, "{}", 11_000, corr(2)),
        ],
    )
    got = {r.request_offset: (r.matched, r.latency_ms) for r in joins.request_reply_match(log).collect()}
    assert got == {0: (True, 10_000), 1: (False, None), 2: (False, None)}


def test_diner_email_duplicates_fold_case_and_spaces(spark):
    from plateflow.operators import reports

    # Made-up diner accounts and addresses.
    diners = spark.createDataFrame(
        [("c1", "n", "Ann@Example.org"), ("c2", "n", "  ann@example.org "), ("c3", "n", "ann@example.org"), ("c4", "n", "bob@example.org"), ("c5", "n", None), ("c6", "n", "  ")],
        "customer_id string, name string, email string",
    )
    got = [(r.email_norm, r.accounts, r.customer_ids) for r in reports.diner_email_duplicates(diners).collect()]
    assert got == [("ann@example.org", 3, ["c1", "c2", "c3"])]


def test_item_pairs_brute_force(spark):
    from itertools import combinations

    from plateflow.operators import reports

    baskets = [["a", "b", "c"], ["a", "b"], ["b", "a", "a", None], ["c"], [], None, ["b", "c"]]
    placed = placed_rows(spark, [(str(i), "c", "r", "1.00", T0) for i in range(len(baskets))])
    placed = placed.withColumn(
        "items", F.element_at(F.array(*[F.lit(b).cast("array<string>") if b is not None else F.lit(None).cast("array<string>") for b in baskets]), F.col("order_id").cast("int") + 1)
    )
    sets = [sorted({x for x in b if x is not None}) for b in baskets if b]
    sets = [s for s in sets if s]
    want = {}
    for s in sets:
        for a, b in combinations(s, 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    got = {(r.item_a, r.item_b): (r.orders, r.support, r.confidence) for r in reports.item_pair_affinity(placed, min_orders=2).collect()}
    assert got == {
        k: (n, n / len(sets), n / sum(1 for s in sets if k[0] in s)) for k, n in want.items() if n >= 2
    }


def test_dispatch_by_last_type_header(spark):
    # Made-up records; offset 4 is deliberately corrupted.
    def th(name):
        return ("__TypeId__", name.encode())

    placed_json = '{"orderId":"p1"}'
    rows = [
        (S.PLACED_TOPIC, 0, 0, "rest-1", placed_json, 0, None),
        (S.PLACED_TOPIC, 0, 1, "test-rest", placed_json, 0, None),
        (S.PLACED_TOPIC, 0, 2, None, placed_json, 0, [th("x.OrderStatusUpdatedEvent"), th("orders.domain.event.OrderPlacedEvent")]),
        (S.STATUS_TOPIC, 0, 3, "o", '{"orderId":"s1","newStatus":"ACCEPTED"}', 0, [th("orders.domain.event.OrderCancelledEvent")]),
        (S.STATUS_TOPIC, 0, 4, "o", "{bad", 0, None),
        (S.STATUS_TOPIC, 0, 5, "Test-o", '{"orderId":"s2"}', 0, [th("OrderStatusUpdatedEvent")]),
        (S.CANCELLED_TOPIC, 0, 6, "o", '{"orderId":"c"}', 0, None),
    ]
    got = {r.offset: (r.route, r.order_id) for r in L.order_event_dispatch(_log(spark, rows)).collect()}
    assert got == {0: ("placed", "p1"), 2: ("placed", "p1"), 3: ("unknown", "s1"), 4: ("status", None), 5: ("status", "s2")}


def test_record_audit_replaces_invalid_utf8_and_shifts_zone(spark):
    # A made-up record whose key is deliberately invalid UTF-8.
    data = [("intro.events", 0, 0, b"\xff\xfek", "café".encode(), dt.datetime(2026, 3, 2, 12, 0), [])]
    log = spark.createDataFrame(data, S.LOG)
    utc = L.record_audit(log).first()
    assert (utc.key, utc.payload, utc.local_time) == ("��k", "café", dt.datetime(2026, 3, 2, 12, 0))
    athens = L.record_audit(log, "Europe/Athens").first()
    assert athens.local_time == dt.datetime(2026, 3, 2, 14, 0)


def test_command_ingest_dedups_and_rejects(spark):
    t = [dt.datetime(2026, 3, 2, 12, 0, s) for s in range(6)]
    cols = "request_id string, command string, received_at timestamp, order_id string, restaurant_id string, customer_id string, items array<string>, total_amount decimal(18,2), previous_status string, new_status string, reason string"
    rows = [
        ("r1", "PLACE", t[1], None, "rest", "cust", ["a"], Decimal("5.00"), None, None, None),
        ("r1", "PLACE", t[3], None, "rest", "cust", ["a"], Decimal("6.00"), None, None, None),
        ("r2", "UPDATE_STATUS", t[2], "o2", None, None, None, None, "PLACED", "accepted?", None),
        ("r3", "cancel", t[2], "o3", None, None, None, None, None, None, "x"),
        ("r4", "CANCEL", t[4], None, None, None, None, None, None, None, None),
        ("r5", "PLACE", t[5], None, None, None, None, Decimal("-1.00"), None, None, None),
    ]
    out = {r.request_id: r for r in L.command_ingest(spark.createDataFrame(rows, cols)).collect()}
    assert set(out) == {"r1", "r2", "r4", "r5"}
    assert out["r1"].total_amount == Decimal("5.00") and out["r1"].event_time == t[1]
    assert out["r1"].order_id == out["r1"].order_id.lower() and [len(x) for x in out["r1"].order_id.split("-")] == [8, 4, 4, 4, 12]
    assert (out["r2"].event_type, out["r2"].new_status, out["r2"].courier_id, out["r2"].total_amount) == ("status", "accepted?", None, None)
    assert (out["r4"].event_type, out["r4"].order_id, out["r4"].reason) == ("cancelled", None, None)
    assert out["r5"].total_amount == Decimal("-1.00")
    again = {r.request_id: r.order_id for r in L.command_ingest(spark.createDataFrame(rows, cols)).collect()}
    assert again["r1"] == out["r1"].order_id


def test_reason_normalisation(spark):
    from plateflow.operators import reports

    # Made-up cancellation reasons: composed and decomposed accents, case, padding, blanks.
    reasons = ["Café closed", "café  CLOSED ", "\tcafe\u0301 closed", None, "   ", "other"]
    cancels = cancel_rows(spark, [(f"o{i}", r, T0) for i, r in enumerate(reasons)])
    got = {r.reason_norm: (r.cancellations, r.orders) for r in reports.cancellation_reason_summary(cancels).collect()}
    assert got == {"café closed": (3, 3), "(none)": (2, 2), "other": (1, 1)}
