"""Jobs without a single exact answer: error bounds, brute force and held-out accuracy."""

from __future__ import annotations

import collections
import os
import unicodedata

import pytest
from pyspark.sql import functions as F

from plateflow.operators import graph, reports as R, sessions, windows
from plateflow.plans import analytics, reports
from plateflow.sources.sinks import latest_per_key
from plateflow.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import duck

SCALES = ["sf0.001", "odd"]


def tables(scale):
    path = os.path.join(data_root(), scale)
    if not os.path.isdir(path):
        pytest.skip(f"no {scale} tables")
    return path


@pytest.mark.parametrize("scale", SCALES)
def test_cancellation_reasons(spark, scale):
    root = tables(scale)
    want_n, want_orders = collections.Counter(), collections.defaultdict(set)
    for r in read_table(spark, root, "cancel_events").collect():
        norm = " ".join(unicodedata.normalize("NFC", r.reason).lower().split()) if r.reason is not None else ""
        norm = norm or "(none)"
        want_n[norm] += 1
        if r.order_id is not None:
            want_orders[norm].add(r.order_id)
    got = {r.reason_norm: (r.cancellations, r.orders) for r in reports.cancellation_reason_summary(spark, root).collect()}
    assert got == {k: (v, len(want_orders[k])) for k, v in want_n.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delivery_quantiles_within_rank_error(spark, scale):
    root = tables(scale)
    exact = collections.defaultdict(list)
    for r in R.delivery_times(*[read_table(spark, root, n) for n in ("placed_events", "status_events")]).collect():
        exact[r.restaurant_id].append(r.delivery_seconds)
    got = reports.delivery_time_quantiles(spark, root).collect()
    assert {r.restaurant_id for r in got} == set(exact)
    for r in got:
        vals = sorted(exact[r.restaurant_id])
        n = len(vals)
        assert r.orders == n
        for q, v in ((0.5, r.p50_seconds), (0.9, r.p90_seconds)):
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-6]
            assert ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_diners_within_error(spark, scale):
    root = tables(scale)
    exact = {
        (r[0], r[1]): r[2]
        for r in duck(root)
        .execute(
            "SELECT restaurant_id, CAST(event_time AS DATE), count(DISTINCT customer_id) FROM placed_events "
            "WHERE restaurant_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL"
        )
        .fetchall()
    }
    got = {(r.restaurant_id, r.day): r.diners_approx for r in reports.distinct_diners_approx(spark, root).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= (1 if v < 20 else 0.05 * v)


@pytest.mark.parametrize("scale", SCALES)
def test_components_match_union_find(spark, scale):
    root = tables(scale)
    placed, status = (read_table(spark, root, n) for n in ("placed_events", "status_events"))
    from plateflow.operators.graph import restaurant_courier_edges

    edges = [(r.restaurant_id, r.courier_id) for r in restaurant_courier_edges(placed, status).collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r, c in edges:
        parent[find(("r", r))] = find(("c", c))
    members = collections.defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    want = {}
    for nodes in members.values():
        rs = sorted(n[1] for n in nodes if n[0] == "r")
        cs = [n for n in nodes if n[0] == "c"]
        for r in rs:
            want[r] = (rs[0], len(rs), len(cs))
    got = {r.restaurant_id: (r.component_id, r.restaurants, r.couriers) for r in reports.restaurant_courier_components(spark, root).collect()}
    assert got == want


def test_session_stitch_changes_fold_to_sessions(spark):
    root = tables("sf0.001")
    changes = analytics.session_stitch(spark, root)
    order = F.struct(F.col("load_no"), F.when(F.col("change") == "upsert", 1).otherwise(0))
    final = latest_per_key(changes.withColumn("_o", order), ["customer_id", "session_start", "session_end"], ["_o"], F.col("change") == "delete")
    got = sorted(tuple(r) for r in final.select(*sessions.SESSION_COLS).collect())
    want = sorted(tuple(r) for r in windows.customer_session_spend(read_table(spark, root, "placed_events")).collect())
    assert got == want


def test_session_stitch_retracts_bridged_sessions(spark):
    # Made-up orders of one customer: two sessions, then an order that bridges them.
    import datetime as dt
    from decimal import Decimal

    from plateflow import schemas as S

    def ev(ms, amount):
        t = dt.datetime(2026, 3, 2) + dt.timedelta(milliseconds=ms)
        return ("k", t, 0, 0, "o", "c", "r", [], Decimal(amount), t)

    state = spark.createDataFrame([], sessions.SESSION_SCHEMA)
    state, first = sessions.stitch(state, spark.createDataFrame([ev(0, "5.00"), ev(480_000, "7.00")], S.PLACED))
    assert first.filter("change = 'upsert'").count() == 2
    state, second = sessions.stitch(state, spark.createDataFrame([ev(240_000, "1.00")], S.PLACED))
    assert second.filter("change = 'delete'").count() == 2
    (merged,) = [r for r in state.collect()]
    assert (merged.spend, merged.orders) == (Decimal("13.00"), 3)


def test_session_stitch_load_by_load(spark, tmp_path):
    # Made-up orders of a few customers; each offset range brings some that are older than what came before.
    import datetime as dt
    import random
    from decimal import Decimal

    from plateflow import schemas as S
    from plateflow.streaming.stitching import merge_sessions

    rnd, start, rows = random.Random(5), dt.datetime(2026, 3, 2), []
    for offset in range(400):
        t = start + dt.timedelta(seconds=30 * rnd.randrange(60 + offset))
        rows.append(("k", t, 0, offset, f"o{offset}", f"c{rnd.randrange(8)}", "r", [], Decimal(rnd.randrange(900)) / 100, t))
    live, expected = {}, set()
    for load in range(4):
        for customer in {r[5] for r in rows[load * 100 : load * 100 + 100]}:
            points = [((r[1] - start) // dt.timedelta(microseconds=1), r[8]) for r in rows[load * 100 : load * 100 + 100] if r[5] == customer]
            before = live.get(customer, [])
            live[customer] = merge_sessions(before, points, 300_000_000)
            expected |= {(customer, *s, "upsert", load) for s in set(live[customer]) - set(before)}
            expected |= {(customer, *s, "delete", load) for s in set(before) - set(live[customer])}

    found = sessions.replay(spark.createDataFrame(rows, S.PLACED), str(tmp_path / "out"))
    base = F.unix_micros(F.lit(start))
    found = found.withColumns({c: F.unix_micros(c) - base for c in ("session_start", "session_end")}).collect()
    assert len(found) == len(expected)
    assert {tuple(r) for r in found} == expected


def test_session_merge_needs_no_join(spark, capsys):
    columns = "customer_id string, _s long, _e long, spend decimal(28,2), orders long, session " + sessions._SESSION
    sessions.merge_intervals(spark.createDataFrame([], columns), 300_000_000).explain()
    assert "Join" not in capsys.readouterr().out


def test_chain_of_links_is_one_component(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(300)] + [(900, 900), (None, 4)], "u long, v long")
    got = {r.node: r.component for r in graph.connected_components(links).collect()}
    assert got == {n: 0 for n in range(301)} | {900: 900}


def _within_rank(vals, q, v):
    n = len(vals)
    ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-6]
    return ranks and any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_prep_time_quantiles(spark, scale):
    root = tables(scale)
    con = duck(root)
    rows = con.execute(
        """
        WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time, "partition", "offset") rn
                                  FROM placed_events WHERE order_id IS NOT NULL) WHERE rn = 1 AND restaurant_id IS NOT NULL),
        f AS (SELECT order_id, min(event_time) FILTER (WHERE new_status = 'ACCEPTED') a, min(event_time) FILTER (WHERE new_status = 'READY') r
              FROM (SELECT order_id, new_status, event_time FROM status_events UNION ALL
                    SELECT order_id, 'PLACED', event_time FROM placed_events) GROUP BY order_id)
        SELECT d.restaurant_id, (epoch_us(f.r) - epoch_us(f.a)) / 1e6 FROM d JOIN f USING (order_id)
        WHERE f.a IS NOT NULL AND f.r IS NOT NULL AND f.r >= f.a
        """
    ).fetchall()
    exact = collections.defaultdict(list)
    for r, s in rows:
        exact[r].append(s)
    got = reports.restaurant_prep_time_quantiles(spark, root).collect()
    assert {r.restaurant_id for r in got} == set(exact)
    for r in got:
        vals = sorted(exact[r.restaurant_id])
        assert r.orders == len(vals)
        assert _within_rank(vals, 0.5, r.p50_seconds) and _within_rank(vals, 0.9, r.p90_seconds)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reply_latency_daily(spark, scale):
    from plateflow.plans import log_jobs

    root = tables(scale)
    matches = log_jobs.request_reply_match(spark, root).collect()
    daily = log_jobs.reply_latency_daily(spark, root).collect()
    assert sum(r.requests for r in daily) == len(matches)
    assert sum(r.matched for r in daily) == sum(1 for m in matches if m.matched)
    assert all(r.timed_out == r.requests - r.matched for r in daily)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_courier_pickup_wait(spark, scale):
    root = tables(scale)
    rows_ = duck(root).execute(
        """
        WITH f AS (SELECT order_id, min(event_time) FILTER (WHERE new_status = 'READY') r,
                          min(event_time) FILTER (WHERE new_status = 'PICKED_UP') p
                   FROM (SELECT order_id, new_status, event_time FROM status_events WHERE order_id IS NOT NULL)
                   GROUP BY order_id)
        SELECT CAST(r AS DATE), (epoch_us(p) - epoch_us(r)) / 1e6 FROM f WHERE r IS NOT NULL AND p IS NOT NULL AND p >= r
        """
    ).fetchall()
    exact = collections.defaultdict(list)
    for day, w in rows_:
        exact[day].append(w)
    got = reports.courier_pickup_wait(spark, root).collect()
    assert {r.day for r in got} == set(exact)
    for r in got:
        vals = sorted(exact[r.day])
        assert r.orders == len(vals) and r.long_waits == sum(1 for v in vals if v > 600)
        assert _within_rank(vals, 0.5, r.p50_wait_seconds) and _within_rank(vals, 0.9, r.p90_wait_seconds)
