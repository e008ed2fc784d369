"""Jobs that write: what they leave behind, and that reruns or failures leave it whole."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from plateflow.plans import analytics, log_jobs, outputs, reports
from plateflow.sources import sinks
from plateflow.sources.tables import read_table
from tests.conftest import data_root


@pytest.fixture()
def root():
    return os.path.join(data_root(), "sf0.001")


def same(a, b):
    return sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))


def test_daily_kpis_overwrite_only_their_days(spark, root, tmp_path):
    out = str(tmp_path / "kpis")
    first = outputs.write_restaurant_daily_kpis(spark, root, out)
    rows, days = first.count(), first.select("day").distinct().count()
    again = outputs.write_restaurant_daily_kpis(spark, root, out)
    assert again.count() == rows and again.select("day").distinct().count() == days
    cols = ["restaurant_id", "day", "orders", "revenue", "cancelled", "delivered", "failed"]
    assert same(again.select(*cols), reports.restaurant_daily_kpis(spark, root).select(*cols))


def test_upserts_keep_one_row_per_key(spark, root, tmp_path):
    for job, key, ref in [
        (outputs.upsert_customer_summary, "customer_id", reports.customer_lifetime_summary),
        (outputs.merge_placed_dedup, "order_id", reports.placed_dedup),
        (outputs.upsert_order_state, "order_id", reports.order_current_state),
    ]:
        out = str(tmp_path / key / job.__name__)
        job(spark, root, out)
        table = job(spark, root, out)
        assert table.count() == table.select(key).distinct().count() == ref(spark, root).count()


def test_keyed_layout_partitions_by_hash(spark, root, tmp_path):
    out = str(tmp_path / "layout")
    written = outputs.write_keyed_layout(spark, root, out)
    assert written.count() == read_table(spark, root, "placed_events").count()
    per_key = written.groupBy("key").agg(F.countDistinct("new_partition").alias("n"))
    assert per_key.filter("n > 1").count() == 0


def test_atomic_multi_write_survives_a_failed_run(spark, root, tmp_path):
    out = str(tmp_path / "atomic")
    good = outputs.write_atomic_multi(spark, root, out)
    assert same(good, log_jobs.atomic_multi_write(spark, root).select(*good.columns))
    bad = log_jobs.atomic_multi_write(spark, root).withColumn("order_id", F.raise_error(F.lit("killed")))
    with pytest.raises(Exception):
        sinks.publish_version(bad, out, ["topic"])
    assert same(sinks.read_current(spark, out), good)


def test_command_events_replay_identically(spark, root, tmp_path):
    out = str(tmp_path / "commands")
    counts = outputs.write_command_events(spark, root, out)
    first = {k: sinks.read_current(spark, f"{out}/{k}").collect() for k in ("placed", "status", "cancelled")}
    assert outputs.write_command_events(spark, root, out) == counts
    for k, rows in first.items():
        assert sorted(map(repr, rows)) == sorted(map(repr, sinks.read_current(spark, f"{out}/{k}").collect()))
    assert sum(counts[k] for k in ("placed", "status", "cancelled")) == log_jobs.command_ingest(spark, root).count()


def test_retention_rewrite_keeps_exactly_the_retained(spark, root, tmp_path):
    kept = outputs.rewrite_retained_log(spark, root, str(tmp_path / "log"))
    assert kept.count() == log_jobs.retention_trim(spark, root).count()


def test_dead_letters_written_once_with_origin(spark, root, tmp_path):
    out = outputs.write_dead_letters(spark, root, str(tmp_path / "dlq"))
    dead = log_jobs.cancel_retry_dead_letter(spark, root).filter("outcome = 'dead'")
    assert out.count() == dead.count()
    assert out.filter("partition <> 0").count() == 0


def test_dispatch_outputs_cover_every_kept_record(spark, root, tmp_path):
    counts = outputs.write_dispatched(spark, root, str(tmp_path / "dispatch"))
    want = {r["route"]: r["count"] for r in log_jobs.order_event_dispatch(spark, root).groupBy("route").count().collect()}
    assert counts == want


def test_published_counts_per_topic(spark, root, tmp_path):
    counts = outputs.write_published(spark, root, str(tmp_path / "pub"))
    assert counts["food.orders.placed"] == read_table(spark, root, "placed_events").count()


def test_replies_carry_correlation(spark, root, tmp_path):
    out = outputs.write_replies(spark, root, str(tmp_path / "replies"))
    assert out.count() == log_jobs.auto_accept_replies(spark, root).count()
    assert out.filter(F.size("headers") != 1).count() == 0


def test_forwarded_and_routed_outputs(spark, root, tmp_path):
    assert outputs.write_forwarded(spark, root, str(tmp_path / "fwd")).count() == log_jobs.order_forwarding(spark, root).count()
    assert outputs.write_routed(spark, root, str(tmp_path / "routed")).count() == log_jobs.routed_publish(spark, root).count()
    assert analytics.restaurant_revenue(spark, root).count() > 0


def test_replace_days_keeps_other_days(spark, tmp_path):
    import datetime as dt

    out = str(tmp_path / "days")
    d1, d2 = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    sinks.replace_days(spark.createDataFrame([(d1, 1), (d2, 2)], "day date, n int"), out)
    sinks.replace_days(spark.createDataFrame([(d2, 20), (d2, 21)], "day date, n int"), out)
    got = sorted((r.day, r.n) for r in sinks.read_days(spark, out).collect())
    assert got == [(d1, 1), (d2, 20), (d2, 21)]


def test_write_once_skips_a_committed_batch(spark, tmp_path):
    folder = str(tmp_path / "batch_id=0")
    df = spark.createDataFrame([(1,)], "n int")
    assert sinks.write_once(df, folder)
    assert not sinks.write_once(df, folder)
    assert [tuple(row) for row in sinks.read_batches(spark, str(tmp_path)).collect()] == [(1, 0)]


def test_a_torn_attempt_leaves_no_rows_behind(spark, tmp_path):
    folder = str(tmp_path / "batch_id=7")
    df = spark.createDataFrame([(1,), (2,), (3,)], "n int")
    # What an attempt leaves that wrote all its files and broke off before its manifest.
    df.write.parquet(f"{folder}/attempt=0")
    with pytest.raises(FileNotFoundError):
        sinks.read_batches(spark, str(tmp_path))
    sinks.write_once(df, folder)
    sinks.write_once(df, folder)
    assert sorted(row.n for row in sinks.read_batches(spark, str(tmp_path)).collect()) == [1, 2, 3]


def test_upserts_write_only_buckets_that_changed(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.range(500).select(F.col("id").alias("k"), F.lit(1).alias("at"), F.lit("old").alias("v"))
    assert len(sinks.upsert(spark, table, rows, ["k"], ["at"], buckets=16)) == 16
    untouched = {f for f in os.listdir(tmp_path / "table") if f.startswith("table_version=")}
    changes = spark.createDataFrame([(3, 2, "new"), (4, 0, "too old"), (900, 2, "new")], "k long, at int, v string")
    touched = sinks.upsert(spark, table, changes, ["k"], ["at"], buckets=16)
    assert 1 <= len(touched) <= 3
    (version,) = {f for f in os.listdir(tmp_path / "table") if f.startswith("table_version=")} - untouched
    assert sorted(f for f in os.listdir(tmp_path / "table" / version) if f.startswith("bucket=")) == sorted(f"bucket={b}" for b in touched)
    found = {row.k: row.v for row in sinks.read_current(spark, table).collect()}
    assert found == {**dict.fromkeys(range(500), "old"), 3: "new", 900: "new"}
    assert sinks.upsert(spark, table, changes.limit(0), ["k"], ["at"], buckets=16) == []


def test_late_split_adds_up(spark, root, tmp_path):
    counts = outputs.write_late_split(spark, root, str(tmp_path / "late"))
    flags = analytics.late_data_drop(spark, root)
    placed = read_table(spark, root, "placed_events")
    late_keys = flags.filter("late").select("partition", "offset")
    assert counts["late"] == placed.join(late_keys, ["partition", "offset"], "left_semi").count()


def test_of_equal_times_the_later_write_wins(spark, tmp_path):
    table = str(tmp_path / "state")
    for status in ("PICKED_UP", "DELIVERED"):
        change = spark.createDataFrame([("o1", 5, status)], "order_id string, at long, status string")
        sinks.upsert(spark, table, change, ["order_id"], ["at"])
    assert [tuple(r) for r in sinks.read_current(spark, table).select("order_id", "at", "status").collect()] == [("o1", 5, "DELIVERED")]


def test_a_read_fault_is_no_absent_table(spark):
    with pytest.raises(Exception, match="nosuchstore"):
        sinks.read_current(spark, "nosuchstore://bucket/table")
