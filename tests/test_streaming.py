"""Streaming forms give the batch results, across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from plateflow import schemas as S
from plateflow.operators import events, joins, windows
from plateflow.operators import log as L
from plateflow.plans.analytics import _tables
from plateflow.sources.sinks import latest_per_key, read_batches
from plateflow.sources.tables import read_table, stream_table
from plateflow.streaming import stitching, streams
from tests.conftest import data_root


def small(name_root="sf0.001"):
    return os.path.join(data_root(), name_root)


def stage(df, folder: str, parts: int, order: str = "offset") -> None:
    """Write ``df`` as ``parts`` files in ``order``, one write per file, so a file stream replays them in order."""
    if dict(df.dtypes)[order] == "timestamp":
        df = df.withColumn("_o", F.unix_micros(order))
        bounds = df.approxQuantile("_o", [i / parts for i in range(1, parts)], 0.0)
        order = "_o"
    else:
        df = df.withColumn("_o", F.lit(0))
        bounds = df.approxQuantile(order, [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(order) > lo)
        if hi is not None:
            cond = cond & (F.col(order) <= hi)
        df.filter(cond).drop("_o").coalesce(1).write.mode("append").parquet(folder)


def file_stream(spark, folder, schema, per_trigger=1):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", per_trigger).parquet(folder)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_enrichment_stream_equals_batch(spark, tmp_path):
    root = small()
    q = streams.start_enrichment(stream_table(spark, root, "placed_events"), str(tmp_path / "out"), str(tmp_path / "ck"))
    q.awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out"))
    assert rows(got) == rows(events.order_enrichment(read_table(spark, root, "placed_events")))


def test_status_branch_stream_writes_completed_and_failed(spark, tmp_path):
    root = small()
    q = streams.start_status_branches(
        stream_table(spark, root, "status_events"), str(tmp_path / "completed"), str(tmp_path / "failed"), str(tmp_path / "ck")
    )
    q.awaitTermination()
    batch = events.status_branch(read_table(spark, root, "status_events"))
    for name in ("completed", "failed"):
        got = read_batches(spark, str(tmp_path / name)).drop("batch_id")
        assert rows(got) == rows(batch.filter(F.col("branch") == name))


def test_count_changelog_compacts_to_counts(spark, tmp_path):
    placed = read_table(spark, small(), "placed_events")
    stage(placed, str(tmp_path / "src"), 3)
    src = file_stream(spark, str(tmp_path / "src"), placed.schema)
    q = streams.start_changelog(streams.restaurant_order_counts(src), str(tmp_path / "log"), str(tmp_path / "ck"))
    q.awaitTermination()
    log = read_batches(spark, str(tmp_path / "log"))
    assert log.select("batch_id").distinct().count() == 3
    final = latest_per_key(log, ["restaurant_id"], ["batch_id"]).drop("batch_id")
    want = placed.filter(F.col("restaurant_id").isNotNull()).groupBy("restaurant_id").count()
    assert rows(final) == rows(want)


def test_revenue_updates_survive_restart(spark, tmp_path):
    placed = read_table(spark, small(), "placed_events")
    timed = placed.withColumn("_t", F.unix_micros("event_time"))
    cut = timed.approxQuantile("_t", [0.5], 0.0)[0]
    src, ck, out = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "out")
    stage(timed.filter(F.col("_t") <= cut).drop("_t"), src, 2, order="event_time")

    def run():
        stream = file_stream(spark, src, placed.schema)
        streams.start_windowed_updates(stream, windows.restaurant_revenue, out, ck, delay="1 hour").awaitTermination()

    run()
    stage(timed.filter(F.col("_t") > cut).drop("_t"), src, 2, order="event_time")
    run()
    log = read_batches(spark, out)
    final = latest_per_key(log, ["restaurant_id", "window_start"], ["batch_id"]).drop("batch_id")
    assert rows(final.select("restaurant_id", "window_start", "window_end", "revenue")) == rows(windows.restaurant_revenue(placed))


def test_completion_stream_equals_batch(spark, tmp_path):
    root = small()
    placed, status = _tables(spark, root, "placed_events", "status_events")
    stage(status, str(tmp_path / "status"), 3)
    ps = stream_table(spark, root, "placed_events")
    ss = file_stream(spark, str(tmp_path / "status"), status.schema)
    q = streams.start_order_completion(ps, ss, str(tmp_path / "out"), str(tmp_path / "ck"))
    q.awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out"))
    assert rows(got) == rows(joins.order_completion(placed, status))


def test_session_spend_stream_equals_batch(spark, tmp_path):
    placed = read_table(spark, small(), "placed_events")
    src = str(tmp_path / "src")
    stage(placed, src, 3, order="event_time")
    # A far-future order closes every real session; its own session stays open.
    far = dt.datetime(2030, 1, 1)
    sentinel = spark.createDataFrame([("k", far, 0, 0, "late", "sentinel", "r", [], Decimal("1.00"), far)], S.PLACED)
    sentinel.write.mode("append").parquet(src)
    q = streams.start_session_spend(file_stream(spark, src, S.PLACED), str(tmp_path / "out"), str(tmp_path / "ck"), delay="1 hour")
    q.awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out"))
    assert rows(got) == rows(windows.customer_session_spend(placed))


def test_log_decode_stream_splits_typed_and_quarantine(spark, tmp_path):
    root = small()
    q = streams.start_log_decode(stream_table(spark, root, "topic_log"), str(tmp_path / "out"), str(tmp_path / "ck"))
    q.awaitTermination()
    decoded = L.decode_log(read_table(spark, root, "topic_log"))
    for kind in ("placed", "status", "cancelled"):
        got = read_batches(spark, str(tmp_path / "out" / kind)).drop("batch_id")
        assert rows(got) == rows(L.typed_events(decoded, kind))
    quarantined = read_batches(spark, str(tmp_path / "out" / "quarantine"))
    assert quarantined.count() == L.quarantine(decoded).count() > 0


def test_observed_metrics_add_up_to_table_metrics(spark, tmp_path):
    placed = read_table(spark, small(), "placed_events")
    stage(placed, str(tmp_path / "src"), 3)
    q = streams.start_observed_passthrough(file_stream(spark, str(tmp_path / "src"), placed.schema), str(tmp_path / "out"), str(tmp_path / "ck"))
    q.awaitTermination()
    batches = [p["observedMetrics"]["placed_metrics"] for p in q.recentProgress if "placed_metrics" in p.get("observedMetrics", {})]
    totals = {k: sum(Decimal(str(b[k])) if b[k] is not None else 0 for b in batches) for k in ("records", "null_amounts", "amount_total", "test_keys")}
    want = windows.stream_observation_metrics(placed).first().asDict()
    assert {k: Decimal(str(v)) for k, v in want.items()} == totals
    assert spark.read.parquet(str(tmp_path / "out")).count() == placed.count()


def test_session_stitch_stream_ends_at_batch_sessions(spark, tmp_path):
    placed = read_table(spark, small(), "placed_events")
    stage(placed, str(tmp_path / "src"), 3)
    q = stitching.start_session_stitch(file_stream(spark, str(tmp_path / "src"), placed.schema), str(tmp_path / "changes"), str(tmp_path / "ck"))
    q.awaitTermination()
    changes = spark.read.parquet(str(tmp_path / "changes"))
    final = stitching.live_sessions(changes)
    assert rows(final) == rows(windows.customer_session_spend(placed))


def test_session_stitch_stream_retracts_bridged_sessions(spark, tmp_path):
    # Made-up orders of one customer: two sessions, then an order that bridges them.
    src = str(tmp_path / "src")

    def load(items):
        rows_ = []
        for i, (ms, amount) in enumerate(items):
            t = dt.datetime(2026, 3, 2) + dt.timedelta(milliseconds=ms)
            rows_.append(("r", t, 0, i, f"o{ms}", "c", "r", [], Decimal(amount), t))
        spark.createDataFrame(rows_, S.PLACED).coalesce(1).write.mode("append").parquet(src)

    load([(0, "5.00"), (480_000, "7.00")])
    load([(240_000, "1.00")])
    q = stitching.start_session_stitch(file_stream(spark, src, S.PLACED), str(tmp_path / "changes"), str(tmp_path / "ck"))
    q.awaitTermination()
    changes = spark.read.parquet(str(tmp_path / "changes"))
    assert changes.filter("change = 'delete'").count() == 2
    (live,) = stitching.live_sessions(changes).collect()
    assert (live.spend, live.orders) == (Decimal("13.00"), 3)


def test_merge_sessions_bridges_and_keeps_gap():
    from decimal import Decimal as D

    merged = stitching.merge_sessions([(0, 0, D("5.00"), 1), (480, 480, D("7.00"), 1)], [(240, D("1.00"))], 300)
    assert merged == [(0, 480, D("13.00"), 3)]
    assert stitching.merge_sessions([], [(0, D("1")), (300, D("1")), (601, D("1"))], 300) == [(0, 300, D("2"), 2), (601, 601, D("1"), 1)]


def test_status_dedup_stream_compacts_to_batch(spark, tmp_path):
    status = read_table(spark, small(), "status_events")
    stage(status, str(tmp_path / "src"), 3)
    q = streams.start_status_dedup(file_stream(spark, str(tmp_path / "src"), status.schema), str(tmp_path / "out"), str(tmp_path / "ck"))
    q.awaitTermination()
    log = read_batches(spark, str(tmp_path / "out"))
    final = latest_per_key(log, ["order_id", "previous_status", "new_status"], ["batch_id"]).drop("batch_id")
    assert rows(final.select(*events.status_dedup(status).columns)) == rows(events.status_dedup(status))


def test_dead_letter_report_stream(spark, tmp_path):
    root = small()
    q = streams.start_dead_letter_report(stream_table(spark, root, "topic_log"), str(tmp_path / "out"), str(tmp_path / "ck"))
    q.awaitTermination()
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == rows(L.dead_letter_inspect(read_table(spark, root, "topic_log")))


def test_sliding_pickups_stream_equals_batch(spark, tmp_path):
    from plateflow.streaming.sliding import courier_pickups_sliding_stream

    status = read_table(spark, small(), "status_events")
    src = str(tmp_path / "src")
    stage(status, src, 3, order="event_time")
    # A far-future pickup by a made-up courier moves the watermark past every real window.
    far = dt.datetime(2030, 1, 1)
    spark.createDataFrame([("o", far, 0, 0, "o", "READY", "PICKED_UP", far, "sentinel-courier")], S.STATUS).write.mode("append").parquet(src)
    out = courier_pickups_sliding_stream(file_stream(spark, src, S.STATUS), "1 hour")
    q = out.writeStream.format("parquet").option("path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start()
    q.awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out"))
    assert rows(got) == rows(windows.courier_pickups_sliding(status))


def test_batch_revenue_stream_adds_up(spark, tmp_path):
    from plateflow.plans import log_jobs

    root = small()
    log = read_table(spark, root, "topic_log")
    stage(log, str(tmp_path / "src"), 3, order="timestamp")
    q = streams.start_batch_revenue(file_stream(spark, str(tmp_path / "src"), log.schema), str(tmp_path / "out"), str(tmp_path / "ck"))
    q.awaitTermination()
    got = read_batches(spark, str(tmp_path / "out")).agg(F.sum("batch_size"), F.sum("total_revenue")).first()
    want = log_jobs.batch_revenue(spark, root).agg(F.sum("batch_size"), F.sum("total_revenue")).first()
    assert tuple(got) == tuple(want)


def test_text_records_round_trip(spark):
    from plateflow.sources.log import text_records

    df = spark.createDataFrame([("order-1", "placed"), (None, ""), ("k", " padded ")], "k string, v string")
    recs = text_records(df, "intro.events", "v", "k").withColumn("partition", F.lit(0)).withColumn("offset", F.lit(0).cast("long"))
    back = L.text_messages(recs.withColumn("timestamp", F.current_timestamp()))
    assert sorted(((r.key, r.message) for r in back.collect()), key=repr) == sorted([("order-1", "placed"), (None, ""), ("k", " padded ")], key=repr)


def test_session_windowed_aggregate_matches_sessions(spark):
    placed = read_table(spark, small(), "placed_events").filter(F.col("customer_id").isNotNull() & F.col("total_amount").isNotNull())
    generic = windows.windowed_aggregate(placed, ["customer_id"], [F.sum("total_amount").alias("spend")], "5 minutes", session=True)
    assert generic.count() == windows.customer_session_spend(placed).count()


def test_cancel_retries_stream(spark, tmp_path):
    from plateflow.plans import log_jobs

    root = small()
    log = read_table(spark, root, "topic_log")
    stage(log, str(tmp_path / "src"), 2, order="timestamp")
    q = streams.start_cancel_retries(file_stream(spark, str(tmp_path / "src"), log.schema), str(tmp_path / "res"), str(tmp_path / "dlq"), str(tmp_path / "ck"))
    q.awaitTermination()
    got = read_batches(spark, str(tmp_path / "res")).drop("batch_id")
    assert rows(got) == rows(log_jobs.cancel_retry_dead_letter(spark, root))
    dead = read_batches(spark, str(tmp_path / "dlq"))
    assert dead.count() == got.filter("outcome = 'dead'").count()
    assert dead.filter("partition <> 0").count() == 0


def test_changelog_compaction_job(spark, tmp_path):
    from plateflow.plans import outputs

    placed = read_table(spark, small(), "placed_events")
    stage(placed, str(tmp_path / "src"), 2)
    q = streams.start_changelog(streams.restaurant_order_counts(file_stream(spark, str(tmp_path / "src"), placed.schema)), str(tmp_path / "log"), str(tmp_path / "ck"))
    q.awaitTermination()
    table = outputs.compact_changelog(spark, str(tmp_path / "log"), str(tmp_path / "counts"), ["restaurant_id"])
    want = placed.filter(F.col("restaurant_id").isNotNull()).groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("order_count"))
    assert rows(table) == rows(want)


def test_request_reply_stream_equals_batch(spark, tmp_path):
    from plateflow.plans import log_jobs

    root = small()
    log = read_table(spark, root, "topic_log")
    src = str(tmp_path / "src")
    stage(log, src, 3, order="timestamp")
    # A made-up request and reply far in the future move the watermark past every real request.
    far = dt.datetime(2030, 1, 1)
    hdr = [(S.CORRELATION_HEADER, bytes([0]))]
    spark.createDataFrame(
        [(S.REQUEST_TOPIC, 0, 10**9, None, b"{}", far, hdr), (S.REPLY_TOPIC, 0, 10**9, None, b"{}", far, hdr)], S.LOG
    ).write.mode("append").parquet(src)
    out = streams.request_reply_stream(file_stream(spark, src, S.LOG), "10 seconds", "1 minute")
    q = out.writeStream.format("parquet").outputMode("append").option("path", str(tmp_path / "out")).option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start()
    q.awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out"))
    assert rows(got) == rows(log_jobs.request_reply_match(spark, root))


def test_log_throughput_stream_equals_batch(spark, tmp_path):
    root = small()
    log = read_table(spark, root, "topic_log")
    src = str(tmp_path / "src")
    stage(log, src, 3, order="timestamp")
    q = streams.start_windowed_updates(
        file_stream(spark, src, log.schema), L.log_throughput_per_minute, str(tmp_path / "out"), str(tmp_path / "ck"), "10 minutes", time_col="timestamp"
    )
    q.awaitTermination()
    final = latest_per_key(read_batches(spark, str(tmp_path / "out")), ["topic", "window_start"], ["batch_id"]).drop("batch_id")
    assert rows(final) == rows(L.log_throughput_per_minute(log))


def test_forwarding_stream_equals_batch(spark, tmp_path):
    root = small()
    q = streams.start_forwarding(stream_table(spark, root, "topic_log"), str(tmp_path / "out"), str(tmp_path / "ck"))
    q.awaitTermination()
    assert rows(spark.read.parquet(str(tmp_path / "out"))) == rows(L.order_forwarding(read_table(spark, root, "topic_log")))


def test_atomic_multi_write_stream(spark, tmp_path):
    from plateflow.plans import log_jobs

    root = small()
    q = streams.start_atomic_multi_write(
        stream_table(spark, root, "placed_events"), stream_table(spark, root, "status_events"), str(tmp_path / "out"), str(tmp_path / "ck")
    )
    q.awaitTermination()
    got = spark.read.parquet(str(tmp_path / "out")).select("topic", "key", "order_id")
    assert rows(got) == rows(log_jobs.atomic_multi_write(spark, root))


def test_event_publish_and_auto_accept_streams(spark, tmp_path):
    from plateflow.plans import log_jobs

    root = small()
    q = streams.start_event_publish(
        stream_table(spark, root, "placed_events"),
        stream_table(spark, root, "status_events"),
        stream_table(spark, root, "cancel_events"),
        str(tmp_path / "pub"),
        str(tmp_path / "ck1"),
    )
    q.awaitTermination()
    pub = spark.read.parquet(str(tmp_path / "pub")).select("topic", "key", "value", "headers")
    assert rows(pub) == rows(log_jobs.event_publish(spark, root))
    q = streams.start_auto_accept(stream_table(spark, root, "topic_log"), str(tmp_path / "replies"), str(tmp_path / "ck2"))
    q.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "replies")).count() == log_jobs.auto_accept_replies(spark, root).count()


def test_zero_watermark_delay_is_refused(spark):
    import pytest

    placed = stream_table(spark, small(), "placed_events")
    with pytest.raises(ValueError, match="positive"):
        streams.watermarked(placed, "0 seconds")
