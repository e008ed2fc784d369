"""Requests released on their reply: the stream against a plain reading of the log, across stops, and with other rules."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from plateflow import schemas as S
from plateflow.operators.failures import BackoffPolicy
from plateflow.operators.log import dead_letter_inspect
from plateflow.plans import tables
from plateflow.session import use_utc
from plateflow.sources.sinks import read_batches
from plateflow.sources.tables import read_table
from plateflow.streaming import releases
from tests.conftest import data_root


def expected_outcomes(records, waits=(1, 2, 4, 8)):
    last = lambda row, name: next((bytes(h.value) for h in reversed(row.headers) if h.key == name and h.value is not None), None)
    replies = defaultdict(list)
    for row in records:
        if row.topic == S.REPLY_TOPIC:
            replies[last(row, "kafka_correlationId")].append(row.timestamp)
    delays = [sum(waits[:n]) for n in range(len(waits) + 1)]
    for row in records:
        if row.topic == S.REQUEST_TOPIC:
            key = last(row, "kafka_correlationId")
            attempts = [row.timestamp + dt.timedelta(seconds=d) for d in delays]
            good = [n for n, at in enumerate(attempts) if key and any(row.timestamp <= r <= at for r in replies[key])]
            n = good[0] if good else len(attempts) - 1
            yield row.partition, row.offset, n + 1, "done" if good else "dead", attempts[n]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_every_request_is_settled(spark, name):
    use_utc(spark)
    root = os.path.join(data_root(), name)
    found = tables.order_request_release(spark, root).collect()
    expected = list(expected_outcomes(read_table(spark, root, "topic_log").collect()))
    assert sorted(tuple(row)[:5] for row in found) == sorted(expected)
    assert all(bool(row.error) == (row.outcome == "dead") for row in found)


def test_stops_lose_and_repeat_nothing(spark, tmp_path):
    """Made-up requests, some answered only after the first run has stopped."""
    use_utc(spark)
    start = dt.datetime(2026, 3, 2, 12)
    header = lambda n: [("own", b"x"), ("kafka_correlationId", n.to_bytes(16, "big"))]
    request = lambda n, s: (S.REQUEST_TOPIC, 0, n, b"k", str(n).encode(), start + dt.timedelta(seconds=s), header(n))
    reply = lambda n, s: (S.REPLY_TOPIC, 0, n, None, b"ok", start + dt.timedelta(seconds=s), header(n))
    parts = [[request(1, 0), reply(1, 0), request(2, 1), request(3, 2), reply(4, 3)], [reply(2, 9), request(4, 3), reply(3, 60), reply(2, 10)]]
    parts.append([(releases.HEARTBEAT_TOPIC, 0, 0, None, None, start + dt.timedelta(hours=9), [])])
    source, out = str(tmp_path / "log"), str(tmp_path / "out")
    for part in parts:
        spark.createDataFrame(part, S.LOG).coalesce(1).write.mode("append").parquet(source)
        releases.start_request_release(spark.readStream.schema(S.LOG).parquet(source), out, str(tmp_path / "checkpoint")).awaitTermination()
    results = read_batches(spark, f"{out}/results").collect()
    assert sorted((row.offset, row.attempts, row.outcome) for row in results) == [(1, 1, "done"), (2, 5, "done"), (3, 5, "dead"), (4, 1, "done")]
    released = read_batches(spark, f"{out}/released").drop("batch_id").collect()
    assert sorted((row.offset, bytes(row.value), row.timestamp, len(row.headers)) for row in released) == [(n, str(n).encode(), start + dt.timedelta(seconds=s), 2) for n, s in ((1, 0), (2, 1), (4, 3))]
    dead = read_batches(spark, f"{out}/dead").withColumn("offset", F.lit(0).cast("long"))
    (letter,), (record,) = dead_letter_inspect(dead).collect(), dead.collect()
    assert (letter.partition, letter.original_topic, letter.original_partition, letter.original_offset) == (0, S.REQUEST_TOPIC, 0, 3)
    assert letter.exception_message.startswith("no reply") and [h.key for h in record.headers][:2] == ["own", "kafka_correlationId"]


def test_another_handler_and_policy(spark, tmp_path):
    use_utc(spark)
    at = dt.datetime(2026, 3, 2, 12)
    rows = [(S.REQUEST_TOPIC, 0, n, None, None, at, []) for n in range(4)]
    source, out = str(tmp_path / "log"), str(tmp_path / "out")

    def handler(request, at, replied_at, attempt):
        return None if attempt > request["offset"] else "busy"

    spark.createDataFrame(rows, S.LOG).write.parquet(source)
    releases.heartbeat(spark, source, at + dt.timedelta(hours=9))
    stream = spark.readStream.schema(S.LOG).parquet(source)
    releases.start_request_release(stream, out, str(tmp_path / "checkpoint"), handler, BackoffPolicy(30, 2, 60, 31)).awaitTermination()
    found = sorted((row.offset, row.attempts, row.error, (row.finished_at - at).seconds) for row in read_batches(spark, f"{out}/results").collect())
    assert found == [(0, 1, None, 0), (1, 2, None, 30), (2, 3, None, 90), (3, 3, "busy", 90)]
