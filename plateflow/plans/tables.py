"""Jobs that keep tables of their own: each writes into a fresh folder and returns what readers then see.

The writing itself is in :mod:`plateflow.plans.outputs`, which takes the folder
of a table that lives on between runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow import schemas as S
from plateflow.operators import failures, features, intervals, lifecycle, positions
from plateflow.plans import outputs
from plateflow.session import ensure_checkpoint_dir, run_folder, use_utc
from plateflow.sources import sinks
from plateflow.sources.tables import read_table, stream_table
from plateflow.streaming import releases


def _read(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, root, name) for name in names]


def order_log_publish(spark: SparkSession, root: str) -> DataFrame:
    """All order events as one partitioned and numbered record log, as read back from the written log."""
    return outputs.publish_order_log(spark, root, run_folder(spark, "order_log"))


def dead_letter_redrive(spark: SparkSession, root: str) -> DataFrame:
    """What became of each dead letter: sent back to its topic, skipped as a duplicate, or parked."""
    (log,) = _read(spark, root, "topic_log")
    outputs.redrive_dead_letters(spark, log, run_folder(spark, "dead_letters"))
    return failures.dead_letter_redrive(log).drop("origin_partition", "origin_offset")


def order_state_daily_changes(spark: SparkSession, root: str) -> DataFrame:
    """Order states at the end of each day that changed them, also applied to a state table: the past at once, then the newest day."""
    ensure_checkpoint_dir(spark)
    changes = lifecycle.order_state_daily_changes(*_read(spark, root, "placed_events", "status_events", "cancel_events")).checkpoint()
    table, newest = run_folder(spark, "order_state"), changes.agg(F.max("day")).first()[0]
    if newest:
        outputs.apply_daily_states(spark, changes.filter(F.col("day") < newest), table)
        outputs.apply_daily_states(spark, changes.filter(F.col("day") == newest), table)
    return changes


def order_fact_load(spark: SparkSession, root: str) -> DataFrame:
    """The order warehouse table, loaded from the raw record log."""
    return outputs.load_order_facts(spark, root, run_folder(spark, "order_facts"))


def revenue_late_correction(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute revenue that late records change, corrected in a published table."""
    table = run_folder(spark, "revenue")
    outputs.publish_revenue(spark, root, table)
    return outputs.correct_revenue(spark, root, table)


def kitchen_backlog_daily(spark: SparkSession, root: str) -> DataFrame:
    """The most orders each restaurant had in its kitchen at once, per day."""
    return intervals.kitchen_backlog_daily(*_read(spark, root, "placed_events", "status_events", "cancel_events"))


def courier_shift_utilisation(spark: SparkSession, root: str) -> DataFrame:
    """Share of each courier's shift time spent on deliveries, per day."""
    return intervals.courier_shift_utilisation(*_read(spark, root, "courier_shifts", "status_events"))


def placed_log_rekey(spark: SparkSession, root: str) -> DataFrame:
    """Each consumer group's positions in the placed topic after its keys changed from restaurants to orders."""
    return outputs.rekey_placed_log(spark, root, run_folder(spark, "rekeyed_log"))


def consumer_read_audit(spark: SparkSession, root: str) -> DataFrame:
    """How often each consumer group read each log record, and what it skipped."""
    return positions.consumer_read_audit(*_read(spark, root, "topic_log", "consumer_commits"))


def order_features_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Training table of the order models: what was known when each order was placed, and what became of it."""
    return features.order_features_as_of(*_read(spark, root, "placed_events", "status_events", "cancel_events"))


def restaurant_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten restaurants that each diner has not tried, best first; their measured quality is published beside them."""
    return outputs.write_recommendations(spark, root, run_folder(spark, "recommendations"))


def order_request_release(spark: SparkSession, root: str) -> DataFrame:
    """What became of each order request: released on its reply, or dead after five attempts.

    The recorded log runs through the stream first.  A heartbeat then settles
    the requests at its end, in a second run on the same checkpoint.
    """
    (log,) = _read(spark, root, "topic_log")
    out = run_folder(spark, "requests")
    newest = log.agg(F.max("timestamp")).first()[0] or dt.datetime(1970, 1, 1)
    for at in (dt.datetime(1970, 1, 2), newest + dt.timedelta(days=1)):
        releases.heartbeat(spark, f"{out}/heartbeats", at)
        beats = spark.readStream.schema(S.LOG).parquet(f"{out}/heartbeats")
        stream = stream_table(spark, root, "topic_log").select(*releases.RECORD).unionByName(beats.select(*releases.RECORD))
        releases.start_request_release(stream, out, f"{out}/checkpoint").awaitTermination()
    return sinks.read_batches(spark, f"{out}/results").drop("batch_id")
