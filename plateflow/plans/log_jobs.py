"""Jobs over the record log and the consumer commit history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plateflow.operators import failures, joins
from plateflow.operators import log as L
from plateflow.session import use_utc
from plateflow.sources.tables import read_table


def _log(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "topic_log")


def log_decode_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Whether each order-topic record decodes, and its order id."""
    return L.log_decode_quarantine(_log(spark, root))


def order_event_dispatch(spark: SparkSession, root: str) -> DataFrame:
    """Placed and status records routed by payload type, test keys dropped."""
    return L.order_event_dispatch(_log(spark, root))


def order_forwarding(spark: SparkSession, root: str) -> DataFrame:
    """Placed records copied to the analytics topic, test keys dropped."""
    return L.order_forwarding(_log(spark, root))


ORDER_FORWARDING_SQL = """
SELECT 'food.orders.analytics' AS topic, "partition" AS source_partition, "offset" AS source_offset,
       key, value, headers
FROM topic_log
WHERE topic = 'food.orders.placed' AND (key IS NULL OR NOT starts_with(decode(key), 'test-'))
"""


def batch_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Count and revenue of each batch of fifty forwarded placed orders."""
    return L.batch_revenue(_log(spark, root))


def cancel_retry_dead_letter(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation records handled with retries; the ones that keep failing are dead."""
    return failures.cancel_retry_dead_letter(_log(spark, root))


def dead_letter_inspect(spark: SparkSession, root: str) -> DataFrame:
    """Origin and error of each dead letter, from its headers."""
    return L.dead_letter_inspect(_log(spark, root))


def record_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every log record with its coordinates, text and UTC wall-clock time."""
    return L.record_audit(_log(spark, root), "UTC")


def text_messages(spark: SparkSession, root: str) -> DataFrame:
    """The plain-text topics as string messages."""
    return L.text_messages(_log(spark, root))


TEXT_MESSAGES_SQL = """
SELECT topic, "partition", "offset", decode(key) AS key, decode(value) AS message
FROM topic_log WHERE topic IN ('intro.hello', 'intro.events')
"""


def idle_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Quiet spells of more than a minute per topic."""
    return L.idle_gaps(_log(spark, root), "60 seconds")


IDLE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT topic, epoch_us("timestamp") AS t FROM topic_log),
l AS (SELECT topic, lag(t) OVER (PARTITION BY topic ORDER BY t) AS p, t FROM t)
SELECT topic, make_timestamp(p) AS gap_start, make_timestamp(t) AS gap_end, (t - p) // 1000 AS idle_ms
FROM l WHERE t - p > 60000000
"""


def request_reply_match(spark: SparkSession, root: str) -> DataFrame:
    """Each order request paired with its reply, or a timeout."""
    return joins.request_reply_match(_log(spark, root), "10 seconds").drop("request_time")


def reply_latency_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily request count, timeouts and reply latency quantiles of the request/reply exchange."""
    return joins.reply_latency_daily(joins.request_reply_match(_log(spark, root), "10 seconds"))


REQUEST_REPLY_MATCH_SQL = """
WITH c AS (
  SELECT topic, "offset", epoch_us("timestamp") AS t,
         lower(hex(list_filter(headers, lambda h: h.key = 'kafka_correlationId')[-1].value)) AS corr
  FROM topic_log WHERE topic IN ('food.orders.order-request', 'food.orders.reply')),
q AS (SELECT * FROM c WHERE topic = 'food.orders.order-request' AND corr IS NOT NULL),
r AS (SELECT * FROM c WHERE topic = 'food.orders.reply' AND corr IS NOT NULL),
m AS (
  SELECT q.corr, q."offset" AS request_offset, r."offset" AS reply_offset, r.t - q.t AS d,
         row_number() OVER (PARTITION BY q."offset" ORDER BY r.t, r."offset") AS rn
  FROM q LEFT JOIN r ON q.corr = r.corr AND r.t BETWEEN q.t AND q.t + 10000000)
SELECT corr AS correlation_id, request_offset, reply_offset, d // 1000 AS latency_ms,
       reply_offset IS NOT NULL AS matched
FROM m WHERE rn = 1
"""


def log_replay(spark: SparkSession, root: str) -> DataFrame:
    """Records the order-dispatcher group re-reads from its saved positions."""
    use_utc(spark)
    return L.log_replay(read_table(spark, root, "topic_log"), read_table(spark, root, "consumer_commits"), "order-dispatcher", 0)


LOG_REPLAY_SQL = """
WITH c AS (
  SELECT topic, "partition", committed_offset,
         row_number() OVER (PARTITION BY topic, "partition" ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM consumer_commits WHERE group_id = 'order-dispatcher'),
p AS (SELECT * FROM c WHERE rn = 1)
SELECT l.topic, l."partition", l."offset", l.key, l.value, l."timestamp"
FROM topic_log l LEFT JOIN p ON l.topic = p.topic AND l."partition" = p."partition"
WHERE l.topic IN (SELECT topic FROM p) AND (p.committed_offset IS NULL OR l."offset" >= p.committed_offset)
"""


def retention_trim(spark: SparkSession, root: str) -> DataFrame:
    """Records the topics' retention settings keep."""
    return L.retention_trim(_log(spark, root))


RETENTION_TRIM_SQL = """
WITH a AS (SELECT max("timestamp") AS as_of FROM topic_log),
o AS (
  SELECT topic, "partition", "offset" FROM topic_log, a
  WHERE topic IN ('food.orders.placed', 'food.orders.status-updated') AND "timestamp" > as_of - INTERVAL 7 DAY),
e AS (
  SELECT topic, "partition", "offset",
         sum(coalesce(octet_length(value), 0)) OVER (PARTITION BY topic, "partition" ORDER BY "offset" DESC
                                                      ROWS UNBOUNDED PRECEDING) AS b
  FROM topic_log, a WHERE topic = 'intro.events' AND "timestamp" > as_of - INTERVAL 1 DAY)
SELECT * FROM o
UNION ALL SELECT topic, "partition", "offset" FROM e WHERE b <= 256000
UNION ALL SELECT topic, "partition", "offset" FROM topic_log
WHERE topic NOT IN ('food.orders.placed', 'food.orders.status-updated', 'intro.events')
"""


def latest_commit_per_partition(spark: SparkSession, root: str) -> DataFrame:
    """The latest saved position per group, topic and partition."""
    use_utc(spark)
    return L.latest_commit_per_partition(read_table(spark, root, "consumer_commits"))


LATEST_COMMIT_PER_PARTITION_SQL = """
SELECT group_id, topic, "partition", committed_offset, committed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM consumer_commits) WHERE rn = 1
"""


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Records each consumer group still has to read per topic partition."""
    use_utc(spark)
    return L.consumer_lag(read_table(spark, root, "topic_log"), read_table(spark, root, "consumer_commits"))


CONSUMER_LAG_SQL = f"""
WITH c AS ({LATEST_COMMIT_PER_PARTITION_SQL})
SELECT c.group_id, c.topic, c."partition", c.committed_offset,
       (SELECT max("offset") + 1 FROM topic_log l WHERE l.topic = c.topic AND l."partition" = c."partition") AS log_end_offset,
       (SELECT count(*) FROM topic_log l WHERE l.topic = c.topic AND l."partition" = c."partition"
          AND l."offset" >= c.committed_offset) AS lag_records
FROM c
"""


def partition_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """Records, bytes and null keys per topic partition."""
    return L.partition_skew_report(_log(spark, root))


PARTITION_SKEW_REPORT_SQL = """
SELECT topic, "partition", count(*) AS records,
       CAST(sum(coalesce(octet_length(key), 0)) AS BIGINT) AS key_bytes,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS value_bytes,
       CAST(count(*) FILTER (WHERE key IS NULL) AS BIGINT) AS null_keys,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS share
FROM topic_log GROUP BY topic, "partition"
"""


def hot_key_report(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent keys per topic."""
    return L.hot_key_report(_log(spark, root), 10)


HOT_KEY_REPORT_SQL = """
WITH t AS (SELECT topic, count(*) AS n FROM topic_log GROUP BY topic),
k AS (SELECT topic, key, count(*) AS records FROM topic_log WHERE key IS NOT NULL GROUP BY topic, key),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key) AS rank FROM k)
SELECT r.topic, CAST(rank AS INTEGER) AS rank, decode(key) AS key, records, records / t.n AS share
FROM r JOIN t USING (topic) WHERE rank <= 10
"""


def log_throughput_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Records, bytes and undecodable records per topic per minute."""
    return L.log_throughput_per_minute(_log(spark, root))


def event_publish(spark: SparkSession, root: str) -> DataFrame:
    """Typed events as JSON records on their topics."""
    use_utc(spark)
    placed, status, cancelled = (read_table(spark, root, n) for n in ("placed_events", "status_events", "cancel_events"))
    return L.event_publish(placed, status, cancelled, True)


def routed_publish(spark: SparkSession, root: str) -> DataFrame:
    """Events and dead letters encoded by the ordered topic rules."""
    log = _log(spark, root)
    published = event_publish(spark, root)
    return L.routed_publish(published, log.filter(log.topic == "food.orders.dlq"))


def keyed_partition_layout(spark: SparkSession, root: str) -> DataFrame:
    """Placed records with the partition the producer's key hash gives them."""
    use_utc(spark)
    laid = L.lay_out(L.keyed_partition_layout(read_table(spark, root, "placed_events"), 12))
    return laid.select("key", "order_id", "partition", "offset", "new_partition")


def atomic_multi_write(spark: SparkSession, root: str) -> DataFrame:
    """Placed records and acceptance updates as one two-topic record set."""
    use_utc(spark)
    return L.atomic_multi_write_records(read_table(spark, root, "placed_events"), read_table(spark, root, "status_events"))


ATOMIC_MULTI_WRITE_SQL = """
SELECT 'food.orders.placed' AS topic, restaurant_id AS key, order_id FROM placed_events
UNION ALL
SELECT 'food.orders.status-updated' AS topic, order_id AS key, order_id FROM status_events WHERE new_status = 'ACCEPTED'
"""


def command_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest requests as timestamped, replay-safe order events."""
    use_utc(spark)
    return L.command_ingest(read_table(spark, root, "order_commands"))


def auto_accept_replies(spark: SparkSession, root: str) -> DataFrame:
    """An acceptance reply for every decodable order request."""
    return L.auto_accept_replies(_log(spark, root))
