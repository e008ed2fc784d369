"""Jobs for the core order analytics (enrichment, branches, counts, windows, joins)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.operators import events, joins, windows
from plateflow.session import use_utc
from plateflow.sources.tables import read_table


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, root, n) for n in names]


def order_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Placed orders with a price tier and without the item list."""
    (placed,) = _tables(spark, root, "placed_events")
    return events.order_enrichment(placed)


ORDER_ENRICHMENT_SQL = """
SELECT key, event_time, order_id, restaurant_id, customer_id, total_amount,
       CASE WHEN total_amount < 10 THEN 'LOW' WHEN total_amount < 25 THEN 'MEDIUM'
            WHEN total_amount >= 25 THEN 'HIGH' END AS price_tier,
       placed_at
FROM placed_events
"""


def status_branch(spark: SparkSession, root: str) -> DataFrame:
    """Status updates with their branch."""
    (status,) = _tables(spark, root, "status_events")
    return events.status_branch(status)


STATUS_BRANCH_SQL = """
SELECT key, event_time, order_id, previous_status, new_status, updated_at, courier_id,
       CASE WHEN new_status IN ('ACCEPTED', 'PREPARING', 'READY', 'PICKED_UP') THEN 'in_progress'
            WHEN new_status = 'DELIVERED' THEN 'completed'
            WHEN new_status = 'DELIVERY_FAILED' THEN 'failed'
            ELSE 'other' END AS branch
FROM status_events
"""


def restaurant_order_count(spark: SparkSession, root: str) -> DataFrame:
    """All-time placed events per restaurant."""
    (placed,) = _tables(spark, root, "placed_events")
    return placed.filter(F.col("restaurant_id").isNotNull()).groupBy("restaurant_id").agg(
        F.count(F.lit(1)).alias("order_count")
    )


RESTAURANT_ORDER_COUNT_SQL = """
SELECT restaurant_id, count(*) AS order_count
FROM placed_events WHERE restaurant_id IS NOT NULL GROUP BY restaurant_id
"""


def restaurant_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Placed events per restaurant per minute."""
    (placed,) = _tables(spark, root, "placed_events")
    return windows.restaurant_throughput(placed, "1 minute")


RESTAURANT_THROUGHPUT_SQL = """
SELECT restaurant_id,
       make_timestamp((epoch_us(event_time) // 60000000) * 60000000) AS window_start,
       make_timestamp((epoch_us(event_time) // 60000000) * 60000000 + 60000000) AS window_end,
       count(*) AS order_count
FROM placed_events WHERE restaurant_id IS NOT NULL GROUP BY ALL
"""


def restaurant_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Exact revenue per restaurant per five minutes."""
    (placed,) = _tables(spark, root, "placed_events")
    return windows.restaurant_revenue(placed, "5 minutes")


RESTAURANT_REVENUE_SQL = """
SELECT restaurant_id,
       make_timestamp((epoch_us(event_time) // 300000000) * 300000000) AS window_start,
       make_timestamp((epoch_us(event_time) // 300000000) * 300000000 + 300000000) AS window_end,
       CAST(sum(total_amount) AS DECIMAL(28, 2)) AS revenue
FROM placed_events
WHERE restaurant_id IS NOT NULL AND total_amount IS NOT NULL GROUP BY ALL
"""


def courier_pickups_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Pickups per courier in ten-minute event-anchored sliding windows."""
    (status,) = _tables(spark, root, "status_events")
    return windows.courier_pickups_sliding(status, 600_000)


COURIER_PICKUPS_SLIDING_SQL = """
WITH p AS (
  SELECT courier_id, epoch_us(event_time) // 1000 AS t FROM status_events
  WHERE new_status = 'PICKED_UP' AND courier_id IS NOT NULL),
a AS (SELECT courier_id, t AS e FROM p UNION SELECT courier_id, t + 600001 AS e FROM p)
SELECT a.courier_id, make_timestamp((a.e - 600000) * 1000) AS window_start,
       make_timestamp(a.e * 1000) AS window_end, count(*) AS pickups
FROM a JOIN p ON a.courier_id = p.courier_id AND p.t BETWEEN a.e - 600000 AND a.e
GROUP BY ALL
"""


def order_completion(spark: SparkSession, root: str) -> DataFrame:
    """Placed orders joined to terminal updates within thirty minutes."""
    placed, status = _tables(spark, root, "placed_events", "status_events")
    return joins.order_completion(placed, status, "30 minutes")


ORDER_COMPLETION_SQL = """
SELECT p.order_id, p.restaurant_id, p.customer_id, s.new_status AS outcome,
       CAST(floor(abs(epoch_us(s.updated_at) - epoch_us(p.placed_at)) / 1000000) AS BIGINT) AS duration_seconds
FROM placed_events p JOIN status_events s
  ON p.order_id = s.order_id AND s.new_status IN ('DELIVERED', 'DELIVERY_FAILED')
 AND abs(epoch_us(s.event_time) - epoch_us(p.event_time)) <= 1800000000
"""


def outcome_merge(spark: SparkSession, root: str) -> DataFrame:
    """Delivered, failed and cancelled events as one outcome stream."""
    status, cancelled = _tables(spark, root, "status_events", "cancel_events")
    return events.outcome_merge(status, cancelled)


OUTCOME_MERGE_SQL = """
SELECT order_id, new_status AS outcome, event_time FROM status_events
WHERE new_status IN ('DELIVERED', 'DELIVERY_FAILED')
UNION ALL
SELECT order_id, 'CANCELLED' AS outcome, event_time FROM cancel_events
"""


def outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes per five-minute window."""
    status, cancelled = _tables(spark, root, "status_events", "cancel_events")
    return windows.outcome_counts(status, cancelled, "5 minutes")


OUTCOME_COUNTS_SQL = f"""
WITH o AS ({OUTCOME_MERGE_SQL})
SELECT outcome,
       make_timestamp((epoch_us(event_time) // 300000000) * 300000000) AS window_start,
       make_timestamp((epoch_us(event_time) // 300000000) * 300000000 + 300000000) AS window_end,
       count(*) AS outcome_count
FROM o GROUP BY ALL
"""


def customer_session_spend(spark: SparkSession, root: str) -> DataFrame:
    """Spend per customer session with a five-minute inactivity gap."""
    (placed,) = _tables(spark, root, "placed_events")
    return windows.customer_session_spend(placed, "5 minutes")


CUSTOMER_SESSION_SPEND_SQL = """
WITH r AS (
  SELECT customer_id, epoch_us(event_time) AS t, total_amount FROM placed_events
  WHERE customer_id IS NOT NULL AND total_amount IS NOT NULL),
f AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY customer_id ORDER BY t) <= 300000000 THEN 0 ELSE 1 END AS s
  FROM r),
g AS (SELECT *, sum(s) OVER (PARTITION BY customer_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT customer_id, make_timestamp(min(t)) AS session_start, make_timestamp(max(t)) AS session_end,
       CAST(sum(total_amount) AS DECIMAL(28, 2)) AS spend, count(*) AS orders
FROM g GROUP BY customer_id, sid
"""


def revenue_anomaly_windows(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute windows with revenue far above the restaurant's usual level."""
    (placed,) = _tables(spark, root, "placed_events")
    return windows.revenue_anomaly_windows(windows.restaurant_revenue(placed, "5 minutes"))


REVENUE_ANOMALY_WINDOWS_SQL = f"""
WITH r AS ({RESTAURANT_REVENUE_SQL}),
s AS (
  SELECT restaurant_id, count(*) AS n, avg(CAST(revenue AS DOUBLE)) AS m, stddev_pop(CAST(revenue AS DOUBLE)) AS sd
  FROM r GROUP BY restaurant_id)
SELECT r.restaurant_id, r.window_start, r.revenue, s.m AS mean_revenue, s.sd AS stddev_revenue,
       (CAST(r.revenue AS DOUBLE) - s.m) / s.sd AS z
FROM r JOIN s USING (restaurant_id)
WHERE s.n >= 10 AND s.sd > 0 AND CAST(r.revenue AS DOUBLE) > s.m + 3 * s.sd
"""


def late_data_drop(spark: SparkSession, root: str) -> DataFrame:
    """Records that arrive after their one-minute window closed, per partition."""
    (placed,) = _tables(spark, root, "placed_events")
    return windows.late_data_drop(placed, "1 minute", "0 seconds")


LATE_DATA_DROP_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", epoch_us(event_time) AS t FROM placed_events),
s AS (
  SELECT *, max(t) OVER (PARTITION BY "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
  FROM r)
SELECT "partition", "offset", make_timestamp((t // 60000000) * 60000000) AS window_start,
       coalesce((t // 60000000) * 60000000 + 60000000 <= st, false) AS late
FROM s
"""


def restaurant_count_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Every update of the per-restaurant count, in record-time order."""
    (placed,) = _tables(spark, root, "placed_events")
    return windows.restaurant_count_changelog(placed)


RESTAURANT_COUNT_CHANGELOG_SQL = """
SELECT restaurant_id, event_time, "partition", "offset",
       count(*) OVER (PARTITION BY restaurant_id ORDER BY event_time, "partition", "offset"
                      ROWS UNBOUNDED PRECEDING) AS order_count
FROM placed_events WHERE restaurant_id IS NOT NULL
"""


def stream_observation_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Records, null amounts, amount total and test keys of the placed stream."""
    (placed,) = _tables(spark, root, "placed_events")
    return windows.stream_observation_metrics(placed)


STREAM_OBSERVATION_METRICS_SQL = """
SELECT count(*) AS records, count(*) FILTER (WHERE total_amount IS NULL) AS null_amounts,
       CAST(sum(total_amount) AS DECIMAL(28, 2)) AS amount_total,
       count(*) FILTER (WHERE starts_with(key, 'test-')) AS test_keys
FROM placed_events
"""


def session_stitch(spark: SparkSession, root: str) -> DataFrame:
    """Session upserts and retractions from replaying the placed log in four arrival-ordered loads."""
    from plateflow.operators import sessions
    from plateflow.session import run_folder

    (placed,) = _tables(spark, root, "placed_events")
    return sessions.replay(placed, run_folder(spark, "session_stitch"), "5 minutes", 4)
