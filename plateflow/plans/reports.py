"""Jobs for business reports, order lifecycle and data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.operators import events, lifecycle, reports
from plateflow.session import use_utc
from plateflow.sources.tables import read_table


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, root, n) for n in names]


# Shared SQL pieces: deduplicated orders (earliest record per order id) and UTC days.
_DEDUP = """
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time, "partition", "offset") AS rn,
           count(*) OVER (PARTITION BY order_id) AS copies
    FROM placed_events WHERE order_id IS NOT NULL) WHERE rn = 1)"""


def placed_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One clean row per placed order id, with the number of copies seen."""
    (placed,) = _tables(spark, root, "placed_events")
    return events.placed_dedup(placed)


PLACED_DEDUP_SQL = f"""
WITH {_DEDUP}
SELECT order_id, customer_id, restaurant_id, items, total_amount, placed_at, event_time, copies FROM dedup
"""


def status_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per order and transition: the first delivery of each status update."""
    (status,) = _tables(spark, root, "status_events")
    return events.status_dedup(status)


STATUS_DEDUP_SQL = """
SELECT order_id, previous_status, new_status, event_time, "partition", "offset", updated_at, courier_id FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id, previous_status, new_status
                               ORDER BY event_time, "partition", "offset") AS rn
  FROM status_events WHERE order_id IS NOT NULL) WHERE rn = 1
"""


def restaurant_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Daily orders, revenue and outcomes per restaurant."""
    placed, status, cancelled = _tables(spark, root, "placed_events", "status_events", "cancel_events")
    return reports.restaurant_daily_kpis(placed, status, cancelled)


RESTAURANT_DAILY_KPIS_SQL = f"""
WITH {_DEDUP},
s AS (SELECT order_id, bool_or(new_status = 'DELIVERED') AS d, bool_or(new_status = 'DELIVERY_FAILED') AS f
      FROM status_events GROUP BY order_id),
c AS (SELECT DISTINCT order_id FROM cancel_events)
SELECT o.restaurant_id, CAST(o.event_time AS DATE) AS day, count(*) AS orders,
       CAST(sum(o.total_amount) AS DECIMAL(28, 2)) AS revenue,
       count(c.order_id) AS cancelled,
       count(*) FILTER (WHERE s.d) AS delivered, count(*) FILTER (WHERE s.f) AS failed
FROM dedup o LEFT JOIN s USING (order_id) LEFT JOIN c ON c.order_id = o.order_id
WHERE o.restaurant_id IS NOT NULL GROUP BY ALL
"""


def courier_daily_performance(spark: SparkSession, root: str) -> DataFrame:
    """Daily pickups, deliveries, failures and mean delivery time per courier."""
    (status,) = _tables(spark, root, "status_events")
    return reports.courier_daily_performance(status)


COURIER_DAILY_PERFORMANCE_SQL = """
WITH p AS (
  SELECT courier_id, order_id, min(event_time) AS pt FROM status_events
  WHERE new_status = 'PICKED_UP' AND courier_id IS NOT NULL GROUP BY ALL),
t AS (
  SELECT p.courier_id, p.order_id, p.pt,
         min(s.event_time) AS tt,
         arg_min(s.new_status, (s.event_time, s.new_status)) AS ts
  FROM p LEFT JOIN status_events s
    ON s.order_id = p.order_id AND s.new_status IN ('DELIVERED', 'DELIVERY_FAILED') AND s.event_time >= p.pt
  GROUP BY ALL)
SELECT courier_id, CAST(pt AS DATE) AS day, count(*) AS pickups,
       count(*) FILTER (WHERE ts = 'DELIVERED') AS delivered,
       count(*) FILTER (WHERE ts = 'DELIVERY_FAILED') AS failed,
       avg(CASE WHEN ts = 'DELIVERED' THEN (epoch_us(tt) - epoch_us(pt)) / 1e6 END) AS avg_delivery_seconds
FROM t GROUP BY ALL
"""


def top_restaurants_daily(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-revenue restaurants of each day."""
    (placed,) = _tables(spark, root, "placed_events")
    return reports.top_restaurants_daily(placed, 10)


TOP_RESTAURANTS_DAILY_SQL = f"""
WITH {_DEDUP},
r AS (SELECT restaurant_id, CAST(event_time AS DATE) AS day, CAST(sum(total_amount) AS DECIMAL(28, 2)) AS revenue
      FROM dedup WHERE restaurant_id IS NOT NULL AND total_amount IS NOT NULL GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY revenue DESC, restaurant_id) AS rank FROM r)
SELECT day, CAST(rank AS INTEGER) AS rank, restaurant_id, revenue FROM k WHERE rank <= 10
"""


def hourly_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    """Order volume by weekday and hour."""
    (placed,) = _tables(spark, root, "placed_events")
    return reports.hourly_demand_profile(placed)


HOURLY_DEMAND_PROFILE_SQL = f"""
WITH {_DEDUP}
SELECT CAST(isodow(event_time) AS INTEGER) AS weekday, CAST(hour(event_time) AS INTEGER) AS hour, count(*) AS orders,
       CAST(sum(total_amount) AS DECIMAL(28, 2)) AS revenue, avg(CAST(total_amount AS DOUBLE)) AS avg_amount
FROM dedup GROUP BY ALL
"""


def menu_item_popularity(spark: SparkSession, root: str) -> DataFrame:
    """How often each item is ordered per restaurant."""
    (placed,) = _tables(spark, root, "placed_events")
    return reports.menu_item_popularity(placed)


MENU_ITEM_POPULARITY_SQL = f"""
WITH {_DEDUP},
i AS (SELECT restaurant_id, order_id, unnest(items) AS item FROM dedup
      WHERE restaurant_id IS NOT NULL AND items IS NOT NULL)
SELECT restaurant_id, item, count(*) AS occurrences, count(DISTINCT order_id) AS orders
FROM i WHERE item IS NOT NULL GROUP BY ALL
"""


def item_pair_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Item pairs ordered together in at least twenty orders."""
    (placed,) = _tables(spark, root, "placed_events")
    return reports.item_pair_affinity(placed, 20)


ITEM_PAIR_AFFINITY_SQL = f"""
WITH {_DEDUP},
i AS (SELECT DISTINCT order_id, unnest(items) AS item FROM dedup),
b AS (SELECT order_id, item FROM i WHERE item IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS baskets FROM b),
a AS (SELECT item, count(*) AS a_orders FROM b GROUP BY item),
p AS (SELECT x.item AS item_a, y.item AS item_b, count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.item < y.item GROUP BY ALL HAVING count(*) >= 20)
SELECT item_a, item_b, orders, orders / n.baskets AS support, orders / a.a_orders AS confidence
FROM p, n, a WHERE a.item = p.item_a
"""


def customer_lifetime_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-customer orders, spend, first and last order, cancellations."""
    placed, cancelled = _tables(spark, root, "placed_events", "cancel_events")
    return reports.customer_lifetime_summary(placed, cancelled)


CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
WITH {_DEDUP},
c AS (SELECT DISTINCT order_id FROM cancel_events)
SELECT customer_id, count(*) AS orders, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28, 2)) AS spend,
       min(event_time) AS first_order_at, max(event_time) AS last_order_at, count(c.order_id) AS cancelled_orders
FROM dedup o LEFT JOIN c USING (order_id) WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def customer_reorder_gap(spark: SparkSession, root: str) -> DataFrame:
    """Typical time between a customer's consecutive orders."""
    (placed,) = _tables(spark, root, "placed_events")
    return reports.customer_reorder_gap(placed)


CUSTOMER_REORDER_GAP_SQL = f"""
WITH {_DEDUP},
g AS (SELECT customer_id,
             (epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY customer_id ORDER BY event_time, order_id)) / 1e6 AS gap
      FROM dedup WHERE customer_id IS NOT NULL)
SELECT customer_id, count(gap) AS gaps, avg(gap) AS mean_gap_seconds, min(gap) AS min_gap_seconds, max(gap) AS max_gap_seconds
FROM g GROUP BY customer_id HAVING count(gap) >= 1
"""


def funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily order funnel by lifecycle stage reached."""
    placed, status, cancelled = _tables(spark, root, "placed_events", "status_events", "cancel_events")
    return lifecycle.funnel_daily(placed, status, cancelled)


FUNNEL_DAILY_SQL = f"""
WITH {_DEDUP},
s AS (SELECT order_id, bool_or(new_status = 'ACCEPTED') AS a, bool_or(new_status = 'PREPARING') AS p,
             bool_or(new_status = 'READY') AS r, bool_or(new_status = 'PICKED_UP') AS u,
             bool_or(new_status = 'DELIVERED') AS d, bool_or(new_status = 'DELIVERY_FAILED') AS f
      FROM status_events GROUP BY order_id),
c AS (SELECT DISTINCT order_id FROM cancel_events)
SELECT CAST(o.event_time AS DATE) AS day, count(*) AS placed,
       count(*) FILTER (WHERE s.a) AS accepted, count(*) FILTER (WHERE s.p) AS preparing,
       count(*) FILTER (WHERE s.r) AS ready, count(*) FILTER (WHERE s.u) AS picked_up,
       count(*) FILTER (WHERE s.d) AS delivered, count(*) FILTER (WHERE s.f) AS delivery_failed,
       count(c.order_id) AS cancelled
FROM dedup o LEFT JOIN s USING (order_id) LEFT JOIN c ON c.order_id = o.order_id GROUP BY ALL
"""


def late_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Orders delivered more than 45 minutes after placement."""
    placed, status = _tables(spark, root, "placed_events", "status_events")
    return reports.late_deliveries(placed, status, "45 minutes")


LATE_DELIVERIES_SQL = f"""
WITH {_DEDUP},
d AS (SELECT order_id, min(event_time) AS delivered_at FROM status_events WHERE new_status = 'DELIVERED' GROUP BY order_id)
SELECT o.order_id, o.restaurant_id, o.event_time AS placed_time, d.delivered_at,
       CAST((epoch_us(d.delivered_at) - epoch_us(o.event_time) - 2700000000) // 60000000 AS BIGINT) AS minutes_late
FROM dedup o JOIN d USING (order_id)
WHERE epoch_us(d.delivered_at) - epoch_us(o.event_time) > 2700000000
"""


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Event rows referring to unknown restaurants, diners, couriers or orders."""
    names = ("placed_events", "status_events", "cancel_events", "restaurants", "diners", "couriers")
    return reports.referential_integrity_report(*_tables(spark, root, *names))


REFERENTIAL_INTEGRITY_REPORT_SQL = """
SELECT 'placed_unknown_restaurant' AS "check",
       count(*) FILTER (WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT restaurant_id FROM restaurants)) AS violations,
       count(*) FILTER (WHERE restaurant_id IS NULL) AS nulls FROM placed_events
UNION ALL
SELECT 'placed_unknown_customer',
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM diners)),
       count(*) FILTER (WHERE customer_id IS NULL) FROM placed_events
UNION ALL
SELECT 'status_unknown_courier',
       count(*) FILTER (WHERE courier_id IS NOT NULL AND courier_id NOT IN (SELECT courier_id FROM couriers)),
       count(*) FILTER (WHERE courier_id IS NULL) FROM status_events
UNION ALL
SELECT 'status_unknown_order',
       count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM placed_events WHERE order_id IS NOT NULL)),
       count(*) FILTER (WHERE order_id IS NULL) FROM status_events
UNION ALL
SELECT 'cancel_unknown_order',
       count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM placed_events WHERE order_id IS NOT NULL)),
       count(*) FILTER (WHERE order_id IS NULL) FROM cancel_events
"""


def invalid_transition_report(spark: SparkSession, root: str) -> DataFrame:
    """Status updates whose transition is not a lifecycle edge."""
    (status,) = _tables(spark, root, "status_events")
    return lifecycle.invalid_transition_report(status)


INVALID_TRANSITION_REPORT_SQL = """
SELECT previous_status, new_status, count(*) AS rows, count(DISTINCT order_id) AS orders
FROM status_events
WHERE NOT coalesce((previous_status, new_status) IN (
  ('PLACED', 'ACCEPTED'), ('ACCEPTED', 'PREPARING'), ('PREPARING', 'READY'), ('READY', 'PICKED_UP'),
  ('PICKED_UP', 'DELIVERED'), ('PICKED_UP', 'DELIVERY_FAILED')), false)
GROUP BY ALL
"""


def clock_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """Record time minus payload time per log partition."""
    (placed,) = _tables(spark, root, "placed_events")
    return reports.clock_skew_report(placed)


CLOCK_SKEW_REPORT_SQL = """
WITH s AS (SELECT "partition", (epoch_us(event_time) - epoch_us(placed_at)) / 1e6 AS skew
           FROM placed_events WHERE placed_at IS NOT NULL)
SELECT "partition", count(*) AS rows, min(skew) AS min_skew_seconds, max(skew) AS max_skew_seconds,
       avg(skew) AS avg_skew_seconds, count(*) FILTER (WHERE abs(skew) > 60) AS beyond_60s
FROM s GROUP BY ALL
"""


def courier_vehicle_mix(spark: SparkSession, root: str) -> DataFrame:
    """Daily pickups by courier vehicle type."""
    status, couriers = _tables(spark, root, "status_events", "couriers")
    return reports.courier_vehicle_mix(status, couriers)


COURIER_VEHICLE_MIX_SQL = """
SELECT CAST(s.event_time AS DATE) AS day, coalesce(c.vehicle_type, 'UNKNOWN') AS vehicle_type,
       count(*) AS pickups, count(DISTINCT s.courier_id) AS couriers
FROM status_events s LEFT JOIN couriers c ON c.courier_id = s.courier_id
WHERE s.new_status = 'PICKED_UP' AND s.courier_id IS NOT NULL GROUP BY ALL
"""


def cancellation_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Cancellations by normalised reason."""
    (cancelled,) = _tables(spark, root, "cancel_events")
    return reports.cancellation_reason_summary(cancelled)


def diner_email_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Diner accounts that share one e-mail address."""
    (diners,) = _tables(spark, root, "diners")
    return reports.diner_email_duplicates(diners)


DINER_EMAIL_DUPLICATES_SQL = """
WITH d AS (SELECT customer_id, lower(trim(email, E' \\t\\n\\r\\f\\v')) AS email_norm FROM diners)
SELECT email_norm, count(DISTINCT customer_id) AS accounts, list_sort(list_distinct(list(customer_id))) AS customer_ids
FROM d WHERE email_norm IS NOT NULL AND email_norm <> '' GROUP BY email_norm HAVING count(DISTINCT customer_id) >= 2
"""


def step_dwell_stats(spark: SparkSession, root: str) -> DataFrame:
    """Time orders spend between consecutive lifecycle stages."""
    placed, status = _tables(spark, root, "placed_events", "status_events")
    return lifecycle.step_dwell_stats(placed, status)


STEP_DWELL_STATS_SQL = """
WITH e AS (
  SELECT order_id, 'PLACED' AS s, event_time FROM placed_events WHERE order_id IS NOT NULL
  UNION ALL SELECT order_id, new_status, event_time FROM status_events WHERE order_id IS NOT NULL),
f AS (SELECT order_id, s, min(epoch_us(event_time)) AS t FROM e GROUP BY ALL),
edges(a, b) AS (VALUES ('PLACED', 'ACCEPTED'), ('ACCEPTED', 'PREPARING'), ('PREPARING', 'READY'),
                       ('READY', 'PICKED_UP'), ('PICKED_UP', 'DELIVERED'), ('PICKED_UP', 'DELIVERY_FAILED')),
d AS (SELECT edges.a, edges.b, (y.t - x.t) / 1e6 AS dwell
      FROM edges JOIN f x ON x.s = edges.a JOIN f y ON y.s = edges.b AND y.order_id = x.order_id WHERE y.t >= x.t)
SELECT a AS from_status, b AS to_status, count(*) AS orders, avg(dwell) AS avg_seconds, max(dwell) AS max_seconds
FROM d GROUP BY ALL
"""


def order_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Each order's latest status, courier, placement details and whether it is open."""
    placed, status, cancelled = _tables(spark, root, "placed_events", "status_events", "cancel_events")
    return lifecycle.order_current_state(placed, status, cancelled)


_ORDER_EVENTS = """
ev AS (
  SELECT order_id, 'PLACED' AS status, event_time, NULL AS courier_id, 'placed' AS src,
         "partition", "offset", restaurant_id, customer_id, total_amount FROM placed_events WHERE order_id IS NOT NULL
  UNION ALL
  SELECT order_id, new_status, event_time, courier_id, 'status', NULL, NULL, NULL, NULL, NULL
  FROM status_events WHERE order_id IS NOT NULL AND new_status IS NOT NULL
  UNION ALL
  SELECT order_id, 'CANCELLED', event_time, NULL, 'cancel', NULL, NULL, NULL, NULL, NULL
  FROM cancel_events WHERE order_id IS NOT NULL),
rk AS (
  SELECT *, CASE status WHEN 'PLACED' THEN 0 WHEN 'ACCEPTED' THEN 1 WHEN 'PREPARING' THEN 2 WHEN 'READY' THEN 3
                        WHEN 'PICKED_UP' THEN 4 ELSE 5 END AS rnk FROM ev)"""

ORDER_CURRENT_STATE_SQL = f"""
WITH {_ORDER_EVENTS},
l AS (SELECT order_id, arg_max(status, (event_time, rnk, status)) AS status, max(event_time) AS last_event_time
      FROM rk GROUP BY order_id),
c AS (SELECT order_id, arg_max(courier_id, (event_time, rnk, status)) AS courier_id
      FROM rk WHERE courier_id IS NOT NULL AND src = 'status' GROUP BY order_id),
p AS (SELECT order_id, arg_min((restaurant_id, customer_id, total_amount), (event_time, "partition", "offset")) AS f
      FROM rk WHERE src = 'placed' GROUP BY order_id)
SELECT l.order_id, l.status, c.courier_id, p.f[1] AS restaurant_id, p.f[2] AS customer_id,
       CAST(p.f[3] AS DECIMAL(18, 2)) AS total_amount, l.last_event_time,
       l.status NOT IN ('DELIVERED', 'DELIVERY_FAILED', 'CANCELLED') AS in_flight
FROM l LEFT JOIN c USING (order_id) LEFT JOIN p USING (order_id)
"""


def lifecycle_path(spark: SparkSession, root: str) -> DataFrame:
    """The lifecycle path each order took."""
    placed, status, cancelled = _tables(spark, root, "placed_events", "status_events", "cancel_events")
    return lifecycle.lifecycle_path(placed, status, cancelled)


LIFECYCLE_PATH_SQL = f"""
WITH {_ORDER_EVENTS},
o AS (SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY event_time, rnk, status) AS prev FROM rk),
s AS (SELECT order_id, string_agg(status, ',' ORDER BY event_time, rnk, status) AS seq
      FROM o WHERE prev IS NULL OR prev <> status GROUP BY order_id)
SELECT order_id, CASE seq
  WHEN 'PLACED,ACCEPTED,PREPARING,READY,PICKED_UP,DELIVERED' THEN 'HAPPY_PATH'
  WHEN 'PLACED,ACCEPTED,PREPARING,READY,PICKED_UP,DELIVERY_FAILED' THEN 'DELIVERY_FAILED'
  WHEN 'PLACED,CANCELLED' THEN 'CANCELLED_EARLY'
  WHEN 'PLACED,ACCEPTED,CANCELLED' THEN 'CANCELLED_LATE'
  WHEN 'PLACED' THEN 'IN_FLIGHT' WHEN 'PLACED,ACCEPTED' THEN 'IN_FLIGHT'
  WHEN 'PLACED,ACCEPTED,PREPARING' THEN 'IN_FLIGHT' WHEN 'PLACED,ACCEPTED,PREPARING,READY' THEN 'IN_FLIGHT'
  WHEN 'PLACED,ACCEPTED,PREPARING,READY,PICKED_UP' THEN 'IN_FLIGHT'
  ELSE 'INVALID' END AS path
FROM s
"""


def stuck_orders(spark: SparkSession, root: str) -> DataFrame:
    """Open orders whose last event is more than an hour old."""
    placed, status, cancelled = _tables(spark, root, "placed_events", "status_events", "cancel_events")
    state = lifecycle.order_current_state(placed, status, cancelled)
    return lifecycle.stuck_orders(state, lifecycle.newest_event_time(placed, status, cancelled), "60 minutes")


STUCK_ORDERS_SQL = f"""
WITH s AS ({ORDER_CURRENT_STATE_SQL}),
a AS (SELECT max(t) AS as_of FROM (SELECT max(event_time) AS t FROM placed_events UNION ALL
      SELECT max(event_time) FROM status_events UNION ALL SELECT max(event_time) FROM cancel_events))
SELECT order_id, status, last_event_time, (epoch_us(as_of) - epoch_us(last_event_time)) // 60000000 AS minutes_stuck
FROM s, a WHERE in_flight AND last_event_time < as_of - INTERVAL 60 MINUTE
"""


def delivery_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of delivery time per restaurant."""
    placed, status = _tables(spark, root, "placed_events", "status_events")
    return reports.delivery_time_quantiles(placed, status)


def distinct_diners_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct diners per restaurant and day."""
    (placed,) = _tables(spark, root, "placed_events")
    return reports.distinct_diners_approx(placed)


def restaurant_courier_components(spark: SparkSession, root: str) -> DataFrame:
    """Delivery zones: restaurants connected through shared couriers."""
    from plateflow.operators import graph

    placed, status = _tables(spark, root, "placed_events", "status_events")
    return graph.restaurant_courier_components(placed, status)


def cancellation_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each open order gets cancelled, from a model trained on settled orders."""
    from plateflow.operators import models

    names = ("placed_events", "cancel_events", "restaurants", "diners")
    return models.cancellation_propensity(*_tables(spark, root, *names))


def delivery_eta_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted delivery seconds for orders still in flight."""
    from plateflow.operators import models

    return models.delivery_eta(*_tables(spark, root, "placed_events", "status_events", "couriers", "cancel_events"))


def demand_forecast_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Next-day hourly order forecast per restaurant."""
    from plateflow.operators import models

    (placed,) = _tables(spark, root, "placed_events")
    return models.demand_forecast(models.hourly_orders(placed))


def restaurant_prep_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Kitchen time quantiles per restaurant, to spot slow kitchens."""
    placed, status = _tables(spark, root, "placed_events", "status_events")
    return reports.restaurant_prep_time_quantiles(placed, status)


def courier_pickup_wait(spark: SparkSession, root: str) -> DataFrame:
    """Daily wait of ready orders for a courier: quantiles and waits over ten minutes."""
    placed, status = _tables(spark, root, "placed_events", "status_events")
    return reports.courier_pickup_wait(placed, status)
