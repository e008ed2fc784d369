"""Daily and per-entity business reports over the order tables.

Orders are counted once per order id (:func:`placed_dedup`).  Facts about an
order that live in other tables (delivered, cancelled ...) are first folded
to one row per order id, so every join below is one-to-one on the order id
and no hot id can multiply rows.  Lookups against the reference tables
(restaurants, diners, couriers) rely on their fixed size: the optimiser's
measured-size check decides whether they are broadcast.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plateflow.functions.columns import seconds_between, utc_date
from plateflow.operators.events import pickup_filter, placed_dedup
from plateflow.operators.lifecycle import order_flags
from plateflow.operators.ordered import running_total
from plateflow.operators.topk import top_k_per_group


def _count_true(c: str) -> Column:
    return F.sum(F.coalesce(F.col(c), F.lit(False)).cast("long")).cast("long")


def restaurant_daily_kpis(placed: DataFrame, status: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Orders, revenue, and cancelled / delivered / failed orders per restaurant and day."""
    orders = placed_dedup(placed, ["restaurant_id", "total_amount"]).filter(F.col("restaurant_id").isNotNull())
    flags = order_flags(status, cancelled)
    joined = orders.join(flags, "order_id", "left").withColumn("day", utc_date("event_time"))
    return joined.groupBy("restaurant_id", "day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("decimal(28,2)").alias("revenue"),
        _count_true("CANCELLED").alias("cancelled"),
        _count_true("DELIVERED").alias("delivered"),
        _count_true("DELIVERY_FAILED").alias("failed"),
    )


def courier_daily_performance(status: DataFrame) -> DataFrame:
    """Pickups, deliveries, failures and mean delivery seconds per courier and day.

    A pickup is a courier's first PICKED_UP row for an order; its outcome is
    the order's first terminal row at or after that time.  Terminal rows are
    folded to distinct (order, time, status) before the join, so the join
    pairs a pickup only with the order's few distinct terminal events.
    """
    pickups = pickup_filter(status).groupBy("courier_id", "order_id").agg(F.min("event_time").alias("pickup_time"))
    terminals = (
        status.filter(F.col("new_status").isin("DELIVERED", "DELIVERY_FAILED") & F.col("order_id").isNotNull())
        .select(F.col("order_id").alias("t_order_id"), F.col("event_time").alias("t_time"), F.col("new_status").alias("t_status"))
        .distinct()
    )
    cond = (F.col("order_id") == F.col("t_order_id")) & (F.col("t_time") >= F.col("pickup_time"))
    first_terminal = (
        pickups.join(terminals, cond, "left")
        .groupBy("courier_id", "order_id", "pickup_time")
        .agg(F.min(F.when(F.col("t_time").isNotNull(), F.struct("t_time", "t_status"))).alias("t"))
    )
    delivered = F.col("t.t_status") == "DELIVERED"
    return (
        first_terminal.withColumn("day", utc_date("pickup_time"))
        .groupBy("courier_id", "day")
        .agg(
            F.count(F.lit(1)).alias("pickups"),
            F.sum(F.coalesce(delivered, F.lit(False)).cast("long")).cast("long").alias("delivered"),
            F.sum(F.coalesce(F.col("t.t_status") == "DELIVERY_FAILED", F.lit(False)).cast("long")).cast("long").alias("failed"),
            F.avg(F.when(delivered, seconds_between("t.t_time", "pickup_time"))).alias("avg_delivery_seconds"),
        )
    )


def daily_restaurant_revenue(placed: DataFrame) -> DataFrame:
    """Revenue per restaurant and UTC day over deduplicated orders with an amount."""
    orders = placed_dedup(placed, ["restaurant_id", "total_amount"]).filter(F.col("restaurant_id").isNotNull() & F.col("total_amount").isNotNull())
    return orders.groupBy("restaurant_id", utc_date("event_time").alias("day")).agg(
        F.sum("total_amount").cast("decimal(28,2)").alias("revenue")
    )


def top_restaurants_daily(placed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue restaurants of each day (ties by restaurant id)."""
    daily = daily_restaurant_revenue(placed)
    top = top_k_per_group(daily, ["day"], [F.col("revenue").desc(), F.col("restaurant_id").asc()], k, F.col("restaurant_id"))
    return top.select("day", F.col("rank").cast("int").alias("rank"), "restaurant_id", "revenue")


def hourly_demand_profile(placed: DataFrame) -> DataFrame:
    """Orders, revenue and mean amount by ISO weekday and UTC hour."""
    orders = placed_dedup(placed, ["total_amount"])
    day = utc_date("event_time")
    weekday = ((F.dayofweek(day) + 5) % 7 + 1).cast("int")
    hour = F.pmod(F.floor(F.unix_micros("event_time") / F.lit(3_600_000_000)), F.lit(24)).cast("int")
    return orders.groupBy(weekday.alias("weekday"), hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast("decimal(28,2)").alias("revenue"),
        F.avg(F.col("total_amount").cast("double")).alias("avg_amount"),
    )


def menu_item_popularity(placed: DataFrame) -> DataFrame:
    """Occurrences of each item per restaurant, and the orders that contain it."""
    orders = placed_dedup(placed, ["restaurant_id", "items"]).filter(F.col("restaurant_id").isNotNull() & F.col("items").isNotNull())
    items = orders.select("restaurant_id", "order_id", F.explode("items").alias("item")).filter(F.col("item").isNotNull())
    per_order = items.groupBy("restaurant_id", "item", "order_id").agg(F.count(F.lit(1)).alias("n"))
    return per_order.groupBy("restaurant_id", "item").agg(
        F.sum("n").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("orders")
    )


def item_pair_affinity(placed: DataFrame, min_orders: int = 20) -> DataFrame:
    """Item pairs bought together in at least ``min_orders`` orders, with support and confidence.

    A pair can only reach ``min_orders`` if each of its items does, so
    baskets are first cut down to their frequent items (counted with a
    partial aggregation) and pairs are generated only among those, inside
    each basket with array functions.  A basket holds at most a few dozen
    items, and rare items never enter the pair step.
    """
    baskets = placed_dedup(placed, ["items"]).select(
        "order_id", F.array_distinct(F.filter("items", lambda x: x.isNotNull())).alias("basket")
    ).filter(F.size("basket") > 0)
    occurrences = baskets.select("order_id", F.explode("basket").alias("item"))
    item_counts = occurrences.groupBy("item").agg(F.count(F.lit(1)).alias("_item_orders"))
    frequent = item_counts.filter(F.col("_item_orders") >= min_orders).select("item")
    kept = (
        occurrences.join(frequent, "item", "left_semi")
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_list("item")).alias("basket"))
        .filter(F.size("basket") > 1)
    )
    b = F.col("basket")
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size(b)),
            lambda i: F.transform(
                F.slice(b, i + 1, F.greatest(F.size(b) - i, F.lit(0))),
                lambda y: F.struct(F.element_at(b, i).alias("item_a"), y.alias("item_b")),
            ),
        )
    )
    pair_counts = (
        kept.select(F.explode(pairs).alias("p"))
        .groupBy("p.item_a", "p.item_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .filter(F.col("orders") >= min_orders)
    )
    a_counts = item_counts.select(F.col("item").alias("item_a"), F.col("_item_orders").alias("_a_orders"))
    total = baskets.count()
    return (
        pair_counts.join(a_counts, "item_a")
        .select(
            "item_a",
            "item_b",
            "orders",
            (F.col("orders") / F.lit(total)).alias("support"),
            (F.col("orders") / F.col("_a_orders")).alias("confidence"),
        )
    )


def customer_lifetime_summary(placed: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Orders, spend, first and last order time and cancelled orders per customer."""
    orders = placed_dedup(placed, ["customer_id", "total_amount"]).filter(F.col("customer_id").isNotNull())
    cancelled_ids = cancelled.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.lit(True).alias("_c"))
    joined = orders.join(cancelled_ids, "order_id", "left")
    return joined.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(28,2)").alias("spend"),
        F.min("event_time").alias("first_order_at"),
        F.max("event_time").alias("last_order_at"),
        _count_true("_c").alias("cancelled_orders"),
    )


def customer_reorder_gap(placed: DataFrame, chunk: int = 3_600_000_000) -> DataFrame:
    """Count, mean, minimum and maximum seconds between a customer's consecutive orders.

    The previous order time is a running maximum over earlier orders of the
    customer, computed per time chunk with a per-chunk carry, so a customer
    with a huge history is still scanned by many tasks.
    """
    orders = placed_dedup(placed, ["customer_id"]).filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "order_id", F.unix_micros("event_time").alias("_t")
    )
    with_prev = running_total(orders, ["customer_id"], ["_t", "order_id"], F.col("_t"), "_prev", "max", False, chunk)
    gap = (F.col("_t") - F.col("_prev")) / F.lit(1_000_000.0)
    return (
        with_prev.withColumn("_gap", gap)
        .groupBy("customer_id")
        .agg(
            F.count("_gap").alias("gaps"),
            F.avg("_gap").alias("mean_gap_seconds"),
            F.min("_gap").alias("min_gap_seconds"),
            F.max("_gap").alias("max_gap_seconds"),
        )
        .filter(F.col("gaps") >= 1)
    )


def late_deliveries(placed: DataFrame, status: DataFrame, promise: str = "45 minutes") -> DataFrame:
    """Orders delivered more than ``promise`` after they were placed."""
    from plateflow.functions.columns import duration_us

    promise_us = duration_us(promise)
    orders = placed_dedup(placed)
    delivered = (
        status.filter((F.col("new_status") == "DELIVERED") & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("event_time").alias("delivered_at"))
    )
    diff = F.unix_micros("delivered_at") - F.unix_micros("event_time")
    return (
        orders.join(delivered, "order_id")
        .filter(diff > F.lit(promise_us))
        .select(
            "order_id",
            "restaurant_id",
            F.col("event_time").alias("placed_time"),
            "delivered_at",
            F.floor((diff - F.lit(promise_us)) / F.lit(60_000_000)).cast("long").alias("minutes_late"),
        )
    )


def referential_integrity_report(
    placed: DataFrame,
    status: DataFrame,
    cancelled: DataFrame,
    restaurants: DataFrame,
    diners: DataFrame,
    couriers: DataFrame,
) -> DataFrame:
    """Rows that refer to unknown restaurants, diners, couriers or orders, and null references.

    Each referencing column is first counted per distinct value (partial
    aggregation), then anti-joined against the referenced ids, so a hot
    value is one row by the time it is shuffled.
    """

    def check(name: str, rows: DataFrame, col: str, known: DataFrame, known_col: str) -> DataFrame:
        counted = rows.groupBy(F.col(col).alias("_ref")).agg(F.count(F.lit(1)).alias("_n"))
        ids = known.select(F.col(known_col).alias("_ref")).filter(F.col("_ref").isNotNull()).distinct()
        joined = counted.join(ids.withColumn("_known", F.lit(True)), "_ref", "left")
        return joined.agg(
            F.sum(F.when(F.col("_ref").isNotNull() & F.col("_known").isNull(), F.col("_n"))).alias("v"),
            F.sum(F.when(F.col("_ref").isNull(), F.col("_n"))).alias("z"),
        ).select(
            F.lit(name).alias("check"),
            F.coalesce("v", F.lit(0)).cast("long").alias("violations"),
            F.coalesce("z", F.lit(0)).cast("long").alias("nulls"),
        )

    parts = [
        check("placed_unknown_restaurant", placed, "restaurant_id", restaurants, "restaurant_id"),
        check("placed_unknown_customer", placed, "customer_id", diners, "customer_id"),
        check("status_unknown_courier", status, "courier_id", couriers, "courier_id"),
        check("status_unknown_order", status, "order_id", placed, "order_id"),
        check("cancel_unknown_order", cancelled, "order_id", placed, "order_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clock_skew_report(placed: DataFrame) -> DataFrame:
    """Record time minus payload time (read as UTC) per log partition, in seconds.

    Expects a UTC session time zone so that ``placed_at`` casts as UTC.
    """
    skew = seconds_between(F.col("event_time"), F.col("placed_at").cast("timestamp"))
    rows = placed.filter(F.col("placed_at").isNotNull()).select("partition", skew.alias("skew"))
    return rows.groupBy("partition").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("skew").alias("min_skew_seconds"),
        F.max("skew").alias("max_skew_seconds"),
        F.avg("skew").alias("avg_skew_seconds"),
        F.sum((F.abs("skew") > 60).cast("long")).cast("long").alias("beyond_60s"),
    )


def courier_vehicle_mix(status: DataFrame, couriers: DataFrame) -> DataFrame:
    """Pickups and active couriers per day and vehicle type (as stored; UNKNOWN when missing)."""
    pickups = pickup_filter(status).select("courier_id", utc_date("event_time").alias("day"))
    per = pickups.groupBy("day", "courier_id").agg(F.count(F.lit(1)).alias("_n"))
    fleet = couriers.select(F.col("courier_id").alias("_cid"), "vehicle_type")
    joined = per.join(fleet, per.courier_id == fleet._cid, "left")
    vt = F.coalesce(F.col("vehicle_type"), F.lit("UNKNOWN"))
    return joined.groupBy("day", vt.alias("vehicle_type")).agg(
        F.sum("_n").cast("long").alias("pickups"), F.countDistinct("courier_id").alias("couriers")
    )


def _normalise_reason(s: pd.Series) -> pd.Series:
    """Unicode NFC, lower case, trimmed, inner white space collapsed; '(none)' if empty."""

    def norm(x):
        if x is None or (isinstance(x, float) and pd.isna(x)):
            return "(none)"
        out = " ".join(unicodedata.normalize("NFC", x).lower().split())
        return out or "(none)"

    return s.map(norm)


normalise_reason = F.pandas_udf(_normalise_reason, T.StringType())


def cancellation_reason_summary(cancelled: DataFrame) -> DataFrame:
    """Cancellations and distinct orders per normalised reason.

    Normalisation needs Unicode NFC, which Spark SQL lacks, so it runs as an
    Arrow-batched pandas UDF over the distinct reason texts only; the rows
    are counted per raw reason first and the results joined back.
    """
    raw = cancelled.groupBy("reason", "order_id").agg(F.count(F.lit(1)).alias("_n"))
    texts = raw.select("reason").distinct().withColumn("reason_norm", normalise_reason("reason"))
    joined = raw.join(texts, raw.reason.eqNullSafe(texts.reason)).drop(texts.reason)
    return joined.groupBy("reason_norm").agg(
        F.sum("_n").cast("long").alias("cancellations"), F.countDistinct("order_id").alias("orders")
    )


def diner_email_duplicates(diners: DataFrame) -> DataFrame:
    """E-mail addresses (trimmed, lower-cased) held by two or more diner accounts."""
    norm = F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))
    rows = diners.select("customer_id", norm.alias("email_norm")).filter(
        F.col("email_norm").isNotNull() & (F.col("email_norm") != "")
    )
    return (
        rows.groupBy("email_norm")
        .agg(F.array_sort(F.collect_set("customer_id")).alias("customer_ids"))
        .withColumn("accounts", F.size("customer_ids").cast("long"))
        .filter(F.col("accounts") >= 2)
        .select("email_norm", "accounts", "customer_ids")
    )


def delivery_times(placed: DataFrame, status: DataFrame) -> DataFrame:
    """Per deduplicated order with a restaurant: seconds from placement to first delivery."""
    orders = placed_dedup(placed, ["restaurant_id"]).filter(F.col("restaurant_id").isNotNull())
    delivered = (
        status.filter((F.col("new_status") == "DELIVERED") & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("event_time").alias("delivered_at"))
    )
    return orders.join(delivered, "order_id").select(
        "order_id", "restaurant_id", seconds_between("delivered_at", "event_time").alias("delivery_seconds")
    )


def delivery_time_quantiles(placed: DataFrame, status: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of delivery seconds per restaurant.

    ``percentile_approx`` keeps a mergeable sketch per task, so a busy
    restaurant is summarised in parallel; rank error is at most
    ``1 / accuracy`` of its orders.
    """
    times = delivery_times(placed, status)
    q = F.percentile_approx("delivery_seconds", [0.5, 0.9], accuracy)
    return times.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "restaurant_id", "orders", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p90_seconds")
    )


def distinct_diners_approx(placed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct diners per restaurant and day (HyperLogLog++ sketches)."""
    rows = placed.filter(F.col("restaurant_id").isNotNull() & F.col("customer_id").isNotNull())
    return rows.groupBy("restaurant_id", utc_date("event_time").alias("day")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("diners_approx")
    )


def restaurant_prep_time_quantiles(placed: DataFrame, status: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of kitchen time (first ACCEPTED to first READY) per restaurant.

    Orders are deduplicated placed orders with a restaurant; an order counts
    when it reached both statuses and READY is not before ACCEPTED.
    """
    from plateflow.operators.lifecycle import first_reached

    orders = placed_dedup(placed, ["restaurant_id"]).filter(F.col("restaurant_id").isNotNull()).select("order_id", "restaurant_id")
    firsts = first_reached(placed, status).select("order_id", "ACCEPTED", "READY")
    prep = (
        orders.join(firsts, "order_id")
        .filter(F.col("ACCEPTED").isNotNull() & F.col("READY").isNotNull() & (F.col("READY") >= F.col("ACCEPTED")))
        .select("restaurant_id", seconds_between("READY", "ACCEPTED").alias("prep_seconds"))
    )
    q = F.percentile_approx("prep_seconds", [0.5, 0.9], accuracy)
    return prep.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "restaurant_id", "orders", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p90_seconds")
    )


def courier_pickup_wait(placed: DataFrame, status: DataFrame, long_wait: str = "10 minutes", accuracy: int = 10_000) -> DataFrame:
    """How long ready food waits for a courier, per UTC day of the order being ready.

    For each order that reached READY and then PICKED_UP (first times of
    each, pickup not before ready): ``orders``, approximate median and 90th
    percentile of the wait in seconds, and ``long_waits`` = orders that
    waited more than ``long_wait``.
    """
    from plateflow.functions.columns import duration_us
    from plateflow.operators.lifecycle import first_reached

    limit_s = duration_us(long_wait) / 1_000_000
    firsts = first_reached(placed, status).select("order_id", "READY", "PICKED_UP")
    waits = firsts.filter(
        F.col("READY").isNotNull() & F.col("PICKED_UP").isNotNull() & (F.col("PICKED_UP") >= F.col("READY"))
    ).select(utc_date("READY").alias("day"), seconds_between("PICKED_UP", "READY").alias("wait"))
    q = F.percentile_approx("wait", [0.5, 0.9], accuracy)
    return waits.groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"),
        q.alias("_q"),
        F.sum((F.col("wait") > F.lit(limit_s)).cast("long")).cast("long").alias("long_waits"),
    ).select("day", "orders", F.col("_q")[0].alias("p50_wait_seconds"), F.col("_q")[1].alias("p90_wait_seconds"), "long_waits")
