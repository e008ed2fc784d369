"""Training data that cannot see the future: order features as of the moment the order was placed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.functions.columns import duration_us
from plateflow.operators.events import placed_dedup, terminal_filter
from plateflow.operators.ordered import sums_before
from plateflow.session import ensure_checkpoint_dir


def _counted(figures: list[str], start: Column, end: Column | None = None, **amounts: Column) -> Column:
    """Changes to ``figures`` that make ``amounts`` count at times after ``start`` up to ``end`` (null: for good).

    There are none if ``start`` is null or not before ``end``.
    """

    def change(at: Column, sign: int) -> Column:
        return F.struct(at.alias("_t"), *[(amounts.get(name, F.lit(0)) * sign).cast("long").alias(name) for name in figures])

    end = F.lit(None).cast("long") if end is None else end
    changes = F.when(end.isNull(), F.array(change(start, 1))).when(start < end, F.array(change(start, 1), change(end, -1)))
    return F.when(start.isNotNull(), changes)


def _figures_before(orders: DataFrame, party: str, figures: list[str], *changes: Column) -> DataFrame:
    """The ``party``'s figures just before each time at which one of its orders was placed."""
    rows = orders.filter(F.col(party).isNotNull()).select(party, F.inline(F.flatten(F.array_compact(F.array(*changes)))))
    return sums_before(rows, party, "_t", figures, duration_us("1 day"))


def order_features_as_of(placed: DataFrame, status: DataFrame, cancelled: DataFrame) -> DataFrame:
    """One row per order: figures of its restaurant and customer from events before it was placed, and its outcome.

    Every feature is a sum of changes: an order adds one to its restaurant's
    open orders when it is placed and takes it away when it ends.  The figure
    at an order's time is the sum of all earlier changes, so later events
    cannot reach it, and no pair of orders is ever compared.
    """
    micros = lambda name: F.unix_micros(F.min(name))
    ends = terminal_filter(status).filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        micros("event_time").alias("ended"),
        F.unix_micros(F.min(F.when(F.col("new_status") == "DELIVERED", F.col("event_time")))).alias("delivered"),
    )
    cancels = cancelled.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(micros("event_time").alias("cancelled_at"))
    orders = placed_dedup(placed, ["restaurant_id", "customer_id"]).drop("copies").withColumn("_t", F.unix_micros("event_time"))
    orders = orders.join(ends, "order_id", "left").join(cancels, "order_id", "left")

    # Read three times below: by the two parties and for the result.
    ensure_checkpoint_dir(placed.sparkSession)
    orders = orders.checkpoint()

    t, delivered, cancelled_at, one = F.col("_t"), F.col("delivered"), F.col("cancelled_at"), F.lit(1)
    # An order's delivery counts once it is both placed and delivered, whichever record is older.
    known = F.when(delivered.isNotNull(), F.greatest(t, delivered))
    figures = ["recent", "open", "deliveries", "delivery_us"]
    restaurants = _figures_before(
        orders, "restaurant_id", figures,
        _counted(figures, t, t + duration_us("1 hour"), recent=one),
        _counted(figures, t, F.least("ended", "cancelled_at"), open=one),
        _counted(figures, known, delivered + duration_us("7 days"), deliveries=one, delivery_us=delivered - t),
    )
    figures = ["customer_orders", "customer_cancelled"]
    customers = _figures_before(
        orders, "customer_id", figures,
        _counted(figures, t, customer_orders=one),
        _counted(figures, F.when(cancelled_at.isNotNull(), F.greatest(t, cancelled_at)), customer_cancelled=one),
    )
    rows = orders.join(restaurants, ["restaurant_id", "_t"], "left").join(customers, ["customer_id", "_t"], "left")
    return rows.select(
        "order_id",
        F.col("event_time").alias("placed_time"),
        F.col("recent").alias("restaurant_orders_1h"),
        F.col("open").alias("restaurant_open_orders"),
        F.when(F.col("deliveries") > 0, F.col("delivery_us") / F.col("deliveries") / 1e6).alias("restaurant_delivery_seconds"),
        "customer_orders",
        "customer_cancelled",
        ((delivered - t) / 1e6).alias("delivery_seconds"),
        cancelled_at.isNotNull().alias("cancelled"),
    )
