"""Overlapping intervals: how many run at once, and for how long, per day.

Intervals become points: +1 where one starts, -1 where it ends.  A running
total over the points of a key tells how many intervals run after each.  Equal
points fold together first, and the running total goes over ranges of time, so a
key with very many intervals is spread over many tasks.  An interval that passes
midnight gets a point there that changes nothing, which hands it on to the next
day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateflow.functions.columns import epoch_micros
from plateflow.operators.events import placed_dedup
from plateflow.operators.ordered import running_total
from plateflow.schemas import COMPLETION_STATUSES

DAY = 86_400_000_000
# Time that one range of a running total covers.
RANGE = 6 * 3_600_000_000


def _day(t: Column) -> Column:
    return F.floor(t / F.lit(DAY)).cast("long")


def _points(spans: DataFrame, keys: Sequence[str], weight: int = 1) -> DataFrame:
    """``keys, t, change`` for spans from ``start`` to ``end`` (micros, the end is exclusive); empty spans drop out."""
    spans = spans.filter(F.col("end") > F.col("start"))
    first, last = _day(F.col("start")) + 1, _day(F.col("end") - 1)
    nights = F.when(first <= last, F.transform(F.sequence(first, F.greatest(first, last)), lambda day: day * F.lit(DAY)))
    point = lambda t, change: F.struct(t.alias("t"), F.lit(change).cast("long").alias("change"))
    edges = F.array(point(F.col("start"), weight), point(F.col("end"), -weight))
    passed = F.transform(F.coalesce(nights, F.array().cast("array<bigint>")), lambda t: point(t, 0))
    return spans.select(*keys, F.explode(F.concat(edges, passed)).alias("p")).select(*keys, "p.t", "p.change")


def _running(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key and instant, with the intervals that run from then on as ``now``."""
    folded = points.groupBy(*keys, "t").agg(F.sum("change").alias("change"))
    return running_total(folded, keys, "t", F.col("change"), "now", chunk=RANGE)


def peak_per_day(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and UTC day, the most spans at one instant (``peak``) and the first such instant (``peak_at``)."""
    counted = _running(_points(spans, keys), keys).filter("now > 0")
    best = counted.groupBy(*keys, _day(F.col("t")).alias("_day")).agg(F.max(F.struct("now", (-F.col("t")).alias("t"))).alias("best"))
    day = F.date_from_unix_date(F.col("_day").cast("int"))
    return best.select(*keys, day.alias("day"), F.col("best.now").alias("peak"), F.timestamp_micros(-F.col("best.t")).alias("peak_at"))


def kitchen_stays(placed: DataFrame, status: DataFrame, cancelled: DataFrame) -> DataFrame:
    """When each order was in its restaurant's kitchen: ``restaurant_id, start, end`` in micros.

    A stay lasts from the first ACCEPTED update to the next update that takes
    the order out of the kitchen or cancels it; an order that is still there
    stays to the newest record of all three tables.
    """
    newest = [df.agg(F.max(epoch_micros("event_time"))).first()[0] for df in (placed, status, cancelled)]
    newest = max((t for t in newest if t is not None), default=0)
    orders = placed_dedup(placed, ["restaurant_id"]).filter(F.col("restaurant_id").isNotNull()).select("order_id", "restaurant_id")
    time = epoch_micros("event_time")
    accepted = status.filter((F.col("new_status") == "ACCEPTED") & F.col("order_id").isNotNull())
    accepted = accepted.groupBy("order_id").agg(F.min(time).alias("start"))
    leaving = status.filter(F.col("new_status").isin("READY", "PICKED_UP", *COMPLETION_STATUSES)).select("order_id", time.alias("t"))
    leaving = leaving.union(cancelled.select("order_id", time))
    left = leaving.join(accepted, "order_id").filter("t >= start").groupBy("order_id").agg(F.min("t").alias("end"))
    stays = orders.join(accepted, "order_id").join(left, "order_id", "left")
    return stays.select("restaurant_id", "start", F.coalesce("end", F.lit(newest)).alias("end"))


def kitchen_backlog_daily(placed: DataFrame, status: DataFrame, cancelled: DataFrame) -> DataFrame:
    """The most orders each restaurant had in its kitchen at once, per UTC day, and when first."""
    peaks = peak_per_day(kitchen_stays(placed, status, cancelled), ["restaurant_id"])
    return peaks.withColumnsRenamed({"peak": "peak_orders"})


def courier_deliveries(status: DataFrame) -> DataFrame:
    """From a courier's first pickup of an order to the order's next terminal update: ``courier_id, start, end``."""
    known = status.filter(F.col("order_id").isNotNull())
    time = epoch_micros("event_time")
    picked = known.filter((F.col("new_status") == "PICKED_UP") & F.col("courier_id").isNotNull())
    picked = picked.groupBy("courier_id", "order_id").agg(F.min(time).alias("start"))
    finished = known.filter(F.col("new_status").isin(*COMPLETION_STATUSES)).select("order_id", time.alias("t")).distinct()
    return picked.join(finished, "order_id").filter("t >= start").groupBy("courier_id", "order_id", "start").agg(F.min("t").alias("end"))


def courier_shift_utilisation(shifts: DataFrame, status: DataFrame) -> DataFrame:
    """Per courier and UTC day, the seconds on shift and the part of them spent on a delivery.

    Overlapping shifts count once, and so do overlapping deliveries.  Both
    kinds run through one sweep: a shift counts 2^32, a delivery 1.
    """
    keys, shift = ["courier_id"], 1 << 32
    on_shift = shifts.select("courier_id", epoch_micros("started_at").alias("start"), epoch_micros("ended_at").alias("end"))
    points = _points(on_shift, keys, shift).union(_points(courier_deliveries(status), keys))
    swept = _running(points, keys)

    def state(total: Column) -> tuple[Column, Column]:
        active = total >= shift
        return active.cast("long"), (active & (total % shift > 0)).cast("long")

    # The time up to a point belongs to the day just before it, what follows to the day that the point is on.
    # Both are counted from that day's midnight; their difference is the time in between.
    t = F.col("t")
    earlier, later = _day(t - 1), _day(t)

    def share(day: Column, total: Column, sign: int) -> Column:
        active, busy = state(total)
        seconds = F.lit(sign) * (t - day * F.lit(DAY))
        return F.struct(day.alias("day"), (seconds * active).alias("active"), (seconds * busy).alias("busy"))

    shares = F.array(share(earlier, F.col("now") - F.col("change"), 1), share(later, F.col("now"), -1))
    daily = swept.select("courier_id", F.explode(shares).alias("s")).groupBy("courier_id", "s.day")
    daily = daily.agg(F.sum("s.active").alias("active"), F.sum("s.busy").alias("busy")).filter("active > 0")
    return daily.select(
        "courier_id",
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        (F.col("active") / 1e6).alias("active_seconds"),
        (F.col("busy") / 1e6).alias("busy_seconds"),
        (F.col("busy") / F.col("active")).alias("utilisation"),
    )
