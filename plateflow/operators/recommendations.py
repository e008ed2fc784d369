"""Restaurants a diner has not tried, ranked by what diners with the same favourite order.

The rank of a restaurant for a diner is its share among the restaurants tried
by diners with the same favourite, drawn towards its share among all diners
where that favourite tells little.  Work and storage grow with the number of
tried restaurants: diners and restaurants are never paired with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateflow.operators.events import placed_dedup
from plateflow.session import ensure_checkpoint_dir


def tried_restaurants(placed: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Each customer's known restaurants, with the number of orders and the time of the first."""
    orders = placed_dedup(placed, ["customer_id", "restaurant_id"]).filter(F.col("customer_id").isNotNull())
    return orders.join(restaurants, "restaurant_id", "left_semi").groupBy("customer_id", "restaurant_id").agg(
        F.count(F.lit(1)).alias("orders"), F.min("event_time").alias("first_order")
    )


def recommend(tried: DataFrame, k: int = 10, prior: float = 1000.0) -> DataFrame:
    """The best ``k`` untried restaurants of each customer: ``customer_id, rank, restaurant_id``.

    ``tried`` is that of :func:`tried_restaurants`; customers with fewer than
    ``k`` untried restaurants get all of them.  ``prior`` is how many choices
    of diners with the same favourite weigh as much as those of everybody.

    A customer who tried m restaurants finds ``k`` others among any m + k, so
    the ranking of a favourite is as long as its busiest diner needs.
    """
    ensure_checkpoint_dir(tried.sparkSession)
    favourite = F.max(F.struct("orders", "first_order", "restaurant_id"))["restaurant_id"]
    diners = tried.groupBy("customer_id").agg(favourite.alias("favourite"), F.collect_set("restaurant_id").alias("tried")).checkpoint()
    shares = tried.groupBy("restaurant_id").agg(F.count(F.lit(1)).alias("diners")).checkpoint()
    needed = diners.groupBy("favourite").agg((F.max(F.size("tried")) + k).alias("length"))
    everybody, longest = shares.agg(F.sum("diners")).first()[0], needed.agg(F.max("length")).first()[0]

    # No ranking needs more of the generally popular restaurants than the longest one.
    by_diners = [F.col("diners").desc(), F.col("restaurant_id")]
    popular = shares.orderBy(*by_diners).limit(longest or 0).withColumn("place", F.row_number().over(Window.orderBy(*by_diners)))
    fill = needed.withColumn("place", F.explode(F.sequence(F.lit(1), "length"))).join(popular, "place").select("favourite", "restaurant_id", F.lit(0).alias("n"))
    chosen = diners.select("favourite", F.explode("tried").alias("restaurant_id")).filter("favourite != restaurant_id").withColumn("n", F.lit(1))
    counts = chosen.unionByName(fill).groupBy("favourite", "restaurant_id").agg(F.sum("n").alias("n")).join(shares, "restaurant_id")
    # All entries of one favourite have the same number of choices, so their order needs no division by it.
    score = F.col("n") + F.col("diners") * F.lit(prior / (everybody or 1))
    entry = F.struct((-score).alias("score"), "restaurant_id")
    ranked = counts.groupBy("favourite").agg(F.sort_array(F.collect_list(entry))["restaurant_id"].alias("ranked")).join(needed, "favourite")
    ranked = ranked.select("favourite", F.slice("ranked", 1, F.col("length")).alias("ranked"))

    # The start of the ranking is enough: its first m + k hold k others for a customer who tried m.
    start = F.slice("ranked", 1, F.size("tried") + k)
    best = F.slice(F.array_except(start, "tried"), 1, k)
    found = diners.join(ranked, "favourite").select("customer_id", F.posexplode(best).alias("place", "restaurant_id"))
    return found.select("customer_id", (F.col("place") + 1).alias("rank"), "restaurant_id")


def recommendation_quality(tried: DataFrame, k: int = 10, prior: float = 1000.0) -> DataFrame:
    """How often recommendations name the restaurant that a customer tried last, when learned without it.

    One row: ``customers`` with several restaurants, ``found_share`` of them
    whose withheld restaurant is among their ``k``, and ``random_share``, what
    ``k`` untried restaurants drawn at random would find.
    """
    last = tried.groupBy("customer_id").agg(F.max(F.struct("first_order", "restaurant_id")).alias("last"), F.count(F.lit(1)).alias("n"))
    withheld = last.filter("n > 1").select("customer_id", "last.restaurant_id", "n")
    known = tried.join(withheld, ["customer_id", "restaurant_id"], "left_anti")
    candidates = known.select("restaurant_id").distinct().count()
    hits = recommend(known, k, prior).withColumn("hit", F.lit(1.0))
    by_chance = F.least(F.lit(1.0), k / F.greatest(F.lit(candidates) - F.col("n") + 1, F.lit(1)))
    return withheld.join(hits, ["customer_id", "restaurant_id"], "left").agg(
        F.count(F.lit(1)).alias("customers"), F.avg(F.coalesce("hit", F.lit(0.0))).alias("found_share"), F.avg(by_chance).alias("random_share")
    )
