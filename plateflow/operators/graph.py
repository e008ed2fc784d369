"""Connected components, and the delivery zones built on them.

Components are found by star contraction: in turn, every node hands its
larger neighbours, then its smaller ones, to the least node it knows.  A path
shrinks to a star in a number of rounds that grows with the logarithm of its
length, and the loop ends only when no link changes any more.  Each round is
equi-joins and partial aggregations; the links are checkpointed into the
cluster's checkpoint folder so that lineage stays short and a lost executor
costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateflow.operators.events import placed_dedup
from plateflow.session import ensure_checkpoint_dir


def restaurant_courier_edges(placed: DataFrame, status: DataFrame) -> DataFrame:
    """Distinct (restaurant, courier) pairs where the courier picked up one of the restaurant's orders."""
    orders = placed_dedup(placed, ["restaurant_id"]).filter(F.col("restaurant_id").isNotNull()).select("order_id", "restaurant_id")
    pickups = (
        status.filter((F.col("new_status") == "PICKED_UP") & F.col("courier_id").isNotNull() & F.col("order_id").isNotNull())
        .select("order_id", "courier_id")
        .distinct()
    )
    return orders.join(pickups, "order_id").select("restaurant_id", "courier_id").distinct()


def _to_least(links: DataFrame) -> DataFrame:
    """For links ``(u, v)``: every ``v`` and ``u`` itself, linked to the least node that ``u`` knows."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node in ``links`` (columns ``u`` and ``v``): ``node``, ``component``.

    The component is the least node reachable.  Links have no direction;
    repeated links, links of a node to itself and links with a null end
    do no harm (a node only linked to itself is its own component, a null
    end is left out).
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select("u", "v").filter(F.col("u").isNotNull() & F.col("v").isNotNull())
    # Links point from the larger to the smaller node.
    stars = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    loops = stars.filter(F.col("u") == F.col("v")).select("u", "v")
    current = stars.filter(F.col("u") != F.col("v"))
    state = None
    while True:
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_least(both).filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _to_least(large)
        hop = F.explode(F.array(F.struct(F.col("u").alias("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
        current = small.select(hop.alias("e")).select("e.u", "e.v").filter(F.col("u") != F.col("v")).distinct().checkpoint()
        # The same links twice in a row mean that only stars are left.
        digest = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        seen = current.agg(F.count(F.lit(1)), digest).first()
        if seen == state or seen[0] == 0:
            break
        state = seen
    found = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = current.select("v").union(loops.select("v")).distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return found.union(roots).groupBy("node").agg(F.min("component").alias("component"))


def restaurant_courier_components(placed: DataFrame, status: DataFrame) -> DataFrame:
    """Each linked restaurant with its zone id and the zone's restaurant and courier counts."""
    ensure_checkpoint_dir(placed.sparkSession)
    edges = restaurant_courier_edges(placed, status).checkpoint()
    # One link per restaurant and courier: to the least restaurant of that courier.
    hubs = edges.groupBy("courier_id").agg(F.min("restaurant_id").alias("v"))
    zones = connected_components(edges.join(hubs, "courier_id").select(F.col("restaurant_id").alias("u"), "v").distinct())
    zones = zones.select(F.col("node").alias("restaurant_id"), F.col("component").alias("component_id")).checkpoint()
    couriers = hubs.join(zones, hubs.v == zones.restaurant_id).groupBy("component_id").agg(F.count(F.lit(1)).alias("couriers"))
    restaurants = zones.groupBy("component_id").agg(F.count(F.lit(1)).alias("restaurants"))
    return zones.join(restaurants, "component_id").join(couriers, "component_id").select(
        "restaurant_id", "component_id", "restaurants", "couriers"
    )
