"""Recommended restaurants: whole lists of untried ones, and better than chance on withheld orders."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest

from plateflow.operators import recommendations
from plateflow.plans import outputs
from plateflow.sources import sinks
from plateflow.sources.tables import read_table
from tests.conftest import data_root

TRIED = "customer_id string, restaurant_id string, orders long, first_order timestamp"


def lists(found):
    by_customer = defaultdict(dict)
    for row in found.collect():
        assert row.rank not in by_customer[row.customer_id]
        by_customer[row.customer_id][row.rank] = row.restaurant_id
    return {customer: [ranks[rank + 1] for rank in range(len(ranks))] for customer, ranks in by_customer.items()}


def table(spark, choices):
    at = dt.datetime(2026, 3, 2)
    rows = [(customer, name, 2 if i == 0 else 1, at + dt.timedelta(days=i)) for customer, names in choices.items() for i, name in enumerate(names)]
    return spark.createDataFrame(rows, TRIED)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lists_are_whole_and_beat_chance(spark, tmp_path, folder):
    root, out = os.path.join(data_root(), folder), str(tmp_path)
    found = lists(outputs.write_recommendations(spark, root, out))
    known = {row.restaurant_id for row in read_table(spark, root, "restaurants").collect()}
    tried = defaultdict(set)
    first = {}
    for row in sorted(read_table(spark, root, "placed_events").collect(), key=lambda r: (r.event_time, r.partition, r.offset)):
        first.setdefault(row.order_id, row)
    for order_id, row in first.items():
        if order_id is not None and row.customer_id is not None and row.restaurant_id in known:
            tried[row.customer_id].add(row.restaurant_id)
    candidates = set().union(*tried.values())
    for customer, names in tried.items():
        best = found.pop(customer, [])
        assert len(best) == len(set(best)) == min(10, len(candidates - names)) and set(best) <= candidates - names
    assert not found
    quality = sinks.read_current(spark, f"{out}/quality").first()
    if len(candidates) >= 100:
        assert quality.customers > 100 and quality.found_share >= 2 * quality.random_share


def test_same_favourite_counts_more_than_popularity(spark):
    choices = {f"a{i}": ["noodles", "tea"] for i in range(5)} | {f"b{i}": ["pizza", "cola", "ice"] for i in range(9)}
    choices |= {"new": ["noodles"], "all": ["tea", "pizza", "cola", "ice", "noodles"]}
    found = lists(recommendations.recommend(table(spark, choices), 2, prior=1.0))
    assert found["new"][0] == "tea" and found["a0"] == ["cola", "ice"] and found["b0"] == ["noodles", "tea"] and "all" not in found
    # With an overwhelming prior only the number of diners counts.
    assert lists(recommendations.recommend(table(spark, choices), 2, prior=1e9))["new"] == ["cola", "ice"]


def test_no_orders_no_recommendations(spark):
    empty = spark.createDataFrame([], TRIED)
    assert recommendations.recommend(empty).isEmpty()
    assert recommendations.recommendation_quality(empty).first().customers == 0


def test_diners_are_compared_with_as_much_of_the_ranking_as_they_need(spark, capsys):
    # Made-up diners: one busy diner makes the ranking of a favourite long for everybody who shares it.
    rows = [("busy", f"r{i:03}", 2 if i == 0 else 1, None) for i in range(200)] + [(f"d{i}", "r000", 1, None) for i in range(5)]
    tried = spark.createDataFrame(rows, "customer_id string, restaurant_id string, orders long, first_order timestamp")
    found = recommendations.recommend(tried)
    assert {(r.customer_id, r.rank) for r in found.collect()} == {(f"d{i}", n) for i in range(5) for n in range(1, 11)}
    capsys.readouterr()
    found.explain()
    assert "array_except(slice(" in capsys.readouterr().out
