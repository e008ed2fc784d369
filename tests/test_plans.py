"""Plan guards: no job plans a nested-loop or cartesian join or a row-at-a-time Python UDF."""

from __future__ import annotations

import inspect
import os

import pytest

from plateflow.plans import analytics, log_jobs, reports
from tests.conftest import data_root

# Jobs that run Spark actions while building their result (iterations, training, replay).
EAGER = {
    "restaurant_courier_components",
    "cancellation_propensity_model",
    "delivery_eta_model",
    "session_stitch",
}

JOBS = [
    (name, fn)
    for module in (analytics, log_jobs, reports)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and not name.startswith("_") and name not in EAGER
]

FORBIDDEN = ["BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython"]


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_plan_has_no_pairwise_join_or_row_udf(spark, name, job):
    df = job(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"
