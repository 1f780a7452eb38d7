"""Physical plan checks for the batch queries: no cartesian or nested-loop joins,
Python only where a rule is inherently sequential, and no query funnelled through
one partition except the keyless running sum."""

from __future__ import annotations

import os

import pytest

from eventlens.plans import ingest, logins, marketing, orders, traffic

PLANS = [(m, n) for m in [traffic, marketing, logins, orders, ingest]
         for n in dir(m) if not n.startswith("_") and callable(getattr(m, n))
         and getattr(getattr(m, n), "__module__", "") == m.__name__ and n != "order_status_routed"]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
SEQUENTIAL = {"login_failure_bursts", "reconcile_repeated_tx"}
KEYLESS = {"marketing_total"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", PLANS, ids=[n for _, n in PLANS])
def test_plan_shape(spark, module, name):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = _plan(getattr(module, name)(spark, data_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in SEQUENTIAL:
        assert not any(node in plan for node in PYTHON_NODES), name
    if name not in KEYLESS:
        assert "SinglePartition" not in plan, name
