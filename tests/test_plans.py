"""Plan checks: no job's physical plan pairs rows blindly or calls Python per row."""

from __future__ import annotations

import pytest

from errorlens.__main__ import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("name", sorted(jobs()))
def test_plan_has_no_forbidden_operators(spark, sf_small, name):
    df = jobs()[name](spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for operator in FORBIDDEN:
        assert operator not in plan, (name, operator)
