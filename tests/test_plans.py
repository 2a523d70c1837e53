"""Plan checks: no cross joins anywhere, Python only where Spark has no built-in."""

from __future__ import annotations

import inspect
import re

import pytest
from trailmark.plans import crm_jobs, kyc_jobs

PYTHON_ALLOWED = {"segment_significance"}


def jobs():
    for mod in (crm_jobs, kyc_jobs):
        for name, f in inspect.getmembers(mod, inspect.isfunction):
            if name.endswith("_job") and f.__module__ == mod.__name__:
                yield name[: -len("_job")], f


@pytest.mark.parametrize("name,job", sorted(jobs()))
def test_plan_has_no_cross_join_or_python(spark, sf0001, name, job):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
