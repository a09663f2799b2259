"""Plan shape: shared ledger shuffles, no cartesian products, no Python in the plan."""

from __future__ import annotations

import pytest

from ledgerspark import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["activity_report", "fraud_report", "fraud_report_fan_out",
                                  "customer_profile", "transaction_fraud_flags", "running_balance",
                                  "process_claims", "ledger_load", "anomalous_amounts"])
def test_plan_has_no_cartesian_or_python(spark, sf0001, name):
    plan = _executed_plan(getattr(jobs, f"{name}_job")(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["fraud_report", "fraud_report_fan_out", "customer_profile"])
def test_reports_share_the_ledger_dedup_shuffle(spark, sf0001, name):
    plan = _executed_plan(getattr(jobs, f"{name}_job")(spark, sf0001))
    # Several aggregates read the cleaned ledger; all but one reuse its shuffle.
    assert "ReusedExchange" in plan


def test_running_balance_deduplicates_the_ledger_once(spark, sf0001):
    plan = _executed_plan(jobs.running_balance_job(spark, sf0001))
    assert "ReusedExchange" in plan
