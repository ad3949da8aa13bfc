"""Physical plan assertions: what the optimizer must (and must not) produce."""

from __future__ import annotations

import pytest

from mrrkit.operators import ledgers, movements, reports
from mrrkit.plans import jobs
from mrrkit.plans.workspace import Workspace

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def ws(spark, data_dir):
    return Workspace(spark, str(data_dir / "sf0.01"))


@pytest.mark.parametrize("name", [
    "gross", "net", "collected", "movements", "customer", "quality", "restated", "bridge",
])
def test_core_plans_stay_in_the_jvm_without_pair_explosions(spark, data_dir, ws, name):
    location = str(data_dir / "sf0.01")
    df = {
        "gross": lambda: reports.gross_mrr(ws.billed()),
        "net": lambda: reports.net_mrr(ws.billed()),
        "collected": lambda: reports.collected_mrr(ws.collected()),
        "movements": lambda: movements.mrr_movements(ws.events()),
        "customer": lambda: reports.customer_mrr(ws.billed(), ws.collected()),
        "quality": lambda: jobs.data_quality_report(spark, location),
        "restated": lambda: jobs.collected_mrr_restatements(spark, location),
        "bridge": lambda: jobs.mrr_bridge(spark, location),
    }[name]()
    plan = _plan(df)
    for op in FORBIDDEN:
        assert op not in plan, f"{op} in plan of {name}"


def test_success_filter_reaches_the_payment_scan(ws):
    df = ledgers.collected_per_invoice(ws.staged("payments"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(payment_status), EqualTo(payment_status,success)]" in text


def test_scans_read_only_the_columns_used(ws):
    plan = _plan(reports.gross_mrr(ws.billed()))
    # Gross needs no amount or status from invoices: only the two match keys.
    assert "ReadSchema: struct<subscription_id:bigint,invoice_date:date>" in plan


def test_reports_aggregate_partially_before_the_shuffle(ws):
    plan = _plan(reports.gross_mrr(ws.billed()))
    assert "partial_sum" in plan


def test_top_k_is_limited_before_the_shuffle(ws):
    df = reports.top_customers_by_mrr(reports.customer_mrr(ws.billed(), ws.collected()))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in final


def test_succession_join_is_an_equi_join(ws):
    plan = _plan(movements.plan_changes(ws.enriched()))
    assert "customer_id" in plan and ("SortMergeJoin" in plan or "BroadcastHashJoin" in plan)
    for op in FORBIDDEN:
        assert op not in plan


@pytest.mark.parametrize("name", ["billed_ledger", "collected_ledger"])
def test_row_level_ledgers_build_the_spine_once(spark, data_dir, name):
    df = getattr(jobs, name)(spark, str(data_dir / "sf0.01"))
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert final.count("Generate explode") == 1
    assert "ReusedExchange" in final
