"""The project as named models of a catalog."""

from __future__ import annotations

import datetime as dt

from mrrkit.operators.billing import EXEMPT, LoadLimits
from mrrkit.plans import jobs, warehouse
from mrrkit.sources.raw import register_sources

MODELS = {
    "stg__customers": jobs.stage_customers, "stg__invoices": jobs.stage_invoices, "stg__plans": jobs.stage_plans,
    "int__subscription_plan_join": jobs.enrich_subscriptions, "int__mrr_join": jobs.billed_ledger,
    "int__subscription_payments_join": jobs.collected_ledger, "int__mrr_movements": jobs.movement_events,
    "mart__gross_mrr": jobs.gross_mrr, "mart__net_mrr": jobs.net_mrr, "mart__collected_mrr": jobs.collected_mrr,
    "mart__movements_mrr": jobs.mrr_movements,
}


def _rows(df, columns):
    rows = df.select(*columns).collect()
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


def test_models_have_lasting_names_and_a_second_build_changes_nothing(spark, data_dir):
    location = str(data_dir / "odd")
    register_sources(spark, location, "billing_named")
    options = {"source_database": "billing_named", "target_database": "revenue_named"}
    first = warehouse.build_revenue_warehouse(spark, location, **options)
    summary = {r.relation_name: r for r in first.collect()}
    assert len(summary) == 26
    for name, job in MODELS.items():
        expected = job(spark, location)
        assert _rows(spark.table(f"revenue_named.{name}"), expected.columns) == _rows(expected, expected.columns)
        assert summary[name].row_count == expected.count()

    failing = {}
    for r in jobs.data_quality_report(spark, location).where("status = 'fail'").collect():
        model = warehouse.CHECKED_MODELS[r.table_name]
        failing[model] = failing.get(model, 0) + 1
    assert {n: r.failed_checks for n, r in summary.items() if r.failed_checks} == failing
    fresh = {r.table_name: r.status for r in jobs.source_freshness(spark, location).collect()}
    assert {n: r.freshness for n, r in summary.items() if r.freshness} == fresh

    late = warehouse.build_revenue_warehouse(
        spark, location, now=dt.datetime(2027, 1, 20), overrides=EXEMPT | {"payments": LoadLimits(1, 10**9), "customers": None},
        **options)
    again = {r.relation_name: r for r in late.collect()}
    assert {n: r[:4] for n, r in again.items()} == {n: r[:4] for n, r in summary.items()}
    assert (again["payments"].freshness, again["invoices"].freshness, again["customers"].freshness) == ("warn", "error", None)
