"""Reports between named catalog tables, and load limits per source."""

from __future__ import annotations

import datetime as dt

from mrrkit.operators import loads
from mrrkit.plans import jobs
from mrrkit.plans.workspace import Workspace


def _total(df, column):
    return round(df.groupBy().sum(column).first()[0], 4)


def test_published_reports_are_named_tables_and_a_second_run_changes_nothing(spark, data_dir):
    location = str(data_dir / "sf0.001")
    first = jobs.publish_revenue_catalog(spark, location, report_database="revenue_test").collect()
    second = jobs.publish_revenue_catalog(spark, location, report_database="revenue_test")
    assert len(first) == second.count() == second.dropDuplicates(
        ["billing_month", "product_id", "plan_id", "billing_type"]).count()
    for name, job in {"gross_mrr": jobs.gross_mrr, "net_mrr": jobs.net_mrr, "collected_mrr": jobs.collected_mrr}.items():
        expected = _total(job(spark, location), name)
        assert _total(spark.table(f"revenue_test.mart__{name}"), name) == expected
        assert _total(second, name) == expected
    assert _total(second, "net_mrr_movement") == _total(jobs.mrr_movements(spark, location), "net_mrr_movement")


def test_each_source_can_have_its_own_load_limits(spark):
    at = [dt.datetime(2026, 1, d, h, tzinfo=dt.timezone.utc) for d, h in ((1, 0), (1, 6), (3, 0), (3, 0), (20, 0))]
    rows = spark.createDataFrame([(t,) for t in at], "loaded_at timestamp")
    gaps = loads.source_load_gaps(
        {"a": rows, "b": rows, "c": rows, "d": rows.limit(0)}, dt.datetime(2026, 1, 21),
        overrides={"b": loads.LoadLimits(3600 * 5, 3600 * 48), "c": None})
    found = sorted((r.table_name, r.gap_seconds // 3600, r.gap_end is None, r.status) for r in gaps.collect())
    assert found == [
        ("a", 42, False, "warn"), ("a", 408, False, "error"),
        ("b", 6, False, "warn"), ("b", 24, True, "warn"), ("b", 42, False, "warn"), ("b", 408, False, "error"),
    ]


def test_reports_build_the_month_spine_once(spark, data_dir):
    ws = Workspace(spark, str(data_dir / "sf0.001"))
    plan = ws.billed_months()._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 1
