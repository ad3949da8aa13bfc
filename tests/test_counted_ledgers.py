"""Reports that only count ledger rows build the month spine once for each ledger."""

from __future__ import annotations

from mrrkit.operators import quality
from mrrkit.plans.workspace import Workspace


def explodes(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().toString().count("Generate explode(")


def test_months_count_the_rows_of_the_ledgers(spark, data_dir):
    ws = Workspace(spark, str(data_dir / "odd"))
    for months, ledger in ((ws.billed_months(), ws.billed()), (ws.collected_months(), ws.collected())):
        assert months.groupBy().sum("ledger_rows").first()[0] == ledger.count()
        assert explodes(months) == 1


def test_quality_report_is_the_same_over_whole_ledgers(spark, data_dir):
    ws = Workspace(spark, str(data_dir / "odd"))
    short = quality.quality_report(spark, ws.counted_relations())
    whole = quality.quality_report(spark, ws.relations())
    assert sorted(map(tuple, short.collect())) == sorted(map(tuple, whole.collect()))
