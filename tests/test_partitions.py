"""Large tables are dealt over partitions by their rows, with the same results."""

from __future__ import annotations

import pytest

from conftest import CASE_PLANS, M30, WEEKLY7, Y300, inv, pay, raw_frame, sub

from mrrkit.operators import partitions
from mrrkit.plans import jobs, warehouse

# Invented rows, with repeated ids, ids that refer to nothing and nulls.
ROWS = {
    "customers": [(100, "Ada", "a@x", "1 Road", "Credit"), (100, "Ada", "a@x", None, "Cash"), (101, None, "b@x", None, None)],
    "products": [(1, "Ledgerline", "Ledgers"), (2, "Formcraft", None)],
    "plans": CASE_PLANS,
    "subscriptions": [sub(i, plan, "2025-01-05", customer=100 + i % 3) for i, plan in enumerate([M30, Y300, WEEKLY7, M30, 99, M30])]
    + [sub(3, M30, "2026-01-05", "2026-03-05", "upgraded"), sub(None, M30, "2026-10-01")],
    "invoices": [inv(10 * i + m, i, f"2025-0{m}-05", 30.0) for i in range(7) for m in (1, 2, 3)] + [inv(11, 1, "2025-01-09", 5.0)],
    "line_items": [(1, 11, 2, 30.0, "plan", "charge"), (1, 12, 2, 30.0, "plan", "charge"), (2, 999, 2, 1.0, None, "charge")],
    "payments": [pay(i, 10 + i % 40, "2025-02-01", 30.0, "success") for i in range(60)] + [pay(5, None, "2025-02-01", 1.0, "odd")],
    "discounts": [], "subscription_discounts": [(1, 3, 1, None, None), (1, 4, 1, None, None)],
}


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("billing")
    for table, rows in ROWS.items():
        raw_frame(spark, table, rows).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", [
    jobs.duplicate_key_values, jobs.orphan_references, jobs.grain_violations, jobs.data_quality_report,
    warehouse.build_revenue_warehouse,
])
def test_more_rows_get_more_partitions_and_the_same_result(spark, location, monkeypatch, job):
    dealt = []
    plain = sorted(map(repr, job(spark, location).collect()))
    frame = type(spark.range(1))
    deal = frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda df, n, *keys: dealt.append(n) or deal(df, n, *keys))
    for rows in (10, 5):
        monkeypatch.setattr(partitions, "TASK_ROWS", rows)
        assert sorted(map(repr, job(spark, location).collect())) == plain
    assert len(plain) > 2 and len(set(dealt)) == 2 and max(dealt) > 1.9 * min(dealt)
