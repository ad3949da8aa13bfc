"""Column types of results where int, bigint, date and timestamp must not be confused."""

from __future__ import annotations

import pytest

from mrrkit.plans import continuous, jobs

EXPECTED = {
    jobs.top_customers_by_mrr: {"billing_month": "date", "customer_id": "bigint",
                                "gross_mrr": "double", "rank": "int"},
    jobs.unpaid_invoices: {"invoice_date": "date", "amount_due": "double",
                           "days_outstanding": "int"},
    jobs.cohort_retention: {"cohort_month": "date", "months_since": "int",
                            "cohort_customers": "bigint", "active_customers": "bigint",
                            "retention": "double"},
    jobs.subscriber_counts: {"live_subscriptions": "bigint", "live_customers": "bigint"},
    jobs.overlapping_subscriptions: {"live_subscriptions": "bigint",
                                     "subscription_ids": "array<bigint>"},
    jobs.subscription_chain_summary: {"subscriptions": "bigint", "first_start": "date",
                                      "open": "boolean", "last_stop": "date",
                                      "upgrades": "bigint", "downgrades": "bigint"},
    jobs.source_freshness: {"max_loaded_at": "timestamp", "age_seconds": "bigint",
                            "status": "string"},
    jobs.approx_active_customers: {"billing_month": "date", "approx_customers": "bigint"},
    jobs.approx_payment_percentiles: {"payments": "bigint", "p50": "double"},
    jobs.data_quality_report: {"failures": "bigint", "status": "string"},
    jobs.duplicate_key_values: {"value": "string", "occurrences": "bigint"},
    jobs.grain_violations: {"subscription_id": "bigint", "second_key": "string",
                            "occurrences": "bigint"},
    jobs.invoice_line_reconciliation: {"line_total": "double", "line_count": "bigint"},
    jobs.discount_usage: {"redemptions": "bigint", "subscriptions": "bigint",
                          "in_force": "bigint"},
    jobs.month_spine: {"billing_month": "date", "plan_price": "double"},
    continuous.current_customers: {"customer_id": "bigint", "loaded_at": "timestamp"},
}


@pytest.mark.parametrize("job", list(EXPECTED), ids=lambda j: j.__name__)
def test_column_types(spark, data_dir, job):
    types = dict(job(spark, str(data_dir / "sf0.001")).dtypes)
    for column, dtype in EXPECTED[job].items():
        assert types[column] == dtype, column
