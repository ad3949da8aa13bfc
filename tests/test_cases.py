"""Hand-worked cases for the easy-to-get-wrong semantics of the ledgers and movements.

Each case is one customer with a few subscriptions; expected values were
worked out by hand from the rules in the docstrings.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mrrkit.functions.periods import INVOICE_MONTH
from mrrkit.operators import cleaning, ledgers, movements, quality, reports
from mrrkit.operators.billing import LoadLimits, grade_freshness

from conftest import FREE, M30, M60, OTHER18, WEEKLY7, Y300, Y600, Case, d, inv, pay, raw_frame, sub

AS_OF = d("2024-06-15")


def months(rows, col="billing_month"):
    return sorted(r[col] for r in rows)


def by_month(df, col):
    return {r["billing_month"]: r[col] for r in df.collect()}


def events(case):
    return [(r.subscription_id, r.billing_month, r.movement_type, r.movement_amount)
            for r in movements.movement_events(case.enriched).collect()]


def test_spine_covers_start_to_stop_month(spark):
    case = Case(spark, [sub(1, M30, "2024-01-01", "2024-03-31", "cancelled", "2024-03-31")])
    spine = ledgers.month_spine(case.enriched, AS_OF).collect()
    assert months(spine) == [d("2024-01-01"), d("2024-02-01"), d("2024-03-01")]


def test_yearly_plan_matches_invoice_of_its_subscription_year(spark):
    case = Case(
        spark,
        [sub(1, Y300, "2024-06-10")],
        [inv(10, 1, "2024-06-10", 240.0), inv(11, 1, "2025-06-10", 300.0)],
    )
    as_of = d("2025-09-30")
    billed = ledgers.billed_ledger(case.enriched, case.invoices, as_of)
    rows = billed.collect()
    assert len(rows) == 16
    assert all(r.gross_monthly_amount == 25.0 for r in rows)
    net = sorted((r.billing_month, r.net_monthly_amount) for r in rows)
    assert [v for _, v in net] == [20.0] * 12 + [25.0] * 4
    assert sum(v for _, v in net) == 340.0

    as_written = ledgers.billed_ledger(case.enriched, case.invoices, as_of, INVOICE_MONTH)
    values = {r.billing_month: r.net_monthly_amount for r in as_written.collect()}
    assert values[d("2024-06-01")] == 20.0 and values[d("2025-06-01")] == 25.0
    assert sum(v is None for v in values.values()) == 14


def test_plan_change_month_counts_both_and_churn_precedes_gross_drop(spark):
    case = Case(spark, [
        sub(1, M30, "2024-01-15", "2024-03-10", "upgraded"),
        sub(2, M60, "2024-03-10", "2024-05-20", "cancelled", "2024-05-20"),
    ])
    gross = reports.gross_mrr(ledgers.billed_ledger(case.enriched, case.invoices, AS_OF))
    totals = {r.billing_month: r.g for r in gross.groupBy("billing_month")
              .agg(F.sum("gross_mrr").alias("g")).collect()}
    assert [totals[d(f"2024-0{m}-01")] for m in range(1, 6)] == [30.0, 30.0, 90.0, 60.0, 60.0]
    assert sorted(events(case)) == [
        (1, d("2024-01-01"), "new_mrr", 30.0),
        (2, d("2024-03-01"), "expansion_mrr", 30.0),
        (2, d("2024-05-01"), "churned_mrr", 60.0),
    ]


def test_downgrade_books_contraction_on_successor(spark):
    case = Case(spark, [
        sub(1, Y600, "2024-01-01", "2024-04-01", "downgraded"),
        sub(2, Y300, "2024-04-01"),
    ])
    assert sorted(events(case)) == [
        (1, d("2024-01-01"), "new_mrr", 50.0),
        (2, d("2024-04-01"), "contraction_mrr", 25.0),
    ]
    report = movements.mrr_movements(movements.movement_events(case.enriched))
    april = report.where(F.col("billing_month") == d("2024-04-01")).collect()
    assert [r.net_mrr_movement for r in april] == [-25.0]


def test_plan_change_compares_raw_list_prices(spark):
    up = Case(spark, [sub(1, M30, "2024-01-01", "2024-03-01", "upgraded"), sub(2, Y600, "2024-03-01")])
    assert (2, d("2024-03-01"), "expansion_mrr", 47.5) in events(up)
    down = Case(spark, [sub(1, M60, "2024-01-01", "2024-03-01", "downgraded"),
                        sub(2, Y300, "2024-03-01")])
    assert [e for e in events(down) if e[1] == d("2024-03-01")] == []


def test_collected_sums_successes_in_invoice_month(spark):
    case = Case(
        spark,
        [sub(1, M30, "2024-01-05")],
        [inv(10, 1, "2024-01-05", 30.0)],
        [pay(1, 10, "2024-02-01", 30.0, "failed"), pay(2, 10, "2024-02-03", 10.0, "success"),
         pay(3, 10, "2024-02-05", 20.0, "success"), pay(4, 10, "2024-02-07", 30.0, "pending")],
    )
    rows = ledgers.collected_ledger(case.enriched, case.invoices, case.payments, AS_OF).collect()
    jan = [r for r in rows if r.billing_month == d("2024-01-01")]
    assert [r.collected_monthly_amount for r in jan] == [30.0]
    feb = [r for r in rows if r.billing_month == d("2024-02-01")]
    assert [r.collected_monthly_amount for r in feb] == [None]


def test_unpaid_month_is_null_not_zero(spark):
    case = Case(spark, [sub(1, M30, "2024-01-05")], [inv(10, 1, "2024-01-05", 30.0)],
                [pay(1, 10, "2024-01-08", 30.0, "failed")])
    billed = ledgers.billed_ledger(case.enriched, case.invoices, AS_OF)
    collected = ledgers.collected_ledger(case.enriched, case.invoices, case.payments, AS_OF)
    risk = reports.revenue_at_risk(reports.net_mrr(billed), reports.collected_mrr(collected))
    jan = risk.where(F.col("billing_month") == d("2024-01-01")).first()
    assert (jan.net_mrr, jan.collected_mrr, jan.revenue_at_risk) == (30.0, 0.0, 30.0)
    net = by_month(reports.net_mrr(billed), "net_mrr")
    assert net[d("2024-01-01")] == 30.0 and net[d("2024-02-01")] is None
    coll = collected.where(F.col("billing_month") == d("2024-01-01")).first()
    assert coll.invoice_id is None and coll.collected_monthly_amount is None


def test_two_invoices_in_a_month_double_gross_and_break_grain(spark):
    case = Case(spark, [sub(1, M30, "2024-01-05")],
                [inv(10, 1, "2024-01-05", 30.0), inv(11, 1, "2024-01-20", 5.0)])
    billed = ledgers.billed_ledger(case.enriched, case.invoices, AS_OF)
    jan = billed.where(F.col("billing_month") == d("2024-01-01"))
    assert jan.count() == 2
    assert by_month(reports.gross_mrr(billed), "gross_mrr")[d("2024-01-01")] == 60.0
    assert by_month(reports.net_mrr(billed), "net_mrr")[d("2024-01-01")] == 35.0
    grain = quality.check_unique_combination(billed, ["subscription_id", "billing_month"])
    assert [(r.subscription_id, r.billing_month) for r in grain.collect()] == [(1, d("2024-01-01"))]


def test_cancel_before_start_gives_no_spine_but_events(spark):
    case = Case(spark, [sub(1, M30, "2024-03-10", None, "cancelled", "2024-01-05")])
    assert ledgers.month_spine(case.enriched, AS_OF).count() == 0
    assert sorted(events(case)) == [
        (1, d("2024-01-01"), "churned_mrr", 30.0),
        (1, d("2024-03-01"), "new_mrr", 30.0),
    ]


@pytest.mark.parametrize("restart,new_event", [("2024-02-10", False), ("2024-02-11", True)])
def test_same_day_restart_is_not_new(spark, restart, new_event):
    case = Case(spark, [sub(1, M30, "2024-01-01", "2024-02-10", "cancelled", "2024-02-10"),
                        sub(2, M30, restart)])
    got = events(case)
    assert (1, d("2024-02-01"), "churned_mrr", 30.0) in got
    assert ((2, d("2024-02-01"), "new_mrr", 30.0) in got) is new_event


def test_one_day_subscription_is_its_own_predecessor(spark):
    case = Case(spark, [sub(1, M30, "2024-02-10", "2024-02-10", "cancelled", "2024-02-10")])
    assert ledgers.month_spine(case.enriched, AS_OF).count() == 1
    assert events(case) == [(1, d("2024-02-01"), "churned_mrr", 30.0)]
    pairs = movements.plan_changes(case.enriched).collect()
    assert [(p.prev_subscription_id, p.subscription_id) for p in pairs] == [(1, 1)]


def test_missing_start_gives_no_months_but_a_new_event_and_a_finding(spark):
    from mrrkit.operators.billing import invalid_subscription_periods

    case = Case(spark, [sub(1, M30, None), sub(2, M30, "2024-03-01", None, "cancelled",
                                                "2024-02-01", customer=300)])
    assert ledgers.month_spine(case.enriched, AS_OF).where(
        F.col("subscription_id") == 1).count() == 0
    assert (1, None, "new_mrr", 30.0) in events(case)
    found = {(r.subscription_id, r.problem)
             for r in invalid_subscription_periods(case.subscriptions).collect()}
    assert found == {(1, "no_start"), (2, "stop_before_start")}


def test_cancelled_without_cancel_date_churns_in_null_month(spark):
    case = Case(spark, [sub(1, M30, "2024-01-01", "2024-02-20", "cancelled")])
    assert months(ledgers.month_spine(case.enriched, AS_OF).collect()) == [
        d("2024-01-01"), d("2024-02-01")]
    assert (1, None, "churned_mrr", 30.0) in events(case)
    report = movements.mrr_movements(movements.movement_events(case.enriched))
    assert report.where(F.col("billing_month").isNull()).count() == 1


def test_unknown_plan_drops_out_silently(spark):
    case = Case(spark, [sub(1, 99, "2024-01-01"), sub(2, M30, "2024-01-01")])
    assert [r.subscription_id for r in case.enriched.collect()] == [2]
    orphans = quality.check_relationship(case.enriched, "plan_id", case.plans, "plan_id")
    assert orphans.count() == 0


def test_unknown_billing_type_has_null_amounts_but_monthly_movement(spark):
    case = Case(spark, [sub(1, WEEKLY7, "2024-06-01")])
    gross = reports.gross_mrr(ledgers.billed_ledger(case.enriched, case.invoices, AS_OF)).collect()
    assert [r.gross_mrr for r in gross] == [None]
    assert events(case) == [(1, d("2024-06-01"), "new_mrr", 7.0)]
    bad = quality.check_accepted_values(case.plans, "billing_type", ["monthly", "yearly"])
    assert [r.billing_type for r in bad.collect()] == ["weekly"]


@pytest.mark.parametrize("end,cancel,last", [
    ("2024-02-15", "2024-04-02", "2024-04-01"),
    ("2024-09-30", None, "2024-09-01"),
    (None, None, "2024-06-01"),
])
def test_stop_month_priority(spark, end, cancel, last):
    case = Case(spark, [sub(1, M30, "2024-01-01", end, "cancelled" if cancel else "active", cancel)])
    assert max(months(ledgers.month_spine(case.enriched, AS_OF).collect())) == d(last)


def test_successor_is_matched_whatever_the_product(spark):
    case = Case(spark, [sub(1, M30, "2024-01-01", "2024-03-01", "upgraded"),
                        sub(2, M60, "2024-03-01"), sub(3, OTHER18, "2024-03-01")])
    got = events(case)
    assert (2, d("2024-03-01"), "expansion_mrr", 30.0) in got
    assert [e for e in got if e[0] == 3] == []


def test_free_plan_gives_zero_rows(spark):
    case = Case(spark, [sub(1, FREE, "2024-06-01")])
    gross = reports.gross_mrr(ledgers.billed_ledger(case.enriched, case.invoices, AS_OF)).collect()
    assert [r.gross_mrr for r in gross] == [0.0]
    assert events(case) == [(1, d("2024-06-01"), "new_mrr", 0.0)]


def test_freshness_boundaries(spark):
    now = dt.datetime(2024, 6, 10, tzinfo=dt.timezone.utc)
    day = dt.timedelta(days=1)
    second = dt.timedelta(seconds=1)
    rows = [("a", now - day), ("b", now - day - second), ("c", now - 7 * day),
            ("d", now - 7 * day - second), ("e", None)]
    latest = spark.createDataFrame(rows, "table_name string, max_loaded_at timestamp")
    graded = {r.table_name: (r.age_seconds, r.status)
              for r in grade_freshness(latest, now).collect()}
    assert graded == {
        "a": (86400, "pass"), "b": (86401, "warn"), "c": (604800, "warn"),
        "d": (604801, "error"), "e": (None, "error"),
    }


def test_freshness_by_the_exact_age_and_a_tables_own_limits(spark):
    now = dt.datetime(2024, 6, 10, tzinfo=dt.timezone.utc)
    rows = [("a", now - dt.timedelta(days=1, microseconds=1)), ("b", now - dt.timedelta(hours=3)), ("c", now)]
    latest = spark.createDataFrame(rows, "table_name string, max_loaded_at timestamp")
    own = {"b": LoadLimits(3600, 7200), "c": None}
    graded = {r.table_name: (r.age_seconds, r.status) for r in grade_freshness(latest, now, overrides=own).collect()}
    assert graded == {"a": (86400, "warn"), "b": (10800, "error")}


def test_movement_net_is_new_plus_expansion_minus_churn_and_contraction(spark):
    case = Case(spark, [
        sub(1, M30, "2024-01-01", "2024-03-01", "upgraded"),
        sub(2, M60, "2024-03-01", "2024-03-20", "cancelled", "2024-03-20"),
        sub(3, Y600, "2024-03-01", customer=200),
    ])
    rows = movements.total_mrr_movements(
        movements.mrr_movements(movements.movement_events(case.enriched))
    ).collect()
    march = [r for r in rows if r.billing_month == d("2024-03-01")][0]
    assert (march.new_mrr, march.expansion_mrr, march.churned_mrr) == (50.0, 30.0, 60.0)
    assert march.net_mrr_movement == 50.0 + 30.0 - 60.0 - 0.0


def test_arr_ignores_adjustment_invoices_and_reactivations_need_a_break(spark):
    from mrrkit.operators import saas_metrics

    case = Case(
        spark,
        [sub(1, M30, "2023-01-01", "2023-03-10", "cancelled", "2023-03-10"), sub(2, M60, "2023-06-05"),
         sub(3, M30, "2023-01-01", "2023-02-10", "upgraded", customer=7), sub(4, M60, "2023-03-01", customer=7)],
        [inv(1, 2, "2024-12-05", 60.0), inv(2, 2, "2024-12-20", 5.0)],
    )
    spine = ledgers.month_spine(case.enriched, "2024-12-31")
    arr = saas_metrics.arr_snapshot(saas_metrics.priced_months(spine), "2024-12-31").collect()
    assert {r.customer_id: r.arr for r in arr} == {100: 720.0, 7: 720.0}
    back = saas_metrics.customer_reactivations(spine, "2024-12-31").collect()
    assert [tuple(r) for r in back] == [(100, d("2023-06-01"), d("2023-03-01"), 2, 30.0, 60.0)]


def test_freshness_does_not_depend_on_the_time_zone_of_the_driver(spark, monkeypatch):
    import datetime as dt
    import time

    from mrrkit.operators.billing import source_freshness

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        loads = spark.sql("SELECT timestamp'2027-01-01 00:00:00 UTC' AS loaded_at")
        row = source_freshness({"t": loads}, dt.datetime(2027, 1, 2)).select("age_seconds", "status").first()
    finally:
        monkeypatch.undo()
        time.tzset()
    assert tuple(row) == (86_400, "pass")


def test_a_bad_parent_makes_its_children_bad(spark):
    later = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    raw = {
        "customers": [
            (100, "A", "a@x", None, "Credit"), (101, "B", "b@x", None, "Credit"), (101, "B", "b@x", None, "credit", later),
        ],
        "subscriptions": [sub(1, M30, "2024-01-01"), sub(2, M30, None, customer=101), sub(3, M30, "2024-01-01", customer=7)],
        "invoices": [inv(10, 1, "2024-01-01", 30.0), inv(11, 2, "2024-01-01", None)],
    }
    clean, bad = {}, {}
    for table, rows in raw.items():
        checked = cleaning.with_failed_columns(raw_frame(spark, table, rows), table, clean)
        clean[table] = checked.where(F.size("failed_columns") == 0).drop("failed_columns")
        bad |= {(table, r.row_key): r.failed_columns for r in cleaning.quarantined(checked, table).collect()}
    assert bad == {
        ("customers", 101): ["payment_method"],
        ("subscriptions", 2): ["customer_id", "start_date"],
        ("subscriptions", 3): ["customer_id"],
        ("invoices", 11): ["amount_due", "subscription_id"],
    }
    assert [tuple(r)[0] for t in raw for r in clean[t].collect()] == [100, 1, 10]
