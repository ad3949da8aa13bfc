"""Invariants of the ledgers and reports, and properties of the join shapes."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mrrkit.operators import ledgers, reports
from mrrkit.operators.joins import left_match
from mrrkit.plans.workspace import Workspace


def _rows(df):
    return sorted(
        (tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()),
        key=repr,
    )


@pytest.fixture(scope="module")
def ws(spark, data_dir):
    return Workspace(spark, str(data_dir / "sf0.001"))


keys = st.one_of(st.none(), st.integers(min_value=0, max_value=4))


@settings(max_examples=15, deadline=None)
@given(
    left=st.lists(st.tuples(keys, keys, st.integers(0, 100)), max_size=25),
    right=st.lists(st.tuples(keys, keys, st.integers(0, 100)), max_size=25),
)
def test_left_match_equals_left_outer_join(spark, left, right):
    l_df = spark.createDataFrame(left, "a int, b int, lv int")
    r_df = spark.createDataFrame(right, "a int, b int, rv int")
    expected = l_df.join(r_df, ["a", "b"], "left")
    assert _rows(left_match(l_df, r_df, ["a", "b"]).select(*expected.columns)) == _rows(expected)


@settings(max_examples=10, deadline=None)
@given(rows=st.lists(
    st.tuples(st.integers(1, 3), st.integers(1, 60), st.sampled_from([None, 0.0, 5.0, 7.5, 9.0])),
    max_size=80, unique_by=lambda r: (r[0], r[1]),
))
def test_top_customers_keep_every_tie_within_k(spark, rows):
    from pyspark.sql.window import Window

    data = [(dt.date(2024, m, 1), c, g) for m, c, g in rows]
    cm = spark.createDataFrame(data, "billing_month date, customer_id bigint, gross_mrr double")
    w = Window.partitionBy("billing_month").orderBy(F.col("gross_mrr").desc())
    expected = cm.where(F.col("gross_mrr").isNotNull()).withColumn(
        "rank", F.rank().over(w)).where(F.col("rank") <= 3)
    got = reports.top_customers_by_mrr(cm, k=3)
    assert _rows(got) == _rows(expected.select(*got.columns))


def test_reports_sum_to_their_ledgers(ws):
    billed, collected = ws.billed(), ws.collected()
    for report, ledger, measure, amount in [
        (reports.gross_mrr(billed), billed, "gross_mrr", "gross_monthly_amount"),
        (reports.net_mrr(billed), billed, "net_mrr", "net_monthly_amount"),
        (reports.collected_mrr(collected), collected, "collected_mrr", "collected_monthly_amount"),
    ]:
        total = report.agg(F.sum(measure)).first()[0]
        assert total == pytest.approx(ledger.agg(F.sum(amount)).first()[0], rel=1e-12)


def test_slices_agree_with_the_combined_report(ws):
    sliced = reports.slice_mrr(reports.gross_mrr(ws.billed()), ["product_id"])
    combined = reports.mrr_by_product(ws.billed(), ws.collected()).select(
        "billing_month", "product_id", "gross_mrr")
    assert _rows(sliced) == _rows(combined)
    total = reports.slice_mrr(reports.collected_mrr(ws.collected()), [])
    assert _rows(total) == _rows(reports.total_mrr(ws.billed(), ws.collected()).select(
        "billing_month", "collected_mrr"))


def test_gross_net_and_collected_have_the_same_cells(ws):
    cells = [set(map(tuple, r.select(*reports.DIMS).collect())) for r in (
        reports.gross_mrr(ws.billed()), reports.net_mrr(ws.billed()),
        reports.collected_mrr(ws.collected()))]
    assert cells[0] == cells[1] == cells[2]


def test_failed_and_pending_payments_change_nothing(ws):
    payments = ws.staged("payments")
    only_success = payments.where(F.col("payment_status") == "success")
    with_all = reports.collected_mrr(ws.collected())
    without = reports.collected_mrr(ws.collected(payments=only_success))
    assert _rows(with_all) == _rows(without)


def test_results_do_not_depend_on_partitioning(spark, ws):
    inv = ws.staged("invoices")
    subs = ws.staged("subscriptions")
    plans = ws.staged("plans")
    base = reports.net_mrr(ledgers.billed_ledger(
        ledgers.enrich_subscriptions(subs, plans), inv, ws.as_of))
    shuffled = reports.net_mrr(ledgers.billed_ledger(
        ledgers.enrich_subscriptions(subs.repartition(7), plans.repartition(3)),
        inv.repartition(11, "invoice_id"), ws.as_of))
    assert _rows(base) == _rows(shuffled)


def test_spine_months_are_contiguous_and_inside_the_period(ws):
    spine = ws.spine()
    per_sub = spine.groupBy("subscription_id").agg(
        F.min("billing_month").alias("lo"), F.max("billing_month").alias("hi"),
        F.count(F.lit(1)).alias("n"), F.first("start_date").alias("start"),
    ).collect()
    for r in per_sub:
        months = (r.hi.year - r.lo.year) * 12 + r.hi.month - r.lo.month + 1
        assert r.n == months
        assert r.lo == r.start.replace(day=1)


def test_as_of_only_extends_open_subscriptions(spark, ws):
    early = ledgers.month_spine(ws.enriched(), dt.date(2025, 6, 30))
    late = ledgers.month_spine(ws.enriched(), dt.date(2026, 12, 31))
    closed = ws.enriched().where(
        F.coalesce("cancel_date", "end_date").isNotNull()).select("subscription_id")
    a = early.join(closed, "subscription_id", "left_semi")
    b = late.join(closed, "subscription_id", "left_semi")
    assert _rows(a) == _rows(b)
