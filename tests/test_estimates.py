"""Approximate counts and percentiles, the forecast and the churn model.

These have no exact reference SQL; they are checked against brute-force
computations, exact fits and held-out accuracy.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mrrkit.operators import approx, forecast, propensity, reports
from mrrkit.plans import jobs
from mrrkit.plans.workspace import Workspace

from conftest import M30, Case, d, inv, pay, raw_frame, sub


@pytest.fixture(scope="module")
def ws(spark, data_dir):
    return Workspace(spark, str(data_dir / "sf0.01"))


def test_approx_active_customers_within_bound(ws):
    spine = ws.spine()
    exact = {r.billing_month: r.n for r in spine.groupBy("billing_month")
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    approx_rows = {r.billing_month: r.approx_customers
                   for r in reports.approx_active_customers(spine).collect()}
    assert set(approx_rows) == set(exact)
    for month, n in exact.items():
        assert abs(approx_rows[month] - n) <= max(2, 0.05 * n)


def test_approx_percentiles_within_one_percent_of_rank(ws):
    payments = ws.staged("payments")
    got = {r.payment_month: r for r in approx.approx_payment_percentiles(payments).collect()}
    success = payments.where(F.col("payment_status") == "success").select(
        F.trunc("payment_date", "month").alias("m"), "amount_paid").collect()
    by_month = {}
    for r in success:
        by_month.setdefault(r.m, []).append(r.amount_paid)
    assert set(got) == set(by_month)
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        row = got[month]
        assert row.payments == n
        for q, v in zip(approx.QUANTILES, (row.p50, row.p90, row.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, "the estimate must be a value of the month"
            assert min(abs(p - target) for p in positions) <= 0.01 * n


def test_forecast_matches_least_squares(spark, ws):
    history = forecast.product_history(ws.billed(), ws.collected())
    out = forecast.mrr_forecast(history, ws.as_of, window=24, horizon=12).collect()
    hist = history.collect()
    last = ws.as_of.replace(day=1)
    for product in {r.product_id for r in out}:
        pts = sorted((r.billing_month, r.gross_mrr) for r in hist if r.product_id == product)
        pts = [(m, y) for m, y in pts
               if 0 <= (last.year - m.year) * 12 + last.month - m.month < 24]
        xs = np.array([23 - ((last.year - m.year) * 12 + last.month - m.month) for m, _ in pts],
                      dtype=float)
        ys = np.array([y for _, y in pts])
        slope, intercept = np.polyfit(xs, ys, 1)
        for r in (r for r in out if r.product_id == product):
            expected = max(0.0, intercept + slope * (23 + r.months_ahead))
            assert r.gross_mrr == pytest.approx(expected, rel=1e-9, abs=1e-6)


def test_forecast_extends_an_exact_line(spark):
    import datetime as dt

    rows = [(1, dt.date(2025 + (m // 12), m % 12 + 1, 1), 100.0 + 5 * m, 90.0 + 5 * m, 80.0)
            for m in range(24)]
    history = spark.createDataFrame(
        rows, "product_id bigint, billing_month date, gross_mrr double, net_mrr double, "
              "collected_mrr double")
    out = forecast.mrr_forecast(history, dt.date(2026, 12, 31)).orderBy("months_ahead").collect()
    assert [r.gross_mrr for r in out] == pytest.approx([100.0 + 5 * (23 + h) for h in range(1, 13)])
    assert [r.collected_mrr for r in out] == pytest.approx([80.0] * 12)
    assert out[0].forecast_month == dt.date(2027, 1, 1)


def test_churn_model_beats_chance_on_held_out_subscriptions(ws):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    train_day = propensity._months_before(ws.as_of, 6)
    labelled = propensity.label_cancellations(
        propensity.features_at(ws.enriched(), ws.raw("invoices"), ws.raw("payments"),
                               ws.raw("customers"), train_day),
        train_day, 6,
    )
    train, test = labelled.randomSplit([0.7, 0.3], seed=7)
    model = propensity.train_churn_model(train)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.6


def test_churn_scores_every_live_subscription(spark, data_dir):
    location = str(data_dir / "sf0.001")
    scored = jobs.churn_propensity(spark, location)
    live = propensity.live_at(Workspace(spark, location).enriched(), Workspace(spark, location).as_of)
    assert sorted(r.subscription_id for r in scored.collect()) == sorted(
        r.subscription_id for r in live.collect())
    assert scored.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0


def test_rows_loaded_after_the_day_do_not_change_its_features(spark):
    day, late = d("2024-06-15"), dt.datetime(2024, 6, 20, tzinfo=dt.timezone.utc)
    case = Case(spark, [sub(1, M30, "2024-01-01")])
    bills = [inv(10, 1, "2024-05-01", 30.0), inv(10, 1, "2024-05-01", 30.0)]
    paid = [pay(20, 10, "2024-05-02", 15.0, "success")]
    people = [(100, "A", None, None, "Credit")]

    def features(bills, paid, people):
        raw = [raw_frame(spark, t, r) for t, r in (("invoices", bills), ("payments", paid), ("customers", people))]
        return propensity.features_at(case.enriched, *raw, day).first()

    known = features(bills, paid, people)
    assert (known.invoices_so_far, known.paid_ratio, known.customer_method) == (1.0, 0.5, "Credit")
    more = features(
        [*bills, (*inv(11, 1, "2024-06-01", 30.0, "past_due"), late)],
        [*paid, (*pay(21, 10, "2024-05-03", 15.0, "success"), late)],
        [*people, (100, "A", None, None, "Paypal", late)],
    )
    assert more == known
