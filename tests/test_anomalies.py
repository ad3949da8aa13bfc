"""Odd months in revenue series."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from mrrkit.operators.anomalies import mrr_anomalies

MONTHS = [dt.date(2021 + m // 12, m % 12 + 1, 1) for m in range(72)]


def _history(spark, change=None, months=72):
    """Made-up growing revenue with a strong season and a small regular scatter."""
    rows = []
    for n, month in enumerate(MONTHS[:months]):
        value = (1000 + 40 * n) * (1 + 0.3 * math.sin(month.month)) * (1 + 0.01 * math.sin(7 * n * n))
        rows.append((1, month, value, value * 0.9, value * 0.8 * (change or {}).get(n, 1.0)))
    return spark.createDataFrame(rows, "product_id long, billing_month date, gross_mrr double, net_mrr double, collected_mrr double")


def _found(df):
    return {(r.measure, MONTHS.index(r.billing_month)): r for r in df.collect()}


def test_a_steady_seasonal_series_has_none(spark):
    assert _found(mrr_anomalies(_history(spark))) == {}


def test_lost_and_doubled_months_are_found_also_at_the_ends(spark):
    change = {0: 1.6, 20: 0.0, 21: 0.5, 44: 2.0, 71: 0.6}
    found = _found(mrr_anomalies(_history(spark, change)))
    assert set(found) == {("collected_mrr", n) for n in change}
    assert found["collected_mrr", 20].share == -1
    assert found["collected_mrr", 44].share == pytest.approx(1, abs=0.15)


def test_a_missing_month_counts_as_nothing_and_short_series_are_left_out(spark):
    gap = _history(spark).where("billing_month <> '2023-03-01'")
    assert set(_found(mrr_anomalies(gap))) == {(m, 26) for m in ("gross_mrr", "net_mrr", "collected_mrr")}
    assert _found(mrr_anomalies(_history(spark, {5: 0.0}, months=23), "2022-11-30")) == {}
    assert _found(mrr_anomalies(_history(spark).limit(0))) == {}
