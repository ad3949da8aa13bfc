"""A planted effect that a plain comparison gets wrong, on subscriptions made up for this test."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from conftest import M30, M60, Case, d, sub

from mrrkit.operators.discount_effect import discount_effect_on_retention


def test_peers_show_an_effect_that_averages_hide(spark):
    rng = random.Random(3)
    rows, given = [], []
    for i in range(4000):
        # Customers of the dear plan leave far more often, and mostly they get the discount.
        plan = rng.choice([M30, M60])
        discounted = rng.random() < (0.8 if plan == M60 else 0.2)
        stays = rng.random() < (0.8 if plan == M30 else 0.3) + (0.1 if discounted else 0)
        start = dt.date(2022, rng.randint(1, 12), rng.randint(1, 28))
        end = None if stays else str(start + dt.timedelta(days=rng.randint(1, 300)))
        rows.append(sub(i, plan, str(start), end, "active" if stays else "cancelled", end))
        if discounted:
            given += [(i, 7, start)] * 2 + [(i, 8, start + dt.timedelta(days=40))]
    rows.append(sub(9000, M30, "2024-02-29"))
    applied = spark.createDataFrame(given, "subscription_id long, discount_id long, applied_date date")
    found = discount_effect_on_retention(Case(spark, rows).enriched, applied, "2025-02-27").collect()
    assert [r["discount_id"] for r in found] == [7]
    assert found[0]["subscriptions"] == len(given) / 3
    assert found[0]["effect"] == pytest.approx(0.1, abs=0.04)
    stayed = {r[0]: r[5] == "active" for r in rows if r[3] < d("2023-01-01")}
    with_one = {g[0] for g in given}
    plain = [sum(stayed[i] for i in ids) / len(ids) for ids in (with_one, stayed.keys() - with_one)]
    assert plain[0] < plain[1]
