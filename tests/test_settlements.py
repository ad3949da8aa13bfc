"""Settled overpayments against a walk through each customer's invoices, made up for this test."""

from __future__ import annotations

import random

import pytest
from conftest import M30, inv, pay, raw_frame, sub

from mrrkit.operators.settlements import overpayment_settlements
from mrrkit.operators.staging import stage


def test_settlements_follow_the_order_of_invoices(spark):
    rng = random.Random(9)
    subs = [sub(i, M30, "2024-01-01", customer=i % 5) for i in range(10)]
    invoices = [inv(i, rng.choice([0, 0, *range(11)]), f"2024-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}",
                    rng.choice([10.0, 30.0, 600.0])) for i in range(400)]
    payments = [pay(i, i, "2024-06-01", rng.choice([0.0, 10.0, 30.0, 45.5, 600.0]), "success") for i in range(380)]
    found = overpayment_settlements(
        raw_frame(spark, "invoices", invoices + invoices[:20]),
        stage(raw_frame(spark, "payments", payments + payments[:50]), "payments"),
        stage(raw_frame(spark, "subscriptions", subs), "subscriptions"))
    expected = {}
    for customer in range(5):
        own = sorted((i for i in invoices if i[1] < 10 and i[1] % 5 == customer), key=lambda i: (i[3], i[0]))
        paid = dict.fromkeys(range(400), 0.0) | {p[1]: p[3] for p in payments}
        left = {i[0]: paid[i[0]] - i[4] for i in own}
        for a in own:
            for b in own:
                if left[a[0]] > 0.005 and left[b[0]] < -0.005:
                    moved = min(left[a[0]], -left[b[0]])
                    left[a[0]] -= moved
                    left[b[0]] += moved
                    expected[a[0], b[0]] = (customer, moved)
    rows = found.collect()
    assert len(rows) == len(expected) > 50
    for r in rows:
        assert (r["customer_id"], pytest.approx(r["amount"])) == expected[r["from_invoice_id"], r["to_invoice_id"]]
