"""Live counts per month and plan, on subscriptions made up for these tests."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from mrrkit.operators import reports
from mrrkit.operators.ledgers import ENRICHED_COLUMNS

SCHEMA = """customer_id long, subscription_id long, plan_id long, start_date date, end_date date, cancel_date date,
status string, product_id long, plan_price double, plan_name string, billing_type string"""


def enriched(spark, periods):
    rows = [
        (customer, sub, plan, start, end, None, "active", 1, 9.0, f"p{plan}", "monthly")
        for customer, sub, plan, start, end in periods
    ]
    return spark.createDataFrame(rows, SCHEMA).select(*ENRICHED_COLUMNS)


def test_counts_equal_a_walk_through_all_months(spark):
    day = dt.date
    periods = [
        (1, 1, 1, day(1969, 11, 30), day(1981, 2, 1)),
        (1, 2, 1, day(1980, 1, 1), day(1980, 1, 1)),
        (2, 3, 1, day(1979, 12, 31), day(1984, 12, 31)),
        # One subscription in two periods that overlap counts once.
        (2, 4, 2, day(2019, 5, 2), day(2020, 3, 1)),
        (2, 4, 2, day(2020, 1, 9), None),
        (3, 5, 2, day(2021, 3, 1), day(2021, 2, 1)),
        (3, 6, 2, None, day(2021, 2, 1)),
    ]
    subs, owners = defaultdict(set), defaultdict(set)
    for customer, sub, plan, start, end in periods:
        last = end or day(2022, 7, 15)
        for month in range(start.year * 12 + start.month - 1, last.year * 12 + last.month) if start else ():
            key = (day(month // 12, month % 12 + 1, 1), plan)
            subs[key].add(sub)
            owners[key].add(customer)
    found = reports.subscriber_counts(enriched(spark, periods), day(2022, 7, 15)).collect()
    assert {(r["billing_month"], r["plan_id"]): (r["live_subscriptions"], r["live_customers"]) for r in found} == {
        k: (len(subs[k]), len(owners[k])) for k in subs}
    assert len(found) == len(subs)


def test_a_subscription_is_not_spread_over_months(spark, capsys):
    periods = [(1, 1, 1, dt.date(2000, 1, 1), None)]
    reports.subscriber_counts(enriched(spark, periods).where(F.col("plan_id") > 0)).explain("simple")
    plan = capsys.readouterr().out
    told_apart = [line for line in plan.splitlines() if "Aggregate" in line and "subscription_id" in line]
    assert told_apart and not any("billing_month" in line for line in told_apart)
