"""Common paths of plans against a plain walk along replaced seats, on rows made up for these tests."""

from __future__ import annotations

import random
from collections import defaultdict

from conftest import FREE, M30, M60, Case, sub

from mrrkit.operators.paths import plan_path_patterns
from mrrkit.operators.seats import seat_succession_pairs


def _found(df):
    return {tuple(r.plan_ids): (r.customers, r.times, r.cancelled, round(r.mean_days, 6)) for r in df.collect()}


def _walked(case, needed):
    """All paths by walking back from each subscription to the one it replaced, and so on."""
    known = case.enriched.where("start_date IS NOT NULL AND customer_id IS NOT NULL")
    subs = {r.subscription_id: r for r in known.collect()}
    before = {r.subscription_id: r.prev_subscription_id for r in seat_succession_pairs(known).collect()}
    places = defaultdict(list)
    for last in subs.values():
        path, at = [last.plan_id], before.get(last.subscription_id)
        while at is not None:
            path.insert(0, subs[at].plan_id)
            days = (last.start_date - subs[at].start_date).days
            places[tuple(path)].append((last.customer_id, last.status == "cancelled", days))
            at = before.get(at)
    return {
        path: (len({c for c, _, _ in rows}), len(rows), sum(x for _, x, _ in rows),
               round(sum(n for _, _, n in rows) / len(rows), 6))
        for path, rows in places.items() if len({c for c, _, _ in rows}) >= needed
    }


def test_a_path_taken_by_two_of_three_customers(spark):
    rows = []
    for customer in (1, 2):
        rows += [
            sub(customer * 10, FREE, "2024-01-01", "2024-02-01", "upgraded", customer=customer),
            sub(customer * 10 + 1, M30, "2024-02-01", "2024-03-02", "upgraded", customer=customer),
            sub(customer * 10 + 2, M60, "2024-03-02", "2024-05-01", "cancelled", "2024-05-01", customer=customer),
        ]
    rows += [
        sub(30, M60, "2024-01-01", "2024-02-01", "downgraded", customer=3), sub(31, FREE, "2024-02-01", customer=3),
        # Returns after a break, which starts a new path.
        sub(12345, FREE, "2025-01-01", customer=1),
    ]
    assert _found(plan_path_patterns(Case(spark, rows).enriched, 0.6)) == {
        (FREE, M30): (2, 2, 0, 31.0), (M30, M60): (2, 2, 2, 30.0), (FREE, M30, M60): (2, 2, 2, 61.0)}


def test_paths_equal_a_plain_walk(spark):
    rng, rows = random.Random(5), []
    days = ["2024-01-01", "2024-02-01", "2024-03-01", "2024-04-01", "2024-05-01", "2024-06-01"]
    for customer in range(30):
        for _ in range(rng.choice([1, 1, 2, 12])):
            first = rng.randrange(3)
            for start, end in zip(days[first:], [*days[first + 1:], None], strict=True):
                status = rng.choice(["upgraded", "downgraded", "cancelled", None])
                rows.append(sub(len(rows), rng.randint(1, 3), start, end, status, customer=customer))
    rows.append(sub(len(rows), FREE, None, "2024-02-01", customer=1))
    rows.append(sub(len(rows), FREE, "2024-02-01", customer=None))
    case = Case(spark, rows)
    expected = _walked(case, 0.1 * 30)
    assert max(map(len, expected)) >= 4
    assert _found(plan_path_patterns(case.enriched, 0.1)) == expected


def test_no_subscriptions_give_no_paths(spark):
    assert plan_path_patterns(Case(spark, [sub(1, FREE, "2024-01-01")]).enriched).collect() == []
    assert plan_path_patterns(Case(spark, []).enriched).collect() == []
