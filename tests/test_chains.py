"""Succession chains against a brute-force union-find over the explicit pairs."""

from __future__ import annotations

import random

from mrrkit.operators import chains, movements
from mrrkit.operators.ledgers import ENRICHED_COLUMNS

from conftest import d


def _enriched(spark, rows):
    schema = ("customer_id bigint, subscription_id bigint, plan_id bigint, start_date date, "
              "end_date date, cancel_date date, status string, product_id bigint, "
              "plan_price double, plan_name string, billing_type string")
    return spark.createDataFrame(rows, schema).select(*ENRICHED_COLUMNS)


def _brute_force(rows):
    parent = {r[1]: r[1] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a in rows:
        for b in rows:
            if a[0] == b[0] and a[3] is not None and a[3] == b[4]:
                ra, rb = find(a[1]), find(b[1])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for r in rows:
        members.setdefault(find(r[1]), []).append(r[1])
    return {sid: (min(group), len(group)) for group in members.values() for sid in group}


def _generated(seed: int, n: int = 400):
    """Subscriptions over few customers and few dates, so chains, fans and loops appear."""
    rnd = random.Random(seed)
    days = [d(f"2024-0{m}-01") for m in range(1, 8)]
    rows = []
    for sid in range(1, n + 1):
        start = rnd.choice(days + [None])
        end = rnd.choice(days + [None, None])
        status = rnd.choice(["active", "upgraded", "downgraded", "cancelled", "Cancelled"])
        rows.append((rnd.randint(1, 25), sid * 7, 1, start, end, None, status, 1, 10.0, "Pro",
                     "monthly"))
    return rows


def test_chains_match_union_find(spark):
    for seed in (1, 2):
        rows = _generated(seed)
        got = {r.subscription_id: (r.chain_id, r.chain_size)
               for r in chains.subscription_chains(_enriched(spark, rows)).collect()}
        assert got == _brute_force(rows)


def test_long_chain_converges_and_summarises(spark):
    # One customer switching plan 40 times in a row, then an open subscription.
    rows = []
    for i in range(40):
        start, end = d("2020-01-01").toordinal() + 10 * i, d("2020-01-01").toordinal() + 10 * (i + 1)
        rows.append((5, 1000 - i, 1, _day(start), _day(end), None,
                     "upgraded" if i % 2 else "downgraded", 1, 10.0, "Pro", "monthly"))
    rows.append((5, 2000, 1, _day(d("2020-01-01").toordinal() + 400), None, None, "active", 1,
                 10.0, "Pro", "monthly"))
    enriched = _enriched(spark, rows)
    got = chains.subscription_chains(enriched).collect()
    assert {r.chain_id for r in got} == {961}
    summary = chains.chain_summary(chains.subscription_chains(enriched), enriched).collect()
    assert len(summary) == 1
    s = summary[0]
    assert (s.subscriptions, s.open, s.last_stop, s.upgrades, s.downgrades) == (41, True, None, 20, 20)


def test_chain_edges_agree_with_plan_changes(spark):
    rows = _generated(3, 200)
    enriched = _enriched(spark, rows)
    linked = {r.subscription_id for r in chains.succession_edges(enriched).collect()}
    paired = set()
    for p in movements.plan_changes(enriched).collect():
        paired |= {p.subscription_id, p.prev_subscription_id}
    assert linked == paired


def _day(ordinal):
    import datetime as dt

    return dt.date.fromordinal(ordinal)
