"""One-to-one seat succession and customer identities against plain versions, on rows made up for these tests."""

from __future__ import annotations

import itertools
import random
import unicodedata
from collections import defaultdict

import duckdb
import pytest
from conftest import Case, d, sub
from hypothesis import given, settings
from hypothesis import strategies as st

from mrrkit.operators import identities
from mrrkit.operators.identities import customer_identity_groups
from mrrkit.operators.seats import SEATS_ON_DAYS_OF_CHANGE_SQL, paired_levels, seat_succession_pairs
from mrrkit.operators.staging import stage
from mrrkit.plans import jobs
from mrrkit.sources.schemas import RAW_SCHEMAS

_side = st.lists(st.integers(0, 9), min_size=1, max_size=6)


def least_difference(a: list[float], b: list[float]) -> float:
    few, many = sorted((a, b), key=len)
    return min(sum(abs(x - y) for x, y in zip(few, p, strict=True)) for p in itertools.permutations(many, len(few)))


@settings(max_examples=300, deadline=None)
@given(_side, _side)
def test_paired_levels_are_best(starts, ends):
    prices = sorted({*starts, *ends})
    first, second, total = paired_levels([starts.count(p) for p in prices], [ends.count(p) for p in prices], prices)
    a, b = ([p for p, n in zip(prices, side, strict=True) for _ in range(n)] for side in (first, second))
    assert len(a) == len(b) == min(len(starts), len(ends))
    assert sum(abs(x - y) for x, y in zip(a, b, strict=True)) == total == least_difference(starts, ends)


def test_seats_of_one_day(spark):
    rng = random.Random(2)
    day, rows = "2024-03-05", []
    for customer in range(40):
        for _ in range(rng.randint(0, 5)):
            rows.append(sub(len(rows), rng.randint(1, 7), "2024-01-01", day, "upgraded", customer=customer))
        for _ in range(rng.randint(0, 5)):
            rows.append(sub(len(rows), rng.randint(1, 7), day, rng.choice([None, "2024-05-01"]), customer=customer))
        rows.append(sub(len(rows), 2, day, day, customer=customer))  # starts and ends on the day
        rows.append(sub(len(rows), 2, None, None, customer=customer))
    case = Case(spark, rows)
    prices = {r["subscription_id"]: r["plan_price"] for r in case.enriched.collect()}
    starts, ends = defaultdict(list), defaultdict(list)
    for r in rows:
        if r[3] == d(day) != r[4]:
            starts[r[1]].append(r[0])
        if r[4] == d(day) != r[3]:
            ends[r[1]].append(r[0])
    found = defaultdict(list)
    for r in seat_succession_pairs(case.enriched).collect():
        assert r["change_date"] == d(day)
        found[r["customer_id"]].append(r)
    assert set(found) == set(starts) & set(ends)
    for customer, pairs in found.items():
        assert sorted(r["subscription_id"] for r in pairs) == starts[customer]
        made = [(r["subscription_id"], r["prev_subscription_id"]) for r in pairs if r["prev_subscription_id"] is not None]
        assert len({p for _, p in made}) == len(made) == min(len(starts[customer]), len(ends[customer]))
        assert {p for _, p in made} <= set(ends[customer])
        best = least_difference(*([prices[i] for i in side[customer]] for side in (starts, ends)))
        assert sum(abs(prices[a] - prices[b]) for a, b in made) == best
        assert {(r["day_pairs"], r["day_price_difference"]) for r in pairs} == {(len(made), best)}


def test_many_seats_in_one_day_are_paired_once(spark):
    rows = [sub(i, 2 + i % 2, "2024-01-01", "2024-03-05") for i in range(3000)]
    rows += [sub(3000 + i, 2 + i % 2, "2024-03-05") for i in range(2000)]
    pairs = seat_succession_pairs(Case(spark, rows).enriched).collect()
    assert len(pairs) == len({r["prev_subscription_id"] for r in pairs}) == 2000
    assert {(r["day_pairs"], r["day_price_difference"]) for r in pairs} == {(2000, 0.0)}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_seats_on_days_of_change_match_sql(spark, data_dir, scale):
    con = duckdb.connect()
    for name in ("subscriptions", "plans"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{scale}/{name}.parquet')")
    rows = jobs.seat_succession_pairs(spark, f"{data_dir}/{scale}").select(
        "subscription_id", "customer_id", "change_date", "day_pairs").collect()
    assert sorted(map(tuple, rows)) == sorted(con.execute(SEATS_ON_DAYS_OF_CHANGE_SQL).fetchall())


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_identities(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    def plain(text):
        return " ".join(unicodedata.normalize("NFC", (text or "").lower()).split())

    people = [(r[0], plain(r[1]), plain(r[2]), plain(r[3])) for r in rows]
    group = {p[0]: p[0] for p in people}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a, b in itertools.combinations(people, 2):
        alike = a[3] and a[3] == b[3] and 5 * edits(a[1], b[1]) <= max(len(a[1]), len(b[1]))
        if alike or (a[2] and a[2] == b[2]):
            low, high = sorted((root(a[0]), root(b[0])))
            group[high] = low
    roots = [root(i) for i in group]
    return {i: (root(i), roots.count(root(i))) for i in group}


def test_identities_equal_a_comparison_of_all_customers(spark):
    rng = random.Random(6)
    letters = "aabeinnorst é"
    rows = []
    for i in range(260):
        if i % 4 and rows:  # a changed spelling of someone's name
            name = list(rng.choice(rows)[1] or "x")
            for _ in range(rng.randint(0, 4)):
                at = rng.randrange(len(name) + 1)
                name[at : at + rng.randint(0, 1)] = rng.choice(["", *letters])
            name = "".join(name)
        else:
            name = "".join(rng.choice(letters) for _ in range(rng.choice([0, 1, 3, 4, 5, 9, 14, 20, 31])))
        email = rng.choice([None, " ", f"{rng.randrange(900)}@Mail.example", f"{rng.randrange(900)}@mail.example "])
        address = rng.choice([None, "", "1 Long  Road", "1 long road ", f"{rng.randrange(40)} Side Street"])
        rows.append((rng.randrange(200), name, email, address, "Credit"))
    rows += [(500, "José Maria", None, "9 Hill", "Credit"), (501, "josé  maria", None, "9 hill", None), rows[3]]
    customers = stage(spark.createDataFrame([(*r, None) for r in rows], RAW_SCHEMAS["customers"]), "customers")
    found = {r["customer_id"]: (r["group_id"], r["group_size"]) for r in customer_identity_groups(customers).collect()}
    assert found == plain_identities(rows)


def test_similar_names_of_a_large_address_do_not_all_meet(spark):
    rng = random.Random(8)
    names = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(16)) for _ in range(3000)]
    people = spark.createDataFrame([(i, "a", n) for i, n in enumerate([*names, names[7][:-2] + "??"])],
                                   "customer_id long, address string, name string")
    assert {tuple(sorted(r)) for r in identities.similar_names(people).collect()} == {(7, 3000)}
