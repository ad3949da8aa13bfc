"""Discovered keys and references against a search of all sets of columns, on tables made up for these tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from mrrkit.plans import jobs


def plain_discovery(tables: dict, key_limit: float, reference_limit: float) -> set[tuple]:
    """``tables``: name -> (column names, types, rows)."""
    found, single = set(), []
    for name, (columns, _, rows) in tables.items():
        rows, keys = set(rows), []
        for size in range(1, len(columns) + 1):
            for c in combinations(range(len(columns)), size):
                counts = Counter(tuple(r[i] for i in c) for r in rows)
                shared = sum(n for n in counts.values() if n > 1)
                if rows and shared <= key_limit * len(rows) and not any(set(k) <= set(c) for k in keys):
                    keys.append(c)
                    found.add(("key", name, ",".join(sorted(columns[i] for i in c)), None, None, shared))
        single += [(name, k[0]) for k in keys if len(k) == 1]
    for name, (columns, types, rows) in tables.items():
        for parent, p in single:
            names, kinds, others = tables[parent]
            for c in range(len(columns)):
                values = [r[c] for r in set(rows) if r[c] is not None]
                missing = sum(v not in {r[p] for r in others} for v in values)
                if parent != name and kinds[p] == types[c] and values and missing <= reference_limit * len(values):
                    found.add(("reference", name, columns[c], parent, names[p], missing))
    return found


def test_raw_tables_show_their_declared_references(spark, data_dir):
    found = {tuple(r)[:5] for r in jobs.discover_keys_and_references(spark, str(data_dir / "sf0.01")).collect()}
    for key in (("subscriptions", "subscription_id"), ("customers", "customer_id"), ("plans", "plan_id"),
                ("products", "product_id"), ("line_items", "line_item_id"), ("payments", "payment_id")):
        assert ("key", *key, None, None) in found
    for child, column, parent in (("subscriptions", "customer_id", "customers"), ("subscriptions", "plan_id", "plans"),
                                  ("invoices", "subscription_id", "subscriptions"), ("plans", "product_id", "products")):
        assert ("reference", child, column, parent, column) in found
