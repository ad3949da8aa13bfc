"""Staged columns and declared checks against lists written out here.

Removing a rule, or renaming a column differently, breaks these tests.
"""

from __future__ import annotations

import pytest

from mrrkit.operators import quality
from mrrkit.operators.staging import stage

# Staged columns in order; name=raw where the raw column has another name.
STAGED = {
    "customers": "customer_id customer_name email=customer_email address=customer_address payment_method",
    "products": "product_id product_name product_description",
    "plans": "plan_id product_id plan_name plan_price billing_type=recurring",
    "subscriptions": "subscription_id customer_id plan_id start_date end_date status cancel_date",
    "invoices": "invoice_id subscription_id invoice_date amount_due=total_due invoice_status",
    "line_items": "line_item_id invoice_id plan_id balance_adjustment=amount adjustment_description=description line_type",
    "payments": "payment_id invoice_id payment_date amount_paid payment_method payment_status",
    "discounts": "discount_id discount_code discount_type discount_value discount_valid_from=valid_from "
                 "discount_valid_to=valid_to product_id plan_id is_recurring",
    "subscription_discounts": "subscription_discount_id=sub_discount_id subscription_id discount_id applied_date expiry_date",
}

CHECKS = {
    "not_null": {
        "customers": "customer_id customer_name email payment_method",
        "products": "product_id product_name product_description",
        "plans": "plan_id product_id plan_name plan_price billing_type",
        "subscriptions": "subscription_id customer_id plan_id start_date status",
        "invoices": "invoice_id subscription_id invoice_date amount_due invoice_status",
        "line_items": "line_item_id invoice_id balance_adjustment adjustment_description line_type",
        "payments": "payment_id invoice_id payment_date amount_paid payment_method payment_status",
        "discounts": "discount_id discount_code discount_type discount_value discount_valid_from discount_valid_to "
                     "is_recurring",
        "subscription_discounts": "subscription_discount_id subscription_id discount_id applied_date",
        "enrich_subscriptions": "subscription_id",
        "movement_events": "movement_amount",
    },
    "unique": {
        "customers": "customer_id email", "products": "product_id", "plans": "plan_id",
        "subscriptions": "subscription_id", "line_items": "line_item_id", "payments": "payment_id",
        "discounts": "discount_id discount_code", "subscription_discounts": "subscription_discount_id",
        "enrich_subscriptions": "subscription_id",
    },
    "accepted_values": {
        "customers": "payment_method", "payments": "payment_method payment_status", "plans": "plan_name billing_type",
        "subscriptions": "status", "products": "product_name",
    },
    "relationships": {
        "plans": "product_id", "subscriptions": "customer_id", "invoices": "subscription_id", "line_items": "invoice_id",
        "payments": "invoice_id", "discounts": "product_id plan_id", "enrich_subscriptions": "subscription_id plan_id",
        "collected_ledger": "subscription_id",
    },
    "unique_combination": {
        "billed_ledger": "subscription_id,billing_month", "collected_ledger": "subscription_id,billing_month",
        "movement_events": "subscription_id,movement_type",
    },
}

DOMAINS = {
    ("customers", "payment_method"): "Credit Debit Paypal",
    ("payments", "payment_method"): "Credit Debit Paypal N/A",
    ("payments", "payment_status"): "success pending failed",
    ("plans", "plan_name"): "Free Pro Premium",
    ("plans", "billing_type"): "monthly yearly",
    ("subscriptions", "status"): "active cancelled upgraded downgraded",
    ("products", "product_name"): "Ledgerline Formcraft Teamdeck",
}

# A column of this name holds the same value wherever it refers to the same thing.
KEYS = {"product_id": "1", "customer_id": "2", "plan_id": "3", "subscription_id": "4", "invoice_id": "5"}


def _columns() -> dict[str, list[str]]:
    found: dict[str, list[str]] = {t: [c.split("=")[0] for c in text.split()] for t, text in STAGED.items()}
    return found | {
        "enrich_subscriptions": ["subscription_id", "plan_id"],
        "movement_events": ["subscription_id", "movement_type", "movement_amount"],
        "billed_ledger": ["subscription_id", "billing_month"], "collected_ledger": ["subscription_id", "billing_month"],
    }


def _failures(spark, relations):
    rows = quality.quality_report(spark, relations).collect()
    return {(r.check_type, r.table_name, r.column_names): r.failures for r in rows}


@pytest.mark.parametrize("table", STAGED)
def test_staged_columns_come_from_their_raw_columns(spark, table):
    pairs = [(c.split("=") * 2)[:2] for c in STAGED[table].split()]
    raw = sorted({source for _, source in pairs} | {"loaded_at"})
    staged = stage(spark.createDataFrame([tuple(raw)], raw), table)
    assert list(staged.first().asDict().items()) == [tuple(p) for p in pairs]


def test_every_declared_check_counts_its_failures(spark):
    # Each relation has an empty row, a repeated row, and a row with a number that no other relation has.
    relations = {
        table: spark.createDataFrame(
            [[None] * len(names), ["1"] * len(names), ["1"] * len(names), [str(n)] * len(names)],
            ", ".join(f"{c} string" for c in names))
        for n, (table, names) in enumerate(_columns().items(), 10)
    }
    counts = {"not_null": 1, "unique": 1, "accepted_values": 2, "relationships": 1, "unique_combination": 1}
    expected = {(kind, table, c): counts[kind]
                for kind, tables in CHECKS.items() for table, names in tables.items() for c in names.split()}
    assert len(expected) == 77
    assert _failures(spark, relations) == expected


def test_sound_rows_pass_every_check(spark):
    def value(table, column):
        return DOMAINS[table, column].split()[0] if (table, column) in DOMAINS else KEYS.get(column, "9")

    relations = {
        table: spark.createDataFrame([[value(table, c) for c in names]], names) for table, names in _columns().items()}
    assert set(_failures(spark, relations).values()) == {0}


def test_accepted_values_are_these_and_no_others(spark):
    relations = {}
    for table in {t for t, _ in DOMAINS}:
        names = [c for t, c in DOMAINS if t == table]
        allowed = [DOMAINS[table, c].split() for c in names]
        rows = [[a[i % len(a)] for a in allowed] for i in range(4)] + [[a[0].lower() + " " for a in allowed]]
        relations[table] = spark.createDataFrame(rows, names)
    found = {(r[0], r[1], r[2]) for r in quality.accepted_value_violations(relations).collect()}
    assert found == {(t, c, text.split()[0].lower() + " ") for (t, c), text in DOMAINS.items()}
