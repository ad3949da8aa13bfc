"""Staging: one projection per raw table.

Staging keeps the listed columns in order, renames a few and drops the rest
(including ``loaded_at``).  It never filters, casts, trims or deduplicates, so
dirty values reach the data checks unchanged.  Being a plain projection it
costs nothing: Catalyst prunes the scan to the columns a later step uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (raw column, staged column) per table, in output order.
STAGED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "customers": [
        ("customer_id", "customer_id"), ("customer_name", "customer_name"),
        ("customer_email", "email"), ("customer_address", "address"),
        ("payment_method", "payment_method"),
    ],
    "products": [
        ("product_id", "product_id"), ("product_name", "product_name"),
        ("product_description", "product_description"),
    ],
    "plans": [
        ("plan_id", "plan_id"), ("product_id", "product_id"), ("plan_name", "plan_name"),
        ("plan_price", "plan_price"), ("recurring", "billing_type"),
    ],
    "subscriptions": [
        ("subscription_id", "subscription_id"), ("customer_id", "customer_id"),
        ("plan_id", "plan_id"), ("start_date", "start_date"), ("end_date", "end_date"),
        ("status", "status"), ("cancel_date", "cancel_date"),
    ],
    "invoices": [
        ("invoice_id", "invoice_id"), ("subscription_id", "subscription_id"),
        ("invoice_date", "invoice_date"), ("total_due", "amount_due"),
        ("invoice_status", "invoice_status"),
    ],
    "line_items": [
        ("line_item_id", "line_item_id"), ("invoice_id", "invoice_id"), ("plan_id", "plan_id"),
        ("amount", "balance_adjustment"), ("description", "adjustment_description"),
        ("line_type", "line_type"),
    ],
    "payments": [
        ("payment_id", "payment_id"), ("invoice_id", "invoice_id"),
        ("payment_date", "payment_date"), ("amount_paid", "amount_paid"),
        ("payment_method", "payment_method"), ("payment_status", "payment_status"),
    ],
    "discounts": [
        ("discount_id", "discount_id"), ("discount_code", "discount_code"),
        ("discount_type", "discount_type"), ("discount_value", "discount_value"),
        ("valid_from", "discount_valid_from"), ("valid_to", "discount_valid_to"),
        ("product_id", "product_id"), ("plan_id", "plan_id"), ("is_recurring", "is_recurring"),
    ],
    "subscription_discounts": [
        ("sub_discount_id", "subscription_discount_id"), ("subscription_id", "subscription_id"),
        ("discount_id", "discount_id"), ("applied_date", "applied_date"),
        ("expiry_date", "expiry_date"),
    ],
}


def stage(raw: DataFrame, table: str) -> DataFrame:
    """Project a raw table onto its staged columns."""
    return raw.select(*[F.col(src).alias(dst) for src, dst in STAGED_COLUMNS[table]])


def stage_customers(raw: DataFrame) -> DataFrame:
    return stage(raw, "customers")


def stage_products(raw: DataFrame) -> DataFrame:
    return stage(raw, "products")


def stage_plans(raw: DataFrame) -> DataFrame:
    return stage(raw, "plans")


def stage_subscriptions(raw: DataFrame) -> DataFrame:
    return stage(raw, "subscriptions")


def stage_invoices(raw: DataFrame) -> DataFrame:
    return stage(raw, "invoices")


def stage_line_items(raw: DataFrame) -> DataFrame:
    return stage(raw, "line_items")


def stage_payments(raw: DataFrame) -> DataFrame:
    return stage(raw, "payments")


def stage_discounts(raw: DataFrame) -> DataFrame:
    return stage(raw, "discounts")


def stage_subscription_discounts(raw: DataFrame) -> DataFrame:
    return stage(raw, "subscription_discounts")


def staging_sql(table: str) -> str:
    """Reference SQL (DuckDB) for one staged view."""
    cols = ", ".join(
        src if src == dst else f"{src} AS {dst}" for src, dst in STAGED_COLUMNS[table]
    )
    return f"SELECT {cols} FROM {table}"


STAGE_CUSTOMERS_SQL = staging_sql("customers")
STAGE_PRODUCTS_SQL = staging_sql("products")
STAGE_PLANS_SQL = staging_sql("plans")
STAGE_SUBSCRIPTIONS_SQL = staging_sql("subscriptions")
STAGE_INVOICES_SQL = staging_sql("invoices")
STAGE_LINE_ITEMS_SQL = staging_sql("line_items")
STAGE_PAYMENTS_SQL = staging_sql("payments")
STAGE_DISCOUNTS_SQL = staging_sql("discounts")
STAGE_SUBSCRIPTION_DISCOUNTS_SQL = staging_sql("subscription_discounts")
