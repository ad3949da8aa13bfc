"""Splitting raw tables into clean rows and rows that break a declared check.

Each table keeps the latest loaded row of each key.  A row fails by a missing
value, a value outside its column's domain, or a reference to a row that is
missing or failed itself, so a bad parent makes its children bad.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.operators.quality import ACCEPTED_VALUES, NOT_NULL_CHECKS, RELATIONSHIPS
from mrrkit.operators.staging import stage


def latest_rows(raw: DataFrame) -> DataFrame:
    """The latest loaded row for each value of the first column; any one where load times are equal or absent."""
    loaded = F.col("loaded_at").desc() if "loaded_at" in raw.columns else F.col(raw.columns[0])
    order = Window.partitionBy(raw.columns[0]).orderBy(loaded)
    return raw.withColumn("_age", F.row_number().over(order)).where("_age = 1").drop("_age")


def with_failed_columns(
    raw: DataFrame,
    table: str,
    clean: Mapping[str, DataFrame],
    accepted: Mapping[tuple[str, str], list[str]] = ACCEPTED_VALUES,
) -> DataFrame:
    """The latest staged rows of a table with ``failed_columns``, sorted and each once; none for a clean row.

    ``clean`` holds the clean rows of every table that this one refers to.
    """
    rows = stage(latest_rows(raw), table)
    columns = rows.columns
    failures = [F.when(F.col(c).isNull(), F.lit(c)) for c in NOT_NULL_CHECKS[table]]
    failures += [
        F.when(~F.col(c).isin(values), F.lit(c)) for (of, c), values in accepted.items() if of == table
    ]
    for child, column, parent, key in RELATIONSHIPS:
        if child == table:
            found = f"_{column}_found"
            # Keys of clean rows are unique, so no row is repeated.
            keys = clean[parent].select(F.col(key).alias(column), F.lit(True).alias(found))
            rows = rows.join(keys, column, "left")
            failures.append(F.when(F.col(column).isNotNull() & F.col(found).isNull(), F.lit(column)))
    failed = F.array_sort(F.array_distinct(F.array_compact(F.array(*failures))))
    return rows.select(*columns, failed.alias("failed_columns"))


def quarantined(checked: DataFrame, table: str) -> DataFrame:
    """(table_name, row_key, failed_columns) of the rows that break a check."""
    return checked.where(F.size("failed_columns") > 0).select(
        F.lit(table).alias("table_name"), F.col(checked.columns[0]).cast("bigint").alias("row_key"), "failed_columns"
    )


CLEAN_BILLING_TABLES_SQL = """WITH
products_checked AS (
    SELECT product_id, list_sort(list_distinct([
        CASE WHEN product_id IS NULL THEN 'product_id' END,
        CASE WHEN product_name IS NULL OR product_name NOT IN ('Ledgerline', 'Formcraft', 'Teamdeck')
             THEN 'product_name' END,
        CASE WHEN product_description IS NULL THEN 'product_description' END])) AS failed
    FROM (SELECT DISTINCT ON (product_id) * FROM products)),
customers_checked AS (
    SELECT customer_id, list_sort(list_distinct([
        CASE WHEN customer_id IS NULL THEN 'customer_id' END,
        CASE WHEN customer_name IS NULL THEN 'customer_name' END,
        CASE WHEN customer_email IS NULL THEN 'email' END,
        CASE WHEN payment_method IS NULL OR payment_method NOT IN ('Credit', 'Debit', 'Paypal')
             THEN 'payment_method' END])) AS failed
    FROM (SELECT * FROM customers
          QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at DESC NULLS LAST) = 1)),
plans_checked AS (
    SELECT plan_id, list_sort(list_distinct([
        CASE WHEN plan_id IS NULL THEN 'plan_id' END,
        CASE WHEN product_id IS NULL
               OR product_id NOT IN (SELECT product_id FROM products_checked WHERE len(failed) = 0)
             THEN 'product_id' END,
        CASE WHEN plan_name IS NULL OR plan_name NOT IN ('Free', 'Pro', 'Premium') THEN 'plan_name' END,
        CASE WHEN plan_price IS NULL THEN 'plan_price' END,
        CASE WHEN recurring IS NULL OR recurring NOT IN ('monthly', 'yearly') THEN 'billing_type' END])) AS failed
    FROM (SELECT DISTINCT ON (plan_id) * FROM plans)),
subscriptions_checked AS (
    SELECT subscription_id, list_sort(list_distinct([
        CASE WHEN subscription_id IS NULL THEN 'subscription_id' END,
        CASE WHEN customer_id IS NULL
               OR customer_id NOT IN (SELECT customer_id FROM customers_checked WHERE len(failed) = 0)
             THEN 'customer_id' END,
        CASE WHEN plan_id IS NULL THEN 'plan_id' END,
        CASE WHEN start_date IS NULL THEN 'start_date' END,
        CASE WHEN status IS NULL OR status NOT IN ('active', 'cancelled', 'upgraded', 'downgraded')
             THEN 'status' END])) AS failed
    FROM (SELECT * FROM subscriptions
          QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY loaded_at DESC NULLS LAST) = 1)),
invoices_checked AS (
    SELECT invoice_id, list_sort(list_distinct([
        CASE WHEN invoice_id IS NULL THEN 'invoice_id' END,
        CASE WHEN subscription_id IS NULL
               OR subscription_id NOT IN (SELECT subscription_id FROM subscriptions_checked WHERE len(failed) = 0)
             THEN 'subscription_id' END,
        CASE WHEN invoice_date IS NULL THEN 'invoice_date' END,
        CASE WHEN total_due IS NULL THEN 'amount_due' END,
        CASE WHEN invoice_status IS NULL THEN 'invoice_status' END])) AS failed
    FROM (SELECT * FROM invoices
          QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC NULLS LAST) = 1)),
line_items_checked AS (
    SELECT line_item_id, list_sort(list_distinct([
        CASE WHEN line_item_id IS NULL THEN 'line_item_id' END,
        CASE WHEN invoice_id IS NULL
               OR invoice_id NOT IN (SELECT invoice_id FROM invoices_checked WHERE len(failed) = 0)
             THEN 'invoice_id' END,
        CASE WHEN amount IS NULL THEN 'balance_adjustment' END,
        CASE WHEN description IS NULL THEN 'adjustment_description' END,
        CASE WHEN line_type IS NULL THEN 'line_type' END])) AS failed
    FROM (SELECT * FROM line_items
          QUALIFY row_number() OVER (PARTITION BY line_item_id ORDER BY loaded_at DESC NULLS LAST) = 1)),
payments_checked AS (
    SELECT payment_id, list_sort(list_distinct([
        CASE WHEN payment_id IS NULL THEN 'payment_id' END,
        CASE WHEN invoice_id IS NULL
               OR invoice_id NOT IN (SELECT invoice_id FROM invoices_checked WHERE len(failed) = 0)
             THEN 'invoice_id' END,
        CASE WHEN payment_date IS NULL THEN 'payment_date' END,
        CASE WHEN amount_paid IS NULL THEN 'amount_paid' END,
        CASE WHEN payment_method IS NULL OR payment_method NOT IN ('Credit', 'Debit', 'Paypal', 'N/A')
             THEN 'payment_method' END,
        CASE WHEN payment_status IS NULL OR payment_status NOT IN ('success', 'pending', 'failed')
             THEN 'payment_status' END])) AS failed
    FROM (SELECT * FROM payments
          QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC NULLS LAST) = 1)),
discounts_checked AS (
    SELECT discount_id, list_sort(list_distinct([
        CASE WHEN discount_id IS NULL THEN 'discount_id' END,
        CASE WHEN discount_code IS NULL THEN 'discount_code' END,
        CASE WHEN discount_type IS NULL THEN 'discount_type' END,
        CASE WHEN discount_value IS NULL THEN 'discount_value' END,
        CASE WHEN valid_from IS NULL THEN 'discount_valid_from' END,
        CASE WHEN valid_to IS NULL THEN 'discount_valid_to' END,
        CASE WHEN is_recurring IS NULL THEN 'is_recurring' END,
        CASE WHEN product_id NOT IN (SELECT product_id FROM products_checked WHERE len(failed) = 0)
             THEN 'product_id' END,
        CASE WHEN plan_id NOT IN (SELECT plan_id FROM plans_checked WHERE len(failed) = 0)
             THEN 'plan_id' END])) AS failed
    FROM (SELECT DISTINCT ON (discount_id) * FROM discounts)),
subscription_discounts_checked AS (
    SELECT sub_discount_id, list_sort(list_distinct([
        CASE WHEN sub_discount_id IS NULL THEN 'subscription_discount_id' END,
        CASE WHEN subscription_id IS NULL THEN 'subscription_id' END,
        CASE WHEN discount_id IS NULL THEN 'discount_id' END,
        CASE WHEN applied_date IS NULL THEN 'applied_date' END])) AS failed
    FROM (SELECT * FROM subscription_discounts
          QUALIFY row_number() OVER (PARTITION BY sub_discount_id ORDER BY loaded_at DESC NULLS LAST) = 1))
SELECT 'customers' AS table_name, customer_id AS row_key, failed AS failed_columns
FROM customers_checked WHERE len(failed) > 0
UNION ALL SELECT 'products', product_id, failed FROM products_checked WHERE len(failed) > 0
UNION ALL SELECT 'plans', plan_id, failed FROM plans_checked WHERE len(failed) > 0
UNION ALL SELECT 'subscriptions', subscription_id, failed FROM subscriptions_checked WHERE len(failed) > 0
UNION ALL SELECT 'invoices', invoice_id, failed FROM invoices_checked WHERE len(failed) > 0
UNION ALL SELECT 'line_items', line_item_id, failed FROM line_items_checked WHERE len(failed) > 0
UNION ALL SELECT 'payments', payment_id, failed FROM payments_checked WHERE len(failed) > 0
UNION ALL SELECT 'discounts', discount_id, failed FROM discounts_checked WHERE len(failed) > 0
UNION ALL SELECT 'subscription_discounts', sub_discount_id, failed
FROM subscription_discounts_checked WHERE len(failed) > 0"""
