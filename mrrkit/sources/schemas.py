"""Declared schemas of the nine raw billing tables.

Every field is nullable on purpose: bad values must reach the data checks
instead of being dropped while reading. Reading with an explicit schema also
avoids schema inference over many files.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_D = T.DoubleType()
_DT = T.DateType()
_TS = T.TimestampType()
_B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": _struct(
        ("customer_id", _L), ("customer_name", _S), ("customer_email", _S),
        ("customer_address", _S), ("payment_method", _S), ("loaded_at", _TS),
    ),
    "products": _struct(
        ("product_id", _L), ("product_name", _S), ("product_description", _S),
    ),
    "plans": _struct(
        ("plan_id", _L), ("product_id", _L), ("plan_name", _S), ("plan_price", _D),
        ("recurring", _S),
    ),
    "subscriptions": _struct(
        ("subscription_id", _L), ("customer_id", _L), ("plan_id", _L), ("start_date", _DT),
        ("end_date", _DT), ("status", _S), ("cancel_date", _DT), ("loaded_at", _TS),
    ),
    "invoices": _struct(
        ("invoice_id", _L), ("subscription_id", _L), ("customer_id", _L),
        ("invoice_date", _DT), ("total_due", _D), ("invoice_status", _S), ("loaded_at", _TS),
    ),
    "line_items": _struct(
        ("line_item_id", _L), ("invoice_id", _L), ("plan_id", _L), ("amount", _D),
        ("description", _S), ("line_type", _S), ("loaded_at", _TS),
    ),
    "payments": _struct(
        ("payment_id", _L), ("invoice_id", _L), ("payment_date", _DT), ("amount_paid", _D),
        ("payment_method", _S), ("payment_status", _S), ("loaded_at", _TS),
    ),
    "discounts": _struct(
        ("discount_id", _L), ("discount_code", _S), ("discount_type", _S),
        ("discount_value", _D), ("valid_from", _DT), ("valid_to", _DT), ("product_id", _L),
        ("plan_id", _L), ("is_recurring", _B),
    ),
    "subscription_discounts": _struct(
        ("sub_discount_id", _L), ("subscription_id", _L), ("discount_id", _L),
        ("applied_date", _DT), ("expiry_date", _DT), ("loaded_at", _TS),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Raw tables that carry a load time and are graded for freshness; the three
# catalogs (products, plans, discounts) are exempt.
FRESHNESS_TABLES: tuple[str, ...] = (
    "customers", "subscriptions", "invoices", "line_items", "payments", "subscription_discounts",
)
