"""Invoice, payment and discount operations, and raw-table hygiene checks.

Re-delivered rows are resolved with ``max_by`` over ``loaded_at`` inside a
``groupBy``: it is a declarative aggregate with a partial phase, so an id
delivered many times is reduced map-side instead of being sorted in one
window partition.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.functions.periods import DEFAULT_AS_OF, as_date, month_start
from mrrkit.operators.restatements import utc_timestamp

DEFAULT_NOW = dt.datetime(2027, 1, 2, 0, 0, 0)
ONE_DAY_SECONDS = 86_400
WARN_AFTER_SECONDS = ONE_DAY_SECONDS
ERROR_AFTER_SECONDS = 7 * ONE_DAY_SECONDS


@dataclass(frozen=True)
class LoadLimits:
    """How long a source may go without a load before it warns, and before it is an error."""

    warn_seconds: int = WARN_AFTER_SECONDS
    error_seconds: int = ERROR_AFTER_SECONDS


# Catalogs are loaded by hand and carry no load times.
EXEMPT: dict[str, LoadLimits | None] = {"products": None, "plans": None, "discounts": None}


def latest_rows(raw: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The row with the greatest ``loaded_at`` per ``key`` (ties are identical rows)."""
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col("loaded_at"))
    return raw.groupBy(key).agg(latest.alias("r")).select(key, *[f"r.{c}" for c in columns])


def latest_invoices(raw_invoices: DataFrame) -> DataFrame:
    """Latest delivered version of each invoice, total_due read as amount_due.

    Each column is its own aggregate (equally late rows are copies), so a
    caller that leaves out the status text gets a hash aggregate.
    """
    columns = {"subscription_id": "subscription_id", "invoice_date": "invoice_date",
               "total_due": "amount_due", "invoice_status": "invoice_status"}
    return raw_invoices.groupBy("invoice_id").agg(
        *[F.max_by(raw, "loaded_at").alias(name) for raw, name in columns.items()])


def unpaid_invoices(
    raw_invoices: DataFrame, payments: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Invoices with an amount due and no successful payment attempt."""
    paid = (
        payments.where(F.col("payment_status") == "success").select("invoice_id").distinct()
    )
    return (
        latest_invoices(raw_invoices)
        .where(F.col("amount_due") > 0)
        .join(paid, "invoice_id", "left_anti")
        .select(
            "invoice_id", "subscription_id", "invoice_date", "amount_due", "invoice_status",
            F.datediff(F.lit(as_date(as_of)), F.col("invoice_date")).alias("days_outstanding"),
        )
    )


def overcollected_invoices(
    raw_invoices: DataFrame, collected: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Invoices whose successful payments exceed the latest amount due."""
    return (
        latest_invoices(raw_invoices)
        .join(collected, "invoice_id", "inner")
        .where(F.col("collected_amount") - F.col("amount_due") > tolerance)
        .select(
            "invoice_id", "subscription_id", "amount_due", "collected_amount",
            (F.col("collected_amount") - F.col("amount_due")).alias("excess"),
        )
    )


def payment_outcomes_by_month(payments: DataFrame) -> DataFrame:
    """Attempts, distinct invoices and amounts per payment month and status."""
    return (
        payments.withColumn("payment_month", month_start("payment_date"))
        .groupBy("payment_month", "payment_status")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_distinct("invoice_id").alias("invoices"),
            F.sum("amount_paid").alias("amount"),
        )
    )


def collected_by_payment_method(payments: DataFrame) -> DataFrame:
    """Successfully collected cash per payment month and payment method."""
    return (
        payments.where(F.col("payment_status") == "success")
        .withColumn("payment_month", month_start("payment_date"))
        .groupBy("payment_month", "payment_method")
        .agg(F.sum("amount_paid").alias("collected"), F.count(F.lit(1)).alias("payments"))
    )


def invoice_line_reconciliation(
    raw_invoices: DataFrame, line_items: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Invoices whose lines do not add up to the amount due, or have no lines."""
    lines = line_items.groupBy("invoice_id").agg(
        F.sum("balance_adjustment").alias("line_total"),
        F.count(F.lit(1)).alias("line_count"),
    )
    return (
        latest_invoices(raw_invoices)
        .join(lines, "invoice_id", "left")
        .where(
            F.col("line_total").isNull()
            | (F.abs(F.col("amount_due") - F.col("line_total")) > tolerance)
        )
        .select(
            "invoice_id", "amount_due", "line_total",
            F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
            (F.col("amount_due") - F.col("line_total")).alias("difference"),
        )
    )


def discount_usage(
    discounts: DataFrame, applied: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Redemptions, distinct subscriptions and applications in force per discount."""
    day = F.lit(as_date(as_of))
    in_force = (F.col("applied_date") <= day) & (
        F.col("expiry_date").isNull() | (F.col("expiry_date") > day)
    )
    usage = applied.groupBy("discount_id").agg(
        F.count(F.lit(1)).alias("redemptions"),
        F.count_distinct("subscription_id").alias("subscriptions"),
        F.count(F.when(in_force, F.lit(1))).alias("in_force"),
    )
    return discounts.select("discount_id", "discount_code").join(
        usage, "discount_id", "left"
    ).select(
        "discount_id", "discount_code",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("redemptions", "subscriptions", "in_force")],
    )


def discount_window_violations(
    applied: DataFrame, discounts: DataFrame, enriched: DataFrame
) -> DataFrame:
    """Applied codes used outside their validity window or on an uncovered plan or product."""
    d = discounts.select(
        "discount_id", "discount_code", "discount_valid_from", "discount_valid_to",
        F.col("product_id").alias("d_product_id"), F.col("plan_id").alias("d_plan_id"),
    )
    s = enriched.select(
        "subscription_id", F.col("plan_id").alias("s_plan_id"),
        F.col("product_id").alias("s_product_id"), F.lit(True).alias("s_known"),
    )
    reason = (
        F.when(F.col("applied_date") < F.col("discount_valid_from"), "before_valid_from")
        .when(F.col("applied_date") > F.col("discount_valid_to"), "after_valid_to")
        .when(
            F.col("s_known") & F.col("d_plan_id").isNotNull()
            & (F.col("d_plan_id") != F.col("s_plan_id")),
            "wrong_plan",
        )
        .when(
            F.col("s_known") & F.col("d_product_id").isNotNull()
            & (F.col("d_product_id") != F.col("s_product_id")),
            "wrong_product",
        )
    )
    return (
        applied.join(d, "discount_id", "inner")
        .join(s, "subscription_id", "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "subscription_discount_id", "subscription_id", "discount_id", "discount_code",
            "applied_date", "reason",
        )
    )


def invalid_subscription_periods(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions with no start date, or a stop date before the start."""
    stop = F.coalesce("cancel_date", "end_date")
    problem = F.when(F.col("start_date").isNull(), "no_start").when(
        stop < F.col("start_date"), "stop_before_start"
    )
    return (
        subscriptions.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select(
            "subscription_id", "customer_id", "start_date", "end_date", "cancel_date", "problem"
        )
    )


def unmatched_subscriptions(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Subscriptions whose plan_id is not in the plan catalog (NULL included)."""
    return subscriptions.join(
        plans.select("plan_id").distinct(), "plan_id", "left_anti"
    ).select("subscription_id", "customer_id", "plan_id", "status", "start_date")


def source_freshness(
    loads: dict[str, DataFrame],
    now: dt.datetime = DEFAULT_NOW,
    limits: LoadLimits = LoadLimits(),
    overrides: dict[str, LoadLimits | None] = EXEMPT,
) -> DataFrame:
    """Age of the latest load per raw table, graded pass / warn / error.

    ``loads`` maps table names to DataFrames with a ``loaded_at`` column.
    Only that column is read, and each table reduces to one row before the
    union.  An empty table grades as error.  ``limits`` hold for every table;
    ``overrides`` gives a table its own, or None to leave it out.
    """
    parts = [
        df.agg(F.max("loaded_at").alias("max_loaded_at")).select(
            F.lit(name).alias("table_name"), "max_loaded_at"
        )
        for name, df in loads.items() if overrides.get(name, limits) is not None
    ]
    latest = parts[0]
    for p in parts[1:]:
        latest = latest.unionByName(p)
    return grade_freshness(latest, now, limits, overrides)


def grade_freshness(
    latest: DataFrame,
    now: dt.datetime = DEFAULT_NOW,
    limits: LoadLimits = LoadLimits(),
    overrides: dict[str, LoadLimits | None] = EXEMPT,
) -> DataFrame:
    """Add age_seconds, rounded down, and status, by the exact age, to (table_name, max_loaded_at) rows."""
    warn, error = F.lit(limits.warn_seconds), F.lit(limits.error_seconds)
    for name, own in overrides.items():
        if own is not None:
            warn = F.when(F.col("table_name") == name, own.warn_seconds).otherwise(warn)
            error = F.when(F.col("table_name") == name, own.error_seconds).otherwise(error)
    exempt = [name for name, own in overrides.items() if own is None]
    latest = latest.where(~F.col("table_name").isin(exempt))
    micros = F.unix_micros(utc_timestamp(now)) - F.unix_micros(F.col("max_loaded_at"))
    age = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    return latest.select(
        "table_name",
        "max_loaded_at",
        age.alias("age_seconds"),
        F.when(F.col("max_loaded_at").isNull(), "error")
        .when(micros <= warn.cast("bigint") * 1_000_000, "pass")
        .when(micros <= error.cast("bigint") * 1_000_000, "warn")
        .otherwise("error")
        .alias("status"),
    )


def repeated_raw_rows(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Full raw rows delivered more than once, per table (NULL equals NULL)."""
    parts = []
    for name, df in raw_tables.items():
        first = df.columns[0]
        parts.append(
            df.groupBy(*df.columns)
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(
                F.lit(name).alias("table_name"),
                F.col(first).cast("bigint").alias("first_value"),
                "copies",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def current_customers(raw_customers: DataFrame) -> DataFrame:
    """Latest delivered version of each customer, staged column names."""
    return latest_rows(
        raw_customers.select(
            "customer_id", "customer_name", F.col("customer_email").alias("email"),
            F.col("customer_address").alias("address"), "payment_method", "loaded_at",
            F.col("loaded_at").alias("_version"),
        ).withColumnRenamed("loaded_at", "loaded_at_value").withColumnRenamed(
            "_version", "loaded_at"
        ),
        "customer_id",
        ["customer_name", "email", "address", "payment_method", "loaded_at_value"],
    ).withColumnRenamed("loaded_at_value", "loaded_at")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the raw tables registered as views).
# Latest versions are picked with row_number() windows here, not max_by.

_AS_OF_SQL = f"DATE '{DEFAULT_AS_OF.isoformat()}'"

_LATEST_INVOICES_CTE = """latest AS (
    SELECT invoice_id, subscription_id, invoice_date, total_due AS amount_due, invoice_status
    FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) AS rn
          FROM invoices)
    WHERE rn = 1
)"""

UNPAID_INVOICES_SQL = f"""WITH {_LATEST_INVOICES_CTE}
SELECT invoice_id, subscription_id, invoice_date, amount_due, invoice_status,
       CAST(date_diff('day', invoice_date, {_AS_OF_SQL}) AS INTEGER) AS days_outstanding
FROM latest l
WHERE amount_due > 0
  AND NOT EXISTS (SELECT 1 FROM payments p
                  WHERE p.invoice_id = l.invoice_id AND p.payment_status = 'success')"""

OVERCOLLECTED_INVOICES_SQL = f"""WITH {_LATEST_INVOICES_CTE},
c AS (SELECT invoice_id, sum(amount_paid) AS collected_amount FROM payments
      WHERE payment_status = 'success' GROUP BY invoice_id)
SELECT l.invoice_id, l.subscription_id, l.amount_due, c.collected_amount,
       c.collected_amount - l.amount_due AS excess
FROM latest l JOIN c ON c.invoice_id = l.invoice_id
WHERE c.collected_amount - l.amount_due > 0.005"""

PAYMENT_OUTCOMES_BY_MONTH_SQL = """SELECT CAST(date_trunc('month', payment_date) AS DATE) AS payment_month,
       payment_status, count(*) AS attempts, count(DISTINCT invoice_id) AS invoices,
       sum(amount_paid) AS amount
FROM payments GROUP BY 1, 2"""

COLLECTED_BY_PAYMENT_METHOD_SQL = """SELECT CAST(date_trunc('month', payment_date) AS DATE) AS payment_month,
       payment_method, sum(amount_paid) AS collected, count(*) AS payments
FROM payments WHERE payment_status = 'success' GROUP BY 1, 2"""

INVOICE_LINE_RECONCILIATION_SQL = f"""WITH {_LATEST_INVOICES_CTE},
lines AS (SELECT invoice_id, sum(amount) AS line_total, count(*) AS line_count
          FROM line_items GROUP BY invoice_id)
SELECT l.invoice_id, l.amount_due, lines.line_total, coalesce(lines.line_count, 0) AS line_count,
       l.amount_due - lines.line_total AS difference
FROM latest l LEFT JOIN lines ON lines.invoice_id = l.invoice_id
WHERE lines.line_total IS NULL OR abs(l.amount_due - lines.line_total) > 0.005"""

DISCOUNT_USAGE_SQL = f"""SELECT d.discount_id, d.discount_code,
       count(sd.sub_discount_id) AS redemptions,
       count(DISTINCT sd.subscription_id) AS subscriptions,
       count(*) FILTER (WHERE sd.applied_date <= {_AS_OF_SQL}
                        AND (sd.expiry_date IS NULL OR sd.expiry_date > {_AS_OF_SQL})) AS in_force
FROM discounts d LEFT JOIN subscription_discounts sd ON sd.discount_id = d.discount_id
GROUP BY d.discount_id, d.discount_code"""


def _discount_window_sql() -> str:
    from mrrkit.operators.ledgers import enriched_cte

    return f"""WITH {enriched_cte()}
SELECT * FROM (
    SELECT sd.sub_discount_id AS subscription_discount_id, sd.subscription_id, sd.discount_id,
           d.discount_code, sd.applied_date,
           CASE WHEN sd.applied_date < d.valid_from THEN 'before_valid_from'
                WHEN sd.applied_date > d.valid_to THEN 'after_valid_to'
                WHEN e.subscription_id IS NOT NULL AND d.plan_id IS NOT NULL
                     AND d.plan_id <> e.plan_id THEN 'wrong_plan'
                WHEN e.subscription_id IS NOT NULL AND d.product_id IS NOT NULL
                     AND d.product_id <> e.product_id THEN 'wrong_product'
           END AS reason
    FROM subscription_discounts sd
    JOIN discounts d ON d.discount_id = sd.discount_id
    LEFT JOIN enriched e ON e.subscription_id = sd.subscription_id
) WHERE reason IS NOT NULL"""


DISCOUNT_WINDOW_VIOLATIONS_SQL = _discount_window_sql()

INVALID_SUBSCRIPTION_PERIODS_SQL = """SELECT subscription_id, customer_id, start_date, end_date, cancel_date,
       CASE WHEN start_date IS NULL THEN 'no_start' ELSE 'stop_before_start' END AS problem
FROM subscriptions
WHERE start_date IS NULL OR coalesce(cancel_date, end_date) < start_date"""

UNMATCHED_SUBSCRIPTIONS_SQL = """SELECT subscription_id, customer_id, plan_id, status, start_date
FROM subscriptions s
WHERE NOT EXISTS (SELECT 1 FROM plans p WHERE p.plan_id = s.plan_id)"""

CURRENT_CUSTOMERS_SQL = """SELECT customer_id, customer_name, customer_email AS email,
       customer_address AS address, payment_method,
       CAST(loaded_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY loaded_at DESC) AS rn
      FROM customers)
WHERE rn = 1"""


def _repeated_rows_sql() -> str:
    from mrrkit.sources.schemas import RAW_SCHEMAS

    parts = []
    for name, schema in RAW_SCHEMAS.items():
        cols = ", ".join(schema.fieldNames())
        first = schema.fieldNames()[0]
        parts.append(
            f"SELECT '{name}' AS table_name, {first} AS first_value, count(*) AS copies "
            f"FROM {name} GROUP BY {cols} HAVING count(*) > 1"
        )
    return "\nUNION ALL\n".join(parts)


REPEATED_RAW_ROWS_SQL = _repeated_rows_sql()


def _freshness_sql() -> str:
    from mrrkit.sources.schemas import FRESHNESS_TABLES

    latest = "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, max(loaded_at) AS max_loaded_at FROM {t}"
        for t in FRESHNESS_TABLES
    )
    now = f"TIMESTAMPTZ '{DEFAULT_NOW.isoformat(sep=' ')}+00'"
    return f"""WITH latest AS ({latest}),
aged AS (SELECT table_name, max_loaded_at,
                epoch_us({now}) - epoch_us(max_loaded_at) AS micros
         FROM latest)
SELECT table_name, CAST(max_loaded_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS max_loaded_at,
       CAST(floor(micros / 1000000) AS BIGINT) AS age_seconds,
       CASE WHEN max_loaded_at IS NULL THEN 'error'
            WHEN micros <= {WARN_AFTER_SECONDS * 1_000_000} THEN 'pass'
            WHEN micros <= {ERROR_AFTER_SECONDS * 1_000_000} THEN 'warn'
            ELSE 'error' END AS status
FROM aged"""


SOURCE_FRESHNESS_SQL = _freshness_sql()
