"""Subscription enrichment, the monthly spine and the two monthly ledgers.

Data flow::

    subscriptions + plans -> enrich_subscriptions -> month_spine
    month_spine + invoices                        -> billed_ledger
    payments -> collected_per_invoice -> paid_invoices
    month_spine + paid_invoices                   -> collected_ledger

Cost is dominated by the spine (subscriptions x live months) and its join to
invoices.  Plans are a small catalog that Spark broadcasts on its own size
estimate, so subscriptions are never shuffled for enrichment.  The invoice
match is a two-key equi-join on (subscription_id, lookup_month) rather than a
join on the subscription alone followed by a filter over every month and
invoice pair.  Successful payments are summed per invoice before any join, so
retried and replayed payments cannot multiply ledger rows.  Functions that take
``parts`` deal their large tables over so many partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.functions.amounts import strict_monthly
from mrrkit.functions.periods import (
    DEFAULT_AS_OF,
    SUBSCRIPTION_YEAR,
    YEARLY_MATCH_MODES,
    as_date,
    lookup_month,
    month_sequence,
    month_start,
    stop_date,
)
from mrrkit.operators.joins import left_match
from mrrkit.operators.partitions import deal

ENRICHED_COLUMNS = [
    "customer_id", "subscription_id", "plan_id", "start_date", "end_date", "cancel_date",
    "status", "product_id", "plan_price", "plan_name", "billing_type",
]
SPINE_COLUMNS = [
    "subscription_id", "customer_id", "plan_id", "product_id", "plan_name", "plan_price",
    "billing_type", "start_date", "end_date", "cancel_date", "status", "billing_month",
]
LEDGER_KEY_COLUMNS = [
    "subscription_id", "customer_id", "plan_id", "product_id", "plan_name", "billing_type",
    "billing_month", "status", "invoice_id", "invoice_status",
]
BILLED_COLUMNS = LEDGER_KEY_COLUMNS + ["gross_monthly_amount", "net_monthly_amount"]
COLLECTED_COLUMNS = LEDGER_KEY_COLUMNS + ["collected_monthly_amount"]
MONTH_COLUMNS = [
    "subscription_id", "customer_id", "plan_id", "product_id", "plan_name", "billing_type", "billing_month",
]
PAID_INVOICE_COLUMNS = [
    "invoice_id", "subscription_id", "invoice_date", "invoice_status", "collected_amount",
    "invoice_month",
]


def enrich_subscriptions(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Inner join of staged subscriptions with staged plans on plan_id.

    Subscriptions whose plan is unknown drop out here, silently, as in the
    reports built on top (``unmatched_subscriptions`` lists them).
    """
    s = subscriptions.select(
        "customer_id", "subscription_id", "plan_id", "start_date", "end_date", "cancel_date",
        "status",
    )
    p = plans.select("plan_id", "product_id", "plan_price", "plan_name", "billing_type")
    return s.join(p, "plan_id", "inner").select(*ENRICHED_COLUMNS)


def month_spine(enriched: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """One row per subscription and calendar month from its start month to its stop month.

    Both ends are inclusive.  The stop is the first non-NULL of cancel_date,
    end_date and ``as_of``; a NULL start or a stop month before the start
    month gives no rows.  Status is ignored.
    """
    months = month_sequence(month_start("start_date"), month_start(stop_date(as_of)))
    return enriched.select(
        *[c for c in SPINE_COLUMNS if c != "billing_month"],
        F.explode(months).alias("billing_month"),
    )


def _invoices_by_month(invoices: DataFrame) -> DataFrame:
    return invoices.select(
        "subscription_id",
        month_start("invoice_date").alias("lookup_month"),
        "invoice_id",
        "invoice_status",
        "amount_due",
    )


def keyed_spine(spine: DataFrame, yearly_match: str = SUBSCRIPTION_YEAR) -> DataFrame:
    """The spine with the invoice month each row is matched to (``lookup_month``)."""
    return spine.withColumn("lookup_month", lookup_month(yearly_match))


def _match_to_spine(
    spine: DataFrame, matches: DataFrame, yearly_match: str, parts: int | None
) -> DataFrame:
    return left_match(keyed_spine(spine, yearly_match), matches, ["subscription_id", "lookup_month"], parts)


def billed_ledger(
    enriched: DataFrame,
    invoices: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    yearly_match: str = SUBSCRIPTION_YEAR,
) -> DataFrame:
    """Monthly ledger with list-price (gross) and invoiced (net) monthly amounts.

    Each spine row is matched to the invoices of its subscription dated in
    its lookup month; every matching invoice row gives one ledger row (so two
    invoices in a month double that month's gross), and a month without one
    keeps a row with NULL invoice columns.  Invoice status is not filtered.
    """
    return billed_from_spine(month_spine(enriched, as_of), invoices, yearly_match)


def match_invoices(
    spine: DataFrame, invoices: DataFrame, yearly_match: str = SUBSCRIPTION_YEAR, parts: int | None = None
) -> DataFrame:
    """Spine rows with their matching staged invoices (left join on subscription and month).

    Monthly plans match invoices dated in the billing month, yearly plans the
    invoice month chosen by ``yearly_match``, other billing types nothing.
    Every matching invoice row gives one output row; invoice status is not
    filtered.
    """
    return _match_to_spine(spine, _invoices_by_month(invoices), yearly_match, parts)


def match_payments(
    spine: DataFrame, paid: DataFrame, yearly_match: str = SUBSCRIPTION_YEAR, parts: int | None = None
) -> DataFrame:
    """Spine rows with their matching paid invoices (``paid_invoices`` rows), same rule."""
    keyed = paid.select(
        "subscription_id",
        F.col("invoice_month").alias("lookup_month"),
        "invoice_id",
        "invoice_status",
        "collected_amount",
    )
    return _match_to_spine(spine, keyed, yearly_match, parts)


def billed_from_spine(
    spine: DataFrame, invoices: DataFrame, yearly_match: str = SUBSCRIPTION_YEAR, parts: int | None = None
) -> DataFrame:
    """The billed ledger over a given (possibly pre-filtered) spine."""
    ledger = match_invoices(spine, invoices, yearly_match, parts)
    return ledger.select(
        *LEDGER_KEY_COLUMNS,
        strict_monthly("plan_price").alias("gross_monthly_amount"),
        strict_monthly("amount_due").alias("net_monthly_amount"),
    )


def billed_months(
    spine: DataFrame, invoices: DataFrame, yearly_match: str = SUBSCRIPTION_YEAR, parts: int | None = None
) -> DataFrame:
    """The billed ledger with the invoices of one month summed: one row per spine row.

    Reports only add up the ledger, so the invoices are summed per
    subscription and month before the join.  The list price counts once per
    matching invoice, as in the ledger.  The spine is built and shuffled once,
    and a key has one row on the invoice side, however often it was invoiced.
    ``ledger_rows`` is the number of ledger rows that a row stands for.
    """
    keys = ["subscription_id", "lookup_month"]
    totals = deal(_invoices_by_month(invoices), parts, *keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("matches"), F.sum("amount_due").alias("amount_due"))
    months = deal(keyed_spine(spine, yearly_match), parts, *keys).join(totals, keys, "left")
    return months.select(
        *MONTH_COLUMNS,
        (strict_monthly("plan_price") * F.coalesce("matches", F.lit(1))).alias("gross_monthly_amount"),
        strict_monthly("amount_due").alias("net_monthly_amount"),
        F.coalesce("matches", F.lit(1)).alias("ledger_rows"),
    )


def collected_months(
    spine: DataFrame, invoices: DataFrame, payments: DataFrame, yearly_match: str = SUBSCRIPTION_YEAR,
    parts: int | None = None,
) -> DataFrame:
    """The collected ledger with the payments of one month summed: one row per spine row."""
    keys = ["subscription_id", "lookup_month"]
    paid = _paid(payments, invoices, parts).withColumnRenamed("invoice_month", "lookup_month")
    totals = deal(paid, parts, *keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("matches"), F.sum("collected_amount").alias("collected_amount"))
    months = deal(keyed_spine(spine, yearly_match), parts, *keys).join(totals, keys, "left")
    return months.select(
        *MONTH_COLUMNS, strict_monthly("collected_amount").alias("collected_monthly_amount"),
        F.coalesce("matches", F.lit(1)).alias("ledger_rows"))


def collected_per_invoice(payments: DataFrame) -> DataFrame:
    """Sum of successful payment amounts per invoice.

    Only the exact status ``success`` counts.  Retries and replayed rows each
    add; the total is not capped at the amount due.  Partial aggregation
    before the shuffle keeps a hot invoice from landing in one task.
    """
    return (
        payments.where(F.col("payment_status") == "success")
        .groupBy("invoice_id")
        .agg(F.sum("amount_paid").alias("collected_amount"))
    )


def paid_invoices(collected: DataFrame, invoices: DataFrame) -> DataFrame:
    """Invoices with successful payments: one row per matching invoice row."""
    inv = invoices.select("invoice_id", "subscription_id", "invoice_date", "invoice_status")
    return collected.join(inv, "invoice_id", "inner").select(
        "invoice_id", "subscription_id", "invoice_date", "invoice_status", "collected_amount",
        month_start("invoice_date").alias("invoice_month"),
    )


def _paid(payments: DataFrame, invoices: DataFrame, parts: int | None) -> DataFrame:
    return paid_invoices(
        collected_per_invoice(deal(payments, parts, "invoice_id")), deal(invoices, parts, "invoice_id"))


def collected_ledger(
    enriched: DataFrame,
    invoices: DataFrame,
    payments: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    yearly_match: str = SUBSCRIPTION_YEAR,
) -> DataFrame:
    """Monthly ledger with the successfully collected amount of the matching invoice.

    Matching works as in the billed ledger but against paid invoices only;
    cash belongs to the invoice's month, whatever the payment date.
    """
    return collected_from_spine(month_spine(enriched, as_of), invoices, payments, yearly_match)


def collected_from_spine(
    spine: DataFrame,
    invoices: DataFrame,
    payments: DataFrame,
    yearly_match: str = SUBSCRIPTION_YEAR,
    parts: int | None = None,
) -> DataFrame:
    """The collected ledger over a given (possibly pre-filtered) spine."""
    ledger = match_payments(spine, _paid(payments, invoices, parts), yearly_match, parts)
    return ledger.select(
        *LEDGER_KEY_COLUMNS,
        strict_monthly("collected_amount").alias("collected_monthly_amount"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the raw tables registered as views).
# Written in a different shape from the Spark plans above: the spine is a
# range join against a month calendar, and the invoice match is one join
# condition ORing the monthly and the yearly rule.


def _lit_date(value: dt.date | str) -> str:
    return f"DATE '{as_date(value).isoformat()}'"


def enriched_cte() -> str:
    return """enriched AS (
    SELECT s.customer_id, s.subscription_id, s.plan_id, s.start_date, s.end_date,
           s.cancel_date, s.status, p.product_id, p.plan_price, p.plan_name,
           p.recurring AS billing_type
    FROM subscriptions s JOIN plans p ON s.plan_id = p.plan_id
)"""


def spine_ctes(as_of: dt.date | str = DEFAULT_AS_OF) -> str:
    """CTEs ``enriched``, ``calendar`` and ``spine``."""
    return f"""{enriched_cte()},
bounds AS (
    SELECT CAST(date_trunc('month', start_date) AS DATE) AS first_month,
           CAST(date_trunc('month', coalesce(cancel_date, end_date, {_lit_date(as_of)})) AS DATE)
               AS last_month,
           *
    FROM enriched
),
calendar AS (
    SELECT CAST(m AS DATE) AS billing_month
    FROM (SELECT unnest(generate_series(
              CAST((SELECT min(first_month) FROM bounds) AS TIMESTAMP),
              CAST((SELECT max(last_month) FROM bounds) AS TIMESTAMP),
              INTERVAL 1 MONTH)) AS m)
),
spine AS (
    SELECT b.subscription_id, b.customer_id, b.plan_id, b.product_id, b.plan_name,
           b.plan_price, b.billing_type, b.start_date, b.end_date, b.cancel_date, b.status,
           c.billing_month, b.first_month
    FROM bounds b JOIN calendar c
      ON c.billing_month >= b.first_month AND c.billing_month <= b.last_month
)"""


def _anchor_sql(yearly_match: str) -> str:
    if yearly_match == SUBSCRIPTION_YEAR:
        return (
            "CAST(s.first_month + to_months(CAST(12 * (date_diff('month', s.first_month, "
            "s.billing_month) // 12) AS INTEGER)) AS DATE)"
        )
    return "s.billing_month"


def billed_tail(yearly_match: str = SUBSCRIPTION_YEAR, invoices_table: str = "invoices") -> str:
    """CTEs ``inv`` and ``billed``, to follow :func:`spine_ctes`."""
    if yearly_match not in YEARLY_MATCH_MODES:
        raise ValueError(yearly_match)
    return f"""inv AS (
    SELECT invoice_id, subscription_id, total_due AS amount_due, invoice_status,
           CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month
    FROM {invoices_table}
),
billed AS (
    SELECT s.subscription_id, s.customer_id, s.plan_id, s.product_id, s.plan_name,
           s.billing_type, s.billing_month, s.status, i.invoice_id, i.invoice_status,
           CASE WHEN s.billing_type = 'yearly' THEN s.plan_price / 12
                WHEN s.billing_type = 'monthly' THEN s.plan_price END AS gross_monthly_amount,
           CASE WHEN s.billing_type = 'yearly' THEN i.amount_due / 12
                WHEN s.billing_type = 'monthly' THEN i.amount_due END AS net_monthly_amount
    FROM spine s LEFT JOIN inv i
      ON s.subscription_id = i.subscription_id
     AND ((s.billing_type = 'monthly' AND i.invoice_month = s.billing_month)
       OR (s.billing_type = 'yearly' AND i.invoice_month = {_anchor_sql(yearly_match)}))
)"""


def collected_tail(
    yearly_match: str = SUBSCRIPTION_YEAR,
    payments_table: str = "payments",
    invoices_table: str = "invoices",
) -> str:
    """CTEs ``per_invoice``, ``paid`` and ``collected``, to follow :func:`spine_ctes`."""
    if yearly_match not in YEARLY_MATCH_MODES:
        raise ValueError(yearly_match)
    return f"""per_invoice AS (
    SELECT invoice_id, sum(amount_paid) AS collected_amount
    FROM {payments_table} WHERE payment_status = 'success' GROUP BY invoice_id
),
paid AS (
    SELECT c.invoice_id, i.subscription_id, i.invoice_date, i.invoice_status,
           c.collected_amount, CAST(date_trunc('month', i.invoice_date) AS DATE) AS invoice_month
    FROM per_invoice c JOIN {invoices_table} i ON c.invoice_id = i.invoice_id
),
collected AS (
    SELECT s.subscription_id, s.customer_id, s.plan_id, s.product_id, s.plan_name,
           s.billing_type, s.billing_month, s.status, p.invoice_id, p.invoice_status,
           CASE WHEN s.billing_type = 'yearly' THEN p.collected_amount / 12
                WHEN s.billing_type = 'monthly' THEN p.collected_amount END
               AS collected_monthly_amount
    FROM spine s LEFT JOIN paid p
      ON s.subscription_id = p.subscription_id
     AND ((s.billing_type = 'monthly' AND p.invoice_month = s.billing_month)
       OR (s.billing_type = 'yearly' AND p.invoice_month = {_anchor_sql(yearly_match)}))
)"""


def billed_ledger_ctes(
    as_of: dt.date | str = DEFAULT_AS_OF, yearly_match: str = SUBSCRIPTION_YEAR
) -> str:
    return f"{spine_ctes(as_of)},\n{billed_tail(yearly_match)}"


def collected_ledger_ctes(
    as_of: dt.date | str = DEFAULT_AS_OF, yearly_match: str = SUBSCRIPTION_YEAR
) -> str:
    return f"{spine_ctes(as_of)},\n{collected_tail(yearly_match)}"


def ledger_ctes(
    as_of: dt.date | str = DEFAULT_AS_OF, yearly_match: str = SUBSCRIPTION_YEAR
) -> str:
    """CTEs for both ledgers over one spine: ``billed`` and ``collected``."""
    return f"{spine_ctes(as_of)},\n{billed_tail(yearly_match)},\n{collected_tail(yearly_match)}"


ENRICH_SUBSCRIPTIONS_SQL = f"WITH {enriched_cte()} SELECT * FROM enriched"

MONTH_SPINE_SQL = f"""WITH {spine_ctes()}
SELECT {', '.join(SPINE_COLUMNS)} FROM spine"""

BILLED_LEDGER_SQL = f"""WITH {billed_ledger_ctes()}
SELECT * FROM billed"""

COLLECTED_PER_INVOICE_SQL = """SELECT invoice_id, sum(amount_paid) AS collected_amount
FROM payments WHERE payment_status = 'success' GROUP BY invoice_id"""

PAID_INVOICES_SQL = """WITH per_invoice AS (
    SELECT invoice_id, sum(amount_paid) AS collected_amount
    FROM payments WHERE payment_status = 'success' GROUP BY invoice_id
)
SELECT c.invoice_id, i.subscription_id, i.invoice_date, i.invoice_status, c.collected_amount,
       CAST(date_trunc('month', i.invoice_date) AS DATE) AS invoice_month
FROM per_invoice c JOIN invoices i ON c.invoice_id = i.invoice_id"""

COLLECTED_LEDGER_SQL = f"""WITH {collected_ledger_ctes()}
SELECT * FROM collected"""
