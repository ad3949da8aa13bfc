"""Net and collected MRR as they were known on every past day.

A report restates closed months when invoices or payments land late.  Each loaded row
adds a fixed amount to the cells of its subscription from the day it is loaded on, so the
value known on a day is a running sum of what had been loaded by then.  One pass gives all
days; no report is computed twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mrrkit.functions.amounts import strict_monthly
from mrrkit.functions.periods import SUBSCRIPTION_YEAR, as_date, month_start
from mrrkit.operators.ledgers import _anchor_sql, keyed_spine, spine_ctes
from mrrkit.operators.reports import DIMS
from mrrkit.operators.restatements import RELATIVE_TOLERANCE, differ

MEASURES = ["net_mrr", "collected_mrr"]


def utc_day(instant: str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(instant)) / 86_400).cast("int"))


def loaded_amounts(raw_invoices: DataFrame, raw_payments: DataFrame) -> DataFrame:
    """What each day's loads add to a subscription's invoiced and collected amounts, by invoice month.

    A payment counts once for each delivered version of its invoice, from the day on which both are loaded.
    Rows without a load time were never known.
    """
    versions = raw_invoices.where("loaded_at IS NOT NULL").groupBy(
        "invoice_id", "subscription_id", month_start("invoice_date").alias("lookup_month"),
        utc_day("loaded_at").alias("day"),
    ).agg(F.sum("total_due").alias("amount_due"), F.count(F.lit(1)).alias("versions"))
    paid = (
        raw_payments.where("payment_status = 'success' AND loaded_at IS NOT NULL")
        .groupBy("invoice_id", utc_day("loaded_at").alias("paid_day"))
        .agg(F.sum("amount_paid").alias("amount_paid"))
    )
    collected = versions.join(paid, "invoice_id").select(
        "subscription_id", "lookup_month", F.greatest("day", "paid_day").alias("day"),
        (F.col("amount_paid") * F.col("versions")).alias("collected_amount"),
    )
    billed = versions.select("subscription_id", "lookup_month", "day", "amount_due")
    return (
        billed.unionByName(collected, allowMissingColumns=True)
        .groupBy("subscription_id", "lookup_month", "day")
        .agg(F.sum("amount_due").alias("amount_due"), F.sum("collected_amount").alias("collected_amount"))
    )


def reported_mrr_history(
    spine: DataFrame, raw_invoices: DataFrame, raw_payments: DataFrame, yearly_match: str = SUBSCRIPTION_YEAR
) -> DataFrame:
    """One row per report cell and longest run of days on which both reports showed the same value.

    ``known_to`` is NULL while a value still stands.  Days before a cell's first value have no row.
    """
    loads = loaded_amounts(raw_invoices, raw_payments)
    cells = (
        keyed_spine(spine, yearly_match).join(loads, ["subscription_id", "lookup_month"])
        .groupBy(*DIMS, "day")
        .agg(F.sum(strict_monthly("amount_due")).alias("net_mrr"),
             F.sum(strict_monthly("collected_amount")).alias("collected_mrr"))
    )
    # A window holds one row for each day on which its cell was touched.
    days = Window.partitionBy(*DIMS).orderBy("day")
    by_then = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = cells.select(*DIMS, "day", *[F.sum(m).over(by_then).alias(m) for m in MEASURES])
    net_differs, collected_differs = (differ(F.lag(m).over(days), F.col(m)) for m in MEASURES)
    return (
        known.withColumn("changed", net_differs | collected_differs).where("changed")
        .select(*DIMS, F.col("day").alias("known_from"), F.date_sub(F.lead("day").over(days), 1).alias("known_to"),
                *MEASURES)
    )


def known_on(history: DataFrame, day: dt.date | str) -> DataFrame:
    """Both reports as they were known at the end of ``day`` (UTC); cells without any value are left out."""
    at = F.lit(as_date(day))
    lasting = F.col("known_to").isNull() | (F.col("known_to") >= at)
    return history.where((F.col("known_from") <= at) & lasting).select(*DIMS, *MEASURES)


# Reference SQL (DuckDB dialect): for each day that touches a cell, sums over all rows loaded by then.
REPORTED_MRR_HISTORY_SQL = f"""WITH {spine_ctes()},
matched AS (
    SELECT s.billing_month, s.plan_id, i.invoice_id, CAST(i.loaded_at AT TIME ZONE 'UTC' AS DATE) AS day,
           i.total_due, if(s.billing_type = 'yearly', 12, 1) AS months
    FROM spine s JOIN invoices i ON s.subscription_id = i.subscription_id
     AND date_trunc('month', i.invoice_date) = CASE s.billing_type
         WHEN 'monthly' THEN s.billing_month WHEN 'yearly' THEN {_anchor_sql(SUBSCRIPTION_YEAR)} END),
paid AS (
    SELECT m.billing_month, m.plan_id, m.day, CAST(p.loaded_at AT TIME ZONE 'UTC' AS DATE) AS paid_day,
           p.amount_paid, m.months
    FROM matched m JOIN payments p ON m.invoice_id = p.invoice_id AND p.payment_status = 'success'),
days AS (
    SELECT billing_month, plan_id, day FROM matched UNION SELECT billing_month, plan_id, paid_day FROM paid),
net AS (
    SELECT d.billing_month, d.plan_id, d.day, sum(total_due / months) AS v
    FROM days d JOIN matched m ON m.billing_month = d.billing_month AND m.plan_id = d.plan_id AND m.day <= d.day
    GROUP BY ALL),
collected AS (
    SELECT d.billing_month, d.plan_id, d.day, sum(amount_paid / months) AS v
    FROM days d JOIN paid p ON p.billing_month = d.billing_month AND p.plan_id = d.plan_id
     AND p.day <= d.day AND p.paid_day <= d.day
    GROUP BY ALL),
known AS (
    SELECT d.*, n.v AS net_mrr, c.v AS collected_mrr,
           lag(n.v) OVER w AS net_before, lag(c.v) OVER w AS collected_before
    FROM days d LEFT JOIN net n USING (billing_month, plan_id, day)
    LEFT JOIN collected c USING (billing_month, plan_id, day)
    WINDOW w AS (PARTITION BY d.billing_month, d.plan_id ORDER BY d.day)),
changed AS (
    SELECT * FROM known
    WHERE (net_mrr IS NULL) <> (net_before IS NULL) OR (collected_mrr IS NULL) <> (collected_before IS NULL)
       OR abs(net_mrr - net_before) > {RELATIVE_TOLERANCE} * greatest(abs(net_mrr), abs(net_before))
       OR abs(collected_mrr - collected_before)
          > {RELATIVE_TOLERANCE} * greatest(abs(collected_mrr), abs(collected_before)))
SELECT c.billing_month, p.product_id, c.plan_id, p.plan_name, p.recurring AS billing_type, c.day AS known_from,
       lead(c.day) OVER (PARTITION BY c.billing_month, c.plan_id ORDER BY c.day) - 1 AS known_to,
       c.net_mrr, c.collected_mrr
FROM changed c JOIN plans p ON c.plan_id = p.plan_id"""
