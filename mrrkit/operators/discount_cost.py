"""What discount codes cost: MRR given up per code and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mrrkit.functions.amounts import strict_monthly
from mrrkit.functions.periods import SUBSCRIPTION_YEAR, month_start
from mrrkit.operators.billing import latest_invoices
from mrrkit.operators.ledgers import billed_tail, keyed_spine, spine_ctes


def discount_cost_by_code(
    spine: DataFrame,
    raw_invoices: DataFrame,
    line_items: DataFrame,
    applied: DataFrame,
    discounts: DataFrame,
    yearly_match: str = SUBSCRIPTION_YEAR,
) -> DataFrame:
    """Discount lines of each live month, split equally over the codes in force when it was invoiced.

    Only discounted invoices take part: they are found first, and the month
    spine is joined to them alone.
    """
    given = (
        line_items.where(F.col("line_type") == "discount")
        .groupBy("invoice_id").agg((-F.sum("balance_adjustment")).alias("given_up"))
    )
    bills = latest_invoices(raw_invoices).join(given, "invoice_id").select(
        "invoice_id", "subscription_id", month_start("invoice_date").alias("lookup_month"), "given_up")
    codes = applied.select("subscription_id", "discount_id", "applied_date", "expiry_date")
    in_force = (month_start("applied_date") <= F.col("lookup_month")) & (
        F.col("expiry_date").isNull() | (F.col("expiry_date") >= F.col("lookup_month")))
    credited = bills.join(codes, "subscription_id").where(in_force).select("invoice_id", "discount_id").distinct()
    shares = bills.join(credited, "invoice_id", "left").withColumn(
        "share", F.col("given_up") / F.count(F.lit(1)).over(Window.partitionBy("invoice_id")))
    costs = (
        keyed_spine(spine, yearly_match).join(shares, ["subscription_id", "lookup_month"])
        .groupBy("billing_month", "discount_id", "subscription_id")
        .agg(F.sum(strict_monthly("share")).alias("share"))
        .groupBy("billing_month", "discount_id")
        .agg(F.count(F.lit(1)).alias("subscriptions"), F.sum("share").alias("mrr_given_up"))
    )
    return costs.join(discounts.select("discount_id", "discount_code"), "discount_id", "left").select(
        "billing_month", "discount_id", "discount_code", "subscriptions", "mrr_given_up")


DISCOUNT_COST_BY_CODE_SQL = f"""WITH latest AS (
    SELECT * FROM invoices QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1),
{spine_ctes()},
{billed_tail(invoices_table="latest")},
given AS (SELECT invoice_id, -sum(amount) AS amount FROM line_items WHERE line_type = 'discount' GROUP BY invoice_id),
codes AS (
    SELECT DISTINCT i.invoice_id, d.discount_id
    FROM latest i JOIN subscription_discounts d USING (subscription_id)
    WHERE date_trunc('month', d.applied_date) <= date_trunc('month', i.invoice_date)
      AND (d.expiry_date IS NULL OR d.expiry_date >= date_trunc('month', i.invoice_date))),
shares AS (
    SELECT b.billing_month, b.subscription_id, c.discount_id,
           g.amount / CASE b.billing_type WHEN 'yearly' THEN 12 ELSE 1 END
             / greatest(1, (SELECT count(*) FROM codes n WHERE n.invoice_id = b.invoice_id)) AS share
    FROM billed b JOIN given g USING (invoice_id) LEFT JOIN codes c ON c.invoice_id = b.invoice_id)
SELECT billing_month, s.discount_id, d.discount_code, count(DISTINCT subscription_id), sum(share)
FROM shares s LEFT JOIN discounts d ON d.discount_id = s.discount_id GROUP BY ALL"""
