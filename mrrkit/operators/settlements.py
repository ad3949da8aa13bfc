"""Settling customers' open invoices with what they overpaid on others.

A customer's overpaid amounts, laid end to end in order of invoice date, and the open
amounts laid beside them, show who pays for whom: money moves between the two invoices that
lie over the same stretch.  Places on that line come from monthly sums and the places
within a month, and the line is cut into stretches as long as the customer's average
amount, on which both sides are joined.  So a customer with very many invoices is worked
on by many tasks, and no invoice is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mrrkit.functions.periods import month_start
from mrrkit.operators.billing import latest_invoices
from mrrkit.operators.receivables import successful_payments

#: Amounts up to this are rounding.
LEAST_AMOUNT = 0.005


def _laid_out(amounts: DataFrame) -> DataFrame:
    """Add where each amount begins and ends on its customer's line of its side."""
    line = ["customer_id", "overpaid"]
    months = amounts.groupBy(*line, "month").agg(F.sum("amount").alias("in_month"))
    before = Window.partitionBy(*line).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    offsets = months.withColumn("offset", F.coalesce(F.sum("in_month").over(before), F.lit(0.0))).drop("in_month")
    within = Window.partitionBy(*line, "month").orderBy("invoice_date", "invoice_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        amounts.withColumn("within", F.sum("amount").over(within)).join(offsets, [*line, "month"])
        .withColumn("until", F.col("offset") + F.col("within")).withColumn("since", F.col("until") - F.col("amount"))
    )


def overpayment_settlements(raw_invoices: DataFrame, payments: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """One row per overpaid and open invoice of a customer between which money moves, oldest first on both sides.

    Each invoice counts in its latest version and each successful payment once.  Invoices of unknown
    subscriptions take no part.
    """
    paid = successful_payments(payments).groupBy("invoice_id").agg(F.sum("amount_paid").alias("paid"))
    balance = F.coalesce("paid", F.lit(0.0)) - F.col("amount_due")
    amounts = (
        latest_invoices(raw_invoices).select("invoice_id", "subscription_id", "invoice_date", "amount_due")
        .join(paid, "invoice_id", "left").withColumn("balance", balance).where(F.abs("balance") > LEAST_AMOUNT)
        .join(subscriptions.select("subscription_id", "customer_id"), "subscription_id")
        .select("customer_id", "invoice_id", "invoice_date", (F.col("balance") > 0).alias("overpaid"),
                F.abs("balance").alias("amount"),
                F.coalesce(month_start("invoice_date"), F.lit("0001-01-01").cast("date")).alias("month"))
    )
    # Only customers with both kinds of invoices have anything to settle.
    steps = amounts.groupBy("customer_id").agg(
        F.avg("amount").alias("step"), F.min("overpaid").alias("all_overpaid"), F.max("overpaid").alias("any_overpaid")
    ).where("any_overpaid AND NOT all_overpaid").select("customer_id", "step")
    cell = [F.floor(F.col(place) / F.col("step")) for place in ("since", "until")]
    cells = _laid_out(amounts.join(steps, "customer_id")).withColumn("cell", F.explode(F.sequence(*cell)))

    def side(overpaid: bool, name: str) -> DataFrame:
        return cells.where(F.col("overpaid") == overpaid).select(
            "customer_id", "cell", "step", F.col("invoice_id").alias(f"{name}_invoice_id"),
            F.col("since").alias(f"{name}_since"), F.col("until").alias(f"{name}_until"))

    first, last = F.greatest("from_since", "to_since"), F.least("from_until", "to_until")
    met = side(True, "from").join(side(False, "to").drop("step"), ["customer_id", "cell"])
    # Two invoices that share several stretches meet in the first one.
    return met.where((last - first > LEAST_AMOUNT) & (F.floor(first / F.col("step")) == F.col("cell"))).select(
        "from_invoice_id", "to_invoice_id", "customer_id", (last - first).alias("amount"))


OVERPAYMENT_SETTLEMENTS_SQL = f"""WITH latest AS (
    SELECT * FROM invoices QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1),
paid AS (
    SELECT invoice_id, sum(amount_paid) AS paid
    FROM (SELECT DISTINCT payment_id, invoice_id, amount_paid FROM payments WHERE payment_status = 'success') GROUP BY invoice_id),
amounts AS (
    SELECT s.customer_id, i.invoice_id, i.invoice_date, coalesce(paid, 0) - total_due AS balance
    FROM latest i JOIN subscriptions s USING (subscription_id) LEFT JOIN paid USING (invoice_id)
    WHERE abs(coalesce(paid, 0) - total_due) > {LEAST_AMOUNT}),
line AS (
    SELECT *, sum(abs(balance)) OVER (PARTITION BY customer_id, balance > 0 ORDER BY invoice_date, invoice_id) AS until FROM amounts),
settled AS (
    SELECT a.invoice_id AS from_invoice_id, b.invoice_id AS to_invoice_id, a.customer_id,
           least(a.until, b.until) - greatest(a.until - abs(a.balance), b.until - abs(b.balance)) AS amount
    FROM line a JOIN line b ON a.customer_id = b.customer_id AND a.balance > 0 AND b.balance < 0)
SELECT * FROM settled WHERE amount > {LEAST_AMOUNT}"""
