"""What customers were billed, have paid and still owe, and what is billed but not yet earned."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mrrkit.functions.periods import DEFAULT_AS_OF, as_date, month_start
from mrrkit.operators.billing import latest_invoices
from mrrkit.operators.calendars import fill_months

CENT_TOLERANCE = 0.005


def successful_payments(payments: DataFrame) -> DataFrame:
    """Successful payments, each payment_id once however often it was delivered."""
    return (
        payments.where(F.col("payment_status") == "success")
        .select("payment_id", "invoice_id", "payment_date", "amount_paid")
        .dropDuplicates(["payment_id"])
    )


def customer_account_statement(
    raw_invoices: DataFrame, payments: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Invoices and successful payments of each customer with the running balance owed.

    The balance is the sum of the days before plus a running sum within the
    day, so a customer with very many entries is spread over its days.
    """
    owners = subscriptions.select("subscription_id", "customer_id")
    bills = latest_invoices(raw_invoices).join(owners, "subscription_id").select(
        "customer_id", "invoice_id", "invoice_date", "amount_due")
    billed = bills.select(
        "customer_id", F.lit("invoice").alias("entry_type"), F.col("invoice_id").alias("entry_id"),
        "invoice_id", F.col("invoice_date").alias("entry_date"), F.col("amount_due").alias("amount"),
    )
    paid = successful_payments(payments).join(bills.select("invoice_id", "customer_id"), "invoice_id").select(
        "customer_id", F.lit("payment").alias("entry_type"), F.col("payment_id").alias("entry_id"),
        "invoice_id", F.col("payment_date").alias("entry_date"), (-F.col("amount_paid")).alias("amount"),
    )
    entries = billed.unionByName(paid)
    earlier = Window.partitionBy("customer_id").orderBy("entry_date").rowsBetween(
        Window.unboundedPreceding, -1)
    days = (
        entries.groupBy("customer_id", "entry_date").agg(F.sum("amount").alias("day_amount"))
        .select("customer_id", "entry_date",
                F.coalesce(F.sum("day_amount").over(earlier), F.lit(0.0)).alias("opening"))
    )
    within_day = Window.partitionBy("customer_id", "entry_date").orderBy(
        "entry_type", "entry_id").rowsBetween(Window.unboundedPreceding, 0)
    return entries.join(days, ["customer_id", "entry_date"]).select(
        "customer_id", "entry_type", "entry_id", "invoice_id", "entry_date", "amount",
        F.round(F.col("opening") + F.sum("amount").over(within_day), 2).alias("balance"),
    )


def receivables_by_month_end(
    raw_invoices: DataFrame, payments: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Open invoices and amounts at each month end, by the month of the invoice.

    An invoice gives a row only in months in which its open amount changes.
    The changes are summed per invoice month and then accumulated, so an
    invoice that stays unpaid for years is not repeated for every month end.
    """
    day_after = as_date(as_of) + dt.timedelta(days=1)
    last_month = F.lit((day_after.replace(day=1) - dt.timedelta(days=1)).replace(day=1))
    bills = latest_invoices(raw_invoices).select(
        "invoice_id", month_start("invoice_date").alias("invoice_month"), "amount_due")
    paid = (
        successful_payments(payments).where(F.col("payment_date").isNotNull())
        .groupBy("invoice_id", month_start("payment_date").alias("paid_month"))
        .agg(F.sum("amount_paid").alias("paid"))
        .join(bills.select("invoice_id", "invoice_month"), "invoice_id")
        .select("invoice_id", "invoice_month",
                F.greatest("paid_month", "invoice_month").alias("month"), (-F.col("paid")).alias("amount"))
    )
    changes = (
        bills.select("invoice_id", "invoice_month", F.col("invoice_month").alias("month"),
                     F.col("amount_due").alias("amount"))
        .unionByName(paid).where(F.col("month") <= last_month)
        .groupBy("invoice_id", "invoice_month", "month").agg(F.sum("amount").alias("amount"))
    )
    history = Window.partitionBy("invoice_id").orderBy("month")
    left = F.sum("amount").over(history.rowsBetween(Window.unboundedPreceding, 0))
    steps = (
        changes.withColumn("left", left)
        .withColumn("open_amount", F.when(F.col("left") > CENT_TOLERANCE, F.col("left")).otherwise(0.0))
        .withColumn("open_invoices", (F.col("open_amount") > 0).cast("bigint"))
        .select("invoice_month", "month", *[
            (F.col(c) - F.coalesce(F.lag(c).over(history), F.lit(0))).alias(c)
            for c in ("open_invoices", "open_amount")])
        .groupBy("invoice_month", "month")
        .agg(F.sum("open_invoices").alias("open_invoices"), F.sum("open_amount").alias("open_amount"))
    )
    so_far = Window.partitionBy("invoice_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    filled = fill_months(steps, ["invoice_month"], "month", ["open_invoices", "open_amount"], last_month)
    return filled.select(
        F.last_day("month").alias("month_end"), "invoice_month",
        F.sum("open_invoices").over(so_far).alias("open_invoices"),
        F.sum("open_amount").over(so_far).alias("open_amount"),
    ).where(F.col("open_invoices") > 0)


def failed_payment_recovery(payments: DataFrame) -> DataFrame:
    """Invoices whose first payment attempt failed, and what retries collected of them."""
    attempts = payments.dropDuplicates(["payment_id"])
    success = F.col("payment_status") == "success"
    invoices = attempts.groupBy("invoice_id").agg(
        F.min(F.struct("payment_date", "payment_id", "payment_status", "payment_method", "amount_paid")).alias("first"),
        F.sum(F.when(success, F.col("amount_paid"))).alias("recovered"),
        F.min(F.when(success, F.col("payment_date"))).alias("recovered_on"),
    ).where(F.col("first.payment_status") == "failed")
    return invoices.groupBy(
        month_start("first.payment_date").alias("failed_month"),
        F.col("first.payment_method").alias("payment_method"),
    ).agg(
        F.count(F.lit(1)).alias("failed_invoices"),
        F.sum("first.amount_paid").alias("failed_amount"),
        F.count("recovered_on").alias("recovered_invoices"),
        F.coalesce(F.sum("recovered"), F.lit(0.0)).alias("recovered_amount"),
        F.avg(F.datediff("recovered_on", "first.payment_date")).alias("mean_days"),
    )


def deferred_revenue_rollforward(
    raw_invoices: DataFrame, enriched: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Billed, earned and deferred revenue per product and month.

    Invoices are summed per product, month and billing type first; only those
    sums are spread over the twelve months in which yearly invoices are earned.
    """
    horizon = F.lit(as_date(as_of))
    plans = enriched.where(F.col("billing_type").isin("monthly", "yearly")).select(
        "subscription_id", "product_id", "billing_type")
    billed = (
        latest_invoices(raw_invoices).where(F.col("invoice_date") <= horizon)
        .join(plans, "subscription_id")
        .groupBy("product_id", "billing_type", month_start("invoice_date").alias("month"))
        .agg(F.sum("amount_due").alias("billed"))
    )
    terms = F.when(F.col("billing_type") == "yearly", F.lit(12)).otherwise(F.lit(1))
    spread = billed.withColumn("terms", terms).select(
        "product_id", "month", "billed", "terms", F.explode(F.sequence(F.lit(0), F.col("terms") - 1)).alias("n"))
    months = (
        spread.select(
            "product_id", F.add_months("month", F.col("n")).alias("month"),
            F.when(F.col("n") == 0, F.col("billed")).otherwise(0.0).alias("billed"),
            (F.col("billed") / F.col("terms")).alias("earned"),
        )
        .where(F.col("month") <= horizon)
        .groupBy("product_id", "month").agg(F.sum("billed").alias("billed"), F.sum("earned").alias("earned"))
    )
    filled = fill_months(months, ["product_id"], "month", ["billed", "earned"], month_start(horizon))
    so_far = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(F.col("billed") - F.col("earned")).over(so_far)
    in_order = Window.partitionBy("product_id").orderBy("month")
    return (
        filled.withColumn("closing", closing)
        .withColumn("closing_deferred", F.when(F.abs("closing") < CENT_TOLERANCE, 0.0).otherwise(F.col("closing")))
        .select("product_id", "month",
                F.lag("closing_deferred", 1, 0.0).over(in_order).alias("opening_deferred"),
                "billed", "earned", "closing_deferred")
    )


_LATEST_SQL = """latest AS (
    SELECT * FROM invoices QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1),
paid AS (SELECT DISTINCT payment_id, invoice_id, payment_date, amount_paid
         FROM payments WHERE payment_status = 'success')"""

CUSTOMER_ACCOUNT_STATEMENT_SQL = f"""WITH {_LATEST_SQL},
entries AS (
    SELECT s.customer_id, 'invoice' AS entry_type, i.invoice_id AS entry_id, i.invoice_id,
           i.invoice_date AS entry_date, i.total_due AS amount
    FROM latest i JOIN subscriptions s USING (subscription_id)
    UNION ALL
    SELECT s.customer_id, 'payment', p.payment_id, p.invoice_id, p.payment_date, -p.amount_paid
    FROM paid p JOIN latest i USING (invoice_id) JOIN subscriptions s USING (subscription_id))
SELECT *, round(sum(amount) OVER (PARTITION BY customer_id ORDER BY entry_date, entry_type, entry_id), 2) AS balance
FROM entries"""

RECEIVABLES_BY_MONTH_END_SQL = f"""WITH {_LATEST_SQL},
ends AS (SELECT last_day(CAST(m AS DATE)) AS month_end
         FROM generate_series(DATE '2015-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) t(m)),
still AS (
    SELECT e.month_end, i.invoice_id, i.invoice_date, any_value(i.total_due) - coalesce(sum(p.amount_paid), 0) AS due
    FROM ends e JOIN latest i ON i.invoice_date <= e.month_end
    LEFT JOIN paid p ON p.invoice_id = i.invoice_id AND p.payment_date <= e.month_end
    GROUP BY ALL)
SELECT month_end, CAST(date_trunc('month', invoice_date) AS DATE) AS invoice_month,
       count(*) AS open_invoices, sum(due) AS open_amount
FROM still WHERE due > 0.005 GROUP BY ALL"""

FAILED_PAYMENT_RECOVERY_SQL = """WITH p AS (SELECT DISTINCT ON (payment_id) * FROM payments),
f AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY payment_date, payment_id) = 1),
r AS (SELECT invoice_id, sum(amount_paid) AS amount, min(payment_date) AS paid_on
      FROM p WHERE payment_status = 'success' GROUP BY invoice_id)
SELECT CAST(date_trunc('month', f.payment_date) AS DATE), f.payment_method, count(*), sum(f.amount_paid),
       count(r.paid_on), coalesce(sum(r.amount), 0), avg(r.paid_on - f.payment_date)
FROM f LEFT JOIN r USING (invoice_id) WHERE f.payment_status = 'failed' GROUP BY 1, 2"""

DEFERRED_REVENUE_ROLLFORWARD_SQL = f"""WITH {_LATEST_SQL},
bills AS (
    SELECT p.product_id, CAST(date_trunc('month', i.invoice_date) AS DATE) AS billed_in, i.total_due,
           CASE p.recurring WHEN 'yearly' THEN 12 ELSE 1 END AS terms
    FROM latest i JOIN subscriptions s USING (subscription_id) JOIN plans p ON p.plan_id = s.plan_id
    WHERE p.recurring IN ('monthly', 'yearly') AND i.invoice_date <= DATE '2026-12-31'),
months AS (
    SELECT product_id, CAST(unnest(generate_series(min(billed_in), DATE '2026-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
    FROM bills GROUP BY product_id),
sums AS (
    SELECT m.product_id, m.month,
           coalesce(sum(total_due) FILTER (billed_in = month), 0) AS billed,
           coalesce(sum(total_due / terms) FILTER (date_diff('month', billed_in, month) < terms), 0) AS earned,
           sum(total_due * (1 - least(terms, date_diff('month', billed_in, month) + 1) / terms)) AS closing,
           coalesce(sum(total_due * (1 - least(terms, date_diff('month', billed_in, month)) / terms))
                    FILTER (billed_in < month), 0) AS opening
    FROM months m JOIN bills b ON b.product_id = m.product_id AND b.billed_in <= m.month GROUP BY ALL)
SELECT product_id, month, CASE WHEN abs(opening) < 0.005 THEN 0 ELSE opening END, billed, earned,
       CASE WHEN abs(closing) < 0.005 THEN 0 ELSE closing END
FROM sums"""
