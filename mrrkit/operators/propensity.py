"""Churn propensity: the likelihood that a live subscription is cancelled soon.

Features are computed *as of a date* from what was known then: tenure,
monthly price and billing type, product and tier, whether the subscription
continued an earlier one, the customer's number of earlier and of other live
subscriptions, the share of its invoices that were past due, of its payment
attempts that failed and of its invoiced amount that was paid, the months
since its last invoice, and the customer's payment method.  All features come from
joins and grouped aggregates; invoices and payments are reduced to one row
per subscription before they meet the subscriptions.

Training uses a snapshot ``horizon`` months before ``as_of``: subscriptions
live then are labelled 1 if they were cancelled within the following
``horizon`` months.  A logistic regression (Spark MLlib, distributed) is
fitted on that snapshot and scores the subscriptions live at ``as_of``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.functions.amounts import lenient_monthly
from mrrkit.functions.periods import DEFAULT_AS_OF, as_date
from mrrkit.operators.cleaning import latest_rows
from mrrkit.operators.restatements import loaded_by
from mrrkit.operators.staging import stage
from mrrkit.sources.sinks import cut_lineage

DEFAULT_HORIZON_MONTHS = 6
NUMERIC_FEATURES = [
    "tenure_months", "monthly_price", "is_yearly", "continued", "earlier_subscriptions",
    "invoices_so_far", "past_due_share", "failed_payment_share", "months_since_invoice",
    "live_siblings", "paid_ratio",
]
CATEGORICAL_FEATURES = ["product_key", "tier", "customer_method"]


def live_at(enriched: DataFrame, day: dt.date) -> DataFrame:
    """Subscriptions started by ``day`` whose stop (cancel or end) is after it or unknown."""
    d = F.lit(day)
    stop = F.coalesce("cancel_date", "end_date")
    return enriched.where((F.col("start_date") <= d) & (stop.isNull() | (stop > d)))


def known_by(raw: DataFrame, table: str, day: dt.date) -> DataFrame:
    """Staged rows as loaded by the end of ``day``; of rows delivered again, the latest by then."""
    midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    return stage(latest_rows(loaded_by(raw, midnight)), table)


def features_at(
    enriched: DataFrame,
    invoices: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    day: dt.date,
) -> DataFrame:
    """One feature row per subscription live at ``day``, from what was dated and loaded by then.

    Invoices, payments and customers are raw tables.  Subscriptions are stored in
    their present state only, so they are judged by their dates.
    """
    d = F.lit(day)
    live = live_at(enriched, day)

    continued = (
        enriched.where(F.col("end_date").isNotNull() & (F.col("end_date") <= d))
        .select("customer_id", F.col("end_date").alias("start_date"))
        .distinct()
        .withColumn("continued", F.lit(1.0))
    )
    earlier = (
        enriched.where(F.col("start_date") <= d)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("customer_subscriptions"))
    )
    inv = known_by(invoices, "invoices", day).where(F.col("invoice_date") <= d)
    per_sub_invoices = inv.groupBy("subscription_id").agg(
        F.count(F.lit(1)).alias("invoices_so_far"),
        F.avg(F.when(F.col("invoice_status") == "past_due", 1.0).otherwise(0.0)).alias(
            "past_due_share"
        ),
        F.max("invoice_date").alias("last_invoice"),
        F.sum("amount_due").alias("due_so_far"),
    )
    siblings = live.groupBy("customer_id").agg(
        (F.count(F.lit(1)) - 1).cast("double").alias("live_siblings")
    )
    per_invoice = (
        known_by(payments, "payments", day).where(F.col("payment_date") <= d)
        .groupBy("invoice_id")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("payment_status") == "failed").alias("failed"),
            F.sum(F.when(F.col("payment_status") == "success", F.col("amount_paid"))).alias("paid"),
        )
    )
    per_sub_payments = (
        inv.select("invoice_id", "subscription_id")
        .join(per_invoice, "invoice_id")
        .groupBy("subscription_id")
        .agg((F.sum("failed") / F.sum("attempts")).alias("failed_payment_share"), F.sum("paid").alias("paid_so_far"))
    )
    method = known_by(customers, "customers", day).select(
        "customer_id", F.col("payment_method").alias("customer_method")
    )
    return (
        live.join(continued, ["customer_id", "start_date"], "left")
        .join(earlier, "customer_id", "left")
        .join(per_sub_invoices, "subscription_id", "left")
        .join(per_sub_payments, "subscription_id", "left")
        .join(siblings, "customer_id", "left")
        .join(method, "customer_id", "left")
        .select(
            "subscription_id", "customer_id", "plan_id", "product_id", "status", "cancel_date",
            F.months_between(d, "start_date").alias("tenure_months"),
            lenient_monthly("plan_price").alias("monthly_price"),
            F.when(F.col("billing_type") == "yearly", 1.0).otherwise(0.0).alias("is_yearly"),
            F.coalesce("continued", F.lit(0.0)).alias("continued"),
            (F.coalesce("customer_subscriptions", F.lit(1)) - 1).cast("double").alias(
                "earlier_subscriptions"
            ),
            F.coalesce("invoices_so_far", F.lit(0)).cast("double").alias("invoices_so_far"),
            F.coalesce("past_due_share", F.lit(0.0)).alias("past_due_share"),
            F.coalesce("failed_payment_share", F.lit(0.0)).alias("failed_payment_share"),
            F.coalesce(F.months_between(d, "last_invoice"), F.months_between(d, "start_date"))
            .alias("months_since_invoice"),
            F.coalesce("live_siblings", F.lit(0.0)).alias("live_siblings"),
            F.when(F.col("due_so_far") > 0,
                   F.coalesce("paid_so_far", F.lit(0.0)) / F.col("due_so_far"))
            .otherwise(F.lit(1.0)).alias("paid_ratio"),
            F.coalesce(F.col("product_id").cast("string"), F.lit("none")).alias("product_key"),
            F.coalesce("plan_name", F.lit("none")).alias("tier"),
            F.coalesce("customer_method", F.lit("none")).alias("customer_method"),
        )
    )


def label_cancellations(features: DataFrame, day: dt.date, horizon_months: int) -> DataFrame:
    """Label 1 when the subscription was cancelled within ``horizon_months`` after ``day``."""
    end = F.add_months(F.lit(day), horizon_months)
    churned = (
        (F.col("status") == "cancelled")
        & (F.col("cancel_date") > F.lit(day))
        & (F.col("cancel_date") <= end)
    )
    return features.withColumn("label", F.when(churned, 1.0).otherwise(0.0))


def churn_pipeline() -> Pipeline:
    indexer = StringIndexer(
        inputCols=CATEGORICAL_FEATURES, outputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
        outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=NUMERIC_FEATURES + [f"{c}_vec" for c in CATEGORICAL_FEATURES],
        outputCol="features",
    )
    model = LogisticRegression(maxIter=50, regParam=0.01, standardization=True)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def train_churn_model(training: DataFrame) -> PipelineModel:
    return churn_pipeline().fit(training)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Probability of cancellation per subscription from a fitted model."""
    scored = model.transform(features)
    from pyspark.ml.functions import vector_to_array

    return scored.select(
        "subscription_id", "customer_id", "product_id", "plan_id",
        F.round("tenure_months", 2).alias("tenure_months"),
        vector_to_array("probability")[1].alias("churn_probability"),
    )


def churn_propensity(
    enriched: DataFrame,
    invoices: DataFrame,
    payments: DataFrame,
    customers: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    horizon_months: int = DEFAULT_HORIZON_MONTHS,
) -> DataFrame:
    """Train on the snapshot ``horizon_months`` before ``as_of``; score live subscriptions."""
    as_of = as_date(as_of)
    train_day = _months_before(as_of, horizon_months)
    training = label_cancellations(
        features_at(enriched, invoices, payments, customers, train_day), train_day,
        horizon_months,
    )
    # Each pass of the fit reads the stored rows instead of joining anew.
    model = train_churn_model(cut_lineage(training))
    return score(model, features_at(enriched, invoices, payments, customers, as_of))


def _months_before(day: dt.date, months: int) -> dt.date:
    total = day.year * 12 + (day.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    import calendar

    return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))
