"""Twelve-month MRR forecast per product from the monthly history.

Each (product, measure) series up to ``as_of``, or its last ``window`` months, gets an ordinary least-squares line, fitted in closed form from
five grouped sums (n, sum x, sum y, sum xy, sum x^2).  The fit is a single
aggregation per product, so it runs on executors however long the history
is, and the forecast rows come from exploding the horizon on each product's
fitted row.  Forecasts are floored at 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.functions.periods import DEFAULT_AS_OF, as_date, month_start

MEASURES = ("gross_mrr", "net_mrr", "collected_mrr")
DEFAULT_HORIZON = 12


def product_history(billed: DataFrame, collected: DataFrame) -> DataFrame:
    """Gross, net and collected MRR per product and month (NULL as 0)."""
    b = billed.select(
        "product_id", "billing_month",
        F.col("gross_monthly_amount").alias("gross_mrr"),
        F.col("net_monthly_amount").alias("net_mrr"),
    )
    c = collected.select(
        "product_id", "billing_month", F.col("collected_monthly_amount").alias("collected_mrr")
    )
    return (
        b.unionByName(c, allowMissingColumns=True)
        .groupBy("product_id", "billing_month")
        .agg(*[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in MEASURES])
    )


def mrr_forecast(
    history: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    window: int | None = None,
    horizon: int = DEFAULT_HORIZON,
) -> DataFrame:
    """Linear-trend forecast of each measure per product for ``horizon`` months."""
    last = month_start(F.lit(as_date(as_of)))
    # Months are counted from as_of back, so the line needs no first month.
    recent = history.where(F.col("billing_month") <= last)
    if window is not None:
        recent = recent.where(F.col("billing_month") > F.add_months(last, -window))
    recent = recent.withColumn("x", F.months_between("billing_month", last).cast("double"))
    sums = [F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum(F.col("x") ** 2).alias("sxx")]
    for m in MEASURES:
        sums += [F.sum(m).alias(f"sy_{m}"), F.sum(F.col("x") * F.col(m)).alias(f"sxy_{m}")]
    fits = recent.groupBy("product_id").agg(*sums)
    denom = F.col("n") * F.col("sxx") - F.col("sx") ** 2
    for m in MEASURES:
        slope = F.when(
            denom != 0, (F.col("n") * F.col(f"sxy_{m}") - F.col("sx") * F.col(f"sy_{m}")) / denom
        ).otherwise(F.lit(0.0))
        fits = fits.withColumn(f"b_{m}", slope).withColumn(
            f"a_{m}", (F.col(f"sy_{m}") - F.col(f"b_{m}") * F.col("sx")) / F.col("n")
        )
    ahead = fits.select(
        "product_id", "n", *[f"a_{m}" for m in MEASURES], *[f"b_{m}" for m in MEASURES],
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead"),
    )
    xf = F.col("months_ahead")
    return ahead.select(
        "product_id",
        F.add_months(last, F.col("months_ahead")).alias("forecast_month"),
        "months_ahead",
        *[
            F.greatest(F.lit(0.0), F.col(f"a_{m}") + F.col(f"b_{m}") * xf).alias(m)
            for m in MEASURES
        ],
        F.col("n").alias("history_months"),
    )
