"""Approximate statistics for dashboards over the full history.

Both are one-pass aggregates with small mergeable sketches (HyperLogLog++
and Greenwald-Khanna summaries), so their partial phase runs map-side and
the shuffle carries one sketch per group and map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.functions.periods import month_start

QUANTILES = (0.5, 0.9, 0.99)


def approx_payment_percentiles(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of successful payment amounts per payment month.

    ``accuracy`` bounds the rank error at ``n / accuracy`` within a month of
    ``n`` payments; the default keeps it far inside one percent of ``n``.
    The count is exact.
    """
    q = F.percentile_approx("amount_paid", list(QUANTILES), accuracy)
    return (
        payments.where(F.col("payment_status") == "success")
        .groupBy(month_start("payment_date").alias("payment_month"))
        .agg(F.count(F.lit(1)).alias("payments"), q.alias("q"))
        .select(
            "payment_month", "payments",
            F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
        )
    )
