"""Whether discounts keep customers: twelve-month retention against like subscriptions without one.

Discounts are given more often on some plans and in some seasons, which also differ in how long
customers stay.  So each discounted subscription is held against its peers: those of the same plan
that started in the same quarter and never had a discount.  Peers are counted per plan and quarter before the
join, so no subscription meets another.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.functions.periods import DEFAULT_AS_OF, as_date
from mrrkit.operators.ledgers import enriched_cte

MONTHS = 12


def discount_effect_on_retention(
    enriched: DataFrame, applied: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, months: int = MONTHS
) -> DataFrame:
    """One row per discount: share of its subscriptions kept for ``months``, that of their peers, and the difference.

    A subscription is lost if it was cancelled before that time was over.  Only discounts applied by the start
    count for a subscription, each once; one with any discount is nobody's peer.  Discounted subscriptions without peers
    are left out.
    """
    due = F.add_months("start_date", months)
    lost = (F.col("status") == "cancelled") & (F.coalesce("cancel_date", "end_date") < due)
    judged = enriched.where(due <= F.lit(as_date(as_of))).select(
        "subscription_id", "plan_id", "start_date", F.trunc("start_date", "quarter").alias("quarter"),
        F.when(lost, 0.0).otherwise(1.0).alias("kept"))
    peers = (
        judged.join(applied.select("subscription_id").distinct(), "subscription_id", "left_anti")
        .groupBy("plan_id", "quarter").agg(F.avg("kept").alias("peer_kept"))
    )
    given = applied.select("subscription_id", "discount_id", "applied_date")
    discounted = (
        judged.join(given, "subscription_id").where(F.col("applied_date") <= F.col("start_date"))
        .select("discount_id", "subscription_id", "plan_id", "quarter", "kept").distinct()
    )
    return discounted.join(peers, ["plan_id", "quarter"]).groupBy("discount_id").agg(
        F.count(F.lit(1)).alias("subscriptions"), F.avg("kept").alias("kept_share"),
        F.avg("peer_kept").alias("peer_kept_share"),
    ).withColumn("effect", F.round(F.col("kept_share") - F.col("peer_kept_share"), 6))


DISCOUNT_EFFECT_ON_RETENTION_SQL = f"""WITH {enriched_cte()},
judged AS (
    SELECT subscription_id, plan_id, start_date, date_trunc('quarter', start_date) AS quarter,
           CASE WHEN status = 'cancelled' AND coalesce(cancel_date, end_date) < start_date + INTERVAL 12 MONTH THEN 0 ELSE 1 END AS kept
    FROM enriched WHERE start_date + INTERVAL 12 MONTH <= DATE '{DEFAULT_AS_OF}'),
pairs AS (
    SELECT DISTINCT d.discount_id, j.subscription_id, j.kept, (
        SELECT avg(p.kept) FROM judged p WHERE p.plan_id = j.plan_id AND p.quarter = j.quarter
          AND p.subscription_id NOT IN (SELECT subscription_id FROM subscription_discounts WHERE subscription_id IS NOT NULL)
    ) AS peer_kept
    FROM judged j JOIN subscription_discounts d ON d.subscription_id = j.subscription_id AND d.applied_date <= j.start_date)
SELECT discount_id, count(*) AS subscriptions, avg(kept) AS kept_share, avg(peer_kept) AS peer_kept_share,
       round(avg(kept) - avg(peer_kept), 6) AS effect
FROM pairs WHERE peer_kept IS NOT NULL GROUP BY discount_id"""
