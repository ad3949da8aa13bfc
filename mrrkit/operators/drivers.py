"""Why net MRR changed from one month to the next: number of subscriptions, mix of plans, revenue of each.

Net MRR is the sum over plans of ``subscriptions x share of the plan x revenue of each``.  A change of
such a product is split without choosing an order: each factor's change is multiplied by the mean of
the others over both months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrkit.functions.periods import month_sequence
from mrrkit.operators.ledgers import billed_tail, spine_ctes

#: Effects smaller than this are rounding.
LEAST_EFFECT = 0.005


def _both(before: Column, now: Column) -> tuple[Column, Column]:
    """Two months' ratio, where one month without it takes the other's."""
    return F.coalesce(before, now, F.lit(0.0)), F.coalesce(now, before, F.lit(0.0))


def mrr_change_drivers(billed_months: DataFrame) -> DataFrame:
    """One row per month after the first: opening and closing net MRR and the three effects between them."""
    cells = (
        billed_months.groupBy("billing_month", "plan_id", "subscription_id")
        .agg(F.sum("net_monthly_amount").alias("amount"))
        .groupBy("billing_month", "plan_id")
        .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("v"))
    )
    # Each cell counts for its own month and, as the month before, for the next one.
    sides = cells.select("plan_id", F.explode(F.array(
        F.struct(F.col("billing_month").alias("month"), F.lit(0).alias("n0"), F.lit(0.0).alias("v0"),
                 F.col("n").alias("n1"), F.col("v").alias("v1")),
        F.struct(F.add_months("billing_month", 1).alias("month"), F.col("n").alias("n0"), F.col("v").alias("v0"),
                 F.lit(0).alias("n1"), F.lit(0.0).alias("v1")),
    )).alias("side")).select("plan_id", "side.*")
    plans = sides.groupBy("month", "plan_id").agg(*[F.sum(c).alias(c) for c in ("n0", "v0", "n1", "v1")])
    all_plans = plans.groupBy("month").agg(F.sum("n0").alias("all0"), F.sum("n1").alias("all1"))
    share0, share1 = _both(*[F.try_divide(f"n{i}", f"all{i}") for i in (0, 1)])
    each0, each1 = _both(*[F.try_divide(f"v{i}", f"n{i}") for i in (0, 1)])
    n0, n1, all0, all1 = map(F.col, ("n0", "n1", "all0", "all1"))
    effects = {
        "volume_effect": (all1 - all0) * (share0 + share1) / 2 * (each0 + each1) / 2,
        "mix_effect": (all0 + all1) / 2 * (share1 - share0) * (each0 + each1) / 2,
        "price_effect": (n0 + n1) / 2 * (each1 - each0),
    }
    months = plans.join(all_plans, "month").groupBy("month").agg(
        F.sum("v0").alias("opening_net_mrr"), *[F.sum(e).alias(name) for name, e in effects.items()],
        F.sum("v1").alias("closing_net_mrr"))
    span = cells.agg(F.min("billing_month").alias("first"), F.max("billing_month").alias("last"))
    calendar = span.select(F.explode(month_sequence(F.add_months("first", 1), F.col("last"))).alias("month"))
    return calendar.join(months, "month", "left").select(
        F.col("month").alias("billing_month"),
        F.coalesce("opening_net_mrr", F.lit(0.0)).alias("opening_net_mrr"),
        *[F.when(F.abs(name) >= LEAST_EFFECT, F.col(name)).otherwise(0.0).alias(name) for name in effects],
        F.coalesce("closing_net_mrr", F.lit(0.0)).alias("closing_net_mrr"),
    )


MRR_CHANGE_DRIVERS_SQL = f"""WITH {spine_ctes()},
{billed_tail()},
cells AS (
    SELECT billing_month, plan_id, count(DISTINCT subscription_id) AS n, coalesce(sum(net_monthly_amount), 0) AS v
    FROM billed GROUP BY ALL),
months AS (
    SELECT billing_month AS m FROM calendar
    WHERE billing_month BETWEEN (SELECT min(billing_month) FROM cells) AND (SELECT max(billing_month) FROM cells)),
grid AS (
    SELECT m, p.plan_id, coalesce(n, 0) AS n, coalesce(v, 0) AS v, sum(coalesce(n, 0)) OVER (PARTITION BY m) AS total
    FROM months CROSS JOIN (SELECT DISTINCT plan_id FROM cells) p
    LEFT JOIN cells c ON c.billing_month = m AND c.plan_id = p.plan_id),
ratios AS (SELECT *, v / nullif(n, 0) AS p, n / nullif(total, 0) AS s FROM grid),
pairs AS (
    SELECT b.m, a.v AS v0, b.v AS v1, a.n AS n0, b.n AS n1, a.total AS t0, b.total AS t1,
           coalesce(a.p, b.p, 0) AS p0, coalesce(b.p, a.p, 0) AS p1, coalesce(a.s, b.s, 0) AS s0, coalesce(b.s, a.s, 0) AS s1
    FROM ratios a JOIN ratios b ON a.plan_id = b.plan_id AND b.m = a.m + INTERVAL 1 MONTH),
effects AS (
    SELECT m, sum(v0) AS opening, sum((t1 - t0) * (s0 + s1) / 2 * (p0 + p1) / 2) AS volume,
           sum((t0 + t1) / 2 * (s1 - s0) * (p0 + p1) / 2) AS mix, sum((n0 + n1) / 2 * (p1 - p0)) AS price, sum(v1) AS closing
    FROM pairs GROUP BY m)
SELECT m AS billing_month, opening, if(abs(volume) < {LEAST_EFFECT}, 0, volume), if(abs(mix) < {LEAST_EFFECT}, 0, mix),
       if(abs(price) < {LEAST_EFFECT}, 0, price), closing FROM effects"""
