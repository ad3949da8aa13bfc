"""Standard SaaS growth metrics derived from the MRR reports.

* quick ratio: how much recurring revenue is added for every unit lost,
  (new + expansion) / (churned + contraction), per month;
* gross revenue retention: the share of a year-ago customer base's MRR that
  is kept, counting no customer for more than it paid then (expansion is
  ignored, unlike net revenue retention);
* ARR: annual recurring revenue per customer and product at ``as_of``,
  twelve times the gross MRR of the ``as_of`` month.

All three are grouped aggregates or an equi-join on (customer, month) over
already aggregated inputs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.amounts import strict_monthly
from mrrkit.functions.periods import DEFAULT_AS_OF, as_date, month_start


def saas_quick_ratio(movements_report: DataFrame) -> DataFrame:
    """(new + expansion) / (churned + contraction) per month; NULL when nothing was lost."""
    totals = movements_report.where(F.col("billing_month").isNotNull()).groupBy(
        "billing_month"
    ).agg(
        F.sum(F.col("new_mrr") + F.col("expansion_mrr")).alias("gained_mrr"),
        F.sum(F.col("churned_mrr") + F.col("contraction_mrr")).alias("lost_mrr"),
    )
    return totals.withColumn(
        "quick_ratio",
        F.when(F.col("lost_mrr") != 0, F.col("gained_mrr") / F.col("lost_mrr")),
    )


def gross_revenue_retention(
    customer_month: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Twelve-month gross revenue retention per month, each customer capped at its base."""
    cm = customer_month.select(
        "customer_id", "billing_month", F.coalesce("gross_mrr", F.lit(0.0)).alias("g")
    )
    base = cm.where(F.col("g") > 0).select(
        "customer_id",
        F.add_months("billing_month", 12).alias("billing_month"),
        F.col("g").alias("base_g"),
    )
    later = cm.select("customer_id", "billing_month", F.col("g").alias("now_g"))
    kept = F.least(F.coalesce("now_g", F.lit(0.0)), F.col("base_g"))
    return (
        base.join(later, ["customer_id", "billing_month"], "left")
        .where(F.col("billing_month") <= month_start(F.lit(as_date(as_of))))
        .groupBy("billing_month")
        .agg(
            F.count(F.lit(1)).alias("base_customers"),
            F.sum("base_g").alias("base_gross"),
            F.sum(kept).alias("retained_gross"),
        )
        .withColumn("grr", F.col("retained_gross") / F.col("base_gross"))
    )


def priced_months(spine: DataFrame) -> DataFrame:
    """The month spine with each subscription's monthly list price, whatever was invoiced."""
    return spine.withColumn("gross_monthly_amount", strict_monthly("plan_price"))


def customer_reactivations(spine: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Returns of customers after at least one month without a live subscription.

    Months are summed per customer first, so a customer with very many
    subscriptions still is one row a month.
    """
    months = (
        priced_months(spine).where(F.col("billing_month") <= month_start(F.lit(as_date(as_of))))
        .groupBy("customer_id", "billing_month")
        .agg(F.coalesce(F.sum("gross_monthly_amount"), F.lit(0.0)).alias("mrr_after"))
    )
    before = Window.partitionBy("customer_id").orderBy("billing_month")
    away = F.months_between("billing_month", "last_month").cast("int") - 1
    return (
        months.withColumn("last_month", F.lag("billing_month").over(before))
        .withColumn("mrr_before", F.lag("mrr_after").over(before))
        .where(away > 0)
        .select("customer_id", F.col("billing_month").alias("return_month"), "last_month",
                away.alias("months_away"), "mrr_before", "mrr_after")
    )


def subscription_survival(enriched: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Kaplan-Meier curve per plan: the share not yet cancelled after each number of months.

    Subscriptions are counted per plan and tenure first; the running figures
    are taken over those counts.
    """
    horizon = F.lit(as_date(as_of))
    left = F.coalesce("cancel_date", "end_date")
    until = month_start(F.least(left, horizon))
    counts = (
        enriched.where(F.col("start_date") <= horizon)
        .select("plan_id",
                F.months_between(until, month_start("start_date")).cast("int").alias("tenure_months"),
                F.coalesce((F.col("status") == "cancelled") & (left <= horizon), F.lit(False)).alias("lost"))
        .where(F.col("tenure_months") >= 0)
        .groupBy("plan_id", "tenure_months")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("lost").alias("lost"))
    )
    tenures = Window.partitionBy("plan_id").orderBy("tenure_months")
    at_risk = F.sum("n").over(tenures.rowsBetween(0, Window.unboundedFollowing))
    kept = 1 - F.col("lost") / F.col("at_risk")
    return (
        counts.withColumn("at_risk", at_risk).where(F.col("lost") > 0)
        .select("plan_id", "tenure_months", "at_risk", "lost",
                F.product(kept).over(tenures.rowsBetween(Window.unboundedPreceding, 0)).alias("survival"))
    )


def arr_snapshot(priced: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """ARR per customer and product: twelve times the gross MRR of the ``as_of`` month."""
    month = month_start(F.lit(as_date(as_of)))
    return (
        priced.where(F.col("billing_month") == month)
        .groupBy("customer_id", "product_id")
        .agg(F.sum("gross_monthly_amount").alias("gross_mrr"))
        .where(F.col("gross_mrr").isNotNull())
        .select(
            "customer_id", "product_id", "gross_mrr", (F.col("gross_mrr") * 12).alias("arr"),
        )
    )


FLAT_TOLERANCE = 1e-9


def customer_arr_bridge(
    priced: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, months_back: int = 12
) -> DataFrame:
    """Each customer's ARR ``months_back`` months before ``as_of`` and at ``as_of``.

    ARR is twelve times the customer's gross MRR of the month (0 when it has
    none).  movement is 'new' (from 0), 'churned' (to 0), 'expansion',
    'contraction' or 'flat' (equal within a relative 1e-9).  Customers with
    no ARR at either end are left out.  One pass over the two months of the
    priced spine, grouped by customer.
    """
    to_month = month_start(F.lit(as_date(as_of)))
    from_month = F.add_months(to_month, -months_back)
    both = priced.where(
        (F.col("billing_month") == to_month) | (F.col("billing_month") == from_month)
    )
    per_customer = both.groupBy("customer_id").agg(
        F.sum(F.when(F.col("billing_month") == from_month, F.col("gross_monthly_amount")))
        .alias("mrr_from"),
        F.sum(F.when(F.col("billing_month") == to_month, F.col("gross_monthly_amount")))
        .alias("mrr_to"),
    )
    a = F.coalesce(F.col("mrr_from"), F.lit(0.0)) * 12
    b = F.coalesce(F.col("mrr_to"), F.lit(0.0)) * 12
    framed = per_customer.select("customer_id", a.alias("arr_from"), b.alias("arr_to"))
    frm, to = F.col("arr_from"), F.col("arr_to")
    flat = F.abs(to - frm) <= F.lit(FLAT_TOLERANCE) * F.greatest(F.abs(frm), F.abs(to))
    movement = (
        F.when((frm == 0) & (to > 0), "new")
        .when((frm > 0) & (to == 0), "churned")
        .when(flat, "flat")
        .when(to > frm, "expansion")
        .otherwise("contraction")
    )
    return framed.where((frm > 0) | (to > 0)).select(
        "customer_id", "arr_from", "arr_to", (to - frm).alias("arr_change"),
        movement.alias("movement"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the raw tables registered as views).


def _quick_ratio_sql() -> str:
    from mrrkit.operators.ledgers import enriched_cte
    from mrrkit.operators.movements import movement_ctes, mrr_movements_cte

    return f"""WITH {enriched_cte()},
{movement_ctes()},
{mrr_movements_cte()}
SELECT billing_month, sum(new_mrr + expansion_mrr) AS gained_mrr,
       sum(churned_mrr + contraction_mrr) AS lost_mrr,
       CASE WHEN sum(churned_mrr + contraction_mrr) <> 0
            THEN sum(new_mrr + expansion_mrr) / sum(churned_mrr + contraction_mrr) END
           AS quick_ratio
FROM movements WHERE billing_month IS NOT NULL GROUP BY billing_month"""


def _grr_sql() -> str:
    from mrrkit.operators.ledgers import ledger_ctes

    last = DEFAULT_AS_OF.replace(day=1).isoformat()
    return f"""WITH {ledger_ctes()},
g AS (SELECT customer_id, billing_month, coalesce(sum(gross_monthly_amount), 0) AS g
      FROM billed GROUP BY customer_id, billing_month),
base AS (SELECT customer_id, CAST(billing_month + INTERVAL 12 MONTH AS DATE) AS billing_month, g
         FROM g WHERE g > 0)
SELECT base.billing_month, count(*) AS base_customers, sum(base.g) AS base_gross,
       sum(least(coalesce(later.g, 0), base.g)) AS retained_gross,
       sum(least(coalesce(later.g, 0), base.g)) / sum(base.g) AS grr
FROM base LEFT JOIN g later
  ON later.customer_id = base.customer_id AND later.billing_month = base.billing_month
WHERE base.billing_month <= DATE '{last}'
GROUP BY base.billing_month"""


PRICED_CTE = """priced AS (
    SELECT *, CASE WHEN billing_type = 'yearly' THEN plan_price / 12
                   WHEN billing_type = 'monthly' THEN plan_price END AS gross_monthly_amount
    FROM spine
)"""


def _arr_sql() -> str:
    from mrrkit.operators.ledgers import spine_ctes

    last = DEFAULT_AS_OF.replace(day=1).isoformat()
    return f"""WITH {spine_ctes()},
{PRICED_CTE}
SELECT customer_id, product_id, sum(gross_monthly_amount) AS gross_mrr,
       sum(gross_monthly_amount) * 12 AS arr
FROM priced WHERE billing_month = DATE '{last}'
GROUP BY customer_id, product_id
HAVING sum(gross_monthly_amount) IS NOT NULL"""


def _arr_bridge_sql() -> str:
    from mrrkit.operators.ledgers import spine_ctes

    to_month = DEFAULT_AS_OF.replace(day=1)
    from_month = to_month.replace(year=to_month.year - 1)
    return f"""WITH {spine_ctes()},
{PRICED_CTE},
ends AS (
    SELECT customer_id,
           coalesce(sum(gross_monthly_amount) FILTER (WHERE billing_month = DATE '{from_month}'), 0)
               * 12 AS arr_from,
           coalesce(sum(gross_monthly_amount) FILTER (WHERE billing_month = DATE '{to_month}'), 0)
               * 12 AS arr_to
    FROM priced
    WHERE billing_month IN (DATE '{from_month}', DATE '{to_month}')
    GROUP BY customer_id
)
SELECT customer_id, arr_from, arr_to, arr_to - arr_from AS arr_change,
       CASE WHEN arr_from = 0 AND arr_to > 0 THEN 'new'
            WHEN arr_from > 0 AND arr_to = 0 THEN 'churned'
            WHEN abs(arr_to - arr_from) <= {FLAT_TOLERANCE} * greatest(abs(arr_from), abs(arr_to))
                THEN 'flat'
            WHEN arr_to > arr_from THEN 'expansion'
            ELSE 'contraction' END AS movement
FROM ends WHERE arr_from > 0 OR arr_to > 0"""


def _reactivations_sql() -> str:
    from mrrkit.operators.ledgers import spine_ctes

    return f"""WITH {spine_ctes()},
{PRICED_CTE},
live AS (SELECT customer_id, billing_month, coalesce(sum(gross_monthly_amount), 0) AS mrr
         FROM priced WHERE billing_month <= DATE '{DEFAULT_AS_OF.isoformat()}'
         GROUP BY customer_id, billing_month),
back AS (SELECT r.customer_id, r.billing_month AS return_month, r.mrr AS mrr_after,
                (SELECT max(e.billing_month) FROM live e
                 WHERE e.customer_id = r.customer_id AND e.billing_month < r.billing_month) AS last_month
         FROM live r)
SELECT b.customer_id, b.return_month, b.last_month,
       CAST(date_diff('month', b.last_month, b.return_month) - 1 AS INTEGER) AS months_away,
       e.mrr AS mrr_before, b.mrr_after
FROM back b JOIN live e ON e.customer_id = b.customer_id AND e.billing_month = b.last_month
WHERE date_diff('month', b.last_month, b.return_month) > 1"""


SAAS_QUICK_RATIO_SQL = _quick_ratio_sql()
CUSTOMER_ARR_BRIDGE_SQL = _arr_bridge_sql()
GROSS_REVENUE_RETENTION_SQL = _grr_sql()
ARR_SNAPSHOT_SQL = _arr_sql()
CUSTOMER_REACTIVATIONS_SQL = _reactivations_sql()

SUBSCRIPTION_SURVIVAL_SQL = """WITH t AS (
    SELECT s.plan_id, coalesce(cancel_date, end_date) AS gone, status,
           date_diff('month', start_date, least(coalesce(cancel_date, end_date, DATE '2026-12-31'), DATE '2026-12-31')) AS tenure
    FROM subscriptions s JOIN plans p ON p.plan_id = s.plan_id WHERE start_date <= DATE '2026-12-31'),
c AS (SELECT plan_id, tenure, count(*) FILTER (status = 'cancelled' AND gone <= DATE '2026-12-31') AS lost
      FROM t WHERE tenure >= 0 GROUP BY ALL HAVING lost > 0),
r AS (SELECT *, (SELECT count(*) FROM t WHERE t.plan_id = c.plan_id AND t.tenure >= c.tenure) AS at_risk FROM c)
SELECT plan_id, tenure, at_risk, lost,
       product(1 - lost / at_risk) OVER (PARTITION BY plan_id ORDER BY tenure)
FROM r"""
