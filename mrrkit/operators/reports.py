"""MRR reports: sums of the monthly ledgers by month and plan dimensions.

Every report here is a ``groupBy().agg()`` that Spark plans as a partial
(map-side) plus a final hash aggregate, so the shuffle carries at most one row
per group and map task, whatever the skew of the ledger.  Reports that
combine several measures (gross with collected, net with collected) union the
narrow per-measure results and group once more instead of joining them: a
``groupBy`` treats NULL dimension values as equal, which is the required
NULL-matches-NULL behaviour, and it avoids a full outer join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mrrkit.functions.periods import DEFAULT_AS_OF, as_date, month_start, stop_date
from mrrkit.operators.calendars import fill_months

DIMS = ["billing_month", "product_id", "plan_id", "plan_name", "billing_type"]
MOVEMENT_DIMS = ["billing_month", "product_id", "plan_id", "billing_type"]


def billed_report(billed: DataFrame) -> DataFrame:
    """Gross and net sums by the five dimensions, in one pass over the ledger."""
    return billed.groupBy(*DIMS).agg(
        F.sum("gross_monthly_amount").alias("gross_mrr"),
        F.sum("net_monthly_amount").alias("net_mrr"),
    )


def gross_mrr(billed: DataFrame) -> DataFrame:
    """Sum of gross_monthly_amount by month, product, plan and billing type."""
    return billed.groupBy(*DIMS).agg(F.sum("gross_monthly_amount").alias("gross_mrr"))


def net_mrr(billed: DataFrame) -> DataFrame:
    """Sum of net_monthly_amount; NULL where nothing in the group was invoiced."""
    return billed.groupBy(*DIMS).agg(F.sum("net_monthly_amount").alias("net_mrr"))


def collected_mrr(collected: DataFrame) -> DataFrame:
    """Sum of collected_monthly_amount; NULL where nothing in the group was paid."""
    return collected.groupBy(*DIMS).agg(
        F.sum("collected_monthly_amount").alias("collected_mrr")
    )


def oldest_first(report: DataFrame) -> DataFrame:
    return report.orderBy(F.col("billing_month").asc_nulls_first())


def newest_first(report: DataFrame) -> DataFrame:
    return report.orderBy(F.col("billing_month").desc_nulls_last())


def _combined_reports(billed: DataFrame, collected: DataFrame) -> DataFrame:
    """Gross, net and collected per five dimensions, stacked as rows."""
    return billed_report(billed).unionByName(collected_mrr(collected), allowMissingColumns=True)


def mrr_totals(billed: DataFrame, collected: DataFrame, by: list[str]) -> DataFrame:
    """Gross, net and collected MRR per billing month and the ``by`` dimensions.

    Each measure is the sum of its report's cells; NULL when the report has
    no non-NULL value there.
    """
    return _combined_reports(billed, collected).groupBy("billing_month", *by).agg(
        F.sum("gross_mrr").alias("gross_mrr"),
        F.sum("net_mrr").alias("net_mrr"),
        F.sum("collected_mrr").alias("collected_mrr"),
    )


def slice_mrr(report: DataFrame, by: list[str], measure: str | None = None) -> DataFrame:
    """One report's measure summed per billing month and the ``by`` dimensions.

    ``measure`` defaults to the report's MRR column (gross_mrr, net_mrr or
    collected_mrr).  ``by=[]`` gives the company total per month.
    """
    if measure is None:
        measure = next(c for c in report.columns if c.endswith("_mrr"))
    return report.groupBy("billing_month", *by).agg(F.sum(measure).alias(measure))


def total_mrr(billed: DataFrame, collected: DataFrame) -> DataFrame:
    return mrr_totals(billed, collected, [])


def mrr_by_product(billed: DataFrame, collected: DataFrame) -> DataFrame:
    return mrr_totals(billed, collected, ["product_id"])


def mrr_by_billing_type(billed: DataFrame, collected: DataFrame) -> DataFrame:
    return mrr_totals(billed, collected, ["billing_type"])


def discount_gap(billed: DataFrame) -> DataFrame:
    """Gross minus net per month and plan, NULL counted as 0 on both sides."""
    return (
        billed.groupBy(*DIMS)
        .agg(
            F.coalesce(F.sum("gross_monthly_amount"), F.lit(0.0)).alias("gross_amount"),
            F.coalesce(F.sum("net_monthly_amount"), F.lit(0.0)).alias("net_amount"),
        )
        .withColumn("discount_gap", F.col("gross_amount") - F.col("net_amount"))
    )


def revenue_at_risk(net: DataFrame, collected: DataFrame) -> DataFrame:
    """Net MRR minus collected MRR per cell, NULL or absent counted as 0."""
    stacked = net.select(*DIMS, "net_mrr").unionByName(
        collected.select(*DIMS, "collected_mrr"), allowMissingColumns=True
    )
    return (
        stacked.groupBy(*DIMS)
        .agg(
            F.coalesce(F.sum("net_mrr"), F.lit(0.0)).alias("net_mrr"),
            F.coalesce(F.sum("collected_mrr"), F.lit(0.0)).alias("collected_mrr"),
        )
        .withColumn("revenue_at_risk", F.col("net_mrr") - F.col("collected_mrr"))
    )


def mrr_bridge(gross: DataFrame, movements: DataFrame) -> DataFrame:
    """Opening to closing gross MRR per month against the booked net movement.

    The months run from the earliest to the latest of the gross report with no
    gaps.  Gross is summed once; a month opens with what the one before closed with.
    """
    closing = gross.groupBy("billing_month").agg(
        F.coalesce(F.sum("gross_mrr"), F.lit(0.0)).alias("closing_gross")
    )
    booked = (
        movements.where(F.col("billing_month").isNotNull())
        .groupBy("billing_month")
        .agg(F.sum("net_mrr_movement").alias("booked"))
    )
    in_order = Window.orderBy("billing_month")
    return (
        fill_months(closing, [], "billing_month", ["closing_gross"])
        .withColumn("opening_gross", F.lag("closing_gross", 1, 0.0).over(in_order))
        .join(booked, "billing_month", "left")
        .select(
            "billing_month", "opening_gross", "closing_gross",
            F.coalesce("booked", F.lit(0.0)).alias("net_movement"),
        )
        .withColumn(
            "unexplained",
            F.col("closing_gross") - F.col("opening_gross") - F.col("net_movement"),
        )
    )


def subscriber_counts(enriched: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct live subscriptions and customers per month and plan.

    Live months are those of the month spine.  They are held as bits, 60 months to a number, so that
    telling subscriptions and customers apart takes a row for five years instead of one for each
    month.  Then only the number of equal month patterns of a plan is spread over months.
    """
    plan = [c for c in DIMS if c != "billing_month"]
    first, last = ((F.year(day) * 12 + F.month(day) - 1).alias(name) for day, name in (
        (F.col("start_date"), "first"), (stop_date(as_of), "last")))
    live = (
        enriched.select(*plan, "customer_id", "subscription_id", first, last).where("first <= last")
        .withColumn("span", F.explode(F.expr("sequence(first DIV 60, last DIV 60)")))
        .withColumn("low", F.expr("CAST(greatest(first - 60 * span, 0) AS INT)"))
        .withColumn("high", F.expr("CAST(least(last - 60 * span, 59) AS INT)"))
        .withColumn("months", F.expr("shiftleft(shiftleft(1L, high - low + 1) - 1, low)"))
    )
    subscriptions = live.groupBy(*plan, "span", "customer_id", "subscription_id").agg(F.bit_or("months").alias("months"))
    customers = subscriptions.groupBy(*plan, "span", "customer_id").agg(F.bit_or("months").alias("months"))
    patterns = subscriptions.select(*plan, "span", "months", F.lit(1).alias("subs"), F.lit(0).alias("owners")).unionByName(
        customers.select(*plan, "span", "months", F.lit(0).alias("subs"), F.lit(1).alias("owners"))
    ).groupBy(*plan, "span", "months").agg(F.sum("subs").alias("subs"), F.sum("owners").alias("owners"))
    month = F.expr("60 * span + bit")
    return (
        patterns.withColumn("bit", F.explode(F.expr("filter(sequence(0, 59), i -> getbit(months, i) = 1)")))
        .withColumn("billing_month", F.make_date((month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)))
        .groupBy(*DIMS).agg(F.sum("subs").alias("live_subscriptions"), F.sum("owners").alias("live_customers"))
    )


def uninvoiced_billing_months(billed: DataFrame) -> DataFrame:
    """Live paid months with no matched invoice: billing leakage."""
    return billed.where(
        F.col("invoice_id").isNull() & (F.col("gross_monthly_amount") > 0)
    ).select(
        "subscription_id", "billing_month", "customer_id", "plan_id", "billing_type",
        "gross_monthly_amount",
    )


def customer_mrr(billed: DataFrame, collected: DataFrame) -> DataFrame:
    """Gross, net and collected MRR per customer and month."""
    b = billed.select(
        "customer_id", "billing_month",
        F.col("gross_monthly_amount").alias("gross"),
        F.col("net_monthly_amount").alias("net"),
    )
    c = collected.select(
        "customer_id", "billing_month", F.col("collected_monthly_amount").alias("coll")
    )
    return (
        b.unionByName(c, allowMissingColumns=True)
        .groupBy("customer_id", "billing_month")
        .agg(
            F.sum("gross").alias("gross_mrr"),
            F.sum("net").alias("net_mrr"),
            F.sum("coll").alias("collected_mrr"),
        )
    )


def customer_gross(billed: DataFrame) -> DataFrame:
    """Gross MRR per customer and month."""
    return billed.groupBy("customer_id", "billing_month").agg(
        F.sum("gross_monthly_amount").alias("gross_mrr"))


def top_customers_by_mrr(customer_month: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-gross customers per month, ties at the boundary kept.

    rank = 1 + the number of customers of the month with a strictly greater
    gross MRR.  A customer can only rank within ``k`` if its value is among
    the month's ``k`` largest distinct values, so the ranking works on
    values, not customers:

    1. count customers per (month, value): a partial aggregate, so many
       customers tied on one value cost one row per map task;
    2. keep each month's ``k`` largest distinct values (``dense_rank() <= k``,
       which Spark limits map-side before the shuffle);
    3. a value's rank is 1 + the customers on the larger kept values;
    4. join the ranked values back to the customers holding them.

    No window ever holds more than ``k`` rows of a month, however many
    customers a month has or how many share one value.
    """
    valued = customer_month.where(F.col("gross_mrr").isNotNull()).select(
        "billing_month", "customer_id", "gross_mrr"
    )
    counts = valued.groupBy("billing_month", "gross_mrr").agg(F.count(F.lit(1)).alias("n"))
    by_value = Window.partitionBy("billing_month").orderBy(F.col("gross_mrr").desc())
    top_values = counts.withColumn("dr", F.dense_rank().over(by_value)).where(F.col("dr") <= k)
    above = by_value.rowsBetween(Window.unboundedPreceding, -1)
    ranked = top_values.select(
        "billing_month", "gross_mrr",
        (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).cast("int").alias("rank"),
    ).where(F.col("rank") <= k)
    return valued.join(ranked, ["billing_month", "gross_mrr"], "inner").select(
        "billing_month", "customer_id", "gross_mrr", "rank"
    )


def customer_lifetime_revenue(customer_month: DataFrame) -> DataFrame:
    """Lifetime totals and active span per customer, from the per-month figures."""
    return customer_month.groupBy("customer_id").agg(
        F.min("billing_month").alias("first_month"),
        F.max("billing_month").alias("last_month"),
        F.count(F.lit(1)).alias("months_live"),
        F.sum("gross_mrr").alias("total_gross"),
        F.sum("net_mrr").alias("total_net"),
        F.sum("collected_mrr").alias("total_collected"),
    )


def cohort_retention(spine: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Share of each first-month cohort still live a number of months later."""
    live = (
        spine.where(F.col("billing_month") <= F.lit(as_date(as_of)))
        .select("customer_id", "billing_month")
        .distinct()
    )
    cohorts = live.groupBy("customer_id").agg(F.min("billing_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    active = (
        live.join(cohorts, "customer_id")
        .select(
            "cohort_month",
            F.months_between("billing_month", "cohort_month").cast("int").alias("months_since"),
        )
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
    )


def net_revenue_retention(
    customer_month: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Twelve-month net revenue retention of the customers paying a year earlier."""
    cm = customer_month.select(
        "customer_id", "billing_month", F.coalesce("gross_mrr", F.lit(0.0)).alias("g")
    )
    base = cm.where(F.col("g") > 0).select(
        "customer_id",
        F.add_months("billing_month", 12).alias("billing_month"),
        F.col("g").alias("base_g"),
    )
    later = cm.select("customer_id", "billing_month", F.col("g").alias("now_g"))
    return (
        base.join(later, ["customer_id", "billing_month"], "left")
        .where(F.col("billing_month") <= month_start(F.lit(as_date(as_of))))
        .groupBy("billing_month")
        .agg(
            F.count(F.lit(1)).alias("base_customers"),
            F.sum("base_g").alias("base_gross"),
            F.coalesce(F.sum("now_g"), F.lit(0.0)).alias("retained_gross"),
        )
        .where(F.col("base_gross") > 0)
        .withColumn("nrr", F.col("retained_gross") / F.col("base_gross"))
    )


def overlapping_subscriptions(spine: DataFrame) -> DataFrame:
    """Customer months with two or more live subscriptions of one product.

    Groups are counted first (distinct subscriptions per customer, product
    and month, reduced map-side), and the sorted id lists are built only for
    the groups that overlap, not for the single-subscription groups that
    make up nearly all of the spine.
    """
    keys = ["customer_id", "product_id", "billing_month"]
    members = spine.select(*keys, "subscription_id").distinct()
    overlapping = (
        members.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("live_subscriptions"))
        .where(F.col("live_subscriptions") >= 2)
    )
    lists = (
        members.join(overlapping.select(*keys), keys, "left_semi")
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list("subscription_id")).alias("subscription_ids"))
    )
    return overlapping.join(lists, keys).select(
        *keys, "live_subscriptions", "subscription_ids"
    )


def approx_active_customers(spine: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct live customers per month."""
    return spine.groupBy("billing_month").agg(
        F.approx_count_distinct("customer_id", rsd=relative_sd)
        .cast("bigint")
        .alias("approx_customers")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over the raw tables registered as views).
# Multi-report results are written as FULL JOINs with IS NOT DISTINCT FROM,
# a different shape from the union-and-group plans above.


def _sql_ledgers(yearly_match: str = "subscription_year") -> str:
    from mrrkit.operators.ledgers import ledger_ctes

    return ledger_ctes(DEFAULT_AS_OF, yearly_match)


_D5 = "billing_month, product_id, plan_id, plan_name, billing_type"


def _report_sql(measure: str, source: str, order: str, yearly_match: str) -> str:
    return f"""WITH {_sql_ledgers(yearly_match)}
SELECT {_D5}, sum({source}) AS {measure}
FROM {"collected" if measure == "collected_mrr" else "billed"}
GROUP BY {_D5}
ORDER BY billing_month {order}"""


GROSS_MRR_SQL = _report_sql("gross_mrr", "gross_monthly_amount", "ASC", "subscription_year")
NET_MRR_SQL = _report_sql("net_mrr", "net_monthly_amount", "ASC", "subscription_year")
NET_MRR_INVOICE_MONTH_SQL = _report_sql("net_mrr", "net_monthly_amount", "ASC", "invoice_month")
COLLECTED_MRR_SQL = _report_sql(
    "collected_mrr", "collected_monthly_amount", "DESC", "subscription_year"
)
COLLECTED_MRR_INVOICE_MONTH_SQL = _report_sql(
    "collected_mrr", "collected_monthly_amount", "DESC", "invoice_month"
)


def _totals_sql(by: list[str]) -> str:
    keys = ", ".join(["billing_month", *by])
    on = " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in ["billing_month", *by])
    picks = ", ".join(f"coalesce(a.{k}, b.{k}) AS {k}" for k in ["billing_month", *by])
    return f"""WITH {_sql_ledgers()},
a AS (SELECT {keys}, sum(gross_monthly_amount) AS gross_mrr, sum(net_monthly_amount) AS net_mrr
      FROM billed GROUP BY {keys}),
b AS (SELECT {keys}, sum(collected_monthly_amount) AS collected_mrr
      FROM collected GROUP BY {keys})
SELECT {picks}, a.gross_mrr, a.net_mrr, b.collected_mrr
FROM a FULL JOIN b ON {on}"""


TOTAL_MRR_SQL = _totals_sql([])
MRR_BY_PRODUCT_SQL = _totals_sql(["product_id"])
MRR_BY_BILLING_TYPE_SQL = _totals_sql(["billing_type"])

DISCOUNT_GAP_SQL = f"""WITH {_sql_ledgers()}
SELECT {_D5},
       coalesce(sum(gross_monthly_amount), 0) AS gross_amount,
       coalesce(sum(net_monthly_amount), 0) AS net_amount,
       coalesce(sum(gross_monthly_amount), 0) - coalesce(sum(net_monthly_amount), 0)
           AS discount_gap
FROM billed GROUP BY {_D5}"""

_D5_ON = " AND ".join(
    f"n.{k} IS NOT DISTINCT FROM c.{k}"
    for k in ["billing_month", "product_id", "plan_id", "plan_name", "billing_type"]
)
_D5_PICK = ", ".join(
    f"coalesce(n.{k}, c.{k}) AS {k}"
    for k in ["billing_month", "product_id", "plan_id", "plan_name", "billing_type"]
)

REVENUE_AT_RISK_SQL = f"""WITH {_sql_ledgers()},
n AS (SELECT {_D5}, sum(net_monthly_amount) AS net_mrr FROM billed GROUP BY {_D5}),
c AS (SELECT {_D5}, sum(collected_monthly_amount) AS collected_mrr FROM collected GROUP BY {_D5})
SELECT {_D5_PICK}, coalesce(n.net_mrr, 0) AS net_mrr, coalesce(c.collected_mrr, 0) AS collected_mrr,
       coalesce(n.net_mrr, 0) - coalesce(c.collected_mrr, 0) AS revenue_at_risk
FROM n FULL JOIN c ON {_D5_ON}"""


def _bridge_sql() -> str:
    from mrrkit.operators.ledgers import spine_ctes, billed_tail
    from mrrkit.operators.movements import movement_ctes, mrr_movements_cte

    return f"""WITH {spine_ctes()},
{billed_tail()},
{movement_ctes()},
{mrr_movements_cte()},
g AS (SELECT billing_month, coalesce(sum(gross_monthly_amount), 0) AS g
      FROM billed GROUP BY billing_month),
nm AS (SELECT billing_month, sum(new_mrr + expansion_mrr - churned_mrr - contraction_mrr) AS n
       FROM movements WHERE billing_month IS NOT NULL GROUP BY billing_month),
months AS (
    SELECT CAST(unnest(generate_series(CAST(min(billing_month) AS TIMESTAMP),
                                       CAST(max(billing_month) AS TIMESTAMP),
                                       INTERVAL 1 MONTH)) AS DATE) AS billing_month
    FROM g
)
SELECT m.billing_month,
       coalesce(o.g, 0) AS opening_gross,
       coalesce(c.g, 0) AS closing_gross,
       coalesce(nm.n, 0) AS net_movement,
       coalesce(c.g, 0) - coalesce(o.g, 0) - coalesce(nm.n, 0) AS unexplained
FROM months m
LEFT JOIN g c ON c.billing_month = m.billing_month
LEFT JOIN g o ON o.billing_month = CAST(m.billing_month - INTERVAL 1 MONTH AS DATE)
LEFT JOIN nm ON nm.billing_month = m.billing_month"""


MRR_BRIDGE_SQL = _bridge_sql()

SUBSCRIBER_COUNTS_SQL = f"""WITH {_sql_ledgers()}
SELECT {_D5}, count(DISTINCT subscription_id) AS live_subscriptions,
       count(DISTINCT customer_id) AS live_customers
FROM spine GROUP BY {_D5}"""

UNINVOICED_BILLING_MONTHS_SQL = f"""WITH {_sql_ledgers()}
SELECT subscription_id, billing_month, customer_id, plan_id, billing_type, gross_monthly_amount
FROM billed WHERE invoice_id IS NULL AND gross_monthly_amount > 0"""

_CUSTOMER_MRR_CTE = """cm AS (
    SELECT b.customer_id, b.billing_month, b.gross_mrr, b.net_mrr, c.collected_mrr
    FROM (SELECT customer_id, billing_month, sum(gross_monthly_amount) AS gross_mrr,
                 sum(net_monthly_amount) AS net_mrr
          FROM billed GROUP BY customer_id, billing_month) b
    LEFT JOIN (SELECT customer_id, billing_month,
                      sum(collected_monthly_amount) AS collected_mrr
               FROM collected GROUP BY customer_id, billing_month) c
      ON b.customer_id = c.customer_id AND b.billing_month = c.billing_month
)"""

CUSTOMER_MRR_SQL = f"""WITH {_sql_ledgers()},
{_CUSTOMER_MRR_CTE}
SELECT * FROM cm"""

TOP_CUSTOMERS_BY_MRR_SQL = f"""WITH {_sql_ledgers()},
{_CUSTOMER_MRR_CTE}
SELECT billing_month, customer_id, gross_mrr, CAST(rnk AS INTEGER) AS rank
FROM (SELECT billing_month, customer_id, gross_mrr,
             rank() OVER (PARTITION BY billing_month ORDER BY gross_mrr DESC) AS rnk
      FROM cm WHERE gross_mrr IS NOT NULL)
WHERE rnk <= 10"""

CUSTOMER_LIFETIME_REVENUE_SQL = f"""WITH {_sql_ledgers()}
SELECT b.customer_id, b.first_month, b.last_month, b.months_live, b.total_gross, b.total_net,
       c.total_collected
FROM (SELECT customer_id, min(billing_month) AS first_month, max(billing_month) AS last_month,
             count(DISTINCT billing_month) AS months_live,
             sum(gross_monthly_amount) AS total_gross, sum(net_monthly_amount) AS total_net
      FROM billed GROUP BY customer_id) b
LEFT JOIN (SELECT customer_id, sum(collected_monthly_amount) AS total_collected
           FROM collected GROUP BY customer_id) c ON b.customer_id = c.customer_id"""

COHORT_RETENTION_SQL = f"""WITH {_sql_ledgers()},
live AS (SELECT DISTINCT customer_id, billing_month FROM spine
         WHERE billing_month <= DATE '{DEFAULT_AS_OF.isoformat()}'),
coh AS (SELECT customer_id, min(billing_month) AS cohort_month FROM live GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM coh GROUP BY cohort_month)
SELECT coh.cohort_month,
       CAST(date_diff('month', coh.cohort_month, live.billing_month) AS INTEGER) AS months_since,
       sizes.cohort_customers, count(*) AS active_customers,
       count(*) / sizes.cohort_customers AS retention
FROM live JOIN coh ON live.customer_id = coh.customer_id
JOIN sizes ON sizes.cohort_month = coh.cohort_month
GROUP BY coh.cohort_month, months_since, sizes.cohort_customers"""

NET_REVENUE_RETENTION_SQL = f"""WITH {_sql_ledgers()},
{_CUSTOMER_MRR_CTE},
g AS (SELECT customer_id, billing_month, coalesce(gross_mrr, 0) AS g FROM cm),
base AS (SELECT customer_id, CAST(billing_month + INTERVAL 12 MONTH AS DATE) AS billing_month, g
         FROM g WHERE g > 0)
SELECT base.billing_month, count(*) AS base_customers, sum(base.g) AS base_gross,
       coalesce(sum(later.g), 0) AS retained_gross,
       coalesce(sum(later.g), 0) / sum(base.g) AS nrr
FROM base LEFT JOIN g later
  ON later.customer_id = base.customer_id AND later.billing_month = base.billing_month
WHERE base.billing_month <= DATE '{DEFAULT_AS_OF.replace(day=1).isoformat()}'
GROUP BY base.billing_month
HAVING sum(base.g) > 0"""

OVERLAPPING_SUBSCRIPTIONS_SQL = f"""WITH {_sql_ledgers()}
SELECT customer_id, product_id, billing_month,
       count(DISTINCT subscription_id) AS live_subscriptions,
       list_sort(list(DISTINCT subscription_id)) AS subscription_ids
FROM spine GROUP BY customer_id, product_id, billing_month
HAVING count(DISTINCT subscription_id) >= 2"""
