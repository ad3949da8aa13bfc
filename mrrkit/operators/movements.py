"""Revenue movements: new, churned, expansion and contraction events.

Succession has no link column: a subscription succeeds another of the same
customer when it starts on the day the other ends.  A subscription can have
several predecessors, or one that is not adjacent in start order, so this is
a self equi-join on (customer_id, date) and not a ``lag()`` window.

* "new" needs only to know that no predecessor exists: a left anti join
  against the distinct (customer_id, end_date) pairs.  No pairs are formed.
* Expansion and contraction need the pairs themselves (each qualifying pair
  is one event).  Only predecessors whose status can produce an event are
  joined, and the join is an inner equi-join, whose skewed partitions
  adaptive execution can split on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.functions.amounts import lenient_monthly
from mrrkit.functions.periods import month_start

EVENT_COLUMNS = [
    "customer_id", "subscription_id", "plan_id", "billing_month", "product_id", "plan_name",
    "billing_type", "movement_type", "movement_amount",
]
PLAN_CHANGE_COLUMNS = [
    "customer_id", "prev_subscription_id", "prev_plan_id", "prev_plan_price", "prev_status",
    "prev_end_date", "subscription_id", "plan_id", "plan_price", "billing_type",
]
MOVEMENT_TYPES = ("new_mrr", "churned_mrr", "expansion_mrr", "contraction_mrr")


def _predecessors(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("end_date").isNotNull()).select(
        "customer_id",
        F.col("end_date").alias("start_date"),
        F.col("subscription_id").alias("prev_subscription_id"),
        F.col("plan_id").alias("prev_plan_id"),
        F.col("plan_price").alias("prev_plan_price"),
        F.col("status").alias("prev_status"),
        F.col("end_date").alias("prev_end_date"),
    )


def _pairs(enriched: DataFrame, prev: DataFrame) -> DataFrame:
    cur = enriched.where(F.col("start_date").isNotNull())
    return cur.join(prev, ["customer_id", "start_date"], "inner")


def plan_changes(enriched: DataFrame) -> DataFrame:
    """Every (predecessor, successor) pair of one customer, end date = start date."""
    return _pairs(enriched, _predecessors(enriched)).select(*PLAN_CHANGE_COLUMNS)


def _event(df: DataFrame, month: F.Column, kind: str, amount: F.Column) -> DataFrame:
    return df.select(
        "customer_id", "subscription_id", "plan_id",
        month.alias("billing_month"),
        "product_id", "plan_name", "billing_type",
        F.lit(kind).alias("movement_type"),
        amount.alias("movement_amount"),
    )


def new_movements(enriched: DataFrame) -> DataFrame:
    """Subscriptions that no subscription of the same customer ends into."""
    ends = (
        enriched.where(F.col("end_date").isNotNull())
        .select("customer_id", F.col("end_date").alias("start_date"))
        .distinct()
    )
    fresh = enriched.join(ends, ["customer_id", "start_date"], "left_anti")
    return _event(fresh, month_start("start_date"), "new_mrr", lenient_monthly("plan_price"))


def churn_movements(enriched: DataFrame) -> DataFrame:
    """Subscriptions with status exactly 'cancelled', booked in the cancel month."""
    cancelled = enriched.where(F.col("status") == "cancelled")
    return _event(
        cancelled, month_start("cancel_date"), "churned_mrr", lenient_monthly("plan_price")
    )


def _delta_pairs(enriched: DataFrame, statuses: list[str]) -> DataFrame:
    prev = _predecessors(enriched).where(F.col("prev_status").isin(statuses))
    return _pairs(enriched, prev)


def _expansions(pairs: DataFrame) -> DataFrame:
    up = pairs.where(
        (F.col("plan_price") > F.col("prev_plan_price")) & (F.col("prev_status") == "upgraded")
    )
    return _event(
        up, month_start("prev_end_date"), "expansion_mrr",
        lenient_monthly(F.col("plan_price") - F.col("prev_plan_price")),
    )


def _contractions(pairs: DataFrame) -> DataFrame:
    down = pairs.where(
        (F.col("plan_price") < F.col("prev_plan_price")) & (F.col("prev_status") == "downgraded")
    )
    return _event(
        down, month_start("prev_end_date"), "contraction_mrr",
        lenient_monthly(F.col("prev_plan_price") - F.col("plan_price")),
    )


def expansion_movements(enriched: DataFrame) -> DataFrame:
    """Successor priced above an upgraded predecessor; amount on raw list prices."""
    return _expansions(_delta_pairs(enriched, ["upgraded"]))


def contraction_movements(enriched: DataFrame) -> DataFrame:
    """Successor priced below a downgraded predecessor; amount on raw list prices."""
    return _contractions(_delta_pairs(enriched, ["downgraded"]))


def movement_events(enriched: DataFrame) -> DataFrame:
    """All four event kinds, UNION ALL; one succession join serves both deltas."""
    pairs = _delta_pairs(enriched, ["upgraded", "downgraded"])
    return (
        new_movements(enriched)
        .unionByName(churn_movements(enriched))
        .unionByName(_expansions(pairs))
        .unionByName(_contractions(pairs))
    )


def mrr_movements(events: DataFrame) -> DataFrame:
    """Event amounts pivoted into one column per kind, 0 where absent, plus the net."""

    def kind_sum(kind: str) -> F.Column:
        return F.coalesce(
            F.sum(F.when(F.col("movement_type") == kind, F.col("movement_amount"))),
            F.lit(0.0),
        ).alias(kind)

    return (
        events.groupBy("billing_month", "product_id", "plan_id", "billing_type")
        .agg(*[kind_sum(k) for k in MOVEMENT_TYPES])
        .withColumn(
            "net_mrr_movement",
            F.col("new_mrr") + F.col("expansion_mrr") - F.col("churned_mrr")
            - F.col("contraction_mrr"),
        )
    )


def total_mrr_movements(movements: DataFrame) -> DataFrame:
    """Company-wide movements per month (NULL month kept as its own row)."""
    cols = [*MOVEMENT_TYPES, "net_mrr_movement"]
    return movements.groupBy("billing_month").agg(*[F.sum(c).alias(c) for c in cols])


def plan_transition_matrix(changes: DataFrame) -> DataFrame:
    """Number of plan switches per (previous plan, plan, previous status)."""
    return changes.groupBy("prev_plan_id", "plan_id", "prev_status").agg(
        F.count(F.lit(1)).alias("transitions")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), written with NOT EXISTS and plain self-joins.


def movement_ctes() -> str:
    """CTE ``events`` (needs the ``enriched`` CTE before it)."""

    def amount(expr: str, bt: str) -> str:
        return f"CASE WHEN {bt} = 'yearly' THEN ({expr}) / 12 ELSE ({expr}) END"

    return f"""events AS (
    SELECT e.customer_id, e.subscription_id, e.plan_id,
           CAST(date_trunc('month', e.start_date) AS DATE) AS billing_month,
           e.product_id, e.plan_name, e.billing_type, 'new_mrr' AS movement_type,
           {amount('e.plan_price', 'e.billing_type')} AS movement_amount
    FROM enriched e
    WHERE NOT EXISTS (SELECT 1 FROM enriched p
                      WHERE p.customer_id = e.customer_id AND p.end_date = e.start_date)
    UNION ALL
    SELECT customer_id, subscription_id, plan_id,
           CAST(date_trunc('month', cancel_date) AS DATE), product_id, plan_name, billing_type,
           'churned_mrr', {amount('plan_price', 'billing_type')}
    FROM enriched WHERE status = 'cancelled'
    UNION ALL
    SELECT c.customer_id, c.subscription_id, c.plan_id,
           CAST(date_trunc('month', p.end_date) AS DATE), c.product_id, c.plan_name,
           c.billing_type, 'expansion_mrr',
           {amount('c.plan_price - p.plan_price', 'c.billing_type')}
    FROM enriched c JOIN enriched p
      ON c.customer_id = p.customer_id AND c.start_date = p.end_date
    WHERE c.plan_price > p.plan_price AND p.status = 'upgraded'
    UNION ALL
    SELECT c.customer_id, c.subscription_id, c.plan_id,
           CAST(date_trunc('month', p.end_date) AS DATE), c.product_id, c.plan_name,
           c.billing_type, 'contraction_mrr',
           {amount('p.plan_price - c.plan_price', 'c.billing_type')}
    FROM enriched c JOIN enriched p
      ON c.customer_id = p.customer_id AND c.start_date = p.end_date
    WHERE c.plan_price < p.plan_price AND p.status = 'downgraded'
)"""


def mrr_movements_cte() -> str:
    """CTE ``movements`` (needs ``events``)."""
    sums = ",\n           ".join(
        f"coalesce(sum(movement_amount) FILTER (WHERE movement_type = '{k}'), 0) AS {k}"
        for k in MOVEMENT_TYPES
    )
    return f"""movements AS (
    SELECT billing_month, product_id, plan_id, billing_type,
           {sums}
    FROM events GROUP BY billing_month, product_id, plan_id, billing_type
)"""


def _with_enriched(body: str) -> str:
    from mrrkit.operators.ledgers import enriched_cte

    return f"WITH {enriched_cte()},\n{body}"


PLAN_CHANGES_SQL = _with_enriched("""x AS (SELECT 1)
SELECT c.customer_id, p.subscription_id AS prev_subscription_id, p.plan_id AS prev_plan_id,
       p.plan_price AS prev_plan_price, p.status AS prev_status, p.end_date AS prev_end_date,
       c.subscription_id, c.plan_id, c.plan_price, c.billing_type
FROM enriched c JOIN enriched p ON c.customer_id = p.customer_id AND c.start_date = p.end_date""")

MOVEMENT_EVENTS_SQL = _with_enriched(f"""{movement_ctes()}
SELECT * FROM events""")

NEW_MOVEMENTS_SQL = _with_enriched(f"""{movement_ctes()}
SELECT * FROM events WHERE movement_type = 'new_mrr'""")

CHURN_MOVEMENTS_SQL = _with_enriched(f"""{movement_ctes()}
SELECT * FROM events WHERE movement_type = 'churned_mrr'""")

EXPANSION_MOVEMENTS_SQL = _with_enriched(f"""{movement_ctes()}
SELECT * FROM events WHERE movement_type = 'expansion_mrr'""")

CONTRACTION_MOVEMENTS_SQL = _with_enriched(f"""{movement_ctes()}
SELECT * FROM events WHERE movement_type = 'contraction_mrr'""")

MRR_MOVEMENTS_SQL = _with_enriched(f"""{movement_ctes()},
{mrr_movements_cte()}
SELECT billing_month, product_id, plan_id, billing_type, new_mrr, churned_mrr, expansion_mrr,
       contraction_mrr, new_mrr + expansion_mrr - churned_mrr - contraction_mrr AS net_mrr_movement
FROM movements""")

TOTAL_MRR_MOVEMENTS_SQL = _with_enriched(f"""{movement_ctes()},
{mrr_movements_cte()}
SELECT billing_month, sum(new_mrr) AS new_mrr, sum(churned_mrr) AS churned_mrr,
       sum(expansion_mrr) AS expansion_mrr, sum(contraction_mrr) AS contraction_mrr,
       sum(new_mrr + expansion_mrr - churned_mrr - contraction_mrr) AS net_mrr_movement
FROM movements GROUP BY billing_month""")

PLAN_TRANSITION_MATRIX_SQL = _with_enriched("""x AS (SELECT 1)
SELECT p.plan_id AS prev_plan_id, c.plan_id, p.status AS prev_status, count(*) AS transitions
FROM enriched c JOIN enriched p ON c.customer_id = p.customer_id AND c.start_date = p.end_date
GROUP BY p.plan_id, c.plan_id, p.status""")
