"""Succession chains: connected components of the plan-change graph.

Subscriptions are nodes; a subscription that starts on the day another of
the same customer ends is linked to it.  Instead of forming every
(predecessor, successor) pair, each (customer_id, date) where at least one
subscription ends and at least one starts becomes a junction node, and every
subscription is linked to the junctions of its start and end dates.  The
components are the same, but the edge count is linear in the number of
subscriptions even when hundreds of seats change plan on one day.

Subscriptions that touch no junction never enter the search for components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.operators.components import connected_components


def succession_edges(enriched: DataFrame) -> DataFrame:
    """(subscription_id, customer_id, day) links to junctions with both an end and a start."""
    starts = enriched.where(F.col("start_date").isNotNull()).select(
        "customer_id", F.col("start_date").alias("day"), "subscription_id"
    )
    ends = enriched.where(F.col("end_date").isNotNull()).select(
        "customer_id", F.col("end_date").alias("day"), "subscription_id"
    )
    junctions = (
        starts.select("customer_id", "day").distinct()
        .join(ends.select("customer_id", "day").distinct(), ["customer_id", "day"], "inner")
    )
    return starts.unionByName(ends).join(junctions, ["customer_id", "day"], "inner").distinct()


def chain_labels(enriched: DataFrame) -> DataFrame:
    """(subscription_id, chain_id) for every subscription that touches a junction."""
    links = succession_edges(enriched)
    # Each junction is named by its smallest subscription, which all others there are linked to.
    smallest = links.groupBy("customer_id", "day").agg(F.min("subscription_id").alias("first_id"))
    edges = links.join(smallest, ["customer_id", "day"])
    return connected_components(edges, "subscription_id", "first_id").select(
        F.col("node").alias("subscription_id"), F.col("component").alias("chain_id")
    )


def subscription_chains(enriched: DataFrame) -> DataFrame:
    """One row per subscription: its chain (smallest member id) and the chain's size."""
    labels = chain_labels(enriched)
    members = enriched.select("subscription_id", "customer_id").join(
        labels, "subscription_id", "left"
    ).withColumn("chain_id", F.coalesce("chain_id", "subscription_id"))
    sizes = members.groupBy("chain_id").agg(F.count(F.lit(1)).alias("chain_size"))
    return members.join(sizes, "chain_id").select(
        "subscription_id", "customer_id", "chain_id", "chain_size"
    )


def chain_summary(chains: DataFrame, enriched: DataFrame) -> DataFrame:
    """One row per chain: span, members, open flag, upgrades and downgrades."""
    stop = F.coalesce("cancel_date", "end_date")
    is_open = F.col("cancel_date").isNull() & F.col("end_date").isNull()
    joined = chains.select("subscription_id", "chain_id").join(
        enriched.select(
            "subscription_id", "customer_id", "start_date", "end_date", "cancel_date", "status"
        ),
        "subscription_id",
    )
    return (
        joined.groupBy("chain_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.count(F.lit(1)).alias("subscriptions"),
            F.min("start_date").alias("first_start"),
            F.bool_or(is_open).alias("open"),
            F.max(stop).alias("_last_stop"),
            F.count(F.when(F.col("status") == "upgraded", 1)).alias("upgrades"),
            F.count(F.when(F.col("status") == "downgraded", 1)).alias("downgrades"),
        )
        .select(
            "chain_id", "customer_id", "subscriptions", "first_start", "open",
            F.when(~F.col("open"), F.col("_last_stop")).alias("last_stop"),
            "upgrades", "downgrades",
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): a recursive transitive closure over the
# succession pairs, a different method from the label propagation above.


def _chains_ctes() -> str:
    from mrrkit.operators.ledgers import enriched_cte

    return f"""{enriched_cte()},
pairs AS (
    SELECT c.subscription_id AS a, p.subscription_id AS b
    FROM enriched c JOIN enriched p
      ON c.customer_id = p.customer_id AND c.start_date = p.end_date
),
links AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs),
reach(node, other) AS (
    SELECT subscription_id, subscription_id FROM enriched
    UNION
    SELECT r.node, l.b FROM reach r JOIN links l ON l.a = r.other
),
labelled AS (SELECT node AS subscription_id, min(other) AS chain_id FROM reach GROUP BY node),
chains AS (
    SELECT e.subscription_id, e.customer_id, l.chain_id,
           count(*) OVER (PARTITION BY l.chain_id) AS chain_size
    FROM enriched e JOIN labelled l ON l.subscription_id = e.subscription_id
)"""


SUBSCRIPTION_CHAINS_SQL = f"""WITH RECURSIVE {_chains_ctes()}
SELECT subscription_id, customer_id, chain_id, chain_size FROM chains"""

SUBSCRIPTION_CHAIN_SUMMARY_SQL = f"""WITH RECURSIVE {_chains_ctes()}
SELECT c.chain_id, min(e.customer_id) AS customer_id, count(*) AS subscriptions,
       min(e.start_date) AS first_start,
       bool_or(e.cancel_date IS NULL AND e.end_date IS NULL) AS open,
       CASE WHEN bool_or(e.cancel_date IS NULL AND e.end_date IS NULL) THEN NULL
            ELSE max(coalesce(e.cancel_date, e.end_date)) END AS last_stop,
       count(*) FILTER (WHERE e.status = 'upgraded') AS upgrades,
       count(*) FILTER (WHERE e.status = 'downgraded') AS downgrades
FROM chains c JOIN enriched e ON e.subscription_id = c.subscription_id
GROUP BY c.chain_id"""
