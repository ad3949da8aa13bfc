"""Which plans customers move through, one after the other, and how often.

A path is a run of plans that one seat had in succession, such as Free, Pro, Premium.
A seat is followed through the subscription that each new one replaces.  As that is one at
most, a subscription ends a single path of each length, so the paths of one
length have no more rows than there are subscriptions.

Paths grow by one plan at a time.  No path is more common than its parts, so only
places where both parts of a longer path are common are looked at again, and the search ends by
itself at the longest common path.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.operators.seats import seat_succession_pairs
from mrrkit.sources.sinks import cut_lineage, remove_folder, shared_folder

#: Share of all customers that must have taken a path for it to be common.
MIN_SHARE = 0.002


def _support(places: DataFrame) -> DataFrame:
    """Customers and places of each path; one customer's many seats are counted before paths are."""
    each = places.groupBy("plan_ids", "customer_id").agg(
        F.max("plan_names").alias("plan_names"), F.count(F.lit(1)).alias("times"), F.sum("days").alias("days"),
        F.count_if("cancelled").alias("cancelled"))
    return each.groupBy("plan_ids").agg(
        F.max("plan_names").alias("plan_names"), F.count(F.lit(1)).alias("customers"), F.sum("times").alias("times"),
        F.sum("cancelled").alias("cancelled"), (F.sum("days") / F.sum("times")).alias("mean_days"))


def _longer(places: DataFrame, replaced: DataFrame) -> DataFrame:
    """Each path with the plan put before it that its path of equal length one subscription earlier begins with."""
    earlier = places.select(
        F.col("subscription_id").alias("prev_subscription_id"), F.col("first_start").alias("since"),
        F.col("plan_ids").alias("ids_before"), F.col("plan_names").alias("names_before"))
    return places.join(replaced, "subscription_id").join(earlier, "prev_subscription_id").select(
        "subscription_id", "customer_id", "start_date", F.col("since").alias("first_start"),
        F.date_diff("start_date", "since").alias("days"), "cancelled",
        F.concat("ids_before", F.slice("plan_ids", -1, 1)).alias("plan_ids"),
        F.concat("names_before", F.slice("plan_names", -1, 1)).alias("plan_names"))


def plan_path_patterns(enriched: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Every path of two or more plans that at least ``min_share`` of all customers took.

    ``customers`` took the path at least once, ``times`` is how often it was taken, ``cancelled``
    how often the last plan of it was then cancelled, and ``mean_days`` the mean time from the start of its
    first plan to the start of its last.  Other plans never stand between those of a path.
    Subscriptions without a customer or a start take no part.
    """
    spark = enriched.sparkSession
    base = f"{shared_folder(spark)}/mrrkit_cuts/paths-{uuid.uuid4().hex}"
    known = enriched.where(F.col("customer_id").isNotNull() & F.col("start_date").isNotNull())
    needed = min_share * known.select("customer_id").distinct().count()
    replaced = cut_lineage(
        seat_succession_pairs(known).where(F.col("prev_subscription_id").isNotNull())
        .select("subscription_id", "prev_subscription_id").distinct(), f"{base}/replaced")
    places = cut_lineage(known.select(
        "subscription_id", "customer_id", "start_date", F.col("start_date").alias("first_start"), F.lit(0).alias("days"),
        F.coalesce(F.col("status") == "cancelled", F.lit(False)).alias("cancelled"),
        F.array("plan_id").alias("plan_ids"), F.array("plan_name").alias("plan_names"),
    ).dropDuplicates(["subscription_id"]), f"{base}/places-1")
    found = []
    while True:
        length = len(found) + 1
        common = cut_lineage(_support(places).where(F.col("customers") >= needed), f"{base}/common-{length}")
        found.append(common)
        if common.isEmpty():
            break
        places = cut_lineage(_longer(places.join(common.select("plan_ids"), "plan_ids", "left_semi"), replaced),
                             f"{base}/places-{length + 1}")
        remove_folder(spark, f"{base}/places-{length}")
    remove_folder(spark, f"{base}/places-{length}")
    remove_folder(spark, f"{base}/replaced")
    # Single plans come first; an empty table ends the list.
    return reduce(DataFrame.unionByName, found[1:] or found).select(
        "plan_ids", "plan_names", "customers", "times", "cancelled", "mean_days")
