"""Which subscription replaces which, when a customer changes several seats on one day.

Plan changes pair every subscription that ends with every one that starts on that
day.  Here each is in one pair at most, as many pairs as possible are made, and their
prices differ as little as possible in sum.

All seats of one price are alike, so a customer's day is settled from the number of
seats that end and start at each price: a row for each day, however many seats it has.
On a line of prices the best pairs never cross, so what remains is which seats of the
larger side stay alone.  Each seat then gets the number of its pair from its place among
the seats of its price, and the two sides are joined on that number.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.operators.joins import numbered

_DAY = ["customer_id", "change_date"]


def paired_levels(starts: list[int], ends: list[int], prices: list[float]) -> tuple[list[int], list[int], float]:
    """How many of the seats that start and end at each (rising) price are paired, and the sum of price differences.

    Between two neighbouring prices, as many pairs cross as the paired seats below differ in
    number.  ``left`` is how many of the larger side stayed alone up to a price; the best course of it
    only takes values at which such a difference is zero.
    """
    if sum(starts) < sum(ends):
        fewer, more, total = paired_levels(ends, starts, prices)
        return more, fewer, total
    alone = sum(starts) - sum(ends)
    surplus, running = [], 0
    for a, b in zip(starts, ends, strict=True):
        running += a - b
        surplus.append(running)
    values = sorted({0, alone, *(min(max(s, 0), alone) for s in surplus)})
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for i, count in enumerate(starts):
        gap = prices[i + 1] - prices[i] if i + 1 < len(prices) else 0.0
        after: dict[int, tuple[float, list[int]]] = {}
        for left in values if i + 1 < len(starts) else [alone]:
            reached = [
                (cost + gap * abs(surplus[i] - left), [*course, left - before])
                for before, (cost, course) in best.items() if before <= left <= before + count
            ]
            if reached:
                after[left] = min(reached)
        best = after
    total, course = best[alone]
    return [a - c for a, c in zip(starts, course, strict=True)], list(ends), total


def _settle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for days in frames:
        rows = []
        for customer, day, levels in zip(days["customer_id"], days["change_date"], days["levels"], strict=True):
            prices, starts, ends = ([level[name] for level in levels] for name in ("price", "starts", "ends"))
            first, second, total = paired_levels(starts, ends, prices)
            place = [0, 0]
            for price, *paired in zip(prices, first, second, strict=True):
                for side, count in enumerate(paired):
                    rows.append((customer, day, side == 0, price, place[side], count, sum(second), total))
                    place[side] += count
        yield pd.DataFrame(rows, columns=[
            "customer_id", "change_date", "starts", "price", "before", "paired", "day_pairs", "day_price_difference"])


def seat_succession_pairs(enriched: DataFrame) -> DataFrame:
    """One row per subscription that starts on a day on which another of its customer ends.

    ``prev_subscription_id`` is the subscription it replaces, NULL if none is left for it.  Periods
    that start and end on one day take no part.  A plan without a price counts as free.
    """
    periods = enriched.where(~F.col("start_date").eqNullSafe(F.col("end_date")) & F.col("customer_id").isNotNull()).select(
        "customer_id", "subscription_id", "start_date", "end_date", F.coalesce("plan_price", F.lit(0.0)).alias("price"))
    changes = F.explode(F.array(
        F.struct(F.col("start_date").alias("change_date"), F.lit(True).alias("starts")),
        F.struct(F.col("end_date").alias("change_date"), F.lit(False).alias("starts")),
    ))
    seats = periods.select("customer_id", "subscription_id", "price", changes.alias("change")).select(
        "customer_id", "subscription_id", "price", "change.*").where(F.col("change_date").isNotNull())
    levels = seats.groupBy(*_DAY, "price").agg(
        F.count_if("starts").alias("starts"), F.count_if(~F.col("starts")).alias("ends"))
    days = levels.groupBy(*_DAY).agg(
        F.array_sort(F.collect_list(F.struct("price", "starts", "ends"))).alias("levels"),
        F.sum("starts").alias("n_starts"), F.sum("ends").alias("n_ends"),
    ).where((F.col("n_starts") > 0) & (F.col("n_ends") > 0)).drop("n_starts", "n_ends")
    settled = days.mapInPandas(
        _settle, "customer_id long, change_date date, starts boolean, price double, before long, paired long, "
        "day_pairs long, day_price_difference double")
    placed = numbered(seats, [*_DAY, "starts", "price"], "subscription_id").join(settled, [*_DAY, "starts", "price"]).withColumn(
        "pair", F.when(F.col("number") <= F.col("paired"), F.col("before") + F.col("number")))
    ended = placed.where(~F.col("starts") & F.col("pair").isNotNull()).select(
        *_DAY, "pair", F.col("subscription_id").alias("prev_subscription_id"))
    return placed.where("starts").join(ended, [*_DAY, "pair"], "left").select(
        "subscription_id", "customer_id", "change_date", "prev_subscription_id", "day_pairs", "day_price_difference")


# Who takes part and how many pairs a day has; which pairs are best is a search that SQL does not state.
SEATS_ON_DAYS_OF_CHANGE_SQL = """
WITH periods AS (
    SELECT subscription_id, customer_id, start_date, end_date FROM subscriptions JOIN plans USING (plan_id)
    WHERE start_date IS DISTINCT FROM end_date),
starts AS (SELECT customer_id, start_date AS change_date, count(*) AS n FROM periods GROUP BY ALL),
ends AS (SELECT customer_id, end_date AS change_date, count(*) AS n FROM periods GROUP BY ALL)
SELECT p.subscription_id, p.customer_id, s.change_date, least(s.n, e.n) AS day_pairs
FROM periods p JOIN starts s ON s.customer_id = p.customer_id AND s.change_date = p.start_date
JOIN ends e ON e.customer_id = p.customer_id AND e.change_date = p.start_date
"""
