"""Periods in which a source was not loaded for longer than its own limit."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mrrkit.operators.billing import DEFAULT_NOW, EXEMPT, LoadLimits
from mrrkit.operators.restatements import utc_timestamp


def source_load_gaps(
    loads: dict[str, DataFrame],
    now: dt.datetime = DEFAULT_NOW,
    limits: LoadLimits = LoadLimits(),
    overrides: dict[str, LoadLimits | None] = EXEMPT,
) -> DataFrame:
    """Neighbouring load times of each table that are further apart than its limit.

    ``limits`` hold for every table; ``overrides`` gives a table its own, or
    None to leave it out.  Load times are compared within each day and then
    from day to day, so no task sorts a table's whole history.
    """
    checked = {t: overrides.get(t, limits) for t in loads if overrides.get(t, limits) is not None}
    end = utc_timestamp(now)
    times = reduce(DataFrame.unionByName, [
        loads[t].select(F.lit(t).alias("table_name"), F.col("loaded_at").alias("at"),
                        F.lit(own.warn_seconds).cast("bigint").alias("warn"),
                        F.lit(own.error_seconds).cast("bigint").alias("error"))
        for t, own in checked.items()
    ]).where(F.col("at") <= end).distinct().withColumn("day", F.to_date("at"))
    series = ["table_name", "warn", "error"]
    within = Window.partitionBy("table_name", "day").orderBy("at")
    same_day = times.select(*series, F.col("at").alias("gap_start"), F.lead("at").over(within).alias("gap_end")).where(
        F.col("gap_end").isNotNull())
    days = times.groupBy(*series, "day").agg(F.min("at").alias("first"), F.max("at").alias("gap_start"))
    next_day = days.select(
        *series, "gap_start", F.lead("first").over(Window.partitionBy("table_name").orderBy("day")).alias("gap_end"))
    micros = F.unix_micros(F.coalesce("gap_end", end)) - F.unix_micros("gap_start")
    return same_day.unionByName(next_day).withColumn("micros", micros).where(
        F.col("micros") > F.col("warn") * 1_000_000
    ).select(
        "table_name", "gap_start",
        F.when(F.col("gap_end") < end, F.col("gap_end")).alias("gap_end"),
        F.floor(F.col("micros") / 1_000_000).cast("bigint").alias("gap_seconds"),
        F.when(F.col("micros") > F.col("error") * 1_000_000, "error").otherwise("warn").alias("status"),
    )


SOURCE_LOAD_GAPS_SQL = "WITH loads AS (" + " UNION ".join(
    f"SELECT '{t}' AS table_name, loaded_at FROM {t}"
    for t in ("customers", "subscriptions", "invoices", "line_items", "payments", "subscription_discounts")
) + """), pairs AS (
    SELECT table_name, loaded_at, lead(loaded_at) OVER (PARTITION BY table_name ORDER BY loaded_at) AS next
    FROM loads WHERE loaded_at <= TIMESTAMPTZ '2027-01-02 00:00:00+00'),
gaps AS (SELECT *, epoch_us(coalesce(next, TIMESTAMPTZ '2027-01-02 00:00:00+00')) - epoch_us(loaded_at) AS us FROM pairs)
SELECT table_name, loaded_at, next, us // 1000000, CASE WHEN us > 604800000000 THEN 'error' ELSE 'warn' END
FROM gaps WHERE us > 86400000000"""
