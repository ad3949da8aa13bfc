"""Monthly series without gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mrrkit.functions.periods import month_sequence


def fill_months(
    rows: DataFrame, by: list[str], month: str, measures: list[str], last: Column | None = None
) -> DataFrame:
    """Add the missing months of each series, with every measure at 0.

    ``rows`` are aggregated figures with at most one row per ``by`` and month.
    A series runs from its first month to ``last`` (by default its own last
    month).  Each row is spread over the gap that follows it, so the figures
    are computed once and no calendar is joined.
    """
    order = Window.partitionBy(*by).orderBy(month)
    end = F.col(month) if last is None else last
    until = F.coalesce(F.add_months(F.lead(month).over(order), -1), end)
    spread = rows.withColumn("_until", until).select(
        *by, *measures, F.col(month).alias("_known"),
        F.explode(month_sequence(F.col(month), F.col("_until"))).alias(month),
    )
    known = F.col(month) == F.col("_known")
    return spread.select(*by, month, *[F.when(known, F.col(m)).otherwise(0).alias(m) for m in measures])
