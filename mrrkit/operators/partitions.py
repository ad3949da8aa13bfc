"""Dealing the rows of large tables over enough partitions.

After a shuffle Spark merges partitions until they hold some 64 MB of compressed rows.
Rows of a few ids compress so well that one task then sorts or hashes many millions of them, in
over twenty times the memory.  Partitions of a given number are not merged, so steps that hold a row for
each id of a large table are dealt over a number that grows with the rows.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of all tables of a job together for each partition.
TASK_ROWS = 1_000_000


def partitions_for(*tables: DataFrame) -> int | None:
    """How many partitions the rows of all tables need, counted in one job.

    None if they are fewer than the cores: Spark then makes a partition for each core by itself.
    """
    counts = reduce(DataFrame.unionByName, [t.agg(F.count(F.lit(1)).alias("n")) for t in tables])
    needed = math.ceil((counts.agg(F.sum("n")).first()[0] or 0) / TASK_ROWS)
    return needed if needed >= tables[0].sparkSession.sparkContext.defaultParallelism else None


def deal(df: DataFrame, parts: int | None, *keys: str) -> DataFrame:
    """Deal rows by their keys over ``parts`` partitions; None leaves the rows to Spark."""
    return df if parts is None else df.repartition(parts, *keys)
