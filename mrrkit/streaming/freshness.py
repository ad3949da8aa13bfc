"""Continuous freshness tracking of the raw tables that carry load times.

The load times of the six tables are read as streams, tagged with their
table name, unioned and reduced to the latest load time per table with a
streaming aggregation.  Its state is one row per table.  Each micro-batch
writes the complete (six-row) result, replacing the stored table, and the
grade is computed when the table is read, against the ``now`` of the
reader, so a table that stops receiving rows turns from pass to warn to
error without new input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mrrkit.operators.billing import DEFAULT_NOW, EXEMPT, LoadLimits, grade_freshness
from mrrkit.sources.schemas import FRESHNESS_TABLES
from mrrkit.sources.sinks import path_exists


def load_time_streams(spark: SparkSession, location: str) -> DataFrame:
    """One stream of (table_name, loaded_at) over the six raw tables."""
    from mrrkit.plans.continuous import raw_stream

    streams = [
        raw_stream(spark, location, t).select(F.lit(t).alias("table_name"), "loaded_at")
        for t in FRESHNESS_TABLES
    ]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def start_freshness_stream(
    loads: DataFrame, state_path: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain the latest load time per table at ``<state_path>/latest``."""
    root = state_path.rstrip("/")
    target = f"{root}/latest"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = (
        loads.groupBy("table_name")
        .agg(F.max("loaded_at").alias("max_loaded_at"))
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_freshness(
    spark: SparkSession,
    state_path: str,
    now: dt.datetime = DEFAULT_NOW,
    limits: LoadLimits = LoadLimits(),
    overrides: dict[str, LoadLimits | None] = EXEMPT,
) -> DataFrame:
    """Graded freshness of all six tables; tables with no rows yet grade as error."""
    names = spark.createDataFrame([(t,) for t in FRESHNESS_TABLES], "table_name string")
    target = f"{state_path.rstrip('/')}/latest"
    if path_exists(spark, target):
        latest = spark.read.schema("table_name string, max_loaded_at timestamp").parquet(target)
        latest = names.join(latest, "table_name", "left")
    else:
        latest = names.withColumn("max_loaded_at", F.lit(None).cast("timestamp"))
    return grade_freshness(latest, now, limits, overrides)
