"""Alerts for raw tables that stopped being loaded, raised without a new row to set them off.

Two kinds of rows reach the stream: load times of the tables, and ticks of a clock.  A tick
tells every table what time it is, and a table whose latest load is then older than its limit raises an
alert.  The clock is data like any other, so a silence that passes its limit while the
stream is stopped is found at the first tick after the restart.

What was last loaded and which alert was raised is kept as the stream's state, so each silence warns once
and becomes an error once.  A newer load ends it.  Each task passes on only
its latest load time, so the state of a table is never fed with all of its rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator
from functools import reduce

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from mrrkit.operators.billing import EXEMPT, LoadLimits
from mrrkit.operators.restatements import utc_timestamp
from mrrkit.sources.sinks import path_exists

LEVELS = ("pass", "warn", "error")
_ALERT = "table_name string, last_loaded long, alerted long, status string"


def _latest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    latest = [m for m in (pc.max(b.column(0)).as_py() for b in batches) if m is not None]
    yield pa.RecordBatch.from_pydict({"loaded": pa.array([max(latest)] if latest else [], pa.int64())})


def latest_loads(streams: dict[str, DataFrame]) -> DataFrame:
    """(table_name, loaded, now) with the latest ``loaded_at`` that each task saw, in microseconds."""
    return reduce(DataFrame.unionByName, [
        stream.select(F.unix_micros("loaded_at").alias("loaded")).mapInArrow(_latest, "loaded long").select(
            F.lit(name).alias("table_name"), "loaded", F.lit(None).cast("long").alias("now"))
        for name, stream in streams.items()
    ])


def clock_ticks(ticks: DataFrame, tables: list[str]) -> DataFrame:
    """One row for each table and tick of a stream with a ``timestamp`` column, such as Spark's ``rate`` source."""
    return ticks.select(
        F.explode(F.array(*[F.lit(t) for t in tables])).alias("table_name"), F.lit(None).cast("long").alias("loaded"),
        F.unix_micros("timestamp").alias("now"))


def _watch(limits: dict[str, tuple[int, int]]):
    def watch(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, raised = state.get if state.exists else (None, 0)
        now = None
        for frame in frames:
            loads, ticks = frame["loaded"].dropna(), frame["now"].dropna()
            if len(loads) and (last is None or int(loads.max()) > last):
                last, raised = int(loads.max()), 0
            if len(ticks):
                now = int(ticks.max()) if now is None else max(now, int(ticks.max()))
        if now is not None:
            level = 2 if last is None else sum(now - last > limit * 1_000_000 for limit in limits[key[0]])
            if level > raised:
                raised = level
                yield pd.DataFrame({
                    "table_name": [key[0]], "last_loaded": pd.array([last], "Int64"), "alerted": [now],
                    "status": [LEVELS[level]]})
        state.update((last, raised))

    return watch


def start_alert_stream(
    loads: dict[str, DataFrame],
    ticks: DataFrame,
    state_path: str,
    limits: LoadLimits = LoadLimits(),
    overrides: dict[str, LoadLimits | None] = EXEMPT,
    available_now: bool = True,
) -> StreamingQuery:
    """Add an alert to ``<state_path>/alerts`` whenever a table has been silent for longer than its limit.

    ``loads`` are streams of the tables with ``loaded_at``, ``ticks`` a stream with a ``timestamp``.
    ``limits`` hold for every table; ``overrides`` gives a table its own, or None to leave it out.
    A table that was never loaded is an error at the first tick.
    """
    root = state_path.rstrip("/")
    own = {t: overrides.get(t, limits) for t in loads}
    watched = {t: (limit.warn_seconds, limit.error_seconds) for t, limit in own.items() if limit is not None}
    rows = latest_loads({t: loads[t] for t in watched}).unionByName(clock_ticks(ticks, list(watched)))
    alerts = rows.groupBy("table_name").applyInPandasWithState(
        _watch(watched), _ALERT, "last long, raised int", "append", GroupStateTimeout.NoTimeout)
    writer = alerts.writeStream.format("parquet").outputMode("append").option("path", f"{root}/alerts").option(
        "checkpointLocation", f"{root}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def add_tick(spark: SparkSession, now: dt.datetime, path: str) -> None:
    """Let the clock stored at ``path`` tick once."""
    spark.range(1).select(utc_timestamp(now).alias("timestamp")).write.mode("append").parquet(path)


def read_alerts(spark: SparkSession, state_path: str) -> DataFrame:
    """All alerts raised so far: the table, its latest load then, the time of the alert and how serious it is."""
    path = f"{state_path.rstrip('/')}/alerts"
    raised = spark.read.schema(_ALERT).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _ALERT)
    return raised.select(
        "table_name", F.timestamp_micros("last_loaded").alias("last_loaded_at"),
        F.timestamp_micros("alerted").alias("alerted_at"),
        F.floor((F.col("alerted") - F.col("last_loaded")) / 1_000_000).cast("bigint").alias("silent_seconds"), "status")
