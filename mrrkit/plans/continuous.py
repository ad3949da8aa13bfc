"""Named jobs that keep stored results current: streams and incremental merges.

Each job keeps its state (stored table, received-rows log, stream
checkpoint) in a folder of its own under the shared folder, derived from the
job name, the source location and a report's ``as_of``, so reruns over the same source resume
where the last run stopped.  Streams run with an ``availableNow`` trigger:
they process everything that has arrived, commit, and stop; scheduling the
job again picks up new files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mrrkit.functions.periods import DEFAULT_AS_OF
from mrrkit.operators.billing import DEFAULT_NOW, EXEMPT, LoadLimits
from mrrkit.operators.staging import stage
from mrrkit.plans.workspace import Workspace
from mrrkit.sources.raw import read_source, source_path
from mrrkit.sources.schemas import FRESHNESS_TABLES, RAW_SCHEMAS
from mrrkit.sources.sinks import is_directory, state_folder
from mrrkit.streaming.alerts import add_tick, read_alerts, start_alert_stream
from mrrkit.streaming.freshness import load_time_streams, read_freshness, start_freshness_stream
from mrrkit.streaming.reports import RestatingReport
from mrrkit.streaming.upserts import merge_customer_versions, merge_late_payments as merge_payments


#: Noon: by then the load of the morning is overdue if it has not come.
DEFAULT_TICK = DEFAULT_NOW + dt.timedelta(hours=12)


def raw_stream(spark: SparkSession, location: str, table: str, max_files: int = 1000) -> DataFrame:
    """A raw table read as a file stream: every new file is a batch of new rows.

    A table stored as a folder of part files is streamed from that folder; a
    table stored as a single file is streamed from its parent folder,
    filtered to that file name.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table]).option("maxFilesPerTrigger", max_files)
    # By default files a week older than the newest one seen are skipped; a late file must count.
    reader = reader.option("maxFileAge", "36500d")
    path = source_path(location, table)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(location)


def _run_report_stream(
    spark: SparkSession, location: str, measure: str, stream_table: str, as_of
) -> DataFrame:
    ws = Workspace(spark, location, as_of)
    invoices = ws.staged("invoices") if measure == "collected_mrr" else None
    report = RestatingReport(
        spark, measure, ws.enriched(), invoices,
        state_folder(spark, f"streaming_{measure}/{ws.as_of}", location), as_of,
    )
    query = report.start(raw_stream(spark, location, stream_table))
    query.awaitTermination()
    report.initialize()
    report.refresh()
    return report.read()


def streaming_collected_mrr(
    spark: SparkSession, location: str, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Collected MRR kept current while payments arrive as a stream."""
    return _run_report_stream(spark, location, "collected_mrr", "payments", as_of)


def streaming_net_mrr(
    spark: SparkSession, location: str, as_of: dt.date | str = DEFAULT_AS_OF
) -> DataFrame:
    """Net MRR kept current while invoices arrive as a stream."""
    return _run_report_stream(spark, location, "net_mrr", "invoices", as_of)


def streaming_source_freshness(
    spark: SparkSession, location: str, now: dt.datetime = DEFAULT_NOW,
    limits: LoadLimits = LoadLimits(), overrides: dict[str, LoadLimits | None] = EXEMPT,
) -> DataFrame:
    """Latest load time per raw table tracked from streams, graded at ``now``."""
    state = state_folder(spark, "streaming_source_freshness", location)
    query = start_freshness_stream(load_time_streams(spark, location), state)
    query.awaitTermination()
    return read_freshness(spark, state, now, limits, overrides)


def silent_source_alerts(
    spark: SparkSession, location: str, now: dt.datetime = DEFAULT_TICK,
    limits: LoadLimits = LoadLimits(), overrides: dict[str, LoadLimits | None] = EXEMPT,
) -> DataFrame:
    """Raise an alert for each raw table that is silent at ``now``, and return all alerts so far.

    Scheduled again with a later ``now``, the job raises only alerts that are new.
    """
    state = state_folder(spark, "silent_source_alerts", location)
    clock = f"{state}/clock"
    add_tick(spark, now, clock)
    loads = {t: raw_stream(spark, location, t).select("loaded_at") for t in FRESHNESS_TABLES}
    ticks = spark.readStream.schema("timestamp timestamp").option("maxFileAge", "36500d").parquet(clock)
    start_alert_stream(loads, ticks, state, limits, overrides).awaitTermination()
    return read_alerts(spark, state)


def merge_late_payments(spark: SparkSession, location: str) -> DataFrame:
    """Bring the stored per-invoice collected table up to date with newly loaded payments."""
    table = f"{state_folder(spark, 'merge_late_payments', location)}/collected_per_invoice"
    merged = merge_payments(spark, read_source(spark, location, "payments"), table)
    return merged.select("invoice_id", "collected_amount")


def current_customers(spark: SparkSession, location: str) -> DataFrame:
    """Upsert newly delivered customer versions into the current customer table."""
    table = f"{state_folder(spark, 'current_customers', location)}/customers"
    return merge_customer_versions(spark, read_source(spark, location, "customers"), table)


def staged_stream(spark: SparkSession, location: str, table: str) -> DataFrame:
    """A raw table as a stream, projected onto its staged columns."""
    return stage(raw_stream(spark, location, table), table)
