"""Full rebuild of the revenue marts for one ``as_of``.

Publishes the nine staged views, the enriched subscriptions and the two
ledgers as views, and writes five tables (movement events and the gross,
net, collected and movements reports), each replaced in full.

Restart safety: every table is written with Spark's overwrite mode, whose
file commit only exposes a dataset when its job commits, and every run
rewrites all five tables from the raw data.  A run stopped midway therefore
leaves at worst a table from the previous run or a table being replaced; the
next run replaces all of them, so nothing partial, stale or doubled survives
it.  The rebuild is deterministic, so a second run on the same inputs gives
the same outputs.

Cost: the gross and net reports come from one aggregation of the billed
ledger, written once to the shared folder (it holds one row per month and
plan); the ledger row counts are summed from the same aggregates, so each
ledger is computed once for its tables and its count.  All row counts are
collected in a single job.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.functions.periods import DEFAULT_AS_OF, SUBSCRIPTION_YEAR
from mrrkit.operators import cleaning, movements, reports
from mrrkit.operators.reports import DIMS
from mrrkit.plans.workspace import Workspace
from mrrkit.sources.schemas import RAW_TABLES
from mrrkit.sources.sinks import (
    cut_lineage,
    publish_table,
    publish_view,
    remove_folder,
    shared_folder,
)

TABLES = ("movement_events", "gross_mrr", "net_mrr", "collected_mrr", "mrr_movements")


def refresh_revenue_marts(
    spark: SparkSession,
    location: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    output_root: str | None = None,
    yearly_match: str = SUBSCRIPTION_YEAR,
) -> DataFrame:
    """Rebuild every view and table; return (output_name, kind, row_count) per output."""
    ws = Workspace(spark, location, as_of, yearly_match, output_root, job="revenue_marts")
    views: dict[str, DataFrame] = {}
    for table in RAW_TABLES:
        views[f"stage_{table}"] = publish_view(ws.staged(table), f"stage_{table}")
    views["enrich_subscriptions"] = publish_view(ws.enriched(), "enrich_subscriptions")
    publish_view(ws.billed(), "billed_ledger")
    publish_view(ws.collected(), "collected_ledger")

    # One aggregation per ledger, over its months, feeds both its reports and its row count.
    # The independent writes are submitted together from driver threads, so
    # their small jobs share the cluster instead of running one by one; only
    # the movements report waits for the events table it reads.
    billed_agg = ws.billed_months().groupBy(*DIMS).agg(
        F.sum("gross_monthly_amount").alias("gross_mrr"),
        F.sum("net_monthly_amount").alias("net_mrr"),
        F.sum("ledger_rows").alias("ledger_rows"),
    )
    collected_agg = ws.collected_months().groupBy(*DIMS).agg(
        F.sum("collected_monthly_amount").alias("collected_mrr"),
        F.sum("ledger_rows").alias("ledger_rows"),
    )

    cuts = f"{shared_folder(spark)}/mrrkit_cuts/refresh-{uuid.uuid4().hex}"

    def movement_tables() -> tuple[DataFrame, DataFrame]:
        events = publish_table(ws.events(), ws.output_path("movement_events"))
        return events, publish_table(
            movements.mrr_movements(events), ws.output_path("mrr_movements"))

    with ThreadPoolExecutor(max_workers=3) as pool:
        moving = pool.submit(movement_tables)
        billed_job = pool.submit(cut_lineage, billed_agg, f"{cuts}/billed_cells")
        collected_job = pool.submit(cut_lineage, collected_agg, f"{cuts}/collected_cells")
        billed_cells, collected_cells = billed_job.result(), collected_job.result()
        reports_written = {
            name: pool.submit(publish_table, cells.select(*DIMS, name), ws.output_path(name))
            for name, cells in (("gross_mrr", billed_cells), ("net_mrr", billed_cells),
                                ("collected_mrr", collected_cells))
        }
        events, movements_report = moving.result()
        written = {name: job.result() for name, job in reports_written.items()}
    written["movement_events"] = events
    written["mrr_movements"] = movements_report

    # All row counts in one job: a union of one-row aggregates.
    counts = [_count(df, name, "view") for name, df in views.items()]
    counts += [
        billed_cells.agg(F.sum("ledger_rows").alias("row_count")).select(
            F.lit("billed_ledger").alias("output_name"), F.lit("view").alias("kind"), "row_count"),
        collected_cells.agg(F.sum("ledger_rows").alias("row_count")).select(
            F.lit("collected_ledger").alias("output_name"), F.lit("view").alias("kind"),
            "row_count"),
    ]
    counts += [_count(written[name], name, "table") for name in TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    rows = out.select(
        "output_name", "kind", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    ).collect()
    # The cell aggregates were only needed for this run's tables and counts.
    remove_folder(spark, cuts)
    return spark.createDataFrame(rows, "output_name string, kind string, row_count bigint")


def clean_billing_tables(spark: SparkSession, location: str, output_root: str | None = None) -> DataFrame:
    """Write the clean rows of each raw table, and a quarantine of the rows that break a check, which it returns.

    Every run replaces all ten tables in full.
    """
    ws = Workspace(spark, location, output_root=output_root, job="clean_billing")
    cuts = f"{shared_folder(spark)}/mrrkit_cuts/clean-{uuid.uuid4().hex}"
    clean: dict[str, DataFrame] = {}
    bad = []
    try:
        for table in RAW_TABLES:  # tables stand after those that they refer to
            checked = cut_lineage(cleaning.with_failed_columns(ws.raw(table), table, clean), f"{cuts}/{table}")
            passed = checked.where(F.size("failed_columns") == 0).drop("failed_columns")
            clean[table] = publish_table(passed, ws.output_path(table))
            bad.append(cleaning.quarantined(checked, table))
        return publish_table(reduce(DataFrame.unionByName, bad), ws.output_path("quarantine"))
    finally:
        remove_folder(spark, cuts)


def _count(df: DataFrame, name: str, kind: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("output_name"), F.lit(kind).alias("kind"), "row_count"
    )


def _refresh_counts_sql() -> str:
    """Reference SQL (DuckDB) for the row counts a refresh reports."""
    from mrrkit.operators.ledgers import ledger_ctes
    from mrrkit.operators.movements import movement_ctes, mrr_movements_cte

    dims = ", ".join(DIMS)
    parts = [f"SELECT 'stage_{t}' AS output_name, 'view' AS kind, count(*) AS row_count FROM {t}"
             for t in RAW_TABLES]
    parts += [
        "SELECT 'enrich_subscriptions', 'view', count(*) FROM enriched",
        "SELECT 'billed_ledger', 'view', count(*) FROM billed",
        "SELECT 'collected_ledger', 'view', count(*) FROM collected",
        "SELECT 'movement_events', 'table', count(*) FROM events",
        f"SELECT 'gross_mrr', 'table', count(*) FROM (SELECT DISTINCT {dims} FROM billed)",
        f"SELECT 'net_mrr', 'table', count(*) FROM (SELECT DISTINCT {dims} FROM billed)",
        f"SELECT 'collected_mrr', 'table', count(*) FROM (SELECT DISTINCT {dims} FROM collected)",
        "SELECT 'mrr_movements', 'table', count(*) FROM movements",
    ]
    union = "\nUNION ALL\n".join(parts)
    return f"""WITH {ledger_ctes()},
{movement_ctes()},
{mrr_movements_cte()}
{union}"""


REFRESH_REVENUE_MARTS_SQL = _refresh_counts_sql()


def read_marts(spark: SparkSession, output_root: str) -> dict[str, DataFrame]:
    """Scans of the five stored tables of a refresh, reports in their documented order."""
    root = output_root.rstrip("/")
    out = {name: spark.read.parquet(f"{root}/{name}") for name in TABLES}
    out["gross_mrr"] = reports.oldest_first(out["gross_mrr"])
    out["net_mrr"] = reports.oldest_first(out["net_mrr"])
    out["collected_mrr"] = reports.newest_first(out["collected_mrr"])
    return out
