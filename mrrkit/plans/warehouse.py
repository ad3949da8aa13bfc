"""The whole project as named views and tables of a catalog.

Sources are named tables; every model gets a lasting name in the target database, so
other sessions can query it.  Views are stored as SQL text, which is what a catalog keeps, and are
computed when read.  Tables are replaced in full.  Building twice gives the same models.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.functions.periods import DEFAULT_AS_OF, as_date
from mrrkit.operators import billing, movements, quality
from mrrkit.operators.partitions import deal
from mrrkit.operators.reports import DIMS
from mrrkit.operators.staging import STAGED_COLUMNS
from mrrkit.plans.workspace import Workspace
from mrrkit.sources.raw import read_table, register_sources
from mrrkit.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from mrrkit.sources.sinks import (
    cut_lineage, default_database, default_output_root, publish_named_table, remove_folder, shared_folder,
)

#: The model that each relation of the declared checks is published as, beside the staged views.
CHECKED_MODELS = {
    "enrich_subscriptions": "int__subscription_plan_join",
    "billed_ledger": "int__mrr_join",
    "collected_ledger": "int__subscription_payments_join",
    "movement_events": "int__mrr_movements",
} | {table: f"stg__{table}" for table in RAW_TABLES}


def _staged_view(source: str, table: str) -> str:
    types = {f.name: f.dataType.simpleString() for f in RAW_SCHEMAS[table]}
    columns = ", ".join(f"CAST({raw} AS {types[raw]}) AS {name}" for raw, name in STAGED_COLUMNS[table])
    return f"SELECT {columns} FROM {source}.{table}"


def _enriched_view(target: str) -> str:
    return f"""SELECT s.customer_id, s.subscription_id, s.plan_id, s.start_date, s.end_date, s.cancel_date, s.status,
       p.product_id, p.plan_price, p.plan_name, p.billing_type
FROM {target}.stg__subscriptions s JOIN {target}.stg__plans p ON s.plan_id = p.plan_id"""


def _monthly(amount: str) -> str:
    return f"CASE billing_type WHEN 'yearly' THEN {amount} / 12 WHEN 'monthly' THEN {amount} END"


def _dealt(parts: int | None, *keys: str) -> str:
    """A hint that deals the rows of a SELECT by their keys over ``parts`` partitions."""
    return "" if parts is None else f"/*+ REPARTITION({parts}, {', '.join(keys)}) */ "


def _ledger_view(target: str, as_of: dt.date, matches: str, amounts: dict[str, str], parts: int | None) -> str:
    """Live subscription months with their matches; months without one are added by an anti join.

    A left join could not split a subscription month with very many matches.
    """
    columns = """subscription_id, customer_id, plan_id, product_id, plan_name, billing_type, billing_month, status,
       invoice_id, invoice_status, """ + ", ".join(f"{_monthly(a)} AS {name}" for name, a in amounts.items())
    return f"""WITH periods AS (
    SELECT *, trunc(start_date, 'month') AS first_month,
           trunc(coalesce(cancel_date, end_date, DATE '{as_of}'), 'month') AS last_month
    FROM {target}.int__subscription_plan_join),
spine AS (
    SELECT *, explode(sequence(first_month, last_month, INTERVAL 1 MONTH)) AS billing_month
    FROM periods WHERE first_month <= last_month),
months AS (
    SELECT {_dealt(parts, 'subscription_id', 'match_month')}*,
        CASE billing_type WHEN 'monthly' THEN billing_month WHEN 'yearly' THEN add_months(
        first_month, 12 * CAST(floor(months_between(billing_month, first_month) / 12) AS INT)) END AS match_month
    FROM spine),
matches AS ({matches}),
ledger AS (
    SELECT m.*, i.invoice_id, i.invoice_status, i.amount
    FROM months m JOIN matches i ON m.subscription_id = i.subscription_id AND m.match_month = i.invoice_month
    UNION ALL
    SELECT m.*, NULL, NULL, NULL
    FROM months m LEFT ANTI JOIN (SELECT DISTINCT subscription_id, invoice_month FROM matches) i
      ON m.subscription_id = i.subscription_id AND m.match_month = i.invoice_month)
SELECT {columns} FROM ledger"""


def view_definitions(
    source: str, target: str, as_of: dt.date | str = DEFAULT_AS_OF, parts: int | None = None
) -> dict[str, str]:
    """The SQL of the twelve views, each after those that it reads.

    With ``parts``, the ledgers deal their large tables over so many partitions.
    """
    by_month, by_invoice = _dealt(parts, "subscription_id", "invoice_month"), _dealt(parts, "invoice_id")
    invoices = f"""SELECT {by_month}subscription_id, trunc(invoice_date, 'month') AS invoice_month, invoice_id,
           invoice_status, amount_due AS amount FROM {target}.stg__invoices"""
    paid = f"""SELECT {by_month}i.subscription_id, trunc(i.invoice_date, 'month') AS invoice_month, i.invoice_id,
           i.invoice_status, p.amount
    FROM (SELECT invoice_id, sum(amount_paid) AS amount
          FROM (SELECT {by_invoice}invoice_id, amount_paid FROM {target}.stg__payments WHERE payment_status = 'success')
          GROUP BY invoice_id) p
    JOIN (SELECT {by_invoice}* FROM {target}.stg__invoices) i ON p.invoice_id = i.invoice_id"""
    return {f"stg__{table}": _staged_view(source, table) for table in RAW_TABLES} | {
        "int__subscription_plan_join": _enriched_view(target),
        "int__mrr_join": _ledger_view(target, as_date(as_of), invoices, {
            "gross_monthly_amount": "plan_price", "net_monthly_amount": "amount"}, parts),
        "int__subscription_payments_join": _ledger_view(target, as_date(as_of), paid, {
            "collected_monthly_amount": "amount"}, parts),
    }


def build_revenue_warehouse(
    spark: SparkSession,
    location: str,
    as_of: dt.date | str = DEFAULT_AS_OF,
    now: dt.datetime = billing.DEFAULT_NOW,
    source_database: str | None = None,
    target_database: str | None = None,
    limits: billing.LoadLimits = billing.LoadLimits(),
    overrides: Mapping[str, billing.LoadLimits | None] = billing.EXEMPT,
) -> DataFrame:
    """Build, count and check every model; one row per source table and model.

    Without a ``source_database``, the tables of ``location`` are first named in a database
    of their own.  ``failed_checks`` counts the declared checks that a model fails.
    ``freshness`` grades each source's latest load by ``limits``; ``overrides`` gives a source its own, or
    None to exempt it.
    """
    if source_database is None:
        source_database = default_database("billing", location)
        register_sources(spark, location, source_database)
    target = target_database or default_database("warehouse", location)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {target}")
    parts = Workspace(spark, location, as_of, database=source_database).sized().parts
    views = view_definitions(source_database, target, as_of, parts)
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {target}.{name} AS {query}")

    root = default_output_root(spark, f"warehouse/{target}", location)
    cuts = f"{shared_folder(spark)}/mrrkit_cuts/warehouse-{uuid.uuid4().hex}"

    def months(view: str) -> DataFrame:
        """A ledger summed by subscription and month: read once for its reports, checks and row count."""
        rows = spark.table(f"{target}.{view}")
        sums = [F.sum(c).alias(c) for c in rows.columns if c.endswith("_amount")]
        return cut_lineage(
            deal(rows, parts, "subscription_id").groupBy(*DIMS, "subscription_id").agg(
                *sums, F.count(F.lit(1)).alias("ledger_rows")), f"{cuts}/{view}")

    def report(ledger: DataFrame, amount: str, name: str) -> DataFrame:
        return ledger.groupBy(*DIMS).agg(F.sum(amount).alias(name))

    def publish(name: str, rows: DataFrame) -> DataFrame:
        return publish_named_table(rows, f"{target}.{name}", f"{root}/{name}")

    try:
        billed, collected = months("int__mrr_join"), months("int__subscription_payments_join")
        events = publish("int__mrr_movements", movements.movement_events(
            spark.table(f"{target}.int__subscription_plan_join")))
        tables = {
            "int__mrr_movements": events,
            "mart__gross_mrr": publish("mart__gross_mrr", report(billed, "gross_monthly_amount", "gross_mrr")),
            "mart__net_mrr": publish("mart__net_mrr", report(billed, "net_monthly_amount", "net_mrr")),
            "mart__collected_mrr": publish(
                "mart__collected_mrr", report(collected, "collected_monthly_amount", "collected_mrr")),
            "mart__movements_mrr": publish("mart__movements_mrr", movements.mrr_movements(events)),
        }
        ledgers = {"int__mrr_join": billed, "int__subscription_payments_join": collected}
        models = {name: ledgers[name] if name in ledgers else spark.table(f"{target}.{name}") for name in views} | tables
        sources = {name: read_table(spark, source_database, name) for name in RAW_TABLES}

        checks = quality.quality_report(spark, {name: models[model] for name, model in CHECKED_MODELS.items()}, parts=parts)
        published = F.create_map(*[F.lit(x) for pair in CHECKED_MODELS.items() for x in pair])
        failed = checks.groupBy(published[F.col("table_name")].alias("relation_name")).agg(
            F.count_if(F.col("status") == "fail").alias("failed"))
        graded = billing.source_freshness(
            {n: df for n, df in sources.items() if overrides.get(n, limits) is not None}, now, limits, dict(overrides)
        ).select(F.col("table_name").alias("relation_name"), F.col("status").alias("freshness"))

        def counted(name: str, kind: str, rows: DataFrame) -> DataFrame:
            number = F.sum("ledger_rows") if name in ledgers else F.count(F.lit(1))
            return rows.agg(F.coalesce(number, F.lit(0)).alias("row_count")).select(
                F.lit(name).alias("relation_name"), F.lit(kind).alias("kind"), "row_count")

        counts = reduce(DataFrame.unionByName, [
            *(counted(n, "source", df) for n, df in sources.items()),
            *(counted(n, "table" if n in tables else "view", df) for n, df in models.items()),
        ])
        failures = F.when(F.col("kind") != "source", F.coalesce("failed", F.lit(0)))
        summary = (
            counts.join(failed, "relation_name", "left").join(graded, "relation_name", "left")
            .select("relation_name", "kind", "row_count", failures.alias("failed_checks"), "freshness")
        )
        return spark.createDataFrame(summary.collect(), summary.schema)  # 26 rows
    finally:
        remove_folder(spark, cuts)
