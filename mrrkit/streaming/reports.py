"""Keeping the net and collected MRR reports current from streams.

Invoices or payments arrive as a stream; subscriptions and plans are
tables.  A late invoice or payment restates the report cells of the months
it feeds, so the stored report is partitioned by month and each micro-batch
rewrites only the partitions of the months it touches.  Partitions are a
fixed number of month buckets (``month_bucket``), not single months: far
future stop dates (a 9999-12-31 sentinel spans about 96,000 months) would
otherwise make one folder per month.

1. The batch's rows are appended to a received-rows log, partitioned by a
   bucket and by batch id (invoices by their month, payments by their invoice).  Replaying a batch
   after a failure rewrites the same partitions, so no row is ever counted
   twice.
2. The months the batch feeds are found by matching its rows to the spine of
   the subscriptions they belong to (monthly: the invoice month; yearly: the
   twelve months of that subscription year).
3. Every month of the touched buckets is recomputed in full from the
   received rows that can feed it (the log buckets of the same months, and of
   the eleven months before them for yearly plans), and the buckets are
   swapped in with dynamic partition overwrite.  The result of a month is the batch report's result for it,
   so after the whole stream the stored report equals the batch report over
   all rows.

Subscriptions, plans and, for payments, invoices change between runs too.  A
digest of these tables is kept with the report; when it differs, the report is
written anew from all received rows, so payments that came before their
invoice, and new or changed subscriptions, all count.

Progress (which source files were processed) is kept in the stream's
checkpoint under the job's state folder; a restarted stream resumes from the
last committed batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mrrkit.functions.periods import DEFAULT_AS_OF, SUBSCRIPTION_YEAR
from mrrkit.operators import ledgers, reports
from mrrkit.operators.reports import DIMS
from mrrkit.operators.staging import STAGED_COLUMNS, stage
from mrrkit.sources.sinks import committed, overwrite_partitions, path_exists, publish_table

MONTH_BUCKETS = 64


def month_bucket(month: F.Column | str, buckets: int = MONTH_BUCKETS) -> F.Column:
    """Partition bucket of a month start: months since year 0, modulo ``buckets``."""
    m = F.col(month) if isinstance(month, str) else month
    return F.pmod(F.year(m) * 12 + F.month(m) - 1, F.lit(buckets))


REPORT_SCHEMAS = {
    "net_mrr": T.StructType(
        [
            T.StructField("product_id", T.LongType()),
            T.StructField("plan_id", T.LongType()),
            T.StructField("plan_name", T.StringType()),
            T.StructField("billing_type", T.StringType()),
            T.StructField("net_mrr", T.DoubleType()),
            T.StructField("billing_month", T.DateType()),
            T.StructField("month_bucket", T.IntegerType()),
        ]
    ),
    "collected_mrr": T.StructType(
        [
            T.StructField("product_id", T.LongType()),
            T.StructField("plan_id", T.LongType()),
            T.StructField("plan_name", T.StringType()),
            T.StructField("billing_type", T.StringType()),
            T.StructField("collected_mrr", T.DoubleType()),
            T.StructField("billing_month", T.DateType()),
            T.StructField("month_bucket", T.IntegerType()),
        ]
    ),
}


class RestatingReport:
    """A month-partitioned report kept current from one stream of rows.

    ``measure`` is ``net_mrr`` (stream of raw invoices) or ``collected_mrr``
    (stream of raw payments).
    """

    def __init__(
        self,
        spark: SparkSession,
        measure: str,
        enriched: DataFrame,
        invoices: DataFrame | None,
        state_path: str,
        as_of: dt.date | str = DEFAULT_AS_OF,
        yearly_match: str = SUBSCRIPTION_YEAR,
    ):
        if measure not in REPORT_SCHEMAS:
            raise ValueError(f"measure must be one of {sorted(REPORT_SCHEMAS)}")
        if measure == "collected_mrr" and invoices is None:
            raise ValueError("collected_mrr needs the staged invoices table")
        self.spark = spark
        self.measure = measure
        self.enriched = enriched
        self.invoices = invoices
        self.as_of = as_of
        self.yearly_match = yearly_match
        root = state_path.rstrip("/")
        self.report_path = f"{root}/report"
        self.digest_path = f"{root}/tables"
        self.log_path = f"{root}/received"
        self.checkpoint_path = f"{root}/checkpoint"

    # received rows ----------------------------------------------------------
    @property
    def _log_table(self) -> str:
        return "invoices" if self.measure == "net_mrr" else "payments"

    def _log_schema(self) -> T.StructType:
        fields = [T.StructField(dst, _staged_type(self._log_table, dst))
                  for _, dst in STAGED_COLUMNS[self._log_table]]
        return T.StructType(fields + [
            T.StructField("invoice_bucket", T.IntegerType()),
            T.StructField("batch_id", T.LongType()),
        ])

    def received(self, invoice_buckets: list[int] | None = None) -> DataFrame:
        """Staged rows received so far, optionally only those of some invoice-month buckets.

        The log of invoices is partitioned by the month bucket of the invoice
        month, so a bucket filter prunes whole folders.  Payments do not know
        that month; theirs is partitioned by invoice and always read in full.
        """
        schema = self._log_schema()
        if path_exists(self.spark, self.log_path):
            rows = self.spark.read.schema(schema).parquet(self.log_path)
        else:
            rows = self.spark.createDataFrame([], schema)
        if invoice_buckets is not None:
            rows = rows.where(F.col("invoice_bucket").isin(invoice_buckets))
        return rows.drop("batch_id")

    def _log_rows(self, staged: DataFrame) -> DataFrame:
        """The batch's rows to log, tagged with their invoice-month bucket."""
        if self.measure == "net_mrr":
            return staged.withColumn(
                "invoice_bucket", month_bucket(F.trunc("invoice_date", "month")))
        # A payment may come before its invoice, so all are kept, whatever invoices are known.
        return staged.where(F.col("payment_status") == "success").withColumn(
            "invoice_bucket", F.pmod(F.xxhash64("invoice_id"), F.lit(MONTH_BUCKETS)).cast("int"))

    # report -------------------------------------------------------------------
    def _spine(self) -> DataFrame:
        return ledgers.month_spine(self.enriched, self.as_of)

    def _report_for(self, spine: DataFrame, invoice_buckets: list[int] | None = None) -> DataFrame:
        received = self.received(invoice_buckets)
        if self.measure == "net_mrr":
            ledger = ledgers.billed_from_spine(spine, received.drop("invoice_bucket"),
                                               self.yearly_match)
            return reports.net_mrr(ledger)
        ledger_rows = received.select("invoice_id", "amount_paid", "payment_status")
        ledger = ledgers.collected_from_spine(spine, self.invoices, ledger_rows, self.yearly_match)
        return reports.collected_mrr(ledger)

    def _bucketed(self, report: DataFrame) -> DataFrame:
        columns = [f.name for f in REPORT_SCHEMAS[self.measure].fields if f.name != "month_bucket"]
        return report.select(*columns, month_bucket("billing_month").alias("month_bucket"))

    def _write(self, report: DataFrame) -> None:
        """Swap in the buckets ``report`` holds rows for; other buckets stay."""
        overwrite_partitions(
            self._bucketed(report).hint("rebalance", "month_bucket"), self.report_path,
            ["month_bucket"],
        )

    def initialize(self) -> None:
        """Write every report cell from the rows received so far, once.

        The first write replaces the whole folder, so its job commit leaves a
        success marker at the root; later bucket swaps keep that marker, and
        its presence tells a restarted job that the report is complete.
        """
        if not committed(self.spark, self.report_path):
            self._rebuild(self._tables_digest())

    def _tables_digest(self) -> tuple:
        """Row counts and summed row hashes of the tables that the report reads beside its stream."""
        found = []
        for table in filter(None, (self.enriched, self.invoices)):
            row = F.xxhash64(*table.columns).cast("decimal(20,0)")
            found += table.agg(F.count(F.lit(1)), F.sum(row).cast("string")).first()
        return tuple(map(str, found))

    def _rebuild(self, digest: tuple) -> None:
        publish_table(
            self._bucketed(self._report_for(self._spine())).hint("rebalance", "month_bucket"),
            self.report_path,
            partition_by=["month_bucket"],
        )
        # Written last: if the run stops before, the next one rebuilds again.
        publish_table(self.spark.createDataFrame([(" ".join(digest),)], "digest string"), self.digest_path)

    def refresh(self) -> None:
        """Write the whole report anew if the tables beside the stream have changed."""
        digest = self._tables_digest()
        if committed(self.spark, self.digest_path):
            if self.spark.read.parquet(self.digest_path).first()["digest"] == " ".join(digest):
                return
        self._rebuild(digest)

    def read(self) -> DataFrame:
        """The stored report, columns in report order."""
        stored = self.spark.read.schema(REPORT_SCHEMAS[self.measure]).parquet(self.report_path)
        return stored.select(*DIMS, self.measure)

    # one micro-batch ------------------------------------------------------------
    def _touched_months(self, logged: DataFrame) -> DataFrame:
        if self.measure == "net_mrr":
            rows = logged.select("subscription_id", "invoice_date")
        else:
            rows = self.invoices.join(
                logged.select("invoice_id").distinct(), "invoice_id", "left_semi"
            ).select("subscription_id", "invoice_date")
        keys = rows.select(
            "subscription_id", F.trunc("invoice_date", "month").alias("lookup_month")
        ).distinct()
        subs = self.enriched.join(keys.select("subscription_id").distinct(), "subscription_id",
                                  "left_semi")
        spine = ledgers.keyed_spine(ledgers.month_spine(subs, self.as_of), self.yearly_match)
        return spine.join(keys, ["subscription_id", "lookup_month"], "left_semi").select(
            "billing_month"
        ).distinct()

    def _feeding_buckets(self, month_buckets: list[int]) -> list[int]:
        """Invoice-month buckets whose invoices can match months of ``month_buckets``.

        A monthly plan matches invoices of the same month; a yearly plan under
        the subscription-year rule matches the invoice of its anchor month, up
        to eleven months earlier.
        """
        if self.yearly_match != SUBSCRIPTION_YEAR:
            return sorted(month_buckets)
        return sorted({(b - k) % MONTH_BUCKETS for b in month_buckets for k in range(12)})

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        staged = stage(batch, self._log_table)
        logged = self._log_rows(staged).persist()
        try:
            # Rebalancing by bucket writes about one file per bucket instead
            # of one per bucket and task; adaptive execution still splits a
            # bucket that holds a large share of the batch.
            overwrite_partitions(
                logged.withColumn("batch_id", F.lit(batch_id).cast("long"))
                .hint("rebalance", "invoice_bucket"),
                self.log_path,
                ["invoice_bucket", "batch_id"],
            )
            if not committed(self.spark, self.report_path):
                # First batch of a new report: every cell, from the whole log.
                self.initialize()
                return
            # At most MONTH_BUCKETS small integers: a bounded driver-side list
            # that lets both the spine and the log be pruned by bucket.
            touched = sorted(
                r[0] for r in self._touched_months(logged)
                .select(month_bucket("billing_month").alias("b")).distinct().collect()
            )
            if not touched:
                return
            spine = self._spine().where(month_bucket("billing_month").isin(touched))
            feeding = self._feeding_buckets(touched) if self.measure == "net_mrr" else None
            self._write(self._report_for(spine, feeding))
        finally:
            logged.unpersist()

    def start(self, stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Start consuming ``stream`` (raw rows).

        The first batch writes the whole report; call :meth:`initialize` after
        a run that may have received no batch at all.
        """
        writer = (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint_path)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()


def _staged_type(table: str, staged_name: str) -> T.DataType:
    from mrrkit.sources.schemas import RAW_SCHEMAS

    raw_name = dict((dst, src) for src, dst in STAGED_COLUMNS[table])[staged_name]
    return RAW_SCHEMAS[table][raw_name].dataType
