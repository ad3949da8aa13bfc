"""Incremental upserts into stored tables, keyed by id, driven by load times.

A stored table is split into a fixed number of buckets by a hash of its key
(``bucket=<n>`` folders).  Every row carries the latest load time merged into
it, so each bucket's watermark is the greatest load time among its rows and
is committed together with them.  A run:

1. reads the bucket watermarks (one row per bucket, at most ``buckets`` rows);
2. reads the source rows loaded after their own bucket's watermark (all rows
   for a bucket that holds nothing yet);
3. merges them with the stored rows of the buckets they fall in;
4. swaps in only those buckets (dynamic partition overwrite) after writing
   the merged rows to a staging folder of the run, so the write never reads
   the files it replaces.

A run with no new rows changes nothing.  A run stopped midway leaves every
bucket either as it was or fully merged, each with its own matching
watermark, so the next run neither loses nor doubles rows.  The work of a
run is proportional to the new rows and the buckets they touch, not to the
whole table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mrrkit.sources.sinks import (
    cut_lineage,
    overwrite_partitions,
    path_exists,
    remove_folder,
    shared_folder,
)

DEFAULT_BUCKETS = 64

COLLECTED_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("invoice_id", T.LongType()),
        T.StructField("collected_amount", T.DoubleType()),
        T.StructField("merged_through", T.TimestampType()),
    ]
)

CUSTOMER_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def key_bucket(key: str, buckets: int) -> Column:
    """Stable bucket of a key: xxhash64 modulo the bucket count."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


class BucketedTable:
    """A keyed table stored in hash buckets, each with its own load-time watermark."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType,
        key: str,
        watermark: str,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self.watermark = watermark
        self.buckets = buckets

    def _stored(self) -> DataFrame:
        full = T.StructType(self.schema.fields + [T.StructField("bucket", T.IntegerType())])
        if path_exists(self.spark, self.path):
            return self.spark.read.schema(full).parquet(self.path)
        return self.spark.createDataFrame([], full)

    def read(self) -> DataFrame:
        return self._stored().drop("bucket")

    def new_rows(self, rows: DataFrame, loaded: str = "loaded_at") -> DataFrame:
        """Source rows (with a ``bucket`` column) loaded after their bucket's watermark."""
        marks = self._stored().groupBy("bucket").agg(F.max(self.watermark).alias("__mark"))
        tagged = rows.withColumn("bucket", key_bucket(self.key, self.buckets))
        return (
            tagged.join(marks, "bucket", "left")
            .where(F.col("__mark").isNull() | (F.col(loaded) > F.col("__mark")))
            .drop("__mark")
        )

    def merge(self, changed: DataFrame, combine) -> DataFrame:
        """Replace the buckets holding ``changed`` rows with ``combine(stored, changed)``.

        ``changed`` has the table's columns plus ``bucket``; ``combine`` gets
        the stored rows of the touched buckets and the changed rows (both
        with ``bucket``) and returns the buckets' new content.
        """
        touched = changed.select("bucket").distinct()
        stored = self._stored().join(touched, "bucket", "left_semi")
        merged = combine(stored, changed).select(*self.schema.fieldNames(), "bucket")
        staging = f"{shared_folder(self.spark)}/mrrkit_cuts/{uuid.uuid4().hex}"
        overwrite_partitions(
            cut_lineage(merged, staging).hint("rebalance", "bucket"), self.path, ["bucket"]
        )
        remove_folder(self.spark, staging)
        return self.read()


def merge_late_payments(
    spark: SparkSession, payments: DataFrame, table_path: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Merge raw payment rows loaded since the last merge into a per-invoice table.

    The table holds (invoice_id, collected_amount, merged_through): the sum of
    successful amounts per invoice and the latest load time merged into it.
    Returns a scan of the table after the merge.
    """
    table = BucketedTable(spark, table_path, COLLECTED_TABLE_SCHEMA, "invoice_id",
                          "merged_through", buckets)
    delta = (
        table.new_rows(payments)
        .where(F.col("payment_status") == "success")
        .groupBy("bucket", "invoice_id")
        .agg(
            F.sum("amount_paid").alias("collected_amount"),
            F.max("loaded_at").alias("merged_through"),
        )
    )
    if delta.limit(1).count() == 0:
        return table.read()

    def add(stored: DataFrame, changed: DataFrame) -> DataFrame:
        return stored.unionByName(changed).groupBy("bucket", "invoice_id").agg(
            F.sum("collected_amount").alias("collected_amount"),
            F.max("merged_through").alias("merged_through"),
        )

    return table.merge(delta, add)


def merge_customer_versions(
    spark: SparkSession,
    raw_customers: DataFrame,
    table_path: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Upsert delivered customer versions by customer_id; the latest load wins."""
    table = BucketedTable(spark, table_path, CUSTOMER_TABLE_SCHEMA, "customer_id", "loaded_at",
                          buckets)
    fresh = table.new_rows(raw_customers).select(
        "bucket", "customer_id", "customer_name", F.col("customer_email").alias("email"),
        F.col("customer_address").alias("address"), "payment_method", "loaded_at",
    )
    if fresh.limit(1).count() == 0:
        return table.read()

    def latest(stored: DataFrame, changed: DataFrame) -> DataFrame:
        return _latest_customer(stored.unionByName(changed))

    return table.merge(fresh, latest)


def _latest_customer(rows: DataFrame) -> DataFrame:
    """Latest version per customer; max_by reduces repeated deliveries map-side."""
    payload = F.struct("customer_name", "email", "address", "payment_method", "loaded_at")
    return (
        rows.groupBy("bucket", "customer_id")
        .agg(F.max_by(payload, "loaded_at").alias("r"))
        .select("bucket", "customer_id", "r.*")
    )
