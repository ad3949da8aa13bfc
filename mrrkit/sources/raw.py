"""Reading the raw billing tables.

A source location is a folder (local, HDFS or object store) holding one
Parquet dataset per raw table, ``<location>/<name>.parquet``; each dataset may
be a single file or a folder of part files.  Tables are always read with their
declared schema so column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.sources.schemas import RAW_SCHEMAS


def source_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan one of the nine named raw tables with its declared schema."""
    if name not in RAW_SCHEMAS:
        raise ValueError(f"unknown raw table {name!r}; expected one of {sorted(RAW_SCHEMAS)}")
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(source_path(location, name))


def read_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """One of the nine raw tables as the catalog table ``database.name``, with its declared types."""
    if name not in RAW_SCHEMAS:
        raise ValueError(f"unknown raw table {name!r}; expected one of {sorted(RAW_SCHEMAS)}")
    columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[name].fields]
    return spark.table(f"{database}.{name}").select(*columns)


def register_sources(spark: SparkSession, location: str, database: str) -> None:
    """Name the raw tables of a folder in the catalog; names that exist already stay as they are."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in RAW_SCHEMAS:
        if not spark.catalog.tableExists(f"{database}.{name}"):
            spark.catalog.createTable(
                f"{database}.{name}", source_path(location, name), "parquet", RAW_SCHEMAS[name])


class RawTables:
    """Lazy accessor for the raw tables of one source location.

    ``raw.invoices`` returns a fresh scan each time; nothing is read until an
    action runs.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_source(self.spark, self.location, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.location, name)
