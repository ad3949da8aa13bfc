from __future__ import annotations

import datetime as dt
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from mrrkit.operators.staging import stage
from mrrkit.sources.schemas import RAW_SCHEMAS


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    run = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("mrrkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{run}/shared")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


# Plans used by the hand-worked cases.
CASE_PLANS = [
    # plan_id, product_id, plan_name, plan_price, recurring
    (1, 1, "Free", 0.0, "monthly"),
    (2, 1, "Pro", 30.0, "monthly"),
    (3, 1, "Premium", 60.0, "monthly"),
    (4, 1, "Pro", 300.0, "yearly"),
    (5, 1, "Premium", 600.0, "yearly"),
    (6, 2, "Pro", 18.0, "monthly"),
    (7, 1, "Pro", 7.0, "weekly"),
]
FREE, M30, M60, Y300, Y600, OTHER18, WEEKLY7 = 1, 2, 3, 4, 5, 6, 7

LOADED = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def raw_frame(spark, table: str, rows: list[tuple]):
    """A raw table from tuples in schema order; loaded_at is filled in when omitted."""
    schema = RAW_SCHEMAS[table]
    width = len(schema.fields)
    full = [tuple(r) + (LOADED,) * (width - len(r)) for r in rows]
    return spark.createDataFrame(full, schema)


class Case:
    """Staged inputs of one hand-worked case."""

    def __init__(self, spark, subscriptions, invoices=(), payments=(), plans=CASE_PLANS):
        self.spark = spark
        self.plans = stage(raw_frame(spark, "plans", list(plans)), "plans")
        self.subscriptions = stage(raw_frame(spark, "subscriptions", list(subscriptions)),
                                   "subscriptions")
        self.invoices = stage(raw_frame(spark, "invoices", list(invoices)), "invoices")
        self.payments = stage(raw_frame(spark, "payments", list(payments)), "payments")

    @property
    def enriched(self):
        from mrrkit.operators.ledgers import enrich_subscriptions

        return enrich_subscriptions(self.subscriptions, self.plans)


def sub(sid, plan, start, end=None, status="active", cancel=None, customer=100):
    """A raw subscription row: (id, customer, plan, start, end, status, cancel)."""
    return (sid, customer, plan, d(start) if start else None, d(end) if end else None, status,
            d(cancel) if cancel else None)


def inv(iid, sid, date, due, status="paid", customer=100):
    """A raw invoice row: (id, subscription, customer, date, total_due, status)."""
    return (iid, sid, customer, d(date), due, status)


def pay(pid, iid, date, amount, status, method="Credit"):
    """A raw payment row: (id, invoice, date, amount, method, status)."""
    return (pid, iid, d(date), amount, method, status)
