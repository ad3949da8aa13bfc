"""Streams and incremental merges across several batches, reruns and stopped runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from mrrkit.operators import ledgers, reports
from mrrkit.plans import continuous, jobs
from mrrkit.sources.raw import read_source
from mrrkit.streaming import upserts

CUTS = [dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)]


def _rows(df):
    return sorted(
        (tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()),
        key=repr,
    )


def _ts(value):
    return F.lit(value.isoformat()).cast("timestamp")


def _slices(df):
    """The table split into three load-time slices (earliest first)."""
    lo, hi = _ts(CUTS[0]), _ts(CUTS[1])
    return [
        df.where(F.col("loaded_at") <= lo),
        df.where((F.col("loaded_at") > lo) & (F.col("loaded_at") <= hi)),
        df.where(F.col("loaded_at") > hi),
    ]


@pytest.fixture()
def staged_source(spark, data_dir, scratch):
    """A source folder whose tables are folders, so new files can land in them."""
    src = str(data_dir / "sf0.001")
    dst = os.path.join(scratch, "source")
    for t in ["customers", "products", "plans", "subscriptions", "invoices", "line_items",
              "payments", "discounts", "subscription_discounts"]:
        read_source(spark, src, t).write.parquet(f"{dst}/{t}.parquet.full")
    return src, dst


def _land(spark, dst, table, df):
    df.write.mode("append").parquet(f"{dst}/{table}.parquet")


def test_collected_stream_restates_months_as_late_payments_land(spark, staged_source):
    src, dst = staged_source
    for t in ["plans", "subscriptions", "invoices"]:
        spark.read.parquet(f"{dst}/{t}.parquet.full").write.parquet(f"{dst}/{t}.parquet")
    payments = spark.read.parquet(f"{dst}/payments.parquet.full")
    previous = None
    for part in _slices(payments):
        _land(spark, dst, "payments", part)
        got = _rows(continuous.streaming_collected_mrr(spark, dst))
        if previous is not None:
            assert got != previous
        previous = got
    expected = _rows(jobs.collected_mrr(spark, src).select(
        "billing_month", "product_id", "plan_id", "plan_name", "billing_type", "collected_mrr"))
    assert previous == expected
    # A run with no new files changes nothing.
    assert _rows(continuous.streaming_collected_mrr(spark, dst)) == expected


REPORT = ["billing_month", "product_id", "plan_id", "plan_name", "billing_type", "collected_mrr"]


def test_collected_stream_counts_payments_that_land_before_their_invoice(spark, staged_source):
    _, dst = staged_source
    full = {t: spark.read.parquet(f"{dst}/{t}.parquet.full") for t in ["plans", "subscriptions", "invoices", "payments"]}
    full["plans"].write.parquet(f"{dst}/plans.parquet")
    late = F.col("subscription_id") % 7 == 0
    _land(spark, dst, "subscriptions", full["subscriptions"].where(~late))
    _land(spark, dst, "payments", full["payments"])
    for part in _slices(full["invoices"]):
        _land(spark, dst, "invoices", part)
        got = _rows(continuous.streaming_collected_mrr(spark, dst).select(REPORT))
        assert got == _rows(jobs.collected_mrr(spark, dst).select(REPORT))
    _land(spark, dst, "subscriptions", full["subscriptions"].where(late))
    for as_of in ("2025-06-30", "2026-12-31"):
        got = _rows(continuous.streaming_collected_mrr(spark, dst, as_of).select(REPORT))
        assert got == _rows(jobs.collected_mrr(spark, dst, as_of).select(REPORT))


def _bucket_files(report_folder: str) -> dict[str, set[str]]:
    return {
        entry: set(os.listdir(os.path.join(report_folder, entry)))
        for entry in os.listdir(report_folder) if entry.startswith("month_bucket=")
    }


def test_a_late_batch_rewrites_only_the_buckets_it_touches(spark, staged_source):
    from mrrkit.sources.sinks import state_folder

    src, dst = staged_source
    for t in ["plans", "subscriptions", "invoices"]:
        spark.read.parquet(f"{dst}/{t}.parquet.full").write.parquet(f"{dst}/{t}.parquet")
    payments = spark.read.parquet(f"{dst}/payments.parquet.full")
    success = payments.where(F.col("payment_status") == "success")
    late = success.orderBy("payment_id").limit(1)
    _land(spark, dst, "payments", payments.join(late.select("payment_id"), "payment_id",
                                                 "left_anti"))
    continuous.streaming_collected_mrr(spark, dst)
    report = os.path.join(state_folder(spark, "streaming_collected_mrr/2026-12-31", dst), "report")
    before = _bucket_files(report)
    _land(spark, dst, "payments", late)
    got = _rows(continuous.streaming_collected_mrr(spark, dst))
    after = _bucket_files(report)
    rewritten = [b for b in before if before[b] != after.get(b)]
    # One payment feeds one invoice: a monthly invoice touches one month, a
    # yearly one the twelve months of its subscription year.
    assert 1 <= len(rewritten) <= 12
    assert got == _rows(jobs.collected_mrr(spark, src).select(
        "billing_month", "product_id", "plan_id", "plan_name", "billing_type", "collected_mrr"))


def test_net_stream_counts_redelivered_invoices(spark, staged_source):
    src, dst = staged_source
    for t in ["plans", "subscriptions"]:
        spark.read.parquet(f"{dst}/{t}.parquet.full").write.parquet(f"{dst}/{t}.parquet")
    invoices = spark.read.parquet(f"{dst}/invoices.parquet.full")
    for part in _slices(invoices):
        _land(spark, dst, "invoices", part)
        continuous.streaming_net_mrr(spark, dst)
    got = _rows(continuous.streaming_net_mrr(spark, dst))
    assert got == _rows(jobs.net_mrr(spark, src))


def test_freshness_stream_grades_tables_without_rows_as_error(spark, staged_source):
    src, dst = staged_source
    for t in ["customers", "subscriptions", "invoices", "line_items", "payments"]:
        spark.read.parquet(f"{dst}/{t}.parquet.full").write.parquet(f"{dst}/{t}.parquet")
    # No subscription_discounts files have landed yet: an empty folder.
    os.makedirs(f"{dst}/subscription_discounts.parquet")
    got = {r.table_name: r.status for r in continuous.streaming_source_freshness(spark, dst).collect()}
    assert got["subscription_discounts"] == "error"
    assert len(got) == 6
    _land(spark, dst, "subscription_discounts",
          spark.read.parquet(f"{dst}/subscription_discounts.parquet.full"))
    after = _rows(continuous.streaming_source_freshness(spark, dst))
    assert after == _rows(jobs.source_freshness(spark, src))


def test_merge_late_payments_in_several_runs(spark, data_dir, scratch):
    payments = read_source(spark, str(data_dir / "sf0.001"), "payments")
    table = os.path.join(scratch, "collected")
    seen = None
    for cut in [*CUTS, None]:
        part = payments if cut is None else payments.where(F.col("loaded_at") <= _ts(cut))
        seen = upserts.merge_late_payments(spark, part, table)
    expected = _rows(ledgers.collected_per_invoice(payments))
    assert _rows(seen.select("invoice_id", "collected_amount")) == expected
    again = upserts.merge_late_payments(spark, payments, table)
    assert _rows(again.select("invoice_id", "collected_amount")) == expected


def test_merge_after_a_stopped_write_rebuilds_without_doubling(spark, data_dir, scratch):
    payments = read_source(spark, str(data_dir / "sf0.001"), "payments")
    table = os.path.join(scratch, "collected")
    upserts.merge_late_payments(spark, payments.where(F.col("loaded_at") <= _ts(CUTS[1])), table)
    # A bucket swap that stopped after removing the old folder and before
    # moving the new one in leaves that bucket missing.
    buckets = sorted(b for b in os.listdir(table) if b.startswith("bucket="))
    for name in os.listdir(os.path.join(table, buckets[0])):
        os.remove(os.path.join(table, buckets[0], name))
    os.rmdir(os.path.join(table, buckets[0]))
    merged = upserts.merge_late_payments(spark, payments, table)
    assert _rows(merged.select("invoice_id", "collected_amount")) == _rows(
        ledgers.collected_per_invoice(payments))


def test_merge_touches_only_the_buckets_of_new_rows(spark, data_dir, scratch):
    payments = read_source(spark, str(data_dir / "sf0.001"), "payments")
    table = os.path.join(scratch, "collected")
    success = payments.where(F.col("payment_status") == "success")
    last = success.orderBy(F.col("loaded_at").desc(), "payment_id").limit(1)
    first_part = payments.join(last.select("payment_id"), "payment_id", "left_anti")
    upserts.merge_late_payments(spark, first_part, table)
    before = {b: set(os.listdir(os.path.join(table, b)))
              for b in os.listdir(table) if b.startswith("bucket=")}
    merged = upserts.merge_late_payments(spark, payments, table)
    after = {b: set(os.listdir(os.path.join(table, b)))
             for b in os.listdir(table) if b.startswith("bucket=")}
    assert sum(before.get(b) != after[b] for b in after) == 1
    assert _rows(merged.select("invoice_id", "collected_amount")) == _rows(
        ledgers.collected_per_invoice(payments))


def test_current_customers_is_the_same_whatever_the_split(spark, data_dir, scratch):
    raw = read_source(spark, str(data_dir / "sf0.001"), "customers")
    table = os.path.join(scratch, "customers")
    for cut in CUTS:
        upserts.merge_customer_versions(spark, raw.where(F.col("loaded_at") <= _ts(cut)), table)
    final = upserts.merge_customer_versions(spark, raw, table)
    from mrrkit.operators.billing import current_customers

    assert _rows(final) == _rows(current_customers(raw))
    assert final.count() == raw.select("customer_id").distinct().count()


def test_refresh_replaces_outputs_on_rerun(spark, data_dir, scratch):
    from mrrkit.plans.marts import read_marts, refresh_revenue_marts

    src = str(data_dir / "sf0.001")
    first = _rows(refresh_revenue_marts(spark, src, output_root=scratch))
    tables = {k: _rows(v) for k, v in read_marts(spark, scratch).items()}
    second = _rows(refresh_revenue_marts(spark, src, output_root=scratch))
    assert first == second
    assert {k: _rows(v) for k, v in read_marts(spark, scratch).items()} == tables
    gross = read_marts(spark, scratch)["gross_mrr"]
    direct = reports.gross_mrr(jobs.billed_ledger(spark, src))
    assert _rows(gross) == _rows(direct)
