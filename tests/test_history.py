"""MRR as it was known on past days."""

from __future__ import annotations

import datetime as dt

from mrrkit.operators import history, ledgers
from mrrkit.operators.staging import stage

from conftest import Y300, Case, d, inv, pay, raw_frame, sub


def _cells(df, measure):
    return {tuple(r)[:5]: round(r[measure], 6) for r in df.where(f"{measure} IS NOT NULL").collect()}


def test_a_late_payment_and_an_equal_reload_end_and_keep_a_run(spark):
    def at(day):
        return dt.datetime.fromisoformat(f"{day}T23:30:00+00:00")

    case = Case(spark, [sub(1, Y300, "2024-01-10", end="2024-01-31")])
    invoices = raw_frame(spark, "invoices", [
        (*inv(1, 1, "2024-01-10", 120.0), at("2024-01-11")), (*inv(2, 1, "2024-01-20", 0.0), at("2024-01-25"))])
    payments = raw_frame(spark, "payments", [
        (*pay(1, 1, "2024-01-12", 60.0, "success"), at("2024-01-05")),  # loaded before its invoice
        (*pay(2, 1, "2024-02-12", 60.0, "success"), at("2024-03-01")),
        (*pay(3, 1, "2024-02-13", 60.0, "failed"), at("2024-03-02"))])
    runs = history.reported_mrr_history(ledgers.month_spine(case.enriched), invoices, payments)
    found = runs.orderBy("known_from").select("known_from", "known_to", "net_mrr", "collected_mrr").collect()
    assert [tuple(r) for r in found] == [
        (d("2024-01-11"), d("2024-02-29"), 10.0, 5.0), (d("2024-03-01"), None, 10.0, 10.0)]
    assert history.known_on(runs, "2024-01-10").count() == 0
