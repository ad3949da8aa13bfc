"""Named jobs: each reads the raw tables at a source location and returns a result.

Every job takes ``(spark, location)`` plus keyword parameters with the
documented defaults (``as_of`` 2026-12-31 and so on).  Jobs whose output is a
stored report write it as a Parquet table under ``output_root`` (by default
``<spark.checkpoint.dir>/mrrkit_tables/<job>/<source digest>``), replacing it
in full, and return a scan of what was written.  Jobs whose output is a view publish it under its
name and return it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.functions.periods import DEFAULT_AS_OF, INVOICE_MONTH, SUBSCRIPTION_YEAR
from mrrkit.operators import (
    approx,
    billing,
    chains,
    discount_cost,
    discount_effect,
    discovery,
    drivers,
    history,
    identities,
    ledgers,
    loads,
    movements,
    paths,
    quality,
    receivables,
    reports,
    restatements,
    seats,
    settlements,
    staging,
)
from mrrkit.sources.schemas import FRESHNESS_TABLES
from mrrkit.sources.raw import register_sources
from mrrkit.sources.sinks import default_database, publish_named_table, publish_table, publish_view
from mrrkit.plans.workspace import Workspace


def _ws(spark, location, as_of=DEFAULT_AS_OF, yearly_match=SUBSCRIPTION_YEAR, output_root=None,
        job="tables"):
    return Workspace(spark, location, as_of, yearly_match, output_root, job)


def _view(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    publish_view(df, name)
    return spark.table(name)


# ---------------------------------------------------------------------------
# Staged views


def _stage_job(table: str):
    def job(spark: SparkSession, location: str) -> DataFrame:
        return _view(spark, _ws(spark, location).staged(table), f"stage_{table}")

    job.__name__ = f"stage_{table}"
    job.__doc__ = f"Publish the staged view of raw {table} and return it."
    return job


stage_customers = _stage_job("customers")
stage_products = _stage_job("products")
stage_plans = _stage_job("plans")
stage_subscriptions = _stage_job("subscriptions")
stage_invoices = _stage_job("invoices")
stage_line_items = _stage_job("line_items")
stage_payments = _stage_job("payments")
stage_discounts = _stage_job("discounts")
stage_subscription_discounts = _stage_job("subscription_discounts")


# ---------------------------------------------------------------------------
# Intermediates


def enrich_subscriptions(spark: SparkSession, location: str) -> DataFrame:
    """Subscriptions with a known plan, carrying product, price, name and billing type."""
    return _view(spark, _ws(spark, location).enriched(), "enrich_subscriptions")


def month_spine(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per subscription and live calendar month."""
    return _ws(spark, location, as_of).spine()


def billed_ledger(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly ledger with gross and net amounts, published as a view."""
    return _view(spark, _ws(spark, location, as_of).billed(), "billed_ledger")


def collected_ledger(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly ledger with collected amounts, published as a view."""
    return _view(spark, _ws(spark, location, as_of).collected(), "collected_ledger")


def collected_per_invoice(spark: SparkSession, location: str) -> DataFrame:
    """Successfully paid amount per invoice."""
    return ledgers.collected_per_invoice(_ws(spark, location).staged("payments"))


def paid_invoices(spark: SparkSession, location: str) -> DataFrame:
    """Invoices with successful payments, their subscription, month and collected amount."""
    ws = _ws(spark, location)
    return ledgers.paid_invoices(
        ledgers.collected_per_invoice(ws.staged("payments")), ws.staged("invoices")
    )


def plan_changes(spark: SparkSession, location: str) -> DataFrame:
    """Succession pairs (predecessor ends on the day the successor starts)."""
    return movements.plan_changes(_ws(spark, location).enriched())


# ---------------------------------------------------------------------------
# Stored MRR reports


def gross_mrr(
    spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, output_root: str | None = None
) -> DataFrame:
    """Gross MRR report, written as a table, oldest month first."""
    ws = _ws(spark, location, as_of, output_root=output_root, job="gross_mrr")
    stored = publish_table(reports.gross_mrr(ws.billed_months()), ws.output_path("gross_mrr"))
    return reports.oldest_first(stored)


def net_mrr(
    spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, output_root: str | None = None
) -> DataFrame:
    """Net MRR report (yearly invoices matched by subscription year), written as a table."""
    ws = _ws(spark, location, as_of, output_root=output_root, job="net_mrr")
    stored = publish_table(reports.net_mrr(ws.billed_months()), ws.output_path("net_mrr"))
    return reports.oldest_first(stored)


def net_mrr_invoice_month(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Net MRR with yearly invoices matched only in their own month."""
    ws = _ws(spark, location, as_of, INVOICE_MONTH)
    return reports.oldest_first(reports.net_mrr(ws.billed_months()))


def collected_mrr(
    spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, output_root: str | None = None
) -> DataFrame:
    """Collected MRR report, written as a table, newest month first."""
    ws = _ws(spark, location, as_of, output_root=output_root, job="collected_mrr")
    stored = publish_table(reports.collected_mrr(ws.collected_months()), ws.output_path("collected_mrr"))
    return reports.newest_first(stored)


def collected_mrr_invoice_month(
    spark: SparkSession, location: str, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """Collected MRR with yearly payments matched only in the invoice's own month."""
    ws = _ws(spark, location, as_of, INVOICE_MONTH)
    return reports.newest_first(reports.collected_mrr(ws.collected_months()))


def total_mrr(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Company-wide gross, net and collected MRR per month."""
    ws = _ws(spark, location, as_of)
    return reports.total_mrr(ws.billed_months(), ws.collected_months())


def mrr_by_product(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Gross, net and collected MRR per month and product."""
    ws = _ws(spark, location, as_of)
    return reports.mrr_by_product(ws.billed_months(), ws.collected_months())


def mrr_by_billing_type(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Gross, net and collected MRR per month and billing type."""
    ws = _ws(spark, location, as_of)
    return reports.mrr_by_billing_type(ws.billed_months(), ws.collected_months())


def discount_gap(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Gross minus net per month and plan, uninvoiced months in the gap."""
    return reports.discount_gap(_ws(spark, location, as_of).billed_months())


def revenue_at_risk(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Invoiced but uncollected MRR per month and plan."""
    ws = _ws(spark, location, as_of)
    return reports.revenue_at_risk(reports.net_mrr(ws.billed_months()), reports.collected_mrr(ws.collected_months()))


def subscriber_counts(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Live subscriptions and customers per month and plan."""
    return reports.subscriber_counts(_ws(spark, location, as_of).enriched(), as_of)


def uninvoiced_billing_months(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Live paid months that no invoice covers."""
    return reports.uninvoiced_billing_months(_ws(spark, location, as_of).billed())


def customer_mrr(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Gross, net and collected MRR per customer and month."""
    ws = _ws(spark, location, as_of)
    return reports.customer_mrr(ws.billed_months(), ws.collected_months())


def top_customers_by_mrr(
    spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, k: int = 10
) -> DataFrame:
    """The k highest-gross customers per month, ties at the boundary kept.

    The customers' months are stored first: ranks are matched to customers by
    value, and a sum that is computed twice may differ in its last digit.
    """
    ws = _ws(spark, location, as_of, job="top_customers_by_mrr")
    months = publish_table(reports.customer_gross(ws.billed_months()), ws.output_path("customer_months"))
    return reports.top_customers_by_mrr(months, k)


def customer_lifetime_revenue(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lifetime gross, net, collected and active span per customer."""
    return reports.customer_lifetime_revenue(customer_mrr(spark, location, as_of))


def cohort_retention(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Live share of each first-month customer cohort by months since."""
    return reports.cohort_retention(_ws(spark, location, as_of).spine(), as_of)


def net_revenue_retention(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Twelve-month net revenue retention per month."""
    return reports.net_revenue_retention(
        reports.customer_gross(_ws(spark, location, as_of).billed_months()), as_of)


def overlapping_subscriptions(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customer months with two or more live subscriptions of one product."""
    return reports.overlapping_subscriptions(_ws(spark, location, as_of).spine())


def approx_active_customers(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate distinct live customers per month."""
    return reports.approx_active_customers(_ws(spark, location, as_of).spine())


# ---------------------------------------------------------------------------
# Movements


def new_movements(spark: SparkSession, location: str) -> DataFrame:
    return movements.new_movements(_ws(spark, location).enriched())


def churn_movements(spark: SparkSession, location: str) -> DataFrame:
    return movements.churn_movements(_ws(spark, location).enriched())


def expansion_movements(spark: SparkSession, location: str) -> DataFrame:
    return movements.expansion_movements(_ws(spark, location).enriched())


def contraction_movements(spark: SparkSession, location: str) -> DataFrame:
    return movements.contraction_movements(_ws(spark, location).enriched())


def movement_events(
    spark: SparkSession, location: str, output_root: str | None = None
) -> DataFrame:
    """All movement events, written as a table replaced in full."""
    ws = _ws(spark, location, output_root=output_root, job="movement_events")
    return publish_table(ws.events(), ws.output_path("movement_events"))


def mrr_movements(
    spark: SparkSession, location: str, output_root: str | None = None
) -> DataFrame:
    """Movements report: events table written first, then the pivoted report."""
    ws = _ws(spark, location, output_root=output_root, job="mrr_movements")
    events = publish_table(ws.events(), ws.output_path("movement_events"))
    return publish_table(movements.mrr_movements(events), ws.output_path("mrr_movements"))


def total_mrr_movements(spark: SparkSession, location: str) -> DataFrame:
    """Company-wide movements per month."""
    ws = _ws(spark, location)
    return movements.total_mrr_movements(movements.mrr_movements(ws.events()))


def mrr_bridge(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Opening to closing gross MRR per month against the net movement."""
    ws = _ws(spark, location, as_of)
    return reports.mrr_bridge(
        reports.gross_mrr(ws.billed_months()), movements.mrr_movements(ws.events())
    )


def plan_transition_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Counts of plan switches by predecessor status."""
    return movements.plan_transition_matrix(plan_changes(spark, location))


# ---------------------------------------------------------------------------
# Billing and payments


def unpaid_invoices(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    ws = _ws(spark, location, as_of)
    return billing.unpaid_invoices(ws.raw("invoices"), ws.staged("payments"), as_of)


def overcollected_invoices(spark: SparkSession, location: str) -> DataFrame:
    ws = _ws(spark, location)
    return billing.overcollected_invoices(
        ws.raw("invoices"), ledgers.collected_per_invoice(ws.staged("payments"))
    )


def payment_outcomes_by_month(spark: SparkSession, location: str) -> DataFrame:
    return billing.payment_outcomes_by_month(_ws(spark, location).staged("payments"))


def collected_by_payment_method(spark: SparkSession, location: str) -> DataFrame:
    return billing.collected_by_payment_method(_ws(spark, location).staged("payments"))


def invoice_line_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    ws = _ws(spark, location)
    return billing.invoice_line_reconciliation(ws.raw("invoices"), ws.staged("line_items"))


def discount_usage(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    ws = _ws(spark, location, as_of)
    return billing.discount_usage(
        ws.staged("discounts"), ws.staged("subscription_discounts"), as_of
    )


def discount_window_violations(spark: SparkSession, location: str) -> DataFrame:
    ws = _ws(spark, location)
    return billing.discount_window_violations(
        ws.staged("subscription_discounts"), ws.staged("discounts"), ws.enriched()
    )


def discount_cost_by_code(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """MRR given up per discount code and month."""
    ws = _ws(spark, location, as_of)
    return discount_cost.discount_cost_by_code(
        ws.spine(), ws.raw("invoices"), ws.staged("line_items"), ws.staged("subscription_discounts"),
        ws.staged("discounts"))


def customer_account_statement(spark: SparkSession, location: str) -> DataFrame:
    """Every invoice and successful payment per customer, with the running balance."""
    ws = _ws(spark, location)
    return receivables.customer_account_statement(
        ws.raw("invoices"), ws.staged("payments"), ws.staged("subscriptions"))


def receivables_by_month_end(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What was still owed at each month end, by the month in which it was invoiced."""
    ws = _ws(spark, location, as_of)
    return receivables.receivables_by_month_end(ws.raw("invoices"), ws.staged("payments"), as_of)


def failed_payment_recovery(spark: SparkSession, location: str) -> DataFrame:
    """What retries collected of invoices whose first payment attempt failed."""
    return receivables.failed_payment_recovery(_ws(spark, location).staged("payments"))


def deferred_revenue_rollforward(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Opening and closing deferred revenue per product and month."""
    ws = _ws(spark, location, as_of)
    return receivables.deferred_revenue_rollforward(ws.raw("invoices"), ws.enriched(), as_of)


# ---------------------------------------------------------------------------
# Reports between catalog tables


def publish_revenue_catalog(
    spark: SparkSession, location: str, as_of=DEFAULT_AS_OF,
    source_database: str | None = None, report_database: str | None = None,
) -> DataFrame:
    """Build the four revenue reports from named tables, publish them by name and join them up.

    Without a ``source_database``, the tables of ``location`` are first named
    in a database of their own.  The result has one row per month, product,
    plan and billing type found in any of the published reports.
    """
    if source_database is None:
        source_database = default_database("billing", location)
        register_sources(spark, location, source_database)
    report_database = report_database or default_database("revenue", location)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {report_database}")
    ws = Workspace(spark, location, as_of, job=f"catalog/{report_database}", database=source_database)
    built = {
        "mart__gross_mrr": reports.gross_mrr(ws.billed_months()),
        "mart__net_mrr": reports.net_mrr(ws.billed_months()),
        "mart__collected_mrr": reports.collected_mrr(ws.collected_months()),
        "mart__movements_mrr": movements.mrr_movements(ws.events()),
    }
    published = [
        publish_named_table(report, f"{report_database}.{name}", ws.output_path(name))
        for name, report in built.items()
    ]
    measures = [c for report in published for c in report.columns if c.endswith(("_mrr", "_movement"))]
    stacked = published[0]
    for report in published[1:]:
        stacked = stacked.unionByName(report, allowMissingColumns=True)
    return stacked.groupBy(*reports.MOVEMENT_DIMS).agg(*[F.sum(m).alias(m) for m in measures])


# ---------------------------------------------------------------------------
# Data checks


def source_load_gaps(
    spark: SparkSession, location: str, now=billing.DEFAULT_NOW,
    limits: loads.LoadLimits = loads.LoadLimits(), overrides=loads.EXEMPT,
) -> DataFrame:
    """Periods in which a raw table went without a load for longer than its limit."""
    ws = _ws(spark, location)
    return loads.source_load_gaps({t: ws.raw(t) for t in FRESHNESS_TABLES}, now, limits, overrides)


def invalid_subscription_periods(spark: SparkSession, location: str) -> DataFrame:
    return billing.invalid_subscription_periods(_ws(spark, location).staged("subscriptions"))


def unmatched_subscriptions(spark: SparkSession, location: str) -> DataFrame:
    ws = _ws(spark, location)
    return billing.unmatched_subscriptions(ws.staged("subscriptions"), ws.staged("plans"))


def repeated_raw_rows(spark: SparkSession, location: str) -> DataFrame:
    return billing.repeated_raw_rows(_ws(spark, location).all_raw())


def source_freshness(
    spark: SparkSession, location: str, now=billing.DEFAULT_NOW,
    limits: billing.LoadLimits = billing.LoadLimits(), overrides=billing.EXEMPT,
) -> DataFrame:
    """Age of each raw table's latest load, graded by limits that a table can override."""
    ws = _ws(spark, location)
    return billing.source_freshness(
        {t: ws.raw(t).select("loaded_at") for t in FRESHNESS_TABLES}, now, limits, overrides
    )


def null_violations(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return quality.null_violations(_ws(spark, location, as_of).relations())


def duplicate_key_values(spark: SparkSession, location: str) -> DataFrame:
    ws = _ws(spark, location).sized()
    return quality.duplicate_key_values(ws.relations(), ws.parts)


def accepted_value_violations(spark: SparkSession, location: str) -> DataFrame:
    return quality.accepted_value_violations(_ws(spark, location).relations())


def orphan_references(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    ws = _ws(spark, location, as_of).sized()
    return quality.orphan_references(ws.relations(), ws.parts)


def grain_violations(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    ws = _ws(spark, location, as_of).sized()
    return quality.grain_violations(ws.relations(), ws.parts)


def data_quality_report(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All 77 declared checks with failure counts and pass/fail status."""
    ws = _ws(spark, location, as_of).sized()
    return quality.quality_report(spark, ws.counted_relations(), parts=ws.parts)


# ---------------------------------------------------------------------------
# Approximations, restatements and chains


def approx_payment_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate p50/p90/p99 of successful payment amounts per payment month."""
    return approx.approx_payment_percentiles(_ws(spark, location).staged("payments"))


def collected_mrr_restatements(
    spark: SparkSession,
    location: str,
    as_of=DEFAULT_AS_OF,
    cutoff: dt.datetime = restatements.DEFAULT_CUTOFF,
) -> DataFrame:
    """Collected MRR cells changed by invoice or payment rows loaded after ``cutoff``."""
    ws = _ws(spark, location, as_of)
    early_invoices = staging.stage(restatements.loaded_by(ws.raw("invoices"), cutoff), "invoices")
    early_payments = staging.stage(restatements.loaded_by(ws.raw("payments"), cutoff), "payments")
    before = reports.collected_mrr(ws.collected_months(early_invoices, early_payments))
    after = reports.collected_mrr(ws.collected_months())
    return restatements.restatements(before, after, "collected_mrr")


def reported_mrr_history(
    spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, output_root: str | None = None
) -> DataFrame:
    """Write and return every value that the net and collected reports showed, with the days it stood.

    ``history.known_on`` reads both reports from it as they were known on a given day.
    """
    ws = _ws(spark, location, as_of, output_root=output_root, job="reported_mrr_history")
    found = history.reported_mrr_history(ws.spine(), ws.raw("invoices"), ws.raw("payments"))
    return publish_table(found, ws.output_path("reported_mrr_history"))


def subscription_chains(spark: SparkSession, location: str) -> DataFrame:
    """Each subscription's succession chain and the chain's size."""
    return chains.subscription_chains(_ws(spark, location).enriched())


def subscription_chain_summary(spark: SparkSession, location: str) -> DataFrame:
    """One summary row per succession chain."""
    ws = _ws(spark, location)
    enriched = ws.enriched()
    return chains.chain_summary(chains.subscription_chains(enriched), enriched)


def seat_succession_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Each subscription that starts on a day of change, with the one it replaces."""
    return seats.seat_succession_pairs(_ws(spark, location).enriched())


def plan_path_patterns(spark: SparkSession, location: str, min_share: float = paths.MIN_SHARE) -> DataFrame:
    """The plans that many customers moved through one after the other, with how often and how fast."""
    return paths.plan_path_patterns(_ws(spark, location).enriched(), min_share)


def customer_identity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Customer ids grouped by the person or company behind them."""
    return identities.customer_identity_groups(_ws(spark, location).staged("customers"))


def discover_keys_and_references(
    spark: SparkSession, location: str, key_limit: float = discovery.KEY_LIMIT,
    reference_limit: float = discovery.REFERENCE_LIMIT,
) -> DataFrame:
    """Keys and references that the raw tables' values suggest, as a basis for declaring data checks."""
    return discovery.discover_keys_and_references(_ws(spark, location).all_raw(), key_limit, reference_limit)


def discount_effect_on_retention(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Twelve-month retention of discounted subscriptions against their peers, per discount."""
    ws = _ws(spark, location)
    return discount_effect.discount_effect_on_retention(ws.enriched(), ws.staged("subscription_discounts"), as_of)


def overpayment_settlements(spark: SparkSession, location: str) -> DataFrame:
    """What moves from overpaid to open invoices of the same customer."""
    ws = _ws(spark, location)
    return settlements.overpayment_settlements(ws.raw("invoices"), ws.staged("payments"), ws.staged("subscriptions"))


def mrr_change_drivers(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each month's change in net MRR by volume, mix of plans and price."""
    return drivers.mrr_change_drivers(_ws(spark, location, as_of).billed_months())


# ---------------------------------------------------------------------------
# Forecast and churn propensity


def mrr_forecast(
    spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, window: int | None = None, horizon: int = 12
) -> DataFrame:
    """Linear-trend forecast of gross, net and collected MRR per product."""
    from mrrkit.operators import forecast

    ws = _ws(spark, location, as_of)
    history = forecast.product_history(ws.billed_months(), ws.collected_months())
    return forecast.mrr_forecast(history, as_of, window, horizon)


def mrr_anomalies(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Months in which a product's gross, net or collected MRR departs from its trend and season."""
    from mrrkit.operators import anomalies, forecast

    ws = _ws(spark, location, as_of)
    return anomalies.mrr_anomalies(forecast.product_history(ws.billed_months(), ws.collected_months()), as_of)


def saas_quick_ratio(spark: SparkSession, location: str) -> DataFrame:
    """Recurring revenue gained per unit lost, per month."""
    from mrrkit.operators import saas_metrics

    ws = _ws(spark, location)
    return saas_metrics.saas_quick_ratio(movements.mrr_movements(ws.events()))


def gross_revenue_retention(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Twelve-month gross revenue retention per month."""
    from mrrkit.operators import saas_metrics

    return saas_metrics.gross_revenue_retention(
        reports.customer_gross(_ws(spark, location, as_of).billed_months()), as_of)


def subscription_survival(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of each plan's subscriptions not yet cancelled after each number of months."""
    from mrrkit.operators import saas_metrics

    return saas_metrics.subscription_survival(_ws(spark, location, as_of).enriched(), as_of)


def arr_snapshot(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Annual recurring revenue per customer and product at ``as_of``."""
    from mrrkit.operators import saas_metrics

    spine = _ws(spark, location, as_of).spine()
    return saas_metrics.arr_snapshot(saas_metrics.priced_months(spine), as_of)


def customer_reactivations(spark: SparkSession, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers who came back after a break, with their MRR before and after it."""
    from mrrkit.operators import saas_metrics

    return saas_metrics.customer_reactivations(_ws(spark, location, as_of).spine(), as_of)


def customer_arr_bridge(
    spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, months_back: int = 12
) -> DataFrame:
    """Each customer's ARR a year before ``as_of`` and at ``as_of``, with its movement."""
    from mrrkit.operators import saas_metrics

    spine = _ws(spark, location, as_of).spine()
    return saas_metrics.customer_arr_bridge(saas_metrics.priced_months(spine), as_of, months_back)


def churn_propensity(
    spark: SparkSession, location: str, as_of=DEFAULT_AS_OF, horizon_months: int = 6
) -> DataFrame:
    """Cancellation probability of each subscription live at ``as_of``."""
    from mrrkit.operators import propensity

    ws = _ws(spark, location, as_of)
    return propensity.churn_propensity(
        ws.enriched(), ws.raw("invoices"), ws.raw("payments"), ws.raw("customers"),
        as_of, horizon_months,
    )
