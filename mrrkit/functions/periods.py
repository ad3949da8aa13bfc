"""Calendar-month expressions used by the spine and the invoice matching.

All are built-in Catalyst expressions, so they stay inside whole-stage
codegen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2026, 12, 31)

# Matching rules for yearly plans: the documented one maps every month of a
# subscription year to that year's invoice; the other matches a yearly
# invoice only in its own month.
SUBSCRIPTION_YEAR = "subscription_year"
INVOICE_MONTH = "invoice_month"
YEARLY_MATCH_MODES = (SUBSCRIPTION_YEAR, INVOICE_MONTH)


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_start(col: Column | str) -> Column:
    """First day of the month of a date, as a date (not a timestamp)."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def stop_date(as_of: dt.date | str) -> Column:
    """First non-NULL of cancel_date, end_date and ``as_of``.

    A cancel date wins even when it is later than the end date, and ``as_of``
    is only a fallback for open subscriptions, never a cap.
    """
    return F.coalesce(F.col("cancel_date"), F.col("end_date"), F.lit(as_date(as_of)))


def month_sequence(first: Column, last: Column) -> Column:
    """Inclusive array of month starts from ``first`` to ``last``; NULL when reversed.

    ``sequence`` raises on reversed bounds with a month step, so it is
    guarded; ``explode`` of the NULL then yields no rows.
    """
    return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))


def whole_months_between(later_month: Column, earlier_month: Column) -> Column:
    """Number of month boundaries between two month starts."""
    return F.months_between(later_month, earlier_month).cast("int")


def lookup_month(yearly_match: str = SUBSCRIPTION_YEAR) -> Column:
    """The invoice month a ledger row is matched to.

    Monthly plans take the billing month itself.  Yearly plans take the first
    month of the current subscription year (``subscription_year``), or the
    billing month itself (``invoice_month``).  Other billing types match no
    invoice, so their lookup month is NULL.  Turning the matching rule into a
    column lets the ledger join on two equal keys instead of comparing every
    month of a subscription with every one of its invoices.
    """
    if yearly_match not in YEARLY_MATCH_MODES:
        raise ValueError(f"yearly_match must be one of {YEARLY_MATCH_MODES}, not {yearly_match!r}")
    billing_month = F.col("billing_month")
    if yearly_match == SUBSCRIPTION_YEAR:
        start_m = month_start("start_date")
        n = whole_months_between(billing_month, start_m)
        yearly = F.add_months(start_m, F.floor(n / 12).cast("int") * 12)
    else:
        yearly = billing_month
    return (
        F.when(F.col("billing_type") == "monthly", billing_month)
        .when(F.col("billing_type") == "yearly", yearly)
    )
