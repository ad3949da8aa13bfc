"""Column expressions shared by the operators."""

from mrrkit.functions.amounts import lenient_monthly, strict_monthly
from mrrkit.functions.periods import (
    DEFAULT_AS_OF,
    INVOICE_MONTH,
    SUBSCRIPTION_YEAR,
    YEARLY_MATCH_MODES,
    as_date,
    lookup_month,
    month_sequence,
    month_start,
    stop_date,
    whole_months_between,
)

__all__ = [
    "DEFAULT_AS_OF",
    "INVOICE_MONTH",
    "SUBSCRIPTION_YEAR",
    "YEARLY_MATCH_MODES",
    "as_date",
    "lenient_monthly",
    "lookup_month",
    "month_sequence",
    "month_start",
    "stop_date",
    "strict_monthly",
    "whole_months_between",
]
