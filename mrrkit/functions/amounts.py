"""Monthly amounts from prices and invoice totals.

Two rules exist on purpose.  Ledgers use the strict one, where an unknown
billing type gives NULL; movement events use the lenient one, where anything
that is not yearly counts as monthly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_monthly(amount: Column | str, billing_type: str = "billing_type") -> Column:
    """yearly -> amount / 12, monthly -> amount, any other type -> NULL."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    bt = F.col(billing_type)
    return F.when(bt == "yearly", amount / 12).when(bt == "monthly", amount)


def lenient_monthly(amount: Column | str, billing_type: str = "billing_type") -> Column:
    """yearly -> amount / 12, anything else (NULL included) -> amount."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.when(F.col(billing_type) == "yearly", amount / 12).otherwise(amount)
