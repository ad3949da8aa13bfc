"""Months in which a product's MRR departs from its own trend and season.

Each series of a product (gross, net, collected) is split into a trend, a factor for each calendar
month and a rest.  Trend and season are medians, so the odd month that is looked for does
not bend what it is compared with.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.functions.periods import DEFAULT_AS_OF, as_date, month_start
from mrrkit.operators.calendars import fill_months
from mrrkit.operators.forecast import MEASURES

#: Months on each side from which a month's trend is read.
REACH = 6
#: A series needs two of each calendar month before a season can be told from an odd month.
LEAST_MONTHS = 24
#: How many times the usual rest, and what share of the expected value, a departure has at least.
LEAST_SCORE, LEAST_SHARE = 5.0, 0.1
#: Times that trend and season are read in turn from what the other leaves.
PASSES = 6

ANOMALY = "product_id long, measure string, billing_month date, value double, expected double, share double, score double"


def _trend(values: np.ndarray) -> np.ndarray:
    """At each month, the line with the median slope between the months around it."""
    found = np.empty(len(values))
    for at in range(len(values)):
        near = np.arange(max(0, at - REACH), min(len(values), at + REACH + 1))
        a, b = np.triu_indices(len(near), 1)
        slope = np.median((values[near[b]] - values[near[a]]) / (near[b] - near[a]))
        found[at] = np.median(values[near] - slope * (near - at))
    return np.maximum(found, 0)


def expected_values(values: np.ndarray, calendar_months: np.ndarray) -> np.ndarray:
    """Trend times season of a monthly series."""
    season = np.ones(13)
    for _ in range(PASSES):
        trend = _trend(values / season[calendar_months])
        ratio = np.divide(values, trend, out=np.ones(len(values)), where=trend > 0)
        for month in np.unique(calendar_months):
            season[month] = np.median(ratio[calendar_months == month]) or 1.0
    return trend * season[calendar_months]


def _departures(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("billing_month")
    months = pd.to_datetime(series["billing_month"]).dt.month.to_numpy()
    values = series["value"].to_numpy(float)
    if len(values) < LEAST_MONTHS:
        return series.iloc[:0].assign(expected=0.0, share=0.0, score=0.0)
    expected = expected_values(values, months)
    # Revenue of many subscriptions scatters with the root of its size; roots scatter alike at all sizes.
    rest = np.sqrt(np.maximum(values, 0)) - np.sqrt(expected)
    usual = 1.4826 * np.median(np.abs(rest))
    share = np.divide(values - expected, expected, out=np.full(len(values), np.inf), where=expected > 0)
    share[values == expected] = 0
    score = np.divide(np.abs(rest), usual, out=np.where(rest == 0, 0, np.inf), where=usual > 0)
    odd = (score >= LEAST_SCORE) & (np.abs(share) >= LEAST_SHARE)
    return series.assign(expected=expected, share=share, score=score)[odd]


def mrr_anomalies(history: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Odd months of each product's measures up to ``as_of``, from ``forecast.product_history``.

    ``share`` is the departure from the expected value as a share of it (infinite if nothing was expected), and
    ``score`` its size against the series' usual departures.  Months without revenue count as 0.  Series
    of less than two years give no rows.
    """
    last = month_start(F.lit(as_date(as_of)))
    months = fill_months(history.where(F.col("billing_month") <= last), ["product_id"], "billing_month", list(MEASURES), last)
    series = months.unpivot(["product_id", "billing_month"], list(MEASURES), "measure", "value")
    # A group is one value a month, however many subscriptions there are.
    return series.groupBy("product_id", "measure").applyInPandas(
        lambda group: _departures(group)[[f.split()[0] for f in ANOMALY.split(", ")]], ANOMALY)
