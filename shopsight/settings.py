"""Run parameters shared by the analyses.

Every analysis that depends on "today" takes an explicit as-of date instead of
reading the clock, so that a rerun over the same data gives the same answer.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The sales history the jobs read is frozen at this day.
DEFAULT_AS_OF = dt.date(2025, 12, 31)
# Orders dated before this day are outside the trading history.
DEFAULT_MIN_DATE = dt.date(2022, 1, 1)


@dataclass(frozen=True)
class Params:
    """Knobs of the analyses, with the defaults the dashboards use."""

    as_of: dt.date = DEFAULT_AS_OF
    min_date: dt.date = DEFAULT_MIN_DATE
    # Lifetime-value band bounds; a value equal to a bound goes to the higher band.
    ltv_bounds: tuple[int, ...] = (500, 1000, 2000, 5000)
    # A customer is at risk after this many days without an order.
    inactive_days: int = 90
    # A customer counts as active within this many days of the last purchase.
    active_days: int = 90
    # Standard deviations above the mean that make an order an outlier.
    sigma_k: float = 4.0
