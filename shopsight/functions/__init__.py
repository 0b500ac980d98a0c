"""Column expressions shared by the analyses (all Spark built-ins)."""

from shopsight.functions.dates import calendar_months, days_between, month_start, whole_years
from shopsight.functions.money import (
    COMPLETED,
    exact_mean,
    full_name,
    money,
    money_mean,
    percent,
    ratio,
    round_half_up,
)

__all__ = [
    "COMPLETED",
    "calendar_months",
    "days_between",
    "exact_mean",
    "full_name",
    "money",
    "money_mean",
    "month_start",
    "percent",
    "ratio",
    "round_half_up",
    "whole_years",
]
