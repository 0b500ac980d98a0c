"""Fragments for the DuckDB statements that the tests compare queries with.

DuckDB divides decimals in double precision, so half-up rounding of a ratio
is spelled out in integer arithmetic to give the exact cent.
"""

from __future__ import annotations


def div_half_up(num: str, den: str) -> str:
    """SQL for ``num / den`` rounded half away from zero to 2 places, exactly,
    as DECIMAL(38,2), for operands with at most 2 decimal places; NULL when
    ``den`` is 0 or NULL."""
    a = f"(({num}) * 100)::HUGEINT"
    b = f"(({den}) * 100)::HUGEINT"
    hundredths = f"(sign({a}) * sign({b}) * ((200 * abs({a}) + abs({b})) // (2 * abs({b}))))"
    return f"(CASE WHEN {b} = 0 THEN NULL ELSE {hundredths}::DECIMAL(36,0) * 0.01::DECIMAL(2,2) END)"


def pct_half_up(part: str, whole: str) -> str:
    """SQL for ``100 * part / whole`` rounded half-up to 2 places."""
    return div_half_up(f"100 * ({part})", whole)
