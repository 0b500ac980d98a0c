"""Exact money arithmetic.

Money stays DECIMAL end to end and is rounded half-up exactly once.  A mean is
``sum / count`` in decimal rather than Spark's ``avg``, which keeps only six
places and would round twice.  Divisions by zero give NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The only order status that counts as a sale.
COMPLETED = "Completed"

MONEY = T.DecimalType(22, 2)
PERCENT = T.DecimalType(9, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, scale: int = 2) -> Column:
    """Round half away from zero (Spark's ``round`` on decimals)."""
    return F.round(_col(c), scale)


def exact_mean(c: Column | str) -> Column:
    """Mean of the non-NULL values as a decimal quotient (NULL if none), for
    results that aren't rounded to cents; for those that are, see ``money_mean``."""
    c = _col(c)
    return F.try_divide(F.sum(c), F.count(c).cast(T.DecimalType(20, 0)))


def money(c: Column | str, dtype: T.DecimalType = MONEY) -> Column:
    """Round a decimal to cents, half-up, in the declared money type."""
    return round_half_up(c, 2).cast(dtype)


def percent(part: Column | str, whole: Column | str, dtype: T.DecimalType = PERCENT) -> Column:
    """``100 * part / whole`` for non-negative counts, rounded half-up to 2
    places in integer arithmetic (no intermediate rounding); NULL when
    ``whole`` is 0 or NULL."""
    whole_int = T.DecimalType(20, 0)
    a = _col(part).cast(whole_int)
    b = _col(whole).cast(whole_int)
    # floor((200 * 100 * a + b) / (2 * b)) is 100 * a / b in hundredths, rounded half-up.
    numerator = (F.lit(20000) * a + b).cast(whole_int)
    hundredths = F.floor(F.try_divide(numerator, (F.lit(2) * b).cast(whole_int)))
    return (hundredths.cast(whole_int) / F.lit(100)).cast(dtype)


def ratio(num: Column | str, den: Column | str, dtype: T.DecimalType = MONEY) -> Column:
    """``num / den`` for operands of at most 2 places, rounded half-up to 2 places;
    NULL when ``den`` is 0 or NULL.  Whole hundredths are divided as integers: a
    decimal quotient keeps too few places of large sums, and would round twice."""
    wide = T.DecimalType(34, 0)
    a = (_col(num).cast(T.DecimalType(32, 2)) * 100).cast(wide)
    b = F.nullif((_col(den).cast(T.DecimalType(32, 2)) * 100).cast(wide), F.lit(0).cast(wide))
    hundredths = F.call_function("div", F.abs(a) * 200 + F.abs(b), F.abs(b) * 2)
    return (F.when((a < 0) != (b < 0), -hundredths).otherwise(hundredths).cast(T.DecimalType(20, 0)) / F.lit(100)).cast(dtype)


def money_mean(c: Column | str) -> Column:
    """Mean of the non-NULL values rounded once, half-up, to cents (NULL if none)."""
    return ratio(F.sum(_col(c)), F.count(_col(c)))


def full_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """``first last``; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def int_div(a: Column | str, b: Column | str) -> Column:
    """Exact integer quotient ``floor(a / b)`` of non-negative integers, as a
    long (Spark's ``/`` on integers goes through double)."""
    whole_int = T.DecimalType(20, 0)
    return F.floor(F.try_divide(_col(a).cast(whole_int), _col(b).cast(whole_int))).cast("long")
