"""Exact, linearly interpolated percentiles at any scale.

The exact answer at fraction ``q`` over ``n`` sorted values is the value at
zero-based position ``q * (n - 1)``, interpolated between its two neighbours.
Values are first counted per distinct value, which Spark pre-aggregates on
the map side.  The distinct values are sorted in ranges (as for global
ranking), each range adds up its counts, and only the values at the wanted
positions are collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.operators.ranking import in_sorted_ranges, with_rows_before


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of ``column`` with their row counts (``v``, ``cnt``)."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("double").alias("v"))
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def exact_percentiles(
    df: DataFrame, column: str, fractions: Sequence[float], ranges: int | None = None
) -> list[float | None]:
    """Interpolated percentiles of the non-NULL values of ``column``, one per
    fraction, as doubles (``None`` when there are no values).  ``df`` is
    evaluated once."""
    counts = in_sorted_ranges(value_counts(df, column), [F.col("v").asc()], ranges)
    n = counts.agg(F.sum("cnt")).first()[0]
    if not n:
        return [None for _ in fractions]
    # Rows at zero-based positions [end - cnt, end) hold value v.
    so_far = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    spans = with_rows_before(counts, F.col("cnt")).withColumn("end", F.sum("cnt").over(so_far) + F.col("_before"))
    places = [q * (n - 1) for q in fractions]
    wanted = sorted({whole(p) for p in places for whole in (math.floor, math.ceil)})
    held = F.filter(F.lit(wanted), lambda p: (p >= F.col("end") - F.col("cnt")) & (p < F.col("end")))
    at = {r["pos"]: r["v"] for r in spans.select("v", F.explode(held).alias("pos")).collect()}
    return [at[math.floor(p)] + (p - math.floor(p)) * (at[math.ceil(p)] - at[math.floor(p)]) for p in places]
