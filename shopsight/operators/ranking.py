"""Exact global ranking and quantile tiles without a single-partition sort.

A window with an ``ORDER BY`` but no ``PARTITION BY`` (``ntile``,
``row_number``) sends every row to one task.  Here Spark deals the rows out by
ranges of the total order and sorts each range.  The sorted rows are written
once with their place in their range, and the rows of all earlier ranges are
added.  The order includes the tie-breaking key, so even a value shared by a
third of all rows is split across ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.money import int_div
from shopsight.session import materialize

# monotonically_increasing_id keeps the place in a partition in its low bits.
PLACE_BITS = 33


@dataclass(frozen=True)
class SortKey:
    """One sort column: ascending or descending, NULLs first or last."""

    column: str
    descending: bool = False
    nulls_last: bool = False

    def order(self) -> Column:
        c = F.col(self.column)
        if self.descending:
            return c.desc_nulls_last() if self.nulls_last else c.desc_nulls_first()
        return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()


def in_sorted_ranges(df: DataFrame, order: Sequence[Column], ranges: int | None = None) -> DataFrame:
    """``df``, written in ranges of ``order``, with ``_range`` (ascending) and
    ``_place`` (from 0 within the range).  By default the session's shuffle
    settings choose the number of ranges."""
    dealt = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    placed = materialize(dealt.sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    return placed.select(
        *df.columns,
        F.shiftright("_at", PLACE_BITS).alias("_range"),
        F.col("_at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).alias("_place"),
    )


def with_rows_before(placed: DataFrame, weight: Column) -> DataFrame:
    """Add ``_before``: the summed ``weight`` of all earlier ranges.  The only
    window over everything sees one row per range."""
    totals = placed.groupBy("_range").agg(F.sum(weight).alias("_rows"))
    earlier = Window.partitionBy(F.lit(0)).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(before), "_range")


def with_global_row_number(
    df: DataFrame, keys: Sequence[SortKey], tiebreak: str, out: str = "row_number", ranges: int | None = None
) -> tuple[DataFrame, int]:
    """Add ``out`` = 1-based position of each row in the order ``keys`` then
    ``tiebreak`` ascending.  ``tiebreak`` must be unique.  Returns the frame
    and the number of rows.  ``df`` is evaluated once."""
    placed = in_sorted_ranges(df, [*[k.order() for k in keys], F.col(tiebreak).asc()], ranges)
    numbered = with_rows_before(placed, F.lit(1))
    return numbered.select(*df.columns, (F.col("_before") + F.col("_place") + 1).alias(out)), placed.count()


def tile_of(rank: Column, n: int, tiles: int) -> Column:
    """Bucket 1..tiles of the 1-based ``rank`` out of ``n`` rows, exactly as
    ``ntile``: consecutive buckets whose sizes differ by at most one, the
    larger ones first."""
    q, m = divmod(n, tiles)
    if q == 0:
        return rank.cast("int")
    t = m * (q + 1)
    first = int_div(rank - 1, F.lit(q + 1)) + 1
    rest = F.lit(m) + int_div(rank - 1 - t, F.lit(q)) + 1
    return F.when(rank <= t, first).otherwise(rest).cast("int")


def with_ntiles(
    df: DataFrame, specs: dict[str, Sequence[SortKey]], tiebreak: str, tiles: int = 5, ranges: int | None = None
) -> DataFrame:
    """Add one ``ntile(tiles)`` column per entry of ``specs`` (output name to
    its sort keys), each ordered by its keys then ``tiebreak`` ascending."""
    for name, keys in specs.items():
        numbered, n = with_global_row_number(df, keys, tiebreak, "_rank", ranges)
        df = numbered.withColumn(name, tile_of(F.col("_rank"), n, tiles)).drop("_rank")
    return df
