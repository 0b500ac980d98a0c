"""Leaving out rows that find no partner, before a join sends them around.

The wanted keys are marked in a table of bits that every task holds.  Its size is
bounded: with very many keys more rows without a partner pass, but none with one is
lost, so the join behind it stays exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLACES_PER_KEY = 16
MOST_PLACES = 1 << 27


def marked_places(keys: DataFrame, most: int = MOST_PLACES) -> np.ndarray:
    """The bits, in 64-bit words, of the one column of ``keys``: hashes, whose low bits
    are their places."""
    places = min(most, 1 << max(6, (PLACES_PER_KEY * keys.count()).bit_length()))
    place = F.col(keys.columns[0]).bitwiseAND(F.lit(places - 1))
    words = (
        keys.select(F.shiftright(place, 6).alias("word"), place.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
        .groupBy("word")
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
        .where("word is not null")
        .toArrow()
    )
    marks = np.zeros(places // 64, dtype=np.uint64)
    marks[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return marks


def is_marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the place of each 64-bit key is marked."""
    place = keys.astype(np.int64).view(np.uint64) & np.uint64(64 * len(marks) - 1)
    return (marks[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def may_be_among(key: Column, keys: DataFrame) -> Column:
    """True for every ``key`` (a hash, not NULL) in the one column of ``keys``, and for few others."""
    marks = marked_places(keys)

    @F.pandas_udf("boolean")
    def marked(values: pd.Series) -> pd.Series:
        return pd.Series(is_marked(marks, values.to_numpy()))

    return marked(key)
