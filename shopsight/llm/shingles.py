"""Shingles of whole texts as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pandas as pd

SHINGLE_WORDS = 5
GOLDEN = 0x9E3779B97F4A7C15


def mixed(keys: np.ndarray, order: int = 0) -> np.ndarray:
    """A one-to-one scrambling of 64-bit keys, different for each ``order``."""
    x = keys + np.uint64((order + 1) * GOLDEN % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(keys: np.ndarray) -> np.ndarray:
    """The sorted distinct ``keys``, one at least.  For a text's few hundred keys, sorting
    takes a fraction of the time of ``np.unique``, which hashes them first."""
    keys = np.sort(keys)
    return keys[np.r_[True, keys[1:] != keys[:-1]]]


def shingle_sets(texts: list[str | None], width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """For each text, the sorted hashes of its distinct shingles of ``width``
    words, A-Z lower-cased; a text with fewer words is one shingle, and one
    without any has none.  Words are runs without ASCII white space."""
    words = [(t or "").encode("utf-8", "surrogatepass").lower().split() for t in texts]
    counts = np.array([len(w) for w in words], dtype=np.int64)
    # Hashing a word takes less time than looking up whether it was met before.
    hashes = pd.util.hash_array(np.array([w for ws in words for w in ws], dtype=object), categorize=False)
    ends = np.cumsum(counts)
    sets = []
    if len(hashes):
        padded = np.r_[hashes, np.zeros(width, dtype=np.uint64)]
        rolled = np.zeros(len(hashes), dtype=np.uint64)
        for i in range(width):
            rolled = mixed(rolled ^ padded[i : i + len(hashes)], i)
    for n, end in zip(counts.tolist(), ends.tolist()):
        if n >= width:
            sets.append(distinct(rolled[end - n : end - width + 1]))
        elif n:
            short = np.uint64(n)
            for i, h in enumerate(hashes[end - n : end]):
                short = mixed(np.array([short ^ h], dtype=np.uint64), width + i)[0]
            sets.append(np.array([short], dtype=np.uint64))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets
