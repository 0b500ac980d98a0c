"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from shopsight.llm import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _expected(docs, items, k):
    counts = [(i, Counter(_terms(text))) for i, text in docs if _terms(text)]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    held = {}
    for item, text in items:
        held.setdefault(item, set()).update(_terms(text))
    rows = set()
    for item, wanted in held.items():
        hits = []
        for i, c in counts:
            length = 10 + 90 * sum(c.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in wanted if t in c
            )
            hits += [(-score, i)] if score else []
        rows |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(hits)[:k], 1)}
    return rows


def _texts(seed, n):
    rng = random.Random(seed)
    words = ["the", "The", "Über", "naïve", "x1", "über", *(f"w{i}" for i in range(60))]
    return [" ".join(rng.choices(words, [30, 9, 5, 4, 3, 3, *[1] * 60], k=rng.randint(1, 40))) for _ in range(n)]


@pytest.mark.parametrize("block_items", [3, 5000])
def test_equals_scoring_every_document(spark, monkeypatch, block_items):
    texts = [*_texts(1, 300), None, "", "...", "the " * 50_000, *["w1 w2 w3"] * 40]
    docs = list(enumerate(texts))
    items = [*enumerate(_texts(2, 12)), (3, "w5 w6"), (20, None), (21, ""), (22, "unknown"), (23, "w1 w2")]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    wanted = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, rank int")
    monkeypatch.setattr(search, "BLOCK_POSTINGS", 500)
    found = search.top_documents(frame, wanted, 10, block_items)
    assert {tuple(r) for r in found.collect()} == _expected(docs, items, 10)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.top_documents(none, items).count() == 0
    assert search.top_documents(none.union(spark.createDataFrame([(1, "a b")], none.schema)), items.limit(0)).count() == 0
