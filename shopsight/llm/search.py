"""Ranks documents for given items by the terms they share.

Documents are dealt out to tasks.  A task keeps, for every term of the items, an
impact list: its documents with that term, by falling contribution to a score.
The Best Position Algorithm reads all lists of an item from the top.  Each
document it meets is looked up in the other lists, which marks its positions
there as seen, and a list's best position is the last one with no unseen position
before it.  No unseen document can score more than the contributions at the best
positions together.  Reading stops once that sum is below the lowest score kept,
and a task's later documents start from the scores it has already kept.  Each
task's best documents then make up the overall ranking.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shopsight.llm.columns import slices, table
from shopsight.session import materialize

TOP = 10
#: Items searched for at once; more items are searched for in several blocks.
BLOCK_ITEMS = 5000
#: Postings that a task ranks at once.
BLOCK_POSTINGS = 4_000_000
FIRST_STEP = 16
#: Terms are runs of letters, digits and all characters beyond ASCII, A-Z lower-cased.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def terms(text: str | None) -> list[bytes]:
    """The terms of ``text`` in order, with repeats, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split(b" ")


def term_lists(texts: list[str | None], numbers: dict[bytes, int]) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """For each text its number of terms, and which numbered terms it has how often."""
    sizes, found = np.zeros(len(texts), dtype=np.int64), []
    for i, text in enumerate(texts):
        held = terms(text)
        sizes[i] = len(held) - held.count(b"")
        found.append(np.array([n for n in map(numbers.get, held) if n is not None], dtype=np.int64))
    keys = np.concatenate(found) + np.repeat(np.arange(len(texts)), [len(f) for f in found]) * len(numbers)
    keys, times = np.unique(keys, return_counts=True)
    ends = np.searchsorted(keys, np.arange(len(texts) + 1) * len(numbers))
    lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int64())) for v in (keys % max(1, len(numbers)), times)]
    return sizes, *lists


def numbered_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, size, terms, times) for every document with a term."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text").to_pylist()):
                columns = term_lists(texts, numbers)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), *map(pa.array, columns[:1]), *columns[1:]], ["doc_id", "size", "terms", "times"]
                )
                at += len(texts)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(read, f"doc_id {id_type}, size long, terms array<long>, times array<long>")
    return found.where(F.col("size") > 0)


class ImpactLists:
    """The lists of a block of documents, by term and falling contribution."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_terms: int, n_docs: int):
        order = np.lexsort((doc, -impact, term))
        self.doc, self.impact = doc[order], impact[order]
        self.starts = np.searchsorted(term[order], np.arange(n_terms + 1))
        keys = term[order] * n_docs + self.doc
        self.place = np.argsort(keys)
        self.keys, self.n_docs = keys[self.place], n_docs

    def best(self, item: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of this block that hold all of the ``k`` highest
        scores for the terms of ``item``, equal ones included, as far as they
        reach ``floor``."""
        item = item[self.starts[item] < self.starts[item + 1]]
        starts, sizes = self.starts[item], self.starts[item + 1] - self.starts[item]
        offsets = np.cumsum(sizes) - sizes
        seen = np.zeros(sizes.sum(), dtype=bool)
        best = np.zeros(len(item), dtype=np.int64)
        docs, scores, step = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), FIRST_STEP
        while (best < sizes).any():
            ahead = [self.doc[s + b : s + min(b + step, n)] for s, b, n in zip(starts, best, sizes)]
            new = np.setdiff1d(np.concatenate(ahead), docs)
            wanted = item[:, None] * self.n_docs + new
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            there = self.keys[at] == wanted
            place = self.place[at]
            seen[(place - starts[:, None] + offsets[:, None])[there]] = True
            docs = np.concatenate([docs, new])
            scores = np.concatenate([scores, np.where(there, self.impact[place], 0).sum(0)])
            for i, (o, b, n) in enumerate(zip(offsets, best, sizes)):
                unseen = np.flatnonzero(~seen[o + b : o + min(n, b + 4 * step)])
                best[i] = b + unseen[0] if len(unseen) else min(n, b + 4 * step)
            if len(scores) >= k:
                floor = max(floor, int(np.partition(scores, -k)[-k]))
            # Position best - 1 is the best position; a list read to its end adds nothing.
            reach = np.where(best < sizes, self.impact[starts + np.maximum(best, 1) - 1], 0).sum()
            if reach < floor:
                break
            step *= 2
        kept = scores >= max(floor, 1)
        return docs[kept], scores[kept]


def blocks(batches: Iterator[pa.RecordBatch], postings: int = BLOCK_POSTINGS) -> Iterator[pa.Table]:
    """Documents together that have about so many postings."""
    run, held = [], 0
    for batch in batches:
        run.append(batch)
        held += len(batch.column("terms").flatten())
        if held >= postings:
            yield pa.Table.from_batches(run)
            run, held = [], 0
    if run:
        yield pa.Table.from_batches(run)


def search_block(docs: DataFrame, items: list[tuple[int, list[str]]], k: int) -> DataFrame:
    """(item, doc_id, score): at least the ``k`` best documents of each of the
    numbered ``items``, from every task."""
    names = sorted({t for _, held in items for t in held})
    numbers = {t.encode("utf-8", "surrogatepass"): i for i, t in enumerate(names)}
    found = materialize(numbered_terms(docs, numbers))
    n, total = found.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(1))).first()
    weights = np.zeros(len(names), dtype=np.int64)
    for term, df in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
    wanted = [(i, np.array(sorted(numbers[t.encode("utf-8", "surrogatepass")] for t in held), dtype=np.int64)) for i, held in items]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, list[tuple[int, object]]] = defaultdict(list)
        for block in blocks(batches):
            ids = block.column("doc_id").to_pylist()
            lengths = np.array([10 + 90 * size * n // total for size in block.column("size").to_pylist()], dtype=np.int64)
            counts = np.concatenate([np.diff(c.offsets) for c in block.column("terms").chunks])
            term, times = (np.concatenate([c.flatten().to_numpy() for c in block.column(name).chunks]) for name in ("terms", "times"))
            doc = np.repeat(np.arange(len(ids)), counts)
            impact = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * lengths[doc]))
            some = impact > 0
            lists = ImpactLists(term[some], doc[some], impact[some], len(names), len(ids))
            for item, held in wanted:
                top = kept[item]
                floor = top[-1][0] if len(top) == k else 0
                docs, scores = lists.best(held, k, floor)
                top += [(s, ids[d]) for d, s in zip(docs.tolist(), scores.tolist())]
                top.sort(key=lambda hit: (-hit[0], hit[1] is None, hit[1]))
                del top[k:]
        hits = [(item, doc_id, score) for item, top in kept.items() for score, doc_id in top]
        yield pa.RecordBatch.from_arrays(
            [pa.array([h[0] for h in hits], pa.int64()), pa.array([h[1] for h in hits], id_type), pa.array([h[2] for h in hits], pa.int64())],
            ["item", "doc_id", "score"],
        )

    id_type = to_arrow_type(found.schema["doc_id"].dataType)
    return found.mapInArrow(rank, f"item long, doc_id {found.schema['doc_id'].dataType.simpleString()}, score long")


def top_documents(docs: DataFrame, items: DataFrame, k: int = TOP, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best ``docs`` (doc_id, text) for
    each of ``items`` (item_id, text), with equal scores by rising doc_id.

    Documents that share no term with an item don't appear for it, so NULL and
    empty texts never do.  Rows of one item_id are one item with all their terms;
    repeated documents are ranked one by one."""

    @F.arrow_udf("array<string>")
    def distinct_terms(texts: pa.Array) -> pa.Array:
        return pa.array([sorted({t.decode("utf-8", "surrogatepass") for t in terms(text)} - {""}) for text in texts.to_pylist()], pa.list_(pa.string()))

    listed = items.select("item_id", F.explode(distinct_terms("text")).alias("term"))
    listed = listed.groupBy("item_id").agg(F.sort_array(F.collect_set("term")).alias("terms"))
    n_blocks = max(1, math.ceil(listed.count() / block_items))
    listed = materialize(listed.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(n_blocks))).withColumn("item", F.monotonically_increasing_id()))
    parts = []
    for block in range(n_blocks):
        held = [(r["item"], r["terms"]) for r in listed.where(F.col("block") == block).select("item", "terms").collect()]
        parts.append(search_block(docs, held, k))
    hits = reduce(DataFrame.union, parts)
    # First within groups of tasks, so that no task sorts what all tasks found for an item.
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    for keys in (["item", "part"], ["item"]):
        ranked = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        hits = hits.withColumn("part", F.spark_partition_id() % 256).withColumn("rank", ranked).where(F.col("rank") <= k)
    return hits.join(listed.select("item", "item_id"), "item").select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents most like each benchmark item, to look for leaked test texts."""
    return top_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
