"""Mixing sources to target weights.

Each source's documents are laid on one line of words in a seeded random
order, and the line is cut into blocks of equally many words.  Sainte-Lague
apportionment (each next block goes to the source with the highest quotient
``target / (2 * blocks so far + 1)``) gives whole numbers of blocks to the
sources for every shard of the mix.  A source whose quota exceeds its blocks is
read again from the start; what is left after whole passes is one run of
blocks from a seeded starting point, so at most the documents at the run's two
ends are taken in part.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.llm.columns import free_name, table
from shopsight.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WORD_WITH_GAP = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
BLOCK_WORDS = 32
SHARD_BLOCKS = 1 << 24
ROWS_PER_BUCKET = 20_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sizes: dict, weights: dict, max_repeats: int = MAX_REPEATS) -> dict:
    """Share out the sum of ``sizes`` by ``weights``.  A target stops at
    ``max_repeats`` times its source's size; the excess is shared again by
    weight among the others until none is above its stop."""
    stops = {s: float(max_repeats * n) for s, n in sizes.items()}
    targets: dict = {}
    rest, free = float(sum(sizes.values())), set(sizes)
    while free:
        weight = sum(weights[s] for s in free)
        full = {s for s in free if weight <= 0 or rest * weights[s] / weight >= stops[s]}
        if not full:
            return targets | {s: rest * weights[s] / weight for s in free}
        for s in full:
            targets[s] = stops[s] if weight > 0 else 0.0
            rest -= targets[s]
        free -= full
    return targets


def sainte_lague(targets: dict, seats: int) -> dict:
    """Whole seats per key by highest quotients; ties go to the earlier key.
    More seats never take one away from any key."""
    keys = [k for k, t in targets.items() if t > 0]
    won = dict.fromkeys(targets, 0)
    if not keys or seats <= 0:
        return won
    low, high = 0.0, 2.0 * sum(targets.values()) + 1.0
    for _ in range(200):
        price = (low + high) / 2
        if price in (low, high):
            break
        if sum(math.floor(targets[k] / price + 0.5) for k in keys) > seats:
            low = price
        else:
            high = price
    won |= {k: math.floor(targets[k] / high + 0.5) for k in keys}
    order = {k: i for i, k in enumerate(keys)}
    queue = [(-targets[k] / (2 * won[k] + 1), order[k], k) for k in keys]
    heapq.heapify(queue)
    for _ in range(seats - sum(won.values())):
        _, i, k = queue[0]
        won[k] += 1
        heapq.heapreplace(queue, (-targets[k] / (2 * won[k] + 1), i, k))
    return won


def shard_quotas(targets: dict, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS) -> list[dict]:
    """Blocks of each source in every shard of the mix.  Each shard holds
    ``shard_blocks`` blocks, the last one what is left."""
    total = round(sum(targets.values()) / block_words)
    ends = [*range(shard_blocks, total, shard_blocks), total]
    so_far = [dict.fromkeys(targets, 0), *[sainte_lague(targets, n) for n in ends]]
    return [{s: b[s] - a[s] for s in targets} for a, b in itertools.pairwise(so_far)]


def source_totals(docs: DataFrame, size: str) -> tuple[dict, int]:
    """Words per source and the number of documents.  One row per source comes
    to the driver: sources are what the caller weighs one by one."""
    rows = docs.groupBy("source").agg(F.sum(size).alias("size"), F.count(F.lit(1)).alias("docs")).collect()
    rows.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    return {r["source"]: r["size"] for r in rows}, sum(r["docs"] for r in rows)


def with_shares(
    docs: DataFrame,
    size: str,
    weights: dict | None = None,
    seed: int = 17,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``docs`` (doc_id, source, the words of each in column ``size``, any
    others) with ``share``: the source's size and target, the ``passes`` that
    take the document whole, and up to two further runs of its words (``from``,
    ``until``, counted from 0).

    ``weights`` maps sources to weights; by default the sources, ordered by
    code point with NULL last, weigh 1, 2, 3 and so on in turn.  Reruns agree:
    the order hangs on the seed and each row's content alone.  Documents
    without words are taken by whole passes only."""
    spark = docs.sparkSession
    sizes, n_docs = source_totals(docs, size)
    share, group, bucket, order, place, plan = (free_name(docs, c) for c in ("share", "group", "bucket", "order", "place", "plan"))
    if weights is None:
        weights = {s: 1 + i % 3 for i, s in enumerate(sizes)}
    targets = capped_targets(sizes, weights, max_repeats)
    quotas = shard_quotas(targets, block_words)
    rows = []
    for source, n in sizes.items():
        blocks = -(-n // block_words)
        quota = min(sum(q[source] for q in quotas), max_repeats * blocks)
        passes, extra = divmod(quota, blocks) if blocks else (1, 0)
        digest = hashlib.sha256(f"{seed}:{source!r}".encode()).digest()
        first = int.from_bytes(digest[:8], "big") % blocks if blocks else 0
        run, wrapped = min(first + extra, blocks), max(0, first + extra - blocks)
        rows.append((f"={source}" if source is not None else "", n, targets[source], passes, first * block_words, run * block_words, wrapped * block_words))
    facts = spark.createDataFrame(
        rows, f"{group} string, source_size long, target double, passes long, first long, until long, wrapped long"
    )

    # Running totals in two steps, within buckets and over them, so that a
    # source with most of the documents is spread over many tasks.
    buckets = max(64, n_docs // ROWS_PER_BUCKET)
    content = [c for c in ("doc_id", "source", "text", size) if c in docs.columns]
    keys = [group, bucket]
    placed = (
        docs.withColumn(order, F.xxhash64(F.lit(seed), *content))
        .withColumn(group, F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
        .withColumn(bucket, F.pmod(order, F.lit(buckets)))
    )
    totals = placed.groupBy(*keys).agg(F.sum(size).alias("words"))
    outer = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*keys, F.coalesce(F.sum("words").over(outer), F.lit(0)).alias("before"))
    # In one column, since the documents may have columns of these names.
    starts = starts.join(F.broadcast(facts), group).select(*keys, F.struct("before", *facts.columns[1:]).alias(plan))
    inner = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn(place, F.coalesce(F.sum(size).over(inner), F.lit(0)))
    planned = F.col(plan)
    begin = planned["before"] + F.col(place)

    def part(a: str | int, b: str) -> Column:
        start = F.greatest((F.lit(a) if isinstance(a, int) else planned[a]) - begin, F.lit(0))
        end = F.least(planned[b] - begin, F.col(size))
        return F.when(start < end, F.struct(start.alias("from"), end.alias("until")))

    joined = placed.join(starts, keys)
    return joined.select(
        *docs.columns,
        F.struct(
            *[planned[c].alias(c) for c in ("source_size", "target", "passes")],
            F.array_compact(F.array(part(0, "wrapped"), part("first", "until"))).alias("runs"),
        ).alias(share),
    )


def words_between(text: Column, start: Column, until: Column) -> Column:
    """The words from ``start`` until ``until`` of a text, white space kept."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(WORD_WITH_GAP), F.lit(0)), start + 1, until - start), "")


def mix_sources(docs: DataFrame, weights: dict | None = None, seed: int = 17) -> DataFrame:
    """The mix itself, with the columns of ``docs`` (doc_id, text, source, any
    others): a row for each whole pass over a document and for each further
    run of its words, with the text cut to the run.  ``n_chars``, if there,
    follows the text."""
    size = free_name(docs, "size")
    share, take = free_name(docs, "share"), free_name(docs, "take")
    shared = with_shares(docs.withColumn(size, word_count(F.col("text"))), size, weights, seed)
    whole = F.struct(F.lit(0).cast("long").alias("from"), F.col(size).alias("until"))
    takes = F.concat(F.array_repeat(whole, F.col(share)["passes"].cast("int")), F.col(share)["runs"])
    rows = shared.withColumn(take, F.explode(takes))
    cut = F.col(take)["until"] - F.col(take)["from"] < F.col(size)
    text = F.when(cut, words_between(F.col("text"), F.col(take)["from"], F.col(take)["until"])).otherwise(F.col("text"))
    mixed = rows.withColumn("text", text)
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, repeats counted,
    beside its own size and its source's size and target.  NULL and empty texts have
    size 0 and give no words; each repeated row is a document of its own."""
    docs = table(spark, data_dir, "documents")
    sized = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    share = F.col("share")
    runs = F.aggregate(share["runs"], F.lit(0).cast("long"), lambda n, r: n + r["until"] - r["from"])
    return with_shares(sized, "size").select(
        "doc_id",
        "size",
        share["source_size"].alias("source_size"),
        share["target"].alias("target"),
        (share["passes"] * F.col("size") + runs).alias("taken"),
    )
