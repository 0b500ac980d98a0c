"""Groups of documents whose word shingles nearly agree.

Under any fixed order of all shingles, two sets with a Jaccard similarity of at
least t share a shingle among the first n - ceil(t * n) + 1 of each.  Candidates
are found under one order.  They must share one under each further order too, and
bitmaps of the sets must leave it possible, before any text is fetched and the sets
are compared in full.

The first order puts common shingles last: passages that many documents share
would otherwise pair them all.  Which shingles are common is counted over all
documents in 2^32 hashed counters, where a task passes on what it has met before;
only the fullest ones, up to a fixed number, are sent to every task.  Any such list
gives right results, a fitting one gives short candidate lists.

Groups are what links join, so a document need not be compared with all others of
its group: each candidate list is first compared with one of its members, and
then only documents that this left in different groups are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.columns import free_name, slices, table
from shopsight.llm.shingles import mixed, shingle_sets
from shopsight.operators.components import connected_components
from shopsight.operators.membership import may_be_among
from shopsight.session import materialize

SIMILAR_PERCENT = 80
MORE_ORDERS = (1, 2)
#: Repeats within tasks that make a shingle common.  Of m documents with one, dealt over t tasks,
#: about m * m / (2 * t) repeat one in their task, so this finds all but short candidate lists.
COMMON_FROM = 4
#: Characters of text whose shingles are held at once.
RUN_CHARS = 1_000_000
MOST_COMMON = 1_000_000
#: Shingles that one group of rows holds, about.
GROUP_SHINGLES = 2_000_000


def prefix_length(n: int, percent: int = SIMILAR_PERCENT) -> int:
    """How many shingles of a set of ``n`` must be searched."""
    return n - -(-n * percent // 100) + 1


def set_key(shingles: np.ndarray) -> int:
    """One 64-bit key for a whole set."""
    folded = np.bitwise_xor.reduce(mixed(shingles, 7)) ^ mixed(np.array([mixed(shingles, 8).sum()]), 9)[0]
    return int(folded.view(np.int64))


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """The set as bits of a table with at least two places per shingle."""
    size = 1 << max(6, int(2 * len(shingles) - 1).bit_length())
    bits = np.zeros(size, dtype=bool)
    bits[(mixed(shingles, 5) & np.uint64(size - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little")


def first_parts(shingles: np.ndarray, percent: int = SIMILAR_PERCENT) -> np.ndarray:
    """What must be searched of a set under each further order, a row per order,
    with 16 bits of each shingle."""
    n = prefix_length(len(shingles), percent)
    ranks = (mixed(shingles, order) for order in MORE_ORDERS)
    return np.stack([np.partition(r, n - 1)[:n].astype(np.uint16) for r in ranks])


def share_first_parts(parts_a: bytes, parts_b: bytes) -> bool:
    """False if under some further order two sets share nothing of what must be searched."""
    a, b = (np.frombuffer(p, np.uint16).reshape(len(MORE_ORDERS), -1) for p in (parts_a, parts_b))
    return all(np.isin(x, y).any() for x, y in zip(a, b))


def may_be_similar(bits_a: bytes, n_a: int, bits_b: bytes, n_b: int, percent: int = SIMILAR_PERCENT) -> bool:
    """False if the bitmaps prove that the sets aren't similar: shared shingles
    share their places, and no more can hide in one place than the set has
    shingles above its places."""
    a, b = np.frombuffer(bits_a, np.uint8), np.frombuffer(bits_b, np.uint8)
    while len(a) != len(b):  # fold the larger table until both are alike
        half = min(len(a), len(b))
        a, b = (x if len(x) == half else x[: len(x) // 2] | x[len(x) // 2 :] for x in (a, b))
    places_a, places_b, places = (int(np.bitwise_count(x).sum()) for x in (a, b, a & b))
    most = min(n_a, n_b, places + min(n_a - places_a, n_b - places_b))
    return 100 * most >= percent * (n_a + n_b - most)


def set_facts(text: Column, percent: int = SIMILAR_PERCENT) -> Column:
    """(n_shingles, vertex, bits, parts): the set's size, key, bitmap and first
    parts; an empty set has its size only."""

    @F.pandas_udf("n_shingles long, vertex long, bits binary, parts binary")
    def facts(texts: pd.Series) -> pd.DataFrame:
        rows = [
            (len(s), set_key(s), bitmap(s).tobytes(), first_parts(s, percent).tobytes()) if len(s) else (0, None, None, None)
            for run in slices(texts.tolist(), RUN_CHARS)
            for s in shingle_sets(run)
        ]
        counts, keys, bits, parts = zip(*rows) if rows else ((), (), (), ())
        # Int64 from the start: a column of floats would round the keys.
        return pd.DataFrame({"n_shingles": counts, "vertex": pd.array(keys, dtype="Int64"), "bits": bits, "parts": parts})

    return facts(text)


def dealt(values: np.ndarray, buckets: int) -> list[tuple[int, slice]]:
    """The stretches of the sorted unsigned ``values`` for each bucket."""
    bits = values.dtype.itemsize * 8
    cuts = np.searchsorted(values, np.array([(b << bits) // buckets for b in range(1, buckets)], dtype=values.dtype))
    edges = [0, *cuts.tolist(), len(values)]
    return [(b, slice(a, z)) for b, (a, z) in enumerate(zip(edges, edges[1:])) if a < z]


def common_shingles(docs: DataFrame, buckets: int) -> np.ndarray:
    """The sorted 32-bit hashes of the shingles that recur most often within tasks,
    COMMON_FROM times at least; MOST_COMMON hashes at most."""

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Most shingles occur once.  A task passes a hash on from its second document on; should
        # two hashes share a place here, one more is passed on.
        met = np.zeros(1 << 26, dtype=bool)
        for frame in frames:
            for run in slices(frame["text"].tolist(), RUN_CHARS):
                every = [s >> np.uint64(32) for s in shingle_sets(run) if len(s)]
                if every:
                    codes, times = np.unique(np.concatenate(every).astype(np.uint32), return_counts=True)
                    place = codes >> np.uint32(6)
                    seen = met[place]
                    again = seen | (times > 1)
                    met[place] = True
                    codes, times = codes[again], times[again] - np.where(seen[again], 0, 1)
                    rows = [
                        (b, codes[at].tobytes(), times[at].astype("<u4").tobytes() if times[at].max() > 1 else b"")
                        for b, at in dealt(codes, buckets)
                    ]
                    if rows:
                        yield pd.DataFrame(rows, columns=["bucket", "codes", "times"])

    def totals(group: pd.DataFrame) -> pd.DataFrame:
        codes = np.concatenate([np.frombuffer(c, np.uint32) for c in group["codes"]])
        times = np.concatenate(
            [np.frombuffer(t, "<u4") if t else np.ones(len(c) // 4, "<u4") for c, t in zip(group["codes"], group["times"])]
        )
        order = np.argsort(codes, kind="stable")
        codes, times = codes[order], times[order].astype(np.int64)
        starts = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
        sums = np.add.reduceat(times, starts)
        often = sums >= COMMON_FROM
        return pd.DataFrame({"code": codes[starts][often].astype(np.int64), "n": sums[often]})

    rows = docs.select("text").mapInPandas(counted, "bucket int, codes binary, times binary")
    common = rows.groupBy("bucket").applyInPandas(totals, "code long, n long")
    fullest = common.orderBy(F.desc("n"), "code").limit(MOST_COMMON).select("code").toPandas()["code"]
    return np.sort(fullest.to_numpy(np.uint32))


def candidate_lists(docs: DataFrame, common: np.ndarray, buckets: int, percent: int) -> DataFrame:
    """(token, vertex, at): the shingles in the searched part of two or more
    sets, with those sets and the shingle's place in each.  Common shingles, whose lists may be very long, are spread
    over all buckets and passed on as they are."""

    def listed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn = 0
        for frame in frames:
            for run in slices(frame["text"].tolist(), RUN_CHARS):
                tokens, owners, often, places = [], [], [], []
                for key, shingles in {set_key(s): s for s in shingle_sets(run) if len(s)}.items():
                    codes = (shingles >> np.uint64(32)).astype(np.uint32)
                    place = np.minimum(np.searchsorted(common, codes), max(0, len(common) - 1))
                    late = common[place] == codes if len(common) else np.zeros(len(codes), dtype=bool)
                    first = np.argsort(late, kind="stable")[: prefix_length(len(shingles), percent)]
                    tokens.append(shingles[first])
                    owners.append(np.full(len(first), key, dtype=np.int64))
                    often.append(late[first])
                    places.append(np.minimum(np.arange(len(first)), 65535).astype(np.uint16))
                if not tokens:
                    continue
                token, owner, late = np.concatenate(tokens), np.concatenate(owners), np.concatenate(often)
                place = np.concatenate(places)
                rows = [(turn % buckets, True, *(x[late].tobytes() for x in (token, owner, place)))] if late.any() else []
                token, owner, place = token[~late], owner[~late], place[~late]
                order = np.argsort(token, kind="stable")
                token, owner, place = token[order], owner[order], place[order]
                rows += [(b, False, *(x[at].tobytes() for x in (token, owner, place))) for b, at in dealt(token, buckets)]
                turn += 1
                yield pd.DataFrame(rows, columns=["bucket", "common", "tokens", "owners", "places"])

    def shared(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        kinds = {"tokens": np.int64, "owners": np.int64, "places": np.uint16}
        token, owner, place = (np.concatenate([np.frombuffer(x, k) for x in group[c]]) for c, k in kinds.items())
        order = np.lexsort((owner, token))
        token, owner, place = token[order], owner[order], place[order]
        kept = np.r_[True, (token[1:] != token[:-1]) | (owner[1:] != owner[:-1])]
        token, owner, place = token[kept], owner[kept], place[kept]
        if not key[1]:
            same = token[1:] == token[:-1]
            kept = np.r_[False, same] | np.r_[same, False]
            token, owner, place = token[kept], owner[kept], place[kept]
        return pd.DataFrame({"token": token, "vertex": owner, "at": place.astype(np.int64)})

    rows = docs.select("text").mapInPandas(
        listed, "bucket int, common boolean, tokens binary, owners binary, places binary"
    )
    return rows.groupBy("bucket", "common").applyInPandas(shared, "token long, vertex long, at long").distinct()


def are_similar(a: np.ndarray, b: np.ndarray, percent: int = SIMILAR_PERCENT) -> bool:
    """Whether 100 * intersection >= percent * union."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) that neither the further orders nor their bitmaps
    rule out, with the keys of a text of each."""

    @F.pandas_udf("boolean")
    def maybe(bits_a: pd.Series, n_a: pd.Series, parts_a: pd.Series, bits_b: pd.Series, n_b: pd.Series, parts_b: pd.Series) -> pd.Series:
        found = [
            share_first_parts(pa, pb) and may_be_similar(xa, na, xb, nb, percent)
            for xa, na, pa, xb, nb, pb in zip(bits_a, n_a, parts_a, bits_b, n_b, parts_b)
        ]
        return pd.Series(found, dtype=bool)

    a, b = (sets.select(*[F.col(c).alias(f"{c}_{x}") for c in sets.columns]).withColumnRenamed(f"vertex_{x}", x) for x in "ab")
    left = pairs.join(a, "a").join(b, "b").where(maybe("bits_a", "n_a", "parts_a", "bits_b", "n_b", "parts_b"))
    return left.select("a", "b", "text_key_a", "text_key_b")


def verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of vertices whose texts are similar."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        found = []
        for at in range(0, len(left), 256):
            xs, ys = (shingle_sets(s.iloc[at : at + 256].tolist()) for s in (left, right))
            found += [are_similar(x, y, percent) for x, y in zip(xs, ys)]
        return pd.Series(found, dtype=bool)

    pairs = materialize(pairs)
    paired = pairs.select("a").union(pairs.select("b")).distinct()
    left = materialize(possible(pairs, sets.where(may_be_among(F.col("vertex"), paired)), percent))
    keys = materialize(left.select(F.col("text_key_a").alias("k")).union(left.select("text_key_b")).distinct())
    texts = docs.select(F.xxhash64("text").alias("k"), "text")
    wanted = texts.where(may_be_among(F.col("k"), keys)).join(keys, "k")
    texts = materialize(wanted.groupBy("k").agg(F.first("text").alias("text")))
    a, b = (texts.select(F.col("k").alias(f"text_key_{x}"), F.col("text").alias(f"text_{x}")) for x in "ab")
    both = left.join(a, "text_key_a").join(b, "text_key_b")
    return materialize(both.where(similar("text_a", "text_b")).select("a", "b"))


def with_groups(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """(doc_id, text_key, n_shingles, component) for every row of ``docs``
    (doc_id, text).  Rows of one component are joined by links; documents without
    words have no component.  text_key is ``xxhash64(text)``."""
    facts = materialize(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), set_facts(F.col("text"), percent).alias("f")).select(
            "doc_id", "text_key", "f.*"
        )
    )
    one = F.min_by(F.struct("n_shingles", "bits", "parts", "text_key"), "text_key")
    sets = facts.where("vertex is not null").groupBy("vertex").agg(one.alias("s"))
    sets = materialize(sets.select("vertex", F.col("s.n_shingles").alias("n"), "s.bits", "s.parts", "s.text_key"))
    shingles = facts.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-shingles // GROUP_SHINGLES))
    common = common_shingles(docs, buckets)
    lists = materialize(candidate_lists(docs, common, buckets, percent))

    # First each list's sets against its hub: the one with the most company in
    # all its lists, as an original has among its altered copies, ...
    company = lists.groupBy("token").agg(F.count(F.lit(1)).alias("company")).where("company > 1")
    lists = materialize(lists.join(company, "token"))
    weights = lists.groupBy("vertex").agg(F.sum("company").alias("weight")).join(sets.select("vertex", "n"), "vertex")
    lists = materialize(lists.join(weights, "vertex").select("token", "vertex", "weight", "n", "at"))
    hubs = lists.groupBy("token").agg(F.max(F.struct("weight", "vertex", "n", "at")).alias("h"))
    hubs = hubs.select("token", *[F.col(f"h.{c}").alias(a) for c, a in (("vertex", "hub"), ("n", "hub_n"), ("at", "hub_at"))])
    lists = materialize(lists.drop("weight").join(hubs, "token"))

    def within_reach(n_a: str, at_a: str, n_b: str, at_b: str) -> Column:
        """Sets that share no shingle before this one share at most the rest."""
        rest = F.least(F.col(n_a) - F.col(at_a), F.col(n_b) - F.col(at_b))
        return 100 * rest >= percent * (F.col(n_a) + F.col(n_b) - rest)

    pairs = lists.where((F.col("vertex") != F.col("hub")) & within_reach("n", "at", "hub_n", "hub_at"))
    pairs = pairs.select(F.least("hub", "vertex").alias("a"), F.greatest("hub", "vertex").alias("b")).distinct()
    links = verified(pairs, sets, docs, percent)

    # ... then those that are still apart from it against the whole list.
    groups = connected_components(links)
    placed = materialize(
        lists.where("vertex <> hub")
        .join(groups.toDF("vertex", "group"), "vertex", "left")
        .join(groups.toDF("hub", "hub_group"), "hub", "left")
        .select(
            *["token", "vertex", "n", "at"],
            F.coalesce("group", "vertex").alias("group"),
            F.coalesce("hub_group", "hub").alias("hub_group"),
        )
    )
    apart = placed.where("group <> hub_group").select("token", *[F.col(c).alias(f"{c}_") for c in ("vertex", "n", "at", "group")])
    once = (F.col("group") == F.col("hub_group")) | (F.col("vertex") < F.col("vertex_"))
    more = (
        placed.join(apart, "token")
        .where((F.col("group") != F.col("group_")) & within_reach("n", "at", "n_", "at_") & once)
        .select(F.least("vertex", "vertex_").alias("a"), F.greatest("vertex", "vertex_").alias("b"))
        .distinct()
    )
    links = links.union(verified(more, sets, docs, percent))
    groups = connected_components(links).toDF("vertex", "group")
    return facts.join(groups, "vertex", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("group", "vertex").alias("component")
    )


def near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the size of its shingle set and the smallest doc_id
    that links reach from it, itself included.  NULL and empty texts link with
    nothing; repeated rows are all returned."""
    found = materialize(with_groups(table(spark, data_dir, "documents")))
    smallest = found.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(smallest.where(F.col("component").isNotNull()), "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group: that with the smallest doc_id.
    Rows that repeat both doc_id and text are one document; documents without
    words all stay."""
    found = materialize(with_groups(docs))
    mine = F.struct("doc_id", "text_key")
    smallest = found.where(F.col("component").isNotNull()).groupBy("component").agg(F.min(mine).alias("k"))
    kept = smallest.select("k.*").union(found.where(F.col("component").isNull()).select("doc_id", "text_key")).distinct()
    key, id_name, key_name = (free_name(docs, c) for c in ("text_key", "kept_id", "kept_key"))
    kept = kept.toDF(id_name, key_name)
    keyed = docs.withColumn(key, F.xxhash64("text"))
    same = (F.col(key) == F.col(key_name)) & F.col("doc_id").eqNullSafe(F.col(id_name))
    return keyed.join(kept, same).dropDuplicates(["doc_id", key]).select(*docs.columns)
