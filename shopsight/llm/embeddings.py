"""Near-duplicate vectors by a forest of random-projection trees.

Each tree splits the vectors again and again by their projection on a random
direction, near the median; vectors close to a border go to both sides.  Only
vectors in one leaf of some tree, and with the same label, are compared, by exact
cosine.  Many trees make it unlikely that a close pair is parted in all of them.

Equal vectors are merged first.  A large leaf is compared in pairs of blocks that
go to different tasks, and a task reports counts and one link per vector, never
all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.columns import table
from shopsight.operators.components import connected_components
from shopsight.session import materialize

TREES = 6
SPILL = 0.01
LEAF_ROWS = 256
BLOCK_ROWS = 2048
#: The forest's borders are fitted on at most this many vectors.
SAMPLE_ROWS = 20_000
SAMPLE_PER_NODE = 32


@dataclass(frozen=True)
class Tree:
    """``directions``: one per level.  ``borders``: per level, one for each node
    that the sample fills, and the level's own median for all others."""

    directions: np.ndarray
    borders: list[tuple[np.ndarray, float]]

    def leaves(self, vectors: np.ndarray, spill: float) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) pairs; a row near borders has several leaves."""
        at = vectors @ self.directions.T
        rows, nodes = np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64)
        for level, (known, median) in enumerate(self.borders):
            border = np.full(len(nodes), median)
            inside = nodes < len(known)
            border[inside] = known[nodes[inside]]
            gap = at[rows, level] - border
            left, right = gap < spill, gap >= -spill
            rows = np.r_[rows[left], rows[right]]
            nodes = np.r_[2 * nodes[left], 2 * nodes[right] + 1]
        return rows, nodes


def fit_tree(sample: np.ndarray, depth: int, rng: np.random.Generator) -> Tree:
    """Random directions with borders at the medians of the sample.  Levels too
    deep for the sample to fill use the level's overall median."""
    directions = rng.standard_normal((depth, sample.shape[1]))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    nodes, borders = np.zeros(len(sample), dtype=np.int64), []
    for level in range(depth):
        at = sample @ directions[level]
        median = float(np.median(at))
        known = np.full(1 << level if len(sample) >> level >= SAMPLE_PER_NODE else 0, median)
        if len(known):
            groups = pd.Series(at).groupby(nodes).median()
            known[groups.index] = groups.to_numpy()
            border = known[nodes]
        else:
            border = median
        nodes = 2 * nodes + (at >= border)
        borders.append((known, median))
    return Tree(directions, borders)


def compare_leaf(block: pd.DataFrame, leaf: int, least: float) -> pd.DataFrame:
    """Compare the vectors of one leaf, or of two of its blocks with each
    other.  Returns for each linked vector the links counted here and the
    smallest vector that they join it to.  A pair counts in the first leaf that
    holds both, so several trees that find it count it once."""
    wide = np.stack(block["embedding"].to_numpy()).astype(np.float64)
    wide /= np.linalg.norm(wide, axis=1, keepdims=True)
    near = wide @ wide.T >= least
    np.fill_diagonal(near, False)
    side = block["block"].to_numpy()
    if side.min() != side.max():
        near &= side[:, None] != side
    linked = np.flatnonzero(near.any(1))
    near = near[np.ix_(linked, linked)]
    ids = block["class"].to_numpy()[linked]
    joined = ids
    while len(ids):
        lowest = np.minimum(joined, np.where(near, joined, np.iinfo(np.int64).max).min(1))
        if (lowest == joined).all():
            break
        joined = lowest
    holders: dict[int, list[int]] = {}
    for i, codes in enumerate(block["leaves"].to_numpy()[linked]):
        for code in codes[codes < leaf]:
            holders.setdefault(code, []).append(i)
    for members in holders.values():
        near[np.ix_(members, members)] = False
    links = near @ block["copies"].to_numpy()[linked]
    return pd.DataFrame({"class": ids, "links": links, "joined": joined})


def fit_forest(sample: np.ndarray, depth: int, trees: int, seed: int) -> list[Tree]:
    rng = np.random.default_rng(seed)
    return [fit_tree(sample, depth, rng) for _ in range(trees)]


def leaf_codes(forest: list[Tree], vectors: pd.Series, spill: float) -> list[np.ndarray]:
    """The leaves of each vector in all trees.  Shorter vectors count as filled
    up with zeros."""
    width = forest[0].directions.shape[1]
    wide = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        wide[i, : len(v)] = v
    wide /= np.linalg.norm(wide, axis=1, keepdims=True)
    found = [tree.leaves(wide, spill) for tree in forest]
    rows = np.concatenate([r for r, _ in found])
    codes = np.concatenate([(t << 48) + leaves for t, (_, leaves) in enumerate(found)])
    order = np.lexsort((codes, rows))
    return np.split(codes[order], np.cumsum(np.bincount(rows, minlength=len(vectors)))[:-1])


def near_links(classes: DataFrame, least: float, trees: int, spill: float, seed: int) -> DataFrame:
    """(class, links, joined) for the linked rows of ``classes`` (class, label,
    embedding, copies), a row for each leaf that counts links."""
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    depth = max(0, int(np.ceil(np.log2(max(1, largest) / LEAF_ROWS))))
    width = classes.agg(F.max(F.size("embedding"))).first()[0] or 1
    rows = classes.orderBy(F.xxhash64("class"), "class").limit(SAMPLE_ROWS).select("embedding").toPandas()["embedding"]
    sample = np.zeros((len(rows), width))
    for i, v in enumerate(rows):
        sample[i, : len(v)] = v
    sample /= np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1e-300)
    forest = fit_forest(sample, depth if len(rows) else 0, trees, seed)

    @F.pandas_udf("array<long>")
    def leaves(vectors: pd.Series) -> pd.Series:
        return pd.Series(leaf_codes(forest, vectors, spill), dtype=object)

    key = ["label", "width", "leaf"]
    placed = classes.withColumn("width", F.size("embedding")).withColumn("leaves", leaves("embedding"))
    placed = placed.withColumn("leaf", F.explode("leaves"))
    sizes = placed.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = placed.join(sizes, key).withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(group: tuple, block: pd.DataFrame) -> pd.DataFrame:
        return compare_leaf(block, group[2], least)

    return dealt.groupBy(*key, "low", "high").applyInPandas(compare, "class long, links long, joined long")


def near_vectors(
    vectors: DataFrame, least: float = 0.98, trees: int = TREES, spill: float = SPILL, seed: int = 11
) -> DataFrame:
    """``vectors``: vec_id, embedding (array), label.  Returns a row for each:
    vec_id, n_links (other rows linked to it directly), component_id (smallest
    vec_id reachable by links) and kept (whether that is its own).

    Vectors are compared by cosine in double precision if their labels are equal
    and not NULL and they are equally long.  A vector that is NULL, zero, or
    holds a NULL or non-finite component links with nothing, nor does a row
    without an id, which is not kept either."""
    wide = F.transform("embedding", lambda x: x.cast("double"))
    power = F.aggregate(wide, F.lit(0.0), lambda total, x: total + x * x)
    usable = vectors.select("vec_id", "embedding", "label").where(
        F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (power > 0) & (power < float("inf"))
    )
    classes = materialize(
        usable.groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("class", F.monotonically_increasing_id())
    )
    links = materialize(near_links(classes, least, trees, spill, seed))
    components = connected_components(links.select("class", "joined")).toDF("class", "component")
    counts = links.groupBy("class").agg(F.sum("links").alias("links"))
    linked = classes.join(counts, "class", "left").join(components, "class", "left")
    linked = linked.where((F.col("copies") > 1) | F.col("component").isNotNull())
    linked = linked.withColumn("component", F.coalesce("component", "class"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    results = linked.join(smallest, "component").select(
        "label",
        "embedding",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        "component_id",
    )
    known = vectors.select("vec_id", "embedding", "label").join(results, ["label", "embedding"], "left")
    placed = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return known.select(
        "vec_id",
        F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        placed.alias("component_id"),
        F.coalesce(F.col("vec_id") == placed, F.lit(False)).alias("kept"),
    )


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.98 or more."""
    return near_vectors(table(spark, data_dir, "embeddings"))
