"""Connected components by random contraction.

Every vertex moves to the neighbour (or itself) that a fresh random order
ranks lowest, then once more along that neighbour's own move, and the edges are renamed and deduplicated; the graph shrinks by
a constant factor each round whatever its shape, so a chain of n records takes
about log n rounds.  Each round is written to the shared folder and read back:
a lost executor costs one round at most, and the planner sees true sizes.

Records that share link keys (an e-mail, a name and postal code, ...) are
linked through the smallest id of each key, one edge per record and key,
never one per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges``: two columns of ids, in either direction, repeats allowed.
    Returns (``id``, ``label``) for every id that occurs in an edge to
    another id, with label = the smallest id reachable from it.  Edges with a
    NULL end are ignored; no edges give an empty result."""
    a, b = edges.columns
    left = materialize(
        edges.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") < F.col("b")))
        .distinct()
    )
    moves: list[DataFrame] = []
    while not left.isEmpty():
        turn = len(moves)

        def ranked(col: str, turn: int = turn) -> F.Column:
            return F.struct(F.xxhash64(F.lit(turn), col).alias("rank"), F.col(col).alias("to"))

        both = left.select(F.col("a").alias("id"), F.col("b").alias("n")).union(left.select("b", "a"))
        step = (
            both.groupBy("id")
            .agg(F.min(ranked("n")).alias("best"))
            .select("id", F.least("best", ranked("id"))["to"].alias("to"))
        )
        jump = step.select(F.col("id").alias("to"), F.col("to").alias("next"))
        moved = materialize(step.join(jump, "to").select("id", F.col("next").alias("to")))
        moves.append(moved)
        renamed = (
            left.join(moved.select(F.col("id").alias("a"), F.col("to").alias("ta")), "a")
            .join(moved.select(F.col("id").alias("b"), F.col("to").alias("tb")), "b")
            .where(F.col("ta") != F.col("tb"))
        )
        left = materialize(renamed.select(F.least("ta", "tb").alias("a"), F.greatest("ta", "tb").alias("b")).distinct())
    if not moves:
        return left.select(F.col("a").alias("id"), F.col("a").alias("label"))
    final = moves[-1]
    for moved in reversed(moves[:-1]):
        later = final.select(F.col("id").alias("to"), F.col("to").alias("last"))
        final = moved.join(later, "to", "left").select("id", F.coalesce("last", "to").alias("to"))
    final = materialize(final)
    smallest = final.groupBy("to").agg(F.min("id").alias("label"))
    return final.join(smallest, "to").select("id", "label")


def component_labels(ids: DataFrame, memberships: DataFrame) -> DataFrame:
    """``ids``: one column ``id`` (unique).  ``memberships``: (``id``,
    ``link_key``), one row per key a record holds.  Returns (``id``,
    ``label``) with label = the smallest id of the record's component."""
    held = memberships.where(F.col("link_key").isNotNull())
    first = held.groupBy("link_key").agg(F.min("id").alias("first_id"))
    labels = connected_components(held.join(first, "link_key").select("id", "first_id"))
    return ids.join(labels, "id", "left").select("id", F.coalesce("label", "id").alias("label"))


def with_group_sizes(labels: DataFrame) -> DataFrame:
    """Add ``group_size`` = records per label (a grouped count joined back,
    so a huge group is counted in parallel, not in one task)."""
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label")
