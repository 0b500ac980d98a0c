"""Groups words that are one edit apart.

All words form a trie whose edge table Spark keeps by level.  Each word walks it
as (word, node, remaining letters, edits) states: a join with the level's edges
moves every state one level down, along its next letter or, once, with a letter
replaced or left out.  A state that meets a word's end after one edit has found a
neighbour.  A second trie holds the words backwards, so that edits are only tried
in the second half of a word, where few other words are left below a node.

Added letters need no moves of their own: the longer word finds the shorter one.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.session import materialize, work_dir

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Longer words skip the trie, which would hold each of their halves letter by letter.
TRIE_LETTERS = 64
#: Ends each word in the trie; sorts before all letters.
END = "\n"


def letter_runs(text: Column) -> Column:
    """All runs of letters in ``text``, none for NULL."""
    return F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))


def lower_ascii(word: Column) -> Column:
    """``word`` with only A-Z lower-cased."""
    return F.when(F.lower(word) == word, word).otherwise(F.translate(word, UPPER, LOWER))


def word_counts(docs: DataFrame, text: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): the words of all texts that are long and frequent enough."""
    words = docs.select(F.explode(letter_runs(F.col(text))).alias("word")).where(F.length("word") >= min_length)
    as_written = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return as_written.groupBy(lower_ascii(F.col("word")).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _from(text: Column, place: int | Column) -> Column:
    """``text`` from its letter ``place`` (counted from 0) on."""
    return text.substr(F.lit(1) + place, F.length(text))


def _node(depth: int | Column) -> Column:
    """The node that the first ``depth`` letters lead to.  Should two nodes
    ever share a number, the final comparison of words puts it right."""
    return F.xxhash64("way", F.col("text").substr(F.lit(1), F.lit(0) + depth))


def trie_neighbours(words: DataFrame) -> DataFrame:
    """(word, other) for each two of the distinct ``words`` of at most
    TRIE_LETTERS letters that are one edit apart, in one direction at least."""
    spark = words.sparkSession
    ways = F.posexplode(F.array("word", F.reverse("word"))).alias("way", "text")
    half = F.shiftright(F.length("text") + F.col("way"), 1)
    spelled = materialize(words.select("word", ways).select("word", "way", half.alias("half"), F.concat("text", F.lit(END)).alias("text")))

    # An edge also tells the letter after its own, so that states without a way on aren't made.
    # The edge for a word's end has none and names the word instead.
    depth, letter, following = F.col("depth"), F.col("text").substr(F.col("depth") + 1, F.lit(1)), F.col("text").substr(F.col("depth") + 2, F.lit(1))
    edges = (
        spelled.withColumn("depth", F.explode(F.sequence("half", F.length("text") - 1)))
        .select(
            "depth",
            _node(depth).alias("node"),
            letter.alias("letter"),
            following.alias("following"),
            _node(depth + 1).alias("child"),
            F.when(following == "", F.col("word")).alias("other"),
        )
        .distinct()
    )
    path = f"{work_dir(spark)}/frames/{uuid.uuid4().hex}"
    edges.write.partitionBy("depth").parquet(path)
    edges = spark.read.schema(edges.schema).parquet(path)
    span = spelled.agg(F.min("half"), F.max(F.length("text"))).first()

    found, edited = [], None
    for level in range(*span) if span[0] is not None else ():
        here = spelled.where((F.col("half") <= level) & (F.length("text") - 1 > level))
        rest = _from(F.col("text"), level)
        at = here.select("word", _node(level).alias("node"), rest.alias("rest"))
        # Of a run of equal letters, only the last is left out.
        shorter = at.where(F.substring("rest", 1, 1) != F.substring("rest", 2, 1)).select("word", "node", _from(F.col("rest"), 1).alias("rest"))
        states = at.withColumn("edits", F.lit(0)).union(shorter.withColumn("edits", F.lit(1)))
        if edited is not None:
            states = states.union(edited)
        first = F.substring("rest", 1, 1)
        fits = F.when(F.col("edits") == 1, F.col("letter") == first).otherwise(F.col("letter") > first)
        moved = materialize(
            states.withColumn("following", F.substring("rest", 2, 1))
            .join(edges.where(depth == level), ["node", "following"])
            .where(fits)
            .select("word", F.col("child").alias("node"), _from(F.col("rest"), 1).alias("rest"), "other")
        )
        found.append(moved.where(F.col("other").isNotNull()).select("word", "other"))
        edited = moved.where(F.col("other").isNull()).select("word", "node", "rest", F.lit(1).alias("edits"))
    if not found:
        return words.select("word", F.col("word").alias("other")).limit(0)
    return reduce(DataFrame.union, found)


def long_neighbours(words: DataFrame) -> DataFrame:
    """As ``trie_neighbours``, for long words: two words one edit apart share
    the first or the last half of their letters."""
    size = F.length("word")

    def halves(size: Column, role: str) -> DataFrame:
        cut = F.shiftright(size - 1, 1)
        ends = F.array(F.substr("word", F.lit(1), cut), F.substr("word", F.length("word") - cut + 1, cut))
        keys = F.transform(ends, lambda end: F.xxhash64(end))
        return words.select(F.col("word").alias(role), size.alias("size"), F.posexplode(keys).alias("end", "key"))

    keys = ["size", "end", "key"]
    same = halves(size, "word").join(halves(size, "other"), keys).where(F.col("word") < F.col("other"))
    shorter = halves(size, "word").join(halves(size + 1, "other"), keys)
    return same.select("word", "other").union(shorter.select("word", "other"))


def one_edit_pairs(words: DataFrame) -> DataFrame:
    """(word, other), both ways round, for each two of the distinct ``words``
    that differ by one letter replaced, left out or added."""
    short = F.length("word") <= TRIE_LETTERS
    tried = trie_neighbours(words.where(short)).union(long_neighbours(words.where(F.length("word") >= TRIE_LETTERS)))
    pairs = tried.where(F.levenshtein("word", "other", 1) == 1)
    return pairs.union(pairs.select("other", "word")).distinct()


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) ends.  Each round
    doubles the steps taken.  ``forms`` must have no cycle."""
    reached = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(ahead, "root", "left_semi").isEmpty():
            return reached
        reached = materialize(reached.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(counts: DataFrame, ratio: int = 2) -> DataFrame:
    """For each of ``counts`` (distinct word, n): its neighbours, the most
    frequent of them as its form if that is ``ratio`` times as frequent (ties:
    the first in code-point order), and the root its forms lead to."""
    counts = materialize(counts.select("word", "n"))
    others = counts.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    near = one_edit_pairs(counts.select("word")).join(others, "other")
    best = near.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"),
    )
    known = counts.join(best, "word", "left")
    holds = -F.col("best")["less"] >= ratio * F.col("n")
    known = materialize(
        known.select(
            "word",
            F.when(holds, F.col("best")["other"]).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(holds, -F.col("best")["less"]).alias("form_n"),
        )
    )
    last = roots(known.where(F.col("form").isNotNull()).select("word", "form"))
    return known.join(last, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(docs: DataFrame) -> DataFrame:
    """The spelling variants among the words of all ``docs``.  NULL and empty
    texts have no words; a repeated row counts as often as it occurs."""
    return spelling_variants(word_counts(docs))
