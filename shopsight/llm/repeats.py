"""Removing long byte strings that repeat anywhere in the corpus.

The corpus is parsed into phrases by a rolling hash: in every window of LENGTH
bytes, the place with the lowest hash is its trigger, and neighbouring windows with
the same trigger form one phrase.  Equal windows have equal triggers at the same
place, so repeated text is parsed alike wherever it stands, and highly repetitive
text gives few distinct phrases.

The distinct phrases are the dictionary.  A phrase that occurs twice is repeated
as a whole.  The others can only repeat inside phrases with the same trigger:
their suffixes are ranked together by doubling, as for a suffix array, until the
ranks cover LENGTH bytes, and suffixes of equal rank are repeats.  Phrases hold
their last window in full, so no repeat has to be followed across phrases.

A passage that many texts share with different surroundings gives a trigger with
as many distinct phrases.  Above COMMON phrases, they are not ranked in one place but
parsed again by wider triggers, at last by whole windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsight.llm.columns import table
from shopsight.llm.shingles import mixed
from shopsight.operators.membership import is_marked, marked_places, may_be_among
from shopsight.session import materialize

LENGTH = 400
TRIGGER_BYTES = 64
PIECE_BYTES = 1 << 20
#: The most phrases that are ranked together for one trigger, and the usual
#: number for all triggers of a bucket.
COMMON = 256
BUCKET_PHRASES = 4096
#: Of a window, the share that the triggers inside phrases of a common trigger take, step by step.
FINER = (0.92, 1.0)
#: Spreads the places of a text over all 64-bit keys.
SPREAD = 0x5851F42D
BASE = 0x5851F42D4C957F2D
PHRASE = ["trigger", "digest", "windows"]


@lru_cache(maxsize=2)
def powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64."""
    steps = np.full(n, base % (1 << 64), dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes from each position on."""
    size = 1 << max(10, int(len(data)).bit_length())
    up, down = powers(BASE, size), powers(pow(BASE, -1, 1 << 64), size)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mixed((sums[width:] - sums[:-width]) * down[: len(data) - width + 1])


def lowest_in_windows(keys: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` keys."""
    n = len(keys)
    filled = np.full(-(-n // width) * width, np.iinfo(keys.dtype).max, dtype=keys.dtype)
    filled[:n] = keys
    blocks = filled.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def phrases(pieces: list[bytes], length: int = LENGTH, trigger: int = TRIGGER_BYTES) -> pd.DataFrame:
    """The phrases of each piece: its number, the trigger's hash, a digest of
    the phrase, its start and its windows.  Pieces shorter than ``length`` have
    none."""
    data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
    names = ["piece", "trigger", "digest", "start", "windows"]
    if len(data) < length:
        return pd.DataFrame({c: np.zeros(0, dtype=np.int64) for c in names})
    sizes = np.array([len(p) for p in pieces])
    piece = np.repeat(np.arange(len(pieces)), sizes)
    hashes = rolling_hashes(data, trigger)
    place = np.uint64((1 << int(len(data)).bit_length()) - 1)
    keys = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
    at = (lowest_in_windows(keys, length - trigger + 1) & place).astype(np.int64)
    at[piece[: len(at)] != piece[length - 1 :]] = -1
    starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    ends = np.r_[starts[1:], len(at)]
    inside = at[starts] >= 0
    starts, ends = starts[inside], ends[inside]
    whole = memoryview(data)
    digests = [xxhash.xxh3_64_intdigest(whole[a : b + length - 1]) for a, b in zip(starts.tolist(), ends.tolist())]
    first = np.cumsum(sizes) - sizes
    owner = piece[starts]
    columns = (
        owner,
        hashes[at[starts]].view(np.int64),
        np.array(digests, dtype=np.uint64).view(np.int64),
        starts - first[owner],
        ends - starts,
    )
    return pd.DataFrame(dict(zip(names, columns)))


def parsed(
    docs: DataFrame, length: int, trigger: int, wanted: Callable[[pd.DataFrame], np.ndarray] | None = None
) -> DataFrame:
    """(text_key, trigger, digest, start, windows) for every phrase of every
    text; positions count UTF-8 bytes.  With ``wanted``, only the phrases it marks,
    as (text_key, trigger, start, data)."""

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def flush() -> pd.DataFrame:
            found = phrases(pieces, length, trigger)
            owner = found.pop("piece").to_numpy()
            inside = found["start"].to_numpy()
            found["start"] = inside + np.array(offsets, dtype=np.int64)[owner]
            found.insert(0, "text_key", np.array(keys, dtype=np.int64)[owner])
            if wanted is None:
                return found
            at = np.flatnonzero(wanted(found))
            found = found.iloc[at]
            places = zip(owner[at].tolist(), inside[at].tolist(), found["windows"].tolist())
            return found[["text_key", "trigger", "start"]].assign(data=[pieces[i][a : a + n + length - 1] for i, a, n in places])

        for frame in frames:
            pieces, offsets, keys, held = [], [], [], 0
            for key, text in zip(frame["text_key"].tolist(), frame["text"].tolist()):
                data = (text or "").encode("utf-8", "surrogatepass")
                for at in range(0, max(0, len(data) - length + 1), PIECE_BYTES):
                    pieces.append(data[at : at + PIECE_BYTES + length - 1])
                    offsets.append(at)
                    keys.append(key)
                    held += len(pieces[-1])
                    if held >= PIECE_BYTES:
                        yield flush()
                        pieces, offsets, keys, held = [], [], [], 0
            if pieces:
                yield flush()

    columns = "digest long, start long, windows long" if wanted is None else "start long, data binary"
    return docs.select("text_key", "text").mapInPandas(parse, f"text_key long, trigger long, {columns}")


def window_places(sizes: np.ndarray, length: int) -> np.ndarray:
    """Where the windows of joined entries of these sizes start."""
    first = np.cumsum(sizes) - sizes
    return np.concatenate([np.arange(a, a + n - length + 1) for a, n in zip(first, sizes)])


def repeated_windows(entries: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each entry, which of its windows of ``length`` bytes also start
    elsewhere in the entries.  Suffix ranks double in reach until they cover the
    length."""
    sizes = np.array([len(e) for e in entries])
    data = np.frombuffer(b"".join(entries) + bytes(8), dtype=np.uint8).astype(np.uint64)
    ranks = np.zeros(len(data) - 8, dtype=np.uint64)
    for i in range(8):
        ranks = (ranks << np.uint64(8)) | data[i : i + len(ranks)]
    reach = 8
    ranks = np.unique(ranks, return_inverse=True)[1]
    while reach < length:
        step = min(reach, length - reach)
        pairs = ranks[:-step] * (int(ranks.max()) + 1) + ranks[step:]
        ranks = np.unique(pairs, return_inverse=True)[1]
        reach += step
    windows = window_places(sizes, length)
    often = np.bincount(ranks[windows])[ranks[windows]] > 1
    return np.split(often, np.cumsum(sizes - length + 1)[:-1])


def stretches(often: np.ndarray, length: int) -> list[tuple[int, int]]:
    """(from, until) of the bytes that the marked windows cover, in runs of
    neighbouring windows."""
    edges = np.flatnonzero(np.diff(np.r_[False, often, False].astype(np.int8)))
    return [(a, b + length - 1) for a, b in edges.reshape(-1, 2).tolist()]


def ranked_spans(dictionary: DataFrame, length: int) -> DataFrame:
    """(text_key, from, until) of the repeats among the phrases (text_key, start, trigger,
    data) of each trigger, found by ranking their suffixes together."""

    def inside(group: pd.DataFrame) -> pd.DataFrame:
        rows = []
        often = repeated_windows(group["data"].tolist(), length)
        for key, start, marks in zip(group["text_key"], group["start"], often):
            rows += [(key, start + a, start + b) for a, b in stretches(marks, length)]
        return pd.DataFrame(rows, columns=["text_key", "from", "until"], dtype="int64")

    partitions = int(dictionary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(4 * partitions, dictionary.count() // BUCKET_PHRASES)
    return (
        dictionary.select("text_key", "start", "data", F.pmod("trigger", F.lit(buckets)).alias("bucket"))
        .groupBy("bucket")
        .applyInPandas(inside, "text_key long, from long, until long")
    )


def finer_phrases(dictionary: DataFrame, length: int, trigger: int) -> DataFrame:
    """The phrases of ``dictionary`` parsed again by wider triggers, with their data."""

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), COMMON):
                part = frame.iloc[at : at + COMMON]
                data = part["data"].tolist()
                found = phrases(data, length, trigger)
                owner = found.pop("piece").to_numpy()
                ends = found["start"] + found["windows"] + length - 1
                found["data"] = [data[i][a:b] for i, a, b in zip(owner.tolist(), found["start"], ends)]
                found["start"] += part["start"].to_numpy()[owner]
                found.insert(0, "text_key", part["text_key"].to_numpy()[owner])
                yield found

    return dictionary.select("text_key", "start", "data").mapInPandas(
        parse, "text_key long, trigger long, digest long, start long, windows long, data binary"
    )


def place_key(text_key, start):
    """One key for a place of a text, for columns and arrays alike."""
    return text_key ^ (start * SPREAD) if isinstance(start, np.ndarray) else text_key.bitwiseXOR(start * F.lit(SPREAD))


def counted(parse: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The distinct phrases of ``parse`` with their copies and first place, and the
    triggers with several of them."""
    first = F.min(F.struct("text_key", "start")).alias("first")
    entries = materialize(parse.groupBy(*PHRASE).agg(F.count(F.lit(1)).alias("copies"), first))
    return entries, entries.groupBy("trigger").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")


def whole_spans(parse: DataFrame, entries: DataFrame, length: int) -> DataFrame:
    """(text_key, from, until) of the phrases that occur more than once."""
    return parse.join(entries.where("copies > 1").select(*PHRASE), PHRASE).select(
        "text_key", F.col("start").alias("from"), (F.col("start") + F.col("windows") + length - 1).alias("until")
    )


def partly_repeated(dictionary: DataFrame, length: int, finer: tuple[float, ...] = FINER) -> DataFrame:
    """(text_key, from, until) of the repeats inside the distinct phrases (text_key,
    start, trigger, kinds, data).  Those of common triggers are parsed again by wider
    triggers: most of the new phrases then are repeated as a whole or have a trigger of
    their own.  The last triggers are whole windows, which leave nothing to rank."""
    found = ranked_spans(dictionary.where(F.col("kinds") <= COMMON), length)
    common = dictionary.where(F.col("kinds") > COMMON)
    if not finer or common.isEmpty():
        return found
    parse = materialize(finer_phrases(common, length, max(1, int(length * finer[0]))))
    entries, kinds = counted(parse.drop("data"))
    found = found.union(whole_spans(parse, entries, length))
    firsts = entries.join(kinds, "trigger").select("first.*", "kinds")
    return found.union(partly_repeated(materialize(parse.join(firsts, ["text_key", "start"])), length, finer[1:]))


def phrases_at(docs: DataFrame, places: DataFrame, length: int, trigger: int) -> DataFrame:
    """The phrases of ``docs`` with their data at all ``places`` (one column of place
    keys), and at few others."""
    marks = marked_places(places)

    def wanted(found: pd.DataFrame) -> np.ndarray:
        return is_marked(marks, place_key(found["text_key"].to_numpy(), found["start"].to_numpy()))

    return parsed(docs, length, trigger, wanted)


def repeated_spans(docs: DataFrame, length: int = LENGTH, trigger: int = TRIGGER_BYTES) -> DataFrame:
    """(text_key, spans) for the texts of ``docs`` (text_key, text) with
    repeats: the maximal runs of bytes (from, until) that strings of ``length``
    bytes cover which also start elsewhere."""
    parse = materialize(parsed(docs, length, trigger))
    entries, kinds = counted(parse)
    firsts = materialize(entries.join(kinds, "trigger").select("first.*", "kinds"))
    places = firsts.select(place_key(F.col("text_key"), F.col("start")).alias("place"))
    dictionary = materialize(
        phrases_at(docs, places, length, trigger).join(firsts, ["text_key", "start"]).dropDuplicates(["text_key", "start"])
    )
    found = whole_spans(parse, entries, length).union(partly_repeated(dictionary, length))
    order = Window.partitionBy("text_key").orderBy("from", "until")
    reached = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = found.distinct().withColumn("opens", F.coalesce(F.col("from") > reached, F.lit(True)).cast("int"))
    runs = runs.withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.groupBy("text_key", "run").agg(F.min("from").alias("from"), F.max("until").alias("until"))
    return runs.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("from", "until"))).alias("spans"))


def without_spans(text: Column, spans: Column) -> Column:
    """The bytes of ``text`` outside the ordered ``spans``."""
    data = text.cast("binary")
    ends = F.concat(F.array(F.lit(0).cast("long")), spans["until"])
    starts = F.array_append(spans["from"], F.octet_length(text).cast("long"))
    kept = F.zip_with(ends, starts, lambda a, b: F.hex(F.substring(data, a + 1, b - a)))
    return F.unhex(F.array_join(kept, ""))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once each byte is removed that lies in a
    400-byte string which also starts anywhere else in the corpus, the same
    document included.  NULL counts as an empty text."""
    docs = table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    spans = materialize(repeated_spans(docs.select("text_key", "text")))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["until"] - s["from"])

    def judged(rows: DataFrame, kept: Column) -> DataFrame:
        return rows.select(
            "doc_id",
            F.octet_length("text").cast("long").alias("n_bytes"),
            F.coalesce(removed, F.lit(0)).alias("n_removed"),
            F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
            F.sha2(kept, 256).alias("kept_sha256"),
        )

    # Only texts that may have repeats are sent to the join.
    docs = docs.withColumn("cut", may_be_among(F.col("text_key"), spans.select("text_key")))
    whole = F.col("text").cast("binary")
    kept = F.when(F.col("spans").isNull(), whole).otherwise(without_spans(F.col("text"), F.col("spans")))
    clean = docs.where(~F.col("cut")).withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return judged(docs.where("cut").join(spans, "text_key", "left"), kept).union(judged(clean, whole))
