"""Quality rules over whole documents.

Plain rules reject documents with too few words or too much repetition.  A
linear-chain conditional random field then labels each line as content or
boilerplate from its looks and its neighbours (Viterbi decoding), and a document
stays if enough of its characters are content.  The field is trained here on a
bounded sample of labelled documents, each line taking its document's label.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.columns import free_name, slices, table

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
REPEAT_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_CONTENT_SHARE = 0.5
#: Training sample: documents per label, lines of each, and how many of these
#: stand together.
SAMPLE_DOCS = 1000
SAMPLE_LINES = 64
WINDOW_LINES = 16
STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_share double"


def repeated_words(codes: np.ndarray, owner: np.ndarray, n_docs: int, width: int = REPEAT_WORDS) -> np.ndarray:
    """Per document, the words inside windows of ``width`` words that occur
    twice or more in it.  ``codes`` number the words, ``owner`` the documents."""
    last = len(codes) - width + 1
    if last <= 0:
        return np.zeros(n_docs, dtype=np.int64)
    base = int(codes.max()) + 1
    keys, span = owner[:last].astype(np.int64), n_docs
    for i in range(width):
        if span * base >= 1 << 62:  # renumber, so that keys stay exact
            keys = np.unique(keys, return_inverse=True)[1]
            span = int(keys.max()) + 1
        keys = keys * base + codes[i : last + i]
        span *= base
    starts = np.flatnonzero(owner[:last] == owner[width - 1 :])
    _, which, times = np.unique(keys[starts], return_inverse=True, return_counts=True)
    starts = starts[times[which] > 1]
    edges = np.zeros(len(codes) + 1, dtype=np.int64)
    edges[starts] += 1
    edges[starts + width] -= 1
    return np.bincount(owner[np.cumsum(edges[:-1]) > 0], minlength=n_docs)


def line_features(lines: list[str]) -> np.ndarray:
    """What each line looks like, one row per line."""
    rows, seen = [], set()
    for line in lines:
        words = line.split()
        n = len(words) or 1
        rows.append(
            (
                1.0,
                not words,
                len(words) < 4,
                line.isupper(),
                min(1.0, sum(map(line.count, SYMBOLS)) / n),
                min(1.0, line.count("!") / n),
                len(set(words)) / n if words else 1.0,
                min(2.0, len(line) / n / 10),
                line.rstrip()[-1:] in (".", "?", "!", ":", '"'),
                bool(words) and line in seen,
                min(1.0, (line.count(",") + line.count(".")) / n * 4),
            )
        )
        seen.add(line)
    return np.array(rows, dtype=np.float64)


@dataclass(frozen=True)
class LineField:
    """A two-label chain: ``weights`` of the features for content against
    boilerplate, and ``moves[from, to]`` between neighbours' labels."""

    weights: np.ndarray
    moves: np.ndarray

    def content_lines(self, lines: list[str]) -> np.ndarray:
        """Viterbi decoding: which lines belong to the most likely labelling
        as content."""
        (a, b), (c, d) = self.moves.tolist()
        junk, good, back = 0.0, 0.0, []
        for i, score in enumerate((line_features(lines) @ self.weights).tolist()):
            if i:
                to_junk, to_good = good + c > junk + a, good + d >= junk + b
                back.append((to_junk, to_good))
                junk, good = max(junk + a, good + c), max(junk + b, good + d)
            good += score
        labels = [good >= junk]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return np.array(labels[::-1])


def train_field(samples: list[tuple[np.ndarray, int]], steps: int = 200, rate: float = 0.3, ridge: float = 1e-3) -> LineField:
    """Fit the field by gradient ascent on the likelihood of the given labels,
    with forward-backward sums over all samples at once.  Without samples of
    both labels, every line counts as content."""
    if len({label for _, label in samples}) < 2:
        width = line_features([""]).shape[1]
        return LineField(np.r_[1.0, np.zeros(width - 1)], np.zeros((2, 2)))
    size, longest = len(samples), max(len(x) for x, _ in samples)
    x = np.zeros((size, longest, samples[0][0].shape[1]))
    there = np.zeros((size, longest), dtype=bool)
    label = np.array([y for _, y in samples])
    for i, (features, _) in enumerate(samples):
        x[i, : len(features)] = features
        there[i, : len(features)] = True
    weight = np.where(label == 1, 0.5 / (label == 1).sum(), 0.5 / (label == 0).sum())[:, None] / there.sum(1)[:, None]
    pairs = there[:, 1:] * weight
    w, m = np.zeros(x.shape[2]), np.zeros((2, 2))
    speed_w, speed_m = np.zeros_like(w), np.zeros_like(m)
    same = np.zeros((2, 2))
    for y in (0, 1):
        same[y, y] = pairs[label == y].sum()
    for _ in range(steps):
        local = np.ones((size, longest, 2))
        local[:, :, 1] = np.exp(np.clip(x @ w, -30, 30))
        step = np.exp(np.clip(m, -30, 30))
        ahead, behind = np.empty_like(local), np.ones_like(local)
        ahead[:, 0] = local[:, 0]
        for t in range(1, longest):
            now = (ahead[:, t - 1] @ step) * local[:, t]
            now = np.where(there[:, t, None], now, ahead[:, t - 1])
            ahead[:, t] = now / now.sum(1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            now = (behind[:, t + 1] * local[:, t + 1]) @ step.T
            now = np.where(there[:, t + 1, None], now, 1.0)
            behind[:, t] = now / now.sum(1, keepdims=True)
        both = ahead * behind
        content = both[:, :, 1] / both.sum(2)
        joint = ahead[:, :-1, :, None] * step * (behind[:, 1:] * local[:, 1:])[:, :, None, :]
        joint /= joint.sum((2, 3), keepdims=True)
        up_w = np.einsum("st,stk->k", (label[:, None] - content) * there * weight, x) - ridge * w
        up_m = same - np.einsum("st,stij->ij", pairs, joint) - ridge * m
        speed_w, speed_m = 0.9 * speed_w + up_w, 0.9 * speed_m + up_m
        w, m = w + rate * speed_w, m + rate * speed_m
    return LineField(w, m)


def text_stats(texts: list[str | None], field: LineField) -> pd.DataFrame:
    """The figures of STATS for each text; NULL counts as empty."""
    texts = [t or "" for t in texts]
    words = [t.encode("utf-8", "surrogatepass").split() for t in texts]
    n_words = np.array([len(w) for w in words], dtype=np.int64)
    owner = np.repeat(np.arange(len(texts)), n_words)
    codes = pd.factorize(np.array([w for ws in words for w in ws], dtype=object))[0]
    duplicates, shares = [], []
    for text in texts:
        lines = text.split("\n")
        worded = [line for line in lines if line.strip(SPACES)]
        duplicates.append(len(worded) - len(set(worded)))
        sizes = np.array([len(line) for line in lines])
        shares.append(float(sizes[field.content_lines(lines)].sum() / max(1, sizes.sum())))
    return pd.DataFrame(
        {
            "n_words": n_words,
            "word_chars": [len(t) - sum(map(t.count, SPACES)) for t in texts],
            "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts],
            "n_dup_lines": duplicates,
            "n_repeat_words": repeated_words(codes, owner, len(texts)),
            "content_share": shares,
        }
    )


def quality_stats(text: Column, field: LineField) -> Column:
    @F.pandas_udf(STATS)
    def stats(texts: pd.Series) -> pd.DataFrame:
        parts = [text_stats(run, field) for run in slices(texts.tolist())]
        return pd.concat(parts, ignore_index=True) if parts else text_stats([], field)

    return stats(text)


def sampled_features(text: str) -> np.ndarray:
    """The features of up to SAMPLE_LINES lines, in windows from anywhere in the
    text.  The choice is seeded by the text's length."""
    features = line_features(text.split("\n"))
    if len(features) <= SAMPLE_LINES:
        return features
    starts = range(0, len(features), WINDOW_LINES)
    chosen = sorted(random.Random(len(text)).sample(starts, SAMPLE_LINES // WINDOW_LINES))
    return np.concatenate([features[at : at + WINDOW_LINES] for at in chosen])


def labelled_field(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_DOCS) -> LineField:
    """Train on up to ``per_label`` documents of each quality label (those
    whose ids hash lowest), up to SAMPLE_LINES lines from all parts of each."""

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([sampled_features(t or "").tobytes() for t in texts], dtype=object)

    width = line_features([""]).shape[1]
    known = labels.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("id"), "quality")
    order = [F.xxhash64("id"), F.col("id"), F.col("quality")]
    chosen = [known.where(F.col("quality") == q).distinct().orderBy(*order).limit(per_label) for q in (0, 1)]
    sampled = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), F.col("doc_id") == F.col("id"))
    rows = sampled.select("doc_id", "quality", features("text").alias("features"))
    rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "quality", "features").limit(2 * per_label).collect()
    return train_field([(np.frombuffer(r["features"]).reshape(-1, width), r["quality"]) for r in rows])


def verdicts(stats: Column) -> tuple[Column, Column]:
    """(rejected by the plain rules, kept after all)."""
    failed = (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"])
    return failed, ~failed & (stats["content_share"] >= MIN_CONTENT_SHARE)


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns.  NULL and empty texts don't
    pass; repeated rows share their verdict and all stay."""
    stats = free_name(docs, "stats")
    scored = docs.withColumn(stats, quality_stats(F.col("text"), labelled_field(docs, labels)))
    return scored.where(verdicts(F.col(stats))[1]).select(*docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures and verdicts for every document.  NULL and empty texts have no
    words and are rejected."""
    docs = table(spark, data_dir, "documents")
    field = labelled_field(docs, table(spark, data_dir, "labels"))
    failed, kept = verdicts(F.col("stats"))
    return docs.select("doc_id", quality_stats(F.col("text"), field).alias("stats")).select(
        "doc_id",
        *[F.col("stats")[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"),
        kept.alias("kept"),
        F.col("stats")["content_share"].alias("content_share"),
    )
