"""Finding secrets in texts.

Three patterns find assigned passwords and keys, cloud access keys and long hex
strings.  Beyond these, candidate strings (long runs of one character class)
are scanned with a sliding window whose Shannon entropy is kept up to date by
one count going up and one going down per step.  Stretches of windows above
their class's threshold are reported unless all their parts, cut at separators, are
words, short numbers or identifiers.  Marks of documented samples are cut out first,
so what stands beside them is still scanned.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.columns import table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "entropy")
SPANS = "array<struct<kind:string,start:long,end:long>>"


@dataclass(frozen=True)
class CharacterClass:
    """Candidates of one class, the window's width, and the entropy in bits
    per character from which a window counts as random."""

    candidates: re.Pattern
    window: int
    bits: float


CLASSES = (
    CharacterClass(re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{24,}(?![0-9A-Za-z])"), 24, 3.0),
    CharacterClass(re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}={0,2}"), 24, 3.9),
)
#: Marks of documented samples, each with the rest of its part if that is too short
#: to hold a secret of its own.
SAMPLE = re.compile(
    r"(?:(?<![A-Za-z0-9])[A-Za-z0-9]{0,23})?"
    r"(?:EXAMPLE|example|sample|x{4,}|X{4,}|0123456789|ABCDEFGHIJKLMNOPQRSTUVWXYZ|abcdefgh(?:ijklmnopqrstuvwxyz)?)"
    r"(?:[A-Za-z0-9]{0,23}(?![A-Za-z0-9]))?"
)
IDENTIFIER = r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}(?![0-9A-Za-z])"
PART = re.compile(rf"(?P<identifier>{IDENTIFIER})|(?P<letters>[A-Za-z]+(?![0-9]))|(?P<number>[0-9]{{1,4}}(?![0-9A-Za-z]))|[0-9A-Za-z]+")
#: Words in one part, such as ``parseHttpHeader``, start with a capital each.
CASED_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
LETTERS_A_WORD = 4


def between_samples(text: str) -> Iterator[tuple[int, str]]:
    """(start, piece) of what ``text`` holds besides marks of samples."""
    at = 0
    for m in SAMPLE.finditer(text):
        yield at, text[at : m.start()]
        at = m.end()
    yield at, text[at:]


def is_explained(parts: list[re.Match]) -> bool:
    """Whether the parts are identifiers, short numbers and words.  Letters whose
    case changes more often than from word to word are no words."""
    words = [p[0] for p in parts if p.lastgroup == "letters"]
    changes = sum(len(CASED_WORD.findall(w)) - 1 for w in words)
    return all(p.lastgroup for p in parts) and changes * LETTERS_A_WORD <= sum(map(len, words))


def random_stretches(text: str, window: int, bits: float) -> list[tuple[int, int]]:
    """The stretches of ``text`` covered by windows of ``window`` characters
    whose Shannon entropy is at least ``bits``."""
    terms = [0.0, *[c * math.log2(c) for c in range(1, window + 1)]]
    counts: dict[str, int] = {}
    total, found = 0.0, []
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        total += terms[n + 1] - terms[n]
        counts[char] = n + 1
        if i >= window:
            old = text[i - window]
            n = counts[old]
            total += terms[n - 1] - terms[n]
            counts[old] = n - 1
        start = i - window + 1
        if start >= 0 and math.log2(window) - total / window >= bits - 1e-9:
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], i + 1)
            else:
                found.append((start, i + 1))
    return found


def unexplained_stretches(text: str, window: int, bits: float) -> Iterator[tuple[int, int]]:
    """The random stretches of a candidate that no rule explains."""
    if text.isdigit():
        return
    for at, piece in between_samples(text):
        found = random_stretches(piece, window, bits)
        parts = list(PART.finditer(piece)) if found else []
        starts, ends = [p.start() for p in parts], [p.end() for p in parts]
        for a, b in found:
            if not is_explained(parts[bisect_right(ends, a) : bisect_left(starts, b)]):
                yield at + a, at + b


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret by start, then kind; positions count
    code points.  Entropy spans inside a pattern's span are left out."""
    if not text:
        return []
    found = []
    lower = text.lower()
    if any(w in lower for w in ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    covered = [f[1:] for f in found]
    for kind in CLASSES:
        for m in kind.candidates.finditer(text):
            for a, b in unexplained_stretches(m[0], kind.window, kind.bits):
                a, b = a + m.start(), b + m.start()
                if not any(s <= a and b <= e for s, e in covered):
                    found.append(("entropy", a, b))
                    covered.append((a, b))
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def secret_spans(text: Column) -> Column:
    """The secrets of each text; none for NULL."""

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([find_secrets(t) for t in texts], dtype=object)

    return spans(text)


def redacted(text: str | None) -> str | None:
    """``text`` with each secret replaced by ``[secret]``."""
    parts, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], "[secret]"]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def without_secrets(text: Column) -> Column:
    """Each text without its secrets; NULL stays NULL."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([redacted(t) for t in texts], dtype=object)

    return clean(text)


def spans_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; all rows and columns
    stay, and ``n_chars``, if there, follows the text."""
    clean = docs.withColumn("text", without_secrets(F.col("text")))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: how many each pattern finds, a digest of
    those spans, and all spans as text."""
    docs = table(spark, data_dir, "documents")
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(k) for k in BASE_KINDS],
        F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(F.col("found")).alias("spans"),
    )
