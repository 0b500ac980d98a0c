"""Token counts and token ids with a byte-level BPE tokenizer.

Texts are encoded in Arrow functions, in batches of about equal bytes.  A text
longer than a batch is split at safe boundaries: before a space that follows a
character that is not white space.  The tokenizer never joins text across such
a boundary, so the parts' tokens are exactly the whole text's tokens.  Counting
needs no more than that: a word that recurs is encoded once.
"""

from __future__ import annotations

import itertools
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.columns import slices, table

VOCABULARY = "byte_bpe_50k.json"
BATCH_BYTES = 1 << 18
SAFE_CUT = re.compile(r"(?<=[^\s\x1c-\x1f]) ")
SAFE_CUT_KEPT = re.compile(r"(?<=[^\s\x1c-\x1f])(?= )")
#: White space, and white space before a space, where text can't be cut.
WHITE_SPACE = "[\\t-\\r\\x1c-\\x20\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
SPACE_AFTER_SPACE = WHITE_SPACE + " "
#: How the vocabulary writes a space.
SPACE_TOKEN = "\u0120"
WORD_MEMORY = 1_000_000
#: Words encoded at once.  The tokenizer's own results take far more room than the ids.
ENCODED_WORDS = 1024
#: Words whose ids are put in place at once.
PLACED_WORDS = 1 << 14


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The tokenizer at ``path``, once per Python process, on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def safe_parts(text: str, size: int) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut at safe boundaries
    only; a stretch without any stays whole."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encoded_lengths(texts: list[str], tokenizer, batch_bytes: int = BATCH_BYTES) -> np.ndarray:
    """Tokens of each text, encoded one by one."""
    runs = slices(texts, batch_bytes)
    return np.array([len(e) for run in runs for e in tokenizer.encode_batch_fast(run, add_special_tokens=False)], dtype=np.int64)


@lru_cache(maxsize=2)
def begins_with_space(tokenizer) -> np.ndarray:
    """For each token id, whether its text begins with a space."""
    vocabulary = tokenizer.get_vocab()
    begins = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    begins[[i for token, i in vocabulary.items() if token.startswith(SPACE_TOKEN)]] = True
    return begins


def spaced_lengths(words: pa.Array, tokenizer, batch_bytes: int = BATCH_BYTES) -> np.ndarray:
    """Tokens of each of the ``words`` (without spaces) behind a space.  Many are encoded as
    one text, where only a word's first token begins with a space."""
    lengths = np.zeros(len(words), dtype=np.int64)
    # Behind white space, the next word would not start at a safe boundary.
    alone = pc.match_substring_regex(words, f"(^|{WHITE_SPACE})$").to_numpy(zero_copy_only=False)
    lengths[alone] = encoded_lengths([f" {w}" for w in words.filter(pa.array(alone)).to_pylist()], tokenizer, batch_bytes)
    opens = begins_with_space(tokenizer)
    others, joined = words.filter(pa.array(~alone)), [np.zeros(0, dtype=np.int64)]
    for at in range(0, len(others), ENCODED_WORDS):
        for run in slices(others[at : at + ENCODED_WORDS].to_pylist(), batch_bytes):
            (found,) = tokenizer.encode_batch_fast([" " + " ".join(run)], add_special_tokens=False)
            joined.append(np.diff(np.flatnonzero(opens[np.fromiter(found.ids, np.int64)]), append=len(found)))
    lengths[~alone] = np.concatenate(joined)
    return lengths


class TokenCounter:
    """Tokens of texts, with each distinct word behind a space encoded once.  Words and
    their lengths are remembered in arrays, which take no more room than the texts."""

    def __init__(self, tokenizer, batch_bytes: int = BATCH_BYTES):
        self.tokenizer, self.batch_bytes = tokenizer, batch_bytes
        self.words, self.lengths = pa.chunked_array([], pa.large_string()), np.zeros(0, dtype=np.int32)

    def lookup(self, words: pa.Array) -> np.ndarray:
        """Tokens of each of the distinct ``words`` behind a space: one at least."""
        lengths = np.zeros(len(words), dtype=np.int32)
        # The remembered words are searched for in these, which are fewer.
        place = pc.index_in(self.words, value_set=words)
        lengths[place.drop_null().to_numpy()] = self.lengths[place.is_valid().to_numpy()]
        unknown = lengths == 0
        new = words.filter(pa.array(unknown))
        lengths[unknown] = spaced_lengths(new, self.tokenizer, self.batch_bytes)
        self.words, self.lengths = pa.chunked_array([*self.words.chunks, new]), np.r_[self.lengths, lengths[unknown]]
        return lengths

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text.  Those with white space before a space are encoded whole."""
        found = np.zeros(len(texts), dtype=np.int64)
        texts = pa.array(texts, pa.large_string())
        whole = pc.match_substring_regex(texts, SPACE_AFTER_SPACE).to_numpy(zero_copy_only=False)
        found[whole] = encoded_lengths(texts.filter(pa.array(whole)).to_pylist(), self.tokenizer, self.batch_bytes)
        split = pc.split_pattern(texts.filter(pa.array(~whole)), " ")
        words, ends = split.flatten().dictionary_encode(), split.value_lengths().to_numpy().cumsum()
        spaced, starts = self.lookup(words.dictionary)[words.indices.to_numpy()], np.r_[0, ends][:-1]
        # A text's first word has no space before it.
        firsts = encoded_lengths(pc.list_element(split, 0).to_pylist(), self.tokenizer, self.batch_bytes)
        found[~whole] = np.add.reduceat(spaced, starts, dtype=np.int64) - spaced[starts] + firsts
        # Executors share their memory with these processes, so nothing unused is kept.
        del texts, split, words
        pa.default_memory_pool().release_unused()
        return found


def count_tokens(texts: Iterable[str | None], tokenizer, batch_bytes: int = BATCH_BYTES) -> np.ndarray:
    """Tokens of each text; NULL and empty texts have none."""
    counter, lengths = TokenCounter(tokenizer, batch_bytes), [np.zeros(0, dtype=np.int64)]
    firsts: list[int] = []
    parts: list[str] = []
    n = held = 0
    for text in texts:
        firsts.append(n)
        for part in safe_parts(text or "", batch_bytes):
            parts.append(part)
            n += 1
            held += len(part)
            if held >= batch_bytes:
                lengths.append(counter.count(parts))
                parts, held = [], 0
    if parts:
        lengths.append(counter.count(parts))
    return np.add.reduceat(np.concatenate(lengths), firsts) if firsts else lengths[0]


def token_count(text: Column, vocabulary: str, batch_bytes: int = BATCH_BYTES) -> Column:
    """The number of tokens of ``text`` as a column (NULL text: 0)."""

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array(count_tokens((t.as_py() for t in texts), load_tokenizer(vocabulary), batch_bytes))

    return counted(text)


class WordEncoder:
    """Token ids of whole texts, from words that are each encoded once.

    Words end at safe boundaries, so their ids joined are the whole text's.  Arrow
    splits a batch of texts into words, finds the distinct ones and looks them up
    among those remembered, which it holds without a Python object for each; NumPy puts
    all ids in place.  At most ``memory`` words and those of one batch are remembered."""

    def __init__(self, tokenizer, end_id: int, memory: int = WORD_MEMORY):
        self.tokenizer, self.end_id, self.memory = tokenizer, end_id, memory
        self.forget()

    def forget(self) -> None:
        """Keep only word 0, which stands for the end of a text."""
        self.words = pa.chunked_array([pa.array([None], pa.large_string())])
        self.ids, self.starts = np.array([self.end_id], dtype="<u4"), np.array([0, 1])

    def lookup(self, words: pa.Array) -> np.ndarray:
        """The numbers of ``words`` (none NULL), which hold until the next call."""
        coded = words.dictionary_encode()
        distinct, numbers = coded.dictionary, np.zeros(len(coded.dictionary), dtype=np.int64)
        # The remembered words are searched for in the batch's, which are fewer.
        place = pc.index_in(self.words, value_set=distinct)
        numbers[place.drop_null().to_numpy()] = np.flatnonzero(place.is_valid().to_numpy())
        if len(self.words) + np.count_nonzero(numbers == 0) > self.memory:
            self.forget()
            numbers[:] = 0
        unknown = np.flatnonzero(numbers == 0)
        numbers[unknown] = len(self.words) + np.arange(len(unknown))
        new = distinct.take(pa.array(unknown))
        self.words = pa.chunked_array([*self.words.chunks, new])
        ids, sizes = [self.ids], [np.zeros(0, dtype=np.int64)]
        for at in range(0, len(new), ENCODED_WORDS):
            part = self.tokenizer.encode_batch_fast(new[at : at + ENCODED_WORDS].to_pylist(), add_special_tokens=False)
            codes = [c.ids for c in part]
            sizes.append(np.array([len(c) for c in codes], dtype=np.int64))
            ids.append(np.fromiter(itertools.chain.from_iterable(codes), dtype="<u4"))
        self.starts = np.r_[self.starts, self.starts[-1] + np.cumsum(np.concatenate(sizes))]
        self.ids = np.concatenate(ids)
        return numbers[coded.indices.to_numpy()]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, each with the end id behind it, in one array,
        and where each text's ids end.  A NULL text counts as empty."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        odd = np.flatnonzero(pc.match_substring_regex(texts, SPACE_AFTER_SPACE).to_numpy(zero_copy_only=False))
        split = pc.split_pattern(texts, " ")
        words = split.flatten().dictionary_encode()
        distinct, which = words.dictionary, words.indices.to_numpy()
        ends = split.value_lengths().to_numpy().cumsum()
        first = np.r_[0, ends[:-1]]
        # Texts with white space before a space are cut at their safe boundaries instead.
        parts = [SAFE_CUT_KEPT.split(texts[i].as_py()) for i in odd.tolist()]
        space, nothing = (pa.scalar(t, pa.large_string()) for t in (" ", ""))
        spaced = pc.binary_join_element_wise(space, distinct, nothing)
        cut = pa.array(itertools.chain.from_iterable(parts), pa.large_string())
        found = self.lookup(pa.concat_arrays([spaced, distinct.take(pa.array(which[first])), cut]))
        numbers = found[which]
        numbers[first] = found[len(distinct) : len(distinct) + len(texts)]
        held = np.split(numbers, ends[:-1]) if parts else []
        at = len(distinct) + len(texts)
        for i, cut in zip(odd.tolist(), parts):
            held[i] = found[at : at + len(cut)]
            at += len(cut)
        if parts:
            numbers, ends = np.concatenate(held), np.cumsum([len(h) for h in held])
        numbers = np.insert(numbers, ends, 0)
        ends = ends + np.arange(1, len(ends) + 1)
        sizes = self.starts[numbers + 1] - self.starts[numbers]
        until = np.cumsum(sizes)
        ids = np.empty(until[-1], dtype="<u4")
        for at in range(0, len(numbers), PLACED_WORDS):
            part = slice(at, at + PLACED_WORDS)
            start, end = until[at] - sizes[at], until[part][-1]
            ids[start:end] = self.ids[np.repeat(self.starts[numbers[part]] - until[part] + sizes[part], sizes[part]) + np.arange(start, end)]
        return ids, until[ends - 1]


@lru_cache(maxsize=2)
def shared_word_encoder(path: str, end_id: int) -> WordEncoder:
    """One word encoder per Python process, so tasks share its memory."""
    return WordEncoder(load_tokenizer(path), end_id)


def document_token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None, limit: int = 512
) -> DataFrame:
    """Bytes and tokens of every document, and whether the tokens exceed
    ``limit``.  NULL and empty texts have 0 bytes and 0 tokens."""
    docs = table(spark, data_dir, "documents")
    n_tokens = token_count(F.col("text"), vocabulary or vocabulary_path())
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n_tokens.alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)
