"""Packing documents into training sequences without padding.

Each document's token ids are split into pieces whose lengths are powers of
two, as the binary digits of its length say, the longest first; a length above
the longest sequence gives several pieces of that length.  Every piece is a
sequence of its own, so no sequence crosses documents and none needs padding.
Sequences of equal length form a bucket, from which batches of equal shape are
drawn.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.columns import table
from shopsight.llm.tokens import shared_word_encoder, vocabulary_path

END_OF_TEXT = 1
#: Text encoded at once, in bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 21


def byte_slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices with about ``size`` bytes of text."""
    held = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).cumsum(dtype=np.int64)
    cuts = np.flatnonzero(np.diff(held // size)) + 1
    for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
        if start < end:
            yield batch.slice(start, end - start)


def binary_lengths(n: int, longest: int) -> list[int]:
    """Powers of two up to ``longest`` (itself one) that add up to ``n``."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in reversed(range(longest.bit_length())) if rest >> b & 1]


def packed_sequences(
    docs: DataFrame, vocabulary: str, longest: int = 2048, end_id: int = END_OF_TEXT, with_ids: bool = True
) -> DataFrame:
    """One row per piece of every document in ``docs`` (doc_id, text): doc_id,
    start (ids of the document before it), length, token_ids (little-endian
    unsigned 32-bit, unless ``with_ids`` is off), ids_crc32, doc_tokens, sequence_id,
    offset (always 0) and bucket (= length).

    A document's ids end with ``end_id``, so a NULL or empty text is one piece
    of length 1.  Rows that repeat a doc_id are documents of their own.
    sequence_id is unique; it numbers the pieces of each input partition, so
    it needs no shuffle."""

    columns = ["start", "length", "ids_crc32", "doc_tokens", *(["token_ids"] if with_ids else [])]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_word_encoder(vocabulary, end_id)
        for batch in batches:
            for part in byte_slices(batch):
                ids, ends = encoder.encode(part["text"])
                data, begin, owners, rows = memoryview(ids.tobytes()), 0, [], []
                for i, end in enumerate(ends.tolist()):
                    total, start = end - begin, 0
                    for length in binary_lengths(total, longest):
                        piece = data[4 * (begin + start) : 4 * (begin + start + length)]
                        owners.append(i)
                        rows.append((start, length, zlib.crc32(piece), total, *([bytes(piece)] if with_ids else [])))
                        start += length
                    begin = end
                values = [part["doc_id"].take(pa.array(owners)), *map(pa.array, zip(*rows))]
                yield pa.RecordBatch.from_arrays(values, ["doc_id", *columns])
                # Executors share their memory with these processes, so nothing unused is kept.
                del ids, data, rows, values
                pa.default_memory_pool().release_unused()

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{c} {'binary' if c == 'token_ids' else 'long'}" for c in columns)
    return (
        docs.select("doc_id", "text")
        .mapInArrow(pieces, schema)
        .select(
            "*",
            F.monotonically_increasing_id().alias("sequence_id"),
            F.lit(0).cast("long").alias("offset"),
            F.col("length").alias("bucket"),
        )
    )


def pack_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The pieces of every document, with checksums instead of token ids."""
    docs = table(spark, data_dir, "documents")
    return packed_sequences(docs, vocabulary or vocabulary_path(), with_ids=False).drop("bucket")
