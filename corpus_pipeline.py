"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on all that the stage before it
kept.  All but the last return the columns of ``docs``:

1. documents that fail the quality rules go;
2. of each group of near-duplicates one document stays;
3. secrets inside texts are replaced;
4. sources are mixed to their target weights, which may repeat or cut documents;
5. the texts become sequences of token ids without padding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsight.llm import mixing, ngram_join, packing, quality, secrets
from shopsight.llm.columns import table
from shopsight.llm.tokens import vocabulary_path
from shopsight.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.keep_good_documents(docs, table(spark, data_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return ngram_join.one_of_each_group(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return secrets.redact_documents(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.packed_sequences(docs, vocabulary_path())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secret scan", secret_scan),
    ("source mix", source_mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written and read back."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
