"""Scores how likely a text is toxic.

Gradient-boosted trees judge a few dense features of each whole text: how many of
its words stand in a lexicon, how close these are to words that address the
reader, capitals, punctuation, and words with digits or symbols in place of
letters.  Isotonic regression turns the trees' output into a probability.

Lexicon, trees and calibration are all learned from labelled documents.  The
lexicon holds whole words and word beginnings, so it also covers inflected forms
and languages that join words.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.columns import slices, table
from shopsight.session import materialize

#: Training sample: labelled documents, those whose ids hash lowest.
SAMPLE_DOCS = 20_000
#: One in so many of them calibrates the scores instead of training the trees.
CALIBRATION = 4
#: Words of the lexicon at most, the most telling first.
LEXICON_WORDS = 5000
STEMS = (4, 6)
#: Words between a lexicon word and one that addresses the reader, at most.
NEAR = 5
WORD_MEMORY = 500_000
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine euch ihr tu te toi ton ta tes vous votre vos tú ti tus usted ustedes".split()
)
WORD = re.compile(r"\w+(?:[*@$!]+\w+)*")
DISGUISED = re.compile(r"[^\W\d_][\d_*@$!]+[^\W\d_]")
#: Digits and symbols that stand for letters.
DISGUISES = str.maketrans("013457@$!", "oieastasi", "*_")
LISTED, ADDRESS, HIDDEN = 1, 2, 4


def word_keys(word: str) -> set[str]:
    """What the lexicon may know ``word`` by: itself and its beginnings."""
    return {word, *(word[:n] + "-" for n in STEMS if len(word) > n)}


class WordKinds(dict):
    """Remembers of each word whether it is listed, addresses the reader, or is disguised."""

    def __init__(self, lexicon: frozenset[str]):
        self.lexicon = lexicon

    def __missing__(self, word: str) -> int:
        hidden = DISGUISED.search(word) is not None
        plain = word.translate(DISGUISES) if hidden else word
        kind = LISTED * (not self.lexicon.isdisjoint(word_keys(plain))) | ADDRESS * (word in SECOND_PERSON) | HIDDEN * hidden
        if len(self) >= WORD_MEMORY:
            self.clear()
        self[word] = kind
        return kind


def text_features(text: str | None, kinds: WordKinds) -> list[float]:
    """The features of a whole text; NULL counts as empty."""
    text = text or ""
    found = np.array([kinds[w] for w in WORD.findall(text.lower())], dtype=np.int8)
    n = max(1, len(found))
    listed, address, hidden = ((found & kind) > 0 for kind in (LISTED, ADDRESS, HIDDEN))
    near = np.convolve(address, np.ones(2 * NEAR + 1), "same")[: len(found)] > 0 if listed.any() and len(found) > 2 * NEAR else address.any()
    size = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8), minlength=256)
    letters = max(1, size[65:91].sum() + size[97:123].sum())
    return [
        float(listed.sum()),
        listed.sum() / n,
        (listed & near).sum() / n,
        address.sum() / n,
        hidden.sum() / n,
        (hidden & listed).sum() / n,
        size[65:91].sum() / letters,
        (size[ord("!")] + size[ord("?")]) / n,
        size[33:48].sum() / n,
        math.log1p(len(found)),
    ]


def features(text: Column, lexicon: frozenset[str]) -> Column:
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        kinds = WordKinds(lexicon)
        return pd.Series([text_features(t, kinds) for t in texts], dtype=object)

    return array_to_vector(measured(text))


def toxic_lexicon(labelled: DataFrame, words: int = LEXICON_WORDS) -> frozenset[str]:
    """The words and word beginnings that mark toxic texts among ``labelled``
    (text, toxic): over half of the texts with one are toxic, and more than
    chance explains among so many words."""

    @F.pandas_udf("array<string>")
    def keys(texts: pd.Series) -> pd.Series:
        words = ({w for w in WORD.findall((t or "").lower()) if not w.isdigit()} for t in texts)
        return pd.Series([list(set().union(*map(word_keys, held))) for held in words], dtype=object)

    size, bad = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < bad < size:
        return frozenset()
    held = labelled.select("toxic", F.explode(keys("text")).alias("key")).groupBy("key")
    counted = materialize(held.agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all")).where(F.col("bad") > 1))
    # The log-likelihood ratio of the toxic share among texts with the word against the share of all texts.
    good = F.col("all") - F.col("bad")
    ratio = F.col("bad") * F.log(F.col("bad") * size / (F.col("all") * bad))
    ratio += F.when(good > 0, good * F.log(good * size / (F.col("all") * (size - bad)))).otherwise(0)
    telling = counted.where((2 * F.col("bad") > F.col("all")) & (ratio > math.log(20 * max(1, counted.count()))))
    return frozenset(r["key"] for r in telling.orderBy(ratio.desc(), "key").limit(words).collect())


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon with trees and their calibration.  Without ``stages``
    (labels of one kind only), every text scores ``share``."""

    lexicon: frozenset[str]
    stages: PipelineModel | None
    share: float

    def scores(self, docs: DataFrame, *keep: str) -> DataFrame:
        """The columns ``keep`` of ``docs`` and ``score`` for each row's text."""
        row = F.struct(*keep).alias("row")
        if self.stages is None:
            return docs.select(row, F.lit(self.share).alias("score")).select("row.*", "score")
        judged = self.stages.transform(docs.select(row, features(F.col("text"), self.lexicon).alias("features")))
        return judged.select("row.*", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, seed: int = 7) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic), up to
    ``sample_docs`` of them.  Of several labels of one document the highest
    counts; missing ids and labels are ignored."""
    known = labels.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("id")).agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.where("toxic IS NOT NULL").orderBy(F.xxhash64("id"), "id").limit(sample_docs)
    sample = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("id"))
    sample = materialize(sample.select("text", "toxic", (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(CALIBRATION)) == 0).alias("apart")))
    kinds = {(r["apart"], r["toxic"]): r["count"] for r in sample.groupBy("apart", "toxic").count().collect()}
    bad, size = sum(n for (_, toxic), n in kinds.items() if toxic), sum(kinds.values())
    if not 0 < bad < size:
        return ToxicityModel(frozenset(), None, bad / size if size else 0.0)
    # Too few documents for two parts: all serve for both.
    parts = [sample.where(~F.col("apart")), sample.where("apart")] if len(kinds) == 4 else [sample, sample]
    lexicon = toxic_lexicon(parts[0])
    learn, calibrate = (materialize(p.select(F.col("toxic").cast("double").alias("label"), features(F.col("text"), lexicon).alias("features"))) for p in parts)
    trees = GBTClassifier(maxDepth=3, maxIter=20, stepSize=0.3, seed=seed).fit(learn.coalesce(1))
    curve = IsotonicRegression(featuresCol="probability", featureIndex=1, predictionCol="score")
    return ToxicityModel(lexicon, PipelineModel([trees, curve.fit(trees.transform(calibrate))]), bad / size)


def document_toxicity(spark: SparkSession, data_dir: str, held_out: int = 5) -> DataFrame:
    """Score every document.  One id in ``held_out`` is never learned from, so
    that the scores can be tested.  NULL and empty texts score as texts without words."""
    docs = table(spark, data_dir, "documents")
    apart = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % held_out == 0, F.lit(True))
    model = fit_toxicity(docs, table(spark, data_dir, "labels").where(~apart))
    return model.scores(docs, "doc_id").select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
