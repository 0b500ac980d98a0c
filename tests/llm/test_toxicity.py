"""Toxicity scores on documents held out from training."""

from __future__ import annotations

import random

import pytest

from shopsight.llm.toxicity import document_toxicity, fit_toxicity, toxic_lexicon


def test_held_out_accuracy(spark, data_root):
    scored = document_toxicity(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", "toxic")
    assert scored.where("score IS NULL OR score < 0 OR score > 1 OR predicted != int(score >= 0.5)").count() == 0
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    right = {kind: [r["predicted"] == kind for r in rows if r["toxic"] == kind] for kind in (0, 1)}
    assert sum(right[1]) > 0.85 * len(right[1]) and sum(right[0]) > 0.98 * len(right[0])


@pytest.fixture(scope="module")
def made_up(spark):
    """Made-up texts: the toxic ones hold one of three invented insults."""
    rng = random.Random(3)
    rows = []
    for i in range(400):
        words = rng.choices([f"word{k}" for k in range(50)], k=30)
        if i % 4 == 0:
            words[rng.randrange(30)] = rng.choice(["Grobbel", "grobbelig", "snarfer"])
        rows.append((i, " ".join(words), i % 4 == 0, "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, bad boolean, score string")


def test_learns_words_and_scores_odd_rows(spark, made_up):
    labels = made_up.selectExpr("doc_id", "int(bad) AS toxic")
    odd = spark.createDataFrame([(None, 1), (5, None), (0, 0)], labels.schema)
    assert {"grob-", "snarfer"} <= toxic_lexicon(made_up.selectExpr("text", "int(bad) AS toxic"))
    model = fit_toxicity(made_up, labels.union(odd))
    texts = [(1, "word1 you GROBBEL!"), (2, "word1 you are"), (3, None), (4, ""), (4, ""), (5, "word2 " * 100_000), (6, "a sn4rfer word3")]
    docs = spark.createDataFrame([(*t, 0, 0) for t in texts], "doc_id long, text string, features int, row int")
    found = [(r["doc_id"], r["score"] >= 0.5) for r in model.scores(docs, "doc_id", "features").collect()]
    assert sorted(found) == [(1, True), (2, False), (3, False), (4, False), (4, False), (5, False), (6, True)]


def test_labels_of_one_kind_or_none(spark, made_up):
    labels = made_up.selectExpr("doc_id", "0 AS toxic")
    for some in (labels, labels.limit(0)):
        assert fit_toxicity(made_up, some).scores(made_up, "doc_id").selectExpr("max(score)").first()[0] == 0
    assert fit_toxicity(made_up.limit(0), labels).scores(made_up.limit(0), "doc_id").count() == 0
