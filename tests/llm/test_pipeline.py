"""The corpus pipeline as a whole, on made-up documents with odd rows and columns."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from shopsight.llm import mixing, quality, tokens

#: Names that the stages use themselves.
CLASHING = "id quality target passes first until before wrapped source_size share plan size stats text_key component take runs k".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(9)
    texts = []
    for i in range(60):
        lines = [" ".join(f"w{rng.randrange(5000)}" for _ in range(12)) + "." for _ in range(8)]
        texts.append("\n".join(lines) if i % 5 else "menu | home | login\n" * 6)
    texts += [texts[1] + " more", texts[2], None, "", " \n", "few words", "\n".join(" ".join(f"v{12 * i + j}" for j in range(12)) + "." for i in range(5000))]
    # A made-up credential.
    texts.append(texts[3].replace("w", "q") + " password = hunter2hunter2")
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), *["x"] * len(CLASHING)) for i, t in enumerate(texts)]
    rows += [rows[4], rows[4]]
    columns = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, columns)
    docs.write.parquet(f"{path}/documents.parquet")
    docs.limit(0).write.parquet(f"{path}/none/documents.parquet")
    labels = spark.createDataFrame([(i, int(i % 5 != 0), 0) for i in range(60)], "doc_id long, quality int, toxic int")
    for place in (path, f"{path}/none"):
        labels.write.parquet(f"{place}/labels.parquet")
    return path


def test_every_stage_keeps_columns_and_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        after = corpus_pipeline.materialize(stage(spark, docs, folder))
        if name != "packing":
            assert after.columns == docs.columns, name
        kept[name], docs = after, after
    good = {r["doc_id"] for r in kept["quality rules"].select("doc_id").collect()}
    assert not good & {0, 5, 62, 63, 64, 65} and {1, 2, 3, 4, 60, 61, 66, 67} <= good
    single = [r["doc_id"] for r in kept["near duplicates"].select("doc_id").collect()]
    assert sorted(single) == sorted(good - {60, 61})
    assert kept["secret scan"].where("text LIKE '%hunter2%'").isEmpty()
    # The sequences hold exactly the mixed texts' ids.
    tokenizer = tokens.load_tokenizer(tokens.vocabulary_path())
    mixed = [r["text"] for r in kept["source mix"].select("text").collect()]
    ids = sum(len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for t in mixed)
    assert docs.selectExpr("sum(length)").first()[0] == ids


def test_an_empty_corpus_gives_no_sequences(spark, folder):
    assert corpus_pipeline.run(spark, f"{folder}/none").isEmpty()


def test_mix_recounted(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()
    sizes, totals = {}, {}
    for r in rows:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
        sizes[r["doc_id"]] = n
        totals[r["source"]] = totals.get(r["source"], 0) + n
    # Share by weight 1, 2, 3; what is above three times a source's size goes to the others.
    weights, targets, rest = dict(zip(sorted(totals), (1, 2, 3))), {}, sum(totals.values())
    while True:
        free = {s: rest * w / sum(weights[o] for o in totals if o not in targets) for s, w in weights.items() if s not in targets}
        full = {s: 3 * totals[s] for s, t in free.items() if t >= 3 * totals[s]}
        if not full:
            targets |= free
            break
        targets |= full
        rest -= sum(full.values())
    sources = {r["doc_id"]: r["source"] for r in rows}
    taken = dict.fromkeys(totals, 0)
    for r in mixing.mixed_words(spark, folder).collect():
        source = sources[r["doc_id"]]
        assert (r["size"], r["source_size"]) == (sizes[r["doc_id"]], totals[source]) and r["target"] == pytest.approx(targets[source])
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[source] += r["taken"]
    assert all(abs(taken[s] - targets[s]) <= 2 * mixing.BLOCK_WORDS for s in totals)


def test_line_labels_are_the_best_of_all_labellings():
    rng = np.random.default_rng(2)
    lines = ["home | login", "A sentence of plain words here.", "", "click here", "Another sentence, with more words in it."]
    width = quality.line_features(lines).shape[1]
    features = quality.line_features(lines)
    for _ in range(20):
        field = quality.LineField(rng.normal(size=width), rng.normal(size=(2, 2)))

        def total(labels, field=field):
            return (features @ field.weights) @ labels + sum(field.moves[a, b] for a, b in zip(labels, labels[1:]))

        best = max(total((n >> np.arange(5)) & 1) for n in range(32))
        assert total(np.array(field.content_lines(lines), dtype=int)) == pytest.approx(best)
