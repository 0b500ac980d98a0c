"""Spelling variants against comparing all words."""

from __future__ import annotations

import random

from shopsight.llm import spelling


def _near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(counts):
    near = {w: [o for o in counts if _near(w, o)] for w in counts}
    best = {w: min(held, key=lambda o: (-counts[o], o)) for w, held in near.items() if held}
    form = {w: o for w, o in best.items() if counts[o] >= 2 * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


def test_equals_comparing_all_words(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 8))) for _ in range(250)}
    words |= {"a" * n for n in range(5, 12)}
    # Around the length from which words aren't put into the trie.
    long = "".join(rng.choices("abcd", k=66))
    words |= {long[:n] for n in range(62, 67)} | {"x" + long[1:], long[:-1] + "x", long[:30] + "x" + long[31:64]}
    counts = {w: rng.choice([3, 4, 8, 20, 50]) for w in words}
    frame = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, form string")
    assert {tuple(r) for r in spelling.spelling_variants(frame).collect()} == _expected(counts)


def test_words_of_documents(spark):
    texts = ["Straße STRASSE Élan élan Élan", "straße, Straße!", "strasse-strasse", None, "", "abcd abcd abcd", "x" * 100_000, "élan×2 élan×2 élan×2"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    assert {tuple(r) for r in spelling.word_counts(docs).collect()} == {("straße", 3), ("strasse", 3), ("élan×", 3)}
    found = {r["word"]: r for r in spelling.document_spellings(docs).collect()}
    assert found["straße"]["n_near"] == 0 and found["straße"]["root"] == "straße"
    assert spelling.document_spellings(docs.limit(0)).count() == 0
