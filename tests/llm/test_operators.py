"""Each text operator against a brute-force version or an exact round trip, on
small rows made up here: NULLs, empty and long texts, ties, repeated rows."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from shopsight.llm import chat, embeddings, mixing, ngram_join, packing, quality, repeats, secrets, tokens, urls
from shopsight.llm.shingles import shingle_sets

WORDS = [f"w{i}" for i in range(400)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    plain = [" ".join(rng.choices(WORDS, k=rng.randint(1, 220))) for _ in range(60)]
    near = [t.replace("w7 ", "w8 ", 1) for t in plain[:20]]
    shared = " ".join(rng.choices(WORDS, k=150))
    passages = [f"{a} {shared} {b}" for a, b in zip(plain[20:40], plain[40:60])]
    odd = [None, "", " \n ", "one", "One two", "a" * 1500, "é" * 700, "  two  spaces\n here <|endoftext|> end", plain[0]]
    return plain + near + passages + odd


@pytest.fixture(scope="module")
def docs_dir(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("docs"))
    rows = [(i, t, [None, "a", "b", "c"][i % 4], "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.limit(0).write.parquet(f"{folder}/empty/documents.parquet")
    return folder


def assert_repeats_match_brute_force(spark, texts, docs_dir):
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - 399):
            seen[d[i : i + 400]] = seen.get(d[i : i + 400], 0) + 1
    for row in repeats.without_repeats(spark, docs_dir).collect():
        d = data[row["doc_id"]]
        gone = np.zeros(len(d) + 2, dtype=bool)
        for i in range(len(d) - 399):
            if seen[d[i : i + 400]] > 1:
                gone[i + 1 : i + 401] = True
        kept = bytes(b for b, g in zip(d, gone[1:]) if not g)
        runs = int((np.diff(gone.astype(int)) == 1).sum())
        expected = (len(d), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
        assert tuple(row)[1:] == expected, row["doc_id"]


def test_repeated_strings_match_brute_force(spark, texts, docs_dir):
    assert_repeats_match_brute_force(spark, texts, docs_dir)
    assert repeats.without_repeats(spark, f"{docs_dir}/empty").count() == 0


def test_common_passage_is_not_ranked_in_one_group(spark, tmp_path, monkeypatch):
    rng = random.Random(5)
    passage = " ".join(rng.choices(WORDS, k=150))
    texts = [" ".join([*rng.choices(WORDS, k=40), passage, *rng.choices(WORDS, k=40)]) for _ in range(700)]
    texts += [passage[i:] + " end" for i in range(0, 200, 50)] + texts[:3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    apply = GroupedData.applyInPandas

    def apply_to_small_groups(grouped, function, schema):
        def checked(group):
            assert len(group) <= 300, f"{len(group)} phrases in one group"
            return function(group)

        return apply(grouped, checked, schema)

    monkeypatch.setattr(GroupedData, "applyInPandas", apply_to_small_groups)
    assert_repeats_match_brute_force(spark, texts, str(tmp_path))


def test_common_trigger_is_parsed_again_not_sent_by_window(spark, monkeypatch):
    rng = random.Random(6)
    passage = " ".join(rng.choices(WORDS, k=150))
    texts = [" ".join([*rng.choices(WORDS, k=40), passage, *rng.choices(WORDS, k=40)]) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "text_key long, text string")
    parse, sent = repeats.finer_phrases, []

    def parse_and_count(dictionary, length, trigger):
        found = parse(dictionary, length, trigger)
        windows = dictionary.selectExpr(f"sum(length(data) - {length} + 1)").first()[0]
        sent.append((found.count(), windows))
        return found

    monkeypatch.setattr(repeats, "finer_phrases", parse_and_count)
    assert repeats.repeated_spans(docs).count() == len(texts)
    assert sent and sum(rows for rows, _ in sent) < sent[0][1] / 3


def test_only_sets_in_pairs_are_joined_to_them(spark, monkeypatch):
    rng = random.Random(7)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(60)) for _ in range(500)]
    texts.append(texts[0] + " end")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    possible, joined = ngram_join.possible, []

    def possible_and_count(pairs, sets, percent):
        joined.append(sets.count())
        return possible(pairs, sets, percent)

    monkeypatch.setattr(ngram_join, "possible", possible_and_count)
    groups = ngram_join.with_groups(docs)
    assert groups.select("component").distinct().count() == 500
    assert max(joined) < 100


def test_words_are_encoded_in_small_parts():
    tokenizer, sizes = tokens.load_tokenizer(tokens.vocabulary_path()), []

    class Counting:
        def encode_batch_fast(self, words, **options):
            sizes.append(len(words))
            return tokenizer.encode_batch_fast(words, **options)

    text = " ".join(f"word{i}" for i in range(20000))
    ids, ends = tokens.WordEncoder(Counting(), 1).encode(pa.array([text, None]))
    assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1, 1]
    assert ends.tolist() == [len(ids) - 1, len(ids)]
    assert max(sizes) <= 10000


def test_remembered_words_take_little_memory():
    tokenizer = tokens.load_tokenizer(tokens.vocabulary_path())
    encoder, n = tokens.WordEncoder(tokenizer, 1), 50000
    text = pa.array([" ".join(f"word{i}" for i in range(n))])
    before = pa.total_allocated_bytes()
    tracemalloc.start()
    encoder.encode(text)
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert held < 100 * n


@pytest.mark.parametrize("memory", [3, 40, 10**6])
def test_remembered_words_give_the_same_ids(memory):
    tokenizer = tokens.load_tokenizer(tokens.vocabulary_path())
    encoder = tokens.WordEncoder(tokenizer, 1, memory)
    batches = [["a b c a", None, ""], ["c  d\n e", "a é b"], [""], [" ".join(WORDS[:60]), "w1 w2 b"], ["b w59 w2 new", "a  b"]]
    for texts in batches:
        ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
        found, ends = encoder.encode(pa.array(texts, pa.string()))
        assert found.tolist() == sum(ids, []) and ends.tolist() == np.cumsum([len(i) for i in ids]).tolist()


def test_groups_match_brute_force(spark, texts, docs_dir):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = {r["doc_id"]: tuple(r)[1:] for r in ngram_join.near_documents(spark, docs_dir).collect()}
    expected = {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert {i: (found[i], e) for i, e in expected.items() if found[i] != e} == {}
    docs = spark.read.parquet(f"{docs_dir}/documents.parquet")
    kept = ngram_join.one_of_each_group(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))


def test_token_counts_and_pieces_give_back_all_ids(spark, texts, docs_dir):
    tokenizer = tokens.load_tokenizer(tokens.vocabulary_path())
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    counts = {r["doc_id"]: r for r in tokens.document_token_counts(spark, docs_dir, limit=100).collect()}
    assert all(counts[i]["n_tokens"] == len(x) and counts[i]["over_limit"] == (len(x) > 100) for i, x in enumerate(ids))
    assert tokens.count_tokens(texts, tokenizer, batch_bytes=50).tolist() == [len(x) for x in ids]
    docs = spark.read.parquet(f"{docs_dir}/documents.parquet")
    parts: dict[int, list] = {}
    rows = packing.packed_sequences(docs, tokens.vocabulary_path(), longest=64).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for r in rows:
        assert r["length"] & (r["length"] - 1) == 0 and r["length"] <= 64
        assert zlib.crc32(r["token_ids"]) == r["ids_crc32"]
        parts.setdefault(r["doc_id"], []).append((r["start"], r["token_ids"]))
    for i, x in enumerate(ids):
        data = b"".join(p for _, p in sorted(parts[i]))
        assert np.frombuffer(data, "<u4").tolist() == [*x, packing.END_OF_TEXT]


def test_mix_follows_targets(spark, docs_dir):
    rows = mixing.mixed_words(spark, docs_dir).collect()
    assert rows and sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mixed_words(spark, docs_dir).collect()))
    taken: dict[tuple, int] = {}
    for r in rows:
        assert 0 <= r["taken"] <= 3 * r["size"]
        source = (r["target"], r["source_size"])
        taken[source] = taken.get(source, 0) + r["taken"]
    assert all(abs(n - target) <= 4 * mixing.BLOCK_WORDS for (target, _), n in taken.items())
    docs = spark.read.parquet(f"{docs_dir}/documents.parquet")
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    words = sum(len((r["text"] or "").split()) for r in mixed.collect())
    assert abs(words - sum(r["size"] for r in rows)) <= 16 * mixing.BLOCK_WORDS
    assert mixing.mixed_words(spark, f"{docs_dir}/empty").count() == 0


def test_apportionment_by_highest_quotients_and_stops():
    targets = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 0.0}
    won = dict.fromkeys(targets, 0)
    for n in range(1, 60):
        best = max("abc", key=lambda k: (targets[k] / (2 * won[k] + 1), -ord(k)))
        won[best] += 1
        assert mixing.sainte_lague(targets, n) == won
    assert mixing.capped_targets({"a": 10, "b": 1000}, {"a": 1, "b": 1}) == {"a": 30.0, "b": 980.0}


def test_secrets_found_and_replaced():
    # Made-up credentials.
    key = "q7Rk2Zp9Xw4Lm8Tb3Vn6Hc1Jd5"
    text = f'ü Password = "hunter2hunter2" and {key} at 550e8400-e29b-41d4-a716-446655440000 AKIA{"Z9" * 8}'
    found = secrets.find_secrets(text)
    assert [k for k, _, _ in found] == ["assign", "entropy", "access"]
    assert text[found[1][1] : found[1][2]] == key
    clean = secrets.redacted(text)
    assert key not in clean and "hunter2" not in clean and "550e8400" in clean
    assert secrets.find_secrets("password: token: short plainwordsofletterswithoutdigits") == []
    assert secrets.find_secrets(None) == [] and secrets.redacted(None) is None and secrets.redacted("") == ""


def test_secrets_beside_samples_and_without_digits():
    # Made-up keys, and samples from public manuals.
    key, letters = "q7Rk2Zp9Xw4Lm8Tb3Vn6Hc1Jd5", "qWkRzXpLmTbVnHcJdYsFgAoE"
    for text in (f"docs/example/{key}", f"{key}_sample", f"xxxx-{key}", f"example{key}", letters, f"keys/{letters}"):
        secret = letters if letters in text else key
        assert secret not in secrets.redacted(text) and "[secret]" in secrets.redacted(text), text
        assert any(s <= text.index(secret) and text.index(secret) + len(secret) <= e for _, s, e in secrets.find_secrets(text)), text
    for text in (
        "wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
        "files/550e8400-e29b-41d4-a716-446655440000/quarterly-figures",
        "getUnconfirmedShippingAddressByMonth",
        "the-quick-brown-fox-jumps/over_lazy_dogs/2024-01-15",
        "3141592653589793238462643383",
    ):
        assert secrets.find_secrets(text) == [], text


def test_quality_figures_and_held_out_accuracy(spark, data_root):
    field = quality.train_field([])
    text = "a b c d e f\na b c d e f\n\n#x"
    row = quality.text_stats([text, None, ""], field)
    assert row.iloc[0, :5].tolist() == [13, 14, 1, 1, 12]
    assert row.iloc[1, :5].tolist() == [0] * 5
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").where("quality is not null")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    learnt = quality.labelled_field(docs, labels.where("doc_id % 2 = 0"))
    held = docs.join(labels.where("doc_id % 2 = 1"), "doc_id").select("text", "quality").collect()
    stats = quality.text_stats([r["text"] for r in held], learnt)
    right = [(s >= quality.MIN_CONTENT_SHARE) == (r["quality"] == 1) for s, r in zip(stats["content_share"], held)]
    assert sum(right) / len(right) >= 0.95


def test_quality_field_learns_from_the_ends_of_long_documents(spark):
    # Made-up documents that differ only after their first 64 lines.
    start = "The morning was quiet, and so was the harbour.\n" * 64
    ends = {1: "They walked home, past the old mill.\n", 0: "### CLICK HERE !!!\n"}
    rows = [(i, start + ends[i % 2] * (150 + i), i % 2) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    field = quality.labelled_field(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    assert field.content_lines([ends[1].strip()] * 5).all()
    assert not field.content_lines([ends[0].strip()] * 5).any()


def test_chat_windows_round_trip(spark):
    # Made-up turns, some of them imitating the template's marks.
    rng = random.Random(9)
    rows = [(1, i, ["user", "assistant"][i % 2], "<\\|im_end|> <|im_start|>" + " x" * rng.randint(0, 90)) for i in range(300)]
    rows += [(2, 0, "system", "rules"), (2, 1, "assistant", None), (2, 1, "assistant", None), (None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for r in chat.conversation_digests(turns).collect():
        own = sorted((t or 0, role or "", text or "") for c, t, role, text in rows if c == r["conv_id"])
        said = "".join(f"{role}\n{text}\n" for _, role, text in own)
        loss = "".join(text for _, role, text in own if role == "assistant")
        assert r["n_turns"] == len(own)
        assert r["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert (r["loss_chars"], r["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert chat.conversation_digests(turns.limit(0)).count() == 0


def test_chat_windows_keep_their_budget_in_tokens(spark, data_root):
    tokenizer = tokens.load_tokenizer(tokens.vocabulary_path())
    turns = spark.read.parquet(f"{data_root}/sf0.01/conversations.parquet").select("conv_id", "turn", "role", "text")
    # Made-up turns without spaces.
    chinese = [(-1, i, ["user", "assistant"][i % 2], "天地玄黄宇宙洪荒日月盈昃" * 5) for i in range(60)]
    windows = chat.chat_windows(turns.union(spark.createDataFrame(chinese, turns.schema))).collect()
    several = [w["formatted"] for w in windows if w["formatted"].count(chat.START) - w["n_context"] > 1]
    sizes = [len(tokenizer.encode(text, add_special_tokens=False).ids) for text in several]
    assert sizes and max(sizes) <= chat.BUDGET


def test_url_rules(spark, tmp_path):
    found = [
        "http://A.Example.NET/en/1", "http://net/", "http://net", "x", None, "ftp://u.org/fr/?q://net/",
        "http://example.com/de/2", "http://other.com/de/3", "http://other.org/en/3",
        "http://ads.example.com/de/4", "http://ads.shop.net/5", "http://ads.other.com/en/6", "http://shop.org/de/7",
    ]
    rows = [(i, u, None) for i, u in enumerate(found)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in urls.judged_pages(spark, str(tmp_path)).collect()}
    assert got[0] == ("a.example.net", "example.net/en/", "allow")
    assert got[1] == ("net", "net/", "block") and got[2][1] is None
    assert got[3] == got[4] == ("", None, "allow")
    assert got[5] == ("u.org", "org/fr/", "allow")
    assert got[6] == ("example.com", "example.com/de/", "block")
    # "ads" is blocked under two listed rules; "com" and "de" only stand for one.
    assert got[11] == ("ads.other.com", None, "block")
    assert [got[i][2] for i in (7, 8, 12)] == ["allow"] * 3


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 16))
    rows = [(i, (base[i % 60] + 0.03 * rng.standard_normal(16)).tolist(), i % 3 % 2) for i in range(600)]
    rows += [(600 + i, rows[0][1], 0) for i in range(5)]
    rows += [(700, None, 0), (701, [0.0] * 16, 0), (702, [None] * 16, 0), (703, [float("nan")] * 16, 0), (704, rows[0][1], None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    good = [r for r in rows if r[0] < 700]
    unit = np.array([r[1] for r in good])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in good])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    got = {r["vec_id"]: r for r in embeddings.near_vectors(vectors).collect()}
    assert len(got) == len(rows)
    assert sum(got[r[0]]["n_links"] for r in good) >= 0.99 * near.sum()
    assert all(got[r[0]]["n_links"] <= n for r, n in zip(good, near.sum(1)))
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(700, 705))
    assert embeddings.near_vectors(vectors.limit(0)).count() == 0


def test_each_word_is_encoded_once_to_count_it():
    tokenizer, sent = tokens.load_tokenizer(tokens.vocabulary_path()), []

    class Noting:
        get_vocab = tokenizer.get_vocab

        def encode_batch_fast(self, batch, **options):
            sent.extend(batch)
            return tokenizer.encode_batch_fast(batch, **options)

    texts = [" ".join(WORDS[i:] + WORDS[:i]) for i in range(len(WORDS))]
    assert tokens.count_tokens(texts, Noting()).tolist() == [len(tokenizer.encode(t).ids) for t in texts]
    assert sum(map(len, sent)) < sum(map(len, texts)) / 10


@pytest.mark.parametrize("batch_bytes", [1, 7, 1 << 18])
def test_odd_white_space_and_marks_keep_their_counts(batch_bytes):
    tokenizer, rng = tokens.load_tokenizer(tokens.vocabulary_path()), random.Random(3)
    pieces = ["a", "Bc", "é", "漢字", "'s", "12", ".", "\n", "\t", "\x1c", "\x85", " ", "　", "\0", "<|endoftext|>", "Ġ"]
    # Made-up texts in which any of these stand beside spaces.
    texts = [None, "", " ", "  ", "\n", " \n", "a ", " a", *("".join(rng.choice([*pieces, " ", " ", " ", " "]) for _ in range(12)) for _ in range(600))]
    expected = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert tokens.count_tokens(texts, tokenizer, batch_bytes).tolist() == expected
    assert tokens.count_tokens([], tokenizer).tolist() == []


def test_shingle_sets_of_odd_texts():
    texts = [None, "", " \n", "a", "a b c d", "A b c d E a b c d e", "é É \x1c x \0 y z", "a a a a a a a", "a b c d e"]
    sets = shingle_sets(texts)
    assert [len(s) for s in sets] == [0, 0, 0, 1, 1, 5, 3, 1, 1]
    assert all((s[1:] > s[:-1]).all() and s.dtype == np.uint64 for s in sets)
    assert sets[8][0] in sets[5] and sets[8][0] not in sets[7]
    assert shingle_sets([]) == [] and [len(s) for s in shingle_sets([None])] == [0]
    # One text gives the same set whatever stands beside it.
    assert all(np.array_equal(s, shingle_sets([t])[0]) for s, t in zip(sets, texts))
