"""Corpus operators against brute-force statements of what they return. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
import tiktoken

from settlekit.llm import byte_bpe, language_codes, passage_quality, phrase_index, quality_rules, simhash

ODD_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "a",
    "a  b   c ",
    "\n\n x\ty \n",
    "it's 42 o'clock, isn't it?  　\x1c ok",
    "naïve \U0001f600 café " * 3,
    "x" * 5000,
    "word " * 300,
    "one two three four five six seven eight nine ten eleven",
    "One, TWO three; four five six seven eight nine ten!",
]


@pytest.fixture(scope="module")
def odd_docs(spark, tmp_path_factory):
    rows = [(i, t, "other", "x") for i, t in enumerate(ODD_TEXTS)] + [(3, "repeated row", "r", None), (3, "repeated row", "r", None), (None, "no id", None, None)]
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    spark.createDataFrame(rows, "doc_id long, text string, item_id string, word string").write.parquet(path)
    return spark.read.parquet(path), [(r[0], r[1]) for r in rows]


def _sorted(rows):
    return sorted(map(tuple, rows), key=lambda r: tuple(map(str, r)))


def test_encoding_equals_the_tokenizer_and_decodes_to_the_text(odd_docs):
    docs, rows = odd_docs
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    coder = tiktoken.Encoding("t", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = [(i, len(ids := coder.encode_ordinary(t or "")), np.array(ids, "<u4").tobytes(), (t or "").encode()) for i, t in rows]
    got = byte_bpe.encode_corpus(docs, ranks, byte_bpe.PATTERN, decode=True).collect()
    assert _sorted((r[0], r[1], bytes(r[2]), bytes(r[3])) for r in got) == _sorted(want)
    assert byte_bpe.encode_corpus(docs.limit(0), ranks, byte_bpe.PATTERN).collect() == []


def test_thresholds_cost_the_least_and_sum_to_the_total():
    assert simhash.allocate_thresholds([[1, 5], [9, 99], [1, 2]], 0) == (3, [0, -1, 1])


def test_links_connect_what_brute_force_connects(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for base in list(prints)[:40]:
        for _ in range(4):
            base ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            prints.add(base)
    values = np.array(sorted(prints), np.uint64).view(np.int64)
    root = {int(v): int(v) for v in values}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, v in enumerate(values):
        for w in values[i + 1 :][np.bitwise_count(values[i + 1 :] ^ v) <= 3]:
            a, b = sorted((find(int(v)), find(int(w))))
            root[b] = a
    links = simhash.close_links(spark.createDataFrame([(int(v),) for v in values], "fp long"), 3)
    from settlekit.llm.components import connected_components

    got = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert {v: got.get(v, v) for v in root} == {v: find(v) for v in root}


def test_large_cells_are_compared_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 8)
    prints = [(1 << a) | (1 << b) for a in range(10) for b in range(a)]
    links = simhash.close_links(spark.createDataFrame([(p,) for p in prints], "fp long"), 2).collect()
    seen, left = {prints[0]}, True
    while left:
        left = {x for pair in links for x in pair if set(pair) & seen} - seen
        seen |= left
    assert seen == set(prints)


def test_near_duplicates_with_odd_rows(odd_docs):
    docs, rows = odd_docs
    got = simhash.near_duplicates(docs, shingle_words=3, max_bits=3).collect()
    assert len(got) == len(rows)
    blank = [r for r in got if r["doc_id"] in (0, 1, 2)] + [r for r in got if r["fingerprint"] == "0" * 16]
    assert {r["component_id"] for r in blank} == {0}
    assert simhash.near_duplicates(docs.limit(0), 3, 3).collect() == []


@pytest.mark.parametrize("block_words", [phrase_index.BLOCK_WORDS, 3])
def test_phrases_equal_brute_force(spark, odd_docs, monkeypatch, block_words):
    monkeypatch.setattr(phrase_index, "BLOCK_WORDS", block_words)
    docs, rows = odd_docs
    items = [(1, ODD_TEXTS[11]), (2, "repeated ROW"), (3, None), (4, "!!"), (None, "word"), (2, "word word word"), (5, "not there at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = phrase_index.words_of(text)
        for i in range(max(1, len(words) - 9) if words and item is not None else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(item))
    want = []
    for doc, text in rows:
        words, hit, found = phrase_index.words_of(text), set(), set()
        for window, own in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found |= own
        want.append((doc, len(words), len(hit), len(found), sorted(found), bool(hit)))
    assert _sorted(phrase_index.find_contamination(docs, benchmark).collect()) == _sorted(want)


def test_proximity_allows_words_in_between():
    phrases = phrase_index.cut_phrases([("a", "red green blue")])
    ids = {w: i for w, i in phrases.vocabulary.items()}
    terms, ends, positions = [ids[b"red"], ids[b"green"], ids[b"blue"]], [1, 2, 3], [4, 6, 7]
    assert phrase_index.search_shard(phrases.windows, terms, ends, positions)[0].size == 0
    assert phrase_index.search_shard(phrases.windows, terms, ends, positions, slack=1)[0].size == 1


def _repeated(words):
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)})


def test_quality_rules_equal_brute_force(odd_docs):
    docs, rows = odd_docs
    want = []
    for doc, text in rows:
        words = (text or "").encode().split()
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        n, again = len(words), _repeated(words)
        want.append((doc, n, sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), again, n < 10 or 100 * again > 20 * n))
    got = quality_rules.apply_quality_rules(docs).collect()
    assert _sorted(r[:7] for r in got) == _sorted(want)
    assert not any(r["kept"] and r["base_failed"] for r in got)


def test_languages_are_told_apart(spark):
    rng = random.Random(3)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "er"], "cc": ["eau", "oi", "que"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30))
    rows = [(i, text(lang), lang) for i in range(60) for lang in syllables]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_codes.train_language_model(docs)
    assert all(model.predict(text(lang))[0] == lang for lang in syllables for _ in range(20))
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], "doc_id long, text string")
    assert {r["lang_pred"] for r in language_codes.identify_languages(odd, model).collect()} == {"und"}
    assert language_codes.train_language_model(docs.limit(0)).predict("abc")[0] == "und"


def test_one_bad_passage_decides():
    rng = random.Random(4)
    good = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    bad = lambda n: " ".join("".join(rng.choices("ABCD", k=5)) + "###" for _ in range(n))
    texts = [(good(rng.randint(5, 400)), 1) for _ in range(150)] + [(good(rng.randint(0, 300)) + " " + bad(rng.randint(40, 90)), 0) for _ in range(150)]
    model = passage_quality.fit_bags([passage_quality.encode_passages(t) for t, _ in texts], np.array([y for _, y in texts], float))
    assert all(model.score(good(200)) > 0.5 > model.score(good(128) + " " + bad(64)) for _ in range(10))
    assert all(0 <= model.score(t) <= 1 for t in ODD_TEXTS)


def test_attention_gradients_are_right():
    rng = np.random.default_rng(0)
    bags = [rng.normal(size=(n, passage_quality.N_FEATURES)).astype(np.float32) for n in (1, 3, 2)]
    y = np.array([1.0, 0.0, 1.0])
    model = passage_quality.fit_bags(bags, y, steps=1)
    x, first = np.concatenate(bags).astype(float), np.array([0, 1, 4])

    def loss():
        p = model.forward(x, first)["p"]
        return -(y * np.log(p) + (1 - y) * np.log(1 - p)).mean()

    for weights, gradient in zip(model.parameters(), model.gradients(x, first, y)):
        at = (0,) * weights.ndim
        weights[at] += 1e-5
        up = loss()
        weights[at] -= 2e-5
        down = loss()
        weights[at] += 1e-5
        assert abs((up - down) / 2e-5 - gradient[at]) < 1e-6


def test_training_samples_stay_bounded(spark, monkeypatch):
    """Rows without ids, and copies under one id, do not all reach the driver. Texts are made up for the test."""
    rows = [(None, f"le chat {i} dort", "fr") for i in range(400)] + [(None, "the cat sleeps", "en")] * 400
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    seen = []
    monkeypatch.setattr(language_codes, "_fit_bits", lambda x, y: (seen.append(len(x)), (np.zeros((x.shape[1], y.shape[1])), np.zeros(y.shape[1])))[1])
    language_codes.train_language_model(table, per_language=400)
    assert seen == [401]
    docs = spark.createDataFrame([(1, f"text {i}") for i in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0)], "doc_id long, quality int")
    monkeypatch.setattr(passage_quality, "fit_bags", lambda bags, y: len(bags))
    assert passage_quality.train_passage_model(docs, labels) == 1


def test_many_short_texts_make_several_shards(spark, monkeypatch):
    monkeypatch.setattr(phrase_index, "SHARD_DOCS", 10)
    docs = spark.createDataFrame([(i, "" if i % 2 else "one two") for i in range(95)], "doc_id long, text string").coalesce(1)
    index = phrase_index.build_index(docs, {b"two": 0}, "doc_id", "text", 1)
    assert index.count() == 10
    assert sum(len(r["doc_ids"]) for r in index.collect()) == 95


def test_frequent_keys_are_joined_where_they_are(spark):
    from settlekit.llm.hot_keys import attach_by_key

    rows = spark.createDataFrame([(1,)] * 3000 + [(k,) for k in range(2, 1500)] + [(None,)] * 5, "k long")
    values = rows.groupBy("k").agg((F.coalesce("k", F.lit(-1)) * 2).alias("v"), F.count("*").alias("n"))
    got = attach_by_key(rows, values, "k", rows.count()).groupBy("k", "v").count().collect()
    assert {(r["k"], r["v"]): r["count"] for r in got} == {(1, 2): 3000, (None, -2): 5} | {(k, 2 * k): 1 for k in range(2, 1500)}
