"""Operators that compare or count across documents, against brute-force versions."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from beamtable.llm import conversations, language_model, mixing, ranks, simhash, toxicity
from beamtable.llm.components import connected_components


def _groups(keys, values, radius=4):
    root = list(range(len(values)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in range(len(values)):
        near = np.bitwise_count(values[i + 1 :] ^ values[i]) <= radius
        for j in np.flatnonzero(near & (keys[i + 1 :] == keys[i])) + i + 1:
            a, b = find(i), find(int(j))
            root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(values))]


def _near_values(rng, n):
    values = rng.integers(0, 2**64, max(n // 8, 1), dtype=np.uint64)[rng.integers(0, max(n // 8, 1), n)]
    for _ in range(5):
        flips = np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64)
        values = values ^ np.where(rng.random(n) < 0.6, flips, np.uint64(0))
    return values


def test_bit_planes_find_the_groups_of_each_key():
    rng = np.random.default_rng(5)
    for largest in (3, 20, 150):
        keys = np.repeat(np.arange(25), rng.integers(1, largest, 25))
        values = _near_values(rng, len(keys))
        src, dst = simhash._stars(keys, values, np.arange(len(keys)), 4)
        expected = _groups(keys, values)
        assert dict(zip(src.tolist(), dst.tolist(), strict=True)) == {i: g for i, g in enumerate(expected) if g != i}


@pytest.mark.parametrize("tile", [8192, 16])
def test_fingerprint_links_lose_no_group(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    values = np.unique(_near_values(np.random.default_rng(2), 800))
    nodes = spark.createDataFrame([(int(v.view(np.int64)), i) for i, v in enumerate(values)], "fingerprint long, node long")
    found = {r.node: r.component for r in connected_components(simhash.link_fingerprints(nodes)).collect()}
    assert [found.get(i, i) for i in range(len(values))] == _groups(np.zeros(len(values)), values)


def test_near_duplicates_of_copies_and_odd_texts(spark):
    text = " ".join(f"word{i}" for i in range(400))
    texts = [text, text.upper(), text + " end", "other words stand here today", "", None, " \n", "two words", text]
    df = spark.createDataFrame([(i + 5, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    rows = {r.doc_id: r for r in simhash.near_duplicates(df).collect()}
    assert [rows[i + 5].component_id for i in range(9)] == [5, 5, 5, 8, 9, 9, 9, 12, 5]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("other words stand here", "words stand here today")]
    assert rows[8].fingerprint % 2**64 == hashes[0] & hashes[1]
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_repeated_rows_and_missing_ids_keep_each_text_once(spark):
    long = [" ".join(f"{w}{i}" for i in range(300)) for w in "abcd"]
    rows = [(1, long[0])] * 3 + [(2, long[0] + " end"), (None, long[0]), (None, long[1]), (None, long[1]), (3, long[2]), (3, long[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert groups == {(1, 1), (2, 1), (None, 1), (None, None), (3, 3)}
    kept = [tuple(r) for r in simhash.drop_near_duplicates(docs).collect()]
    assert len(kept) == 4 and set(kept) == {(1, long[0]), (None, long[1]), (3, long[2]), (3, long[3])}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "src long, dst long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}


def test_ranks_follow_the_order_with_nulls_last(spark):
    df = spark.createDataFrame([("b",), (None,), ("é",), ("a",), ("B",)], "source string")
    assert [r.source for r in ranks.rank_keys(df, "source").orderBy("place").collect()] == ["B", "a", "b", "é", None]


def test_budget_is_shared_again_when_sources_are_full(spark):
    rows = [("a", 10, 3), ("b", 1000, 1), ("c", 100, 2), (None, 0, 3)]
    shared = mixing.share_budget(spark.createDataFrame(rows, "source string, source_size long, weight int"), 900)
    assert {r.source: r.target for r in shared.collect()} == {"a": 20.0, "b": 680.0, "c": 200.0, None: 0.0}


def test_mix_takes_each_target_to_the_word(spark):
    rows = [(i, " ".join(["w"] * (i % 50)), "abc"[i % 3] if i % 7 else None, "x") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    weights = spark.createDataFrame([("a", 3), ("b", 1), ("c", 2), (None, 3)], "source string, weight int")
    mix = mixing.mix_sources(docs, weights, share=1.5)
    sums = mix.groupBy("source").agg(F.sum("taken").alias("t"), F.first("target").alias("target")).collect()
    assert len(sums) == 4 and all(r.t == round(r.target) for r in sums)
    assert mix.where("taken > 2 * size").count() == 0
    assert sorted(mix.collect()) == sorted(mixing.mix_sources(docs, weights, share=1.5).collect())
    written = mixing.write_out_mix(docs, mix)
    assert written.columns == docs.columns
    words = written.select(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert words == sum(r.t for r in sums)


def test_mix_of_repeated_rows_and_missing_ids_meets_the_budget(spark):
    rows = [(1, "a b c d", "x")] * 5 + [(1, "e f g", "x"), (None, "h i", "x"), (None, "j k l", "x"), (2, "m", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("x", 1), ("y", 1)], "source string, weight int")
    for share in (0.5, 1.0, 1.7):
        mix = mixing.mix_sources(docs, weights, share)
        targets = {r.source: int(r.target + 0.5) for r in mix.select("source", "target").distinct().collect()}
        written = Counter()
        for row in mixing.write_out_mix(docs, mix).collect():
            written[row.source] += len(row.text.split())
        assert written == targets
        assert share < 1.5 or {r.text[0] for r in mixing.write_out_mix(docs, mix).collect()} == set("aehjm")


def test_snapshots_of_longer_conversations_are_dropped(spark):
    # Made-up chat turns.
    talk = [(0, "user", "hi"), (1, "assistant", "hello <|user|>"), (2, "user", "bye")]
    logs = {1: talk[:1], 2: talk[:2], 3: talk, 4: talk, 5: [(0, "user", "hi"), (1, "assistant", "no")], 6: [(0, None, None)]}
    logs[7] = [(i, "user", f"turn {i}") for i in range(200)]
    logs[8] = logs[7][:150]
    rows = [(c, *turn) for c, turns in logs.items() for turn in turns] + [(3, *talk[1])]
    out = conversations.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    found = {(r.conv_id, r.part): r for r in out.collect()}
    assert {(c, r.n_turns) for (c, _), r in found.items()} == {(3, 3), (5, 2), (6, 1), (7, 200)}
    assert found[3, 0].text == "<|user|>\nhi<|end|>\n<|assistant|>\nhello < |user|><|end|>\n<|user|>\nbye<|end|>\n"
    assert "".join(found[7, p].text for p in range(4)).count("<|end|>") == 200


def test_toxicity_learns_marked_words(spark):
    # Made-up texts: two words mark the toxic ones.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(600):
        tokens = [f"w{k}" for k in rng.integers(0, 300, 40)]
        if i % 4 == 0:
            tokens[int(rng.integers(0, 40))] = "grubble" if i % 8 else "Snarf!"
        rows.append((i, " ".join(tokens), i % 4 == 0))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, ""), (901, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], int(r[2])) for r in rows if r[0] < 400] + [(900, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("s")).collect()}
    assert np.mean([(scores[i] >= 0.5) == toxic for i, _, toxic in rows[400:]]) > 0.97
    assert scores[900] == scores[901] < 0.5
    untrained = toxicity.train(docs, labels.limit(0))
    assert docs.where(toxicity.toxicity(F.col("text"), untrained) >= 0.5).count() == 0


def test_backoff_scores_leave_out_the_text_itself(spark):
    texts = ["a b a b c", "a b", "c", "", None, "b a b x", "a b", " \x1c\u00a0a  b\n"]
    ids = [0, 1, 2, 3, 4, 5, None, 1]  # one missing, one repeated
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    expected = []
    for i, tokens in enumerate(split):
        others = split[:i] + split[i + 1 :]
        single, pair = Counter(w for t in others for w in t), Counter(p for t in others for p in zip(t, t[1:]))
        score = sum(
            math.log(pair[p] / single[p[0]]) if pair[p] else math.log(0.4 * max(single[p[1]], 0.5) / single.total())
            for p in zip([None, *tokens], tokens)
        )
        expected.append((ids[i], len(tokens), pytest.approx(score) if tokens else None))
    got = [(r.doc_id, r.n_words, r.log_score) for r in language_model.score_documents(docs).collect()]
    assert len(got) == len(expected) and all(row in got for row in expected)
    assert language_model.score_documents(docs.limit(0)).collect() == []


def test_scores_need_no_row_per_pair(spark, monkeypatch):
    # Made-up texts, dealt into many groups: scores don't depend on how documents are dealt.
    source = random.Random(5)
    docs = spark.createDataFrame([(i, " ".join(source.choices("abcdefgh", k=i))) for i in range(40)], "doc_id long, text string")
    whole = language_model.score_documents(docs)
    monkeypatch.setattr(language_model, "GROUP_BYTES", 100)
    dealt = language_model.score_documents(docs)
    assert "Generate" not in dealt._jdf.queryExecution().toString()
    expected = {r.doc_id: r.log_score for r in whole.collect()}
    assert {r.doc_id: r.log_score for r in dealt.collect()} == pytest.approx(expected)


def test_scoring_holds_little_more_than_the_words(monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_WORDS", 1 << 12, raising=False)
    source = random.Random(3)
    words = [f"word{i}" for i in range(5000)]
    texts = pa.chunked_array([[" ".join(source.choices(words, k=500)) for _ in range(400)]])  # made-up texts
    tracemalloc.start()
    try:
        grams = language_model._Grams(texts)
        scores = grams.log_scores(grams.asked()[1])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    # These totals are those of a corpus that holds nothing else.
    assert len(scores) == 400 and np.isfinite(scores).all()
    assert peak < 100 * 400 * 500


def test_random_words_score_below_ordinary_text(spark):
    source = random.Random(1)
    parts = [["the", "a"], ["small", "old", "red"], ["house", "dog", "tree"], ["stands", "sleeps"], ["here", "there"]]
    texts = [" ".join(source.choice(words) for words in parts * 3) for _ in range(60)]
    texts.append(" ".join("".join(source.choices("bcdfgxz", k=6)) for _ in range(15)))  # made-up gibberish
    texts.append(" ".join(source.sample(texts[0].split(), 15)))  # ordinary words in no order
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = [r.mean_log_score for r in language_model.score_documents(docs).orderBy("doc_id").collect()]
    assert scores[60] < scores[61] < min(scores[:60])

