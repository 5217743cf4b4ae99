"""Operators that work on one text at a time, against brute-force versions and public libraries."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from beamtable.llm import byte_bpe, fingerprints, pii, quality, queries, token_counts

# Made-up texts with made-up personal data.
TEXTS = [
    "a@b.c_d@e.f x@@y.zz 1.2.3.4.5.6.7.8 \U0001f600 é+1 (017) 555-7713  a@b.c.@d.e",
    "4845168114407329 7536784127813050 1234",
    "DE89 3704 0044 0532 0130 00 iban GB82WEST12345698765432",
    "call 030 1234567 ssn 123-45-6789 078-05-1120",
    "0001.2.3.4 256.1.1.1 +1       ",
    "x@y.co " * 1500,
    "a b c a b c a b c\n\n x\nx\nx y # | $",
    "a b c d a b c x b c d",
    "the the the the " * 40,
    "w" * 30_000 + " 9" * 50,
    "Hello  world \n\t ▁x <s> don't 中文　 \x1c ",
    " ",
    "",
    None,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS)] + [(6, TEXTS[6], "kept")]
    return spark.createDataFrame(rows, "doc_id long, text string, pii string")


def _base_spans(text: str) -> str:
    found = [(m.start(), 0, "email", m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, "ip", m.end()))
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits))
        if 12 <= len(digits) <= 19 and luhn % 10 == 0:
            found.append((m.start(), 2, "card", m.end()))
    for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, "phone", m.end()))
    return ",".join(f"{kind}:{start}:{stop}" for start, _, kind, stop in sorted(found))


def test_base_spans_equal_a_plain_search(docs):
    rows = pii.find_personal_data(docs).select("text", pii.span_list(F.col("pii_base")).alias("spans")).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        assert row.spans == _base_spans(row.text or "")


def test_checksums_and_context_add_spans(docs):
    found = {r.doc_id: r.s for r in pii.find_personal_data(docs).select("doc_id", pii.span_list(F.col("pii")).alias("s")).collect()}
    assert found[1] == "card:0:16,card:17:33"
    assert found[2] == "iban:0:27,iban:33:55"
    assert found[3] == "local_phone:5:16,ssn:21:32,ssn:33:44"


def test_context_reaches_past_earlier_spans(spark):
    # Made-up numbers; the last one of each list stands more than 40 characters after the word.
    texts = ["phone 030 1234567, 030 7654321, 030 1112223, 030 4445556", "ssn 123-45-6789 078-05-1120 219-09-9998 219-09-9999 123-45-6780"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [r.s for r in pii.find_personal_data(docs).select(pii.span_list(F.col("pii")).alias("s")).collect()]
    for text, spans, word in zip(texts, found, ("phone", "ssn"), strict=True):
        kind = {"phone": "local_phone", "ssn": "ssn"}[word]
        numbers = re.finditer(r"030 [0-9]+|[0-9]+-[0-9]+-[0-9]+", text)
        assert spans == ",".join(f"{kind}:{m.start()}:{m.end()}" for m in numbers if word in text[max(m.start() - 40, 0) : m.start()])


def test_masking_keeps_columns_and_clean_texts(docs):
    masked = pii.mask_personal_data(docs)
    assert masked.columns == docs.columns
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert texts[3] == "call <local_phone> ssn <ssn> <ssn>"
    assert texts[7] == TEXTS[7] and texts[12] == "" and texts[13] is None


def test_masking_covers_all_of_overlapping_spans(spark):
    # Made-up address that ends inside a made-up card number.
    docs = spark.createDataFrame([("from 10.0.0.0 4111111111111111 on",)], "text string")
    assert pii.mask_personal_data(docs).first().text == "from <ip> on"


def _measures(text: str) -> tuple:
    word = r"[^\x20\x09-\x0D]+"
    found = re.findall(word, text)
    windows = list(zip(found, found[1:], found[2:]))
    times, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [line for line in text.split("\n") if re.search(word, line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(covered)


def test_quality_measures_equal_a_plain_count(docs):
    for row in quality.text_measures(docs).collect():
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == _measures(row.text or "")


def test_vowel_signs_count_as_letters(spark):
    text = (
        "प्रत्येक व्यक्ति को जीवन, स्वाधीनता और वैयक्तिक सुरक्षा का अधिकार है । "
        "कोई भी ग़ुलामी या दासता की हालत में न रखा जाएगा, ग़ुलामी-प्रथा और ग़ुलामों का व्यापार अपने सभी रूपों में निषिद्ध होगा ।"
    )
    docs = spark.createDataFrame([(text,), ("12 34 a 56 ́",)], "text string")
    few = quality.text_measures(docs).select("text", quality.default_rules()["few_letters"].alias("few")).collect()
    assert {r.text == text: r.few for r in few} == {True: False, False: True}


def test_one_word_dominates_by_its_share_at_any_length(spark):
    rng = np.random.default_rng(4)
    varied = " ".join(f"w{k}" for k in rng.zipf(1.3, 60_000) % 2_000 + rng.integers(0, 9, 60_000))
    half = " ".join(f"The w{k}" for k in range(100))
    docs = spark.createDataFrame([(0, varied), (1, half), (2, half.replace("The", "the a b c")), (3, "")], "doc_id long, text string")
    found = quality.text_measures(docs).select("doc_id", quality.default_rules()["one_word_dominates"].alias("d")).collect()
    assert {r.doc_id: r.d for r in found} == {0: False, 1: True, 2: False, 3: False}
    assert len(set(varied.split())) * 20 < 60_000


def test_rule_order_does_not_change_what_is_kept(docs):
    measured = quality.text_measures(docs)
    rules = quality.default_rules()
    order = quality.order_rules(docs, "text", rules)
    assert sorted(order) == sorted(rules)
    ahead, back = (measured.select(quality.cascade(rules, o).isNull().alias("k")).collect() for o in (order, order[::-1]))
    assert ahead == back
    assert quality.apply_quality_rules(docs.limit(0)).count() == 0


def test_fingerprints_are_equal_for_equal_texts_and_survive_edits(spark):
    base = " ".join(f"word{i * i % 97}x{i}" for i in range(300))
    rows = [(base, base, base[: len(base) // 2] + " other" * 100), ("", None, "one two"), ("one two", "one two", "x" * 500)]
    df = fingerprints.add_fingerprints(spark.createDataFrame(rows, "a string, b string, c string"), {c: c for c in "abc"})
    got = df.select(fingerprints.likeness(F.col("a_anchors"), F.col("b_anchors")), fingerprints.likeness(F.col("a_anchors"), F.col("c_anchors"))).collect()
    assert [r[0] for r in got] == [1.0, 1.0, 1.0]
    assert 0.3 < got[0][1] < 0.7 and got[1][1] == got[2][1] == 0.0


def test_different_texts_of_few_words_have_different_fingerprints(spark):
    rows = [(" ".join(f"w{i}x{n}x{k}" for k in range(n)),) for i in range(40) for n in (5, 6)]
    df = fingerprints.add_fingerprints(spark.createDataFrame(rows, "text string"), {"text": "t"})
    found = [tuple(r.t_anchors) for r in df.collect()]
    assert all(found) and len(set(found)) == len(rows)


def test_secrets_are_found_right_after_their_name(spark):
    # Made-up keys and tokens.
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    texts = [
        f'token = "{key}"', f"api_key: {key}==, more", f"Authorization token: Bearer {key}",
        f"commit {key} fixes the token", "token internationalization_of_names", "secret 00000000000000000000000000",
    ]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    masked = [r.text for r in pii.mask_personal_data(docs).collect()]
    assert masked[:3] == ['token = "<secret>"', "api_key: <secret>, more", "Authorization token: Bearer <secret>"]
    assert masked[3:] == texts[3:]


def test_a_repeated_passage_counts_as_often_as_it_occurs(spark):
    passage = " ".join(f"w{i * i % 89}x{i}" for i in range(120))
    rows = [(passage, " ".join([passage] * n)) for n in (1, 2, 10)]
    df = fingerprints.add_fingerprints(spark.createDataFrame(rows, "a string, b string"), {"a": "a", "b": "b"})
    got = df.select(fingerprints.likeness(F.col("a_anchors"), F.col("b_anchors")).alias("like"), "b_anchors", "b_positions").collect()
    assert got[0].like == 1.0 and 0.4 < got[1].like < 0.6 and 0.05 < got[2].like < 0.15
    assert all(len(set(r.b_anchors)) == len(r.b_positions) for r in got)


def test_fingerprints_query_edits_each_text_with_the_next_one(spark, scratch):
    texts = [(5, "five " * 9), (130, "a\U0001f600b c d e"), (131, None), (131, "same id"), (900, "the last one is odd"), (None, "no id here"), (None, "nor here")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = queries.document_fingerprints(spark, scratch).collect()
    ordered = sorted(((i, t or "") for i, t in texts if i is not None), key=lambda d: (d[0], len(d[1])))
    expected = []
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        expected.append((i, len(text), text[: len(text) - half] + following[:half]))
    expected += [(None, len(t), t[: len(t) - len(t) // 2]) for i, t in texts if i is None]
    digests = Counter((i, n, hashlib.sha256(t.encode()).hexdigest()) for i, n, t in expected)
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in got) == digests
    assert all((r.near_next is None) == (r.doc_id is None) for r in got)


def test_anchors_are_closed_syncmers(spark):
    text = " ".join(f"w{i * 7919 % 61}" for i in range(200))
    df = fingerprints.add_fingerprints(spark.createDataFrame([(text,)], "text string"), {"text": "t"})
    tokens = text.split()
    pairs = spark.createDataFrame([(i, *tokens[i : i + 2]) for i in range(199)], "i int, a string, b string")
    h = [r.h for r in pairs.select("i", F.xxhash64(F.xxhash64("a"), F.xxhash64("b")).alias("h")).orderBy("i").collect()]
    expected = [i for i in range(196) if min(h[i : i + 4]) in (h[i], h[i + 3])]
    assert df.first().t_positions == expected


def test_token_ids_equal_the_library_and_decode_to_the_text(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE), "rb") as file:
        ranks = byte_bpe.BytePairCodec(file.read()).ranks
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    ids = docs.select("text", byte_bpe.encode(F.col("text")).alias("ids"))
    ids = ids.withColumns({"back": byte_bpe.decode(F.col("ids")), "both": byte_bpe.round_trip(F.col("text"))})
    for row in ids.collect():
        assert (row.both.ids, row.both.decoded) == (row.ids, row.back)
        text = row.text or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert hashlib.sha256(row.back).digest() == hashlib.sha256(text.encode()).digest()


def test_token_counts_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in docs.select("text", token_counts.token_count(F.col("text")).alias("n")).collect():
        assert row.n == len(library.encode(row.text or ""))
