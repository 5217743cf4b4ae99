"""Fill-in-middle texts: cuts against plain slicing, the rendered form, and the way back."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from pyspark.sql import functions as F

from beamtable.llm import fill_in_middle as fim


def test_skip_list_finds_every_rank():
    source = random.Random(5)
    for n in [0, 1, 31, 32, 33, 1024, 1025, 5000]:
        widths = np.array([source.randint(1, 9) for _ in range(n)], np.int64)
        found = fim.SkipList(widths)
        before = [0, *np.cumsum(widths).tolist()]
        assert [found.offset(rank) for rank in range(n + 1)] == before


def expected(key, text):
    """The same rules on plain strings, whose characters Python finds by itself."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return key, n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if h4 % 100 < 20:
        return key, n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return key, n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_texts_are_cut_and_restored_exactly(spark):
    odd = ["", None, "x", "a<P>b", "<S", "S>", "<", ">", "é́😀" * 700, "line\r\n\n\x00end", "<<PP>M<M", "same", "same"]
    rows = [(i, odd[i % len(odd)], "extra") for i in range(400)] + [(None, "no key", None), (7, "shared key", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, output string")
    made = docs.select("doc_id", "text", fim.fill_in_middle(F.col("text"), F.col("doc_id")).alias("made"))
    got = made.select("doc_id", "text", "made.*", fim.restore(F.col("made.output"), F.col("made.form")).alias("back")).collect()
    assert all(row.back == (row.text or "") for row in got)
    order = lambda row: (row[0] is None, row[0] or 0, row[5])
    want = sorted((expected(key, text) for key, text, _ in rows), key=order)
    assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in got), key=order) == want
    assert {row.form for row in got} == {"plain", "psm", "spm"}


def test_words_and_lines_stay_whole(spark):
    text = "  one two,  three\nfour\n\nfive"
    docs = spark.range(60).select("id", F.lit(text).alias("text"))
    for unit, n, edge in [("words", 6, r"(?:^|\s)$|^$"), ("lines", 4, r"\n$|^$")]:
        made = docs.select(fim.fill_in_middle(F.col("text"), F.col("id"), unit=unit, share=100).alias("m")).select("m.*")
        for row in made.withColumn("back", fim.restore(F.col("output"), F.col("form"))).collect():
            cuts = [text[: row.prefix_chars], text[: row.prefix_chars + row.middle_chars]]
            assert row.back == text and row.n == n
            assert all(cut == text or re.search(edge, cut) for cut in cuts)


def test_no_documents_and_unknown_units(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert docs.select(fim.fill_in_middle(F.col("text"), F.col("doc_id"))).collect() == []
    with pytest.raises(ValueError):
        fim.fill_in_middle(F.col("text"), F.col("doc_id"), unit="pages")
