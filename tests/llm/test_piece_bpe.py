"""Encoding with a sentencepiece vocabulary, compared with the library itself."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from beamtable.llm import piece_bpe

PARTS = [
    "a", "th", "the", "ing", "aaaa", "ist", " ", "  ", "\n", "\t", "\x00", "é", "́", "梦", "😀", "▁", "<s>", "<0x41>", "0", "-",
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], piece_bpe.MODEL_FILE)
    )


def texts(number):
    source = random.Random(11)
    made = ["".join(source.choices(PARTS, k=source.randint(1, 30))) for _ in range(number)]
    return made + ["", " ", "  a", "ab" * 20_000, " " * 3_000, "x" * 500 + " " + "é" * 500]


def test_ids_and_texts_equal_the_library(library):
    codec = piece_bpe._codec(piece_bpe._read_model(None))
    for text in texts(5_000):
        ids = library.encode(text)
        packed = codec.encode(text)
        assert np.frombuffer(packed, "<i4").tolist() == ids
        assert codec.decode(packed) == library.decode(ids)


def test_any_ids_decode_as_in_the_library(library):
    codec, source = piece_bpe._codec(piece_bpe._read_model(None)), random.Random(2)
    for _ in range(5_000):
        ids = [source.choice([source.randrange(32_000), source.randrange(259)]) for _ in range(source.randint(0, 6))]
        assert codec.decode(np.array(ids, "<i4").tobytes()) == library.decode(ids)


def test_columns_keep_rows_and_count_null_as_empty(spark, library):
    rows = [(i, text) for i, text in enumerate(texts(50))] + [(None, None), (1, "repeated id"), (1, "repeated id")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    done = docs.select("text", piece_bpe.round_trip(F.col("text")).alias("r"), piece_bpe.encode(F.col("text")).alias("ids"))
    got = done.select("text", "r.*", F.col("ids").alias("again"), piece_bpe.decode(F.col("ids")).alias("text_again")).collect()
    assert len(got) == len(rows)
    for row in got:
        ids = library.encode(row.text or "")
        assert row.ids == row.again == ids
        assert row.decoded == row.text_again == library.decode(ids)
    assert docs.limit(0).select(piece_bpe.encode(F.col("text"))).collect() == []
