"""The corpus pipeline from raw documents to token ids, on made-up documents with odd rows among them."""

from __future__ import annotations

import os

import corpus_pipeline

from beamtable.llm import byte_bpe


def test_repeated_rows_and_missing_ids_go_through_every_stage(spark, scratch):
    words = ["stone", "river", "light", "paper", "cloud", "glass", "field", "music", "bread", "window"]
    clean = [(i, " ".join(f"{words[(i * k + k * k) % 10]}{i * k}" for k in range(1, 40)), "en", f"s{i % 3}") for i in range(30)]
    toxic = [(100 + i, f"you stupid idiot number {i} " * 5 + str(i * 7919), "en", "s0") for i in range(20)]
    odd = [clean[0], clean[0], (None, "a text without an id " + clean[3][1][::-1], "en", "s1"), (200, None, None, None), (201, "", "en", "s1")]
    masked = (202, "write to made.up@example.com about " + clean[5][1][::-1], "en", "s2")
    rows = [(*row, len(row[1] or "")) for row in [*clean, *toxic, *odd, masked]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    labels = [(row[0], 1, 0) for row in clean] + [(row[0], 0, 1) for row in toxic]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))

    got = corpus_pipeline.run(spark, scratch).collect()
    codec = byte_bpe._codec(byte_bpe._read_ranks(None))
    texts = [(row.doc_id, codec.decode(row.ids).decode()) for row in got]
    assert all(row.n_tokens * 4 == len(row.ids) for row in got)
    kept = {doc_id for doc_id, text in texts if text}
    assert not kept & {row[0] for row in toxic}
    assert kept <= {None, 202, *(row[0] for row in clean)} and len(kept) > 20
    assert not any("example.com" in text for _, text in texts)
    # The mix takes a text twice at most, however often its row was delivered.
    assert sum(doc_id == 0 for doc_id, _ in texts) <= 2
