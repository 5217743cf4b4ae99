"""A training corpus from raw documents, stage by stage.

Each stage takes the documents that the stage before it kept and writes its own as a table, so a
run that stops can go on from the last one written.  ``run`` returns the encoded corpus.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beamtable.llm import byte_bpe, mixing, pii, queries, simhash, toxicity
from beamtable.session import shared_dir

#: Merged pre-tokens that a worker remembers while encoding; it lives on and needs its memory elsewhere.
REMEMBERED_TOKENS = 60_000


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model trained on the folder's labels scores below one half."""
    model = toxicity.train(docs, queries.training_labels(spark, folder))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents with personal data replaced by its kind."""
    masked = pii.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources in their target shares: documents repeated, left out, or cut at the exact budget."""
    mix = mixing.mix_sources(docs, queries.source_weights(docs), share=1.5)
    mixed = mixing.write_out_mix(docs, mix)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed four bytes each."""
    ids = docs.select("doc_id", "source", byte_bpe.encode(F.col("text"), remember=REMEMBERED_TOKENS).alias("ids"))
    return ids.withColumn("n_tokens", F.floor(F.octet_length("ids") / 4).cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each writes a table in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    out = f"{shared_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(os.path.join(out, name))
        docs = spark.read.parquet(os.path.join(out, name))
    return docs
