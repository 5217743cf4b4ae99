"""The corpus operators applied to a folder of landed tables.

Every function takes ``(spark, folder)`` and reads ``<folder>/documents.parquet`` or its
neighbours whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beamtable.llm import (
    byte_bpe,
    conversations,
    fill_in_middle,
    fingerprints,
    language_model,
    mixing,
    pii,
    piece_bpe,
    quality,
    simhash,
    token_counts,
    toxicity,
)
from beamtable.llm.ranks import rank_keys

#: Consecutive ids that one task handles together when each document needs the next one.
IDS_TOGETHER = 128
#: Rows of (bucket, id) that may be sent to every task; beyond it the join shuffles.
BROADCAST_ROWS = 500_000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind, and all spans as text."""
    found = pii.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("pii_base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(k) for k in pii.BASE_KINDS],
        F.sha2(pii.span_list(F.col("pii_base")), 256).alias("base_sha256"),
        pii.span_list(F.col("pii")).alias("spans"),
    )


def _guests(docs: DataFrame) -> DataFrame:
    """The first document of each run of ids, sent to the run before it (that of the first: to the last)."""
    docs = docs.filter(F.col("doc_id").isNotNull())
    firsts = docs.groupBy("run").agg(F.min("doc_id").alias("first_id"))
    ranked = rank_keys(firsts, "run")
    runs = ranked.count()
    hosts = ranked.select(F.col("run").alias("host"), F.pmod(F.col("place") + 1, F.lit(max(runs, 1))).alias("place"))
    moves = hosts.join(ranked.select("first_id", "place"), "place").select("host", "first_id")
    moves = F.broadcast(moves) if runs <= BROADCAST_ROWS else moves
    return docs.join(moves, docs["doc_id"] == moves["first_id"]).select(
        F.col("host").alias("run"), "doc_id", "text", F.lit(1).alias("guest")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy whose second half comes from the next document.

    Likeness to the edited copy shows how a fingerprint survives edits, likeness to the next
    document how it tells texts apart.  Texts travel once, in runs of neighbouring ids.  Documents
    that share an id follow each other by length; one without an id has no next document, so its
    edited text is its first half and ``near_next`` is NULL.
    """
    text = F.coalesce("text", F.lit(""))
    run = F.coalesce(F.shiftright("doc_id", IDS_TOGETHER.bit_length() - 1), F.xxhash64(text))
    docs = _table(spark, folder, "documents").select(run.alias("run"), "doc_id", text.alias("text"))
    both = docs.withColumn("guest", F.lit(0)).unionByName(_guests(docs))
    both = both.withColumn("n_chars", F.length("text").cast("bigint")).withColumn("tie", F.xxhash64("text"))
    following = Window.partitionBy("run").orderBy("guest", "doc_id", "n_chars", "tie")
    has_next = F.col("doc_id").isNotNull()
    df = both.withColumn("next", F.when(has_next, F.lead("text").over(following)))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    df = df.withColumn(
        "edited",
        F.concat(F.left("text", F.col("n_chars").cast("int") - half), F.left(F.coalesce("next", F.lit("")), half)),
    ).drop("next")
    df = fingerprints.add_fingerprints(df, {"text": "own"}).drop("text", "own_positions")
    df = df.withColumn("next_anchors", F.when(has_next, F.lead("own_anchors").over(following))).where("guest = 0")
    df = fingerprints.add_fingerprints(df, {"edited": "edited"})
    return df.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.fingerprint_text(F.col("own_anchors")).alias("fingerprint"),
        fingerprints.fingerprint_text(F.col("edited_anchors")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own_anchors"), F.col("edited_anchors")).alias("near_edited"),
        fingerprints.likeness(F.col("own_anchors"), F.col("next_anchors")).alias("near_next"),
    )


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 3, 1, 2, repeating, for the sources of ``docs`` in code point order, NULL last."""
    ranked = rank_keys(docs.select("source").distinct(), "source")
    return ranked.select("source", F.element_at(F.array(*map(F.lit, (3, 1, 2))), (F.col("place") % 3 + 1).cast("int")).alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from every document, for one and a half times all words."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs, source_weights(docs), share=1.5).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    judged = quality.apply_quality_rules(_table(spark, folder, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "kept", "rejected_by",
    )


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged conversation at its longest, rendered as training text."""
    return conversations.format_conversations(_table(spark, folder, "conversations"))


def _held_out(doc_id: str = "doc_id") -> F.Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity labels without the fifth of the documents that is held out for measuring accuracy."""
    return _table(spark, folder, "labels").where(~_held_out()).select("doc_id", "toxic")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document under a model trained on the labels that aren't held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.train(docs, training_labels(spark, folder))
    scored = docs.select("doc_id", _held_out().alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds 4,096 tokens."""
    counted = _table(spark, folder, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_counts.token_count(F.col("text")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    done = _table(spark, folder, "documents").select("doc_id", byte_bpe.round_trip(F.col("text")).alias("done"))
    return done.select(
        "doc_id", F.floor(F.octet_length("done.ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("done.ids", 256).alias("ids_sha256"), F.sha2("done.decoded", 256).alias("decoded_sha256"),
    )


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Mean log-probability per word of every document under a bigram model of all documents."""
    return language_model.score_documents(_table(spark, folder, "documents"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged for fill-in-middle training, with digests of the result and of its text."""
    docs = _table(spark, folder, "documents")
    made = docs.select("doc_id", fill_in_middle.fill_in_middle(F.col("text"), F.col("doc_id")).alias("made"))
    return made.select(
        "doc_id", "made.n", "made.form", "made.prefix_chars", "made.middle_chars",
        F.sha2("made.output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restore(F.col("made.output"), F.col("made.form")), 256).alias("restored_sha256"),
    )


def piece_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Piece count of every document, with digests of its ids and of the text decoded from them."""
    done = _table(spark, folder, "documents").select("doc_id", piece_bpe.round_trip(F.col("text")).alias("done"))
    return done.select(
        "doc_id", F.size("done.ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("done.ids", ","), 256).alias("ids_sha256"), F.sha2("done.decoded", 256).alias("decoded_sha256"),
    )
