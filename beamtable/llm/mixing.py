"""Mixing sources to target weights.

Every document gets a random key from a hash of its id.  Within a source, documents are ordered
by that key and their word counts summed up in that order, in two steps: per range of keys, then
inside each range, so that no task holds a whole source.  A source's budget is met by repeating it
whole as often as it fits and then taking documents in order up to the exact word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beamtable.llm.checkpoints import checkpoint
from beamtable.llm.text import row_hash, word_count

#: Ranges of keys per source; each holds about this share of the source's documents.
KEY_RANGES = 4096


def share_budget(sources: DataFrame, total: float, most_epochs: float = 2.0) -> DataFrame:
    """Split ``total`` words over ``sources`` (``source_size``, ``weight``) by weight; adds ``target``.

    No target exceeds ``most_epochs`` times its source's size.  What a source can't take goes to
    the others by weight, until none is above its limit; if every source is at its limit, the rest
    of ``total`` stays unused.  Each round sends one row of sums to the driver.
    """
    limit = F.col("source_size") * F.lit(most_epochs)
    per_weight = 0.0
    while True:
        full = limit <= F.col("weight") * F.lit(per_weight)
        row = sources.agg(
            F.sum(F.when(full, limit)).alias("used"), F.sum(F.when(~full, F.col("weight"))).alias("open")
        ).first()
        if not row["open"]:
            break
        raised = (total - (row["used"] or 0.0)) / row["open"]
        if raised <= per_weight:
            break
        per_weight = raised
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(per_weight)).cast("double"))


def take_to_target(docs: DataFrame, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add ``taken``: the words that the mix takes from each document, repeats counted.

    ``docs`` has ``key``, ``row_key``, ``source``, ``size``, ``source_size`` and ``target``.  Per
    source the taken words add up to its target, rounded to a word.  Empty documents and sources
    give 0.  Documents with a NULL ``key`` are ordered by ``row_key``.  The result depends only on
    the rows and ``seed``.
    """
    order = F.xxhash64(F.lit(seed), F.col(key), F.when(F.col(key).isNull(), F.col("row_key")))
    df = docs.withColumns({"__key": order, "__range": F.pmod(F.shiftright(order, 40), F.lit(KEY_RANGES))})
    sums = df.groupBy("source", "__range").agg(F.sum("size").alias("__sum"))
    earlier = Window.partitionBy("source").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col("source").alias("__source"), F.col("__range").alias("__r"),
        F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__start"),
    )
    within = (
        Window.partitionBy("source", "__range").orderBy("__key", "size", "row_key").rowsBetween(Window.unboundedPreceding, -1)
    )
    df = df.withColumn("__inside", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        starts, F.col("source").eqNullSafe(F.col("__source")) & (F.col("__range") == F.col("__r"))
    )
    budget = F.round("target").cast("bigint")
    size = F.greatest(F.col("source_size"), F.lit(1))
    whole, rest = F.floor(budget / size), budget % size
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("__start") - F.col("__inside")))
    return df.withColumn("taken", (whole * F.col("size") + last).cast("bigint")).select(*docs.columns, "taken")


def mix_sources(
    docs: DataFrame, weights: DataFrame, share: float, text: str = "text", key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Decide how many words a mix takes from each document.

    ``weights`` has ``source`` and ``weight``, one row per source; the sources share ``share``
    times the words of ``docs`` by weight (see :func:`share_budget`).  Returns ``key``, ``row_key``,
    ``source``, ``size`` in words, ``source_size``, ``target`` and ``taken``.  ``row_key`` is a hash
    of key, source and text, equal only for copies of one row.  A NULL source is a source of its
    own; documents of sources without a weight are left out.
    """
    row = row_hash(key, "source", text).alias("row_key")
    sizes = checkpoint(docs.select(key, row, "source", word_count(F.col(text)).alias("size")))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    w = weights.select(F.col("source").alias("__source"), "weight")
    sources = checkpoint(sources.join(w, F.col("source").eqNullSafe(F.col("__source"))).drop("__source"))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = share_budget(sources, share * total).select(F.col("source").alias("__source"), "source_size", "target")
    joined = sizes.join(targets, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
    return take_to_target(joined, key, seed)


def first_words(text: Column, count: Column) -> Column:
    """``text`` up to the end of its word number ``count``."""
    return F.regexp_substr(
        text, F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), count.cast("string"), F.lit("}+"))
    )


def write_out_mix(docs: DataFrame, mix: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents as the mix takes them: repeated, left out, or cut after their last taken word.

    ``mix`` is the result of :func:`mix_sources` for the same documents.  Copies of one row are
    written out together, with the words taken from all of them.  Columns are those of ``docs``.
    """
    taken = mix.where("taken > 0").groupBy(F.col("row_key").alias("__key")).agg(
        F.first("size").alias("__size"), F.sum("taken").alias("__taken")
    )
    df = docs.withColumn("__row", row_hash(key, "source", text))
    df = df.join(taken, F.col("__row") == F.col("__key")).dropDuplicates(["__row"])
    copies = F.ceil(F.col("__taken") / F.col("__size")).cast("int")
    df = df.withColumn("__copy", F.explode(F.sequence(F.lit(1), copies)))
    left = F.col("__taken") - (F.col("__copy") - 1) * F.col("__size")
    return df.withColumn(
        text, F.when(left >= F.col("__size"), F.col(text)).otherwise(first_words(F.col(text), left))
    ).select(*docs.columns)
