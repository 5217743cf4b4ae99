"""Chat logs as training texts: keep each logged conversation once, at its longest, then render it.

Applications often log a conversation again after every turn, so the log holds many snapshots of
one conversation.  Every turn gets a running hash of the conversation up to it; a conversation
whose last hash is a running hash inside a longer one is a snapshot of that one and is dropped by an
anti-join.  Of equal conversations the one with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turn numbers that are handled and rendered together; longer conversations span several parts.
TURNS_TOGETHER = 64


def running_hashes(turns: DataFrame) -> DataFrame:
    """Add ``part``, ``n`` and ``prefix`` to the turns of each conversation, repeated rows removed.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  ``n`` counts the conversation's
    turns up to this one and ``prefix`` sums up hashes of each turn's number, role and text, so equal
    beginnings have equal values.  Turns without a number come last; NULL text and roles count as
    empty.  Long conversations are summed up per part first.
    """
    df = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / TURNS_TOGETHER), F.lit(2**40)).cast("bigint").alias("part"),
    )
    in_part = Window.partitionBy("conv_id", "part").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    df = df.withColumn("__h", F.xxhash64(F.coalesce("turn", F.lit(-1)), "role", "text"))
    df = df.withColumn("__again", F.lag("__h").over(in_part).eqNullSafe(F.col("__h"))).where("not __again")
    df = df.withColumn("__sum", F.sum(F.col("__h").cast("decimal(38,0)")).over(in_part.rowsBetween(Window.unboundedPreceding, 0)))
    df = df.withColumn("__row", F.row_number().over(in_part))
    parts = df.groupBy("conv_id", "part").agg(F.max("__row").alias("rows"), F.max_by("__sum", "__row").alias("sum"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        F.col("conv_id").alias("__c"), F.col("part").alias("__p"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("__rows"),
        F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("__before"),
    )
    return df.join(starts, F.col("conv_id").eqNullSafe(F.col("__c")) & (F.col("part") == F.col("__p"))).select(
        "conv_id", "turn", "role", "text", "part",
        (F.col("__row") + F.col("__rows")).cast("bigint").alias("n"),
        (F.col("__sum") + F.col("__before")).cast("decimal(38,0)").alias("prefix"),
    )


def maximal_conversations(hashed: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_turns`` of the conversations that begin no longer one, equal ones once."""
    steps = hashed.select("conv_id", "n", "prefix")
    whole = steps.groupBy("conv_id").agg(F.max("n").alias("n"), F.max_by("prefix", "n").alias("prefix"))
    once = whole.groupBy("n", "prefix").agg(F.min("conv_id").alias("conv_id"))
    ends = whole.select(F.col("conv_id").alias("__c"), F.col("n").alias("__n"))
    inside = (
        steps.join(ends, F.col("conv_id").eqNullSafe(F.col("__c"))).where("n < __n").select("n", "prefix").distinct()
    )
    return once.join(inside, ["n", "prefix"], "left_anti").select("conv_id", F.col("n").alias("n_turns"))


def render_turn(role: Column, text: Column) -> Column:
    """One turn between markers; marker openings inside the text are broken up."""
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), F.replace(text, F.lit("<|"), F.lit("< |")), F.lit("<|end|>\n"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render every maximal conversation: ``conv_id``, ``n_turns``, ``part`` and ``text``.

    Conversations of up to ``TURNS_TOGETHER`` turn numbers have one row; longer ones have one per
    part, in order of ``part``.
    """
    hashed = running_hashes(turns)
    kept = maximal_conversations(hashed).withColumnRenamed("conv_id", "__c")
    said = F.struct("n", render_turn(F.col("role"), F.col("text")).alias("said"))
    parts = hashed.join(kept, F.col("conv_id").eqNullSafe(F.col("__c")))
    return parts.groupBy("conv_id", "n_turns", "part").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(said)), lambda t: t["said"]), "").alias("text")
    )
