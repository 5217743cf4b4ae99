"""Order-dependent window work split so that no single group lands in one task.

A plain ``row_number().over(Window.partitionBy(k).orderBy(o))`` or forward
fill sends every row of a key to one task.  Telemetry is skewed (one chassis
can hold a large share of all rows), so both helpers here work in two passes:
rows are first cut into ordered buckets, a small per-bucket table carries what
each bucket needs from the buckets before it, and the row-level window then
runs per ``(key, bucket)``.  The per-bucket table is tiny compared to the data,
and the result equals the single-window answer exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beamtable.session import materialize


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal keys where NULL matches NULL, keeping one copy of each key column."""
    if not keys:
        raise ValueError("a join needs at least one key column")
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        joined = joined.select(
            *[F.coalesce(left[k], F.col(f"__r_{k}")).alias(k) for k in keys],
            *[c for c in left.columns if c not in keys],
            *[c for c in right.columns if c not in keys],
        )
        return joined
    return joined.drop(*[f"__r_{k}" for k in keys])


def group_rare(df: DataFrame, *keys: str):
    """``groupBy`` for keys that seldom repeat: rows are first sent to the task of their group.

    Adding up before the shuffle would save next to nothing here, but hold almost every row of a large
    input split in memory at once, and sort and spill them when they don't fit.
    """
    return df.repartition(*keys).groupBy(*keys)


def number_rows(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_by: Sequence[Column],
    bucket: Column,
    name: str,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each partition in ``order_by`` order.

    ``bucket`` must be monotone in ``order_by``: sorting rows by bucket (ascending,
    NULLs first) and then by ``order_by`` must give the same order as ``order_by``
    alone.  Counts per bucket become offsets through a window over the small bucket
    table; rows are then numbered within ``(partition, bucket)`` and shifted.
    """
    parts = list(partition_cols)
    b = df.withColumn("__bucket", bucket)
    counts = b.groupBy(*parts, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*parts).orderBy(F.col("__bucket").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = materialize(
        counts.select(*parts, "__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    )
    joined = null_safe_join(b, offsets, [*parts, "__bucket"])
    within = Window.partitionBy(*parts, "__bucket").orderBy(*order_by)
    return joined.withColumn(name, (F.row_number().over(within) + F.col("__offset")).cast("bigint")).drop(
        "__bucket", "__offset"
    )


def forward_fill(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    value_col: str,
    bucket: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the latest non-NULL ``value_col`` at or before each row's ``order_col``.

    ``order_col`` must be non-NULL and unique within a partition; ``bucket`` must be
    monotone in it.  Each bucket's last value is found by an aggregation, carried
    into later buckets by a window over the per-bucket table, and combined with the
    fill inside the bucket.  Leading gaps stay NULL; nothing limits how far a value
    is carried.
    """
    parts = list(partition_cols)
    b = df.withColumn("__bucket", bucket)
    last_in_bucket = b.groupBy(*parts, "__bucket").agg(
        F.max_by(F.col(value_col), F.when(F.col(value_col).isNotNull(), F.col(order_col))).alias("__last")
    )
    earlier = Window.partitionBy(*parts).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_bucket.select(
        *parts,
        "__bucket",
        F.last(F.col("__last"), ignorenulls=True).over(earlier).alias("__carry"),
    )
    joined = null_safe_join(b, carry, [*parts, "__bucket"])
    upto = (
        Window.partitionBy(*parts, "__bucket")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return joined.withColumn(
        name, F.coalesce(F.last(F.col(value_col), ignorenulls=True).over(upto), F.col("__carry"))
    ).drop("__bucket", "__carry")


# Bits of a packed file order that hold the line number; the others hold the file's rank.
_LINE_BITS = 36


def pack_order(file_rank: Column, line_no: Column) -> Column:
    """A number that sorts like ``(file_rank, line_no)``.

    Aggregates that pick the first line in file order then stay hash aggregates; a struct or a
    string as key would sort every row, and decimals take several times as long.  There is room for
    134 million files of 68 billion lines; beyond that the query fails.
    """
    packed = F.shiftleft(file_rank.cast("bigint"), _LINE_BITS) + line_no
    too_large = (line_no < 0) | (line_no >= 1 << _LINE_BITS) | (file_rank >= 1 << (63 - _LINE_BITS))
    return F.when(too_large, F.raise_error(F.lit("too many files or lines to put in order")).cast("bigint")).otherwise(packed)


def packed_rank(order: str) -> Column:
    """The file rank in a column from :func:`pack_order`."""
    return F.shiftright(order, _LINE_BITS)


def packed_line(order: str) -> Column:
    """The line number in a column from :func:`pack_order`."""
    return F.col(order).bitwiseAND(F.lit((1 << _LINE_BITS) - 1))


def total_before(df: DataFrame, order_col: str, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows that come before a row by its unique ``order_col``.

    Rows are dealt out by range and summed up within each; only the ranges' totals, one row each, meet
    in one task.  The dealt rows are kept, since another run may cut the ranges elsewhere.  So is the
    result: Spark then knows its size and sends a small one to every task that joins it, where it would
    otherwise shuffle the large side too.
    """
    ranged = materialize(df.repartitionByRange(order_col).withColumn("__range", F.spark_partition_id()))

    def earlier(window) -> Column:
        return window.rowsBetween(Window.unboundedPreceding, -1)

    ranges = ranged.groupBy("__range").agg(F.sum(value).alias("__total"))
    starts = ranges.select("__range", F.sum("__total").over(earlier(Window.orderBy("__range"))).alias("__start"))
    within = F.sum(value).over(earlier(Window.partitionBy("__range").orderBy(order_col)))
    zero = F.lit(0).cast("bigint")
    return materialize(
        ranged.withColumn("__within", within).join(starts, "__range")
        .withColumn(name, F.coalesce("__start", zero) + F.coalesce("__within", zero))
        .drop("__range", "__within", "__start")
    )


def file_ranks(df: DataFrame) -> DataFrame:
    """Distinct ``source_file`` of ``df`` numbered 1, 2, ... by name (``__file_rank``)."""
    files = total_before(df.select("source_file").distinct(), "source_file", F.lit(1), "__before")
    return files.select("source_file", (F.col("__before") + 1).alias("__file_rank"))


def with_file_order(df: DataFrame, name: str = "__order", ranks: DataFrame | None = None) -> DataFrame:
    """Add ``name``: a number that sorts rows like ``(source_file, line_no)``."""
    ranked = file_ranks(df) if ranks is None else ranks
    order = pack_order(F.col("__file_rank"), F.col("line_no"))
    return df.join(ranked, "source_file").withColumn(name, order).drop("__file_rank")
