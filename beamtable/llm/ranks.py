"""Places of keys in a global order, without gathering the keys in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beamtable.llm.checkpoints import checkpoint


def rank_keys(keys: DataFrame, *order: str) -> DataFrame:
    """Number the rows of a narrow table 0, 1, ... in ascending order of the columns ``order``, NULLs last.

    Rows are dealt out by range and numbered within each range; the counts of the ranges, one row
    each, give every range its first number.  Adds ``place``.  Rows that tie in every column of
    ``order`` are numbered in any order.
    """
    by = [F.col(c).asc_nulls_last() for c in order]
    ranged = checkpoint(keys.repartitionByRange(*by).withColumn("__range", F.spark_partition_id()))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
        .select("__range", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__first"))
    )
    within = Window.partitionBy("__range").orderBy(*by)
    return (
        ranged.withColumn("__row", F.row_number().over(within))
        .join(F.broadcast(offsets), "__range")  # one row per task of the range shuffle
        .withColumn("place", (F.col("__first") + F.col("__row") - 1).cast("bigint"))
        .drop("__range", "__row", "__first")
    )
