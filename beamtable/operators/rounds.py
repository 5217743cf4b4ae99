"""Acquisition rounds for readings that lack one, read off the uptime of their node."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Seconds of uptime handled by one task per node; any positive width gives the same result.
UPTIME_BUCKET = 600.0


def _steps(start: Column, stop: Column, uptime: Column) -> Column:
    """Rounds from ``start`` to ``uptime`` on the straight line through two points, halves up."""
    rise = stop["round"].cast("double") - start["round"].cast("double")
    return F.floor(F.try_divide((uptime - start["at"]) * rise, stop["at"] - start["at"]) + 0.5).cast("bigint")


def recover_rounds(readings: DataFrame) -> DataFrame:
    """Fill in ``sample_seq`` from uptime and tell where that succeeded in ``recovered``.

    Readings of the current format (``v3``) that have a round keep it and serve as their node's
    reference points; of equal uptimes the smallest round counts.  All other readings get the round
    on the straight line between the points before and after them, or, outside all points, on the
    line through the first and the last one.  The round is NULL without a finite uptime, without
    such a line, where it falls (or, outside the points, is flat), and where it leads below zero.

    The nearest points are found in two passes: within buckets of uptime, and from a small table
    with the outermost points of every bucket, so a busy node is spread over many tasks.
    """
    uptime = F.col("uptime")
    finite = F.coalesce(F.abs(uptime) < F.lit(float("inf")), F.lit(False))
    has_round = F.coalesce((F.col("format") == "v3") & F.col("sample_seq").isNotNull(), F.lit(False))
    points = readings.filter(has_round & finite).groupBy("node_id", "uptime").agg(F.min("sample_seq").alias("__round"))
    points = points.withColumn("__point", F.struct(uptime.alias("at"), F.col("__round").alias("round"))).drop("__round")
    placed = readings.filter(~has_round & finite).unionByName(points, allowMissingColumns=True).withColumn(
        "__bucket", F.floor(uptime / UPTIME_BUCKET)
    )

    edges = placed.groupBy("node_id", "__bucket").agg(F.min("__point").alias("__low"), F.max("__point").alias("__high"))
    node = Window.partitionBy("node_id")
    earlier = (Window.unboundedPreceding, -1)
    around = edges.select(
        "node_id", "__bucket",
        F.max("__high").over(node.orderBy("__bucket").rowsBetween(*earlier)).alias("__before"),
        F.min("__low").over(node.orderBy(F.desc("__bucket")).rowsBetween(*earlier)).alias("__after"),
        F.min("__low").over(node).alias("__first"), F.max("__high").over(node).alias("__last"),
    )
    bucket = Window.partitionBy("node_id", "__bucket")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    near = (
        placed.join(around, ["node_id", "__bucket"])
        .withColumn("__below", F.coalesce(F.max("__point").over(bucket.orderBy("uptime").rangeBetween(*so_far)), "__before"))
        .withColumn("__above", F.coalesce(F.min("__point").over(bucket.orderBy(F.desc("uptime")).rangeBetween(*so_far)), "__after"))
        .filter(F.col("__point").isNull())
    )
    below, above, first, last = (F.col(f"__{name}") for name in ("below", "above", "first", "last"))
    found = (
        F.when(below["at"] == uptime, below["round"])
        .when(
            below.isNotNull() & above.isNotNull(),
            F.when(above["round"] >= below["round"], F.try_add(below["round"], _steps(below, above, uptime))),
        )
        .when(last["round"] > first["round"], F.try_add(first["round"], _steps(first, last, uptime)))
    )
    recovered = near.withColumn("sample_seq", F.when(found >= 0, found)).select(*readings.columns)
    known = readings.filter(has_round).withColumn("recovered", F.lit(False))
    lost = readings.filter(~has_round & ~finite).withColumn("sample_seq", F.lit(None).cast("bigint")).withColumn("recovered", F.lit(False))
    return known.unionByName(lost).unionByName(recovered.withColumn("recovered", F.col("sample_seq").isNotNull()))
