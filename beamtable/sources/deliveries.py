"""What the delivery log says about each file: its header, validity and format.

The header of a file is the first line exactly as delivered.  Spark's CSV reader
would apply one header to every file by position, so files are validated and
grouped by their own header before any cell is interpreted.  The delivery log
has one row per delivery, orders of magnitude smaller than the lines, so every
result here is a small per-file table that later joins back to the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The six columns a current-format file must carry, in the order they are reported when missing.
REQUIRED_COLUMNS = ["sample_seq", "node_id", "slot", "func", "tp", "val_float"]


def _header_names(header: F.Column) -> F.Column:
    return F.transform(F.split(header, ","), lambda n: F.regexp_replace(n, r"^\s+|\s+$", ""))


def header_audit(deliveries: DataFrame) -> DataFrame:
    """One row per delivered file: the required columns its header lacks, validity and format.

    When deliveries of one file disagree in header, the latest delivery decides.
    ``format`` is ``v3`` for a valid file, ``v2`` when only ``sample_seq`` is missing and
    ``uptime`` is present, ``v1`` when ``tc`` and ``val`` are present, else ``unknown``.
    """
    latest = deliveries.groupBy("source_file").agg(
        F.max_by("header", F.struct("delivered_at", "delivery_id")).alias("header"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("delivered_at").alias("first_delivered_at"),
    )
    names = _header_names(F.col("header"))
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    missing = F.filter(required, lambda c: ~F.array_contains(names, c))
    audited = latest.select(
        "source_file",
        missing.alias("missing"),
        names.alias("header_names"),
        "deliveries",
        "first_delivered_at",
    ).withColumn("valid", F.size("missing") == 0)
    fmt = (
        F.when(F.col("valid"), "v3")
        .when((F.col("missing") == F.array(F.lit("sample_seq"))) & F.array_contains("header_names", "uptime"), "v2")
        .when(F.array_contains("header_names", "tc") & F.array_contains("header_names", "val"), "v1")
        .otherwise("unknown")
    )
    return audited.withColumn("format", fmt).withColumn(
        "header_group", F.array_join(F.array_sort(F.col("header_names")), ",")
    )


def header_audit_report(deliveries: DataFrame) -> DataFrame:
    """The audit in its published shape: one row per file with missing, valid, format, deliveries."""
    return header_audit(deliveries).select(
        "source_file", "missing", "valid", "format", F.col("deliveries").cast("bigint").alias("deliveries")
    )


def is_csv_name(source_file: F.Column) -> F.Column:
    """True for a path whose suffix is ``.csv`` in any letter case."""
    return F.lower(source_file).endswith(".csv")
