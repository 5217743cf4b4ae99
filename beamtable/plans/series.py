"""Series views and statistics over one landing folder: each function takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beamtable.operators import series as ops
from beamtable.plans.context import Telemetry
from beamtable.sources.deliveries import header_audit, is_csv_name
from beamtable.sources.tables import TelemetryTables


def slot_data(spark: SparkSession, folder: str, node_id: int = 7, slot: int = 0, func: str = "") -> DataFrame:
    """Clean rows of one node and slot, optionally of one channel group."""
    return ops.slot_data(Telemetry.shared(spark, folder).clean, node_id, slot, func)


def channel_series(
    spark: SparkSession, folder: str, node_id: int = 7, slot: int = 0, func: str = "RPTCURR", tp: int = 8
) -> DataFrame:
    """Chart points of one series with its display label."""
    t = Telemetry.shared(spark, folder)
    return ops.channel_series(t.clean, t.saved, node_id, slot, func, tp)


def slot_series(spark: SparkSession, folder: str) -> DataFrame:
    """Chart points of every series, labelled by channel code."""
    return ops.slot_series(Telemetry.shared(spark, folder).clean)


def first_valid_file(t: Telemetry) -> str | None:
    """Name of the first valid CSV file in name order (a one-row lookup on the delivery log)."""
    row = (
        header_audit(t.deliveries)
        .filter(F.col("valid") & is_csv_name(F.col("source_file")))
        .agg(F.min("source_file").alias("f"))
        .first()
    )
    return row["f"] if row else None


def preview_rows(spark: SparkSession, folder: str, source_file: str | None = None, n: int = 100) -> DataFrame:
    """The first ``n`` clean lines of a file sorted by round."""
    t = Telemetry.shared(spark, folder)
    name = source_file if source_file is not None else first_valid_file(t)
    return ops.preview_rows(t.clean, name or "", n)


def channel_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, spread, largest deviation, count and uptime span of every series."""
    t = Telemetry.shared(spark, folder)
    return ops.channel_stats(t.clean, t.saved)


def channel_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Sample variance beside the standard deviation of every series."""
    return ops.channel_variance(Telemetry.shared(spark, folder).clean)


def sample_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of absent rounds inside every series' span."""
    return ops.sample_gaps(Telemetry.shared(spark, folder).clean)


def pivot_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Training-table cells fed by several readings."""
    return ops.pivot_collisions(Telemetry.shared(spark, folder).clean)


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that arrive in a later file than later rounds of their slot."""
    return ops.late_rows(Telemetry.shared(spark, folder).clean)


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes and series holding at least 1% of all readings."""
    return ops.heavy_keys(Telemetry.shared(spark, folder).clean)


def approx_ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Exact row count and estimated distinct devices, series and rounds."""
    return ops.approx_ingest_summary(Telemetry.shared(spark, folder).clean)


def channel_drift_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """How the daily mean of every series moves over a soak run, to spot ageing sensors."""
    return ops.daily_drift(TelemetryTables(spark, folder).soak_readings())
