"""Streaming jobs over one landing folder: each function takes ``(spark, folder)``.

Telemetry lines (or label edits) are read with Structured Streaming from the
folder's ``telemetry_lines*.parquet`` (``annotation_edits*.parquet``) files, so
new files landing there are picked up by a later run.  Every job keeps its
stream checkpoint and state tables under the session's shared folder, in a
subfolder named after the job and the landing folder; running a job again
resumes from its checkpoint.  The ``run_*`` functions accept any streaming
DataFrame and state folder, and an optional ``max_files`` per micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beamtable.plans.context import Telemetry
from beamtable.session import job_dir, path_exists
from beamtable.sources.tables import EDIT_SCHEMA, LINE_SCHEMA, TelemetryTables
from beamtable.streaming import views
from beamtable.streaming.clean_table import CleanTableKeeper, read_live

STATS_COLUMNS = views.STATS_COLUMNS


def _state_dir(spark: SparkSession, job: str, folder: str) -> str:
    return job_dir(spark, job, folder)


def line_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Telemetry lines of a landing folder as a stream of files."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(os.path.join(folder, "telemetry_lines*.parquet"))


def edit_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """Label edits of a landing folder as a stream of files."""
    reader = spark.readStream.schema(EDIT_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(os.path.join(folder, "annotation_edits*.parquet"))


def run_clean_stream(
    spark: SparkSession, lines: DataFrame, deliveries: DataFrame, state: str, after_batch=None, buckets: int = 64
) -> CleanTableKeeper:
    """Run the line stream to the end of its available input, maintaining the clean table.

    ``buckets`` sets how many ``(node_id, slot)`` buckets the state tables use; keep
    it fixed for the life of a state folder.
    """
    keeper = CleanTableKeeper(spark, state, deliveries, buckets)

    def on_batch(batch: DataFrame | None, batch_id: int) -> None:
        touched = keeper.apply(batch, batch_id)
        if touched is not None and after_batch is not None:
            after_batch(keeper, touched)

    query = (
        lines.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", os.path.join(state, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    landed = keeper.read("lines")
    last = None if landed is None else landed.agg(F.max("batch_id")).first()[0]
    if last is not None:
        # Delivery records may have arrived since.  The next batch takes this number over.
        on_batch(None, last + 1)
    return keeper


def incremental_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings maintained from the line stream; equal to the batch import once caught up."""
    t = TelemetryTables(spark, folder)
    keeper = run_clean_stream(
        spark, line_stream(spark, folder), t.log_deliveries(), _state_dir(spark, "incremental_ingest_stream", folder)
    )
    return keeper.clean()


def stream_channel_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-series statistics maintained from the line stream."""
    t = TelemetryTables(spark, folder)
    keeper = run_clean_stream(
        spark,
        line_stream(spark, folder),
        t.log_deliveries(),
        _state_dir(spark, "stream_channel_stats", folder),
        after_batch=views.update_stats,
    )
    return read_live(spark, keeper.path("stats"), views.STATS_SCHEMA).select(*STATS_COLUMNS)


def stream_device_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Device types maintained from the line stream, revised as signatures grow."""
    t = TelemetryTables(spark, folder)
    rules = t.device_rules()
    keeper = run_clean_stream(
        spark,
        line_stream(spark, folder),
        t.log_deliveries(),
        _state_dir(spark, "stream_device_discovery", folder),
        after_batch=lambda k, touched: views.update_devices(k, touched, rules),
    )
    if not path_exists(spark, keeper.path("devices")):
        return spark.createDataFrame([], views.DEVICES_SCHEMA)
    return spark.read.parquet(keeper.path("devices")).select("node_id", "device_type", "rule_ord", "match", "slots")


def stream_wide_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Training-table cells maintained from the line stream, revised by late readings."""
    t = TelemetryTables(spark, folder)
    edits = t.annotation_edits()
    keeper = run_clean_stream(
        spark,
        line_stream(spark, folder),
        t.log_deliveries(),
        _state_dir(spark, "stream_wide_cells", folder),
        after_batch=lambda k, touched: views.update_wide(k, touched, edits),
    )
    return read_live(spark, keeper.path("wide"), views.WIDE_SCHEMA).drop("bucket")


def run_annotation_stream(spark: SparkSession, edits: DataFrame, inventory: DataFrame, state: str) -> DataFrame:
    """Fold a stream of label edits into the saved table under ``state``.

    Each batch writes its own copy of the table, ``saved/batch_id=<b>``, from that of the batch
    before, so a stop at any moment loses nothing.
    """

    def saved(batch_id: int) -> str:
        return os.path.join(state, "saved", f"batch_id={batch_id}")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        current = spark.read.parquet(saved(batch_id - 1)) if batch_id else None
        views.merge_annotation_batch(current, batch, inventory).write.mode("overwrite").parquet(saved(batch_id))

    query = (
        edits.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", os.path.join(state, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    last = spark.read.parquet(os.path.join(state, "saved")).agg(F.max("batch_id")).first()[0]
    return spark.read.parquet(saved(last))


def stream_annotation_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Saved labels maintained from the edit stream; equal to the batch upsert once caught up."""
    t = Telemetry.shared(spark, folder)
    return run_annotation_stream(
        spark, edit_stream(spark, folder), t.inventory, _state_dir(spark, "stream_annotation_upserts", folder)
    )
