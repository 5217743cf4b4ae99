"""End-to-end jobs that write tables: ingest, discovery, labelling, exports and merges.

Each ``run_*`` function takes an explicit output folder.  The ``(spark, folder)``
entry points write every run into a new version under the session's shared
checkpoint folder, one subfolder per job and landing folder, publish it when all
its tables are complete, and return the rows the job reports.  A rerun, a stop or
a run on another landing folder therefore never touches tables someone reads.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beamtable.operators import annotations as ann
from beamtable.operators import devices as dev
from beamtable.operators import ingest
from beamtable.operators import legacy
from beamtable.operators import quality
from beamtable.operators import rounds
from beamtable.operators import wide
from beamtable.plans.context import Telemetry
from beamtable.session import materialize, new_version, publish, published, stage
from beamtable.sinks import csv_tables
from beamtable.sources.deliveries import header_audit
from beamtable.streaming.clean_table import bucket_part

# Storage buckets of a stored clean readings table; copies of a reading share (node, slot) and so a bucket.
CLEAN_BUCKETS = 64


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def as_version(spark: SparkSession, job: str, folder: str, run: Callable[[str], DataFrame]) -> DataFrame:
    """Let ``run`` write into a new version of the job's tables, then publish it."""
    out = new_version(spark, job, folder)
    result = run(out)
    publish(spark, out)
    return result


def run_ingest(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Validate headers, quarantine refused lines, write clean readings and the import summary."""
    t = Telemetry.shared(spark, folder)
    write_table(quality.quarantined_lines(t.lines, t.deliveries), os.path.join(out, "quarantined_lines"))
    clean = t.write_clean(os.path.join(out, "clean_readings"))
    write_table(quality.ingest_summary(t.lines, t.deliveries, clean), os.path.join(out, "ingest_summary"))
    return clean


def ingest_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings of a landing folder, written with the quarantine and summary tables."""
    return as_version(spark, "ingest_log_files", folder, lambda out: run_ingest(spark, folder, out))


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of files whose header failed validation, written next to the clean readings."""

    def run(out: str) -> DataFrame:
        run_ingest(spark, folder, out)
        return spark.read.parquet(os.path.join(out, "quarantined_lines"))

    return as_version(spark, "ingest_log_files", folder, run)


def run_discover_devices(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Ingest, classify every device, and write the devices and devices-by-type tables."""
    clean = run_ingest(spark, folder, os.path.join(out, "ingest"))
    t = Telemetry.shared(spark, folder)
    devices = dev.discover_devices(dev.channel_inventory(clean), t.tables.device_rules())
    written = write_table(devices, os.path.join(out, "devices"))
    write_table(dev.devices_by_type(written), os.path.join(out, "devices_by_type"))
    return written


def discover_devices_job(spark: SparkSession, folder: str) -> DataFrame:
    """Devices table of a landing folder, written with its type groups."""
    return as_version(spark, "discover_devices_job", folder, lambda out: run_discover_devices(spark, folder, out))


def run_label_channels(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Ingest, apply all label edits, fill catalog defaults; write saved and resolved labels."""
    clean = run_ingest(spark, folder, os.path.join(out, "ingest"))
    t = Telemetry.shared(spark, folder)
    inventory = dev.channel_inventory(clean)
    saved = write_table(ann.upsert_annotations(t.tables.annotation_edits(), inventory), os.path.join(out, "saved_annotations"))
    defaults = ann.default_annotations(inventory, t.tables.quantity_catalog())
    return write_table(ann.resolve_annotations(saved, defaults), os.path.join(out, "resolved_annotations"))


def label_channels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved label of every series, written with the saved labels."""
    return as_version(spark, "label_channels_job", folder, lambda out: run_label_channels(spark, folder, out))


def chosen_devices(t: Telemetry, device_types: Sequence[str]) -> DataFrame:
    if t.clean.isEmpty():
        raise ValueError("no clean readings to export")
    chosen = t.devices
    if device_types:
        chosen = chosen.filter(F.col("device_type").isin(list(device_types)))
        if chosen.isEmpty():
            raise ValueError(f"no device of the chosen types {list(device_types)}")
    return chosen.select("node_id", "device_type")


class SlotTables(NamedTuple):
    """Training tables ready to be written: what they are called, their headers and their lines."""

    manifest: DataFrame  # one row per table, with its header and the place of the photodiode column
    lines: DataFrame  # table_name, sample_seq, line


MANIFEST_COLUMNS = ["table_name", "device_type", "node_id", "slot", "rows", "columns"]


def slot_tables(t: Telemetry, device_types: Sequence[str] = (), saved: DataFrame | None = None) -> SlotTables:
    """One training table per slot of the chosen device types, labelled by ``saved`` or the applied edits."""
    chosen = chosen_devices(t, device_types)
    layouts = t.layouts(saved)
    clashing = wide.column_name_conflicts(layouts).select("node_id", "slot").distinct()
    names = materialize(
        layouts.groupBy("node_id", "slot")
        .agg(F.max(F.when(F.col("kind") == "reserved", F.col("pos"))).cast("int").alias("reserved_pos"))
        .join(clashing, ["node_id", "slot"], "left_anti")
        .join(chosen, "node_id")
        .withColumn(
            "table_name",
            F.concat(
                F.col("device_type"), F.lit("_node"), F.col("node_id").cast("string"), F.lit("_slot"),
                F.col("slot").cast("string"),
            ),
        )
    )
    table_layout = layouts.join(names, ["node_id", "slot"]).select("table_name", "pos", "column_name")
    headers = materialize(csv_tables.header_lines(table_layout, ["table_name"]))
    counts = t.rounds.groupBy("node_id", "slot").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    manifest = materialize(
        names.join(counts, ["node_id", "slot"]).join(headers, "table_name").select(
            "table_name", "device_type", "node_id", "slot", "rows", F.col("width").cast("int").alias("columns"), "header",
            "reserved_pos",
        )
    )
    # Each training row becomes a line where it is; nothing is shuffled for that.
    cells = F.transform("row", lambda c: F.struct(c["column_pos"].alias("pos"), c["value"].alias("value")))
    rows = t.table_rows(saved).join(manifest.select("node_id", "slot", "table_name", "columns"), ["node_id", "slot"])
    line = csv_tables.data_line([F.col("sample_seq"), F.col("node_id")], "cells", "columns")
    lines = rows.withColumn("cells", cells).select("table_name", "sample_seq", line.alias("line"))
    return SlotTables(manifest, lines)


def write_slot_tables(tables: SlotTables, out: str) -> None:
    """Write the tables into ``out`` in place of those of the same names."""
    headers = tables.manifest.select("table_name", "header", F.col("columns").alias("width"))
    csv_tables.write_tables(tables.lines, headers, out, "sample_seq")


def run_export_slot_tables(
    t: Telemetry, out: str, device_types: Sequence[str] = (), saved: DataFrame | None = None
) -> DataFrame:
    """Write one CSV training table per slot of the chosen device types; return the manifest.

    The manifest also holds each table's header, which ``run_backfill_pd_power`` and
    ``run_refresh_slot_tables`` need to change the tables later.
    """
    tables = slot_tables(t, device_types, saved)
    write_slot_tables(tables, out)
    return tables.manifest


def export_slot_tables(spark: SparkSession, folder: str, device_types: Sequence[str] = ()) -> DataFrame:
    """CSV training table per slot of the chosen device types (all by default); the manifest."""
    t = Telemetry.shared(spark, folder)
    written = as_version(spark, "export_slot_tables", folder, lambda out: _export_slots(t, out, device_types))
    return written.select(*MANIFEST_COLUMNS)


def _export_slots(t: Telemetry, out: str, device_types: Sequence[str] = ()) -> DataFrame:
    manifest = run_export_slot_tables(t, os.path.join(out, "tables"), device_types)
    return write_table(manifest, os.path.join(out, "manifest"))


def compare_slot_tables(written: DataFrame, manifest: DataFrame, wide_cells: DataFrame) -> DataFrame:
    """Cells read from exported slot tables beside the training cells they were made from."""
    keys = ["node_id", "slot", "sample_seq", "column_pos"]
    tables = manifest.select("table_name", "node_id", "slot")
    read = written.join(tables, "table_name").select(
        "node_id", "slot", "sample_seq", F.col("pos").cast("int").alias("column_pos"),
        F.col("column_name").alias("written_name"), "value",
    )
    made = wide_cells.filter(~F.isnan("value")).select(*keys, "column_name", F.col("value").alias("expected"))
    near = F.abs(F.col("value") - F.col("expected")) <= F.greatest(F.abs("value"), F.abs("expected")) * 1e-9
    equal = (F.col("value") == F.col("expected")) | near
    both = read.join(made, keys, "full").join(tables, ["node_id", "slot"], "left")
    return both.select(
        "table_name", *keys, F.coalesce("written_name", "column_name").alias("column_name"), "value", "expected",
        F.coalesce(equal & (F.col("written_name") == F.col("column_name")), F.lit(False)).alias("matches"),
    )


def slot_table_readback(spark: SparkSession, folder: str) -> DataFrame:
    """Export every slot table, read the files back and compare each cell with the training tables."""
    manifest = export_slot_tables(spark, folder)
    tables = os.path.join(published(spark, "export_slot_tables", folder), "tables")
    width = manifest.agg(F.max("columns")).first()[0]
    return compare_slot_tables(
        csv_tables.read_cells(spark, tables, width), manifest, Telemetry.shared(spark, folder).wide()
    )


def run_export_merged_tables(t: Telemetry, out: str, device_types: Sequence[str] = ()) -> DataFrame:
    """Write one merged CSV table per chosen device type; return the manifest."""
    chosen = chosen_devices(t, device_types)
    merged_layout = materialize(wide.merged_layouts(t.layouts(), chosen))
    table_layout = merged_layout.select(
        F.col("device_type").alias("table_name"), F.col("merged_pos").alias("pos"), "column_name"
    ).unionByName(
        merged_layout.select(F.col("device_type").alias("table_name")).distinct().select(
            "table_name", F.lit(1).alias("pos"), F.lit("sample_seq").alias("column_name")
        )
    )
    headers = materialize(csv_tables.header_lines(table_layout, ["table_name"]))
    slots = merged_layout.select("device_type", "node_id", "slot").distinct()
    rows = t.rounds.join(slots, ["node_id", "slot"]).select(
        F.col("device_type").alias("table_name"), "sample_seq"
    ).distinct()
    cells = wide.merged_cells(t.wide(), merged_layout).select(
        F.col("device_type").alias("table_name"), "sample_seq", F.col("merged_pos").alias("pos"), "value"
    )
    lines = csv_tables.render_rows(
        cells, rows, ["table_name", "sample_seq"], headers.select("table_name", "width"), ["table_name"],
        [F.col("sample_seq")],
    )
    csv_tables.write_tables(lines, headers, out, "sample_seq")
    counts = rows.groupBy("table_name").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    return headers.join(counts, "table_name").select(
        "table_name",
        F.col("table_name").alias("device_type"),
        "rows",
        F.col("width").cast("int").alias("columns"),
    )


def export_merged_tables(spark: SparkSession, folder: str, device_types: Sequence[str] = ()) -> DataFrame:
    """Merged CSV training table per chosen device type (all by default); the manifest."""
    t = Telemetry.shared(spark, folder)

    def run(out: str) -> DataFrame:
        manifest = run_export_merged_tables(t, os.path.join(out, "tables"), device_types)
        return write_table(manifest, os.path.join(out, "manifest"))

    return as_version(spark, "export_merged_tables", folder, run)


def template_annotations(t: Telemetry) -> DataFrame:
    """Saved labels plus, for series without one, labels from the best matching template.

    Template records rank after every saved record of their slot, by ``(func, tp)``.
    """
    matched = ann.match_templates(t.inventory, t.devices, t.tables.label_templates())
    fresh = matched.join(t.saved.select(*dev.SERIES_KEY), dev.SERIES_KEY, "left_anti")
    offset = t.saved.agg(F.coalesce(F.max("ann_ord"), F.lit(0)).alias("offset")).first()["offset"]
    order = Window.partitionBy("node_id", "slot").orderBy("func", "tp")
    ranked = fresh.withColumn("rank", F.row_number().over(order))
    from_templates = ranked.select(
        *dev.SERIES_KEY,
        "name",
        "unit",
        "role",
        "include_in_training",
        (F.lit(offset) + F.col("rank")).cast("bigint").alias("ann_ord"),
        F.lit(None).cast("bigint").alias("last_edit"),
    )
    return t.saved.unionByName(from_templates)


def template_labelled_export(spark: SparkSession, folder: str) -> DataFrame:
    """Label unlabelled series from matching templates, save them, export every slot table."""
    t = Telemetry.shared(spark, folder)

    def run(out: str) -> DataFrame:
        combined = write_table(template_annotations(t), os.path.join(out, "saved_annotations"))
        manifest = run_export_slot_tables(t, os.path.join(out, "tables"), (), saved=combined)
        return write_table(manifest.select(*MANIFEST_COLUMNS), os.path.join(out, "manifest"))

    return as_version(spark, "template_labelled_export", folder, run)


def legacy_to_training(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings over current and legacy files together, written as one table."""
    t = Telemetry.shared(spark, folder)
    rows = legacy.legacy_to_training(t.lines, t.deliveries, t.tables.legacy_code_map())
    return as_version(
        spark, "legacy_to_training", folder, lambda out: write_table(rows, os.path.join(out, "clean_readings"))
    )


def recover_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Clean readings of all formats with a round wherever their node's uptime implies one, written as one table."""
    rows = rounds.recover_rounds(legacy_to_training(spark, folder)).select(
        "source_file", "line_no", "format", "sample_seq", "recovered", "node_id", "slot", "func", "tp", "val_float", "uptime"
    )
    return as_version(spark, "recover_rounds", folder, lambda out: write_table(rows, os.path.join(out, "clean_readings")))


def with_bucket(readings: DataFrame, buckets: int = CLEAN_BUCKETS) -> DataFrame:
    """Storage bucket of a reading by its (node, slot): copies of a reading share a bucket."""
    return readings.withColumn("bucket", F.pmod(F.xxhash64("node_id", "slot"), F.lit(buckets)).cast("int"))


def merge_readings(spark: SparkSession, table: str, batch: DataFrame, staging: str) -> None:
    """Upsert clean ``batch`` rows into the bucketed clean table at ``table``.

    Only the buckets the batch touches are read and rewritten: their stored rows
    and the batch rows are deduplicated together (the first copy in file order
    wins, so an earlier batch line replaces a stored copy), staged, and swapped in
    with a dynamic partition overwrite.  Merging the same batch twice changes
    nothing.
    """
    keyed = materialize(with_bucket(batch))
    touched = materialize(keyed.select("bucket").distinct())
    stored = spark.read.schema(keyed.schema).parquet(table).join(touched, "bucket", "left_semi")
    place = ["bucket", "part"]
    both = stored.unionByName(keyed).withColumn("part", bucket_part())
    merged = ingest.deduplicate(both, extra=place, dealt_by=place).drop("part")
    merged.write.mode("overwrite").partitionBy("bucket").parquet(staging)
    (
        spark.read.schema(keyed.schema).parquet(staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(table)
    )


def run_merge_new_deliveries(spark: SparkSession, folder: str, out: str, cutoff: str | None = None) -> DataFrame:
    """Store the clean readings of files first delivered before ``cutoff``, then merge the rest.

    The default cutoff is the median delivery instant.  Each side is cleaned with
    its own files' rules (hex recovery is per file), and the merge removes copies
    across the two.
    """
    t = Telemetry.shared(spark, folder)
    firsts = header_audit(t.deliveries).select("source_file", "first_delivered_at")
    if cutoff is None:
        cut = t.deliveries.agg(F.percentile(F.col("delivered_at").cast("double"), 0.5).alias("c")).first()["c"]
        older = F.col("first_delivered_at").cast("double") < F.lit(cut)
    else:
        older = F.col("first_delivered_at") < F.lit(cutoff).cast("timestamp")
    old_files = materialize(firsts.filter(older).select("source_file"))
    new_files = materialize(firsts.filter(~older).select("source_file"))

    def clean_of(files: DataFrame) -> DataFrame:
        return ingest.clean_readings(
            t.lines.join(files, "source_file", "left_semi"), t.deliveries.join(files, "source_file", "left_semi")
        )

    table = os.path.join(out, "clean_readings")
    older_rows = with_bucket(clean_of(old_files))
    older_rows.repartition("bucket", bucket_part()).write.mode("overwrite").partitionBy("bucket").parquet(table)
    merge_readings(spark, table, clean_of(new_files), os.path.join(out, "staging"))
    return spark.read.schema(older_rows.schema).parquet(table).select(*ingest.READING_COLUMNS)


def merge_new_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Clean table after merging files delivered after the median delivery into the earlier ones."""
    return as_version(
        spark, "merge_new_deliveries", folder, lambda out: run_merge_new_deliveries(spark, folder, out)
    )


def run_backfill_pd_power(t: Telemetry, tables: str, exported: DataFrame) -> DataFrame:
    """Fill the reserved photodiode column of the slot tables in ``tables``; return the back-fill rows.

    ``exported`` is the manifest that their export returned.  The written lines are changed in this
    one column and nowhere else, so rounds and values that arrived since the export stay out.  A round
    whose winning report has no value becomes ``NaN`` again; rounds without any report keep what they
    have.  Only part files with such rounds are written anew.
    """
    reports = wide.latest_pd_power(t.tables.pd_power_readings())
    places = exported.where("reserved_pos is not null").select("table_name", "node_id", "slot", "header", "reserved_pos")
    power = reports.join(places, ["node_id", "slot"]).select("table_name", "sample_seq", "PD_PWR_mW", F.lit(True).alias("reported"))
    lines = csv_tables.data_lines(t.spark, tables, places).withColumn(
        "sample_seq", F.substring_index("line", ",", 1).cast("bigint")
    )
    both = lines.join(power, ["table_name", "sample_seq"], "left").join(places.select("table_name", "reserved_pos"), "table_name")
    fields, place = F.split("line", ","), F.col("reserved_pos")
    number = csv_tables.number_field(F.col("PD_PWR_mW"))
    filled = F.array_join(F.transform(fields, lambda field, i: F.when(i + 1 == place, number).otherwise(field)), ",")
    changed = both.withColumn("new", F.when(F.col("reported"), filled).otherwise(F.col("line")))
    chunks = changed.where(F.col("new") != F.col("line")).select("table_name", "chunk").distinct()
    changed = changed.join(chunks, ["table_name", "chunk"], "left_semi").select(
        "table_name", "chunk", "sample_seq", F.col("new").alias("line")
    )
    csv_tables.write_chunks(stage(changed), places, tables, ["sample_seq"])
    return wide.backfill_pd_power(t.tables.pd_power_readings(), t.rounds)


def backfill_pd_power(spark: SparkSession, folder: str) -> DataFrame:
    """Photodiode power of every training row, filled into the slot tables exported last.

    The tables are the latest that ``export_slot_tables`` published for this landing folder; they
    are exported first if there are none.
    """
    t = Telemetry.shared(spark, folder)
    if published(spark, "export_slot_tables", folder) is None:
        export_slot_tables(spark, folder)
    out = published(spark, "export_slot_tables", folder)
    exported = spark.read.parquet(os.path.join(out, "manifest"))
    return run_backfill_pd_power(t, os.path.join(out, "tables"), exported)


def run_extract_templates(t: Telemetry, out: str) -> DataFrame:
    """Write one JSON template document per device type and return the template rows.

    A document holds the template name, the device type and, per slot, the
    measurements keyed by ``func:tp`` with their name, unit, role and training
    flag.  Documents are partitioned by template name; rewriting replaces them.
    """
    rows = materialize(ann.extract_templates(t.devices, t.saved))
    measurement = F.struct("name", "unit", "role", "include_in_training")
    per_slot = rows.groupBy("template_name", "device_type", "slot").agg(
        F.map_from_entries(F.collect_list(F.struct("measurement", measurement))).alias("measurements")
    )
    documents = per_slot.groupBy("template_name", "device_type").agg(
        F.array_sort(
            F.collect_list(F.struct("slot", "measurements")),
            lambda a, b: F.when(a["slot"] < b["slot"], -1).when(a["slot"] > b["slot"], 1).otherwise(0),
        ).alias("slots")
    )
    (
        documents.select("template_name", F.to_json(F.struct("template_name", "device_type", "slots")).alias("value"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("template_name")
        .text(out)
    )
    return rows


def extract_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Template rows of every rule-typed device type, written as one JSON document per type."""
    t = Telemetry.shared(spark, folder)
    return as_version(spark, "extract_templates", folder, lambda out: run_extract_templates(t, out))


TEMPLATE_DOCUMENT_SCHEMA = (
    "template_name string, device_type string, slots array<struct<slot: bigint, measurements: "
    "map<string, struct<name: string, unit: string, role: string, include_in_training: boolean>>>>"
)


def read_template_documents(spark: SparkSession, path: str) -> DataFrame:
    """Template documents written by ``run_extract_templates`` as template rows.

    The rows have the columns of the ``label_templates`` table (one per template,
    slot and channel) and the saved training flag, so saved templates can be
    matched to new devices.
    """
    docs = spark.read.schema(TEMPLATE_DOCUMENT_SCHEMA).json(path)
    slots = docs.select("template_name", "device_type", F.explode("slots").alias("s"))
    entries = slots.select(
        "template_name", "device_type", F.col("s.slot").alias("slot"), F.explode("s.measurements").alias("m", "r")
    )
    return entries.select(
        "template_name",
        "device_type",
        "slot",
        F.regexp_extract("m", "(?s)^(.*):[^:]*$", 1).alias("func"),  # a channel group may hold colons itself
        F.substring_index("m", ":", -1).try_cast("bigint").alias("tp"),
        F.col("r.name").alias("name"),
        F.col("r.unit").alias("unit"),
        F.col("r.role").alias("role"),
        F.col("r.include_in_training").alias("include_in_training"),
    )


def reload_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Save every device type's labelling as a template document and load the documents back."""

    def run(out: str) -> DataFrame:
        run_extract_templates(Telemetry.shared(spark, folder), out)
        return read_template_documents(spark, out)

    return as_version(spark, "reload_templates", folder, run)
