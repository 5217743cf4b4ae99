"""Loading the landed telemetry tables from one folder of Parquet files.

A folder holds ``telemetry_lines`` (one row per CSV line as read, all cells
text), ``log_deliveries`` (one row per delivery of a file), ``annotation_edits``,
``pd_power_readings`` and four small reference tables.  Each loader names its
columns explicitly, so Parquet column pruning applies from the first operator.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Text columns of a telemetry line, in the order files of every generation use them.
LINE_TEXT_COLUMNS = [
    "sample_seq",
    "node_id",
    "slot",
    "func",
    "tp",
    "tp_name",
    "opcode",
    "val_float",
    "val_hex",
    "uptime",
    "tc",
    "val",
]


# Schema of landed telemetry lines: provenance plus every cell as text.
LINE_SCHEMA = "source_file string, line_no bigint, " + ", ".join(f"{c} string" for c in LINE_TEXT_COLUMNS)
# Schema of landed label edits.
EDIT_SCHEMA = (
    "edit_id bigint, edited_at timestamp, node_id bigint, slot bigint, func string, tp bigint, name string, "
    "unit string, role string, include_in_training boolean, scope string"
)


class TelemetryTables:
    """Lazy accessors for the tables of one landing folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.folder, f"{name}.parquet"))

    def telemetry_lines(self) -> DataFrame:
        return self._read("telemetry_lines").select("source_file", "line_no", *LINE_TEXT_COLUMNS)

    def log_deliveries(self) -> DataFrame:
        return self._read("log_deliveries").select(
            "delivery_id", "source_file", "station_id", "header", "delivered_at"
        )

    def annotation_edits(self) -> DataFrame:
        return self._read("annotation_edits").select(
            "edit_id",
            "edited_at",
            "node_id",
            "slot",
            "func",
            "tp",
            "name",
            "unit",
            "role",
            "include_in_training",
            "scope",
        )

    def pd_power_readings(self) -> DataFrame:
        return self._read("pd_power_readings").select(
            "node_id", "slot", "sample_seq", "pd_power_mw", "reported_at"
        )

    def soak_readings(self) -> DataFrame:
        return self._read("soak_readings").select(
            "node_id", "slot", "func", "tp", "sample_seq", "val_float", "recorded_at"
        )

    def quantity_catalog(self) -> DataFrame:
        return self._read("quantity_catalog").select("func", "tp", "name", "unit", "role", "description")

    def device_rules(self) -> DataFrame:
        return self._read("device_rules").select("rule_ord", "device_type", "description", "func", "tp")

    def legacy_code_map(self) -> DataFrame:
        return self._read("legacy_code_map").select("tc", "func", "tp")

    def label_templates(self) -> DataFrame:
        return self._read("label_templates").select(
            "template_name", "device_type", "slot", "func", "tp", "name", "unit", "role"
        )


class EarlierTables(TelemetryTables):
    """The tables of a landing folder without some files and some label edits, as before these arrived."""

    def __init__(self, tables: TelemetryTables, new_files: DataFrame, new_edits: DataFrame):
        """``new_files`` lists ``source_file`` and ``new_edits`` lists ``edit_id``."""
        super().__init__(tables.spark, tables.folder)
        self.new_files, self.new_edits = new_files, new_edits

    def telemetry_lines(self) -> DataFrame:
        return super().telemetry_lines().join(self.new_files, "source_file", "left_anti")

    def log_deliveries(self) -> DataFrame:
        return super().log_deliveries().join(self.new_files, "source_file", "left_anti")

    def annotation_edits(self) -> DataFrame:
        return super().annotation_edits().join(self.new_edits, "edit_id", "left_anti")
