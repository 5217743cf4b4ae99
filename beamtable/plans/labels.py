"""Labelling jobs over one landing folder: each function takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beamtable.operators import annotations as ops
from beamtable.operators import wide
from beamtable.plans.context import Telemetry


def default_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Every observed series with its catalog label."""
    t = Telemetry.shared(spark, folder)
    return ops.default_annotations(t.inventory, t.tables.quantity_catalog())


def upsert_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Saved labels after applying every edit, node-wide edits propagated."""
    return Telemetry.shared(spark, folder).saved


def annotate_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean reading with its series' saved label."""
    t = Telemetry.shared(spark, folder)
    return ops.annotate_readings(t.clean, t.saved)


def resolve_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Saved label if any, else the catalog default, ordered per slot."""
    t = Telemetry.shared(spark, folder)
    return ops.resolve_annotations(t.saved, ops.default_annotations(t.inventory, t.tables.quantity_catalog()))


def propagate_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Slots written by each node-wide edit."""
    t = Telemetry.shared(spark, folder)
    return ops.propagation_report(t.tables.annotation_edits(), t.inventory)


def annotation_status(spark: SparkSession, folder: str) -> DataFrame:
    """Labelling state of every observed series in tree order."""
    t = Telemetry.shared(spark, folder)
    return ops.annotation_status(t.inventory, t.saved)


def annotation_coverage_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per device type: series unannotated, in training or excluded, and the coverage."""
    t = Telemetry.shared(spark, folder)
    return ops.coverage_by_type(ops.annotation_status(t.inventory, t.saved), t.devices)


def label_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Channels labelled differently across the slots and nodes of one device type."""
    t = Telemetry.shared(spark, folder)
    return ops.label_drift(t.saved, t.inventory, t.devices)


def match_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Labels from the best matching saved template of each node's type."""
    t = Telemetry.shared(spark, folder)
    return ops.match_templates(t.inventory, t.devices, t.tables.label_templates())


def column_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Slot layouts in which two columns would get the same name."""
    return wide.column_name_conflicts(Telemetry.shared(spark, folder).layouts())
