"""Device discovery jobs over one landing folder: each function takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beamtable.operators import devices as ops
from beamtable.plans.context import Telemetry


def channel_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and round range of every series in the clean telemetry."""
    return Telemetry.shared(spark, folder).inventory.select(
        *ops.SERIES_KEY, F.col("readings").cast("bigint"), "first_seq", "last_seq"
    )


def device_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """Each node's sorted channel set over all its slots, with its slots."""
    return ops.device_signatures(Telemetry.shared(spark, folder).inventory).select(
        "node_id", "signature", F.col("channels").cast("int"), "slots"
    )


def classify_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Each node's type by the ordered signature rules, with match kind and overlap."""
    t = Telemetry.shared(spark, folder)
    sigs = ops.device_signatures(t.inventory)
    return ops.classify_devices(sigs, t.tables.device_rules()).select(
        "node_id", "device_type", "description", "rule_ord", "match", "overlap"
    )


def discover_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Every node with clean readings: type, description, rule, match kind, slots, series."""
    return Telemetry.shared(spark, folder).devices


def devices_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Discovered devices grouped by type name."""
    return ops.devices_by_type(Telemetry.shared(spark, folder).devices)


def key_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Readings per node, slot and channel, with shares and the grand total."""
    return ops.key_distributions(Telemetry.shared(spark, folder).clean)


def unknown_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Observed channels missing from the quantity catalog."""
    t = Telemetry.shared(spark, folder)
    return ops.unknown_channels(t.inventory, t.tables.quantity_catalog())


def fleet_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per device type: devices, slots, series, readings and rounds."""
    t = Telemetry.shared(spark, folder)
    return ops.fleet_summary(t.clean, t.inventory, t.devices)
