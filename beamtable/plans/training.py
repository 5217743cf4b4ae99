"""Training-table jobs over one landing folder: each function takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beamtable.operators import wide as ops
from beamtable.plans.context import Telemetry
from beamtable.session import materialize


def pivot_samples(spark: SparkSession, folder: str) -> DataFrame:
    """One value per slot, round and channel: the first reading in file order."""
    return Telemetry.shared(spark, folder).cells


def sample_uptime(spark: SparkSession, folder: str) -> DataFrame:
    """Mean uptime of every slot's round."""
    return Telemetry.shared(spark, folder).uptime


def pair_actual_target(spark: SparkSession, folder: str) -> DataFrame:
    """Actual/target channel pairs of every slot with their deviation column names."""
    return Telemetry.shared(spark, folder).pairs()


def name_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The column layout of every slot's training table."""
    return Telemetry.shared(spark, folder).layouts().drop("pair_ord")


def fill_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Setpoint channels carried forward over every round of their slot."""
    return Telemetry.shared(spark, folder).filled()


def deviations(spark: SparkSession, folder: str) -> DataFrame:
    """Actual minus carried-forward setpoint per pair and round."""
    return Telemetry.shared(spark, folder).deviations().select(
        "node_id", "slot", "pair_ord", "sample_seq", "dev_name", "actual", "target", "deviation"
    )


def wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-NULL cell of every slot's training table, in long form."""
    return Telemetry.shared(spark, folder).wide()


def merge_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-NULL cell of every device type's merged table, in long form."""
    t = Telemetry.shared(spark, folder)
    return ops.merged_cells(t.wide(), materialize(ops.merged_layouts(t.layouts(), t.devices)))


def current_tracking_slice(spark: SparkSession, folder: str) -> DataFrame:
    """Measured current against its setpoint on every current-board slot and round."""
    t = Telemetry.shared(spark, folder)
    return ops.current_tracking(t.cells, t.rounds, t.devices, t.inventory)


def training_features(spark: SparkSession, folder: str) -> DataFrame:
    """Training cells without channels whose saved training flag is false."""
    t = Telemetry.shared(spark, folder)
    return ops.training_features(t.wide(), t.layouts(), t.saved)


def tracking_series(spark: SparkSession, folder: str) -> DataFrame:
    """Actual, filled setpoint and deviation of every pair as three long series."""
    return ops.tracking_series(Telemetry.shared(spark, folder).deviations())


def tracking_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """How closely each pair's actual follows its setpoint."""
    return ops.tracking_error_summary(Telemetry.shared(spark, folder).deviations())


def power_attenuation(spark: SparkSession, folder: str) -> DataFrame:
    """Laser power over photodiode power per round."""
    t = Telemetry.shared(spark, folder)
    return ops.power_attenuation(t.cells, ops.backfill_pd_power(t.tables.pd_power_readings(), t.rounds))


def training_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How complete every training column is, with its range, mean and spread."""
    t = Telemetry.shared(spark, folder)
    return ops.column_profile(t.wide(), t.layouts(), t.rounds)


def pairing_review(spark: SparkSession, folder: str) -> DataFrame:
    """Setpoints that measured channels are compared with, against those their names ask for."""
    t = Telemetry.shared(spark, folder)
    return ops.pairing_review(t.labels(), t.pairs())


def trace_training_values(spark: SparkSession, folder: str) -> DataFrame:
    """The log lines that every value of the training tables was made from."""
    t = Telemetry.shared(spark, folder)
    return ops.trace_cells(t.clean, t.labels(), t.layouts(), t.pairs())


def training_column_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly the columns of each slot's training table move together, to find redundant features."""
    return ops.column_correlation(Telemetry.shared(spark, folder).table_rows())
