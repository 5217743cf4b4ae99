"""One landing folder and the derived tables every job builds on.

``Telemetry`` wires the operators together: clean readings, the series
inventory, saved labels, devices and the long-form training cells.  Each
property is built once per instance, so a job that needs several of them gets
one logical plan in which Spark can reuse shared exchanges.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from beamtable.operators import annotations as ann
from beamtable.operators import devices as dev
from beamtable.operators import ingest
from beamtable.operators import wide
from beamtable.session import input_fingerprint, materialize
from beamtable.sources.tables import TelemetryTables


_SHARED: dict[tuple, "Telemetry"] = {}


class Telemetry:
    """Derived tables of one landing folder (lazy DataFrames, nothing is computed here)."""

    @classmethod
    def shared(cls, spark: SparkSession, folder: str) -> "Telemetry":
        """The session's instance for ``folder``, reused while the landed files are unchanged.

        Jobs in one session then read the clean readings, cells and labels they
        share from the tables materialized by the first job, the way downstream
        jobs read a written clean table instead of re-importing raw lines.
        """
        names = ["telemetry_lines", "log_deliveries", "annotation_edits", "device_rules"]
        key = (
            spark.sparkContext.applicationId,
            os.path.abspath(folder),
            input_fingerprint(spark, [os.path.join(folder, f"{n}.parquet") for n in names]),
        )
        if key not in _SHARED:
            for old in _SHARED.values():
                old.release()
            _SHARED.clear()
            _SHARED[key] = cls(spark, folder)
        return _SHARED[key]

    def release(self) -> None:
        """Drop the persisted tables of this folder from executor memory and disk."""
        frames = [v for v in self.__dict__.values() if isinstance(v, DataFrame)] + list(self._built.values())
        for frame in frames:
            if frame.is_cached:
                frame.unpersist()

    def __init__(self, spark: SparkSession, folder: str, tables: TelemetryTables | None = None):
        """``tables`` stands in for those of ``folder``, for instance for only some of its files."""
        self.spark = spark
        self.tables = tables or TelemetryTables(spark, folder)
        self._built: dict[tuple[str, int], DataFrame] = {}
        self._label_sets: list[DataFrame | None] = []
        self._clean_path: str | None = None

    @cached_property
    def lines(self) -> DataFrame:
        return self.tables.telemetry_lines()

    @cached_property
    def deliveries(self) -> DataFrame:
        return self.tables.log_deliveries()

    @cached_property
    def clean(self) -> DataFrame:
        return materialize(ingest.clean_readings(self.lines, self.deliveries))

    def write_clean(self, path: str) -> DataFrame:
        """Write the clean readings to ``path``.

        If nothing has derived them yet, this is the only time they are written: the tables derived
        later read ``path`` as well.
        """
        if path == self._clean_path:
            return self.clean
        if "clean" in self.__dict__:
            self.clean.write.mode("overwrite").parquet(path)
            return self.spark.read.parquet(path)
        ingest.clean_readings(self.lines, self.deliveries).write.mode("overwrite").parquet(path)
        self._clean_path = path
        self.clean = self.spark.read.parquet(path)
        return self.clean

    @cached_property
    def inventory(self) -> DataFrame:
        return materialize(dev.channel_inventory(self.clean))

    @cached_property
    def devices(self) -> DataFrame:
        return materialize(dev.discover_devices(self.inventory, self.tables.device_rules()))

    @cached_property
    def saved(self) -> DataFrame:
        return materialize(ann.upsert_annotations(self.tables.annotation_edits(), self.inventory))

    @cached_property
    def cells(self) -> DataFrame:
        return materialize(wide.pivot_cells(self.clean))

    @cached_property
    def rounds(self) -> DataFrame:
        # A round exists in a slot exactly when some reading of the slot has it, which is
        # the key set of the per-round uptime aggregate; no second aggregation is needed.
        return self.uptime.select("node_id", "slot", "sample_seq")

    @cached_property
    def uptime(self) -> DataFrame:
        return materialize(wide.sample_uptime(self.clean))

    @cached_property
    def channels(self) -> DataFrame:
        return wide.aligned_channels(self.inventory)

    def _labelled(self, name: str, saved: DataFrame | None, build) -> DataFrame:
        """Build once per label set: the saved labels, or an alternative set passed in."""
        key = (name, id(saved))
        if key not in self._built:
            self._label_sets.append(saved)  # kept alive, so that its id stays its own
            self._built[key] = materialize(build(self.saved if saved is None else saved))
        return self._built[key]

    def labels(self, saved: DataFrame | None = None) -> DataFrame:
        return self._labelled("labels", saved, lambda s: wide.named_labels(self.channels, s))

    def pairs(self, saved: DataFrame | None = None) -> DataFrame:
        return self._labelled("pairs", saved, lambda s: wide.pair_channels(self.labels(saved)))

    def layouts(self, saved: DataFrame | None = None) -> DataFrame:
        return self._labelled(
            "layouts", saved, lambda s: wide.slot_layouts(self.channels, s, self.pairs(saved), self.uptime)
        )

    @cached_property
    def aligned(self) -> DataFrame:
        return materialize(wide.align_rounds(self.cells, self.uptime))

    def filled_rounds(self, saved: DataFrame | None = None) -> DataFrame:
        """One row per slot and round, with all its cells and the setpoints in force."""
        return self._labelled("rounds", saved, lambda s: wide.fill_setpoints(self.aligned, self.labels(saved)))

    def filled(self, saved: DataFrame | None = None) -> DataFrame:
        return wide.fill_targets(self.filled_rounds(saved))

    def deviations(self, saved: DataFrame | None = None) -> DataFrame:
        return wide.deviations(self.filled_rounds(saved), self.pairs(saved))

    def table_rows(self, saved: DataFrame | None = None) -> DataFrame:
        return wide.table_rows(self.filled_rounds(saved), self.layouts(saved), self.pairs(saved))

    def wide(self, saved: DataFrame | None = None) -> DataFrame:
        return self._labelled(
            "wide", saved, lambda s: wide.wide_cells(self.filled_rounds(saved), self.layouts(saved), self.pairs(saved))
        )
