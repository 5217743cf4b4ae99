"""Views kept current from the streaming clean table: statistics, devices, training cells.

Each view is partitioned by the same ``(node_id, slot)`` bucket as the clean
table.  After a batch, only the touched buckets are recomputed from their clean
rows and swapped in, which is exact because every quantity here is defined
per series or per slot (a slot's labels depend only on its own channels and
the edits).  Device types need all slots of a node, so they are rebuilt from
the small per-bucket series inventory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from beamtable.operators import annotations as ann
from beamtable.operators import devices as dev
from beamtable.operators import series
from beamtable.operators import wide
from beamtable.session import materialize
from beamtable.streaming.clean_table import CleanTableKeeper, read_live, replace_partitions

STATS_COLUMNS = ["node_id", "slot", "func", "tp", "n", "mean", "std", "max_dev", "uptime_min", "uptime_max"]
# What the views hold, for readers that come before the first reading does.
STATS_SCHEMA = (
    "node_id bigint, slot bigint, func string, tp bigint, n bigint, mean double, std double, max_dev double, "
    "uptime_min double, uptime_max double"
)
DEVICES_SCHEMA = "node_id bigint, device_type string, rule_ord int, match string, slots array<bigint>"
WIDE_SCHEMA = "node_id bigint, slot bigint, sample_seq bigint, column_pos int, column_name string, value double"


def update_stats(keeper: CleanTableKeeper, touched: DataFrame) -> None:
    """Recompute per-series statistics of the touched buckets."""
    stats = series.series_moments(keeper.clean_in(touched).drop("bucket")).select(*STATS_COLUMNS)
    replace_partitions(stats.withColumn("bucket", keeper.bucket()), keeper.path("stats"), touched)


def update_devices(keeper: CleanTableKeeper, touched: DataFrame, rules: DataFrame) -> None:
    """Refresh the series inventory of the touched buckets, then every device's type."""
    inventory = dev.channel_inventory(keeper.clean_in(touched).drop("bucket"))
    replace_partitions(inventory.withColumn("bucket", keeper.bucket()), keeper.path("inventory"), touched)
    full = read_live(keeper.spark, keeper.path("inventory")).drop("bucket")
    devices = dev.discover_devices(full, rules)
    devices.write.mode("overwrite").parquet(keeper.path("staging/devices"))
    keeper.spark.read.parquet(keeper.path("staging/devices")).write.mode("overwrite").parquet(keeper.path("devices"))


def slot_wide_cells(clean: DataFrame, edits: DataFrame) -> DataFrame:
    """Training-table cells of the slots present in ``clean`` (which must hold whole slots)."""
    inventory = materialize(dev.channel_inventory(clean))
    saved = materialize(
        ann.upsert_annotations(edits, inventory).join(
            inventory.select("node_id", "slot").distinct(), ["node_id", "slot"], "left_semi"
        )
    )
    cells = materialize(wide.pivot_cells(clean))
    uptime = materialize(wide.sample_uptime(clean))
    channels = wide.aligned_channels(inventory)
    labels = materialize(wide.named_labels(channels, saved))
    pairs = materialize(wide.pair_channels(labels))
    layouts = materialize(wide.slot_layouts(channels, saved, pairs, uptime))
    rounds = wide.fill_setpoints(materialize(wide.align_rounds(cells, uptime)), labels)
    return wide.wide_cells(rounds, layouts, pairs)


def update_wide(keeper: CleanTableKeeper, touched: DataFrame, edits: DataFrame) -> None:
    """Recompute the training-table cells of the touched buckets' slots."""
    cells = slot_wide_cells(keeper.clean_in(touched).drop("bucket"), edits)
    replace_partitions(cells.withColumn("bucket", keeper.bucket()), keeper.path("wide"), touched)


def merge_annotation_batch(current: DataFrame | None, edits: DataFrame, inventory: DataFrame) -> DataFrame:
    """Saved labels after folding a batch of edits into ``current``.

    Each edit's writes depend only on the edit and the fixed readings, so the
    batch is upserted on its own and merged key by key: the later ``last_edit``
    wins and ``ann_ord`` keeps the smallest edit id ever seen for the key.
    """
    batch = ann.upsert_annotations(edits, inventory)
    return batch if current is None else ann.merge_saved(current, batch)

