"""Series inventory and device discovery from clean readings.

Everything about devices is derived from the series inventory: one row per
``(node_id, slot, func, tp)``.  The inventory is a map-side-combined
aggregation of the readings, so its size follows the number of series, not the
number of readings, and all device-level work (signatures, rule matching,
grouping) runs on that small table.

Rule matching is an equi-join of each node's channels with the rule channels on
``(func, tp)``; shared channels are counted per ``(node, rule)``.  No node is
paired with a rule it shares nothing with, so there is no cross product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES_KEY = ["node_id", "slot", "func", "tp"]


def channel_code(func: F.Column, tp: F.Column) -> F.Column:
    """Channel written ``func:tp`` with tp in decimal, e.g. ``RPTCURR:8``."""
    return F.concat(func, F.lit(":"), tp.cast("string"))


def channel_inventory(readings: DataFrame) -> DataFrame:
    """Row count and sample range of every series, rows without a sample included."""
    return readings.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("sample_seq").alias("first_seq"),
        F.max("sample_seq").alias("last_seq"),
    )


def device_signatures(inventory: DataFrame) -> DataFrame:
    """Per node: sorted distinct channels over all slots, their number, and sorted slots."""
    grouped = inventory.groupBy("node_id").agg(
        F.array_sort(F.collect_set(F.struct("func", "tp"))).alias("channel_set"),
        F.array_sort(F.collect_set("slot")).alias("slots"),
        F.count(F.lit(1)).alias("series"),
    )
    return grouped.select(
        "node_id",
        F.transform("channel_set", lambda c: channel_code(c["func"], c["tp"])).alias("signature"),
        F.size("channel_set").alias("channels"),
        "slots",
        "channel_set",
        F.col("series").cast("bigint").alias("series"),
    )


def rule_table(rules: DataFrame) -> DataFrame:
    """One row per rule: its type name, description and channel count."""
    return rules.groupBy("rule_ord").agg(
        F.first("device_type").alias("device_type"),
        F.first("description").alias("rule_description"),
        F.count_distinct("func", "tp").alias("rule_size"),
    )


def classify_devices(signatures: DataFrame, rules: DataFrame) -> DataFrame:
    """Type every node by the ordered signature rules.

    An exact rule (same channel set) wins, smallest ``rule_ord`` first; otherwise the
    rule sharing the most channels if it shares at least two, smallest ``rule_ord`` on
    ties; otherwise the node is ``Unknown_Device_n<node_id>`` (``Empty_Device`` for an
    empty signature).  ``overlap`` is the largest shared count over all rules.
    """
    node_channels = signatures.select("node_id", "channels", F.explode("channel_set").alias("c")).select(
        "node_id", "channels", F.col("c.func").alias("func"), F.col("c.tp").alias("tp")
    )
    rule_channels = rules.select("rule_ord", "func", "tp").distinct()
    shared = (
        node_channels.join(rule_channels, ["func", "tp"])
        .groupBy("node_id", "channels", "rule_ord")
        .agg(F.count(F.lit(1)).alias("shared"))
        .join(rule_table(rules), "rule_ord")
    )
    is_exact = (F.col("shared") == F.col("rule_size")) & (F.col("shared") == F.col("channels"))
    best = shared.groupBy("node_id").agg(
        F.max(F.struct(is_exact.alias("exact"), F.col("shared"), (-F.col("rule_ord")).alias("neg_ord"))).alias(
            "best"
        ),
        F.max("shared").alias("overlap"),
    )
    chosen = best.select(
        "node_id",
        "overlap",
        F.when(F.col("best.exact"), "exact").when(F.col("best.shared") >= 2, "overlap").alias("match"),
        (-F.col("best.neg_ord")).alias("best_rule"),
    )
    rules_by_ord = rule_table(rules).withColumnRenamed("rule_ord", "best_rule")
    with_rule = (
        signatures.join(chosen, "node_id", "left")
        .join(rules_by_ord, "best_rule", "left")
        .withColumn("match", F.coalesce(F.col("match"), F.lit("none")))
    )
    matched = F.col("match") != "none"
    unknown_type = F.when(F.col("channels") == 0, F.lit("Empty_Device")).otherwise(
        F.concat(F.lit("Unknown_Device_n"), F.col("node_id").cast("string"))
    )
    unknown_description = F.when(F.col("channels") == 0, F.lit("device without measurement channels")).otherwise(
        F.concat(F.lit("unknown device, signature: "), F.array_join("signature", ", "))
    )
    return with_rule.select(
        "node_id",
        F.when(matched, F.col("device_type")).otherwise(unknown_type).alias("device_type"),
        F.when(matched, F.col("rule_description")).otherwise(unknown_description).alias("description"),
        F.when(matched, F.col("best_rule")).cast("int").alias("rule_ord"),
        "match",
        F.coalesce(F.col("overlap"), F.lit(0)).cast("int").alias("overlap"),
        "slots",
        "series",
        "signature",
    )


def discover_devices(inventory: DataFrame, rules: DataFrame) -> DataFrame:
    """Every node with clean readings: type, description, rule, match kind, slots and series count."""
    return classify_devices(device_signatures(inventory), rules).select(
        "node_id", "device_type", "description", "rule_ord", "match", "slots", "series"
    )


def devices_by_type(devices: DataFrame) -> DataFrame:
    """Devices grouped by type name: sorted node ids, device count and (node, slot) count."""
    return devices.groupBy("device_type").agg(
        F.array_sort(F.collect_list("node_id")).alias("nodes"),
        F.count(F.lit(1)).cast("bigint").alias("devices"),
        F.sum(F.size("slots")).cast("bigint").alias("slots_total"),
    )


def key_distributions(readings: DataFrame) -> DataFrame:
    """Readings per node, per slot and per channel, with their share of all readings.

    One grouping-sets aggregation reads the readings once; the grand total row is
    dimension ``all`` with a NULL value.
    """
    keyed = readings.select(
        F.col("node_id").cast("string").alias("node_key"),
        F.col("slot").cast("string").alias("slot_key"),
        channel_code(F.col("func"), F.col("tp")).alias("channel_key"),
    )
    counted = keyed.groupingSets(
        [["node_key"], ["slot_key"], ["channel_key"], []], "node_key", "slot_key", "channel_key"
    ).agg(F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("readings"))
    dimension = (
        F.when(F.col("gid") == 3, "node_id")
        .when(F.col("gid") == 5, "slot")
        .when(F.col("gid") == 6, "channel")
        .otherwise("all")
    )
    value = F.coalesce("node_key", "slot_key", "channel_key")
    out = counted.select(
        dimension.alias("dimension"),
        F.when(F.col("gid") != 7, value).alias("value"),
        F.col("readings").cast("bigint").alias("readings"),
    )
    total = readings.agg(F.count(F.lit(1)).alias("total"))  # one row
    return out.crossJoin(F.broadcast(total)).withColumn("share", F.try_divide("readings", "total")).drop("total")


def unknown_channels(inventory: DataFrame, catalog: DataFrame) -> DataFrame:
    """Observed channels the quantity catalog lacks, with reporting nodes and readings."""
    known = catalog.select("func", "tp").distinct()
    return (
        inventory.join(known, ["func", "tp"], "left_anti")
        .groupBy("func", "tp")
        .agg(
            F.count_distinct("node_id").cast("bigint").alias("nodes"),
            F.sum("readings").cast("bigint").alias("readings"),
        )
    )


def fleet_summary(readings: DataFrame, inventory: DataFrame, devices: DataFrame) -> DataFrame:
    """Per device type: devices, slots, series, readings and distinct sample rounds."""
    node_type = devices.select("node_id", "device_type")
    sizes = inventory.join(node_type, "node_id").groupBy("device_type").agg(
        F.count_distinct("node_id").cast("bigint").alias("devices"),
        F.count_distinct("node_id", "slot").cast("bigint").alias("slots"),
        F.count(F.lit(1)).cast("bigint").alias("series"),
        F.sum("readings").cast("bigint").alias("readings"),
    )
    rounds = (
        readings.filter(F.col("sample_seq").isNotNull())
        .select("node_id", "sample_seq")
        .distinct()
        .join(node_type, "node_id")
        .groupBy("device_type")
        .agg(F.count_distinct("sample_seq").cast("bigint").alias("samples"))
    )
    return sizes.join(rounds, "device_type", "left").select(
        "device_type",
        "devices",
        "slots",
        "series",
        "readings",
        F.coalesce(F.col("samples"), F.lit(0)).cast("bigint").alias("samples"),
    )
