"""Channel labels: catalog defaults, user edits, their resolution and coverage.

A label (annotation) belongs to a series ``(node_id, slot, func, tp)`` and holds
a name, unit, role (``actual``, ``target`` or ``other``) and a training flag.
Edits are rows with an increasing ``edit_id``; the last write wins and the
first write fixes the label's position (``ann_ord``).  All tables here grow
with the number of series and edits, never with the number of readings; the
only contact with readings is the series inventory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beamtable.functions.parse import trim_unicode
from beamtable.operators.devices import SERIES_KEY, channel_code
from beamtable.operators.ordering import number_rows

LABEL_FIELDS = ["name", "unit", "role", "include_in_training"]


def catalog_positions(catalog: DataFrame) -> DataFrame:
    """The catalog with ``cat_ord`` 1, 2, ... by group then type code (``RPTCURR`` before ``RPTTEMP``)."""
    return catalog.withColumn("cat_ord", F.row_number().over(Window.orderBy("func", "tp")).cast("int"))


def default_annotations(series: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every observed series with its catalog label; unknown channels get '', '', 'other'."""
    cat = catalog_positions(catalog).select(
        "func",
        "tp",
        F.col("name").alias("cat_name"),
        F.col("unit").alias("cat_unit"),
        F.col("role").alias("cat_role"),
        "cat_ord",
    )
    joined = series.select(*SERIES_KEY).distinct().join(cat, ["func", "tp"], "left")
    known = F.col("cat_ord").isNotNull()
    return joined.select(
        *SERIES_KEY,
        F.when(known, F.col("cat_name")).otherwise(F.lit("")).alias("name"),
        F.when(known, F.col("cat_unit")).otherwise(F.lit("")).alias("unit"),
        F.when(known, F.col("cat_role")).otherwise(F.lit("other")).alias("role"),
        F.lit(True).alias("include_in_training"),
        known.alias("known"),
        F.col("cat_ord").cast("int").alias("cat_ord"),
    )


def edit_writes(edits: DataFrame, series: DataFrame) -> DataFrame:
    """Every record written by an edit: its own key, plus for node-wide edits every
    other slot of the same node whose readings have that channel."""
    cleaned = edits.select(
        "edit_id",
        "node_id",
        "slot",
        "func",
        "tp",
        "scope",
        trim_unicode("name").alias("name"),
        trim_unicode("unit").alias("unit"),
        "role",
        "include_in_training",
    )
    own = cleaned.drop("scope")
    slots = series.select("node_id", "func", "tp", F.col("slot").alias("target_slot")).distinct()
    spread = (
        cleaned.filter(F.col("scope") == "node")
        .join(slots, ["node_id", "func", "tp"])
        .select("edit_id", "node_id", F.col("target_slot").alias("slot"), "func", "tp", *LABEL_FIELDS)
    )
    return own.unionByName(spread).dropDuplicates(["edit_id", *SERIES_KEY])


def upsert_annotations(edits: DataFrame, series: DataFrame) -> DataFrame:
    """Saved records after applying all edits in ``edit_id`` order.

    One row per key written at least once, holding its last write; ``ann_ord`` is the
    first ``edit_id`` that wrote the key and ``last_edit`` the last one.
    """
    writes = edit_writes(edits, series)
    saved = writes.groupBy(*SERIES_KEY).agg(
        F.max_by(F.struct(*LABEL_FIELDS), "edit_id").alias("rec"),
        F.min("edit_id").alias("ann_ord"),
        F.max("edit_id").alias("last_edit"),
    )
    return saved.select(
        *SERIES_KEY,
        *[F.col(f"rec.{f}").alias(f) for f in LABEL_FIELDS],
        F.col("ann_ord").cast("bigint"),
        F.col("last_edit").cast("bigint"),
    )


def merge_saved(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Combine two saved tables key by key: the later ``last_edit`` wins, ``ann_ord`` is the minimum."""
    both = current.unionByName(incoming)
    merged = both.groupBy(*SERIES_KEY).agg(
        F.max_by(F.struct(*LABEL_FIELDS), "last_edit").alias("rec"),
        F.min("ann_ord").alias("ann_ord"),
        F.max("last_edit").alias("last_edit"),
    )
    return merged.select(
        *SERIES_KEY, *[F.col(f"rec.{f}").alias(f) for f in LABEL_FIELDS], "ann_ord", "last_edit"
    )


def annotate_readings(readings: DataFrame, saved: DataFrame) -> DataFrame:
    """Each reading with the saved label of its series, NULL fields when unlabelled."""
    return readings.join(saved.select(*SERIES_KEY, *LABEL_FIELDS), SERIES_KEY, "left").select(
        "source_file", "line_no", *SERIES_KEY, "sample_seq", "val_float", *LABEL_FIELDS
    )


def resolve_annotations(saved: DataFrame, defaults: DataFrame) -> DataFrame:
    """Saved record if any, else the catalog default, with one position order per slot.

    The choice is per record.  ``ann_ord`` numbers each slot's keys: saved ones by
    their first edit, then defaults by catalog position, then unknown channels by
    ``(func, tp)``.
    """
    saved_part = saved.select(
        *SERIES_KEY,
        *LABEL_FIELDS,
        F.lit("saved").alias("source"),
        F.lit(0).alias("rank_group"),
        F.col("ann_ord").alias("rank_key"),
    )
    default_part = defaults.join(saved.select(*SERIES_KEY), SERIES_KEY, "left_anti").select(
        *SERIES_KEY,
        *LABEL_FIELDS,
        F.lit("default").alias("source"),
        F.when(F.col("known"), 1).otherwise(2).alias("rank_group"),
        F.col("cat_ord").cast("bigint").alias("rank_key"),
    )
    both = saved_part.unionByName(default_part)
    order = Window.partitionBy("node_id", "slot").orderBy("rank_group", "rank_key", "func", "tp")
    return both.select(
        *SERIES_KEY, *LABEL_FIELDS, "source", F.row_number().over(order).cast("bigint").alias("ann_ord")
    )


def propagation_report(edits: DataFrame, series: DataFrame) -> DataFrame:
    """For each node-wide edit, the sorted slots of its node it wrote and how many."""
    node_edits = edits.filter(F.col("scope") == "node").select("edit_id", "node_id", "slot", "func", "tp")
    slots = series.select("node_id", "func", "tp", F.col("slot").alias("other_slot")).distinct()
    reached = node_edits.join(slots, ["node_id", "func", "tp"], "left").groupBy(
        "edit_id", "node_id", "func", "tp", "slot"
    ).agg(F.collect_set("other_slot").alias("others"))
    out = reached.select(
        "edit_id",
        "node_id",
        "func",
        "tp",
        F.array_sort(F.array_distinct(F.array_union(F.array("slot"), "others"))).alias("slots"),
    )
    return out.withColumn("written", F.size("slots").cast("bigint"))


def annotation_status(series: DataFrame, saved: DataFrame) -> DataFrame:
    """Labelling state of every observed series, numbered in (node, slot, func, tp) order."""
    joined = series.select(*SERIES_KEY).distinct().join(
        saved.select(*SERIES_KEY, "include_in_training", "name"), SERIES_KEY, "left"
    )
    status = (
        F.when(F.col("include_in_training").isNull(), "unannotated")
        .when(F.col("include_in_training"), "training")
        .otherwise("excluded")
    )
    labelled = joined.select(*SERIES_KEY, status.alias("status"), "name")
    numbered = number_rows(
        labelled,
        [],
        [F.col(c) for c in SERIES_KEY],
        F.col("node_id"),
        "pos",
    )
    return numbered.select("pos", *SERIES_KEY, "status", "name")


def coverage_by_type(status: DataFrame, devices: DataFrame) -> DataFrame:
    """Per device type: series and how many are unannotated, in training or excluded."""
    joined = status.join(devices.select("node_id", "device_type"), "node_id")
    counts = joined.groupBy("device_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("series"),
        F.count_if(F.col("status") == "unannotated").cast("bigint").alias("unannotated"),
        F.count_if(F.col("status") == "training").cast("bigint").alias("training"),
        F.count_if(F.col("status") == "excluded").cast("bigint").alias("excluded"),
    )
    return counts.withColumn("coverage", (F.col("training") + F.col("excluded")) / F.col("series"))


def label_drift(saved: DataFrame, series: DataFrame, devices: DataFrame) -> DataFrame:
    """Channels of one device type saved with two or more different (name, unit, role)."""
    observed = saved.join(series.select(*SERIES_KEY).distinct(), SERIES_KEY, "left_semi")
    typed = observed.join(devices.select("node_id", "device_type"), "node_id")
    grouped = typed.groupBy("device_type", "func", "tp").agg(
        F.count_distinct("name", "unit", "role").cast("bigint").alias("variants"),
        F.array_sort(F.collect_set("name")).alias("names"),
        F.count(F.lit(1)).cast("bigint").alias("series"),
    )
    return grouped.filter(F.col("variants") >= 2)


def extract_templates(devices: DataFrame, saved: DataFrame) -> DataFrame:
    """Saved labels of rule-typed devices per (type, slot, channel); lowest node wins a conflict."""
    typed = saved.join(devices.filter(F.col("rule_ord").isNotNull()).select("node_id", "device_type"), "node_id")
    best = typed.groupBy("device_type", "slot", "func", "tp").agg(
        F.min_by(F.struct(*LABEL_FIELDS), "node_id").alias("rec"),
        F.min("node_id").alias("source_node"),
    )
    return best.select(
        F.col("device_type").alias("template_name"),
        "device_type",
        "slot",
        "func",
        "tp",
        channel_code(F.col("func"), F.col("tp")).alias("measurement"),
        *[F.col(f"rec.{f}").alias(f) for f in LABEL_FIELDS],
        F.col("source_node").cast("bigint"),
    )


def match_templates(series: DataFrame, devices: DataFrame, templates: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Labels from the best matching template of each node's device type.

    A node's set is its distinct ``(slot, func, tp)``; a template's set its rows'.
    The score is the Jaccard index of the two sets; the best template per node wins
    if it scores at least ``threshold`` (ties by smallest name).  Shared elements are
    counted through an equi-join, so a node is only compared with templates of its
    own type that share something.
    """
    node_set = series.select("node_id", "slot", "func", "tp").distinct().join(
        devices.select("node_id", "device_type"), "node_id"
    )
    node_size = node_set.groupBy("node_id").agg(F.count(F.lit(1)).alias("node_size"))
    tmpl = templates.select("template_name", "device_type", "slot", "func", "tp", "name", "unit", "role").distinct()
    tmpl_size = tmpl.select("template_name", "slot", "func", "tp").distinct().groupBy("template_name").agg(
        F.count(F.lit(1)).alias("tmpl_size")
    )
    shared = (
        node_set.join(tmpl.select("template_name", "device_type", "slot", "func", "tp"), ["device_type", "slot", "func", "tp"])
        .select("node_id", "template_name", "slot", "func", "tp")
        .distinct()
        .groupBy("node_id", "template_name")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    scored = (
        shared.join(node_size, "node_id")
        .join(tmpl_size, "template_name")
        .withColumn("score", F.col("shared") / (F.col("node_size") + F.col("tmpl_size") - F.col("shared")))
    )
    best = scored.groupBy("node_id").agg(F.max("score").alias("top_score"))
    winners = (
        scored.join(best.select("node_id", F.col("top_score").alias("score")), ["node_id", "score"])
        .groupBy("node_id", "score")
        .agg(F.min("template_name").alias("template_name"))
        .filter(F.col("score") >= threshold)
    )
    labelled = node_set.join(winners, "node_id").join(
        tmpl.drop("device_type"), ["template_name", "slot", "func", "tp"]
    )
    return labelled.select(
        *SERIES_KEY,
        "template_name",
        F.col("score").cast("double"),
        "name",
        "unit",
        "role",
        F.lit(True).alias("include_in_training"),
    )
