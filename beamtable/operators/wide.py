"""Training tables: readings aligned by acquisition round, named, filled and paired.

A slot's training table has one row per acquisition round (``sample_seq``) seen
in the slot and one column per channel, followed by deviation columns, the
reserved photodiode column and the mean uptime.  Its column layout depends on
the slot's channels and labels, so every slot may differ.  Rather than
launching work per slot, all slots are processed at once in long form:

* ``pivot_cells``: one value per (slot, round, channel), the first reading in
  file order, by one aggregation;
* ``slot_layouts``: the column list of every slot, built from the small series
  inventory and saved labels (never from readings);
* ``pair_channels``: a greedy pairing of actual and target labels per slot,
  folded with a higher-order function over the slot's few labels;
* ``align_rounds``: one row per slot and round that holds all its channels as a map;
* ``fill_setpoints``: setpoints carried forward over rounds, in buckets so a
  long slot is split across tasks;
* ``deviations``, ``wide_cells`` and ``trace_cells``: read from these rows, which are
  joined only with the slots' small layouts.

Consumers that need a physical wide table (CSV export) pivot the long cells on
column position, which is the same for all slots that share a layout length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beamtable.operators.devices import SERIES_KEY
from beamtable.operators.ordering import forward_fill, with_file_order
from beamtable.session import materialize

SLOT_KEY = ["node_id", "slot"]
CELL_KEY = ["node_id", "slot", "sample_seq", "func", "tp"]
# Rounds per forward-fill bucket; any positive width gives the same result.
ROUND_BUCKET = 4096
# Reserved, always-empty photodiode power column of a training table.
RESERVED_COLUMN = "PD_PWR_mW"
TIME_COLUMN = "uptime_avg"


def pivot_cells(readings: DataFrame) -> DataFrame:
    """One cell per (node, slot, round, channel): the value of its first reading by file order.

    Rows without a round are left out.  Conflicting re-reads of a cell keep the
    first copy; later copies never overwrite it.
    """
    rows = with_file_order(readings.filter(F.col("sample_seq").isNotNull()))
    # Cells seldom repeat, so adding up before the shuffle would only fill memory.  All cells of a round
    # meet in one task: whoever lines them up later finds them together.
    placed = rows.select(*CELL_KEY, "val_float", "__order").repartition(*SLOT_KEY, "sample_seq")
    return placed.groupBy(*CELL_KEY).agg(F.min_by("val_float", "__order").alias("value"))


def sample_uptime(readings: DataFrame) -> DataFrame:
    """Mean uptime of every (slot, round) over all its readings, repeated cells included."""
    return (
        readings.filter(F.col("sample_seq").isNotNull())
        .groupBy("node_id", "slot", "sample_seq")
        .agg(F.avg("uptime").alias("uptime_avg"))
    )


def aligned_channels(inventory: DataFrame) -> DataFrame:
    """Channels of each slot that have at least one reading with a round."""
    return inventory.filter(F.col("first_seq").isNotNull()).select(*SERIES_KEY)


def named_labels(channels: DataFrame, saved: DataFrame) -> DataFrame:
    """Saved labels with a non-empty name on channels the slot actually reports."""
    labels = saved.filter(F.length(F.col("name")) > 0).select(
        *SERIES_KEY, "name", "unit", "role", "include_in_training", "ann_ord"
    )
    return channels.join(labels, SERIES_KEY)


def _dev_name(name: Column, unit: Column) -> Column:
    base = F.when(F.instr(name, "ACTUAL") > 0, F.replace(name, F.lit("ACTUAL"), F.lit("DEV"))).otherwise(
        F.concat(name, F.lit("_DEV"))
    )
    return F.when(F.coalesce(unit, F.lit("")) != "", F.concat(base, F.lit("_"), unit)).otherwise(base)


def pair_channels(labels: DataFrame, name_match_only: bool = False) -> DataFrame:
    """Pair actual and target channels of each slot greedily, in label order.

    Actuals are visited by ``ann_ord``.  Each takes the first untaken target whose
    name is its own with ``ACTUAL`` replaced by ``TARGET``; failing that (or when
    its name lacks ``ACTUAL``) the first untaken target, unless ``name_match_only``.
    Each target is taken once; units are ignored.  The fold runs over the slot's
    label array (a few dozen entries at most), not over readings.
    """
    rec = F.struct("ann_ord", "func", "tp", "name", "unit", "role")
    per_slot = labels.groupBy(*SLOT_KEY).agg(F.array_sort(F.collect_list(rec)).alias("recs"))
    actuals = F.filter("recs", lambda r: r["role"] == "actual")
    pair_type = "array<struct<a:struct<ann_ord:bigint,func:string,tp:bigint,name:string,unit:string,role:string>," \
        "t:struct<ann_ord:bigint,func:string,tp:bigint,name:string,unit:string,role:string>>>"
    init = F.struct(
        F.array().cast("array<bigint>").alias("taken"),
        F.array().cast(pair_type).alias("pairs"),
    )

    def step(acc: Column, a: Column) -> Column:
        free = F.filter("recs", lambda t: (t["role"] == "target") & ~F.array_contains(acc["taken"], t["ann_ord"]))
        wanted = F.replace(a["name"], F.lit("ACTUAL"), F.lit("TARGET"))
        by_name = F.filter(free, lambda t: (F.instr(a["name"], "ACTUAL") > 0) & (t["name"] == wanted))
        fallback = F.lit(None) if name_match_only else F.try_element_at(free, F.lit(1))
        pick = F.coalesce(F.try_element_at(by_name, F.lit(1)), fallback)
        return F.when(pick.isNull(), acc).otherwise(
            F.struct(
                F.array_append(acc["taken"], pick["ann_ord"]).alias("taken"),
                F.array_append(acc["pairs"], F.struct(a.alias("a"), pick.alias("t"))).alias("pairs"),
            )
        )

    folded = per_slot.select(*SLOT_KEY, F.aggregate(actuals, init, step)["pairs"].alias("pairs"))
    exploded = folded.select(*SLOT_KEY, F.posexplode("pairs").alias("i", "p"))
    return exploded.select(
        *SLOT_KEY,
        (F.col("i") + 1).cast("int").alias("pair_ord"),
        F.col("p.a.func").alias("actual_func"),
        F.col("p.a.tp").alias("actual_tp"),
        F.col("p.t.func").alias("target_func"),
        F.col("p.t.tp").alias("target_tp"),
        _dev_name(F.col("p.a.name"), F.col("p.a.unit")).alias("dev_name"),
    )


def channel_column_name(name: Column, unit: Column, func: Column, tp: Column) -> Column:
    """``name_unit`` (or ``name``) for a labelled channel, ``func_tp`` otherwise."""
    labelled = F.when(F.coalesce(unit, F.lit("")) == "", name).otherwise(F.concat(name, F.lit("_"), unit))
    return F.when(F.length(F.coalesce(name, F.lit(""))) > 0, labelled).otherwise(
        F.concat(func, F.lit("_"), tp.cast("string"))
    )


def slot_layouts(channels: DataFrame, saved: DataFrame, pairs: DataFrame, uptime: DataFrame) -> DataFrame:
    """The column layout of every slot's training table.

    ``pos`` 1 and 2 are the keys ``sample_seq`` and ``node_id``; then the slot's
    channels by ``(func, tp)``; then deviations by ``pair_ord``; then the reserved
    ``PD_PWR_mW`` unless a channel already has that name; then ``uptime_avg`` when
    the slot has any uptime.  ``pair_ord`` is kept for joining deviation cells.
    """
    labels = saved.select(*SERIES_KEY, "name", "unit", "role")
    chan = channels.join(labels, SERIES_KEY, "left")
    named = F.length(F.coalesce(F.col("name"), F.lit(""))) > 0
    by_channel = Window.partitionBy(*SLOT_KEY).orderBy("func", "tp")
    chan_cols = chan.select(
        *SLOT_KEY,
        (F.row_number().over(by_channel) + 2).cast("int").alias("pos"),
        channel_column_name(F.col("name"), F.col("unit"), F.col("func"), F.col("tp")).alias("column_name"),
        F.lit("channel").alias("kind"),
        "func",
        "tp",
        F.when(named, F.col("role")).alias("role"),
        F.lit(None).cast("int").alias("pair_ord"),
    )
    per_slot = chan_cols.groupBy(*SLOT_KEY).agg(
        F.max("pos").alias("last_channel"),
        F.max((F.col("column_name") == RESERVED_COLUMN).cast("int")).alias("has_reserved_name"),
    )
    pair_counts = pairs.groupBy(*SLOT_KEY).agg(F.max("pair_ord").alias("n_pairs"))
    timed = (
        uptime.filter(F.col("uptime_avg").isNotNull()).select(*SLOT_KEY).distinct().withColumn("has_time", F.lit(1))
    )
    slots = (
        per_slot.join(pair_counts, SLOT_KEY, "left")
        .join(timed, SLOT_KEY, "left")
        .select(
            *SLOT_KEY,
            "last_channel",
            F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"),
            (F.col("has_reserved_name") == 0).alias("add_reserved"),
            F.col("has_time").isNotNull().alias("add_time"),
        )
    )
    null_str = F.lit(None).cast("string")
    null_long = F.lit(None).cast("bigint")
    keys = slots.select(
        *SLOT_KEY,
        F.explode(
            F.array(
                F.struct(F.lit(1).alias("pos"), F.lit("sample_seq").alias("column_name")),
                F.struct(F.lit(2).alias("pos"), F.lit("node_id").alias("column_name")),
            )
        ).alias("k"),
    ).select(
        *SLOT_KEY,
        F.col("k.pos").cast("int").alias("pos"),
        F.col("k.column_name").alias("column_name"),
        F.lit("key").alias("kind"),
        null_str.alias("func"),
        null_long.alias("tp"),
        null_str.alias("role"),
        F.lit(None).cast("int").alias("pair_ord"),
    )
    devs = pairs.join(slots, SLOT_KEY).select(
        *SLOT_KEY,
        (F.col("last_channel") + F.col("pair_ord")).cast("int").alias("pos"),
        F.col("dev_name").alias("column_name"),
        F.lit("deviation").alias("kind"),
        null_str.alias("func"),
        null_long.alias("tp"),
        null_str.alias("role"),
        "pair_ord",
    )
    reserved = slots.filter("add_reserved").select(
        *SLOT_KEY,
        (F.col("last_channel") + F.col("n_pairs") + 1).cast("int").alias("pos"),
        F.lit(RESERVED_COLUMN).alias("column_name"),
        F.lit("reserved").alias("kind"),
        null_str.alias("func"),
        null_long.alias("tp"),
        null_str.alias("role"),
        F.lit(None).cast("int").alias("pair_ord"),
    )
    time_col = slots.filter("add_time").select(
        *SLOT_KEY,
        (F.col("last_channel") + F.col("n_pairs") + F.col("add_reserved").cast("int") + 1).cast("int").alias("pos"),
        F.lit(TIME_COLUMN).alias("column_name"),
        F.lit("time").alias("kind"),
        null_str.alias("func"),
        null_long.alias("tp"),
        null_str.alias("role"),
        F.lit(None).cast("int").alias("pair_ord"),
    )
    return keys.unionByName(chan_cols).unionByName(devs).unionByName(reserved).unionByName(time_col)


def column_name_conflicts(layouts: DataFrame) -> DataFrame:
    """Names that clash within a slot's layout after lower-casing, fixed columns included."""
    keyed = layouts.withColumn("name_key", F.lower("column_name"))
    grouped = keyed.groupBy(*SLOT_KEY, "name_key").agg(
        F.array_sort(F.collect_list("column_name")).alias("names"),
        F.count(F.lit(1)).cast("bigint").alias("clashes"),
    )
    return grouped.filter(F.col("clashes") >= 2)


def align_rounds(cells: DataFrame, uptime: DataFrame) -> DataFrame:
    """One row per slot and round: ``cells`` maps each channel to its value, beside ``uptime_avg``.

    The values may be of any type; :func:`trace_cells` aligns whole readings this way.
    """
    entry = F.struct(F.struct("func", "tp").alias("channel"), "value").alias("cell")
    parts = cells.select(*SLOT_KEY, "sample_seq", entry).unionByName(uptime, allowMissingColumns=True)
    return parts.groupBy(*SLOT_KEY, "sample_seq").agg(
        F.map_from_entries(F.collect_list("cell")).alias("cells"), F.max("uptime_avg").alias("uptime_avg")
    )


def fill_setpoints(aligned: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``setpoints``: each named target channel of the slot with its latest value at or before the round.

    A channel without a value so far maps to NULL; slots without target channels have a NULL map.
    Rounds are handled in buckets, so a long slot is split across tasks: a small table carries the
    last setpoints of the buckets before, and one window fills all channels of a bucket at once.
    """
    targets = labels.filter(F.col("role") == "target").groupBy(*SLOT_KEY).agg(
        F.array_sort(F.collect_set(F.struct("func", "tp"))).alias("targets")
    )
    most = targets.agg(F.max(F.size("targets"))).first()[0] or 0
    value_type = aligned.schema["cells"].dataType.valueType.simpleString()
    if most == 0:
        return aligned.withColumn("setpoints", F.lit(None).cast(f"map<struct<func:string,tp:bigint>,{value_type}>"))
    bucketed = aligned.withColumn("__bucket", F.floor(F.col("sample_seq") / ROUND_BUCKET))

    def reading(i: int) -> Column:
        return F.col("cells")[F.get("targets", F.lit(i))]

    lasts = bucketed.join(targets, SLOT_KEY).groupBy(*SLOT_KEY, "__bucket").agg(
        F.first("targets").alias("targets"),
        *[F.max_by(reading(i), F.when(reading(i).isNotNull(), F.col("sample_seq"))).alias(f"__last_{i}") for i in range(most)],
    )
    earlier = Window.partitionBy(*SLOT_KEY).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select(
        *SLOT_KEY, "__bucket", "targets",
        *[F.last(f"__last_{i}", ignorenulls=True).over(earlier).alias(f"__carry_{i}") for i in range(most)],
    )
    upto = Window.partitionBy(*SLOT_KEY, "__bucket").orderBy("sample_seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    latest = [F.coalesce(F.last(reading(i), ignorenulls=True).over(upto), F.col(f"__carry_{i}")) for i in range(most)]
    filled = bucketed.join(carried, [*SLOT_KEY, "__bucket"], "left").withColumn("__latest", F.array(*latest))
    return filled.select(
        *aligned.columns,
        F.map_from_arrays("targets", F.slice("__latest", F.lit(1), F.size("targets"))).alias("setpoints"),
    )


def fill_targets(rounds: DataFrame) -> DataFrame:
    """Every named target channel of a slot at every round of the slot, carried forward.

    ``rounds`` comes from :func:`fill_setpoints`.  ``value`` is the round's own cell (or NULL);
    ``filled`` the latest value at or before the round, NULL before the first one.
    """
    long = rounds.select(*SLOT_KEY, "sample_seq", "cells", F.explode("setpoints").alias("channel", "filled"))
    return long.select(
        *SLOT_KEY, "channel.func", "channel.tp", "sample_seq", F.col("cells")[F.col("channel")].alias("value"), "filled"
    )


def _channel(prefix: str) -> Column:
    return F.struct(F.col(f"{prefix}_func").alias("func"), F.col(f"{prefix}_tp").alias("tp"))


def deviations(rounds: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per pair and round of its slot: actual cell, filled target and their difference."""
    found = (
        rounds.join(pairs, SLOT_KEY)
        .withColumn("actual", F.col("cells")[_channel("actual")])
        .withColumn("target", F.col("setpoints")[_channel("target")])
    )
    return found.select(
        *SLOT_KEY, "pair_ord", "sample_seq", "dev_name", "actual", "target",
        (F.col("actual") - F.col("target")).alias("deviation"),
        "actual_func", "actual_tp", "target_func", "target_tp",
    )


def _table_columns(layouts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per slot, the columns of its training table with the channels they are made from, by position.

    Slots whose layout has a name clash are left out.
    """
    clashing = column_name_conflicts(layouts).select(*SLOT_KEY).distinct()
    sources = pairs.select(*SLOT_KEY, "pair_ord", _channel("actual").alias("actual"), _channel("target").alias("target"))
    columns = layouts.join(clashing, SLOT_KEY, "left_anti").filter(F.col("kind").isin("channel", "deviation", "time"))
    column = F.struct(
        F.col("pos").cast("int").alias("column_pos"), "column_name", "kind",
        (F.coalesce("role", F.lit("")) == "target").alias("carried"),
        F.struct("func", "tp").alias("channel"), "actual", "target",
    )
    return materialize(
        columns.join(sources, [*SLOT_KEY, "pair_ord"], "left").groupBy(*SLOT_KEY).agg(
            F.array_sort(F.collect_list(column)).alias("columns")
        )
    )


def _channel_cell(column: Column) -> Column:
    return F.when(column["carried"], F.col("setpoints")[column["channel"]]).otherwise(F.col("cells")[column["channel"]])


def table_rows(rounds: DataFrame, layouts: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per slot and round of the training tables, with its non-NULL cells in ``row``, by position.

    Channel columns hold the round's own cell, or the carried-forward value for target channels;
    deviation columns the deviation; ``uptime_avg`` the mean uptime.  Slots whose layout has a name
    clash are left out.
    """

    def cell(c: Column) -> Column:
        deviation = F.col("cells")[c["actual"]] - F.col("setpoints")[c["target"]]
        value = (
            F.when(c["kind"] == "channel", _channel_cell(c)).when(c["kind"] == "deviation", deviation)
            .otherwise(F.col("uptime_avg"))
        )
        return F.struct(c["column_pos"].alias("column_pos"), c["column_name"].alias("column_name"), value.alias("value"))

    row = F.filter(F.transform("columns", cell), lambda c: c["value"].isNotNull())
    return rounds.join(_table_columns(layouts, pairs), SLOT_KEY).select(*SLOT_KEY, "sample_seq", row.alias("row"))


def wide_cells(rounds: DataFrame, layouts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every non-NULL cell of every slot's training table, in long form; see :func:`table_rows`."""
    return table_rows(rounds, layouts, pairs).select(*SLOT_KEY, "sample_seq", F.inline("row"))


def trace_cells(readings: DataFrame, labels: DataFrame, layouts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The log line behind every channel cell of the training tables, and both lines behind every deviation.

    ``part`` is ``value`` for a channel cell, ``actual`` or ``target`` for a deviation.  ``read_seq``
    is the round in which the reading was taken and ``age`` how many rounds ago that was, which
    tells how stale a carried-forward setpoint is.
    """
    rows = with_file_order(readings.filter(F.col("sample_seq").isNotNull()))
    reading = F.struct("source_file", "line_no", F.col("sample_seq").alias("read_seq"), F.col("val_float").alias("read_value"))
    first = rows.withColumn("__reading", reading).groupBy(*CELL_KEY).agg(F.min_by("__reading", "__order").alias("value"))
    aligned = materialize(align_rounds(first, sample_uptime(readings)))
    rounds = fill_setpoints(aligned, labels)

    def parts(c: Column) -> Column:
        def part(name: str, value: Column, used: Column) -> Column:
            return F.struct(
                c["column_pos"].alias("column_pos"), c["column_name"].alias("column_name"), F.lit(name).alias("part"),
                value.alias("value"), used.alias("used"),
            )

        own, actual, target = _channel_cell(c), F.col("cells")[c["actual"]], F.col("setpoints")[c["target"]]
        deviation = actual["read_value"] - target["read_value"]
        return F.when(c["kind"] == "channel", F.array(part("value", own["read_value"], own))).otherwise(
            F.array(part("actual", deviation, actual), part("target", deviation, target))
        )

    traced = F.flatten(F.transform(F.filter("columns", lambda c: c["kind"] != "time"), parts))
    cells = rounds.join(_table_columns(layouts, pairs), SLOT_KEY).select(*SLOT_KEY, "sample_seq", F.inline(traced))
    return cells.filter(F.col("value").isNotNull()).select(
        *SLOT_KEY, "sample_seq", "column_pos", "column_name", "part", "value", "used.source_file", "used.line_no",
        "used.read_seq", "used.read_value", (F.col("sample_seq") - F.col("used.read_seq")).alias("age"),
    )


def column_correlation(table: DataFrame) -> DataFrame:
    """Pearson's correlation of every two columns of a slot over the rounds in which both have a value.

    ``table`` comes from :func:`table_rows`.  NaN is no value.  Pairs with fewer than two common
    rounds are left out; ``corr`` is NULL if a column is constant or infinite somewhere in them.
    Every column is first moved and scaled to 0 to 1, so neither large offsets nor extreme units
    cost precision.
    """
    rows = table.withColumn("row", F.filter("row", lambda c: ~F.isnan(c["value"])))
    infinite = F.lit(float("inf"))
    finite = F.when(F.abs("value") < infinite, F.col("value") / 4)
    ranges = rows.select(*SLOT_KEY, F.inline("row")).groupBy(*SLOT_KEY, "column_pos").agg(
        F.min(finite).alias("low"), F.max(finite).alias("high")
    )
    scales = ranges.groupBy(*SLOT_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("column_pos", F.struct("low", "high")))).alias("scales")
    )

    def scaled(c: Column) -> Column:
        scale = F.col("scales")[c["column_pos"]]
        return F.when(scale["high"] > scale["low"], (c["value"] / 4 - scale["low"]) / (scale["high"] - scale["low"])).otherwise(
            c["value"] / 4
        )

    def column(c: Column) -> Column:
        return F.struct(c["column_pos"].alias("pos"), c["column_name"].alias("name"), scaled(c).alias("value"))

    pairs = F.flatten(
        F.transform(
            "row", lambda a, i: F.transform(F.slice("row", i + 2, F.size("row")), lambda b: F.struct(a.alias("a"), b.alias("b")))
        )
    )
    both = (
        rows.join(scales, SLOT_KEY).withColumn("row", F.transform("row", column))
        .select(*SLOT_KEY, F.inline(pairs))
        .select(*SLOT_KEY, *[F.col(f"{side}.{part}").alias(f"{part}_{side}") for part in ("pos", "name", "value") for side in "ab"])
    )
    varies = [
        (F.min(f"value_{side}") < F.max(f"value_{side}")) & (F.max(F.abs(f"value_{side}")) < infinite) for side in "ab"
    ]
    corr = F.try_divide(F.covar_pop("value_a", "value_b"), F.stddev_pop("value_a") * F.stddev_pop("value_b"))
    found = both.groupBy(*SLOT_KEY, "pos_a", "pos_b", "name_a", "name_b").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.when(varies[0] & varies[1], F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr))).alias("corr"),
    )
    return found.filter(F.col("n") >= 2).select(*SLOT_KEY, "pos_a", "pos_b", "name_a", "name_b", "n", "corr")


def merged_layouts(layouts: DataFrame, devices: DataFrame) -> DataFrame:
    """Column positions of every device type's merged table.

    Position 1 is ``sample_seq``; then the value columns of each slot (layout
    position 3 onward) by node, then slot, named ``column_n<node>_s<slot>``.
    """
    clashing = column_name_conflicts(layouts).select(*SLOT_KEY).distinct()
    values = (
        layouts.join(clashing, SLOT_KEY, "left_anti")
        .filter(F.col("pos") >= 3)
        .join(devices.select("node_id", "device_type"), "node_id")
    )
    widths = values.groupBy("device_type", *SLOT_KEY).agg(F.max("pos").alias("last_pos"))
    before = Window.partitionBy("device_type").orderBy(*SLOT_KEY).rowsBetween(Window.unboundedPreceding, -1)
    offsets = widths.select(
        "device_type", *SLOT_KEY, F.coalesce(F.sum(F.col("last_pos") - 2).over(before), F.lit(0)).alias("offset")
    )
    return values.join(offsets, ["device_type", *SLOT_KEY]).select(
        "device_type",
        *SLOT_KEY,
        "pos",
        (F.col("offset") + F.col("pos") - 1).cast("int").alias("merged_pos"),
        F.concat(
            F.col("column_name"), F.lit("_n"), F.col("node_id").cast("string"), F.lit("_s"), F.col("slot").cast("string")
        ).alias("column_name"),
    )


def merged_cells(wide: DataFrame, merged_layout: DataFrame) -> DataFrame:
    """Every non-NULL cell of every device type's merged table, in long form."""
    lay = merged_layout.select("device_type", *SLOT_KEY, F.col("pos").alias("column_pos"), "merged_pos", "column_name")
    return wide.drop("column_name").join(lay, [*SLOT_KEY, "column_pos"]).select(
        "device_type", "sample_seq", "merged_pos", "column_name", "value"
    )


def current_tracking(cells: DataFrame, rounds: DataFrame, devices: DataFrame, inventory: DataFrame) -> DataFrame:
    """Measured current against its carried-forward setpoint on every current-board slot.

    Uses the catalog channels directly: ``(RPTCURR, 8)`` is the current and
    ``(RPTCURR, 14)`` the setpoint, whatever the labels say.
    """
    boards = devices.filter(F.col("device_type") == "BC01_Current_Board").select("node_id")
    slots = (
        inventory.filter((F.col("func") == "RPTCURR") & (F.col("tp") == 8))
        .select(*SLOT_KEY)
        .join(boards, "node_id", "left_semi")
    )
    grid = rounds.join(slots, SLOT_KEY)
    actual = cells.filter((F.col("func") == "RPTCURR") & (F.col("tp") == 8)).select(
        *SLOT_KEY, "sample_seq", F.col("value").alias("C_ACTUAL_mA")
    )
    setpoint = cells.filter((F.col("func") == "RPTCURR") & (F.col("tp") == 14)).select(
        *SLOT_KEY, "sample_seq", F.col("value").alias("setpoint")
    )
    joined = grid.join(actual, [*SLOT_KEY, "sample_seq"], "left").join(setpoint, [*SLOT_KEY, "sample_seq"], "left")
    filled = forward_fill(
        joined, SLOT_KEY, "sample_seq", "setpoint", F.floor(F.col("sample_seq") / ROUND_BUCKET), "C_TARGET_mA"
    )
    return filled.select(
        *SLOT_KEY,
        "sample_seq",
        "C_ACTUAL_mA",
        "C_TARGET_mA",
        (F.col("C_ACTUAL_mA") - F.col("C_TARGET_mA")).alias("C_DEV_mA"),
    )


def training_features(wide: DataFrame, layouts: DataFrame, saved: DataFrame) -> DataFrame:
    """Training cells without channel columns whose saved training flag is false.

    Deviations were computed before this filter, so they stay even when their
    actual or target channel is dropped.
    """
    excluded = materialize(
        layouts.filter(F.col("kind") == "channel")
        .join(saved.filter(~F.col("include_in_training")).select(*SERIES_KEY), SERIES_KEY)
        .select(*SLOT_KEY, F.col("pos").alias("column_pos"))
    )
    return wide.join(excluded, [*SLOT_KEY, "column_pos"], "left_anti").select(
        *SLOT_KEY, "sample_seq", "column_pos", "column_name", "value"
    )


def tracking_series(devs: DataFrame) -> DataFrame:
    """Actual, filled target and deviation of every pair and round, as three long series."""
    long = devs.select(
        *SLOT_KEY,
        "pair_ord",
        "dev_name",
        "sample_seq",
        F.explode(
            F.array(
                F.struct(F.lit("actual").alias("series"), F.col("actual").alias("value")),
                F.struct(F.lit("target").alias("series"), F.col("target").alias("value")),
                F.struct(F.lit("deviation").alias("series"), F.col("deviation").alias("value")),
            )
        ).alias("s"),
    )
    return long.select(
        *SLOT_KEY, "pair_ord", "dev_name", "sample_seq", F.col("s.series").alias("series"), F.col("s.value").alias("value")
    ).filter(F.col("value").isNotNull())


def tracking_error_summary(devs: DataFrame) -> DataFrame:
    """How closely each pair's actual follows its setpoint over all rounds with a deviation."""
    d = F.col("deviation")
    return (
        devs.filter(d.isNotNull())
        .groupBy(*SLOT_KEY, "pair_ord", "dev_name")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.avg(d).alias("mean_dev"),
            F.avg(F.abs(d)).alias("mean_abs_dev"),
            F.sqrt(F.avg(d * d)).alias("rms_dev"),
            F.max(F.abs(d)).alias("max_abs_dev"),
        )
    )


def latest_pd_power(pd_readings: DataFrame) -> DataFrame:
    """The winning photodiode report per (node, slot, round): latest report, then largest value."""
    best = pd_readings.groupBy("node_id", "slot", "sample_seq").agg(
        F.max(F.struct("reported_at", "pd_power_mw")).alias("w")
    )
    return best.select(
        "node_id", "slot", "sample_seq", F.col("w.pd_power_mw").alias("PD_PWR_mW"), F.col("w.reported_at").alias("reported_at")
    )


def backfill_pd_power(pd_readings: DataFrame, rounds: DataFrame) -> DataFrame:
    """Photodiode power for existing training rows whose winning report has a value."""
    return (
        latest_pd_power(pd_readings)
        .filter(F.col("PD_PWR_mW").isNotNull())
        .join(rounds, ["node_id", "slot", "sample_seq"], "left_semi")
    )


def power_attenuation(cells: DataFrame, pd_power: DataFrame) -> DataFrame:
    """Laser power (``RPTCURR`` 11) over photodiode power per round; NULL for zero photodiode power."""
    p_ld = cells.filter((F.col("func") == "RPTCURR") & (F.col("tp") == 11)).select(
        "node_id", "slot", "sample_seq", F.col("value").alias("p_ld")
    )
    joined = p_ld.join(pd_power.select("node_id", "slot", "sample_seq", F.col("PD_PWR_mW").alias("pd_power")),
                       ["node_id", "slot", "sample_seq"])
    return joined.select(
        "node_id", "slot", "sample_seq", "p_ld", "pd_power", F.try_divide("p_ld", "pd_power").alias("attenuation")
    )


def column_profile(wide: DataFrame, layouts: DataFrame, rounds: DataFrame) -> DataFrame:
    """Missing share, range, mean and spread of every column of every slot's training table.

    Columns without any value are listed too; slots whose layout has a name clash are left out.
    NaN is no value.  With an infinite value, mean and spread are NULL.
    """
    clashing = column_name_conflicts(layouts).select(*SLOT_KEY).distinct()
    columns = layouts.filter(F.col("kind") != "key").join(clashing, SLOT_KEY, "left_anti")
    sizes = rounds.groupBy(*SLOT_KEY).agg(F.count(F.lit(1)).cast("bigint").alias("rounds"))
    value = F.col("value")
    finite = F.max(F.abs(value)) != F.lit(float("inf"))
    stats = wide.filter(~F.isnan(value)).groupBy(*SLOT_KEY, F.col("column_pos").alias("pos")).agg(
        F.count(value).cast("bigint").alias("present"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.when(finite, F.avg(value)).alias("mean"),
        F.when(finite, F.stddev_samp(value)).alias("std"),
    )
    present = F.coalesce("present", F.lit(0).cast("bigint"))
    return columns.join(sizes, SLOT_KEY).join(stats, [*SLOT_KEY, "pos"], "left").select(
        *SLOT_KEY, F.col("pos").cast("int").alias("column_pos"), "column_name", "kind", "rounds",
        present.alias("present"), (F.lit(1.0) - present / F.col("rounds")).alias("missing_share"),
        "min", "max", "mean", "std",
    )


def pairing_review(labels: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each measured channel's setpoint in ``pairs`` beside the one that its name alone asks for.

    ``finding`` is ``named`` when both are the same channel, ``fallback`` when only the first exists,
    ``displaced`` when the name asks for another one, and ``unpaired`` without either.
    """

    def targets(found: DataFrame, prefix: str) -> DataFrame:
        return found.select(
            *SLOT_KEY, F.col("actual_func").alias("func"), F.col("actual_tp").alias("tp"),
            F.col("target_func").alias(f"{prefix}_func"), F.col("target_tp").alias(f"{prefix}_tp"),
        )

    units = labels.select(
        *SLOT_KEY, F.col("func").alias("default_func"), F.col("tp").alias("default_tp"), F.col("unit").alias("default_unit")
    )
    default = targets(pairs, "default").join(units, [*SLOT_KEY, "default_func", "default_tp"], "left")
    named = targets(pair_channels(labels, name_match_only=True), "named")
    both = (
        labels.filter(F.col("role") == "actual").join(default, SERIES_KEY, "left").join(named, SERIES_KEY, "left")
    )
    same = (F.col("default_func") == F.col("named_func")) & (F.col("default_tp") == F.col("named_tp"))
    finding = (
        F.when(same, "named").when(F.col("named_func").isNotNull(), "displaced")
        .when(F.col("default_func").isNotNull(), "fallback").otherwise("unpaired")
    )
    clash = F.when(F.col("default_func").isNotNull(), ~F.col("unit").eqNullSafe(F.col("default_unit")))
    return both.select(
        *SERIES_KEY, "name", "default_func", "default_tp", "named_func", "named_tp",
        finding.alias("finding"), clash.alias("unit_clash"),
    )
