"""Hand-computed cases for the operators, on small rows built here."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from beamtable.functions.parse import decode_binary32, parse_decimal, parse_integral, clean_func
from beamtable.operators import annotations as ann
from beamtable.operators import devices as dev
from beamtable.operators import ingest
from beamtable.operators import wide
from beamtable.operators.ordering import forward_fill, number_rows

RULES = [
    (1, "S001_Seed_Source", "seed", "RPTTEMP", 21),
    (1, "S001_Seed_Source", "seed", "RPTTEMP", 24),
    (2, "BC01_Current_Board", "board", "RPTCURR", 8),
    (2, "BC01_Current_Board", "board", "RPTCURR", 9),
    (2, "BC01_Current_Board", "board", "RPTCURR", 10),
    (3, "BC01_Current_Board", "board sp", "RPTCURR", 8),
    (3, "BC01_Current_Board", "board sp", "RPTCURR", 9),
    (3, "BC01_Current_Board", "board sp", "RPTCURR", 10),
    (3, "BC01_Current_Board", "board sp", "RPTCURR", 14),
    (4, "BC01_Current_Board", "board full", "RPTCURR", 8),
    (4, "BC01_Current_Board", "board full", "RPTCURR", 9),
    (4, "BC01_Current_Board", "board full", "RPTCURR", 10),
    (4, "BC01_Current_Board", "board full", "RPTCURR", 11),
    (4, "BC01_Current_Board", "board full", "RPTCURR", 14),
    (5, "Laser", "laser", "RPTCURR", 8),
    (5, "Laser", "laser", "RPTCURR", 14),
    (5, "Laser", "laser", "RPTTEMP", 21),
    (5, "Laser", "laser", "RPTTEMP", 22),
    (5, "Laser", "laser", "RPTTEMP", 23),
    (5, "Laser", "laser", "RPTTEMP", 24),
]
RULE_SCHEMA = "rule_ord int, device_type string, description string, func string, tp long"


def inventory_of(spark, channels_by_node):
    rows = [(n, 0, f, t) for n, chans in channels_by_node.items() for f, t in chans]
    readings = spark.createDataFrame(rows, "node_id long, slot long, func string, tp long").withColumn(
        "sample_seq", F.lit(1).cast("long")
    )
    return dev.channel_inventory(readings)


def test_text_cells_parse_like_the_import(spark):
    rows = [("0x41C8CCCD", "7", "4.0"), ("C1C8CCCD", "07", " 7.0 "), ("1", "ERR", "NaN"), ("0x", "7.5", "-"),
            ("4G", "", "1.2.3"), ("123456789", None, "\t12\t")]
    df = spark.createDataFrame(rows, "h string, i string, d string")
    got = df.select(
        decode_binary32("h").alias("h"), parse_integral("i").alias("i"), parse_decimal("d").alias("d")
    ).collect()
    assert [r.h for r in got] == [25.100000381469727, -25.100000381469727, 1.401298464324817e-45, 0.0, None, None]
    assert [r.i for r in got] == [7, 7, None, None, None, None]
    assert [r.d for r in got] == [4.0, 7.0, None, None, None, 12.0]


def test_func_is_trimmed_and_missing_becomes_nan(spark):
    # Made-up channel group cells, padded and blank as in dirty files.
    df = spark.createDataFrame([(" RPTCURR\t",), ("rpttemp",), ("",), (None,), ("  ",)], "f string")
    assert [r[0] for r in df.select(clean_func("f")).collect()] == ["RPTCURR", "rpttemp", "nan", "nan", "nan"]


def test_classification_rules_ties_and_unknowns(spark):
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    inv = inventory_of(
        spark,
        {
            1: [("RPTTEMP", 21), ("RPTTEMP", 24)],
            2: [("RPTCURR", 8), ("RPTCURR", 9), ("RPTCURR", 10)],
            3: [("RPTCURR", 8), ("RPTCURR", 9), ("RPTCURR", 10), ("RPTCURR", 14)],
            4: [("RPTCURR", 8), ("RPTCURR", 9), ("RPTCURR", 10), ("RPTCURR", 99)],
            5: [("RPTTEMP", 21), ("RPTTEMP", 24), ("RPTTEMP", 25)],
            6: [("RPTCURR", 8), ("RPTCURR", 14)],
            7: [("RPTCURR", 8)],
            99: [("RPTCURR", 99), ("RPTTEMP", 100)],
            8: [("RPTCURR", 8), ("RPTCURR", 14), ("RPTTEMP", 21), ("RPTTEMP", 22), ("RPTTEMP", 23), ("RPTTEMP", 24)],
        },
    )
    got = {r.node_id: r for r in dev.classify_devices(dev.device_signatures(inv), rules).collect()}
    assert (got[1].rule_ord, got[1].match) == (1, "exact")
    assert (got[2].rule_ord, got[2].match) == (2, "exact")
    assert (got[3].rule_ord, got[3].match) == (3, "exact")
    assert (got[4].device_type, got[4].rule_ord, got[4].match) == ("BC01_Current_Board", 2, "overlap")
    assert (got[5].rule_ord, got[5].match, got[5].overlap) == (1, "overlap", 2)
    assert (got[6].rule_ord, got[6].match) == (3, "overlap")
    assert (got[7].device_type, got[7].rule_ord, got[7].match) == ("Unknown_Device_n7", None, "none")
    assert got[99].device_type == "Unknown_Device_n99" and "RPTCURR:99" in got[99].description
    assert (got[8].device_type, got[8].match) == ("Laser", "exact")


def test_duplicates_keep_first_copy_and_rows_differing_in_opcode(spark):
    cols = "source_file string, line_no long, sample_seq long, node_id long, slot long, func string, tp long, " \
           "tp_name string, opcode long, val_float double, val_hex string, uptime double"
    rows = [
        ("b.csv", 5, 1, 2, 0, "RPTTEMP", 21, None, 0, 25.1, None, 0.0),
        ("a.csv", 9, 1, 2, 0, "RPTTEMP", 21, None, 0, 25.1, None, 0.0),
        ("a.csv", 10, 1, 2, 0, "RPTTEMP", 24, None, 0, 0.75, None, 0.0),
        ("a.csv", 11, 1, 2, 0, "RPTTEMP", 24, None, 6, 0.75, None, 0.0),
    ]
    out = ingest.deduplicate(spark.createDataFrame(rows, cols), with_copies=True)
    got = sorted((r.source_file, r.line_no, r.copies) for r in out.collect())
    assert got == [("a.csv", 9, 2), ("a.csv", 10, 1), ("a.csv", 11, 1)]


def test_pivot_keeps_first_reading_and_uptime_averages_all(spark):
    cols = "source_file string, line_no long, node_id long, slot long, sample_seq long, func string, tp long, " \
           "val_float double, uptime double"
    rows = [("f.csv", 3, 1, 0, 5, "RPTCURR", 8, 3.0, 20.0), ("f.csv", 2, 1, 0, 5, "RPTCURR", 8, 7.0, 10.0),
            ("f.csv", 4, 1, 0, None, "RPTCURR", 8, 1.0, 99.0)]
    readings = spark.createDataFrame(rows, cols)
    assert [r.value for r in wide.pivot_cells(readings).collect()] == [7.0]
    assert [r.uptime_avg for r in wide.sample_uptime(readings).collect()] == [15.0]


def _slot(spark, labels, cells):
    saved = spark.createDataFrame(
        [(1, 0, f, t, n, u, r, True, i + 1, i + 1) for i, (f, t, n, u, r) in enumerate(labels)],
        "node_id long, slot long, func string, tp long, name string, unit string, role string, "
        "include_in_training boolean, ann_ord long, last_edit long",
    )
    cell_df = spark.createDataFrame(
        [(1, 0, s, f, t, v) for s, f, t, v in cells],
        "node_id long, slot long, sample_seq long, func string, tp long, value double",
    )
    channels = cell_df.select("node_id", "slot", "func", "tp").distinct()
    return saved, cell_df, channels


def _no_uptime(cells):
    return cells.select("node_id", "slot", "sample_seq").distinct().withColumn("uptime_avg", F.lit(None).cast("double"))


def test_fill_and_deviation_follow_the_latest_setpoint(spark):
    actual = [9.0, 11.0, 12.0, None, 19.0]
    target = [None, 10.0, None, 20.0, None]
    cells = [(s + 1, "RPTCURR", 8, v) for s, v in enumerate(actual) if v is not None]
    cells += [(s + 1, "RPTCURR", 14, v) for s, v in enumerate(target) if v is not None]
    saved, cell_df, channels = _slot(
        spark, [("RPTCURR", 8, "C_ACTUAL", "mA", "actual"), ("RPTCURR", 14, "C_TARGET", "mA", "target")], cells
    )
    labels = wide.named_labels(channels, saved)
    rounds = wide.fill_setpoints(wide.align_rounds(cell_df, _no_uptime(cell_df)), labels)
    devs = wide.deviations(rounds, wide.pair_channels(labels)).orderBy("sample_seq").collect()
    assert [r.target for r in devs] == [None, 10.0, 10.0, 20.0, 20.0]
    assert [r.deviation for r in devs] == [None, 1.0, 2.0, None, -1.0]
    assert {r.dev_name for r in devs} == {"C_DEV_mA"}


def test_greedy_pairing_and_name_only_pairing(spark):
    labels_in = [("RPTCURR", 9, "V_ACTUAL", "mV", "actual"), ("RPTCURR", 8, "C_ACTUAL", "mA", "actual"),
                 ("RPTCURR", 14, "C_TARGET", "mA", "target")]
    cells = [(1, f, t, 1.0) for f, t, *_ in labels_in]
    saved, _, channels = _slot(spark, labels_in, cells)
    labels = wide.named_labels(channels, saved)
    assert [r.dev_name for r in wide.pair_channels(labels).collect()] == ["V_DEV_mV"]
    assert [r.dev_name for r in wide.pair_channels(labels, name_match_only=True).collect()] == ["C_DEV_mA"]


def test_actual_without_actual_in_name_gets_its_own_deviation_column(spark):
    labels_in = [("RPTCURR", 0, "C_RAW", "mA", "actual"), ("RPTCURR", 14, "C_TARGET", "mA", "target")]
    cells = [(1, "RPTCURR", 0, 5.0), (1, "RPTCURR", 14, 4.0)]
    saved, cell_df, channels = _slot(spark, labels_in, cells)
    pairs = wide.pair_channels(wide.named_labels(channels, saved))
    uptime = _no_uptime(cell_df)
    layout = wide.slot_layouts(channels, saved, pairs, uptime).orderBy("pos").collect()
    assert [r.column_name for r in layout] == ["sample_seq", "node_id", "C_RAW_mA", "C_TARGET_mA", "C_RAW_DEV_mA", "PD_PWR_mW"]


def test_merge_is_an_outer_join_on_rounds(spark):
    cells = spark.createDataFrame(
        [(1, 0, 1, "RPTCURR", 8, 1.0), (1, 0, 2, "RPTCURR", 8, 2.0), (1, 1, 2, "RPTCURR", 8, 3.0),
         (1, 1, 3, "RPTCURR", 8, 4.0)],
        "node_id long, slot long, sample_seq long, func string, tp long, value double",
    )
    channels = cells.select("node_id", "slot", "func", "tp").distinct()
    empty_saved = spark.createDataFrame([], "node_id long, slot long, func string, tp long, name string, unit string, "
                                            "role string, include_in_training boolean, ann_ord long, last_edit long")
    uptime = _no_uptime(cells)
    labels = wide.named_labels(channels, empty_saved)
    pairs = wide.pair_channels(labels)
    layouts = wide.slot_layouts(channels, empty_saved, pairs, uptime)
    rounds = wide.fill_setpoints(wide.align_rounds(cells, uptime), labels)
    cells_long = wide.wide_cells(rounds, layouts, pairs)
    devices = spark.createDataFrame([(1, "Laser")], "node_id long, device_type string")
    merged = wide.merged_cells(cells_long, wide.merged_layouts(layouts, devices)).collect()
    assert sorted({r.sample_seq for r in merged}) == [1, 2, 3]
    assert sorted((r.column_name, r.merged_pos) for r in merged if r.sample_seq == 2) == [
        ("RPTCURR_8_n1_s0", 2), ("RPTCURR_8_n1_s1", 4)]


def test_node_wide_edits_stay_within_their_node(spark):
    inv = spark.createDataFrame(
        [(4, 0, "RPTCURR", 8), (4, 1, "RPTCURR", 8), (5, 0, "RPTCURR", 8)], "node_id long, slot long, func string, tp long"
    )
    edits = spark.createDataFrame(
        [(1, 4, 0, "RPTCURR", 8, " C_ACTUAL ", "mA", "actual", True, "node")],
        "edit_id long, node_id long, slot long, func string, tp long, name string, unit string, role string, "
        "include_in_training boolean, scope string",
    )
    saved = ann.upsert_annotations(edits, inv).collect()
    assert sorted((r.node_id, r.slot, r.name) for r in saved) == [(4, 0, "C_ACTUAL"), (4, 1, "C_ACTUAL")]
    report = ann.propagation_report(edits, inv).collect()
    assert [(list(r.slots), r.written) for r in report] == [([0, 1], 2)]


def test_two_pass_numbering_and_fill_equal_a_single_window(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 3), rng.randint(0, 5000), rng.choice([None, None, rng.random()])) for _ in range(3000)]
    rows = list({(k, o): (k, o, v) for k, o, v in rows}.values())
    df = spark.createDataFrame(rows, "k long, o long, v double")
    numbered = number_rows(df, ["k"], [F.col("o")], F.floor(F.col("o") / 97), "n")
    brute = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("o")))
    assert sorted(numbered.select("k", "o", "n").collect()) == sorted(brute.select("k", "o", "n").collect())
    filled = forward_fill(df, ["k"], "o", "v", F.floor(F.col("o") / 97), "f")
    w = Window.partitionBy("k").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    brute_fill = df.withColumn("f", F.last("v", ignorenulls=True).over(w))
    assert sorted(filled.select("k", "o", "f").collect()) == sorted(brute_fill.select("k", "o", "f").collect())
