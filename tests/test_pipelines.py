"""End-to-end checks on small landing folders built here: import rules, streams, CSV export."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from beamtable.operators import ingest
from beamtable.plans import jobs, streams
from beamtable.plans.context import Telemetry
from beamtable.streaming.clean_table import read_live
from tests.frames import assert_same_rows

HEADER_V3 = "sample_seq,node_id,slot,func,tp,tp_name,opcode,val_float,val_hex,uptime"
LINE_COLS = ["sample_seq", "node_id", "slot", "func", "tp", "tp_name", "opcode", "val_float", "val_hex", "uptime", "tc", "val"]


def _line(f, n, seq, node, slot, func, tp, val, hx=None, up=None):
    return (f, n, seq, node, slot, func, tp, None, "0", val, hx, up, None, None)


def landing(spark, folder, split_files: int = 1):
    """A made-up landing folder: dirty cells, a hex-only file, a re-delivered file, a legacy file."""
    lines = []
    # a.csv: ordinary file with padding, a bad round, a register read and a retransmitted line.
    lines += [
        _line("st1/a.csv", 2, "1", "4", "0", "RPTCURR", "8", "998.5", "0x4479A000", "10.0"),
        _line("st1/a.csv", 3, "1", "4.0", "0", " RPTCURR\t", "14", "1000.0", None, "10.5"),
        _line("st1/a.csv", 4, "ERR", "4", "0", "RPTCURR", "8", "997.0", None, "11.0"),
        _line("st1/a.csv", 5, "2", "4", "0", "RPTREGS", "100", "999", None, "12.0"),
        _line("st1/a.csv", 6, "2", "4", "0", "RPTCURR", "8", "997.0", None, "12.5"),
        _line("st1/a.csv", 7, "2", "4", "0", "RPTCURR", "8", "997.0", None, "12.5"),
        _line("st1/a.csv", 8, "3", "4", "1", "RPTTEMP", "21", "NaN", None, "13.0"),
        _line("st1/a.csv", 9, "3", "", "1", "RPTTEMP", "21", "25.0", None, "13.0"),
    ]
    # b.csv: no decimal values at all, so values come from hex; delivered twice.
    for copy in range(2):
        lines += [
            _line("st1/b.csv", 2, "3", "5", "0", "RPTTEMP", "21", "", "0x41C8CCCD", "20.0"),
            _line("st1/b.csv", 3, "3", "5", "0", "RPTTEMP", "24", " ", "3F400000", "20.1"),
            _line("st1/b.csv", 4, "4", "5", "0", "RPTTEMP", "21", "", "0xZZ00", "21.0"),
        ]
    # c.csv: a later file whose first line copies a.csv line 6 (kept there, dropped here).
    lines += [
        _line("st1/c.csv", 2, "2", "4", "0", "RPTCURR", "8", "997.0", None, "12.5"),
        _line("st1/c.csv", 3, "4", "4", "0", "RPTCURR", "14", "1010.0", None, "30.0"),
    ]
    # d.csv: a hex-only line first and, three lines later, a decimal value, so the file is not
    # hex-recovered; split into batches, the stream sees the hex line before the decimal one.
    lines += [
        _line("st1/d.csv", 3, "5", "6", "0", "RPTCURR", "8", "", "0x41C8CCCD", "40.0"),
        _line("st1/d.csv", 5, "5", "6", "0", "RPTCURR", "9", "12.5", None, "40.5"),
    ]
    # old.csv: legacy layout, refused by the import.
    lines += [("st2/old.csv", 2, None, "9", "0", None, None, None, None, None, None, "5.0", "2", "3.5")]
    schema = "source_file string, line_no long, " + ", ".join(f"{c} string" for c in LINE_COLS)
    df = spark.createDataFrame(lines, schema)
    if split_files == 1:
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "telemetry_lines.parquet"))
    else:
        order = df.withColumn("part", F.pmod(F.col("line_no"), F.lit(split_files)))
        for i in range(split_files):
            order.filter(F.col("part") == i).drop("part").coalesce(1).write.mode("overwrite").parquet(
                os.path.join(folder, f"telemetry_lines_{i}.parquet")
            )
    t0 = dt.datetime(2026, 3, 2)
    deliveries = [
        (1, "st1/a.csv", 1, HEADER_V3, t0),
        (2, "st1/b.csv", 1, HEADER_V3, t0 + dt.timedelta(minutes=5)),
        (3, "st1/b.csv", 1, HEADER_V3, t0 + dt.timedelta(days=2)),
        (4, "st1/c.csv", 1, HEADER_V3, t0 + dt.timedelta(minutes=9)),
        (5, "st2/old.csv", 2, "uptime,node_id,slot,tc,val", t0 + dt.timedelta(minutes=7)),
        (6, "st1/d.csv", 1, HEADER_V3, t0 + dt.timedelta(minutes=11)),
    ]
    spark.createDataFrame(
        deliveries, "delivery_id long, source_file string, station_id long, header string, delivered_at timestamp"
    ).write.mode("overwrite").parquet(os.path.join(folder, "log_deliveries.parquet"))
    edits = [(1, t0, 4, 0, "RPTCURR", 8, " C_ACTUAL ", "mA", "actual", True, "series"),
             (2, t0, 4, 0, "RPTCURR", 14, "C_TARGET", "mA", "target", True, "node")]
    spark.createDataFrame(
        edits,
        "edit_id long, edited_at timestamp, node_id long, slot long, func string, tp long, name string, unit string, "
        "role string, include_in_training boolean, scope string",
    ).write.mode("overwrite").parquet(os.path.join(folder, "annotation_edits.parquet"))
    spark.createDataFrame(
        [("RPTCURR", 8, "C_ACTUAL", "mA", "actual", "current"), ("RPTCURR", 14, "C_TARGET", "mA", "target", "sp")],
        "func string, tp long, name string, unit string, role string, description string",
    ).write.mode("overwrite").parquet(os.path.join(folder, "quantity_catalog.parquet"))
    spark.createDataFrame(
        [(3, "BC01_Current_Board", "board", "RPTCURR", 8), (3, "BC01_Current_Board", "board", "RPTCURR", 14)],
        "rule_ord int, device_type string, description string, func string, tp long",
    ).write.mode("overwrite").parquet(os.path.join(folder, "device_rules.parquet"))
    return folder


def test_import_rules_on_dirty_lines(spark, scratch):
    folder = landing(spark, scratch)
    t = Telemetry(spark, folder)
    got = {(r.source_file, r.line_no): r for r in ingest.clean_readings(t.lines, t.deliveries).collect()}
    assert ("st1/a.csv", 5) not in got  # register read
    assert ("st1/a.csv", 8) not in got and ("st1/a.csv", 9) not in got  # NaN value, blank node
    assert got[("st1/a.csv", 3)].func == "RPTCURR" and got[("st1/a.csv", 3)].node_id == 4
    assert got[("st1/a.csv", 4)].sample_seq is None  # bad round kept
    assert ("st1/a.csv", 6) in got and ("st1/a.csv", 7) not in got and ("st1/c.csv", 2) not in got
    assert got[("st1/b.csv", 2)].val_float == 25.100000381469727
    assert got[("st1/b.csv", 3)].val_float == 0.75
    assert ("st1/b.csv", 4) not in got
    assert not any(k[0] == "st2/old.csv" for k in got)
    assert ("st1/d.csv", 3) not in got and got[("st1/d.csv", 5)].val_float == 12.5
    assert len(got) == 8


def test_stream_with_restarts_ends_equal_to_the_batch_import(spark, scratch):
    folder = landing(spark, os.path.join(scratch, "land"), split_files=3)
    t = Telemetry(spark, folder)
    expected = ingest.clean_readings(
        t.tables.spark.read.parquet(*glob.glob(os.path.join(folder, "telemetry_lines_*.parquet"))), t.deliveries
    ).toPandas()
    state = os.path.join(scratch, "state")
    # One file per micro-batch, and a fresh query object each time, as after a stop.
    for _ in range(2):
        streams.run_clean_stream(spark, streams.line_stream(spark, folder, max_files=1), t.deliveries, state)
    got = read_live(spark, os.path.join(state, "clean")).select(*ingest.READING_COLUMNS).toPandas()
    assert_same_rows(got, expected[ingest.READING_COLUMNS])


def test_slot_tables_read_back_as_written(spark, scratch):
    folder = landing(spark, os.path.join(scratch, "land"))
    out = os.path.join(scratch, "tables")
    manifest = jobs.run_export_slot_tables(Telemetry(spark, folder), out, ["BC01_Current_Board"]).collect()
    assert {r.table_name for r in manifest} == {"BC01_Current_Board_node4_slot0"}
    files = sorted(glob.glob(os.path.join(out, "table_name=BC01_Current_Board_node4_slot0", "*", "*.txt")))
    text = "".join(open(f, encoding="utf-8").read() for f in files).splitlines()
    assert text[0] == "sample_seq,node_id,C_ACTUAL_mA,C_TARGET_mA,C_DEV_mA,PD_PWR_mW,uptime_avg"
    assert text[1:] == [
        "1,4,998.5,1000.0,-1.5,NaN,10.25",
        "2,4,997.0,1000.0,-3.0,NaN,12.5",
        "4,4,NaN,1010.0,NaN,NaN,30.0",
    ]
    assert manifest[0].rows == 3 and manifest[0].columns == 7


def test_pd_power_backfill_rewrites_only_the_reserved_column(spark, scratch):
    folder = landing(spark, os.path.join(scratch, "land"))
    t0 = dt.datetime(2026, 4, 1)
    # Made-up photodiode reports: a correction, a winning NULL, and a round the table lacks.
    spark.createDataFrame(
        [(4, 0, 1, 5.0, t0), (4, 0, 1, 6.0, t0 + dt.timedelta(hours=1)), (4, 0, 2, 7.0, t0),
         (4, 0, 2, None, t0 + dt.timedelta(hours=2)), (4, 0, 9, 1.0, t0)],
        "node_id long, slot long, sample_seq long, pd_power_mw double, reported_at timestamp",
    ).write.mode("overwrite").parquet(os.path.join(folder, "pd_power_readings.parquet"))
    out = os.path.join(scratch, "tables")
    tele = Telemetry(spark, folder)
    exported = jobs.run_export_slot_tables(tele, out, ["BC01_Current_Board"])
    rows = jobs.run_backfill_pd_power(tele, out, exported)
    assert [(r.sample_seq, r.PD_PWR_mW) for r in rows.collect()] == [(1, 6.0)]
    files = sorted(glob.glob(os.path.join(out, "table_name=BC01_Current_Board_node4_slot0", "*", "*.txt")))
    text = "".join(open(f, encoding="utf-8").read() for f in files).splitlines()
    assert text[1:] == [
        "1,4,998.5,1000.0,-1.5,6.0,10.25",
        "2,4,997.0,1000.0,-3.0,NaN,12.5",
        "4,4,NaN,1010.0,NaN,NaN,30.0",
    ]


def test_stream_views_end_equal_to_batch_results(spark, scratch):
    from beamtable.operators import devices as dev_ops
    from beamtable.operators import series as series_ops
    from beamtable.streaming import views

    folder = landing(spark, os.path.join(scratch, "land"), split_files=3)
    t = Telemetry(spark, folder)
    rules = t.tables.device_rules()
    edits = t.tables.annotation_edits()

    def after(keeper, touched):
        views.update_stats(keeper, touched)
        views.update_devices(keeper, touched, rules)
        views.update_wide(keeper, touched, edits)

    state = os.path.join(scratch, "state")
    streams.run_clean_stream(spark, streams.line_stream(spark, folder, max_files=1), t.deliveries, state, after)
    clean = spark.read.parquet(*glob.glob(os.path.join(folder, "telemetry_lines_*.parquet")))
    batch_clean = ingest.clean_readings(clean, t.deliveries)
    stats = read_live(spark, os.path.join(state, "stats")).select(*views.STATS_COLUMNS)
    assert_same_rows(stats.toPandas(), series_ops.series_moments(batch_clean).select(*views.STATS_COLUMNS).toPandas())
    devs = spark.read.parquet(os.path.join(state, "devices"))
    batch_devs = dev_ops.discover_devices(dev_ops.channel_inventory(batch_clean), rules)
    assert_same_rows(devs.toPandas(), batch_devs.toPandas())
    cells = read_live(spark, os.path.join(state, "wide")).drop("bucket")
    assert_same_rows(cells.toPandas(), views.slot_wide_cells(batch_clean, edits).toPandas())


def test_template_documents_hold_every_saved_label(spark, scratch):
    import json

    folder = landing(spark, os.path.join(scratch, "land"))
    out = os.path.join(scratch, "templates")
    rows = jobs.run_extract_templates(Telemetry(spark, folder), out).collect()
    docs = [json.loads(line) for f in glob.glob(os.path.join(out, "*", "*.txt")) for line in open(f, encoding="utf-8")]
    assert [d["device_type"] for d in docs] == ["BC01_Current_Board"]
    measurements = {k: v for s in docs[0]["slots"] for k, v in s["measurements"].items()}
    assert set(measurements) == {r.measurement for r in rows} == {"RPTCURR:8", "RPTCURR:14"}
    assert measurements["RPTCURR:8"]["name"] == "C_ACTUAL"
    back = jobs.read_template_documents(spark, out).collect()
    assert sorted((r.template_name, r.slot, r.func, r.tp, r.name, r.unit, r.role) for r in back) == sorted(
        (r.template_name, r.slot, r.func, r.tp, r.name, r.unit, r.role) for r in rows
    )


def test_merging_new_deliveries_equals_a_full_import_and_is_idempotent(spark, scratch):
    folder = landing(spark, os.path.join(scratch, "land"))
    out = os.path.join(scratch, "merge")
    merged = jobs.run_merge_new_deliveries(spark, folder, out, cutoff="2026-03-02 00:06:00").toPandas()
    t = Telemetry(spark, folder)
    full = ingest.clean_readings(t.lines, t.deliveries).toPandas()[ingest.READING_COLUMNS]
    assert_same_rows(merged, full)
    late = t.lines.join(
        spark.createDataFrame([("st1/c.csv",), ("st1/d.csv",)], "source_file string"), "source_file", "left_semi"
    )
    again = ingest.clean_readings(late, t.deliveries)
    jobs.merge_readings(spark, os.path.join(out, "clean_readings"), again, os.path.join(out, "staging2"))
    twice = spark.read.parquet(os.path.join(out, "clean_readings")).select(*ingest.READING_COLUMNS).toPandas()
    assert_same_rows(twice, full)
