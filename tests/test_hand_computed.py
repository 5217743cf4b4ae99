"""Queries over a small made-up landing folder, with every expected row worked out by hand.

Slot 0 of node 4, a current board, has rounds 1, 2 and 4: current 998.5, 997.0 and none, setpoint
1000, carried forward, and 1010.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from beamtable.operators import series as series_ops
from beamtable.operators import wide
from beamtable.plans import jobs, labels, series, training
from beamtable.plans.context import Telemetry
from tests.test_pipelines import landing


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = landing(spark, str(tmp_path_factory.mktemp("landing")))
    spark.createDataFrame(
        [("board", "BC01_Current_Board", 0, "RPTCURR", 8, "OTHER", "mA", "actual")],
        "template_name string, device_type string, slot long, func string, tp long, name string, unit string, role string",
    ).write.parquet(os.path.join(path, "label_templates.parquet"))
    return path


def of_board(frame, *columns):
    return sorted((tuple(r) for r in frame.where("node_id = 4 and slot = 0").select(*columns).collect()), key=str)


def test_current_against_setpoint(spark, folder):
    got = of_board(training.current_tracking_slice(spark, folder), "sample_seq", "C_ACTUAL_mA", "C_TARGET_mA", "C_DEV_mA")
    assert got == [(1, 998.5, 1000.0, -1.5), (2, 997.0, 1000.0, -3.0), (4, None, 1010.0, None)]


def test_tracking_series_and_summary(spark, folder):
    got = of_board(training.tracking_series(spark, folder), "series", "sample_seq", "value")
    assert got == [
        ("actual", 1, 998.5), ("actual", 2, 997.0), ("deviation", 1, -1.5), ("deviation", 2, -3.0),
        ("target", 1, 1000.0), ("target", 2, 1000.0), ("target", 4, 1010.0),
    ]
    summary = of_board(training.tracking_error_summary(spark, folder), "n", "mean_dev", "mean_abs_dev", "rms_dev", "max_abs_dev")
    assert summary == [(2, -2.25, 2.25, pytest.approx(5.625**0.5), 3.0)]


def test_training_features_leave_out_unflagged_channels(spark, folder):
    t = Telemetry.shared(spark, folder)
    unflagged = t.saved.withColumn("include_in_training", F.col("tp") != 14)
    kept = wide.training_features(t.wide(), t.layouts(), unflagged)
    assert {r[0] for r in of_board(kept, "column_name")} == {"C_ACTUAL_mA", "C_DEV_mA", "uptime_avg"}
    assert len(of_board(training.training_features(spark, folder), "column_name")) == 10


def test_column_profile(spark, folder):
    got = of_board(
        training.training_column_profile(spark, folder),
        "column_pos", "column_name", "rounds", "present", "missing_share", "min", "max", "mean", "std",
    )
    assert got[:4] == [
        (3, "C_ACTUAL_mA", 3, 2, pytest.approx(1 / 3), 997.0, 998.5, 997.75, pytest.approx(1.125**0.5)),
        (4, "C_TARGET_mA", 3, 3, 0.0, 1000.0, 1010.0, pytest.approx(3010 / 3), pytest.approx((100 / 3) ** 0.5)),
        (5, "C_DEV_mA", 3, 2, pytest.approx(1 / 3), -3.0, -1.5, -2.25, pytest.approx(1.125**0.5)),
        (6, "PD_PWR_mW", 3, 0, 1.0, None, None, None, None),
    ]


def test_pairing_review_tells_names_from_fallbacks(spark, folder):
    found = of_board(training.pairing_review(spark, folder), "tp", "name", "default_tp", "named_tp", "finding", "unit_clash")
    assert found == [(8, "C_ACTUAL", 14, 14, "named", False)]
    rows = [
        (1, 0, "A", 1, 1, "P", "mW", "actual"), (1, 0, "A", 2, 2, "I_ACTUAL", "mA", "actual"),
        (1, 0, "A", 3, 3, "I_TARGET", "mA", "target"), (1, 0, "A", 4, 4, "X", "mA", "actual"),
    ]
    made = spark.createDataFrame(
        rows, "node_id long, slot long, func string, tp long, ann_ord long, name string, unit string, role string"
    )
    review = wide.pairing_review(made, wide.pair_channels(made)).collect()
    assert {(r.tp, r.default_tp, r.named_tp, r.finding, r.unit_clash) for r in review} == {
        (1, 3, None, "fallback", True), (2, None, 3, "displaced", None), (4, None, None, "unpaired", None)
    }


def test_exports_read_back_and_merge(spark, folder):
    cells = jobs.slot_table_readback(spark, folder).collect()
    assert cells and all(c.matches for c in cells)
    assert len(cells) == training.wide_table(spark, folder).count()
    merged = {r.table_name: (r.rows, r.columns) for r in jobs.export_merged_tables(spark, folder).collect()}
    assert merged["BC01_Current_Board"] == (3, 6)
    labelled = {r.table_name: r.rows for r in jobs.template_labelled_export(spark, folder).collect()}
    assert labelled["BC01_Current_Board_node4_slot0"] == 3


def test_templates_come_back_whole(spark, folder):
    columns = ["device_type", "slot", "func", "tp", "name", "unit", "role", "include_in_training"]
    got = {tuple(r) for r in jobs.reload_templates(spark, folder).select(*columns).collect()}
    assert got == {
        ("BC01_Current_Board", 0, "RPTCURR", 8, "C_ACTUAL", "mA", "actual", True),
        ("BC01_Current_Board", 0, "RPTCURR", 14, "C_TARGET", "mA", "target", True),
    }


def test_daily_drift(spark):
    def at(day, hour=12):
        return dt.datetime(2026, 5, day, hour, tzinfo=dt.timezone.utc)

    rows = [
        (1, 0, "A", 1, 1, 2.0, at(1)), (1, 0, "A", 1, 1, 2.0, at(1)), (1, 0, "A", 1, 1, 4.0, at(1)),
        (1, 0, "A", 1, None, 6.0, at(4, 0)), (1, 0, "A", 1, 9, 5.0, at(5, 23)), (1, 0, "A", 1, 9, None, at(6)),
        (1, 0, "A", 1, 9, float("nan"), at(6)), (1, 0, "A", 1, 9, float("inf"), at(6)), (1, 0, "RPTREGS", 1, 9, 5.0, at(6)),
    ]
    soak = spark.createDataFrame(
        rows, "node_id long, slot long, func string, tp long, sample_seq long, val_float double, recorded_at timestamp"
    )
    got = sorted(tuple(r)[4:] for r in series_ops.daily_drift(soak).collect())
    assert got == [
        (dt.date(2026, 5, 1), 2, 3.0, None, 0.0), (dt.date(2026, 5, 4), 1, 6.0, 3.0, 3.0), (dt.date(2026, 5, 5), 1, 5.0, -1.0, 2.0)
    ]
