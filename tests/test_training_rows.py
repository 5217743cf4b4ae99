"""Training rows, the lines behind their values and the correlation of their columns, on hand-made readings."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from beamtable.operators import wide

LABELS = "node_id long, slot long, func string, tp long, name string, unit string, role string, include_in_training boolean, ann_ord long"
READINGS = "node_id long, slot long, func string, tp long, sample_seq long, val_float double, uptime double, source_file string, line_no long"


def _labels(spark):
    rows = [(1, 0, "RPTCURR", 8, "C_ACTUAL", "mA", "actual", True, 1), (1, 0, "RPTCURR", 14, "C_TARGET", "mA", "target", True, 2)]
    return spark.createDataFrame(rows, LABELS)


def _tables(spark, readings):
    channels = readings.select("node_id", "slot", "func", "tp").distinct()
    labels = wide.named_labels(channels, _labels(spark))
    pairs = wide.pair_channels(labels)
    return labels, wide.slot_layouts(channels, _labels(spark), pairs, wide.sample_uptime(readings)), pairs


@pytest.mark.parametrize("width", [3, 4096])
def test_setpoints_are_carried_across_buckets_and_per_channel(spark, monkeypatch, width):
    monkeypatch.setattr(wide, "ROUND_BUCKET", width)
    rng = random.Random(5)
    cells = [(1, s, seq, "T", tp, float(seq * 10 + tp)) for s in (0, 1) for seq in range(-4, 30) for tp in range(3) if rng.random() < 0.2]
    cells += [(1, s, seq, "A", 0, 1.0) for s in (0, 1, 2) for seq in range(-4, 30)]
    df = spark.createDataFrame(cells, "node_id long, slot long, sample_seq long, func string, tp long, value double")
    # Slot 0 has three setpoint channels, slot 1 one and slot 2 none.
    labels = spark.createDataFrame(
        [(1, 0, "T", tp, "n", "", "target", True, tp) for tp in range(3)] + [(1, 1, "T", 2, "n", "", "target", True, 1)], LABELS
    )
    uptime = df.select("node_id", "slot", "sample_seq").distinct().withColumn("uptime_avg", F.lit(0.0))
    filled = wide.fill_targets(wide.fill_setpoints(wide.align_rounds(df, uptime), labels))
    expected = set()
    for slot, tp in [(0, 0), (0, 1), (0, 2), (1, 2)]:
        values, last = {c[2]: c[5] for c in cells if c[1] == slot and c[3] == "T" and c[4] == tp}, None
        for seq in range(-4, 30):
            last = values.get(seq, last)
            expected.add((slot, tp, seq, values.get(seq), last))
    got = [(r.slot, r.tp, r.sample_seq, r.value, r.filled) for r in filled.collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_every_value_is_traced_to_its_line(spark):
    rows = [
        (1, 0, "RPTCURR", 14, 1, 10.0, 1.0, "a.csv", 1),
        (1, 0, "RPTCURR", 8, 1, 11.0, 1.0, "a.csv", 2),
        (1, 0, "RPTCURR", 8, 3, 13.0, 3.0, "b.csv", 7),
        (1, 0, "RPTCURR", 8, 3, 99.0, 3.0, "b.csv", 9),  # a later copy of the cell isn't used
        (1, 0, "RPTCURR", 8, None, 50.0, 3.0, "b.csv", 10),
    ]
    readings = spark.createDataFrame(rows, READINGS)
    labels, layouts, pairs = _tables(spark, readings)
    got = {
        (r.sample_seq, r.column_name, r.part): (r.value, r.source_file, r.line_no, r.read_seq, r.read_value, r.age)
        for r in wide.trace_cells(readings, labels, layouts, pairs).collect()
    }
    assert got == {
        (1, "C_ACTUAL_mA", "value"): (11.0, "a.csv", 2, 1, 11.0, 0),
        (1, "C_TARGET_mA", "value"): (10.0, "a.csv", 1, 1, 10.0, 0),
        (1, "C_DEV_mA", "actual"): (1.0, "a.csv", 2, 1, 11.0, 0),
        (1, "C_DEV_mA", "target"): (1.0, "a.csv", 1, 1, 10.0, 0),
        (3, "C_ACTUAL_mA", "value"): (13.0, "b.csv", 7, 3, 13.0, 0),
        (3, "C_TARGET_mA", "value"): (10.0, "a.csv", 1, 1, 10.0, 2),
        (3, "C_DEV_mA", "actual"): (3.0, "b.csv", 7, 3, 13.0, 0),
        (3, "C_DEV_mA", "target"): (3.0, "a.csv", 1, 1, 10.0, 2),
    }


def test_columns_are_correlated_over_their_common_rounds(spark):
    inf, nan = math.inf, math.nan
    columns = {
        3: [1.0, 2.0, 3.0, 4.0, None],
        4: [1e300, 2e300, 3e300, 4e300, 1e300],  # squares overflow
        5: [1e9 - 1e-3, 1e9 - 2e-3, 1e9 - 3e-3, 1e9 - 4e-3, None],  # a small fall on a large offset
        6: [5.0, 5.0, 5.0, 5.0, 9.0],  # constant wherever column 3 has a value
        7: [1.0, inf, 2.0, 3.0, 4.0],
        8: [2.0, nan, 1.0, None, None],
        9: [None, None, None, None, 1.0],  # never twice beside another column
    }
    rows = [
        (1, 0, i, [(pos, f"c{pos}", v[i]) for pos, v in columns.items() if v[i] is not None]) for i in range(5)
    ]
    table = spark.createDataFrame(
        rows, "node_id long, slot long, sample_seq long, row array<struct<column_pos:int,column_name:string,value:double>>"
    )
    got = {(r.pos_a, r.pos_b): (r.n, r.corr) for r in wide.column_correlation(table).collect()}
    assert got[3, 4] == (4, pytest.approx(1.0))
    assert got[3, 5] == (4, pytest.approx(-1.0, abs=1e-6))
    assert got[3, 6] == (4, None)
    assert got[3, 7] == (4, None)
    assert got[3, 8] == (2, pytest.approx(-1.0))
    assert got[4, 6] == (5, pytest.approx(-0.5144957554275265))
    assert not any(9 in pair for pair in got)
