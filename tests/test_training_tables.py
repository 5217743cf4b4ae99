"""The training-table queries against a slot-by-slot restatement of their rules in plain pandas.

Greedy actual/target pairing is not a join, so these queries have no SQL
statement; instead the clean readings and saved labels (both checked against
SQL elsewhere) are pulled into pandas and every slot is rebuilt with loops.
"""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from beamtable.plans import devices, labels, training
from beamtable.plans.context import Telemetry
from tests.frames import assert_same_rows


def _nn(v):
    return v is not None and not (isinstance(v, float) and math.isnan(v))


def brute_force(clean: pd.DataFrame, saved: pd.DataFrame, device_types: dict[int, str]):
    rows = clean[clean["sample_seq"].notna()].sort_values(["source_file", "line_no"])
    cells = rows.groupby(["node_id", "slot", "sample_seq", "func", "tp"], as_index=False).first()
    uptime = rows.groupby(["node_id", "slot", "sample_seq"])["uptime"].mean()
    saved_by_key = {(r.node_id, r.slot, r.func, r.tp): r for r in saved.itertuples()}
    pairs_out, layout_out, fill_out, dev_out, wide_out = [], [], [], [], []
    for (node, slot), g in cells.groupby(["node_id", "slot"]):
        value = {(r.func, r.tp, r.sample_seq): r.val_float for r in g.itertuples()}
        channels = sorted({(r.func, r.tp) for r in g.itertuples()})
        rounds = sorted(g["sample_seq"].unique())
        named = sorted(
            [(saved_by_key[(node, slot, f, t)], f, t) for f, t in channels
             if (node, slot, f, t) in saved_by_key and saved_by_key[(node, slot, f, t)].name != ""],
            key=lambda x: x[0].ann_ord,
        )
        taken, pairs = set(), []
        for rec, f, t in named:
            if rec.role != "actual":
                continue
            free = [(r2, f2, t2) for r2, f2, t2 in named if r2.role == "target" and (f2, t2) not in taken]
            pick = None
            if "ACTUAL" in rec.name:
                want = rec.name.replace("ACTUAL", "TARGET")
                match = [x for x in free if x[0].name == want]
                pick = match[0] if match else None
            if pick is None and free:
                pick = free[0]
            if pick is not None:
                taken.add((pick[1], pick[2]))
                base = rec.name.replace("ACTUAL", "DEV") if "ACTUAL" in rec.name else rec.name + "_DEV"
                dev_name = base + ("_" + rec.unit if rec.unit else "")
                pairs.append(((f, t), (pick[1], pick[2]), dev_name))
        for i, (a, tg, dn) in enumerate(pairs, start=1):
            pairs_out.append((node, slot, i, a[0], a[1], tg[0], tg[1], dn))
        layout = [(1, "sample_seq", "key", None, None, None), (2, "node_id", "key", None, None, None)]
        for f, t in channels:
            rec = saved_by_key.get((node, slot, f, t))
            if rec is not None and rec.name != "":
                name = rec.name + ("_" + rec.unit if rec.unit else "")
                layout.append((len(layout) + 1, name, "channel", f, t, rec.role))
            else:
                layout.append((len(layout) + 1, f"{f}_{t}", "channel", f, t, None))
        for _, _, dn in pairs:
            layout.append((len(layout) + 1, dn, "deviation", None, None, None))
        if not any(c[1] == "PD_PWR_mW" for c in layout if c[2] == "channel"):
            layout.append((len(layout) + 1, "PD_PWR_mW", "reserved", None, None, None))
        if any(_nn(uptime.get((node, slot, s))) for s in rounds):
            layout.append((len(layout) + 1, "uptime_avg", "time", None, None, None))
        for pos, name, kind, f, t, role in layout:
            layout_out.append((node, slot, pos, name, kind, f, t, role))
        filled = {}
        for rec, f, t in named:
            if rec.role != "target":
                continue
            last = None
            for s in rounds:
                v = value.get((f, t, s))
                if _nn(v):
                    last = v
                filled[(f, t, s)] = last
                fill_out.append((node, slot, f, t, s, v if _nn(v) else None, last))
        devs = {}
        for i, (a, tg, dn) in enumerate(pairs, start=1):
            for s in rounds:
                av, tv = value.get((a[0], a[1], s)), filled.get((tg[0], tg[1], s))
                d = av - tv if _nn(av) and _nn(tv) else None
                devs[(i, s)] = d
                dev_out.append((node, slot, i, s, dn, av if _nn(av) else None, tv, d))
        lowered = [c[1].lower() for c in layout]
        if len(set(lowered)) < len(lowered):
            continue
        for pos, name, kind, f, t, role in layout:
            for s in rounds:
                if kind == "channel":
                    v = filled.get((f, t, s)) if (f, t, s) in filled else value.get((f, t, s))
                elif kind == "deviation":
                    v = devs[(pos - 2 - len(channels), s)]
                elif kind == "time":
                    v = uptime.get((node, slot, s))
                else:
                    v = None
                if _nn(v):
                    wide_out.append((node, slot, s, pos, name, v))
    frames = {
        "pairs": pd.DataFrame(pairs_out, columns=["node_id", "slot", "pair_ord", "actual_func", "actual_tp",
                                                  "target_func", "target_tp", "dev_name"]),
        "layouts": pd.DataFrame(layout_out, columns=["node_id", "slot", "pos", "column_name", "kind", "func", "tp", "role"]),
        "filled": pd.DataFrame(fill_out, columns=["node_id", "slot", "func", "tp", "sample_seq", "value", "filled"]),
        "deviations": pd.DataFrame(dev_out, columns=["node_id", "slot", "pair_ord", "sample_seq", "dev_name", "actual",
                                                     "target", "deviation"]),
        "wide": pd.DataFrame(wide_out, columns=["node_id", "slot", "sample_seq", "column_pos", "column_name", "value"]),
    }
    merged = []
    wide = frames["wide"]
    lay = frames["layouts"]
    ok_slots = {k for k, g in lay.groupby(["node_id", "slot"]) if g["column_name"].str.lower().is_unique}
    for dtype in sorted(set(device_types.values())):
        offset = 1
        slots = sorted(k for k in ok_slots if device_types.get(k[0]) == dtype)
        for node, slot in slots:
            sl = lay[(lay.node_id == node) & (lay.slot == slot) & (lay.pos >= 3)].sort_values("pos")
            positions = {p: offset + i + 1 for i, p in enumerate(sl["pos"])}
            cells_here = wide[(wide.node_id == node) & (wide.slot == slot)]
            for r in cells_here.itertuples():
                merged.append((dtype, r.sample_seq, positions[r.column_pos], f"{r.column_name}_n{node}_s{slot}", r.value))
            offset += len(sl)
    frames["merged"] = pd.DataFrame(merged, columns=["device_type", "sample_seq", "merged_pos", "column_name", "value"])
    return frames


@pytest.fixture(scope="module")
def landed(spark, data_dir):
    folder = os.path.join(data_dir, os.environ.get("TEST_SCALE", "sf0.01"))
    t = Telemetry.shared(spark, folder)
    clean = t.clean.toPandas()
    saved = labels.upsert_annotations(spark, folder).toPandas()
    types = {r.node_id: r.device_type for r in devices.discover_devices(spark, folder).collect()}
    return folder, brute_force(clean, saved, types)


@pytest.mark.parametrize(
    "query, frame",
    [
        (training.pair_actual_target, "pairs"),
        (training.name_columns, "layouts"),
        (training.fill_targets, "filled"),
        (training.deviations, "deviations"),
        (training.wide_table, "wide"),
        (training.merge_slots, "merged"),
    ],
)
def test_training_query_matches_slot_by_slot_rebuild(spark, landed, query, frame):
    folder, expected = landed
    got = query(spark, folder).toPandas()
    assert_same_rows(got, expected[frame][list(got.columns)], rel=1e-9)
