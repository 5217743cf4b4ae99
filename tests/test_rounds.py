"""Recovered acquisition rounds against a plain search through each node's reference points."""

from __future__ import annotations

import math
import random

import pytest

from beamtable.operators import rounds

SCHEMA = "source_file string, line_no long, format string, sample_seq long, node_id long, uptime double"


def _expected(rows, row):
    _, _, form, seq, node, uptime = row
    if form == "v3" and seq is not None:
        return seq, False
    if uptime is None or not math.isfinite(uptime):
        return None, False
    points = {}
    for _, _, f, s, n, u in rows:
        if f == "v3" and n == node and s is not None and u is not None and math.isfinite(u):
            points[u] = min(s, points.get(u, s))
    below, above = [u for u in points if u <= uptime], [u for u in points if u >= uptime]
    if uptime in points:
        found = points[uptime]
    elif below and above:
        a, b = max(below), min(above)
        rise = points[b] - points[a]
        found = None if rise < 0 else math.floor(points[a] + (uptime - a) * rise / (b - a) + 0.5)
    elif points and points[max(points)] > points[min(points)]:
        a, b = min(points), max(points)
        found = math.floor(points[a] + (uptime - a) * (points[b] - points[a]) / (b - a) + 0.5)
    else:
        found = None
    found = None if found is None or found < 0 else found
    return found, found is not None


@pytest.mark.parametrize("width", [4.0, 600.0])
def test_rounds_follow_the_line_between_the_nearest_points(spark, monkeypatch, width):
    monkeypatch.setattr(rounds, "UPTIME_BUCKET", width)
    rng = random.Random(3)
    rows = []
    for i in range(500):
        node = rng.randrange(8)  # nodes 6 and 7 have one point and none
        uptime = rng.choice([None, math.inf, math.nan]) if rng.random() < 0.05 else rng.randrange(-40, 160) / 4
        form = "v3" if node < 6 and rng.random() < 0.2 else rng.choice(["v1", "v2"])
        seq = None if uptime is None or rng.random() < 0.2 else int((uptime if math.isfinite(uptime) else 0) / 2) + rng.randrange(2)
        rows.append(("f", i, form, seq, node, uptime))
    rows += [("f", 500, "v3", 4, 6, 1.0), ("f", 501, "v1", None, 6, 1.0), ("f", 502, "v1", 9, 6, 2.0)]
    got = rounds.recover_rounds(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {r.line_no: (r.sample_seq, r.recovered) for r in got} == {r[1]: _expected(rows, r) for r in rows}


def test_no_readings(spark):
    assert rounds.recover_rounds(spark.createDataFrame([], SCHEMA)).collect() == []
