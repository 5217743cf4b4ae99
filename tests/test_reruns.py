"""Jobs and streams that run again, on other folders or on input that arrives out of order."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from beamtable.functions.parse import parse_integral
from beamtable.operators import ingest
from beamtable.plans import devices, jobs, streams
from beamtable.plans.context import Telemetry
from beamtable.session import published
from tests.frames import assert_same_rows
from tests.test_pipelines import HEADER_V3, LINE_COLS, _line, landing


def test_jobs_run_twice_and_on_another_folder(spark, scratch):
    first, second = (landing(spark, os.path.join(scratch, name)) for name in ("a", "b"))
    once = jobs.ingest_log_files(spark, first)
    rows = once.toPandas()
    again = jobs.ingest_log_files(spark, first)
    jobs.ingest_log_files(spark, second)
    for frame in (once, again):
        assert_same_rows(frame.toPandas(), rows)
    found = jobs.discover_devices_job(spark, first)
    before = found.toPandas()
    jobs.discover_devices_job(spark, second)
    jobs.discover_devices_job(spark, first)
    assert_same_rows(found.toPandas(), before)
    assert devices.channel_inventory(spark, first).count() == 5
    refused = jobs.quarantined_lines(spark, first)
    assert [(r.source_file, r.line_no) for r in refused.collect()] == [("st2/old.csv", 2)]
    written = os.path.join(published(spark, "ingest_log_files", first), "quarantined_lines")
    assert_same_rows(spark.read.parquet(written).toPandas(), refused.toPandas())


@pytest.mark.parametrize(
    ("text", "value"),
    [("7", 7), ("07", 7), ("7.0", 7), ("7e0", 7), ("-1.50e1", -15), ("1e-20", None), ("7.0000000000000000001", None),
     ("7.5", None), ("100e-2", 1), ("0e99999999999", 0), ("0.0e5", 0), ("9223372036854775807.0", 2**63 - 1),
     ("9.3e18", None), ("1e400", None), (".", None), ("", None), (" 12\t", 12)],
)
def test_integral_text_is_decided_from_its_digits(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(parse_integral("t")).first()[0] == value


def test_stream_ends_equal_when_a_bucket_empties_or_deliveries_come_late(spark, scratch):
    folder = os.path.join(scratch, "land")
    schema = "source_file string, line_no long, " + ", ".join(f"{c} string" for c in LINE_COLS)

    def land(part: int, *lines) -> None:
        frame = spark.createDataFrame(list(lines), schema).coalesce(1)
        frame.write.parquet(os.path.join(folder, f"telemetry_lines_{part}.parquet"))

    def deliveries(*names: str):
        return spark.createDataFrame(
            [(i, n, 1, HEADER_V3, dt.datetime(2026, 1, 1)) for i, n in enumerate(names)],
            "delivery_id long, source_file string, station_id long, header string, delivered_at timestamp",
        )

    def run(known):
        state = os.path.join(scratch, "state")
        keeper = streams.run_clean_stream(spark, streams.line_stream(spark, folder, max_files=1), known, state)
        return {(r.source_file, r.line_no) for r in keeper.clean().collect()}

    # The only reading of node 6 comes from hex until the file brings a decimal value elsewhere.
    land(0, _line("d.csv", 2, "5", "6", "0", "RPTCURR", "8", "", "0x41C8CCCD"))
    assert run(deliveries("d.csv")) == {("d.csv", 2)}
    land(1, _line("d.csv", 3, "5", "7", "0", "RPTCURR", "9", "12.5"))
    land(2, _line("late.csv", 2, "5", "8", "0", "RPTCURR", "9", "1.5"))
    assert run(deliveries("d.csv")) == {("d.csv", 3)}
    # No new lines, but the delivery record of the last file is there now.
    both = deliveries("d.csv", "late.csv")
    assert run(both) == run(both) == {("d.csv", 3), ("late.csv", 2)}
    lines = spark.read.parquet(*[os.path.join(folder, f"telemetry_lines_{i}.parquet") for i in range(3)])
    assert {(r.source_file, r.line_no) for r in ingest.clean_readings(lines, both).collect()} == run(both)


def test_import_compares_raw_lines_by_hash(spark, scratch):
    t = Telemetry(spark, landing(spark, scratch))
    plan = ingest.lines_once(t.lines)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "HashAggregate" in plan
    assert t.clean.where(F.col("source_file") == "st1/b.csv").count() == 2
