"""Steps that move each line at most once: what they return and what their plans leave out."""

from __future__ import annotations

from pyspark.sql import functions as F

from beamtable.operators import ingest, quality, series, wide
from beamtable.operators.ordering import pack_order, packed_line, packed_rank
from beamtable.sources.tables import LINE_SCHEMA
from beamtable.streaming.clean_table import CleanTableKeeper

READINGS = "source_file string, line_no bigint, sample_seq bigint, node_id bigint, slot bigint, func string, tp bigint, val_float double, uptime double"


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _line(line_no: int, value: str, bits: str, name: str = "a.csv") -> tuple:
    return (name, line_no, "1", "7", "0", "RPTCURR", "8", None, None, value, bits, None, None, None)


def test_file_order_is_a_long(spark):
    places = spark.createDataFrame([(2, 0), (1, 5), (1, 2**36 - 1)], "rank bigint, line bigint")
    packed = places.withColumn("o", pack_order(F.col("rank"), F.col("line")))
    assert dict(packed.dtypes)["o"] == "bigint"
    found = packed.orderBy("o").select(packed_rank("o"), packed_line("o")).collect()
    assert [tuple(r) for r in found] == [(1, 5), (1, 2**36 - 1), (2, 0)]


def test_only_blocks_with_copies_are_compared(spark):
    first, second, far = _line(2, "1", ""), _line(3, "2", ""), _line(ingest.LINE_BUCKET + 2, "3", "")
    once = ingest.lines_once(spark.createDataFrame([first, first, second, far], LINE_SCHEMA))
    assert sorted(tuple(r) for r in once.collect()) == [first, second, far]
    assert "LeftAnti" in _plan(once)


def test_hex_values_are_judged_before_copies(spark):
    wrong = _line(3, "2.5", "0x3F800000")
    lines = spark.createDataFrame([_line(2, "1.0", "0x3F800000"), wrong, wrong], LINE_SCHEMA)
    header = "sample_seq,node_id,slot,func,tp,val_float,val_hex"
    deliveries = spark.sql(f"select 1L delivery_id, 'a.csv' source_file, 1L station_id, '{header}' header, timestamp'2026-01-01' delivered_at")
    found = quality.hex_value_mismatch(lines, deliveries)
    assert [(r.line_no, r.decoded, r["diff"]) for r in found.collect()] == [(3, 1.0, 1.5)]
    plan = _plan(found)
    assert plan.index("Aggregate") < plan.index("exists(")


def test_readings_of_an_instant_are_chosen_without_a_join_of_readings(spark):
    rows = [("b.csv", 2, 1, 7, 0, "RPTCURR", 8, 1.0, 5.0), ("a.csv", 9, None, 7, 0, "RPTCURR", 8, 2.0, 5.0)]
    readings = spark.createDataFrame(rows, READINGS)
    for keep, row in (("first", rows[1]), ("last", rows[0])):
        chosen = series.deduplicate_by_time(readings, keep)
        assert [tuple(r) for r in chosen.collect()] == [row]
        assert "LeftSemi" not in _plan(chosen)


def test_copies_are_counted_in_one_shuffle(spark):
    def reading(name: str, line_no: int, sample_seq: int, rank: int) -> tuple:
        return (name, line_no, sample_seq, 7, 0, "RPTCURR", 8, None, 0, 1.5, None, 5.0, rank)

    rows = [reading("b.csv", 3, 1, 2), reading("a.csv", 5, 1, 1), reading("a.csv", 5, 1, 1), reading("a.csv", 6, 2, 1)]
    readings = spark.createDataFrame(rows, f"{ingest.READING_SCHEMA}, file_rank bigint")
    files = spark.createDataFrame([(1, "a.csv"), (2, "b.csv")], "file_rank bigint, source_file string")
    found = ingest.deduplicate(readings, with_copies=True, files=files)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert sum("Exchange hashpartitioning(" in line and "sample_seq" in line for line in plan.splitlines()) == 1
    assert sorted((r.source_file, r.line_no, r.copies) for r in found.collect()) == [("a.csv", 5, 2), ("a.csv", 6, 1)]


def test_lines_of_a_report_are_counted_with_their_outcomes(spark):
    lines = [_line(2, "1", ""), _line(2, "1", ""), _line(3, "", ""), _line(2, "1", "", "b.csv"), _line(2, "1", "", "b.csv")]
    good, bad = "sample_seq,node_id,slot,func,tp,val_float", "sample_seq"
    deliveries = spark.createDataFrame(
        [(1, "a.csv", 1, good), (2, "b.csv", 1, bad), (3, "c.csv", 1, good)], "delivery_id bigint, source_file string, station_id bigint, header string"
    ).withColumn("delivered_at", F.lit("2026-01-01").cast("timestamp"))
    report = quality.file_quality_report(spark.createDataFrame(lines, LINE_SCHEMA), deliveries)
    got = sorted((r.source_file, r.lines, r.incomplete, r.kept, r.rejected) for r in report.collect())
    assert got == [("a.csv", 2, 1, 1, False), ("b.csv", 1, 0, 0, True), ("c.csv", 0, 0, 0, False)]
    assert "LeftAnti" in _plan(report)


def _sent_before_grouping(df) -> bool:
    """Whether no grouping of readings comes before the shuffle that brings equal ones together."""
    plan = df._jdf.queryExecution().sparkPlan().toString().splitlines()
    groups = [i for i, line in enumerate(plan) if "Aggregate(key" in line and "tp#" in line]
    moves = [i for i, line in enumerate(plan) if "RepartitionByExpression" in line or "REPARTITION_BY_COL" in line]
    return bool(groups) and any(i > max(groups) for i in moves)


def test_readings_are_sent_to_their_copies_before_grouping(spark):
    rows = [("b.csv", 2, 1, 7, 0, "RPTCURR", 8, None, 0, 1.5, None, 5.0, 2), ("a.csv", 5, 1, 7, 0, "RPTCURR", 8, None, 0, 1.5, None, 5.0, 1)]
    readings = spark.createDataFrame(rows, f"{ingest.READING_SCHEMA}, file_rank bigint")
    files = spark.createDataFrame([(1, "a.csv"), (2, "b.csv")], "file_rank bigint, source_file string")
    for found in (ingest.deduplicate(readings, files=files), ingest.deduplicate(readings.drop("file_rank"))):
        assert [(r.source_file, r.line_no) for r in found.collect()] == [("a.csv", 5)]
        assert _sent_before_grouping(found)


def test_cells_are_sent_to_their_round_before_grouping(spark):
    rows = [("b.csv", 2, 1, 7, 0, "RPTCURR", 8, 1.0, 5.0), ("a.csv", 9, 1, 7, 0, "RPTCURR", 8, 2.0, 5.0)]
    cells = wide.pivot_cells(spark.createDataFrame(rows, READINGS))
    assert [r.value for r in cells.collect()] == [2.0]
    assert _sent_before_grouping(cells)


def test_readings_of_a_busy_slot_are_stored_by_several_tasks(spark, scratch):
    lines = [(*_line(i, "1", "")[:2], str(i), *_line(i, "1", "")[3:]) for i in range(2, 42)]
    copy = ("a.csv", 50, *lines[0][2:])
    header = "sample_seq,node_id,slot,func,tp,val_float"
    deliveries = spark.sql(f"select 1L delivery_id, 'a.csv' source_file, 1L station_id, '{header}' header, timestamp'2026-01-01' delivered_at")
    keeper = CleanTableKeeper(spark, scratch, deliveries)
    # Small tasks stay apart, and the names of the files are sent to all of them.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "10m"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        keeper.apply(spark.createDataFrame([*lines, copy], LINE_SCHEMA), 0)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(r.line_no for r in keeper.clean().collect()) == list(range(2, 42))
    for table in ("candidates", "clean"):
        stored = spark.read.parquet(keeper.path(table)).where("live")
        assert stored.select("bucket").distinct().count() == 1
        assert stored.select(F.input_file_name()).distinct().count() > 1


def test_stored_copies_are_found_in_one_shuffle(spark):
    place = ["bucket", "part"]
    rows = [("b.csv", 2, 1, 7, 0, "RPTCURR", 8, None, 0, 1.5, None, 5.0, 3, 1), ("a.csv", 5, 1, 7, 0, "RPTCURR", 8, None, 0, 1.5, None, 5.0, 3, 1)]
    readings = spark.createDataFrame(rows, f"{ingest.READING_SCHEMA}, bucket int, part int")
    found = ingest.deduplicate(readings, extra=place, dealt_by=place)
    assert [(r.source_file, r.line_no, r.bucket) for r in found.collect()] == [("a.csv", 5, 3)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert sum("Exchange hashpartitioning(" in line and "bucket" in line for line in plan.splitlines()) == 1
