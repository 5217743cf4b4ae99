"""From landed text lines to clean, typed, deduplicated measurement readings.

The steps, in their fixed order:

1. read every ``.csv`` file once, with provenance (``raw_readings``);
2. keep files whose header holds the six required columns (``header_audit``);
3. type the text cells, unparsable text becoming NULL (``coerce``);
4. rebuild values from the binary32 hex column for files with no decimal value
   at all (``recover_hex``);
5. drop register read-backs (``measurements_only``) and rows lacking a device,
   slot, type code or value (``drop_incomplete``);
6. collapse repeated lines to the first copy in file order (``deduplicate``).

Data volume lives in the lines; everything that is decided per file is a small
aggregate joined back, so the only full shuffle of the lines is the duplicate
removal, which groups on the data columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from beamtable.functions.parse import (
    bits_to_float,
    blank_to_null,
    clean_func,
    hex_bits,
    parse_decimal,
    parse_integral,
)
from beamtable.operators.ordering import (
    file_ranks,
    group_rare,
    pack_order,
    packed_line,
    packed_rank,
    total_before,
    with_file_order,
)
from beamtable.session import materialize
from beamtable.sources.deliveries import header_audit, is_csv_name
from beamtable.sources.tables import LINE_TEXT_COLUMNS

# Channel group of register read-backs, which are not measurements.
REGISTER_GROUP = "RPTREGS"

# Columns of a clean reading, in published order.
READING_COLUMNS = [
    "source_file",
    "line_no",
    "sample_seq",
    "node_id",
    "slot",
    "func",
    "tp",
    "tp_name",
    "opcode",
    "val_float",
    "val_hex",
    "uptime",
]
READING_SCHEMA = (
    "source_file string, line_no bigint, sample_seq bigint, node_id bigint, slot bigint, func string, tp bigint, "
    "tp_name string, opcode bigint, val_float double, val_hex string, uptime double"
)
# Columns whose equality makes two lines copies of one reading.
DATA_COLUMNS = READING_COLUMNS[2:]

# Lines per ordering bucket when numbering lines of a file.
LINE_BUCKET = 1 << 16


def lines_once(lines: DataFrame) -> DataFrame:
    """Lines of ``.csv`` files, one per ``(source_file, line_no)``: a re-delivered file counts once.

    Copies of a line are equal in every cell.  File names and line numbers alone tell which blocks of a
    file hold copies; only the text of these blocks is shuffled and compared.
    """
    rows = lines.filter(is_csv_name(F.col("source_file"))).withColumn(
        "__block", F.coalesce(F.floor(F.col("line_no") / LINE_BUCKET), F.lit(-1))
    )
    repeated = rows.groupBy("source_file", "__block", "line_no").agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1")
    blocks = materialize(repeated.select("source_file", "__block").distinct())
    single = rows.join(blocks, ["source_file", "__block"], "left_anti")
    compared = rows.join(blocks, ["source_file", "__block"], "left_semi").distinct()
    return single.unionByName(compared).drop("__block")


def raw_readings(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every delivered ``.csv`` file read once, cells untouched, numbered in file order.

    A re-delivered file repeats identical lines, so one copy of each
    ``(source_file, line_no)`` is kept.  ``row_ord`` numbers all lines 1, 2, ... by
    ``(source_file, line_no)``; ``delivered_at`` is the file's first delivery.
    """
    audit = header_audit(deliveries).select("source_file", F.col("first_delivered_at").alias("delivered_at"))
    block = ["source_file", "__block"]
    once = lines_once(lines).withColumn("__block", F.floor(F.col("line_no") / LINE_BUCKET))
    sizes = once.groupBy(*block).agg(F.count(F.lit(1)).alias("__n")).withColumn("__place", F.struct(*block))
    starts = total_before(sizes, "__place", F.col("__n"), "__earlier").select(*block, "__earlier")
    within = F.row_number().over(Window.partitionBy(*block).orderBy("line_no"))
    numbered = once.withColumn("__nth", within).join(starts, block).withColumn("row_ord", F.col("__earlier") + F.col("__nth"))
    return numbered.join(audit, "source_file", "left").select(
        "source_file", "line_no", "row_ord", "delivered_at", *LINE_TEXT_COLUMNS
    )


def coerce(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Type the text cells of a line; unparsable or blank text becomes NULL and no line is dropped.

    Columns named in ``keep`` pass through unchanged after the typed ones.
    """
    return lines.select(
        "source_file",
        "line_no",
        parse_integral("sample_seq").alias("sample_seq"),
        parse_integral("node_id").alias("node_id"),
        parse_integral("slot").alias("slot"),
        clean_func("func").alias("func"),
        parse_integral("tp").alias("tp"),
        blank_to_null("tp_name").alias("tp_name"),
        parse_integral("opcode").alias("opcode"),
        parse_decimal("val_float").alias("val_float"),
        blank_to_null("val_hex").alias("val_hex"),
        parse_decimal("uptime").alias("uptime"),
        *(keep or []),
    )


def file_catalog(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per delivered file: header audit plus whether its values come from hex.

    ``hex_recovered`` is true for a valid file whose header has ``val_hex`` and none of
    whose lines, register reads included, has a parseable ``val_float``.
    """
    audit = header_audit(deliveries)
    has_value = (
        lines.filter(is_csv_name(F.col("source_file")))
        .groupBy("source_file")
        .agg(F.max(parse_decimal("val_float").isNotNull()).alias("has_value"))
    )
    # Adaptive execution broadcasts this table to the line scans when its measured size allows.
    files = (
        audit.join(has_value, "source_file", "left")
        .withColumn(
            "hex_recovered",
            F.col("valid")
            & F.array_contains("header_names", "val_hex")
            & ~F.coalesce(F.col("has_value"), F.lit(False)),
        )
    )
    return total_before(files, "source_file", F.lit(1), "__before").withColumn("file_rank", F.col("__before") + 1).drop("__before")


def valid_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines of ``.csv`` files whose header is valid, tagged with the file's recovery flag and rank."""
    files = catalog.filter("valid").select("source_file", "hex_recovered", "file_rank")
    return lines.filter(is_csv_name(F.col("source_file"))).join(files, "source_file")


def file_names(catalog: DataFrame) -> DataFrame:
    """``file_rank`` to ``source_file`` for the files of a catalog."""
    return catalog.select("file_rank", "source_file")


def recover_hex(coerced: DataFrame) -> DataFrame:
    """Replace ``val_float`` by the decoded ``val_hex`` on lines of files flagged ``hex_recovered``.

    The hex bits are a column of their own, so Catalyst keeps them in a separate
    projection and decodes each cell once.
    """
    return (
        coerced.withColumn("__bits", F.when(F.col("hex_recovered"), hex_bits("val_hex")))
        .withColumn("val_float", F.when(F.col("hex_recovered"), bits_to_float("__bits")).otherwise(F.col("val_float")))
        .drop("__bits")
    )


def measurements_only(readings: DataFrame) -> DataFrame:
    """Drop register read-backs; the test is exact and case-sensitive, unknown groups stay."""
    return readings.filter(F.col("func") != F.lit(REGISTER_GROUP))


def drop_incomplete(readings: DataFrame) -> DataFrame:
    """Drop rows lacking node_id, slot, tp or val_float; a missing sample_seq is kept."""
    return readings.dropna(subset=["node_id", "slot", "tp", "val_float"])


def deduplicate(
    readings: DataFrame,
    with_copies: bool = False,
    files: DataFrame | None = None,
    extra: Sequence[str] = (),
    dealt_by: Sequence[str] = (),
) -> DataFrame:
    """One row per group of lines equal in every data column (NULL equals NULL).

    The survivor is the first line by ``(source_file, line_no)``.  The grouping keys are
    all data columns, so groups are small even for a hot device.  With ``with_copies`` the
    number of distinct lines in each group is added as ``copies``.  When the rows
    carry ``file_rank`` and ``files`` maps ranks to names, file order is a packed
    number and the aggregation stays hash-based.  Columns named in ``extra`` are compared as well.

    ``dealt_by`` names columns of ``extra`` that follow from the data columns, such as a storage bucket.
    Rows are then sent to tasks by these, so that the result can be stored by them without another shuffle.
    """
    data_columns = [*DATA_COLUMNS, *extra]
    if "file_rank" in readings.columns and files is not None:
        keyed = readings.select(*data_columns, pack_order(F.col("file_rank"), F.col("line_no")).alias("__place"))
        aggs = [F.min("__place").alias("__key")]
        if with_copies:
            # Lines delivered again meet in the same task as the copies, so one shuffle serves both.
            keyed = keyed.repartition(*data_columns).distinct()
            aggs.append(F.count(F.lit(1)).alias("copies"))
        grouped = (keyed.groupBy(*data_columns) if with_copies else group_rare(keyed, *data_columns)).agg(*aggs)
        restored = grouped.withColumn("file_rank", packed_rank("__key")).join(files, "file_rank")
        cols = [F.col("source_file"), packed_line("__key").alias("line_no")]
    else:
        if with_copies:
            readings = readings.distinct()
        ranks = file_ranks(readings)
        ordered = with_file_order(readings, ranks=ranks)
        aggs = [F.min("__order").alias("__first")]
        if with_copies:
            aggs.append(F.count(F.lit(1)).alias("copies"))
        rare = ordered.repartition(*dealt_by).groupBy(*data_columns) if dealt_by else group_rare(ordered, *data_columns)
        grouped = rare.agg(*aggs)
        restored = grouped.withColumn("__file_rank", packed_rank("__first")).join(ranks, "__file_rank")
        cols = [F.col("source_file"), packed_line("__first").alias("line_no")]
    cols += [F.col(c) for c in data_columns]
    if with_copies:
        cols.append(F.col("copies").cast("bigint"))
    return restored.select(*cols)


def coerced_readings(
    lines: DataFrame, catalog: DataFrame, recovered: bool = True, extra: Sequence[str] = ()
) -> DataFrame:
    """Typed lines of valid files, once per occurrence in the input, tagged ``hex_recovered``.

    With ``recovered`` the hex rule has been applied to ``val_float``.  A re-delivered
    file still appears once per delivery here; callers that count lines drop copies
    of ``(source_file, line_no)`` themselves.
    """
    typed = coerce(valid_lines(lines, catalog), keep=["hex_recovered", "file_rank", *extra])
    return recover_hex(typed) if recovered else typed


def clean_readings(lines: DataFrame, deliveries: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The clean measurement readings every downstream operator starts from.

    Columns named in ``extra`` pass through as text; lines that differ in them are no copies.
    """
    catalog = file_catalog(lines, deliveries)
    typed = coerced_readings(lines, catalog, extra=extra)
    return deduplicate(drop_incomplete(measurements_only(typed)), files=file_names(catalog), extra=extra)
