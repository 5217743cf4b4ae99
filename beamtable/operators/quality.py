"""Import accounting: what each file contributed, what was refused and why.

These reports re-run the cleaning rules of ``ingest`` but keep the lines the
import drops, tagged by the rule that dropped them.  All results are per file
or per refused line; the per-file ones are small aggregates.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beamtable.functions.parse import bits_to_float, clean_func, decode_binary32, hex_bits, parse_decimal
from beamtable.operators.ingest import (
    REGISTER_GROUP,
    clean_readings,
    coerce,
    file_catalog,
    lines_once,
    recover_hex,
    valid_lines,
)
from beamtable.session import materialize
from beamtable.sources.deliveries import header_audit, is_csv_name


def line_outcomes(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """``source_file, line_no, outcome`` of every line of a valid file, lines delivered again counted once.

    ``outcome`` is ``register``, ``incomplete`` or ``candidate``.  Copies of a line are equal in every
    cell and so in outcome: these three columns are all that is shuffled.
    """
    typed = recover_hex(coerce(valid_lines(lines, catalog), keep=["hex_recovered"]))
    needed = [F.col(c).isNull() for c in ("node_id", "slot", "tp", "val_float")]
    outcome = (
        F.when(F.col("func") == REGISTER_GROUP, "register").when(reduce(or_, needed), "incomplete").otherwise("candidate")
    )
    return typed.select("source_file", "line_no", outcome.alias("outcome")).distinct()


def register_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """``source_file`` and ``line_no`` of the register read-backs in valid files, each once."""
    valid = header_audit(deliveries).filter("valid").select("source_file")
    found = lines.filter(is_csv_name(F.col("source_file")) & (clean_func("func") == REGISTER_GROUP))
    return found.select("source_file", "line_no").join(valid, "source_file").distinct()


def ingest_summary(lines: DataFrame, deliveries: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """Files valid and rejected, clean rows, devices found and register lines excluded.

    Pass ``clean`` when the clean readings are already written, so they are not
    derived again.
    """
    names = ["files_valid", "files_rejected", "rows_loaded", "devices_found", "excluded_rows"]

    def part(df: DataFrame, **cols: F.Column) -> DataFrame:
        return df.agg(*[cols[n].cast("bigint").alias(n) if n in cols else F.lit(None).cast("bigint").alias(n) for n in names])

    files = part(
        header_audit(deliveries),
        files_valid=F.count_if(F.col("valid")),
        files_rejected=F.count_if(~F.col("valid")),
    )
    clean = part(
        clean if clean is not None else clean_readings(lines, deliveries),
        rows_loaded=F.count(F.lit(1)),
        devices_found=F.count_distinct("node_id"),
    )
    excluded = part(register_lines(lines, deliveries), excluded_rows=F.count(F.lit(1)))
    both = files.unionByName(clean).unionByName(excluded)
    return both.agg(*[F.coalesce(F.max(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def file_quality_report(lines: DataFrame, deliveries: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """Per delivered file: lines, and how many were register reads, incomplete, copies or kept.

    Pass ``clean`` when the clean readings are already written, so they are not derived again.
    """
    clean = clean_readings(lines, deliveries) if clean is None else clean
    catalog = file_catalog(lines, deliveries)
    outcomes = line_outcomes(lines, catalog)
    # Lines of valid files are counted with their outcomes, so that only those of refused files are left.
    valid = catalog.filter(F.col("valid") & is_csv_name(F.col("source_file"))).select("source_file")
    refused = lines.select("source_file", "line_no").join(valid, "source_file", "left_anti")
    refused = refused.groupBy("source_file").agg(F.count_distinct("line_no").alias("refused"))

    def number(outcome: str) -> F.Column:
        return F.count_if(F.col("outcome") == outcome).cast("bigint")

    stages = outcomes.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("read"),
        number("register").alias("register"), number("incomplete").alias("incomplete"), number("candidate").alias("candidates")
    )
    kept = clean.groupBy("source_file").agg(F.count(F.lit(1)).cast("bigint").alias("kept"))
    joined = (
        catalog.select("source_file", "valid", "hex_recovered", F.col("deliveries").cast("bigint").alias("deliveries"))
        .join(refused, "source_file", "left")
        .join(stages, "source_file", "left")
        .join(kept, "source_file", "left")
    )
    ok = F.col("valid") & is_csv_name(F.col("source_file"))
    zero = F.lit(0).cast("bigint")

    def counted(c: str) -> F.Column:
        return F.when(ok, F.coalesce(F.col(c), zero)).otherwise(zero)

    return joined.select(
        "source_file",
        F.coalesce("read", "refused", zero).alias("lines"),
        counted("register").alias("register"),
        counted("incomplete").alias("incomplete"),
        (counted("candidates") - counted("kept")).alias("duplicates"),
        counted("kept").alias("kept"),
        F.coalesce(F.col("hex_recovered"), F.lit(False)).alias("hex_recovered"),
        (~ok).alias("rejected"),
        "deliveries",
    )


def recovered_values(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines of files whose values are rebuilt from hex, with the decoded value."""
    catalog = file_catalog(lines, deliveries)
    recovered = valid_lines(lines, catalog).filter("hex_recovered").distinct()
    typed = coerce(recovered, keep=["hex_recovered", "file_rank"])
    return typed.select("source_file", "line_no", "val_hex", decode_binary32("val_hex").alias("val_float"))


def hex_value_mismatch(lines: DataFrame, deliveries: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Typed lines whose decimal value and binary32 hex disagree beyond a relative tolerance.

    Each line is judged where it is read; only those that disagree are compared for copies.
    """

    def apart(value: Column, decoded: Column) -> Column:
        bound = F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs(value))
        return F.coalesce(F.abs(value - decoded) > bound, F.lit(False))

    audit = materialize(header_audit(deliveries).filter("valid").select("source_file"))
    # As a lambda over one element, both cells are parsed once a line.
    cells = F.array(F.struct(parse_decimal("val_float").alias("value"), hex_bits("val_hex").alias("bits")))
    suspects = lines.filter(is_csv_name(F.col("source_file"))).join(audit, "source_file", "left_semi").filter(
        F.exists(cells, lambda c: apart(c["value"], bits_to_float(c["bits"])))
    )
    both = coerce(suspects.distinct()).withColumn("decoded", decode_binary32("val_hex"))
    diff = F.col("val_float") - F.col("decoded")
    return both.select(
        "source_file", "line_no", "node_id", "slot", "func", "tp", "val_float", "val_hex", "decoded", diff.alias("diff")
    )


def quarantined_lines(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Lines of files whose header failed validation, with the file's audit result and raw cells."""
    audit = header_audit(deliveries).filter(~F.col("valid")).select("source_file", "format", "missing")
    raw = lines_once(lines.join(audit.select("source_file"), "source_file", "left_semi")).join(audit, "source_file")
    cells = ["sample_seq", "node_id", "slot", "func", "tp", "val_float", "uptime", "tc", "val"]
    raw_cells = F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in cells])
    return raw.select("source_file", "line_no", "format", "missing", raw_cells.alias("raw_cells"))
