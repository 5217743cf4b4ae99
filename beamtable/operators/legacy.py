"""First- and second-generation files brought to the current layout.

Second-generation (``v2``) files carry the current channel columns but no
acquisition round; first-generation (``v1``) files carry a type code ``tc`` and
a value ``val``.  Both get ``sample_seq`` from whole seconds of uptime, and
``v1`` codes are mapped to channels through a caller-supplied code table (a
small reference table, joined by equality).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beamtable.functions.parse import blank_to_null, clean_func, decode_binary32, parse_decimal, parse_integral
from beamtable.operators.ingest import (
    coerce,
    deduplicate,
    drop_incomplete,
    file_catalog,
    file_names,
    measurements_only,
    recover_hex,
    valid_lines,
)
from beamtable.session import materialize
from beamtable.sources.deliveries import header_audit, is_csv_name

LEGACY_COLUMNS = [
    "source_file",
    "line_no",
    "format",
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


def upgrade_legacy(lines: DataFrame, deliveries: DataFrame, code_map: DataFrame) -> DataFrame:
    """Lines of ``v1`` and ``v2`` files in the current layout, cells coerced.

    ``v2`` values follow the hex rule of current files; ``v1`` channels come from
    ``code_map`` by the integral value of ``tc`` (NULL when unmapped).
    """
    audit = materialize(header_audit(deliveries).filter(F.col("format").isin("v1", "v2")))
    old = lines.filter(is_csv_name(F.col("source_file"))).join(audit, "source_file", "left_semi")
    once = materialize(old.distinct())
    has_value = once.groupBy("source_file").agg(F.max(parse_decimal("val_float").isNotNull()).alias("has_value"))
    files = materialize(audit.join(has_value, "source_file", "left").select(
        "source_file",
        "format",
        (
            (F.col("format") == "v2")
            & F.array_contains("header_names", "val_hex")
            & ~F.coalesce(F.col("has_value"), F.lit(False))
        ).alias("hex_recovered"),
    ))
    rows = once.join(files, "source_file")
    uptime = parse_decimal("uptime")
    tc = parse_integral("tc")
    mapped = rows.withColumn("tc_code", tc).join(
        code_map.select(F.col("tc").alias("tc_code"), F.col("func").alias("map_func"), F.col("tp").alias("map_tp")),
        "tc_code",
        "left",
    )
    is_v2 = F.col("format") == "v2"
    v2_value = F.when(F.col("hex_recovered"), decode_binary32(blank_to_null("val_hex"))).otherwise(
        parse_decimal("val_float")
    )
    return mapped.select(
        "source_file",
        "line_no",
        "format",
        F.floor(uptime).try_cast("bigint").alias("sample_seq"),
        parse_integral("node_id").alias("node_id"),
        parse_integral("slot").alias("slot"),
        F.when(is_v2, clean_func("func")).otherwise(F.col("map_func")).alias("func"),
        F.when(is_v2, parse_integral("tp")).otherwise(F.col("map_tp")).alias("tp"),
        F.when(is_v2, blank_to_null("tp_name")).alias("tp_name"),
        F.when(is_v2, parse_integral("opcode")).alias("opcode"),
        F.when(is_v2, v2_value).otherwise(parse_decimal("val")).alias("val_float"),
        F.when(is_v2, blank_to_null("val_hex")).alias("val_hex"),
        uptime.alias("uptime"),
    )


def legacy_to_training(lines: DataFrame, deliveries: DataFrame, code_map: DataFrame) -> DataFrame:
    """Clean readings over current and legacy files together, tagged with each file's format.

    The union is cleaned by the same register, completeness and copy rules, so a
    legacy line that is an earlier copy of a current line replaces it.
    """
    catalog = file_catalog(lines, deliveries)
    current = recover_hex(coerce(valid_lines(lines, catalog), keep=["hex_recovered", "file_rank"]))
    legacy = upgrade_legacy(lines, deliveries, code_map).join(file_names(catalog), "source_file")
    columns = [c for c in LEGACY_COLUMNS if c != "format"] + ["file_rank"]
    kept = drop_incomplete(measurements_only(current.select(*columns).unionByName(legacy.select(*columns))))
    cleaned = deduplicate(kept, files=file_names(catalog))
    formats = catalog.select("source_file", "format")
    return cleaned.join(formats, "source_file").select(
        "source_file", "line_no", "format", "sample_seq", "node_id", "slot", "func", "tp", "val_float", "uptime"
    )

