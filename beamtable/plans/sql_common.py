"""Reference SQL (DuckDB dialect) for the cleaning rules, shared by the query checks.

Each constant is a chain of common table expressions over the landed tables,
registered as views under their own names.  The query checks in ``tests/``
run the Spark query and this SQL over the same folder and compare the rows, so
the SQL restates the rules independently instead of reusing Spark code.
"""

from __future__ import annotations

# Decimal notation and the integral shortcut, as in beamtable.functions.parse.
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_PLAIN_INT = r"[+-]?[0-9]+(\.0*)?"


def _trim(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def sql_blank_to_null(x: str) -> str:
    return rf"CASE WHEN NOT regexp_full_match(coalesce({x}, ''), '\s*') THEN {x} END"


def sql_decimal(x: str) -> str:
    t = _trim(x)
    return f"CASE WHEN regexp_full_match({t}, '{_DECIMAL}') THEN TRY_CAST({t} AS DOUBLE) END"


def sql_integral(x: str) -> str:
    t = _trim(x)
    return (
        f"CASE WHEN regexp_full_match({t}, '{_PLAIN_INT}') "
        rf"THEN TRY_CAST(regexp_replace({t}, '\.0*$', '') AS BIGINT) "
        f"WHEN regexp_full_match({t}, '{_DECIMAL}') AND TRY_CAST({t} AS DOUBLE) = floor(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST(TRY_CAST({t} AS DOUBLE) AS BIGINT) END"
    )


def sql_func(x: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match(coalesce({x}, ''), '\s*') THEN 'nan' "
        rf"ELSE regexp_replace({x}, '^[ \t]+|[ \t]+$', '', 'g') END"
    )


def sql_hex(x: str) -> str:
    t = _trim(x)
    d = f"regexp_replace({t}, '^0[xX]', '')"
    bits = f"TRY_CAST('0x' || lpad({d}, 8, '0') AS BIGINT)"
    e = f"(({bits} >> 23) & 255)"
    m = f"({bits} & 8388607)"
    mag = (
        f"CASE WHEN {e} = 0 THEN {m} * pow(2.0, -149) "
        f"WHEN {e} = 255 THEN CASE WHEN {m} = 0 THEN 'Infinity'::DOUBLE END "
        f"ELSE ({m} + 8388608) * pow(2.0, {e} - 150) END"
    )
    return (
        f"CASE WHEN length({t}) > 0 AND regexp_full_match({d}, '[0-9A-Fa-f]{{0,8}}') THEN "
        f"CASE WHEN (({bits} >> 31) & 1) = 1 THEN -({mag}) ELSE {mag} END END"
    )


# One row per delivered file: latest header, missing required columns, validity, format.
HEADER_AUDIT_CTE = rf"""
audit_latest AS (
  SELECT source_file,
         first(header ORDER BY delivered_at DESC, delivery_id DESC) AS header,
         count(*) AS deliveries,
         min(delivered_at) AS first_delivered_at
  FROM log_deliveries GROUP BY source_file
),
audit_names AS (
  SELECT *, list_transform(string_split(header, ','), lambda n: regexp_replace(n, '^\s+|\s+$', '', 'g')) AS names
  FROM audit_latest
),
audit AS (
  SELECT source_file, deliveries, first_delivered_at, names,
         list_filter(['sample_seq','node_id','slot','func','tp','val_float'],
                     lambda c: NOT list_contains(names, c)) AS missing
  FROM audit_names
),
files AS (
  SELECT *, len(missing) = 0 AS valid,
         CASE WHEN len(missing) = 0 THEN 'v3'
              WHEN missing = ['sample_seq'] AND list_contains(names, 'uptime') THEN 'v2'
              WHEN list_contains(names, 'tc') AND list_contains(names, 'val') THEN 'v1'
              ELSE 'unknown' END AS format
  FROM audit
)"""

# Typed lines of valid files after hex recovery (one per input row), then the clean readings.
CLEAN_READINGS_CTE = (
    HEADER_AUDIT_CTE
    + rf""",
csv_lines AS (
  SELECT * FROM telemetry_lines WHERE lower(source_file) LIKE '%.csv'
),
file_values AS (
  SELECT source_file, bool_or({sql_decimal('val_float')} IS NOT NULL) AS has_value
  FROM csv_lines GROUP BY source_file
),
file_flags AS (
  SELECT f.*, (f.valid AND list_contains(f.names, 'val_hex') AND NOT coalesce(v.has_value, false)) AS hex_recovered
  FROM files f LEFT JOIN file_values v USING (source_file)
),
typed_raw AS (
  SELECT l.source_file, l.line_no,
         {sql_integral('l.sample_seq')} AS sample_seq,
         {sql_integral('l.node_id')} AS node_id,
         {sql_integral('l.slot')} AS slot,
         {sql_func('l.func')} AS func,
         {sql_integral('l.tp')} AS tp,
         {sql_blank_to_null('l.tp_name')} AS tp_name,
         {sql_integral('l.opcode')} AS opcode,
         {sql_decimal('l.val_float')} AS val_float_text,
         {sql_blank_to_null('l.val_hex')} AS val_hex,
         {sql_decimal('l.uptime')} AS uptime,
         f.hex_recovered
  FROM csv_lines l JOIN file_flags f USING (source_file)
  WHERE f.valid
),
typed AS (
  SELECT source_file, line_no, sample_seq, node_id, slot, func, tp, tp_name, opcode,
         CASE WHEN hex_recovered THEN {sql_hex('val_hex')} ELSE val_float_text END AS val_float,
         val_hex, uptime, hex_recovered
  FROM typed_raw
),
kept AS (
  SELECT * FROM typed
  WHERE func <> 'RPTREGS' AND node_id IS NOT NULL AND slot IS NOT NULL AND tp IS NOT NULL AND val_float IS NOT NULL
),
clean AS (
  SELECT min(source_file || chr(1) || lpad(line_no::VARCHAR, 20, '0')) AS first_key,
         sample_seq, node_id, slot, func, tp, tp_name, opcode, val_float, val_hex, uptime
  FROM kept
  GROUP BY ALL
),
readings AS (
  SELECT split_part(first_key, chr(1), 1) AS source_file,
         CAST(split_part(first_key, chr(1), 2) AS BIGINT) AS line_no,
         sample_seq, node_id, slot, func, tp, tp_name, opcode, val_float, val_hex, uptime
  FROM clean
)"""
)


def with_clean(select: str) -> str:
    """A full statement: the cleaning chain followed by ``select`` over ``readings``."""
    return "WITH " + CLEAN_READINGS_CTE + "\n" + select
