"""Reference SQL (DuckDB dialect) for queries whose result SQL can state.

Each statement runs over the landed tables registered as views under their own
names and returns the query's columns.  The tests run the Spark query and the
statement over the same folder and compare the rows.
"""

from __future__ import annotations

from beamtable.plans.sql_common import HEADER_AUDIT_CTE, sql_hex, with_clean

CHANNEL_INVENTORY_SQL = with_clean(
    """SELECT node_id, slot, func, tp, count(*)::BIGINT AS readings,
       min(sample_seq) AS first_seq, max(sample_seq) AS last_seq
FROM readings GROUP BY node_id, slot, func, tp"""
)

INGEST_LOG_FILES_SQL = with_clean(
    "SELECT source_file, line_no, sample_seq, node_id, slot, func, tp, tp_name, opcode, val_float, val_hex, uptime "
    "FROM readings"
)

HEADER_AUDIT_SQL = (
    "WITH "
    + HEADER_AUDIT_CTE
    + "\nSELECT source_file, missing, valid, format, deliveries::BIGINT AS deliveries FROM files"
)

REFERENCE_SQL: dict[str, str] = {
    "ingest_log_files": INGEST_LOG_FILES_SQL,
    "channel_inventory": CHANNEL_INVENTORY_SQL,
}

_CLEAN_COLS = "source_file, line_no, sample_seq, node_id, slot, func, tp, tp_name, opcode, val_float, val_hex, uptime"

COERCE_READINGS_SQL = with_clean(
    """SELECT source_file, line_no, sample_seq, node_id, slot, func, tp, tp_name, opcode, val_float_text AS val_float,
       val_hex, uptime
FROM (SELECT DISTINCT ON (source_file, line_no) * FROM typed_raw ORDER BY source_file, line_no)"""
)

RECOVER_HEX_VALUES_SQL = with_clean(
    """SELECT DISTINCT source_file, line_no, val_hex, val_float FROM typed WHERE hex_recovered"""
)

MEASUREMENTS_ONLY_SQL = with_clean(
    f"""SELECT DISTINCT {_CLEAN_COLS} FROM typed WHERE func <> 'RPTREGS'"""
)

DROP_INCOMPLETE_SQL = with_clean(f"""SELECT DISTINCT {_CLEAN_COLS} FROM kept""")

DEDUPLICATE_READINGS_SQL = with_clean(
    """SELECT r.*, c.copies FROM readings r JOIN (
  SELECT sample_seq, node_id, slot, func, tp, tp_name, opcode, val_float, val_hex, uptime,
         count(DISTINCT (source_file, line_no))::BIGINT AS copies
  FROM kept GROUP BY ALL) c
ON r.sample_seq IS NOT DISTINCT FROM c.sample_seq AND r.node_id = c.node_id AND r.slot = c.slot
   AND r.func = c.func AND r.tp = c.tp AND r.tp_name IS NOT DISTINCT FROM c.tp_name
   AND r.opcode IS NOT DISTINCT FROM c.opcode AND r.val_float = c.val_float
   AND r.val_hex IS NOT DISTINCT FROM c.val_hex AND r.uptime IS NOT DISTINCT FROM c.uptime"""
)

READ_RAW_READINGS_SQL = (
    "WITH "
    + HEADER_AUDIT_CTE
    + """,
once AS (SELECT DISTINCT ON (source_file, line_no) * FROM telemetry_lines
         WHERE lower(source_file) LIKE '%.csv' ORDER BY source_file, line_no)
SELECT o.source_file, o.line_no, row_number() OVER (ORDER BY o.source_file, o.line_no)::BIGINT AS row_ord,
       f.first_delivered_at AS delivered_at, o.sample_seq, o.node_id, o.slot, o.func, o.tp, o.tp_name, o.opcode,
       o.val_float, o.val_hex, o.uptime, o.tc, o.val
FROM once o LEFT JOIN files f USING (source_file)"""
)

QUARANTINED_LINES_SQL = (
    "WITH "
    + HEADER_AUDIT_CTE
    + """,
once AS (SELECT DISTINCT ON (source_file, line_no) * FROM telemetry_lines
         WHERE lower(source_file) LIKE '%.csv' ORDER BY source_file, line_no)
SELECT o.source_file, o.line_no, f.format, f.missing,
       concat_ws(',', coalesce(o.sample_seq, ''), coalesce(o.node_id, ''), coalesce(o.slot, ''), coalesce(o.func, ''),
                 coalesce(o.tp, ''), coalesce(o.val_float, ''), coalesce(o.uptime, ''), coalesce(o.tc, ''),
                 coalesce(o.val, '')) AS raw_cells
FROM once o JOIN files f USING (source_file) WHERE NOT f.valid"""
)

INGEST_SUMMARY_SQL = with_clean(
    """SELECT (SELECT count(*) FILTER (WHERE valid) FROM files)::BIGINT AS files_valid,
       (SELECT count(*) FILTER (WHERE NOT valid) FROM files)::BIGINT AS files_rejected,
       (SELECT count(*) FROM readings)::BIGINT AS rows_loaded,
       (SELECT count(DISTINCT node_id) FROM readings)::BIGINT AS devices_found,
       (SELECT count(DISTINCT (source_file, line_no)) FROM typed WHERE func = 'RPTREGS')::BIGINT AS excluded_rows"""
)

HEX_VALUE_MISMATCH_SQL = with_clean(
    f"""SELECT *, val_float - decoded AS diff FROM (
  SELECT DISTINCT source_file, line_no, node_id, slot, func, tp, val_float_text AS val_float, val_hex,
         {sql_hex("val_hex")} AS decoded
  FROM typed_raw)
WHERE val_float IS NOT NULL AND decoded IS NOT NULL
  AND abs(val_float - decoded) > 1e-4 * greatest(1.0, abs(val_float))"""
)

DEVICE_SIGNATURES_SQL = with_clean(
    """SELECT node_id,
       list_transform(list_sort(list(DISTINCT {'func': func, 'tp': tp})), lambda c: c.func || ':' || c.tp::VARCHAR)
         AS signature,
       count(DISTINCT (func, tp))::INTEGER AS channels,
       list_sort(list(DISTINCT slot)) AS slots
FROM readings GROUP BY node_id"""
)

KEY_DISTRIBUTIONS_SQL = with_clean(
    """, total AS (SELECT count(*) AS n FROM readings)
SELECT 'node_id' AS dimension, node_id::VARCHAR AS value, count(*)::BIGINT AS readings,
       count(*) / (SELECT n FROM total) AS share FROM readings GROUP BY node_id
UNION ALL
SELECT 'slot', slot::VARCHAR, count(*)::BIGINT, count(*) / (SELECT n FROM total) FROM readings GROUP BY slot
UNION ALL
SELECT 'channel', func || ':' || tp::VARCHAR, count(*)::BIGINT, count(*) / (SELECT n FROM total)
FROM readings GROUP BY func, tp
UNION ALL
SELECT 'all', NULL, (SELECT n FROM total)::BIGINT, 1.0"""
)

UNKNOWN_CHANNELS_SQL = with_clean(
    """SELECT func, tp, count(DISTINCT node_id)::BIGINT AS nodes, count(*)::BIGINT AS readings
FROM readings r WHERE NOT EXISTS (SELECT 1 FROM quantity_catalog c WHERE c.func = r.func AND c.tp = r.tp)
GROUP BY func, tp"""
)

CHANNEL_VARIANCE_SQL = with_clean(
    """SELECT node_id, slot, func, tp, count(*)::BIGINT AS n, var_samp(val_float) AS variance,
       stddev_samp(val_float) AS std
FROM readings GROUP BY node_id, slot, func, tp"""
)

_SAVED_CTE = r""",
edits_clean AS (
  SELECT edit_id, node_id, slot, func, tp, scope,
         regexp_replace(name, '^\s+|\s+$', '', 'g') AS name,
         regexp_replace(unit, '^\s+|\s+$', '', 'g') AS unit, role, include_in_training
  FROM annotation_edits
),
series AS (SELECT DISTINCT node_id, slot, func, tp FROM readings),
writes AS (
  SELECT edit_id, node_id, slot, func, tp, name, unit, role, include_in_training FROM edits_clean
  UNION
  SELECT e.edit_id, e.node_id, s.slot, e.func, e.tp, e.name, e.unit, e.role, e.include_in_training
  FROM edits_clean e JOIN series s ON e.scope = 'node' AND s.node_id = e.node_id AND s.func = e.func AND s.tp = e.tp
),
saved AS (
  SELECT node_id, slot, func, tp,
         arg_max(name, edit_id) AS name, arg_max(unit, edit_id) AS unit, arg_max(role, edit_id) AS role,
         arg_max(include_in_training, edit_id) AS include_in_training,
         min(edit_id)::BIGINT AS ann_ord, max(edit_id)::BIGINT AS last_edit
  FROM writes GROUP BY node_id, slot, func, tp
)"""

UPSERT_ANNOTATIONS_SQL = with_clean(_SAVED_CTE + "\nSELECT * FROM saved")

CHANNEL_STATS_SQL = with_clean(
    _SAVED_CTE
    + """
SELECT r.node_id, r.slot, r.func, r.tp,
       CASE WHEN length(coalesce(any_value(s.name), '')) > 0 THEN any_value(s.name)
            ELSE r.func || ' tp=' || r.tp::VARCHAR END AS label,
       count(*)::BIGINT AS n, avg(r.val_float) AS mean, stddev_samp(r.val_float) AS std,
       greatest(max(r.val_float) - avg(r.val_float), avg(r.val_float) - min(r.val_float)) AS max_dev,
       min(r.uptime) AS uptime_min, max(r.uptime) AS uptime_max
FROM readings r LEFT JOIN saved s USING (node_id, slot, func, tp)
GROUP BY r.node_id, r.slot, r.func, r.tp"""
)

ANNOTATE_READINGS_SQL = with_clean(
    _SAVED_CTE
    + """
SELECT r.source_file, r.line_no, r.node_id, r.slot, r.func, r.tp, r.sample_seq, r.val_float,
       s.name, s.unit, s.role, s.include_in_training
FROM readings r LEFT JOIN saved s USING (node_id, slot, func, tp)"""
)

ANNOTATION_STATUS_SQL = with_clean(
    _SAVED_CTE
    + """
SELECT row_number() OVER (ORDER BY x.node_id, x.slot, x.func, x.tp)::BIGINT AS pos, x.node_id, x.slot, x.func, x.tp,
       CASE WHEN s.node_id IS NULL THEN 'unannotated' WHEN s.include_in_training THEN 'training' ELSE 'excluded' END
         AS status,
       s.name
FROM series x LEFT JOIN saved s USING (node_id, slot, func, tp)"""
)

PROPAGATE_ANNOTATIONS_SQL = with_clean(
    _SAVED_CTE
    + """
SELECT e.edit_id, e.node_id, e.func, e.tp,
       list_sort(list_distinct(list_concat([e.slot], coalesce(list(s.slot) FILTER (WHERE s.slot IS NOT NULL), [])))) AS slots,
       len(list_distinct(list_concat([e.slot], coalesce(list(s.slot) FILTER (WHERE s.slot IS NOT NULL), []))))::BIGINT
         AS written
FROM annotation_edits e LEFT JOIN series s ON s.node_id = e.node_id AND s.func = e.func AND s.tp = e.tp
WHERE e.scope = 'node'
GROUP BY e.edit_id, e.node_id, e.func, e.tp, e.slot"""
)

DEFAULT_ANNOTATIONS_SQL = with_clean(
    """, cat AS (SELECT *, row_number() OVER (ORDER BY func, tp)::INTEGER AS cat_ord FROM quantity_catalog),
series AS (SELECT DISTINCT node_id, slot, func, tp FROM readings)
SELECT s.node_id, s.slot, s.func, s.tp, coalesce(c.name, '') AS name, coalesce(c.unit, '') AS unit,
       coalesce(c.role, 'other') AS role, true AS include_in_training, c.cat_ord IS NOT NULL AS known, c.cat_ord
FROM series s LEFT JOIN cat c USING (func, tp)"""
)

PIVOT_SAMPLES_SQL = with_clean(
    """SELECT node_id, slot, sample_seq, func, tp, arg_min(val_float, (source_file, line_no)) AS value
FROM readings WHERE sample_seq IS NOT NULL GROUP BY node_id, slot, sample_seq, func, tp"""
)

SAMPLE_UPTIME_SQL = with_clean(
    """SELECT node_id, slot, sample_seq, avg(uptime) AS uptime_avg
FROM readings WHERE sample_seq IS NOT NULL GROUP BY node_id, slot, sample_seq"""
)

PIVOT_COLLISIONS_SQL = with_clean(
    """SELECT node_id, slot, sample_seq, func, tp, count(*)::BIGINT AS readings,
       count(DISTINCT val_float)::BIGINT AS distinct_values, arg_min(val_float, (source_file, line_no)) AS chosen,
       min(val_float) AS min_value, max(val_float) AS max_value
FROM readings WHERE sample_seq IS NOT NULL GROUP BY node_id, slot, sample_seq, func, tp HAVING count(*) >= 2"""
)

SAMPLE_GAPS_SQL = with_clean(
    """, present AS (SELECT DISTINCT node_id, slot, func, tp, sample_seq FROM readings WHERE sample_seq IS NOT NULL),
prev AS (SELECT *, lag(sample_seq) OVER (PARTITION BY node_id, slot, func, tp ORDER BY sample_seq) AS p FROM present)
SELECT node_id, slot, func, tp, p + 1 AS gap_start, sample_seq - 1 AS gap_end, sample_seq - p - 1 AS length
FROM prev WHERE p IS NOT NULL AND sample_seq - p > 1"""
)

LATE_ROWS_SQL = with_clean(
    """, rows_ AS (SELECT * FROM readings WHERE sample_seq IS NOT NULL),
per_file AS (SELECT node_id, slot, source_file, max(sample_seq) AS m FROM rows_ GROUP BY ALL)
SELECT r.source_file, r.line_no, r.node_id, r.slot, r.func, r.tp, r.sample_seq,
       max(f.m) - r.sample_seq AS behind
FROM rows_ r JOIN per_file f ON f.node_id = r.node_id AND f.slot = r.slot AND f.source_file < r.source_file
GROUP BY r.source_file, r.line_no, r.node_id, r.slot, r.func, r.tp, r.sample_seq
HAVING max(f.m) > r.sample_seq"""
)

SLOT_DATA_SQL = with_clean(f"SELECT {_CLEAN_COLS} FROM readings WHERE node_id = 7 AND slot = 0")

SLOT_SERIES_SQL = with_clean(
    """SELECT node_id, slot, func, tp,
       row_number() OVER (PARTITION BY node_id, slot, func, tp ORDER BY uptime, source_file, line_no)::BIGINT AS point,
       uptime, val_float, func || ' tp=' || tp::VARCHAR AS label
FROM readings WHERE uptime IS NOT NULL"""
)

CHANNEL_SERIES_SQL = with_clean(
    _SAVED_CTE
    + """
SELECT row_number() OVER (ORDER BY r.uptime, r.source_file, r.line_no)::BIGINT AS point, r.uptime, r.val_float,
       r.sample_seq,
       CASE WHEN length(coalesce(s.name, '')) > 0 THEN s.name || ' (' || coalesce(s.unit, '') || ')'
            ELSE r.func || ' tp=' || r.tp::VARCHAR END AS label
FROM readings r LEFT JOIN saved s USING (node_id, slot, func, tp)
WHERE r.node_id = 7 AND r.slot = 0 AND r.func = 'RPTCURR' AND r.tp = 8 AND r.uptime IS NOT NULL"""
)

DEDUPLICATE_BY_TIME_SQL = with_clean(
    """SELECT source_file, line_no, sample_seq, node_id, slot, func, tp, val_float, uptime FROM (
  SELECT *, row_number() OVER (PARTITION BY node_id, slot, func, tp, uptime ORDER BY source_file, line_no) AS k
  FROM readings WHERE uptime IS NOT NULL) WHERE k = 1
UNION ALL
SELECT source_file, line_no, sample_seq, node_id, slot, func, tp, val_float, uptime FROM readings WHERE uptime IS NULL"""
)

BACKFILL_PD_POWER_SQL = with_clean(
    """, rounds AS (SELECT DISTINCT node_id, slot, sample_seq FROM readings WHERE sample_seq IS NOT NULL),
win AS (
  SELECT node_id, slot, sample_seq,
         arg_max_null(pd_power_mw, (reported_at, pd_power_mw IS NOT NULL, coalesce(pd_power_mw, 0))) AS v,
         max(reported_at) AS reported_at
  FROM pd_power_readings GROUP BY ALL)
SELECT w.node_id, w.slot, w.sample_seq, w.v AS PD_PWR_mW, w.reported_at
FROM win w JOIN rounds USING (node_id, slot, sample_seq) WHERE w.v IS NOT NULL"""
)


REFERENCE_SQL.update(
    {
        "quarantined_lines": QUARANTINED_LINES_SQL,
        "device_signatures": DEVICE_SIGNATURES_SQL,
        "key_distributions": KEY_DISTRIBUTIONS_SQL,
        "unknown_channels": UNKNOWN_CHANNELS_SQL,
        "channel_variance": CHANNEL_VARIANCE_SQL,
        "channel_stats": CHANNEL_STATS_SQL,
        "upsert_annotations": UPSERT_ANNOTATIONS_SQL,
        "annotate_readings": ANNOTATE_READINGS_SQL,
        "annotation_status": ANNOTATION_STATUS_SQL,
        "propagate_annotations": PROPAGATE_ANNOTATIONS_SQL,
        "default_annotations": DEFAULT_ANNOTATIONS_SQL,
        "pivot_samples": PIVOT_SAMPLES_SQL,
        "sample_uptime": SAMPLE_UPTIME_SQL,
        "pivot_collisions": PIVOT_COLLISIONS_SQL,
        "sample_gaps": SAMPLE_GAPS_SQL,
        "late_rows": LATE_ROWS_SQL,
        "slot_data": SLOT_DATA_SQL,
        "slot_series": SLOT_SERIES_SQL,
        "channel_series": CHANNEL_SERIES_SQL,
        "backfill_pd_power": BACKFILL_PD_POWER_SQL,
    }
)

# Device classification over the clean readings: signatures, shared channels per rule, best rule.
_CLASSIFY_CTE = """,
sig AS (SELECT DISTINCT node_id, func, tp FROM readings),
node_size AS (
  SELECT node_id, count(*) AS n,
         list_transform(list_sort(list({'func': func, 'tp': tp})), lambda c: c.func || ':' || c.tp::VARCHAR) AS signature
  FROM sig GROUP BY node_id
),
rule_rows AS (SELECT DISTINCT rule_ord, func, tp FROM device_rules),
rule_info AS (
  SELECT rule_ord, min(device_type) AS device_type, min(description) AS description,
         count(DISTINCT (func, tp)) AS n
  FROM device_rules GROUP BY rule_ord
),
shared AS (
  SELECT s.node_id, r.rule_ord, count(*) AS k FROM sig s JOIN rule_rows r USING (func, tp) GROUP BY ALL
),
scored AS (
  SELECT sh.node_id, sh.rule_ord, sh.k, (sh.k = ri.n AND sh.k = ns.n) AS exact
  FROM shared sh JOIN rule_info ri USING (rule_ord) JOIN node_size ns USING (node_id)
),
best AS (
  SELECT node_id, arg_max(rule_ord, (exact, k, -rule_ord)) AS rule_ord,
         arg_max(exact, (exact, k, -rule_ord)) AS exact, arg_max(k, (exact, k, -rule_ord)) AS k, max(k) AS overlap
  FROM scored GROUP BY node_id
),
classified AS (
  SELECT ns.node_id,
         CASE WHEN b.exact THEN 'exact' WHEN b.k >= 2 THEN 'overlap' ELSE 'none' END AS match,
         coalesce(b.overlap, 0)::INTEGER AS overlap, ns.signature, b.rule_ord AS best_rule
  FROM node_size ns LEFT JOIN best b USING (node_id)
),
devices AS (
  SELECT c.node_id,
         CASE WHEN c.match <> 'none' THEN ri.device_type ELSE 'Unknown_Device_n' || c.node_id::VARCHAR END
           AS device_type,
         CASE WHEN c.match <> 'none' THEN ri.description
              ELSE 'unknown device, signature: ' || array_to_string(c.signature, ', ') END AS description,
         CASE WHEN c.match <> 'none' THEN c.best_rule END::INTEGER AS rule_ord,
         c.match, c.overlap,
         (SELECT list_sort(list(DISTINCT r.slot)) FROM readings r WHERE r.node_id = c.node_id) AS slots,
         (SELECT count(DISTINCT (r.slot, r.func, r.tp)) FROM readings r WHERE r.node_id = c.node_id)::BIGINT AS series
  FROM classified c LEFT JOIN rule_info ri ON ri.rule_ord = c.best_rule
)"""

CLASSIFY_DEVICES_SQL = with_clean(
    _CLASSIFY_CTE + "\nSELECT node_id, device_type, description, rule_ord, match, overlap FROM devices"
)

DISCOVER_DEVICES_SQL = with_clean(
    _CLASSIFY_CTE + "\nSELECT node_id, device_type, description, rule_ord, match, slots, series FROM devices"
)

DEVICES_BY_TYPE_SQL = with_clean(
    _CLASSIFY_CTE
    + """
SELECT device_type, list_sort(list(node_id)) AS nodes, count(*)::BIGINT AS devices, sum(len(slots))::BIGINT AS slots_total
FROM devices GROUP BY device_type"""
)

FLEET_SUMMARY_SQL = with_clean(
    _CLASSIFY_CTE
    + """
SELECT d.device_type, count(DISTINCT r.node_id)::BIGINT AS devices, count(DISTINCT (r.node_id, r.slot))::BIGINT AS slots,
       count(DISTINCT (r.node_id, r.slot, r.func, r.tp))::BIGINT AS series, count(*)::BIGINT AS readings,
       count(DISTINCT r.sample_seq)::BIGINT AS samples
FROM readings r JOIN devices d USING (node_id) GROUP BY d.device_type"""
)

CURRENT_TRACKING_SLICE_SQL = with_clean(
    _CLASSIFY_CTE
    + """,
cells AS (
  SELECT node_id, slot, sample_seq, func, tp, arg_min(val_float, (source_file, line_no)) AS value
  FROM readings WHERE sample_seq IS NOT NULL GROUP BY ALL
),
board_slots AS (
  SELECT DISTINCT c.node_id, c.slot FROM cells c JOIN devices d USING (node_id)
  WHERE d.device_type = 'BC01_Current_Board' AND c.func = 'RPTCURR' AND c.tp = 8
),
grid AS (SELECT DISTINCT c.node_id, c.slot, c.sample_seq FROM cells c JOIN board_slots USING (node_id, slot)),
joined AS (
  SELECT g.node_id, g.slot, g.sample_seq, a.value AS C_ACTUAL_mA, t.value AS sp
  FROM grid g
  LEFT JOIN cells a ON a.node_id = g.node_id AND a.slot = g.slot AND a.sample_seq = g.sample_seq
                   AND a.func = 'RPTCURR' AND a.tp = 8
  LEFT JOIN cells t ON t.node_id = g.node_id AND t.slot = g.slot AND t.sample_seq = g.sample_seq
                   AND t.func = 'RPTCURR' AND t.tp = 14
),
filled AS (
  SELECT *, last_value(sp IGNORE NULLS) OVER (PARTITION BY node_id, slot ORDER BY sample_seq
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS C_TARGET_mA
  FROM joined
)
SELECT node_id, slot, sample_seq, C_ACTUAL_mA, C_TARGET_mA, C_ACTUAL_mA - C_TARGET_mA AS C_DEV_mA FROM filled"""
)

FILL_TARGETS_SQL = with_clean(
    _SAVED_CTE
    + """,
cells AS (
  SELECT node_id, slot, sample_seq, func, tp, arg_min(val_float, (source_file, line_no)) AS value
  FROM readings WHERE sample_seq IS NOT NULL GROUP BY ALL
),
rounds AS (SELECT DISTINCT node_id, slot, sample_seq FROM cells),
targets AS (
  SELECT DISTINCT s.node_id, s.slot, s.func, s.tp FROM saved s
  JOIN (SELECT DISTINCT node_id, slot, func, tp FROM cells) c USING (node_id, slot, func, tp)
  WHERE length(s.name) > 0 AND s.role = 'target'
),
grid AS (
  SELECT t.node_id, t.slot, t.func, t.tp, r.sample_seq, c.value
  FROM targets t JOIN rounds r USING (node_id, slot)
  LEFT JOIN cells c ON c.node_id = t.node_id AND c.slot = t.slot AND c.func = t.func AND c.tp = t.tp
                   AND c.sample_seq = r.sample_seq
)
SELECT node_id, slot, func, tp, sample_seq, value,
       last_value(value IGNORE NULLS) OVER (PARTITION BY node_id, slot, func, tp ORDER BY sample_seq
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
FROM grid"""
)

RESOLVE_ANNOTATIONS_SQL = with_clean(
    _SAVED_CTE
    + """,
cat AS (SELECT *, row_number() OVER (ORDER BY func, tp) AS cat_ord FROM quantity_catalog),
defaults AS (
  SELECT x.node_id, x.slot, x.func, x.tp, coalesce(c.name, '') AS name, coalesce(c.unit, '') AS unit,
         coalesce(c.role, 'other') AS role, true AS include_in_training,
         CASE WHEN c.cat_ord IS NULL THEN 2 ELSE 1 END AS grp, c.cat_ord AS k
  FROM series x LEFT JOIN cat c USING (func, tp)
  WHERE NOT EXISTS (SELECT 1 FROM saved s WHERE s.node_id = x.node_id AND s.slot = x.slot AND s.func = x.func
                    AND s.tp = x.tp)
),
combined AS (
  SELECT node_id, slot, func, tp, name, unit, role, include_in_training, 'saved' AS source, 0 AS grp, ann_ord AS k
  FROM saved
  UNION ALL
  SELECT node_id, slot, func, tp, name, unit, role, include_in_training, 'default', grp, k FROM defaults
)
SELECT node_id, slot, func, tp, name, unit, role, include_in_training, source,
       row_number() OVER (PARTITION BY node_id, slot ORDER BY grp, k, func, tp)::BIGINT AS ann_ord
FROM combined"""
)

EXTRACT_TEMPLATES_SQL = with_clean(
    _SAVED_CTE
    + _CLASSIFY_CTE
    + """
SELECT d.device_type AS template_name, d.device_type, s.slot, s.func, s.tp, s.func || ':' || s.tp::VARCHAR AS measurement,
       arg_min(s.name, s.node_id) AS name, arg_min(s.unit, s.node_id) AS unit, arg_min(s.role, s.node_id) AS role,
       arg_min(s.include_in_training, s.node_id) AS include_in_training, min(s.node_id)::BIGINT AS source_node
FROM saved s JOIN devices d USING (node_id) WHERE d.rule_ord IS NOT NULL
GROUP BY d.device_type, s.slot, s.func, s.tp"""
)

LABEL_DRIFT_SQL = with_clean(
    _SAVED_CTE
    + _CLASSIFY_CTE
    + """
SELECT d.device_type, s.func, s.tp, count(DISTINCT (s.name, s.unit, s.role))::BIGINT AS variants,
       list_sort(list(DISTINCT s.name)) AS names, count(*)::BIGINT AS series
FROM saved s JOIN series x USING (node_id, slot, func, tp) JOIN devices d USING (node_id)
GROUP BY d.device_type, s.func, s.tp HAVING count(DISTINCT (s.name, s.unit, s.role)) >= 2"""
)

ANNOTATION_COVERAGE_BY_TYPE_SQL = with_clean(
    _SAVED_CTE
    + _CLASSIFY_CTE
    + """,
status AS (
  SELECT x.node_id,
         CASE WHEN s.node_id IS NULL THEN 'unannotated' WHEN s.include_in_training THEN 'training' ELSE 'excluded' END
           AS status
  FROM series x LEFT JOIN saved s USING (node_id, slot, func, tp)
)
SELECT d.device_type, count(*)::BIGINT AS series,
       count(*) FILTER (WHERE status = 'unannotated')::BIGINT AS unannotated,
       count(*) FILTER (WHERE status = 'training')::BIGINT AS training,
       count(*) FILTER (WHERE status = 'excluded')::BIGINT AS excluded,
       (count(*) FILTER (WHERE status <> 'unannotated')) / count(*) AS coverage
FROM status JOIN devices d USING (node_id) GROUP BY d.device_type"""
)

FILE_QUALITY_REPORT_SQL = with_clean(
    """,
once AS (SELECT DISTINCT ON (source_file, line_no) * FROM typed ORDER BY source_file, line_no),
stages AS (
  SELECT source_file,
         count(*) FILTER (WHERE func = 'RPTREGS') AS register,
         count(*) FILTER (WHERE func <> 'RPTREGS' AND (node_id IS NULL OR slot IS NULL OR tp IS NULL
                                                     OR val_float IS NULL)) AS incomplete,
         count(*) FILTER (WHERE func <> 'RPTREGS' AND node_id IS NOT NULL AND slot IS NOT NULL AND tp IS NOT NULL
                                AND val_float IS NOT NULL) AS candidates
  FROM once GROUP BY source_file
),
kept_per_file AS (SELECT source_file, count(*) AS kept FROM readings GROUP BY source_file),
line_counts AS (SELECT source_file, count(DISTINCT line_no) AS lines FROM telemetry_lines GROUP BY source_file)
SELECT f.source_file, coalesce(l.lines, 0)::BIGINT AS lines,
       CASE WHEN ok THEN coalesce(s.register, 0) ELSE 0 END::BIGINT AS register,
       CASE WHEN ok THEN coalesce(s.incomplete, 0) ELSE 0 END::BIGINT AS incomplete,
       CASE WHEN ok THEN coalesce(s.candidates, 0) - coalesce(k.kept, 0) ELSE 0 END::BIGINT AS duplicates,
       CASE WHEN ok THEN coalesce(k.kept, 0) ELSE 0 END::BIGINT AS kept,
       coalesce(f.hex_recovered, false) AS hex_recovered, NOT ok AS rejected, f.deliveries::BIGINT AS deliveries
FROM (SELECT *, valid AND lower(source_file) LIKE '%.csv' AS ok FROM file_flags) f
LEFT JOIN line_counts l USING (source_file) LEFT JOIN stages s USING (source_file)
LEFT JOIN kept_per_file k USING (source_file)"""
)

PREVIEW_ROWS_SQL = with_clean(
    """,
chosen AS (SELECT min(source_file) AS f FROM files WHERE valid AND lower(source_file) LIKE '%.csv'),
file_rows AS (SELECT r.* FROM readings r, chosen WHERE r.source_file = chosen.f),
has_seq AS (SELECT bool_or(sample_seq IS NOT NULL) AS h FROM file_rows),
firsts AS (SELECT * FROM file_rows ORDER BY line_no LIMIT 100)
SELECT row_number() OVER (ORDER BY CASE WHEN (SELECT h FROM has_seq) THEN sample_seq::DOUBLE ELSE uptime END
                          ASC NULLS LAST, line_no)::BIGINT AS pos,
       line_no, sample_seq, node_id, slot, func, tp, val_float, uptime
FROM firsts"""
)

SCAN_FOLDER_SQL = (
    "WITH "
    + HEADER_AUDIT_CTE
    + """,
once AS (SELECT DISTINCT ON (source_file, line_no) * FROM telemetry_lines
         WHERE lower(source_file) LIKE '%.csv' ORDER BY source_file, line_no)
SELECT o.source_file, o.line_no, f.format, array_to_string(list_sort(f.names), ',') AS header_group,
       o.sample_seq, o.node_id, o.slot, o.func, o.tp, o.val_float, o.val_hex, o.uptime, o.tc, o.val
FROM once o LEFT JOIN files f USING (source_file)"""
)

REFERENCE_SQL.update(
    {
        "classify_devices": CLASSIFY_DEVICES_SQL,
        "discover_devices": DISCOVER_DEVICES_SQL,
        "devices_by_type": DEVICES_BY_TYPE_SQL,
        "fleet_summary": FLEET_SUMMARY_SQL,
        "current_tracking_slice": CURRENT_TRACKING_SLICE_SQL,
        "fill_targets": FILL_TARGETS_SQL,
        "resolve_annotations": RESOLVE_ANNOTATIONS_SQL,
        "extract_templates": EXTRACT_TEMPLATES_SQL,
        "label_drift": LABEL_DRIFT_SQL,
        "annotation_coverage_by_type": ANNOTATION_COVERAGE_BY_TYPE_SQL,
        "preview_rows": PREVIEW_ROWS_SQL,
    }
)

POWER_ATTENUATION_SQL = with_clean(
    """,
cells AS (
  SELECT node_id, slot, sample_seq, func, tp, arg_min(val_float, (source_file, line_no)) AS value
  FROM readings WHERE sample_seq IS NOT NULL GROUP BY ALL
),
win AS (
  SELECT node_id, slot, sample_seq,
         arg_max_null(pd_power_mw, (reported_at, pd_power_mw IS NOT NULL, coalesce(pd_power_mw, 0))) AS v
  FROM pd_power_readings GROUP BY ALL
)
SELECT c.node_id, c.slot, c.sample_seq, c.value AS p_ld, w.v AS pd_power,
       CASE WHEN w.v <> 0 THEN c.value / w.v END AS attenuation
FROM cells c JOIN win w USING (node_id, slot, sample_seq)
WHERE c.func = 'RPTCURR' AND c.tp = 11 AND w.v IS NOT NULL"""
)

APPROX_HEAVY_KEYS_SQL = with_clean(
    """,
total AS (SELECT count(*) AS n FROM readings),
counted AS (
  SELECT 'node' AS dimension, node_id::VARCHAR AS key, count(*) AS c FROM readings GROUP BY node_id
  UNION ALL
  SELECT 'series', node_id::VARCHAR || '/' || slot::VARCHAR || '/' || func || ':' || tp::VARCHAR, count(*)
  FROM readings GROUP BY node_id, slot, func, tp
)
SELECT dimension, key, c::DOUBLE AS readings, c / (SELECT n FROM total) AS share
FROM counted WHERE c >= 0.01 * (SELECT n FROM total)"""
)

_LEGACY_CTE = r""",
once_all AS (SELECT DISTINCT ON (source_file, line_no) * FROM telemetry_lines
             WHERE lower(source_file) LIKE '%.csv' ORDER BY source_file, line_no),
legacy_files AS (
  SELECT f.source_file, f.format,
         f.format = 'v2' AND list_contains(f.names, 'val_hex')
           AND NOT coalesce((SELECT bool_or(__DEC__ IS NOT NULL) FROM once_all o WHERE o.source_file = f.source_file), false)
           AS hex_recovered
  FROM files f WHERE f.format IN ('v1', 'v2')
),
legacy AS (
  SELECT o.source_file, o.line_no, lf.format,
         TRY_CAST(floor(__UPTIME__) AS BIGINT) AS sample_seq,
         __NODE__ AS node_id, __SLOT__ AS slot,
         CASE WHEN lf.format = 'v2' THEN __FUNC__ ELSE m.func END AS func,
         CASE WHEN lf.format = 'v2' THEN __TP__ ELSE m.tp END AS tp,
         CASE WHEN lf.format = 'v2' THEN __TPNAME__ END AS tp_name,
         CASE WHEN lf.format = 'v2' THEN __OPCODE__ END AS opcode,
         CASE WHEN lf.format = 'v2' THEN (CASE WHEN lf.hex_recovered THEN __HEX__ ELSE __DEC__ END)
              ELSE __VAL__ END AS val_float,
         CASE WHEN lf.format = 'v2' THEN __VALHEX__ END AS val_hex,
         __UPTIME__ AS uptime
  FROM once_all o JOIN legacy_files lf USING (source_file)
  LEFT JOIN legacy_code_map m ON m.tc = __TC__
)"""


def _legacy_cte() -> str:
    from beamtable.plans.sql_common import sql_blank_to_null, sql_decimal, sql_func, sql_integral

    subs = {
        "__DEC__": sql_decimal("o.val_float"),
        "__UPTIME__": sql_decimal("o.uptime"),
        "__NODE__": sql_integral("o.node_id"),
        "__SLOT__": sql_integral("o.slot"),
        "__FUNC__": sql_func("o.func"),
        "__TP__": sql_integral("o.tp"),
        "__TPNAME__": sql_blank_to_null("o.tp_name"),
        "__OPCODE__": sql_integral("o.opcode"),
        "__HEX__": sql_hex(sql_blank_to_null("o.val_hex")),
        "__VAL__": sql_decimal("o.val"),
        "__VALHEX__": sql_blank_to_null("o.val_hex"),
        "__TC__": sql_integral("o.tc"),
    }
    text = _LEGACY_CTE
    for key, value in subs.items():
        text = text.replace(key, value)
    return text


UPGRADE_LEGACY_SQL = with_clean(
    _legacy_cte()
    + """
SELECT source_file, line_no, format, sample_seq, node_id, slot, func, tp, tp_name, opcode, val_float, val_hex, uptime
FROM legacy"""
)

LEGACY_TO_TRAINING_SQL = with_clean(
    _legacy_cte()
    + """,
both_rows AS (
  SELECT source_file, line_no, sample_seq, node_id, slot, func, tp, tp_name, opcode, val_float, val_hex, uptime
  FROM typed
  UNION ALL
  SELECT source_file, line_no, sample_seq, node_id, slot, func, tp, tp_name, opcode, val_float, val_hex, uptime
  FROM legacy
),
both_kept AS (
  SELECT * FROM both_rows
  WHERE func <> 'RPTREGS' AND node_id IS NOT NULL AND slot IS NOT NULL AND tp IS NOT NULL AND val_float IS NOT NULL
),
firsts AS (
  SELECT min(source_file || chr(1) || lpad(line_no::VARCHAR, 20, '0')) AS first_key
  FROM both_kept GROUP BY sample_seq, node_id, slot, func, tp, tp_name, opcode, val_float, val_hex, uptime
),
picked AS (
  SELECT DISTINCT ON (b.source_file, b.line_no) b.*
  FROM both_kept b JOIN firsts f
    ON f.first_key = b.source_file || chr(1) || lpad(b.line_no::VARCHAR, 20, '0')
  ORDER BY b.source_file, b.line_no
)
SELECT p.source_file, p.line_no, f.format, p.sample_seq, p.node_id, p.slot, p.func, p.tp, p.val_float, p.uptime
FROM picked p JOIN files f USING (source_file)"""
)

REFERENCE_SQL.update(
    {
        "power_attenuation": POWER_ATTENUATION_SQL,
        "approx_heavy_keys": APPROX_HEAVY_KEYS_SQL,
        "legacy_to_training": LEGACY_TO_TRAINING_SQL,
    }
)

STREAM_CHANNEL_STATS_SQL = with_clean(
    """SELECT node_id, slot, func, tp, count(*)::BIGINT AS n, avg(val_float) AS mean, stddev_samp(val_float) AS std,
       greatest(max(val_float) - avg(val_float), avg(val_float) - min(val_float)) AS max_dev,
       min(uptime) AS uptime_min, max(uptime) AS uptime_max
FROM readings GROUP BY node_id, slot, func, tp"""
)

STREAM_DEVICE_DISCOVERY_SQL = with_clean(
    _CLASSIFY_CTE + "\nSELECT node_id, device_type, rule_ord, match, slots FROM devices"
)

MATCH_TEMPLATES_SQL = with_clean(
    _CLASSIFY_CTE
    + """,
node_set AS (SELECT DISTINCT r.node_id, r.slot, r.func, r.tp, d.device_type FROM readings r JOIN devices d USING (node_id)),
node_elems AS (SELECT node_id, count(*) AS n FROM node_set GROUP BY node_id),
tmpl AS (SELECT DISTINCT template_name, device_type, slot, func, tp, name, unit, role FROM label_templates),
tmpl_size AS (SELECT template_name, count(DISTINCT (slot, func, tp)) AS n FROM tmpl GROUP BY template_name),
shared_t AS (
  SELECT s.node_id, t.template_name, count(DISTINCT (s.slot, s.func, s.tp)) AS k
  FROM node_set s JOIN tmpl t ON t.device_type = s.device_type AND t.slot = s.slot AND t.func = s.func AND t.tp = s.tp
  GROUP BY ALL
),
scored_t AS (
  SELECT sh.node_id, sh.template_name, sh.k / (ns.n + ts.n - sh.k) AS score
  FROM shared_t sh JOIN node_elems ns USING (node_id) JOIN tmpl_size ts USING (template_name)
),
winner AS (
  SELECT node_id, template_name, score
  FROM (SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY score DESC, template_name) AS rk FROM scored_t)
  WHERE rk = 1
)
SELECT s.node_id, s.slot, s.func, s.tp, w.template_name, w.score, t.name, t.unit, t.role, true AS include_in_training
FROM winner w JOIN node_set s USING (node_id)
JOIN tmpl t ON t.template_name = w.template_name AND t.slot = s.slot AND t.func = s.func AND t.tp = s.tp
WHERE w.score >= 0.8"""
)

REFERENCE_SQL.update(
    {
        "discover_devices_job": DISCOVER_DEVICES_SQL,
        "label_channels_job": RESOLVE_ANNOTATIONS_SQL,
        "incremental_ingest_stream": INGEST_LOG_FILES_SQL,
        "merge_new_deliveries": INGEST_LOG_FILES_SQL,
        "stream_annotation_upserts": UPSERT_ANNOTATIONS_SQL,
        "stream_channel_stats": STREAM_CHANNEL_STATS_SQL,
        "stream_device_discovery": STREAM_DEVICE_DISCOVERY_SQL,
        "match_templates": MATCH_TEMPLATES_SQL,
    }
)
