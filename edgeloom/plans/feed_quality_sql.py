"""DuckDB statements of what the reports in :mod:`feed_quality` return."""

from edgeloom.plans.edge_reports_sql import RUN_FEED_SQL

_F = "string_split(line, chr(9))"

FEED_FAILFAST_SQL = f"""
SELECT object_key, count(*) AS bad_lines, min(line_no) AS first_bad_line
FROM feed_lines WHERE len({_F}) <> 3 GROUP BY object_key
"""

MALFORMED_LINE_QUARANTINE_SQL = f"""
SELECT object_key, line_no, line, CAST(len({_F}) AS INTEGER) AS field_count
FROM feed_lines WHERE len({_F}) <> 3
"""

FEED_QUALITY_PROFILE_SQL = f"""
WITH l AS (
  SELECT object_key, line, len({_F}) = 3 AS ok,
         nullif({_F}[1], '') AS d, nullif({_F}[2], '') AS i, nullif({_F}[3], '') AS h
  FROM feed_lines),
per AS (
  SELECT object_key, count(*) AS lines, count(*) FILTER (WHERE NOT ok) AS malformed,
    count(*) FILTER (WHERE ok AND d IS NULL) AS missing_device,
    count(*) FILTER (WHERE ok AND i IS NULL) AS missing_individual,
    count(*) FILTER (WHERE ok AND h IS NULL) AS missing_household,
    count(*) FILTER (WHERE ok AND i = '0') AS opt_outs,
    count(DISTINCT line) AS distinct_lines
  FROM l GROUP BY object_key)
SELECT s.object_key, coalesce(lines, 0) AS lines, coalesce(malformed, 0) AS malformed,
  coalesce(missing_device, 0) AS missing_device, coalesce(missing_individual, 0) AS missing_individual,
  coalesce(missing_household, 0) AS missing_household, coalesce(opt_outs, 0) AS opt_outs,
  coalesce(distinct_lines, 0) AS distinct_lines,
  coalesce(lines, 0) - coalesce(distinct_lines, 0) AS repeated_lines
FROM staged_files s LEFT JOIN per USING (object_key) WHERE NOT ends_with(s.object_key, '/')
"""

_ALL_ROWS = f"""
SELECT object_key, line_no, nullif({_F}[1], '') AS device_id, nullif({_F}[3], '') AS household_id
FROM feed_lines WHERE len({_F}) = 3
"""

ODD_SHAPE_REPORT_SQL = f"""
WITH r AS ({_ALL_ROWS})
SELECT object_key, line_no, 'device_household' AS issue, device_id AS value FROM r
  WHERE length(device_id) = 49 AND starts_with(device_id, 'hY')
UNION ALL
SELECT object_key, line_no, 'device_packed', device_id FROM r WHERE contains(device_id, '::')
UNION ALL
SELECT object_key, line_no, 'household_odd', household_id FROM r
  WHERE household_id IS NOT NULL AND household_id <> 'UNMATCHED'
    AND NOT (length(household_id) = 49 AND starts_with(household_id, 'hY'))
"""

CASE_VARIANT_REPORT_SQL = f"""
WITH r AS ({_ALL_ROWS})
SELECT object_key, line_no, 'household_variant' AS issue, household_id AS value FROM r
  WHERE upper(trim(household_id)) = 'UNMATCHED' AND household_id <> 'UNMATCHED'
UNION ALL
SELECT object_key, NULL, 'dataset_variant', t FROM (
  SELECT object_key, string_split(regexp_replace(object_key, '_+$', ''), '_')[-3] AS t
  FROM staged_files WHERE NOT ends_with(object_key, '/'))
WHERE lower(t) = 'cookie' AND t <> 'Cookie'
"""

DUPLICATE_LINES_SQL = """
SELECT object_key, line, count(*) AS occurrences, min(line_no) AS first_line_no
FROM feed_lines GROUP BY object_key, line HAVING count(*) > 1
"""

DUPLICATE_FILES_SQL = """
WITH f AS (
  SELECT object_key, count(*) AS lines, list(line_no ORDER BY line_no) AS nos,
         list(line ORDER BY line_no) AS texts
  FROM feed_lines GROUP BY object_key),
g AS (SELECT *, min(object_key) OVER (PARTITION BY lines, nos, texts) AS same_as FROM f)
SELECT object_key, same_as, lines FROM g WHERE object_key <> same_as
"""

FILE_SIZE_RECONCILE_SQL = """
SELECT s.object_key, s.size_bytes, p.expected_bytes, s.size_bytes = p.expected_bytes AS matches
FROM staged_files s JOIN (
  SELECT object_key, CAST(37 + sum(octet_length(encode(line)) + 1) AS BIGINT) AS expected_bytes
  FROM feed_lines GROUP BY object_key) p USING (object_key)
"""

AUDIT_SOURCES_SQL = f"""
SELECT 's3://idg-stage-7731/' || object_key AS source_location, CAST(feed_date AS DATE) AS effective_date,
       2 AS process_id, 's3://idg-sor-7731/sor/' AS destination, count(*) AS source_record_count
FROM ({RUN_FEED_SQL}) GROUP BY object_key, feed_date
"""
