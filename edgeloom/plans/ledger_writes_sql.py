"""DuckDB statements of what the steps in :mod:`ledger_writes` leave behind."""

from edgeloom.plans.edge_reports_sql import RUN_FEED_SQL

AUDIT_OPEN_SQL = f"""
SELECT lower(sha256('r-20240402:' || src)) AS log_id, 'r-20240402' AS run_id, CAST(0 AS INTEGER) AS seq,
  src AS source_path, 's3://idg-sor-7731/sor/' AS destination, s.last_modified AS mtime,
  n AS source_record_count, CAST(feed_date AS DATE) AS effective_date,
  TIMESTAMP '2024-04-02 02:00:00' AS started_at, TIMESTAMP '2024-04-02 02:00:00' AS ended_at,
  CAST(2 AS INTEGER) AS process_id, CAST(1 AS INTEGER) AS status_id
FROM (SELECT object_key, 's3://idg-stage-7731/' || object_key AS src, feed_date, count(*) AS n
      FROM ({RUN_FEED_SQL}) GROUP BY object_key, feed_date) f
LEFT JOIN staged_files s USING (object_key)
"""

AUDIT_CLOSE_SQL = f"""
SELECT log_id, run_id, CAST(1 AS INTEGER) AS seq, source_path, destination, mtime, source_record_count,
  effective_date, started_at, TIMESTAMP '2024-04-02 02:40:00' AS ended_at, process_id,
  CAST(2 AS INTEGER) AS status_id
FROM ({AUDIT_OPEN_SQL})
"""

AUDIT_ERROR_DETAIL_SQL = f"""
SELECT log_id, 'ERROR' AS log_type, 'write failed: destination not writable' AS description
FROM ({AUDIT_OPEN_SQL})
"""

AUDIT_RUN_FAILURE_SQL = """
SELECT lower(sha256('r-20240402:')) AS log_id, 'r-20240402' AS run_id, CAST(0 AS INTEGER) AS seq,
  '' AS source_path, '' AS destination, CAST(NULL AS TIMESTAMP) AS mtime, CAST(0 AS BIGINT) AS source_record_count,
  DATE '2024-04-02' AS effective_date, TIMESTAMP '2024-04-02 02:00:00' AS started_at,
  TIMESTAMP '2024-04-02 02:00:00' AS ended_at, CAST(2 AS INTEGER) AS process_id, CAST(3 AS INTEGER) AS status_id
"""

LEDGER_MIGRATION_SQL = """
WITH r AS (SELECT * FROM process_log WHERE process_id = 2),
e AS (
  SELECT *, 0 AS seq, CASE WHEN source_location = '' THEN end_time_utc ELSE start_time_utc END AS ended_at,
         CASE WHEN source_location = '' THEN process_status_id ELSE 1 END AS status_id
  FROM r
  UNION ALL
  SELECT *, 1, end_time_utc, process_status_id FROM r WHERE source_location <> '' AND process_status_id <> 1
)
SELECT lpad(CAST(process_log_id AS VARCHAR), 20, '0') AS log_id,
       'legacy-' || strftime(start_time_utc, '%Y%m%dT%H%M%S.%f') AS run_id, CAST(seq AS INTEGER) AS seq,
       source_location AS source_path, destination_location AS destination, CAST(NULL AS TIMESTAMP) AS mtime,
       CAST(source_record_count AS BIGINT) AS source_record_count, CAST(effective_date_utc AS DATE) AS effective_date,
       start_time_utc AS started_at, ended_at, process_id, CAST(status_id AS INTEGER) AS status_id
FROM e
"""
