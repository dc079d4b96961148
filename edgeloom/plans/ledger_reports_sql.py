"""DuckDB statements of what the reports in :mod:`ledger_reports` return."""

LEDGER_CURRENT_STATE_SQL = """
SELECT p.source_location, p.attempts, p.first_start, p.last_start, s.status_name AS last_status,
       CAST(p.effective AS DATE) AS feed_date
FROM (
  SELECT source_location, count(*) AS attempts, min(start_time_utc) AS first_start,
         max(start_time_utc) AS last_start,
         arg_max(process_status_id, (start_time_utc, process_log_id)) AS status_id,
         arg_max(effective_date_utc, (start_time_utc, process_log_id)) AS effective
  FROM process_log WHERE process_id = 2 AND source_location <> '' GROUP BY source_location) p
LEFT JOIN process_status s ON s.process_status_id = p.status_id
"""

LEDGER_RUN_SUMMARY_SQL = """
SELECT process_id, start_time_utc,
  count(*) FILTER (WHERE source_location <> '') AS files,
  count(*) FILTER (WHERE source_location <> '' AND process_status_id = 2) AS succeeded,
  count(*) FILTER (WHERE source_location <> '' AND process_status_id = 3) AS failed,
  count(*) FILTER (WHERE source_location <> '' AND process_status_id = 1) AS in_progress,
  count(*) FILTER (WHERE source_location = '') AS run_failures,
  CAST(epoch(max(end_time_utc)) - epoch(start_time_utc) AS BIGINT) AS seconds
FROM process_log GROUP BY process_id, start_time_utc
"""

STUCK_IN_PROGRESS_SQL = """
SELECT p.process_log_id, p.process_id, p.source_location, p.start_time_utc,
       (epoch_us(TIMESTAMP '2024-04-02 02:00:00') - epoch_us(p.start_time_utc)) / 3600000000.0 AS hours_stuck
FROM process_log p
WHERE p.process_status_id = 1 AND p.start_time_utc < TIMESTAMP '2024-04-01 02:00:00'
  AND NOT EXISTS (SELECT 1 FROM process_log q WHERE q.process_id = p.process_id
                  AND q.source_location = p.source_location AND q.start_time_utc > p.start_time_utc)
"""

FAILED_FILES_WITH_ERRORS_SQL = """
SELECT p.process_log_id, p.source_location, p.start_time_utc, coalesce(d.details, 0) AS details,
       split_part(d.first_description, chr(10), 1) AS error_head
FROM process_log p LEFT JOIN (
  SELECT process_log_id, count(*) AS details, arg_min(log_description, process_detail_log_id) AS first_description
  FROM process_detail_log GROUP BY process_log_id) d USING (process_log_id)
WHERE p.process_status_id = 3
"""

ERROR_SUMMARY_SQL = """
SELECT split_part(d.log_description, chr(10), 1) AS error_head, count(*) AS details,
       count(DISTINCT (p.process_id, p.start_time_utc)) AS runs,
       count(DISTINCT CASE WHEN p.source_location <> '' THEN p.source_location END) AS files,
       min(p.start_time_utc) AS first_seen, max(p.start_time_utc) AS last_seen
FROM process_detail_log d JOIN process_log p USING (process_log_id)
GROUP BY 1
"""

PROCESSING_LATENCY_SQL = """
SELECT CAST(effective AS DATE) AS feed_date, count(*) AS files,
       min(h) AS min_hours, avg(h) AS avg_hours, max(h) AS max_hours
FROM (
  SELECT source_location, effective, (epoch_us(first_ok) - epoch_us(effective)) / 3600000000.0 AS h
  FROM (
    SELECT source_location, min(start_time_utc) AS first_ok,
           arg_min(effective_date_utc, (start_time_utc, process_log_id)) AS effective
    FROM process_log WHERE process_id = 2 AND process_status_id = 2 AND source_location <> ''
    GROUP BY source_location))
GROUP BY 1
"""

ATTEMPT_DISTRIBUTION_SQL = """
SELECT attempts, count(*) AS files, count(*) FILTER (WHERE last_status <> 2) AS unfinished
FROM (SELECT source_location, count(*) AS attempts,
             arg_max(process_status_id, (start_time_utc, process_log_id)) AS last_status
      FROM process_log WHERE process_id = 2 AND source_location <> '' GROUP BY source_location)
GROUP BY attempts
"""
