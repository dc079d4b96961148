"""DuckDB statements of what the reports in :mod:`staging` return."""

_URI = "'s3://idg-stage-7731/' || object_key"
_TOK = "string_split(regexp_replace(object_key, '_+$', ''), '_')"
_STRICT = (
    "CASE WHEN regexp_full_match({t}, '[0-9]{{8}}') THEN CAST(try_strptime({t}, '%Y%m%d') AS DATE) END"
)

ELIGIBLE_SQL = """
SELECT object_key, size_bytes, last_modified FROM staged_files
WHERE starts_with(object_key, 'stage/idgraph/incr/') AND NOT ends_with(object_key, '/')
  AND NOT contains(substring(object_key, 20), '20240401')
"""

PENDING_SQL = f"""
SELECT e.* FROM ({ELIGIBLE_SQL}) e
WHERE NOT EXISTS (
  SELECT 1 FROM process_log p
  WHERE p.process_id = 2 AND p.process_status_id = 2
    AND p.source_location = 's3://idg-stage-7731/' || e.object_key
    AND p.start_time_utc > e.last_modified)
"""

_LATEST = """
SELECT source_location, arg_max(process_status_id, (start_time_utc, process_log_id)) AS last_status,
       max(start_time_utc) AS last_start
FROM process_log WHERE process_id = 2 GROUP BY source_location
"""

STAGED_MANIFEST_SQL = f"""
SELECT object_key, {_URI} AS uri, size_bytes, last_modified FROM staged_files
WHERE starts_with(object_key, 'stage/idgraph/') AND NOT ends_with(object_key, '/')
"""

ELIGIBLE_FILES_SQL = f"SELECT object_key, size_bytes FROM ({ELIGIBLE_SQL})"

PENDING_FILES_SQL = f"""
SELECT p.object_key, p.last_modified, l.last_status
FROM ({PENDING_SQL}) p LEFT JOIN ({_LATEST}) l ON l.source_location = 's3://idg-stage-7731/' || p.object_key
"""

OUTPUT_FILE_COUNT_SQL = f"""
SELECT count(*) AS files, CAST(coalesce(sum(size_bytes), 0) AS BIGINT) AS total_bytes,
       CAST(ceil(coalesce(sum(size_bytes), 0) / 1048576.0) AS BIGINT) AS n
FROM ({PENDING_SQL})
"""

PATH_METADATA_SQL = f"""
SELECT object_key, {_TOK}[-4] AS file_type, {_TOK}[-3] AS dataset_type, {_TOK}[-2] AS date_token,
       {_STRICT.format(t=_TOK + '[-2]')} AS feed_date
FROM staged_files WHERE NOT ends_with(object_key, '/')
"""

FEED_DATE_VALIDATION_SQL = f"""
SELECT object_key, {_TOK}[-2] AS date_token FROM staged_files
WHERE starts_with(object_key, 'stage/idgraph/') AND NOT ends_with(object_key, '/')
  AND {_STRICT.format(t=_TOK + '[-2]')} IS NULL
"""

LATE_FILES_SQL = f"""
SELECT object_key, feed_date, delivered, CAST(delivered - feed_date - 1 AS INTEGER) AS days_late FROM (
  SELECT object_key, {_STRICT.format(t=_TOK + '[-2]')} AS feed_date, CAST(last_modified AS DATE) AS delivered
  FROM staged_files WHERE starts_with(object_key, 'stage/idgraph/') AND NOT ends_with(object_key, '/'))
WHERE feed_date IS NOT NULL AND delivered - feed_date - 1 <> 0
"""

BACKLOG_BY_DATE_SQL = f"""
SELECT {_TOK}[-2] AS date_token, {_TOK}[-3] AS dataset_type, count(*) AS files,
       CAST(sum(size_bytes) AS BIGINT) AS bytes, min(last_modified) AS oldest_delivery
FROM ({PENDING_SQL}) GROUP BY ALL
"""

REDELIVERED_FILES_SQL = f"""
SELECT s.object_key, ok.succeeded_at, s.last_modified
FROM staged_files s JOIN (
  SELECT source_location, max(start_time_utc) AS succeeded_at FROM process_log
  WHERE process_id = 2 AND process_status_id = 2 GROUP BY source_location) ok
  ON ok.source_location = 's3://idg-stage-7731/' || s.object_key
WHERE NOT ends_with(s.object_key, '/') AND s.last_modified > ok.succeeded_at
"""

CHECK_AUDIT_SQL = f"""
SELECT s.object_key,
  CASE WHEN l.last_status IS NULL THEN 'missing'
       WHEN l.last_status = 1 THEN 'in_progress'
       WHEN l.last_status = 3 THEN 'failed'
       WHEN l.last_status = 2 AND l.last_start > s.last_modified THEN 'succeeded'
       WHEN l.last_status = 2 THEN 'redelivered' END AS state,
  l.last_start
FROM staged_files s
LEFT JOIN (
  SELECT source_location, arg_max(process_status_id, (start_time_utc, process_log_id)) AS last_status,
         arg_max(start_time_utc, (start_time_utc, process_log_id)) AS last_start
  FROM process_log WHERE process_id = 2 GROUP BY source_location) l
  ON l.source_location = 's3://idg-stage-7731/' || s.object_key
WHERE starts_with(s.object_key, 'stage/idgraph/incr/') AND NOT ends_with(s.object_key, '/')
"""
