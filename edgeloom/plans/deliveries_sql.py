"""DuckDB statements of what the reports in :mod:`deliveries` return."""

ATTEMPT_COPIES_SQL = """
WITH a AS (
  SELECT process_log_id, source_location, start_time_utc, split_part(source_location, '/', -1) AS name
  FROM process_log WHERE process_id = 2 AND source_location <> ''
),
c AS (
  SELECT object_key, last_modified, split_part(object_key, '/', -1) AS name
  FROM staged_files WHERE NOT ends_with(object_key, '/')
)
SELECT process_log_id, source_location, start_time_utc,
       arg_max(object_key, (last_modified, object_key)) FILTER (WHERE last_modified < start_time_utc) AS object_key,
       max(last_modified) FILTER (WHERE last_modified < start_time_utc) AS copy_modified,
       count(*) FILTER (WHERE last_modified >= start_time_utc) AS newer_copies
FROM a LEFT JOIN c USING (name) GROUP BY 1, 2, 3
"""

OUTPUT_FILE_RUNS_SQL = """
WITH files AS (
  SELECT run_id, log_id, min(started_at) AS started, arg_max(status_id, seq) AS status_id
  FROM ledger_events WHERE process_id = 2 AND source_path <> '' GROUP BY 1, 2
),
runs AS (
  SELECT run_id, min(started) AS run_started, count(*) AS run_files,
         count(*) FILTER (WHERE status_id = 2) AS run_succeeded
  FROM files GROUP BY 1
),
f AS (
  SELECT part_file, last_modified, (
    SELECT arg_max(run_id, (run_started, run_id)) FROM runs WHERE run_started <= last_modified
  ) AS run_id
  FROM sor_files
  WHERE starts_with(part_file, 'LV/incr/') AND starts_with(split_part(part_file, '/', -1), 'part-')
)
SELECT part_file, last_modified, run_id, run_started, run_files, run_succeeded FROM f LEFT JOIN runs USING (run_id)
"""

# Lists every expected day, then groups the missing ones that follow each other.
DELIVERY_GAPS_SQL = r"""
WITH keys AS (
  SELECT object_key FROM staged_files
  WHERE starts_with(object_key, 'stage/idgraph/incr/') AND NOT ends_with(object_key, '/')
  UNION ALL
  SELECT substr(source_location, length('s3://idg-stage-7731/') + 1) FROM process_log
  WHERE process_id = 2 AND starts_with(source_location, 's3://idg-stage-7731/stage/idgraph/incr/')
),
tokens AS (SELECT string_split(rtrim(object_key, '_'), '_') AS t FROM keys),
delivered AS (
  SELECT DISTINCT t[-3] AS dataset_type, try_strptime(t[-2], '%Y%m%d')::DATE AS day
  FROM tokens WHERE len(t) >= 3 AND regexp_full_match(t[-2], '[0-9]{8}')
),
d AS (SELECT * FROM delivered WHERE day < DATE '2024-04-01'),
missing AS (
  SELECT dataset_type, unnest(generate_series(min(day), DATE '2024-03-31', INTERVAL 1 DAY))::DATE AS day
  FROM d GROUP BY 1
  EXCEPT SELECT * FROM d
),
runs AS (SELECT *, day - row_number() OVER (PARTITION BY dataset_type ORDER BY day)::INT AS run FROM missing)
SELECT dataset_type, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS days
FROM runs GROUP BY dataset_type, run
"""
