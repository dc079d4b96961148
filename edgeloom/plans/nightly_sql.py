"""DuckDB statements of what the nightly queries in :mod:`nightly` return."""

from edgeloom.plans.edge_reports_sql import edges_sql, feed_sql
from edgeloom.plans.staging_sql import PENDING_SQL

_PENDING_FEED = feed_sql(f"object_key IN (SELECT object_key FROM ({PENDING_SQL}))")

INCREMENTAL_INGEST_SQL = edges_sql(_PENDING_FEED)

INCREMENTAL_INGEST_RERUN_SQL = f"""
SELECT *, CAST(2 AS BIGINT) AS copies FROM ({INCREMENTAL_INGEST_SQL})
"""

FILES_TO_RETIRE_SQL = f"""
SELECT p.object_key, EXISTS (SELECT 1 FROM feed_lines l WHERE l.object_key = p.object_key) AS had_data
FROM ({PENDING_SQL}) p
"""
