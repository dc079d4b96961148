"""DuckDB statements of what the reports in :mod:`cross_device` return."""

from edgeloom.plans.link_state_sql import IDENTITY_GRAPH_SNAPSHOT_SQL

CROSS_DEVICE_PAIRS_SQL = f"""
WITH l AS ({IDENTITY_GRAPH_SNAPSHOT_SQL})
SELECT c.NodeYIdVal AS cookie, d.NodeYIdVal AS device, count(DISTINCT NodeXIdVal) AS individuals
FROM l c JOIN l d USING (NodeXIdVal)
WHERE starts_with(c.NodeYIdVal, 'NM') AND starts_with(d.NodeYIdVal, 'MB')
GROUP BY ALL
"""

DEVICE_OWNER_MAP_SQL = f"""
SELECT NodeYIdVal, NodeXIdVal, last_merged, count(*) OVER (PARTITION BY NodeYIdVal) AS contenders
FROM ({IDENTITY_GRAPH_SNAPSHOT_SQL})
QUALIFY row_number() OVER (PARTITION BY NodeYIdVal ORDER BY last_merged DESC, since, NodeXIdVal) = 1
"""
