"""DuckDB statements of what the reports in :mod:`store_reports` return."""

from edgeloom.plans.edge_reports_sql import RUN_EDGES_SQL

_KEY = ("NodeXProvider, NodeXIdVal, NodeXIdType, LinkProvider, LinkProviderType, "
        "LinkProviderCustomVal, NodeYProvider, NodeYIdVal, NodeYIdType")
_ALL = _KEY + ", date, type"

CHECK_LAYOUT_SQL = """
SELECT date, type, count(DISTINCT part_file) AS files, count(*) AS rows FROM sor_edges GROUP BY ALL
"""

STORE_NODE_COUNTS_DAILY_SQL = """
SELECT date, node_type, count(DISTINCT node) AS nodes FROM (
  SELECT date, 'INDL' AS node_type, NodeXIdVal AS node FROM sor_edges
  UNION ALL SELECT date, NodeYIdType, NodeYIdVal FROM sor_edges)
GROUP BY ALL
"""

REPEATED_EDGES_SQL = f"""
SELECT {_KEY}, type, count(*) AS rows, count(DISTINCT date) AS dates, min(date) AS first_date,
       max(date) AS last_date
FROM sor_edges GROUP BY {_KEY}, type HAVING count(*) > 1
"""

NOVEL_EDGES_SQL = f"""
SELECT {_ALL} FROM ({RUN_EDGES_SQL}) n
WHERE NOT EXISTS (SELECT 1 FROM sor_edges s WHERE
  s.NodeXProvider = n.NodeXProvider AND s.NodeXIdVal = n.NodeXIdVal AND s.NodeXIdType = n.NodeXIdType
  AND s.LinkProvider = n.LinkProvider AND s.LinkProviderType = n.LinkProviderType
  AND s.LinkProviderCustomVal = n.LinkProviderCustomVal AND s.NodeYProvider = n.NodeYProvider
  AND s.NodeYIdVal = n.NodeYIdVal AND s.NodeYIdType = n.NodeYIdType AND s.type = n.type)
"""

_HISTORY = f"(SELECT {_ALL} FROM sor_edges UNION ALL SELECT {_ALL} FROM ({RUN_EDGES_SQL}))"

DEVICE_FIRST_LAST_SEEN_SQL = f"""
SELECT NodeYIdVal, min(NodeYIdType) AS NodeYIdType, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS dates, count(DISTINCT NodeXIdVal) AS individuals
FROM {_HISTORY} WHERE type = 'merge' AND NodeYIdVal NOT IN ('NMnull', 'MBnull')
GROUP BY NodeYIdVal
"""

OPTED_OUT_DEVICES_SQL = f"""
SELECT NodeYIdVal, min(date) FILTER (WHERE type = 'detach') AS first_detach,
       max(date) FILTER (WHERE type = 'detach') AS last_detach,
       count(DISTINCT date) FILTER (WHERE type = 'detach') AS detach_dates,
       coalesce(max(date) FILTER (WHERE type = 'merge') > max(date) FILTER (WHERE type = 'detach'), false)
         AS merged_after
FROM {_HISTORY} GROUP BY NodeYIdVal HAVING count(*) FILTER (WHERE type = 'detach') > 0
"""

STORE_EDGES_FOR_DATES_SQL = f"""
SELECT {_ALL} FROM sor_edges WHERE type = 'merge' AND date BETWEEN '2024-03-01' AND '2024-03-07'
"""

STORE_UPSERT_SQL = f"""
SELECT DISTINCT {_ALL} FROM {_HISTORY}
"""

EDGE_SINK_SQL = RUN_EDGES_SQL

SKIP_EMPTY_WRITE_SQL = f"""
SELECT date, type, count(*) AS rows FROM ({RUN_EDGES_SQL}) WHERE type = 'detach' GROUP BY ALL
"""

INDIVIDUAL_FIRST_LAST_SEEN_SQL = f"""
SELECT NodeXIdVal, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS dates,
       count(DISTINCT NodeYIdVal) AS y_nodes
FROM {_HISTORY} WHERE type = 'merge' AND NodeXIdVal <> 'LV0' AND NodeYIdVal NOT IN ('NMnull', 'MBnull')
GROUP BY NodeXIdVal
"""

STORE_RETENTION_SQL = """
SELECT regexp_extract(part_file, 'date=([^/]*)/', 1) AS date, regexp_extract(part_file, 'type=([^/]*)/', 1) AS type,
       count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes, max(last_modified) AS last_written
FROM sor_files
WHERE regexp_full_match(part_file, 'LV/incr/date=[0-9]{4}-[0-9]{2}-[0-9]{2}/type=(merge|detach)/part-[^/]*')
  AND regexp_extract(part_file, 'date=([^/]*)/', 1) < '2024-03-01'
GROUP BY ALL
"""

EDGE_COUNT_CUBE_SQL = """
SELECT date, type, NodeYIdType, grouping(date) = 1 AS all_dates, grouping(type) = 1 AS all_types,
       grouping(NodeYIdType) = 1 AS all_y_types, count(*) AS edges,
       count(DISTINCT NodeXIdVal) AS individuals, count(DISTINCT NodeYIdVal) AS y_nodes
FROM sor_edges GROUP BY CUBE (date, type, NodeYIdType)
"""

RUN_EDGE_DELTA_SQL = f"""
WITH e AS ({RUN_EDGES_SQL}),
s AS (SELECT DISTINCT NodeXProvider, NodeXIdVal, NodeXIdType, LinkProvider, LinkProviderType,
             LinkProviderCustomVal, NodeYProvider, NodeYIdVal, NodeYIdType, type, true AS seen FROM sor_edges)
SELECT date, type, count(*) AS edges, count(*) FILTER (WHERE seen IS NULL) AS new_edges,
       count(*) FILTER (WHERE seen) AS repeated_edges
FROM e LEFT JOIN s USING (NodeXProvider, NodeXIdVal, NodeXIdType, LinkProvider, LinkProviderType,
                          LinkProviderCustomVal, NodeYProvider, NodeYIdVal, NodeYIdType, type)
GROUP BY date, type
"""
