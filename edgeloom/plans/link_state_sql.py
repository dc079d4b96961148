"""DuckDB statements of what the reports in :mod:`link_state` return."""

from edgeloom.plans.edge_reports_sql import RUN_EDGES_SQL

_LOG = f"""
log AS (
  SELECT DISTINCT NodeXIdVal AS x, NodeYIdVal AS y, date, type
  FROM (SELECT NodeXIdVal, NodeYIdVal, date, type FROM sor_edges
        UNION ALL SELECT NodeXIdVal, NodeYIdVal, date, type FROM ({RUN_EDGES_SQL}))
  WHERE date IS NOT NULL AND NodeYIdVal NOT IN ('NMnull', 'MBnull')
),
m AS (SELECT x, y, date FROM log WHERE type = 'merge' AND x <> 'LV0'),
d AS (SELECT DISTINCT y, date FROM log WHERE type = 'detach')
"""

IDENTITY_GRAPH_SNAPSHOT_SQL = f"""
WITH {_LOG}
SELECT x AS NodeXIdVal, y AS NodeYIdVal, min(date) AS since, max(date) AS last_merged
FROM m WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.y = m.y AND d.date > m.date)
GROUP BY x, y
"""

# Plays every date on which a link could change and compares its state with
# the state at the date before.
GRAPH_CHANGE_FEED_SQL = f"""
WITH {_LOG},
points AS (
  SELECT x, y, date, true AS held FROM m
  UNION ALL
  SELECT l.x, l.y, d.date, false FROM (SELECT DISTINCT x, y FROM m) l JOIN d USING (y)
),
states AS (SELECT x, y, date, bool_or(held) AS held FROM points GROUP BY ALL),
steps AS (
  SELECT *, coalesce(lag(held) OVER (PARTITION BY x, y ORDER BY date), false) AS before FROM states
)
SELECT date, x AS NodeXIdVal, y AS NodeYIdVal, CASE WHEN held THEN 'added' ELSE 'removed' END AS change
FROM steps WHERE held <> before
"""
