"""DuckDB statements of what the reports in :mod:`edge_reports` return.

They read the tables as views named after them and restate each report
independently of Spark, so tests can compare the two.  The run is the
default one: incremental keys, held back on ``20240401``.
"""


def feed_sql(where: str) -> str:
    """Well-formed lines of the feed_lines rows matching ``where``, typed."""
    return f"""
SELECT object_key, line_no,
       nullif(f[1], '') AS device_id,
       nullif(f[2], '') AS individual_id,
       nullif(f[3], '') AS household_id,
       CASE WHEN regexp_full_match(toks[-2], '[0-9]{{8}}')
            THEN strftime(try_strptime(toks[-2], '%Y%m%d'), '%Y-%m-%d') END AS feed_date,
       toks[-3] AS dataset_type
FROM (
  SELECT object_key, line_no, string_split(line, chr(9)) AS f,
         string_split(regexp_replace(object_key, '_+$', ''), '_') AS toks
  FROM feed_lines
  WHERE {where}
)
WHERE len(f) = 3
"""


def pieces_sql(feed: str) -> str:
    """Candidate Y pieces of each feed row, missing individuals included."""
    return f"""
WITH feed AS ({feed}),
packed AS (
  SELECT *, CASE WHEN household_id = 'UNMATCHED' THEN device_id
                 ELSE coalesce(device_id, 'null') || '::' || coalesce(household_id, 'null') END AS p
  FROM feed
)
SELECT object_key, line_no, individual_id, dataset_type, feed_date,
       CAST(generate_subscripts(string_split(p, '::'), 1) AS INTEGER) AS piece_index,
       unnest(string_split(p, '::')) AS piece
FROM packed WHERE p IS NOT NULL
"""


_CLASSES = """
    CASE WHEN length(piece) = 49 AND starts_with(piece, 'hY') THEN 'HOUSEH'
         WHEN dataset_type = 'Cookie' THEN 'COOKIE' ELSE 'DEVICE' END AS node_y_type,
    CASE WHEN length(piece) = 49 AND starts_with(piece, 'hY') THEN 'LV'
         WHEN dataset_type = 'Cookie' THEN 'NM' ELSE 'MB' END AS node_y_provider
"""


def edges_sql(feed: str) -> str:
    """The distinct edges of the feed rows."""
    return f"""
WITH pieces AS ({pieces_sql(feed)}),
typed AS (SELECT *, {_CLASSES} FROM pieces WHERE individual_id IS NOT NULL)
SELECT DISTINCT 'LV' AS NodeXProvider, 'LV' || individual_id AS NodeXIdVal, 'INDL' AS NodeXIdType,
  'LV' AS LinkProvider, 'DT' AS LinkProviderType, substring(individual_id, 1, 2) AS LinkProviderCustomVal,
  node_y_provider AS NodeYProvider, node_y_provider || piece AS NodeYIdVal, node_y_type AS NodeYIdType,
  feed_date AS date, CASE WHEN individual_id = '0' THEN 'detach' ELSE 'merge' END AS type
FROM typed WHERE node_y_type <> 'HOUSEH'
"""


# The run's well-formed lines as typed rows.
RUN_FEED_SQL = feed_sql(
    "starts_with(object_key, 'stage/idgraph/incr/') AND NOT contains(object_key, '20240401')"
)

# Candidate Y pieces of each run line, missing individuals included.
RUN_PIECES_SQL = pieces_sql(RUN_FEED_SQL)

# The run's distinct edges.
RUN_EDGES_SQL = edges_sql(RUN_FEED_SQL)

# The run's edges when missing values add no piece.
RUN_EDGES_SKIP_MISSING_SQL = f"""
WITH feed AS ({RUN_FEED_SQL}),
lists AS (
  SELECT *, string_split(CASE WHEN household_id = 'UNMATCHED' OR household_id IS NULL THEN device_id
                              WHEN device_id IS NULL THEN household_id
                              ELSE device_id || '::' || household_id END, '::') AS l
  FROM feed WHERE individual_id IS NOT NULL
),
pieces AS (SELECT *, unnest(l) AS piece FROM lists WHERE l IS NOT NULL),
typed AS (SELECT *, {_CLASSES} FROM pieces)
SELECT DISTINCT 'LV' AS NodeXProvider, 'LV' || individual_id AS NodeXIdVal, 'INDL' AS NodeXIdType,
  'LV' AS LinkProvider, 'DT' AS LinkProviderType, substring(individual_id, 1, 2) AS LinkProviderCustomVal,
  node_y_provider AS NodeYProvider, node_y_provider || piece AS NodeYIdVal, node_y_type AS NodeYIdType,
  feed_date AS date, CASE WHEN individual_id = '0' THEN 'detach' ELSE 'merge' END AS type
FROM typed WHERE node_y_type <> 'HOUSEH'
"""

FEED_SCAN_SQL = RUN_FEED_SQL

EXPLODED_PAIRS_SQL = f"""
SELECT object_key, line_no, piece_index, piece FROM ({RUN_PIECES_SQL})
"""

NODE_Y_CLASSES_SQL = f"""
SELECT piece, dataset_type, node_y_type, node_y_provider, node_y_provider || piece AS node_y_id
FROM (SELECT DISTINCT piece, dataset_type FROM ({RUN_PIECES_SQL})), LATERAL (SELECT {_CLASSES})
"""

CHECK_NODE_COUNTS_SQL = f"""
WITH e AS ({RUN_EDGES_SQL})
SELECT node_type, count(DISTINCT node) AS nodes FROM (
  SELECT 'INDL' AS node_type, NodeXIdVal AS node FROM e
  UNION ALL SELECT NodeYIdType, NodeYIdVal FROM e)
GROUP BY node_type
"""

DAILY_EDGE_COUNTS_SQL = f"""
SELECT date, type, NodeYIdType, count(*) AS edges, count(DISTINCT NodeXIdVal) AS individuals,
       count(DISTINCT NodeYIdVal) AS y_nodes
FROM ({RUN_EDGES_SQL}) GROUP BY ALL
"""

INDIVIDUAL_DEVICE_DEGREE_SQL = f"""
SELECT NodeXIdVal,
  count(DISTINCT CASE WHEN NodeYIdType = 'COOKIE' THEN NodeYIdVal END) AS cookies,
  count(DISTINCT CASE WHEN NodeYIdType = 'DEVICE' THEN NodeYIdVal END) AS devices,
  count(DISTINCT date) AS dates
FROM ({RUN_EDGES_SQL}) WHERE type = 'merge' GROUP BY NodeXIdVal
"""

TOP_INDIVIDUALS_BY_DEVICES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY y_nodes DESC, NodeXIdVal) AS INTEGER) AS rank, NodeXIdVal, y_nodes
FROM (SELECT NodeXIdVal, count(DISTINCT NodeYIdVal) AS y_nodes FROM ({RUN_EDGES_SQL})
      WHERE type = 'merge' AND NodeYIdVal NOT IN ('NMnull', 'MBnull') GROUP BY NodeXIdVal)
ORDER BY y_nodes DESC, NodeXIdVal LIMIT 20
"""

SHARED_DEVICES_SQL = f"""
SELECT NodeYIdVal, NodeYIdType, count(DISTINCT NodeXIdVal) AS individuals, count(DISTINCT date) AS dates
FROM ({RUN_EDGES_SQL}) WHERE type = 'merge' GROUP BY NodeYIdVal, NodeYIdType
HAVING count(DISTINCT NodeXIdVal) >= 5
"""

SPURIOUS_NULL_LINKS_SQL = f"""
SELECT date, NodeYIdVal, type, count(DISTINCT NodeXIdVal) AS individuals
FROM ({RUN_EDGES_SQL}) WHERE NodeYIdVal IN ('NMnull', 'MBnull') GROUP BY ALL
"""

MERGE_DETACH_CONFLICTS_SQL = f"""
SELECT date, NodeYIdVal, NodeYIdType,
       count(DISTINCT CASE WHEN type = 'merge' THEN NodeXIdVal END) AS merge_individuals
FROM ({RUN_EDGES_SQL}) GROUP BY date, NodeYIdVal, NodeYIdType
HAVING bool_or(type = 'detach') AND bool_or(type = 'merge')
"""

HOUSEHOLD_SIZES_SQL = f"""
SELECT household_id, count(DISTINCT individual_id) AS individuals, count(DISTINCT device_id) AS devices,
       count(*) AS lines
FROM ({RUN_FEED_SQL})
WHERE length(household_id) = 49 AND starts_with(household_id, 'hY')
  AND individual_id IS NOT NULL AND individual_id <> '0'
GROUP BY household_id
"""

OPT_OUT_SHARE_DAILY_SQL = f"""
SELECT feed_date, dataset_type, count(*) AS lines, count(*) FILTER (WHERE individual_id = '0') AS opt_outs,
       CAST(count(*) FILTER (WHERE individual_id = '0') AS DOUBLE) / count(*) AS share
FROM ({RUN_FEED_SQL}) GROUP BY ALL
"""

EDGES_BY_FILE_SQL = f"""
WITH pieces AS ({RUN_PIECES_SQL}),
typed AS (SELECT *, {_CLASSES} FROM pieces WHERE individual_id IS NOT NULL),
fe AS (SELECT DISTINCT object_key, individual_id, node_y_provider, node_y_type, piece, feed_date
       FROM typed WHERE node_y_type <> 'HOUSEH'),
shared AS (SELECT individual_id, node_y_provider, node_y_type, piece, feed_date, count(*) AS files
           FROM fe GROUP BY ALL),
per_file AS (SELECT object_key, count(*) AS edges, count(*) FILTER (WHERE files = 1) AS unique_edges
             FROM fe JOIN shared USING (individual_id, node_y_provider, node_y_type, piece, feed_date)
             GROUP BY object_key),
lines AS (SELECT object_key, count(*) AS lines FROM ({RUN_FEED_SQL}) GROUP BY object_key)
SELECT l.object_key, l.lines, coalesce(p.edges, 0) AS edges, coalesce(p.unique_edges, 0) AS unique_edges
FROM lines l LEFT JOIN per_file p USING (object_key)
"""
