import pytest

from edgeloom.plans import edge_reports as R
from edgeloom.plans import edge_reports_sql as S
from tests.oracle import assert_same, duck

CASES = [
    (R.feed_scan, S.FEED_SCAN_SQL),
    (R.edge_build, S.RUN_EDGES_SQL),
    (R.edge_build_skip_missing, S.RUN_EDGES_SKIP_MISSING_SQL),
    (R.exploded_pairs, S.EXPLODED_PAIRS_SQL),
    (R.node_y_classes, S.NODE_Y_CLASSES_SQL),
    (R.check_node_counts, S.CHECK_NODE_COUNTS_SQL),
    (R.daily_edge_counts, S.DAILY_EDGE_COUNTS_SQL),
    (R.individual_device_degree, S.INDIVIDUAL_DEVICE_DEGREE_SQL),
    (R.top_individuals_by_devices, S.TOP_INDIVIDUALS_BY_DEVICES_SQL),
    (R.shared_devices, S.SHARED_DEVICES_SQL),
    (R.spurious_null_links, S.SPURIOUS_NULL_LINKS_SQL),
    (R.merge_detach_conflicts, S.MERGE_DETACH_CONFLICTS_SQL),
    (R.household_sizes, S.HOUSEHOLD_SIZES_SQL),
    (R.opt_out_share_daily, S.OPT_OUT_SHARE_DAILY_SQL),
    (R.edges_by_file, S.EDGES_BY_FILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, data_root, scale, query, sql):
    tables = f"{data_root}/{scale}"
    assert_same(query(spark, tables), duck(tables), sql)
