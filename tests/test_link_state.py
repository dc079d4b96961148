import pytest

from edgeloom.plans import link_state as K
from edgeloom.plans import link_state_sql as S
from tests.oracle import assert_same, duck

CASES = [
    (K.identity_graph_snapshot, S.IDENTITY_GRAPH_SNAPSHOT_SQL),
    (K.graph_change_feed, S.GRAPH_CHANGE_FEED_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, data_root, scale, query, sql):
    tables = f"{data_root}/{scale}"
    assert_same(query(spark, tables), duck(tables), sql)


def test_links_follow_their_changes(spark):
    # Made-up changes, dates shortened to one digit.
    rows = [
        ("LVa", "NM1", "1", "merge"), ("LVb", "NM1", "2", "merge"), ("LV0", "NM1", "3", "detach"),
        ("LVa", "NM1", "3", "merge"),  # merged again on the day it ended: never stops
        ("LVa", "NM1", "4", "merge"), ("LVa", "NM1", "4", "merge"),
        ("LV0", "NM2", "1", "detach"), ("LVa", "NM2", "2", "merge"), ("LV0", "NM2", "5", "detach"),
        ("LV0", "NM2", "6", "detach"), ("LVa", "NM2", "7", "merge"),
        ("LV0", "NM3", "1", "merge"),  # the opt-out individual links nothing
    ]
    log = spark.createDataFrame(rows, "NodeXIdVal string, NodeYIdVal string, date string, type string")
    assert sorted(tuple(r) for r in K.links_that_hold(log).collect()) == [
        ("LVa", "NM1", "3", "4"), ("LVa", "NM2", "7", "7"),
    ]
    assert sorted(tuple(r) for r in K.link_changes(log).collect()) == [
        ("1", "LVa", "NM1", "added"), ("2", "LVa", "NM2", "added"), ("2", "LVb", "NM1", "added"),
        ("3", "LVb", "NM1", "removed"), ("5", "LVa", "NM2", "removed"), ("7", "LVa", "NM2", "added"),
    ]
