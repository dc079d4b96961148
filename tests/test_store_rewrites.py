import os
import uuid

import pytest

from edgeloom.operators.edges import EDGE_COLUMNS, build_edges
from edgeloom.plans.store_rewrites import erase_opted_out, relabelled_edges, replace_run_edges
from edgeloom.sources import published as P

SCHEMA = ", ".join(f"{c} string" for c in EDGE_COLUMNS)


def _edge(x, y, date, kind="merge", y_type="COOKIE"):
    return ("LV", x, "INDL", "LV", "DT", x[2:4], "NM", y, y_type, date, kind)


def _rows(df):
    return sorted((r.NodeXIdVal, r.NodeYIdVal, r.date or "", r.type) for r in df.collect())


@pytest.fixture
def store(spark, tmp_path):
    """A new store with the edges below, and the folder of its files."""
    name = f"edges_{uuid.uuid4().hex}"
    P.publish_edges(spark.createDataFrame(EDGES, SCHEMA), name, str(tmp_path), "first")
    return name, str(tmp_path)


# Made-up edges: repeats, an undated row, and an opt-out.
EDGES = [
    _edge("LVa", "NM1", "2024-01-01"), _edge("LVa", "NM1", "2024-01-01"), _edge("LVb", "NM2", "2024-01-01"),
    _edge("LVa", "NM1", "2024-01-03"), _edge("LVa", "NM1", None), _edge("LV0", "NM1", "2024-01-03", "detach"),
    _edge("LVc", "NMnull", "2024-01-01"), _edge("LV0", "NMnull", "2024-01-03", "detach"),
    _edge("LVb", "NM2", "2024-01-02"),
]


def test_compaction_drops_repeats_inside_directories(spark, store):
    report = {(r.date, r.type): (r.rows_before, r.rows_after, r.files_after) for r in P.compact(spark, *store, 1).collect()}
    assert report[("2024-01-01", "merge")] == (4, 3, 1) and report[(None, "merge")] == (1, 1, 1)
    assert _rows(spark.table(store[0])) == _rows(spark.createDataFrame(list(set(EDGES)), SCHEMA))


def test_run_is_published_once_and_whole(spark, store):
    name, folder = store
    run = spark.createDataFrame([EDGES[0], _edge("LVz", "NM'9\\", "2024-02-01")], SCHEMA)
    reader = spark.table(name)
    P.stage_edges(run, name, folder, "run")  # stopped here
    assert _rows(spark.table(name)) == _rows(spark.createDataFrame(EDGES, SCHEMA))
    assert P.publish_edges(run, name, folder, "run") and not P.publish_edges(run, name, folder, "run")
    assert _rows(spark.table(name)) == sorted(_rows(spark.createDataFrame(EDGES, SCHEMA)) + _rows(run))
    assert P.published_steps(spark, name) == ["first", "run"]
    P.compact(spark, name, folder, 1)
    # Who began before still reads the old version, and the run stays known.
    assert _rows(reader) == _rows(spark.createDataFrame(EDGES, SCHEMA))
    assert not P.publish_edges(run, name, folder, "run")


def test_only_the_directories_asked_for_are_read(spark, store):
    plan = spark.table(store[0]).where("date = '2024-01-03' AND type = 'merge'")._jdf.queryExecution().executedPlan()
    assert "PartitionFilters: [isnotnull(date" in plan.toString()
    assert len(spark.table(store[0]).where("date = '2024-01-03' AND type = 'merge'").collect()) == 1


def test_failed_rewrite_leaves_the_store_alone(spark, store, monkeypatch):
    def fail(*args):
        raise OSError("storage gone")

    monkeypatch.setattr(P, "publish", fail)
    with pytest.raises(OSError):
        P.compact(spark, *store, 1)
    assert _rows(spark.table(store[0])) == _rows(spark.createDataFrame(EDGES, SCHEMA))


def test_rewrite_never_drops_edges_published_meanwhile(spark, store, monkeypatch):
    name, folder = store
    stage, late = P.stage_edges, spark.createDataFrame([_edge("LVz", "NM9", "2024-01-01")], SCHEMA)

    def stage_then_publish(*args):
        table = stage(*args)
        P.publish(spark, name, "late", stage(late, name, folder, "late"))
        return table

    monkeypatch.setattr(P, "stage_edges", stage_then_publish)
    with pytest.raises(P.StoreChanged):
        P.compact(spark, name, folder, 1)
    assert spark.table(name).count() == len(EDGES) + 1


def test_erasure_ends_at_the_last_opt_out(spark, store):
    name, folder = store
    got = sorted(tuple(r) for r in erase_opted_out(spark, name, folder).collect())
    assert got == [("2024-01-01", 4, 2, 1), ("2024-01-02", 1, 1, 0), ("2024-01-03", 1, 1, 0)]
    assert _rows(spark.table(name)) == _rows(spark.createDataFrame(EDGES[2:], SCHEMA))
    # Only the directory that lost rows was written anew.
    written = {os.path.basename(os.path.dirname(d)) for d, _, f in os.walk(folder) if
               "erasure" in os.path.relpath(d, folder) and any(n.startswith("part-") for n in f)}
    assert written == {"date=2024-01-01"}
    assert all(r.rows_before == r.rows_after for r in erase_opted_out(spark, name, folder).collect())


def test_correction_takes_one_copy_and_applies_once(spark, store):
    name, folder = store
    wrong, right = EDGES[2], _edge("LVb", "NM3", "2024-01-01")
    published = spark.createDataFrame([EDGES[0], wrong, EDGES[5]], SCHEMA)
    corrected = spark.createDataFrame([right, EDGES[5]], SCHEMA)
    expected = _rows(spark.createDataFrame([*EDGES[1:2], *EDGES[3:], right], SCHEMA))
    changes = replace_run_edges(spark, name, folder, "fix", published, corrected).collect()
    # NM1 keeps the copy that another run published.
    assert sorted((r.NodeYIdVal, r.change) for r in changes) == [("NM2", "removed"), ("NM3", "added")]
    assert _rows(spark.table(name)) == expected
    assert replace_run_edges(spark, name, folder, "fix", published, corrected).count() == 0
    assert _rows(spark.table(name)) == expected


def test_relabelled_edges_come_from_one_grouping(spark):
    # Made-up rows: the second device was also delivered under a right label.
    rows = [("c1", "XYa", "UNMATCHED", "2024-01-01", "cookie"), ("c2", "XYa", "UNMATCHED", "2024-01-01", "cookie"),
            ("c2", "XYa", "UNMATCHED", "2024-01-01", "Mobile"), ("c3", "0", None, "2024-01-01", None)]
    feed = spark.createDataFrame(rows, "device_id string, individual_id string, household_id string, feed_date string, dataset_type string")
    right = feed.replace("cookie", "Cookie", "dataset_type")
    steps = relabelled_edges(feed, "cookie", "Cookie")
    assert steps._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    old, new = (set(map(tuple, build_edges(f).collect())) for f in (feed, right))
    assert sorted(map(tuple, steps.collect())) == sorted([(*e, -1) for e in old - new] + [(*e, 1) for e in new - old])
    assert {(r.NodeYIdVal, r.step) for r in steps.collect()} == {("MBc1", -1), ("NMc1", 1), ("NMc2", 1)}
