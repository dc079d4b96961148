import os

import pytest
from pyspark.sql import functions as F

from edgeloom.operators.edges import EDGE_COLUMNS
from edgeloom.plans import store_reports as P
from edgeloom.plans import store_reports_sql as S
from edgeloom.plans.edge_reports import edge_build
from edgeloom.sources.store import read_store, write_edges
from tests.oracle import assert_same, duck

CASES = [
    (P.check_layout, S.CHECK_LAYOUT_SQL),
    (P.store_node_counts_daily, S.STORE_NODE_COUNTS_DAILY_SQL),
    (P.repeated_edges, S.REPEATED_EDGES_SQL),
    (P.novel_edges, S.NOVEL_EDGES_SQL),
    (P.device_first_last_seen, S.DEVICE_FIRST_LAST_SEEN_SQL),
    (P.opted_out_devices, S.OPTED_OUT_DEVICES_SQL),
    (P.store_edges_for_dates, S.STORE_EDGES_FOR_DATES_SQL),
    (P.store_upsert, S.STORE_UPSERT_SQL),
    (P.edge_sink, S.EDGE_SINK_SQL),
    (P.skip_empty_write, S.SKIP_EMPTY_WRITE_SQL),
    (P.store_retention, S.STORE_RETENTION_SQL),
    (P.individual_first_last_seen, S.INDIVIDUAL_FIRST_LAST_SEEN_SQL),
    (P.run_edge_delta, S.RUN_EDGE_DELTA_SQL),
    (P.edge_count_cube, S.EDGE_COUNT_CUBE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, data_root, scale, query, sql):
    tables = f"{data_root}/{scale}"
    assert_same(query(spark, tables), duck(tables), sql)


def _dirs(root):
    out = set()
    for d, _, files in os.walk(root):
        out.add((os.path.relpath(d, root), tuple(sorted(f for f in files if not f.startswith(".")))))
    return out


def test_spread_output_caps_files(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = P.spread_output(spark, tables).collect()
    n = P.output_file_count(spark, tables).first()["n"]
    expected = {(r.date, r.type): r["count"] for r in edge_build(spark, tables).groupBy("date", "type").count().collect()}
    assert {(r.date, r.type): r.edges for r in got} == expected
    for r in got:
        assert 1 <= r.files <= (n if r.type == "merge" else 5)


def test_empty_write_leaves_nothing(spark, tmp_path):
    root = str(tmp_path / "store")
    empty = spark.createDataFrame([], ",".join(f"{c} string" for c in EDGE_COLUMNS))
    assert write_edges(empty, root, 3) is False
    assert not os.path.exists(root)


def test_detach_only_write_makes_no_merge_dir(spark, tmp_path):
    root = str(tmp_path / "store")
    row = ["LV", "LV0", "INDL", "LV", "DT", "0", "NM", "NMc3", "COOKIE", "2024-01-01", "detach"]
    df = spark.createDataFrame([row], ",".join(f"{c} string" for c in EDGE_COLUMNS))
    assert write_edges(df, root, 3)
    names = {d for d, _ in _dirs(root)}
    assert not any("type=merge" in d for d in names)
    assert "LV/incr/date=2024-01-01/type=detach" in names


def test_append_keeps_earlier_rows_and_spaces(spark, tmp_path):
    root = str(tmp_path / "store")
    schema = ",".join(f"{c} string" for c in EDGE_COLUMNS)
    first = ["LV", "LVa", "INDL", "LV", "DT", "a", "NM", "NM x ", "COOKIE", "2024-01-01", "merge"]
    late = ["LV", "LVa", "INDL", "LV", "DT", "a", "NM", 'NM"q,1', "COOKIE", "2024-01-01", "merge"]
    write_edges(spark.createDataFrame([first], schema), root, 2)
    write_edges(spark.createDataFrame([late, first], schema), root, 2)
    back = sorted(tuple(r) for r in read_store(spark, root).collect())
    assert back == sorted([tuple(first), tuple(first), tuple(late)])


def test_upsert_twice_changes_nothing(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    target = str(tmp_path / "t")
    P.upsert_edges(spark, target, P._store(spark, tables).select(*EDGE_COLUMNS))
    first = P.read_edge_table(spark, target).count()
    assert P.upsert_edges(spark, target, edge_build(spark, tables)) >= 0
    second = P.read_edge_table(spark, target).count()
    assert P.upsert_edges(spark, target, edge_build(spark, tables)) == 0
    assert P.read_edge_table(spark, target).count() == second >= first


def test_store_layout_reads_back_directories(spark, tmp_path):
    root = str(tmp_path / "store")
    schema = ",".join(f"{c} string" for c in EDGE_COLUMNS)
    rows = [
        ["LV", f"LVa{i}", "INDL", "LV", "DT", "a", "NM", f"NMc{i}", "COOKIE", "2024-01-0" + str(1 + i % 2), "merge"]
        for i in range(20)
    ] + [["LV", "LV0", "INDL", "LV", "DT", "0", "NM", "NMz", "COOKIE", "2024-01-01", "detach"]]
    write_edges(spark.createDataFrame(rows, schema), root, 3)
    got = {(r.date, r.type): (r.files, r.rows) for r in P.store_layout(spark, root).collect()}
    assert {k: v[1] for k, v in got.items()} == {
        ("2024-01-01", "merge"): 10, ("2024-01-02", "merge"): 10, ("2024-01-01", "detach"): 1}
    assert all(1 <= f <= 3 for f, _ in got.values())
    for d, _, files in os.walk(root):
        for f in files:
            if f.endswith(".csv"):
                rel = os.path.relpath(d, root)
                assert rel.startswith("LV/incr/date=") and "/type=" in rel


def test_reading_a_missing_store_leaves_the_schema_alone(spark, tmp_path):
    from edgeloom.sources.store import STORE_SCHEMA

    before = list(STORE_SCHEMA.fieldNames())
    empty = read_store(spark, str(tmp_path / "nothing"), with_file=True)
    assert empty.columns == before + ["part_file"] and empty.count() == 0
    assert read_store(spark, str(tmp_path / "nothing"), dates=["2024-01-01"], with_file=True).count() == 0
    assert list(STORE_SCHEMA.fieldNames()) == before


def test_carriage_returns_in_ids_survive(spark, tmp_path):
    row = ["LV", "LVa\r", "INDL", "LV", "DT", "a\r", "MB", "MBx\r1", "DEVICE", "2024-01-01", "merge"]
    edges = spark.createDataFrame([row], ", ".join(f"{c} string" for c in EDGE_COLUMNS))
    write_edges(edges, str(tmp_path), 1)
    assert [list(r) for r in read_store(spark, str(tmp_path)).select(*EDGE_COLUMNS).collect()] == [
        [dict(zip(edges.columns, row))[c] for c in EDGE_COLUMNS]
    ]


def test_late_rows_stand_beside_earlier_ones(spark, data_root):
    for tables in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        rows = P.late_file_append(spark, tables)
        assert rows.where("copies != earlier + added or added > 1").isEmpty()
        dates = {r[0] for r in rows.select("date").distinct().collect()}
        stored = spark.read.parquet(f"{tables}/sor_edges.parquet")
        expected = stored.where(F.col("date").isin(list(dates))).count()
        assert rows.agg(F.coalesce(F.sum("earlier"), F.lit(0))).first()[0] == expected


def test_run_keys_meet_the_store_before_any_exchange(spark, data_root):
    plan = P.novel_edges(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    scan = next(i for i, line in enumerate(lines) if "Scan parquet" in line and "sor_edges" in line)
    meet = max(i for i, line in enumerate(lines[:scan]) if "LeftSemi" in line)
    assert not any("Exchange" in line for line in lines[meet:scan])


def test_merge_files_are_shared_among_dates(spark, tmp_path):
    # Edges made up for the test: one large day and ten small ones.
    day = F.when(F.col("id") < 4000, F.lit("2024-03-01")).otherwise(F.concat(F.lit("2024-02-1"), F.col("id") % 10))
    edges = spark.range(4500).select(
        *[F.col("id").cast("string").alias(c) for c in EDGE_COLUMNS[:9]], day.alias("date"), F.lit("merge").alias("type")
    )
    write_edges(edges, str(tmp_path / "store"), 20)
    held = read_store(spark, str(tmp_path / "store"), with_file=True)
    files = {r.date: r.files for r in held.groupBy("date").agg(F.count_distinct("part_file").alias("files")).collect()}
    assert held.count() == 4500 and len(files) == 11
    assert 1 < files.pop("2024-03-01") <= 18 and set(files.values()) == {1}
