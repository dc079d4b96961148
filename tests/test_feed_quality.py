import pytest

from edgeloom.plans import feed_quality as Q
from edgeloom.plans import feed_quality_sql as S
from edgeloom.plans.edge_reports import edge_build
from edgeloom.plans.runs import run_feed
from tests.oracle import assert_same, duck

CASES = [
    (Q.feed_failfast, S.FEED_FAILFAST_SQL),
    (Q.malformed_line_quarantine, S.MALFORMED_LINE_QUARANTINE_SQL),
    (Q.feed_quality_profile, S.FEED_QUALITY_PROFILE_SQL),
    (Q.odd_shape_report, S.ODD_SHAPE_REPORT_SQL),
    (Q.case_variant_report, S.CASE_VARIANT_REPORT_SQL),
    (Q.duplicate_lines, S.DUPLICATE_LINES_SQL),
    (Q.duplicate_files, S.DUPLICATE_FILES_SQL),
    (Q.file_size_reconcile, S.FILE_SIZE_RECONCILE_SQL),
    (Q.audit_sources, S.AUDIT_SOURCES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, data_root, scale, query, sql):
    tables = f"{data_root}/{scale}"
    assert_same(query(spark, tables), duck(tables), sql)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "object_key string, line_no int, line string")


def test_failfast_raises_naming_files(spark):
    lines = _lines(spark, [
        ("a", 1, "d\ti\th"), ("b", 1, "d\ti"), ("b", 2, "d\ti\th\tx"), ("c", 1, "\t\t"),
    ])
    with pytest.raises(Q.MalformedFeedError) as err:
        Q.assert_well_formed(lines.select("object_key", "line_no", "line"))
    assert err.value.files == ["b"]
    # A projection that reads no field still sees the bad lines.
    with pytest.raises(Q.MalformedFeedError):
        Q.assert_well_formed(lines.select("object_key", "line_no", "line").where("line_no > 0"))
    Q.assert_well_formed(lines.where("object_key <> 'b'"))


def test_quarantine_partitions_every_line(spark, tmp_path):
    lines = _lines(spark, [
        ("a", 1, "d\ti\th"), ("a", 2, "d\ti\th"), ("a", 3, "d\ti"), ("a", 4, ""), ("a", 5, "\t\t"),
    ])
    clean, bad = Q.quarantine(lines, str(tmp_path / "q"))
    assert spark.read.parquet(clean).count() == 3
    got = {(r.line_no, r.field_count) for r in spark.read.parquet(bad).collect()}
    assert got == {(3, 2), (4, 1)}


def test_duplicate_files_needs_every_line(spark, monkeypatch, tmp_path):
    rows = [
        ("k1", 1, "x"), ("k1", 2, "y"),
        ("k2", 1, "x"), ("k2", 2, "y"),
        ("k3", 1, "y"), ("k3", 2, "x"),   # same lines, other order: not a copy
        ("k0", 1, "x"),                   # fewer lines: not a copy
    ]
    path = str(tmp_path / "feed_lines.parquet")
    _lines(spark, rows).write.parquet(path)
    got = {tuple(r) for r in Q.duplicate_files(spark, str(tmp_path)).collect()}
    assert got == {("k2", "k1", 2)}


def test_hash_buckets_are_stable_and_in_range(spark, data_root):
    tables = f"{data_root}/sf0.01"
    a = {r.individual_id: r.bucket for r in Q.hash_buckets(spark, tables).collect()}
    b = {r.individual_id: r.bucket for r in Q.hash_buckets(spark, tables).collect()}
    assert a == b and set(a.values()) <= set(range(8))
    assert len(a) == run_feed(spark, tables).select("individual_id").dropna().distinct().count()
