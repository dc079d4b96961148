import pytest

from edgeloom.plans import staging as P
from edgeloom.plans import staging_sql as S
from tests.oracle import assert_same, duck

CASES = [
    (P.staged_manifest, S.STAGED_MANIFEST_SQL),
    (P.eligible_files, S.ELIGIBLE_FILES_SQL),
    (P.pending_files, S.PENDING_FILES_SQL),
    (P.output_file_count, S.OUTPUT_FILE_COUNT_SQL),
    (P.path_metadata, S.PATH_METADATA_SQL),
    (P.feed_date_validation, S.FEED_DATE_VALIDATION_SQL),
    (P.late_files, S.LATE_FILES_SQL),
    (P.backlog_by_date, S.BACKLOG_BY_DATE_SQL),
    (P.redelivered_files, S.REDELIVERED_FILES_SQL),
    (P.check_audit, S.CHECK_AUDIT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, data_root, scale, query, sql):
    tables = f"{data_root}/{scale}"
    assert_same(query(spark, tables), duck(tables), sql)


def test_prefix_needs_its_slash(spark):
    from edgeloom.sources.manifest import eligible

    listing = spark.createDataFrame(
        [("stage/idgraph/incr/a_incr_Cookie_20240301_1.tsv",), ("stage/idgraph/incr_x/a.tsv",),
         ("stage/idgraph/incr/",), ("stage/idgraph/incr/b_incr_Cookie_20240401_1.tsv",),
         ("stage/idgraph/incr/20240401/c_incr_Cookie_20240301_1.tsv",)],
        "object_key string",
    )
    got = {r.object_key for r in eligible(listing, "stage/idgraph/incr/", "20240401").collect()}
    assert got == {"stage/idgraph/incr/a_incr_Cookie_20240301_1.tsv"}
