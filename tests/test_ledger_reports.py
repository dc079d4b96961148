import datetime as dt

import pytest

from edgeloom.plans import ledger_reports as L
from edgeloom.plans import ledger_reports_sql as S
from tests.oracle import assert_same, duck

CASES = [
    (L.ledger_current_state, S.LEDGER_CURRENT_STATE_SQL),
    (L.ledger_run_summary, S.LEDGER_RUN_SUMMARY_SQL),
    (L.stuck_in_progress, S.STUCK_IN_PROGRESS_SQL),
    (L.failed_files_with_errors, S.FAILED_FILES_WITH_ERRORS_SQL),
    (L.error_summary, S.ERROR_SUMMARY_SQL),
    (L.processing_latency, S.PROCESSING_LATENCY_SQL),
    (L.attempt_distribution, S.ATTEMPT_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, data_root, scale, query, sql):
    tables = f"{data_root}/{scale}"
    assert_same(query(spark, tables), duck(tables), sql)


def test_event_state_by_hand(spark, tmp_path):
    def at(hour):
        return dt.datetime(2024, 1, 1, hour)

    def event(log, run, seq, path, mtime, started, ended, status, process=2):
        return (log, run, seq, path, "d", at(mtime), 5, dt.date(2024, 1, 1), at(started), at(ended), process, status)

    rows = [
        event("a", "r1", 0, "f", 1, 2, 2, 1), event("a", "r1", 0, "f", 1, 2, 2, 1),  # appended twice
        event("a", "r1", 1, "f", 1, 2, 9, 2),                                       # closed late
        event("b", "r2", 0, "f", 3, 4, 4, 1),                                       # never closed
        event("c", "r1", 1, "g", 1, 2, 3, 3), event("c", "r1", 0, "g", 1, 2, 2, 1),
        event("d", "r1", 0, "", 1, 2, 2, 3), event("e", "r1", 0, "h", 1, 2, 2, 2, process=1),
    ]
    schema = (
        "log_id string, run_id string, seq int, source_path string, destination string, mtime timestamp_ntz,"
        " source_record_count long, effective_date date, started_at timestamp_ntz, ended_at timestamp_ntz,"
        " process_id int, status_id int"
    )
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/ledger_events.parquet")
    got = {r.source_path: r for r in L.ledger_event_state(spark, str(tmp_path)).collect()}
    assert set(got) == {"f", "g"}
    assert (got["f"].attempts, got["f"].run_id, got["f"].status_id, got["f"].succeeded_mtime) == (2, "r2", 1, at(1))
    assert (got["g"].attempts, got["g"].status_id, got["g"].succeeded_mtime) == (1, 3, None)
