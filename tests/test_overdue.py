import datetime as dt
import json
import os

from edgeloom.streaming import overdue as O

PREFIX = "stage/idgraph/incr/"
URI = "s3://idg-stage-7731/"


def at(hours, seconds=0):
    return dt.datetime(2024, 3, 1) + dt.timedelta(hours=hours, seconds=seconds)


def add_file(folder, order, rows):
    """A made-up delivery of rows; ``order`` is its place in the stream."""
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/{order:03d}.json"
    with open(path, "w") as f:
        f.writelines(json.dumps(r, default=str) + "\n" for r in rows)
    os.utime(path, (order, order))


def listed(name, hours, size=100):
    return {"object_key": PREFIX + name, "size_bytes": size, "last_modified": at(hours)}


def logged(name, hours, seconds=0, process=2):
    return {"source_location": URI + PREFIX + name, "start_time_utc": at(hours, seconds), "process_id": process}


def test_files_never_logged_are_reported_once(spark, tmp_path):
    listing, ledger, out, checkpoint = (str(tmp_path / n) for n in ("listing", "ledger", "out", "checkpoint"))

    def run():
        O.start_unlogged_files(spark, listing, ledger, out, checkpoint, max_files_per_trigger=1).awaitTermination()
        return sorted((r.object_key[len(PREFIX) :], r.last_modified, r.due) for r in O.unlogged_files(spark, out).collect())

    add_file(listing, 1, [listed("in-time", 0), listed("edge", 0), listed("late", 0), listed("header-only", 0, 37), listed("other", 0)])
    add_file(listing, 2, [listed("earlier-copy", 5), listed("never", 5), listed("folder/", 5)])
    add_file(ledger, 1, [logged("in-time", 1), logged("other", 1, process=3), logged("earlier-copy", 5)])
    assert run() == []
    add_file(ledger, 2, [logged("edge", 48), logged("late", 48, 1)])
    add_file(listing, 3, [listed("clock", 60)])
    add_file(ledger, 3, [logged("clock", 61)])
    first = run()
    names = ["earlier-copy", "late", "never", "other"]
    assert [n for n, *_ in first] == names and all(due == seen + dt.timedelta(hours=48) for _, seen, due in first)
    add_file(listing, 4, [listed("clock", 200)])
    add_file(ledger, 4, [logged("clock", 201), logged("never", 201)])
    assert run() == first


def test_small_join_state_has_few_partitions(spark, tmp_path):
    listing, ledger, out, checkpoint = (str(tmp_path / n) for n in ("listing", "ledger", "out", "checkpoint"))
    add_file(listing, 1, [listed("never", 0), listed("clock", 90)])
    add_file(ledger, 1, [logged("clock", 91)])
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 40)
    try:
        O.start_unlogged_files(spark, listing, ledger, out, checkpoint).awaitTermination()
        assert spark.conf.get(setting) == "40"
    finally:
        spark.conf.set(setting, before)
    assert [r.object_key for r in O.unlogged_files(spark, out).collect()] == [PREFIX + "never"]
    partitions = [p for p in os.listdir(f"{checkpoint}/state/0") if p.isdigit()]
    assert len(partitions) == O.FILE_STATE_PARTITIONS


def event(log_id, seq, started, ended, path="f", process=2):
    return {"log_id": log_id, "run_id": "r", "seq": seq, "source_path": path, "started_at": at(started), "ended_at": ended, "process_id": process}


def test_stuck_files_alert_once(spark, tmp_path):
    events, out, checkpoint = (str(tmp_path / n) for n in ("events", "out", "checkpoint"))

    def run():
        O.start_stuck_files(spark, events, out, checkpoint, max_files_per_trigger=1).awaitTermination()
        return sorted((r.log_id, r.run_id, r.started_at, r.alert_at) for r in O.stuck_files(spark, out).collect())

    opened = [event(n, 0, 0, at(0)) for n in ("closed", "edge", "stuck", "closed-late")]
    add_file(events, 1, [*opened, *opened, event("whole-run", 0, 0, at(0), ""), event("other", 0, 0, at(0), process=3)])
    add_file(events, 2, [event("closed", 1, 0, at(2)), event("never-opened", 1, 0, at(2))])
    # Events appended twice, one after its attempt was closed.
    add_file(events, 3, [event("closed", 1, 0, at(2)), event("edge", 1, 0, at(24))])
    assert run() == []
    add_file(events, 4, [event("closed-late", 1, 0, at(24, 1)), event("clock", 1, 30, at(30))])
    first = run()
    assert first == [(n, "r", at(0), at(24)) for n in ("closed-late", "stuck")]
    add_file(events, 5, [event("stuck", 1, 0, at(90)), event("clock", 1, 90, at(90))])
    assert run() == first
