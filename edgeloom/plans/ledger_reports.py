"""Reports over the audit store: file states, runs, failures and latency.

The store holds one row per file per run attempt.  Latest rows are found
with grouped ``max_by`` aggregates, which combine partially before the
shuffle; run failures share the empty source location, a hot key that a
window would gather into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.config import (
    DEFAULT_RUN_START,
    INCREMENTAL_PROCESS_ID,
    STATUS_FAILURE,
    STATUS_IN_PROGRESS,
    STATUS_SUCCESS,
)
from edgeloom.functions.times import hours_between, ntz, seconds_between
from edgeloom.sources import manifest as M
from edgeloom.sources.tables import (
    LEDGER_EVENTS,
    PROCESS_DETAIL_LOG,
    PROCESS_LOG,
    PROCESS_STATUS,
    read_table,
)

def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PROCESS_LOG)


def error_head(description: Column | str) -> Column:
    """The text before the first newline of an error description."""
    c = F.col(description) if isinstance(description, str) else description
    return F.substring_index(c, "\n", 1)


def current_state(ledger: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per file of the incremental process: attempts, first and last start,
    the latest row's status name and feed date."""
    rows = M.incremental_rows(ledger).where(F.col("source_location") != "")
    order = F.struct("start_time_utc", "process_log_id")
    per_file = rows.groupBy("source_location").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("start_time_utc").alias("first_start"),
        F.max("start_time_utc").alias("last_start"),
        F.max_by("process_status_id", order).alias("status_id"),
        F.max_by("effective_date_utc", order).alias("effective"),
    )
    names = statuses.select(
        F.col("process_status_id").alias("status_id"), F.col("status_name").alias("last_status")
    )
    # The status code table has a handful of rows.
    return per_file.join(names, "status_id", "left").select(
        "source_location",
        "attempts",
        "first_start",
        "last_start",
        "last_status",
        F.to_date("effective").alias("feed_date"),
    )


def ledger_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file known to the incremental process and its latest status."""
    return current_state(_ledger(spark, tables_dir), read_table(spark, tables_dir, PROCESS_STATUS))


def ledger_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run (process, start time): files by outcome and duration."""
    rows = _ledger(spark, tables_dir)
    is_file = F.col("source_location") != ""
    status = F.col("process_status_id")
    return rows.groupBy("process_id", "start_time_utc").agg(
        F.count_if(is_file).alias("files"),
        F.count_if(is_file & (status == STATUS_SUCCESS)).alias("succeeded"),
        F.count_if(is_file & (status == STATUS_FAILURE)).alias("failed"),
        F.count_if(is_file & (status == STATUS_IN_PROGRESS)).alias("in_progress"),
        F.count_if(~is_file).alias("run_failures"),
        seconds_between(F.max("end_time_utc"), F.col("start_time_utc")).alias("seconds"),
    )


def stuck_in_progress(
    spark: SparkSession, tables_dir: str, now: dt.datetime = DEFAULT_RUN_START
) -> DataFrame:
    """In-progress rows over a day old with no later attempt of the file."""
    rows = _ledger(spark, tables_dir)
    latest = rows.groupBy("process_id", "source_location").agg(
        F.max("start_time_utc").alias("latest_start")
    )
    ts_now = ntz(now)
    stuck = rows.where(
        (F.col("process_status_id") == STATUS_IN_PROGRESS)
        & (F.col("start_time_utc") < ts_now - F.expr("INTERVAL 24 HOURS"))
    ).join(latest, ["process_id", "source_location"])
    return stuck.where(F.col("start_time_utc") == F.col("latest_start")).select(
        "process_log_id",
        "process_id",
        "source_location",
        "start_time_utc",
        hours_between(ts_now, F.col("start_time_utc")).alias("hours_stuck"),
    )


def failed_files_with_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed ledger rows with their detail count and first error line."""
    failed = _ledger(spark, tables_dir).where(F.col("process_status_id") == STATUS_FAILURE)
    details = read_table(spark, tables_dir, PROCESS_DETAIL_LOG).groupBy("process_log_id").agg(
        F.count(F.lit(1)).alias("details"),
        F.min_by("log_description", "process_detail_log_id").alias("first_description"),
    )
    return failed.join(details, "process_log_id", "left").select(
        "process_log_id",
        "source_location",
        "start_time_utc",
        F.coalesce(F.col("details"), F.lit(0)).alias("details"),
        error_head("first_description").alias("error_head"),
    )


def error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error details grouped by headline: how often, in how many runs and files."""
    details = read_table(spark, tables_dir, PROCESS_DETAIL_LOG)
    rows = _ledger(spark, tables_dir).select(
        "process_log_id", "process_id", "start_time_utc", "source_location"
    )
    joined = details.join(rows, "process_log_id")
    return joined.groupBy(error_head("log_description").alias("error_head")).agg(
        F.count(F.lit(1)).alias("details"),
        F.count_distinct("process_id", "start_time_utc").alias("runs"),
        F.count_distinct(
            F.when(F.col("source_location") != "", F.col("source_location"))
        ).alias("files"),
        F.min("start_time_utc").alias("first_seen"),
        F.max("start_time_utc").alias("last_seen"),
    )


def processing_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from each feed date to its files' first successful processing."""
    ok = M.incremental_rows(_ledger(spark, tables_dir)).where(
        (F.col("process_status_id") == STATUS_SUCCESS) & (F.col("source_location") != "")
    )
    first = ok.groupBy("source_location").agg(
        F.min("start_time_utc").alias("first_ok"),
        F.min_by("effective_date_utc", F.struct("start_time_utc", "process_log_id")).alias("effective"),
    )
    lat = first.select(
        F.to_date("effective").alias("feed_date"),
        hours_between(F.col("first_ok"), F.col("effective")).alias("h"),
    )
    return lat.groupBy("feed_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.min("h").alias("min_hours"),
        F.avg("h").alias("avg_hours"),
        F.max("h").alias("max_hours"),
    )


def attempt_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many files of the incremental process took 1, 2, 3... attempts,
    and how many of those are not finished yet (latest row not a success),
    to spot retry storms."""
    rows = M.incremental_rows(_ledger(spark, tables_dir)).where(F.col("source_location") != "")
    order = F.struct("start_time_utc", "process_log_id")
    per_file = rows.groupBy("source_location").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("process_status_id", order).alias("last_status"),
    )
    return per_file.groupBy("attempts").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("last_status") != STATUS_SUCCESS).alias("unfinished"),
    )


def ledger_event_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's current state from the append-only event ledger.

    An attempt (log_id) stands at its event with the highest seq, and a
    file at the attempt that started last.  ``succeeded_mtime`` is the
    newest copy of the file that a successful attempt has read.
    """
    events = read_table(spark, tables_dir, LEDGER_EVENTS).where(
        (F.col("process_id") == INCREMENTAL_PROCESS_ID) & (F.col("source_path") != "")
    )
    details = ["run_id", "mtime", "source_record_count", "effective_date", "started_at", "ended_at", "status_id"]
    attempts = events.groupBy("source_path", "log_id").agg(F.max_by(F.struct(*details), "seq").alias("state"))
    latest = F.max_by("state", F.struct("state.started_at", "log_id")).alias("state")
    read = F.max(F.when(F.col("state.status_id") == STATUS_SUCCESS, F.col("state.mtime"))).alias("succeeded_mtime")
    per_file = attempts.groupBy("source_path").agg(F.count("*").alias("attempts"), latest, read)
    return per_file.select("source_path", "attempts", "state.*", "succeeded_mtime")
