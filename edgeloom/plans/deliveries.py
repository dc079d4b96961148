"""What was delivered when, and which run used or wrote it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeloom.config import DEFAULT_AS_OF, DEFAULT_LAYOUT, STATUS_SUCCESS, FeedLayout
from edgeloom.functions.keys import dataset_type_token, feed_date
from edgeloom.operators.asof import latest_event
from edgeloom.sources import manifest as M
from edgeloom.sources.tables import LEDGER_EVENTS, PROCESS_LOG, SOR_FILES, STAGED_FILES, read_table


def _file_name(path: str):
    return F.substring_index(path, "/", -1)


def attempt_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which delivered copy each logged attempt could read: the last one of
    its file name, in any folder, before the attempt began."""
    attempts = M.incremental_rows(read_table(spark, tables_dir, PROCESS_LOG)).where("source_location != ''")
    copies = read_table(spark, tables_dir, STAGED_FILES).where(M.not_marker()).select("last_modified", "object_key")
    return latest_event(
        attempts.select("process_log_id", "source_location", "start_time_utc"),
        _file_name("source_location"),
        "start_time_utc",
        copies,
        _file_name("object_key"),
        "last_modified",
    ).select(
        "process_log_id",
        "source_location",
        "start_time_utc",
        "event.object_key",
        F.col("event.last_modified").alias("copy_modified"),
        F.col("later_events").alias("newer_copies"),
    )


def run_outcomes(events: DataFrame) -> DataFrame:
    """When each run of the incremental job began, its files, and how many
    of them it finished."""
    rows = M.incremental_rows(events).where("source_path != ''")
    files = rows.groupBy("run_id", "log_id").agg(
        F.min("started_at").alias("run_started"), F.max_by("status_id", "seq").alias("status_id")
    )
    return files.groupBy("run_id").agg(
        F.min("run_started").alias("run_started"),
        F.count("*").alias("run_files"),
        F.count_if(F.col("status_id") == STATUS_SUCCESS).alias("run_succeeded"),
    )


def output_file_runs(spark: SparkSession, tables_dir: str, layout: FeedLayout = DEFAULT_LAYOUT) -> DataFrame:
    """The run that wrote each file of the edge store, leftovers included.

    Runs do not overlap, so it is the last to begin before the file's time.
    """
    listed = read_table(spark, tables_dir, SOR_FILES).select("part_file", "last_modified")
    files = listed.where(F.col("part_file").startswith(f"{layout.store_subdir}/") & _file_name("part_file").startswith("part-"))
    runs = run_outcomes(read_table(spark, tables_dir, LEDGER_EVENTS))
    traced = latest_event(files, F.lit("store"), "last_modified", runs, F.lit("store"), "run_started", inclusive=True)
    return traced.select(
        "part_file", "last_modified", *(f"event.{c}" for c in ("run_id", "run_started", "run_files", "run_succeeded"))
    )


def missing_days(delivered: DataFrame, until: dt.date) -> DataFrame:
    """The gaps between the ``feed_date`` values of each ``dataset_type``,
    from its first date to the day before ``until``."""
    days = delivered.where(F.col("feed_date") < F.lit(until)).select("dataset_type", "feed_date").distinct()
    # One row per type and day, so a window holds few rows.
    following = F.lead("feed_date", 1).over(Window.partitionBy("dataset_type").orderBy("feed_date"))
    gaps = days.select(
        "dataset_type",
        F.date_add("feed_date", 1).alias("gap_start"),
        F.date_sub(F.coalesce(following, F.lit(until)), 1).alias("gap_end"),
    ).where("gap_start <= gap_end")
    return gaps.withColumn("days", F.date_diff("gap_end", "gap_start") + 1)


def delivery_gaps(
    spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, layout: FeedLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """The days for which a dataset type was never delivered: neither staged
    now nor logged by any run."""
    staged = M.staged_objects(read_table(spark, tables_dir, STAGED_FILES), layout.incremental_prefix).select("object_key")
    logged = M.incremental_rows(read_table(spark, tables_dir, PROCESS_LOG)).where(
        F.col("source_location").startswith(layout.staging_uri + layout.incremental_prefix)
    )
    key = F.substring("source_location", len(layout.staging_uri) + 1, 1 << 30)
    keys = staged.unionByName(logged.select(key.alias("object_key")))
    delivered = keys.select(dataset_type_token("object_key").alias("dataset_type"), feed_date("object_key").alias("feed_date"))
    return missing_days(delivered.where("dataset_type IS NOT NULL"), as_of)
