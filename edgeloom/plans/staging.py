"""Reports over the staging listing and what the ledger says about it.

Staged objects are few compared with their lines, but the listing still
grows with the data; every report is a scan, a grouped aggregate or a join
on the object URI, and none brings the listing to the Spark driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.config import (
    DEFAULT_AS_OF,
    DEFAULT_LAYOUT,
    DEFAULT_TARGET_BYTES,
    STATUS_FAILURE,
    STATUS_IN_PROGRESS,
    STATUS_SUCCESS,
    FeedLayout,
    date_stamp,
)
from edgeloom.functions.keys import (
    dataset_type_token,
    date_token,
    feed_date,
    file_type_token,
    strict_date,
)
from edgeloom.sources import manifest as M
from edgeloom.sources.tables import PROCESS_LOG, STAGED_FILES, read_table


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STAGED_FILES).select(
        "object_key", "size_bytes", "last_modified"
    )


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PROCESS_LOG)


def staged_manifest(spark: SparkSession, tables_dir: str, layout: FeedLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Every staged file under the staging root: key, URI, size, mtime."""
    files = M.staged_objects(_listing(spark, tables_dir), layout.staging_root)
    return files.select("object_key", M.uri_of(layout).alias("uri"), "size_bytes", "last_modified")


def eligible_files(
    spark: SparkSession,
    tables_dir: str,
    layout: FeedLayout = DEFAULT_LAYOUT,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Incremental files a run on ``as_of`` may read (run-dated ones held back)."""
    files = M.eligible(_listing(spark, tables_dir), layout.incremental_prefix, date_stamp(as_of))
    return files.select("object_key", "size_bytes")


def pending(
    spark: SparkSession,
    tables_dir: str,
    layout: FeedLayout = DEFAULT_LAYOUT,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Eligible files the ledger does not show as done, with their size."""
    files = M.eligible(_listing(spark, tables_dir), layout.incremental_prefix, date_stamp(as_of))
    return M.not_done(files, _ledger(spark, tables_dir), layout)


def pending_files(
    spark: SparkSession,
    tables_dir: str,
    layout: FeedLayout = DEFAULT_LAYOUT,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Pending files with the status of their latest incremental ledger row."""
    todo = pending(spark, tables_dir, layout, as_of)
    state = M.file_state(todo, _ledger(spark, tables_dir), layout)
    return state.select("object_key", "last_modified", "last_status")


def output_file_count(
    spark: SparkSession,
    tables_dir: str,
    target_bytes: int = DEFAULT_TARGET_BYTES,
    layout: FeedLayout = DEFAULT_LAYOUT,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Pending files, their bytes and ``n = ceil(bytes / target_bytes)``."""
    todo = pending(spark, tables_dir, layout, as_of)
    total = F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint")
    return todo.agg(F.count(F.lit(1)).alias("files"), total.alias("total_bytes")).withColumn(
        "n", F.ceil(F.col("total_bytes") / F.lit(target_bytes)).cast("bigint")
    )


def path_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File type, dataset type and feed date read from every staged key."""
    files = _listing(spark, tables_dir).where(M.not_marker())
    return files.select(
        "object_key",
        file_type_token("object_key").alias("file_type"),
        dataset_type_token("object_key").alias("dataset_type"),
        date_token("object_key").alias("date_token"),
        feed_date("object_key").alias("feed_date"),
    )


def invalid_feed_dates(files: DataFrame) -> DataFrame:
    """Files whose key has no valid ``yyyyMMdd`` feed date token."""
    return files.select("object_key", date_token("object_key").alias("date_token")).where(
        strict_date("date_token").isNull()
    )


def feed_date_validation(spark: SparkSession, tables_dir: str, layout: FeedLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Staged files under the root that do not carry a valid feed date."""
    return invalid_feed_dates(M.staged_objects(_listing(spark, tables_dir), layout.staging_root))


def delivery_lateness(files: DataFrame) -> DataFrame:
    """Feed date, delivery date and days late of files with a valid date.

    days_late counts the days after the day following the feed date, the
    normal delivery day, so 0 is on time and negatives are early.
    """
    dated = files.select(
        "object_key",
        feed_date("object_key").alias("feed_date"),
        F.to_date("last_modified").alias("delivered"),
    ).where(F.col("feed_date").isNotNull())
    return dated.withColumn(
        "days_late", (F.datediff("delivered", "feed_date") - F.lit(1)).cast("int")
    )


def late_files(spark: SparkSession, tables_dir: str, layout: FeedLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Staged files delivered late or ahead of their feed date."""
    files = M.staged_objects(_listing(spark, tables_dir), layout.staging_root)
    return delivery_lateness(files).where(F.col("days_late") != 0)


def backlog_by_date(
    spark: SparkSession,
    tables_dir: str,
    layout: FeedLayout = DEFAULT_LAYOUT,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Pending files and bytes per feed date token and dataset type."""
    todo = pending(spark, tables_dir, layout, as_of)
    keyed = todo.select(
        date_token("object_key").alias("date_token"),
        dataset_type_token("object_key").alias("dataset_type"),
        "size_bytes",
        "last_modified",
    )
    return keyed.groupBy("date_token", "dataset_type").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.min("last_modified").alias("oldest_delivery"),
    )


def redelivered_files(spark: SparkSession, tables_dir: str, layout: FeedLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Files put back after their latest successful processing."""
    files = _listing(spark, tables_dir).where(M.not_marker())
    ok = M.successes(_ledger(spark, tables_dir)).groupBy("source_location").agg(
        F.max("start_time_utc").alias("succeeded_at")
    )
    joined = files.join(ok, M.uri_of(layout) == ok["source_location"], "inner")
    return joined.where(F.col("last_modified") > F.col("succeeded_at")).select(
        "object_key", "succeeded_at", "last_modified"
    )


def check_audit(spark: SparkSession, tables_dir: str, layout: FeedLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Each incremental staged file's audit state: missing, in progress,
    failed, succeeded, or redelivered after its success."""
    files = M.staged_objects(_listing(spark, tables_dir), layout.incremental_prefix)
    state = M.file_state(files, _ledger(spark, tables_dir), layout)
    status = F.col("last_status")
    label = (
        F.when(status.isNull(), F.lit("missing"))
        .when(status == STATUS_IN_PROGRESS, F.lit("in_progress"))
        .when(status == STATUS_FAILURE, F.lit("failed"))
        .when(
            (status == STATUS_SUCCESS) & (F.col("last_start") > F.col("last_modified")),
            F.lit("succeeded"),
        )
        .when(status == STATUS_SUCCESS, F.lit("redelivered"))
    )
    return state.select("object_key", label.alias("state"), "last_start")
