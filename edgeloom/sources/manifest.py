"""The staging manifest and each file's state in the audit ledger.

The manifest is the bucket listing of staged objects (object_key,
size_bytes, last_modified).  Folder markers, keys ending in ``/``, are not
files.  A file counts as done when a successful incremental ledger row for
its URI started after the file was last modified, so a file put back with
a newer copy is pending again and a failed or stuck file is retried.  The
job's own ledger also records which copy was read, which settles files
modified while a run was under way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.config import INCREMENTAL_PROCESS_ID, STATUS_SUCCESS, FeedLayout


def not_marker(key: Column | str = "object_key") -> Column:
    c = F.col(key) if isinstance(key, str) else key
    return ~c.endswith("/")


def uri_of(layout: FeedLayout, key: Column | str = "object_key") -> Column:
    c = F.col(key) if isinstance(key, str) else key
    return F.concat(F.lit(layout.staging_uri), c)


def staged_objects(listing: DataFrame, prefix: str) -> DataFrame:
    """Objects under ``prefix`` that are files (markers excluded)."""
    return listing.where(F.col("object_key").startswith(prefix) & not_marker())


def hold_back(files: DataFrame, prefix: str, stamp: str) -> DataFrame:
    """Drop files whose key below ``prefix`` contains the run date stamp.

    A plain substring test, as the provider may still be writing files
    stamped with the run date; late and future-dated files pass.
    """
    below = F.substring(F.col("object_key"), len(prefix) + 1, 1 << 30)
    return files.where(~below.contains(stamp))


def eligible(listing: DataFrame, prefix: str, stamp: str) -> DataFrame:
    """Staged files under ``prefix`` that a run dated ``stamp`` may read."""
    return hold_back(staged_objects(listing, prefix), prefix, stamp)


def incremental_rows(ledger: DataFrame) -> DataFrame:
    """Ledger rows of the incremental process."""
    return ledger.where(F.col("process_id") == INCREMENTAL_PROCESS_ID)


def successes(ledger: DataFrame) -> DataFrame:
    """(source_location, start_time_utc) of successful incremental rows."""
    return incremental_rows(ledger).where(F.col("process_status_id") == STATUS_SUCCESS).select(
        "source_location", "start_time_utc"
    )


def not_done(files: DataFrame, ledger: DataFrame, layout: FeedLayout) -> DataFrame:
    """Files without a success that started after their last modification.

    An anti join on the URI with the time test as its residual condition.
    """
    ok = successes(ledger)
    cond = (uri_of(layout) == ok["source_location"]) & (
        ok["start_time_utc"] > files["last_modified"]
    )
    return files.join(ok, cond, "left_anti")


def not_consumed(files: DataFrame, consumed: DataFrame, layout: FeedLayout) -> DataFrame:
    """Files whose listed copy is not among the ``consumed`` ones.

    ``consumed`` has source_path and mtime, the modification time of the
    copy that was read.  A file put back later has another time and stays.
    """
    same_copy = (uri_of(layout) == consumed["source_path"]) & (
        files["last_modified"].cast("timestamp_ntz") == consumed["mtime"]
    )
    return files.join(consumed, same_copy, "left_anti")


def latest_rows(ledger: DataFrame, *cols: str) -> DataFrame:
    """Per source_location, ``cols`` of its latest row.

    Latest is by start_time_utc, ties to the higher process_log_id.  A
    grouped ``max_by`` aggregates partially before the shuffle, so a file
    with many attempts never gathers its rows in one task.
    """
    order = F.struct("start_time_utc", "process_log_id")
    return ledger.groupBy("source_location").agg(
        *[F.max_by(c, order).alias(c) for c in cols]
    )


def file_state(files: DataFrame, ledger: DataFrame, layout: FeedLayout) -> DataFrame:
    """Adds last_status and last_start from each file's latest incremental row."""
    latest = latest_rows(incremental_rows(ledger), "process_status_id", "start_time_utc")
    latest = latest.select(
        F.col("source_location").alias("_uri"),
        F.col("process_status_id").alias("last_status"),
        F.col("start_time_utc").alias("last_start"),
    )
    return files.join(latest, uri_of(layout) == latest["_uri"], "left").drop("_uri")
