"""Streaming alerts for what did not happen in time: files that no run has
logged, and files that a run has left in progress.

Time passes in these streams as their rows' own times advance.  Spark's
watermark follows the latest row, less the delay allowed for stragglers, and
an alert is raised once the watermark is past its limit.  A quiet stream needs
a row with a newer time now and then; such a row may name no real file.

Every alert is written under its micro-batch, so one that is repeated after
a restart replaces its own output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from edgeloom.config import DEFAULT_LAYOUT, FeedLayout
from edgeloom.functions.times import ntz
from edgeloom.sources import manifest as M
from edgeloom.sources.store import path_exists
from edgeloom.streaming.monitors import (
    FILE_STATE_PARTITIONS,
    LISTING_SCHEMA,
    PROCESS_LOG_SCHEMA,
    at_most_partitions,
)
from edgeloom.streaming.sources import json_stream
from edgeloom.streaming.versions import write_version

LOG_WITHIN = dt.timedelta(hours=48)
CLOSE_WITHIN = dt.timedelta(hours=24)
# How far behind the newest row another may come.
STRAGGLERS = "1 hour"

UNLOGGED_SCHEMA = "object_key string, last_modified timestamp_ntz, due timestamp_ntz"
STUCK_SCHEMA = "log_id string, run_id string, source_path string, started_at timestamp_ntz, alert_at timestamp_ntz"

LEDGER_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("log_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("source_path", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("process_id", T.IntegerType()),
    ]
)


def _micros(time: str) -> Column:
    """Microseconds since 1970 of a zone-less time, in any session time zone."""
    return F.timestamp_diff("MICROSECOND", ntz(dt.datetime(1970, 1, 1)), F.col(time))


def _write_alerts(alerts: DataFrame, table: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, batch_id, table)

    writer = alerts.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    with at_most_partitions(alerts.sparkSession, FILE_STATE_PARTITIONS):
        return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_alerts(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The alerts raised so far."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).select(*(c.split()[0] for c in schema.split(", ")))


def start_unlogged_files(
    spark: SparkSession,
    listing_root: str,
    ledger_root: str,
    table: str,
    checkpoint: str,
    within: dt.timedelta = LOG_WITHIN,
    stragglers: str = STRAGGLERS,
    layout: FeedLayout = DEFAULT_LAYOUT,
    max_files_per_trigger: int = 10,
    available_now: bool = True,
) -> StreamingQuery:
    """Report staged files with data that no run logs ``within`` their time.

    An outer join of the listing with the audit rows.  Both sides forget a
    row once the watermark says that nothing can match it any more.
    """
    listing = json_stream(spark, listing_root, LISTING_SCHEMA, max_files_per_trigger)
    files = M.staged_objects(listing, layout.incremental_prefix).where(F.col("size_bytes") > layout.header_bytes)
    files = files.select(
        "object_key",
        "last_modified",
        M.uri_of(layout).alias("uri"),
        F.timestamp_micros(_micros("last_modified")).alias("modified"),
    ).withWatermark("modified", stragglers)
    logged = M.incremental_rows(json_stream(spark, ledger_root, PROCESS_LOG_SCHEMA, max_files_per_trigger))
    logged = logged.select("source_location", F.timestamp_micros(_micros("start_time_utc")).alias("started"))
    logged = logged.withWatermark("started", stragglers)
    in_time = (
        (F.col("uri") == F.col("source_location"))
        & (F.col("started") > F.col("modified"))
        & (F.col("started") <= F.col("modified") + F.lit(within))
    )
    missed = files.join(logged, in_time, "left_outer").where(F.col("source_location").isNull())
    alerts = missed.select("object_key", "last_modified", (F.col("last_modified") + F.lit(within)).alias("due"))
    return _write_alerts(alerts, table, checkpoint, available_now)


def unlogged_files(spark: SparkSession, table: str) -> DataFrame:
    return read_alerts(spark, table, UNLOGGED_SCHEMA)


def start_stuck_files(
    spark: SparkSession,
    events_root: str,
    table: str,
    checkpoint: str,
    within: dt.timedelta = CLOSE_WITHIN,
    stragglers: str = STRAGGLERS,
    max_files_per_trigger: int = 10,
    available_now: bool = True,
) -> StreamingQuery:
    """Alert for each file that a run opened and did not close ``within`` that time.

    Every attempt keeps a small state with a timer.  A closing event in time
    cancels the alert; the state stays until the timer ends, so that events
    appended twice change nothing.
    """
    limit = int(within.total_seconds() * 1_000_000)

    def follow(key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            run_id, source_path, started, closed = state.get
            state.remove()
            if started is not None and (closed is None or closed > started + limit):
                yield pd.DataFrame({"log_id": [key[0]], "run_id": [run_id], "source_path": [source_path], "started": [started]})
            return
        run_id, source_path, started, closed = state.get if state.exists else (None, None, None, None)
        for rows in batches:
            for seq, run, path, start, end in zip(rows.seq, rows.run_id, rows.source_path, rows.started, rows.ended):
                if seq == 0 and started is None:
                    run_id, source_path, started = run, path, int(start)
                elif seq == 1:
                    closed = int(end) if closed is None else min(closed, int(end))
        state.update((run_id, source_path, started, closed))
        # A timer must lie ahead of the watermark.
        due = ((closed if started is None else started) + limit) // 1000
        state.setTimeoutTimestamp(max(due, state.getCurrentWatermarkMs() + 1))

    events = json_stream(spark, events_root, LEDGER_EVENT_SCHEMA, max_files_per_trigger)
    rows = M.incremental_rows(events).where((F.col("source_path") != "") & F.col("seq").isin(0, 1)).select(
        "log_id",
        "run_id",
        "source_path",
        "seq",
        _micros("started_at").alias("started"),
        _micros("ended_at").alias("ended"),
        F.timestamp_micros(_micros("ended_at")).alias("at"),
    )
    late = (
        rows.withWatermark("at", stragglers)
        .groupBy("log_id")
        .applyInPandasWithState(
            follow,
            "log_id string, run_id string, source_path string, started long",
            "run_id string, source_path string, started long, closed long",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    epoch = ntz(dt.datetime(1970, 1, 1))
    since = F.make_dt_interval(secs=(F.col("started") / 1_000_000).cast("decimal(18, 6)"))
    alerts = late.select("log_id", "run_id", "source_path", (epoch + since).alias("started_at")).withColumn(
        "alert_at", F.col("started_at") + F.lit(within)
    )
    return _write_alerts(alerts, table, checkpoint, available_now)


def stuck_files(spark: SparkSession, table: str) -> DataFrame:
    return read_alerts(spark, table, STUCK_SCHEMA)
