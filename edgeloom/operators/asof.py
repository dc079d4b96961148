"""As-of joins: for every row, the last event before its time.

Rows and events are sorted together by key and time, so each row finds its
event right before it, and no pair is ever compared.  The sort is a range
partitioning on key *and* time.  A key that holds most rows therefore spreads
over many tasks, and what such a key's earlier partitions end with is handed
on to the later ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.sources.workspace import cut_lineage


def latest_event(
    rows: DataFrame, row_key: Column, row_time: str, events: DataFrame, event_key: Column, event_time: str,
    inclusive: bool = False,
) -> DataFrame:
    """Add ``event`` to ``rows``: the columns of the last event with the same
    key before the row's time, or also at it if ``inclusive``.

    Among events of one time the greatest wins, compared column by column.
    ``event`` is null without one.  ``later_events`` counts the key's events
    that were too late.  Events without a key or time are ignored; a row
    without a time has no event before it.
    """
    columns = [event_time, *(c for c in events.columns if c != event_time)]
    found = events.where(event_key.isNotNull() & F.col(event_time).isNotNull()).select(
        event_key.alias("key"),
        F.col(event_time).alias("at"),
        F.lit(1).alias("turn"),
        F.struct(*columns).alias("event"),
    )
    asked = rows.select(
        row_key.alias("key"),
        F.col(row_time).alias("at"),
        # Its turn at one time: after the events or before them.
        F.lit(2 if inclusive else 0).alias("turn"),
        F.struct(*rows.columns).alias("row"),
    )
    both = found.unionByName(asked, allowMissingColumns=True).repartitionByRange("key", "at", "turn")
    # The partition number is written down, since a recomputed range
    # partitioning could cut elsewhere.
    parts = cut_lineage(both.withColumn("part", F.spark_partition_id()), "as-of")

    ends = parts.groupBy("key", "part").agg(F.max("event").alias("last"), F.count("event").alias("events"))
    whole = Window.partitionBy("key")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.select(
        F.col("key").alias("handed_key"),
        F.col("part").alias("handed_part"),
        F.max("last").over(earlier).alias("handed_event"),
        F.coalesce(F.sum("events").over(earlier), F.lit(0)).alias("handed_events"),
        F.sum("events").over(whole).alias("all_events"),
        F.count("*").over(whole).alias("parts"),
    ).where("parts > 1")
    same = F.col("key").eqNullSafe(F.col("handed_key")) & (F.col("part") == F.col("handed_part"))
    # Only keys cut by a partition's border are left: at most two per partition.
    joined = parts.join(F.broadcast(handed), same, "left")

    here = Window.partitionBy("part", "key")
    until = here.orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.count("event").over(until) + F.coalesce("handed_events", F.lit(0))
    return joined.select(
        "row",
        F.coalesce(F.max("event").over(until), F.col("handed_event")).alias("event"),
        (F.coalesce(F.col("all_events"), F.count("event").over(here)) - before).alias("later_events"),
    ).where(F.col("row").isNotNull()).select("row.*", "event", "later_events")
