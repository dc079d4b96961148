"""Which individual-to-device links hold, from the store's merges and opt-outs.

The edge store is a change log.  A merge sets a link on its date.  A detach
names only a cookie or device and ends every link it had before that date,
but not one merged on the same date.  Rows without a date, the opt-out
individual's own merges and the made-up null nodes take no part.

Both reports meet each merge with what is known of its device: one grouped
row per device, whose size depends on the number of dates and not on the
number of rows.  A device shared by very many people therefore never has its
rows gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators.edges import NULL_NODES, OPT_OUT_NODE, detaches, merges
from edgeloom.operators.joins import join_grouped
from edgeloom.plans.runs import run_edges
from edgeloom.sources.tables import SOR_EDGES, read_table

LINK = ["NodeXIdVal", "NodeYIdVal"]


def change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store's rows and the run's edges, as far as they change links."""
    columns = [*LINK, "date", "type"]
    rows = read_table(spark, tables_dir, SOR_EDGES).select(*columns).unionByName(
        run_edges(spark, tables_dir).select(*columns)
    )
    return rows.where(F.col("date").isNotNull() & ~F.col("NodeYIdVal").isin(*NULL_NODES))


def _link_merges(log: DataFrame) -> DataFrame:
    return merges(log).where(F.col("NodeXIdVal") != OPT_OUT_NODE).select(*LINK, "date")


def links_that_hold(log: DataFrame) -> DataFrame:
    """The links left once every change is applied.

    ``since`` is the first merge that the device's last detach did not end,
    ``last_merged`` the latest merge.
    """
    ended = detaches(log).groupBy("NodeYIdVal").agg(F.max("date").alias("last_detach"))
    standing = join_grouped(_link_merges(log), ended, "NodeYIdVal", "left").where(
        F.col("last_detach").isNull() | (F.col("date") >= F.col("last_detach"))
    )
    return standing.groupBy(*LINK).agg(F.min("date").alias("since"), F.max("date").alias("last_merged"))


def link_changes(log: DataFrame) -> DataFrame:
    """The links that begin and end on each date.

    Merges with the same next detach make up one span of a link, which runs
    from the first of them to that detach.  Where one span ends and another
    begins on the same date, the link never stopped and neither is reported.
    """
    detach_dates = detaches(log).groupBy("NodeYIdVal").agg(F.collect_set("date").alias("detach_dates"))
    later = F.filter("detach_dates", lambda d: d > F.col("date"))
    spans = (
        join_grouped(_link_merges(log), detach_dates, "NodeYIdVal", "left")
        .select(*LINK, "date", F.array_min(later).alias("end"))
        .groupBy(*LINK, "end")
        .agg(F.min("date").alias("start"))
    )
    steps = F.array(
        F.struct(F.col("start").alias("date"), F.lit(1).alias("step")),
        F.struct(F.col("end").alias("date"), F.lit(-1).alias("step")),
    )
    changes = (
        spans.select(*LINK, F.inline(steps))
        .where(F.col("date").isNotNull())
        .groupBy("date", *LINK)
        .agg(F.sum("step").alias("step"))
        .where(F.col("step") != 0)
    )
    change = F.when(F.col("step") > 0, F.lit("added")).otherwise(F.lit("removed"))
    return changes.select("date", *LINK, change.alias("change"))


def identity_graph_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The individual-to-device links that hold after the run."""
    return links_that_hold(change_log(spark, tables_dir))


def graph_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The links to add and remove per date, to load a graph day by day."""
    return link_changes(change_log(spark, tables_dir))
