"""Corrections of edges that a published store already holds.

Both jobs find the date and type directories they change, write only those
anew, and publish the change in one step, so readers never see half of it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.functions import ids
from edgeloom.operators.edges import EDGE_COLUMNS, NULL_NODES, detaches, edge_keys, edges_from_keys, merges
from edgeloom.operators.joins import join_grouped
from edgeloom.sources.published import PUBLISH_FILES, in_directories, publish, published_steps, stage_edges
from edgeloom.sources.workspace import cut_lineage


def erase_opted_out(spark: SparkSession, store: str, folder: str, max_files: int = PUBLISH_FILES) -> DataFrame:
    """Remove the merges of cookies and devices that opted out later.

    Merges on or after a device's last opt-out stay, and so do opt-outs,
    rows without a date and the null nodes, which stand for no device.  New
    files go below ``folder``.  Returns the merge rows before and after, and
    the devices erased, per date.

    The replaced files stay for readers that still use them.  For a privacy
    request, delete them once those have finished.
    """
    seen, held = published_steps(spark, store), spark.table(store)
    last_detach = (
        detaches(held)
        .where(F.col("date").isNotNull() & ~F.col("NodeYIdVal").isin(*NULL_NODES))
        .groupBy("NodeYIdVal")
        .agg(F.max("date").alias("last_detach"))
    )
    last_detach = cut_lineage(last_detach, "opt-outs")
    dated = merges(held).where(F.col("date").isNotNull())
    erased = F.coalesce(F.col("date") < F.col("last_detach"), F.lit(False))
    judged = join_grouped(dated, last_detach, "NodeYIdVal", "left").select(*EDGE_COLUMNS, erased.alias("erased"))
    # Both the report and the rewrite read it.
    judged = cut_lineage(judged, "judged-merges")
    report = judged.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(~F.col("erased")).alias("rows_after"),
        F.count_distinct(F.when(F.col("erased"), F.col("NodeYIdVal"))).alias("devices_erased"),
    )
    report = cut_lineage(report, "erasure-report")
    # One entry per date.
    changed = {(r.date, ids.MERGE) for r in report.where("rows_after < rows_before").select("date").collect()}
    if changed:
        name = f"erasure-{uuid.uuid4().hex}"
        kept = judged.where(F.expr(in_directories(changed)) & ~F.col("erased"))
        publish(spark, store, name, stage_edges(kept, store, folder, name, max_files), changed, seen)
    return report


def replace_run_edges(
    spark: SparkSession,
    store: str,
    folder: str,
    name: str,
    published: DataFrame,
    corrected: DataFrame,
    max_files: int = PUBLISH_FILES,
) -> DataFrame:
    """Turn what one run published into what it should have published.

    ``published`` and ``corrected`` are the run's distinct edges then and
    now.  One copy of each wrong edge goes, so copies from other runs stay.
    A correction called ``name`` is applied once; repeating it does nothing.
    Returns the edges that only the store before (``removed``) or only the
    store after (``added``) holds.
    """
    steps = published.select(*EDGE_COLUMNS, F.lit(-1).alias("step")).unionByName(
        corrected.select(*EDGE_COLUMNS, F.lit(1).alias("step"))
    )
    steps = steps.groupBy(*EDGE_COLUMNS).agg(F.sum("step").alias("step")).where(F.col("step") != 0)
    return apply_steps(spark, store, folder, name, steps, max_files)


def apply_steps(
    spark: SparkSession, store: str, folder: str, name: str, steps: DataFrame, max_files: int = PUBLISH_FILES
) -> DataFrame:
    """Take one copy of each edge with ``step`` -1 out of the store and add
    one of each with 1; see :func:`replace_run_edges`."""
    seen = published_steps(spark, store)
    if name in seen:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in [*EDGE_COLUMNS, "change"]))
    steps = cut_lineage(steps, "correction")
    # One entry per date and type.
    changed = {(r.date, r.type) for r in steps.select("date", "type").distinct().collect()}

    copies = (
        spark.table(store)
        .where(in_directories(changed))
        .select(*EDGE_COLUMNS, F.lit(1).alias("before"), F.lit(0).alias("step"))
        .unionByName(steps.select(*EDGE_COLUMNS, F.lit(0).alias("before"), "step"))
        .groupBy(*EDGE_COLUMNS)
        .agg(F.sum("before").alias("before"), F.sum(F.col("before") + F.col("step")).alias("after"))
    )
    copies = cut_lineage(copies, "corrected-directories")
    if changed:
        rows = copies.where("after > 0").select(*EDGE_COLUMNS, F.explode(F.sequence(F.lit(1), "after")))
        publish(spark, store, name, stage_edges(rows, store, folder, name, max_files), changed, seen)
    change = F.when((F.col("before") > 0) & (F.col("after") <= 0), "removed").when(
        (F.col("before") == 0) & (F.col("after") > 0), "added"
    )
    return copies.select(*EDGE_COLUMNS, change.alias("change")).where(F.col("change").isNotNull())


def relabel_deliveries(
    spark: SparkSession, store: str, folder: str, name: str, feed: DataFrame, labelled: str, meant: str
) -> DataFrame:
    """Correct a published run whose files carried the wrong dataset type.

    ``feed`` holds the run's typed rows as delivered.
    """
    return apply_steps(spark, store, folder, name, relabelled_edges(feed, labelled, meant))


def relabelled_edges(feed: DataFrame, labelled: str, meant: str) -> DataFrame:
    """The edges that only the feed as delivered (``step`` -1) or only the
    relabelled feed (1) gives.

    The edges are built and grouped once for both: a mislabelled row counts
    under its old type and its new one, any other row for both at once.
    """

    def version(dataset_type, old: bool, new: bool):
        return F.struct(dataset_type.alias("dataset_type"), F.lit(old).alias("old"), F.lit(new).alias("new"))

    as_read = F.col("dataset_type")
    versions = F.when(
        as_read == labelled, F.array(version(as_read, True, False), version(F.lit(meant), False, True))
    ).otherwise(F.array(version(as_read, True, True)))
    rows = feed.select("device_id", "individual_id", "household_id", "feed_date", F.inline(versions))
    keys = edge_keys(rows, keep=["old", "new"])
    keys = keys.groupBy(*(c for c in keys.columns if c not in ("old", "new"))).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    changed = keys.where(F.col("old") != F.col("new"))
    return edges_from_keys(changed, F.when(F.col("new"), 1).otherwise(-1).alias("step"))
