"""Reports over one run's staged lines and the edges they produce.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; the run
is the incremental files of the default layout, held back on the run date
(see :mod:`edgeloom.plans.runs`).  All counts are exact unless the name says
``approx``.  Distinct counts group first on (key, value), so a hot value
such as the opt-out individual or an all-zero device id is spread over many
reducers instead of landing on one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeloom.functions import ids
from edgeloom.operators.edges import (
    EDGE_FILE_COLUMNS,
    NULL_NODES,
    classify_pieces,
    edge_keys,
    explode_pieces,
    merges,
)
from edgeloom.operators.sketches import frequent_items
from edgeloom.plans.runs import run_edges, run_feed


def edge_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's distinct typed individual-to-cookie/device edges."""
    return run_edges(spark, tables_dir)


def edge_build_skip_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edge build where a missing device or household adds no piece,
    so no edge to the ``NMnull``/``MBnull`` node is made up."""
    return run_edges(spark, tables_dir, skip_missing=True)


def feed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's well-formed lines as typed rows with key metadata."""
    return run_feed(spark, tables_dir)


def exploded_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run line's packed device and household split into Y pieces."""
    feed = run_feed(spark, tables_dir)
    return explode_pieces(feed, keep_index=True).select(
        "object_key", "line_no", "piece_index", "piece"
    )


def node_y_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct (piece, dataset type) with its Y type, provider and key."""
    pieces = explode_pieces(run_feed(spark, tables_dir)).select("piece", "dataset_type").distinct()
    return classify_pieces(pieces).select(
        "piece", "dataset_type", "node_y_type", "node_y_provider", "node_y_id"
    )


def _node_ends(edges: DataFrame, *extra: str) -> DataFrame:
    """Both ends of every edge as (node_type, node) rows."""
    ends = F.array(
        F.struct(F.lit(ids.X_TYPE).alias("node_type"), F.col("NodeXIdVal").alias("node")),
        F.struct(F.col("NodeYIdType").alias("node_type"), F.col("NodeYIdVal").alias("node")),
    )
    return edges.select(*extra, F.inline(ends))


def check_node_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct nodes of each type in the run's edges (``LV0`` included)."""
    ends = _node_ends(run_edges(spark, tables_dir))
    return ends.groupBy("node_type").agg(F.count_distinct("node").alias("nodes"))


def daily_edge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges, individuals and Y nodes per date, type and Y node type."""
    edges = run_edges(spark, tables_dir)
    return edges.groupBy("date", "type", "NodeYIdType").agg(
        F.count(F.lit(1)).alias("edges"),
        F.count_distinct("NodeXIdVal").alias("individuals"),
        F.count_distinct("NodeYIdVal").alias("y_nodes"),
    )


def individual_device_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per individual: distinct cookies, devices and dates of its merges."""
    m = merges(run_edges(spark, tables_dir))
    y = F.col("NodeYIdVal")
    return m.groupBy("NodeXIdVal").agg(
        F.count_distinct(F.when(F.col("NodeYIdType") == ids.COOKIE_TYPE, y)).alias("cookies"),
        F.count_distinct(F.when(F.col("NodeYIdType") == ids.DEVICE_TYPE, y)).alias("devices"),
        F.count_distinct("date").alias("dates"),
    )


def _real_merges(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = merges(run_edges(spark, tables_dir))
    return m.where(~F.col("NodeYIdVal").isin(*NULL_NODES))


def top_individuals_by_devices(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The individuals linked to the most distinct cookies and devices.

    The top-k is the feature: Spark keeps ``top`` rows per task and merges
    them, so only ``top`` rows reach the final ranking.
    """
    degree = _real_merges(spark, tables_dir).groupBy("NodeXIdVal").agg(
        F.count_distinct("NodeYIdVal").alias("y_nodes")
    )
    best = degree.orderBy(F.desc("y_nodes"), F.asc("NodeXIdVal")).limit(top)
    order = Window.orderBy(F.desc("y_nodes"), F.asc("NodeXIdVal"))
    return best.select(
        F.row_number().over(order).cast("int").alias("rank"), "NodeXIdVal", "y_nodes"
    )


def shared_devices(spark: SparkSession, tables_dir: str, min_individuals: int = 5) -> DataFrame:
    """Cookies and devices merged with at least ``min_individuals`` people."""
    m = merges(run_edges(spark, tables_dir))
    shared = m.groupBy("NodeYIdVal", "NodeYIdType").agg(
        F.count_distinct("NodeXIdVal").alias("individuals"),
        F.count_distinct("date").alias("dates"),
    )
    return shared.where(F.col("individuals") >= min_individuals)


def spurious_null_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Individuals tied to the ``NMnull``/``MBnull`` node per date and type."""
    edges = run_edges(spark, tables_dir).where(F.col("NodeYIdVal").isin(*NULL_NODES))
    return edges.groupBy("date", "NodeYIdVal", "type").agg(
        F.count_distinct("NodeXIdVal").alias("individuals")
    )


def merge_detach_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Y nodes that get both an opt-out and a merge on the same date."""
    edges = run_edges(spark, tables_dir)
    is_merge = F.col("type") == ids.MERGE
    per_node = edges.groupBy("date", "NodeYIdVal", "NodeYIdType").agg(
        F.max(F.col("type") == ids.DETACH).alias("has_detach"),
        F.max(is_merge).alias("has_merge"),
        F.count_distinct(F.when(is_merge, F.col("NodeXIdVal"))).alias("merge_individuals"),
    )
    return per_node.where("has_detach AND has_merge").select(
        "date", "NodeYIdVal", "NodeYIdType", "merge_individuals"
    )


def approx_distinct_nodes_daily(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct Y nodes and individuals per date
    and Y type; ``rsd`` is the relative standard deviation of an estimate."""
    edges = run_edges(spark, tables_dir)
    return edges.groupBy("date", "NodeYIdType").agg(
        F.approx_count_distinct("NodeYIdVal", rsd).cast("double").alias("y_nodes"),
        F.approx_count_distinct("NodeXIdVal", rsd).cast("double").alias("individuals"),
    )


DEGREE_QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_degree_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Quantiles of how many Y nodes an individual merges with.

    A rank error of at most ``1/accuracy`` of the individuals.
    """
    degree = merges(run_edges(spark, tables_dir)).groupBy("NodeXIdVal").agg(
        F.count_distinct("NodeYIdVal").alias("degree")
    )
    qs = F.array(*[F.lit(q) for q in DEGREE_QUANTILES])
    est = degree.agg(F.percentile_approx("degree", qs, accuracy).alias("d"))
    return est.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("d").alias("degree")))).select(
        F.col("q").cast("double").alias("q"), F.col("degree").cast("bigint").alias("degree")
    )


def approx_heavy_devices(
    spark: SparkSession, tables_dir: str, min_share: float = 0.01, max_error: float = 0.0025
) -> DataFrame:
    """Device ids on at least ``min_share`` of the run's lines, in one pass
    with bounded memory; none below ``min_share - max_error`` is listed."""
    feed = run_feed(spark, tables_dir)
    return frequent_items(feed, "device_id", min_share, max_error)


def household_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Individuals, devices and lines of each real household in the run."""
    feed = run_feed(spark, tables_dir).where(
        ids.household_shaped("household_id")
        & F.col("individual_id").isNotNull()
        & (F.col("individual_id") != ids.OPT_OUT_INDIVIDUAL)
    )
    return feed.groupBy("household_id").agg(
        F.count_distinct("individual_id").alias("individuals"),
        F.count_distinct("device_id").alias("devices"),
        F.count(F.lit(1)).alias("lines"),
    )


def opt_out_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and opt-out lines per feed date and dataset type."""
    feed = run_feed(spark, tables_dir)
    counts = feed.groupBy("feed_date", "dataset_type").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("individual_id") == ids.OPT_OUT_INDIVIDUAL).alias("opt_outs"),
    )
    return counts.withColumn("share", F.col("opt_outs") / F.col("lines"))


def edges_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each file of the run contributes: its well-formed lines, the
    distinct edges it produces (an edge is its columns without the file),
    and how many of those no other file of the run produces, to spot
    deliveries that add little or that flood the run.

    Edges are attributed through one grouping on (edge, file), then one on
    the edge alone, so a file shared by most edges never gathers in a task.
    """
    feed = run_feed(spark, tables_dir)
    keyed = edge_keys(feed.withColumnRenamed("object_key", "_file").select(
        "_file", "device_id", "individual_id", "household_id", "dataset_type", "feed_date"
    ), keep=["_file"])
    per_file_edge = keyed.distinct()
    edge_cols = ["individual_id", "node_y_provider", "node_y_type", "piece", "feed_date"]
    sharing = per_file_edge.groupBy(*edge_cols).agg(F.count(F.lit(1)).alias("files"))
    attributed = per_file_edge.join(sharing, edge_cols)
    per_file = attributed.groupBy("_file").agg(
        F.count(F.lit(1)).alias("edges"),
        F.count_if(F.col("files") == 1).alias("unique_edges"),
    )
    lines = feed.groupBy(F.col("object_key").alias("_file")).agg(F.count(F.lit(1)).alias("lines"))
    return lines.join(per_file, "_file", "left").select(
        F.col("_file").alias("object_key"),
        "lines",
        F.coalesce(F.col("edges"), F.lit(0)).alias("edges"),
        F.coalesce(F.col("unique_edges"), F.lit(0)).alias("unique_edges"),
    )
