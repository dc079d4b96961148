"""Distinct nodes over any range of days, from one saved sketch per day.

A HyperLogLog sketch of a day's nodes has a fixed size, and sketches of
several days merge into one that counts each node once.  The edges are read
once, when their day is saved; a question about thirty days then reads
thirty small rows per node type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.functions import ids
from edgeloom.plans.runs import run_edges
from edgeloom.sources.tables import SOR_EDGES, read_table
from edgeloom.sources.workspace import fresh_dir

# Sketches have 2**15 registers: a standard error of 0.6 %, in at most 32 KB.
REGISTERS_LOG2 = 15
ROLLING_DAYS = 30
SKETCH_SCHEMA = "day date, node_type string, sketch binary"


def daily_sketches(edges: DataFrame) -> DataFrame:
    """One sketch per day and node type.  Rows without a real ``yyyy-MM-dd``
    date are left out."""
    day = F.when(F.col("date").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date("date", "yyyy-MM-dd"))
    ends = F.array(
        F.struct(F.lit(ids.X_TYPE).alias("node_type"), F.col("NodeXIdVal").alias("node")),
        F.struct(F.col("NodeYIdType").alias("node_type"), F.col("NodeYIdVal").alias("node")),
    )
    nodes = edges.select(day.alias("day"), F.inline(ends)).where(F.col("day").isNotNull() & F.col("node").isNotNull())
    return nodes.groupBy("day", "node_type").agg(F.hll_sketch_agg("node", F.lit(REGISTERS_LOG2)).alias("sketch"))


def save_sketches(edges: DataFrame, folder: str) -> None:
    """Append the sketches of new edges.  A day may have several, such as
    after a late file; a node in more than one still counts once."""
    daily_sketches(edges).write.mode("append").parquet(folder)


def rolling_nodes(spark: SparkSession, folder: str, days: int = ROLLING_DAYS) -> DataFrame:
    """Estimated distinct nodes of the ``days`` up to each saved date."""
    saved = spark.read.schema(SKETCH_SCHEMA).parquet(folder)
    until = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("until")
    ranges = saved.select(until, "node_type", "sketch").join(
        saved.select(F.col("day").alias("until")).distinct(), "until", "left_semi"
    )
    merged = ranges.groupBy("until", "node_type").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(
        F.date_format("until", "yyyy-MM-dd").alias("date"),
        "node_type",
        F.hll_sketch_estimate("sketch").cast("double").alias("nodes"),
    )


def rolling_node_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Individuals, cookies and devices of the last 30 days, for every date
    of the store and the run; each estimate is within 5 % of the true count."""
    folder = fresh_dir(spark, "node-sketches")
    save_sketches(read_table(spark, tables_dir, SOR_EDGES), folder)
    save_sketches(run_edges(spark, tables_dir), folder)
    return rolling_nodes(spark, folder)
