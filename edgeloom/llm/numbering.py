"""Running totals over tables of any size.

A plain window over the whole table would sort it in one task.  Here the
rows are range-partitioned, each partition is summed, and only those sums,
one per partition, are added up in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgeloom.sources.workspace import cut_lineage


def running_total(rows: DataFrame, order: list[str], weight: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows that come before
    in ``order``, which must tell the rows apart."""
    # The partition number is written down, since a recomputed range
    # partitioning could cut elsewhere.
    parts = cut_lineage(
        rows.repartitionByRange(*order).withColumn("part_number", F.spark_partition_id()), "numbering"
    )
    sums = parts.groupBy("part_number").agg(F.sum(weight).alias("part_total"))
    earlier = Window.orderBy("part_number").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("part_number", F.coalesce(F.sum("part_total").over(earlier), F.lit(0)).alias("earlier_parts"))
    within = Window.partitionBy("part_number").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("earlier_parts") + F.coalesce(F.sum(weight).over(within), F.lit(0))
    return parts.join(before, "part_number").withColumn(name, total).drop("part_number", "earlier_parts")
