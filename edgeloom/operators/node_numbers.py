"""Numbers in place of names, for jobs that go over a graph many times.

Every round of such a job shuffles its nodes, and a name takes several times
the room of a number.  Numbers rise with the names' order, so the smallest
number of a group belongs to its smallest name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.joins import frequent_values, join_grouped
from edgeloom.sources.workspace import cut_lineage


def number_nodes(pairs: DataFrame) -> DataFrame:
    """(name, number) of every node in ``pairs``, which has columns ``a`` and ``b``.

    The table is written to the shared folder, so that a node keeps its number.
    """
    names = pairs.select(F.explode(F.array("a", "b")).alias("name")).where(F.col("name").isNotNull()).distinct()
    return cut_lineage(names.orderBy("name").withColumn("number", F.monotonically_increasing_id()), "node-numbers")


def to_numbers(pairs: DataFrame, numbers: DataFrame) -> DataFrame:
    """``pairs`` with numbers for names.  Pairs with a missing end are left out."""
    for end in ("a", "b"):
        named = numbers.select(F.col("name").alias(end), F.col("number").alias(f"{end}_number"))
        pairs = pairs.join(named, end).drop(end)
    return pairs.select(F.col("a_number").alias("a"), F.col("b_number").alias("b"))


def to_names(rows: DataFrame, numbers: DataFrame, columns: list[str], grouped: list[str] | None = None) -> DataFrame:
    """``rows`` with names for the numbers in ``columns``.

    Columns in ``grouped`` may hold the same number in very many rows.
    """
    order = rows.columns
    frequent = {c: frequent_values(rows, c) for c in grouped or []}
    for c in columns:
        named = numbers.select(F.col("number").alias(c), F.col("name").alias(f"{c}_name"))
        rows = join_grouped(rows, named, c, frequent=frequent.get(c)).drop(c).withColumnRenamed(f"{c}_name", c)
    return rows.select(*order)
