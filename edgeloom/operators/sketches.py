"""Bounded-memory summaries for the approximate reports.

Distinct counts, quantiles and frequent items all use Spark's own mergeable
sketches.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(items: DataFrame, column: str, min_share: float, max_error: float) -> DataFrame:
    """Values of ``column`` holding at least ``min_share`` of the rows.

    Returns (``column``, est_rows).  Every value with a share of at least
    ``min_share`` is listed and none below ``min_share - max_error``.  Nulls
    are not items.  One pass, with a number of counters that depends on
    ``max_error`` alone.
    """
    lowest = min_share - max_error
    listed, tracked = math.ceil(1 / lowest), math.ceil(25 / max_error)
    found = items.where(F.col(column).isNotNull()).agg(
        F.count("*").alias("n"), F.expr(f"approx_top_k({column}, {listed}, {tracked})").alias("top")
    )
    return (
        found.select("n", F.inline("top"))
        .where(F.col("count") >= F.lit(lowest) * F.col("n"))
        .select(F.col("item").alias(column), F.col("count").cast("double").alias("est_rows"))
    )
