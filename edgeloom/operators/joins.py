"""Joins against grouped tables that keep a hot key splittable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# A value in more rows than this is frequent.
FREQUENT_ROWS = 100_000
# Parts that the rows of a frequent value are dealt over in a join.
PARTS = 128


def frequent_values(rows: DataFrame, column: str) -> list:
    """The values that more than ``FREQUENT_ROWS`` rows hold: a short list."""
    counted = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > FREQUENT_ROWS)
    return [r[0] for r in counted.where(F.col(column).isNotNull()).collect()]


def join_grouped(
    rows: DataFrame, grouped: DataFrame, on: str | list[str], how: str = "inner", frequent: list | None = None
) -> DataFrame:
    """Join ``rows`` to ``grouped``, a table aggregated by ``on``.

    Adaptive execution splits a hot join partition only when both sides
    come straight from a shuffle made for the join.  A table grouped by the
    join key is already partitioned by it, so Spark would join it in place
    and the hot key would stay in one task.  Joining on the key and its
    hash asks for a partitioning the aggregate does not have: Spark then
    shuffles the small grouped side once more and can split the other.

    Spark splits by compressed size, and millions of rows with one key can
    take few bytes.  ``frequent`` names such values of a single key: their
    rows are dealt over many partitions, each with its own copy of the
    grouped row.

    Returns the columns of ``rows`` followed by those of ``grouped``
    without the key.
    """
    keys = [on] if isinstance(on, str) else on
    right_keys = {c: f"__right_{c}" for c in keys}
    values = [F.col(c) for c in grouped.columns if c not in keys]
    left_hash = right_hash = F.xxhash64(*keys)
    if frequent:
        often = F.col(keys[0]).isin(frequent)
        part = F.when(often, F.pmod(F.xxhash64(*rows.columns), F.lit(PARTS))).otherwise(F.lit(0).cast("bigint"))
        left_hash = F.xxhash64(*keys, part)
        parts = F.when(often, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
        right_hash = F.explode(F.transform(parts, lambda p: F.xxhash64(*keys, p.cast("bigint"))))
    right = grouped.select(*(F.col(c).alias(n) for c, n in right_keys.items()), right_hash.alias("__right_hash"), *values)
    same = F.col("__left_hash") == F.col("__right_hash")
    for left_key, right_key in right_keys.items():
        same &= F.col(left_key) == F.col(right_key)
    joined = rows.withColumn("__left_hash", left_hash).join(right, same, how)
    return joined.drop("__left_hash", "__right_hash", *right_keys.values())
