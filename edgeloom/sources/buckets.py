"""Tables bucketed by a key, for joins that need no shuffle.

Two tables with the same buckets hold a key's rows in matching files, sorted
by it.  Spark joins and groups them on that key as they lie.  The cost of
the shuffle is paid once, when the table is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from edgeloom.operators.hashing import hash_repartition


def save_bucketed(rows: DataFrame, table: str, path: str, key: str, buckets: int | None = None) -> DataFrame:
    """Write ``rows`` below ``path`` as the catalog's ``table``, and read it.

    There are as many buckets as the session has shuffle partitions unless
    ``buckets`` says otherwise; tables to be joined need equal numbers.
    Each bucket becomes one file.
    """
    spark = rows.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = hash_repartition(rows, key, n).write.bucketBy(n, key).sortBy(key)
    writer.option("path", path).saveAsTable(table)
    return spark.table(table)
