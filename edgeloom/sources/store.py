"""The edge store: CSV files with a header under ``date=<d>/type=<t>/``.

Files hold the nine edge columns; date and type live only in directory
names.  Writes always append, so a late file never replaces a published
day, and merges and detaches go out in one write job.  Reads use an
explicit all-string schema, so dates stay ``yyyy-MM-dd`` text.

A store that is also rewritten, or whose readers must never see half a run,
belongs in the catalog: see :mod:`edgeloom.sources.published`.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgeloom.operators.edges import EDGE_COLUMNS
from edgeloom.operators.hashing import DETACH_FILES, spread_output

# All-string schema of a store read: the file columns, then the
# directory columns.
STORE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in EDGE_COLUMNS])

# CSV options of the store.  Spaces around ids are data, so the writer
# must not trim them, and a carriage return in an id does not end a line.
WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}
_READ_OPTIONS = {"header": "true", "lineSep": "\n"}


def store_path(root: str, subdir: str = "LV/incr") -> str:
    return f"{root.rstrip('/')}/{subdir}" if subdir else root.rstrip("/")


def write_edges(
    edges: DataFrame,
    root: str,
    merge_files: int,
    detach_files: int = DETACH_FILES,
    subdir: str = "LV/incr",
) -> bool:
    """Append edges to the store in one partitioned write.

    Merges go to at most ``merge_files`` files per directory and detaches
    to at most ``detach_files``.  With no edges nothing is written, not
    even a marker file; with no merges (or no detaches) no directory of
    that type appears.  Returns whether anything was written.
    """
    cached = edges.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return append_edges(cached, root, merge_files, detach_files, subdir)
    finally:
        cached.unpersist()


def append_edges(
    edges: DataFrame,
    root: str,
    merge_files: int,
    detach_files: int = DETACH_FILES,
    subdir: str = "LV/incr",
) -> bool:
    """:func:`write_edges` for edges that are cached or stored already."""
    if edges.isEmpty():
        return False
    spread = spread_output(edges.select(*EDGE_COLUMNS), merge_files, detach_files)
    (
        spread.write.mode("append")
        .partitionBy("date", "type")
        .options(**WRITE_OPTIONS)
        .csv(store_path(root, subdir))
    )
    return True


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def subfolders(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Names of the entries of the folder ``path`` that match ``pattern``."""
    fs, p = _hadoop_fs(spark, f"{path.rstrip('/')}/{pattern}")
    return [status.getPath().getName() for status in fs.globStatus(p) or []]


# Directory name Spark gives a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_dirs(folder: str, dates: list[str | None], types: list[str]) -> list[str]:
    return [f"{folder}/date={NULL_PARTITION if d is None else d}/type={t}" for d in dates for t in types]


def read_store(
    spark: SparkSession,
    root: str,
    dates: list[str] | None = None,
    types: list[str] | None = None,
    subdir: str = "LV/incr",
    with_file: bool = False,
) -> DataFrame:
    """The store's edges (eleven string columns).

    With ``dates`` and ``types`` only those directories are listed and
    read.  ``with_file`` adds ``part_file``, each row's file path.
    """
    folder = store_path(root, subdir)
    if dates is not None or types is not None:
        wanted = partition_dirs(folder, dates or [], types or ["merge", "detach"])
    else:
        wanted = [folder]
    paths = [p for p in wanted if path_exists(spark, p)]
    extra = ["_metadata.file_path"] if with_file else []
    if not paths:
        fields = [*STORE_SCHEMA.fields, *(T.StructField("part_file", T.StringType()) for _ in extra)]
        return spark.createDataFrame([], T.StructType(fields))
    held = spark.read.schema(STORE_SCHEMA).options(**_READ_OPTIONS).option("basePath", folder).csv(paths)
    return held.select("*", *(F.col(c).alias("part_file") for c in extra))


def read_store_dates(
    spark: SparkSession,
    root: str,
    first: str,
    last: str,
    edge_type: str,
    subdir: str = "LV/incr",
) -> DataFrame:
    """Edges of one type for the dates ``first`` to ``last`` (inclusive,
    ``yyyy-MM-dd``), listing and reading only those directories."""
    start, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    days = [(start + dt.timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]
    return read_store(spark, root, dates=days, types=[edge_type], subdir=subdir)
