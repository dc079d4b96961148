"""The shared folder jobs write to: the session's ``spark.checkpoint.dir``.

On a cluster that setting names storage every executor can reach, which is
where written tables, store roots and lineage cuts belong.  A run's
folders are new and named by purpose.  The package removes only
intermediate tables it wrote itself in the same process, once nothing
reads them; results stay for the caller's retention policy.  A job that
wraps its work in :func:`intermediates_removed` leaves only its results.  A session
without it (a local or test session) gets a fresh folder of its own, which
is also registered as its checkpoint directory.
"""

from __future__ import annotations

import contextlib
import contextvars
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

_KEY = "spark.checkpoint.dir"


# Folder chosen for a local session that names no checkpoint directory.
_LOCAL_ROOT: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint root.

    A local session without one gets a fresh temporary folder, registered
    as its checkpoint directory.  Any other session must name shared
    storage: executors on other machines cannot see a local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_KEY, None) or sc.getConf().get(_KEY, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_KEY} to storage every executor can reach")
        app = sc.applicationId
        if app not in _LOCAL_ROOT:
            _LOCAL_ROOT[app] = tempfile.mkdtemp(prefix="edgeloom-")
        root = _LOCAL_ROOT[app]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


# Folders this process made for intermediate tables; only these may be removed.
_MADE: set[str] = set()
# Those made in the present thread's innermost :func:`intermediates_removed`.
_BLOCK: contextvars.ContextVar[list[str] | None] = contextvars.ContextVar("block", default=None)


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared root for one run's output."""
    return f"{shared_root(spark)}/edgeloom/{purpose}-{uuid.uuid4().hex}"


def write_intermediate(df: DataFrame, purpose: str, compression: str = "snappy") -> tuple[DataFrame, str]:
    """Like :func:`cut_lineage`, also returning the folder, which the
    caller may hand to :func:`remove_intermediate` once nothing reads it."""
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    _MADE.add(path)
    if (block := _BLOCK.get()) is not None:
        block.append(path)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path), path


def remove_intermediate(spark: SparkSession, path: str) -> None:
    """Delete an intermediate table this process wrote; any other path is
    left alone."""
    if path not in _MADE:
        return
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
    _MADE.discard(path)


def cut_lineage(df: DataFrame, purpose: str = "lineage", compression: str = "snappy") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    The result has no lineage to recompute and survives the loss of the
    executors that produced it, unlike cached or locally checkpointed
    blocks; unlike ``checkpoint()`` on an uncached frame it computes the
    data once, and the written files give adaptive execution real sizes.
    ``zstd`` as ``compression`` saves space where most of the data is binary.
    """
    return write_intermediate(df, purpose, compression)[0]


@contextlib.contextmanager
def intermediates_removed(spark: SparkSession) -> Iterator[list[str]]:
    """Remove the intermediate tables made inside the block when it ends,
    also by an error.

    DataFrames built in the block may read them, so write every result
    before the end.  The block gets the list of the tables' folders; one that
    is taken off the list stays.
    """
    made: list[str] = []
    outer = _BLOCK.set(made)
    try:
        yield made
    finally:
        _BLOCK.reset(outer)
        for path in made:
            remove_intermediate(spark, path)
