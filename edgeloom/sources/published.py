"""A published edge store: a catalog view that changes in one step.

Every run and every rewrite writes its edges as a table of its own, in a
fresh folder with ``date=…/type=…`` directories, where no reader looks.
Publishing then replaces the view's definition, which is a single change in
the catalog: readers see all of the new version or none of it, and one who
began before keeps the old version, whose files stay.

The view also remembers what was published under which name, so a job that
is started again after it stopped adds nothing twice.  One job at a time may
publish to a store.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.operators.edges import EDGE_COLUMNS, EDGE_FILE_COLUMNS
from edgeloom.sources.store import WRITE_OPTIONS

# Most files one step adds to a directory.
PUBLISH_FILES = 4
# View properties that start with this name what was published.
_STEP = "published."


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _select(source: str) -> str:
    return f"SELECT {', '.join(f'`{c}`' for c in EDGE_COLUMNS)} FROM {source}"


def published_steps(spark: SparkSession, store: str) -> list[str]:
    """Names of the runs and rewrites that readers of ``store`` see."""
    if not spark.catalog.tableExists(store):
        return []
    return [r.key[len(_STEP) :] for r in spark.sql(f"SHOW TBLPROPERTIES {store}").collect() if r.key.startswith(_STEP)]


def stage_edges(edges: DataFrame, store: str, folder: str, name: str, files: int = PUBLISH_FILES) -> str:
    """Write ``edges`` below ``folder`` as a table that no reader of
    ``store`` sees yet, at most ``files`` files per directory.  Returns the
    table's name."""
    table = f"{store}_{re.sub(r'[^A-Za-z0-9]', '_', name)}_{uuid.uuid4().hex}"
    slot = F.pmod(F.xxhash64(*EDGE_FILE_COLUMNS), F.lit(files))
    placed = edges.select(*EDGE_COLUMNS, slot.alias("slot")).repartition("date", "type", "slot").drop("slot")
    save_edge_table(placed, table, f"{folder.rstrip('/')}/{table}")
    return table


def save_edge_table(edges: DataFrame, table: str, path: str) -> None:
    """One file per task and directory, with a header."""
    writer = edges.select(*EDGE_COLUMNS).write.format("csv").options(**WRITE_OPTIONS)
    writer.partitionBy("date", "type").option("path", path).saveAsTable(table)


def in_directories(directories: set[tuple[str | None, str]]) -> str:
    """An SQL condition for the rows of these (date, type) directories; it
    names partition columns only, so other directories are not read."""
    found = []
    for edge_type in sorted({t for _, t in directories}):
        dates = sorted(d for d, t in directories if t == edge_type and d is not None)
        day = [f"coalesce(date IN ({', '.join(map(_quoted, dates))}), false)"] if dates else []
        undated = ["date IS NULL"] if (None, edge_type) in directories else []
        found.append(f"(type = {_quoted(edge_type)} AND ({' OR '.join(day + undated)}))")
    return " OR ".join(found) or "false"


class StoreChanged(RuntimeError):
    """Another job published while a rewrite read the store."""


def publish(
    spark: SparkSession,
    store: str,
    name: str,
    table: str,
    replaced: set[tuple[str | None, str]] | None = frozenset(),
    seen: list[str] | None = None,
) -> bool:
    """Let readers of ``store`` see ``table``, in one step.

    The (date, type) directories ``replaced`` disappear in the same step;
    None stands for all that was there.  A rewrite passes the steps it has
    ``seen``, so that it never drops edges published meanwhile.  The first
    step creates the store.  Returns False, changing nothing, if a step
    called ``name`` was published before.
    """
    steps = published_steps(spark, store)
    if name in steps:
        return False
    if seen is not None and seen != steps:
        raise StoreChanged(f"{name}: edges were published to {store} meanwhile; run it again")
    parts = [_select(f"`{table}`")]
    if steps and replaced is not None:
        held = spark.sql(f"DESCRIBE TABLE EXTENDED {store}").where("col_name = 'View Text'").first().data_type
        parts.insert(0, f"{_select(f'({held})')} WHERE NOT ({in_directories(replaced)})" if replaced else held)
    marks = ", ".join(f"{_quoted(_STEP + s)} = 'yes'" for s in [*steps, name])
    spark.sql(f"CREATE OR REPLACE VIEW {store} TBLPROPERTIES ({marks}) AS {' UNION ALL '.join(parts)}")
    return True


def publish_edges(edges: DataFrame, store: str, folder: str, name: str, files: int = PUBLISH_FILES) -> bool:
    """Add a run's ``edges`` to ``store`` unless ``name`` was published."""
    spark = edges.sparkSession
    if name in published_steps(spark, store):
        return False
    return publish(spark, store, name, stage_edges(edges, store, folder, name, files))


def count_files(edges: DataFrame) -> DataFrame:
    """Rows and files in each date and type directory of a store or table."""
    rows = edges.select("date", "type", F.input_file_name().alias("file")).groupBy("date", "type", "file").count()
    return rows.groupBy("date", "type").agg(F.sum("count").alias("rows"), F.count("*").alias("files"))


def compact(spark: SparkSession, store: str, folder: str, max_files: int) -> DataFrame:
    """Rewrite every directory into at most ``max_files`` files, dropping
    exact repeats inside it, and publish all of them in one step.

    It also folds the tables of earlier steps into one, so run it from time
    to time.  Returns each directory's rows and files before and after.
    """
    seen, held = published_steps(spark, store), spark.table(store)
    name = f"compaction-{uuid.uuid4().hex}"
    table = stage_edges(held.distinct(), store, folder, name, max_files)
    publish(spark, store, name, table, None, seen)
    before, after = count_files(held).alias("b"), count_files(spark.table(table)).alias("a")
    same = F.col("b.date").eqNullSafe(F.col("a.date")) & (F.col("b.type") == F.col("a.type"))
    return before.join(after, same).select(
        "b.date",
        "b.type",
        F.col("b.rows").alias("rows_before"),
        F.col("a.rows").alias("rows_after"),
        F.col("b.files").alias("files_before"),
        F.col("a.files").alias("files_after"),
    )
