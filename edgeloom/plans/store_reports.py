"""Reports and maintenance over the edge store and a new run's edges.

The store grows by a day of edges per run and never shrinks, so every
report is a scan plus grouped aggregates or joins keyed on edge columns;
hot Y nodes (a shared all-zero device id) are handled by partial
aggregation before the shuffle.  ``sor_edges`` is the store as a table:
its ``part_file`` is each row's file below the store root.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.functions import ids
from edgeloom.operators.edges import EDGE_COLUMNS, EDGE_FILE_COLUMNS, NULL_NODES, OPT_OUT_NODE, detaches, merges
from edgeloom.operators.hashing import spread_output as arrange
from edgeloom.plans.runs import run_edges
from edgeloom.plans.staging import output_file_count
from edgeloom.sources.store import STORE_SCHEMA, path_exists, read_store, write_edges
from edgeloom.sources.tables import SOR_EDGES, SOR_FILES, read_table
from edgeloom.sources.workspace import cut_lineage, fresh_dir

# Most files an upsert or append adds to one directory.
UPSERT_FILES = 4

EDGE_KEY = EDGE_FILE_COLUMNS + ["type"]


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SOR_EDGES)


def check_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and rows in each date and type directory of the store."""
    return _store(spark, tables_dir).groupBy("date", "type").agg(
        F.count_distinct("part_file").alias("files"), F.count(F.lit(1)).alias("rows")
    )


def store_layout(spark: SparkSession, root: str) -> DataFrame:
    """Files and rows in each date and type directory of a store on disk."""
    back = read_store(spark, root, with_file=True)
    return back.groupBy("date", "type").agg(
        F.count_distinct("part_file").alias("files"), F.count(F.lit(1)).alias("rows")
    )


def node_counts_by_date(edges: DataFrame) -> DataFrame:
    """Distinct X and Y nodes per date and node type."""
    ends = F.array(
        F.struct(F.lit(ids.X_TYPE).alias("node_type"), F.col("NodeXIdVal").alias("node")),
        F.struct(F.col("NodeYIdType").alias("node_type"), F.col("NodeYIdVal").alias("node")),
    )
    return edges.select("date", F.inline(ends)).groupBy("date", "node_type").agg(
        F.count_distinct("node").alias("nodes")
    )


def store_node_counts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct individual, cookie and device nodes per date in the store."""
    return node_counts_by_date(_store(spark, tables_dir))


def repeated_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges the store holds more than once, on one date or several."""
    return (
        _store(spark, tables_dir)
        .groupBy(*EDGE_KEY)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("date").alias("dates"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .where(F.col("rows") > 1)
    )


def held_already(new_edges: DataFrame, store: DataFrame) -> DataFrame:
    """The keys of ``new_edges`` that the ``store`` holds on some date.

    A run is small beside the store.  Its keys meet the store's rows first,
    and where Spark finds them small enough to broadcast, only the rows that
    match leave the scan.
    """
    wanted = new_edges.select(*EDGE_KEY).distinct()
    return store.select(*EDGE_KEY).join(wanted, EDGE_KEY, "left_semi").distinct()


def novel(new_edges: DataFrame, store: DataFrame) -> DataFrame:
    """New edges whose columns and type the store never held on any date."""
    return new_edges.join(held_already(new_edges, store), EDGE_KEY, "left_anti").select(*EDGE_COLUMNS)


def novel_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's edges that are new to the store."""
    # Written down: used twice, and its size decides how the store is read.
    return novel(cut_lineage(run_edges(spark, tables_dir), "run-edges"), _store(spark, tables_dir))


def run_edge_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date and type: the run's edges, how many are new to the store,
    and how many repeat an edge it already holds on some date."""
    edges = cut_lineage(run_edges(spark, tables_dir), "run-edges")
    stored = held_already(edges, _store(spark, tables_dir)).withColumn("seen", F.lit(True))
    return edges.join(stored, EDGE_KEY, "left").groupBy("date", "type").agg(
        F.count(F.lit(1)).alias("edges"),
        F.count_if(F.col("seen").isNull()).alias("new_edges"),
        F.count_if(F.col("seen")).alias("repeated_edges"),
    )


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store rows and the run's edges together."""
    return _store(spark, tables_dir).select(*EDGE_COLUMNS).unionByName(run_edges(spark, tables_dir))


def device_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last merge date of every cookie and device."""
    m = merges(_history(spark, tables_dir)).where(~F.col("NodeYIdVal").isin(*NULL_NODES))
    return m.groupBy("NodeYIdVal").agg(
        F.min("NodeYIdType").alias("NodeYIdType"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("dates"),
        F.count_distinct("NodeXIdVal").alias("individuals"),
    )


def opted_out_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cookie or device ever opted out, and whether a merge followed."""
    h = _history(spark, tables_dir)
    is_detach = F.col("type") == ids.DETACH
    per_node = h.groupBy("NodeYIdVal").agg(
        F.count_if(is_detach).alias("detach_rows"),
        F.min(F.when(is_detach, F.col("date"))).alias("first_detach"),
        F.max(F.when(is_detach, F.col("date"))).alias("last_detach"),
        F.count_distinct(F.when(is_detach, F.col("date"))).alias("detach_dates"),
        F.max(F.when(F.col("type") == ids.MERGE, F.col("date"))).alias("last_merge"),
    )
    return per_node.where(F.col("detach_rows") > 0).select(
        "NodeYIdVal",
        "first_detach",
        "last_detach",
        "detach_dates",
        F.coalesce(F.col("last_merge") > F.col("last_detach"), F.lit(False)).alias("merged_after"),
    )


def store_edges_for_dates(
    spark: SparkSession,
    tables_dir: str,
    first: str = "2024-03-01",
    last: str = "2024-03-07",
    edge_type: str = ids.MERGE,
) -> DataFrame:
    """One range of dates of one edge type, as stored (repeats kept).

    The date and type filters reach the scan, so only matching data is
    read; over a directory store use :func:`read_store` with the dates.
    """
    s = _store(spark, tables_dir)
    return s.where(
        (F.col("type") == edge_type) & (F.col("date") >= first) & (F.col("date") <= last)
    ).select(*EDGE_COLUMNS)


def read_edge_table(spark: SparkSession, path: str) -> DataFrame:
    """A keyed edge table, with its date and type directories read as text."""
    return spark.read.schema(STORE_SCHEMA).parquet(path).select(*EDGE_COLUMNS)


def upsert_edges(spark: SparkSession, target: str, new_edges: DataFrame) -> int:
    """Insert the edges a table keyed by all eleven columns lacks.

    The target is Parquet partitioned by date and type, so only the
    partitions of the new edges' dates are read for the anti join, which
    matches nulls to nulls.  Repeating the same upsert inserts nothing.
    Returns the number of rows inserted.
    """
    new = new_edges.select(*EDGE_COLUMNS).distinct().persist()
    try:
        fresh = new
        if path_exists(spark, target):
            # One value per date of the batch: a short list.
            dates = [r.date for r in new.select("date").distinct().collect()]
            day = F.col("date")
            wanted = day.isin([d for d in dates if d is not None])
            if None in dates:
                wanted = wanted | day.isNull()
            existing = read_edge_table(spark, target).where(wanted).select(
                *[F.col(c).alias(f"_t_{c}") for c in EDGE_COLUMNS]
            )
            same = [F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in EDGE_COLUMNS]
            cond = same[0]
            for c in same[1:]:
                cond = cond & c
            fresh = new.join(existing, cond, "left_anti")
        fresh = fresh.persist()
        n = fresh.count()
        if n:
            arranged = arrange(fresh.select(*EDGE_COLUMNS), UPSERT_FILES)
            arranged.write.mode("append").partitionBy("date", "type").parquet(target)
        fresh.unpersist()
        return n
    finally:
        new.unpersist()


def store_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct store with the run's edges merged in, as a keyed table."""
    target = fresh_dir(spark, "edge-table")
    upsert_edges(spark, target, _store(spark, tables_dir).select(*EDGE_COLUMNS))
    upsert_edges(spark, target, run_edges(spark, tables_dir))
    return read_edge_table(spark, target)


def _written(spark: SparkSession, edges: DataFrame, merge_files: int) -> str:
    root = fresh_dir(spark, "store")
    write_edges(edges, root, merge_files)
    return root


def edge_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's edges appended to an empty store and read back."""
    root = _written(spark, run_edges(spark, tables_dir), 1)
    return read_store(spark, root)


def skip_empty_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the run's opt-outs written: the directories that then exist."""
    root = _written(spark, detaches(run_edges(spark, tables_dir)), 1)
    return read_store(spark, root).groupBy("date", "type").agg(F.count(F.lit(1)).alias("rows"))


def spread_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's edges written in one job with merges over at most n files
    per directory (n from the run's input bytes) and detaches over five."""
    n = output_file_count(spark, tables_dir).first()["n"]
    root = _written(spark, run_edges(spark, tables_dir), max(int(n or 0), 1))
    back = read_store(spark, root, with_file=True)
    return back.groupBy("date", "type").agg(
        F.count(F.lit(1)).alias("edges"), F.count_distinct("part_file").alias("files")
    )


def individual_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last merge date of every individual across the store and
    the run, with its distinct dates and Y nodes (opt-outs and the made-up
    null nodes left out)."""
    m = merges(_history(spark, tables_dir)).where(
        (F.col("NodeXIdVal") != OPT_OUT_NODE) & ~F.col("NodeYIdVal").isin(*NULL_NODES)
    )
    return m.groupBy("NodeXIdVal").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("dates"),
        F.count_distinct("NodeYIdVal").alias("y_nodes"),
    )


def late_file_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the run to a store that already holds some of its days.

    Lists what the store then has for those days: every edge with its
    copies from before, whether the run added one, and its copies now.
    """
    earlier = _store(spark, tables_dir).select(*EDGE_COLUMNS)
    run = cut_lineage(run_edges(spark, tables_dir), "run-edges")
    root = fresh_dir(spark, "store")
    write_edges(earlier, root, UPSERT_FILES)
    write_edges(run, root, UPSERT_FILES)

    parts = {"earlier": earlier, "added": run, "copies": read_store(spark, root)}
    counted = None
    for name, rows in parts.items():
        tagged = rows.select(*EDGE_COLUMNS, *(F.lit(int(name == other)).alias(other) for other in parts))
        counted = tagged if counted is None else counted.unionByName(tagged)
    totals = counted.groupBy(*EDGE_COLUMNS).agg(*(F.sum(n).alias(n) for n in parts))
    shared = earlier.select("date").intersect(run.select("date"))
    return totals.join(shared, "date", "left_semi").select(*EDGE_COLUMNS, *parts)


# A data file of the store: its date and type directories, then its name.
_DATA_FILE = r"\ALV/incr/date=([0-9]{4}-[0-9]{2}-[0-9]{2})/type=(merge|detach)/part-[^/]*\z"


def store_retention(spark: SparkSession, tables_dir: str, cutoff: str = "2024-03-01") -> DataFrame:
    """The store's directories dated before ``cutoff``, for archiving.

    The date in the path decides, not when the files were written.
    """
    part = [F.regexp_extract("part_file", _DATA_FILE, i) for i in (1, 2)]
    files = read_table(spark, tables_dir, SOR_FILES).select(
        part[0].alias("date"), part[1].alias("type"), "size_bytes", "last_modified"
    )
    return files.where((F.col("date") != "") & (F.col("date") < cutoff)).groupBy("date", "type").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.max("last_modified").alias("last_written"),
    )


def _levels(cell: Column) -> Column:
    """The eight totals that a cell of date, type and Y node type counts in."""
    dims = {"date": "all_dates", "type": "all_types", "NodeYIdType": "all_y_types"}
    return F.array(
        *(
            F.struct(
                *(F.when(F.lit(name not in summed), cell[name]).alias(name) for name in dims),
                *(F.lit(name in summed).alias(mark) for name, mark in dims.items()),
            )
            for n in range(len(dims) + 1)
            for summed in itertools.combinations(dims, n)
        )
    )


def count_cube(edges: DataFrame) -> DataFrame:
    """Edges, individuals and Y nodes per date, type and Y node type, with
    all subtotals.

    The marks ``all_dates``, ``all_types`` and ``all_y_types`` tell a total
    from a missing value.  Each node first gathers the distinct cells it
    occurs in, of which there are few, and then counts once for every total
    above them.  So each count takes one shuffle of the nodes, where a plain
    cube with distinct counts would shuffle sixteen copies of every row.
    """
    cell = F.struct("date", "type", "NodeYIdType")
    measures = ["edges", "individuals", "y_nodes"]

    def counted(rows: DataFrame, levels: Column, measure: str, value: Column) -> DataFrame:
        zeros = {m: F.lit(0).cast("long") for m in measures} | {measure: value}
        return rows.select(F.explode(levels).alias("level"), *(c.alias(m) for m, c in zeros.items()))

    cells = edges.groupBy(cell.alias("cell")).agg(F.count("*").alias("rows"))
    parts = counted(cells, _levels(F.col("cell")), "edges", F.col("rows"))
    for measure, node in (("individuals", "NodeXIdVal"), ("y_nodes", "NodeYIdVal")):
        nodes = edges.where(F.col(node).isNotNull()).groupBy(node).agg(F.collect_set(cell).alias("cells"))
        levels = F.array_distinct(F.flatten(F.transform("cells", _levels)))
        parts = parts.unionByName(counted(nodes, levels, measure, F.lit(1).cast("long")))
    return parts.groupBy("level").agg(*(F.sum(m).alias(m) for m in measures)).select("level.*", *measures)


def edge_count_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store's edges counted at every level of date, type and Y node type."""
    return count_cube(_store(spark, tables_dir))
