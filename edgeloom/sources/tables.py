"""Access to the feed's tables, stored as one Parquet dataset per table.

Reading goes through ``spark.read.parquet`` so filters on keys and the
columns a job selects are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of the identity feed and its audit store.
FEED_LINES = "feed_lines"
STAGED_FILES = "staged_files"
PROCESS_LOG = "process_log"
PROCESS_DETAIL_LOG = "process_detail_log"
PROCESS_STATUS = "process_status"
PROCESS_DEF = "process_def"
SOR_EDGES = "sor_edges"
SOR_FILES = "sor_files"
LEDGER_EVENTS = "ledger_events"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
