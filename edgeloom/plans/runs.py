"""The staged lines and edges of one nightly run, shared by many reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from edgeloom.config import DEFAULT_AS_OF, DEFAULT_LAYOUT, FeedLayout, date_stamp
from edgeloom.operators.edges import build_edges
from edgeloom.sources.lines import parse_feed, run_lines
from edgeloom.sources.tables import FEED_LINES, read_table


def run_feed(
    spark: SparkSession,
    tables_dir: str,
    layout: FeedLayout = DEFAULT_LAYOUT,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Typed rows of the run's files: incremental keys without the run date."""
    lines = read_table(spark, tables_dir, FEED_LINES)
    return parse_feed(run_lines(lines, layout.incremental_prefix, date_stamp(as_of)))


def run_edges(
    spark: SparkSession,
    tables_dir: str,
    skip_missing: bool = False,
    layout: FeedLayout = DEFAULT_LAYOUT,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """The distinct edges the run's files produce, without writing them."""
    return build_edges(run_feed(spark, tables_dir, layout, as_of), skip_missing=skip_missing)
