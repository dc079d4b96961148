"""Checks of staged feed content before, and instead of, failing a run.

Counts per file aggregate twice: first per (file, line text), which
spreads a large file over many reducers and collapses repeats, then per
file.  Nothing is collected per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.config import (
    DEFAULT_LAYOUT,
    INCREMENTAL_PROCESS_ID,
    FeedLayout,
)
from edgeloom.functions import ids
from edgeloom.functions.keys import dataset_type_token
from edgeloom.operators.hashing import hash_bucket
from edgeloom.plans.runs import run_feed
from edgeloom.sources import manifest as M
from edgeloom.sources.lines import field_count, malformed_lines, parse_feed, typed_fields
from edgeloom.sources.tables import FEED_LINES, STAGED_FILES, read_table
from edgeloom.sources.workspace import cut_lineage, fresh_dir


class MalformedFeedError(ValueError):
    """A batch holds lines without exactly three tab-separated fields."""

    def __init__(self, files: list[str]):
        self.files = files
        super().__init__("malformed lines in: " + ", ".join(files))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED_LINES)


def malformed_by_file(lines: DataFrame) -> DataFrame:
    """Per file with malformed lines: how many and the first one."""
    return malformed_lines(lines).groupBy("object_key").agg(
        F.count(F.lit(1)).alias("bad_lines"), F.min("line_no").alias("first_bad_line")
    )


def assert_well_formed(lines: DataFrame) -> None:
    """Raise :class:`MalformedFeedError` naming the files with bad lines.

    Every line's field count is checked, whichever columns a later step
    reads, so column pruning cannot let a short or long line through.
    Only the offending file names reach the Spark driver.
    """
    bad = malformed_by_file(lines).select("object_key").orderBy("object_key")
    files = [r.object_key for r in bad.collect()]
    if files:
        raise MalformedFeedError(files)


def feed_failfast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files holding lines with the wrong number of fields.

    A batch containing any of them is rejected by
    :func:`assert_well_formed`.
    """
    return malformed_by_file(_lines(spark, tables_dir))


def quarantine(lines: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write well-formed lines as typed rows and malformed lines apart.

    Returns the paths of the clean and the quarantine tables (Parquet).
    Every input line lands in exactly one of them; repeats stay.
    """
    clean_path, bad_path = f"{out_dir}/clean", f"{out_dir}/quarantine"
    parse_feed(lines).write.mode("errorifexists").parquet(clean_path)
    malformed_lines(lines).write.mode("errorifexists").parquet(bad_path)
    return clean_path, bad_path


def malformed_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split all staged lines into a typed table and a quarantine; returns
    the quarantine as written."""
    _, bad_path = quarantine(_lines(spark, tables_dir), fresh_dir(spark, "quarantine"))
    return spark.read.parquet(bad_path)


def feed_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staged file: lines, malformed lines, missing fields, opt-outs
    and repeated lines; files without lines get zeros."""
    lines = _lines(spark, tables_dir)
    per_text = lines.groupBy("object_key", "line").agg(F.count(F.lit(1)).alias("n"))
    f = typed_fields("line")
    ok = field_count("line") == 3
    n = F.col("n")

    def among_ok(cond):
        return F.sum(F.when(ok & cond, n).otherwise(0))

    per_file = per_text.groupBy("object_key").agg(
        F.sum(n).alias("lines"),
        F.sum(F.when(~ok, n).otherwise(0)).alias("malformed"),
        among_ok(f["device_id"].isNull()).alias("missing_device"),
        among_ok(f["individual_id"].isNull()).alias("missing_individual"),
        among_ok(f["household_id"].isNull()).alias("missing_household"),
        among_ok(f["individual_id"] == ids.OPT_OUT_INDIVIDUAL).alias("opt_outs"),
        F.count(F.lit(1)).alias("distinct_lines"),
    )
    files = read_table(spark, tables_dir, STAGED_FILES).where(M.not_marker()).select("object_key")
    counts = ["lines", "malformed", "missing_device", "missing_individual",
              "missing_household", "opt_outs", "distinct_lines"]
    joined = files.join(per_file, "object_key", "left")
    return joined.select(
        "object_key",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        (F.coalesce(F.col("lines"), F.lit(0)) - F.coalesce(F.col("distinct_lines"), F.lit(0)))
        .cast("bigint").alias("repeated_lines"),
    )


def _well_formed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_feed(_lines(spark, tables_dir))


def odd_shape_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose ids the edge rules treat unexpectedly: household-shaped
    devices (dropped), packed devices (split), odd households (kept as a
    cookie or device)."""
    rows = _well_formed_rows(spark, tables_dir)
    d, h = F.col("device_id"), F.col("household_id")

    def issue(name, cond, value):
        return F.when(cond, F.struct(F.lit(name).alias("issue"), value.alias("value")))

    issues = F.array(
        issue("device_household", ids.household_shaped(d), d),
        issue("device_packed", d.contains(ids.PIECE_SEPARATOR), d),
        issue(
            "household_odd",
            h.isNotNull() & (h != ids.UNMATCHED) & ~ids.household_shaped(h),
            h,
        ),
    )
    return rows.select(
        "object_key", "line_no", F.inline(F.filter(issues, lambda x: x.isNotNull()))
    )


def case_variant_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values that equal a special token only up to case or spaces: such
    households are ordinary ids, such dataset types mean devices."""
    rows = _well_formed_rows(spark, tables_dir)
    h = F.col("household_id")
    households = rows.where(
        (F.upper(F.trim(h)) == ids.UNMATCHED) & (h != ids.UNMATCHED)
    ).select("object_key", "line_no", F.lit("household_variant").alias("issue"), h.alias("value"))
    files = read_table(spark, tables_dir, STAGED_FILES).where(M.not_marker())
    t = dataset_type_token("object_key")
    datasets = files.where(
        (F.lower(t) == ids.COOKIE_DATASET.lower()) & (t != ids.COOKIE_DATASET)
    ).select(
        "object_key",
        F.lit(None).cast("int").alias("line_no"),
        F.lit("dataset_variant").alias("issue"),
        t.alias("value"),
    )
    return households.unionByName(datasets)


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts repeated within one file, byte for byte."""
    lines = _lines(spark, tables_dir)
    return (
        lines.groupBy("object_key", "line")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min("line_no").alias("first_line_no"))
        .where(F.col("occurrences") > 1)
    )


def duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose lines repeat another file's exactly, line by line.

    Files are grouped by their line count and two independent sums of
    per-line hashes, so only likely copies are compared; each member is
    then checked line by line against its group's smallest key, which
    keeps the result exact.  Work is linear in lines: members are paired
    with one representative, never with each other.
    """
    lines = _lines(spark, tables_dir).select("object_key", "line_no", "line")
    # One row per file, written once and read twice.
    finger = cut_lineage(
        lines.groupBy("object_key").agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.xxhash64("line_no", "line").cast("decimal(38,0)")).alias("h1"),
            F.sum(F.hash("line", "line_no").cast("decimal(38,0)")).alias("h2"),
        ),
        "file-fingerprints",
    )
    groups = finger.groupBy("lines", "h1", "h2").agg(
        F.min("object_key").alias("same_as"), F.count(F.lit(1)).alias("members")
    ).where(F.col("members") > 1)
    candidates = finger.join(groups, ["lines", "h1", "h2"]).where(
        F.col("object_key") != F.col("same_as")
    ).select("object_key", "same_as", "lines")
    member_lines = lines.join(candidates.select("object_key", "same_as"), "object_key")
    rep_lines = lines.select(
        F.col("object_key").alias("same_as"), "line_no", F.col("line").alias("rep_line")
    )
    mismatched = (
        member_lines.join(rep_lines, ["same_as", "line_no"], "left")
        .where(~F.col("line").eqNullSafe(F.col("rep_line")))
        .select("object_key")
        .distinct()
    )
    return candidates.join(mismatched, "object_key", "left_anti")


def file_size_reconcile(spark: SparkSession, tables_dir: str, layout: FeedLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Listed size against header plus lines (UTF-8 bytes and newline)."""
    lines = _lines(spark, tables_dir)
    per_file = lines.groupBy("object_key").agg(
        (F.lit(layout.header_bytes) + F.sum(F.octet_length("line") + 1)).cast("bigint").alias("expected_bytes")
    )
    files = read_table(spark, tables_dir, STAGED_FILES).select("object_key", "size_bytes")
    return files.join(per_file, "object_key").select(
        "object_key",
        "size_bytes",
        "expected_bytes",
        (F.col("size_bytes") == F.col("expected_bytes")).alias("matches"),
    )


def sources_of(feed: DataFrame, layout: FeedLayout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per file holding data, ready to open its ledger row.

    Header-only and empty files have no rows and so no entry.
    """
    counts = feed.groupBy("object_key", "feed_date").agg(F.count(F.lit(1)).alias("source_record_count"))
    return ledger_sources(counts, layout)


def ledger_sources(counts: DataFrame, layout: FeedLayout = DEFAULT_LAYOUT) -> DataFrame:
    """What the ledger records of files, given their date and record count."""
    return counts.select(
        "object_key",
        M.uri_of(layout).alias("source_location"),
        F.to_date("feed_date").alias("effective_date"),
        F.lit(INCREMENTAL_PROCESS_ID).alias("process_id"),
        F.lit(layout.destination_uri).alias("destination"),
        "source_record_count",
    )


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run's files that hold data, with feed date and record count."""
    return sources_of(run_feed(spark, tables_dir)).drop("object_key")


def hash_buckets(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    """Each distinct individual id of the run and its bucket in 0..n-1."""
    feed = run_feed(spark, tables_dir)
    ids_ = feed.select("individual_id").where(F.col("individual_id").isNotNull()).distinct()
    return ids_.select("individual_id", hash_bucket("individual_id", n).alias("bucket"))
