"""Staged feed content as a table of lines, and its parse into typed rows.

A staged file is tab-separated with a header; a line holds a device id, an
individual id and a household id, an empty field meaning a missing value.
The lines table carries each data line with its object key and 1-based line
number, which is what a bucket inventory of the staged content provides.

A line is well formed when it splits on tab into exactly three fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgeloom.functions.keys import dataset_type_token, feed_date_text

# Explicit schema of a feed line: three nullable strings bound by position.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("device_id", T.StringType(), True),
        T.StructField("individual_id", T.StringType(), True),
        T.StructField("household_id", T.StringType(), True),
    ]
)
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]


def fields(line: Column | str = "line") -> Column:
    """The tab-separated fields of a line, trailing empty fields kept."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, "\t", -1)


def field_count(line: Column | str = "line") -> Column:
    return F.size(fields(line))


def well_formed(line: Column | str = "line") -> Column:
    return field_count(line) == 3


def typed_fields(line: Column | str = "line") -> Column:
    """The three fields as a struct of :data:`FEED_SCHEMA`; empty is null."""
    parts = fields(line)
    values = [
        F.nullif(F.get(parts, i), F.lit("")).alias(name)
        for i, name in enumerate(FEED_COLUMNS)
    ]
    return F.struct(*values).cast(FEED_SCHEMA)


def run_lines(lines: DataFrame, prefix: str, held_back_stamp: str | None) -> DataFrame:
    """Lines of the objects under ``prefix`` whose key lacks the stamp.

    The prefix test becomes a pushed-down ``StartsWith`` on the scan.
    """
    out = lines.where(F.col("object_key").startswith(prefix))
    if held_back_stamp:
        out = out.where(~F.col("object_key").contains(held_back_stamp))
    return out


def with_key_fields(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Adds feed_date (``yyyy-MM-dd`` text) and dataset_type to ``rows``.

    Both are worked out once for each file and not for each of its lines.
    ``files`` has one row per object_key, a table small enough to broadcast.
    """
    fields = files.select(
        "object_key",
        feed_date_text("object_key").alias("feed_date"),
        dataset_type_token("object_key").alias("dataset_type"),
    )
    return rows.join(F.broadcast(fields), "object_key", "left")


def parse_feed(lines: DataFrame) -> DataFrame:
    """Well-formed lines as typed feed rows with their key metadata.

    Columns: object_key, line_no, device_id, individual_id, household_id,
    feed_date (``yyyy-MM-dd`` text), dataset_type.  Repeated lines stay.
    """
    return (
        lines.where(well_formed("line"))
        .select("object_key", "line_no", typed_fields("line").alias("f"))
        .select(
            "object_key",
            "line_no",
            *[F.col(f"f.{c}").alias(c) for c in FEED_COLUMNS],
            feed_date_text("object_key").alias("feed_date"),
            dataset_type_token("object_key").alias("dataset_type"),
        )
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines without exactly three fields, with their field count."""
    return lines.select(
        "object_key", "line_no", "line", field_count("line").alias("field_count")
    ).where(F.col("field_count") != 3)
