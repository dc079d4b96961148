"""Small helpers the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A learned model keeps rows whose remainder is 0 aside for measuring it.
HOLD_OUT_FOLDS = 5

DOCUMENTS = "documents"


def read_documents(spark: SparkSession, tables_dir: str, table: str = DOCUMENTS) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of documents no model may learn from; a row
    without an id counts as the empty id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % HOLD_OUT_FOLDS == 0


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or a variant of it that no column of ``df`` has (column
    names compare without case)."""
    taken = {c.lower() for c in df.columns}
    name, n = wanted, 0
    while name.lower() in taken:
        n += 1
        name = f"{wanted}_{n}"
    return name


def make_room(df: DataFrame, *added: str) -> DataFrame:
    """``df`` ready for new columns ``added``: a column that has one of
    these names already stays under a free variant of it."""
    taken = {c.lower() for c in df.columns}
    for name in added:
        if name.lower() in taken:
            df = df.withColumnRenamed(name, free_name(df, name))
    return df


def row_keys(docs: DataFrame, *more: str) -> dict[str, Column]:
    """Two hash columns that together identify a row by its id, its text
    and the columns ``more``, under names that ``docs`` does not use."""
    return {
        free_name(docs, "row_key_a"): F.xxhash64("doc_id", "text", *more),
        free_name(docs, "row_key_b"): F.xxhash64("text", F.lit("b"), "doc_id", *more),
    }


def map_rows(
    df: DataFrame, function: Callable[[list[list]], Iterable[list]], schema: str
) -> DataFrame:
    """Run ``function`` over ``df`` in Arrow batches inside Spark tasks.

    It gets a batch's columns as Python lists and returns the columns of
    the result, lists or arrays, in the order of ``schema``.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator) -> Iterator:
        for batch in batches:
            columns = function([c.to_pylist() for c in batch.columns])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(columns, arrow)], schema=arrow
            )

    return df.mapInArrow(run, schema)


def map_groups(
    df: DataFrame, keys: list[str], weight: str, most: int, function: Callable[[list[list]], Iterable[list]], schema: str,
    order: list[str] | None = None, place: Column | None = None,
) -> DataFrame:
    """Run ``function`` over whole groups of rows with equal ``keys``.

    Every group must fit in memory.  Groups are put together until their
    ``weight`` reaches ``most``; the function gets the columns as lists,
    sorted by the keys and then by ``order``.  ``place``, a share from 0 to
    below 1 that grows with the keys, spreads the groups by ranges instead of
    by a hash, so the result is in order too.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    names = df.columns

    def run(batches: Iterator) -> Iterator:
        def finish(rows):
            columns = function([list(c) for c in zip(*rows)])
            return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, arrow)], schema=arrow)

        rows, total, last = [], 0, None
        key_at, weight_at = [names.index(k) for k in keys], names.index(weight)
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                key = tuple(row[i] for i in key_at)
                if total >= most and key != last:
                    yield finish(rows)
                    rows, total = [], 0
                rows.append(row)
                total, last = total + row[weight_at], key
        if rows:
            yield finish(rows)

    if place is None:
        dealt = df.repartition(*keys)
    else:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        dealt = df.repartitionById(parts, F.floor(place * parts).cast("int"))
    return dealt.sortWithinPartitions(*keys, *(order or [])).mapInArrow(run, schema)


def text_column(function: Callable[..., Iterable], kind: str) -> Callable[..., Column]:
    """A column made by Python code inside Spark tasks, in Arrow batches.

    ``function`` gets a batch's values as one list per argument column and
    yields one value of type ``kind`` per row.  The column is marked as not
    repeatable only so that the optimizer never computes it twice.
    """
    arrow = to_arrow_schema(StructType.fromDDL(f"value {kind}")).field(0).type

    def run(*columns: pa.Array) -> pa.Array:
        values = function(*(c.to_pylist() for c in columns))
        return pa.array(list(values), type=arrow)

    return F.arrow_udf(run, kind).asNondeterministic()
