"""Cut documents into equal shards along a Hilbert curve.

Several metadata columns are quantised by their ranks, so every cell edge
holds about as many documents.  The Hilbert curve visits the cells so that
neighbours on it are neighbours in every dimension.  Runs cut from that
order cover compact boxes of the metadata, and a reader that filters on
any of the columns can skip most shards by their minimum and maximum.
"""

from __future__ import annotations

import itertools
import json

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from edgeloom.llm.frames import free_name, make_room, read_documents
from edgeloom.llm.numbering import running_total
from edgeloom.sources.workspace import cut_lineage

SHARDS = 8
# Each dimension has 2**BITS cells.
BITS = 4


def hilbert_index(cell: list[int], bits: int = BITS) -> int:
    """A cell's place on the Hilbert curve, by Skilling's transformation
    ("Programming the Hilbert curve", 2004)."""
    x = list(cell)
    bit = 1 << (bits - 1)
    while bit > 1:
        for i in range(len(x)):
            if x[i] & bit:
                x[0] ^= bit - 1
            else:
                swap = (x[0] ^ x[i]) & (bit - 1)
                x[0] ^= swap
                x[i] ^= swap
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = 0
    for b in range(1, bits):
        if x[-1] >> b & 1:
            flip ^= (1 << b) - 1
    place = 0
    for b in reversed(range(bits)):
        for value in x:
            place = place << 1 | (value ^ flip) >> b & 1
    return place


def curve_order(dimensions: int, bits: int = BITS) -> list[int]:
    """The Hilbert place of every cell, cells counted in row-major order."""
    side = 1 << bits
    return [
        hilbert_index([cell // side**k % side for k in reversed(range(dimensions))], bits)
        for cell in range(side**dimensions)
    ]


def cell_limits(rows: DataFrame, column: str) -> list[Row]:
    """The lowest value of each of 2**BITS equal parts of the ``rows``, by
    rank in ``column``.  Nulls come first.

    A frequent value lies whole in the part of its middle row, so a part
    can be empty.
    """
    value = F.struct(F.col(column).isNotNull().alias("given"), F.col(column).alias("value")).alias("key")
    counts = rows.groupBy(value).agg(F.count("*").alias("rows"))
    ranked = cut_lineage(running_total(counts, ["key"], "rows", "before"), "sharding")
    total = ranked.agg(F.sum("rows")).first()[0] or 1
    cell = F.floor((F.col("before") + F.col("rows") / 2) * (1 << BITS) / total).cast("int")
    lowest = ranked.groupBy("key.given", cell.alias("cell")).agg(F.min("key.value").alias("lowest"))
    return lowest.orderBy("given", "cell").collect()


def cell_of(value: Column, limits: list[Row]) -> Column:
    """The part that ``value`` falls in."""
    cell = F.lit(0)
    for limit in limits:
        inside = value >= F.lit(limit.lowest) if limit.given else value.isNull()
        cell = F.when(inside, limit.cell).otherwise(cell)
    return cell


def numbers(values: list[int]) -> Column:
    """A constant array of whole numbers."""
    return F.from_json(F.lit(json.dumps(values)), "array<long>")


def shard(docs: DataFrame, dimensions: list[str], shards: int = SHARDS) -> DataFrame:
    """Add ``shard``, and ``slot``, the row's place in it from 0.

    Shards differ by at most one row.  Within a cell of the curve, rows are
    ordered by a hash.  The result comes in this order, so files written from
    it hold runs of the curve.  Input columns called ``shard`` or ``slot``
    stay under free variants of these names.

    All limits are worked out on narrow rows.  Whole rows move once, to the
    part of the order that their cell and hash point to.  There are as many
    parts as the session has shuffle partitions.
    """
    docs = make_room(docs, "shard", "slot")
    names = [f"dimension_{i}" for i in range(len(dimensions))]
    hashed = F.xxhash64("doc_id", "text", *dimensions)
    narrow = cut_lineage(docs.select(*(F.col(c).alias(n) for c, n in zip(dimensions, names)), hashed.alias("hash")), "sharding")
    limits = [cell_limits(narrow, n) for n in names]
    curve = numbers(curve_order(len(dimensions)))

    def place(columns: list[str]) -> Column:
        cell = F.lit(0)
        for column, found in zip(columns, limits):
            cell = cell * (1 << BITS) + cell_of(F.col(column), found)
        return F.get(curve, cell).cast("int")

    placed = cut_lineage(narrow.select(place(names).alias("place"), "hash"), "sharding")
    # One entry per cell of the curve, then one per part.
    held = {r.place: r["count"] for r in placed.groupBy("place").count().collect()}
    sizes = [held.get(i, 0) for i in range(1 << BITS * len(dimensions))]
    rows, parts = sum(sizes), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    before = numbers([0, *itertools.accumulate(sizes)])

    def part(place: Column, hashed: Column) -> Column:
        """Where the row stands if the hashes in its cell are evenly spread."""
        share = F.shiftrightunsigned(hashed, 11) / float(1 << 53)
        rank = F.get(before, place) + share * F.get(numbers(sizes), place)
        return F.least(F.floor(rank * parts / max(1, rows)), F.lit(parts - 1)).cast("int")

    counted = {r.part: r["count"] for r in placed.groupBy(part(F.col("place"), F.col("hash")).alias("part")).count().collect()}
    starts = numbers([0, *itertools.accumulate(counted.get(i, 0) for i in range(parts))])

    place_name, hash_name, part_name, number = (free_name(docs, n) for n in ("curve_place", "row_hash", "curve_part", "row_number"))
    keyed = docs.withColumns({place_name: place(dimensions), hash_name: hashed})
    keyed = keyed.withColumn(part_name, part(F.col(place_name), F.col(hash_name))).repartitionById(parts, part_name)
    inside = Window.partitionBy(part_name).orderBy(place_name, F.shiftrightunsigned(hash_name, 1), hash_name)
    numbered = keyed.withColumn(number, F.get(starts, F.col(part_name)) + F.row_number().over(inside) - 1)
    cut = F.floor(F.col(number) * shards / max(1, rows))
    return numbered.select(
        *docs.columns,
        cut.cast("int").alias("shard"),
        (F.col(number) - F.ceil(cut * rows / shards)).alias("slot"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, clustered by source, language
    and size; the shards' row counts differ by at most one."""
    text = F.coalesce("text", F.lit(""))
    docs = cut_lineage(
        read_documents(spark, tables_dir).select(
            "doc_id",
            "source",
            "lang",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64("text").alias("text"),
        ),
        "sharding",
    )
    return shard(docs, ["source", "lang", "size"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def clustered(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with their shard and slot, clustered by source, language and
    size, and laid out in that order."""
    size = free_name(docs, "size")
    sized = docs.withColumn(size, F.coalesce(F.octet_length("text"), F.lit(0)))
    return shard(sized, ["source", "lang", size], shards).drop(size)
