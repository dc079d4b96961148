"""Interleave document sources so that any prefix holds their target shares.

Each source is cut into blocks, and the mixture is a row of slots that hold
a block each.  Pfair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996)
gives the i-th block of a source with weight w the release time
floor((i - 1) / w) and the deadline ceil(i / w).  Filling every slot with
the released block whose deadline comes first keeps each source less than
one block away from its exact share at every point.

The weights are never rounded, so this holds at any length.  A block is one
part in 10,000 of the mixture, whatever the size of the corpus.  So the
schedule is short, and every document finds its slot with a join.
"""

from __future__ import annotations

import heapq
import itertools
import json
import math
from collections.abc import Iterator
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeloom.llm.frames import free_name, make_room, read_documents, row_keys
from edgeloom.sources.workspace import cut_lineage

# Blocks that a mixture is cut into.
BLOCKS = 10_000
# Default weights are the sources' document counts to this power: small
# sources are shown more often than their size alone would give.
SMOOTHING = 0.7


def whole_shares(weights: list[float]) -> list[int]:
    """Whole numbers in exactly the proportions of ``weights``."""
    exact = [Fraction(w) for w in weights]
    common = math.lcm(*(w.denominator for w in exact))
    return [int(w * common) for w in exact]


def deal(shares: list[int], taken: list[int], slot: int = 0) -> Iterator[int]:
    """The source of every slot from ``slot`` on, without end, when the
    sources have ``taken`` so many blocks before it: the released block with
    the earliest deadline goes first."""
    total, taken = sum(shares), list(taken)
    waiting = [(n * total // share, s) for s, (n, share) in enumerate(zip(taken, shares))]  # (release, source)
    heapq.heapify(waiting)
    released: list[tuple[int, int]] = []  # (deadline, source)
    for now in itertools.count(slot):
        while waiting and waiting[0][0] <= now:
            _, s = heapq.heappop(waiting)
            heapq.heappush(released, (-(-(taken[s] + 1) * total // shares[s]), s))
        _, s = heapq.heappop(released)
        taken[s] += 1
        heapq.heappush(waiting, (taken[s] * total // shares[s], s))
        yield s


def plan_slots(blocks: list[int], shares: list[int]) -> list[list[int]]:
    """The slots of each source's blocks.  The mixture ends once every
    source has all its ``blocks``, so some have more by then."""
    slots: list[list[int]] = [[] for _ in blocks]
    missing = len(blocks)
    for slot, s in enumerate(deal(shares, [0] * len(blocks))):
        slots[s].append(slot)
        missing -= len(slots[s]) == blocks[s]
        if not missing:
            return slots


def plan_sources(counts: dict[str, int], weights: dict[str, float], block: int | None) -> tuple[dict[str, dict], int]:
    """What every source does in the mixture, and the size of a block.

    A source has its ``documents``, the number ``taken`` with repeats, and
    the ``slots`` of its blocks.  One that is due less than a block over the
    whole mixture has no slots; its documents are spread over all of them.
    """
    names = sorted(counts, key=str.encode)
    total = sum(Fraction(weights[s]) for s in names)
    length = max(counts[s] * total / Fraction(weights[s]) for s in names)
    size = block or math.ceil(length / BLOCKS)
    largest = max(names, key=weights.__getitem__)
    own = [s for s in names if s == largest or weights[s] * length >= size * total]
    dealt = plan_slots([-(-counts[s] // size) for s in own], whole_shares([weights[s] for s in own]))
    end = sum(map(len, dealt))
    plans = {}
    for s, slots in zip(own, dealt):
        last = len(slots) * size == -(-counts[s] // size) * size
        plans[s] = {"taken": counts[s] if last else len(slots) * size, "slots": slots, "place": 0, "slot_rows": size}
    place, due = size, end * size / sum(Fraction(weights[s]) for s in own)
    for s in names:
        if s not in plans:
            taken = max(counts[s], round(due * Fraction(weights[s])))
            rows = taken // end + 2
            plans[s] = {"taken": taken, "slots": [], "place": place, "slot_rows": rows}
            place += rows
    return {s: {"documents": counts[s], "end": end, **p} for s, p in plans.items()}, size


def source_weights(counts: dict[str, int], weights: dict[str, float] | None) -> dict[str, float]:
    weights = weights or {s: n**SMOOTHING for s, n in counts.items()}
    missing = sorted(s for s in counts if not weights.get(s, 0) > 0)
    if missing:
        raise ValueError(f"no positive target weight for sources {missing}")
    return {s: weights[s] for s in counts}


def number_by_source(docs: DataFrame, source: str, name: str) -> tuple[DataFrame, dict[str, int]]:
    """Add ``name``: each row's number from 0 within its ``source``, in an
    order by hashes.  Also returns the sources' row counts.

    A source's rows are numbered in as many parts as the session has shuffle
    partitions, each going on where the part before it ends, so a source
    that holds most rows is shared out.
    """
    keys = row_keys(docs)
    part, before = free_name(docs, "part"), free_name(docs, "rows_before")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.withColumns(keys).withColumn(part, F.pmod(F.col(next(iter(keys))), F.lit(parts)))
    sizes = cut_lineage(keyed.groupBy(source, part).agg(F.count("*").alias("rows")), "mixing")
    earlier = Window.partitionBy(source).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(source, part, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias(before))
    place = F.row_number().over(Window.partitionBy(source, part).orderBy(*keys)) - 1
    numbered = keyed.withColumn(name, place).join(starts, [source, part]).withColumn(name, F.col(before) + F.col(name))
    counts = {r[0]: r[1] for r in sizes.groupBy(source).agg(F.sum("rows")).collect()}
    return numbered.select(*docs.columns, name), counts


def mix(docs: DataFrame, weights: dict[str, float] | None = None, block: int | None = None) -> DataFrame:
    """Schedule ``docs`` by their column ``source`` and add ``mix``: the
    slot, the place within it, and the pass over its source.

    The mixture is as long as it takes every document to appear.  Sources
    that fall short of their share by then start again from their first.  A
    missing source counts as the empty one.  ``weights`` needs a positive
    value for every source.

    A slot holds a block of one source, and behind it now and then a
    document of a source too small for a block of its own.  ``block`` sets
    the documents in a block; the driver plans the slots one by one.  An
    input column called ``mix`` stays under a free variant of that name.
    """
    spark, docs = docs.sparkSession, make_room(docs, "mix")
    source, number, plan, turn, slot, copy = (
        free_name(docs, f"mix_{n}") for n in ("source", "number", "plan", "turn", "slot", "copy")
    )
    named = docs.withColumn(source, F.coalesce(F.col("source").cast("string"), F.lit("")))
    numbered, counts = number_by_source(named, source, number)
    if not counts:
        return docs.withColumn("mix", F.lit(None).cast("struct<slot: long, place: long, pass: int>"))
    planned, size = plan_sources(counts, source_weights(counts, weights), block)

    def table(content: object, kind: str) -> DataFrame:
        return spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps(content)), kind)))

    # One row per source, and one per block: about BLOCKS of them.
    fields = "documents: long, end: long, taken: long, place: long, slot_rows: long, slots: long"
    rows = {s: {**p, "slots": len(p["slots"])} for s, p in planned.items()}
    plans = table(rows, f"map<string, struct<{fields}>>").toDF(source, plan)
    blocks = table({s: p["slots"] for s, p in planned.items()}, "map<string, array<long>>").toDF(source, slot)
    blocks = blocks.select(source, F.posexplode(slot).alias(turn, slot))

    p = F.col(plan)
    passes = F.sequence(F.lit(0).cast("long"), F.floor((p["taken"] - 1 - F.col(number)) / p["documents"]))
    repeated = numbered.join(F.broadcast(plans), source).withColumn(copy, F.explode(passes))
    at = F.col(number) + F.col(copy) * p["documents"]
    placed = repeated.withColumns({turn: F.floor(at / size).cast("int"), number: at}).join(F.broadcast(blocks), [source, turn], "left")
    spread = F.floor((F.col(number) + 0.5) * p["end"] / p["taken"])
    return placed.select(
        *docs.columns,
        F.struct(
            F.when(p["slots"] > 0, F.col(slot)).otherwise(spread).alias("slot"),
            (p["place"] + F.col(number) % p["slot_rows"]).alias("place"),
            F.col(copy).cast("int").alias("pass"),
        ).alias("mix"),
    )


def mixture_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document stands in the training mixture."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text", "source")
    # The text only tells rows with the same id apart.
    rows = cut_lineage(docs.select("doc_id", F.xxhash64("text").alias("text"), "source"), "mixing")
    return mix(rows).select("doc_id", "source", "mix.slot", "mix.place", "mix.pass")
