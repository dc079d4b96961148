"""Near-duplicate documents by SimHash and anchor points.

A document's fingerprint is the majority vote of its shingles' 64-bit
hashes.  Documents whose fingerprints differ in at most ``MAX_BITS`` bits
are near copies, and groups are the connected sets of near copies.

Close fingerprints are found with anchor points (Afrati, Das Sarma,
Rajaraman, Rule, Salihoglu and Ullman, "Anchor-Points Algorithms for
Hamming and Edit Distances", ICDT 2014).  Two fingerprints within three
bits differ in at most one bit in one of their 32-bit halves.  In each half
31 bits are compared against the codewords of the Hamming(31, 26) code,
which lie within one bit of every value, so they cover the space.  Every
fingerprint has one home anchor per half, and is also sent to all anchors
within two bits, the covering radius plus the half's threshold.  A close
pair therefore meets where one of them is at home, and only fingerprints
that share an anchor are compared.

Equal fingerprints are folded together first.  A fingerprint has at most
43,744 others within three bits, so the links grow in proportion to the
fingerprints however many copies a group has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.frames import map_rows, read_documents, row_keys
from edgeloom.operators.components import connected_components
from edgeloom.operators.joins import join_grouped
from edgeloom.sources.workspace import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

# The compared bits of a half, and the code's parity checks: check j covers
# the bit positions (counted from 1) whose j-th binary digit is set.
HALF_BITS = 31
PARITY_CHECKS = [
    sum(1 << (p - 1) for p in range(1, HALF_BITS + 1) if p >> j & 1) for j in range(5)
]


def fingerprint(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as a signed 64-bit integer; 0 without words.

    Upper-case ASCII letters are lowered, words end at ASCII white space,
    and every occurrence of a shingle votes.  A bit is set when more than
    half of the hashes set it.
    """
    from itertools import accumulate

    import numpy as np
    import xxhash

    # bytes.lower() and bytes.split() know ASCII only, which is the rule.
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    last = ends[min(words_per_shingle, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, dtype=np.int64)
    step = 1 << 16  # bounds the unpacked bits of a very long text
    for i in range(0, len(last), step):
        hashes = np.array(
            [digest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts[i : i + step], last[i : i + step])],
            dtype=np.uint64,
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * votes > len(last), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, *keep: str, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` and its fingerprint ``fp``."""
    def work(columns):
        *kept, texts = columns
        return [*kept, [fingerprint(t, words_per_shingle) for t in texts]]

    fields = "".join(f"{c} {docs.schema[c].dataType.simpleString()}, " for c in keep)
    return map_rows(docs.select(*keep, "text"), work, f"{fields}fp long")


def _parity_position(half: Column) -> Column:
    """The code's syndrome: the position to flip to reach the half's home
    anchor, 0 when the half is an anchor itself."""
    return sum(
        (F.bit_count(half.bitwiseAND(F.lit(mask))) % 2 * (1 << j) for j, mask in enumerate(PARITY_CHECKS)),
        F.lit(0),
    ).cast("int")


def close_pairs(fps: DataFrame) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints at most three bits apart, from
    the distinct values in column ``fp``."""
    halves = fps.select(
        "fp",
        F.inline(
            F.array(
                *(
                    F.struct(
                        F.lit(k).alias("half"),
                        F.shiftrightunsigned("fp", 32 * k).bitwiseAND(F.lit((1 << HALF_BITS) - 1)).alias("bits"),
                    )
                    for k in (0, 1)
                )
            )
        ),
    ).withColumn("s", _parity_position(F.col("bits")))
    home = "if(s = 0, bits, bits ^ shiftleft(1L, s - 1))"
    at_home = halves.select("half", F.expr(home).alias("anchor"), F.col("fp").alias("a"))
    # Anchors two flips away: the pairs of positions whose exclusive-or is s.
    around = (
        f"concat(array({home}), transform(filter(sequence(1, {HALF_BITS}), p -> s > 0 and p < (p ^ s)),"
        " p -> bits ^ shiftleft(1L, p - 1) ^ shiftleft(1L, (p ^ s) - 1)))"
    )
    visiting = halves.select("half", F.explode(F.expr(around)).alias("anchor"), F.col("fp").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    met = at_home.join(visiting, ["half", "anchor"]).where((F.col("a") < F.col("b")) & near)
    return met.select("a", "b").distinct()


def near_copy_groups(fps: DataFrame, first: str) -> DataFrame:
    """Group the fingerprints of (fp, ``first``) rows over near copies.

    Returns one row per distinct fingerprint: (fp, ``first``), where
    ``first`` is the smallest such value in the fingerprint's whole group,
    null only when no member has one.
    """
    distinct = cut_lineage(fps.groupBy("fp").agg(F.min(first).alias("own")), "simhash")
    labels = connected_components(close_pairs(distinct)).withColumnRenamed("node", "fp")
    linked = cut_lineage(distinct.join(labels, "fp"), "simhash")
    smallest = linked.groupBy("cluster").agg(F.min("own").alias("shared"))
    shared = join_grouped(linked.select("fp", "cluster"), smallest, "cluster")
    return distinct.join(shared, "fp", "left").select("fp", F.coalesce("shared", "own").alias(first))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group.

    The group's id is the smallest doc_id in it; rows without an id take
    part and carry their group's.  A text without words has fingerprint 0.
    """
    fps = cut_lineage(fingerprints(read_documents(spark, tables_dir), "doc_id"), "simhash")
    groups = near_copy_groups(fps, "doc_id").withColumnRenamed("doc_id", "component_id")
    return join_grouped(fps, groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every near-duplicate group, with all its columns.

    The document with the smallest doc_id stays, any id coming before none;
    among rows that share it the text's hash decides.  Rows equal in both
    id and text count as one.
    """
    keys = row_keys(docs)
    keyed = docs.withColumns(keys)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *keys).alias("first")
    fps = fingerprints(keyed.select("text", order), "first")
    chosen = near_copy_groups(cut_lineage(fps, "simhash"), "first")
    survivors = chosen.select(*(F.col("first")[k].alias(k) for k in keys)).distinct()
    # Repeats go before the join, so they fold on the side that reads them.
    return keyed.dropDuplicates(list(keys)).join(survivors, list(keys), "left_semi").drop(*keys)
