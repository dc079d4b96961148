"""Write token sequences in a random but repeatable training order.

Documents are tokenised and packed into sequences of one length.  A keyed
Feistel network, walked along its cycle until it lands inside the table
(Black and Rogaway, 2002), gives every sequence its own slot of the global
order.  No order is stored and nothing is sorted at random: the key alone
recreates it.  Sequences then go to shards by ranges of slots.  All records
of a shard have the same size, so a reader can go on from any slot.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.frames import map_groups, map_rows, read_documents
from edgeloom.llm.numbering import running_total
from edgeloom.sources.workspace import cut_lineage

if TYPE_CHECKING:
    import numpy as np
    import tiktoken

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 1024
# Tokens that are packed together in one task.
GROUP_TOKENS = 1 << 22
FEISTEL_ROUNDS = 4
# How byte-level vocabularies split text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as that pattern knows it.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
RANKS_FILE = "byte_bpe_50k.tiktoken"


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """A tokenizer from the contents of a file of base64 tokens and ranks."""
    import base64

    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={}
    )


def permute(values: np.ndarray, size: int, key: int) -> np.ndarray:
    """Each of the numbers below ``size`` at its place in the order that
    ``key`` stands for; different numbers get different places."""
    import numpy as np

    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.array([(key * 0x9E3779B97F4A7C15 + r * 0xD6E8FEB86659FD93) % (1 << 64) for r in range(1, FEISTEL_ROUNDS + 1)], np.uint64)

    def network(x):
        left, right = x >> np.uint64(half), x & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        return left << np.uint64(half) | right

    places = network(np.asarray(values, dtype=np.uint64))
    while (outside := places >= size).any():
        places[outside] = network(places[outside])
    return places.astype(np.int64)


def token_type(vocabulary: int) -> str:
    """The smallest little-endian integer that holds every token and the
    document end, whose number is ``vocabulary``."""
    return "<u2" if vocabulary < 1 << 16 else "<u4"


def encode(own: tiktoken.Encoding, text: str) -> list[int]:
    """The text's tokens.

    Very long white space goes to the tokenizer as the one piece that its
    pattern would make of it, since the pattern runs out of stack on it.
    """
    tokens, at = [], 0
    for run in LONG_SPACE.finditer(text):
        # The last space belongs to what follows.
        end = run.end() - (run.end() < len(text))
        tokens += own.encode_ordinary(text[at : run.start()])
        tokens += own._encode_single_piece(text[run.start() : end])
        at = end
    return tokens + own.encode_ordinary(text[at:])


def tokenised(docs: DataFrame, ranks: bytes) -> DataFrame:
    """The tokens of every text that has any, with a document end behind
    them: (hash, size, data).  The hash of id and text orders them."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def work(columns):
        import numpy as np

        own = encoding(shared.value)
        kind = token_type(own.n_vocab)
        found = [(h, np.array([*encode(own, text), own.n_vocab], kind)) for h, text in zip(*columns)]
        return [h for h, _ in found], [len(t) for _, t in found], [t.tobytes() for _, t in found]

    # The id may be missing from the columns.
    keys = [c for c in ("doc_id", "text") if c in docs.columns]
    return map_rows(docs.where("text != ''").select(F.xxhash64(*keys), "text"), work, "hash long, size long, data binary")


def packed_sequences(documents: DataFrame, end: int, key: int, tokens: int, group_tokens: int) -> tuple[DataFrame, int]:
    """The tokens in sequences of equal length with their slots, and how many
    sequences there are.

    Hashes deal the documents into groups of about ``group_tokens``, and
    their order within a group is by hash too.  So neither depends on how the
    table is partitioned.  Texts run on from one sequence into the next; the
    last of a group is filled up with document ends.
    """
    total = documents.agg(F.sum("size")).first()[0] or 0
    grouped = documents.withColumn("group", F.pmod("hash", F.lit(max(1, total // group_tokens))))
    needed = grouped.groupBy("group").agg(F.ceil(F.sum("size") / tokens).alias("sequences"))
    starts = cut_lineage(running_total(needed, ["group"], "sequences", "first"), "sequences")
    size = starts.agg(F.sum("sequences")).first()[0] or 0
    kind = token_type(end)

    def pack(columns):
        import itertools

        import numpy as np

        slots, data = [], []
        for first, rows in itertools.groupby(zip(*columns), key=lambda row: row[-1]):
            stream = np.frombuffer(b"".join(row[2] for row in rows), kind)
            count = -(-len(stream) // tokens)
            stream = np.concatenate((stream, np.full(count * tokens - len(stream), end, kind)))
            slots += permute(np.arange(first, first + count), size, key).tolist()
            data += [s.tobytes() for s in stream.reshape(count, tokens)]
        return slots, data

    started = grouped.join(starts.select("group", "first"), "group").select("hash", "size", "data", "group", "first")
    return map_groups(started, ["group"], "size", group_tokens, pack, "slot long, data binary", order=["hash", "data"]), size


def training_shards(
    docs: DataFrame, ranks: bytes, key: int = 1, tokens: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES,
    group_tokens: int = GROUP_TOKENS,
) -> DataFrame:
    """``docs`` as shards: (shard, first_slot, sequences, stride, data).

    ``data`` holds the shard's sequences in slot order, ``stride`` bytes
    each.  The same documents and key always give the same shards.
    """
    # Written down once, since the groups' sizes are needed first.
    documents = cut_lineage(tokenised(docs, ranks), "tokens", "zstd")
    sequences, size = packed_sequences(documents, encoding(ranks).n_vocab, key, tokens, group_tokens)

    def join_up(columns):
        shard, slots, data, _ = columns
        return [shard[0]], [slots[0]], [len(slots)], [len(data[0])], [b"".join(data)]

    dealt = sequences.select(F.floor(F.col("slot") / shard_sequences).alias("shard"), "slot", "data", F.lit(1).alias("one"))
    kind = "shard long, first_slot long, sequences long, stride int, data binary"
    place = F.col("shard") / max(1, -(-size // shard_sequences))
    return map_groups(dealt, ["shard"], "one", 1, join_up, kind, order=["slot"], place=place)


def read_from(shards: DataFrame, slot: int = 0) -> Iterator[bytes]:
    """The sequences of saved shards in training order, from ``slot`` on."""
    rest = shards.where(F.col("first_slot") + F.col("sequences") > slot).orderBy("first_slot")
    for shard in rest.toLocalIterator():
        for at in range(max(0, slot - shard.first_slot), shard.sequences):
            yield bytes(shard.data[at * shard.stride : (at + 1) * shard.stride])


def document_shards(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as shards of token sequences in training order.

    The tokenizer's ranks come from ``tokenizer_dir``, by default the folder
    that the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        ranks = file.read()
    return training_shards(read_documents(spark, tables_dir), ranks)
