"""Remove long passages that occur more than once in a corpus.

A byte goes when a string of ``MIN_BYTES`` bytes that covers it also starts
anywhere else.  The exact test is a suffix array, which puts equal strings
side by side.  Three steps keep each one small:

1. Every window of ``MIN_BYTES`` bytes is filed under the smallest hash of
   the short strings in it (winnowing; Schleimer, Wilkerson and Aiken,
   2003).  Equal windows have equal contents and so the same anchor.
   Windows in a row mostly share one, and travel as one region.
2. Equal regions are counted and folded together.  Anchors seen once are
   done, and so are regions with copies.
3. Regions that share an anchor but differ, or repeat within themselves, go to shards by anchor.  Each
   shard sorts its suffixes by Larsson and Sadakane's refinement (2007) and
   takes common prefixes by Kasai's rule (2001).  An anchor with very many
   regions is dealt over several shards, whose sorted windows are then
   merged and searched for partners by bisection.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.frames import free_name, make_room, map_groups, map_rows, read_documents, row_keys, text_column
from edgeloom.operators.joins import join_grouped
from edgeloom.sources.workspace import cut_lineage

if TYPE_CHECKING:
    import numpy as np

MIN_BYTES = 400
# Length of the strings whose hashes choose the anchors.
ANCHOR_BYTES = 128
# Windows of one text hashed together, and in one region at most.
CHUNK = 1 << 20
MAX_REGION = 400
# Text sorted in one suffix array, and regions an anchor may bring to it.
SHARD_BYTES = 3_000_000
SHARD_REGIONS = 2000


def anchors(text: bytes, size: int = MIN_BYTES, anchor: int = ANCHOR_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The regions of ``text``: anchor, first window and number of windows.

    A text shorter than a window has none.
    """
    import numpy as np

    mix = np.uint64(0xD6E8FEB86659FD93)
    values = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ mix
    values *= mix
    values ^= values >> np.uint64(32)
    base = 0x9E3779B97F4A7C15
    length = min(len(text), CHUNK + size)
    powers = np.full(length + 1, base, dtype=np.uint64)
    inverse = np.full(length + 1, pow(base, -1, 1 << 64), dtype=np.uint64)
    powers[:1] = inverse[:1] = 1
    powers, inverse = np.multiply.accumulate(powers), np.multiply.accumulate(inverse)
    span = size - anchor + 1
    found = []
    for at in range(0, len(text) - size + 1, CHUNK):
        part = np.frombuffer(text, np.uint8, offset=at, count=min(CHUNK + size - 1, len(text) - at))
        # Prefix sums of byte value * base^position give every short
        # string's polynomial hash, modulo 2^64.
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(values[part] * powers[: len(part)], out=sums[1:])
        hashes = (sums[anchor:] - sums[:-anchor]) * inverse[: len(part) - anchor + 1]
        hashes ^= hashes >> np.uint64(32)
        hashes *= mix
        hashes ^= hashes >> np.uint64(29)
        # Sliding minimum: the end of one block of hashes and the start of
        # the next cover any span.
        blocks = np.full(-(-len(hashes) // span) * span, np.iinfo(np.uint64).max)
        blocks[: len(hashes)] = hashes
        blocks = blocks.reshape(-1, span)
        ends = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = np.minimum.accumulate(blocks, axis=1).ravel()
        windows = len(part) - size + 1
        smallest = np.minimum(ends[:windows], starts[span - 1 : span - 1 + windows])
        first = np.flatnonzero(np.concatenate(([True], smallest[1:] != smallest[:-1])))
        count = np.diff(np.append(first, windows))
        # Long runs, as in periodic text, are cut into pieces.
        pieces = -(-count // MAX_REGION)
        offset = (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * MAX_REGION
        first, count = np.repeat(first, pieces) + offset, np.minimum(np.repeat(count, pieces) - offset, MAX_REGION)
        found.append((smallest[first], first + at, count))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(c) for c in zip(*found))


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` (bytes) in sorted order.

    Suffixes are ordered by eight bytes, then groups that are still equal
    by the rank of what follows, which doubles the compared length each
    time.
    """
    import numpy as np

    n = len(text)
    key = _words(text)
    order = np.argsort(key)
    key = key[order]
    head = np.concatenate(([True], key[1:] != key[:-1])) if n else np.empty(0, bool)
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    open_places = np.flatnonzero(~(head & np.append(head[1:], True)))
    length = 8
    while len(open_places):
        at = order[open_places]
        after = at + length
        # Of suffixes that end within the compared length the shorter is first.
        next_rank = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, n - after)
        key = rank[at] * (2 * n + 9) + next_rank
        sort = np.argsort(key)
        key, at = key[sort], at[sort]
        order[open_places] = at
        head = np.concatenate(([True], key[1:] != key[:-1]))
        rank[at] = np.maximum.accumulate(np.where(head, open_places, 0))
        open_places = open_places[~(head & np.append(head[1:], True))]
        length *= 2
    return order


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one number that sorts
    like them; zeros follow the end."""
    import numpy as np

    padded = np.concatenate((text, np.zeros(8, np.uint8))).astype(np.uint64)
    words = np.zeros(len(text), dtype=np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | padded[i : i + len(text)]
    return words


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many bytes each suffix in ``order`` shares with the one before.

    By Kasai's rule a suffix shares one byte less than the suffix a
    position to its left, if both neighbours follow the same byte.  Only
    the others are compared.
    """
    import numpy as np

    n = len(text)
    before = np.empty(n, dtype=np.int64)
    before[order[1:]] = order[:-1]
    before[order[:1]] = -1
    place = np.arange(n)
    new = (place == 0) | (before <= 0) | (text[place - 1] != text[np.maximum(before - 1, 0)])
    new[1:] |= before[:-1] < 0
    shared = np.zeros(n, dtype=np.int64)
    words = _words(text)
    a = place[new & (before >= 0)]
    b, done = before[a], 0
    while len(a):
        limit = n - np.maximum(a, b) - done
        same = (words[np.minimum(a + done, n - 1)] == words[np.minimum(b + done, n - 1)]) & (limit >= 8)
        i, j, most = a[~same], b[~same], limit[~same]
        rest = np.zeros(len(i), dtype=np.int64)
        going = np.ones(len(i), dtype=bool)
        for k in range(8):
            x, y = np.minimum(i + done + k, n - 1), np.minimum(j + done + k, n - 1)
            going &= (k < most) & (text[x] == text[y])
            rest += going
        shared[i] = done + rest
        a, b, done = a[same], b[same], done + 8
    last_new = np.maximum.accumulate(np.where(new, place, 0))
    return (shared[last_new] + last_new - place)[order]


def window_classes(regions: list[bytes], size: int = MIN_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows of all ``regions``, equal ones under the same number:
    (region, first byte in it, class)."""
    import numpy as np

    # UTF-8 never has the byte 255, so no window equals one across a border.
    text = np.frombuffer(b"\xff".join(regions), dtype=np.uint8)
    counts = np.array([len(r) - size + 1 for r in regions])
    begin = np.cumsum([0] + [len(r) + 1 for r in regions[:-1]])
    region = np.repeat(np.arange(len(regions)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    order = suffix_array(text)
    numbers = np.empty(len(text), dtype=np.int64)
    numbers[order] = np.cumsum(common_prefixes(text, order) < size)
    return region, offset, numbers[begin[region] + offset]


FOUND = "a long, b long, start long, windows long"
SHARED = "anchor long, window long, a long, b long, start long"


def _sort_shard(columns: list[list]) -> list[list]:
    """Windows of single regions that have an equal in the shard, as runs;
    and for anchors in several shards one row for each distinct window,
    with its place if it still needs a partner."""
    import numpy as np
    import xxhash

    anchor, _, shards, copies, a, b, start, text, _ = columns
    region, offset, number = window_classes(text)
    copies, shards = np.array(copies), np.array(shards)
    met = np.bincount(number)[number] > 1
    single = copies[region] == 1
    hit = np.flatnonzero(met & single)
    new = np.ones(len(hit), dtype=bool)
    new[1:] = (np.diff(hit) != 1) | (np.diff(region[hit]) != 0)
    first = np.flatnonzero(new)
    rows = [
        (None, None, a[r], b[r], start[r] + o, n)
        for r, o, n in zip(region[hit[first]].tolist(), offset[hit[first]].tolist(), np.diff(np.append(first, len(hit))).tolist())
    ]
    split = np.flatnonzero(shards[region] > 1)
    _, one = np.unique(number[split], return_index=True)
    for i in split[one].tolist():
        r, o = int(region[i]), int(offset[i])
        window = xxhash.xxh3_64_intdigest(text[r][o : o + MIN_BYTES]) - (1 << 63)
        alone = not met[i] and single[i]
        rows.append((anchor[r], window, a[r] if alone else None, b[r] if alone else None, start[r] + o, 1))
    return list(zip(*rows)) or [[]] * 6


def _find_partners(columns: list[list]) -> list[list]:
    """Windows still alone in their shard that another shard has too."""
    import numpy as np

    anchor, window, a, b, start, _ = columns
    pairs = np.array(list(zip(anchor, window)), dtype=[("anchor", "i8"), ("window", "i8")])
    names = np.unique(pairs, return_inverse=True)[1]
    runs = np.sort(names)
    several = np.searchsorted(runs, names, "right") - np.searchsorted(runs, names, "left") > 1
    at = [i for i in np.flatnonzero(several).tolist() if a[i] is not None]
    return [[a[i] for i in at], [b[i] for i in at], [start[i] for i in at], [1] * len(at)]


def repeated_windows(docs: DataFrame, keys: list[str]) -> DataFrame:
    """Runs of windows that also occur elsewhere: (a, b, start, windows) for
    rows of ``docs`` with the two ``keys`` and ``text``."""
    import numpy as np

    def file(columns):
        import xxhash

        out: list[list] = [[] for _ in range(7)]
        for a, b, text in zip(*columns):
            data = (text or "").encode()
            anchor, start, windows = anchors(data)
            for v, s, n in zip(anchor.view(np.int64).tolist(), start.tolist(), windows.tolist()):
                region = data[s : s + n + MIN_BYTES - 1]
                # Two equal windows in one region would show the bytes that
                # all its windows share a second time.
                inner = region.find(region[n - 1 : MIN_BYTES], n) >= 0
                row = v, xxhash.xxh3_64_intdigest(region) - (1 << 63), inner, a, b, s, n
                for column, value in zip(out, row):
                    column.append(value)
        return out

    source = docs.select(*(F.col(k).alias(n) for k, n in zip(keys, "ab")), "text")
    filed = cut_lineage(map_rows(source, file, f"anchor long, region long, inner boolean, {FOUND}"), "repeats")
    seen = filed.groupBy("anchor").agg(
        F.count("*").alias("seen"), (F.max("inner") | (F.min("region") != F.max("region"))).alias("differ")
    )
    again = cut_lineage(join_grouped(filed, seen.where("seen > 1 or differ").drop("seen"), "anchor"), "repeats")

    one = F.min(F.struct("a", "b", "start", "windows")).alias("one")
    regions = cut_lineage(again.groupBy("anchor", "region").agg(F.count("*").alias("copies"), F.max("differ").alias("differ"), one), "repeats")
    copied = join_grouped(again, regions.where("copies > 1").select("anchor", "region"), ["anchor", "region"])

    mixed = regions.where("differ").select("anchor", "region", "copies", "one.*")
    sizes = mixed.groupBy("anchor").agg(F.ceil(F.count("*") / SHARD_REGIONS).alias("shards"))
    dealt = join_grouped(mixed, sizes, "anchor").withColumn("shard", F.pmod("region", "shards"))
    wanted = dealt.groupBy("a", "b").agg(
        F.collect_list(F.struct("anchor", "shard", "shards", "copies", "start", "windows")).alias("parts")
    )

    def cut(columns):
        for_each = [[] for _ in range(9)]
        for a, b, text, parts in zip(*columns):
            data = text.encode()
            for p in parts:
                piece = data[p["start"] : p["start"] + p["windows"] + MIN_BYTES - 1]
                row = p["anchor"], p["shard"], p["shards"], p["copies"], a, b, p["start"], piece, len(piece)
                for column, value in zip(for_each, row):
                    column.append(value)
        return for_each

    cut_out = map_rows(
        source.join(cut_lineage(wanted, "repeats"), ["a", "b"]),
        cut,
        "anchor long, shard long, shards long, copies long, a long, b long, start long, text binary, size long",
    )
    sorted_out = cut_lineage(
        map_groups(cut_out, ["anchor", "shard"], "size", SHARD_BYTES, _sort_shard, f"{SHARED}, windows long"), "repeats"
    )
    merged = map_groups(
        sorted_out.where("anchor is not null"), ["anchor", "window"], "windows", 1 << 20, _find_partners, FOUND
    )
    found = ["a", "b", "start", "windows"]
    return copied.select(*found).union(sorted_out.where("anchor is null").select(*found)).union(merged)


def remove_repeats(docs: DataFrame, name: str = "kept") -> DataFrame:
    """Add ``name`` to ``docs``: the byte spans that are repeated, and the
    text's remaining bytes, which may start or end inside a character.

    A null text has no bytes.  Whole copies of a text of ``MIN_BYTES`` or
    more lose everything.  An input column called ``name`` stays under a free
    variant of it.
    """
    docs = make_room(docs, name)
    keys = row_keys(docs)
    a, b = keys
    runs = free_name(docs, "repeat_runs")
    keyed = docs.withColumns(keys)
    windows = repeated_windows(keyed, [a, b])
    # Fully equal rows report the same runs more than once.
    per_row = windows.groupBy(F.col("a").alias(a), F.col("b").alias(b)).agg(
        F.collect_set(F.struct("start", "windows")).alias(runs)
    )

    def cut(texts, found):
        for text, row in zip(texts, found):
            data = (text or "").encode()
            spans: list[list[int]] = []
            for start, end in sorted((r["start"], r["start"] + r["windows"] + MIN_BYTES - 1) for r in row or []):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], end)
                else:
                    spans.append([start, end])
            edges = [0, *(x for s in spans for x in s), len(data)]
            yield {"spans": spans, "bytes": b"".join(data[i:j] for i, j in zip(edges[::2], edges[1::2]))}

    joined = keyed.join(cut_lineage(per_row, "repeats"), [a, b], "left")
    kept = text_column(cut, "struct<spans: array<array<int>>, bytes: binary>")("text", runs)
    return joined.withColumn(name, kept).select(*docs.columns, name)


def repeats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is repeated anywhere in the corpus, and a
    digest of what is left."""
    found = remove_repeats(read_documents(spark, tables_dir).select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept.bytes")).alias("n_removed"),
        F.size("kept.spans").cast("long").alias("n_spans"),
        F.sha2("kept.bytes", 256).alias("kept_sha256"),
    )
