"""Remove benchmark passages from training documents.

The test items are normalised to words and put into one generalised suffix
automaton (Blumer et al., 1985).  Streaming a document's words through it
gives, at every word, the longest match that ends there with any part of
any item.  A match of ``WINDOW_WORDS`` or more words, or of a whole shorter
item, is contamination.

The items are a query set checked against all documents.  They go to the
workers in blocks of bounded size, each an automaton of its own, and the
documents stream past every block, so neither side is held whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.frames import free_name, make_room, read_documents, text_column
from edgeloom.sources.workspace import cut_lineage

WINDOW_WORDS = 10
# A document with more than this share of its words in test items is
# dropped; from others the matching spans are cut.
MAX_COVERAGE = 0.5
# Text of the items that one automaton holds.
BLOCK_BYTES = 2_000_000

# Words are runs of digits, ASCII letters and non-ASCII characters.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# The same rule on UTF-8 bytes: letters are lowered, other ASCII is space.
_TO_WORDS = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in (bytes([c]).lower()[0] for c in range(256))
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TO_WORDS).split()


class ItemAutomaton:
    """All substrings of a set of items, as word sequences."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW_WORDS):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.shortest = window
        ends = []
        for item_id, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(text)]
            if ids:
                self.shortest = min(self.shortest, len(ids))
                state = 0
                for word in ids:
                    state = self._extend(state, word)
                ends.append((item_id, ids))
        self._mark(ends)

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, parent: int, word: int) -> int:
        """The state of parent's longest string followed by ``word``, made
        separate from longer strings when they shared one."""
        target = self.next[parent][word]
        if self.length[target] == self.length[parent] + 1:
            return target
        clone = self._state(self.length[parent] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = clone
        while parent >= 0 and self.next[parent].get(word) == target:
            self.next[parent][word] = clone
            parent = self.link[parent]
        return clone

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _mark(self, items: list[tuple[str, list[int]]]) -> None:
        """Note which items have the window, or the short item, that the
        strings of a state end with."""
        count = len(self.next)
        # A state's ancestor that holds its last ``window`` words, or -1.
        self.window_state = [-1] * count
        for s in sorted(range(1, count), key=self.length.__getitem__):
            if self.length[s] >= self.window:
                up = self.link[s]
                self.window_state[s] = s if self.length[up] < self.window else self.window_state[up]
        self.owners: dict[int, set[str]] = {}
        short: dict[int, dict[int, set[str]]] = {}
        for item_id, ids in items:
            state = 0
            for word in ids:
                state = self.next[state][word]
                if self.window_state[state] >= 0:
                    self.owners.setdefault(self.window_state[state], set()).add(item_id)
            if len(ids) < self.window:
                while self.length[self.link[state]] >= len(ids):
                    state = self.link[state]
                short.setdefault(state, {}).setdefault(len(ids), set()).add(item_id)
        self.short = short

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, end, item ids) of each window or short item found."""
        import numpy as np

        get = self.vocabulary.get
        ids = np.fromiter((get(w, -1) for w in words), dtype=np.int64, count=len(words))
        # Only runs of words the items use can match.
        edges = np.flatnonzero(np.diff(np.concatenate(([0], ids >= 0, [0]))))
        starts, ends = edges[::2], edges[1::2]
        long_enough = ends - starts >= self.shortest
        for start, end in zip(starts[long_enough].tolist(), ends[long_enough].tolist()):
            yield from self._stream(ids[start:end].tolist(), start)

    def _stream(self, ids: list[int], offset: int) -> Iterator[tuple[int, int, set[str]]]:
        state = matched = 0
        following, link, length = self.next, self.link, self.length
        for i, word in enumerate(ids, offset + 1):
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            if word in following[state]:
                state = following[state][word]
                matched += 1
            if matched >= self.window:
                yield i - self.window, i, self.owners[self.window_state[state]]
            up = state if self.short else 0
            while up > 0:
                for n, owners in self.short.get(up, {}).items():
                    if n <= matched:
                        yield i - n, i, owners
                up = link[up]


def merged(spans: list[list[int]]) -> list[list[int]]:
    """Sorted, non-overlapping cover of [start, end) spans."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def cut_spans(text: str, spans: list[list[int]]) -> str:
    """``text`` without the words in ``spans``; each gap stays a break."""
    at = [m.span() for m in WORD.finditer(text)]
    kept, last = [], 0
    for first, end in spans:
        kept.append(text[last : at[first][0]])
        last = at[end - 1][1]
    return " ".join([*kept, text[last:]])


def item_blocks(items: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[str, str]]]:
    """The items (item_id, text) in blocks of at most ``block_bytes`` of
    text; a longer item is a block by itself.  Items without text are
    skipped, and a missing id counts as empty."""
    rows = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").where(
        F.col("text").isNotNull()
    )
    block, size = [], 0
    for item_id, text in rows.toLocalIterator():
        if block and size + len(text.encode()) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text.encode())
    yield block


def find_contamination(
    docs: DataFrame, items: DataFrame, block_bytes: int = BLOCK_BYTES, name: str = "found"
) -> DataFrame:
    """Add ``name`` to ``docs``: the word count, the matching word spans
    and the ids of the items they come from, sorted as text.

    A text that is null or has no words has no spans.  An input column called
    ``name`` stays under a free variant of it.
    """
    docs = make_room(docs, name)
    spark = docs.sparkSession
    kind = "struct<n_words: long, spans: array<array<int>>, items: array<string>>"
    found = F.lit(None).cast(kind)
    docs = docs.withColumn(name, found)
    for block in item_blocks(items, block_bytes):
        shared = spark.sparkContext.broadcast({"items": block})

        def search(texts, earlier, shared=shared):
            # A worker keeps a broadcast value, and so its automaton.
            held = shared.value
            if "automaton" not in held:
                held["automaton"] = ItemAutomaton(held["items"])
            automaton = held["automaton"]
            for text, before in zip(texts, earlier):
                words = words_of(text)
                spans, owners = (before["spans"], set(before["items"])) if before else ([], set())
                for start, end, ids in automaton.matches(words):
                    spans.append([start, end])
                    owners |= ids
                yield {"n_words": len(words), "spans": merged(spans), "items": sorted(owners)}

        docs = docs.withColumn(name, text_column(search, kind)("text", name))
    return docs


def words_in(spans: str) -> Column:
    """How many words the spans in a column cover."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document lies in benchmark items, and in which."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    found = find_contamination(docs, read_documents(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "found", words_in("found.spans").alias("n_hit")).select(
        "doc_id",
        "found.n_words",
        "n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def remove_contamination(
    docs: DataFrame, items: DataFrame, max_coverage: float = MAX_COVERAGE, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``docs`` without passages of the items.

    The spans that match any item are cut from ``text`` together.  A
    document goes when they cover more than ``max_coverage`` of its words.
    Texts without a match, null ones included, are unchanged.
    """
    found = free_name(docs, "found")
    spans = f"{found}.spans"

    def cut(texts, found_spans):
        return (cut_spans(t, s) if s else t for t, s in zip(texts, found_spans))

    def search(some: DataFrame) -> DataFrame:
        return find_contamination(some, items, block_bytes, found)

    covered = words_in(spans) > max_coverage * F.col(found)["n_words"]
    searched = cut_lineage(search(docs).where(~covered), "decontamination")
    clean = searched.where(F.size(spans) == 0).drop(found)
    # Words on both sides of a gap can match an item, so texts that were cut
    # are searched again until nothing is found in them.
    while not (matching := searched.where(F.size(spans) > 0)).isEmpty():
        rest = matching.withColumn("text", text_column(cut, "string")("text", spans)).drop(found)
        searched = cut_lineage(search(cut_lineage(rest, "decontamination")), "decontamination")
        clean = clean.union(searched.where(F.size(spans) == 0).drop(found))
    return clean
