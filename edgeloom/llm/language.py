"""Language identification with bit-sliced n-gram filters.

Every language has a Bloom filter of the four-letter sequences common in
it.  The filters share their positions and lie side by side: one position
holds a bit mask with a bit per language, so looking an n-gram up once
returns all the languages that have it (the layout of Goodwin et al.,
"BitFunnel", SIGIR 2017).  A document is decided by each language's count
of matching n-grams, less the matches its filter gives by chance.

The filters are learned from a bounded sample of each language's labelled
documents.  Their size depends only on the number of languages, 4 MiB for
every 64, so they can be sent to every worker.
"""

from __future__ import annotations

import functools
import json
from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.frames import free_name, held_out, make_room, map_rows, read_documents, text_column

if TYPE_CHECKING:
    import numpy as np

# Documents the filters are learned from, about, and how many of them a
# language has at least, unless it has fewer documents in all.
SAMPLE_DOCUMENTS = 20_000
LANGUAGE_DOCUMENTS = 1_000
# An n-gram belongs to a language if this share of its documents have it.
MIN_DOCUMENT_SHARE = 0.02
# Positions of the filters, each with a mask word for every 64 languages.
POSITIONS = 1 << 19
WORD_BITS = 64
UNKNOWN = "und"
# Characters looked at together, which bounds the memory of long texts.
CHUNK = 1 << 20


def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    import sys

    import numpy as np

    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), dtype=bool)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def ngram_hashes(text: str | None, letters: np.ndarray) -> np.ndarray:
    """Hashes of the text's four-character windows, repeats included.

    Letters are lowered and everything else is one kind of break; a
    window's two inner characters must be letters.  ``letters`` is the table
    that :func:`letter_table` makes.
    """
    import numpy as np

    lowered = f" {text or ''} ".lower()
    parts = [np.empty(0, dtype=np.uint64)]
    for i in range(0, len(lowered), CHUNK):
        points = np.frombuffer(lowered[i : i + CHUNK + 3].encode("utf-32-le"), dtype=np.uint32)
        letter = letters[points]
        c = np.where(letter, points, 0).astype(np.uint64)
        inner = np.flatnonzero(letter[1:-2] & letter[2:-1])
        gram = c[inner] | c[inner + 1] << np.uint64(16) | c[inner + 2] << np.uint64(32) | c[inner + 3] << np.uint64(48)
        gram ^= gram >> np.uint64(29)
        gram *= np.uint64(0xBF58476D1CE4E5B9)
        gram ^= gram >> np.uint64(32)
        gram *= np.uint64(0x94D049BB133111EB)
        parts.append(gram ^ gram >> np.uint64(31))
    return np.concatenate(parts)


def positions(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An n-gram's two filter positions."""
    import numpy as np

    return (hashes % np.uint64(POSITIONS)).astype(np.int64), (hashes >> np.uint64(40)).astype(np.int64) % POSITIONS


@dataclass(frozen=True)
class LanguageFilters:
    """``masks`` has a row of words per position; bit i % 64 of word i // 64
    stands for ``languages[i]``.  The languages come in order of their
    documents, most first."""

    languages: list[str]
    masks: np.ndarray
    letters: np.ndarray

    @functools.cached_property
    def chance(self) -> list[float]:
        """Each language's share of n-grams that match without belonging."""
        import numpy as np

        fill = [np.count_nonzero(self.having(self.masks.T, i)) / POSITIONS for i in range(len(self.languages))]
        return [f**2 for f in fill]

    @staticmethod
    def having(words: np.ndarray, i: int) -> np.ndarray:
        """Non-zero where language ``i`` has its bit; ``words`` has a row for
        every 64 languages."""
        import numpy as np

        return words[i // WORD_BITS] & np.uint64(1 << i % WORD_BITS)

    def identify(self, text: str | None) -> tuple[str | None, float]:
        """The text's language and how clearly it leads, from 0 to 1.

        A text without letters is ``und`` with score 0.  One whose n-grams
        say nothing gets the commonest language with score 0, or None if no
        language is known.
        """
        import numpy as np

        if not has_letter(text):
            return UNKNOWN, 0.0
        if not self.languages:
            return None, 0.0
        hashes = ngram_hashes(text, self.letters)
        a, b = positions(hashes)
        found = np.ascontiguousarray((self.masks[a] & self.masks[b]).T)
        counts = []
        for i, chance in enumerate(self.chance):
            count = int(np.count_nonzero(self.having(found, i)))
            counts.append(max(0.0, (count - chance * len(hashes)) / (1 - chance)) if chance < 1 else 0.0)
        best = max(range(len(counts)), key=lambda i: (counts[i], -i))
        return self.languages[best], counts[best] / sum(counts) if counts[best] else 0.0


def learn_filters(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageFilters:
    """Learn from rows of (doc_id, text, lang) that have a language.

    About ``sample_documents`` rows are used, chosen by a hash of their id
    and text.  Rare languages add up to ``LANGUAGE_DOCUMENTS`` each, so they
    are learned as well in a large corpus as in a small one.
    """
    import numpy as np

    spark = docs.sparkSession
    # The label "und" names no language.
    labelled = docs.select("text", "lang", F.xxhash64("doc_id", "text").alias("h")).where(F.col("lang") != UNKNOWN)
    totals = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    rows = sum(t["count"] for t in totals)
    languages = [t["lang"] for t in totals]
    shares = [max(sample_documents / rows, LANGUAGE_DOCUMENTS / t["count"]) for t in totals]
    listed = json.dumps([{"lang": lang, "i": i, "drawn": share} for i, (lang, share) in enumerate(zip(languages, shares))])
    known = spark.range(1).select(F.inline(F.from_json(F.lit(listed), "array<struct<lang: string, i: int, drawn: double>>")))
    drawn = F.pmod("h", F.lit(1 << 20)) < F.col("drawn") * (1 << 20)
    sample = labelled.join(F.broadcast(known), "lang").where(drawn).select("i", "text")

    letters = letter_table()

    def count(columns):
        per_language: dict[int, list] = {}
        for i, text in zip(*columns):
            per_language.setdefault(i, []).append(np.unique(ngram_hashes(text, letters)))
        numbers, grams, documents = [], [], []
        for i, found in per_language.items():
            values, counts = np.unique(np.concatenate(found), return_counts=True)
            # One row without an n-gram carries the number of documents.
            numbers += [i] * (len(values) + 1)
            grams += [*values.view(np.int64).tolist(), None]
            documents += [*counts.tolist(), len(found)]
        return numbers, grams, documents

    counted = map_rows(sample, count, "i int, gram long, documents long")
    counts = counted.groupBy("i", "gram").agg(F.sum("documents").alias("documents")).persist()
    sizes = counts.where(F.col("gram").isNull()).select("i", F.col("documents").alias("size"))
    common = (
        counts.where(F.col("gram").isNotNull() & (F.col("documents") > 1))
        .join(F.broadcast(sizes), "i")
        .where(F.col("documents") / F.col("size") >= MIN_DOCUMENT_SHARE)
    )
    # The same as :func:`positions`, so that no more than the filters' own
    # words are collected.
    both = F.array(F.pmod("gram", F.lit(POSITIONS)), F.pmod(F.shiftrightunsigned("gram", 40), F.lit(POSITIONS)))
    bits = common.select(
        F.explode(both).alias("position"),
        F.floor(F.col("i") / WORD_BITS).alias("word"),
        F.expr(f"shiftleft(1L, i % {WORD_BITS})").alias("bit"),
    )
    found = bits.groupBy("position", "word").agg(F.bit_or("bit").alias("mask")).toPandas()
    masks = np.zeros((POSITIONS, -(-len(languages) // WORD_BITS)), dtype=np.uint64)
    masks[found["position"].to_numpy(dtype=np.int64), found["word"].to_numpy(dtype=np.int64)] = (
        found["mask"].to_numpy(dtype=np.int64).view(np.uint64)
    )
    counts.unpersist()
    return LanguageFilters(languages, masks, letters)


def identified(docs: DataFrame, filters: LanguageFilters, name: str = "language") -> DataFrame:
    """Add a column ``name`` of (lang, score) to ``docs``.  An input column
    with this name stays under a free variant of it."""
    # Broadcasts are unpickled by name, so only plain values travel in them.
    shared = docs.sparkSession.sparkContext.broadcast((filters.languages, filters.masks, filters.letters))

    def work(texts):
        local = LanguageFilters(*shared.value)
        for text in texts:
            lang, score = local.identify(text)
            yield {"lang": lang, "score": score}

    return make_room(docs, name).withColumn(name, text_column(work, "struct<lang: string, score: double>")("text"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, predicted from its text alone.

    The filters learn from four fifths of the labelled documents; the rest,
    marked ``held_out``, measure them.
    """
    docs = read_documents(spark, tables_dir)
    filters = learn_filters(docs.where(~held_out()))
    return identified(docs.select("doc_id", "text", held_out().alias("held_out")), filters).select(
        "doc_id", "held_out", F.coalesce("language.lang", F.lit(UNKNOWN)).alias("lang_pred"), "language.score"
    )


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents that are written in some language.

    Only texts that are null or have no letters go.  The filters learn from
    the documents' own ``lang``; a missing one is filled in where the text
    has n-grams of a known language.
    """
    name = free_name(docs, "language")
    found = identified(docs, learn_filters(docs), name)
    lang, told = F.col(name)["lang"], F.col(name)["score"] > 0
    written = found.where(~lang.eqNullSafe(UNKNOWN))
    return written.withColumn("lang", F.coalesce("lang", F.when(told, lang))).drop(name)
