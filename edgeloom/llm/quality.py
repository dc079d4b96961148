"""Quality rules as a short-circuit cascade.

A document is rejected by the first rule it fails, so the order of the
rules decides the work but never the verdict.  Every rule's cost and share
of rejections are measured on a small sample, and the rules run in the
order of rejections per second.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.frames import make_room, map_rows, read_documents, text_column

# Documents the rules' order is estimated on; the verdicts don't depend on it.
SAMPLE_DOCUMENTS = 500
WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5


class TextFacts:
    """What rules ask about a text, worked out when first asked."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @functools.cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()  # bytes end at ASCII white space only

    @functools.cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, WHITE_SPACE))

    @functools.cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @functools.cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that repeat an earlier line."""
        lines = [x for x in self.text.split("\n") if x.strip(WHITE_SPACE)]
        return len(lines) - len(set(lines))

    @functools.cached_property
    def n_repeat_words(self) -> int:
        """Words inside any five-word window that the text has twice."""
        windows = list(zip(*(self.words[i:] for i in range(WINDOW_WORDS))))
        if len(set(windows)) == len(windows):
            return 0
        counts = Counter(windows)
        covered = end = 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                covered += i + WINDOW_WORDS - max(i, end)
                end = i + WINDOW_WORDS
        return covered

    @functools.cached_property
    def n_upper(self) -> int:
        return sum(map(str.isupper, self.text))

    @functools.cached_property
    def n_letters(self) -> int:
        return sum(map(str.isalpha, self.text))


# Each rule says whether a text fails it.
RULES: dict[str, Callable[[TextFacts], bool]] = {
    "few words": lambda t: len(t.words) < 10,
    "repeated passages": lambda t: 100 * t.n_repeat_words > 20 * len(t.words),
    "many symbols": lambda t: 10 * t.n_symbols > 3 * len(t.words),
    "repeated lines": lambda t: 2 * t.n_dup_lines > t.text.count("\n") + 1,
    "word length": lambda t: not 2 * len(t.words) <= t.word_chars <= 20 * len(t.words),
    "capitals": lambda t: 2 * t.n_upper > t.n_letters,
    "few letters": lambda t: 2 * t.n_letters < t.word_chars,
}


def measure_rules(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> dict[str, tuple[float, float]]:
    """Seconds spent on each rule and the share of texts it rejects, over
    about ``sample`` documents drawn by hash.  Each rule starts from the bare text."""
    def work(columns):
        from time import perf_counter

        seconds, rejected = dict.fromkeys(RULES, 0.0), dict.fromkeys(RULES, 0)
        for text in columns[0]:
            for name, fails in RULES.items():
                start = perf_counter()
                rejected[name] += fails(TextFacts(text))
                seconds[name] += perf_counter() - start
        return list(RULES), list(seconds.values()), list(rejected.values()), [len(columns[0])] * len(RULES)

    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) < (1 << 40) * sample / max(1, docs.count())
    few = docs.where(drawn).select("text")
    found = map_rows(few, work, "rule string, seconds double, rejected long, texts long").groupBy("rule").sum()
    return {r[0]: (r[1], r[2] / max(1, r[3])) for r in found.collect()}


def rule_order(measured: dict[str, tuple[float, float]]) -> list[str]:
    """The rules by rejections per second, most first."""
    def worth(rule: str) -> float:
        seconds, rejected = measured.get(rule, (1.0, 0.0))
        return rejected / max(seconds, 1e-9)

    return sorted(RULES, key=worth, reverse=True)


def judged(docs: DataFrame, order: list[str] | None = None, name: str = "quality") -> DataFrame:
    """Add ``name`` to ``docs``: whether the text passes every rule, and the
    counts that the base rules use.  Null is judged as an empty text.

    An input column called ``name`` stays under a free variant of it.
    """
    order = order or rule_order(measure_rules(docs))

    def work(texts):
        for text in texts:
            facts = TextFacts(text)
            yield {
                "kept": not any(RULES[rule](facts) for rule in order),
                "n_words": len(facts.words),
                "word_chars": facts.word_chars,
                "n_symbols": facts.n_symbols,
                "n_dup_lines": facts.n_dup_lines,
                "n_repeat_words": facts.n_repeat_words,
            }

    counts = "n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long"
    return make_room(docs, name).withColumn(name, text_column(work, f"struct<kept: boolean, {counts}>")("text"))


def keep_good(docs: DataFrame, order: list[str] | None = None) -> DataFrame:
    """The documents whose text passes every rule.

    A text is left at the first rule it fails, and what later rules would
    count is never worked out.
    """
    order = order or rule_order(measure_rules(docs))
    good = text_column(lambda texts: (not any(RULES[r](f) for r in order) for f in map(TextFacts, texts)), "boolean")
    return docs.where(good("text"))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts and verdict.  ``base_failed`` says whether it
    has under ten words or over a fifth of them in repeated passages."""
    found = judged(read_documents(spark, tables_dir).select("doc_id", "text")).select("doc_id", "quality.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", *counts, failed.alias("base_failed"), "kept")
