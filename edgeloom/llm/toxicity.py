"""Score documents for toxicity by their worst passages.

Word stems get the log-odds of occurring in toxic rather than clean text,
smoothed by a Dirichlet prior from all text (Monroe, Colaresi and Quinn,
"Fightin' Words", 2008).  A single pass over a document's stems finds every
maximal-scoring segment (Ruzzo and Tompa, 1999).  How high such segments
reach by chance follows an extreme-value law in the text's length (Karlin
and Altschul, 1990); a document's score says how far its segments together
exceed what clean text of that length would show.

The model learns from a bounded sample of labelled documents, which bounds
its stems too, so it can be sent to every worker.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.frames import held_out, make_room, map_rows, read_documents, text_column
from edgeloom.sources.workspace import cut_lineage

# Labelled documents the model learns from.
SAMPLE_DOCUMENTS = 20_000
# One in so many of them is left out of the counts and sets the scale instead.
SCALE_PART = 4
# Pseudo-counts of the prior, as a share of the toxic texts' stems, and how
# many standard errors a stem's log-odds must be above zero to count.
PRIOR_SHARE = 1.0
MIN_Z = 4.0
# Stems less telling than this are left out: everyday words lean a little
# towards one class, and long texts have many of them.
MIN_LOG_ODDS = 1.0
# Words are learned by their beginnings of these lengths, so inflected forms
# count together.
STEM_LETTERS = range(4, 8)
# Texts with fewer words are judged as if they had this many.
SHORT_WORDS = 100
# What a stem that says nothing costs a segment.
GAP = -0.5
WORDS = re.compile(r"[^\W\d_]+")
# Letters of scripts that put no spaces between words: Thai, Lao, Burmese,
# Khmer, Japanese and Chinese.
UNSPACED = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]"
)


def pieces(run: str) -> list[str]:
    """A run of letters as words.  In scripts without spaces, every two
    letters that follow each other are one."""
    size = 2 if UNSPACED.search(run) else len(run)
    return [run[i : i + size] for i in range(max(1, len(run) - size + 1))]


def words_of(text: str | None) -> list[str]:
    lowered = (text or "").lower()
    runs = WORDS.findall(lowered)
    if UNSPACED.search(lowered):
        return [piece for run in runs for piece in pieces(run)]
    return runs


def stems(word: str) -> set[str]:
    return {word[:n] for n in STEM_LETTERS}


def inner_stems(word: str) -> set[str]:
    """The stems of all words that ``word`` may be made of: itself, and
    whatever begins after a first part as long as the shortest stem."""
    shortest = STEM_LETTERS[0]
    return stems(word).union(*(stems(word[i:]) for i in range(shortest, len(word) - shortest + 1)))


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, score), disjoint and in
    order; none can be extended or cut to score higher."""
    # start, end, totals before and after, and the place of the nearest
    # earlier segment that starts from a lower total.
    found: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for i, value in enumerate(scores):
        before, total = total, total + value
        if value <= 0:
            continue
        start, end, left, right = i, i + 1, before, total
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= left:
                j = found[j][4]
            if j < 0 or found[j][3] >= right:
                break
            start, _, left, _, up = found[j]
            del found[j:]
            j = up
        found.append((start, end, left, right, j))
    return [(start, end, right - left) for start, end, left, right, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` has the log-odds of telling stems.  ``location`` and
    ``scale`` are those of the extreme-value law that clean texts' evidence
    follows; ``intercept`` and ``slope`` turn its surprise into a
    probability."""

    weights: dict[str, float]
    location: float = 0.0
    scale: float = 1.0
    intercept: float = 0.0
    slope: float = 1.0

    def word_scores(self, words: list[str]) -> list[float]:
        """Each word's strongest stem, or ``GAP`` if none is known."""
        scores = {word: max(self.weights.get(s, GAP) for s in inner_stems(word)) for word in set(words)}
        return [scores[w] for w in words]

    def passages(self, text: str | None) -> list[tuple[int, int, float]]:
        """The text's toxic passages as (first word, end, log-odds)."""
        return maximal_segments(self.word_scores(words_of(text)))

    def evidence(self, text: str | None) -> float:
        """The log of all segments' likelihood ratios together, per word of
        the text; longer clean texts reach higher segments by chance.

        A word that is repeated tells nothing new.  The highest segment that
        has it counts it once, and a segment's score is lowered to the share
        of its toxic words' scores that is new.
        """
        words = words_of(text)
        scores = self.word_scores(words)
        ratio, seen = 0.0, set()
        for start, end, score in sorted(maximal_segments(scores), key=lambda s: -s[2]):
            toxic = [(w, s) for w, s in zip(words[start:end], scores[start:end]) if s > 0]
            new = {w: s for w, s in toxic if w not in seen}
            seen.update(new)
            ratio += math.expm1(min(score * sum(new.values()) / sum(s for _, s in toxic), 50.0))
        return math.log1p(ratio) - math.log(max(len(words), SHORT_WORDS))

    def surprise(self, evidence: float) -> float:
        """-log of the chance that a clean text shows this much evidence."""
        x = (evidence - self.location) / self.scale
        tail = math.exp(-x) if x > -50 else math.inf
        return x if tail < 1e-9 else -math.log(-math.expm1(-tail))

    def score(self, text: str | None) -> float:
        z = self.intercept + self.slope * self.surprise(self.evidence(text))
        return 1 / (1 + math.exp(-z)) if z > -700 else 0.0


def learn_weights(counts: DataFrame) -> dict[str, float]:
    """Log-odds of the stems in (stem, toxic, clean) counts that are commoner
    in toxic texts beyond doubt."""
    toxic, clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic or not clean:
        return {}
    pseudo = PRIOR_SHARE * toxic
    prior = pseudo * (F.col("toxic") + F.col("clean")) / (toxic + clean)
    in_toxic, in_clean = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(in_toxic / (toxic + pseudo - in_toxic)) - F.log(in_clean / (clean + pseudo - in_clean))
    z = odds / F.sqrt(1 / in_toxic + 1 / in_clean)
    telling = counts.select("stem", odds.alias("odds"), z.alias("z")).where(
        (F.col("z") >= MIN_Z) & (F.col("odds") >= MIN_LOG_ODDS)
    )
    return {r.stem: r.odds for r in telling.collect()}


def calibrate(weights: dict[str, float], evidence: list[tuple[float, int]]) -> ToxicityModel:
    """Fit the extreme-value law to the clean texts' evidence by moments,
    then a logistic curve on the surprise by Newton's method."""
    import numpy as np

    x = np.array([e for e, _ in evidence])
    y = np.array([t for _, t in evidence], dtype=float)
    if not 0 < y.sum() < len(y):
        return ToxicityModel(weights, intercept=-5.0 if not y.sum() else 5.0, slope=0.0)
    clean = x[y == 0]
    scale = max(float(clean.std()) * math.sqrt(6) / math.pi, 0.1)
    model = ToxicityModel(weights, float(clean.mean()) - np.euler_gamma * scale, scale)
    features = np.stack([np.ones_like(x), [model.surprise(v) for v in x]], axis=1)
    fit = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ fit, -30, 30)))
        # A slight pull to zero keeps the fit finite on classes that don't overlap.
        gradient = features.T @ (y - p) - 1e-2 * fit
        fit += np.linalg.solve((features.T * (p * (1 - p))) @ features + 1e-2 * np.eye(2), gradient)
    return ToxicityModel(weights, model.location, model.scale, float(fit[0]), float(fit[1]))


def learn(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    ``sample_documents`` labelled ids are used, chosen by hash.  An id with
    several labels is toxic if one says so.  Without both classes the model
    gives every text the same score.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    known = known.groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents)
    part = (F.pmod(F.xxhash64("doc_id", F.lit("scale")), F.lit(SCALE_PART)) == 0).alias("for_scale")
    # The sample has a fixed size, so sending it to the documents is safe.
    sample = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", "text", part), "toxicity")

    def count(columns):
        by_class = Counter(), Counter()
        for toxic, text in zip(*columns):
            # Once a document, or one that repeats a word would decide it.
            by_class[toxic].update(set().union(*map(stems, set(words_of(text)))))
        words = list(by_class[0] | by_class[1])
        return words, [by_class[1][w] for w in words], [by_class[0][w] for w in words]

    counted = map_rows(sample.where("NOT for_scale").select("toxic", "text"), count, "stem string, toxic long, clean long")
    counts = counted.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    draft = ToxicityModel(learn_weights(cut_lineage(counts, "toxicity")))

    def weigh(columns):
        return columns[0], [draft.evidence(t) for t in columns[1]]

    # Texts whose words were counted would look more telling than new ones.
    weighed = map_rows(sample.where("for_scale").select("toxic", "text"), weigh, "toxic int, evidence double").collect()
    return calibrate(draft.weights, [(r.evidence, r.toxic) for r in weighed])


def scored(docs: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """Add ``name``: how likely each row's ``text`` is toxic, from 0 to 1.
    Null is scored as an empty text.  An input column called ``name`` stays
    under a free variant of it."""
    # Broadcasts are unpickled by name, so only plain values travel in them.
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.weights, model.location, model.scale, model.intercept, model.slope)
    )

    def work(texts):
        local = ToxicityModel(*shared.value)
        return map(local.score, texts)

    return make_room(docs, name).withColumn(name, text_column(work, "double")("text"))


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, from a model that learned from four
    fifths of the labelled ones; the rest are marked ``held_out``."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text", held_out().alias("held_out"))
    learning = docs.where(~F.col("held_out"))
    model = learn(learning, read_documents(spark, tables_dir, "labels").where(~held_out()))
    return scored(docs, model, "score").select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
