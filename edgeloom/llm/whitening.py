"""Whiten embeddings: turn them so that their components are uncorrelated
and have variance one.

The principal components come from a QR factorisation of the centred
vectors by shifted CholeskyQR (Fukaya et al., 2020).  Every pass adds up
the Gram matrix of the rows over all tasks, takes its Cholesky factor and
divides the rows by it.  The small shift keeps the factor defined when
dimensions depend on each other.  Later passes remove what the first left,
so the result keeps double precision where a single covariance matrix would
lose half the digits.  The driver only sees matrices of the vectors' width.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.frames import free_name, make_room, read_documents
from edgeloom.sources.workspace import cut_lineage

PASSES = 3
# Shift of each pass, as a share of the Gram matrix's trace.
SHIFT = 1e-13
# Directions with less than this share of the largest deviation are constant.
FLAT = 1e-10
COMPONENTS = 8


@dataclass(frozen=True)
class Whitening:
    """``components`` are unit columns by falling variance; constant
    directions have none."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(1, self.count)


def usable(vector: Column) -> Column:
    """True for vectors whose entries are all given and finite."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def to_rows(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


def add_up(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure``, a flat array, over all rows in batches.

    Each task adds up its batches; Spark sums the tasks' results entry by
    entry, so the driver receives one number per entry.
    """

    def run(batches: Iterator) -> Iterator:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                total = total + measure(to_rows(batch.column(0)))
        if np.ndim(total):
            entries = pa.array(np.arange(len(total), dtype=np.int32))
            yield pa.RecordBatch.from_arrays([entries, pa.array(total)], names=["entry", "value"])

    sums = vectors.mapInArrow(run, "entry int, value double").groupBy("entry").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sums.orderBy("entry").collect()])


def divide(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of the upper triangular ``factor``."""
    out = np.empty_like(rows)
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def fit(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening:
    """Learn the whitening of the vectors in ``column``, which must be
    usable and equally long.  Without rows, or when all are equal, there
    are no components."""
    rows = vectors.select(F.col(column).cast("array<double>"))
    sums = add_up(rows, lambda x: np.append(x.sum(axis=0), len(x)))
    if not len(sums):
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    sums, count = sums[:-1], int(sums[-1])
    mean, width = sums / count, len(sums)
    factors: list[np.ndarray] = []
    combined = np.eye(width)

    def gram(x: np.ndarray) -> np.ndarray:
        x = x - mean
        for factor in factors:
            x = divide(x, factor)
        return (x.T @ x).ravel()

    for _ in range(PASSES):
        square = add_up(rows, gram).reshape(width, width)
        shift = SHIFT * np.trace(square)
        if not shift:
            return Whitening(count, sums, np.zeros((width, 0)), np.zeros(0), 0.0)
        factors.append(np.linalg.cholesky(square + shift * np.eye(width)).T)
        combined = factors[-1] @ combined
    _, deviations, directions = np.linalg.svd(combined)
    kept = min(components, int((deviations > FLAT * deviations[0]).sum()))
    variances = deviations**2 / count
    return Whitening(count, sums, directions[:kept].T, variances[:kept], float(variances.sum()))


def project(model: Whitening) -> Callable[[np.ndarray], np.ndarray]:
    mean, scaled = model.mean, model.components / np.sqrt(model.variances)
    return lambda x: (x - mean) @ scaled


def whiten(vectors: DataFrame, column: str, model: Whitening, name: str = "whitened") -> DataFrame:
    """Add ``name``: each vector's whitened components, largest variance first.

    Every vector must be usable and as long as those the model learned from.
    An input column called ``name`` stays under a free variant of it.
    """
    turn, width = project(model), model.components.shape[1]

    def run(column: pa.Array) -> pa.Array:
        values = turn(to_rows(column)) if len(column) else np.zeros((0, width))
        offsets = pa.array(np.arange(len(column) + 1, dtype=np.int32) * width)
        return pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))

    # Marked as not repeatable only so that the optimizer never computes it twice.
    turned = F.arrow_udf(run, "array<double>").asNondeterministic()
    held = free_name(vectors, "whitened_vector")
    rows = make_room(vectors.withColumn(held, F.col(column).cast("array<double>")), name)
    return rows.withColumn(name, turned(held)).drop(held)


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity:
    the largest difference of any entry."""
    turn, width = project(model), model.components.shape[1]

    def moments(x: np.ndarray) -> np.ndarray:
        y = turn(x)
        return np.concatenate([y.sum(axis=0), (y.T @ y).ravel()])

    found = add_up(vectors.select(F.col(column).cast("array<double>")), moments) / max(1, model.count)
    mean, square = found[:width], found[width:].reshape(width, width)
    return float(np.abs(square - np.outer(mean, mean) - np.eye(width)).max(initial=0.0))


def common_width(vectors: DataFrame, column: str) -> int:
    """The length that most vectors have; the greater one of a tie."""
    widths = vectors.groupBy(F.size(column).alias("width")).count()
    most = widths.orderBy(F.desc("count"), F.desc("width")).first()
    return most.width if most else 0


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding, in whole steps of 1/1024, as its eight leading
    whitened components.

    ``deviation`` is the squared distance from the centre in exact whole
    numbers, scaled by the squared row count; null beyond the range of long.
    Vectors of an unusual length are left out, and so are components along
    which nothing varies.
    """
    read = read_documents(spark, tables_dir, "embeddings").where(usable(F.col("embedding")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100000)
    width = common_width(read, "embedding")
    # Read in every pass.
    rows = cut_lineage(read.where(F.size("embedding") == width).select("vec_id", steps.alias("steps")), "embeddings")
    model = fit(rows, "steps")
    error = identity_error(rows, "steps", model)
    sums = F.array(*(F.lit(int(s)) for s in model.sums)).cast("array<long>")
    away = F.zip_with("steps", sums, lambda x, s: F.try_subtract(F.try_multiply(F.lit(model.count).cast("long"), x), s))
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances)).cast("array<double>")
    return (
        whiten(rows, "steps", model)
        .select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.count).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, F.col("place")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
