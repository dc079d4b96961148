import math

import numpy as np
import pytest

from edgeloom.llm import whitening as W


def frame(spark, x):
    return spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "vec_id long, v array<double>")


def check(spark, x, components=8):
    """Compare with numpy's own eigenvectors."""
    x = np.asarray(x, dtype=float)
    rows = frame(spark, x).repartition(5)
    model = W.fit(rows, "v", components)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True).reshape(x.shape[1], -1))
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = model.components.shape[1]
    assert kept == min(components, np.linalg.matrix_rank(x - x.mean(axis=0)))
    assert np.allclose(model.variances, values[:kept], rtol=1e-9)
    assert np.allclose(np.abs(np.sum(model.components * vectors[:, :kept], axis=0)), 1, atol=1e-9)
    assert W.identity_error(rows, "v", model) < 1e-8
    done = W.whiten(rows, "v", model)
    got = np.array([r.whitened for r in done.orderBy("vec_id").collect()])
    assert np.allclose(got, (x - x.mean(axis=0)) @ model.components / np.sqrt(model.variances))


def test_matches_an_eigendecomposition(spark):
    rnd = np.random.default_rng(1)
    check(spark, rnd.normal(size=(500, 12)) * np.arange(1, 13) + 1e5)


def test_dependent_and_constant_dimensions(spark):
    x = np.random.default_rng(2).normal(size=(300, 3)) * [1, 5, 20]
    check(spark, np.column_stack([x, x[:, 0] * 2 - x[:, 1], np.full(300, 7.0), x[:, 2]]))


def test_fewer_vectors_than_dimensions(spark):
    check(spark, np.random.default_rng(3).normal(size=(4, 9)))


def test_nearly_dependent_dimensions(spark):
    x = np.random.default_rng(4).normal(size=(400, 2))
    check(spark, np.column_stack([x[:, 0], x[:, 0] + 1e-4 * x[:, 1]]))


def test_nothing_varies(spark):
    for rows in ([], [[1.0, 2.0]], [[1.0, 2.0]] * 5):
        model = W.fit(frame(spark, rows), "v")
        assert model.count == len(rows) and model.components.shape[1] == 0
        assert W.identity_error(frame(spark, rows), "v", model) == 0
        assert [r.whitened for r in W.whiten(frame(spark, rows), "v", model).collect()] == [[]] * len(rows)


def test_odd_vectors_and_clashing_name(spark, tmp_path):
    rnd = np.random.default_rng(5)
    good = [(i, [float(v) for v in row]) for i, row in enumerate(rnd.normal(size=(60, 10)))]
    good += [(90, good[0][1]), (90, good[0][1])]
    bad = [(100, None), (101, [None] + [0.5] * 9), (102, [math.nan] + [0.5] * 9), (103, [-math.inf] + [0.5] * 9), (104, [1.0]), (105, [])]
    spark.createDataFrame(good + bad, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    out = W.whitened_embeddings(spark, str(tmp_path))
    assert out.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    rows = out.collect()
    assert len(rows) == 8 * len(good) and {r.vec_id for r in rows} == {i for i, _ in good}
    x = {i: [math.floor(float(np.float32(v)) * 1024) + 100000 for v in row] for i, row in good}
    sums = [sum(x[i][d] for i, _ in good) for d in range(10)]
    for r in rows:
        assert r.n == len(good) and r.identity_error < 1e-9
        assert r.deviation == sum((r.n * v - s) ** 2 for v, s in zip(x[r.vec_id], sums))

    docs = frame(spark, rnd.normal(size=(9, 2))).withColumnRenamed("v", "whitened")
    done = W.whiten(docs, "whitened", W.fit(docs, "whitened"))
    assert done.columns == ["vec_id", "whitened_1", "whitened"] and len(done.first().whitened) == 2


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_given_embeddings(spark, data_root, tables):
    out = W.whitened_embeddings(spark, f"{data_root}/{tables}")
    rows = out.where("component = 1").collect()
    assert rows and all(r.identity_error < 1e-9 and 0 < r.explained <= 1 for r in rows)


def test_no_embeddings(spark, tmp_path):
    spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert W.whitened_embeddings(spark, str(tmp_path)).count() == 0
