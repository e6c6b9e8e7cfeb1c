import numpy as np
from pyspark.sql import functions as F

from dropzone.llm import whitening


def test_cross_products_are_exact():
    rng = np.random.default_rng(1)
    for values in (rng.integers(-300, 200, (1000, 7)), rng.integers(-(2**62), 2**62, (70, 3)), np.full((5, 2), -4)):
        assert (whitening.cross_products(values) == values.astype(object).T @ values.astype(object)).all()


def test_whitened_vectors_match_numpy(spark):
    values = np.random.default_rng(2).normal(size=(400, 6)) @ np.diag([3, 2, 1, 0.7, 0.4, 0.2])
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(values)]
    rows += [(1000 + i, rows[7][1], None) for i in range(150)] + [(3, rows[9][1], "x"), (None, rows[4][1], "x")]
    # made-up broken vectors
    rows += [(900, None, ""), (901, [], ""), (902, [float("nan")] * 6, ""), (903, [None] + [0.1] * 5, ""), (904, [float("-inf")] * 6, "")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")
    found = whitening.whiten_embeddings(vectors).toPandas()
    assert len(found) == 4 * 552 and set(found.n) == {400} and found.identity_error.max() < 1e-9

    whole = np.floor(256 * values).astype(np.int64)
    variances, axes = np.linalg.eigh(np.cov(whole.T, bias=True))
    expected = (whole - whole.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    own = found[(found.vec_id < 400) & (found.vec_id != 3)].sort_values(["vec_id", "component"])
    ids = [i for i in range(400) if i != 3]
    assert np.allclose(np.abs(own.whitened.to_numpy().reshape(-1, 4)), np.abs(expected[ids]))
    assert np.allclose(own.explained[:4], variances[::-1][:4] / variances.sum())
    distances = ((400 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert (own.deviation[own.component == 1].to_numpy() == distances[ids]).all()


def test_tables_without_variance_give_no_rows(spark):
    vectors = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<float>")
    assert whitening.whiten_embeddings(vectors).count() == 0
    assert whitening.whiten_embeddings(vectors.limit(0)).count() == 0
    flat = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(5)], "vec_id long, embedding array<double>")
    assert [r.component for r in whitening.whiten_embeddings(flat.withColumn("n", F.lit("x"))).collect()] == [1] * 5


def test_distances_beyond_64_bits_are_null():
    fit = whitening.Whitening(10**9, np.array([0, 0], object), np.eye(2), np.ones(2))
    assert fit.apply(np.array([[1, 0], [10**6, 0]]))[1] == [10**18, None]
