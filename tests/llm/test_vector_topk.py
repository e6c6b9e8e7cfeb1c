import numpy as np
import pytest
from pyspark.sql import functions as F

from dropzone.llm import queries, vector_topk


def brute_force(rows, k):
    """Hits of every twentieth vector, from the scores of all pairs."""
    whole = {}
    for key, vector in rows:
        if key is not None and vector and all(x is not None and np.isfinite(x) for x in vector):
            entry = tuple(np.floor(np.array(vector, float) * 64).astype(int).tolist())
            whole[key] = max(whole.get(key, entry), entry)
    ids = np.array(sorted(whole))
    values = np.array([whole[i] for i in ids])
    hits = set()
    for at in np.flatnonzero(ids % 20 == 0):
        scores = values @ values[at]
        best = [j for j in np.lexsort((ids, -scores)) if j != at][:k]
        hits |= {(int(ids[at]), rank, int(ids[j]), int(scores[j])) for rank, j in enumerate(best, 1)}
    return hits


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_nearest_embeddings_of_whole_tables(spark, request, which):
    root = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding").collect()
    found = [tuple(r) for r in queries.nearest_embeddings(spark, root).collect()]
    assert set(found) == brute_force(rows, 20) and len(found) == len(set(found)) > 0


def test_blocks_and_groups_of_queries_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(vector_topk, "BLOCK_BYTES", 64)
    monkeypatch.setattr(vector_topk, "GROUP_QUERIES", 4)
    values = np.random.default_rng(5).integers(-2, 3, (200, 3)) / 64  # few distinct vectors: many ties
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(20, [1.0, 0.0, 0.0]), (None, [1.0, 1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("rank", F.lit("another column"))
    found = vector_topk.top_inner_products(vectors, F.col("vec_id") % 20 == 0, k=9).collect()
    assert {tuple(r) for r in found} == brute_force(rows, 9)


def test_tables_without_usable_vectors(spark):
    for rows in ([], [(20, None), (40, []), (60, [float("nan")])], [(20, [0.5])]):
        vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        assert vector_topk.top_inner_products(vectors, F.col("vec_id") % 20 == 0).count() == 0
