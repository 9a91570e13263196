"""Vectors that nearly all others are copies of must not crowd out the rare ones."""

import numpy as np

from starmart.llm import neighbours


def test_rare_vectors_find_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 300)
    draw = np.random.default_rng(11)
    common = draw.normal(size=(10, 16))
    vectors = np.array([common[i % 10] if i % 100 else draw.normal(size=16) for i in range(6000)], np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    got = neighbours.neighbour_report(df).toPandas()
    exact = vectors.astype(float)
    hits = {True: [], False: []}
    for q, rows in got.groupby("query_id"):
        scores = np.einsum("d,vd->v", exact[q], exact)
        scores[q] = -np.inf
        assert len(rows) == 20 and np.allclose(rows.sort_values("rank").score, scores[rows.sort_values("rank").vec_id], atol=1e-12)
        least = np.sort(scores)[-20]
        hits[q % 100 == 0].append((rows.score >= least - 1e-9).mean())
    assert len(hits[True]) == 60 and len(hits[False]) == 240
    assert np.mean(hits[True]) >= 0.9 and np.mean(hits[False]) >= 0.9
