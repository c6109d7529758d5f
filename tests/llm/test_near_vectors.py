"""Near-duplicate embeddings against all pairs."""

import numpy as np

from campusflow.llm.near_vectors import near_vectors


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 24))
    x = np.concatenate([c + 0.12 * rng.normal(size=(1 + 6 * (i % 7), 24)) for i, c in enumerate(centres)])
    x[3] = x[4]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [1.0, None], [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(len(x) + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.95).sum(1) - 1
    found = np.array([got[i].n_links for i in range(len(x))])
    assert (found <= want).all() and found.sum() >= 0.98 * want.sum()
    assert [got[len(x) + i].n_links for i in range(len(odd))] == [0, 0, 0, 0, 0, 1, 1]
    assert got[len(x) + 6].component_id == len(x) + 5
