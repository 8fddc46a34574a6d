"""Links of embeddings made up here: several lists, and vectors of several lengths."""

import numpy as np

from dimforge.llm import embeddings


def linked(spark, vectors):
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    return {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicate_vectors(df).collect()}


def test_each_length_is_searched(spark):
    rng = np.random.default_rng(4)
    got = linked(spark, [*rng.normal(size=(40, 16)), [1, 2, 3], [1, 2, 3.01], [1, 2, 3], [-1, 0, 3], [5.0], [7.0]])
    assert [got[i] for i in range(40, 46)] == [(2, 40), (2, 40), (2, 40), (0, 43), (1, 44), (1, 44)]
    assert all(got[i] == (0, i) for i in range(40))


def test_links_across_many_lists_are_found(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "LIST_VECTORS", 20)         # some 150 lists, of which 24 are looked into
    rng = np.random.default_rng(6)
    middle = rng.normal(size=(600, 32))
    vectors = np.repeat(middle, 5, axis=0) + rng.normal(size=(3000, 32)) * 0.25
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    exact = (unit @ unit.T >= embeddings.LIKENESS).sum(axis=1) - 1
    found = np.array([n for _, (n, _) in sorted(linked(spark, vectors).items())])
    assert (found <= exact).all() and found.sum() >= 0.9 * exact.sum() > 3000
