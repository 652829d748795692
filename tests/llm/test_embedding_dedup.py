"""Vector links against a comparison of all pairs."""

import numpy as np

from frothguard.llm import embedding_dedup
from tests.llm.test_jaccard_join import plain_components


def test_links_and_components_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 16)
    rng = np.random.default_rng(3)
    vectors = []
    for size in (1, 2, 5, 60, *[1] * 150):
        center = rng.normal(size=32)
        vectors += [(center + rng.normal(size=32) * 0.12).astype("float32").tolist() for _ in range(size)]
    vectors += [vectors[3]] * 4 + [[2 * x for x in vectors[5]]]
    odd = [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [1.0, 2.0], [1.0, 2.0], [3.0]]
    both = vectors + odd
    usable = [v is not None and len(v) > 0 and None not in v and np.isfinite(v).all() and any(v) for v in both]
    links = []
    for i, a in enumerate(both):
        for j, b in enumerate(both[:i]):
            if usable[i] and usable[j] and len(a) == len(b) and np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.95:
                links.append((i, j))
    roots = plain_components(links, range(len(both)))
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(both)], "vec_id long, embedding array<float>, code string")
    got = {r.vec_id: r for r in embedding_dedup.similar_vectors(spark, table).collect()}
    assert len(got) == len(both)
    assert {i: r.component_id for i, r in got.items()} == roots
    assert [got[i].n_links for i in range(len(both))] == [sum(i in pair for pair in links) for i in range(len(both))]
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert embedding_dedup.similar_vectors(spark, table.limit(0)).count() == 0
