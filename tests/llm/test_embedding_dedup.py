"""Near-duplicate embeddings against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from basketlab.llm import embedding_dedup
from basketlab.llm.embedding_dedup import near_duplicate_vectors, places, spherical_kmeans

SCHEMA = "vec_id long, label int, embedding array<double>, kept string"


def _brute(rows, cosine=0.98):
    """Links of usable vectors by comparing each with all others."""
    usable = [r for r in rows if r[1] is not None and r[2] and None not in r[2] and np.isfinite(r[2]).all() and any(r[2])]
    links = {r[0]: set() for r in rows}
    for x in usable:
        for y in usable:
            if x[0] < y[0] and x[1] == y[1] and len(x[2]) == len(y[2]):
                a, b = (np.array(v) / max(map(abs, v)) for v in (x[2], y[2]))
                if a @ b / np.sqrt((a @ a) * (b @ b)) >= cosine:
                    links[x[0]].add(y[0])
                    links[y[0]].add(x[0])
    component = {}
    for start in sorted(links):
        stack = [start] * (start not in component)
        while stack:
            node = stack.pop()
            if node not in component:
                component[node] = start
                stack += links[node]
    return {i: (len(links[i]), component[i], component[i] == i) for i in links}


def _rows(n, rng, width=12):
    """Random vectors, half of them near an earlier one, in two labels."""
    vectors = []
    for _ in range(n):
        if vectors and rng.random() < 0.5:
            vectors.append(vectors[rng.integers(len(vectors))] + rng.choice([0, 0.03, 0.06]) * rng.normal(size=width))
        else:
            vectors.append(rng.normal(size=width))
    return [(i, int(rng.integers(2)), v.tolist(), "clash") for i, v in enumerate(vectors)]


@pytest.mark.parametrize(("per_cell", "block"), [(5000, 8192), (40, 8192), (40, 16), (5000, 30)])
def test_all_links_are_found_however_vectors_are_split(spark, monkeypatch, per_cell, block):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_CELL", per_cell)
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    monkeypatch.setattr(embedding_dedup, "MAX_PLACES", 100)
    rows = _rows(300, np.random.default_rng(block + per_cell))
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == _brute(rows)


def test_odd_vectors_have_no_links_and_extreme_ones_are_compared(spark):
    odd = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0]]
    rows = [(i, 1, v, None) for i, v in enumerate(odd + odd)]
    rows += [(20, None, [1.0, 1.0], None), (21, None, [1.0, 1.0], None), (22, 1, [1.0, 1.0], None), (23, 1, [1.0, 1.0, 0.0], None)]
    rows += [(24, 1, [1e300, 1e300], None), (25, 1, [1e-300, 1e-300], None), (26, 1, [0.0, 1.0], None), (27, 1, [-0.0, 1.0], None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(docs).collect()}
    assert found == _brute(rows)
    assert found[22][0] == 2 and found[26][0] == 1
    missing = spark.createDataFrame([(None, 1, [1.0, 1.0], None), (5, 1, [1.0, 1.0], None), (5, 1, [1.0, 1.0], None)], SCHEMA)
    assert sorted(tuple(r) for r in near_duplicate_vectors(missing).collect() if r.vec_id) == [(5, 1, 5, True)] * 2
    assert near_duplicate_vectors(docs.limit(0)).count() == 0


def test_a_vector_visits_every_later_cell_that_may_hold_a_partner():
    rng = np.random.default_rng(8)
    rows = rng.normal(size=(2000, 5))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    own, near = places(rows, spherical_kmeans(rows, 12, rng), 0.98)
    x, y = np.nonzero(rows @ rows.T >= 0.98)
    across = own[x] < own[y]
    assert across.any() and near[x[across], own[y[across]]].all()
