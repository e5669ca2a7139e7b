"""Near-duplicate vectors against the full matrix of cosines."""

from __future__ import annotations

import numpy as np
import pytest
from corpora import smallest_reachable

from starledger.llm.near_vectors import Layout, near_vectors, part_size

ODD = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [1e-30] * 8, [1e30] * 8, [3.0]]


def clouds(seed, n, size=8):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, size))
    spread = rng.choice([0.0, 0.03, 0.1, 0.2, 0.5], size=(n, 1))
    near = centres[rng.integers(0, 12, n)] + spread * rng.normal(size=(n, size))
    return [*(near * rng.uniform(0.1, 9, (n, 1))).astype(np.float32).tolist(), *[centres[0].astype(np.float32).tolist()] * 150]


@pytest.mark.parametrize("part_rows, max_pivots", [(4096, 1024), (20, 40), (7, 3)])
def test_links_match_brute_force(spark, part_rows, max_pivots):
    vectors = [*ODD, *clouds(part_rows, 500)]
    table = spark.createDataFrame([(k, v, "x", 1, -1, 0.5) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>, label string, id int, n int, angle double").repartition(4)
    x = np.zeros((len(vectors), 8))
    for k, v in enumerate(vectors):
        if v and None not in v and np.isfinite(np.array(v, np.float32)).all():
            x[k, :len(v)] = np.array(v, np.float32)
    norm = np.linalg.norm(x, axis=1)
    x[norm > 0] /= norm[norm > 0, None]
    cosine = x @ x.T
    linked = cosine >= 0.95
    np.fill_diagonal(linked, False)
    assert not (np.abs(cosine - 0.95) < 1e-12).any()
    want = smallest_reachable(range(len(vectors)), np.argwhere(np.triu(linked)).tolist())
    got = {r["vec_id"]: tuple(r[1:]) for r in near_vectors(table, part_rows=part_rows, max_pivots=max_pivots).collect()}
    assert got == {k: (int(linked[k].sum()), want[k], want[k] == k) for k in range(len(vectors))}


@pytest.mark.parametrize("n", [50_000, 1_000_000])
def test_vectors_are_copied_to_few_parts_in_a_large_table(n):
    """Random vectors, so that no cell can be left out."""
    x = np.random.default_rng(5).normal(size=(300, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    rows = part_size(n, 4096)
    layout = Layout(x[:100], -(-n // rows), np.arccos(0.95))
    layout.split({100 + k: n // layout.n_cells for k in range(layout.n_cells)}, rows)
    home, near = layout.home(x[100:])
    visits = layout.visits(x[100:], home, layout.start[home], near)
    assert len(visits[0]) <= 5 * 200


def test_tables_without_usable_vectors(spark):
    table = spark.createDataFrame([(1, None), (2, [0.0])], "vec_id long, embedding array<float>")
    assert {tuple(r) for r in near_vectors(table).collect()} == {(1, 0, 1, True), (2, 0, 2, True)}
    assert near_vectors(table.limit(0)).collect() == []
