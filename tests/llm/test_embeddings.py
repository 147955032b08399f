"""Links between vectors against the full matrix of cosines."""

from __future__ import annotations

import numpy as np
import pytest

from brandcast.llm import embeddings
from rows import components


def brute_force(vectors):
    x = np.array(vectors, np.float64)
    unit = x / np.sqrt((x * x).sum(axis=1, keepdims=True))
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    return near.sum(axis=1), components(range(len(x)), np.argwhere(near).tolist())


@pytest.mark.parametrize("block, number", [(2_000, "float"), (25, "float"), (2_000, "double")])
def test_links_and_groups(spark, monkeypatch, block, number):
    monkeypatch.setattr(embeddings, "PER_BLOCK", block)
    monkeypatch.setattr(embeddings, "PER_SIGNATURE", 20)
    rng = np.random.default_rng(1)
    lone = rng.standard_normal((200, 32))
    close = lone[:20].repeat(8, axis=0) + 0.25 * rng.standard_normal((160, 32))
    dense = lone[50] + 0.1 * rng.standard_normal((120, 32))
    x = np.concatenate([lone, close, dense, lone[:1].repeat(100, axis=0), 3 * lone[:5]]).astype(np.float32)
    rng.shuffle(x)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], f"vec_id long, embedding array<{number}>")
    rows = embeddings.near_duplicates(df).collect()
    links, lowest = brute_force(x)
    assert sorted(r.vec_id for r in rows) == list(range(len(x)))
    assert all(r.n_links <= links[r.vec_id] for r in rows)
    assert sum(r.n_links for r in rows) >= 0.998 * links.sum()
    assert sum(r.component_id == lowest[r.vec_id] for r in rows) >= 0.99 * len(x)
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    values = [[1.0, 0.0], [2.0, 0.0], [-1.0, 0.0], None, [], [0.0, 0.0], [None, 1.0], [nan, 1.0], [inf, 1.0],
              [1.0, 0.0, 0.0], [1e200, 1e190], [1e-200, 0.0]]
    df = spark.createDataFrame([*enumerate(values), (None, [1.0, 0.0])], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in
           embeddings.near_duplicates(df.selectExpr("*", "1 AS node", "2 AS vector")).collect()}
    linked = {0: (3, 0), 1: (3, 0), 10: (3, 0), 11: (3, 0)}
    assert got == {i: linked.get(i, (0, i)) for i in [*range(len(values)), None]}
    assert embeddings.near_duplicates(df.where("false")).collect() == []
