"""Shards: every row once, near equal bytes, numbers without gaps."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from brandcast.llm.sharding import place_groups, shard
from rows import SCHEMA, documents


def sizes_of(rows, shards):
    by = defaultdict(list)
    for r in rows:
        assert r.size == len((r.text or "").encode()) + 16
        by[r.shard].append(r)
    for own in by.values():
        assert sorted(r.slot for r in own) == list(range(len(own)))
    assert set(by) <= set(range(shards))
    return [sum(r.size for r in by[i]) for i in range(shards)]


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_equal_bytes_with_a_hot_text(spark, shards):
    random.seed(shards)
    texts = ["é" * random.randrange(200) for _ in range(1500)] + ["the same text " * 9] * 1500 + [None, ""]
    rows = shard(documents(spark, texts), shards).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes = sizes_of(rows, shards)
    assert max(sizes) - min(sizes) <= 2 * 416 + 0.002 * sum(sizes) / shards


def test_equal_texts_stay_together_where_they_fit(spark):
    texts = [f"text {i % 400} " * 20 for i in range(4000)]
    rows = shard(documents(spark, texts), 4).collect()
    homes = defaultdict(set)
    for r in rows:
        homes[r.text].add(r.shard)
    assert all(len(h) == 1 for h in homes.values())


def test_large_groups_that_fit_are_not_cut(spark):
    random.seed(3)
    texts = [f"{i} " * random.randrange(1, 60) for i in range(3000)]
    for i in range(12):
        texts += [f"group {i} " * 10] * random.randrange(20, 250)
    rows = shard(documents(spark, texts), 5).collect()
    sizes, homes, groups = sizes_of(rows, 5), defaultdict(set), defaultdict(int)
    for r in rows:
        homes[r.text].add(r.shard)
        groups[r.text] += r.size
    assert all(len(h) == 1 for t, h in homes.items() if groups[t] <= sum(sizes) / 5)
    assert max(sizes) - min(sizes) <= 2 * 300 + 0.002 * sum(sizes) / 5


@given(st.lists(st.integers(1, 100), max_size=12), st.integers(0, 300), st.integers(1, 6))
def test_room_fills_the_shards_to_one_level(groups, rest, shards):
    placed, room = place_groups(dict(enumerate(groups)), sum(groups) + rest, shards)
    loads = [sum(groups[g] for g, i in placed.items() if i == k) for k in range(shards)]
    assert len(placed) == len(groups) and sum(room) == pytest.approx(rest)
    filled = [load + r for load, r in zip(loads, room)]
    assert all(r == 0 or f == pytest.approx(min(filled)) for r, f in zip(room, filled))


def test_odd_rows(spark):
    assert shard(documents(spark, []), 3).collect() == []
    docs = spark.createDataFrame([(None, "a", None, None, 1), (1, "a" * 100_000, None, None, 1),
                                  (1, None, None, None, 1), (1, None, None, None, 1)], SCHEMA)
    rows = shard(docs.selectExpr("*", "9 AS slot", "'x' AS _group"), 3).collect()
    assert len(rows) == 4
    sizes_of(rows, 3)
