"""Exact deduplication against a dictionary of texts."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from brandcast.llm.quotient import CountingQuotientFilter, mark_copies, merged_filters, without_copies
from rows import SCHEMA, documents


@given(st.lists(st.lists(st.one_of(st.integers(0, 5), st.integers(0, 2**64 - 1))), min_size=1))
def test_merged_filters_hold_exact_counts(parts):
    filters = [CountingQuotientFilter.of(np.array(p, np.uint64)).to_bytes() for p in parts]
    values, counts = np.unique(np.array(sum(parts, []), np.uint64), return_counts=True)
    got = merged_filters(filters).items()
    assert got[0].tolist() == values.tolist()
    assert got[1].tolist() == counts.tolist()


def test_groups_of_equal_texts(spark):
    texts = (["a", "b", "a ", "a", None, "", "A", "é", "é", "long " * 50_000] * 3
             + ["hot"] * 200 + [f"only {i}" for i in range(100)])
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    got = mark_copies(documents(spark, texts)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == {
        i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert len(got) == len(texts)
    kept = without_copies(documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(max(g) for g in groups.values())


def test_odd_rows(spark):
    assert mark_copies(documents(spark, [])).collect() == []
    docs = spark.createDataFrame(
        [(None, "a", None, None, 1), (3, "a", None, None, 1), (3, "a", None, None, 1),
         (None, "b", None, None, 1), (None, "b", None, None, 1)], SCHEMA)
    docs = docs.selectExpr("*", "'x' AS kept", "'y' AS _digest")
    got = mark_copies(docs).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(map(tuple, got), key=str) == [
        (3, 3, 3, True), (3, 3, 3, True), (None, 3, 3, False), (None, None, 2, True),
        (None, None, 2, True)]
