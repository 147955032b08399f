"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brandcast.llm.spelling import near_words, spelling_variants
from rows import SCHEMA, documents


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point turns a into b."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def all_near(words):
    return {(a, b) for a in words for b in words if one_edit(a, b)}


def found(spark, words):
    rows = near_words(spark.createDataFrame([(w,) for w in words], "w string")).collect()
    assert len(rows) == len({tuple(r) for r in rows})
    return {tuple(r) for r in rows}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(words=st.sets(st.text("abé\U0001F600", min_size=1, max_size=5), max_size=60))
def test_all_pairs_are_found(spark, words):
    assert found(spark, words) == all_near(words)


def test_long_words_repeats_and_nulls(spark):
    long = "ab" * 4_000
    words = [long, long[:-1] + "c", long[1:], "x" + long, long + "yy", "aaaaaa", "aaaaaaa", "aaaaa"]
    assert found(spark, [*words, *words, None, ""]) == all_near(words)
    assert found(spark, []) == found(spark, [None]) == set()


def expected(texts, min_letters=6, min_count=5, times=5):
    counts = Counter()
    for text in texts:
        runs = re.findall("[A-Za-zÀ-ÿ]+", text or "")
        counts.update("".join(c.lower() if c < "\x80" else c for c in run) for run in runs)
    n = {w: c for w, c in counts.items() if len(w) >= min_letters and c >= min_count}
    form, near = {}, {w: [x for x in n if one_edit(w, x)] for w in n}
    for w in n:
        best = min(near[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= times * n[w] else None
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (n[w], len(near[w]), form[w], n.get(form[w]), root)
    return out


def test_forms_and_roots(spark):
    words = {"garden": 130, "gardan": 26, "gardaan": 5, "garten": 130, "gartan": 5, "Gardens": 20, "École": 9,
             "écoles": 7, "écolesx": 35, "planet": 4, "planets": 40, "windows": 5, "window": 25}
    texts = [" ".join([w] * n) + "." for w, n in words.items()] + [None, "", "GARDEN-garden", "x" * 100_000]
    got = spelling_variants(documents(spark, texts).withColumnRenamed("lang", "word")).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in got} == expected(texts)
    assert len(got) == len(expected(texts))


def test_empty_table_and_bad_factor(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert spelling_variants(empty).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(empty, times=1)
