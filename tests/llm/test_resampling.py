"""Importance resampling against a plain version of the same scores."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest

from brandcast.llm import ranking
from brandcast.llm.resampling import importance_ranks
from rows import SCHEMA, documents


def features(text):
    text = "".join(c.lower() if c < "\x80" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return words, [zlib.crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def expected(texts, target, percent):
    s = Counter(b for text in texts for b in features(text)[1])
    t = Counter(b for text in target for b in features(text)[1])
    all_s, all_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000))))
    out = []
    for i, text in enumerate(texts):
        words, found = features(text)
        weight = math.floor(sum(map(gain, found)) / len(found)) if found else 0
        h = int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([i, len(found), weight, score, None, len(words)])
    able = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in out)


def test_scores_and_ranks(spark):
    texts = [f"Élan {i % 7} word{i % 13} " + "good news " * (i % 25) + "x{y}Z\x00q" for i in range(300)]
    texts += [None, "", "word", "two words", "good " * 50_000] + ["same text of many copies " * 6] * 200
    target = ["Good news, good words", None, "élan"]
    got = importance_ranks(documents(spark, texts).withColumnRenamed("lang", "score"),
                           spark.createDataFrame([(x,) for x in target], "text string"))
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect())) == expected(texts, target, 25)


def test_odd_rows(spark):
    target = spark.createDataFrame([("a b",)], "text string")
    assert importance_ranks(spark.createDataFrame([], SCHEMA), target).collect() == []
    docs = spark.createDataFrame([(i, "a " * 30, None, None, None) for i in (None, None, 4, 4)], SCHEMA)
    got = importance_ranks(docs, target, percent=100).collect()
    assert sorted(r.rank for r in got) == [1, 2, 3, 4]
    assert {r.rank for r in importance_ranks(docs, target, percent=0).collect()} == {None}
    with pytest.raises(ValueError):
        importance_ranks(docs, target, percent=101)


def test_ranks_of_many_equal_keys(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SAMPLES", 50)
    df = spark.range(3_000, numPartitions=7).selectExpr(
        "id", "IF(id % 3 = 0, 5, NULLIF(id * 7919 % 1000, 0)) AS a", "-id AS b")
    got = sorted(ranking.add_ranks(df, ["a"]).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, 3_001))
    keys = [-1 if r.a is None else r.a for r in got]
    assert keys == sorted(keys)
    assert len({r.id for r in got}) == 3_000
