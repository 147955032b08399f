"""SimHash near-duplicates against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from brandcast.llm import simhash
from rows import SCHEMA, components, documents


def plain_fingerprint(text):
    words = [w for w in "".join(
        chr(ord(c) + 32) if "A" <= c <= "Z" else " " if c in "\t\n\v\f\r" else c
        for c in text or "").split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def sample_texts():
    random.seed(5)
    words = ["Ax", "bé", "cc", "d d", "ÉE", "ff", "Gg."]
    base = [random.choice(words) for _ in range(400)]
    texts = ["", None, " \t\n", "one", "one two three", "A b C d", "a B c D", " ".join(base)]
    for _ in range(30):  # near copies of one text
        copy = list(base)
        copy[random.randrange(400)] = random.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(random.choices(words, k=random.randrange(1, 60))) for _ in range(60)]
    return texts + texts[3:9] + ["word " * 70_000]


def test_fingerprints_and_groups(spark):
    texts = sample_texts()
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id)
           for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i)
             if (prints[i] ^ prints[j]).bit_count() <= 4]
    want = components(range(len(texts)), links)
    assert got == {i: (prints[i], want[i]) for i in range(len(texts))}
    assert len(set(want.values())) < len(texts) - 20


@pytest.mark.parametrize("distance", [0, 2, 4])
@pytest.mark.parametrize("prefix_bits", [4, 9])
def test_variants_connect_all_near_fingerprints(distance, prefix_bits):
    rng = np.random.default_rng(distance)
    prints = rng.integers(0, 1 << 63, 40, np.uint64)
    for _ in range(4):  # chains of small steps away from earlier ones
        steps = [sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 6), False))
                 for _ in range(40)]
        prints = np.concatenate([prints, prints[-40:] ^ np.array(steps, np.uint64)])
    prints = np.unique(prints)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= distance
    want = components(range(len(prints)), np.argwhere(near).tolist())
    masks = np.concatenate(simhash.flips(prefix_bits, distance // 2))
    found = []
    for prefix in range(1 << prefix_bits):
        to = ((prints >> np.uint64(64 - prefix_bits))[:, None] ^ masks) == prefix
        if to.any():
            pairs = simhash.meet(prints[to.any(axis=1)], prefix, prefix_bits, distance)
            found += np.searchsorted(prints, pairs).T.tolist()
    assert components(range(len(prints)), found) == want


def test_close_fingerprints_are_dealt_over_many_tasks(spark, monkeypatch):
    rng = np.random.default_rng(3)
    flipped = 1 << rng.integers(0, 40, (1500, 6)).astype(np.uint64)  # all share 24 leading bits
    prints = np.unique(np.bitwise_xor.reduce(flipped, axis=1) ^ np.uint64(0x9E3779B97F4A7C15))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    want = components(range(len(prints)), np.argwhere(near).tolist())
    average, meet = 1 << 14, simhash.meet

    def limited(prints, prefix, prefix_bits, max_distance):
        width = 64 - prefix_bits
        away = np.bitwise_count((prints >> np.uint64(width)) ^ np.uint64(prefix)).tolist()
        assert sum(len(m) for a in away for m in simhash.flips(width, 2 - a)) <= 2 * average
        return meet(prints, prefix, prefix_bits, max_distance)

    monkeypatch.setattr(simhash, "VARIANTS_PER_PREFIX", average)
    monkeypatch.setattr(simhash, "meet", limited)
    table = spark.createDataFrame([(x,) for x in prints.view(np.int64).tolist()], "fingerprint long")
    links = np.array(simhash.fingerprint_links(table, 4).collect(), np.int64).view(np.uint64)
    assert components(range(len(prints)), np.searchsorted(prints, links).tolist()) == want


def test_odd_rows(spark):
    assert simhash.near_duplicates(documents(spark, [])).collect() == []
    docs = spark.createDataFrame(
        [(None, "a b", None, None, 1), (3, "a b", None, None, 1), (3, "a b", None, None, 1),
         (7, "a b", None, None, 1), (None, "lone text", None, None, 1)], SCHEMA)
    docs = docs.selectExpr("*", "1 AS fingerprint", "2 AS component_id", "3 AS node")
    got = simhash.near_duplicates(docs).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == [(3, 3), (3, 3), (7, 3), (None, 3), (None, None)]
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [3, 3, None, None]
    with pytest.raises(ValueError):
        simhash.near_duplicates(docs, max_distance=3)


def test_a_clean_text_stays_when_its_id_is_repeated(spark):
    docs = spark.createDataFrame(
        [(1, "one two three four", None, None, 1), (5, "One two  three four", None, None, 1),
         (5, "a text of its own", None, None, 1)], SCHEMA)
    kept = simhash.one_of_each_group(docs).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept)) == [(1, "one two three four"), (5, "a text of its own")]
