"""Fingerprints against their definition, and the search against all pairs."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from brandcast.llm.fingerprints import (
    block_masks, fingerprint, fingerprint_of, likeness, near_counts, to_hex, within_radius)
from rows import documents

SIGNED = lambda x: x - (1 << 64) if x >> 63 else x


def plain(text: str) -> int:
    words = text.lower().split()
    terms = Counter(" ".join(words[i:i + 2]) for i in range(max(1, len(words) - 1))) if words else {}
    out = 0
    for bit in range(128):
        vote = sum((1 + math.log(n)) * (1 if xxhash.xxh3_128_intdigest(t) >> bit & 1 else -1) for t, n in terms.items())
        out |= (vote > 0) << bit
    return out


def test_fingerprints_follow_the_votes():
    texts = ["", " \n", "word", "Two words", "a b c a b a b", "é è ê é è " * 50, " ".join(map(str, range(300)))]
    assert [int.from_bytes(fingerprint(t)) for t in texts] == list(map(plain, texts))


def test_likeness_of_edited_and_unrelated_texts(spark):
    rng = random.Random(5)
    text = lambda: " ".join(f"w{rng.randrange(3_000)}" for _ in range(400))
    first, second = text(), text()
    edited = first[:len(first) * 2 // 3] + second[:len(second) // 3]
    docs = documents(spark, [first]).select("text", F.lit(edited).alias("edited"), F.lit(second).alias("other"),
                                            F.lit(None).cast("string").alias("nothing"))
    prints = docs.select(*[fingerprint_of(docs, c).alias(c) for c in docs.columns])
    got = prints.select(*[likeness(F.col("text"), F.col(c)).alias(c) for c in docs.columns],
                        to_hex(F.col("nothing")).alias("hex"), to_hex(F.col("text")).alias("own")).first()
    assert got.text == 1.0 and got.edited > 0.5 and got.other < 0.35
    assert got.hex == "0" * 32 and got.own == fingerprint(first).hex()


def prints_table(spark, values, name):
    rows = [((SIGNED(v >> 64), SIGNED(v & (1 << 64) - 1)),) for v in values]
    return spark.createDataFrame(rows, f"{name} struct<high:long,low:long>")


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_search_finds_all_within_the_radius(spark, radius):
    rng = random.Random(radius)
    values = {0, (1 << 128) - 1}
    for _ in range(25):
        start = rng.getrandbits(128)
        for _ in range(12):
            values.add(start ^ sum(1 << b for b in rng.sample(range(128), rng.randrange(5))))
    values = sorted(values)
    number = lambda p: (p.high % (1 << 64)) << 64 | p.low % (1 << 64)
    queries = values[::3]
    got = [(number(r.query), number(r.found)) for r in within_radius(
        prints_table(spark, queries, "q"), prints_table(spark, values, "x"), radius).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a in queries for b in values if (a ^ b).bit_count() <= radius}
    marked = prints_table(spark, [*values, *values], "fingerprint")
    counts = {number(r.fingerprint): r.n_near for r in near_counts(marked, F.lit(True), radius).collect()}
    assert counts == {a: 2 * sum((a ^ b).bit_count() <= radius for b in values) for a in values}


def test_longer_keys_for_more_fingerprints():
    assert len(list(block_masks(6, 1_000))) == 7
    assert len(list(block_masks(6, 10**8))) == 28
    with pytest.raises(ValueError):
        next(block_masks(64, 10))
