"""Document fingerprints by SimHash, and a search for those close to each other.

Every pair of neighbouring words is hashed to 128 signed bits, and its weight
votes on each of them. Texts that share most of their word pairs agree in most
bits of the result.

The search cuts fingerprints into blocks. Two that differ in at most ``radius``
bits differ in at most as many blocks and agree in all others. For each choice
of blocks that may differ there is one table keyed by the other blocks, and
only fingerprints with the same key are compared.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandcast.llm.common import ready_for_python, whole_text

BITS = 128
TERMS_AT_ONCE = 1 << 16
#: Unrelated fingerprints that share a key of the search, at most, on average.
SHARE_A_KEY = 4


def fingerprint(text: str) -> bytes:
    """The 16 bytes of a text's fingerprint. A pair of words that occurs n times
    weighs 1 + ln(n). A single word is its own term; without words, all bits
    are 0."""
    words = text.lower().split()
    terms = Counter(zip(words, words[1:]) if len(words) > 1 else [tuple(words)] if words else [])
    votes, listed = np.zeros(BITS), list(terms.items())
    for at in range(0, len(listed), TERMS_AT_ONCE):
        part = listed[at:at + TERMS_AT_ONCE]
        hashes = b"".join([xxhash.xxh3_128_digest(" ".join(term)) for term, _ in part])
        signs = 2 * np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, BITS // 8), axis=1).astype(np.float32) - 1
        votes += np.array([1 + math.log(n) for _, n in part], np.float32) @ signs
    return np.packbits(votes > 0).tobytes()


def fingerprint_of(docs: DataFrame, text: str = "text") -> Column:
    """The fingerprint of a text column of ``docs`` as a struct of two longs. A
    NULL text counts as empty; equal texts have equal fingerprints."""
    ready_for_python(docs.sparkSession)

    @F.pandas_udf("high long, low long")
    def of(texts: pd.Series) -> pd.DataFrame:
        halves = np.frombuffer(b"".join(map(fingerprint, texts)), ">i8").astype(np.int64)
        return pd.DataFrame(halves.reshape(-1, 2), columns=["high", "low"])

    return of(whole_text(text))


def to_hex(print_: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(print_[half]), 16, "0") for half in ("high", "low")]))


def distance(a: Column, b: Column) -> Column:
    """In how many bits two fingerprints differ."""
    return F.bit_count(a["high"].bitwiseXOR(b["high"])) + F.bit_count(a["low"].bitwiseXOR(b["low"]))


def likeness(a: Column, b: Column) -> Column:
    """The cosine between the weighted terms of two texts, as estimated from
    their fingerprints: 1 for equal ones, about 0 for unrelated texts."""
    return F.greatest(F.lit(0.0), F.cos(distance(a, b) * (math.pi / BITS)))


def block_masks(radius: int, fingerprints: int) -> Iterator[tuple[int, int]]:
    """The two halves of each table's mask, which covers the blocks that agree.

    There are as few blocks as give keys long enough for that many fingerprints.
    """
    if not 0 <= radius < BITS // 2:
        raise ValueError(f"radius must be from 0 to {BITS // 2 - 1}")
    needed = min(math.log2(max(1, fingerprints) / SHARE_A_KEY), BITS / 2)
    blocks = next(n for n in range(radius + 1, BITS + 1) if BITS * (n - radius) / n >= needed)
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    every = (1 << BITS) - 1
    for differ in combinations(range(blocks), radius):
        mask = every
        for block in differ:
            mask &= ~((1 << cuts[block + 1]) - (1 << cuts[block]))
        yield tuple(half - (1 << 64) if half >> 63 else half for half in (mask >> 64, mask & (1 << 64) - 1))


def within_radius(queries: DataFrame, index: DataFrame, radius: int) -> DataFrame:
    """(query, found): for each fingerprint of ``queries`` all fingerprints of
    ``index`` that differ from it in at most ``radius`` bits, itself included.

    Both tables have one column of different fingerprints. Each pair is
    returned once, by the first table in which it agrees.
    """
    masks = list(block_masks(radius, index.count()))

    def keyed(prints: DataFrame, name: str) -> DataFrame:
        own = prints.toDF(name)
        tables = F.array(*[F.struct(F.lit(i).alias("table"), F.col(name)["high"].bitwiseAND(high).alias("high_key"),
                                    F.col(name)["low"].bitwiseAND(low).alias("low_key"))
                           for i, (high, low) in enumerate(masks)])
        return own.select(name, F.inline(tables))

    query, found = F.col("query"), F.col("found")
    first = F.coalesce(*[F.when(
        (query["high"].bitwiseXOR(found["high"]).bitwiseAND(high) == 0)
        & (query["low"].bitwiseXOR(found["low"]).bitwiseAND(low) == 0), i) for i, (high, low) in enumerate(masks)])
    return (keyed(queries, "query").join(keyed(index, "found"), ["table", "high_key", "low_key"])
            .where(distance(query, found) <= radius).where(first == F.col("table")).select("query", "found"))


def near_counts(marked: DataFrame, queries: Column, radius: int) -> DataFrame:
    """(fingerprint, n_near): for every fingerprint of a row that ``queries``
    selects, how many rows of ``marked`` lie within ``radius``, itself included."""
    index = marked.groupBy("fingerprint").count()
    asked = marked.where(queries).select("fingerprint").distinct()
    return (within_radius(asked, index.select("fingerprint"), radius)
            .join(index.withColumnRenamed("fingerprint", "found"), "found")
            .groupBy(F.col("query").alias("fingerprint")).agg(F.sum("count").alias("n_near")))
