"""SimHash near-duplicates by meet-in-the-middle ball hashing.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles. Two fingerprints within ``max_distance`` bits of each other always
share a variant that lies within half that distance of both. So every
fingerprint emits all its variants within half the distance, and only
fingerprints that meet on a variant are compared.

Variants are shuffled by their leading bits: a fingerprint is sent once to
every prefix that one of its variants has, and the receiving task writes out
the variants of that prefix. This moves tens of rows for each fingerprint
instead of thousands. Near copies of one text have many fingerprints that lie
close together and share their leading bits. So the variants are counted first,
and a prefix with too many of them for one task is split by its next bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandcast.llm.common import keeping_columns, ready_for_python, whole_text
from brandcast.operators.graph import connected_components
from brandcast.session import written_once

SEED = 42
HASHES_AT_ONCE = 1 << 16
#: Variants that one task writes out for one prefix, on average.
VARIANTS_PER_PREFIX = 1 << 21
#: Bits by which a prefix grows when it has more than twice the average.
SPLIT_BITS = 4
#: At this length, a prefix has too few variants to need a split.
LONGEST_PREFIX = 63


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of UTF-8 ``text``: ASCII letters in lower case, words parted by
    ASCII white space, XXH64 of every shingle, repeats included. A text with
    fewer words than a shingle is one shingle; a text without words gives 0."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(end + 1 for end in ends[:-1])]
    ends = ends[shingle_words - 1:] or ends[-1:]
    ones, total = np.zeros(64, np.int64), len(ends)
    digest = xxhash.xxh64_intdigest
    for at in range(0, total, HASHES_AT_ONCE):
        part = ends[at:at + HASHES_AT_ONCE]
        hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts[at:], part)),
                             np.uint64, len(part))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, shingle_words: int, text: str = "text",
                     name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint as a long that holds its 64 bits."""
    ready_for_python(docs.sparkSession)

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        prints = np.fromiter((fingerprint(x, shingle_words) for x in texts), np.uint64, len(texts))
        return pd.Series(prints.view(np.int64))

    return docs.withColumn(name, of(whole_text(text).cast("binary")))


def flips(width: int, most: int) -> list[np.ndarray]:
    """Masks over the ``width`` lowest bits: item k flips exactly k of them."""
    return [np.array([sum(1 << b for b in bits) for bits in combinations(range(width), k)],
                     np.uint64) for k in range(most + 1)]


#: Lengths of prefixes in rising order; with each, the prefixes that the next one splits.
Levels = list[tuple[int, np.ndarray]]
NONE = np.zeros(0, np.uint64)


def reach(prints: np.ndarray, levels: Levels, half: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each level, its length and the unsplit prefixes that variants of
    ``prints`` have: the fingerprint's place in ``prints``, the prefix, and the
    number of bits in which the two differ."""
    at, prefix, away = np.arange(len(prints)), np.zeros(len(prints), np.uint64), np.zeros(len(prints), np.int64)
    above = 0
    for length, full in levels:
        bits = length - above
        own = prints >> np.uint64(64 - length) & np.uint64((1 << bits) - 1)
        found = []
        for k, masks in enumerate(flips(bits, half)):
            near = np.flatnonzero(away + k <= half)
            to = (prefix[near] << np.uint64(bits) | own[at[near]])[:, None] ^ masks[None, :]
            found.append((np.repeat(at[near], len(masks)), to.ravel(), np.repeat(away[near] + k, len(masks))))
        at, prefix, away = map(np.concatenate, zip(*found))
        split = np.isin(prefix, full)
        yield length, at[~split], prefix[~split], away[~split]
        at, prefix, away, above = at[split], prefix[split], away[split], length


def full_prefixes(distinct: DataFrame, levels: Levels, half: int, most: int) -> np.ndarray:
    """The prefixes of the last level that have more than ``most`` variants."""
    length = levels[-1][0]
    ways = np.array([sum(math.comb(64 - length, k) for k in range(half - away + 1))
                     for away in range(half + 1)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, rows = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            *_, (_, at, prefix, away) = reach(own.view(np.uint64) << np.uint64(64 - length), levels, half)
            to, place = np.unique(prefix, return_inverse=True)
            variants = np.zeros(len(to), np.int64)
            np.add.at(variants, place, rows[at] * ways[away])
            yield pa.RecordBatch.from_arrays([pa.array(to.view(np.int64)), pa.array(variants)],
                                             ["prefix", "variants"])

    own = F.shiftrightunsigned(F.col(distinct.columns[0]), 64 - length)
    found = (distinct.groupBy(own.alias("own")).count()
             .mapInArrow(count, "prefix long, variants long")
             .groupBy("prefix").agg(F.sum("variants").alias("variants"))
             .where(F.col("variants") > most).select("prefix").collect())
    return np.array([row["prefix"] for row in found], np.uint64)


def split_prefixes(distinct: DataFrame, prefix_bits: int, half: int, most: int) -> Levels:
    """Levels from ``prefix_bits`` on whose unsplit prefixes have at most
    ``most`` variants each."""
    levels, length = [], prefix_bits
    while length < LONGEST_PREFIX:
        full = full_prefixes(distinct, [*levels, (length, NONE)], half, most)
        levels.append((length, full))
        if not len(full):
            return levels
        length = min(length + SPLIT_BITS, LONGEST_PREFIX)
    return [*levels, (length, NONE)]


def _send(levels: Levels, half: int):
    """Each fingerprint to all prefixes of its variants, packed by prefix."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for length, at, to, _ in reach(prints, levels, half):
                if not len(to):
                    continue
                by = np.argsort(to, kind="stable")
                cuts = np.flatnonzero(np.diff(to[by])) + 1
                firsts = to[by][np.concatenate([[0], cuts])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(firsts), length, np.int32)), pa.array(firsts.view(np.int64)),
                    pa.array([x.tobytes() for x in np.split(prints[at[by]], cuts)], pa.binary())],
                    ["length", "prefix", "prints"])

    return send


def forest(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For nodes 0 to count - 1, the smallest node reachable over links a-b."""
    root = np.arange(count)
    while True:
        ra, rb = root[a], root[b]
        if np.array_equal(ra, rb):
            return root
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(root, up := root[root]):
            root = up


def meet(prints: np.ndarray, prefix: int, prefix_bits: int, max_distance: int) -> np.ndarray:
    """Links between ``prints`` that share a variant under ``prefix``: for each
    linked fingerprint, itself and one it is connected with.

    All that meet on a variant lie within half the distance of it, so linking
    each of them to the first one loses nothing and stays linear.
    """
    half, width = max_distance // 2, 64 - prefix_bits
    away = np.bitwise_count((prints >> np.uint64(width)) ^ np.uint64(prefix))
    tail = prints & np.uint64((1 << width) - 1)
    masks = flips(width, half)
    variants, owners = [], []
    for spent in range(half + 1):
        own = np.flatnonzero(away == spent)
        for mask in masks[:half - spent + 1]:
            variants.append((tail[own][:, None] ^ mask[None, :]).ravel())
            owners.append(np.repeat(own.astype(np.int32), len(mask)))
    variant, owner = np.concatenate(variants), np.concatenate(owners)
    order = np.argsort(variant)
    variant, owner = variant[order], owner[order]
    same = np.flatnonzero(variant[1:] == variant[:-1]) + 1
    new = np.ones(len(same), bool)
    new[1:] = same[1:] != same[:-1] + 1
    first = owner[(same - 1)[new]][np.cumsum(new) - 1]
    other = owner[same]
    near = np.bitwise_count(prints[first] ^ prints[other]) <= max_distance
    root = forest(first[near], other[near], len(prints))
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return np.stack([prints[linked], prints[root[linked]]])


def fingerprint_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """(left, right) links that connect all fingerprints within ``max_distance``
    bits, directly or over others. ``distinct`` has one long column."""
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be even: variants lie within half of it")
    half = max_distance // 2
    variants = distinct.count() * sum(math.comb(64, k) for k in range(half + 1))
    prefix_bits = max(4, math.ceil(math.log2(max(1, variants / VARIANTS_PER_PREFIX))))

    levels = split_prefixes(distinct, prefix_bits, half, 2 * VARIANTS_PER_PREFIX)

    def receive(table: pa.Table) -> pa.Table:
        prints = np.unique(np.concatenate(
            [np.frombuffer(x, np.uint64) for x in table.column("prints").to_pylist()]))
        left, right = meet(prints, table.column("prefix")[0].as_py(),
                           table.column("length")[0].as_py(), max_distance)
        return pa.table({"left": left.view(np.int64), "right": right.view(np.int64)})

    return (distinct.mapInArrow(_send(levels, half), "length int, prefix long, prints binary")
            .groupBy("length", "prefix").applyInArrow(receive, "left long, right long"))


def with_component(marked: DataFrame, max_distance: int) -> DataFrame:
    """Add component_id, as in near_duplicates, to rows with doc_id and fingerprint."""
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    links = fingerprint_links(distinct.select("fingerprint"), max_distance)
    roots = connected_components(links)
    classes = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    lowest = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(classes.join(lowest, "root").select("fingerprint", "component_id"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: doc_id, fingerprint (long), component_id.

    ``component_id`` is the smallest doc_id reachable over links between
    fingerprints that differ in at most ``max_distance`` bits. Documents with
    equal fingerprints are linked; so are all without words, whose fingerprint
    is 0. A NULL text counts as empty. Rows with a NULL or repeated doc_id keep
    their row; a component of NULL ids only has a NULL component_id. Other
    columns are ignored; an empty table gives an empty result.
    """
    marked = written_once(with_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                                     shingle_words).select("doc_id", "fingerprint"), "fingerprints")
    return with_component(marked, max_distance).select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` without the near duplicates of a document with a smaller doc_id.

    Rows with a NULL doc_id stay, since nothing tells them apart. Of different
    texts with the same doc_id, only those that are near duplicates go. A NULL
    text counts as empty. All columns of ``docs`` are kept, whatever their names.
    """
    digest = F.sha2(whole_text().cast("binary"), 256)
    marked = written_once(with_fingerprint(docs.select("doc_id", "text", digest.alias("_digest")), shingle_words)
                    .drop("text"), "fingerprints")
    dropped = (with_component(marked, max_distance).where("doc_id <> component_id")
               .select("doc_id", "_digest").distinct())
    return keeping_columns(docs, lambda rows: rows.withColumn("_digest", digest).join(
        dropped, ["doc_id", "_digest"], "left_anti"))
