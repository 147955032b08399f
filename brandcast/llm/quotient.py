"""Exact deduplication with counting quotient filters.

Every task builds a filter of the 64-bit fingerprints of its texts. A filter
holds each distinct fingerprint once: the quotient, its leading bits, says
where the remainder is stored, and remainders are sorted within a quotient.
So filters merge without loss by one pass over their sorted remainders. A
fingerprint that the merged filter counts more than once sends its documents
to a comparison of whole texts; all other documents are known to be unique and
their texts are never moved.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandcast.llm.common import keeping_columns, ready_for_python, whole_text
from brandcast.session import written_once

#: Fingerprints of one slice of the merged filter, on average.
PER_SLICE = 1 << 21
#: Least and most leading bits that decide which texts are compared: bitmaps of 4 to 128 MB.
ROUTE_BITS = 25, 30


@dataclass
class CountingQuotientFilter:
    """Distinct fingerprints and their counts, stored by quotient.

    ``occupied`` has a bit for each of the 2**quotient_bits quotients; ``ends``
    marks the last remainder of each run. A run is the sorted remainders of
    one quotient. ``counts`` holds the counts of the remainders that ``many``
    marks; all others count once.
    """

    quotient_bits: int
    occupied: np.ndarray
    ends: np.ndarray
    remainders: np.ndarray
    many: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, prints: np.ndarray, counts: np.ndarray | None = None) -> CountingQuotientFilter:
        """A filter of unsigned 64-bit ``prints``, each counted ``counts`` times."""
        counts = np.ones(len(prints), np.int64) if counts is None else counts
        order = np.argsort(prints, kind="stable")
        prints, counts = prints[order], counts[order]
        first = np.flatnonzero(np.concatenate([[True], prints[1:] != prints[:-1]])[:len(prints)])
        totals = np.add.reduceat(counts, first) if len(first) else counts
        prints = prints[first]
        bits = max(1, int(len(prints)).bit_length())
        quotients = (prints >> np.uint64(64 - bits)).astype(np.int64)
        occupied = np.zeros(1 << bits, bool)
        occupied[quotients] = True
        ends = np.concatenate([quotients[1:] != quotients[:-1], [True]])[:len(prints)]
        many = totals > 1
        return cls(bits, occupied, ends, prints & np.uint64((1 << (64 - bits)) - 1), many,
                   totals[many])

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """All distinct fingerprints in order, and their counts."""
        run = np.cumsum(np.concatenate([[0], self.ends[:-1]]))[:len(self.ends)].astype(np.int64)
        quotients = np.flatnonzero(self.occupied).astype(np.uint64)
        prints = (quotients[run] << np.uint64(64 - self.quotient_bits)) | self.remainders
        counts = np.ones(len(prints), np.int64)
        counts[self.many] = self.counts
        return prints, counts

    def merge(self, other: CountingQuotientFilter) -> CountingQuotientFilter:
        """The filter of all that both have seen."""
        mine, theirs = self.items(), other.items()
        return type(self).of(*(np.concatenate(pair) for pair in zip(mine, theirs)))

    def to_bytes(self) -> bytes:
        head = np.array([self.quotient_bits, len(self.remainders)], np.int64)
        return b"".join([head.tobytes(), np.packbits(self.occupied).tobytes(),
                         np.packbits(self.ends).tobytes(), np.packbits(self.many).tobytes(),
                         self.remainders.tobytes(), self.counts.tobytes()])

    @classmethod
    def from_bytes(cls, data: bytes) -> CountingQuotientFilter:
        bits, size = map(int, np.frombuffer(data, np.int64, 2))
        at, flags = 16, []
        for length in (1 << bits, size, size):
            part = np.frombuffer(data, np.uint8, (length + 7) // 8, at)
            flags.append(np.unpackbits(part, count=length).astype(bool))
            at += len(part)
        remainders = np.frombuffer(data[at:at + 8 * size], np.uint64)
        return cls(bits, flags[0], flags[1], remainders, flags[2],
                   np.frombuffer(data[at + 8 * size:], np.int64))


def merged_filters(filters: list[bytes]) -> CountingQuotientFilter:
    """One filter of many, merged in pairs so that each is read few times."""
    todo = [CountingQuotientFilter.from_bytes(x) for x in filters]
    while len(todo) > 1:
        todo = [a.merge(b) for a, b in zip(todo[::2], todo[1::2])] + todo[len(todo) & ~1:]
    return todo[0]


def _build(slice_bits: int):
    """A filter of each partition, cut into slices by the leading bits."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Only filters of similar size are merged, so each fingerprint is copied few times.
        filters = [CountingQuotientFilter.of(np.empty(0, np.uint64))]
        for batch in batches:
            filters.append(CountingQuotientFilter.of(
                batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)))
            while len(filters) > 1 and len(filters[-1].ends) >= len(filters[-2].ends) // 2:
                filters.append(filters.pop().merge(filters.pop()))
        while len(filters) > 1:
            filters.append(filters.pop().merge(filters.pop()))
        prints, counts = filters[0].items()
        slices = (prints >> np.uint64(64 - slice_bits)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(slices)) + 1
        parts = list(zip(np.split(prints, cuts), np.split(counts, cuts))) if len(prints) else []
        yield pa.RecordBatch.from_arrays([
            pa.array(slices[np.concatenate([[0], cuts])[:len(parts)].astype(np.int64)]),
            pa.array([CountingQuotientFilter.of(*x).to_bytes() for x in parts], pa.binary()),
        ], ["slice", "filter"])

    return build


def repeated_prints(prints: DataFrame) -> DataFrame:
    """(print, copies) of all values that the one long column of ``prints``
    holds more than once."""
    slice_bits = max(4, (prints.count() // PER_SLICE).bit_length())

    def repeated(table: pa.Table) -> pa.Table:
        merged = merged_filters(table.column("filter").to_pylist())
        found, counts = merged.items()
        return pa.table({"print": found[merged.many].view(np.int64),
                         "copies": counts[merged.many]})

    return (prints.mapInArrow(_build(slice_bits), "slice long, filter binary")
            .groupBy("slice").applyInArrow(repeated, "print long, copies long"))


def _may_repeat(prints: DataFrame):
    """A column function: whether a fingerprint may be a repeated one.

    It tests a bitmap of the repeated fingerprints' leading bits, which has 16
    bits for each of them up to the largest size. A false yes only costs a
    comparison.
    """
    repeated = written_once(repeated_prints(prints).select("print"), "repeated-prints")
    least, most = ROUTE_BITS
    route_bits = min(most, max(least, (16 * repeated.count()).bit_length()))
    words = (repeated.select(F.shiftrightunsigned("print", 64 - route_bits).alias("at"))
             .groupBy(F.shiftright("at", 5).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 31 as int))")).alias("bits")))
    bitmap = np.zeros(1 << (route_bits - 5), np.uint32)
    known = words.toPandas()
    bitmap[known["word"].to_numpy(np.int64)] = known["bits"].to_numpy(np.int64)
    sent = prints.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def test(values: pd.Series) -> pd.Series:
        at = values.to_numpy().view(np.uint64) >> np.uint64(64 - route_bits)
        word = sent.value[(at >> np.uint64(5)).astype(np.int64)]
        return pd.Series((word >> (at & np.uint64(31)).astype(np.uint32)) & 1 == 1)

    return test


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with keep_id, group_size and kept.

    Rows with equal texts, NULL being the empty text, form a group of
    ``group_size`` rows; its largest doc_id is ``keep_id``, and ``kept`` is
    true for it. Rows that repeat that doc_id within the group are all marked
    as kept (``without_copies`` returns one of them). In a group whose ids are
    all NULL, ``keep_id`` is NULL and all rows are marked as kept. Columns of
    ``docs`` with the name of a result are replaced. An empty table gives an
    empty result.
    """
    ready_for_python(docs.sparkSession)
    docs = docs.drop("keep_id", "group_size", "kept", "_print", "_digest")
    keyed = docs.withColumn("_print", F.xxhash64(whole_text(text)))
    may_repeat = _may_repeat(keyed.select("_print"))
    alone = keyed.where(~may_repeat("_print")).select(
        *docs.columns, F.col(doc_id).alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"))
    # Grouping by the text itself compares whole texts; copies collapse before the shuffle.
    routed = keyed.where(may_repeat("_print"))
    groups = (routed.groupBy("_print", whole_text(text).alias("_text"))
              .agg(F.max(doc_id).alias("keep_id"), F.count("*").alias("group_size"))
              .select(F.sha2(F.col("_text").cast("binary"), 256).alias("_digest"),
                      "keep_id", "group_size"))
    marked = (routed.withColumn("_digest", F.sha2(whole_text(text).cast("binary"), 256))
              .join(groups, "_digest")
              .select(*docs.columns, "keep_id", "group_size",
                      F.col(doc_id).eqNullSafe(F.col("keep_id")).alias("kept")))
    return alone.unionByName(marked)


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text: that with the largest doc_id.

    NULL counts as the empty text. Of rows that share both, any one stays. All
    columns of ``docs`` are kept, whatever their names.
    """
    def one_each(rows: DataFrame) -> DataFrame:
        marked = mark_copies(rows).where("kept")
        first = marked.where("group_size > 1").withColumn("_whole", whole_text()).dropDuplicates(["_whole"])
        return marked.where("group_size = 1").unionByName(first.drop("_whole"))

    return keeping_columns(docs, one_each)
