"""Shards of equal bytes by histogram sort.

Groups of equal texts that are larger than the tolerance, but fit into a shard,
are placed first, each as a whole. All other rows fill the shards up to the same
size. They are ordered by a hash of their text, then by a hash of their id, so
equal texts lie together. The boundaries between shards are found first: every pass
counts the exact bytes between evenly spaced candidate keys over all
partitions, and the next pass looks only between the two candidates around
each boundary. Once all boundaries are within tolerance, the rows are
exchanged once.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from brandcast.llm.common import number_rows, whole_text
from brandcast.session import written_once

#: Candidate keys between two known keys are at most 2**PROBE_BITS in a pass.
PROBE_BITS = 8
#: Bytes that a boundary may be off, as a share of a shard.
TOLERANCE = 0.001
#: What a row takes beside its text.
ROW_BYTES = 16
ROWS_PER_LANE = 2_000_000
LAST_KEY = (1 << 63) - 1


@dataclass(frozen=True)
class Range:
    """Keys ``low`` to ``high`` of the text's hash or, if ``group`` is a hash,
    of the ids of that one."""

    low: int = 0
    high: int = LAST_KEY
    group: int | None = None

    @property
    def shift(self) -> int:
        """Candidate keys are 2**shift apart."""
        return max(0, (self.high - self.low).bit_length() - PROBE_BITS)

    @property
    def key(self) -> Column:
        return F.col("_group" if self.group is None else "_id")

    def holds(self) -> Column:
        inside = self.key.between(self.low, self.high)
        return inside if self.group is None else inside & (F.col("_group") == self.group)


@dataclass(frozen=True)
class Boundary:
    """A key that begins a shard; ``group`` as in Range."""

    key: int
    group: int | None = None

    def reached(self) -> Column:
        """Whether a row lies at or behind the boundary."""
        if self.group is None:
            return F.col("_group") >= self.key
        return (F.col("_group") > self.group) | (
            (F.col("_group") == self.group) & (F.col("_id") >= self.key))


def count_bytes(keys: DataFrame, ranges: list[Range]) -> dict[int, list[Row]]:
    """For each range, the rows' bytes between its candidate keys, in order."""
    place = F.lit(None).cast("struct<range:int,probe:bigint,key:bigint>")
    for i, r in enumerate(ranges):
        place = F.when(r.holds(), F.struct(
            F.lit(i).alias("range"), F.shiftright(r.key - r.low, r.shift).alias("probe"),
            r.key.alias("key"))).otherwise(place)
    counted = (keys.select(place.alias("at"), "size").where("at IS NOT NULL")
               .groupBy("at.range", "at.probe")
               .agg(F.sum("size").alias("bytes"), F.min("at.key").alias("low"), F.max("at.key").alias("high")))
    found: dict[int, list[Row]] = {i: [] for i in range(len(ranges))}
    for row in counted.collect():  # at most 2**PROBE_BITS rows for each boundary
        found[row["range"]].append(row)
    return {i: sorted(rows, key=lambda r: r["probe"]) for i, rows in found.items()}


def narrow(target: float, below: int, here: Range, counts: list[Row],
           tolerance: float) -> tuple[int, Range] | Boundary:
    """The boundary nearest to ``target`` bytes, or the range to look at next
    and the bytes below it."""
    for row in counts:
        if below + row["bytes"] >= target:
            break
        below += row["bytes"]
    one_key = row["low"] == row["high"]
    before, after = target - below, below + row["bytes"] - target
    if min(before, after) <= tolerance or one_key and here.group is not None:
        return Boundary(row["low"] if before <= after else row["high"] + 1, here.group)
    if one_key:
        return below, Range(group=row["low"])
    return below, Range(row["low"], row["high"], here.group)


def find_boundaries(keys: DataFrame, targets: list[float], tolerance: float) -> list[Boundary]:
    """For each target, the boundary with so many bytes before it.

    ``keys`` has _group, _id (both from 0 up) and size. A boundary is exact to
    ``tolerance`` bytes, or to one row where that is larger.
    """
    if keys.isEmpty():
        return [Boundary(LAST_KEY)] * len(targets)
    open_ones = {i: (0, Range()) for i in range(len(targets))}
    found: dict[int, Boundary] = {}
    while open_ones:
        ranges = list(dict.fromkeys(r for _, r in open_ones.values()))
        counts = count_bytes(keys, ranges)
        for i, (below, here) in list(open_ones.items()):
            step = narrow(targets[i], below, here, counts[ranges.index(here)], tolerance)
            if isinstance(step, Boundary):
                found[i] = step
                del open_ones[i]
            else:
                open_ones[i] = step
    return [found[i] for i in range(len(targets))]


def place_groups(sizes: dict[int, int], total: int, shards: int) -> tuple[dict[int, int], list[float]]:
    """A shard for each group, the largest ones first, each where there is most
    room; and the bytes that fill each shard up to the same level."""
    loads, placed = [(0, i) for i in range(shards)], {}
    for group, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, i = heapq.heappop(loads)
        placed[group] = i
        heapq.heappush(loads, (load + size, i))
    left, used = total - sum(sizes.values()), sorted(load for load, _ in loads)
    # The level that the rest reaches when it is poured over the emptiest shards.
    level = next((left + sum(used[:n])) / n for n in range(1, shards + 1)
                 if n == shards or (left + sum(used[:n])) / n <= used[n])
    room = {i: max(0.0, level - load) for load, i in loads}
    return placed, [room[i] for i in range(shards)]


def shard(docs: DataFrame, shards: int = 40, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with size, shard (from 0) and slot (from 0 without gaps in a shard).

    ``size`` is the text's UTF-8 bytes, none for NULL, and 16. The shards' sizes
    differ by less than the largest row and the tolerance, unless groups of
    equal texts fill so much that they cannot be evened out. Equal texts get the
    same shard; only those that are larger than a shard are cut. Rows that repeat both
    id and text stay together. NULL ids are keys like any other. With fewer
    rows than shards, some shards are empty. Columns of ``docs`` with the name
    of a result are replaced.
    """
    keyed = docs.drop("size", "shard", "slot", "_group", "_id", "_home").withColumns({
        "size": (F.coalesce(F.octet_length(F.col(text)), F.lit(0)) + ROW_BYTES).cast("long"),
        "_group": F.shiftrightunsigned(F.xxhash64(whole_text(text)), 1),
        "_id": F.shiftrightunsigned(F.xxhash64(doc_id), 1)})
    keys = written_once(keyed.select("_group", "_id", "size"), "keys")
    total, rows = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    share, tolerance = total / shards, TOLERANCE * total / shards
    groups = keys.groupBy("_group").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    # Each of these takes more than the tolerance, so there are at most shards / TOLERANCE of them.
    whole = {r["_group"]: r["bytes"] for r in
             groups.where((F.col("rows") > 1) & (F.col("bytes") > tolerance) & (F.col("bytes") <= share)).collect()}
    homes, room = place_groups(whole, total, shards)
    home = F.broadcast(docs.sparkSession.createDataFrame(list(homes.items()), "_group long, _home int"))
    rest = keys.join(home, "_group", "left_anti")
    boundaries = find_boundaries(rest, list(accumulate(room))[:-1], tolerance)
    reached = sum([b.reached().cast("int") for b in boundaries], F.lit(0))
    placed = keyed.join(home, "_group", "left").withColumn("shard", F.coalesce("_home", reached)).drop("_home")
    lanes = 8 + rows // shards // ROWS_PER_LANE
    numbered = number_rows(placed, ["shard"], ["_group", "_id"], "slot", lanes)
    return numbered.select(*keyed.drop("_group", "_id").columns, "shard", "slot")
