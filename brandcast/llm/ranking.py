"""Exact ranks over a whole table, by parallel sorting with regular sampling.

Every task sorts its rows. Keys at regular distances in these sorted runs give
splitters that cut the whole order into segments of near equal size. Rows are
exchanged once, each segment is merged where it arrives, and the counts of the
segments before it turn places in a segment into ranks.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandcast.llm.common import ready_for_python
from brandcast.session import written_once

#: Keys that the driver sorts to find the splitters, at most.
SAMPLES = 1 << 16
#: Rows of one segment, about; larger tables get more segments.
ROWS_PER_SEGMENT = 1 << 20
SMALLEST = -(1 << 63)


def _every(gap: int):
    """Each ``gap``-th row of a task's rows."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = gap - 1
        for batch in batches:
            picked = range(at, batch.num_rows, gap)
            yield batch.take(pa.array(picked, pa.int64()))
            at += len(picked) * gap - batch.num_rows

    return pick


def splitters(keys: DataFrame, rows: int, segments: int) -> list[tuple]:
    """Keys that cut ``keys``, sorted runs of ``rows`` rows in all, into at most
    ``segments`` parts of near equal size."""
    gap = max(1, math.ceil(rows / SAMPLES))
    found = sorted(map(tuple, keys.mapInArrow(_every(gap), keys.schema).collect()))
    return sorted({found[len(found) * i // segments] for i in range(1, segments)}) if found else []


def add_ranks(df: DataFrame, order: list[str], name: str = "rank") -> DataFrame:
    """Add ``name``: 1, 2, 3, ... over all rows by rising ``order``.

    ``order`` names whole-number columns; NULLs come first. Rows that are equal
    in all of them are ranked one after the other, in any order, and may be cut
    into several segments.
    """
    spark = df.sparkSession
    ready_for_python(spark)
    keys = [f"_key{i}" for i in range(len(order) + 1)]
    runs = written_once(df.withColumns(
        {k: F.coalesce(F.col(c).cast("long"), F.lit(SMALLEST)) for k, c in zip(keys, order)}
        | {keys[-1]: F.monotonically_increasing_id()}).sortWithinPartitions(*keys), "sorted-runs")
    rows = runs.count()
    segments = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), rows // ROWS_PER_SEGMENT)
    cuts = splitters(runs.select(*keys), rows, min(segments, SAMPLES))

    @F.pandas_udf("int")
    def segment(*columns: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(cuts, key) for key in zip(*columns)], dtype="int32")

    dealt = runs.withColumn("_segment", segment(*keys))
    before = Window.orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("_segment").count().select(
        "_segment", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("_segment").orderBy(*keys))
    # There are at most SAMPLES segments, so their starts always fit in memory.
    return (dealt.withColumn("_own", own).join(F.broadcast(starts), "_segment")
            .select(*df.columns, (F.col("_before") + F.col("_own")).cast("long").alias(name)))
