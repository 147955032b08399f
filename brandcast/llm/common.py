"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brandcast.session import ship_package


def keeping_columns(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows that ``step`` returns for doc_id and text, with all columns of ``docs``.

    The others travel in one column of their own, so that their names cannot
    clash with those that ``step`` adds.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    if not others:
        return step(docs).select(docs.columns)
    quoted = lambda name: f"`{name.replace('`', '``')}`"
    held = docs.select("doc_id", "text", F.struct(*map(quoted, others)).alias("_others"))
    return step(held).select(*[F.col("_others")[c].alias(c) if c in others else F.col(c) for c in docs.columns])


#: Rows that are sent to Python at once: with long texts, more would need too much memory.
ROWS_TO_PYTHON = 1_000


def ready_for_python(spark: SparkSession) -> None:
    """Ship the package to the executors, and send them texts in small batches."""
    ship_package(spark)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= ROWS_TO_PYTHON:
        spark.conf.set(setting, str(ROWS_TO_PYTHON))


def whole_text(column: str = "text") -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def number_rows(df: DataFrame, groups: list[str], order: list[str], name: str,
                lanes: int = 64) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps within each group.

    Each group is dealt over ``lanes`` by a hash of the ``order`` columns, rows
    are numbered per lane and the lanes' counts are put before them, so that a
    group holding most rows still spreads over many tasks. ``df`` is read
    twice and must give the same rows each time. Rows equal in ``order`` are
    numbered in any order.
    """
    lane = F.pmod(F.xxhash64(*order), F.lit(lanes)).cast("int")
    dealt = df.withColumn("_lane", lane)
    before = Window.partitionBy(*groups).orderBy("_lane").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*groups, "_lane").count().select(
        *groups, "_lane", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    own = Window.partitionBy(*groups, "_lane").orderBy(*order)
    return (dealt.withColumn("_own", F.row_number().over(own))
            .join(starts, [*groups, "_lane"])
            .withColumn(name, (F.col("_start") + F.col("_own") - 1).cast("long"))
            .drop("_lane", "_start", "_own"))
