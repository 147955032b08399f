"""Hourly counts of API response outcomes, computed as responses stream in.

Both response logs are read as streams and classified row by row. A
repeated log row is dropped by streaming deduplication on
(source, request_id, attempt); its state lives in the state store, so a row
repeated after a restart is still recognised. Counts per hour window, source
and status are a streaming aggregation in update mode; each micro-batch
appends the counts it changed, and the largest of a key is the latest, since
counts only grow. No watermark: a late row
is counted in its own window, never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandcast.functions.clock import utc_hour
from brandcast.functions.responses import EPISODES, SEARCH
from brandcast.operators.responses import classify
from brandcast.sources import tables
from brandcast.streaming import snapshots

COUNT_SCHEMA = "window_start timestamp, source string, status string, responses bigint"
KEY = ["window_start", "source", "status"]


def _statuses(stream: DataFrame, endpoint, source: str) -> DataFrame:
    return (classify(endpoint, stream)
            .select(F.lit(source).alias("source"), "request_id", "attempt",
                    utc_hour(F.col("requested_at")).alias("window_start"), "status"))


def latest(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*KEY).agg(F.max("responses").alias("responses"))


def append_batch(counts: DataFrame, batch_id: int, root: str) -> None:
    snapshots.fold_log(counts.sparkSession, f"{root}/counts", COUNT_SCHEMA, latest, batch_id)
    snapshots.write_batch_log(counts, f"{root}/counts", batch_id)


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    """The latest count of every hour, source and status."""
    return latest(snapshots.read_log(spark, f"{root}/counts", COUNT_SCHEMA))


def run(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or snapshots.stream_root(spark, "fetch_status_hourly_stream", folder)
    search = _statuses(snapshots.table_stream(spark, folder, tables.SEARCH_RESPONSES),
                       SEARCH, "search")
    episodes = _statuses(snapshots.table_stream(spark, folder, tables.EPISODE_RESPONSES),
                         EPISODES, "episodes")
    counts = (search.unionByName(episodes)
              .dropDuplicates(["source", "request_id", "attempt"])
              .groupBy(*KEY).agg(F.count("*").alias("responses")))
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda df, bid: append_batch(df, bid, root))
    snapshots.run_to_end(writer, f"{root}/_progress")
    return current_counts(spark, root)
