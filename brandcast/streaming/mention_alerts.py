"""Alert once per episode and brand pattern, the first time a fetched
description matches.

Every micro-batch matches the items of its ok responses against the active
patterns (a static table read when the stream starts) and appends the hits,
one per (id, pattern_id). Keys that no earlier batch has hit also go to the
alert log; a replayed batch rewrites its own folders, so no alert is sent
twice. A late row can move ``first_seen`` earlier without a second alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandcast.functions.responses import EPISODES
from brandcast.operators.mentions import active_patterns, match_patterns
from brandcast.operators.responses import classify, flatten_items
from brandcast.sources import tables
from brandcast.streaming import snapshots

HIT_SCHEMA = "id string, pattern_id bigint, brand string, first_seen timestamp"


def first_hits(hits: DataFrame) -> DataFrame:
    return hits.groupBy("id", "pattern_id", "brand").agg(F.min("first_seen").alias("first_seen"))


def append_batch(batch: DataFrame, batch_id: int, root: str, patterns: list) -> None:
    spark = batch.sparkSession
    snapshots.fold_log(spark, f"{root}/hits", HIT_SCHEMA, first_hits, batch_id)
    snapshots.fold_log(spark, f"{root}/alerts", HIT_SCHEMA, snapshots.all_rows, batch_id)
    items = (flatten_items(EPISODES, classify(EPISODES, batch),
                           keep=("requested_at",))
             .where(F.col("id").isNotNull()))
    hits = (match_patterns(items, patterns, keep=("id", "requested_at"))
            .groupBy("id", "pattern_id", "brand")
            .agg(F.min("requested_at").alias("first_seen")))
    snapshots.write_batch_log(hits, f"{root}/hits", batch_id)
    hits = spark.read.schema(HIT_SCHEMA).parquet(snapshots.batch_path(f"{root}/hits", batch_id))
    known = snapshots.read_log(spark, f"{root}/hits", HIT_SCHEMA, before=batch_id)
    snapshots.write_batch_log(hits.join(known, ["id", "pattern_id"], "left_anti"), f"{root}/alerts", batch_id)


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every (id, pattern_id) hit so far, with the earliest time."""
    return first_hits(snapshots.read_log(spark, f"{root}/hits", HIT_SCHEMA))


def sent_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every alert emitted so far, one row per first match."""
    return snapshots.read_log(spark, f"{root}/alerts", HIT_SCHEMA)


def run(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or snapshots.stream_root(spark, "mention_alert_stream", folder)
    patterns = active_patterns(tables.mention_patterns(spark, folder))
    stream = snapshots.table_stream(spark, folder, tables.EPISODE_RESPONSES)
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: append_batch(df, bid, root, patterns))
    snapshots.run_to_end(writer, f"{root}/_progress")
    return current_alerts(spark, root)
