"""Keep the episode table current while page responses stream in.

Every micro-batch classifies its responses, sets aside rejected ones, and
appends the latest version of each of its episodes. Reading the table keeps
the version with the greatest (requested_at, attempt, request_id, item_index)
of all batches, so late or repeated rows never replace a newer version. The
result after all rows have arrived equals the batch episode table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brandcast.functions.responses import EPISODES
from brandcast.operators import episodes as ep
from brandcast.operators.responses import classify, flatten_items
from brandcast.sources.tables import EPISODE_RESPONSES
from brandcast.streaming import snapshots

FIELDS = [f for f in ep.EPISODE_FIELDS if f != "id"] + ["show_id"]
VERSION_SCHEMA = ("id string, requested_at timestamp, attempt bigint, request_id string, "
                  "item_index bigint, name string, description string, release_date string, "
                  "duration_ms bigint, language string, explicit boolean, type string, "
                  "show_id string")
REJECT_SCHEMA = ("request_id string, attempt bigint, requested_at timestamp, show_id string, "
                 "page_offset bigint, status string, message string")


def latest(versions: DataFrame) -> DataFrame:
    return ep.latest_version(versions, "id", FIELDS).select(*StructType.fromDDL(VERSION_SCHEMA).names)


def append_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    spark = batch.sparkSession
    snapshots.fold_log(spark, f"{root}/versions", VERSION_SCHEMA, latest, batch_id)
    snapshots.fold_log(spark, f"{root}/rejects", REJECT_SCHEMA, snapshots.all_rows, batch_id)
    classified = classify(EPISODES, batch).cache()
    rejected = classified.where(F.col("status").isin("transport_error", "api_error", "malformed"))
    snapshots.write_batch_log(
        rejected.select("request_id", "attempt", "requested_at", "show_id", "page_offset",
                        "status", "message"), f"{root}/rejects", batch_id)
    items = flatten_items(EPISODES, classified, keep=("request_id", "attempt", "requested_at", "show_id"))
    snapshots.write_batch_log(ep.latest_version(items, "id", FIELDS), f"{root}/versions", batch_id)
    classified.unpersist()


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The episode table as of the newest complete micro-batch."""
    versions = snapshots.read_log(spark, f"{root}/versions", VERSION_SCHEMA)
    return ep.episode_columns(latest(versions))


def rejected(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.read_log(spark, f"{root}/rejects", REJECT_SCHEMA)


def run(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Process every response file of ``folder`` and return the episode table."""
    root = root or snapshots.stream_root(spark, "episode_response_stream", folder)
    stream = snapshots.table_stream(spark, folder, EPISODE_RESPONSES)
    writer = stream.writeStream.foreachBatch(lambda df, bid: append_batch(df, bid, root))
    snapshots.run_to_end(writer, f"{root}/_progress")
    return current_table(spark, root)
