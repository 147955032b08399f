"""Keep the sales table current as workbooks arrive in the drop folder.

The file listing is read as a stream: each arriving discovered workbook
brings its first-sheet rows. Every micro-batch quarantines the invalid rows
and appends its distinct valid rows; reading the table drops repeats among
batches, so a late file, files in any order, or the same rows under another
name add nothing twice. Each batch writes its own folder, marked complete by Spark's
``_SUCCESS``; readers take only complete folders, so they never see part of
a file, and a replayed batch rewrites its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandcast.operators import sales
from brandcast.sources import tables
from brandcast.streaming import snapshots

TABLE_SCHEMA = ("brand_id bigint, brand string, line_id bigint, line string, "
                "sale_date date, quantity bigint")
QUARANTINE_SCHEMA = ("source_file string, row_num bigint, brand_id string, brand string, "
                     "line_id string, line string, sale_date string, quantity string, "
                     "reasons array<string>")


def append_batch(files: DataFrame, batch_id: int, root: str, folder: str) -> None:
    """Quarantine the batch's invalid rows and append its distinct valid ones.

    The scan is limited to the span of the batch's workbook paths, so Parquet
    statistics skip the row groups of most others.
    """
    spark = files.sparkSession
    snapshots.fold_log(spark, f"{root}/table", TABLE_SCHEMA, sales.distinct_rows, batch_id)
    snapshots.fold_log(spark, f"{root}/quarantine", QUARANTINE_SCHEMA, snapshots.all_rows, batch_id)
    rows = tables.sheet_rows(spark, folder)
    span = sales.file_discovery(files).agg(F.min("path").alias("low"), F.max("path").alias("high")).first()
    rows = rows.where(F.col("source_file").between(span.low, span.high))
    read_rows = sales.first_sheet_rows(files, rows).cache()
    snapshots.write_batch_log(sales.quarantine(read_rows), f"{root}/quarantine", batch_id)
    snapshots.write_batch_log(sales.sales_table(read_rows), f"{root}/table", batch_id)
    read_rows.unpersist()


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rows of every complete batch folder; partial folders are never read."""
    return sales.distinct_rows(snapshots.read_log(spark, f"{root}/table", TABLE_SCHEMA))


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.read_log(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)


def run(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    root = root or snapshots.stream_root(spark, "sales_file_stream", folder)
    listing = snapshots.table_stream(spark, folder, tables.SHEET_FILES)
    writer = listing.writeStream.foreachBatch(
        lambda df, bid: append_batch(df, bid, root, folder))
    snapshots.run_to_end(writer, f"{root}/_progress")
    return current_table(spark, root)
