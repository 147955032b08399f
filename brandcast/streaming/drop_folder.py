"""Keep the sales table in step with a drop folder of raw workbooks.

Uploads and deletions arrive as a stream, in any order. Each micro-batch
decodes only its own workbooks and appends two logs: first the decoded rows,
then the versions they belong to. The table is merged when it is read: the
latest version of each path counts, and only its rows. So a replaced workbook's
rows leave at the moment its successor's enter, a late old version changes
nothing, and a batch that is repeated after a restart rewrites its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandcast.operators import sales
from brandcast.plans.refresh import undecodable_rejects
from brandcast.sources import tables
from brandcast.sources.workbooks import decode_contents
from brandcast.streaming import snapshots

ROW_SCHEMA = ("source_file string, version_id bigint, sheet string, sheet_index bigint, row_num bigint, "
              "brand_id string, brand string, line_id string, line string, sale_date string, quantity string, "
              "error string")
VERSION_SCHEMA = "path string, changed_at timestamp, version_id bigint, deleted boolean"


def latest_versions(versions: DataFrame) -> DataFrame:
    """The latest version of each path. Deletions stay, since an older version may still arrive."""
    return (versions.groupBy("path").agg(F.max(F.struct("changed_at", "version_id", "deleted")).alias("v"))
            .select("path", "v.*"))


def fold(spark: SparkSession, root: str, before: int) -> None:
    """Fold both logs. Rows of replaced and deleted workbooks are left out."""
    current = sales.current_workbooks(snapshots.read_log(spark, f"{root}/versions", VERSION_SCHEMA, before))
    snapshots.fold_log(spark, f"{root}/rows", ROW_SCHEMA, lambda rows: _rows_of(current, rows), before)
    snapshots.fold_log(spark, f"{root}/versions", VERSION_SCHEMA, latest_versions, before)


def append_batch(versions: DataFrame, batch_id: int, root: str) -> None:
    """Log the rows of the batch's workbooks, then the versions, which makes them count."""
    fold(versions.sparkSession, root, batch_id)
    found = versions.where(sales.discovery_rule(F.col("path")))
    rows = decode_contents(found.where("content IS NOT NULL"), keep=("version_id",))
    snapshots.write_batch_log(rows, f"{root}/rows", batch_id)
    snapshots.write_batch_log(found.select("path", "changed_at", "version_id",
                                           F.col("content").isNull().alias("deleted")), f"{root}/versions", batch_id)


def _rows_of(current: DataFrame, rows: DataFrame) -> DataFrame:
    return rows.join(current.withColumnRenamed("path", "source_file"), ["source_file", "version_id"],
                     "left_semi").select(*rows.columns)


def current_rows(spark: SparkSession, root: str) -> DataFrame:
    """The decoded rows of all current workbooks. Versions are listed first:
    rows that are logged meanwhile belong to versions not yet seen."""
    versions = snapshots.read_log(spark, f"{root}/versions", VERSION_SCHEMA)
    return _rows_of(sales.current_workbooks(versions), snapshots.read_log(spark, f"{root}/rows", ROW_SCHEMA))


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The distinct valid rows of all current workbooks."""
    return sales.sales_table(current_rows(spark, root).where("error IS NULL"))


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    """Invalid rows of current workbooks, and current workbooks that cannot be decoded."""
    # A version that was delivered twice has its rows in the log twice.
    rows = current_rows(spark, root).dropDuplicates(["source_file", "version_id", "row_num"])
    return sales.quarantine(rows.where("error IS NULL")).unionByName(
        undecodable_rejects(rows.where("error IS NOT NULL")))


def run(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Take in all versions that have arrived since the last call; return the table."""
    root = root or snapshots.stream_root(spark, "drop_folder", folder)
    arriving = snapshots.table_stream(spark, folder, tables.WORKBOOK_VERSIONS)
    writer = arriving.writeStream.foreachBatch(lambda df, batch_id: append_batch(df, batch_id, root))
    snapshots.run_to_end(writer, f"{root}/_progress")
    return current_table(spark, root)
