"""Refresh and staging jobs over a folder of input tables.

Each function runs its pipeline (writing under the session's shared folder)
and returns what the pipeline reports: the check counts of a strict refresh,
or the table a lenient refresh loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandcast.functions.responses import EPISODES
from brandcast.operators import episodes as ep
from brandcast.plans import change_feed, refresh, sales_jobs
from brandcast.session import shared_path
from brandcast.sources import tables
from brandcast.streaming import snapshots


def sales_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Contract counts of the strict refresh; the table is replaced only if all are 0."""
    return refresh.refresh_sales(spark, folder, raise_on_violation=False).checks


def sales_refresh_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The sales table as loaded by the quarantining refresh."""
    result = refresh.refresh_sales_quarantine(spark, folder)
    return spark.read.parquet(result.location)


def workbook_folder_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The sales table as loaded from the raw workbooks of the drop folder."""
    result = refresh.refresh_drop_folder(tables.workbook_versions(spark, folder), "drop_folder")
    return spark.read.parquet(result.location)


def sales_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale that entered or left the sales table, by workbook version."""
    root = shared_path(spark, "feeds", "sales", snapshots.folder_tag(folder))
    return change_feed.follow_changes(tables.workbook_versions(spark, folder), root)


def conformed_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales table with one id and one name for each brand and product line."""
    return spark.read.parquet(refresh.refresh_conformed_sales(sales_jobs.sales_table(spark, folder)).location)


def sales_quarantine_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined rows that could be repaired and now are in the sales table."""
    return refresh.repair_quarantine(sales_jobs.read_rows(spark, folder))


def shows_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.refresh_shows(spark, folder, raise_on_violation=False).checks


def episodes_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return refresh.refresh_episodes(spark, folder, raise_on_violation=False).checks


def episodes_refresh_lenient(spark: SparkSession, folder: str) -> DataFrame:
    result = refresh.refresh_episodes_lenient(spark, folder)
    return spark.read.parquet(result.location)


def episodes_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The episode table staged as CSV and read back with its types."""
    table = ep.episodes_upsert(tables.episode_responses(spark, folder)).select(*EPISODES.field_names)
    return refresh.stage_csv(table, refresh.default_stage_target(spark, "episodes_csv"))


def sales_csv_stage(spark: SparkSession, folder: str) -> DataFrame:
    """The sales table staged as one headed CSV dataset and read back."""
    return refresh.stage_csv(sales_jobs.sales_table(spark, folder),
                             refresh.default_stage_target(spark, "sales_csv"))
