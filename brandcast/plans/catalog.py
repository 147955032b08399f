"""Catalog tables that are replaced whole, and views over them.

A refresh never overwrites the files a table points at. It writes a new
version folder, and only when that write has succeeded does it point the
catalog table at the new folder. A failed refresh therefore leaves the
previous table, and every view over it, readable. A session that starts
without the table re-attaches the newest complete version.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from brandcast.session import shared_path
from brandcast.sources import storage

SUCCESS_MARKER = "_SUCCESS"


def sql_string(text: str) -> str:
    """A Spark SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def table_root(spark: SparkSession, database: str, table: str, root: str | None = None) -> str:
    base = (root or shared_path(spark, "warehouse")).rstrip("/")
    return f"{base}/{database}/{table}"


def _new_version(root: str) -> str:
    """A version folder whose name sorts after every earlier one."""
    return f"{root}/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest version folder under ``root`` whose write completed."""
    for name in reversed(storage.list_children(spark, root)):
        path = f"{root}/{name}"
        if name.startswith("v=") and storage.exists(spark, f"{path}/{SUCCESS_MARKER}"):
            return path
    return None


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(database)}")


def point_table(spark: SparkSession, database: str, table: str, location: str) -> None:
    """Create the table at ``location`` or move it there, then refresh caches."""
    ensure_database(spark, database)
    name = f"{quote_name(database)}.{quote_name(table)}"
    if spark.catalog.tableExists(f"{database}.{table}"):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_string(location)}")
        spark.sql(f"REFRESH TABLE {name}")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION {sql_string(location)}")


def write_version(df: DataFrame, database: str, table: str, root: str | None = None,
                  counts: dict | None = None) -> str:
    """Write ``df`` as a new version without switching the table; returns the folder.

    The number of rows written is observed during the write itself (no second
    pass) and stored in ``counts[table]`` when a dict is given.
    """
    location = _new_version(table_root(df.sparkSession, database, table, root))
    observed = Observation(f"load_{table}")
    df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists") \
        .parquet(location)
    if counts is not None:
        counts[table] = observed.get["rows"]
    return location


def replace_table(df: DataFrame, database: str, table: str, root: str | None = None,
                  counts: dict | None = None) -> str:
    """Write ``df`` as a new version and switch the table to it; returns the folder."""
    location = write_version(df, database, table, root, counts)
    point_table(df.sparkSession, database, table, location)
    return location


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """All rows of a catalog table or view, by name."""
    return spark.table(f"{quote_name(database)}.{quote_name(table)}")


def attach_latest(spark: SparkSession, database: str, table: str,
                  root: str | None = None) -> bool:
    """Register the newest complete version of a table in this session."""
    location = latest_version(spark, table_root(spark, database, table, root))
    if location is None:
        return False
    point_table(spark, database, table, location)
    return True


def publish_view(spark: SparkSession, database: str, view: str, query: str,
                 replace: bool = True) -> None:
    """Store a named query in the catalog; it always reads the current table."""
    ensure_database(spark, database)
    verb = "CREATE OR REPLACE VIEW" if replace else "CREATE VIEW IF NOT EXISTS"
    spark.sql(f"{verb} {quote_name(database)}.{quote_name(view)} AS {query}")
