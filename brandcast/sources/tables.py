"""Readers for the raw input tables of the two jobs.

Each input is one Parquet dataset named ``<folder>/<name>.parquet``. Readers
return lazy DataFrames; column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SHEET_FILES = "sheet_files"
SHEET_ROWS = "sheet_rows"
WORKBOOK_VERSIONS = "workbook_versions"
SEARCH_TERMS = "search_terms"
SEARCH_RESPONSES = "search_responses"
EPISODE_RESPONSES = "episode_responses"
MENTION_PATTERNS = "mention_patterns"

ALL_TABLES = (SHEET_FILES, SHEET_ROWS, WORKBOOK_VERSIONS, SEARCH_TERMS, SEARCH_RESPONSES,
              EPISODE_RESPONSES, MENTION_PATTERNS)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def sheet_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SHEET_FILES)


def sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SHEET_ROWS)


def workbook_versions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WORKBOOK_VERSIONS)


def search_terms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SEARCH_TERMS)


def search_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SEARCH_RESPONSES)


def episode_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EPISODE_RESPONSES)


def mention_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MENTION_PATTERNS)
