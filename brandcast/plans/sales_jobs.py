"""Sales jobs: each function takes a session and the folder holding the input
tables (``sheet_files``, ``sheet_rows``) and returns a lazy DataFrame.

Every report reads the sales table: the distinct valid typed rows of the first
sheets of the discovered workbooks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandcast.operators import identity, reports, sales
from brandcast.sources import tables


def read_rows(spark: SparkSession, folder: str) -> DataFrame:
    """First-sheet rows of the discovered workbooks, cells as read."""
    return sales.first_sheet_rows(tables.sheet_files(spark, folder),
                                  tables.sheet_rows(spark, folder))


def sales_table(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct valid typed sales rows."""
    return sales.sales_table(read_rows(spark, folder))


def file_discovery(spark: SparkSession, folder: str) -> DataFrame:
    return sales.file_discovery(tables.sheet_files(spark, folder))


def first_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_rows(spark, folder)


def distinct_sales_rows(spark: SparkSession, folder: str) -> DataFrame:
    return sales.distinct_raw_rows(read_rows(spark, folder))


def sales_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return sales.quarantine(read_rows(spark, folder))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.quarantine_summary(read_rows(spark, folder))


def sales_contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    return sales.contract_violations_by_file(read_rows(spark, folder))


def sales_contract_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sales.contract_counts(read_rows(spark, folder), tables.sheet_files(spark, folder))


def sales_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sales.row_counts(tables.sheet_files(spark, folder), read_rows(spark, folder))


def workbook_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sales.workbook_row_counts(tables.sheet_files(spark, folder), read_rows(spark, folder))


def late_workbooks(spark: SparkSession, folder: str, grace_days: int = 31) -> DataFrame:
    return sales.late_workbooks(tables.sheet_files(spark, folder), read_rows(spark, folder),
                                grace_days)


def duplicate_sales_rows(spark: SparkSession, folder: str) -> DataFrame:
    return sales.duplicate_sales_rows(read_rows(spark, folder))


def duplicate_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    return sales.duplicate_workbooks(read_rows(spark, folder))


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_month(sales_table(spark, folder))


def sales_by_brand_line(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_brand_line(sales_table(spark, folder))


def sales_by_brand_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_brand_month(sales_table(spark, folder))


def sales_by_line_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_line_month(sales_table(spark, folder))


def sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_year(sales_table(spark, folder))


def sales_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_brand(sales_table(spark, folder))


def sales_preview(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_preview(sales_table(spark, folder))


def sales_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_daily_series(sales_table(spark, folder))


def returns_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    return reports.returns_by_brand(sales_table(spark, folder))


def brand_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brand_month_over_month(sales_table(spark, folder))


def brand_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brand_year_over_year(sales_table(spark, folder))


def brand_running_units(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brand_running_units(sales_table(spark, folder))


def brand_share_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.brand_share_by_month(sales_table(spark, folder))


def top_brands_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_brands_per_month(sales_table(spark, folder))


def top_lines_per_brand(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_lines_per_brand(sales_table(spark, folder))


def missing_brand_months(spark: SparkSession, folder: str) -> DataFrame:
    return reports.missing_brand_months(sales_table(spark, folder))


def units_trend_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    return reports.units_trend_by_brand(sales_table(spark, folder))


def units_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return reports.units_forecast(sales_table(spark, folder))


def approx_quantity_quantiles_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_quantity_quantiles_by_brand(sales_table(spark, folder))


def approx_distinct_sale_days_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_sale_days_by_brand(sales_table(spark, folder))


def brand_id_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return identity.id_name_conflicts(sales_table(spark, folder), "brand_id", "brand")


def line_id_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return identity.id_name_conflicts(sales_table(spark, folder), "line_id", "line")


def brand_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return identity.brand_name_variants(sales_table(spark, folder))


def brand_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return identity.brand_identity_clusters(sales_table(spark, folder))


def sales_report_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's total after every hourly run that changed it."""
    valid = sales.valid_typed_rows(read_rows(spark, folder), keep=("source_file",))
    return reports.sales_report_revisions(valid, file_discovery(spark, folder))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return reports.forecast_backtest(sales_table(spark, folder))
