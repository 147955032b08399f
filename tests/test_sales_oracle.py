"""Sales jobs against their SQL statements over the real input folders."""

from __future__ import annotations

import pytest

from brandcast.plans import sales_jobs, sales_sql
from oracle import assert_same_rows

CASES = [
    ("file_discovery", sales_sql.FILE_DISCOVERY),
    ("first_sheet_rows", sales_sql.FIRST_SHEET_ROWS),
    ("distinct_sales_rows", sales_sql.DISTINCT_SALES_ROWS),
    ("sales_quarantine", sales_sql.SALES_QUARANTINE),
    ("sales_contract_violations", sales_sql.SALES_CONTRACT_VIOLATIONS),
    ("sales_contract_counts", sales_sql.SALES_CONTRACT_COUNTS),
    ("sales_row_counts", sales_sql.SALES_ROW_COUNTS),
    ("workbook_row_counts", sales_sql.WORKBOOK_ROW_COUNTS),
    ("late_workbooks", sales_sql.LATE_WORKBOOKS),
    ("duplicate_sales_rows", sales_sql.DUPLICATE_SALES_ROWS),
    ("sales_table", sales_sql.SALES_TABLE),
    ("sales_by_month", sales_sql.SALES_BY_MONTH),
    ("sales_by_brand_line", sales_sql.SALES_BY_BRAND_LINE),
    ("sales_by_brand_month", sales_sql.SALES_BY_BRAND_MONTH),
    ("sales_by_line_month", sales_sql.SALES_BY_LINE_MONTH),
    ("sales_by_year", sales_sql.SALES_BY_YEAR),
    ("sales_by_brand", sales_sql.SALES_BY_BRAND),
    ("sales_preview", sales_sql.SALES_PREVIEW),
    ("sales_daily_series", sales_sql.SALES_DAILY_SERIES),
    ("returns_by_brand", sales_sql.RETURNS_BY_BRAND),
    ("brand_month_over_month", sales_sql.BRAND_MONTH_OVER_MONTH),
    ("brand_year_over_year", sales_sql.BRAND_YEAR_OVER_YEAR),
    ("brand_running_units", sales_sql.BRAND_RUNNING_UNITS),
    ("brand_share_by_month", sales_sql.BRAND_SHARE_BY_MONTH),
    ("top_brands_per_month", sales_sql.TOP_BRANDS_PER_MONTH),
    ("top_lines_per_brand", sales_sql.TOP_LINES_PER_BRAND),
    ("missing_brand_months", sales_sql.MISSING_BRAND_MONTHS),
    ("units_trend_by_brand", sales_sql.UNITS_TREND_BY_BRAND),
    ("brand_id_name_conflicts", sales_sql.BRAND_ID_NAME_CONFLICTS),
    ("line_id_name_conflicts", sales_sql.LINE_ID_NAME_CONFLICTS),
    ("brand_name_variants", sales_sql.BRAND_NAME_VARIANTS),
    ("duplicate_workbooks", sales_sql.DUPLICATE_WORKBOOKS),
    ("quarantine_summary", sales_sql.QUARANTINE_SUMMARY),
]

ORDERED = {"sales_by_month", "sales_by_brand_line", "sales_by_brand_month",
           "sales_by_line_month", "sales_preview"}


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sales_job_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    df = getattr(sales_jobs, name)(spark, folder)
    assert_same_rows(df, folder, sql, ordered=name in ORDERED)
