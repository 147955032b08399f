"""Report revisions and mention lift against their SQL statements."""

from __future__ import annotations

import pytest

from brandcast.plans import podcast_jobs, podcast_sql, sales_jobs, sales_sql
from oracle import assert_same_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_against_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(sales_jobs.sales_report_revisions(spark, folder), folder, sales_sql.SALES_REPORT_REVISIONS)
    lift = podcast_jobs.mention_sales_lift(spark, folder)
    assert_same_rows(lift, folder, sales_sql.mention_sales_lift(podcast_sql.BRAND_MENTIONS, podcast_sql.EPISODES_UPSERT))
    assert lift.count() > 0
