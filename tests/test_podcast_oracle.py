"""Podcast jobs against their SQL statements over the real input folders."""

from __future__ import annotations

import pytest

from brandcast.plans import podcast_jobs, podcast_sql, refresh_jobs, sales_sql
from oracle import assert_same_rows

CASES = [
    ("search_response_status", podcast_sql.SEARCH_RESPONSE_STATUS),
    ("episode_response_status", podcast_sql.EPISODE_RESPONSE_STATUS),
    ("flatten_show_items", podcast_sql.FLATTEN_SHOW_ITEMS),
    ("flatten_episode_items", podcast_sql.FLATTEN_EPISODE_ITEMS),
    ("episodes_upsert", podcast_sql.EPISODES_UPSERT),
    ("shows_upsert", podcast_sql.SHOWS_UPSERT),
    ("rejected_responses", podcast_sql.REJECTED_RESPONSES),
    ("fetch_error_summary", podcast_sql.FETCH_ERROR_SUMMARY),
    ("retry_outcomes", podcast_sql.RETRY_OUTCOMES),
    ("response_log_duplicates", podcast_sql.RESPONSE_LOG_DUPLICATES),
    ("search_term_hits", podcast_sql.SEARCH_TERM_HITS),
    ("show_search_rank", podcast_sql.SHOW_SEARCH_RANK),
    ("show_contract_violations", podcast_sql.SHOW_CONTRACT_VIOLATIONS),
    ("episode_contract_violations", podcast_sql.EPISODE_CONTRACT_VIOLATIONS),
    ("episode_duration_stats", podcast_sql.EPISODE_DURATION_STATS),
    ("episodes_by_release_month", podcast_sql.EPISODES_BY_RELEASE_MONTH),
    ("language_mix_by_show", podcast_sql.LANGUAGE_MIX_BY_SHOW),
    ("show_coverage", podcast_sql.SHOW_COVERAGE),
    ("mention_view", podcast_sql.MENTION_VIEW),
    ("exact_mentions", podcast_sql.EXACT_MENTIONS),
    ("brand_mentions", podcast_sql.BRAND_MENTIONS),
    ("mentions_by_brand", podcast_sql.MENTIONS_BY_BRAND),
    ("mentions_by_brand_month", podcast_sql.MENTIONS_BY_BRAND_MONTH),
    ("duplicate_descriptions", podcast_sql.DUPLICATE_DESCRIPTIONS),
    ("top_description_words", podcast_sql.TOP_DESCRIPTION_WORDS),
    ("episode_request_urls", podcast_sql.EPISODE_REQUEST_URLS),
    ("missing_episode_pages", podcast_sql.MISSING_EPISODE_PAGES),
    ("episode_change_history", podcast_sql.EPISODE_CHANGE_HISTORY),
    ("episode_mentions_history", podcast_sql.EPISODE_MENTIONS_HISTORY),
    ("short_episode_pages", podcast_sql.SHORT_EPISODE_PAGES),
    ("brand_mentions_vs_sales",
     sales_sql.brand_mentions_vs_sales(podcast_sql.MENTIONS_BY_BRAND_MONTH)),
]

REFRESH_CASES = [
    ("episodes_refresh", podcast_sql.EPISODES_REFRESH),
    ("shows_refresh", podcast_sql.SHOWS_REFRESH),
    ("episodes_refresh_lenient", podcast_sql.EPISODES_REFRESH_LENIENT),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_podcast_job_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    df = getattr(podcast_jobs, name)(spark, folder)
    assert_same_rows(df, folder, sql)


@pytest.mark.parametrize("name,sql", REFRESH_CASES, ids=[c[0] for c in REFRESH_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_refresh_job_matches_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    df = getattr(refresh_jobs, name)(spark, folder)
    assert_same_rows(df, folder, sql)
