"""Request tables for the podcast API: search URLs, episode-page URLs and the
pages still missing.

Requests are rows, so a search over many terms, or every page of every show,
is one DataFrame that the fetcher spreads over executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandcast.functions.responses import EPISODES, SEARCH
from brandcast.functions.text import url_encode_strict
from brandcast.operators.responses import classify, flatten_items, narrow_status

# Base address of the podcast API and the request defaults of the project.
DEFAULT_BASE_URL = "https://api.example-audio.test/v1"
DEFAULT_MARKET = "BR"
PAGE_SIZE = 50


def search_request_urls(terms: DataFrame, base_url: str = DEFAULT_BASE_URL,
                        default_market: str = DEFAULT_MARKET,
                        page_size: int = PAGE_SIZE) -> DataFrame:
    """One show-search URL per search term; the term is encoded exactly."""
    market = F.coalesce(F.col("market"), F.lit(default_market))
    url = F.concat(F.lit(f"{base_url}/search?q="), url_encode_strict(F.col("term")),
                   F.lit("&type=show&market="), market, F.lit(f"&limit={page_size}"))
    return terms.select("term_id", url.alias("url"))


def first_page_requests(shows: DataFrame, base_url: str = DEFAULT_BASE_URL,
                        market: str = DEFAULT_MARKET, limit: int | None = None) -> DataFrame:
    """The first episode page of every show id in ``shows`` (column ``show_id``).

    Without ``limit`` the API's default page size applies, as in the hourly
    job; with it, ``&limit=`` is sent. Further pages are further rows of
    :func:`episode_request_urls`.
    """
    url = F.concat(F.lit(f"{base_url}/shows/"), F.col("show_id"),
                   F.lit(f"/episodes?market={market}" + (f"&limit={limit}" if limit else "")))
    return shows.select("show_id", url.alias("url"))


def show_totals(search_responses: DataFrame) -> DataFrame:
    """Every show found by an ok search, with total_episodes from the latest
    response that carries one (NULL when none does)."""
    items = (flatten_items(SEARCH, classify(SEARCH, search_responses),
                           keep=("request_id", "attempt", "requested_at"))
             .where(F.col("id").isNotNull()))
    latest = F.max(F.when(F.col("total_episodes").isNotNull(),
                          F.struct("requested_at", "attempt", "request_id", "item_index",
                                   "total_episodes")))
    return (items.groupBy(F.col("id").alias("show_id"))
            .agg(latest.alias("t"))
            .select("show_id", F.col("t.total_episodes").alias("total_episodes")))


def episode_request_urls(search_responses: DataFrame, base_url: str = DEFAULT_BASE_URL,
                         market: str = DEFAULT_MARKET, page_size: int = PAGE_SIZE) -> DataFrame:
    """One URL per page of every show found by the searches."""
    return episode_page_urls(show_totals(search_responses), base_url, market, page_size)


def episode_page_urls(shows: DataFrame, base_url: str = DEFAULT_BASE_URL,
                      market: str = DEFAULT_MARKET, page_size: int = PAGE_SIZE) -> DataFrame:
    """One URL per page of ``page_size`` episodes below each show's total.

    ``shows`` has ``show_id`` and ``total_episodes``; without a positive total,
    only the first page is requested.
    """
    last_offset = F.greatest(F.coalesce(F.col("total_episodes"), F.lit(0)) - 1, F.lit(0))
    pages = shows.select(
        "show_id", F.explode(F.sequence(F.lit(0).cast("bigint"), last_offset.cast("bigint"),
                                        F.lit(page_size).cast("bigint"))).alias("page_offset"))
    url = F.concat(F.lit(f"{base_url}/shows/"), F.col("show_id"),
                   F.lit(f"/episodes?market={market}&offset="),
                   F.col("page_offset").cast("string"), F.lit(f"&limit={page_size}"))
    return pages.select("show_id", "page_offset", url.alias("url"))


def missing_episode_pages(search_responses: DataFrame,
                          episode_responses: DataFrame) -> DataFrame:
    """Expected pages with no ok or empty response, with their attempts and
    the status of the latest one."""
    expected = episode_request_urls(search_responses).select("show_id", "page_offset")
    tried = (narrow_status(EPISODES, episode_responses,
                           ("show_id", "page_offset", "requested_at"))
             .groupBy("show_id", "page_offset")
             .agg(F.count("*").alias("attempts"),
                  F.max(F.col("status").isin("ok", "empty")).alias("fetched"),
                  F.max(F.struct("requested_at", "attempt", "status")).alias("last")))
    return (expected.join(tried, ["show_id", "page_offset"], "left")
            .where(~F.coalesce(F.col("fetched"), F.lit(False)))
            .select("show_id", "page_offset",
                    F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
                    F.col("last.status").alias("last_status")))


def short_episode_pages(search_responses: DataFrame, episode_responses: DataFrame,
                        page_size: int = PAGE_SIZE) -> DataFrame:
    """Pages whose latest ok response holds fewer items than expected.

    Expected items on a page are ``least(page_size, total - offset)``, with
    the show's total from its latest search result. Shows without a total are
    left out. A short page means episodes were dropped by the API or in
    transit; these pages are candidates for a re-fetch.
    """
    # The ok condition sits inside the aggregate: a filter on the status would
    # be pushed into the scan with a second copy of the classification.
    latest_ok = F.max(F.when(F.col("status") == "ok", F.struct(
        "requested_at", "attempt", "request_id", F.size("items").cast("bigint").alias("items"))))
    pages = (classify(EPISODES, episode_responses)
             .groupBy("show_id", "page_offset").agg(latest_ok.alias("last"))
             .where(F.col("last").isNotNull())
             .select("show_id", "page_offset", F.col("last.items").alias("items"),
                     F.col("last.requested_at").alias("requested_at")))
    totals = show_totals(search_responses).where(F.col("total_episodes").isNotNull())
    expected = F.least(F.lit(page_size).cast("bigint"),
                       F.col("total_episodes") - F.col("page_offset"))
    return (pages.join(totals, "show_id")
            .select("show_id", "page_offset", "items", expected.alias("expected_items"),
                    "requested_at")
            .where(F.col("items") < F.col("expected_items")))
