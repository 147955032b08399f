"""Podcast jobs: each function takes a session and the folder holding the
input tables (``search_terms``, ``search_responses``, ``episode_responses``,
``mention_patterns``) and returns a lazy DataFrame.

Most jobs read the episode table: the latest version of every episode found
in ok episode-page responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandcast.functions import cells
from brandcast.functions.responses import EPISODES, SEARCH
from brandcast.operators import episodes as ep
from brandcast.operators import mentions, reports, requests, responses, search
from brandcast.plans import merge, sales_jobs
from brandcast.sources import tables
from brandcast.streaming import snapshots


def episode_table(spark: SparkSession, folder: str) -> DataFrame:
    return ep.episodes_upsert(tables.episode_responses(spark, folder))


def show_table(spark: SparkSession, folder: str) -> DataFrame:
    return ep.shows_upsert(tables.search_responses(spark, folder))


def search_response_status(spark: SparkSession, folder: str) -> DataFrame:
    return responses.response_status(SEARCH, tables.search_responses(spark, folder))


def episode_response_status(spark: SparkSession, folder: str) -> DataFrame:
    return responses.response_status(EPISODES, tables.episode_responses(spark, folder))


def flatten_show_items(spark: SparkSession, folder: str) -> DataFrame:
    return responses.flatten_show_items(tables.search_responses(spark, folder))


def flatten_episode_items(spark: SparkSession, folder: str) -> DataFrame:
    return responses.flatten_episode_items(tables.episode_responses(spark, folder))


def show_contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    items = flatten_show_items(spark, folder)
    return (responses.missing_field_counts(items, SEARCH.field_names)
            .select("field", "missing"))


def episode_contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    items = flatten_episode_items(spark, folder)
    return responses.missing_field_counts(items, EPISODES.field_names,
                                          {"release_date": cells.present_but_not_date(
                                              F.col("release_date"))})


def rejected_responses(spark: SparkSession, folder: str) -> DataFrame:
    return responses.rejected_responses(tables.search_responses(spark, folder),
                                        tables.episode_responses(spark, folder))


def fetch_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    return responses.fetch_error_summary(tables.search_responses(spark, folder),
                                         tables.episode_responses(spark, folder))


def retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return responses.retry_outcomes(tables.search_responses(spark, folder),
                                    tables.episode_responses(spark, folder))


def response_log_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return responses.response_log_duplicates(tables.search_responses(spark, folder),
                                             tables.episode_responses(spark, folder))


def search_term_hits(spark: SparkSession, folder: str) -> DataFrame:
    return responses.search_term_hits(tables.search_terms(spark, folder),
                                      tables.search_responses(spark, folder))


def show_search_rank(spark: SparkSession, folder: str) -> DataFrame:
    return responses.show_search_rank(tables.search_responses(spark, folder))


def search_request_urls(spark: SparkSession, folder: str) -> DataFrame:
    return requests.search_request_urls(tables.search_terms(spark, folder))


def episode_request_urls(spark: SparkSession, folder: str) -> DataFrame:
    return requests.episode_request_urls(tables.search_responses(spark, folder))


def missing_episode_pages(spark: SparkSession, folder: str) -> DataFrame:
    return requests.missing_episode_pages(tables.search_responses(spark, folder),
                                          tables.episode_responses(spark, folder))


def short_episode_pages(spark: SparkSession, folder: str) -> DataFrame:
    return requests.short_episode_pages(tables.search_responses(spark, folder),
                                        tables.episode_responses(spark, folder))


def episodes_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the folder's responses into its stored episode table."""
    store = f"merged_{snapshots.folder_tag(folder)}"
    merge.merge_episodes(tables.episode_responses(spark, folder), store)
    return merge.merged_episodes(spark, store)


def shows_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the folder's responses into its stored show table."""
    store = f"merged_{snapshots.folder_tag(folder)}"
    merge.merge_shows(tables.search_responses(spark, folder), store)
    return merge.merged_shows(spark, store)


def episode_change_history(spark: SparkSession, folder: str) -> DataFrame:
    return ep.episode_change_history(tables.episode_responses(spark, folder))


def episode_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ep.episode_duration_stats(episode_table(spark, folder))


def episodes_by_release_month(spark: SparkSession, folder: str) -> DataFrame:
    return ep.episodes_by_release_month(episode_table(spark, folder))


def language_mix_by_show(spark: SparkSession, folder: str) -> DataFrame:
    return ep.language_mix_by_show(episode_table(spark, folder))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return ep.approx_duration_quantiles(episode_table(spark, folder))


def approx_distinct_episodes_by_show(spark: SparkSession, folder: str) -> DataFrame:
    return ep.approx_distinct_episodes_by_show(tables.episode_responses(spark, folder))


def show_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return ep.show_coverage(show_table(spark, folder), episode_table(spark, folder))


def duplicate_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    return ep.duplicate_descriptions(episode_table(spark, folder))


def top_description_words(spark: SparkSession, folder: str) -> DataFrame:
    return ep.top_description_words(episode_table(spark, folder))


def mention_view(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.mention_view(episode_table(spark, folder))


def exact_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.exact_mentions(episode_table(spark, folder))


def brand_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.brand_mentions(episode_table(spark, folder),
                                   tables.mention_patterns(spark, folder))


def mentions_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.mentions_by_brand(episode_table(spark, folder),
                                      tables.mention_patterns(spark, folder))


def mentions_by_brand_month(spark: SparkSession, folder: str) -> DataFrame:
    return mentions.mentions_by_brand_month(episode_table(spark, folder),
                                            tables.mention_patterns(spark, folder))


def brand_mentions_vs_sales(spark: SparkSession, folder: str) -> DataFrame:
    patterns = tables.mention_patterns(spark, folder)
    brands = patterns.where(F.col("active")).select("brand").distinct()
    monthly = reports.brand_months(sales_jobs.sales_table(spark, folder))
    return mentions.brand_mentions_vs_sales(
        mentions.mentions_by_brand_month(episode_table(spark, folder), patterns),
        monthly, brands)


def api_fetch(spark: SparkSession, folder: str, token: str | None = None) -> DataFrame:
    """Send one show search per search term and return the saved responses.

    Requests already answered in the response log of this folder are not
    sent again. The token, when given, goes only into the request headers.
    """
    from brandcast.sources import fetch
    from brandcast.streaming.snapshots import stream_root

    requests = fetch.with_request_ids(search_request_urls(spark, folder), ["term_id"])
    log = stream_root(spark, "api_fetch", folder) + "/responses"
    saved = fetch.fetch(requests, log, headers=fetch.json_headers(token),
                        partitions=spark.sparkContext.defaultParallelism)
    return saved.join(requests.select("request_id", "term_id"), "request_id")


def episode_mentions_history(spark: SparkSession, folder: str) -> DataFrame:
    """Brand patterns matched by each version of each episode, with the time
    the version was current: shows mentions edited into or out of a
    description."""
    history = ep.episode_change_history(tables.episode_responses(spark, folder))
    active = mentions.active_patterns(tables.mention_patterns(spark, folder))
    hits = mentions.match_patterns(history, active, keep=("id", "version", "valid_from",
                                                          "valid_to"))
    return hits.select("id", "version", "pattern_id", "brand", "valid_from", "valid_to")


def mention_sales_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Whether brands sell more after episodes mention them."""
    active = mentions.active_patterns(tables.mention_patterns(spark, folder))
    hits = mentions.match_patterns(episode_table(spark, folder), active, keep=("id", "release_date"))
    return reports.mention_sales_lift(hits, sales_jobs.sales_table(spark, folder))


def episode_search(spark: SparkSession, folder: str) -> DataFrame:
    """The best stored episodes for every search term."""
    return search.search_episodes(tables.search_terms(spark, folder), episode_table(spark, folder))


def misspelled_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Spellings of watched brands that the mention patterns miss."""
    return mentions.misspelled_mentions(episode_table(spark, folder), tables.mention_patterns(spark, folder))
