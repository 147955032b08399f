"""The hourly podcast jobs from requests to tables.

``fetch_shows`` sends every show search and merges the shows that come back
into the show table. ``fetch_episodes`` does the same with every episode page
of those shows and publishes the mention view. All answers are saved before
they are read, and those that are not ok are set aside with their status. A
run in which no answer is ok raises and leaves the stored table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandcast.functions.responses import EPISODES, SEARCH, Endpoint
from brandcast.operators import requests as urls
from brandcast.operators.responses import classify
from brandcast.plans import catalog, merge
from brandcast.plans.refresh import (
    PODCAST_DATABASE, RefreshRejected, publish_merged_episodes)
from brandcast.session import shared_path
from brandcast.sources import fetch

SHOWS, EPISODE_TABLE = "show_versions", "episode_versions"
SENDINGS = 2
#: Seconds that a run waits to send a request again. When the API asks for more, the next run sends it.
LONGEST_WAIT = 900

#: Sends requests (request_id, attempt, url and their keys) with headers and a
#: timeout; returns them with requested_at, http_status, body, transport_error
#: and, where the API can ask to wait, retry_at. Requests to send again have the
#: time until which they must be held back as not_before.
Sender = Callable[[DataFrame, dict, float], DataFrame]


def fetch_answers(endpoint: Endpoint, requests: DataFrame, keys: list[str], log: str,
                  headers: dict, send: Sender = fetch.send_requests,
                  timeout: float = fetch.DEFAULT_TIMEOUT) -> DataFrame:
    """All answers to ``requests``, saved under ``log``, a folder of this run.

    ``keys`` tell requests apart. A request whose first answer is not ok is
    sent once more, after the time for which the answer asked to wait; no other
    request is sent twice.
    """
    spark = requests.sparkSession
    todo = fetch.with_request_ids(requests, keys).repartition(*keys)
    for attempt in range(1, SENDINGS + 1):
        path = f"{log}/sending={attempt}"
        send(todo.withColumn("attempt", F.lit(attempt).cast("long")), headers, timeout).write.parquet(path)
        failed = classify(endpoint, spark.read.parquet(path)).where("status <> 'ok'")
        if "retry_at" in failed.columns:
            wait = F.unix_timestamp("retry_at") - F.unix_timestamp("requested_at")
            todo = todo.drop("not_before").join(failed.where(wait.isNull() | (wait <= LONGEST_WAIT)).select(
                *keys, F.col("retry_at").alias("not_before")), keys)
        else:
            todo = todo.join(failed, keys, "left_semi")
    return spark.read.parquet(*[f"{log}/sending={n}" for n in range(1, SENDINGS + 1)])


def _set_aside(endpoint: Endpoint, answers: DataFrame, keys: list[str], database: str, table: str,
               root: str | None) -> None:
    """Replace the table of answers that are not ok; raise when all are such."""
    outcomes = classify(endpoint, answers)
    failed = outcomes.where("status <> 'ok'").select(
        *keys, "request_id", "attempt", "requested_at", "status", "message")
    catalog.replace_table(failed, database, f"{table}_rejects", root)
    if outcomes.where("status = 'ok'").isEmpty():
        raise RefreshRejected("no answer was ok; table left unchanged",
                              catalog.read_table(answers.sparkSession, database, f"{table}_rejects"))


def _run_log(spark: SparkSession, job: str) -> str:
    return shared_path(spark, "answers", job, uuid.uuid4().hex)


def fetch_shows(terms: DataFrame, headers: dict, send: Sender = fetch.send_requests,
                database: str = PODCAST_DATABASE, root: str | None = None) -> DataFrame:
    """Search for all ``terms`` and return the show table after the merge."""
    spark, keys = terms.sparkSession, ["term_id"]
    for table in (SHOWS, f"{SHOWS}_terms"):
        catalog.attach_latest(spark, database, table, root)
    answers = fetch_answers(SEARCH, urls.search_request_urls(terms), keys, _run_log(spark, "shows"), headers, send)
    _set_aside(SEARCH, answers, keys, database, SHOWS, root)
    merge.merge_shows(answers, database, SHOWS, root)
    return merge.merged_shows(spark, database, SHOWS)


def fetch_episodes(shows: DataFrame, headers: dict, send: Sender = fetch.send_requests,
                   database: str = PODCAST_DATABASE, root: str | None = None) -> DataFrame:
    """Fetch all episode pages of ``shows``, a show table; return the episode
    table after the merge. It is also published as a view, and the mention view over it."""
    spark, keys = shows.sparkSession, ["show_id", "page_offset"]
    if catalog.attach_latest(spark, database, EPISODE_TABLE, root):
        publish_merged_episodes(spark, database, EPISODE_TABLE)
    pages = urls.episode_page_urls(shows.select(F.col("id").alias("show_id"), "total_episodes"))
    answers = fetch_answers(EPISODES, pages, keys, _run_log(spark, "episodes"), headers, send)
    _set_aside(EPISODES, answers, keys, database, EPISODE_TABLE, root)
    merge.merge_episodes(answers, database, EPISODE_TABLE, root)
    publish_merged_episodes(spark, database, EPISODE_TABLE)
    return merge.merged_episodes(spark, database, EPISODE_TABLE)
