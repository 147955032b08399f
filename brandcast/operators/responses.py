"""API response logs: status, flattened items, rejects and fetch health.

Response rows are copies when they agree on ``(request_id, attempt)``, so
deduplication keys on those two columns. Jobs whose result cannot change
with a repeated row (latest-version merges, distinct counts) skip it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandcast.functions.clock import utc_date
from brandcast.functions.responses import (EPISODES, SEARCH, Endpoint, item_fields, items_of,
                                           message_of, parse_body, status_of)

RESPONSE_KEY = ["request_id", "attempt"]


def classify(endpoint: Endpoint, responses: DataFrame) -> DataFrame:
    """All response columns except the body, plus ``status``, ``message`` and
    ``items`` (array of variants, only for ok rows).

    Three projections: parse once, classify once, then derive message and
    items from the parsed value and the status. The optimizer keeps them
    apart because merging would repeat the expensive expressions.
    """
    # A repeated key does not make a JSON object invalid; its last value counts.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    keep = [c for c in responses.columns if c != "body"]
    parsed = responses.select(*keep, F.col("body").isNull().alias("_no_body"),
                              parse_body(F.col("body")).alias("_doc"))
    status = status_of(endpoint, F.col("_doc"), F.when(~F.col("_no_body"), F.lit("")),
                       F.col("transport_error"))
    classified = parsed.select(*keep, "_doc", status.alias("status"))
    return classified.select(
        *keep, "status",
        message_of(F.col("_doc"), F.col("status"), F.col("transport_error")).alias("message"),
        items_of(endpoint, F.col("_doc"), F.col("status")).alias("items"))


def narrow_status(endpoint: Endpoint, responses: DataFrame,
                  columns: tuple[str, ...] = ()) -> DataFrame:
    """Status and message of each distinct response, plus ``columns``.

    Copies classify identically, so responses are classified first and the
    narrow result is deduplicated: bodies never cross the shuffle.
    """
    keep = list(dict.fromkeys(["request_id", "attempt", *columns, "status", "message"]))
    return classify(endpoint, responses).select(*keep).dropDuplicates(RESPONSE_KEY)


def response_status(endpoint: Endpoint, responses: DataFrame) -> DataFrame:
    """request_id, attempt, status and message of each distinct response."""
    return narrow_status(endpoint, responses)


def flatten_items(endpoint: Endpoint, classified: DataFrame,
                  keep: tuple[str, ...] = ("request_id", "attempt")) -> DataFrame:
    """One row per element of the items of ok responses, with its 0-based index.

    ``items`` is NULL unless the response is ok, so no status filter is
    needed. The outer explode plus a filter on its own output keeps the
    optimizer from pushing a copy of the classification into the scan.
    """
    exploded = (classified
                .select(*keep, F.posexplode_outer("items").alias("item_index", "element"))
                .where(F.col("item_index").isNotNull()))
    return exploded.select(*keep, F.col("item_index").cast("bigint").alias("item_index"),
                           *item_fields(endpoint, F.col("element")))


ITEM_KEY = ["request_id", "attempt", "item_index"]


def distinct_items(endpoint: Endpoint, responses: DataFrame,
                   keep: tuple[str, ...] = ("request_id", "attempt")) -> DataFrame:
    """Items of the distinct ok responses.

    Repeated log rows repeat their items exactly, so items are deduplicated
    on (request_id, attempt, item_index) after flattening: only the stored
    fields cross the shuffle, never the whole body with its extra fields.
    """
    keep = tuple(dict.fromkeys(("request_id", "attempt", *keep)))
    return flatten_items(endpoint, classify(endpoint, responses), keep).dropDuplicates(ITEM_KEY)


def flatten_show_items(search_responses: DataFrame) -> DataFrame:
    return distinct_items(SEARCH, search_responses)


def flatten_episode_items(episode_responses: DataFrame) -> DataFrame:
    return distinct_items(EPISODES, episode_responses, keep=("request_id", "attempt", "show_id"))


def missing_field_counts(items: DataFrame, fields: list[str],
                         invalid: dict | None = None) -> DataFrame:
    """Per stored field, rows where it is NULL (and rows where it is present
    but unusable, for fields listed in ``invalid``)."""
    invalid = invalid or {}
    aggs = []
    for field in fields:
        aggs.append(F.count_if(F.col(field).isNull()).alias(f"{field}__missing"))
        bad = invalid.get(field)
        aggs.append((F.count_if(bad) if bad is not None else F.lit(0).cast("bigint"))
                    .alias(f"{field}__invalid"))
    totals = items.agg(*aggs)
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"{f}__missing").alias("missing"),
                 F.col(f"{f}__invalid").alias("invalid")) for f in fields])))


def tagged_status(search_responses: DataFrame, episode_responses: DataFrame,
                  distinct: bool = True) -> DataFrame:
    """Responses of both endpoints with ``source`` and status; one row per
    distinct response unless ``distinct`` is False (for callers whose result
    a repeated row cannot change)."""
    columns = ["source", "request_id", "attempt", "requested_at", "status", "message"]

    def one(endpoint: Endpoint, df: DataFrame, source: str) -> DataFrame:
        rows = (narrow_status(endpoint, df, ("requested_at",)) if distinct
                else classify(endpoint, df))
        return rows.withColumn("source", F.lit(source)).select(*columns)
    return (one(SEARCH, search_responses, "search")
            .unionByName(one(EPISODES, episode_responses, "episodes")))


def rejected_responses(search_responses: DataFrame, episode_responses: DataFrame) -> DataFrame:
    """Responses the lenient path sets aside: transport, API and parse failures."""
    return (tagged_status(search_responses, episode_responses)
            .where(F.col("status").isin("transport_error", "api_error", "malformed")))


def fetch_error_summary(search_responses: DataFrame, episode_responses: DataFrame) -> DataFrame:
    """Per UTC day, endpoint and status: responses and distinct requests."""
    return (tagged_status(search_responses, episode_responses)
            .groupBy(utc_date(F.col("requested_at")).alias("day"), "source", "status")
            .agg(F.count("*").alias("responses"),
                 F.count_distinct("request_id").alias("requests")))


def retry_outcomes(search_responses: DataFrame, episode_responses: DataFrame) -> DataFrame:
    """Per request: attempts, first try time, final status and whether a retry
    rescued it. First and last attempts come from min/max over structs, which
    aggregate partially before the exchange and are unchanged by repeated log
    rows, so no deduplication exchange is needed."""
    tagged = tagged_status(search_responses, episode_responses, distinct=False)
    good = ["ok", "empty"]
    per_request = tagged.groupBy("source", "request_id").agg(
        F.min(F.struct("attempt", "requested_at", "status")).alias("first"),
        F.max(F.struct("attempt", "status")).alias("last"))
    return per_request.select(
        "source", "request_id",
        F.col("last.attempt").alias("attempts"),
        F.col("first.requested_at").alias("first_at"),
        F.col("last.status").alias("final_status"),
        (~F.col("first.status").isin(good) & F.col("last.status").isin(good)).alias("recovered"))


def response_log_duplicates(search_responses: DataFrame,
                            episode_responses: DataFrame) -> DataFrame:
    """Response rows logged two or more times, with their number of copies."""
    def copies(df: DataFrame, source: str) -> DataFrame:
        return (df.groupBy(*RESPONSE_KEY).agg(F.count("*").alias("copies"))
                .where(F.col("copies") >= 2)
                .select(F.lit(source).alias("source"), *RESPONSE_KEY, "copies"))
    return copies(search_responses, "search").unionByName(copies(episode_responses, "episodes"))


def search_term_hits(terms: DataFrame, search_responses: DataFrame) -> DataFrame:
    """Per search term: requests, ok responses, distinct shows found, last success."""
    # One pass: each response brings the ids of its shows. Repeated log rows collapse first.
    ids = F.transform("items", lambda item: F.try_variant_get(item, "$.id", "string"))
    found = (classify(SEARCH, search_responses)
             .select("term_id", "request_id", "attempt", "requested_at", "status", ids.alias("ids"))
             .dropDuplicates(RESPONSE_KEY))
    per_term = (found.select("term_id", "request_id", "requested_at", "status",
                             F.posexplode_outer("ids").alias("at", "id"))
                .groupBy("term_id").agg(
                    F.count_distinct("request_id").alias("requests"),
                    F.count_if((F.col("status") == "ok") & (F.coalesce("at", F.lit(0)) == 0)).alias("ok_responses"),
                    F.max(F.when(F.col("status") == "ok", F.col("requested_at"))).alias("last_ok_at"),
                    F.count_distinct("id").alias("shows_found")))
    return (terms.select("term_id").join(per_term, "term_id", "left")
            .select("term_id",
                    F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
                    F.coalesce("ok_responses", F.lit(0)).cast("bigint").alias("ok_responses"),
                    F.coalesce("shows_found", F.lit(0)).cast("bigint").alias("shows_found"),
                    "last_ok_at"))


def show_search_rank(search_responses: DataFrame) -> DataFrame:
    """Per term and show: appearances, best and mean 1-based position."""
    items = distinct_items(SEARCH, search_responses, keep=("term_id",))
    rank = F.col("item_index") + 1
    return (items.where(F.col("id").isNotNull())
            .groupBy("term_id", F.col("id").alias("show_id"))
            .agg(F.count("*").alias("appearances"),
                 F.min(rank).cast("bigint").alias("best_rank"),
                 F.avg(rank.cast("double")).alias("avg_rank")))


def item_rows(endpoint: Endpoint, responses: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``keep``, status and message of each response with the fields of its items.

    One row for each item, and one with a NULL ``item_index`` for a response
    without items. Bodies are parsed once and go no further.
    """
    exploded = classify(endpoint, responses).select(
        *keep, "status", "message", F.posexplode_outer("items").alias("item_index", "element"))
    return exploded.select(*keep, "status", "message", F.col("item_index").cast("bigint").alias("item_index"),
                           *item_fields(endpoint, F.col("element")))


def final_rows(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The ``rows`` of the last response for each ``keys`` by ``order``, each once.

    The last one is found on these columns alone, with a maximum that shrinks
    repeated responses before the exchange. Repeated log rows collapse.
    """
    last = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.max(F.struct(*order)).alias("_last"))
    same = F.struct(*order).eqNullSafe(F.col("_last"))
    for key in keys:
        same &= F.col(key).eqNullSafe(F.col(f"_{key}"))
    return rows.join(last, same, "left_semi").dropDuplicates([*keys, *order, "item_index"])
