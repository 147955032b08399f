"""Episode and show tables merged from API responses, and what is built on them.

The episode table keeps, per episode id, the version from the latest response
(greatest requested_at, then attempt, then request_id, then item position).
The merge is a ``max`` over a struct led by that ordering, so it is
insensitive to arrival order and repeated rows, and aggregates partially
before the exchange: a hot show fetched thousands of times shrinks to one row
per episode and partition before anything moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandcast.functions import cells
from brandcast.functions.responses import EPISODES, SEARCH
from brandcast.functions.text import normal_form, words
from brandcast.operators.responses import classify, flatten_items
from brandcast.session import written_once

VERSION_ORDER = ["requested_at", "attempt", "request_id", "item_index"]
EPISODE_FIELDS = EPISODES.field_names
EPISODE_TABLE_COLUMNS = EPISODE_FIELDS + ["show_id", "fetched_at"]


def episode_items(episode_responses: DataFrame) -> DataFrame:
    """Items of every ok response with their response's ordering keys.

    Repeated log rows are not removed: they carry identical items, which the
    latest-version merge absorbs.
    """
    classified = classify(EPISODES, episode_responses)
    return flatten_items(EPISODES, classified,
                         keep=("request_id", "attempt", "requested_at", "show_id"))


def latest_version(items: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Per ``key``, the item with the greatest version order: that order and ``fields``."""
    columns = VERSION_ORDER + fields
    winner = F.max(F.struct(*columns)).alias("w")
    return (items.where(F.col(key).isNotNull()).groupBy(key).agg(winner)
            .select(key, *[F.col(f"w.{c}").alias(c) for c in columns]))


def episode_versions(episode_responses: DataFrame) -> DataFrame:
    """The latest version of every episode, with its order."""
    fields = [f for f in EPISODE_FIELDS if f != "id"] + ["show_id"]
    return latest_version(episode_items(episode_responses), "id", fields)


def episode_columns(versions: DataFrame) -> DataFrame:
    """The episode table's columns of episode versions."""
    return versions.select(
        "id", "name", "description",
        cells.parse_date(F.col("release_date")).alias("release_date"),
        "duration_ms", "language", "explicit", "type", "show_id",
        F.col("requested_at").alias("fetched_at"))


def episodes_upsert(episode_responses: DataFrame) -> DataFrame:
    """The current episode table: latest version of every episode."""
    return episode_columns(episode_versions(episode_responses))


def show_items(search_responses: DataFrame) -> DataFrame:
    """Items of every ok search response with their order and search term."""
    return flatten_items(SEARCH, classify(SEARCH, search_responses),
                         keep=("request_id", "attempt", "requested_at", "term_id"))


def show_versions(items: DataFrame) -> DataFrame:
    """The latest version of every show, with its order."""
    return latest_version(items, "id", ["name", "description", "total_episodes"])


def show_columns(versions: DataFrame, terms: DataFrame) -> DataFrame:
    """The show table's columns of show versions; ``terms`` has id and term_id."""
    found_by = terms.groupBy("id").agg(F.count_distinct("term_id").alias("found_by"))
    return (versions.join(found_by, "id", "left")
            .select("id", "name", "description", "total_episodes",
                    F.coalesce("found_by", F.lit(0)).alias("found_by"),
                    F.col("requested_at").alias("fetched_at")))


def shows_upsert(search_responses: DataFrame) -> DataFrame:
    """The current show table: latest version of every show, and how many
    search terms found it."""
    items = show_items(search_responses)
    return show_columns(show_versions(items), items.where(F.col("id").isNotNull()))


def episode_change_history(episode_responses: DataFrame,
                           chunk_seconds: int = 3600) -> DataFrame:
    """One row per consecutive run of equal versions of each episode.

    Windows run over narrow rows (ordering keys and a digest of the seven
    compared fields), and never over all rows of one episode: each episode's
    timeline is cut into contiguous chunks of ``chunk_seconds``, windows run
    per (id, chunk), and chunk boundaries are stitched from one summary row
    per chunk. An episode fetched in a third of all responses still spreads
    over many tasks. Names and descriptions are joined back only for rows
    that start a version.
    """
    # A repeated log row repeats its items with the same ordering keys and
    # digest, so it never starts a version; only the join back can see it twice.
    # Items are read several times, so the bodies are parsed into a table first.
    items = written_once(episode_items(episode_responses).where(F.col("id").isNotNull()), "episode-items")
    compared = [f for f in EPISODE_FIELDS if f != "id"]
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in compared]),
                              {"ignoreNullFields": "false"}), 256)
    chunk = F.floor(F.unix_micros("requested_at") / F.lit(chunk_seconds * 1_000_000))
    narrow = items.select("id", *VERSION_ORDER, digest.alias("digest"), chunk.alias("chunk"))
    order = [F.col(c) for c in VERSION_ORDER]

    # Previous digest: inside the chunk from the window, for a chunk's first
    # row from the last row of the nearest earlier chunk.
    in_chunk = Window.partitionBy("id", "chunk").orderBy(*order)
    local = narrow.select("*", F.lag("digest").over(in_chunk).alias("prev"),
                          (F.row_number().over(in_chunk) == 1).alias("first_in_chunk"))
    per_chunk = Window.partitionBy("id").orderBy("chunk")
    last_of_chunk = (narrow.groupBy("id", "chunk")
                     .agg(F.max(F.struct(*order, F.col("digest"))).alias("last"))
                     .select("id", "chunk",
                             F.lag("last.digest").over(per_chunk).alias("prev_chunk_digest")))
    prev = F.when(F.col("first_in_chunk"), F.col("prev_chunk_digest")).otherwise(F.col("prev"))
    starts = (local.join(last_of_chunk, ["id", "chunk"])
              .where(prev.isNull() | (prev != F.col("digest")))
              .select("id", "chunk", *VERSION_ORDER))

    # Version numbers: starts before this chunk plus the position inside it.
    # valid_to: the next start inside the chunk, else the first start of the
    # next chunk that has one.
    starts_in_chunk = Window.partitionBy("id", "chunk").orderBy(*order)
    numbered = starts.select(
        "*", F.row_number().over(starts_in_chunk).alias("pos"),
        F.lead("requested_at").over(starts_in_chunk).alias("next_in_chunk"))
    chunk_totals = (starts.groupBy("id", "chunk")
                    .agg(F.count("*").alias("n"),
                         F.min(F.struct(*order)).alias("first"))
                    .select("id", "chunk",
                            (F.coalesce(F.sum("n").over(per_chunk.rowsBetween(
                                Window.unboundedPreceding, -1)), F.lit(0))).alias("before"),
                            F.lead("first.requested_at").over(per_chunk).alias("next_chunk_start")))
    versions = (numbered.join(chunk_totals, ["id", "chunk"])
                .select("id", "request_id", "attempt", "item_index",
                        (F.col("before") + F.col("pos")).cast("bigint").alias("version"),
                        F.col("requested_at").alias("valid_from"),
                        F.coalesce("next_in_chunk", "next_chunk_start").alias("valid_to")))
    text = items.select("request_id", "attempt", "item_index", "name", "description")
    return (versions.join(text, ["request_id", "attempt", "item_index"])
            .dropDuplicates(["id", "version"])
            .select("id", "version", "valid_from", "valid_to", "name", "description"))


def episode_duration_stats(episodes: DataFrame) -> DataFrame:
    explicit_known = F.col("explicit").isNotNull()
    return episodes.groupBy("show_id").agg(
        F.count("id").alias("episodes"),
        F.min("duration_ms").alias("min_ms"), F.max("duration_ms").alias("max_ms"),
        F.avg(F.col("duration_ms").cast("double")).alias("avg_ms"),
        F.try_divide(F.count_if(F.col("explicit")).cast("double"),
                     F.count_if(explicit_known).cast("double")).alias("explicit_share"))


def episodes_by_release_month(episodes: DataFrame) -> DataFrame:
    return (episodes.where(F.col("release_date").isNotNull())
            .groupBy("show_id",
                     F.year("release_date").cast("bigint").alias("release_year"),
                     F.month("release_date").cast("bigint").alias("release_month"))
            .agg(F.count("id").alias("episodes"),
                 F.coalesce(F.sum("duration_ms"), F.lit(0)).cast("bigint").alias("duration_ms")))


def language_mix_by_show(episodes: DataFrame) -> DataFrame:
    """Share of each language (NULL is its own group) among a show's episodes.

    Show totals are a second aggregate joined back on the show id."""
    per_language = episodes.groupBy("show_id", "language").agg(F.count("id").alias("episodes"))
    totals = episodes.groupBy("show_id").agg(F.count("id").alias("total"))
    return (per_language.join(totals, "show_id")
            .select("show_id", "language", "episodes",
                    (F.col("episodes").cast("double") / F.col("total").cast("double"))
                    .alias("share")))


def approx_duration_quantiles(episodes: DataFrame, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("duration_ms", [0.5, 0.9], accuracy)
    return (episodes.where(F.col("duration_ms").isNotNull()).groupBy("show_id")
            .agg(F.count("*").alias("episodes"), q.alias("q"))
            .select("show_id", "episodes", F.col("q")[0].cast("bigint").alias("median_ms"),
                    F.col("q")[1].cast("bigint").alias("p90_ms")))


def approx_distinct_episodes_by_show(episode_responses: DataFrame) -> DataFrame:
    """HyperLogLog++ estimate of distinct episode ids returned per show."""
    return (episode_items(episode_responses).where(F.col("id").isNotNull())
            .groupBy("show_id")
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("id", 16)), F.lit(0)).alias("distinct_episodes")))


def show_coverage(shows: DataFrame, episodes: DataFrame) -> DataFrame:
    found = episodes.groupBy("show_id").agg(F.count("id").alias("episodes_found"))
    return (shows.select(F.col("id").alias("show_id"), "total_episodes")
            .join(found, "show_id", "left")
            .select("show_id", "total_episodes",
                    F.coalesce("episodes_found", F.lit(0)).cast("bigint").alias("episodes_found"),
                    F.when(F.col("total_episodes") != 0,
                           F.coalesce("episodes_found", F.lit(0)).cast("double")
                           / F.col("total_episodes").cast("double")).alias("coverage")))


def duplicate_descriptions(episodes: DataFrame) -> DataFrame:
    """Normal forms of descriptions shared by two or more episodes."""
    normal = normal_form(F.col("description"))
    return (episodes.select("id", normal.alias("normal_form"))
            .where(F.col("normal_form").isNotNull() & (F.col("normal_form") != ""))
            .groupBy("normal_form")
            .agg(F.array_sort(F.collect_set("id")).alias("ids"))
            .where(F.size("ids") >= 2)
            .select("normal_form", "ids", F.size("ids").cast("bigint").alias("episodes")))


def top_description_words(episodes: DataFrame, top: int = 20) -> DataFrame:
    """Words ranked by occurrences; ties at the cut are all kept.

    Word counts are a partial-then-final aggregate. The cut is the count of
    the ``top``-th word, found by a distributed top-k; rank is 1 plus the
    number of words with more occurrences, computed on the few distinct count
    values at or above the cut.
    """
    counts = (episodes.select(F.explode(words(F.col("description"))).alias("word"))
              .groupBy("word").agg(F.count("*").alias("occurrences")))
    cut = counts.orderBy(F.col("occurrences").desc()).limit(top).agg(
        F.min("occurrences")).scalar()
    kept = counts.where(F.col("occurrences") >= cut)
    levels = kept.groupBy("occurrences").agg(F.count("*").alias("n"))
    above = Window.orderBy(F.col("occurrences").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = levels.select("occurrences",
                          (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1)
                          .cast("bigint").alias("rank"))
    return kept.join(ranks, "occurrences").select("word", "occurrences", "rank")
