"""Full-text search over the episode table, with BM25 scores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brandcast.functions.text import words
from brandcast.session import ship_package, written_once

#: How soon further occurrences of a word stop counting, and how much long texts are marked down.
SATURATION, LENGTH_SHARE = 1.2, 0.75
#: Episodes and queries that are searched together in one task.
EPISODES_AT_ONCE, QUERIES_AT_ONCE = 20_000, 20_000


def best_of_block(postings: pa.Table, queries: pa.Table, top: int) -> pa.Table:
    """The ``top`` episodes of a block for each query, ties at the cut included.

    ``postings`` has the words of each episode (word, episode_id, part); an
    episode's score is the sum of the parts of the query's words.
    """
    by_word = postings.group_by(["word", "episode_id"]).aggregate([("part", "sum")]).sort_by("word")
    starts = by_word["word"].combine_chunks().dictionary_encode()
    episodes = by_word["episode_id"].combine_chunks().dictionary_encode("encode")
    places, parts = episodes.indices.to_numpy(), by_word["part_sum"].to_numpy()
    ends = np.cumsum(np.bincount(starts.indices.to_numpy(), minlength=len(starts.dictionary)))
    spans = dict(zip(starts.dictionary.to_pylist(), zip([0, *ends[:-1]], ends)))
    scores = np.zeros(len(episodes.dictionary), dtype=np.int64)
    query_rows, found, found_scores = [], [], []
    for row, query in enumerate(queries["query"].to_pylist()):
        held = [slice(*spans[word]) for word in query if word in spans]
        if not held:
            continue
        for span in held:
            scores[places[span]] += parts[span]
        hits, sums = [], []
        for span in held:  # an episode is taken with the first of its words, and its score set back
            at = places[span]
            sums.append(scores[at])
            scores[at] = 0
            hits.append(at)
        at, total = np.concatenate(hits), np.concatenate(sums)
        at, total = at[total > 0], total[total > 0]
        if len(total) > top:
            kept = total >= np.partition(total, -top)[-top]
            at, total = at[kept], total[kept]
        query_rows.append(np.full(len(at), row))
        found.append(at)
        found_scores.append(total)
    joined = lambda arrays: pa.array(np.concatenate([np.empty(0, np.int64), *arrays]).astype(np.int64))
    return pa.table({"query": queries["query"].take(joined(query_rows)),
                     "episode_id": pc.take(episodes.dictionary, joined(found)), "score": joined(found_scores)})


def search_episodes(terms: DataFrame, episodes: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` episodes for each search term, ties at the cut included.

    An episode's words are those of its name and description. Terms that have
    the same words are searched once. Only words that some term asks for are
    counted by episode. Episodes are searched in blocks, and only the best of
    each block are compared with those of others, so that the matches of a
    frequent word are never all kept. Scores are summed as whole numbers of
    10**-15, so that equal episodes get equal scores in whatever order their
    words arrive.
    """
    ship_package(terms.sparkSession)
    text = lambda column: F.coalesce(words(F.col(column)), F.array().cast("array<string>"))
    docs = written_once(
        episodes.select(F.col("id").alias("episode_id"), F.concat(text("name"), text("description")).alias("words"))
        .withColumn("size", F.size("words")).where("size > 0"), "episode-words")
    asked = terms.select("term_id", F.array_sort(F.array_distinct(text("term"))).alias("query")).where("size(query) > 0")
    queries = asked.select("query").distinct()
    found = written_once(
        docs.select("episode_id", "size", F.explode("words").alias("word"))
        .join(queries.select(F.explode("query").alias("word")).distinct(), "word", "left_semi")
        .groupBy("word", "episode_id", "size").agg(F.count("*").alias("f")), "episode-postings")
    all_docs = docs.agg(F.struct(F.count("*").alias("n"), F.avg("size").alias("size"))).scalar()
    n = F.col("episodes")
    rarity = F.log(1 + (all_docs["n"] - n + 0.5) / (n + 0.5))
    rarities = found.groupBy("word").agg(F.count("*").alias("episodes")).select("word", rarity.alias("rarity"))
    damped = F.col("f") + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("size") / all_docs["size"])
    part = (F.col("rarity") * (SATURATION + 1) * F.col("f") / damped).cast("decimal(28,15)")

    blocks = F.greatest(F.ceil(all_docs["n"] / EPISODES_AT_ONCE), F.lit(1))
    shares = F.greatest(F.ceil(queries.agg(F.count("*")).scalar() / QUERIES_AT_ONCE), F.lit(1))
    numbers = lambda count: F.explode(F.sequence(F.lit(0).cast("bigint"), count - 1))
    postings = found.join(rarities, "word").select(
        "word", "episode_id", (part * 10**15).cast("bigint").alias("part"),
        F.pmod(F.xxhash64("episode_id"), blocks).alias("block"), numbers(shares).alias("share"))
    searched = queries.select("query", F.pmod(F.xxhash64("query"), shares).alias("share"), numbers(blocks).alias("block"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return best_of_block(left, right, top)

    best = (postings.groupBy("block", "share").cogroup(searched.groupBy("block", "share"))
            .applyInArrow(search, "query array<string>, episode_id string, score bigint")
            .withColumn("rank", F.rank().over(Window.partitionBy("query").orderBy(F.desc("score")))).where(
                F.col("rank") <= top))
    score = F.col("score").cast("decimal(20,0)") * F.lit("0.000000000000001").cast("decimal(15,15)")
    return asked.join(best, "query").select(
        "term_id", "episode_id", F.col("rank").cast("bigint").alias("rank"), score.cast("double").alias("score"))
