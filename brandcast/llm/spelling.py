"""Spelling variants: words that differ by one inserted, deleted or replaced letter.

All words form a trie, whose edges are a table. States (word, node, position,
edits) say how far a word has been read, at which node, and whether a letter
was changed on the way. A level joins all states with the edges that leave
their nodes. A state that ends at another word after one edit has found a
neighbour. An edge spans all letters up to the next node at which words part,
so the levels grow with the number of such nodes above a word, not with the
length of the longest word.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandcast.llm.common import ready_for_python, whole_text
from brandcast.session import scratch_path, written_once
from brandcast.sources import storage

#: Different words that a task counts before it hands their counts on.
WORDS_AT_ONCE = 500_000

STATE = "word string, node string, is_word boolean, position int, edits int"

#: Runs of these letters are words.
LETTERS = r"[A-Za-zÀ-ÿ]+"
LOWER_ASCII = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def lower_ascii(word: str) -> str:
    """``word`` with A-Z, and no other letters, in lower case."""
    return word.lower() if word.isascii() else word.translate(LOWER_ASCII)


def word_counts(docs: DataFrame, text: str = "text", letters: str = LETTERS) -> DataFrame:
    """(word, n): how often each run of ``letters`` occurs, with A-Z in lower case."""
    ready_for_python(docs.sparkSession)
    runs = re.compile(letters)

    def hand_on(counts: Counter) -> pa.RecordBatch:
        lowered = list(map(lower_ascii, counts))
        return pa.RecordBatch.from_arrays(
            [pa.array(lowered, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(runs.findall(value.as_py()))
            if len(counts) > WORDS_AT_ONCE:
                yield hand_on(counts)
                counts = Counter()
        yield hand_on(counts)

    return (docs.select(whole_text(text).alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _from(word: str | Column, start: Column, length: Column | None = None) -> Column:
    """The letters of ``word`` from 0-based ``start`` on."""
    return F.substring(word, start + 1, F.lit(1 << 30) if length is None else length)


def _edges(states: DataFrame) -> DataFrame:
    """The edges below the nodes of unedited words: node, letter (the first one
    of the edge), child, and whether the child is a word itself.

    All words that go on with the same letter share what the first and the last
    of them in alphabetical order share.
    """
    low, high = F.min("word").alias("low"), F.max("word").alias("high")
    same = F.transform(F.sequence(F.lit(1), F.length("low")),
                       lambda i: F.substring("low", i, F.lit(1)) == F.substring("high", i, F.lit(1)))
    parted = F.array_position(same, False).cast("int")
    child = F.when(parted == 0, F.col("low")).otherwise(F.substring("low", F.lit(1), parted - 1))
    return (states.where("edits = 0 AND position < length(word)")
            .groupBy("node", _from("word", F.col("position"), F.lit(1)).alias("letter")).agg(low, high)
            .select("node", "letter", child.alias("child"), (F.col("low") == child).alias("child_is_word")))


def _step(states: DataFrame, edges: DataFrame) -> DataFrame:
    """The states one level on, after an unchanged or an edited edge.

    An edit is made at the node where two words part. A pair is found once:
    from the longer word, which loses a letter, or, at equal lengths, from the
    one whose letter there comes first.
    """
    own, edge = F.col("position"), F.length("child") - F.length("node")
    letter = _from("word", own, F.lit(1))
    unread = states.where("position < length(word)")
    unedited = unread.where("edits = 0")
    shorter = (unedited.where(letter != _from("word", own + 1, F.lit(1)))
               .withColumns({"position": own + 1, "edits": F.lit(1)}))
    read = (unread.unionByName(shorter).withColumn("letter", letter).join(edges, ["node", "letter"])
            .where(_from("child", F.length("node")) == _from("word", own, edge))
            .select("word", "child", "child_is_word", own + edge, "edits"))
    replaced = (unedited.join(edges, "node").where(F.col("letter") > letter)
                .where(_from("child", F.length("node") + 1) == _from("word", own + 1, edge - 1))
                .select("word", "child", "child_is_word", own + edge, F.lit(1)))
    # A word that loses its last letter has no edge left to follow.
    ended = shorter.where("position = length(word) AND is_word").select(
        "word", "node", "is_word", F.length("node"), F.lit(-1))
    return read.union(replaced).union(ended).toDF(*states.columns)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): all pairs of ``words`` that differ by exactly one inserted,
    deleted or replaced code point, both ways round.

    ``words`` has one string column. NULLs and empty words are ignored,
    repeated words count once.
    """
    spark = words.sparkSession
    root = scratch_path(spark, "llm", "trie")
    start = words.toDF("word").where("word <> ''").distinct().select(
        "word", F.lit("").alias("node"), F.lit(False).alias("is_word"),
        F.lit(0).alias("position"), F.lit(0).alias("edits"))

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    states, level, found = written(start, "states-0"), 0, []
    while not states.where("edits >= 0 AND position < length(word)").isEmpty():
        edges = written(_edges(states), f"edges-{level}")
        level += 1
        states = written(_step(states, edges), f"states-{level}")
        found.append(f"{root}/states-{level}")
    if not found:
        return spark.createDataFrame([], "word string, near string")
    ends = spark.read.schema(STATE).parquet(*found).where(
        "edits = -1 OR (edits = 1 AND position = length(word) AND is_word)")
    pairs = written_once(ends.select(F.explode(F.array(
        F.struct("word", F.col("node").alias("near")),
        F.struct(F.col("node").alias("word"), F.col("word").alias("near")))).alias("pair"))
        .select("pair.*"), "near-words")
    storage.remove(spark, root)
    return pairs


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for each row (word, form): the last form in the chain.

    Every pass doubles the number of forms that a word has followed.
    """
    roots = written_once(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        longer = roots.join(onward, "root", "left")
        if longer.where("onward IS NOT NULL").isEmpty():
            return roots
        roots = written_once(longer.select("word", F.coalesce("onward", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, text: str = "text", min_letters: int = 6, min_count: int = 5,
                      times: int = 5, letters: str = LETTERS) -> DataFrame:
    """One row for each word of ``docs``: word, n, n_near, form, form_n, root.

    Words are runs of ``letters`` with A-Z in lower case, at least
    ``min_letters`` long, that occur at least ``min_count`` times (n). Of the
    words one edit away (n_near of them), the most frequent one is the word's
    ``form`` if it occurs at least ``times`` as often; of equally frequent ones,
    the first in code-point order. ``root`` is the form's form, and so on, or
    the word itself. A NULL text has no words; other columns are ignored; an
    empty table gives an empty result.
    """
    if times < 2:
        raise ValueError("times must be at least 2: a form must be more frequent than its variants")
    words = written_once(word_counts(docs, text, letters)
                   .where((F.length("word") >= min_letters) & (F.col("n") >= min_count)), "words")
    near = near_words(words.select("word")).join(words.select(F.col("word").alias("near"), "n"), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"),
                                    F.min(F.struct((-F.col("n")).alias("rare"), "near")).alias("best"))
    is_form = -F.col("best.rare") >= times * F.col("n")
    with_form = written_once(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.rare")).alias("form_n")), "forms")
    roots = _roots(with_form.where("form IS NOT NULL"))
    return with_form.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
