"""Draw documents that resemble a target corpus, by importance resampling.

Words and pairs of neighbouring words are hashed into buckets. How much more
often a bucket occurs in the target texts than in all documents is its gain,
and a document's weight is the mean gain of its features. Gumbel noise on top
of the weights makes the highest scores a random draw without replacement, in
which heavy documents are more likely.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brandcast.llm.common import ready_for_python, whole_text
from brandcast.llm.ranking import add_ranks
from brandcast.session import written_once

BUCKETS = 10_000
#: Digits, letters in lower case and everything outside ASCII make up words.
TO_WORDS = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else 32 for b in range(256))


def feature_hashes(text: bytes) -> tuple[int, np.ndarray]:
    """The number of words in UTF-8 ``text``, and the CRC-32 of every word and
    of every two neighbouring words joined by a space, repeats included."""
    words = text.lower().translate(TO_WORDS).split()
    single = list(map(zlib.crc32, words))
    pairs = map(zlib.crc32, [b" " + word for word in words[1:]], single)
    return len(words), np.fromiter((*single, *pairs), np.uint32, max(0, 2 * len(words) - 1))


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in ``texts``, a table with one column."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_hashes(text.as_py())[1] % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the
    target than in the documents; every bucket counts as seen once more."""
    every, wanted = float(documents.sum() + len(documents)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * every / ((s + 1.0) * wanted)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, fixed by ``seed`` and the document's id."""
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    h = int(hashlib.sha256(name.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def _scorer(docs: DataFrame, target: DataFrame, buckets: int, seed: int) -> Column:
    """n_words, n_features, weight and score of each row of ``docs``."""
    ready_for_python(docs.sparkSession)
    text = whole_text().cast("binary").alias("text")
    gains = bucket_gains(*[bucket_counts(df.select(text), buckets) for df in (docs, target)])

    @F.pandas_udf("n_words long, n_features long, weight long, score long")
    def scored(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for doc_id, value in zip(ids, texts):
            n_words, hashes = feature_hashes(value)
            weight = int(gains[hashes % buckets].sum()) // max(1, len(hashes))
            rows.append((n_words, len(hashes), weight, weight + noise(int(doc_id) if doc_id else None, seed)))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight", "score"], dtype="int64")

    return scored(F.col("doc_id").cast("string"), text)


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20,
                     buckets: int = BUCKETS, seed: int = 7) -> DataFrame:
    """One row for each document: doc_id, n_features, weight, score, rank.

    Of the documents with at least ``min_words`` words, the ``percent`` in a
    hundred (rounded down) with the highest scores are drawn. ``rank`` is their
    place among these, with ties to the smaller doc_id; it is NULL for all
    others. ``docs`` needs doc_id and text, ``target`` text. A NULL text has no
    words; a document without words has the weight 0. Rows that repeat a doc_id
    are drawn one by one. Other columns are ignored; an empty table gives an
    empty result.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must be from 0 to 100")
    scored = written_once(docs.select("doc_id", _scorer(docs, target, buckets, seed).alias("s")).select("doc_id", "s.*"),
                    "scores")
    long_enough = F.col("n_words") >= min_words
    drawn = percent * scored.where(long_enough).count() // 100
    # Short documents come last, so that they change no rank.
    ranked = add_ranks(scored.withColumns({"_short": (~long_enough).cast("int"), "_falling": -F.col("score")}),
                       ["_short", "_falling", "doc_id"], "place")
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(long_enough & (F.col("place") <= drawn), F.col("place")).alias("rank"))
