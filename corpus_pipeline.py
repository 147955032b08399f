"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and the folder of input
tables. Documents have a doc_id and a text; all other columns are passed on as
they are, whatever their names, up to the packing. A NULL text counts as empty.
Every stage gives an empty result for an empty table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from brandcast.llm import packing, quotient, secrets, simhash, toxicity
from brandcast.llm.common import keeping_columns
from brandcast.llm.queries import screen_toxicity
from brandcast.session import scratch, shared_path
from brandcast.sources import storage
from brandcast.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not toxic. Rows with a NULL or repeated doc_id are judged by their text."""
    return keeping_columns(docs, lambda rows: toxicity.without_toxic(screen_toxicity(rows, folder), rows.columns))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text: the one with the largest doc_id, any one of rows that tie."""
    return quotient.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest
    doc_id. Rows with a NULL doc_id stay."""
    return simhash.one_of_each_group(docs, shingle_words=4, max_distance=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their secrets masked and n_chars brought up to date."""
    return secrets.without_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens as pieces of sequences of 4096; other columns end here."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """All stages over the folder's documents.

    The result of each stage is written before the next one reads it. A run that
    failed goes on after its last finished stage when it is started again under
    the same ``name``; a finished run returns its result. Intermediate data goes
    when a stage ends, and the stages written by this call when the run ends.
    """
    root = shared_path(spark, "corpus", name or uuid.uuid4().hex)
    docs, written = read_table(spark, folder, "documents"), []
    paths = [f"{root}/{i}-{stage.replace(' ', '-')}" for i, (stage, _) in enumerate(STAGES)]
    finished = [storage.exists(spark, f"{path}/_SUCCESS") for path in paths]
    first = max((i + 1 for i, done in enumerate(finished) if done), default=0)
    if first:
        docs = spark.read.parquet(paths[first - 1])
    for path, (_, stage) in list(zip(paths, STAGES))[first:]:
        with scratch(spark):
            stage(spark, docs, folder).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
        written.append(path)
    for path in written[:-1]:
        storage.remove(spark, path)
    return docs
