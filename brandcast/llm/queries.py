"""Corpus jobs over a folder of input tables, one row for each document.

Each job runs an operator over the whole table and reports what it did with
each row, with checksums in place of texts, so that results of two runs can be
compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandcast.llm import (
    bpe, embeddings, fingerprints, packing, pii, quotient, resampling, secrets, sharding, simhash, toxicity)
from brandcast.llm.common import whole_text
from brandcast.session import written_once
from brandcast.sources.tables import read_table


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate documents by SimHash: 4-word shingles, up to 4 differing bits."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts: which row stays, and how many there are."""
    marked = quotient.mark_copies(read_table(spark, folder, "documents").select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept",
                         F.sha2(whole_text().cast("binary"), 256).alias("text_sha256"))


def screen_toxicity(docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with the probabilities of low quality and of toxicity.

    The chain predicts low quality first, since junk and insults share words;
    it is fitted on the folder's labels.
    """
    spark, categories = docs.sparkSession, ["junk", "toxic"]
    labels = read_table(spark, folder, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    models = toxicity.train(read_table(spark, folder, "documents"), labels, categories)
    return toxicity.score(docs, models, categories)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and whether it would be rejected."""
    scored = screen_toxicity(read_table(spark, folder, "documents").select("doc_id", "text"), folder)
    return scored.select("doc_id", "junk_probability", "toxic_probability",
                         (F.col("toxic_probability") >= toxicity.REJECT_FROM).alias("toxic"))


def span_digest(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, and all spans."""
    found = secrets.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in secrets.KINDS],
                        F.sha2(span_digest(known).cast("binary"), 256).alias("base_sha256"),
                        span_digest(F.col("secrets")).alias("spans"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4096 tokens."""
    return packing.pack(read_table(spark, folder, "documents").select("doc_id", "text"), with_ids=False)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with hashes of the ids and of what they decode to."""
    encoded = bpe.encode(read_table(spark, folder, "documents").select("doc_id", "text"))
    return bpe.decode(encoded).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 40 shards of near equal bytes."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.crc32(whole_text().cast("binary")).alias("text_crc32"))
    return sharding.shard(docs, 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors: links and group of each."""
    return embeddings.near_duplicates(read_table(spark, folder, "embeddings"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans."""
    found = pii.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in pii.KINDS],
                        F.sha2(span_digest(F.col("known")).cast("binary"), 256).alias("base_sha256"),
                        span_digest(F.col("personal")).alias("spans"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the ranks of the drawn quarter."""
    return resampling.importance_ranks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


#: Fingerprints of 128 bits that differ in at most so many belong to near copies.
NEAR_COPY_BITS = 6


def fingerprint_report(edited: DataFrame) -> DataFrame:
    """How well fingerprints tell revisions of a text from other texts.

    ``edited`` has a row (doc_id, text, edited, next_id) for each document, with
    a revised text and the id of another document. ``near_edited`` and
    ``near_next`` are the likeness to these two. For every 20th doc_id, n_near
    is the number of other documents whose fingerprints are those of near copies.
    """
    marked = written_once(edited.select(
        "doc_id", "next_id", F.length(whole_text()).cast("long").alias("n_chars"),
        F.sha2(whole_text("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprints.fingerprint_of(edited).alias("fingerprint"),
        fingerprints.fingerprint_of(edited, "edited").alias("edited_fingerprint")), "fingerprints")
    following = marked.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next")).dropDuplicates(
        ["next_id"])
    asked = F.col("doc_id") % 20 == 0
    # Written first, so that Spark can split the rows of a text with very many copies.
    near = written_once(fingerprints.near_counts(marked, asked, NEAR_COPY_BITS), "near-counts")
    own = F.col("fingerprint")
    return (marked.join(following, "next_id", "left").join(near, "fingerprint", "left")
            .select("doc_id", "n_chars", "edited_sha256", fingerprints.to_hex(own).alias("fingerprint"),
                    fingerprints.to_hex(F.col("edited_fingerprint")).alias("edited_fingerprint"),
                    fingerprints.likeness(own, F.col("edited_fingerprint")).alias("near_edited"),
                    fingerprints.likeness(own, F.col("next")).alias("near_next"),
                    F.when(asked, F.col("n_near") - 1).alias("n_near")))
