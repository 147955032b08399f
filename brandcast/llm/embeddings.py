"""Near-duplicate vectors by random-hyperplane hashing.

In each of several tables, a vector's signature says on which side of random
hyperplanes it lies. Vectors with equal signatures in a table are compared
exactly. The number of tables follows from the wanted recall, the length of
signatures from the number of vectors. Equal vectors are compared once, and a
signature that many vectors share is split into blocks that are compared in
pairs, so no task has to hold a whole group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from brandcast.llm.common import ready_for_python
from brandcast.llm.simhash import forest
from brandcast.operators.graph import connected_components
from brandcast.session import written_once

SIMILARITY = 0.95
#: Share of pairs of exactly that similarity that meet in at least one table.
RECALL = 0.9995
#: Vectors that share a signature by chance, on average, and vectors of a block.
PER_SIGNATURE, PER_BLOCK = 200, 2_000
ROWS_AT_ONCE = 256
SEED = 20


def hash_plan(count: int, similarity: float, recall: float = RECALL) -> tuple[int, int]:
    """Bits of a signature and number of tables for ``count`` vectors."""
    bits = min(30, max(4, math.ceil(math.log2(max(1, count / PER_SIGNATURE)))))
    meet = (1 - math.acos(similarity) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _sign(bits: int, tables: int, number: np.dtype):
    """Add the signatures in all tables; vectors of one length share hyperplanes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        powers = 1 << np.arange(bits)
        for batch in batches:
            signatures = []
            for vector in batch.column("vector").to_pylist():
                x = np.frombuffer(vector, number).astype(np.float64)
                if len(x) not in planes:
                    planes[len(x)] = np.random.default_rng([SEED, len(x)]).standard_normal(
                        (tables * bits, len(x)))
                side = (planes[len(x)] @ x > 0).reshape(tables, bits)
                signatures.append((side @ powers).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(signatures, pa.list_(pa.int32()))],
                [*batch.schema.names, "signatures"])

    return sign


def compare(table: int, blocks: np.ndarray, vectors: np.ndarray, signatures: np.ndarray,
            members: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector that no earlier table has found, weighted with the
    members of the other one, and the smallest vector it is connected with.

    Vectors of two different ``blocks`` are only compared across them.
    """
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    length = np.sqrt((unit * unit).sum(axis=1))
    links, root = np.zeros(len(unit), np.int64), np.arange(len(unit))
    across = blocks.min() != blocks.max()
    for at in range(0, len(unit), ROWS_AT_ONCE):
        part = slice(at, at + ROWS_AT_ONCE)
        near = unit[part] @ unit.T / (length[part, None] * length) >= similarity
        a, b = np.nonzero(near)
        a += at
        keep = (a < b) & ((blocks[a] != blocks[b]) | (not across))
        a, b = a[keep], b[keep]
        new = np.argmax(signatures[a] == signatures[b], axis=1) == table
        np.add.at(links, a[new], members[b[new]])
        np.add.at(links, b[new], members[a[new]])
        joined = forest(np.concatenate([a, np.arange(len(unit))]), np.concatenate([b, root]), len(unit))
        root = joined
    return links, root


def _links(distinct: DataFrame, similarity: float, number: np.dtype) -> DataFrame:
    """(node, links, root) for vectors (node, vector, members) with close ones.
    ``number`` is the type of the packed vectors' components."""
    bits, tables = hash_plan(distinct.count(), similarity)
    schema = "node long, vector binary, members long, signatures array<int>"
    signed = written_once(distinct.mapInArrow(_sign(bits, tables, number), schema), "signatures")
    bucket = ["dim", "table", "signature"]
    met = signed.select("*", F.length("vector").alias("dim"), F.posexplode("signatures").alias("table", "signature"))
    # Written first, so that Spark knows how few they are and sends them to the vectors. Sorting the vectors by
    # signature for the join would leave all blocks of a signature in one task.
    blocks = written_once(met.groupBy(*bucket).count().where(F.col("count") > PER_BLOCK)
                          .withColumn("blocks", F.ceil(F.col("count") / PER_BLOCK)).drop("count"), "blocks")
    block = F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1))).cast("int")
    other = F.sequence(F.lit(0), (F.coalesce("blocks", F.lit(1)) - 1).cast("int"))
    pairs = (met.join(blocks, bucket, "left").withColumn("block", block)
             .withColumn("other", F.explode(other))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def group(rows: pa.Table) -> pa.Table:
        column = lambda name: rows.column(name).to_numpy()
        node, dim = column("node"), rows.column("dim")[0].as_py() // number.itemsize
        vectors = np.frombuffer(b"".join(rows.column("vector").to_pylist()), number).astype(np.float64).reshape(-1, dim)
        signatures = rows.column("signatures").combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        links, root = compare(rows.column("table")[0].as_py(), column("block"), vectors, signatures,
                              column("members"), similarity)
        found = np.flatnonzero((links > 0) | (root != np.arange(len(node))))
        return pa.table({"node": node[found], "links": links[found], "root": node[root[found]]})

    return pairs.groupBy(*bucket, "low", "high").applyInArrow(group, "node long, links long, root long")


def near_duplicates(vectors: DataFrame, similarity: float = SIMILARITY, vec_id: str = "vec_id",
                    embedding: str = "embedding") -> DataFrame:
    """One row for each vector: vec_id, n_links, component_id, kept.

    Two vectors are linked if their cosine, in double precision, is at least
    ``similarity``. ``n_links`` counts the other vectors linked directly,
    copies included; ``component_id`` is the smallest vec_id reachable, and
    ``kept`` is true for it. Vectors that are NULL, empty or zero, or have NULL
    or infinite components or a NULL id, link with nothing; so do vectors of
    different lengths. Rows that repeat a vec_id are one node: they share links.
    """
    ready_for_python(vectors.sparkSession)
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"),
                          F.col(embedding).cast("array<double>").alias("vector"))
    usable = F.coalesce(
        F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    good = rows.where(usable)
    classes = written_once(good.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("members")),
                     "vectors")
    # Vectors travel in the precision in which they are stored; cosines are always in double precision.
    single = vectors.select(embedding).schema[0].dataType.elementType == FloatType()
    number = np.dtype(np.float32 if single else np.float64)
    found = written_once(_links(classes.mapInArrow(_pack_vectors(number), "node long, vector binary, members long"),
                                similarity, number), "links")
    roots = connected_components(found, "node", "root").withColumnRenamed("component", "top")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = (classes.join(links, "node", "left").join(roots, "node", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("members") - 1).alias("n_links"),
                     F.coalesce("top", "node").alias("component_id")))
    linked = good.join(known, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                       F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _pack_vectors(number: np.dtype):
    """Vectors as the bytes of their components, which are cheap to move."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.array(v, number).tobytes() for v in batch.column("vector").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(packed, pa.binary()), batch.column("members")],
                ["node", "vector", "members"])

    return pack
