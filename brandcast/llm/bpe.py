"""Byte-level BPE: text to token ids and back.

Texts are split into words, and each distinct word's bytes are folded into
tokens: the neighbours whose joined bytes have the lowest rank are merged until
no joined pair has a rank. A Python worker folds a word once and remembers its
ids. Decoding concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandcast.llm.common import ready_for_python, whole_text

#: How the rank files' vocabularies split a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a Python worker remembers.
KNOWN_WORDS = 600_000
DOCUMENTS_AT_ONCE = 500


def read_ranks(file: str) -> dict[bytes, int]:
    """Ranks of a file with a token in base64 and its rank in each line."""
    with open(file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def fold(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word. Of equal ranks, the leftmost pair is merged first."""
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    after = list(range(1, size + 1))  # where the piece that begins here ends
    before = list(range(-1, size))  # where the piece before it begins
    current: dict[int, int] = {}  # rank of each piece joined with the next one
    pairs: list[tuple[int, int]] = []

    def look(start: int) -> None:
        current.pop(start, None)
        if start >= 0 and after[start] < size:
            rank = ranks.get(word[start:after[after[start]]])
            if rank is not None:
                current[start] = rank
                heapq.heappush(pairs, (rank, start))

    for start in range(size - 1):
        look(start)
    while pairs:
        rank, start = heapq.heappop(pairs)
        if current.get(start) != rank:
            continue
        joined = after[start]
        current.pop(joined, None)
        after[start] = after[joined]
        if after[start] < size:
            before[after[start]] = start
        look(start)
        look(before[start])
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start:after[start]]])
        start = after[start]
    return ids


class Encoder:
    """Ids of whole texts as little-endian 32-bit numbers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.known = ranks, {}
        self.words = regex.compile(WORDS)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        split = [self.words.findall(t) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        for word in set().union(*split).difference(self.known):
            self.known[word] = np.array(fold(word.encode("utf-8", "replace"), self.ranks), "<u4").tobytes()
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))


#: One encoder for each rank file and Python worker, with the words it knows.
_ENCODERS: dict[str, Encoder] = {}


def _rank_file(file: str | None) -> str:
    return file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode(docs: DataFrame, rank_file: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``ids``: the text's token ids as little-endian 32-bit numbers.

    ``rank_file`` defaults to the vocabulary for many languages in the folder
    that TOKENIZER_DIR names. No string is a special token. A NULL or empty text has
    no ids. A column of ``docs`` named ``ids`` is replaced.
    """
    ready_for_python(docs.sparkSession)
    key = _rank_file(rank_file)
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(key))
    docs = docs.drop("ids")
    schema = docs.select("*", F.lit(b"").alias("ids")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.setdefault(key, Encoder(ranks.value))
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(at, DOCUMENTS_AT_ONCE)
                texts = [t or "" for t in part.column(text).to_pylist()]
                ids = pa.array(list(encoder.encode(texts)), pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, "ids"])

    return docs.mapInArrow(run, schema)


def decode(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that its ``ids`` stand for.

    NULL ids give NULL. A column named ``decoded`` is replaced.
    """
    pieces = [token for token, _ in sorted(read_ranks(_rank_file(rank_file)).items(), key=lambda x: x[1])]
    sent = encoded.sparkSession.sparkContext.broadcast(pieces)

    @F.pandas_udf("binary")
    def join(ids: pd.Series) -> pd.Series:
        piece = sent.value.__getitem__
        return ids.map(lambda x: b"".join(map(piece, np.frombuffer(x, "<u4").tolist())), na_action="ignore")

    return encoded.withColumn("decoded", join("ids"))
