"""Packing of tokenized documents into sequences of equal length.

Documents are cut into pieces of at most one window. Only the number of pieces
of each length matters for the plan, so the plan is made from a histogram of
at most ``window`` counts, whatever the size of the corpus. Windows are filled
by minimum bin slack: the longest piece left goes first, then a subset-sum
search over all remaining lengths picks the set that comes closest to the
window's end. A found set is used again as often as its lengths last.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain, filterfalse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandcast.llm.common import number_rows, ready_for_python, whole_text
from brandcast.session import written_once

WINDOW = 4096
END_OF_DOCUMENT = 2
PIECES = "doc_id long, start long, length long, ids binary, ids_crc32 long, doc_tokens long"
#: Words whose tokens a Python worker remembers.
KNOWN_WORDS = 600_000
DOCUMENTS_AT_ONCE = 1_000
ROWS_PER_LANE = 1_000_000


class WordTokenizer:
    """Token ids of whole texts, with the ids of known words remembered.

    For tokenizers that drop white space and case: the ids of a text are then
    those of its words in order. New words of a batch are encoded in one call.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        texts = [w.decode("utf-8", "replace") for w in words]
        found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        begins = np.fromiter((start for start, _ in found.offsets), np.int64, len(found))
        words_end = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
        cuts = (4 * np.searchsorted(begins, words_end)).tolist()
        data = np.array(found.ids, np.uint32).tobytes()
        self.known.update(zip(words, (data[a:b] for a, b in zip([0, *cuts], cuts))))

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        # Ids do not depend on case; only special tokens do.
        split = [(t if b"<|" in t else t.lower()).split() for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        if new := set(filterfalse(self.known.__contains__, chain.from_iterable(split))):
            self._learn(list(new))
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))


_TOKENIZERS: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each Python worker, with the words it knows."""
    key = hash(definition)
    if key not in _TOKENIZERS:
        _TOKENIZERS[key] = WordTokenizer(definition)
    return _TOKENIZERS[key]


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, window: int = WINDOW) -> DataFrame:
    """Every document's ids and an end-of-document id, cut every ``window`` ids."""
    ready_for_python(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([END_OF_DOCUMENT], np.uint32).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(at, DOCUMENTS_AT_ONCE)
                rows = []
                for doc, ids in zip(part.column(0).to_pylist(),
                                    tokenizer.encode(part.column(1).to_pylist())):
                    ids += end
                    for start in range(0, len(ids), 4 * window):
                        piece = ids[start:start + 4 * window]
                        rows.append((doc, start // 4, len(piece) // 4, piece, zlib.crc32(piece),
                                     len(ids) // 4))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.binary() if i == 3 else pa.int64())
                     for i, x in enumerate(zip(*rows))],
                    ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), whole_text().cast("binary")).mapInArrow(cut, PIECES)


def closest_fill(counts: np.ndarray, room: int) -> dict[int, int]:
    """Copies of each length whose sum is as large as possible within ``room``.

    Bit s of ``sums`` says that a sum of s can be made. Each length is added in
    groups of 1, 2, 4, ... copies; the sums before each group are kept, to
    find the copies of the best sum afterwards.
    """
    sums, every, steps = 1, (1 << (room + 1)) - 1, []
    for length in np.flatnonzero(counts[:room + 1])[::-1].tolist():
        left, group = min(int(counts[length]), room // length), 1
        while left and not sums >> room:
            group = min(group, left)
            steps.append((length, group, sums))
            sums |= sums << length * group & every
            left, group = left - group, group * 2
        if sums >> room:
            break
    best, used = sums.bit_length() - 1, {}
    for length, group, before in reversed(steps):
        if not before >> best & 1:
            best -= length * group
            used[length] = used.get(length, 0) + group
    return used


def plan_windows(counts: np.ndarray) -> np.ndarray:
    """Where the pieces of each length go, given ``counts[length]``.

    One row (length, first, copies, sequence, offset) for each run of pieces:
    from number ``first`` on, every ``copies`` pieces of that length lie side
    by side at ``offset`` of the next sequence, beginning with ``sequence``.
    """
    left, window = counts.copy(), len(counts) - 1
    placed, runs, sequence = np.zeros_like(counts), [], 0
    longest = window
    while True:
        while longest and not left[longest]:
            longest -= 1
        if not longest:
            return np.array(runs, np.int64).reshape(-1, 5)
        left[longest] -= 1
        used = closest_fill(left, window - longest)
        left[longest] += 1
        used[longest] = used.get(longest, 0) + 1
        times = min(int(left[length]) // copies for length, copies in used.items())
        offset = 0
        for length, copies in sorted(used.items(), reverse=True):
            runs.append((length, placed[length], copies, sequence, offset))
            placed[length] += copies * times
            left[length] -= copies * times
            offset += copies * length
        sequence += times


def pack(docs: DataFrame, tokenizer_file: str | None = None, window: int = WINDOW,
         with_ids: bool = True) -> DataFrame:
    """All documents as pieces of sequences of at most ``window`` tokens.

    One row for each piece: doc_id, start (the document's tokens before it),
    length, ids (little-endian 32-bit numbers), ids_crc32, doc_tokens,
    sequence_id and offset (its place in the sequence; no gaps). What is left
    of a sequence is for the reader to pad. ``tokenizer_file`` defaults to the
    word tokenizer in the folder that TOKENIZER_DIR names. A NULL or empty
    text has the end-of-document token only. Rows with NULL or repeated ids
    are packed like any other; an empty table gives an empty result. Other
    columns are left out, and so is ids unless ``with_ids``.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenized_pieces(docs, path, window)
    pieces = written_once((pieces if with_ids else pieces.drop("ids")).withColumn(
        "_piece", F.monotonically_increasing_id()), "pieces")
    counts = np.zeros(window + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most one row for each length
        counts[row["length"]] = row["count"]
    runs = plan_windows(counts)
    runs = docs.sparkSession.sparkContext.broadcast(runs[np.lexsort((runs[:, 1], runs[:, 0]))])

    @F.pandas_udf("struct<sequence_id long, offset long>")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        known, size = runs.value, length.to_numpy(np.int64)
        number = number.to_numpy(np.int64)
        key = lambda a, b: a * (1 << 48) + b
        run = known[np.searchsorted(key(known[:, 0], known[:, 1]), key(size, number), "right") - 1]
        turn, copy = np.divmod(number - run[:, 1], run[:, 2])
        return pd.DataFrame({"sequence_id": run[:, 3] + turn, "offset": run[:, 4] + copy * size})

    # Pieces are numbered without their ids, and the most frequent length over as many tasks as it needs.
    lanes = max(64, int(counts.max()) // ROWS_PER_LANE)
    numbered = number_rows(pieces.drop("ids"), ["length"], ["_piece"], "_number", lanes)
    placed = numbered.withColumn("_place", place("length", "_number"))
    if with_ids:
        placed = placed.join(pieces.select("_piece", "ids"), "_piece")
    columns = ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens"]
    return placed.select(*[c for c in columns if with_ids or c != "ids"], "_place.*")
