"""Packing: every token once, no gaps, and little padding."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from brandcast.llm import packing
from rows import SCHEMA, documents

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@given(st.lists(st.integers(1, 12), max_size=9), st.integers(0, 30))
def test_closest_fill_is_the_best_subset(lengths, room):
    counts = np.bincount(lengths, minlength=40)
    best = max(sum(c) for k in range(len(lengths) + 1) for c in combinations(lengths, k) if sum(c) <= room)
    used = packing.closest_fill(counts, room)
    assert sum(length * n for length, n in used.items()) == best
    assert all(n <= counts[length] for length, n in used.items())


def check_packed(rows, texts, window):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for i, t in enumerate(texts)}
    got, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        piece = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(got.setdefault(r.doc_id, [])) and r.length == len(piece)
        assert r.doc_tokens == len(ids[r.doc_id]) and r.ids_crc32 == zlib.crc32(r.ids)
        got[r.doc_id] += piece
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert got == ids
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= window
    assert sorted(sequences) == list(range(len(sequences)))
    return 1 - sum(map(len, ids.values())) / (len(sequences) * window)


def test_whole_texts_with_little_padding(spark):
    random.seed(7)
    words = ["Straße", "it's", "re-do", "x1", "日本語", "é", "<|endoftext|>", "a b", "\x1c", "İ", "!!"]
    texts = [None, "", " \n", "word " * 30_000, *["copy of this"] * 50]
    texts += [" ".join(random.choices(words, k=int(random.lognormvariate(5, 1)))) for _ in range(400)]
    rows = packing.pack(documents(spark, texts), TOKENIZER).collect()
    assert check_packed(rows, texts, 4096) < 0.02
    rows = packing.pack(documents(spark, texts[:9]), TOKENIZER, window=16).collect()
    check_packed(rows, texts[:9], 16)


def test_plan_uses_each_piece_once():
    random.seed(8)
    counts = np.bincount([min(256, int(random.expovariate(0.02)) + 1) for _ in range(20_000)], minlength=257)
    runs = packing.plan_windows(counts)
    firsts = Counter(length for length, *_ in runs.tolist())
    assert set(firsts) == set(np.flatnonzero(counts).tolist())
    assert len(runs) < 20_000


def test_odd_rows(spark):
    assert packing.pack(documents(spark, []), TOKENIZER).collect() == []
    docs = spark.createDataFrame([(None, "a b", None, None, 1), (1, "a", None, None, 1), (1, "a", None, None, 1)],
                                 SCHEMA).selectExpr("*", "1 AS start", "2 AS sequence_id")
    assert sorted((r.sequence_id, r.offset) for r in packing.pack(docs, TOKENIZER).collect()) == [
        (0, 0), (0, 3), (0, 5)]
