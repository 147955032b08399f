"""BPE against an independent implementation of the same vocabulary."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from brandcast.llm import bpe
from rows import SCHEMA, documents

RANKS = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
PLAIN = tiktoken.Encoding("plain", pat_str=bpe.WORDS, mergeable_ranks=RANKS, special_tokens={})


@given(st.text(st.sampled_from("aabehtinor' 's\n\t é日1२!<|>  \x1c\x85")))
def test_ids_equal_the_plain_ones(text):
    ids = next(bpe.Encoder(RANKS).encode([text]))
    assert np.frombuffer(ids, "<u4").tolist() == PLAIN.encode_ordinary(text)


@pytest.mark.parametrize("word", ["a" * 50_000, "the" * 30_000])
def test_long_words(word):
    assert bpe.fold(word.encode(), RANKS) == PLAIN.encode_ordinary(word)


def test_round_trip(spark):
    random.seed(12)
    words = ["Straße", "it's", "  ", "日本語", "\r\n", "<|endoftext|>", "😀", "123456", "don't"]
    texts = [None, "", *[" ".join(random.choices(words, k=n)) for n in range(60)], "word " * 100_000]
    rows = bpe.decode(bpe.encode(documents(spark, texts))).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == {
        i: PLAIN.encode_ordinary(t or "") for i, t in enumerate(texts)}


def test_odd_rows(spark):
    assert bpe.decode(bpe.encode(documents(spark, []))).collect() == []
    docs = spark.createDataFrame([(None, "a", None, None, 1)] * 2, SCHEMA).selectExpr("*", "1 AS ids", "2 AS decoded")
    assert [bytes(r.decoded) for r in bpe.decode(bpe.encode(docs)).collect()] == [b"a", b"a"]
