"""Chat formatting: exact round trips of made-up conversations."""

from __future__ import annotations

import hashlib
import random

from hypothesis import given
from hypothesis import strategies as st

from brandcast.llm import chat

PIECES = st.lists(st.sampled_from([*chat.MARKS, "\\", "<", "[", "|im_end|>", "INST]", "\n", "é", "a"]))
EVENTS = "conv_id long, message long, seq long, kind string, role string, text string"


@given(PIECES)
def test_escaping_is_reversible(pieces):
    text = "".join(pieces)
    assert chat.unescape(chat.escape(text)) == text
    assert not any(m in chat.escape(text) for m in chat.MARKS)


def test_logs_become_transcripts(spark, monkeypatch):
    random.seed(9)
    events, final = [], {}
    for conv in range(60):
        for message in range(random.randrange(1, 8) if conv else 900):
            role, text = random.choice(["user", "assistant", "system", "a\\n\nb<s>"]), ""
            for seq in range(random.randrange(1, 5)):
                kind = random.choice(["delta", "delta", "edit", "regenerate"])
                new = random.choice(["é", "", None, "</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\nx", "\\"])
                text = (text if kind == "delta" else "") + (new or "")
                events.append((conv, message, seq, kind, role if seq == 0 else None, new))
            final.setdefault(conv, []).append((role, text))
    random.shuffle(events)
    log = spark.createDataFrame(events, EVENTS)
    parts = chat.format_conversations(log)
    for row in chat.digest_conversations(parts).collect():
        turns = final.pop(row.conv_id)
        learned = "".join(t for r, t in turns if r == "assistant")
        assert row.n_turns == len(turns) and row.loss_chars == len(learned)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert row.formatted_chars > sum(len(t) for _, t in turns)
    assert not final


def test_long_conversations_come_in_parts(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(chat, "PART_CHARS", 100)
    rows = {"conv_id": [1] * 50 + [2], "message": [*range(50), 0], "kind": ["delta"] * 51,
            "role": ["assistant"] * 51, "text": [f"text {i}" for i in range(51)]}
    parts = [p for b in chat._format(iter([pa.RecordBatch.from_pydict(rows)])) for p in b.to_pylist()]
    assert [p["part"] for p in parts] == [*range(len(parts) - 1), 0]
    assert [t for p in parts for _, t in chat.read_turns(p["text"])] == rows["text"]


def test_odd_rows(spark):
    assert chat.digest_conversations(chat.format_conversations(spark.createDataFrame([], EVENTS))).collect() == []
    log = spark.createDataFrame([(None, None, None, None, None, None), (None, 1, 1, "delta", "user", "a"),
                                 (1, 1, 1, "delta", "user", "x" * 3_000_000)], EVENTS).selectExpr("*", "1 AS part")
    got = {r.conv_id: r.n_turns for r in chat.digest_conversations(chat.format_conversations(log)).collect()}
    assert got == {None: 2, 1: 1}
