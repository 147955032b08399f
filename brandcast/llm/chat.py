"""Chat transcripts from event logs, formatted for training.

A log holds what happened to each message: pieces of text streamed in, edits
and regenerated answers. Logs are partitioned by conversation and sorted, each
message is folded into its final text, and the turns are written in one
template. Texts may hold anything, also the template's own marks: those are
escaped so that only real turns are marked, and reading restores them.

Rows stream through the fold. A task holds one message and one part of a
transcript at a time, however long the conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandcast.llm.common import ready_for_python

BEGIN, END = "<|im_start|>", "<|im_end|>"
#: Marks of this and other common templates, all escaped within texts.
MARKS = (BEGIN, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: Characters after which a transcript goes on in another part.
PART_CHARS = 1_000_000
ANSWERS = "assistant"
ROWS_AT_ONCE = 200

PARTS = "conv_id long, part long, text string, loss array<struct<start:long,end:long>>"
DIGEST = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
          "formatted_chars long")

_tails = "|".join(re.escape(m[1:]) for m in MARKS)
_heads = "".join(sorted({re.escape(m[0]) for m in MARKS}))
_TO_ESCAPE = re.compile(rf"([{_heads}])(\\*)(?={_tails})")
_ESCAPED = re.compile(rf"([{_heads}])\\(\\*)(?={_tails})")
_TURN = re.compile(rf"{re.escape(BEGIN)}(.*?)\n(.*?){re.escape(END)}\n", re.S)


def escape(text: str) -> str:
    """A backslash after the first character of every mark, and one more where
    there are some already, so that no mark is left and none is lost."""
    return _TO_ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _read_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """The role and text of each turn of a formatted part."""
    return ((_read_role(m[1]), unescape(m[2])) for m in _TURN.finditer(text))


def _messages(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, str]]:
    """(conversation, role, final text) of each message, from sorted events."""
    current, role, pieces = None, "", []
    for batch in batches:
        for conv, message, kind, who, text in zip(*(c.to_pylist() for c in batch.columns)):
            if current != (conv, message):
                if current:
                    yield current[0], role, "".join(pieces)
                current, role, pieces = (conv, message), "", []
            if kind in ("edit", "regenerate"):
                pieces.clear()
            pieces.append(text or "")
            role = who or role
    if current:
        yield current[0], role, "".join(pieces)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    part = None
    for conv, role, text in _messages(batches):
        if part and (part["conv_id"] != conv or part["chars"] >= PART_CHARS):
            yield part
            part = {"conv_id": conv, "part": part["part"] + 1 if part["conv_id"] == conv else 0,
                    "turns": [], "chars": 0, "loss": []}
        part = part or {"conv_id": conv, "part": 0, "turns": [], "chars": 0, "loss": []}
        head, body = f"{BEGIN}{_role(role)}\n", escape(text)
        start = part["chars"] + len(head)
        if role == ANSWERS:
            part["loss"].append({"start": start, "end": start + len(body)})
        part["turns"].append(f"{head}{body}{END}\n")
        part["chars"] += len(part["turns"][-1])
    if part:
        yield part


def _batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_AT_ONCE:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    yield pa.RecordBatch.from_pylist(held, schema)


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_PARTS = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()), ("loss", pa.list_(_SPAN))])


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _batches((p | {"text": "".join(p["turns"])} for p in _parts(batches)), _PARTS)


def format_conversations(events: DataFrame) -> DataFrame:
    """Transcripts in parts: conv_id, part (from 0), text, loss.

    ``events`` has conv_id, message (its place in the conversation), seq, kind,
    role and text. ``delta`` adds its text to the message, ``edit`` replaces
    the text, and ``regenerate`` starts it anew. Most conversations have one
    part; the parts of a very long one, put together, are its transcript.
    ``loss`` holds the spans of the part's text, in code points, that a model
    learns to write: the assistant's texts.

    A NULL text is empty and a NULL role keeps the message's role, at first an
    empty one. NULLs come first in each order; events with the same seq are
    ordered by kind and text. Other columns are ignored.
    """
    ready_for_python(events.sparkSession)
    return (events.select(F.col("conv_id").cast("long"), "message", "seq", "kind", "role", "text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "message", "seq", "kind", "text")
            .select("conv_id", "message", "kind", "role", "text").mapInArrow(_format, PARTS))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    row = None
    for batch in batches:
        for part in batch.to_pylist():
            if row is None or part["part"] == 0:
                if row:
                    yield row
                row = {"conv_id": part["conv_id"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0,
                       "turns": hashlib.sha256(), "loss": hashlib.sha256()}
            text = part["text"]
            row["formatted_chars"] += len(text)
            for turn in read_turns(text):
                row["n_turns"] += 1
                row["turns"].update("\n".join([*turn, ""]).encode("utf-8", "replace"))
            for span in part["loss"]:
                learned = unescape(text[span["start"]:span["end"]])
                row["loss_chars"] += len(learned)
                row["loss"].update(learned.encode("utf-8", "replace"))
    if row:
        yield row


def digest_conversations(parts: DataFrame) -> DataFrame:
    """One row for each conversation, read back from its parts: counts of turns,
    of characters and of characters to learn, and hashes of both texts.

    ``parts`` must come straight from ``format_conversations``, whose order
    this relies on.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((r | {"turns_sha256": r["turns"].hexdigest(), "loss_sha256": r["loss"].hexdigest()}
                         for r in _digests(batches)), schema)

    return parts.mapInArrow(read, DIGEST)
