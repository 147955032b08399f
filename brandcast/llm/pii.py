"""Personal data in texts: fixed patterns and a semi-Markov model.

The patterns find addresses, card and phone numbers in their usual form. The
model, a semi-Markov conditional random field, also finds them in unusual
forms. It scores whole spans rather than single tokens, by how many digits and
groups they have, how these are parted, what surrounds them and whether the
check digit is right. Dynamic programming over the tokens then picks the spans
and their kinds that score best together.

The model learns from a sample of the corpus itself: the patterns label it, and
features never say whether a pattern fits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandcast.llm.common import ready_for_python, whole_text

KINDS = ("email", "ip", "card", "phone")
#: Of an address, what comes before the @ and what comes behind it.
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Documents that the model is fitted on, at most, and stretches of each.
SAMPLE_ROWS, SAMPLE_STRETCHES = 1_500, 4
#: Longer stretches than this are not learnt from.
SAMPLE_LENGTH = 120
#: Tokens of one entity, at most.
ENTITY_TOKENS = 16
#: Log-odds that a span needs over leaving its tokens out.
MARGIN = 3.0
EPOCHS = 6

#: Words with a digit or an @, and what lies between them on one line.
STRETCH = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*(?:\x20[^\s0-9@]*+[0-9@]\S*)*")
NUMBER_OR_AT = re.compile("[0-9@]")
TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|\s|[^\sA-Za-z0-9]")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Addresses, found from their @, so that long words cost no more than others."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1)
        if start < at and domain:
            done = domain.end()
            yield 0, start, done
        at = text.find("@", at + 1)


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of all that the patterns find, by kind and start."""
    found = list(_emails(text))
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text)
                  if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def features(text: str, start: int, end: int) -> list[float]:
    """What a whole span and its surroundings look like."""
    span = text[start:end]
    groups = re.findall(r"[0-9]+", span)
    digits = "".join(groups)
    letters = any(c.isalpha() for c in span)
    before, after = text[start - 1:start], text[end:end + 1]
    card_like = 13 <= len(digits) <= 19
    return [
        1.0,
        "@" in span[1:-1] and span.count("@") == 1,
        "@" in span and "." in span[span.index("@"):],
        letters,
        letters and "@" not in span,
        not digits,
        0 < len(digits) < 7,
        7 <= len(digits) < 9,
        9 <= len(digits) <= 12,
        card_like,
        len(digits) > 19,
        card_like and luhn(digits),
        len(groups) == 4 and span.count(".") == 3,
        len(groups) == 4 and all(len(g) <= 3 and int(g) <= 255 for g in groups),
        len(groups) in (3, 4, 5) and not letters and "." not in span,
        span[0] in "+(",
        "(" in span and ")" in span,
        span[0] in " .,-)@:;\"'" or span[-1] in " .,-(@:;\"'+",
        before.isalnum() or before in ("@", ".", "-", "+", "_") and before != "",
        after.isalnum() or after == "@",
        " " in span,
        letters and " " in span,
        "=" in span or '"' in span or "'" in span or "/" in span,
    ]


def candidates(text: str, low: int, high: int) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Token ends of a stretch, and (first token, end token) and features of
    all its spans of at most ENTITY_TOKENS tokens that hold a digit or an @."""
    cuts = [low, *(m.end() for m in TOKEN.finditer(text, low, high))]
    spans, rows = [], []
    for i in range(len(cuts) - 1):
        if text[cuts[i]].isspace():
            continue
        useful = False
        for j in range(i + 1, min(i + ENTITY_TOKENS, len(cuts) - 1) + 1):
            useful = useful or text[cuts[j - 1]] in "0123456789@"
            if useful and not text[cuts[j - 1]].isspace():
                spans.append((i, j))
                rows.append(features(text, cuts[i], cuts[j]))
    return cuts, np.array(spans, np.int64).reshape(-1, 2), np.array(rows, float)


def _sums(spans: np.ndarray, scores: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Log of the total weight of all segmentations up to, and from, each token."""
    ahead, back = np.zeros(tokens + 1), np.zeros(tokens + 1)
    total = np.logaddexp.reduce(scores, axis=1)
    by_end = np.argsort(spans[:, 1], kind="stable")
    cut = np.searchsorted(spans[by_end, 1], np.arange(tokens + 2))
    for j in range(1, tokens + 1):
        own = by_end[cut[j]:cut[j + 1]]
        ahead[j] = np.logaddexp.reduce(np.append(ahead[spans[own, 0]] + total[own], ahead[j - 1]))
    cut = np.searchsorted(spans[:, 0], np.arange(tokens + 2))
    for i in range(tokens - 1, -1, -1):
        own = slice(cut[i], cut[i + 1])
        back[i] = np.logaddexp.reduce(np.append(back[spans[own, 1]] + total[own], back[i + 1]))
    return ahead, back


def fit(texts: list[str]) -> np.ndarray:
    """Weights (kind, feature) that make the patterns' spans the likely ones."""
    examples = []
    for text in texts:
        gold = {(a, b): k for k, a, b in pattern_spans(text)}
        for m in list(STRETCH.finditer(text))[:SAMPLE_STRETCHES]:
            if m.end() - m.start() <= SAMPLE_LENGTH:
                cuts, spans, rows = candidates(text, *m.span())
                if len(spans):
                    chosen = np.zeros((len(spans), len(KINDS)))
                    for s, (i, j) in enumerate(spans):
                        if (cuts[i], cuts[j]) in gold:
                            chosen[s, gold[cuts[i], cuts[j]]] = 1
                    examples.append((len(cuts) - 1, spans, rows, chosen))
    width = len(features("0", 0, 1))
    weights, squares = np.zeros((len(KINDS), width)), np.full((len(KINDS), width), 1e-2)
    weights[:, 0] = -4
    for _ in range(EPOCHS):
        for tokens, spans, rows, chosen in examples:
            scores = rows @ weights.T
            ahead, back = _sums(spans, scores, tokens)
            likely = np.exp(ahead[spans[:, 0], None] + scores + back[spans[:, 1], None] - ahead[-1])
            slope = (chosen - likely).T @ rows - 1e-4 * weights
            squares += slope * slope
            weights += 0.5 * slope / np.sqrt(squares)
    return weights


def model_spans(text: str, weights: np.ndarray) -> list[Span]:
    """The spans of the best segmentation of each stretch of ``text``."""
    found: list[Span] = []
    for m in STRETCH.finditer(text):
        cuts, spans, rows = candidates(text, *m.span())
        if not len(spans):
            continue
        scores = rows @ weights.T - MARGIN
        kind, score = scores.argmax(axis=1), scores.max(axis=1)
        useful = score > 0
        ends: dict[int, list[tuple[int, int, float]]] = {}
        for (i, j), k, s in zip(spans[useful].tolist(), kind[useful].tolist(), score[useful].tolist()):
            ends.setdefault(j, []).append((i, k, s))
        best, step = [0.0] * len(cuts), [None] * len(cuts)
        for j in range(1, len(cuts)):
            best[j] = best[j - 1]
            for i, k, s in ends.get(j, ()):
                if best[i] + s > best[j]:
                    best[j], step[j] = best[i] + s, (i, k)
        j = len(cuts) - 1
        while j > 0:
            if step[j]:
                i, k = step[j]
                found.append((k, cuts[i], cuts[j]))
                j = i
            else:
                j -= 1
    return found


def train(docs: DataFrame, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Fit on at most ``sample_rows`` different texts that hold digits or an @.

    The sample is the texts with the smallest hashes, so that a run can be
    repeated. Their number says how small a hash must be, so that only about
    twice the sample is looked at and sent on; of each text, only the first
    ``SAMPLE_STRETCHES`` stretches with digits or an @ are used.
    """
    held = docs.select(whole_text(text).alias("text")).where(F.col("text").rlike("[0-9]{2}|@")).select(
        "text", F.xxhash64("text").alias("order"))
    texts = held.agg(F.approx_count_distinct("order")).first()[0]
    share = min(1.0, 2 * sample_rows / max(1, texts))
    chosen = held.where(F.col("order").cast("double") <= (2 * share - 1) * 2.0**63).dropDuplicates(["order"])
    stretches = F.regexp_extract_all("text", F.lit(rf"\S{{0,20}}\x20?({STRETCH.pattern})\x20?\S{{0,20}}"), F.lit(0))
    rows = (chosen.select("order", F.concat_ws("\n", F.slice(stretches, 1, SAMPLE_STRETCHES)).alias("text"))
            .orderBy("order").limit(sample_rows).collect())
    return fit([r.text for r in rows])


def find_personal_data(docs: DataFrame, text: str = "text", weights: np.ndarray | None = None) -> DataFrame:
    """``docs`` with ``known`` and ``personal``: arrays of (kind, start, end).

    ``known`` are the patterns' spans, by kind as in KINDS and then by start;
    ``personal`` also has those spans of the model that do not overlap them.
    Positions are code points, the end exclusive. Whole texts are read; a NULL
    or empty text has no spans. Columns of ``docs`` with the name of a result
    are replaced. ``weights`` come from ``train``, by default on ``docs``.
    """
    ready_for_python(docs.sparkSession)
    weights = train(docs, text) if weights is None else weights

    def both(value: str) -> tuple[list[Span], list[Span]]:
        if not NUMBER_OR_AT.search(value):
            return [], []
        known = pattern_spans(value)
        more = [s for s in model_spans(value, weights)
                if not any(a < s[2] and s[1] < b for _, a, b in known)]
        return known, sorted(known + more)

    @F.pandas_udf("struct<known array<struct<kind int, start long, end long>>,"
                  " personal array<struct<kind int, start long, end long>>>")
    def find(texts: pd.Series) -> pd.DataFrame:
        found = [both(t) for t in texts]
        rows = [[[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in pair] for pair in found]
        return pd.DataFrame(rows, columns=["known", "personal"], index=texts.index)

    none = F.array().cast("array<struct<kind:int,start:bigint,end:bigint>>")
    named = lambda spans: F.transform(spans, lambda s: F.struct(
        F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"), s["start"].alias("start"),
        s["end"].alias("end")))
    marked = docs.drop("known", "personal", "_found").withColumn("_found", find(whole_text(text)))
    return marked.withColumns({n: named(F.coalesce(F.col("_found")[n], none))
                               for n in ("known", "personal")}).drop("_found")
