"""Personal data against plain patterns, and the model on unusual forms.

All names, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from brandcast.llm import pii
from rows import SCHEMA, documents


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    keep = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": lambda m: True,
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)": lambda m: all(int(p) <= 255 for p in m[0].split(".")),
        r"[0-9]([\x20-]?[0-9])+": lambda m: 13 <= len(digits(m)) <= 19 and pii.luhn(digits(m)),
        r"\+[0-9][\x20().0-9-]+[0-9]": lambda m: 9 <= len(digits(m)) <= 15}
    return [(k, *m.span()) for k, (p, ok) in enumerate(keep.items()) for m in re.finditer(p, text) if ok(m)]


def people(count):
    random.seed(11)
    number = lambda n: "".join(random.choices("0123456789", k=n))
    texts = []
    for _ in range(count):
        card = "4" + number(14)
        card += next(d for d in "0123456789" if pii.luhn(card + d))
        texts.append(" word é ".join(random.sample([
            f"jo.{number(2)}@mail{number(1)}.example.com", ".".join(str(random.randrange(256)) for _ in range(4)),
            card, f"+1 ({number(3)}) 555-{number(4)}", number(4), f"id={number(9)}", "in 2024"], 5)))
    return texts


def test_patterns():
    random.seed(10)
    parts = ["a", "@", ".", "b.c", "1", "255", "0256", "4111111111111111", " ", "-", "+1 (", ")", "_", "é", "\n", "٣"]
    for _ in range(3000):
        text = "".join(random.choices(parts, k=random.randrange(14)))
        assert pii.pattern_spans(text) == plain_spans(text)


def test_model_finds_spans_that_patterns_miss(spark):
    texts = people(400)
    docs = documents(spark, texts)
    weights = pii.train(docs)
    # A phone number right before a card number: the phone pattern takes both and fails.
    numbers = [re.findall(r"\+1 [^é]*-\d{4}|4\d{15}", t) for t in people(90)]
    run_on = [f"word {max(n, key=len)} {min(n, key=len)} word" for n in numbers if len(n) == 2]
    odd = ["no numbers", "in 2024 we had 12 of 1000", None, "", "x" * 300_000 + " 1", "7" * 100_000 + "@"]
    rows = pii.find_personal_data(documents(spark, run_on + odd), weights=weights).collect()
    phones = [re.search(r"\+1 \(\d{3}\) 555-\d{4}", t).span() for t in run_on]
    hits = 0
    for r in rows:
        known = [tuple(s) for s in r.known]
        if len(r.text or "") < 99_000:  # the plain patterns take minutes for long words
            assert known == [(pii.KINDS[k], a, b) for k, a, b in plain_spans(r.text or "")]
        assert set(known) <= {tuple(s) for s in r.personal}
        if r.doc_id < len(run_on):
            hits += any(s.kind == "phone" and (s.start, s.end) == phones[r.doc_id] for s in r.personal)
        else:
            assert not r.personal
    assert hits >= 0.9 * len(run_on)


def test_best_segmentation_against_all_of_them():
    rng = np.random.default_rng(12)
    width = len(pii.features("0", 0, 1))

    def best(spans, scores, start):
        """The highest sum over spans that do not overlap, from token ``start`` on."""
        return max([0.0, *[s + best(spans, scores, j) for (i, j), s in zip(spans, scores) if i >= start and s > 0]])

    for text in ["12 a4", "+1 (2) 3", "a@b.c1", "1.2.3.4", "x9-9 y8", "7 7 7 7"]:
        for _ in range(20):
            weights = rng.normal(0, 4, (len(pii.KINDS), width))
            found, total = pii.model_spans(text, weights), 0.0
            for m in pii.STRETCH.finditer(text):
                _, spans, rows = pii.candidates(text, *m.span())
                total += best(spans.tolist(), (rows @ weights.T - pii.MARGIN).max(axis=1).tolist(), 0)
            own = [np.array(pii.features(text, a, b), float) @ weights[k] - pii.MARGIN for k, a, b in found]
            assert sum(own) == pytest.approx(total)
            ends = sorted((a, b) for _, a, b in found)
            assert all(b <= c for (_, b), (c, _) in zip(ends, ends[1:]))


def test_odd_rows(spark):
    assert pii.find_personal_data(documents(spark, [])).collect() == []
    docs = spark.createDataFrame([(None, "a@b.example", None, None, 1)] * 2, SCHEMA).selectExpr("*", "1 AS known")
    assert [len(r.known) for r in pii.find_personal_data(docs).collect()] == [1, 1]
