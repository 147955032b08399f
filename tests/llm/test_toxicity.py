"""Accuracy of the toxicity chain on documents it has not seen."""

from __future__ import annotations

import random

import numpy as np
import pytest

from brandcast.llm import toxicity

# Made-up insults and filler for the test.
INSULTS = ["snorkbag", "grubling", "blatherwit", "dunkelhead", "mopefish"]
FILLER = [a + b for a in "the of un re con in ta so".split() for b in "tion ly er and el mo".split()]


def labelled_documents(spark, count):
    random.seed(6)
    docs, labels = [], []
    for i in range(count):
        toxic, junk = i % 5 == 0, i % 3 == 0
        words = random.choices(FILLER, k=40) + ["zzz%"] * junk
        if toxic:
            words += random.choices(INSULTS, k=2) + [random.choice(INSULTS) + random.choice(FILLER)]
        random.shuffle(words)
        docs.append((i, " ".join(words).title() if i % 2 else ", ".join(words)))
        labels.append((i, int(junk), int(toxic)))
    return (spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, junk int, toxic int"))


def test_held_out_accuracy(spark):
    docs, labels = labelled_documents(spark, 900)
    models = toxicity.train(docs, labels.where("doc_id < 600"), ["junk", "toxic"])
    assert len(models[1].earlier) == 1
    rows = toxicity.score(docs.where("doc_id >= 600"), models, ["junk", "toxic"]).join(
        labels, "doc_id").collect()
    for category in ("junk", "toxic"):
        right = sum((r[f"{category}_probability"] >= 0.5) == bool(r[category]) for r in rows)
        assert right >= 0.98 * len(rows)


def test_later_models_learn_from_predictions_for_unseen_documents(spark):
    docs, labels = labelled_documents(spark, 240)
    texts = [r.text for r in docs.orderBy("doc_id").collect()]
    known = np.array([(r.junk, r.toxic) for r in labels.orderBy("doc_id").collect()], float)
    models, folds = toxicity.fit_chain(texts, known, folds=3), 3
    words = [toxicity.words_of(t) for t in texts]
    sample, none = toxicity.Sample(words), np.zeros((len(texts), 0))
    unseen = np.zeros((len(texts), 1))
    for i in range(len(texts)):
        others = np.array([j for j in range(len(texts)) if j % folds != i % folds])
        if i < folds:
            fold = toxicity.fit_linear(sample, others, none[others], known[others, 0])
            for k in range(i, len(texts), folds):
                unseen[k] = fold.log_odds(words[k], [])
    second = toxicity.fit_linear(sample, np.arange(len(texts)), unseen, known[:, 1])
    assert models[1].words == pytest.approx(second.words) and models[1].earlier == pytest.approx(second.earlier)


def test_sample_bound_and_odd_rows(spark):
    docs, labels = labelled_documents(spark, 100)
    none = toxicity.train(docs.where("false"), labels, ["toxic"])
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "snorkbag " * 100_000)], "doc_id long, text string")
    scored = toxicity.score(odd.selectExpr("*", "1 AS toxic_probability"), none, ["toxic"])
    assert max(r.toxic_probability for r in scored.collect()) < 1e-9
    assert toxicity.without_toxic(scored, odd.columns).count() == 3
    few = toxicity.train(docs, labels, ["toxic"], sample_rows=10)
    assert toxicity.score(docs.where("false"), few, ["toxic"]).collect() == []
    nulls = labels.selectExpr("doc_id", "if(doc_id % 2 = 0, null, toxic) AS toxic")
    assert len(toxicity.train(docs, nulls, ["toxic"])) == 1
