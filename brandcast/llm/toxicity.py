"""Toxicity screening with a chain of linear classifiers.

Categories are predicted one after another. Each model sees the words of a
document and the probabilities of all earlier categories, so it can use what
the categories have in common. For training, those probabilities come from
models that have not seen the document (out-of-fold predictions), as they will
not have seen the documents that are scored later.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandcast.llm.common import ready_for_python, whole_text

#: Labelled documents that a model is fitted on, at most.
SAMPLE_ROWS = 4_000
#: Words of one linear model, at most.
MODEL_WORDS = 300
FOLDS = 4
#: Probability from which a document counts as toxic.
REJECT_FROM = 0.15
STEM_BYTES = 4
SPACE = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def words_of(text: str) -> set[bytes]:
    """Distinct words of the whole text and their beginnings.

    Words are in lower case and parted by anything but letters and digits. A
    beginning, the first ``STEM_BYTES`` bytes and a star, covers inflected and
    compound forms that the sample does not hold.
    """
    words = set(text.lower().encode("utf-8", "replace").translate(SPACE).split())
    return words | {w[:STEM_BYTES] + b"*" for w in words}


@dataclass
class LinearModel:
    """Log-odds of a category: a constant, a weight for each word, and a
    weight for the log-odds of each earlier category."""

    constant: float
    words: dict[bytes, float]
    earlier: list[float]

    def log_odds(self, present: set[bytes], before: list[float]) -> float:
        found = sum(self.words[w] for w in self.words.keys() & present)
        return self.constant + found + sum(w * x for w, x in zip(self.earlier, before))


class Sample:
    """Labelled documents as lists of word numbers, without the rarest words."""

    def __init__(self, docs: list[set[bytes]]):
        counts = Counter()
        for present in docs:
            counts.update(present)
        self.words = sorted(w for w, n in counts.items() if n >= 3)
        number = {w: i for i, w in enumerate(self.words)}
        found = [[number[w] for w in present if w in number] for present in docs]
        self.docs = [np.array(x, np.int64) for x in found]

    def shares(self, rows: np.ndarray) -> np.ndarray:
        """The share of ``rows`` that hold each word."""
        held = np.concatenate([self.docs[i] for i in rows]) if len(rows) else np.zeros(0, int)
        return np.bincount(held, minlength=len(self.words)) / max(1, len(rows))

    def telling(self, rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """The words whose share differs most, in standard errors, between the classes."""
        yes, no = rows[labels == 1], rows[labels == 0]
        n_yes, n_no = max(1, len(yes)), max(1, len(no))
        a, b = self.shares(yes), self.shares(no)
        share = (a * n_yes + b * n_no + 1) / (n_yes + n_no + 2)
        z = np.abs(a - b) / np.sqrt(share * (1 - share) * (1 / n_yes + 1 / n_no))
        best = np.argsort(-z, kind="stable")[:MODEL_WORDS]
        return best[z[best] > 3]


def fit_linear(sample: Sample, rows: np.ndarray, before: np.ndarray, labels: np.ndarray,
               ridge: float = 0.1) -> LinearModel:
    """Logistic regression of ``rows`` by Newton steps on the most telling words.

    A category without any labelled document is never predicted.
    """
    if not labels.any():
        return LinearModel(-30.0, {}, [0.0] * before.shape[1])
    chosen = sample.telling(rows, labels)
    at = np.full(len(sample.words), -1)
    at[chosen] = np.arange(len(chosen))
    x = np.zeros((len(rows), 1 + len(chosen) + before.shape[1]))
    x[:, 0] = 1
    x[:, 1 + len(chosen):] = before
    for row, i in enumerate(rows):
        columns = at[sample.docs[i]]
        x[row, 1 + columns[columns >= 0]] = 1
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[0] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights += step * min(1, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-4:
            break
    words = [sample.words[i] for i in chosen]
    return LinearModel(float(weights[0]), dict(zip(words, weights[1:1 + len(words)].tolist())),
                       weights[1 + len(words):].tolist())


def fit_chain(texts: list[str], labels: np.ndarray, folds: int = FOLDS) -> list[LinearModel]:
    """One model for each column of 0/1 ``labels``, in order."""
    docs = [words_of(t) for t in texts]
    sample, everything = Sample(docs), np.arange(len(docs))
    before, models = np.zeros((len(docs), 0)), []
    for k in range(labels.shape[1]):
        models.append(fit_linear(sample, everything, before, labels[:, k]))
        if k + 1 < labels.shape[1]:
            unseen = np.zeros(len(docs))
            for f in range(folds):
                seen = everything[everything % folds != f]
                model = fit_linear(sample, seen, before[seen], labels[seen, k])
                for i in everything[f::folds]:
                    unseen[i] = model.log_odds(docs[i], before[i])
            before = np.column_stack([before, unseen])
    return models


def train(docs: DataFrame, labels: DataFrame, categories: list[str],
          sample_rows: int = SAMPLE_ROWS) -> list[LinearModel]:
    """Fit a chain on at most ``sample_rows`` labelled documents.

    ``labels`` has a doc_id and a 0/1 column for each category. The sample is
    the rows with the smallest hashes of their doc_id, so that a run can be
    repeated. Rows with a NULL label or id are not used; a NULL text is empty.
    Without documents of a category, its probability is near 0 for all texts.
    """
    chosen = (labels.select("doc_id", *categories).dropna()
              .orderBy(F.xxhash64("doc_id"), *categories).limit(sample_rows))
    rows = (docs.select("doc_id", whole_text().alias("text"))
            .join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "text", *categories).toPandas().sort_values(["doc_id", "text"]))
    return fit_chain(rows["text"].tolist(), rows[categories].to_numpy(float))


def score(docs: DataFrame, models: list[LinearModel], categories: list[str]) -> DataFrame:
    """``docs`` with the probability of each category as ``<category>_probability``.

    Whole texts are read; a NULL or empty text has no words. Columns of
    ``docs`` with the name of a result are replaced.
    """
    ready_for_python(docs.sparkSession)
    names = [f"{c}_probability" for c in categories]

    @F.pandas_udf("array<double>")
    def chain(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            present, found = words_of(text), []
            for model in models:
                found.append(model.log_odds(present, found))
            out.append(1 / (1 + np.exp(-np.clip(found, -700, 700))))
        return pd.Series(out)

    scored = docs.drop("_scores", *names).withColumn("_scores", chain(whole_text()))
    return scored.withColumns({n: F.col("_scores")[i] for i, n in enumerate(names)}).drop("_scores")


def without_toxic(scored: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns of the scored documents that are not toxic. A text
    without words, NULL included, is not toxic unless most such texts are."""
    return scored.where(F.col("toxic_probability") < REJECT_FROM).select(columns)
