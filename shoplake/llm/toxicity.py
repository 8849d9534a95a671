"""Toxicity grades by ordinal regression on the words of a text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shoplake.llm.hashing import word_hashes
from shoplake.llm.tables import map_pandas

BUCKETS = 1 << 20
STEMS = (4, 5, 6, 7)
FIT_ROWS = 10_000


def features(texts, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(docs, buckets): the distinct hashed words and word beginnings of each text, ordered by text.

    Beginnings stand in for stems, so inflected and compound forms of a word count together.
    ``wanted`` (sorted) limits the buckets.
    """
    hashes, docs = word_hashes(texts, STEMS)
    buckets = (hashes % np.uint32(BUCKETS)).astype(np.int64)
    if wanted is not None:
        known = np.zeros(BUCKETS, dtype=bool)
        known[wanted] = True
        known = known[buckets]
        buckets, docs = buckets[known], docs[known]
    pairs = np.sort(docs.astype(np.int64) * BUCKETS + buckets)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs // BUCKETS, pairs % BUCKETS


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class OrdinalModel:
    """Cumulative-link model: P(grade > k) = sigmoid(weights of the words - thresholds[k]).

    All thresholds share one weight per word, so the grades stay ordered; the
    weights of words without a clear bearing on the grade are exactly zero.
    """

    buckets: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def expected_grade(self, texts) -> np.ndarray:
        total = np.zeros(len(texts))
        for at in range(0, len(texts), 500):  # few at a time, to bound the work arrays
            docs, found = features(texts[at : at + 500], self.buckets)
            total[at : at + 500] = np.bincount(docs, weights=self.weights[np.searchsorted(self.buckets, found)], minlength=len(texts[at : at + 500]))
        return _sigmoid(total[:, None] - self.thresholds[None, :]).sum(axis=1)


def fit(docs: np.ndarray, found: np.ndarray, grades: np.ndarray, passes: int = 300, min_docs: int = 3, sparsity: float = 0.16) -> OrdinalModel:
    """Fit on the ``features`` (docs, found) of texts with integer ``grades`` from 0.

    A first fit with an L1 penalty chooses the words, a second one without it
    sets their weights, so choosing does not shrink them. The penalty is
    ``sparsity`` over the root of the number of texts, like the chance agreement
    of a word with the grades; words in fewer than ``min_docs`` texts, or that
    agree less than that, are left out. With a single grade in the data the
    model predicts that grade.
    """
    grades = np.asarray(grades, dtype=np.int64)
    n, top = len(grades), int(grades.max(initial=0))
    over = (np.arange(top)[None, :] < grades[:, None]).astype(float)  # is the grade above each threshold?
    share = np.clip(over.mean(axis=0), 1 / (n + 1), n / (n + 1)) if n else np.empty(0)
    thresholds, penalty = -np.log(share / (1 - share)), sparsity / np.sqrt(max(n, 1))
    seen = np.bincount(found, minlength=BUCKETS)
    slope = np.bincount(found, weights=(share - over).sum(axis=1)[docs], minlength=BUCKETS) / max(n, 1)
    buckets, weights, column = np.arange(BUCKETS), np.zeros(BUCKETS), found
    kept = (seen >= min_docs) & (np.abs(slope) > penalty)
    for pressure in (penalty, 0.0):
        docs, column = docs[kept[column]], (np.cumsum(kept) - 1)[column[kept[column]]]
        buckets, weights = buckets[kept], weights[kept]
        if len(buckets):
            weights, thresholds = _descend(docs, column, over, weights, thresholds, pressure, passes)
        kept = weights != 0
    return OrdinalModel(buckets, weights, thresholds)


def _descend(docs, column, over, weights, thresholds, penalty: float, passes: int, ridge: float = 1e-4):
    """Accelerated proximal gradient steps on the likelihood of the grades; (weights, thresholds) after the last."""
    n, top = over.shape
    width = np.bincount(docs, minlength=n)
    # a word's curvature is at most its texts' share, each weighed by the number of words that move along
    curve = 0.25 * top * np.bincount(column, weights=width[docs] + 1.0, minlength=len(weights)) / n + ridge
    step, sure = 1 / curve, 4 / (width.max() + 1)
    ahead, level, before, t = weights, thresholds, (weights, thresholds), 1.0
    for _ in range(passes):
        score = np.bincount(docs, weights=ahead[column], minlength=n)
        miss = _sigmoid(score[:, None] - level[None, :]) - over
        slope = np.bincount(column, weights=miss.sum(axis=1)[docs], minlength=len(weights)) / n + ridge * ahead
        moved = ahead - step * slope
        weights = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        thresholds = np.sort(level + sure * miss.mean(axis=0))
        if (ahead - weights) @ (weights - before[0]) > 0:  # overshot: start the momentum anew
            t = 1.0
        last, t = t, (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, level = weights + (last - 1) / t * (weights - before[0]), thresholds + (last - 1) / t * (thresholds - before[1])
        before = (weights, thresholds)
    return weights, thresholds


def severity(labels: DataFrame) -> DataFrame:
    """(doc_id, grade) from the labels: 0 not toxic, 1 toxic, 2 toxic in a text that is poor besides."""
    grade = F.when(F.col("toxic") == 0, 0).when(F.col("quality") == 0, 2).otherwise(1)
    return labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", grade.alias("grade"))


def fit_on_labels(docs: DataFrame, grades: DataFrame, rows: int = FIT_ROWS) -> OrdinalModel:
    """Fit on at most ``rows`` graded documents, those whose hashed id comes first."""
    sample = grades.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    graded = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "grade")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [features([text])[1].astype("<i4").tobytes() for text in batch["text"]]
            yield pd.DataFrame({"grade": batch["grade"], "words": words})

    found = map_pandas(graded, run, "grade int, words binary").toArrow().to_pandas().sort_values(["grade", "words"])
    words = [np.frombuffer(x, dtype="<i4") for x in found["words"]]
    owner = np.repeat(np.arange(len(words), dtype=np.int32), [len(x) for x in words])
    return fit(owner, np.concatenate([np.empty(0, "<i4"), *words]), found["grade"].to_numpy())


def toxicity_scores(docs: DataFrame, model: OrdinalModel, column: str = "severity") -> DataFrame:
    """``docs`` with the expected grade of each text in ``column``, which replaces a column of that name.

    NULL and empty texts get the grade expected of a text without known words.
    """
    whole = docs.drop(column)
    schema = StructType([*whole.schema, StructField(column, DoubleType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(**{column: model.expected_grade(batch["text"].tolist())})

    return map_pandas(whole, run, schema)


def drop_toxic(docs: DataFrame, grades: DataFrame, reject_from: float = 0.5) -> DataFrame:
    """``docs`` without those of an expected grade of ``reject_from`` or more; all columns pass through.

    Without any graded document nothing is rejected.
    """
    model = fit_on_labels(docs, grades)
    kept = toxicity_scores(docs.select(F.struct("*").alias("doc"), "text"), model, "severity")
    return kept.where(F.col("severity") < reject_from).select("doc.*")
