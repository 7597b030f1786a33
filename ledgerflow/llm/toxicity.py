"""Toxicity grades by cumulative-link ordinal regression on sparse word features.

Labels only say whether a document is toxic.  The words and word beginnings that
set toxic documents apart are found by their document frequencies, and a toxic
document's grade is how often they occur in it.  The model then predicts the
grade with one weight per feature, shared by all thresholds between the ordered
grades.  Word beginnings catch inflected forms that are each too rare to learn.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text import keep_rows, labelled_texts, texts_of

WORD = re.compile(r"[^\W\d_]+")
# Mentions of marked words at which a toxic document reaches grades 2 and 3; below, it has grade 1.
GRADE_MENTIONS = (3, 8)
# Labelled documents that the model is fitted on.
MAX_TRAINING_ROWS = 10_000
# Lengths of the word beginnings that serve as features beside whole words.
STEM_LENGTHS = (4, 5, 6)
# Features with the strongest evidence that may become features.
MAX_FEATURES = 256
# Least evidence, in nats, that a feature's share of toxic documents is not chance; about the logarithm of how many are tried.
MIN_EVIDENCE = 12.0
# Least share of the labelled documents that must hold a feature.
MIN_SHARE = 0.003


@dataclass
class ToxicityModel:
    """``P(grade > j) = sigmoid(weights . x - thresholds[j])`` for ordered thresholds."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def __post_init__(self):
        self.known = _Known(self.weights)

    def exceeds(self, texts: list[str]) -> np.ndarray:
        """Probabilities that each text's grade is over 0, 1 and so on, one column per threshold."""
        linear = np.array([
            sum(self.weights[f] * (1 + np.log(n)) for f, n in _mentions(text, self.known).items()) for text in texts
        ], dtype=float)
        return _sigmoid(linear[:, None] - self.thresholds[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _features(word: str) -> list[str]:
    """The word itself and its beginnings, which end in ``*``."""
    return [word, *(f"{word[:n]}*" for n in STEM_LENGTHS if len(word) > n)]


class _Known(dict):
    """Remembers for each word met which of the model's features it has."""

    def __init__(self, features):
        super().__init__()
        self.features = features

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = found = tuple(f for f in _features(word) if f in self.features)
        return found


def _mentions(text: str, known: _Known) -> Counter:
    return Counter(f for w in WORD.findall(text.lower()) for f in known[w])


def _word_evidence(labelled: DataFrame) -> DataFrame:
    """``(word, marked, evidence)`` of the words that enough labelled documents hold, by binomial deviance.

    A word counts once for each distinct pair of neighbours at its first place
    in a document, so a group of copies with one label does not pass for many
    independent documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, label in zip(texts_of(batch, "text"), batch.column("label").to_pylist(), strict=True):
                words = WORD.findall(text.lower())
                # Later assignments win, so reading backwards keeps each word's first place.
                near = {f: f"{before} {after}" for word, before, after in
                        zip(reversed(words), reversed(["", *words][:len(words)]), reversed([*words, ""][1:]), strict=True)
                        for f in _features(word)}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(near.keys(), type=pa.string()), pa.array(near.values(), type=pa.string()),
                     pa.array([label] * len(near), type=pa.int32())], ["word", "near", "toxic"])

    def term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.ln(p / q)).otherwise(0.0)

    base, share = F.col("base"), F.col("share")
    totals = labelled.agg(F.avg("label").alias("base"), F.count("*").alias("rows")).where("base > 0 AND base < 1")
    return (
        labelled.select("text", F.col("label").cast("int").alias("label"))
        .mapInArrow(run, "word string, near string, toxic int").distinct()
        .groupBy("word").agg(F.avg("toxic").alias("share"), F.count("*").alias("n")).where("n > 1")
        .join(F.broadcast(totals)).where(F.col("n") >= MIN_SHARE * F.col("rows"))
        .select("word", (share > base).alias("marked"),
                (F.col("n") * (term(share, base) + term(1 - share, 1 - base))).alias("evidence"))
    )


def _fit(x: np.ndarray, grade: np.ndarray, n_grades: int, ridge: float = 1e-5, steps: int = 4000):
    """Weights and ordered thresholds by gradient descent with momentum on the ordinal likelihood."""
    # Most documents hold no feature at all; equal rows are computed once and weighted by their number.
    rows, count = np.unique(np.column_stack([x, grade]), axis=0, return_counts=True)
    x, grade, share = rows[:, :-1], rows[:, -1].astype(int), count / count.sum()
    weights, first, gaps = np.zeros(x.shape[1]), 2.0, np.zeros(n_grades - 2)
    speed = [np.zeros_like(weights), 0.0, np.zeros_like(gaps)]
    rows = np.arange(len(grade))
    for _ in range(steps):
        thresholds = first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])
        over = np.ones((len(grade), n_grades + 1))
        over[:, 1:-1] = _sigmoid((x @ weights)[:, None] - thresholds)
        over[:, -1] = 0
        chance = np.maximum(over[rows, grade] - over[rows, grade + 1], 1e-9)
        slope = over * (1 - over)
        # Derivative of the mean log-likelihood by each threshold.
        by_threshold = np.array([
            share @ (slope[:, j + 1] * ((grade == j).astype(float) - (grade == j + 1)) / chance)
            for j in range(n_grades - 1)
        ])
        by_linear = (slope[rows, grade] - slope[rows, grade + 1]) / chance
        step = [x.T @ (share * by_linear) - ridge * weights, by_threshold.sum() - ridge * first,
                np.exp(gaps) * by_threshold[1:][::-1].cumsum()[::-1] - ridge * gaps]
        speed = [0.9 * s + g for s, g in zip(speed, step, strict=True)]
        weights, first, gaps = weights + 0.3 * speed[0], first + 0.3 * speed[1], gaps + 0.3 * speed[2]
    return weights, first + np.concatenate([[0.0], np.cumsum(np.exp(gaps))])


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit the model on at most ``max_rows`` documents that ``labels(doc_id, toxic)`` marks 0 or 1.

    Without labelled documents of both kinds, or without a word that tells them
    apart, the model has no weights and calls no text toxic.
    """
    labelled = labelled_texts(documents, labels, "toxic", max_rows)
    words = (
        _word_evidence(labelled).where(F.col("evidence") >= MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "word").limit(MAX_FEATURES).collect()
    )
    marked = {r.word for r in words if r.marked}
    if not marked:
        return ToxicityModel({}, np.full(len(GRADE_MENTIONS) + 1, 5.0))
    column = {r.word: i for i, r in enumerate(words)}
    known = _Known(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, grades = [], []
            for text, toxic in zip(texts_of(batch, "text"), batch.column("label").to_pylist(), strict=True):
                found = _mentions(text, known)
                mentions = sum(1 for w in WORD.findall(text.lower()) if not marked.isdisjoint(known[w]))
                grades.append(1 + sum(mentions >= m for m in GRADE_MENTIONS) if toxic else 0)
                rows.append([(column[w], n) for w, n in found.items()])
            yield pa.RecordBatch.from_arrays([
                pa.array(grades, type=pa.int32()),
                pa.array([[c for c, _ in r] for r in rows], type=pa.list_(pa.int32())),
                pa.array([[n for _, n in r] for r in rows], type=pa.list_(pa.int32())),
            ], ["grade", "words", "counts"])

    sparse = labelled.select("text", "label").mapInArrow(run, "grade int, words array<int>, counts array<int>").toPandas()
    x = np.zeros((len(sparse), len(column)))
    for row, (at, counts) in enumerate(zip(sparse["words"], sparse["counts"], strict=True)):
        x[row, np.asarray(at, dtype=int)] = 1 + np.log(np.maximum(1, np.asarray(counts, dtype=float)))
    weights, thresholds = _fit(x, sparse["grade"].to_numpy(), len(GRADE_MENTIONS) + 2)
    return ToxicityModel({w: float(weights[i]) for w, i in column.items()}, thresholds)


def toxicity_severity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, severity, grade, toxic)`` of every whole text.

    ``severity`` is the expected grade, ``grade`` the number of thresholds that
    the text more likely exceeds than not, and ``toxic`` tells whether that is
    at least one.  NULL and empty texts hold no toxic word and score accordingly.
    Repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            over = shared.value.exceeds(texts_of(batch, "text"))
            grade = (over >= 0.5).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(over.sum(axis=1)), pa.array(grade.astype(np.int32)), pa.array(grade > 0)],
                ["doc_id", "severity", "grade", "toxic"])

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return plain.mapInArrow(run, "doc_id long, severity double, grade int, toxic boolean")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the documents that the model does not call toxic, all columns unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return keep_rows(docs, lambda batch: shared.value.exceeds(texts_of(batch, "text"))[:, 0] < 0.5)
