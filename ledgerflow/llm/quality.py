"""Text quality by the vote of the nearest labelled documents in a latent-semantic space.

The terms of a document are the shapes of its words (how long, in which case, with
which signs), pairs of neighbouring shapes, and immediate repetitions.  They are weighted by tf-idf and projected
on the main singular vectors of the labelled documents.  Every document is then
compared with all labelled ones by exact cosine products, a block at a time, and
its nearest neighbours vote with their similarity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text import labelled_texts, texts_of

TERMS = 1024
DIMENSIONS = 48
NEIGHBOURS = 15
# Labelled documents that are compared with; their vectors are broadcast.
MAX_TRAINING_ROWS = 4_000
# Documents whose products with all labelled ones are held at a time.
BLOCK_ROWS = 512
REMEMBERED_WORDS = 1_000_000
REPEATED = 1
LETTERS = re.compile(r"[^\W\d_]+")


def _shape(word: str) -> str:
    """Letter runs as ``a``, ``Aa`` or ``AA`` with a mark for long ones, digits as ``9``, signs as they are."""
    def run(match: re.Match) -> str:
        letters = match[0]
        kind = "AA" if letters.isupper() and len(letters) > 1 else "Aa" if letters[0].isupper() else "a"
        return kind + "+" * (len(letters) > 12)

    return re.sub("[0-9]+", "9", LETTERS.sub(run, word))[:12]


class _Shapes(dict):
    """Remembers the term of each word's shape."""

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = term = 2 + crc32(_shape(word).encode("utf-8", "replace")) % (TERMS // 2 - 2)
        return term


def _term_counts(texts: list[str], shapes: _Shapes) -> np.ndarray:
    """Documents by terms; term 0 stands for a text without words."""
    counts = np.zeros((len(texts), TERMS), dtype=np.float32)
    for row, text in zip(counts, texts, strict=True):
        words = text.split()
        if not words:
            row[0] = 1
            continue
        terms = np.fromiter(map(shapes.__getitem__, words), dtype=np.int64, count=len(words))
        hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words))
        terms[1:][hashes[1:] == hashes[:-1]] = REPEATED
        pairs = TERMS // 2 + (terms[:-1] * 31 + terms[1:]) * 2654435761 % (1 << 32) * (TERMS // 2) // (1 << 32)
        row += np.bincount(terms, minlength=TERMS) + np.bincount(pairs, minlength=TERMS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class QualityModel:
    """Term weights, the projection, and the labelled documents as unit vectors."""

    idf: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def weigh(self, counts: np.ndarray) -> np.ndarray:
        """Unit tf-idf vectors; shares of a text enter by their square root, so its length does not matter."""
        return _unit(np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)) * self.idf)

    def scores(self, texts: list[str], shapes: _Shapes) -> np.ndarray:
        """Share of label 1 among the nearest labelled documents, weighted by similarity."""
        out = np.full(len(texts), 0.5)
        k = min(NEIGHBOURS, len(self.labels))
        for start in range(0, len(texts) if k else 0, BLOCK_ROWS):
            own = _unit(self.weigh(_term_counts(texts[start:start + BLOCK_ROWS], shapes)) @ self.projection)
            near = own @ self.vectors.T
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(near, best, axis=1), 0) + 1e-6
            out[start:start + BLOCK_ROWS] = (weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1)
        return out


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Place at most ``max_rows`` documents that ``labels(doc_id, quality)`` marks 0 or 1 in the latent-semantic space.

    Without labelled documents every text scores one half.
    """
    sample = labelled_texts(documents, labels, "quality", max_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = _Shapes()
        for batch in batches:
            counts = _term_counts(texts_of(batch, "text"), shapes)
            yield pa.RecordBatch.from_arrays([batch.column("label").cast(pa.int32()), pa.array([r.tobytes() for r in counts], type=pa.binary())],
                                             ["label", "counts"])

    rows = sample.select(F.col("label").cast("int").alias("label"), "text").mapInArrow(run, "label int, counts binary").toPandas()
    counts = np.frombuffer(b"".join(rows["counts"]), dtype=np.float32).reshape(-1, TERMS)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
    model = QualityModel(idf, np.zeros((TERMS, 0), np.float32), np.zeros((0, 0), np.float32), rows["label"].to_numpy(dtype=np.float32))
    if len(counts):
        weighed = model.weigh(counts)
        # The right singular vectors are the eigenvectors of the terms' products.
        model.projection = np.linalg.eigh(weighed.T @ weighed)[1][:, ::-1][:, :DIMENSIONS].astype(np.float32)
        model.vectors = _unit(weighed @ model.projection)
    return model


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """``(doc_id, score, predicted)`` of every row, from its whole text alone.

    ``predicted`` is 1 from ``threshold`` on.  NULL and empty texts are scored like
    texts without words.  Repeated rows are scored each; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = _Shapes()
        for batch in batches:
            score = shared.value.scores(texts_of(batch, "text"), shapes)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return plain.mapInArrow(run, "doc_id long, score double, predicted int")
