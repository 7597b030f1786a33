"""Language identification by multinomial naive Bayes over hashed character n-grams.

Letters are lower-cased and everything else counts as a space, so digits,
punctuation and markup do not speak for a language.  The model is one matrix of log-probabilities
(n-gram buckets by languages), broadcast to the tasks, which score many texts at a
time by gathering its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text import texts_of

ORDERS = 3
BUCKET_BITS = 16
# About how many documents of each language the model is fitted on.
TRAINING_ROWS = 2_000
# Characters that are hashed together; longer texts are added up from pieces of this size.
BLOCK_CHARS = 1 << 18
UNKNOWN = "und"
MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _folding() -> np.ndarray:
    """For every code point its lower-case letter, or a space when it is no letter."""
    letters = (chr(c) for c in range(0x110000))
    return np.array([ord(c.lower()[0]) if c.isalpha() else 32 for c in letters], dtype=np.uint32)


def _pieces(texts: list[str]) -> Iterator[list[tuple[int, str]]]:
    """Lists of (row, piece of its text) of about ``BLOCK_CHARS`` characters each."""
    block, size = [], 0
    for row, text in enumerate(texts):
        for start in range(0, len(text), BLOCK_CHARS):
            block.append((row, text[start:start + BLOCK_CHARS]))
            size += len(block[-1][1])
            if size >= BLOCK_CHARS:
                yield block
                block, size = [], 0
    if block:
        yield block


def _grams(pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams, one row for each order, and the ends of every piece in them.

    Each piece is set between spaces, so its n-grams do not depend on its neighbours.
    """
    joined = "".join([*(f" {p}  " for p in pieces), " "])
    codes = _folding()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)].astype(np.uint64)
    stop = np.cumsum([len(p) + 3 for p in pieces])
    start = np.concatenate([[0], stop[:-1]])
    grams, value = [], np.zeros(len(codes) - ORDERS + 1, dtype=np.uint64)
    for order in range(ORDERS):
        value = (value + codes[order:order + len(value)] + np.uint64(1)) * MIX
        grams.append((value >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    return np.stack(grams), start, stop - ORDERS + 1


@dataclass
class LanguageModel:
    """Log-probabilities of n-gram buckets (rows) in the known languages (columns)."""

    languages: list[str]
    log_probs: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        total = np.zeros((len(texts), len(self.languages)))
        letters = np.zeros(len(texts), dtype=bool)
        for block in _pieces(texts):
            rows = np.array([row for row, _ in block])
            grams, start, stop = _grams([p for _, p in block])
            # reduceat sums from each edge to the next; every other sum covers a piece, the rest its margin.
            edges = np.stack([start, stop], axis=1).ravel()
            values = sum(self.log_probs[g] for g in grams)
            np.add.at(total, rows, np.add.reduceat(values, edges, axis=0, dtype=np.float64)[::2])
            for row, piece in block:
                letters[row] = letters[row] or any(map(str.isalpha, piece))
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = total.argmax(axis=1)
        score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        names = [self.languages[b] if known else UNKNOWN for b, known in zip(best, letters, strict=True)]
        return names, np.where(letters, score, 0.0)


def fit_languages(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit the model on about ``training_rows`` documents of each language in ``labelled(doc_id, text, lang)``.

    The documents are chosen by a hash of their id.  Rows without text or
    language teach nothing; without any labelled row every text is unknown.
    """
    known = labelled.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = known.groupBy("lang").agg(F.count("*").alias("rows"))
    sample = (
        known.join(F.broadcast(sizes), "lang")
        .where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("rows") < training_rows * 1_000_000)
        .select("lang", "text").repartition(8)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for block in _pieces(texts_of(batch, "text")):
                grams, start, stop = _grams([p for _, p in block])
                for (row, _), a, b in zip(block, start, stop, strict=True):
                    own = counts.setdefault(langs[row], np.zeros(1 << BUCKET_BITS, dtype=np.int64))
                    np.add.at(own, grams[:, a:b].ravel(), 1)
        for lang, own in counts.items():
            at = np.nonzero(own)[0]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), type=pa.string()), pa.array(at), pa.array(own[at])], ["lang", "bucket", "n"])

    counted = sample.mapInArrow(run, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counted.toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.ones((1 << BUCKET_BITS, len(languages)))
    counts[table["bucket"], [languages.index(x) for x in table["lang"]]] += table["n"]
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row, from its whole text alone.

    ``score`` is the posterior probability of the predicted language.  NULL texts
    and texts without a letter are ``und`` with score 0.  Repeated rows are
    scored each; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score = shared.value.predict(texts_of(batch, "text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, type=pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return plain.mapInArrow(run, "doc_id long, lang_pred string, score double")
