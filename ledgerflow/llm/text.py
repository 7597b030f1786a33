"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column's values as Python strings; NULL becomes the empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def keep_rows(docs: DataFrame, decide) -> DataFrame:
    """Filter whole rows by ``decide(record batch) -> boolean array``, columns unchanged.

    The rows only pass through the task, so every column survives whatever its
    name is, and nothing is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(np.asarray(decide(batch), dtype=bool)))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the documents that no classifier learns from: one of four, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``max_rows`` labelled documents, chosen by a hash of the id.

    The chosen labels are few by construction, so they are broadcast and the
    documents are read once, without a shuffle.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.max(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
