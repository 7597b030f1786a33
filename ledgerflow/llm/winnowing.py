"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every run of ``GRAM`` characters is hashed with a rolling hash, and of every
``WINDOW`` neighbouring hashes the smallest is kept, the rightmost one of equals.
Two texts that share ``GRAM + WINDOW - 1`` characters in a row therefore share at
least one kept hash, and its positions tell where the shared run lies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpointed

GRAM = 16
WINDOW = 16
# Characters that are hashed at a time, so that memory does not grow with a text.
BLOCK_CHARS = 1 << 20
BASE = np.uint64(0x100000001B3)
MIX = np.uint64(0x9E3779B97F4A7C15)


def _rolling(codes: np.ndarray, size: int) -> np.ndarray:
    """Polynomial hashes of all runs of ``size`` codes, built from runs of half the length."""
    if size == 1:
        return codes
    half = size // 2
    left, right = _rolling(codes, half), _rolling(codes, size - half)
    n = len(codes) - size + 1
    with np.errstate(over="ignore"):
        return left[:n] * BASE ** np.uint64(size - half) + right[half:half + n]


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes and their positions, in text order.

    A text shorter than ``gram`` characters has one hash, that of the whole text.
    """
    gram = min(gram, max(1, len(text)))
    codes = np.frombuffer((text or "\0").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    hashes, places = [], []
    n_grams = len(codes) - gram + 1
    window = min(window, n_grams)
    for start in range(0, n_grams - window + 1, BLOCK_CHARS):
        own = _rolling(codes[start:start + BLOCK_CHARS + window + gram - 2].astype(np.uint64) + np.uint64(1), gram) * MIX
        # The position fills the low bits in falling order: the smallest value is the rightmost of equal hashes.
        low = np.uint64((1 << 21) - 1)
        keys = (own & ~low) | (low - np.arange(len(own), dtype=np.uint64))
        width = 1
        while width < window:
            step = min(width, window - width)
            keys = np.minimum(keys[:-step], keys[step:])
            width += step
        kept = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
        hashes.append(kept >> np.uint64(21))
        places.append((low - (kept & low)).astype(np.int64) + start)
    places, first = np.unique(np.concatenate(places), return_index=True)
    return np.concatenate(hashes)[first].astype(np.int64), places


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the hashes of two fingerprints that both hold (Jaccard), 1 for equal ones."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def digest(hashes: np.ndarray) -> str:
    """A short name for the whole fingerprint; equal texts have equal names."""
    return hashlib.blake2b(hashes.astype("<i8").tobytes(), digest_size=16).hexdigest()


def winnow_fingerprints(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``(doc_id, hashes, positions)`` of every row's whole text.

    NULL counts as the empty text, which has one hash like any text shorter than
    ``gram`` characters.  Repeated rows are returned each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                hashes, places = winnow(text or "", gram, window)
                yield pa.RecordBatch.from_pylist([{"doc_id": doc_id, "hashes": hashes, "positions": places}], SCHEMA)

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return plain.mapInArrow(run, "doc_id long, hashes array<long>, positions array<long>")


SCHEMA = pa.schema([("doc_id", pa.int64()), ("hashes", pa.list_(pa.int64())), ("positions", pa.list_(pa.int64()))])
RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
])
EDGE = pa.schema([*RESULT, ("part", pa.int64()), ("place", pa.int64()), ("text", pa.string())])


def _compare(doc_id: int | None, text: str, own: np.ndarray, next_text: str, next_own: np.ndarray) -> dict:
    """One result row: the text against its edited form and against the next text."""
    tail = len(text) // 4
    edited = text[:len(text) - tail] + next_text[:tail]
    changed = winnow(edited)[0]
    return {
        "doc_id": doc_id, "n_chars": len(text),
        "edited_sha256": hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
        "fingerprint": digest(own), "edited_fingerprint": digest(changed),
        "near_edited": likeness(own, changed), "near_next": likeness(own, next_own),
    }


def fingerprint_stability(docs: DataFrame) -> DataFrame:
    """How far fingerprints follow an edit: each text against an edited copy and against the next document.

    The edited copy has the last quarter of its characters replaced by the start
    of the next document in ascending ``doc_id`` order; the last document is
    followed by the first.  Rows without an id come first, rows that share an id
    are ordered by text.  NULL counts as the empty text.

    Documents are range-partitioned by id once and each task walks its sorted
    rows.  Only the first and last row of every task are left open; they are
    joined up in a second small step.
    """
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = plain.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text") \
        .withColumn("part", F.spark_partition_id().cast("long"))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = []
            for doc_id, text, part in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "part")), strict=True):
                own = winnow(text)[0]
                if held:
                    rows.append(_compare(*held, text, own))
                else:
                    rows.append({"doc_id": doc_id, "part": part, "place": 0, "text": text})
                held = (doc_id, text, own)
            yield pa.RecordBatch.from_pylist(rows, EDGE)
        if held:
            yield pa.RecordBatch.from_pylist([{"doc_id": held[0], "part": part, "place": 1, "text": held[1]}], EDGE)

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_compare(i, text, winnow(text)[0], after, winnow(after)[0])
                    for i, text, after in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "after")), strict=True)]
            yield pa.RecordBatch.from_pylist(rows, RESULT)

    kind = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")
    walked = checkpointed(ordered.mapInArrow(walk, f"{kind}, part long, place long, text string"))
    # Two rows of every task: few enough for one window over all of them.
    edges = walked.where("part IS NOT NULL").select("doc_id", "text", "part", "place")
    order = Window.orderBy("part", "place")
    first = F.first("text").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    last = edges.withColumn("after", F.coalesce(F.lead("text").over(order), first)).where("place = 1")
    return walked.where("part IS NULL").select(*RESULT.names).unionByName(
        last.select("doc_id", "text", "after").mapInArrow(close, kind))
