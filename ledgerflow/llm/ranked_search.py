"""Ranked search of all documents for many queries at once.

Scores are sums over a query's terms, so queries that share terms share work.  The
sets of terms that several queries hold are mined pair by pair: the two parts that
most queries still have in common become one new part, until no two parts are
shared.  The parts form a directed acyclic graph.  For each block of documents every part is
added up once, and each query's score is the sum of its few remaining parts.

Two passes read the documents: one counts them and the queries' terms in them, one
scores.  Each task keeps only its best documents of every query.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BEST = 50
# Weight of a document's length relative to the mean one, in percent.
LENGTH_PERCENT = 50
# Characters of query text that are searched for at a time; more take further passes.
BLOCK_CHARS = 1 << 18
# Shared parts are mined within so many terms of a query at a time, so that the work does not grow with its square.
MINED_TERMS = 64
# Documents scored together.
BLOCK_DOCS = 512
# Groups in which the tasks' best documents of a query are thinned out before they meet.
SALTS = 64
# Bytes of a text with everything but letters, digits and signs outside ASCII made a space, and A-Z lower-cased.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """All terms of a UTF-8 text in order, with repeats."""
    return text.translate(TERM_BYTES).split() if text else []


def share_terms(queries: list[set[int]], n_terms: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Parts that several queries share, and the parts that make up each query.

    Parts up to ``n_terms`` are single terms.  Each later part is the sum of two earlier
    ones, listed in order.  The pair that most queries hold is joined first.
    """
    left = [set(q) for q in queries]
    holders: dict[tuple[int, int], set[int]] = defaultdict(set)
    for q, parts in enumerate(left):
        for pair in combinations(sorted(parts), 2):
            holders[pair].add(q)
    by_count: dict[int, set[tuple[int, int]]] = defaultdict(set)
    for pair, held in holders.items():
        if len(held) > 1:
            by_count[len(held)].add(pair)
    joined: list[tuple[int, int]] = []

    def change(pair: tuple[int, int], q: int, add: bool) -> None:
        held = holders[pair]
        by_count[len(held)].discard(pair)
        (held.add if add else held.discard)(q)
        if len(held) > 1:
            by_count[len(held)].add(pair)

    for count in range(max(by_count, default=1), 1, -1):
        while by_count[count]:
            pair = min(by_count[count])
            part = n_terms + len(joined)
            joined.append(pair)
            for q in sorted(holders[pair]):
                for old in pair:
                    left[q].discard(old)
                    for other in left[q]:
                        change((min(old, other), max(old, other)), q, add=False)
                for other in left[q]:
                    change((other, part), q, add=True)
                left[q].add(part)
            by_count[count].discard(pair)
            holders.pop(pair)
    return joined, [sorted(parts) for parts in left]


class QueryBlock:
    """Queries that are searched for together."""

    def __init__(self, queries: dict[int, set[bytes]]):
        self.item_ids = sorted(queries)
        self.terms = sorted(set().union(*queries.values()))
        self.number = {term: i for i, term in enumerate(self.terms)}
        asked = Counter(t for terms in queries.values() for t in terms)
        runs, owners = [], []
        for q, i in enumerate(self.item_ids):
            # Terms that many queries hold come first, so that these meet in the same run.
            ordered = sorted(queries[i], key=lambda t: (-asked[t], t))
            for start in range(0, len(ordered), MINED_TERMS):
                runs.append({self.number[t] for t in ordered[start:start + MINED_TERMS]})
                owners.append(q)
        self.joined, run_parts = share_terms(runs, len(self.terms))
        self.parts: list[list[int]] = [[] for _ in self.item_ids]
        for q, parts in zip(owners, run_parts, strict=True):
            self.parts[q] += parts

    def count(self, texts: Iterator[bytes | None]) -> np.ndarray:
        """Documents that hold each term, then documents with any term and all their terms."""
        found = np.zeros(len(self.terms) + 2, dtype=np.int64)
        for text in texts:
            terms = terms_of(text)
            found[[i for t in set(terms) if (i := self.number.get(t)) is not None]] += 1
            found[-2] += bool(terms)
            found[-1] += len(terms)
        return found

    def scores(self, texts: list[bytes | None], weights: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
        """The score of every query (rows) in every text (columns)."""
        sums = np.zeros((len(self.terms) + len(self.joined), len(texts)), dtype=np.int64)
        for column, text in enumerate(texts):
            terms = terms_of(text)
            held = Counter(filter(None.__ne__, map(self.number.get, terms)))
            if held:
                at, tf = np.array(list(held)), np.array(list(held.values()), dtype=np.int64)
                norm = 100 - LENGTH_PERCENT + LENGTH_PERCENT * len(terms) * n_docs // n_terms
                sums[at, column] = weights[at] * (1_000_000_000 * tf // (1000 * tf + 20 * norm))
        for k, (a, b) in enumerate(self.joined, len(self.terms)):
            np.add(sums[a], sums[b], out=sums[k])
        return np.stack([sums[parts].sum(axis=0) for parts in self.parts])


def query_blocks(items: DataFrame) -> Iterator[QueryBlock]:
    """The queries in blocks of bounded size.  Rows that share an id are one query with the terms of all."""
    rows = items.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), F.col("text").cast("binary"))
    queries: dict[int, set[bytes]] = defaultdict(set)
    size = 0
    for item_id, text in rows.orderBy("item_id").toLocalIterator():
        if size > BLOCK_CHARS and item_id not in queries:
            yield QueryBlock(queries)
            queries, size = defaultdict(set), 0
        queries[item_id] |= set(terms_of(bytes(text)))
        size += len(text)
    if any(queries.values()):
        yield QueryBlock(queries)


def term_weights(held: np.ndarray, n_docs: int) -> np.ndarray:
    """Rare terms weigh more: ``floor(1000 ln((2N + 2) / (2df + 1)))``."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], dtype=np.int64)


def best_of(scores: np.ndarray, ids: np.ndarray, best: int) -> np.ndarray:
    """Places of the ``best`` highest positive scores, equal ones by ascending id."""
    if len(scores) > best:
        least = np.partition(scores, len(scores) - best)[len(scores) - best]
        at = np.nonzero((scores >= least) & (scores > 0))[0]
    else:
        at = np.nonzero(scores > 0)[0]
    return at[np.lexsort((ids[at], -scores[at]))[:best]]


def _search_block(docs: DataFrame, block: QueryBlock, best: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(block)
    n_terms = len(block.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sum((shared.value.count(batch.column("text").to_pylist()) for batch in batches),
                    np.zeros(n_terms + 2, dtype=np.int64))
        at = np.nonzero(found)[0]
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["term", "n"])

    counts = np.zeros(n_terms + 2, dtype=np.int64)
    # One row for each term of the queries.
    for term, n in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    n_docs, all_terms = int(counts[-2]), int(counts[-1])
    weights = term_weights(counts[:-2], n_docs)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        kept = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in queries.item_ids]
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_DOCS):
                part = batch.slice(start, BLOCK_DOCS)
                ids = part.column("doc_id").to_numpy()
                found = queries.scores(part.column("text").to_pylist(), weights, n_docs, all_terms)
                for q in np.nonzero(found.max(axis=1, initial=0) > 0)[0].tolist():
                    if len(kept[q][0]) == best and found[q].max() < kept[q][1][-1]:
                        continue
                    both, values = np.concatenate([kept[q][0], ids]), np.concatenate([kept[q][1], found[q]])
                    at = best_of(values, both, best)
                    kept[q] = both[at], values[at]
        sizes = [len(ids) for ids, _ in kept]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.array(queries.item_ids, dtype=np.int64), sizes)),
             *(pa.array(np.concatenate([row[k] for row in kept])) for k in (0, 1))], ["item_id", "doc_id", "score"])

    candidates = docs.where("doc_id IS NOT NULL").mapInArrow(score, "item_id long, doc_id long, score long")
    return candidates.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))


def search_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: each item's ``best`` documents, equal scores by ascending id.

    A term is a run of letters, digits and signs outside ASCII, compared with A-Z in lower
    case.  NULL and blank texts match nothing, and only scores above 0 count.  Rows of ``docs``
    without an id count towards the statistics but are not returned; repeated rows are
    ranked each.  Items that share an id are one item.
    """
    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    kind = "item_id long, doc_id long, score long, salt long"
    found = [_search_block(plain, block, best) for block in query_blocks(items)]
    candidates = reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], kind)
    order = [F.desc("score"), F.asc("doc_id")]
    for keys in (["item_id", "salt"], ["item_id"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        candidates = candidates.withColumn("rank", rank).where(F.col("rank") <= best)
    return candidates.select("item_id", "rank", "doc_id", "score")
