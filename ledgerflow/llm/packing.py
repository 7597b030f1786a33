"""Packing of documents into training sequences of a fixed number of tokens.

Only how many pieces have each length is gathered: at most one number for each
length, however many documents there are.  The plan is made from these counts, after
the linear grouping scheme of Fernandez de la Vega and Lueker (1981):

1. the long pieces, sorted by length, are cut into groups of equal cardinality, and
   every length in a group is rounded up to the group's largest;
2. for these few sizes, a linear programme finds the combinations that fill
   the fewest sequences (column generation, Gilmore and Gomory 1961);
3. actual pieces take the places of the rounded ones;
4. what is left, long or short, goes in falling length to the sequence where it fits best.

The plan consists of rules "pieces number a to b of this length go to sequences
from s on, at this offset", which every task applies to its own pieces.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.byte_pairs import BytePairEncoder
from ledgerflow.session import checkpointed

CAPACITY = 2048
# Id that ends every document.
END = 0
GROUPS = 48
# Pieces longer than this share of a sequence are planned by combinations, the others fill the gaps.  Which share
# packs best depends on how many short pieces there are, so each is tried and the plan with the fewest sequences taken.
LONG_SHARES = (1 / 4, 1 / 3, 2 / 5, 1 / 2)


def best_combination(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes within ``capacity``: its value, and how often it takes each size."""
    best, takes = np.zeros(capacity + 1), []
    before = np.arange(capacity + 1)[:, None] - sizes[None, :]
    for _ in range(capacity // int(sizes.min())):
        gain = np.where(before >= 0, best[np.maximum(before, 0)] + values, -1.0)
        item = gain.argmax(axis=1)
        value = gain[np.arange(capacity + 1), item]
        takes.append(np.where(value > best + 1e-12, item, -1))
        best = np.maximum(best, value)
    counts, room = np.zeros(len(sizes), dtype=np.int64), capacity
    for item in reversed(takes):
        if item[room] >= 0:
            counts[item[room]] += 1
            room -= int(sizes[item[room]])
    return float(best[capacity]), counts


def fewest_sequences(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Combinations of sizes and how often to use each, rounded down from the optimum of the linear programme."""
    n = len(sizes)
    columns = np.diag(capacity // sizes).astype(float)
    inverse = np.linalg.inv(columns)
    for _ in range(20 * n):
        value, column = best_combination(sizes, inverse.sum(axis=0), capacity)
        if value <= 1 + 1e-9:
            break
        used, step = inverse @ demand, inverse @ column
        ratio = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        columns[:, out] = column
        inverse[out] /= step[out]
        others = np.arange(n) != out
        inverse[others] -= np.outer(step[others], inverse[out])
    times = np.floor(inverse @ demand + 1e-6).astype(np.int64)
    return [(columns[:, j].astype(np.int64), int(t)) for j, t in enumerate(times) if t > 0]


class Plan:
    """Rules for packing, filled step by step; runs of sequences with equal free space are kept together."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.rules: list[tuple[int, int, int, int, int]] = []
        self.free: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.sizes: list[int] = []

    def add_free(self, size: int, first: int, end: int) -> None:
        if size and first < end:
            if not self.free[size]:
                insort(self.sizes, size)
            self.free[size].append((first, end))

    def take_free(self, index: int) -> tuple[int, int, int]:
        size = self.sizes[index]
        first, end = self.free[size].pop()
        if not self.free[size]:
            self.sizes.pop(index)
        return size, first, end

    def combine(self, slots: list[list[tuple[int, int, int]]], times: int) -> None:
        """Fill ``times`` new sequences; each slot lists runs ``(length, first number, count)`` of as many pieces."""
        ends = [np.cumsum([count for _, _, count in slot]) for slot in slots]
        cuts = np.unique(np.concatenate([[0], *ends])).tolist()
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            offset = 0
            for slot, end in zip(slots, ends, strict=True):
                k = int(np.searchsorted(end, a, "right"))
                length, number, count = slot[k]
                self.rules.append((length, number + a - int(end[k]) + count, b - a, self.sequences + a, offset))
                offset += length
            self.add_free(self.capacity - offset, self.sequences + a, self.sequences + b)
        self.sequences += times

    def best_fit(self, length: int, number: int, count: int) -> None:
        """Put pieces of one length where the least room is left, opening sequences when they fit nowhere."""
        while count:
            index = bisect_left(self.sizes, length)
            if index == len(self.sizes):
                opened = -(-count // (self.capacity // length))
                self.add_free(self.capacity, self.sequences, self.sequences + opened)
                self.sequences += opened
                continue
            size, first, end = self.take_free(index)
            each = size // length
            whole = min(count // each, end - first)
            for runs, n in ((whole, each), (1, count - whole * each if whole < end - first else 0)):
                if runs and n:
                    for k in range(n):
                        self.rules.append((length, number + k * runs, runs, first, self.capacity - size + k * length))
                    self.add_free(size - n * length, first, first + runs)
                    number, count, first = number + n * runs, count - n * runs, first + runs
            self.add_free(size, first, end)


def plan_with_groups(counts: np.ndarray, groups: int, long_share: float) -> Plan:
    """A plan for ``counts[length]`` pieces of each length up to the capacity, with so many groups of long ones."""
    capacity = len(counts) - 1
    plan = Plan(capacity)
    left = {length: [(0, int(n))] for length, n in enumerate(counts.tolist()) if length and n}
    lengths = [x for x in sorted(left, reverse=True) if x > capacity * long_share]
    total = sum(int(counts[x]) for x in lengths)
    groups = min(groups, total)
    if groups:
        bounds = [total * g // groups for g in range(groups + 1)]
        runs: list[list[tuple[int, int, int]]] = [[] for _ in range(groups)]
        g = at = 0
        for length in lengths:
            number, n = 0, int(counts[length])
            while n:
                part = min(n, bounds[g + 1] - at)
                if part:
                    runs[g].append((length, number, part))
                number, n, at = number + part, n - part, at + part
                g += at == bounds[g + 1] and g + 1 < groups
            left.pop(length)
        sizes = np.array([run[0][0] for run in runs])
        demand = np.diff(bounds).astype(float)
        for combination, times in fewest_sequences(sizes, demand, capacity):
            slots = []
            for g in np.repeat(np.arange(groups), combination).tolist():
                if sum(n for _, _, n in runs[g]) >= times:
                    slots.append(_take(runs[g], times))
            if slots:
                plan.combine(slots, times)
        for length, number, n in (run for group in runs for run in group):
            left.setdefault(length, []).append((number, n))
    for length in sorted(left, reverse=True):
        for number, n in left[length]:
            plan.best_fit(length, number, n)
    return plan


def _take(runs: list[tuple[int, int, int]], count: int) -> list[tuple[int, int, int]]:
    """Remove the first ``count`` pieces of ``runs`` and return their runs."""
    taken = []
    while count:
        length, number, n = runs.pop(0)
        part = min(n, count)
        taken.append((length, number, part))
        if part < n:
            runs.insert(0, (length, number + part, n - part))
        count -= part
    return taken


def plan_sequences(counts: np.ndarray, groups: int = GROUPS, long_shares: tuple[float, ...] = LONG_SHARES) -> np.ndarray:
    """Rules ``(length, first number, count, first sequence, offset)`` sorted by length and number."""
    plans = [plan_with_groups(counts, groups, share) for share in long_shares]
    rules = np.array(min(plans, key=lambda plan: plan.sequences).rules, dtype=np.int64).reshape(-1, 5)
    return rules[np.lexsort((rules[:, 1], rules[:, 0]))]


PIECE_KIND = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>, nth long"


def token_pieces(docs: DataFrame, encoder: BytePairEncoder, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Every document's pieces of at most ``capacity`` tokens, with a closing token ``END`` after its last.

    Only longer documents are cut; their first piece takes what the whole ones leave.
    ``nth`` numbers the pieces of equal length within a partition.
    """
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.append(shared.value.encode(text or ""), np.uint32(END)).astype("<u4", copy=False)
                first = len(ids) % capacity or capacity
                start, end, piece = 0, min(first, len(ids)), 0
                while start < len(ids):
                    part = ids[start:end]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part), part if keep_ids else None, seen[len(part)]))
                    seen[len(part)] += 1
                    start, end, piece = end, end + capacity, piece + 1
            yield _batch(rows)

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return plain.mapInArrow(run, PIECE_KIND)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.int64()]
    columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
    names = [part.split()[0] for part in PIECE_KIND.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(columns, kinds, strict=True)], names)


def pack_documents(
    docs: DataFrame, encoder: BytePairEncoder, capacity: int = CAPACITY, keep_ids: bool = False
) -> DataFrame:
    """Each piece of each document with its sequence and its offset there.

    Returns ``(doc_id, piece, start, length, ids_crc32, ids, sequence_id, offset)``;
    ``ids`` is NULL unless ``keep_ids``, which ``packed_sequences`` needs.  A NULL or
    empty text is one piece that holds the closing token alone.  Repeated rows are
    packed each, rows without an id too, and other columns are ignored.
    """
    pieces = checkpointed(token_pieces(docs, encoder, capacity, keep_ids).withColumn("part", F.spark_partition_id()))
    by_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in by_part.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    rules = docs.sparkSession.sparkContext.broadcast(plan_sequences(counts))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = by_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Lengths and numbers in one sortable key.
        lengths, numbers, _, sequences, offsets = rules.value.T
        keys = lengths * (1 << 50) + numbers
        for batch in batches:
            number = batch.column("number").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy() * (1 << 50) + number, "right") - 1
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32", "ids")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequences[at] + number - numbers[at]), pa.array(offsets[at])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset"])

    numbered = pieces.join(first, ["part", "length"]).withColumn("number", F.col("nth") + F.col("before"))
    return numbered.mapInArrow(place, PIECE_KIND.replace("nth", "sequence_id") + ", offset long")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the token ids of every sequence, from pieces packed with ``keep_ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
