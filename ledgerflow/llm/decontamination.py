"""Benchmark passages in training documents, found by spaced seeds.

A seed mask picks five of up to ten neighbouring words and ignores the rest, so
words that were replaced inside a passage often fall on ignored positions.  The
seeds of the benchmark are joined with those of every document by their hashes,
and the words around each hit are then compared one by one.  A leak is a stretch
of ``WINDOW`` aligned words of which at least ``MIN_EQUAL`` are the same.  The two
masks together hit every such stretch, wherever its up to three replaced words are.
Items shorter than that must agree in the same share of their words, and have
shorter masks besides, which hit them wherever the replaced words are.

The benchmark is split into blocks of bounded size.  Each block is broadcast as a
table of seed hashes, and every document passes through it where it is read, so
documents are never shuffled and a passage shared by many documents is no hot key.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text import keep_rows, texts_of

MASKS = ("110111", "1100100011")
# Masks for short items, and the numbers of words of the items that need them.
SHORT_MASKS = {"1": (1, 1), "11": (2, 2), "111": (3, 3), "1111": (4, 11), "10111": (5, 11), "11011": (5, 11), "11101": (5, 11)}
WINDOW = 15
MIN_EQUAL = 12
# Words that a passage must have for a document to be dropped because of it.
DROP_WORDS = 5
# Characters of benchmark text in one broadcast block.
BLOCK_CHARS = 4_000_000
WORD = re.compile(r"\w+")
# Scripts written without spaces: Thai, Lao, Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
                      "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
# Odd multiplier that mixes word numbers into seed hashes.
MIX = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 22


def _words(text: str) -> list[str]:
    """Lower-case words; in scripts written without spaces every character is one."""
    text = text.lower()
    return WORD.findall(text if text.isascii() else UNSPACED.sub(r" \g<0> ", text))


def _seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """One hash for every position at which the whole mask fits."""
    n = max(0, len(words) - len(mask) + 1)
    out = np.zeros(n, dtype=np.uint64)
    for at, used in enumerate(mask):
        if used == "1":
            out = (out ^ words[at:at + n].astype(np.uint64)) * MIX
            out ^= out >> np.uint64(29)
    return out


class SeedTable:
    """One block of benchmark items: its word numbers, and its seeds sorted by hash."""

    def __init__(self, items: pd.DataFrame):
        self.vocabulary: dict[str, int] = {}
        self.item_ids = items["item_id"].tolist()
        numbers = [
            np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in _words(text)],
                     dtype=np.int32)
            for text in items["text"]
        ]
        self.starts = np.cumsum([0, *(len(n) for n in numbers)])
        self.words = np.concatenate([*numbers, np.zeros(0, dtype=np.int32)])
        self.sizes = np.diff(self.starts)
        item_of = np.repeat(np.arange(len(numbers)), self.sizes)
        self.seeds = []
        for mask, (least, most) in (dict.fromkeys(MASKS, (1, len(self.words))) | SHORT_MASKS).items():
            hashes = _seed_hashes(self.words, mask)
            at = np.nonzero(item_of[:len(hashes)] == item_of[len(mask) - 1:])[0] if len(hashes) else np.zeros(0, int)
            size = self.sizes[item_of[at]]
            at = at[(size >= least) & (size <= most)]
            if not len(at):
                continue
            order = np.argsort(hashes[at], kind="stable")
            may_hit = np.zeros(1 << FILTER_BITS, dtype=bool)
            may_hit[hashes[at] >> np.uint64(64 - FILTER_BITS)] = True
            self.seeds.append((mask, hashes[at][order], at[order], may_hit))

    def overlaps(self, text: str) -> list[tuple]:
        """``(item id, first word in the text, first word in the item, words, equal words)`` of every leak."""
        find = self.vocabulary.get
        doc = np.array([find(w, 0) for w in _words(text)], dtype=np.int32)
        shifts = [np.zeros((0, 2), dtype=np.int64)]
        for mask, hashes, places, may_hit in self.seeds:
            own = _seed_hashes(doc, mask)
            at = np.nonzero(may_hit[own >> np.uint64(64 - FILTER_BITS)])[0]
            low, high = (np.searchsorted(hashes, own[at], side) for side in ("left", "right"))
            count = high - low
            at, first = np.repeat(at, count), np.repeat(low - np.cumsum(count) + count, count)
            place = places[first + np.arange(len(at))]
            item = np.searchsorted(self.starts, place, "right") - 1
            # An item and the shift between both texts name an alignment; each is compared once.
            shifts.append(np.stack([item, at - (place - self.starts[item])], axis=1))
        pairs = np.unique(np.concatenate(shifts), axis=0)
        sizes = self.sizes[pairs[:, 0]]
        found = []
        # Short items may stand in a text very often, so all places of one size are compared at once.
        for size in np.unique(sizes[sizes < WINDOW]).tolist():
            item, shift = pairs[(sizes == size) & (pairs[:, 1] >= 0) & (pairs[:, 1] <= len(doc) - size)].T
            equal = sum((self.words[self.starts[item] + i] == doc[shift + i]).astype(np.int64) for i in range(size))
            leaks = np.nonzero(equal * WINDOW >= MIN_EQUAL * size)[0]
            found += [(self.item_ids[i], at, 0, size, n)
                      for i, at, n in zip(item[leaks].tolist(), shift[leaks].tolist(), equal[leaks].tolist(), strict=True)]
        for item, shift in pairs[sizes >= WINDOW]:
            words = self.words[self.starts[item]:self.starts[item + 1]]
            begin, end = max(0, -shift), min(len(words), len(doc) - shift)
            equal = words[begin:end] == doc[begin + shift:end + shift]
            if len(equal) < WINDOW:
                continue
            leaks = np.nonzero(np.convolve(equal, np.ones(WINDOW, dtype=np.int64), "valid") >= MIN_EQUAL)[0]
            if len(leaks):
                a, b = leaks[0], leaks[-1] + WINDOW
                found.append((self.item_ids[item], int(a + begin + shift), int(a + begin), int(b - a),
                              int(equal[a:b].sum())))
        return found


def seed_tables(benchmark: DataFrame) -> Iterator:
    """Broadcast seed tables that together hold the whole benchmark, each of about ``BLOCK_CHARS`` characters."""
    spark = benchmark.sparkSession
    items = benchmark.select("item_id", "text").where(F.length("text") > 0)
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield spark.sparkContext.broadcast(SeedTable(part.toPandas()))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, doc_word, item_word, n_words, n_equal)`` of every benchmark passage in a document.

    Words are runs of letters, digits and underscores, compared in lower case; in
    scripts written without spaces every character is a word.  Of items shorter
    than ``WINDOW`` the same share of all words must agree, so those of fewer than
    five words are found where they stand unchanged.  NULL and
    empty texts hold no leak.  A passage given twice in a document, or by two
    items, is reported each time; repeated rows are reported each.
    """

    def scan(table) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("doc_id").to_pylist()
                rows = [(i, *leak) for i, t in zip(ids, texts_of(batch, "text"), strict=True)
                        for leak in table.value.overlaps(t)]
                columns = list(zip(*rows, strict=True)) or [()] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, type=pa.int64()) for c in columns],
                                                 ["doc_id", "item_id", "doc_word", "item_word", "n_words", "n_equal"])

        plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        return plain.mapInArrow(run, "doc_id long, item_id long, doc_word long, item_word long, n_words long, n_equal long")

    return reduce(DataFrame.unionByName, [scan(table) for table in seed_tables(benchmark)])


def drop_leaked(docs: DataFrame, benchmark: DataFrame, min_words: int = DROP_WORDS) -> DataFrame:
    """Keep the documents that hold no benchmark passage of at least ``min_words`` words, all columns unchanged.

    ``find_leaks`` reports shorter passages too, but an item such as "Yes." stands in many documents by chance.
    """
    for table in seed_tables(benchmark):
        docs = keep_rows(docs, lambda batch, t=table: [
            all(leak[3] < min_words for leak in t.value.overlaps(x)) for x in texts_of(batch, "text")])
    return docs
