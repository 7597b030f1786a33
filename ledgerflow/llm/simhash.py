"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy keys.

A 64-bit fingerprint is cut into three segments of at most 23 bits and each
segment into two blocks.  When two fingerprints differ in at most four bits, at
least one segment holds no more than two of the errors while two of the four
blocks outside it hold none.  A key is therefore one segment's nearby codeword
index (see ``golay``) with two untouched blocks: 33 bits, several keys for every
choice.  Fingerprints that meet under a key are compared bit by bit, and the
links found that way are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.components import connected_components
from ledgerflow.llm.golay import codeword_keys
from ledgerflow.llm.text import texts_of
from ledgerflow.session import checkpointed, new_run_dir

HASH_SEED = 42
# First bit and width of the blocks; blocks 2k and 2k + 1 make up segment k.
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 10), (43, 11), (54, 10))
# The fuzzy keys guarantee a meeting up to this many differing bits.
MAX_BITS = 4
# Fingerprints under one key that a task compares at a time; larger groups are dealt out in pairs of blocks.
GROUP_BLOCK = 512
# Parts into which the members of every component are dealt when they learn its name.
COMPONENT_SHARES = 32


def _fingerprints(texts: list[str], shingle_words: int) -> np.ndarray:
    """64-bit fingerprints of whole texts: a bit is set when over half of the shingle hashes set it."""
    digest, hashes, sizes = xxhash.xxh64_intdigest, [], []
    for text in texts:
        words = text.encode("utf-8", "surrogatepass").lower().split()
        if len(words) > shingle_words:
            shingles = zip(*(words[i:] for i in range(shingle_words)), strict=False)
            new = [digest(b" ".join(s), HASH_SEED) for s in shingles]
        else:
            new = [digest(b" ".join(words), HASH_SEED)] if words else [0]
        hashes.append(np.array(new, dtype=np.uint64))
        sizes.append(len(new))
    out = np.zeros(len(texts), dtype=np.uint64)
    for row, (h, n) in enumerate(zip(hashes, sizes, strict=True)):
        ones = np.zeros(64, dtype=np.int64)
        for start in range(0, n, 255):
            part = h[start:start + 255]
            for bit in range(8):
                # One byte of the sum counts one bit position; 255 hashes cannot overflow it.
                lanes = np.array([((part >> np.uint64(bit)) & np.uint64(0x0101010101010101)).sum()], dtype="<u8")
                ones[bit::8] += lanes.view(np.uint8)
        out[row] = np.bitwise_or.reduce(np.where(2 * ones > n, np.uint64(1) << np.arange(64, dtype=np.uint64), 0)
                                        .astype(np.uint64))
    return out


def simhash_fingerprints(docs: DataFrame, shingle_words: int, id_type: str = "long") -> DataFrame:
    """``(doc_id, fp)``, with ids of the given type: the SimHash of every whole text as a signed 64-bit integer.

    Letters A-Z are lower-cased, words are split at ASCII white space, and
    repeated shingles count each time.  Texts with fewer words are hashed as a
    whole; NULL and wordless texts have fingerprint 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = _fingerprints(texts_of(batch, "text"), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fps)], ["doc_id", "fp"])

    plain = docs.select(F.col("doc_id").cast(id_type).alias("doc_id"), "text")
    return plain.mapInArrow(run, f"doc_id {id_type}, fp long")


def _fuzzy_keys(fps: DataFrame) -> DataFrame:
    """``(key, fp)``: every fuzzy key of every fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signed = batch.column("fp").to_numpy(zero_copy_only=False)
            fp = signed.view(np.uint64)
            blocks = [(fp >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in BLOCKS]
            choice = 0
            for segment in range(3):
                index, count = codeword_keys(blocks[2 * segment] | blocks[2 * segment + 1] << 11)
                valid = np.arange(index.shape[1])[None, :] < count[:, None]
                owner = np.nonzero(valid)[0]
                outside = [b for b in range(6) if b // 2 != segment]
                for first, second in combinations(outside, 2):
                    clean = blocks[first] << 11 | blocks[second]
                    key = choice << 40 | index[valid] << 22 | clean[owner]
                    yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(signed[owner])], ["key", "fp"])
                    choice += 1

    return fps.select("fp").mapInArrow(run, "key long, fp long")


def _spanning_links(fp: np.ndarray, group: np.ndarray, max_bits: int) -> np.ndarray:
    """Links that join what is near within each run of equal ``group`` values, without listing every pair."""
    label = np.arange(len(fp))
    links, lag = [], 1
    first = np.arange(len(fp) - 1)
    while len(first := first[first + lag < len(fp)]):
        first = first[group[first] == group[first + lag]]
        near = first[np.bitwise_count(fp[first] ^ fp[first + lag]) <= max_bits]
        near = near[label[near] != label[near + lag]]
        if len(near):
            links.append(np.stack([fp[near], fp[near + lag]]))
            low, high = np.sort(np.stack([label[near], label[near + lag]]), axis=0)
            parent = np.arange(len(fp))
            parent[high] = low
            label = parent[label]
        lag += 1
    return np.concatenate(links, axis=1) if links else np.zeros((2, 0), dtype=np.uint64)


def near_links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(a, b)``: verified links that connect all distinct fingerprints at ``max_bits`` or fewer differing bits.

    ``fps(fp)`` must hold distinct fingerprints.  The links span the same
    components as the full list of near pairs but are at most about as many as
    the fingerprints in each task.  A key shared by more than ``GROUP_BLOCK``
    fingerprints is dealt out: its members are hashed into blocks and every pair
    of blocks is compared in a group of its own, so no group grows with the data.
    """
    if max_bits > MAX_BITS:
        raise ValueError(f"the fuzzy keys find fingerprints that differ in at most {MAX_BITS} bits")
    shared = (
        _fuzzy_keys(fps).withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1")
        .withColumn("blocks", F.ceil(F.col("n") / GROUP_BLOCK))
        .withColumn("block", F.pmod(F.xxhash64("fp"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("fp", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("cell"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))
        for batch in chain(batches, [None]):
            cell, fp = held
            if batch is not None:
                cell = np.concatenate([cell, batch.column("cell").to_numpy(zero_copy_only=False)])
                fp = np.concatenate([fp, batch.column("fp").to_numpy(zero_copy_only=False)])
                # The last cell may go on in the next batch.
                cut = np.searchsorted(cell, cell[-1]) if len(cell) else 0
            else:
                cut = len(cell)
            held = (cell[cut:], fp[cut:])
            a, b = _spanning_links(fp[:cut].view(np.uint64), cell[:cut], max_bits).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (
        shared.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )


def simhash_groups(docs: DataFrame, shingle_words: int, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fp, component_id)`` of every document: its fingerprint and its group of near duplicates.

    Fingerprints at ``max_bits`` or fewer differing bits are linked, and
    ``component_id`` is the smallest ``doc_id`` that such links reach from the
    document, itself included.  Exact copies share a fingerprint and are carried
    as one row through the search.  Documents without an id take part in linking
    but never name a group; a group that holds no id has a NULL ``component_id``.
    Rows that repeat a ``doc_id`` are returned each.
    """
    return _grouped(simhash_fingerprints(docs, shingle_words), max_bits).select("doc_id", "fp", "component_id")


def _grouped(prints: DataFrame, max_bits: int) -> DataFrame:
    """Add to ``prints(doc_id, fp)`` the smallest ``doc_id`` of each row's group as ``component_id``."""
    prints = checkpointed(prints)
    distinct = checkpointed(prints.groupBy("fp").agg(F.min("doc_id").alias("first_doc")))
    linked = checkpointed(
        connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "fp").join(distinct, "fp")
        .withColumn("share", F.pmod(F.xxhash64("fp"), F.lit(COMPONENT_SHARES)))
    )
    # One component may hold most fingerprints: its name is sent to every share of its members.
    named = (
        linked.groupBy("component").agg(F.min("first_doc").alias("component_id"))
        .withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(COMPONENT_SHARES - 1).cast("long"))))
    )
    found = linked.join(named, ["component", "share"]).select("fp", "component_id")
    alone = distinct.join(linked, "fp", "left_anti").select("fp", F.col("first_doc").alias("component_id"))
    return prints.join(checkpointed(found.unionByName(alone)), "fp")


def drop_near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep exactly one row of each group of near duplicates, all columns unchanged.

    It is the one with the smallest ``doc_id``; rows without an id come last.  Rows
    are told apart by id and text, so a row delivered twice is kept once, and
    different texts under one id are judged each by itself.
    """
    # A row's key is never NULL and sorts by id first.
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
                   F.xxhash64("text").alias("text"))
    key_type = "struct<unnamed: boolean, id: bigint, text: bigint>"
    keyed = docs.select(key.alias("doc_id"), "text")
    path = new_run_dir(docs.sparkSession, "kept")
    _grouped(simhash_fingerprints(keyed, shingle_words, key_type), max_bits).where("doc_id = component_id") \
        .groupBy(F.col("doc_id").alias("key")).agg(F.count("*").alias("n")).write.parquet(path)
    # The narrow keys are stored, so their real size decides whether the texts must be shuffled to meet them.
    kept = docs.sparkSession.read.parquet(path)
    rows = docs.select(key.alias("key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    single = rows.join(kept.where("n = 1"), "key", "left_semi")
    repeated = rows.join(kept.where("n > 1"), "key", "left_semi").dropDuplicates(["key"])
    return single.unionByName(repeated).select(*(F.col("row").getField(c).alias(c) for c in docs.columns))
