"""Alignment of the tokens that two tokenizers make of the same text.

Tokens are laid out by their byte positions.  For the start of every token of one
side, an as-of merge keyed by document finds the other side's token that covers it;
the union of both directions is every pair of tokens that share bytes.  Positions
where tokens of both sides end cut a text into the smallest groups that correspond.

How often two ids are linked is counted over the whole corpus.  Texts are handled in
chunks, each stored as one row that holds its documents and its distinct id pairs,
so that frequent pairs are added up before they are shuffled.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.byte_pairs import MAX_WORDS, BytePairEncoder
from ledgerflow.session import new_run_dir

SPACE = "▁"
# Characters of text in a chunk; a longer text is a chunk of its own.
CHUNK_CHARS = 1 << 19


class PieceEncoder:
    """SentencePiece ids of texts, word by word where the vocabulary allows it.

    When no piece goes on past a word's end, words are encoded independently of each
    other and each is encoded once.  The model travels as its file's bytes.
    """

    def __init__(self, model: bytes):
        self.model = model

    def __getstate__(self) -> dict:
        return {"model": self.model}

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _word_ids(self) -> dict[str, bytes] | None:
        pieces = [self._processor.id_to_piece(i) for i in range(self._processor.get_piece_size())]
        spaced = self._processor.encode(" a  a ", out_type=str)
        within = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces)
        return None if within or "".join(spaced) != f"{SPACE}{SPACE}a{SPACE}{SPACE}a{SPACE}" else {}

    def encode(self, text: str) -> np.ndarray:
        """Ids of the whole text, which the model precedes with a space."""
        known = self._word_ids
        if known is None or SPACE in text:
            return np.array(self._processor.encode(text), dtype=np.uint32)
        words = re.findall(" +[^ ]*", f" {text}") if text else []
        if len(known) > MAX_WORDS:
            known.clear()
        new = [w for w in set(words) if w not in known]
        for word, ids in zip(new, self._processor.encode([w[1:] for w in new], num_threads=1), strict=True):
            known[word] = array("I", ids or [self._processor.piece_to_id(SPACE)]).tobytes()
        return np.frombuffer(b"".join([known[w] for w in words]), dtype=np.uint32)

    def piece_bytes(self) -> list[bytes]:
        """The bytes that each id stands for."""
        sp = self._processor
        pieces = [sp.id_to_piece(i) for i in range(sp.get_piece_size())]
        return [bytes([int(p[3:5], 16)]) if sp.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]


def load_pieces(path: str) -> PieceEncoder:
    """Read a SentencePiece model file."""
    with open(path, "rb") as file:
        return PieceEncoder(file.read())


def overlaps(a_start: np.ndarray, a_doc: np.ndarray, b_start: np.ndarray, b_doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of tokens of the same document that share bytes, as places in both sides; starts are in order."""
    a = pd.DataFrame({"start": a_start, "doc": a_doc, "a": np.arange(len(a_start))})
    b = pd.DataFrame({"start": b_start, "doc": b_doc, "b": np.arange(len(b_start))})
    under_a = pd.merge_asof(a[["start", "doc"]], b, on="start", by="doc")["b"].to_numpy()
    under_b = pd.merge_asof(b[["start", "doc"]], a, on="start", by="doc")["a"].to_numpy()
    # Tokens that start together were found from both sides.
    later = np.nonzero(a_start[under_b] != b_start)[0]
    return np.concatenate([np.arange(len(a_start)), under_b[later]]), np.concatenate([under_a, later])


def _decimal_texts(n: int) -> list[np.ndarray]:
    """Each id below ``n`` as decimal text, followed by each of the three separators."""
    return [np.array([b"%d%c" % (i, mark) for i in range(n)], dtype=object) for mark in b",|;"]


class Aligner:
    """Aligns the tokens of a byte-pair vocabulary (side A) with those of a SentencePiece model (side B)."""

    def __init__(self, a: BytePairEncoder, b: PieceEncoder):
        self.a, self.b = a, b

    def __getstate__(self) -> dict:
        return {"a": self.a, "b": self.b}

    @cached_property
    def _tables(self) -> tuple:
        a, b = self.a.piece_bytes(), self.b.piece_bytes()
        sizes = [np.array([len(x) for x in side], dtype=np.int64) for side in (a, b)]
        return a, b, *sizes, _decimal_texts(max(len(a), len(b)))

    def _tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Both sides' ids; none when one side's tokens do not spell the text with a space before it."""
        none = np.zeros(0, dtype=np.int64)
        if not text:
            return none, none
        a_bytes, b_bytes = self._tables[:2]
        a, b = self.a.encode(f" {text}").astype(np.int64), self.b.encode(text).astype(np.int64)
        spelled = f" {text}".encode("utf-8", "surrogatepass")
        same = all(b"".join(map(of.__getitem__, ids.tolist())) == spelled for of, ids in ((a_bytes, a), (b_bytes, b)))
        return (a, b) if same else (none, none)

    def align(self, doc_ids: list, texts: list[str | None]) -> dict:
        """One chunk: counts and groups of its documents, and its distinct id pairs with how often they are linked."""
        _, _, a_size, b_size, marked = self._tables
        sides = [self._tokens(text) for text in texts]
        n_a, n_b = (np.array([len(side[k]) for side in sides]) for k in (0, 1))
        a, b = (np.concatenate([side[k] for side in sides]) for k in (0, 1))
        a_doc, b_doc = (np.repeat(np.arange(len(texts)), n) for n in (n_a, n_b))
        a_end, b_end = np.cumsum(a_size[a]), np.cumsum(b_size[b])
        a_start, b_start = a_end - a_size[a], b_end - b_size[b]
        i, j = overlaps(a_start, a_doc, b_start, b_doc)
        pairs, which, links = np.unique((a[i] << 32) | b[j], return_inverse=True, return_counts=True)
        of_doc, n = np.unique(a_doc[i] * max(len(pairs), 1) + which, return_counts=True)

        # Groups end where tokens of both sides end; their tokens are written group by group, side A first.
        ends = np.intersect1d(a_end, b_end, assume_unique=True)
        a_group, b_group = (np.searchsorted(ends, start, "right") for start in (a_start, b_start))
        a_last, b_last = np.isin(a_end, ends, assume_unique=True), np.isin(b_end, ends, assume_unique=True)
        a_place = np.arange(len(a)) + np.searchsorted(b_group, a_group, "left")
        b_place = np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")
        written = np.empty(len(a) + len(b), dtype=object)
        comma, bar, semicolon = marked
        written[a_place] = np.where(a_last, bar[a], comma[a])
        written[b_place] = np.where(b_last, semicolon[b], comma[b])
        bounds = np.concatenate([[0], np.cumsum(n_a + n_b)]).tolist()
        digests = [hashlib.sha256(b"".join(written[x:y])[:-1]).hexdigest() if x < y else ""
                   for x, y in zip(bounds[:-1], bounds[1:], strict=True)]
        docs = len(texts)
        return {
            "doc_id": doc_ids, "n_a": n_a, "n_b": n_b, "n_groups": np.bincount(a_doc[a_last], minlength=docs),
            "n_links": np.bincount(a_doc[i], minlength=docs), "groups_sha256": digests,
            "n_pairs": np.bincount(of_doc // max(len(pairs), 1), minlength=docs),
            "doc_pair": of_doc % max(len(pairs), 1), "doc_links": n, "pair": pairs, "links": links,
        }


CHUNK = pa.schema([
    ("chunk", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("n_a", pa.list_(pa.int64())), ("n_b", pa.list_(pa.int64())),
    ("n_groups", pa.list_(pa.int64())), ("n_links", pa.list_(pa.int64())), ("groups_sha256", pa.list_(pa.string())),
    ("n_pairs", pa.list_(pa.int32())), ("doc_pair", pa.list_(pa.int32())), ("doc_links", pa.list_(pa.int32())),
    ("pair", pa.list_(pa.int64())), ("links", pa.list_(pa.int64())),
])
CHUNK_KIND = ("chunk long, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
              "groups_sha256 array<string>, n_pairs array<int>, doc_pair array<int>, doc_links array<int>, "
              "pair array<long>, links array<long>")
RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
    ("n_best", pa.int64()), ("count_sum", pa.int64()), ("groups_sha256", pa.string()),
])
RESULT_KIND = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
               "groups_sha256 string")


def aligned_chunks(docs: DataFrame, aligner: Aligner) -> DataFrame:
    """One row for each chunk of documents (see ``Aligner.align``), numbered within its partition."""
    shared = docs.sparkSession.sparkContext.broadcast(aligner)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            sizes = np.array([len(t or "") for t in batch.column("text").to_pylist()], dtype=np.int64)
            at = np.cumsum(sizes) // CHUNK_CHARS
            for rows in np.split(np.arange(len(sizes)), np.nonzero(np.diff(at))[0] + 1):
                part = batch.slice(int(rows[0]), len(rows)) if len(rows) else batch
                found = shared.value.align(part.column("doc_id").to_pylist(), part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([found[f.name] if f.name != "chunk" else number], type=f.type) for f in CHUNK], schema=CHUNK)
                number += 1

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    numbered = plain.mapInArrow(run, CHUNK_KIND)
    return numbered.withColumn("chunk", F.spark_partition_id().cast("long") * (1 << 32) + F.col("chunk"))


def link_counts(chunks: DataFrame) -> DataFrame:
    """``(a, b, links, best)`` of every linked id pair: how many links hold it, and whether none of ``b``'s has more."""
    each = chunks.select(F.explode(F.arrays_zip("pair", "links")).alias("x")).groupBy("x.pair").agg(F.sum("x.links").alias("links"))
    b = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))
    most = F.max("links").over(Window.partitionBy("b"))
    return each.select(F.shiftright("pair", 32).alias("a"), b.alias("b"), "links").withColumn("best", F.col("links") == most)


def align_tokens(docs: DataFrame, a: BytePairEncoder, b: PieceEncoder) -> DataFrame:
    """Per document, how the tokens of both tokenizers correspond.

    Returns ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)``:
    tokens of each side, groups, overlapping token pairs, how many of these are the
    most frequent one of their side-B id in the corpus (ties included), the sum of
    their frequencies, and a digest of the groups written as ``a1,a2|b1;a3|b2,b3``.
    NULL and empty texts, and texts that one side cannot spell, have zeros and an
    empty digest.  Repeated rows count and are returned each.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "aligned")
    aligned_chunks(docs, Aligner(a, b)).write.parquet(path)
    chunks = spark.read.schema(CHUNK_KIND).parquet(path)
    counts = link_counts(chunks).select((F.shiftleft("a", 32) + F.col("b")).alias("pair"), "links", "best")
    wanted = chunks.select("chunk", F.posexplode("pair").alias("place", "pair"))
    told = wanted.join(counts, "pair").groupBy("chunk").agg(F.collect_list(F.struct("place", "links", "best")).alias("told"))

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                def values(name, row=row, batch=batch):
                    return batch.column(name)[row].values
                told = values("told")
                links, best = np.zeros(len(told) if told else 0, dtype=np.int64), np.zeros(len(told) if told else 0, dtype=np.int64)
                if told:
                    place = told.field("place").to_numpy()
                    links[place], best[place] = told.field("links").to_numpy(), told.field("best").to_numpy(zero_copy_only=False)
                pair, n = values("doc_pair").to_numpy(), values("doc_links").to_numpy().astype(np.int64)
                ends = np.concatenate([[0], np.cumsum(values("n_pairs").to_numpy())])
                sums = [np.diff(np.concatenate([[0], np.cumsum(n * of[pair])])[ends]) for of in (best, links)]
                kept = {name: values(name) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")}
                kept |= {"n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1])}
                yield pa.RecordBatch.from_arrays([kept[name] for name in RESULT.names], schema=RESULT)

    rows = chunks.drop("pair", "links").join(told, "chunk", "left")
    return rows.mapInArrow(total, RESULT_KIND)
