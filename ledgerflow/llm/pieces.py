"""SentencePiece encoding and decoding as a weighted finite-state transducer.

Two transducers are composed with each input.  The first is the model's normaliser: it
replaces the longest character sequence that its map holds at each place, and applies
the model's white-space rules.  The second reads the normalised characters and writes piece ids.  Its arcs
are the pieces of the vocabulary, and byte pieces for characters that no piece covers.
An encoding is the path of least total weight.  In a unigram
model an arc weighs the negative score of its piece.  In a byte-pair model arcs weigh nothing, but a path
may only join two pieces that merging would really leave side by side; all other
joints weigh infinity, so the one path of finite weight is the byte-pair encoding.

No piece holds a space after its first other character, so the input falls apart
into words that are solved alone and remembered.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heappop, heappush
from math import inf
from sys import intern

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from ledgerflow.llm.text import texts_of

SPACE = "▁"
# A character without a piece costs this much more than the worst piece.
UNKNOWN_PENALTY = 10.0
# Words remembered by each task in each of two generations, and the longest of them.
REMEMBERED_WORDS = 250_000
REMEMBERED_CHARS = 64
# Joints between pieces remembered by each task.
REMEMBERED_JOINTS = 300_000
# Documents whose texts and ids a task holds at a time.
ROWS_AT_A_TIME = 500


def _last_merge(piece: str, rank: dict[str, float]) -> tuple[str, str] | None:
    """The two parts whose merge completes ``piece``; None when merging ends elsewhere."""
    parts = list(piece)
    while len(parts) > 1:
        best, at = min((rank.get(a + b, inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
        if best == inf:
            return None
        if len(parts) == 2:
            return parts[0], parts[1]
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return None


def character_map(compiled: bytes) -> dict[str, str]:
    """The replacements in a model's compiled character map: a double-array trie of UTF-8 keys, then the new texts.

    In a unit of the trie, the low byte is the label, bit 8 tells that a key ends here, and the bits from 10 on
    (shifted by 8 more when bit 9 is set) lead to the children.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled, dtype="<u4", count=size // 4, offset=4).astype(np.int64)
    texts, labels = compiled[4 + size:], np.arange(1, 256)
    found, open_nodes = {}, [(0, b"")]
    while open_nodes:
        node, key = open_nodes.pop()
        unit = int(units[node])
        base = node ^ (unit >> 10 << ((unit & 512) >> 6))
        if unit >> 8 & 1:
            at = int(units[base]) & 0x7FFFFFFF
            found[key.decode()] = texts[at:texts.index(b"\0", at)].decode()
        children = base ^ labels
        inside = children < len(units)
        held = labels[inside][units[children[inside]] & 0x800000FF == labels[inside]]
        open_nodes += [(base ^ int(label), key + bytes([label])) for label in held]
    return found


@dataclass
class Normalizer:
    """A model's character map and white-space rules."""

    characters: dict[str, str] = field(default_factory=dict)
    single_spaces: bool = False

    def __post_init__(self):
        self.longest = max(map(len, self.characters), default=0)
        # Texts of these characters alone are not changed by the map.
        fixed = "".join(re.escape(c) for c in map(chr, range(32, 127)) if c not in self.characters)
        self.changed = re.compile(f"[^{fixed}]") if self.characters else None

    def apply(self, text: str) -> str:
        if self.changed and self.changed.search(text):
            parts, at = [], 0
            while at < len(text):
                for end in range(min(len(text), at + self.longest), at, -1):
                    if (new := self.characters.get(text[at:end])) is not None:
                        break
                else:
                    new, end = text[at], at + 1
                parts.append(new)
                at = end
            text = "".join(parts)
        return re.sub(" +", " ", text).strip(" ") if self.single_spaces else text


@dataclass
class PieceTransducer:
    """Vocabulary in id order with the weights that tell paths apart."""

    pieces: list[str]
    scores: list[float]
    byte_ids: list[int]
    merges: bool
    control_ids: frozenset[int] = frozenset()
    dummy_prefix: bool = True
    normalizer: Normalizer = field(default_factory=Normalizer)
    words: dict[str, bytes] = field(default_factory=dict, repr=False)
    older_words: dict[str, bytes] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        special = self.control_ids.union(self.byte_ids)
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in special}
        self.unknown = UNKNOWN_PENALTY - min(self.scores, default=0)
        self.joints: dict[tuple[str, str], bool] = {}
        self.edges: tuple[dict, dict] = ({}, {})
        if self.merges:
            self.rank = {p: -self.scores[i] for p, i in self.ids.items() if len(p) > 1}
            self.split = {p: _last_merge(p, self.rank) for p in self.rank}
            self.ids = {p: i for p, i in self.ids.items() if len(p) == 1 or self.split[p]}
        self.prefixes = {p[:n]: False for p in self.ids for n in range(1, len(p))} | dict.fromkeys(self.ids, True)
        newline = "" if any("\n" in p for p in self.ids) else "\n"
        self.word = re.compile(f" *[^ {newline}]+| +|\n")
        self.output = [b"" if i in self.control_ids else p.replace(SPACE, " ").encode() for i, p in enumerate(self.pieces)]
        for value, i in enumerate(self.byte_ids):
            self.output[i] = bytes([value])

    def __getstate__(self):
        return self.__dict__ | {"words": {}, "older_words": {}, "joints": {}, "edges": ({}, {})}

    def _edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """The parts that lay at one edge of ``piece`` while it was merged, and the rank that ended each."""
        known = self.edges[side].get(piece)
        if known is None:
            known = self.edges[side][piece] = [(piece, inf)]
            while parts := self.split.get(known[-1][0]):
                known.append((parts[side], self.rank[known[-1][0]]))
        return known

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves the joint between two pieces alone; of equal ranks the left merge is first."""
        known = self.joints.get((left, right))
        if known is None:
            if len(self.joints) >= REMEMBERED_JOINTS:
                self.joints.clear()
            known = self.joints[intern(left), intern(right)] = not any(
                (r := self.rank.get(a + b)) is not None and r < a_ended and r <= b_ended
                for a, a_ended in self._edge(left, 1) for b, b_ended in self._edge(right, 0)
            )
        return known

    def _weight(self, piece: str) -> float:
        i = self.ids.get(piece)
        return self.unknown if i is None else -self.scores[i]

    def _lightest(self, text: str) -> list[str]:
        """Arcs of the path of least weight.

        Open arcs are followed in the order of their total weight, and of equal ones the farthest first.  In a byte-pair
        model one path of finite weight at most leads to each place, so its last piece decides which joints weigh nothing.
        """
        size, merges, prefix = len(text), self.merges, self.prefixes.get
        last: list[str | None] = [None] * (size + 1)
        last[0], place, total = "", 0, 0.0
        open_arcs: list[tuple[float, int, str]] = []
        while place < size:
            # Arcs from here: every piece that begins here, and the bare character when it is no piece.
            end, piece = place + 1, text[place]
            is_piece = prefix(piece)
            if not is_piece and last[end] is None:
                heappush(open_arcs, (total if merges else total + self._weight(piece), -end, piece))
            while is_piece is not None:
                if is_piece and last[end] is None:
                    heappush(open_arcs, (total if merges else total + self._weight(piece), -end, piece))
                if end == size:
                    break
                end += 1
                piece = text[place:end]
                is_piece = prefix(piece)
            while True:
                total, end, piece = heappop(open_arcs)
                place = -end
                before = last[place - len(piece)]
                if last[place] is None and (not merges or not before or self._stay_apart(before, piece)):
                    last[place] = piece
                    break
        path = []
        while place:
            path.append(last[place])
            place -= len(last[place])
        return path[::-1]

    def shortest_path(self, text: str) -> list[int]:
        """Ids on the lightest path through normalised text."""
        ids = []
        for piece in self._lightest(text):
            i = self.ids.get(piece)
            ids += [i] if i is not None else [self.byte_ids[b] for b in piece.encode("utf-8", "replace")]
        return ids

    def _solve(self, word: str) -> bytes:
        """Ids of a word that is new or was last seen a generation ago; words not seen for a whole generation are forgotten."""
        ids = self.older_words.get(word) or array("i", self.shortest_path(word.replace(" ", SPACE))).tobytes()
        if len(word) <= REMEMBERED_CHARS:
            if len(self.words) >= REMEMBERED_WORDS:
                self.older_words, self.words = self.words, {}
            self.words[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a whole text."""
        text = self.normalizer.apply(text)
        if not text:
            return np.zeros(0, dtype=np.int32)
        known = self.words.get
        words = self.word.findall((" " if self.dummy_prefix else "") + text.replace(SPACE, " "))
        return np.frombuffer(b"".join([known(w) or self._solve(w) for w in words]), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that piece ids stand for."""
        text = b"".join(map(self.output.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.dummy_prefix and text[:1] == " " else text


def load_transducer(model_file: str) -> PieceTransducer:
    """Compile a SentencePiece model that has byte pieces: its normaliser and its vocabulary."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(model_file, "rb") as f:
        model.ParseFromString(f.read())
    normal, kind = model.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
    if not model.trainer_spec.byte_fallback:
        raise ValueError("only models that have byte pieces are supported")
    special = (kind.CONTROL, kind.UNKNOWN, kind.UNUSED)
    return PieceTransducer(
        pieces=[p.piece for p in model.pieces], scores=[p.score for p in model.pieces],
        byte_ids=[i for i, p in enumerate(model.pieces) if p.type == kind.BYTE],
        merges=model.trainer_spec.model_type == model.trainer_spec.BPE,
        control_ids=frozenset(i for i, p in enumerate(model.pieces) if p.type in special),
        dummy_prefix=normal.add_dummy_prefix,
        normalizer=Normalizer(character_map(normal.precompiled_charsmap), normal.remove_extra_whitespaces),
    )


def encode_documents(docs: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """``(doc_id, ids, n_tokens, round_trip)`` of every row's whole text.

    ``round_trip`` tells whether decoding the ids gives the text back; the model
    cannot tell its own space mark from a space, so both count as equal, and a normaliser's changes stay.  NULL
    and empty texts have no ids.  Repeated rows are encoded each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(transducer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, ROWS_AT_A_TIME) for b in batches for at in range(0, b.num_rows, ROWS_AT_A_TIME)):
            texts = texts_of(batch, "text")
            ids = [shared.value.encode(t) for t in texts]
            same = [shared.value.decode(i) == t.replace(SPACE, " ") for i, t in zip(ids, texts, strict=True)]
            sizes = np.array([len(i) for i in ids], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
                                             pa.array(np.concatenate([*ids, np.zeros(0, dtype=np.int32)])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(sizes), pa.array(same, type=pa.bool_())],
                                             ["doc_id", "ids", "n_tokens", "round_trip"])

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return plain.mapInArrow(run, "doc_id long, ids array<int>, n_tokens int, round_trip boolean")


def decode_documents(encoded: DataFrame, transducer: PieceTransducer) -> DataFrame:
    """``(doc_id, text)`` of rows that hold piece ids in ``ids``; NULL and empty ids give the empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(transducer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.decode(np.array(i or [], dtype=np.int32)) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, type=pa.string())], ["doc_id", "text"])

    plain = encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids")
    return plain.mapInArrow(run, "doc_id long, text string")
