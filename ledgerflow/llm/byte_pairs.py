"""Token ids of a byte-level byte-pair vocabulary, fast enough for whole corpora.

The vocabulary is read from a ``tokenizers`` JSON file.  Its split pattern cuts a text
into words that are encoded independently of each other, so the ids of a word are
computed once and looked up from then on.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import cached_property

import numpy as np
import tiktoken

# The split pattern of the vocabulary.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Letters for which the same pattern can be written with plain character ranges.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN_PATTERN = rf"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+| ?[0-9]+| ?[^\s{LETTERS}0-9]+|\s+(?!\S)|\s+"
# Words remembered in one process; beyond that the memory starts anew.
MAX_WORDS = 400_000


def byte_signs() -> dict[str, int]:
    """The sign that stands for each byte in the vocabulary: printable Latin-1 signs for themselves, then U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class _Words(dict):
    """Ids of each word as little-endian 32-bit numbers, computed at the first use."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_WORDS:
            self.clear()
        ids = self[word] = array("I", self.encode(word)).tobytes()
        return ids


class BytePairEncoder:
    """Encodes texts as the ``tokenizers`` library does without special tokens.

    Only the vocabulary travels to the executors; each process builds its encoder once.
    """

    def __init__(self, pieces: dict[bytes, int]):
        self.pieces = pieces

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("byte pairs", pat_str=PATTERN, mergeable_ranks=self.pieces, special_tokens={})

    @cached_property
    def _tools(self) -> tuple:
        words = _Words(self._encoding.encode_ordinary)
        return re.compile(rf"[^\t-\r -~{LETTERS}]").search, re.compile(PLAIN_PATTERN).findall, words.__getitem__

    def encode(self, text: str) -> np.ndarray:
        """Token ids of the whole text."""
        beyond, split, ids_of = self._tools
        if beyond(text):
            return np.array(self._encoding.encode_ordinary(text), dtype="<u4")
        return np.frombuffer(b"".join(map(ids_of, split(text))), dtype="<u4")

    def piece_bytes(self) -> list[bytes]:
        """The bytes of each id, empty for ids without a piece."""
        found = [b""] * (max(self.pieces.values()) + 1)
        for piece, i in self.pieces.items():
            found[i] = piece
        return found


def load_byte_pairs(path: str) -> BytePairEncoder:
    """Read the vocabulary of a ``tokenizers`` JSON file; its special tokens are left out."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    signs, special = byte_signs(), {t["content"] for t in content["added_tokens"]}
    return BytePairEncoder({bytes(signs[c] for c in piece): i
                            for piece, i in content["model"]["vocab"].items() if piece not in special})
