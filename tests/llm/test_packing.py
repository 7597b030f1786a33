import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from text_rows import documents, odd_documents
from tokenizers import Tokenizer

from ledgerflow.llm import packing
from ledgerflow.llm.byte_pairs import load_byte_pairs

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoder():
    return load_byte_pairs(VOCABULARY)


def test_ids_equal_those_of_the_tokenizers_library(encoder):
    library = Tokenizer.from_file(VOCABULARY)
    library.encode_special_tokens = True
    texts = ["", " ", "It's we'll, they'RE\n\n  x  ", "a\tb\x1cc\x85d\xa0e", "<|endoftext|> 12½ ²³", "Größe Straße ÷ × élan",
             "中文 日本語 \U0001f600", "x" * 3000, "   \n \t  end   ", "snake_case __x__ don''t '' 's", "\x00\x7f"]
    for text in texts:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, text


def _check_packed(rows, texts, encoder, capacity):
    """Pieces cover every document once and lie in the sequences without gaps or overlaps."""
    sequences, of_doc = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        of_doc[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    for doc_id, text in texts.items():
        ids = np.append(encoder.encode(text or ""), packing.END).astype("<u4")
        at = 0
        for number, (piece, start, length, crc) in enumerate(sorted(of_doc[doc_id])):
            assert (piece, start) == (number, at) and crc == zlib.crc32(ids[at:at + length])
            assert length == capacity or number == 0
            at += length
        assert at == len(ids)
    return len(sequences)


def test_packs_whole_documents_tightly(spark, encoder):
    rng = np.random.default_rng(1)
    texts = [" ".join("abcdefgh"[i] for i in rng.integers(0, 8, n)) for n in rng.integers(1, 150, 600)]
    docs = documents(spark, texts).repartition(5)
    packed = packing.pack_documents(docs, encoder, 64, keep_ids=True).cache()
    found = _check_packed(packed.collect(), dict(enumerate(texts, 1)), encoder, 64)
    tokens = sum(len(encoder.encode(t)) + 1 for t in texts)
    assert found <= 1.02 * tokens / 64 + 1
    rows = {r.sequence_id: r.ids for r in packing.packed_sequences(packed).collect()}
    assert len(rows) == found and sum(map(len, rows.values())) == tokens


def test_odd_rows_and_empty_table(spark, encoder):
    docs = odd_documents(spark)
    rows = packing.pack_documents(docs, encoder).collect()
    assert sum(r.doc_id is None for r in rows) == 1 and sum(r.doc_id == 5 for r in rows) == 2
    assert {(r.length, r.piece) for r in rows if r.doc_id in (1, 2)} == {(1, 0)}
    assert packing.pack_documents(docs.limit(0), encoder).collect() == []


@pytest.mark.parametrize("seed", range(6))
def test_plans_place_every_piece_once(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(8, 200))
    counts = np.concatenate([[0], rng.integers(0, 40, capacity) * (rng.random(capacity) < 0.5)])
    rules = packing.plan_sequences(counts, groups=8)
    used, placed = defaultdict(int), defaultdict(set)
    for length, number, count, sequence, _ in rules.tolist():
        for k in range(count):
            assert number + k not in placed[length]
            placed[length].add(number + k)
            used[sequence + k] += length
    assert all(len(placed[n]) == c for n, c in enumerate(counts.tolist()))
    assert not used or max(used.values()) <= capacity


def test_combinations_are_optimal():
    sizes = np.array([50, 34, 33])
    found = packing.fewest_sequences(sizes, np.array([300.0, 300.0, 600.0]), 100)
    # Two halves, or three thirds of which at most one is the larger one.
    assert sum(times for _, times in found) == 450
