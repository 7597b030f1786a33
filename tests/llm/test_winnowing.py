"""Winnowing against its definition."""

import hashlib
import random

import numpy as np
from text_rows import documents, odd_documents

from ledgerflow.llm import winnowing as w


def test_keeps_the_rightmost_smallest_hash_of_every_window():
    rng = random.Random(4)
    for n in (1, 15, 16, 31, 32, 300, 3000):
        text = "".join(rng.choices("ab", k=n))
        grams = [text[i:i + w.GRAM] for i in range(max(1, n - w.GRAM + 1))]
        value = {g: int(w.winnow(g)[0][0]) for g in set(grams)}
        size = min(w.WINDOW, len(grams))
        want = sorted({min(range(i, i + size), key=lambda j: (value[grams[j]], -j)) for i in range(len(grams) - size + 1)})
        hashes, places = w.winnow(text)
        assert places.tolist() == want and hashes.tolist() == [value[grams[j]] for j in want]


def test_blocks_do_not_change_the_fingerprint(monkeypatch):
    text = "".join(random.Random(5).choices("abcde ", k=5000))
    whole = w.winnow(text)
    monkeypatch.setattr(w, "BLOCK_CHARS", 100)
    assert all(np.array_equal(a, b) for a, b in zip(whole, w.winnow(text), strict=True))


def test_edited_texts_follow_the_next_document(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices("abcdefg é\U0001f600", k=k)) for k in (0, 3, 40, 800, 801, 7, 2000)]
    rows = {r.doc_id: r for r in w.fingerprint_stability(documents(spark, [None, *texts[1:]]).repartition(5)).collect()}
    for i, text in enumerate(texts):
        after, tail = texts[(i + 1) % len(texts)], len(text) // 4
        edited = text[:len(text) - tail] + after[:tail]
        r = rows[i + 1]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.fingerprint == w.digest(w.winnow(text)[0]) and r.edited_fingerprint == w.digest(w.winnow(edited)[0])
        assert 0 <= r.near_next <= 1 and r.near_edited >= r.near_next - 0.2
    assert rows[5].near_edited > 0.5


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert w.fingerprint_stability(docs).count() == w.winnow_fingerprints(docs).count() == 9
    assert w.fingerprint_stability(docs.where("false")).count() == 0
    assert w.fingerprint_stability(docs.where("doc_id = 4")).first().near_next == 1
