"""SimHash fingerprints and groups against their definitions."""

import random
import re
from itertools import combinations

import numpy as np
import xxhash
from text_rows import documents, odd_documents

from ledgerflow.llm import simhash
from ledgerflow.llm.components import connected_components
from ledgerflow.llm.golay import codeword_keys


def _fingerprint(text: str, size: int = 4) -> int:
    """Bit by bit, as defined."""
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_the_definition(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["Ab", "É", "x y", "to", "\n", "be"], k=n)) for n in (0, 1, 3, 4, 5, 40, 700)]
    got = {r.doc_id: r.fp % (1 << 64) for r in simhash.simhash_fingerprints(documents(spark, texts), 4).collect()}
    assert got == {i: _fingerprint(t) for i, t in enumerate(texts, 1)}


def test_words_at_two_errors_share_a_codeword():
    rng = np.random.default_rng(5)
    words = rng.integers(0, 1 << 23, 300)
    keys, count = codeword_keys(words)
    for places in [(i,) for i in range(23)] + list(combinations(range(23), 2)):
        other, n = codeword_keys(words ^ sum(1 << p for p in places))
        assert all(set(a[:i]) & set(b[:j]) for a, i, b, j in zip(keys, count, other, n, strict=True))


def _groups(fps: list[int]) -> set[frozenset]:
    group = {f: {f} for f in fps}
    for a, b in combinations(fps, 2):
        if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
            group[a] |= group[b]
            for f in group[b]:
                group[f] = group[a]
    return {frozenset(g) for g in group.values() if len(g) > 1}


def test_links_join_the_same_groups_as_all_pairs(spark, monkeypatch):
    rng = random.Random(9)
    fps = set()
    for _ in range(60):
        at = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 12)):
            fps.add(at)
            for bit in rng.sample(range(64), rng.randrange(1, 7)):
                at ^= 1 << bit
    want = _groups(sorted(fps))
    table = spark.createDataFrame([(f - (f >> 63 << 64),) for f in fps], "fp long")
    for block in (simhash.GROUP_BLOCK, 2):
        monkeypatch.setattr(simhash, "GROUP_BLOCK", block)
        got = {}
        for r in connected_components(simhash.near_links(table)).collect():
            got.setdefault(r.component, set()).add(r.node % (1 << 64))
        assert {frozenset(g) for g in got.values()} == want


def test_groups_of_copies_and_odd_rows(spark):
    base = " ".join(f"w{i}" for i in range(400))
    docs = documents(spark, [base, base.upper(), base + " end", "quite another text of some words"], first_id=50)
    docs = docs.unionByName(odd_documents(spark))
    got = {r.doc_id: r.component_id for r in simhash.simhash_groups(docs, 4).collect()}
    assert got[50] == got[51] == got[52] == 50 and got[53] == 53
    assert got[1] == got[2] == got[3] == 1 and got[None] == 5
    kept = simhash.drop_near_duplicates(docs, 4)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(["50", "53", "1", "4", "5", "6", "7"])
    assert simhash.simhash_groups(docs.where("false"), 4).count() == 0


def test_keeps_one_row_of_each_group(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(200)) for c in "abc")
    rows = [(1, one), (2, one), (2, two), (3, three), (3, three), (None, three), (None, "no id here"), (None, "no id here")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4)
    assert {tuple(r) for r in kept.collect()} == {(1, one), (2, two), (3, three), (None, "no id here")}
    assert kept.count() == 4
