import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from text_rows import documents, odd_documents

from ledgerflow.llm import token_alignment
from ledgerflow.llm.byte_pairs import load_byte_pairs

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def sides():
    return (load_byte_pairs(os.path.join(FOLDER, "byte_bpe_50k.json")),
            token_alignment.load_pieces(os.path.join(FOLDER, "piece_bpe_32k.model")))


def test_word_by_word_encoding_equals_the_library(sides):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    for text in ["", " ", "  ", "a", "a ", " a  b   ", "x\n y\n\n  z", "<s> </s> <unk>", "▁ a▁b", "Größe 中文 \U0001f600", "tab\tx \x00"]:
        assert sides[1].encode(text).tolist() == library.encode(text), text


def _brute_force(rows, a, b):
    """Links from comparing every token pair's byte ranges, groups from walking along the text."""
    a_bytes, b_bytes = a.piece_bytes(), b.piece_bytes()
    links, groups, sizes = [], [], []
    for _, text in rows:
        tokens = []
        for ids, of in ((a.encode(f" {text}"), a_bytes), (b.encode(text), b_bytes)) if text else ():
            at, side = 0, []
            for i in ids.tolist():
                side.append((at, at + len(of[i]), i))
                at += len(of[i])
            tokens.append((side, b"".join(of[i] for i in ids.tolist())))
        if not text or any(spelled != f" {text}".encode() for _, spelled in tokens):
            tokens = [([], b"")] * 2
        (x, _), (y, _) = tokens
        sizes.append((len(x), len(y)))
        links.append([(p[2], q[2]) for p in x for q in y if p[0] < q[1] and q[0] < p[1]])
        ends = sorted({p[1] for p in x} & {q[1] for q in y})
        groups.append([[",".join(str(t[2]) for t in side if low < t[1] <= high) for side in (x, y)]
                       for low, high in zip([0, *ends], ends, strict=False)])
    counts, most = Counter(p for own in links for p in own), defaultdict(int)
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    return sorted(((doc_id, *size, len(group), len(own), sum(counts[p] == most[p[1]] for p in own), sum(counts[p] for p in own),
                    hashlib.sha256(";".join("|".join(g) for g in group).encode()).hexdigest() if group else "")
                   for (doc_id, _), size, group, own in zip(rows, sizes, groups, links, strict=True)), key=str)


def test_equals_brute_force(spark, sides, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK_CHARS", 100)
    texts = ["The quick brown fox", "the quick  brown\nfoxes", "Straßenbahnhaltestelle", "don't stop", "12345 67", "中文 text",
             "\U0001f600!", "mark ▁ here", None, "", "The quick brown fox"] * 3
    docs = documents(spark, texts).repartition(4)
    got = token_alignment.align_tokens(docs, *sides).collect()
    assert sorted(map(tuple, got), key=str) == _brute_force(list(enumerate(texts, 1)), *sides)


def test_odd_rows_and_empty_table(spark, sides):
    docs = odd_documents(spark).where("length(text) < 1000 OR text IS NULL")
    got = token_alignment.align_tokens(docs, *sides).collect()
    assert sorted(map(tuple, got), key=str) == _brute_force([(r.doc_id, r.text) for r in docs.collect()], *sides)
    assert token_alignment.align_tokens(docs.limit(0), *sides).collect() == []
    long = token_alignment.align_tokens(odd_documents(spark).where("doc_id = 7"), *sides).first()
    assert long.n_groups == 50_001 and long.n_best == long.n_links
