import math
import random
import re

from text_rows import documents, odd_documents

from ledgerflow.llm import ranked_search
from ledgerflow.llm.ranked_search import search_documents, share_terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def _brute_force(docs, items, best):
    """Scores of every item in every document, straight from the definition."""
    texts = [(i, _terms(t)) for i, t in docs]
    n_docs, all_terms = sum(bool(t) for _, t in texts), sum(len(t) for _, t in texts)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, terms in texts:
            score = 0
            for term in set(_terms(text)) & set(terms):
                df = sum(term in t for _, t in texts)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                norm = 50 + 50 * len(terms) * n_docs // all_terms
                tf = terms.count(term)
                score += weight * (1_000_000_000 * tf // (1000 * tf + 20 * norm))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return sorted(found)


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", 7)
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", 300)
    pick = random.Random(3)
    words = ["Apple", "pear", "Été", "été", "x-ray", "b2b", "İ", "中文", "the", "of", "THE", "zebra", "n_1"]
    texts = [" ".join(pick.choices(words, k=pick.randint(0, 30))) for _ in range(150)]
    texts += texts[:20]
    queries = [" ".join(pick.choices(words, k=pick.randint(1, 8))) for _ in range(40)] + [None, "", "absent"]
    items = spark.createDataFrame(list(enumerate(queries)), "item_id long, text string")
    got = search_documents(documents(spark, texts).repartition(6), items, 5).collect()
    assert sorted(map(tuple, got)) == _brute_force(list(enumerate(texts, 1)), list(enumerate(queries)), 5)


def test_odd_rows_and_empty_tables(spark):
    docs = odd_documents(spark)
    items = spark.createDataFrame([(1, "same words"), (2, "Word é")], "item_id long, text string")
    got = search_documents(docs, items).collect()
    assert sorted(map(tuple, got)) == _brute_force([(r.doc_id, r.text) for r in docs.collect()], [tuple(r) for r in items.collect()], 50)
    assert search_documents(docs.limit(0), items).collect() == []
    assert search_documents(docs, items.limit(0)).collect() == []


def test_shared_parts_add_up_to_the_queries():
    pick = random.Random(5)
    queries = [set(pick.sample(range(30), pick.randint(1, 12))) for _ in range(40)]
    joined, parts = share_terms(queries, 30)
    members = [{i} for i in range(30)]
    for a, b in joined:
        assert not members[a] & members[b]
        members.append(members[a] | members[b])
    for query, own in zip(queries, parts, strict=True):
        assert sorted(t for part in own for t in members[part]) == sorted(query)
    assert len(joined) + sum(len(p) - 1 for p in parts) < sum(len(q) - 1 for q in queries)
