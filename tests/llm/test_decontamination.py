"""Benchmark passages are found whatever up to three of fifteen words were replaced by."""

import math
from itertools import combinations

import pandas as pd
from text_rows import documents, odd_documents

from ledgerflow.llm import decontamination as d

PASSAGE = [f"word{i}" for i in range(18)]


def test_masks_hit_every_window_with_three_replaced_words():
    for places in combinations(range(d.WINDOW), d.WINDOW - d.MIN_EQUAL):
        assert any(all(mask[j] == "0" or at + j not in places for j in range(len(mask)))
                   for mask in d.MASKS for at in range(d.WINDOW - len(mask) + 1))


def test_short_items_are_found_wherever_words_were_replaced():
    for size in range(1, d.WINDOW + 1):
        words = PASSAGE[:size]
        table = d.SeedTable(pd.DataFrame({"item_id": [7], "text": [" ".join(words)]}))
        most = size - math.ceil(size * d.MIN_EQUAL / d.WINDOW)
        for places in combinations(range(size), most):
            text = " ".join(["before", *("other" if i in places else w for i, w in enumerate(words)), "after"])
            assert [x[0] for x in table.overlaps(text)] == [7], (size, places)
        if size < d.WINDOW:
            assert table.overlaps(" ".join(["before", *["other"] * (most + 1), *words[most + 1:], "after"])) == []


def test_scripts_without_spaces():
    table = d.SeedTable(pd.DataFrame({"item_id": [1, 2], "text": ["中国的首都是哪个城市？", "日本で一番高い山は何ですか"]}))
    assert table.overlaps("问题：中国的首都是哪座城市？答案是北京。") == [(1, 2, 0, 10, 9)]
    assert [x[0] for x in table.overlaps("では日本で一番高い山は何ですかと聞いた")] == [2]
    assert table.overlaps("中国有很多城市。") == []


def test_finds_substituted_passages_and_keeps_clean_documents(spark):
    benchmark = spark.createDataFrame([(7, " ".join(PASSAGE)), (8, None), (9, ""), (10, "two words")], "item_id long, text string")
    changed = [w if i % 6 else "other" for i, w in enumerate(PASSAGE)]
    half = [w if i % 2 else "other" for i, w in enumerate(PASSAGE)]
    docs = documents(spark, ["Before this, " + ", ".join(PASSAGE).upper() + " and after.", "x " * 500 + " ".join(changed),
                             " ".join(half), " ".join(PASSAGE[:10]), "two words"])
    docs = docs.unionByName(odd_documents(spark).selectExpr("doc_id + 100 doc_id", "* except(doc_id)"))
    found = {(r.doc_id, r.item_id): r for r in d.find_leaks(docs, benchmark).collect()}
    assert set(found) == {(1, 7), (2, 7), (5, 10)}
    assert (found[1, 7].doc_word, found[1, 7].item_word, found[1, 7].n_words, found[1, 7].n_equal) == (2, 0, 18, 18)
    kept = d.drop_leaked(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2
    assert d.drop_leaked(docs, benchmark, 2).count() == docs.count() - 3
    assert d.find_leaks(docs, benchmark.where("false")).count() == 0
