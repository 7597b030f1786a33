"""Small document tables for the tests of the text operators."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label int, key string, part long, score double"


def documents(spark, texts, first_id: int = 1):
    """One document for each text, numbered from ``first_id``, with extra columns whose names operators also use."""
    rows = [(i, t, "en", "made up", len(t or ""), 7, "k", 8, 0.5) for i, t in enumerate(texts, first_id)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """NULL, empty and blank texts, a NULL id, a repeated row, signs outside ASCII and a long text."""
    texts = [None, "", " \n\t ", "a", "same words here", "\U0001f600 é 中文 ▁ x", "word " * 50_000]
    docs = documents(spark, texts)
    return docs.unionByName(docs.where("doc_id = 5")).unionByName(docs.where("doc_id = 5").selectExpr("cast(null as long) doc_id", "* except(doc_id)"))
