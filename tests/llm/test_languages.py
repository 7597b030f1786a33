"""Language identification: accuracy on documents it did not learn from."""

import numpy as np
from text_rows import documents, odd_documents

from ledgerflow.llm import languages
from ledgerflow.llm.text import held_out


def test_held_out_accuracy_and_odd_rows(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = languages.fit_languages(docs.where(~held_out()))
    found = docs.where(held_out()).where("lang IS NOT NULL AND text RLIKE '[a-z]{3}'").select("doc_id", "lang") \
        .join(languages.identify_languages(docs, model), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.93 * len(found)
    odd = languages.identify_languages(odd_documents(spark), model).collect()
    assert len(odd) == 9 and all(0 <= r.score <= 1 for r in odd)
    assert [r.lang_pred for r in odd if r.doc_id in (1, 2, 3)] == ["und"] * 3


def test_same_text_same_score_beside_other_texts():
    model = languages.LanguageModel(["a", "b"], np.random.default_rng(1).normal(size=(1 << 16, 2)))
    alone = model.predict(["short text"])[1][0]
    assert all(abs(s - alone) < 1e-9 for s in model.predict(["short text", "", "other", "short text"])[1][[0, 3]])


def test_without_labelled_rows_every_text_is_unknown(spark):
    docs = documents(spark, ["some text"])
    model = languages.fit_languages(docs.where("false"))
    assert [r.lang_pred for r in languages.identify_languages(docs, model).collect()] == ["und"]
    assert languages.identify_languages(docs.where("false"), model).count() == 0
