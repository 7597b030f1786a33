"""Quality and toxicity: accuracy on held-out documents, and odd rows."""

from text_rows import odd_documents

from ledgerflow.llm import quality, toxicity
from ledgerflow.llm.text import held_out


def _tables(spark, data_root):
    return (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))


def test_quality_ranks_held_out_documents(spark, data_root):
    docs, labels = _tables(spark, data_root)
    model = quality.fit_quality(docs, labels.where(~held_out()))
    rows = quality.score_quality(docs, model).join(labels.where(held_out()).where("quality IS NOT NULL"), "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == label] for label in (1, 0))
    wins = sum((g > b) + 0.5 * (g == b) for g in good for b in bad)
    print("quality auc", wins / len(good) / len(bad), len(rows))
    assert wins > 0.85 * len(good) * len(bad)
    odd = quality.score_quality(odd_documents(spark), model).collect()
    assert len(odd) == 9 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in odd)
    unlearnt = quality.fit_quality(docs, labels.where("false"))
    assert {r.score for r in quality.score_quality(odd_documents(spark), unlearnt).collect()} == {0.5}


def test_toxicity_on_held_out_documents(spark, data_root):
    docs, labels = _tables(spark, data_root)
    model = toxicity.fit_toxicity(docs, labels.where(~held_out()))
    rows = toxicity.toxicity_severity(docs, model).withColumnRenamed("toxic", "found") \
        .join(labels.where(held_out()).where("toxic IS NOT NULL"), "doc_id").collect()
    hits = sum(r.found and r.toxic == 1 for r in rows)
    print("toxicity", hits, sum(r.found for r in rows), sum(r.toxic == 1 for r in rows), len(rows))
    assert hits >= 0.9 * sum(r.toxic == 1 for r in rows) and hits >= 0.9 * sum(r.found for r in rows)
    assert list(model.thresholds) == sorted(model.thresholds)
    odd = odd_documents(spark)
    assert toxicity.drop_toxic(odd, model).collect() == odd.collect()
    assert toxicity.toxicity_severity(odd.where("false"), model).count() == 0
    unlearnt = toxicity.fit_toxicity(docs, labels.where("false"))
    assert toxicity.drop_toxic(odd, unlearnt).count() == 9
