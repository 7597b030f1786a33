"""The stages of the corpus pipeline, one after another."""

import corpus_pipeline


def test_stages_keep_columns_and_end_in_token_ids(spark, data_root):
    source = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), stage(spark, kept, source)
        assert kept.dtypes == docs.dtypes and 0 < kept.count() <= before
    ids = corpus_pipeline.run(spark, source)
    assert "ids" in ids.columns and ids.count() == kept.count()
