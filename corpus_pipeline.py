"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it kept and returns documents
with the same columns; the last returns token ids.  Models are fitted on the
labelled documents of the source folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm import decontamination, pieces, secrets, simhash, toxicity
from ledgerflow.llm.jobs import MAX_BITS, SHINGLE_WORDS, piece_transducer
from ledgerflow.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    labelled = spark.read.parquet(f"{source_dir}/documents.parquet")
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(labelled, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.drop_leaked(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with a mark in the place of every secret."""
    return secrets.redact_secrets(docs, secrets.fit_secret_filter(secrets.labelled_findings(spark)))


def encode_pieces(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document."""
    return pieces.encode_documents(docs, piece_transducer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again by the next stage."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
