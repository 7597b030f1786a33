"""Jobs that apply the text operators to a folder of tables, ``job(spark, source_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    archives, byte_pairs, decontamination, languages, licenses, packing, pieces, quality, ranked_search, secrets, simhash,
    token_alignment, toxicity, winnowing,
)
from ledgerflow.llm.text import held_out
from ledgerflow.session import new_run_dir

# Near duplicates: words in a shingle, and bits in which two fingerprints may differ.
SHINGLE_WORDS, MAX_BITS = 4, 4
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_VOCABULARY = "byte_bpe_50k.json"


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def piece_transducer(model_file: str | None = None) -> pieces.PieceTransducer:
    """The SentencePiece model to encode with, by default the one in the folder ``TOKENIZER_DIR`` names."""
    return pieces.load_transducer(model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def byte_pair_encoder(vocabulary_file: str | None = None) -> byte_pairs.BytePairEncoder:
    """The byte-pair vocabulary to encode with, by default the one in the folder ``TOKENIZER_DIR`` names."""
    return byte_pairs.load_byte_pairs(vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_PAIR_VOCABULARY))


def language_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; one of four documents is held out from the model to measure it."""
    docs = _table(spark, source_dir, "documents")
    model = languages.fit_languages(docs.where(~held_out()))
    found = languages.identify_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def benchmark_leak_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark passage that a document holds, with its place in both."""
    return decontamination.find_leaks(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def near_duplicate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.simhash_groups(_table(spark, source_dir, "documents"), SHINGLE_WORDS, MAX_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def web_archive_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages as web archives that hold each payload once, and list the records read back from them."""
    path = new_run_dir(spark, "archives")
    records = archives.page_records(_table(spark, source_dir, "pages"))
    archives.write_archives(archives.resolve_revisits(records), path)
    return archives.read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def fingerprint_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Winnowing fingerprint of every document, and how alike those of an edited copy and of the next document are."""
    return winnowing.fingerprint_stability(_table(spark, source_dir, "documents"))


def license_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that every document states."""
    return licenses.scan_licenses(_table(spark, source_dir, "documents"))


def piece_encoding_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return pieces.encode_documents(_table(spark, source_dir, "documents"), piece_transducer())


def quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document; one of four documents is held out from the model to measure it."""
    docs = _table(spark, source_dir, "documents")
    model = quality.fit_quality(docs, _table(spark, source_dir, "labels").where(~held_out()))
    return quality.score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected toxicity grade of every document."""
    docs = _table(spark, source_dir, "documents")
    return toxicity.toxicity_severity(docs, toxicity.fit_toxicity(docs, _table(spark, source_dir, "labels")))


def secret_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every secret in the documents."""
    votes = secrets.fit_secret_filter(secrets.labelled_findings(spark))
    return secrets.find_secrets(_table(spark, source_dir, "documents"), votes)


def packing_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training sequence and offset of every piece of every document."""
    return packing.pack_documents(_table(spark, source_dir, "documents"), byte_pair_encoder()).drop("ids")


def token_alignment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the byte-pair and SentencePiece tokens of every document correspond."""
    pieces_b = token_alignment.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return token_alignment.align_tokens(_table(spark, source_dir, "documents"), byte_pair_encoder(), pieces_b)


def ranked_search_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return ranked_search.search_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
