"""Secrets are found and marked; other long strings stay.  All credentials here are made up for the test."""

import hashlib

import pytest
from text_rows import documents, odd_documents

from ledgerflow.llm import secrets


def _hex(name: str) -> str:
    return hashlib.sha1(name.encode()).hexdigest()


@pytest.fixture(scope="module")
def votes(spark):
    return secrets.fit_secret_filter(secrets.labelled_findings(spark))


def test_finds_and_redacts(spark, votes):
    key, cloud = _hex("made up"), "AKIA" + "QZ7MNB4KXW2PLR5T"
    texts = [f'api token = "{key}" and on', f"aws {cloud} twice {cloud}", f"fixed in commit {_hex('other')} today",
             "see https://pages.example/archive/report-20240601/index.html for more"]
    docs = documents(spark, texts)
    found = sorted((r.doc_id, r.secret) for r in secrets.find_secrets(docs, votes).collect())
    assert found == [(1, key), (2, cloud), (2, cloud)]
    clean = secrets.redact_secrets(docs, votes)
    assert clean.schema == docs.schema
    rows = clean.orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0].replace(key, secrets.MARK), texts[1].replace(cloud, secrets.MARK), *texts[2:]]
    assert all(r.n_chars == len(r.text) and (r.label, r.key) == (7, "k") for r in rows)


def test_finds_keys_without_digits_and_assigned_passwords(spark, votes):
    cloud = "AKIA" + "QZHMNBKXWPLRTSDV"
    secret = [
        (f"aws {cloud} here", cloud), ("password=correct-horse-battery-staple", "correct-horse-battery-staple"),
        ("login with password=hunter2, then go on", "hunter2"), ('password = "Tr0ub4dor&3!xyz"', "Tr0ub4dor&3!xyz"),
        ("Server=db;Password=Blue7kite!;Encrypt=yes", "Blue7kite!"), ("db_password2=hunter2", "hunter2"),
        ("password=ab12! is short", "ab12!"), (f"at postgres://{'long' * 20}:hunter2@db.example/main", "hunter2"),
        ("see postgres://admin:hunter2@db.example/main", "hunter2"), ('{"password": "Tr0ub4dor&3."}', "Tr0ub4dor&3."),
    ]
    harmless = ["Password: required for all users", "password=${DB_PASSWORD}", "The key: remember what was said", "password = getpass.getpass()",
                "token: https://pages.example/tokens", "at http://pages.example:8080/a@b"]
    rows = secrets.find_secrets(documents(spark, [t for t, _ in secret] + harmless), votes).collect()
    assert sorted((r.doc_id, r.secret) for r in rows) == [(i, s) for i, (_, s) in enumerate(secret, 1)]


def _candidates(text: str):
    return secrets.F.regexp_extract_all(text, secrets.F.lit(secrets.CANDIDATE), secrets.F.lit(0))


def test_long_values_are_one_candidate(spark):
    value = "a7.b&" * 40_000 + "z"
    docs = documents(spark, [f"password={value}", f"x {'=' * 50_000} {':' * 50_000}"])
    assert [r[0] for r in docs.orderBy("doc_id").select(_candidates("text")).collect()] == [[value], []]


def test_every_labelled_finding_is_a_candidate(spark):
    findings = secrets.labelled_findings(spark).where("label = 1").selectExpr("value", "concat(before, value, after) text")
    missed = findings.where(~secrets.F.array_contains(_candidates("text"), secrets.F.col("value")))
    assert missed.collect() == []


def test_held_out_findings(spark, votes):
    findings = secrets.labelled_findings(spark, 8_000).subtract(secrets.labelled_findings(spark))
    texts = findings.selectExpr("xxhash64(value, before, after) doc_id", "concat(before, value, after) text", "label")
    found = texts.join(secrets.find_secrets(texts, votes).select("doc_id").distinct().withColumn("hit", secrets.F.lit(1)), "doc_id", "left").collect()
    assert sum((r.hit == 1) == (r.label == 1) for r in found) > 0.97 * len(found)


def test_odd_rows(spark, votes):
    odd = odd_documents(spark)
    assert secrets.find_secrets(odd, votes).count() == 0
    assert secrets.redact_secrets(odd, votes).collect() == odd.collect()
    assert secrets.redact_secrets(odd.where("false"), votes).count() == 0
