"""Queries against their reference SQL (DuckDB) on the smallest sample tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from sample_rows import duck_views, multiset

from ledgerflow.operators import alerts as al
from ledgerflow.operators import balances as bal
from ledgerflow.operators import incremental as inc
from ledgerflow.operators import monitoring as mon
from ledgerflow.operators import organizations as org
from ledgerflow.operators import quality as q
from ledgerflow.operators import rates, receivables, series, versions
from ledgerflow.operators.staging import STAGED_INVOICES_SQL, STAGED_ORGANIZATIONS_SQL, stage_invoices, stage_organizations
from ledgerflow.sources import scan_source

AS_OF = "2024-07-01 00:00:00"


def _staged(spark, d):
    return stage_invoices(scan_source(spark, "raw_invoices", d))


def _orgs(spark, d):
    return stage_organizations(scan_source(spark, "raw_organizations", d))


def _deliveries(spark, d):
    return scan_source(spark, "raw_invoices", d).unionByName(scan_source(spark, "invoice_arrivals", d))


def _current(spark, d, *keep):
    merged = inc.upsert_raw_invoices(scan_source(spark, "raw_invoices", d), scan_source(spark, "invoice_arrivals", d))
    return stage_invoices(merged.withColumn("raw_id", F.col("invoice_id")), keep=keep)


CASES = {
    "staged_invoices": (lambda s, d: _staged(s, d), STAGED_INVOICES_SQL),
    "staged_organizations": (lambda s, d: _orgs(s, d), STAGED_ORGANIZATIONS_SQL),
    "daily_balances": (lambda s, d: bal.daily_balances(_staged(s, d)), bal.DAILY_BALANCES_SQL),
    "balance_alerts": (lambda s, d: al.balance_alerts(bal.balance_changes(bal.daily_balances(_staged(s, d)))), al.BALANCE_ALERTS_SQL),
    "total_balance_by_day": (lambda s, d: bal.total_balance_by_day(bal.daily_balances(_staged(s, d))), bal.TOTAL_BALANCE_BY_DAY_SQL),
    "dim_organizations": (
        lambda s, d: org.dim_organizations(
            _orgs(s, d), org.organization_invoice_stats(_staged(s, d), AS_OF), bal.current_balance(bal.daily_balances(_staged(s, d)))
        ),
        org.DIM_ORGANIZATIONS_SQL,
    ),
    "quality_report": (
        lambda s, d: q.quality_report(
            _staged(s, d), _orgs(s, d), org.organization_invoice_stats(_staged(s, d), AS_OF),
            org.dim_organizations(_orgs(s, d), org.organization_invoice_stats(_staged(s, d), AS_OF),
                                  bal.current_balance(bal.daily_balances(_staged(s, d)))),
            bal.daily_balances(_staged(s, d)),
        ),
        q.QUALITY_REPORT_SQL,
    ),
    "upsert_raw_invoices": (
        lambda s, d: inc.upsert_raw_invoices(scan_source(s, "raw_invoices", d), scan_source(s, "invoice_arrivals", d)),
        inc.UPSERT_RAW_INVOICES_SQL,
    ),
    "replay_nightly_alerts": (lambda s, d: versions.replay_nightly_alerts(_deliveries(s, d)), versions.REPLAY_NIGHTLY_ALERTS_SQL),
    "invoice_versions": (
        lambda s, d: versions.with_valid_to(versions.invoice_versions(_deliveries(s, d))), versions.INVOICE_VERSION_HISTORY_SQL
    ),
    "receivables_aging": (
        lambda s, d: receivables.receivables_aging(_current(s, d), "2024-07-04 00:00:00"), receivables.RECEIVABLES_AGING_SQL
    ),
    "payment_reconciliation": (
        lambda s, d: receivables.payment_reconciliation(_current(s, d)), receivables.PAYMENT_RECONCILIATION_SQL
    ),
    "monthly_roll_forward": (
        lambda s, d: versions.monthly_roll_forward(_deliveries(s, d), dt.date(2024, 1, 1), 7), versions.MONTHLY_ROLL_FORWARD_SQL
    ),
    "fx_rate_as_of": (lambda s, d: rates.fx_rate_as_of(_current(s, d)), rates.FX_RATE_AS_OF_SQL),
    "suspected_double_invoices": (
        lambda s, d: series.suspected_double_invoices(_current(s, d, "raw_id")), series.SUSPECTED_DOUBLE_INVOICES_SQL
    ),
    "alert_causes": (
        lambda s, d: al.alert_causes(
            al.balance_alerts(bal.balance_changes(bal.daily_balances(_staged(s, d)))), bal.balance_contributions(_staged(s, d))),
        al.ALERT_CAUSES_SQL,
    ),
    "invoice_load_lag": (
        lambda s, d: mon.invoice_load_lag(scan_source(s, "raw_invoices", d).unionByName(scan_source(s, "invoice_arrivals", d))),
        mon.INVOICE_LOAD_LAG_SQL,
    ),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_root, name, folder):
    d = f"{data_root}/{folder}"
    build, sql = CASES[name]
    got = multiset(build(spark, d).collect())
    want = multiset(duck_views(d).execute(sql).fetchall())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
