"""Staging: parsing of loader text, USD conversion and the payment flag."""

import datetime as dt

from sample_rows import raw_invoices, raw_organizations

from ledgerflow.operators.staging import stage_invoices, stage_organizations


def test_whole_numbers_doubles_and_times(spark):
    rows = [
        dict(invoice_id="2.0", organization_id=" 100017 ", amount=" 125.00 ", fx_rate="1", created_at="2024-03-01 10:00:00", loaded_at="2024-03-02 00:00:00"),
        dict(invoice_id="INV-7", organization_id="", amount="1,234.56", fx_rate="0", created_at="01/03/2024 10:00", loaded_at="2024-03-02 00:00:00"),
        dict(invoice_id="00123", amount="-50", fx_rate="0.8", created_at="2024-03-01T10:00:00+02:00", loaded_at="2024-03-02 00:00:00"),
        dict(invoice_id="99999999999999999999", amount="1e2", fx_rate="2", created_at="2024-03-01", payment_amount="0", loaded_at="2024-03-02 00:00:00"),
        dict(invoice_id="5", amount="NaN", fx_rate="1d", created_at="2024", payment_amount="abc", loaded_at="2024-03-02 00:00:00"),
    ]
    got = [r.asDict() for r in stage_invoices(raw_invoices(spark, rows)).collect()]
    assert [g["invoice_id"] for g in got] == [2, None, 123, None, 5]
    assert got[0]["organization_id"] == 100017 and got[1]["organization_id"] is None
    assert got[0]["amount_usd"] == 125.0
    assert got[1]["amount_local_currency"] is None and got[1]["amount_usd"] is None
    assert got[2]["amount_usd"] == -62.5
    assert got[2]["created_at"] == dt.datetime(2024, 3, 1, 8, 0)
    assert got[1]["created_at"] is None
    assert got[3]["created_at"] == dt.datetime(2024, 3, 1) and got[3]["amount_usd"] == 50.0
    assert got[3]["has_payment"] is True and got[4]["has_payment"] is False
    assert got[4]["amount_local_currency"] is None and got[4]["fx_rate"] is None and got[4]["created_at"] is None


def test_staging_keeps_every_row(spark):
    rows = [dict(invoice_id="1", status="PAID", loaded_at="2024-03-02 00:00:00")] * 3
    staged = stage_invoices(raw_invoices(spark, rows))
    assert staged.count() == 3
    assert len(staged.columns) == 16
    assert {r.status for r in staged.collect()} == {"PAID"}


def test_rounding_is_half_up(spark):
    rows = [dict(invoice_id="1", amount="1.005", fx_rate="1", loaded_at="2024-03-02 00:00:00")]
    assert stage_invoices(raw_invoices(spark, rows)).first().amount_usd == 1.01


def test_organizations(spark):
    rows = [
        dict(organization_id="7", legal_entity_country_code="FR", count_total_contracts_active="0",
             first_payment_date="2024-01-05", last_payment_date="05/01/2024", created_date="2023-12-31T23:00:00Z"),
    ]
    r = stage_organizations(raw_organizations(spark, rows)).first()
    assert r.organization_id == 7 and r.legal_entity_country_code is None
    assert r.count_total_contracts_active == 0
    assert r.first_payment_date == dt.date(2024, 1, 5) and r.last_payment_date is None
    assert r.created_at == dt.datetime(2023, 12, 31, 23, 0)
