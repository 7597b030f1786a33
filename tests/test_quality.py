"""Data checks: each one seen to fail and to pass, and the one-table report."""

from sample_rows import raw_invoices, raw_organizations

from ledgerflow.operators import balances as bal
from ledgerflow.operators import organizations as org
from ledgerflow.operators import quality as q
from ledgerflow.operators.staging import stage_invoices, stage_organizations

LOAD = "2024-07-01 00:00:00"
GOOD = dict(parent_invoice_id="1", transaction_id="9", type="1", status="paid", payment_method="card", amount="10",
            currency="EUR", fx_rate="0.9", payment_amount="10", payment_currency="EUR", fx_rate_payment="0.9",
            created_at="2024-06-01 00:00:00", loaded_at=LOAD)


def _inv(**over):
    row = dict(GOOD)
    row.update(over)
    return row


def test_primary_key(spark):
    staged = stage_invoices(raw_invoices(spark, [_inv(invoice_id="1"), _inv(invoice_id="1"), _inv(invoice_id="001"),
                                                 _inv(invoice_id="x"), _inv(invoice_id=None), _inv(invoice_id="2")]))
    got = sorted((r.invoice_id or 0, r.problem) for r in q.check_primary_key(staged, "invoice_id").collect())
    assert got == [(0, "null"), (0, "null"), (1, "not unique")]
    clean = stage_invoices(raw_invoices(spark, [_inv(invoice_id="1"), _inv(invoice_id="2")]))
    assert q.check_primary_key(clean, "invoice_id").count() == 0


def test_not_null_explodes_per_column(spark):
    staged = stage_invoices(raw_invoices(spark, [_inv(invoice_id="1", type="credit", currency=None, created_at="01/02/2024"),
                                                 _inv(invoice_id="2")]))
    got = sorted((r.invoice_id, r.column_name) for r in q.check_not_null(staged, q.INVOICE_REQUIRED, "invoice_id").collect())
    assert got == [(1, "created_at"), (1, "currency"), (1, "type")]


def test_accepted_values_and_range(spark):
    staged = stage_invoices(raw_invoices(spark, [_inv(invoice_id="1", status="PAID"), _inv(invoice_id="2", status="PAID"),
                                                 _inv(invoice_id="3", status=None), _inv(invoice_id="4", amount="0")]))
    vals = {(r.value_field, r.n_records) for r in q.check_accepted_values(staged, "status", q.ACCEPTED_STATUSES).collect()}
    assert vals == {("PAID", 2)}
    pos = [(r.row_id, r.column_name, r.value) for r in q.check_positive(staged, "stg_invoices", q.INVOICE_POSITIVE, "invoice_id").collect()]
    assert pos == [(4, "amount_local_currency", 0.0)]


def test_business_rules(spark):
    rows = [
        _inv(invoice_id="1", payment_currency=None),
        _inv(invoice_id="2", status="paid", payment_amount=None, payment_method="internal"),
        _inv(invoice_id="3", status="paid", payment_amount=None, payment_method="card"),
        _inv(invoice_id="4", currency="USD", fx_rate="1.02"),
        _inv(invoice_id="5", currency="USD", fx_rate="1.0"),
        _inv(invoice_id="6", payment_currency="USDC", fx_rate_payment="0.99"),
    ]
    staged = stage_invoices(raw_invoices(spark, rows))
    assert [r.invoice_id for r in q.check_payment_fields_present(staged).collect()] == [1]
    assert [r.invoice_id for r in q.check_paid_has_payment(staged).collect()] == [3]
    assert [r.invoice_id for r in q.check_usd_fx_rate(staged).collect()] == [4]
    assert [r.invoice_id for r in q.check_usd_payment_fx_rate(staged).collect()] == [6]
    rate = q.check_payment_method_rate(staged).collect()
    assert len(rate) == 1 and rate[0].nb_invoices_reference == 5 and rate[0].nb_invoices_payment_to_check == 1


def test_payment_method_rate_limit_is_exact(spark):
    # 1 mismatch in 1000 invoices is exactly 0.001 and passes; 2 in 1000 fail.
    rows = [_inv(invoice_id=str(i)) for i in range(998)] + [_inv(invoice_id="x1", payment_amount=None), _inv(invoice_id="x2")]
    assert q.check_payment_method_rate(stage_invoices(raw_invoices(spark, rows))).count() == 0
    rows[-1] = _inv(invoice_id="x2", payment_amount=None)
    assert q.check_payment_method_rate(stage_invoices(raw_invoices(spark, rows))).count() == 1


def test_payment_date_order(spark):
    orgs = stage_organizations(raw_organizations(spark, [
        dict(organization_id="1", first_payment_date="2024-02-01", last_payment_date="2024-01-01"),
        dict(organization_id="2", first_payment_date="2024-02-01", last_payment_date="2024-02-01"),
        dict(organization_id="3", first_payment_date=None, last_payment_date="2024-01-01"),
    ]))
    assert [r.organization_id for r in q.check_payment_date_order(orgs).collect()] == [1]


def test_relationships(spark):
    invoices = stage_invoices(raw_invoices(spark, [_inv(invoice_id="1", organization_id="7"), _inv(invoice_id="2", organization_id="8"),
                                                   _inv(invoice_id="3", organization_id=None)]))
    orgs = stage_organizations(raw_organizations(spark, [dict(organization_id="7")]))
    got = q.check_relationships(invoices, "organization_id", orgs, "organization_id").select("invoice_id").collect()
    assert [r.invoice_id for r in got] == [2]


def test_report_has_31_checks(spark):
    invoices = stage_invoices(raw_invoices(spark, [_inv(invoice_id="1", organization_id="7")]))
    orgs = stage_organizations(raw_organizations(spark, [dict(organization_id="7", legal_entity_country_code="250",
                                                             count_total_contracts_active="2", created_date="2024-01-01")]))
    balances = bal.daily_balances(invoices)
    stats = org.organization_invoice_stats(invoices, "2024-07-01 00:00:00")
    dim = org.dim_organizations(orgs, stats, bal.current_balance(balances))
    report = q.quality_report(invoices, orgs, stats, dim, balances).collect()
    assert len(report) == 31
    assert {r.outcome for r in report} == {"pass"}


def test_quarantine_split_is_complete(spark):
    rows = [_inv(invoice_id="1"), _inv(invoice_id="2", status="void", amount="-1"), _inv(invoice_id=None)]
    staged = stage_invoices(raw_invoices(spark, rows))
    clean, bad = q.split_quarantine(staged)
    assert clean.count() + bad.count() == 3
    reasons = {r.invoice_id: r.reasons for r in bad.collect()}
    assert reasons[2] == ["accepted_range:amount_local_currency", "accepted_values:status"]
    assert reasons[None] == ["not_null:invoice_id"]


def test_report_scans_the_invoices_few_times(spark, data_root):
    from ledgerflow import jobs

    report = jobs.quality_report_job(spark, f"{data_root}/sf0.001")
    plan = report._jdf.queryExecution().executedPlan().toString()
    # Two scans for the checks of the invoices themselves; the built models were stored with one scan each.
    assert plan.count("raw_invoices.parquet") <= 2
    assert report.count() == 31
