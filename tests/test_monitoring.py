"""Monitoring estimates and ties."""

from sample_rows import raw_invoices

from ledgerflow.operators import monitoring as mon
from ledgerflow.operators.staging import stage_invoices


def _invoice(i, org, **more):
    return dict(invoice_id=str(i), organization_id=org, status="open", amount="1", fx_rate="1",
                created_at="2024-06-01 10:00:00", loaded_at="2024-07-01 00:00:00") | more


def test_active_organizations_stay_between_one_and_the_invoices(spark):
    rows = [_invoice(i, str(i), created_at=f"2024-06-{1 + i % 20:02d} 10:00:00") for i in range(2000)]
    rows += [_invoice(9999, None, created_at="2024-07-01 10:00:00")]
    for r in mon.approx_active_organizations_by_day(stage_invoices(raw_invoices(spark, rows))).collect():
        assert 1 <= r.active_organizations <= r.n_invoices


def test_restated_invoice_is_the_same_one_whatever_the_row_order(spark):
    old = stage_invoices(raw_invoices(spark, [_invoice(1, "1")]), keep=("loaded_at",))
    new = [_invoice(1, org, status="paid", amount=a) for org, a in (("2", "5"), ("3", "1"), ("3", "4"))]
    found = [mon.restated_invoices(old, stage_invoices(raw_invoices(spark, rows), keep=("loaded_at",))).collect()
             for rows in (new, new[::-1])]
    assert found[0] == found[1] and found[0][0].organization_id == 3
