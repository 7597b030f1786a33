"""Invoice history kept in a stored table, and alert runs replayed from it."""

import datetime as dt
import os
import re

import pytest
from sample_rows import multiset, raw_invoices

from ledgerflow.operators import incremental as inc
from ledgerflow.operators.versions import monthly_roll_forward, replay_nightly_alerts
from ledgerflow.plans.history import add_to_history, invoice_history
from ledgerflow.sources import scan_source
from ledgerflow.sources.tables import INVOICE_SOURCE_COLUMNS


def _inv(i, status, amount, created, loaded, org="1"):
    return dict(invoice_id=i, organization_id=org, status=status, amount=amount, fx_rate="1", created_at=created, loaded_at=loaded)


def test_history_gives_the_invoices_as_they_stood(spark, data_root, scratch):
    raw, arrivals = (scan_source(spark, name, f"{data_root}/odd") for name in ("raw_invoices", "invoice_arrivals"))
    # The odd rows have no missing load times; their later loads come in two parts here.
    loads = [raw, arrivals.where("loaded_at < '2024-07-02'"), arrivals.where("loaded_at >= '2024-07-02'")]
    path = os.path.join(scratch, "history")
    for load in [*loads, loads[2]]:
        add_to_history(load, path)
    # A load that was stopped while it was written does not count.
    os.makedirs(os.path.join(path, "part=9", "_temporary"))
    history = invoice_history(spark, path).cache()
    for at in ("2024-03-01 00:00:00", "2024-07-01 00:00:00", "2024-07-02 12:00:00", "2024-07-05 00:00:00"):
        stood = history.where(f"valid_from <= '{at}' AND (valid_to IS NULL OR valid_to > '{at}')").select(*INVOICE_SOURCE_COLUMNS)
        loaded = [df.where(f"loaded_at <= '{at}'") for df in (raw, arrivals)]
        assert multiset(stood.collect()) == multiset(inc.upsert_raw_invoices(*loaded).select(*INVOICE_SOURCE_COLUMNS).collect())


def test_versions_compare_whole_deliveries(spark, scratch):
    a, b = ("open", "5"), ("paid", "5")
    deliveries = [[a], [a], [a, b], [b], [a], [a]]
    rows = [_inv("1", *content, "2024-06-01", f"2024-06-0{day} 10:00:00") for day, rows in enumerate(deliveries, 1) for content in rows]
    path = os.path.join(scratch, "history")
    for row in (rows[:1], rows[1:5], rows[5:], rows):
        add_to_history(raw_invoices(spark, row), path)
    got = sorted((r.version, r.status, r.valid_from.day, r.valid_to and r.valid_to.day) for r in invoice_history(spark, path).collect())
    assert got == [(1, "open", 1, 3), (2, "open", 3, 4), (2, "paid", 3, 4), (3, "paid", 4, 5), (4, "open", 5, None)]


def test_replay_knows_only_what_was_loaded(spark):
    rows = [
        _inv("1", "open", "100", "2024-06-01 10:00:00", "2024-06-01 11:00:00"),
        # Known to the run of 2 June, taken back later.
        _inv("2", "open", "90", "2024-06-02 10:00:00", "2024-06-02 11:00:00"),
        _inv("2", "cancelled", "90", "2024-06-02 10:00:00", "2024-06-04 09:00:00"),
        # Loaded exactly at the run time of its day, so only later runs know it.
        _inv("3", "open", "500", "2024-06-03 10:00:00", "2024-06-04 06:00:00"),
        _inv("4", "open", "1000", "2024-06-04 10:00:00", "2024-06-04 11:00:00"),
    ]
    got = replay_nightly_alerts(raw_invoices(spark, rows)).collect()
    assert sorted((r.date_day.day, r.financial_balance_usd, r.previous_financial_balance_usd) for r in got) == [
        (2, 190.0, 100.0), (4, 1600.0, 600.0)]


def _months(deliveries):
    return monthly_roll_forward(deliveries, dt.date(2024, 1, 1), 7)


@pytest.mark.parametrize("report", [_months, replay_nightly_alerts])
def test_raw_text_is_not_brought_together_by_invoice(spark, capsys, report):
    report(raw_invoices(spark, [_inv("1", "open", "5", "2024-06-01", "2024-06-01 10:00:00")])).explain("formatted")
    moved = re.findall(r"\(\d+\) (?:Exchange|Sort)\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    assert moved and not any("payment_amount" in columns or "created_at" in columns for columns in moved)


def test_quiet_months_repeat_the_balance(spark):
    rows = [
        _inv("1", "open", "100", "2023-11-01", "2023-11-02 10:00:00"),
        _inv("1", "open", "100", "2023-11-01", "2023-11-02 10:00:00"),
        _inv("1", "paid", "100", "2023-11-01", "2024-03-02 10:00:00"),
        _inv("2", "open", "7", "2024-06-01", "2024-06-02 10:00:00"),
    ]
    got = sorted((r.month.month, r.opening_balance_usd, r.paid_usd, r.new_usd, r.closing_balance_usd)
                 for r in _months(raw_invoices(spark, rows)).collect())
    assert got == [(1, 100, 0, 0, 100), (2, 100, 0, 0, 100), (3, 100, -100, 0, 0), (4, 0, 0, 0, 0), (5, 0, 0, 0, 0),
                   (6, 0, 0, 7, 7), (7, 7, 0, 0, 7)]
