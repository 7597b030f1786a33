"""Daily balances, changes, alerts and views of the balance series on a worked example."""

import datetime as dt

from sample_rows import raw_invoices

from ledgerflow.operators import alerts as al
from ledgerflow.operators import balances as bal
from ledgerflow.operators.staging import stage_invoices

LOAD = "2024-07-01 00:00:00"


def _inv(i, org, status, amount, day):
    return dict(invoice_id=str(i), organization_id=org, status=status, amount=amount, fx_rate="1",
                created_at=f"{day} 12:00:00" if day else None, loaded_at=LOAD)


EXAMPLE = [
    _inv(1, "1", "open", "100", "2024-01-01"),
    _inv(2, "1", "paid", "999", "2024-01-01"),
    _inv(3, "1", "open", "50", "2024-01-03"),
    _inv(4, "1", "refunded", "100", "2024-01-05"),
    _inv(5, "1", "Open", "10", "2024-01-06"),
    _inv(6, "2", "pending", None, "2024-01-02"),
    _inv(7, "2", "pending", "-100", "2024-01-04"),
    _inv(8, "2", "pending", "-100", "2024-01-07"),
    _inv(9, "1", "open", "5", None),
    _inv(10, None, "open", "7", "2024-01-02"),
]


def _balances(spark):
    return bal.daily_balances(stage_invoices(raw_invoices(spark, EXAMPLE)))


def test_running_balance(spark):
    got = {(r.organization_id, r.date_day): (r.amount_usd_daily_contribution_financial_balance, r.financial_balance_usd)
           for r in _balances(spark).collect()}
    d = dt.date
    assert got[(1, d(2024, 1, 1))] == (100.0, 100.0)
    assert got[(1, d(2024, 1, 3))] == (50.0, 150.0)
    assert got[(1, d(2024, 1, 5))] == (-100.0, 50.0)
    assert got[(1, d(2024, 1, 6))] == (0.0, 50.0)
    assert got[(1, None)] == (5.0, 55.0)
    assert got[(2, d(2024, 1, 2))] == (None, None)
    assert got[(2, d(2024, 1, 4))] == (-100.0, -100.0)
    assert got[(2, d(2024, 1, 7))] == (-100.0, -200.0)
    assert got[(None, d(2024, 1, 2))] == (7.0, 7.0)
    assert len(got) == 9


def test_surrogate_key_placeholder(spark):
    keys = {(r.organization_id, r.date_day): r.surrogate_key for r in _balances(spark).collect()}
    import hashlib

    assert keys[(1, dt.date(2024, 1, 1))] == hashlib.md5(b"1-2024-01-01").hexdigest()
    assert keys[(1, None)] == hashlib.md5(b"1-_dbt_utils_surrogate_key_null_").hexdigest()


def test_changes_and_alerts(spark):
    changes = bal.balance_changes(_balances(spark))
    pct = {(r.organization_id, r.date_day): r.pct_change_financial_balance for r in changes.collect()}
    assert pct[(1, dt.date(2024, 1, 3))] == 0.5
    assert pct[(1, dt.date(2024, 1, 5))] == round(-100 / 150, 4)
    assert pct[(2, dt.date(2024, 1, 7))] == 1.0  # -100 to -200 keeps the sign of the denominator
    assert pct[(2, dt.date(2024, 1, 4))] is None
    alerts = {(r.organization_id, r.date_day) for r in al.balance_alerts(changes).collect()}
    assert (1, dt.date(2024, 1, 3)) not in alerts  # exactly 0.5 does not alert
    assert (1, dt.date(2024, 1, 5)) in alerts and (2, dt.date(2024, 1, 7)) in alerts


def test_current_balance_takes_undated_row(spark):
    cur = {r.organization_id: (r.last_active_day, r.current_financial_balance_usd)
           for r in bal.current_balance(_balances(spark)).collect()}
    assert cur[1] == (None, 55.0)
    assert cur[2] == (dt.date(2024, 1, 7), -200.0)


def test_current_balances_do_not_sort_whole_series(spark, capsys):
    stored = spark.createDataFrame([(1, dt.date(2024, 1, 1), 5.0)], f"{bal.ORG} long, {bal.DAY} date, {bal.BALANCE} double")
    bal.current_balance(stored).explain()
    plan = capsys.readouterr().out
    assert "partial_max_by" in plan
    assert "Sort" not in plan and "Window" not in plan


def test_total_balance_carries_quiet_days(spark):
    rows = {r.date_day: r for r in bal.total_balance_by_day(_balances(spark)).collect()}
    assert len(rows) == 7
    assert rows[dt.date(2024, 1, 2)].total_balance_usd == 100.0
    assert rows[dt.date(2024, 1, 4)].total_balance_usd == 50.0
    assert rows[dt.date(2024, 1, 4)].nb_organizations == 2
    assert rows[dt.date(2024, 1, 7)].total_balance_usd == -150.0
    assert rows[dt.date(2024, 1, 7)].nb_positive == 1


def test_top_balances_ranks(spark):
    top = bal.top_balances(bal.current_balance(_balances(spark)), 1).collect()
    assert [(r.rank_position, r.organization_id) for r in top] == [(1, 1)]


def test_alerts_in_range_defaults_to_yesterday(spark):
    changes = bal.balance_changes(_balances(spark))
    alerts = al.balance_alerts(changes)
    got = al.alerts_for_period(alerts, None, None, as_of="2024-01-06 06:00:00").collect()
    assert [(r.organization_id, r.date_day) for r in got] == [(1, dt.date(2024, 1, 5))]
    assert al.alerts_for_period(alerts, "2024-01-07", "2024-01-01", as_of="2024-01-06 06:00:00").count() == 0
