"""One alert file for each run, and a log that names only complete files."""

import datetime as dt

import pytest
from sample_rows import multiset

from ledgerflow.plans import alert_files
from ledgerflow.sources.storage import read_csv_export

ALERTS = "organization_id long, date_day date, financial_balance_usd double, previous_financial_balance_usd double, pct_change_financial_balance double"
FIRST, LAST = dt.date(2024, 6, 1), dt.date(2024, 6, 3)


@pytest.fixture()
def alerts(spark):
    rows = [(2, FIRST, 1.5e9, 2.0, 0.75), (1, FIRST, -3.0, 2.0, -2.5), (None, LAST, 3.0, -2.0, 2.5), (7, dt.date(2024, 7, 1), 1.0, 9.0, -0.9)]
    return spark.createDataFrame(rows, ALERTS)


def test_each_day_has_its_own_file(spark, scratch, alerts):
    log = alert_files.write_daily_files(alerts, FIRST, LAST, scratch).orderBy("run_id").collect()
    assert [(r.run_id, r.row_count) for r in log] == [("exp-20240602", 2), ("exp-20240603", 0), ("exp-20240604", 1)]
    assert all(r.period_start == r.period_end == day for r, day in zip(log, (FIRST, dt.date(2024, 6, 2), LAST), strict=True))
    for row in log:
        file = read_csv_export(spark, row.path, alerts.schema)
        assert multiset(file.collect()) == multiset(alerts.where(f"date_day = '{row.period_start}'").collect())
    lines = [r.value for r in spark.read.text(log[0].path).collect()]
    assert lines[0] == ",".join(alerts.columns) and [line.split(",")[0] for line in lines[1:]] == ["1", "2"]
    assert alert_files.logged_file(spark, scratch, "exp-20240604") == log[2].path
    assert alert_files.logged_file(spark, scratch, "exp-20240701") is None


def test_repeated_and_stopped_runs(spark, scratch, alerts, monkeypatch):
    alert_files.write_daily_files(alerts, FIRST, LAST, scratch)
    before = {r.run_id: r for r in alert_files.delivery_log(spark, scratch).collect()}

    def stop(*_):
        raise InterruptedError

    # The run stops after its files were written, before the log was.
    monkeypatch.setattr(alert_files, "write_version", stop)
    with pytest.raises(InterruptedError):
        alert_files.write_daily_files(alerts.limit(0), LAST, LAST, scratch)
    monkeypatch.undo()
    assert {r.run_id: r for r in alert_files.delivery_log(spark, scratch).collect()} == before
    again = {r.run_id: r for r in alert_files.write_daily_files(alerts.limit(0), LAST, LAST, scratch).collect()}
    assert again.keys() == before.keys() and again["exp-20240604"].row_count == 0
    assert again["exp-20240602"] == before["exp-20240602"]
