"""Jobs that were stopped at the wrong moment: the next run ends equal to an undisturbed one."""

import datetime as dt
import os

import pytest
from sample_rows import multiset, raw_invoices

from ledgerflow.operators import alerts as al
from ledgerflow.operators import balances as bal
from ledgerflow.operators import incremental as inc
from ledgerflow.operators.staging import stage_invoices
from ledgerflow.plans import incremental, snapshot
from ledgerflow.sources import storage
from ledgerflow.streaming import balances as sb

OLD, NEW = "2024-07-01 00:00:00", "2024-07-03 00:00:00"


def _inv(i, org, status, amount, created, loaded):
    return dict(invoice_id=i, organization_id=org, status=status, amount=amount, fx_rate="1", created_at=created, loaded_at=loaded)


BASE = [
    _inv("1", "1", "open", "100", "2024-06-28 10:00:00", OLD),
    _inv("2", "1", "open", "90", "2024-06-29 10:00:00", OLD),
    _inv("3", "2", "open", "40", "2024-06-30 10:00:00", OLD),
    _inv("4", "2", "open", "4", "2024-07-01 10:00:00", OLD),
]
ARRIVALS = [_inv("2", "1", "open", "20", "2024-06-29 10:00:00", NEW), _inv("5", "1", "open", "5", "2024-07-02 09:00:00", NEW)]


class Stopped(Exception):
    """Stands for a job that is stopped."""


def _full(spark):
    return bal.daily_balances(stage_invoices(inc.upsert_raw_invoices(raw_invoices(spark, BASE), raw_invoices(spark, ARRIVALS))))


def _leave_half_written(path):
    os.makedirs(os.path.join(path, "_temporary", "0"))


def test_half_written_first_tables_are_built_again(spark, scratch):
    for name in ("raw_invoices", "_daily_contributions", "daily_balances", "balance_alerts"):
        _leave_half_written(os.path.join(scratch, name))
    sb.initialize(raw_invoices(spark, BASE), scratch)
    sb.apply_batch(raw_invoices(spark, ARRIVALS), 0, scratch)
    assert multiset(sb.current_balances(spark, scratch).collect()) == multiset(_full(spark).collect())


def test_half_written_state_keeps_the_recorded_cutoff(spark, scratch):
    incremental.write_state(spark, scratch, "2024-07-02 00:00:00", dt.date(2024, 6, 18), "pending")
    _leave_half_written(os.path.join(scratch, "_refresh_state", "version=1"))
    assert incremental.plan_cutoff(spark, scratch, dt.date(2024, 6, 30)) == dt.date(2024, 6, 18)
    incremental.write_state(spark, scratch, "2024-07-03 00:00:00", dt.date(2024, 6, 18), "committed")
    assert incremental.committed(spark, scratch)


def _stop_inside_overwrite(monkeypatch, table):
    """The overwrite removes the old partitions of the table and is stopped before the new ones are in place."""
    apply = storage._apply_change

    def stopped(spark, path, column, folder):
        if not path.endswith(table):
            return apply(spark, path, column, folder)
        for (value,) in spark.read.parquet(folder).select(column).distinct().collect():
            part = f"{path.removeprefix('file:')}/{column}={value}"
            for name in os.listdir(part) if os.path.isdir(part) else ():
                os.remove(os.path.join(part, name))
        raise Stopped

    monkeypatch.setattr(storage, "_apply_change", stopped)


@pytest.mark.parametrize("table", ["raw_invoices", "_daily_contributions", "daily_balances", "balance_alerts"])
def test_stopped_partition_overwrite_loses_nothing(spark, scratch, monkeypatch, table):
    sb.initialize(raw_invoices(spark, BASE), scratch)
    batch = raw_invoices(spark, ARRIVALS)
    _stop_inside_overwrite(monkeypatch, table)
    with pytest.raises(Stopped):
        sb.apply_batch(batch, 0, scratch)
    monkeypatch.undo()
    sb.apply_batch(batch, 0, scratch)
    full = _full(spark)
    assert multiset(sb.current_balances(spark, scratch).collect()) == multiset(full.collect())
    assert multiset(sb.latest_alerts(spark, scratch).collect()) == multiset(al.balance_alerts(bal.balance_changes(full)).collect())


def test_alerts_that_all_stop_holding_are_removed(spark, scratch):
    sb.initialize(raw_invoices(spark, BASE), scratch)
    assert [str(r.date_day) for r in sb.latest_alerts(spark, scratch).collect()] == ["2024-06-29"]
    path = os.path.join(scratch, "balance_alerts")
    sb.apply_batch(raw_invoices(spark, ARRIVALS[:1]), 0, scratch)
    assert sb.latest_alerts(spark, scratch).count() == 0
    assert os.path.isdir(path)


def test_refresh_reads_no_day_before_the_last_cutoff(spark, scratch):
    quiet = _inv("6", "3", "open", "7", "2024-02-01 10:00:00", OLD)
    first = stage_invoices(raw_invoices(spark, [*BASE, quiet]))
    incremental.seed_balances(first, scratch)
    incremental.refresh_balances(first, scratch, "2024-07-02 00:00:00")
    cutoff = snapshot.stored_snapshot(spark, scratch).first().cutoff_day
    # Older days are made unreadable for this test, so that any read of them fails.
    stored, hidden = os.path.join(scratch, "daily_balances"), {}
    for day in os.listdir(stored):
        if day.startswith("date_day=2") and day < f"date_day={cutoff}":
            for name in os.listdir(os.path.join(stored, day)):
                file = os.path.join(stored, day, name)
                with open(file, "rb") as f:
                    hidden[file] = f.read()
                with open(file, "wb") as f:
                    f.write(b"unreadable")
    later = [*BASE, quiet, _inv("7", "3", "open", "1", "2024-07-02 12:00:00", NEW), _inv("8", "4", "open", "1", "2024-07-02 13:00:00", NEW)]
    staged = stage_invoices(raw_invoices(spark, later))
    incremental.refresh_balances(staged, scratch, "2024-07-03 12:00:00")
    for file, content in hidden.items():
        with open(file, "wb") as f:
            f.write(content)
    refreshed = incremental.stored_balances(spark, scratch)
    assert hidden and multiset(refreshed.collect()) == multiset(bal.daily_balances(staged).collect())
    taken = snapshot.stored_snapshot(spark, scratch).first().cutoff_day
    want = snapshot.balance_snapshot(bal.daily_balances(staged), taken)
    assert multiset(snapshot.stored_snapshot(spark, scratch).collect()) == multiset(want.collect())


def test_rewriting_older_days_forgets_the_snapshot(spark, scratch):
    staged = stage_invoices(raw_invoices(spark, BASE))
    incremental.refresh_balances(staged, scratch, "2024-07-02 00:00:00")
    assert snapshot.stored_snapshot(spark, scratch) is not None
    incremental.seed_balances(staged, scratch)
    assert snapshot.stored_snapshot(spark, scratch) is None
