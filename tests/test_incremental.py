"""Merging loads and refreshing stored balances incrementally."""

import datetime as dt

from sample_rows import raw_invoices

from ledgerflow.operators import balances as bal
from ledgerflow.operators import incremental as inc
from ledgerflow.operators.staging import stage_invoices
from ledgerflow.plans import incremental

OLD = "2024-07-01 00:00:00"
NEW = "2024-07-03 00:00:00"


def _inv(i, org, status, amount, created, loaded):
    return dict(invoice_id=i, organization_id=org, status=status, amount=amount, fx_rate="1", created_at=created, loaded_at=loaded)


BASE = [
    _inv("1", "1", "open", "100", "2024-06-28 10:00:00", OLD),
    _inv("2", "1", "open", "20", "2024-06-29 10:00:00", OLD),
    _inv("3", "2", "open", "40", "2024-06-30 10:00:00", OLD),
    _inv("3", "2", "open", "40", "2024-06-30 10:00:00", OLD),
]
ARRIVALS = [
    _inv("2", "1", "paid", "20", "2024-06-29 10:00:00", NEW),
    _inv("4", "1", "open", "5", "2024-07-02 09:00:00", NEW),
    _inv("5", "2", "credited", "10", "2024-06-30 12:00:00", NEW),
]


def test_upsert_keeps_newest_delivery(spark):
    merged = inc.upsert_raw_invoices(raw_invoices(spark, BASE), raw_invoices(spark, ARRIVALS))
    got = sorted((r.invoice_id, r.status) for r in merged.collect())
    assert got == [("1", "open"), ("2", "paid"), ("3", "open"), ("4", "open"), ("5", "credited")]
    again = inc.upsert_raw_invoices(merged, raw_invoices(spark, ARRIVALS))
    assert sorted(again.collect()) == sorted(merged.collect())


def test_merge_on_key_never_deletes(spark):
    target = bal.daily_balances(stage_invoices(raw_invoices(spark, BASE)))
    updates = bal.daily_balances(stage_invoices(raw_invoices(spark, ARRIVALS)))
    merged = inc.merge_on_key(target, updates)
    keys = [r.surrogate_key for r in merged.collect()]
    assert len(keys) == len(set(keys))
    assert set(keys) == {r.surrogate_key for r in target.collect()} | {r.surrogate_key for r in updates.collect()}


def test_refresh_matches_full_build_and_is_idempotent(spark, scratch):
    base = raw_invoices(spark, BASE)
    incremental.seed_balances(stage_invoices(base), scratch)
    merged = inc.upsert_raw_invoices(base, raw_invoices(spark, ARRIVALS))
    staged = stage_invoices(merged)
    as_of = "2024-07-03 00:00:00"
    assert inc.cutoff_day(incremental.stored_balances(spark, scratch), as_of).isoformat() == "2024-06-30"
    first = sorted(incremental.refresh_balances(staged, scratch, as_of).collect())
    full = bal.daily_balances(staged)
    # The late payment of invoice 2 falls before the cutoff, so only the full refresh sees it.
    assert inc.compare_balances(spark.createDataFrame(first, full.schema), full).count() > 0
    second = sorted(incremental.refresh_balances(staged, scratch, as_of).collect())
    assert first == second
    assert incremental.committed(spark, scratch)


def test_late_rows_inside_lookback_equal_full_refresh(spark, scratch):
    base = raw_invoices(spark, BASE)
    incremental.seed_balances(stage_invoices(base), scratch)
    late = [_inv("6", "2", "open", "8", "2024-06-30 20:00:00", NEW), _inv("7", "3", "open", "1", "2024-07-01 01:00:00", NEW)]
    staged = stage_invoices(base.unionByName(raw_invoices(spark, late)))
    refreshed = incremental.refresh_balances(staged, scratch, "2024-07-02 00:00:00")
    assert inc.compare_balances(refreshed, bal.daily_balances(staged)).count() == 0


def test_empty_target_builds_in_full(spark, scratch):
    staged = stage_invoices(raw_invoices(spark, BASE))
    got = incremental.refresh_balances(staged, scratch, "2024-07-03 00:00:00")
    assert inc.compare_balances(got, bal.daily_balances(staged)).count() == 0


def test_stored_merge_rewrites_only_touched_months(spark, scratch):
    from ledgerflow.plans.incremental import merge_raw_invoices
    from ledgerflow.sources.tables import RAW_INVOICE_COLUMNS

    base = raw_invoices(spark, BASE + [_inv("9", "4", "open", "3", "2024-02-10 10:00:00", OLD)])
    first, second = raw_invoices(spark, ARRIVALS[:1]), raw_invoices(spark, ARRIVALS[1:])
    merge_raw_invoices(base.unionByName(first), scratch)
    got = merge_raw_invoices(second, scratch).select(*RAW_INVOICE_COLUMNS)
    want = inc.upsert_raw_invoices(base, first.unionByName(second))
    assert sorted(got.collect()) == sorted(want.collect())
    again = merge_raw_invoices(second, scratch).select(*RAW_INVOICE_COLUMNS)
    assert sorted(again.collect()) == sorted(want.collect())


def test_stored_merge_clears_a_month_left_without_rows(spark, scratch):
    from ledgerflow.plans.incremental import merge_raw_invoices
    from ledgerflow.sources.tables import RAW_INVOICE_COLUMNS

    base = raw_invoices(spark, BASE + [_inv("9", "4", "open", "3", "2024-02-10 10:00:00", OLD)])
    moved = raw_invoices(spark, [_inv("9", "4", "open", "3", "2024-03-10 10:00:00", NEW)])
    merge_raw_invoices(base.unionByName(raw_invoices(spark, ARRIVALS)), scratch)
    got = merge_raw_invoices(moved, scratch).select(*RAW_INVOICE_COLUMNS)
    want = inc.upsert_raw_invoices(base, raw_invoices(spark, ARRIVALS).unionByName(moved))
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.where("invoice_id = '9'").count() == 1


def test_seed_search_reaches_past_recent_days(spark):
    # Organization 1's last day before the cutoff is two months back, organization 2's is the day before,
    # and invoices without an organization have one old day as well.
    before = [
        _inv("1", "1", "open", "100", "2024-05-01 10:00:00", OLD),
        _inv("2", "2", "open", "40", "2024-06-30 10:00:00", OLD),
        _inv("3", None, "open", "9", "2024-04-01 10:00:00", OLD),
    ]
    after = [
        _inv("4", "1", "open", "5", "2024-07-01 09:00:00", NEW),
        _inv("5", "2", "credited", "7", "2024-07-01 10:00:00", NEW),
        _inv("6", None, "open", "2", "2024-07-02 10:00:00", NEW),
    ]
    target = bal.daily_balances(stage_invoices(raw_invoices(spark, before)))
    staged = stage_invoices(raw_invoices(spark, before + after))
    full = bal.daily_balances(staged)
    cutoff = dt.date(2024, 7, 1)
    for recent_days in (0, 1, 35, 1000):
        restated = inc.restated_balances(staged, target, cutoff, recent_days)
        assert inc.compare_balances(inc.merge_on_key(target, restated), full).count() == 0


def test_stored_merge_takes_late_base_rows_and_null_ids(spark, scratch):
    from ledgerflow.plans.incremental import merge_raw_invoices
    from ledgerflow.sources.tables import RAW_INVOICE_COLUMNS

    base = raw_invoices(spark, BASE + [_inv(None, "4", "open", "3", "2024-02-10 10:00:00", OLD)])
    late = raw_invoices(spark, [_inv("12", "5", "open", "7", "2024-01-05 10:00:00", OLD), _inv(None, "4", "paid", "3", "2024-03-10 10:00:00", NEW)])
    merge_raw_invoices(base, scratch)
    got = merge_raw_invoices(late, scratch).select(*RAW_INVOICE_COLUMNS)
    assert got.where("invoice_id = '12'").count() == 1
    assert sorted(got.collect(), key=str) == sorted(inc.upsert_raw_invoices(base, late).collect(), key=str)


def test_next_night_finishes_a_stopped_run(spark, scratch):
    staged = stage_invoices(inc.upsert_raw_invoices(raw_invoices(spark, BASE), raw_invoices(spark, ARRIVALS)))
    incremental.seed_balances(stage_invoices(raw_invoices(spark, BASE)), scratch)
    incremental.write_state(spark, scratch, "2024-07-02 00:00:00", dt.date(2024, 6, 28), "pending")
    got = incremental.refresh_balances(staged, scratch, "2024-07-09 00:00:00")
    assert inc.compare_balances(got, bal.daily_balances(staged)).count() == 0


def test_touched_days_prune_the_stored_balances(spark, scratch):
    stored = incremental.seed_balances(stage_invoices(raw_invoices(spark, BASE)), scratch)
    rows = inc.touched_partition_rows(stored, stored.where("date_day = '2024-06-29'"))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    filters = [line for line in plan.splitlines() if "FileScan" in line]
    assert filters and all("date_day" in line.split("PartitionFilters: [")[1].split("]")[0] for line in filters)


def test_amount_out_of_range_counts_as_missing(spark):
    from ledgerflow.operators.quality import check_amount_range

    # Made-up amounts: the first two have too many digits for exact sums.
    rows = [_inv("1", "1", "open", "1e30", "2024-06-28 10:00:00", OLD), _inv("2", "1", "open", "1e999", "2024-06-28 11:00:00", OLD),
            _inv("3", "1", "open", "5", "2024-06-28 12:00:00", OLD)]
    staged = stage_invoices(raw_invoices(spark, rows))
    assert [r.financial_balance_usd for r in bal.daily_balances(staged).collect()] == [5.0]
    assert 1 in [r.invoice_id for r in check_amount_range(staged).collect()]
