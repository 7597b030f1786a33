"""Streaming jobs: results independent of batch boundaries, restarts lose and double nothing."""

import os

from sample_rows import multiset, raw_invoices

from ledgerflow.operators import alerts as al
from ledgerflow.operators import balances as bal
from ledgerflow.operators import incremental as inc
from ledgerflow.operators.staging import stage_invoices
from ledgerflow.streaming import arrivals as sa
from ledgerflow.streaming import balances as sb

OLD = "2024-07-01 00:00:00"


def _inv(i, org, status, amount, created, loaded):
    return dict(invoice_id=i, organization_id=org, status=status, amount=amount, fx_rate="1", created_at=created, loaded_at=loaded)


BASE = [
    _inv("1", "1", "open", "100", "2024-05-01 10:00:00", OLD),
    _inv("2", "1", "open", "20", "2024-06-29 10:00:00", OLD),
    _inv("2", "1", "open", "20", "2024-06-29 10:00:00", OLD),
    _inv("3", "2", "open", "40", "2024-06-30 10:00:00", OLD),
]
LANDINGS = [
    [_inv("1", "1", "paid", "100", "2024-05-01 10:00:00", "2024-07-01 01:00:00"),
     _inv("4", "2", "open", "7", "2024-07-01 00:30:00", "2024-07-01 01:00:00"),
     _inv("4", "2", "open", "7", "2024-07-01 00:30:00", "2024-07-01 01:00:00")],
    [_inv("3", "3", "open", "40", "2024-06-30 10:00:00", "2024-07-01 02:00:00")],
    [_inv("5", "1", "credited", "30", "2024-03-01 08:00:00", "2024-07-01 03:00:00"),
     _inv("1", "1", "open", "100", "2024-05-01 10:00:00", "2024-07-01 03:00:00")],
]


def _land(spark, folder):
    for i, rows in enumerate(LANDINGS):
        raw_invoices(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "invoice_arrivals", f"part{i}"))


def _stream(spark, folder):
    """Landed files one per micro-batch, so the three landings form three batches."""
    return (
        spark.readStream.schema(raw_invoices(spark, BASE).schema)
        .option("maxFilesPerTrigger", 1)
        .option("recursiveFileLookup", True)
        .parquet(os.path.join(folder, "invoice_arrivals"))
    )


def test_live_balances_equal_full_refresh(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(spark, landing)
    base = raw_invoices(spark, BASE)
    root, checkpoint = os.path.join(scratch, "wh"), os.path.join(scratch, "ck")
    sb.maintain_balances(_stream(spark, landing), base, root, checkpoint)
    everything = raw_invoices(spark, [r for rows in LANDINGS for r in rows])
    full = bal.daily_balances(stage_invoices(inc.upsert_raw_invoices(base, everything)))
    live = sb.current_balances(spark, root)
    assert inc.compare_balances(live, full).count() == 0
    alerts_full = multiset(al.balance_alerts(bal.balance_changes(full)).collect())
    assert multiset(sb.latest_alerts(spark, root).collect()) == alerts_full
    # A restart with nothing new changes nothing.
    sb.maintain_balances(_stream(spark, landing), base, root, checkpoint)
    assert inc.compare_balances(sb.current_balances(spark, root), full).count() == 0


def test_live_balances_drop_a_day_left_without_invoices(spark, scratch):
    # Invoice 1 is the only invoice of its day; a later delivery moves it to the next day.
    landing = os.path.join(scratch, "landing")
    moved = [_inv("1", "1", "open", "100", "2024-05-02 10:00:00", "2024-07-01 01:00:00")]
    raw_invoices(spark, moved).coalesce(1).write.parquet(os.path.join(landing, "invoice_arrivals", "part0"))
    base = raw_invoices(spark, BASE)
    root, checkpoint = os.path.join(scratch, "wh"), os.path.join(scratch, "ck")
    sb.maintain_balances(_stream(spark, landing), base, root, checkpoint)
    full = bal.daily_balances(stage_invoices(inc.upsert_raw_invoices(base, raw_invoices(spark, moved))))
    live = sb.current_balances(spark, root)
    assert live.where("date_day = date'2024-05-01'").count() == 0
    assert inc.compare_balances(live, full).count() == 0


def test_append_drops_copies_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(spark, landing)
    table, checkpoint = os.path.join(scratch, "raw"), os.path.join(scratch, "ck")
    sa.append_arrivals(_stream(spark, landing), table, checkpoint)
    sa.append_arrivals(_stream(spark, landing), table, checkpoint)
    got = sa.read_batches(spark, table, raw_invoices(spark, BASE).schema)
    assert got.count() == 5
    assert got.distinct().count() == 5


def test_append_drops_copies_landing_far_apart(spark, scratch):
    # A copy of the first row lands two batches and four load hours later,
    # next to a distinct row whose load time is also behind the newest one.
    first = _inv("6", "1", "open", "5", "2024-07-01 00:10:00", "2024-07-01 01:00:00")
    landings = [
        [first],
        [_inv("7", "1", "open", "9", "2024-07-01 04:00:00", "2024-07-01 05:00:00")],
        [first, _inv("8", "2", "open", "3", "2024-07-01 00:20:00", "2024-07-01 01:30:00")],
    ]
    landing = os.path.join(scratch, "landing")
    for i, rows in enumerate(landings):
        raw_invoices(spark, rows).coalesce(1).write.parquet(os.path.join(landing, "invoice_arrivals", f"part{i}"))
    table, checkpoint = os.path.join(scratch, "raw"), os.path.join(scratch, "ck")
    # The table's initial rows hold an identical row; an arrival equal to it is still a new delivery.
    sa.write_batch(raw_invoices(spark, [first]), table, sa.INITIAL_BATCH)
    sa.append_arrivals(_stream(spark, landing), table, checkpoint)
    got = sa.read_batches(spark, table, raw_invoices(spark, BASE).schema)
    assert sorted(r.invoice_id for r in got.collect()) == ["6", "6", "7", "8"]


def test_append_replays_a_batch_left_half_written(spark, scratch):
    # A failed first attempt of batch 0 left part of its rows; the checkpoint has no commit, so batch 0 runs again.
    landing = os.path.join(scratch, "landing")
    _land(spark, landing)
    table, checkpoint = os.path.join(scratch, "raw"), os.path.join(scratch, "ck")
    sa.write_batch(raw_invoices(spark, LANDINGS[0][:1]), table, 0)
    sa.append_arrivals(_stream(spark, landing), table, checkpoint)
    got = sa.read_batches(spark, table, raw_invoices(spark, BASE).schema)
    assert got.count() == 5
    assert got.distinct().count() == 5


def test_quarantine_routes_every_row_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(spark, landing)
    clean, bad, ck = (os.path.join(scratch, n) for n in ("clean", "bad", "ck"))
    sa.quarantine_arrivals(_stream(spark, landing), clean, bad, ck)
    n_clean = spark.read.parquet(clean).count()
    n_bad = spark.read.parquet(bad).count()
    assert n_clean + n_bad == sum(len(r) for r in LANDINGS)


def test_hourly_counts_independent_of_batches(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(spark, landing)
    path, ck = os.path.join(scratch, "counts"), os.path.join(scratch, "ck")
    sa.track_hourly_counts(_stream(spark, landing), path, ck)
    got = {r.window_start.hour: (r.nb_rows, r.nb_distinct_invoice_ids, r.nb_late) for r in sa.hourly_arrival_counts(spark, path).collect()}
    assert got == {1: (3, 2, 1), 2: (1, 1, 0), 3: (2, 2, 2)}


def test_replayed_batch_is_not_counted_twice(spark, scratch):
    base = raw_invoices(spark, BASE)
    root = os.path.join(scratch, "wh")
    sb.initialize(base, root)
    batch = raw_invoices(spark, LANDINGS[2])
    # The first attempt stops after its deltas were stored, merged and applied, before the balances were written.
    deltas = sb.batch_deltas(batch, 0, root)
    sb.merge_raw_invoices(batch, root)
    sb.apply_deltas(deltas, 0, root)
    sb.apply_batch(batch, 0, root)
    full = bal.daily_balances(stage_invoices(inc.upsert_raw_invoices(base, batch)))
    assert inc.compare_balances(sb.current_balances(spark, root), full).count() == 0


def test_day_left_without_invoices_is_cleared(spark, scratch):
    base = raw_invoices(spark, [dict(invoice_id="1", organization_id="1", status="open", amount="9", fx_rate="1",
                                     created_at=day, loaded_at="2024-07-01 00:00:00") for day in ("2024-05-03 10:00:00",)])
    moved = raw_invoices(spark, [dict(invoice_id="1", organization_id="1", status="open", amount="9", fx_rate="1",
                                      created_at="2024-06-03 10:00:00", loaded_at="2024-07-02 00:00:00")])
    root = os.path.join(scratch, "wh")
    sb.initialize(base, root)
    sb.apply_batch(moved, 0, root)
    sb.apply_batch(moved, 0, root)
    assert [(str(r.date_day), r.financial_balance_usd) for r in sb.current_balances(spark, root).collect()] == [("2024-06-03", 9.0)]


def test_merged_invoices_are_shuffled_once(spark, scratch, monkeypatch):
    shuffled = []
    frame = type(spark.range(0))
    arrange = frame.repartitionByRange
    monkeypatch.setattr(frame, "repartitionByRange", lambda df, *keys: shuffled.append(df.dtypes) or arrange(df, *keys))
    rows = [dict(invoice_id=str(i), organization_id="1", status="open", amount="5", fx_rate="1", created_at="2024-06-01",
                 loaded_at="2024-06-01 10:00:00") for i in range(3)]
    sb.initialize(raw_invoices(spark, rows[:2]), scratch)
    sb.apply_batch(raw_invoices(spark, rows[1:]), 0, scratch)
    assert [r.financial_balance_usd for r in sb.current_balances(spark, scratch).collect()] == [15.0]
    assert shuffled and not any(("invoice_id", "string") in columns or ("surrogate_key", "string") in columns for columns in shuffled)
