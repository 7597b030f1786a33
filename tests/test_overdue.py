"""Invoices that are still owed after 30 days, whatever the batches."""

import os

from sample_rows import duck_views, multiset, raw_invoices

from ledgerflow.operators.comparison import compare_model
from ledgerflow.sources import scan_source
from ledgerflow.streaming import overdue


def _inv(i, status, created, loaded, amount="10"):
    return dict(invoice_id=i, organization_id="1", status=status, amount=amount, fx_rate="1", created_at=created, loaded_at=loaded)


ROWS = [
    _inv("paid in time", "open", "2024-01-01 00:00:00", "2024-01-01 01:00:00"),
    _inv("paid late", "open", "2024-01-02 00:00:00", "2024-01-02 01:00:00"),
    _inv("paid in time", "paid", "2024-01-01 00:00:00", "2024-01-31 00:00:00"),
    _inv("arrived late", "pending", "2023-11-01 00:00:00", "2024-02-01 05:00:00"),
    _inv("undated", "open", None, "2024-02-01 06:00:00"),
    _inv("paid late", "paid", "2024-01-02 00:00:00", "2024-02-03 00:00:00"),
    _inv("paid late", "open", "2024-01-02 00:00:00", "2024-02-04 00:00:00"),
    _inv("still owed", "open", "2024-02-04 00:00:00", "2024-02-04 00:00:00"),
    _inv("another", "paid", "2024-03-05 00:00:00", "2024-03-05 00:00:00"),
]


def _watched(spark, root, sizes):
    start = 0
    for number, size in enumerate(sizes):
        batch = raw_invoices(spark, ROWS[start:start + size])
        overdue.apply_batch(batch, number, root)
        if number % 2:
            overdue.apply_batch(batch, number, root)
        start += size
    return multiset(overdue.reported_overdue(spark, root).collect())


def test_batches_do_not_matter(spark, scratch):
    whole = _watched(spark, os.path.join(scratch, "a"), [len(ROWS)])
    assert _watched(spark, os.path.join(scratch, "b"), [2, 1, 2, 1, 3]) == whole
    reports = overdue.reported_overdue(spark, os.path.join(scratch, "b")).collect()
    assert {r.invoice_id: (str(r.overdue_at), r.settled_at and str(r.settled_at)) for r in reports} == {
        "paid late": ("2024-02-01 00:00:00", "2024-02-03 00:00:00"),
        "arrived late": ("2024-02-01 05:00:00", None),
        "still owed": ("2024-03-05 00:00:00", None),
    }


def test_reports_when_the_time_ends_without_a_new_row(spark, scratch):
    overdue.apply_batch(raw_invoices(spark, ROWS[1:2]), 0, scratch)
    assert overdue.reported_overdue(spark, scratch).count() == 0
    overdue.apply_batch(raw_invoices(spark, ROWS[3:4]), 1, scratch)
    assert {r.invoice_id for r in overdue.reported_overdue(spark, scratch).collect()} == {"paid late", "arrived late"}


def test_sample_tables_match_reference_sql(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    for number, name in enumerate(("raw_invoices", "invoice_arrivals")):
        overdue.apply_batch(scan_source(spark, name, folder), number, scratch)
    want = duck_views(folder).execute(overdue.STREAM_OVERDUE_INVOICES_SQL).fetchall()
    assert multiset(overdue.reported_overdue(spark, scratch).collect()) == multiset(want)


def test_compared_models(spark):
    kind = "k long, a string, b double"
    old = spark.createDataFrame([(1, "x", 1.0), (2, None, None), (3, "z", 3.0), (None, "n", 0.0)], kind)
    new = spark.createDataFrame([(1, "X", 1.0), (2, None, 2.0), (4, "w", 4.0), (None, "n", 0.5), (5, "v", 1.0)], kind)
    got = {tuple(r) for r in compare_model(old, new, ("k",), "m").collect()}
    assert got == {("m", "a", 4, 5, 2, 1, 1), ("m", "b", 4, 5, 2, 1, 2)}
    assert all(tuple(r)[4:] == (0, 0, 0) for r in compare_model(old, old, ("k",), "m").collect())
