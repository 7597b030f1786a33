"""Sinks: CSV export format, day-partitioned round trips and the alert ledger."""

import datetime as dt
import os

from ledgerflow.operators import alerts as al
from ledgerflow.sources.storage import export_csv, read_csv_export, read_stored, write_by_day

SCHEMA = ("organization_id bigint, date_day date, financial_balance_usd double, "
          "previous_financial_balance_usd double, pct_change_financial_balance double")


def _alerts(spark):
    rows = [(1, dt.date(2024, 6, 1), 10.0, 5.0, 1.0), (2, dt.date(2024, 6, 3), 1.0, None, None),
            (None, dt.date(2024, 6, 2), -3.0, -1.0, 2.0)]
    return spark.createDataFrame(rows, SCHEMA)


def _csv_lines(folder):
    files = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(folder, files[0])) as fh:
        return fh.read().splitlines()


def test_export_is_ordered_with_header(spark, scratch):
    path = os.path.join(scratch, "export")
    export_csv(_alerts(spark).repartition(3), path, al.newest_first())
    lines = _csv_lines(path)
    assert lines[0] == "organization_id,date_day,financial_balance_usd,previous_financial_balance_usd,pct_change_financial_balance"
    assert [ln.split(",")[1] for ln in lines[1:]] == ["2024-06-03", "2024-06-02", "2024-06-01"]
    assert lines[1] == "2,2024-06-03,1.0,,"
    back = read_csv_export(spark, path, _alerts(spark).schema)
    assert sorted(back.collect(), key=str) == sorted(_alerts(spark).collect(), key=str)


def test_empty_export_keeps_header(spark, scratch):
    path = os.path.join(scratch, "export")
    export_csv(_alerts(spark).where("false"), path)
    assert _csv_lines(path) == [
        "organization_id,date_day,financial_balance_usd,previous_financial_balance_usd,pct_change_financial_balance"
    ]


def test_day_partitions_round_trip_with_null_day(spark, scratch):
    df = _alerts(spark).unionByName(spark.createDataFrame([(3, None, 1.0, 1.0, 0.0)], SCHEMA))
    path = os.path.join(scratch, "t")
    write_by_day(df, path, within="organization_id")
    back = read_stored(spark, path, df.schema)
    assert back.columns == df.columns
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    update = spark.createDataFrame([(9, dt.date(2024, 6, 1), 0.0, 0.0, 0.0)], SCHEMA)
    write_by_day(update, path, touched_only=True)
    days = {(r.organization_id, r.date_day) for r in read_stored(spark, path, df.schema).collect()}
    assert (1, dt.date(2024, 6, 1)) not in days and (9, dt.date(2024, 6, 1)) in days and (3, None) in days


def test_export_new_alerts_records_and_skips(spark, scratch):
    ledger = os.path.join(scratch, "ledger")
    spark.createDataFrame([(1, dt.date(2024, 6, 1), "exp-20240602", dt.datetime(2024, 6, 2, 6))],
                          "organization_id bigint, date_day date, run_id string, exported_at timestamp").write.parquet(ledger)
    first = al.export_new_alerts(_alerts(spark), ledger, os.path.join(scratch, "csv1"), "2024-07-01 06:00:00")
    assert sorted((r.organization_id or 0) for r in first.collect()) == [0, 2]
    recorded = spark.read.parquet(ledger).where("run_id = 'exp-20240701'").collect()
    assert [(r.organization_id, r.exported_at) for r in recorded] == [(2, dt.datetime(2024, 7, 1, 6))]
    again = al.export_new_alerts(_alerts(spark).where("organization_id is not null"), ledger,
                                 os.path.join(scratch, "csv2"), "2024-07-01 06:00:00")
    assert again.count() == 0 and not os.path.exists(os.path.join(scratch, "csv2"))


def test_nightly_run_from_csv(spark, scratch):
    from sample_rows import raw_invoices, raw_organizations

    from ledgerflow.plans.nightly import nightly_run

    load = "2024-07-01 00:00:00"
    inv = [dict(invoice_id=str(i), organization_id="1", parent_invoice_id=str(i), transaction_id=str(i), type="1",
                status="open", payment_method=None, amount=a, currency="EUR", fx_rate="1", created_at=c, loaded_at=load)
           for i, (a, c) in enumerate([("100", "2024-06-28 10:00:00"), ("300", "2024-06-30 09:00:00")], start=1)]
    orgs = [dict(organization_id="1", legal_entity_country_code="250", count_total_contracts_active="3",
                 first_payment_date="2024-01-01", last_payment_date="2024-06-01", created_date="2024-01-01")]
    inv_csv, org_csv = os.path.join(scratch, "inv_csv"), os.path.join(scratch, "org_csv")
    raw_invoices(spark, inv).drop("loaded_at").write.option("header", True).csv(inv_csv)
    raw_organizations(spark, orgs).drop("loaded_at").write.option("header", True).csv(org_csv)
    export = os.path.join(scratch, "export")
    report = nightly_run(spark, inv_csv, org_csv, os.path.join(scratch, "wh"), "2024-07-01 06:00:00", export)
    assert report.count() == 31 and report.where("outcome = 'error'").count() == 0
    lines = _csv_lines(export)
    assert lines[1] == "1,2024-06-30,400.0,100.0,3.0"


def test_csv_files_are_read_by_their_own_headers(spark, scratch):
    from ledgerflow.sources.csv_ingest import ingest_raw_csv

    # Made-up deliveries: another order, a missing and an extra column, a field with a line break, an empty file.
    folder = os.path.join(scratch, "two words")
    os.mkdir(folder)
    for name, text in [("a.csv", "Id,name,day\n1,x,2024-01-01\n"), ("b.csv", 'day,more,ID\n2024-02-02,"a\nb",2\n,c,3\n'), ("c.csv", "")]:
        with open(os.path.join(folder, name), "w") as out:
            out.write(text)
    rows = ingest_raw_csv(spark, folder, ["id", "name", "day"], "2024-07-01 00:00:00").drop("loaded_at").collect()
    assert sorted(map(tuple, rows)) == [("1", "x", "2024-01-01"), ("2", None, "2024-02-02"), ("3", None, None)]
