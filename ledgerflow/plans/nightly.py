"""The nightly run in one call: delivered CSV files in, checked models and the alert CSV out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import alerts as al
from ledgerflow.plans.build import ALERTS, full_build_with_checks, table_path
from ledgerflow.sources import ingest_raw_csv
from ledgerflow.sources.storage import export_csv, read_stored, table_exists, write_table
from ledgerflow.sources.tables import INVOICE_SOURCE_COLUMNS, ORGANIZATION_SOURCE_COLUMNS


def load_delivery(spark: SparkSession, csv_path: str, columns, path: str, loaded_at=None) -> DataFrame:
    """Ingest one delivery of CSV files as a raw table stored at ``path`` (replacing it); returns it read back."""
    raw = ingest_raw_csv(spark, csv_path, columns, loaded_at)
    write_table(raw, path)
    return read_stored(spark, path, raw.schema)


def nightly_run(
    spark: SparkSession,
    invoice_csv: str,
    organization_csv: str,
    root: str,
    as_of,
    export_path: str,
) -> DataFrame:
    """Ingest both deliveries, run the gated full build, and export yesterday's alerts as CSV.

    Returns the check report.  The export runs only when the alerts table was
    built in this run (no error-level check of the balances failed or was skipped); the CSV
    then holds the alerts of the day before ``as_of``, newest first, and is
    replaced on a rerun.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    stamp = F.lit(as_of).cast("timestamp")
    invoices = load_delivery(spark, invoice_csv, INVOICE_SOURCE_COLUMNS, table_path(root, "raw_invoices"), stamp)
    orgs = load_delivery(spark, organization_csv, ORGANIZATION_SOURCE_COLUMNS, table_path(root, "raw_organizations"), stamp)
    report = full_build_with_checks(invoices, orgs, root, as_of).persist()
    held_back = report.where((F.col("model") == "daily_balances") & F.col("outcome").isin("skipped", "error"))
    if held_back.isEmpty() and table_exists(spark, table_path(root, ALERTS)):
        alerts = spark.read.parquet(table_path(root, ALERTS))
        export_csv(al.alerts_for_period(alerts, as_of=as_of), export_path, al.newest_first())
    return report
