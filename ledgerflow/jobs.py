"""Runnable jobs: each reads the raw tables from a folder and returns one result.

Every job takes ``(spark, source_dir)``: ``source_dir`` holds the raw tables
(``raw_invoices``, ``invoice_arrivals``, ``raw_organizations``,
``alert_ledger``) as Parquet.  Parameters that a scheduler would pass (the
run time ``as_of``, date ranges, thresholds) are keyword arguments whose
defaults describe the nightly run after the last load of the sample period.
Jobs that write tables put them in a fresh folder under the session's
storage root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import alerts as al
from ledgerflow.operators import balances as bal
from ledgerflow.operators import incremental as inc
from ledgerflow.operators import lineage
from ledgerflow.operators import monitoring as mon
from ledgerflow.operators import organizations as org
from ledgerflow.operators import quality as q
from ledgerflow.operators import comparison, rates, receivables, series, versions
from ledgerflow.plans import alert_files, build, history, incremental, snapshot
from ledgerflow.streaming import arrivals as streaming_arrivals
from ledgerflow.streaming import balances as streaming_balances
from ledgerflow.streaming import overdue
from ledgerflow.operators.staging import (
    convert_to_usd,
    flag_has_payment,
    stage_invoices,
    stage_organizations,
)
from ledgerflow.session import checkpointed, ensure_utc, new_run_dir
from ledgerflow.sources import scan_source
from ledgerflow.sources.tables import RAW_INVOICE_COLUMNS
from ledgerflow.sources.storage import (
    export_csv,
    publish_view,
    read_csv_export,
    read_stored,
    replace_partitions,
    write_clustered,
    write_table,
)

# Run time of the nightly build that follows the last regular load.
NIGHTLY_AS_OF = "2024-07-01 00:00:00"
# Run time of the morning alert export.
EXPORT_AS_OF = "2024-07-01 06:00:00"
# Run time of the incremental build after three more days of loads.
INCREMENTAL_AS_OF = "2024-07-04 00:00:00"


def _invoices(spark: SparkSession, source_dir: str, table: str = "raw_invoices") -> DataFrame:
    ensure_utc(spark)
    return scan_source(spark, table, source_dir)


def staged_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_invoices(_invoices(spark, source_dir))


def staged_organizations(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return stage_organizations(scan_source(spark, "raw_organizations", source_dir))


def _raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    ensure_utc(spark)
    return scan_source(spark, table, source_dir)


def stage_invoices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged invoices, published as the view ``staged_invoices``."""
    return publish_view(staged_invoices(spark, source_dir), build.STAGED_INVOICES)


def stage_organizations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged organizations, published as the view ``staged_organizations``."""
    return publish_view(staged_organizations(spark, source_dir), build.STAGED_ORGANIZATIONS)


def convert_to_usd_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return convert_to_usd(staged_invoices(spark, source_dir))


def flag_has_payment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return flag_has_payment(staged_invoices(spark, source_dir))


def balance_contributions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return bal.balance_contributions(staged_invoices(spark, source_dir))


def daily_contributions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return bal.daily_contributions(staged_invoices(spark, source_dir))


def daily_balances_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return bal.daily_balances(staged_invoices(spark, source_dir))


def stored_daily_balances_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily fact written partitioned by day in a fresh folder, read back."""
    return build.store_balances(daily_balances_job(spark, source_dir), new_run_dir(spark, "daily_balances"))


def balance_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return bal.balance_changes(daily_balances_job(spark, source_dir))


def balance_alerts_job(spark: SparkSession, source_dir: str, threshold: float = al.DEFAULT_THRESHOLD) -> DataFrame:
    return al.balance_alerts(balance_changes_job(spark, source_dir), threshold)


def stored_balance_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The alerts table written in a fresh folder, read back."""
    return build.store_alerts(balance_alerts_job(spark, source_dir), new_run_dir(spark, "balance_alerts"))


def current_balance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return bal.current_balance(daily_balances_job(spark, source_dir))


def balance_as_of_date_job(spark: SparkSession, source_dir: str, as_of_date: str = "2024-04-30") -> DataFrame:
    return bal.balance_as_of_date(daily_balances_job(spark, source_dir), as_of_date)


def total_balance_by_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return bal.total_balance_by_day(daily_balances_job(spark, source_dir))


def top_balances_job(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    return bal.top_balances(current_balance_job(spark, source_dir), k)


def alerts_in_range_job(
    spark: SparkSession, source_dir: str, start="2024-06-01", end=None, as_of: str = EXPORT_AS_OF
) -> DataFrame:
    return al.alerts_for_period(balance_alerts_job(spark, source_dir), start, end, as_of=as_of)


def alerts_newest_first_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return al.alerts_newest_first(balance_alerts_job(spark, source_dir))


def alert_causes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return al.alert_causes(balance_alerts_job(spark, source_dir), balance_contributions_job(spark, source_dir))


def alert_history_by_organization_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return al.alert_history_by_organization(balance_alerts_job(spark, source_dir))


def daily_alert_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return al.daily_alert_counts(balance_alerts_job(spark, source_dir))


def _ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    return scan_source(spark, "alert_ledger", source_dir)


def exported_alert_redeliveries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return al.exported_alert_redeliveries(_ledger(spark, source_dir))


def retracted_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    balances = daily_balances_job(spark, source_dir)
    alerts = al.balance_alerts(bal.balance_changes(balances))
    return al.retracted_alerts(_ledger(spark, source_dir), alerts, balances)


def last_invoice_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return org.last_invoice(staged_invoices(spark, source_dir))


def lifetime_invoice_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return org.lifetime_invoice_stats(staged_invoices(spark, source_dir))


def trailing_invoice_stats_job(spark: SparkSession, source_dir: str, as_of: str = NIGHTLY_AS_OF) -> DataFrame:
    return org.trailing_invoice_stats(staged_invoices(spark, source_dir), as_of)


def organization_invoice_stats_job(spark: SparkSession, source_dir: str, as_of: str = NIGHTLY_AS_OF) -> DataFrame:
    return org.organization_invoice_stats(staged_invoices(spark, source_dir), as_of)


def dim_organizations_frame(spark: SparkSession, source_dir: str, as_of: str = NIGHTLY_AS_OF) -> DataFrame:
    staged = staged_invoices(spark, source_dir)
    return org.dim_organizations(
        staged_organizations(spark, source_dir),
        org.organization_invoice_stats(staged, as_of),
        bal.current_balance(bal.daily_balances(staged)),
    )


def balance_by_country_job(spark: SparkSession, source_dir: str, as_of: str = NIGHTLY_AS_OF) -> DataFrame:
    return org.balance_by_country(dim_organizations_frame(spark, source_dir, as_of))


def dormant_balances_job(spark: SparkSession, source_dir: str, as_of: str = NIGHTLY_AS_OF) -> DataFrame:
    return org.dormant_balances(dim_organizations_frame(spark, source_dir, as_of), as_of)


def orphan_invoice_balances_job(spark: SparkSession, source_dir: str) -> DataFrame:
    staged = staged_invoices(spark, source_dir)
    return org.orphan_invoice_balances(
        staged, staged_organizations(spark, source_dir), bal.current_balance(bal.daily_balances(staged))
    )


def stored_dim_organizations_job(spark: SparkSession, source_dir: str, as_of: str = NIGHTLY_AS_OF) -> DataFrame:
    """The organization table written clustered by organization in a fresh folder, read back."""
    return build.store_dimension(dim_organizations_frame(spark, source_dir, as_of), new_run_dir(spark, "dim"))


def latest_organization_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest loaded version of each organization, written as a table and read back."""
    latest = org.latest_organization_versions(stage_organizations(_raw(spark, source_dir, "raw_organizations"), keep=("loaded_at",)))
    path = new_run_dir(spark, "organizations_latest")
    write_clustered(latest, path, org.ORG)
    return read_stored(spark, path, latest.schema)


# ------------------------------------------------------------------ builds


def full_build_job(spark: SparkSession, source_dir: str, as_of: str = NIGHTLY_AS_OF) -> DataFrame:
    models = build.full_build(
        _raw(spark, source_dir, "raw_invoices"),
        _raw(spark, source_dir, "raw_organizations"),
        new_run_dir(spark, "warehouse"),
        as_of,
    )
    return models[build.ALERTS]


def full_build_with_checks_job(spark: SparkSession, source_dir: str, as_of: str = NIGHTLY_AS_OF) -> DataFrame:
    return build.full_build_with_checks(
        _raw(spark, source_dir, "raw_invoices"),
        _raw(spark, source_dir, "raw_organizations"),
        new_run_dir(spark, "warehouse"),
        as_of,
    )


def publish_models_job(spark: SparkSession, source_dir: str, as_of: str = NIGHTLY_AS_OF) -> DataFrame:
    return build.publish_models(
        _raw(spark, source_dir, "raw_invoices"),
        _raw(spark, source_dir, "raw_organizations"),
        new_run_dir(spark, "warehouse"),
        as_of,
    )


# ------------------------------------------------------------- incremental


def _deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw invoice row loaded so far, from the regular loads and the later ones."""
    return _raw(spark, source_dir, "raw_invoices").unionByName(_raw(spark, source_dir, "invoice_arrivals"))


def upsert_raw_invoices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    merged = incremental.merge_raw_invoices(_deliveries(spark, source_dir), new_run_dir(spark, "warehouse"))
    return merged.select(*RAW_INVOICE_COLUMNS)


def _merged_staged(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    return stage_invoices(incremental.merge_raw_invoices(_deliveries(spark, source_dir), root))


def full_refresh_balances_job(spark: SparkSession, source_dir: str) -> DataFrame:
    root = new_run_dir(spark, "warehouse")
    return build.store_balances(bal.daily_balances(_merged_staged(spark, source_dir, root)), root)


def _seeded_warehouse(spark: SparkSession, source_dir: str) -> str:
    """A warehouse folder holding the daily fact of the regular loads, before any arrival."""
    root = new_run_dir(spark, "warehouse")
    incremental.seed_balances(staged_invoices(spark, source_dir), root)
    return root


def incremental_build_job(spark: SparkSession, source_dir: str, as_of: str = INCREMENTAL_AS_OF) -> DataFrame:
    root = _seeded_warehouse(spark, source_dir)
    models = incremental.incremental_build(
        _deliveries(spark, source_dir),
        _raw(spark, source_dir, "raw_organizations"),
        root,
        as_of,
    )
    return models[build.BALANCES]


def latest_balance_snapshot_job(spark: SparkSession, source_dir: str, as_of: str = INCREMENTAL_AS_OF) -> DataFrame:
    """Each organization's last balance, as the incremental build leaves it for the next refresh to restart from."""
    root = _seeded_warehouse(spark, source_dir)
    incremental.incremental_build(_deliveries(spark, source_dir), _raw(spark, source_dir, "raw_organizations"), root, as_of)
    return snapshot.stored_snapshot(spark, root).select(*snapshot.SNAPSHOT_COLUMNS)


def _appended_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_invoices(_deliveries(spark, source_dir))


def late_arrival_window_job(spark: SparkSession, source_dir: str, as_of: str = INCREMENTAL_AS_OF) -> DataFrame:
    target = daily_balances_job(spark, source_dir)
    return inc.late_arrival_window(_appended_staged(spark, source_dir), inc.cutoff_day(target, as_of))


def refresh_daily_balances_job(spark: SparkSession, source_dir: str, as_of: str = INCREMENTAL_AS_OF) -> DataFrame:
    root = _seeded_warehouse(spark, source_dir)
    return incremental.refresh_balances(_appended_staged(spark, source_dir), root, as_of)


def merge_daily_balances_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the balances computed from the arrivals alone into the stored daily fact."""
    root = _seeded_warehouse(spark, source_dir)
    target = incremental.stored_balances(spark, root)
    updates = bal.daily_balances(stage_invoices(_raw(spark, source_dir, "invoice_arrivals")))
    replace_partitions(inc.touched_partition_rows(target, updates), build.table_path(root, build.BALANCES), bal.DAY, bal.ORG)
    return incremental.stored_balances(spark, root)


def refresh_drift_job(spark: SparkSession, source_dir: str, as_of: str = INCREMENTAL_AS_OF) -> DataFrame:
    incremental_balances = incremental_build_job(spark, source_dir, as_of)
    return inc.compare_balances(incremental_balances, full_refresh_balances_job(spark, source_dir))


# ----------------------------------------------------------------- checks


def check_invoice_primary_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_primary_key(staged_invoices(spark, source_dir), "invoice_id")


def check_organization_primary_key_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_primary_key(staged_organizations(spark, source_dir), "organization_id")


def _built_models(spark: SparkSession, source_dir: str, as_of: str):
    """Staged invoices and the models over them, each built once for all its checks."""
    staged = staged_invoices(spark, source_dir)
    balances = checkpointed(bal.daily_balances(staged))
    stats = checkpointed(org.organization_invoice_stats(staged, as_of))
    dim = org.dim_organizations(staged_organizations(spark, source_dir), stats, bal.current_balance(balances))
    return staged, stats, dim, balances


def check_model_primary_keys_job(spark: SparkSession, source_dir: str, as_of: str = NIGHTLY_AS_OF) -> DataFrame:
    _, stats, dim, balances = _built_models(spark, source_dir, as_of)
    return q.check_model_primary_keys(stats, dim, balances)


def check_not_null_invoices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_not_null(staged_invoices(spark, source_dir), q.INVOICE_REQUIRED, "invoice_id")


def check_not_null_organizations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_not_null(staged_organizations(spark, source_dir), q.ORGANIZATION_REQUIRED, "organization_id")


def check_model_not_null_job(spark: SparkSession, source_dir: str, as_of: str = NIGHTLY_AS_OF) -> DataFrame:
    staged = staged_invoices(spark, source_dir)
    return q.check_model_not_null(org.organization_invoice_stats(staged, as_of), bal.daily_balances(staged))


def check_status_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_accepted_values(staged_invoices(spark, source_dir), "status", q.ACCEPTED_STATUSES)


def check_positive_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    orgs = q.check_positive(staged_organizations(spark, source_dir), q.STG_ORGANIZATIONS, q.ORGANIZATION_POSITIVE, "organization_id")
    invoices = q.check_positive(staged_invoices(spark, source_dir), q.STG_INVOICES, q.INVOICE_POSITIVE, "invoice_id")
    return orgs.unionByName(invoices)


def check_invoice_organization_exists_job(spark: SparkSession, source_dir: str) -> DataFrame:
    failing = q.check_relationships(
        staged_invoices(spark, source_dir), "organization_id", staged_organizations(spark, source_dir), "organization_id"
    )
    return failing.select("invoice_id", "organization_id")


def check_parent_invoice_exists_job(spark: SparkSession, source_dir: str) -> DataFrame:
    staged = staged_invoices(spark, source_dir)
    return q.check_relationships(staged, "parent_invoice_id", staged, "invoice_id").select("invoice_id", "parent_invoice_id")


def check_payment_fields_present_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_payment_fields_present(staged_invoices(spark, source_dir))


def check_paid_has_payment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_paid_has_payment(staged_invoices(spark, source_dir))


def check_payment_method_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_payment_method_rate(staged_invoices(spark, source_dir))


def check_amount_range_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_amount_range(staged_invoices(spark, source_dir))


def check_usd_fx_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_usd_fx_rate(staged_invoices(spark, source_dir))


def check_usd_payment_fx_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_usd_payment_fx_rate(staged_invoices(spark, source_dir))


def check_payment_date_order_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_payment_date_order(staged_organizations(spark, source_dir))


def check_source_freshness_job(spark: SparkSession, source_dir: str, as_of: str = NIGHTLY_AS_OF) -> DataFrame:
    raws = {name: _raw(spark, source_dir, name) for name in ("raw_invoices", "raw_organizations")}
    return q.check_source_freshness(raws, as_of)


# Loader-time freshness limits per raw table, in hours.
LOAD_FRESHNESS_HOURS = {"raw_invoices": 6, "invoice_arrivals": 6, "raw_organizations": 12}


def check_load_freshness_job(spark: SparkSession, source_dir: str, as_of: str = INCREMENTAL_AS_OF) -> DataFrame:
    out = None
    for name, hours in LOAD_FRESHNESS_HOURS.items():
        row = q.load_freshness_row(_raw(spark, source_dir, name), name, hours, as_of)
        out = row if out is None else out.unionByName(row)
    return out


def quality_report_job(spark: SparkSession, source_dir: str, as_of: str = NIGHTLY_AS_OF) -> DataFrame:
    staged, stats, dim, balances = _built_models(spark, source_dir, as_of)
    return q.quality_report(staged, staged_organizations(spark, source_dir), stats, dim, balances)


def store_check_failures_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store each business rule's failing rows in its own table; one row per rule with the stored count."""
    return build.store_rule_failures(
        staged_invoices(spark, source_dir), staged_organizations(spark, source_dir), new_run_dir(spark, "check_failures")
    )


def quarantine_invalid_invoices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write clean invoices and the quarantine (with reasons); return the quarantine read back."""
    root = new_run_dir(spark, "quarantine")
    clean, bad = q.split_quarantine(staged_invoices(spark, source_dir))
    write_table(clean, f"{root}/clean_invoices")
    quarantine = bad.select(*q.QUARANTINE_COLUMNS, "reasons")
    write_table(quarantine, f"{root}/quarantined_invoices")
    return read_stored(spark, f"{root}/quarantined_invoices", quarantine.schema)


# ------------------------------------------------------------------ exports

EXPORT_START = "2024-06-01"
EXPORT_END = "2024-06-30"


def export_alerts_csv_job(
    spark: SparkSession, source_dir: str, start=EXPORT_START, end=EXPORT_END, as_of: str = EXPORT_AS_OF
) -> DataFrame:
    """Write the alerts of the range as one ordered CSV file; return the file read back."""
    alerts = al.alerts_for_period(balance_alerts_job(spark, source_dir), start, end, as_of=as_of)
    path = new_run_dir(spark, "alert_export")
    export_csv(alerts, path, al.newest_first())
    return read_csv_export(spark, path, alerts.schema)


def export_new_alerts_job(
    spark: SparkSession, source_dir: str, start=EXPORT_START, end=EXPORT_END, as_of: str = EXPORT_AS_OF
) -> DataFrame:
    """Export only alerts absent from the ledger, then append them to the ledger."""
    root = new_run_dir(spark, "alert_export")
    ledger_path = f"{root}/alert_ledger"
    write_table(_ledger(spark, source_dir), ledger_path)
    return al.export_new_alerts(
        al.alerts_for_period(balance_alerts_job(spark, source_dir), start, end, as_of=as_of),
        ledger_path,
        f"{root}/csv",
        as_of,
    )


def alert_delivery_log_job(spark: SparkSession, source_dir: str, start=EXPORT_START, end=EXPORT_END) -> DataFrame:
    """One alert file for each day of the range, and the log that names them."""
    days = (dt.date.fromisoformat(day) for day in (start, end))
    return alert_files.write_daily_files(balance_alerts_job(spark, source_dir), *days, new_run_dir(spark, "alert_files"))


# ------------------------------------------------------ invoices over time


def replay_nightly_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each nightly alert run would have sent, from the rows loaded by then."""
    return versions.replay_nightly_alerts(_deliveries(spark, source_dir))


def monthly_balance_roll_forward_job(
    spark: SparkSession, source_dir: str, first_month: str = "2024-01-01", months: int = 7
) -> DataFrame:
    return versions.monthly_roll_forward(_deliveries(spark, source_dir), dt.date.fromisoformat(first_month), months)


# The columns that identify a row of each compared model.
MODEL_KEYS = {
    "organization_invoice_stats": (org.ORG,), "dim_organizations": (org.ORG,),
    "daily_balances": (bal.ORG, bal.DAY), "balance_alerts": (bal.ORG, bal.DAY),
}


def _models(merged: DataFrame, organizations: DataFrame, as_of) -> dict[str, DataFrame]:
    staged = stage_invoices(merged)
    stats, balances = checkpointed(org.organization_invoice_stats(staged, as_of)), checkpointed(bal.daily_balances(staged))
    return {
        "organization_invoice_stats": stats, "daily_balances": balances,
        "dim_organizations": org.dim_organizations(organizations, stats, bal.current_balance(balances)),
        "balance_alerts": al.balance_alerts(bal.balance_changes(balances)),
    }


def build_comparison_job(spark: SparkSession, source_dir: str, as_of: str = INCREMENTAL_AS_OF) -> DataFrame:
    """What the later loads change in every model."""
    raw, arrivals = (_raw(spark, source_dir, name) for name in ("raw_invoices", "invoice_arrivals"))
    staged = stage_organizations(_raw(spark, source_dir, "raw_organizations"), keep=("loaded_at",))
    organizations = org.latest_organization_versions(staged)
    old, new = (_models(inc.upsert_raw_invoices(raw, later), organizations, as_of) for later in (arrivals.limit(0), arrivals))
    return comparison.compare_builds(old, new, MODEL_KEYS)


def invoice_version_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the history of the regular loads, add the later loads to it, and return it."""
    path = new_run_dir(spark, "invoice_history")
    history.add_to_history(_raw(spark, source_dir, "raw_invoices"), path)
    history.add_to_history(_raw(spark, source_dir, "invoice_arrivals"), path)
    return history.invoice_history(spark, path)


def _current_staged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged invoices in their newest version."""
    merged = inc.upsert_raw_invoices(_raw(spark, source_dir, "raw_invoices"), _raw(spark, source_dir, "invoice_arrivals"))
    return stage_invoices(merged)


def fx_rate_as_of_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rates.fx_rate_as_of(_current_staged(spark, source_dir))


def balance_anomalies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.balance_anomalies(daily_balances_job(spark, source_dir))


def suspected_double_invoices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    merged = inc.upsert_raw_invoices(_raw(spark, source_dir, "raw_invoices"), _raw(spark, source_dir, "invoice_arrivals"))
    return series.suspected_double_invoices(stage_invoices(merged.withColumn("raw_id", F.col("invoice_id")), keep=("raw_id",)))


def receivables_aging_job(spark: SparkSession, source_dir: str, as_of: str = INCREMENTAL_AS_OF) -> DataFrame:
    return receivables.receivables_aging(_current_staged(spark, source_dir), as_of)


def payment_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return receivables.payment_reconciliation(_current_staged(spark, source_dir))


# ----------------------------------------------------------- monitoring


def _all_raw_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    return _raw(spark, source_dir, "raw_invoices").unionByName(_raw(spark, source_dir, "invoice_arrivals"))


def invoice_load_lag_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return mon.invoice_load_lag(_all_raw_invoices(spark, source_dir))


def fx_rates_by_currency_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return mon.fx_rates_by_currency_day(staged_invoices(spark, source_dir))


def daily_invoice_volume_by_currency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return mon.daily_invoice_volume_by_currency(staged_invoices(spark, source_dir))


def approx_active_organizations_by_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return mon.approx_active_organizations_by_day(staged_invoices(spark, source_dir))


def approx_balance_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return mon.approx_balance_quantiles(daily_balances_job(spark, source_dir))


def late_beyond_lookback_job(spark: SparkSession, source_dir: str) -> DataFrame:
    arrivals = stage_invoices(_raw(spark, source_dir, "invoice_arrivals"), keep=("loaded_at",))
    return mon.late_beyond_lookback(arrivals)


def restated_invoices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    old = stage_invoices(_raw(spark, source_dir, "raw_invoices"), keep=("loaded_at",))
    new = stage_invoices(_raw(spark, source_dir, "invoice_arrivals"), keep=("loaded_at",))
    return mon.restated_invoices(old, new)


# ----------------------------------------------------------------- lineage


def invoice_root_parent_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return lineage.invoice_root_parent(staged_invoices(spark, source_dir))


def invoice_family_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    staged = staged_invoices(spark, source_dir)
    return lineage.invoice_family_totals(lineage.invoice_root_parent(staged), staged)


# --------------------------------------------------------------- streaming


def _stream_root(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_run_dir(spark, name)
    return root, f"{root}/_checkpoint"


def stream_append_arrivals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream landed arrivals into a copy of the raw invoice table; return the table afterwards."""
    ensure_utc(spark)
    root, checkpoint = _stream_root(spark, "stream_append")
    table = f"{root}/raw_invoices"
    streaming_arrivals.write_batch(_raw(spark, source_dir, "raw_invoices"), table, streaming_arrivals.INITIAL_BATCH)
    streaming_arrivals.append_arrivals(streaming_arrivals.landed_stream(spark, source_dir, "invoice_arrivals"), table, checkpoint)
    stored = streaming_arrivals.read_batches(spark, table, _raw(spark, source_dir, "raw_invoices").schema)
    return stored.select("invoice_id", "organization_id", "status", "amount", "created_at", "loaded_at")


def stream_arrival_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    root, checkpoint = _stream_root(spark, "stream_counts")
    streaming_arrivals.track_hourly_counts(
        streaming_arrivals.landed_stream(spark, source_dir, "invoice_arrivals"), f"{root}/counts", checkpoint
    )
    return streaming_arrivals.hourly_arrival_counts(spark, f"{root}/counts")


def stream_quarantine_arrivals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    ensure_utc(spark)
    root, checkpoint = _stream_root(spark, "stream_quarantine")
    arrivals = streaming_arrivals.landed_stream(spark, source_dir, "invoice_arrivals")
    streaming_arrivals.quarantine_arrivals(arrivals, f"{root}/clean", f"{root}/quarantine", checkpoint)
    schema = q.with_reasons(stage_invoices(_raw(spark, source_dir, "invoice_arrivals"), keep=("loaded_at",))).select(
        *q.QUARANTINE_COLUMNS, "loaded_at", "reasons"
    ).schema
    return streaming_arrivals.read_batches(spark, f"{root}/quarantine", schema)


def _stream_balances(spark: SparkSession, source_dir: str) -> str:
    ensure_utc(spark)
    root, checkpoint = _stream_root(spark, "stream_balances")
    streaming_balances.maintain_balances(
        streaming_arrivals.landed_stream(spark, source_dir, "invoice_arrivals"),
        _raw(spark, source_dir, "raw_invoices"),
        root,
        checkpoint,
    )
    return root


def stream_daily_balances_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return streaming_balances.current_balances(spark, _stream_balances(spark, source_dir))


def stream_balance_alerts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return streaming_balances.latest_alerts(spark, _stream_balances(spark, source_dir))


def stream_overdue_invoices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream all loads past the clock of load times; return every invoice that was ever overdue."""
    ensure_utc(spark)
    root, checkpoint = _stream_root(spark, "stream_overdue")
    raw, arrivals = (streaming_arrivals.landed_stream(spark, source_dir, name) for name in ("raw_invoices", "invoice_arrivals"))
    overdue.watch_overdue(raw.unionByName(arrivals), root, checkpoint)
    return overdue.reported_overdue(spark, root)
