"""Full builds of all models into a warehouse folder.

Layout under ``root``: ``daily_balances`` (partitioned by ``date_day``),
``dim_organizations`` (range-clustered by ``organization_id``) and
``balance_alerts``, each replaced whole by a full build.  Staged invoices,
staged organizations and the invoice statistics are published as views.

The daily fact is written once and read back for the dimension and the
alerts, so the invoices are aggregated once per build and downstream models
start from the compact stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import alerts as al
from ledgerflow.operators import balances as bal
from ledgerflow.operators import organizations as org
from ledgerflow.operators import quality as q
from ledgerflow.operators.staging import (
    STAGED_INVOICES_SQL,
    STAGED_ORGANIZATIONS_SQL,
    stage_invoices,
    stage_organizations,
)
from ledgerflow.plans.snapshot import forget_snapshot
from ledgerflow.sources.storage import (
    publish_view,
    read_stored,
    write_by_day,
    write_clustered,
    write_table,
)

BALANCES = "daily_balances"
DIMENSION = "dim_organizations"
ALERTS = "balance_alerts"
STATS = "organization_invoice_stats"
STAGED_INVOICES = "staged_invoices"
STAGED_ORGANIZATIONS = "staged_organizations"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def store_balances(balances: DataFrame, root: str) -> DataFrame:
    """Replace the stored daily fact (partitioned by day); return it read back and queryable by name."""
    path = table_path(root, BALANCES)
    forget_snapshot(balances.sparkSession, root)
    write_by_day(balances, path, within=bal.ORG, derived=bal.derived_key())
    return publish_view(read_stored(balances.sparkSession, path, balances.schema), BALANCES)


def store_dimension(dim: DataFrame, root: str) -> DataFrame:
    """Replace the stored dimension (clustered by organization); return it read back and queryable by name."""
    path = table_path(root, DIMENSION)
    write_clustered(dim, path, org.ORG)
    return publish_view(read_stored(dim.sparkSession, path, dim.schema), DIMENSION)


def store_alerts(alerts: DataFrame, root: str) -> DataFrame:
    """Replace the stored alerts; return them read back and queryable by name."""
    path = table_path(root, ALERTS)
    write_table(alerts, path)
    return publish_view(read_stored(alerts.sparkSession, path, alerts.schema), ALERTS)


def stage_sources(raw_invoices: DataFrame, raw_organizations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stage both sources and publish them as the views ``staged_invoices`` and ``staged_organizations``."""
    invoices = publish_view(stage_invoices(raw_invoices), STAGED_INVOICES)
    orgs = publish_view(stage_organizations(raw_organizations), STAGED_ORGANIZATIONS)
    return invoices, orgs


def build_downstream(invoices: DataFrame, orgs: DataFrame, balances: DataFrame, root: str, as_of) -> dict[str, DataFrame]:
    """Statistics view, dimension and alerts from stored balances."""
    stats = publish_view(org.organization_invoice_stats(invoices, as_of), STATS)
    dim = store_dimension(org.dim_organizations(orgs, stats, bal.current_balance(balances)), root)
    alerts = store_alerts(al.balance_alerts(bal.balance_changes(balances)), root)
    return {STATS: stats, DIMENSION: dim, ALERTS: alerts}


def full_build(raw_invoices: DataFrame, raw_organizations: DataFrame, root: str, as_of) -> dict[str, DataFrame]:
    """Stage both sources, then replace balances, dimension and alerts under ``root``.

    Returns every model by name; stored models are read back from storage.
    """
    invoices, orgs = stage_sources(raw_invoices, raw_organizations)
    balances = store_balances(bal.daily_balances(invoices), root)
    models = {STAGED_INVOICES: invoices, STAGED_ORGANIZATIONS: orgs, BALANCES: balances}
    models.update(build_downstream(invoices, orgs, balances, root, as_of))
    return models


# Form of each model in a build.
MATERIALIZED = {
    STAGED_INVOICES: "view",
    STAGED_ORGANIZATIONS: "view",
    STATS: "view",
    BALANCES: "table",
    DIMENSION: "table",
    ALERTS: "table",
}


def publish_models(raw_invoices: DataFrame, raw_organizations: DataFrame, root: str, as_of) -> DataFrame:
    """Run a full build and return ``(model, materialized, row_count)`` for every model.

    Counts of stored tables come from the stored files; counts of views are
    one aggregation each over the published view.
    """
    models = full_build(raw_invoices, raw_organizations, root, as_of)
    spark = raw_invoices.sparkSession
    counts = [(name, MATERIALIZED[name], models[name].count()) for name in MATERIALIZED]
    return spark.createDataFrame(counts, "model string, materialized string, row_count bigint")


def store_rule_failures(invoices: DataFrame, orgs: DataFrame, root: str) -> DataFrame:
    """Store each business rule's failing rows as its own table under ``root``, replacing the previous set.

    A passing rule stores an empty table with the rule's columns.  Returns
    ``(check_name, stored_rows)``, counted from the stored tables.
    """
    spark = invoices.sparkSession
    inputs = {q.STG_INVOICES: invoices, q.STG_ORGANIZATIONS: orgs}
    counts = []
    for name, (model, check, _) in q.BUSINESS_RULES.items():
        failures = check(inputs[model])
        path = table_path(root, name)
        write_table(failures, path)
        counts.append((name, read_stored(spark, path, failures.schema).count()))
    return spark.createDataFrame(counts, "check_name string, stored_rows bigint")


def _report_frame(spark: SparkSession, rows: list) -> DataFrame:
    schema = "check_name string, model string, column_name string, severity string, failures bigint, outcome string"
    return spark.createDataFrame([tuple(r) for r in rows], schema)


def _skipped_rows(models: list[str]) -> list[tuple]:
    return [(n, m, c, s, None, "skipped") for model in models for (n, m, c, s) in q.MODEL_CHECK_LABELS[model]]


def _errors(rows) -> bool:
    return any(r["outcome"] == "error" for r in rows)


def full_build_with_checks(
    raw_invoices: DataFrame, raw_organizations: DataFrame, root: str, as_of
) -> DataFrame:
    """A full build that runs each model's checks once it is built and stops at error-level failures.

    Order: staged invoices and organizations, then daily balances and the
    invoice statistics (from staged invoices), then the dimension (from
    staged organizations, statistics and balances) and the alerts (from
    balances).  A model is written only when every model it is built from
    passed its error-level checks; warnings never block.  Checks of models
    that were not built are reported as ``skipped`` with no count.  Each
    check suite is one aggregation; only the report rows (at most 31) reach
    the driver, to decide what to build next.
    """
    spark = raw_invoices.sparkSession
    invoices, orgs = stage_sources(raw_invoices, raw_organizations)
    inv_rows = q.with_outcome(q.invoice_suite(invoices)).collect()
    org_rows = q.with_outcome(q.organization_suite(orgs)).collect()
    report = list(inv_rows) + list(org_rows)
    if _errors(inv_rows):
        report += _skipped_rows([q.STATS_MODEL, q.DIM_MODEL, q.BALANCES_MODEL])
        return _report_frame(spark, report)

    balances = store_balances(bal.daily_balances(invoices), root)
    bal_rows = q.with_outcome(q.balances_suite(balances)).collect()
    stats = publish_view(org.organization_invoice_stats(invoices, as_of), STATS)
    stats_rows = q.with_outcome(q.stats_suite(stats)).collect()
    report += list(stats_rows) + list(bal_rows)
    if not _errors(bal_rows):
        store_alerts(al.balance_alerts(bal.balance_changes(balances)), root)
    if _errors(bal_rows) or _errors(stats_rows) or _errors(org_rows):
        report += _skipped_rows([q.DIM_MODEL])
        return _report_frame(spark, report)
    dim = store_dimension(org.dim_organizations(orgs, stats, bal.current_balance(balances)), root)
    report += list(q.with_outcome(q.dim_suite(dim)).collect())
    return _report_frame(spark, report)


# Reference SQL (DuckDB): a full build returns the balance alerts.
FULL_BUILD_SQL = al.BALANCE_ALERTS_SQL

# Reference SQL (DuckDB): every model of a build with its form and row count.
PUBLISH_MODELS_SQL = f"""
select 'staged_invoices' as model, 'view' as materialized, (select count(*) from ({STAGED_INVOICES_SQL}) x) as row_count
union all select 'staged_organizations', 'view', (select count(*) from ({STAGED_ORGANIZATIONS_SQL}) x)
union all select 'organization_invoice_stats', 'view', (select count(*) from ({org.ORGANIZATION_INVOICE_STATS_SQL}) x)
union all select 'daily_balances', 'table', (select count(*) from ({bal.DAILY_BALANCES_SQL}) x)
union all select 'dim_organizations', 'table', (select count(*) from ({org.DIM_ORGANIZATIONS_SQL}) x)
union all select 'balance_alerts', 'table', (select count(*) from ({al.BALANCE_ALERTS_SQL}) x)
"""

# Reference SQL (DuckDB): rows stored per business-rule check.
STORE_CHECK_FAILURES_SQL = "\nunion all\n".join(
    f"select '{name}' as check_name, (select count(*) from ({sql}) x) as stored_rows"
    for name, sql in (
        ("payment_fields_present", q.CHECK_PAYMENT_FIELDS_PRESENT_SQL),
        ("paid_has_payment", q.CHECK_PAID_HAS_PAYMENT_SQL),
        ("payment_method_rate", q.CHECK_PAYMENT_METHOD_RATE_SQL),
        ("usd_fx_rate", q.CHECK_USD_FX_RATE_SQL),
        ("usd_payment_fx_rate", q.CHECK_USD_PAYMENT_FX_RATE_SQL),
        ("payment_date_order", q.CHECK_PAYMENT_DATE_ORDER_SQL),
    )
)
