"""Data-quality checks over staged and built models.

A row-level check returns the offending rows; an empty result means it
passes.  A predicate that evaluates to NULL does not fail.  Each generic check
is one narrow projection and filter (no shuffle) except the primary-key and
accepted-values checks, which group by the checked column with partial
aggregation before the shuffle.

``quality_report`` counts all row-level checks of a model in a single
aggregation, so a model is scanned once for its whole suite rather than once
per check.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import as_money
from ledgerflow.functions.parsing import parse_timestamp
from ledgerflow.operators import duck
from ledgerflow.operators.balances import DAILY_BALANCES_SQL
from ledgerflow.operators.organizations import DIM_ORGANIZATIONS_SQL, ORGANIZATION_INVOICE_STATS_SQL
from ledgerflow.operators.staging import STAGED_INVOICES_SQL, STAGED_ORGANIZATIONS_SQL

# The eleven accepted invoice statuses.
ACCEPTED_STATUSES = (
    "paid",
    "open",
    "skipped",
    "cancelled",
    "pending",
    "credited",
    "processing",
    "failed",
    "refunded",
    "unpayable",
    "awaiting_payment",
)
# Currencies whose exchange rate to USD must be exactly 1.
DOLLAR_CURRENCIES = ("USD", "USDC")
# Required (never NULL) columns of the staged invoices and organizations.
INVOICE_REQUIRED = (
    "parent_invoice_id",
    "transaction_id",
    "type",
    "amount_local_currency",
    "currency",
    "fx_rate",
    "has_payment",
    "created_at",
)
ORGANIZATION_REQUIRED = ("legal_entity_country_code", "count_total_contracts_active", "created_at")
# Columns that must be strictly positive when present.
INVOICE_POSITIVE = ("amount_local_currency", "fx_rate", "payment_amount", "fx_rate_payment")
ORGANIZATION_POSITIVE = ("count_total_contracts_active",)
# Largest accepted share of invoices whose payment method and payment presence disagree.
PAYMENT_METHOD_MISMATCH_LIMIT = "0.001"
INTERNAL_METHOD = "internal"

STG_INVOICES = "stg_invoices"
STG_ORGANIZATIONS = "stg_organizations"
STATS_MODEL = "organization_invoice_stats"
DIM_MODEL = "dim_organizations"
BALANCES_MODEL = "daily_balances"


# ---------------------------------------------------------------- generic checks


def check_primary_key(df: DataFrame, column: str) -> DataFrame:
    """``(column, problem)``: ``'null'`` once per NULL row, ``'not unique'`` once per repeated value."""
    c = F.col(column)
    nulls = df.where(c.isNull()).select(c, F.lit("null").alias("problem"))
    repeated = (
        df.where(c.isNotNull())
        .groupBy(c)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(c, F.lit("not unique").alias("problem"))
    )
    return nulls.unionByName(repeated)


def _failing_names(checks: Sequence[tuple[str, Column]]) -> Column:
    """Array of the names whose condition is true (NULL conditions do not fail)."""
    flagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(flagged, lambda x: x.isNotNull())


def check_not_null(df: DataFrame, columns: Iterable[str], id_column: str) -> DataFrame:
    """``(id_column, column_name)``: one row per row and required column that is NULL.

    All columns are tested in one pass: the failing names of a row are
    collected in an array and exploded, so no row is read twice.
    """
    names = _failing_names([(c, F.col(c).isNull()) for c in columns])
    return df.select(id_column, F.explode(names).alias("column_name"))


def check_accepted_values(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """``(value_field, n_records)`` per distinct non-NULL value outside ``values``."""
    c = F.col(column)
    return (
        df.where(~c.isin(list(values)))
        .groupBy(c.alias("value_field"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_positive(df: DataFrame, model: str, columns: Iterable[str], id_column: str) -> DataFrame:
    """``(model, column_name, row_id, value)`` per row and column that is present and not > 0."""
    cols = list(columns)
    failing = F.array(
        *[
            F.when(~(F.col(c) > 0), F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")))
            for c in cols
        ]
    )
    return (
        df.select(F.col(id_column).alias("row_id"), F.explode(F.filter(failing, lambda x: x.isNotNull())).alias("f"))
        .select(F.lit(model).alias("model"), "f.column_name", "row_id", "f.value")
    )


def check_relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key equals no non-NULL parent key.

    Keys are compared first as distinct values on both sides (partial
    aggregation before each shuffle), so an organization that carries a large
    share of the invoices is one row in the anti join, not millions.  The
    child rows are then matched to the small set of missing keys with a semi
    join that adaptive execution broadcasts when it is below the broadcast
    threshold.
    """
    parent_keys = parent.where(F.col(field).isNotNull()).select(F.col(field).alias("_k")).distinct()
    child_keys = child.where(F.col(column).isNotNull()).select(F.col(column).alias("_k")).distinct()
    missing = child_keys.join(parent_keys, "_k", "left_anti")
    return child.join(missing, child[column] == missing["_k"], "left_semi")


# ------------------------------------------------------------- business rules


def _has_payment_fields_missing() -> Column:
    return F.col("payment_amount").isNotNull() & (
        F.col("payment_currency").isNull() | F.col("fx_rate_payment").isNull()
    )


def _paid_without_payment() -> Column:
    return (
        (F.col("status") == "paid")
        & ~F.col("has_payment")
        & ~F.col("payment_method").eqNullSafe(INTERNAL_METHOD)
    )


def _usd_rate_not_one() -> Column:
    return F.col("currency").isin(*DOLLAR_CURRENCIES) & (F.col("fx_rate") != 1)


def _usd_payment_rate_not_one() -> Column:
    return F.col("payment_currency").isin(*DOLLAR_CURRENCIES) & (F.col("fx_rate_payment") != 1)


def _payment_dates_reversed() -> Column:
    return F.col("last_payment_date") < F.col("first_payment_date")


def _method_mismatch() -> Column:
    return F.col("has_payment") != F.col("payment_method").isNotNull()


def _not_internal() -> Column:
    return ~F.col("payment_method").eqNullSafe(INTERNAL_METHOD)


def check_payment_fields_present(invoices: DataFrame) -> DataFrame:
    """Invoices with a payment amount but no payment currency or payment rate."""
    return invoices.where(_has_payment_fields_missing()).select(
        "invoice_id", "payment_amount", "payment_currency", "fx_rate_payment"
    )


def check_paid_has_payment(invoices: DataFrame) -> DataFrame:
    """Paid invoices without a payment, unless paid internally (warning level)."""
    return invoices.where(_paid_without_payment()).select("invoice_id", "status", "payment_amount")


def check_payment_method_rate(invoices: DataFrame, limit: str = PAYMENT_METHOD_MISMATCH_LIMIT) -> DataFrame:
    """One row when the share of non-internal invoices whose method and payment disagree exceeds ``limit``.

    The share is rounded to 4 places and compared as an exact decimal.
    """
    totals = invoices.agg(
        F.count_if(_not_internal()).alias("nb_invoices_reference"),
        F.count_if(_not_internal() & _method_mismatch()).alias("nb_invoices_payment_to_check"),
    )
    share = F.round(
        F.col("nb_invoices_payment_to_check").cast("decimal(38,0)")
        / F.col("nb_invoices_reference").cast("decimal(38,0)"),
        4,
    )
    return (
        totals.where(F.col("nb_invoices_reference") > 0)
        .withColumn("_share", share)
        .where(F.col("_share") > F.lit(limit).cast("decimal(10,4)"))
        .select(
            "nb_invoices_reference",
            "nb_invoices_payment_to_check",
            F.col("_share").cast("double").alias("pct_invoices_payment_to_check"),
        )
    )


def check_amount_range(invoices: DataFrame) -> DataFrame:
    """Invoices whose USD amount has too many digits for exact sums, which therefore leave it out."""
    return invoices.where(F.col("amount_usd").isNotNull() & as_money("amount_usd").isNull()).select("invoice_id", "amount_usd")


def check_usd_fx_rate(invoices: DataFrame) -> DataFrame:
    """Dollar invoices whose exchange rate is not 1 (payment columns first, then the checked ones)."""
    return invoices.where(_usd_rate_not_one()).select(
        "invoice_id", "payment_currency", "fx_rate_payment", "currency", "fx_rate"
    )


def check_usd_payment_fx_rate(invoices: DataFrame) -> DataFrame:
    """Dollar payments whose payment exchange rate is not 1."""
    return invoices.where(_usd_payment_rate_not_one()).select("invoice_id", "payment_currency", "fx_rate_payment")


def check_payment_date_order(orgs: DataFrame) -> DataFrame:
    """Organizations whose last payment date is before their first."""
    return orgs.where(_payment_dates_reversed()).select("organization_id", "first_payment_date", "last_payment_date")


# Business rules: name -> (model, check function, severity).
BUSINESS_RULES = {
    "payment_fields_present": (STG_INVOICES, check_payment_fields_present, "error"),
    "paid_has_payment": (STG_INVOICES, check_paid_has_payment, "warn"),
    "payment_method_rate": (STG_INVOICES, check_payment_method_rate, "error"),
    "usd_fx_rate": (STG_INVOICES, check_usd_fx_rate, "error"),
    "usd_payment_fx_rate": (STG_INVOICES, check_usd_payment_fx_rate, "error"),
    "payment_date_order": (STG_ORGANIZATIONS, check_payment_date_order, "error"),
}


# ---------------------------------------------------------------- model checks


def check_model_primary_keys(stats: DataFrame, dim: DataFrame, balances: DataFrame) -> DataFrame:
    """Primary-key failures of the built models, keys as text."""
    parts = [
        (STATS_MODEL, stats, "organization_id"),
        (DIM_MODEL, dim, "organization_id"),
        (BALANCES_MODEL, balances, "surrogate_key"),
    ]
    out = None
    for model, df, key in parts:
        failed = check_primary_key(df.select(key), key).select(
            F.lit(model).alias("model"), F.col(key).cast("string").alias("key_value"), "problem"
        )
        out = failed if out is None else out.unionByName(failed)
    return out


def check_model_not_null(stats: DataFrame, balances: DataFrame) -> DataFrame:
    """Statistics rows without a last invoice and balance rows without a balance."""
    a = stats.where(F.col("last_invoice_id").isNull()).select(
        F.lit(STATS_MODEL).alias("model"),
        F.lit("last_invoice_id").alias("column_name"),
        F.col("organization_id").cast("string").alias("key_value"),
    )
    b = balances.where(F.col("financial_balance_usd").isNull()).select(
        F.lit(BALANCES_MODEL).alias("model"),
        F.lit("financial_balance_usd").alias("column_name"),
        F.col("surrogate_key").alias("key_value"),
    )
    return a.unionByName(b)


# --------------------------------------------------------------- freshness


@dataclass(frozen=True)
class FreshnessRule:
    source_name: str
    field: str
    error_after_hours: int


# Freshness limits of the raw sources, on their business time field.
SOURCE_FRESHNESS = (
    FreshnessRule("raw_invoices", "created_at", 6),
    FreshnessRule("raw_organizations", "created_date", 12),
)


def _age_seconds(newest: Column, as_of) -> Column:
    return F.lit(as_of).cast("timestamp").cast("long") - newest.cast("long")


def freshness_row(raw: DataFrame, rule: FreshnessRule, as_of) -> DataFrame:
    """One row: newest parsed time of ``rule.field``, its age at ``as_of`` and pass or error."""
    text = F.col(rule.field)
    parsed = parse_timestamp(text)
    agg = raw.agg(
        F.max(parsed).alias("newest_record_at"),
        F.count_if((F.coalesce(F.length(text), F.lit(0)) > 0) & parsed.isNull()).alias("unparsed_rows"),
    )
    age = F.floor(
        (F.lit(as_of).cast("timestamp").cast("double") - F.col("newest_record_at").cast("double"))
    ).cast("bigint")
    return agg.select(
        F.lit(rule.source_name).alias("source_name"),
        "newest_record_at",
        age.alias("age_seconds"),
        F.lit(rule.error_after_hours).cast("int").alias("error_after_hours"),
        "unparsed_rows",
    ).withColumn(
        "outcome",
        F.when(F.col("age_seconds") <= rule.error_after_hours * 3600, "pass").otherwise("error"),
    )


def check_source_freshness(raw_by_name: dict[str, DataFrame], as_of, rules=SOURCE_FRESHNESS) -> DataFrame:
    """Freshness of each raw source by its business time, one row per source."""
    out = None
    for rule in rules:
        row = freshness_row(raw_by_name[rule.source_name], rule, as_of)
        out = row if out is None else out.unionByName(row)
    return out


def load_freshness_row(raw: DataFrame, table_name: str, error_after_hours: int, as_of) -> DataFrame:
    """One row: newest ``loaded_at`` of a table, its age at ``as_of``, row count and pass or error."""
    agg = raw.agg(F.max("loaded_at").alias("newest_loaded_at"), F.count(F.lit(1)).alias("nb_rows"))
    age = F.floor(
        F.lit(as_of).cast("timestamp").cast("double") - F.col("newest_loaded_at").cast("double")
    ).cast("bigint")
    return agg.select(
        F.lit(table_name).alias("table_name"),
        "newest_loaded_at",
        age.alias("age_seconds"),
        F.lit(error_after_hours).cast("int").alias("error_after_hours"),
        "nb_rows",
    ).withColumn(
        "outcome",
        F.when(F.col("age_seconds") <= error_after_hours * 3600, "pass").otherwise("error"),
    )


# ------------------------------------------------------------------ report

REPORT_COLUMNS = ("check_name", "model", "column_name", "severity", "failures", "outcome")


def _count_rows(model: str, counts: list[tuple[str, str | None, str, Column]]) -> tuple[list[Column], list]:
    """Aggregate expressions and their report labels for one model's row-level checks."""
    exprs = [expr.alias(f"_c{i}") for i, (_, _, _, expr) in enumerate(counts)]
    labels = [(name, model, column, severity) for name, column, severity, _ in counts]
    return exprs, labels


def _report_rows(agg: DataFrame, labels: list) -> DataFrame:
    """Unpivot one aggregated row of counts into report rows."""
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("check_name"),
                    F.lit(model).alias("model"),
                    F.lit(column).cast("string").alias("column_name"),
                    F.lit(severity).alias("severity"),
                    F.col(f"_c{i}").cast("bigint").alias("failures"),
                )
                for i, (name, model, column, severity) in enumerate(labels)
            ]
        )
    ).alias("r")
    return agg.select(stack).select("r.*")


def invoice_suite(invoices: DataFrame) -> DataFrame:
    """Report rows of every check on the staged invoices, from one aggregation plus the key check."""
    counts = [("not_null", c, "error", F.count_if(F.col(c).isNull())) for c in INVOICE_REQUIRED]
    counts += [
        (
            "accepted_values",
            "status",
            "error",
            F.count_distinct(F.when(~F.col("status").isin(*ACCEPTED_STATUSES), F.col("status"))),
        ),
        (
            "accepted_values",
            "has_payment",
            "error",
            F.count_if(~F.col("has_payment").isin(True, False)),
        ),
    ]
    counts += [("accepted_range", c, "error", F.count_if(~(F.col(c) > 0))) for c in INVOICE_POSITIVE]
    mismatch_share = F.round(
        F.count_if(_not_internal() & _method_mismatch()).cast("decimal(38,0)")
        / F.nullif(F.count_if(_not_internal()), F.lit(0)).cast("decimal(38,0)"),
        4,
    )
    counts += [
        ("payment_fields_present", None, "error", F.count_if(_has_payment_fields_missing())),
        ("paid_has_payment", None, "warn", F.count_if(_paid_without_payment())),
        (
            "payment_method_rate",
            None,
            "error",
            F.when(mismatch_share > F.lit(PAYMENT_METHOD_MISMATCH_LIMIT).cast("decimal(10,4)"), 1).otherwise(0),
        ),
        ("usd_fx_rate", None, "error", F.count_if(_usd_rate_not_one())),
        ("usd_payment_fx_rate", None, "error", F.count_if(_usd_payment_rate_not_one())),
    ]
    exprs, labels = _count_rows(STG_INVOICES, counts)
    rows = _report_rows(invoices.agg(*exprs), labels)
    return _primary_key_row(invoices, STG_INVOICES, "invoice_id").unionByName(rows)


def organization_suite(orgs: DataFrame) -> DataFrame:
    """Report rows of every check on the staged organizations."""
    counts = [("not_null", c, "error", F.count_if(F.col(c).isNull())) for c in ORGANIZATION_REQUIRED]
    counts += [("accepted_range", c, "error", F.count_if(~(F.col(c) > 0))) for c in ORGANIZATION_POSITIVE]
    counts += [("payment_date_order", None, "error", F.count_if(_payment_dates_reversed()))]
    exprs, labels = _count_rows(STG_ORGANIZATIONS, counts)
    rows = _report_rows(orgs.agg(*exprs), labels)
    return _primary_key_row(orgs, STG_ORGANIZATIONS, "organization_id").unionByName(rows)


def stats_suite(stats: DataFrame) -> DataFrame:
    nn = stats.agg(F.count_if(F.col("last_invoice_id").isNull()).alias("_c0"))
    rows = _report_rows(nn, [("not_null", STATS_MODEL, "last_invoice_id", "error")])
    return _primary_key_row(stats, STATS_MODEL, "organization_id").unionByName(rows)


def dim_suite(dim: DataFrame) -> DataFrame:
    return _primary_key_row(dim, DIM_MODEL, "organization_id")


def balances_suite(balances: DataFrame) -> DataFrame:
    nn = balances.agg(F.count_if(F.col("financial_balance_usd").isNull()).alias("_c0"))
    rows = _report_rows(nn, [("not_null", BALANCES_MODEL, "financial_balance_usd", "error")])
    return _primary_key_row(balances, BALANCES_MODEL, "surrogate_key").unionByName(rows)


def _primary_key_row(df: DataFrame, model: str, column: str) -> DataFrame:
    """One report row: NULL keys plus keys used more than once."""
    per_key = df.select(column).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    failures = per_key.agg(
        (
            F.coalesce(F.sum(F.when(F.col(column).isNull(), F.col("_n"))), F.lit(0))
            + F.count_if(F.col(column).isNotNull() & (F.col("_n") > 1))
        ).alias("_c0")
    )
    return _report_rows(failures, [("primary_key", model, column, "error")])


def with_outcome(rows: DataFrame) -> DataFrame:
    """Add ``outcome``: pass when nothing failed, else the check's severity."""
    return rows.withColumn("outcome", F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity"))).select(
        *REPORT_COLUMNS
    )


def skipped(rows: DataFrame) -> DataFrame:
    """The same report rows for a model that was not built: no count, outcome ``skipped``."""
    return rows.select(
        "check_name", "model", "column_name", "severity", F.lit(None).cast("bigint").alias("failures")
    ).withColumn("outcome", F.lit("skipped"))


def quality_report(invoices: DataFrame, orgs: DataFrame, stats: DataFrame, dim: DataFrame, balances: DataFrame) -> DataFrame:
    """The 31 active checks with their failure counts and outcomes."""
    rows = (
        invoice_suite(invoices)
        .unionByName(organization_suite(orgs))
        .unionByName(stats_suite(stats))
        .unionByName(dim_suite(dim))
        .unionByName(balances_suite(balances))
    )
    return with_outcome(rows)


# ---------------------------------------------------------------- quarantine

QUARANTINE_COLUMNS = ("invoice_id", "organization_id", "status", "amount_usd", "created_at")


def invoice_row_rules() -> list[tuple[str, Column]]:
    """Row-level invoice rules that quarantine a row, by reason name (warnings excluded)."""
    rules = [(f"not_null:{c}", F.col(c).isNull()) for c in ("invoice_id",) + INVOICE_REQUIRED]
    rules.append(("accepted_values:status", ~F.col("status").isin(*ACCEPTED_STATUSES)))
    rules += [(f"accepted_range:{c}", ~(F.col(c) > 0)) for c in INVOICE_POSITIVE]
    rules += [
        ("payment_fields_present", _has_payment_fields_missing()),
        ("usd_fx_rate", _usd_rate_not_one()),
        ("usd_payment_fx_rate", _usd_payment_rate_not_one()),
    ]
    return rules


def with_reasons(invoices: DataFrame) -> DataFrame:
    """Add ``reasons``: the sorted distinct names of the rules a row fails (empty when clean)."""
    return invoices.withColumn("reasons", F.array_sort(F.array_distinct(_failing_names(invoice_row_rules()))))


def split_quarantine(invoices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with ``reasons``); together they hold every row once."""
    tagged = with_reasons(invoices)
    failing = F.size("reasons") > 0
    return tagged.where(~failing).drop("reasons"), tagged.where(failing)


# Report labels (check_name, model, column_name, severity) of the built models' checks,
# used to report them as skipped when their model is not built.
MODEL_CHECK_LABELS = {
    STATS_MODEL: [
        ("primary_key", STATS_MODEL, "organization_id", "error"),
        ("not_null", STATS_MODEL, "last_invoice_id", "error"),
    ],
    DIM_MODEL: [("primary_key", DIM_MODEL, "organization_id", "error")],
    BALANCES_MODEL: [
        ("primary_key", BALANCES_MODEL, "surrogate_key", "error"),
        ("not_null", BALANCES_MODEL, "financial_balance_usd", "error"),
    ],
}


# ------------------------------------------------------------ reference SQL
# DuckDB statements over views named after the raw tables, stating what each
# check returns; the tests compare the checks with them.

_STATUS_LIST = ", ".join(f"'{s}'" for s in ACCEPTED_STATUSES)


def _pk_sql(rel: str, col: str) -> str:
    return f"""
select {col}, 'null' as problem from ({rel}) r where {col} is null
union all
select {col}, 'not unique' from ({rel}) r where {col} is not null group by {col} having count(*) > 1
"""


def _nn_sql(rel: str, id_col: str, cols) -> str:
    return "\nunion all\n".join(
        f"select {id_col}, '{c}' as column_name from ({rel}) r where {c} is null" for c in cols
    )


CHECK_INVOICE_PRIMARY_KEY_SQL = _pk_sql(STAGED_INVOICES_SQL, "invoice_id")
CHECK_ORGANIZATION_PRIMARY_KEY_SQL = _pk_sql(STAGED_ORGANIZATIONS_SQL, "organization_id")
CHECK_NOT_NULL_INVOICES_SQL = _nn_sql(STAGED_INVOICES_SQL, "invoice_id", INVOICE_REQUIRED)
CHECK_NOT_NULL_ORGANIZATIONS_SQL = _nn_sql(STAGED_ORGANIZATIONS_SQL, "organization_id", ORGANIZATION_REQUIRED)

CHECK_STATUS_VALUES_SQL = f"""
select status as value_field, count(*) as n_records from ({STAGED_INVOICES_SQL}) s
where status not in ({_STATUS_LIST}) group by status
"""

CHECK_POSITIVE_VALUES_SQL = "\nunion all\n".join(
    [
        f"select 'stg_organizations' as model, 'count_total_contracts_active' as column_name, organization_id as row_id, "
        f"cast(count_total_contracts_active as double) as value from ({STAGED_ORGANIZATIONS_SQL}) o "
        f"where count_total_contracts_active <= 0"
    ]
    + [
        f"select 'stg_invoices', '{c}', invoice_id, cast({c} as double) from ({STAGED_INVOICES_SQL}) s where {c} <= 0"
        for c in INVOICE_POSITIVE
    ]
)

CHECK_INVOICE_ORGANIZATION_EXISTS_SQL = f"""
select invoice_id, organization_id from ({STAGED_INVOICES_SQL}) s
where organization_id is not null
  and organization_id not in (select organization_id from ({STAGED_ORGANIZATIONS_SQL}) o where organization_id is not null)
"""

CHECK_PARENT_INVOICE_EXISTS_SQL = f"""
select invoice_id, parent_invoice_id from ({STAGED_INVOICES_SQL}) s
where parent_invoice_id is not null
  and parent_invoice_id not in (select invoice_id from ({STAGED_INVOICES_SQL}) p where invoice_id is not null)
"""

CHECK_PAYMENT_FIELDS_PRESENT_SQL = f"""
select invoice_id, payment_amount, payment_currency, fx_rate_payment from ({STAGED_INVOICES_SQL}) s
where payment_amount is not null and (payment_currency is null or fx_rate_payment is null)
"""

CHECK_PAID_HAS_PAYMENT_SQL = f"""
select invoice_id, status, payment_amount from ({STAGED_INVOICES_SQL}) s
where status = 'paid' and not has_payment and payment_method is distinct from 'internal'
"""

CHECK_PAYMENT_METHOD_RATE_SQL = f"""
with t as (
  select count(*) filter (where payment_method is distinct from 'internal') as nb_invoices_reference,
         count(*) filter (where payment_method is distinct from 'internal'
                          and has_payment <> (payment_method is not null)) as nb_invoices_payment_to_check
  from ({STAGED_INVOICES_SQL}) s
)
select nb_invoices_reference, nb_invoices_payment_to_check,
       cast(round(cast(nb_invoices_payment_to_check as decimal(38,10)) / nb_invoices_reference, 4) as double)
         as pct_invoices_payment_to_check
from t
where nb_invoices_reference > 0
  and round(cast(nb_invoices_payment_to_check as decimal(38,10)) / nb_invoices_reference, 4) > 0.001
"""

CHECK_USD_FX_RATE_SQL = f"""
select invoice_id, payment_currency, fx_rate_payment, currency, fx_rate from ({STAGED_INVOICES_SQL}) s
where currency in ('USD', 'USDC') and fx_rate <> 1
"""

CHECK_USD_PAYMENT_FX_RATE_SQL = f"""
select invoice_id, payment_currency, fx_rate_payment from ({STAGED_INVOICES_SQL}) s
where payment_currency in ('USD', 'USDC') and fx_rate_payment <> 1
"""

CHECK_PAYMENT_DATE_ORDER_SQL = f"""
select organization_id, first_payment_date, last_payment_date from ({STAGED_ORGANIZATIONS_SQL}) o
where last_payment_date < first_payment_date
"""

CHECK_MODEL_PRIMARY_KEYS_SQL = f"""
select 'organization_invoice_stats' as model, cast(organization_id as varchar) as key_value, problem
from ({_pk_sql(ORGANIZATION_INVOICE_STATS_SQL, "organization_id")}) a
union all
select 'dim_organizations', cast(organization_id as varchar), problem
from ({_pk_sql(DIM_ORGANIZATIONS_SQL, "organization_id")}) b
union all
select 'daily_balances', surrogate_key, problem from ({_pk_sql(DAILY_BALANCES_SQL, "surrogate_key")}) c
"""

CHECK_MODEL_NOT_NULL_SQL = f"""
select 'organization_invoice_stats' as model, 'last_invoice_id' as column_name,
       cast(organization_id as varchar) as key_value
from ({ORGANIZATION_INVOICE_STATS_SQL}) s where last_invoice_id is null
union all
select 'daily_balances', 'financial_balance_usd', surrogate_key from ({DAILY_BALANCES_SQL}) b
where financial_balance_usd is null
"""


def _count_sql(name, model, column, severity, rel, where) -> str:
    col = "null" if column is None else f"'{column}'"
    return (
        f"select '{name}' as check_name, '{model}' as model, cast({col} as varchar) as column_name, "
        f"'{severity}' as severity, (select count(*) from ({rel}) r where {where}) as failures"
    )


def _pk_count_sql(model, rel, col) -> str:
    return (
        f"select 'primary_key' as check_name, '{model}' as model, '{col}' as column_name, 'error' as severity, "
        f"(select count(*) from ({_pk_sql(rel, col)}) p) as failures"
    )


QUALITY_REPORT_SQL = "select *, case when failures = 0 then 'pass' else severity end as outcome from (\n" + "\nunion all\n".join(
    [
        _pk_count_sql(STG_INVOICES, STAGED_INVOICES_SQL, "invoice_id"),
        _pk_count_sql(STG_ORGANIZATIONS, STAGED_ORGANIZATIONS_SQL, "organization_id"),
        _pk_count_sql(STATS_MODEL, ORGANIZATION_INVOICE_STATS_SQL, "organization_id"),
        _pk_count_sql(DIM_MODEL, DIM_ORGANIZATIONS_SQL, "organization_id"),
        _pk_count_sql(BALANCES_MODEL, DAILY_BALANCES_SQL, "surrogate_key"),
    ]
    + [_count_sql("not_null", STG_INVOICES, c, "error", STAGED_INVOICES_SQL, f"{c} is null") for c in INVOICE_REQUIRED]
    + [
        _count_sql("not_null", STG_ORGANIZATIONS, c, "error", STAGED_ORGANIZATIONS_SQL, f"{c} is null")
        for c in ORGANIZATION_REQUIRED
    ]
    + [
        _count_sql("not_null", STATS_MODEL, "last_invoice_id", "error", ORGANIZATION_INVOICE_STATS_SQL, "last_invoice_id is null"),
        _count_sql("not_null", BALANCES_MODEL, "financial_balance_usd", "error", DAILY_BALANCES_SQL, "financial_balance_usd is null"),
        f"select 'accepted_values', 'stg_invoices', 'status', 'error', (select count(*) from ({CHECK_STATUS_VALUES_SQL}) v)",
        "select 'accepted_values', 'stg_invoices', 'has_payment', 'error', 0",
        _count_sql("accepted_range", STG_ORGANIZATIONS, "count_total_contracts_active", "error", STAGED_ORGANIZATIONS_SQL, "count_total_contracts_active <= 0"),
    ]
    + [_count_sql("accepted_range", STG_INVOICES, c, "error", STAGED_INVOICES_SQL, f"{c} <= 0") for c in INVOICE_POSITIVE]
    + [
        f"select 'payment_fields_present', 'stg_invoices', null, 'error', (select count(*) from ({CHECK_PAYMENT_FIELDS_PRESENT_SQL}) x)",
        f"select 'paid_has_payment', 'stg_invoices', null, 'warn', (select count(*) from ({CHECK_PAID_HAS_PAYMENT_SQL}) x)",
        f"select 'payment_method_rate', 'stg_invoices', null, 'error', (select count(*) from ({CHECK_PAYMENT_METHOD_RATE_SQL}) x)",
        f"select 'usd_fx_rate', 'stg_invoices', null, 'error', (select count(*) from ({CHECK_USD_FX_RATE_SQL}) x)",
        f"select 'usd_payment_fx_rate', 'stg_invoices', null, 'error', (select count(*) from ({CHECK_USD_PAYMENT_FX_RATE_SQL}) x)",
        f"select 'payment_date_order', 'stg_organizations', null, 'error', (select count(*) from ({CHECK_PAYMENT_DATE_ORDER_SQL}) x)",
    ]
) + "\n) q"


def _freshness_sql(source, field, hours, as_of) -> str:
    parsed = duck.timestamp(field)
    return f"""
select '{source}' as source_name, newest as newest_record_at,
       cast(floor(epoch(timestamp '{as_of}') - epoch(newest)) as bigint) as age_seconds,
       cast({hours} as integer) as error_after_hours, unparsed as unparsed_rows,
       case when floor(epoch(timestamp '{as_of}') - epoch(newest)) <= {hours * 3600} then 'pass' else 'error' end as outcome
from (select max({parsed}) as newest,
             count(*) filter (where coalesce(length({field}), 0) > 0 and {parsed} is null) as unparsed
      from {source}) t
"""


CHECK_SOURCE_FRESHNESS_SQL = (
    _freshness_sql("raw_invoices", "created_at", 6, "2024-07-01 00:00:00")
    + "union all"
    + _freshness_sql("raw_organizations", "created_date", 12, "2024-07-01 00:00:00")
)


def _load_freshness_sql(table, hours, as_of) -> str:
    return f"""
select '{table}' as table_name, newest as newest_loaded_at,
       cast(floor(epoch(timestamp '{as_of}') - epoch(newest)) as bigint) as age_seconds,
       cast({hours} as integer) as error_after_hours, n as nb_rows,
       case when floor(epoch(timestamp '{as_of}') - epoch(newest)) <= {hours * 3600} then 'pass' else 'error' end as outcome
from (select max(loaded_at) as newest, count(*) as n from {table}) t
"""


CHECK_LOAD_FRESHNESS_SQL = "union all".join(
    _load_freshness_sql(t, h, "2024-07-04 00:00:00")
    for t, h in (("raw_invoices", 6), ("invoice_arrivals", 6), ("raw_organizations", 12))
)

_REASONS_SQL = ", ".join(
    [f"case when {c} is null then 'not_null:{c}' end" for c in ("invoice_id",) + INVOICE_REQUIRED]
    + [f"case when status not in ({_STATUS_LIST}) then 'accepted_values:status' end"]
    + [f"case when {c} <= 0 then 'accepted_range:{c}' end" for c in INVOICE_POSITIVE]
    + [
        "case when payment_amount is not null and (payment_currency is null or fx_rate_payment is null) "
        "then 'payment_fields_present' end",
        "case when currency in ('USD', 'USDC') and fx_rate <> 1 then 'usd_fx_rate' end",
        "case when payment_currency in ('USD', 'USDC') and fx_rate_payment <> 1 then 'usd_payment_fx_rate' end",
    ]
)

QUARANTINE_INVALID_INVOICES_SQL = f"""
select invoice_id, organization_id, status, amount_usd, created_at, reasons
from (
  select *, list_sort(list_distinct(list_filter([{_REASONS_SQL}], lambda x: x is not null))) as reasons
  from ({STAGED_INVOICES_SQL}) s
) t
where len(reasons) > 0
"""

CHECK_AMOUNT_RANGE_SQL = f"""
select invoice_id, amount_usd from ({STAGED_INVOICES_SQL}) s
where amount_usd is not null and try_cast(amount_usd as decimal(28,2)) is null
"""
