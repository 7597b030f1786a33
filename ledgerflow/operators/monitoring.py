"""Load monitoring and finance reports over raw and staged invoices.

Every report here is a single grouped aggregation (partial aggregation before
the shuffle) or a narrow filter, keyed by a day or a currency, never by a
single organization, so the busiest organization does not concentrate work
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import balance_contribution, money_sum
from ledgerflow.functions.parsing import parse_timestamp
from ledgerflow.operators import duck
from ledgerflow.operators.balances import _CONTRIBUTION_SQL, BALANCE, DAY, ORG
from ledgerflow.operators.staging import STAGED_INVOICES_SQL

HOUR = 3600
DAY_SECONDS = 24 * HOUR


def _lag_seconds(loaded_at: str = "loaded_at", created: str = "created_at"):
    return F.col(loaded_at).cast("double") - F.col(created).cast("double")


def invoice_load_lag(raw: DataFrame) -> DataFrame:
    """Rows per UTC load day, bucketed by the delay between creation and load."""
    rows = raw.select(F.to_date("loaded_at").alias("load_day"), parse_timestamp("created_at").alias("created_at"), "loaded_at")
    lag = _lag_seconds()
    parsed = F.col("created_at").isNotNull()
    return rows.groupBy("load_day").agg(
        F.count(F.lit(1)).alias("nb_rows"),
        F.count_if(~parsed).alias("nb_unparsed"),
        F.count_if(parsed & (lag < HOUR)).alias("nb_within_1h"),
        F.count_if(parsed & (lag >= HOUR) & (lag < 48 * HOUR)).alias("nb_within_48h"),
        F.count_if(parsed & (lag >= 48 * HOUR) & (lag < 30 * DAY_SECONDS)).alias("nb_within_30d"),
        F.count_if(parsed & (lag >= 30 * DAY_SECONDS)).alias("nb_older"),
        F.max(F.floor(lag / HOUR)).cast("bigint").alias("max_lag_hours"),
    )


def fx_rates_by_currency_day(staged: DataFrame) -> DataFrame:
    """Exchange rates applied per currency text and UTC creation day."""
    return staged.groupBy("currency", F.to_date("created_at").alias(DAY)).agg(
        F.count(F.lit(1)).alias("nb_invoices"),
        F.count_if(F.col("fx_rate").isNull()).alias("nb_missing_rate"),
        F.count_if(F.col("fx_rate") == 0).alias("nb_zero_rate"),
        F.min("fx_rate").alias("min_fx_rate"),
        F.max("fx_rate").alias("max_fx_rate"),
        F.count_distinct(F.col("fx_rate") + F.lit(0.0)).alias("nb_distinct_rates"),
    )


def daily_invoice_volume_by_currency(staged: DataFrame) -> DataFrame:
    """Invoice count, paid count and unsigned USD total per UTC day and currency text."""
    return staged.groupBy(F.to_date("created_at").alias(DAY), "currency").agg(
        F.count(F.lit(1)).alias("n_invoices"),
        F.count_if(F.col("status") == "paid").alias("n_paid"),
        money_sum("amount_usd").alias("amount_usd_total"),
    )


def approx_active_organizations_by_day(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct organizations per UTC day (HyperLogLog++), with the exact invoice count.

    The sketch is built per task and merged, so memory per group is fixed by
    ``rsd`` whatever the number of organizations.  The estimate is kept between 1
    and the number of invoices.
    """
    return (
        staged.where(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias(DAY))
        .agg(
            F.approx_count_distinct(ORG, rsd).alias("active_organizations"),
            F.count(F.lit(1)).alias("n_invoices"),
        )
        .withColumn("active_organizations", F.greatest(F.lit(1), F.least("active_organizations", "n_invoices")))
    )


def approx_balance_quantiles(balances: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of the balances of each day.

    ``percentile_approx`` keeps a mergeable quantile summary per task, with
    rank error at most ``n / accuracy``.
    """
    qs = F.percentile_approx(BALANCE, [0.5, 0.9, 0.99], accuracy)
    return (
        balances.where(F.col(DAY).isNotNull() & F.col(BALANCE).isNotNull())
        .groupBy(DAY)
        .agg(F.count(F.lit(1)).alias("n_organizations"), qs.alias("_q"))
        .select(
            DAY,
            "n_organizations",
            F.col("_q")[0].alias("p50_balance_usd"),
            F.col("_q")[1].alias("p90_balance_usd"),
            F.col("_q")[2].alias("p99_balance_usd"),
        )
    )


def late_beyond_lookback(staged_with_load: DataFrame, lookback_hours: int = 48) -> DataFrame:
    """Arrivals created before the UTC day of ``loaded_at`` minus the lookback."""
    created_day = F.to_date("created_at")
    limit_day = F.to_date(F.col("loaded_at") - F.make_dt_interval(hours=F.lit(lookback_hours)))
    return staged_with_load.where(F.col("created_at").isNotNull() & (created_day < limit_day)).select(
        "invoice_id",
        ORG,
        "status",
        "created_at",
        "loaded_at",
        F.datediff(F.to_date("loaded_at"), created_day).alias("lag_days"),
    )


def _latest_version(staged_with_load: DataFrame, prefix: str) -> DataFrame:
    """Each invoice id's newest delivery: greatest ``loaded_at``, then status, organization, creation and amount."""
    newest = Window.partitionBy("invoice_id").orderBy(
        *(F.col(c).desc_nulls_last() for c in ("loaded_at", "status", ORG, "created_at", "amount_usd"))
    )
    return (
        staged_with_load.where(F.col("invoice_id").isNotNull())
        .withColumn("_rn", F.row_number().over(newest))
        .where(F.col("_rn") == 1)
        .select(
            "invoice_id",
            F.col(ORG).alias(f"{prefix}_org"),
            F.col("status").alias(f"{prefix}_status"),
            F.col("created_at").alias(f"{prefix}_created_at"),
            balance_contribution("status", "amount_usd").alias(f"{prefix}_contribution"),
        )
    )


def restated_invoices(old_staged: DataFrame, new_staged: DataFrame) -> DataFrame:
    """Invoices whose newest later delivery changed status, with the change of balance contribution.

    Both sides are reduced to one row per invoice id (top-1 window trimmed
    before the shuffle) and joined on the id.
    """
    old = _latest_version(old_staged, "old")
    new = _latest_version(new_staged, "new")
    j = old.join(new, "invoice_id")
    return j.where(~F.col("old_status").eqNullSafe(F.col("new_status"))).select(
        "invoice_id",
        F.col("new_org").alias(ORG),
        F.to_date("new_created_at").alias(DAY),
        "old_status",
        "new_status",
        F.col("old_contribution"),
        F.col("new_contribution"),
        (F.col("new_contribution") - F.col("old_contribution")).alias("contribution_delta"),
    )


# ------------------------------------------------------------ reference SQL
# DuckDB statements over views named after the raw tables.

_ALL_RAW_INVOICES = "select * from raw_invoices union all by name select * from invoice_arrivals"

INVOICE_LOAD_LAG_SQL = f"""
with r as (
  select cast(loaded_at as date) as load_day, loaded_at, {duck.timestamp("created_at")} as c
  from ({_ALL_RAW_INVOICES}) a
),
l as (select *, epoch(loaded_at) - epoch(c) as lag from r)
select load_day, count(*) as nb_rows,
       count(*) filter (where c is null) as nb_unparsed,
       count(*) filter (where c is not null and lag < 3600) as nb_within_1h,
       count(*) filter (where c is not null and lag >= 3600 and lag < 48 * 3600) as nb_within_48h,
       count(*) filter (where c is not null and lag >= 48 * 3600 and lag < 30 * 86400) as nb_within_30d,
       count(*) filter (where c is not null and lag >= 30 * 86400) as nb_older,
       cast(max(floor(lag / 3600)) as bigint) as max_lag_hours
from l group by load_day
"""

FX_RATES_BY_CURRENCY_DAY_SQL = f"""
select currency, cast(created_at as date) as date_day, count(*) as nb_invoices,
       count(*) filter (where fx_rate is null) as nb_missing_rate,
       count(*) filter (where fx_rate = 0) as nb_zero_rate,
       min(fx_rate) as min_fx_rate, max(fx_rate) as max_fx_rate,
       count(distinct fx_rate) as nb_distinct_rates
from ({STAGED_INVOICES_SQL}) s group by 1, 2
"""

DAILY_INVOICE_VOLUME_BY_CURRENCY_SQL = f"""
select cast(created_at as date) as date_day, currency, count(*) as n_invoices,
       count(*) filter (where status = 'paid') as n_paid,
       cast(sum(cast(amount_usd as decimal(28,2))) as double) as amount_usd_total
from ({STAGED_INVOICES_SQL}) s group by 1, 2
"""

_STAGED_ARRIVALS_SQL = duck.over_invoices(duck.with_loaded_at(STAGED_INVOICES_SQL), "select * from invoice_arrivals")
_STAGED_RAW_WITH_LOAD_SQL = duck.with_loaded_at(STAGED_INVOICES_SQL)

LATE_BEYOND_LOOKBACK_SQL = f"""
select invoice_id, organization_id, status, created_at, loaded_at,
       cast(date_diff('day', cast(created_at as date), cast(loaded_at as date)) as integer) as lag_days
from ({_STAGED_ARRIVALS_SQL}) s
where created_at is not null and cast(created_at as date) < cast(loaded_at - interval 48 hours as date)
"""


def _latest_sql(staged: str, p: str) -> str:
    return f"""
select invoice_id, organization_id as {p}_org, status as {p}_status, created_at as {p}_created_at,
       {_CONTRIBUTION_SQL} as {p}_contribution
from ({staged}) s
where invoice_id is not null
qualify row_number() over (partition by invoice_id order by loaded_at desc nulls last, status desc nulls last,
                           organization_id desc nulls last, created_at desc nulls last, amount_usd desc nulls last) = 1
"""


RESTATED_INVOICES_SQL = f"""
select o.invoice_id, n.new_org as organization_id, cast(n.new_created_at as date) as date_day,
       o.old_status, n.new_status, o.old_contribution, n.new_contribution,
       n.new_contribution - o.old_contribution as contribution_delta
from ({_latest_sql(_STAGED_RAW_WITH_LOAD_SQL, "old")}) o
join ({_latest_sql(_STAGED_ARRIVALS_SQL, "new")}) n on o.invoice_id = n.invoice_id
where o.old_status is distinct from n.new_status
"""
