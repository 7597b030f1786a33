"""Incremental maintenance: merging new loads, late-arrival cutoffs and restating days.

The daily balance of an organization depends on every earlier day, so a late
invoice changes all later balances of its organization.  An incremental
refresh therefore recomputes every day from a cutoff onward and seeds each
organization's running sum with its stored balance on the last day before
the cutoff.  The seed enters the window as one extra row, so the NULL rules
of the running sum are the same as in a full build.

The cutoff is one scalar (the earlier of the stored table's latest day and
the run time minus the lookback).  It is computed once and applied as a
literal, so the filters on the day column prune day partitions and Parquet
row groups instead of scanning history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import surrogate_key
from ledgerflow.functions.money import as_money
from ledgerflow.operators.balances import BALANCE, BALANCE_COLUMNS, CONTRIBUTION, DAY, ORG, _daily_sums, running_balances
from ledgerflow.operators import duck
from ledgerflow.operators.balances import DAILY_BALANCES_SQL, _CONTRIBUTION_SQL
from ledgerflow.operators.staging import STAGED_INVOICES_SQL
from ledgerflow.sources.tables import RAW_INVOICE_COLUMNS

DEFAULT_LOOKBACK_HOURS = 48
# Days before the cutoff searched first for each organization's last stored balance.
SEED_RECENT_DAYS = 35


def distinct_values(df: DataFrame, column: str) -> list:
    """The values of a day or month column, NULL included: at most one for each day of the calendar."""
    return [r[0] for r in df.select(column).distinct().collect()]


def is_one_of(column: str, values: list) -> Column:
    """Whether a column holds one of ``values``, NULL included; as literals they prune partitions."""
    found = F.col(column).isin([v for v in values if v is not None])
    return found | F.col(column).isNull() if None in values else found


def upsert_raw_invoices(raw: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Merge later loads into the raw invoices: the newest delivery of each invoice id wins.

    For each exact ``invoice_id`` text only the rows with the greatest
    ``loaded_at`` stay; identical rows among them appear once, distinct rows
    sharing the key and load time are all kept.  The window and the
    de-duplication both cluster on ``invoice_id``, so one shuffle serves both.
    Idempotent: merging the same arrivals again changes nothing.
    """
    cols = list(RAW_INVOICE_COLUMNS)
    both = raw.select(*cols).unionByName(arrivals.select(*cols))
    newest = F.max("loaded_at").over(Window.partitionBy("invoice_id"))
    return (
        both.withColumn("_newest", newest)
        .where(F.col("loaded_at").eqNullSafe(F.col("_newest")))
        .drop("_newest")
        .dropDuplicates()
    )


def merge_on_key(target: DataFrame, updates: DataFrame, key: str = "surrogate_key") -> DataFrame:
    """Upsert: every ``updates`` row plus each ``target`` row whose key has no update; never deletes."""
    keys = updates.select(key).distinct()
    return target.join(keys, key, "left_anti").unionByName(updates.select(*target.columns))


def touched_partition_rows(target: DataFrame, updates: DataFrame, key: str = "surrogate_key", day: str = DAY) -> DataFrame:
    """The new content of the day partitions that ``updates`` touches.

    Writing these rows with dynamic partition overwrite replaces exactly the
    touched days: updated rows replace their keys and the other rows of those
    days are carried over unchanged.
    """
    kept = target.where(is_one_of(day, distinct_values(updates, day)))
    return merge_on_key(kept, updates, key)


def lookback_day(as_of, lookback_hours: int = DEFAULT_LOOKBACK_HOURS) -> dt.date:
    """UTC day of ``as_of`` minus the lookback, floored to the day."""
    t = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    return (t - dt.timedelta(hours=lookback_hours)).date()


def cutoff_day(
    target: DataFrame | None, as_of, lookback_hours: int = DEFAULT_LOOKBACK_HOURS, day: str = DAY
) -> dt.date | None:
    """Earlier of the target's latest day and the lookback day; ``None`` when there is no target data.

    Only the one-row maximum reaches the driver.
    """
    if target is None:
        return None
    latest = target.agg(F.max(day)).first()[0]
    if latest is None:
        return None
    return min(latest, lookback_day(as_of, lookback_hours))


def late_arrival_window(staged: DataFrame, cutoff: dt.date | None) -> DataFrame:
    """Staged invoices created on or after ``cutoff`` (every dated invoice when it is ``None``)."""
    day = F.to_date("created_at")
    keep = day.isNotNull() if cutoff is None else day >= F.lit(cutoff)
    return staged.where(keep).select(
        "invoice_id", ORG, "status", "amount_usd", "created_at", F.lit(cutoff).cast("date").alias("cutoff_day")
    )


def _of_organizations(rows: DataFrame, orgs: DataFrame) -> DataFrame:
    wanted = orgs.select(F.col(ORG).alias("_wanted"))
    return rows.join(wanted, F.col(ORG).eqNullSafe(F.col("_wanted")), "left_semi")


def _last_balance(rows: DataFrame) -> DataFrame:
    """Per organization: the balance on its latest day among ``rows`` (partial aggregation before the shuffle)."""
    return rows.groupBy(ORG).agg(
        F.max_by(as_money(BALANCE), F.col(DAY)).alias("c"), F.max(DAY).alias(DAY)
    )


def last_balances_before(target: DataFrame, affected: DataFrame, cutoff: dt.date, recent_days: int = SEED_RECENT_DAYS) -> DataFrame:
    """Each affected organization's balance on its last stored day before ``cutoff``.

    The day partitions of the ``recent_days`` before the cutoff are read
    first; an organization with any day there has its last day there.  Only
    when some affected organization has none are the older partitions read,
    and then only for those organizations.  Both reads filter the day column
    with literals, so they prune partitions.
    """
    start = cutoff - dt.timedelta(days=recent_days)
    recent = target.where((F.col(DAY) < F.lit(cutoff)) & (F.col(DAY) >= F.lit(start)))
    found = _last_balance(_of_organizations(recent, affected))
    missing = affected.join(found, affected[ORG].eqNullSafe(found[ORG]), "left_anti")
    if missing.isEmpty():
        return found
    older = target.where(F.col(DAY) < F.lit(start))
    return found.unionByName(_last_balance(_of_organizations(older, missing)))


def restated_balances(
    staged: DataFrame,
    target: DataFrame,
    cutoff: dt.date,
    recent_days: int = SEED_RECENT_DAYS,
    known: DataFrame | None = None,
) -> DataFrame:
    """Balance rows of every (organization, day) from ``cutoff`` onward, seeded from ``target``.

    Steps: sum the selected invoices per organization and day (partial
    aggregation first); take each affected organization's balance on its last
    stored day before the cutoff; run the window over seed plus new days; drop
    the seeds.  That last balance is taken from ``known`` rows when given, which
    hold it for every organization, and otherwise searched in ``target``
    (``last_balances_before``).
    """
    selected = staged.where(F.to_date("created_at") >= F.lit(cutoff))
    if "created_month" in staged.columns:
        # Stored raw invoices are partitioned by creation month: skip whole months before the cutoff.
        selected = selected.where(F.col("created_month") >= F.trunc(F.lit(cutoff), "month"))
    daily = _daily_sums(selected).withColumn("_seed", F.lit(False))
    affected = daily.select(ORG).distinct()
    if known is None:
        last = last_balances_before(target, affected, cutoff, recent_days)
    else:
        last = _last_balance(_of_organizations(known.where(F.col(DAY) < F.lit(cutoff)), affected))
    seeds = last.select(
        ORG, DAY, F.col("c").cast("decimal(38,2)"), F.lit(True).alias("_seed")
    )
    rows = daily.select(ORG, DAY, F.col("c").cast("decimal(38,2)"), "_seed").unionByName(seeds)
    return (
        running_balances(rows)
        .where(~F.col("_seed"))
        .select(
            surrogate_key(ORG, DAY).alias("surrogate_key"),
            ORG,
            DAY,
            F.col("c").cast("double").alias(CONTRIBUTION),
            BALANCE,
        )
    )


def refresh_daily_balances(staged: DataFrame, target: DataFrame, cutoff: dt.date | None) -> DataFrame:
    """The whole balance table after restating days from ``cutoff`` (all rows of ``target`` otherwise kept)."""
    from ledgerflow.operators.balances import daily_balances

    if cutoff is None:
        return daily_balances(staged)
    return merge_on_key(target.select(*BALANCE_COLUMNS), restated_balances(staged, target, cutoff))


def compare_balances(incremental: DataFrame, full: DataFrame) -> DataFrame:
    """Organization-days where two balance tables disagree, matched NULL-safely on (organization, day).

    The surrogate key encodes the organization and day with a placeholder for
    NULL parts, so one full outer equi-join on it matches NULL to NULL
    without a non-equi join condition.
    """

    def side(df: DataFrame, p: str) -> DataFrame:
        return df.select(
            F.col("surrogate_key").alias("_k"),
            F.col(ORG).alias(f"{p}_org"),
            F.col(DAY).alias(f"{p}_day"),
            F.col(CONTRIBUTION).alias(f"{p}_c"),
            F.col(BALANCE).alias(f"{p}_b"),
            F.lit(True).alias(f"{p}_present"),
        )

    j = side(incremental, "i").join(side(full, "f"), "_k", "full_outer")
    in_i, in_f = F.col("i_present").isNotNull(), F.col("f_present").isNotNull()
    differs = ~F.col("i_b").eqNullSafe(F.col("f_b")) | ~F.col("i_c").eqNullSafe(F.col("f_c"))
    return j.where(~(in_i & in_f) | differs).select(
        F.coalesce("i_org", "f_org").alias(ORG),
        F.coalesce("i_day", "f_day").alias(DAY),
        F.when(in_i & in_f, "both").when(in_i, "incremental_only").otherwise("full_only").alias("side"),
        F.col("i_b").alias("incremental_balance_usd"),
        F.col("f_b").alias("full_balance_usd"),
    )


# ------------------------------------------------------------ reference SQL
# DuckDB statements over views named after the raw tables.  The incremental
# statements use the nightly target (balances of the regular loads) and the
# run of 2024-07-04 00:00 UTC with a 48-hour lookback (cutoff no later than
# 2024-07-02).

UPSERT_RAW_INVOICES_SQL = """
select distinct * exclude (_newest)
from (
  select *, max(loaded_at) over (partition by invoice_id) as _newest
  from (select * from raw_invoices union all by name select * from invoice_arrivals) a
) t
where loaded_at is not distinct from _newest
"""

_APPENDED = "select * from raw_invoices union all by name select * from invoice_arrivals"

FULL_REFRESH_BALANCES_SQL = duck.over_invoices(DAILY_BALANCES_SQL, UPSERT_RAW_INVOICES_SQL)

LATE_ARRIVAL_WINDOW_SQL = f"""
with target as ({DAILY_BALANCES_SQL}),
cut as (select least(max(date_day), date '2024-07-02') as c from target)
select invoice_id, organization_id, status, amount_usd, created_at, (select c from cut) as cutoff_day
from ({duck.over_invoices(STAGED_INVOICES_SQL, _APPENDED)}) s
where cast(created_at as date) >= (select c from cut)
"""

MERGE_DAILY_BALANCES_SQL = f"""
with target as ({DAILY_BALANCES_SQL}),
updates as ({duck.over_invoices(DAILY_BALANCES_SQL, "select * from invoice_arrivals")})
select * from updates
union all
select * from target where surrogate_key not in (select surrogate_key from updates)
"""


def _refresh_sql(source: str) -> str:
    staged = duck.over_invoices(STAGED_INVOICES_SQL, source)
    return f"""
with target as ({DAILY_BALANCES_SQL}),
cut as (select least(max(date_day), date '2024-07-02') as c from target),
daily as (
  select organization_id, cast(created_at as date) as date_day,
         sum(cast({_CONTRIBUTION_SQL} as decimal(28,2))) as c
  from ({staged}) s
  where cast(created_at as date) >= (select c from cut)
  group by 1, 2
),
seeds as (
  select organization_id, max(date_day) as date_day,
         cast(arg_max(financial_balance_usd, date_day) as decimal(28,2)) as c
  from target t
  where date_day < (select c from cut)
    and exists (select 1 from daily d where d.organization_id is not distinct from t.organization_id)
  group by organization_id
),
run as (
  select organization_id, date_day, c, is_seed,
         sum(c) over (partition by organization_id order by date_day
                      rows between unbounded preceding and current row) as b
  from (select *, false as is_seed from daily union all select *, true from seeds) u
),
restated as (
  select md5(coalesce(cast(organization_id as varchar), '_dbt_utils_surrogate_key_null_') || '-' ||
             coalesce(strftime(date_day, '%Y-%m-%d'), '_dbt_utils_surrogate_key_null_')) as surrogate_key,
         organization_id, date_day, cast(c as double) as amount_usd_daily_contribution_financial_balance,
         cast(b as double) as financial_balance_usd
  from run where not is_seed
)
select * from restated
union all
select * from target where surrogate_key not in (select surrogate_key from restated)
"""


REFRESH_DAILY_BALANCES_SQL = _refresh_sql(_APPENDED)
INCREMENTAL_BUILD_SQL = _refresh_sql(UPSERT_RAW_INVOICES_SQL)

REFRESH_DRIFT_SQL = f"""
select coalesce(i.organization_id, f.organization_id) as organization_id,
       coalesce(i.date_day, f.date_day) as date_day,
       case when i.surrogate_key is not null and f.surrogate_key is not null then 'both'
            when i.surrogate_key is not null then 'incremental_only' else 'full_only' end as side,
       i.financial_balance_usd as incremental_balance_usd, f.financial_balance_usd as full_balance_usd
from ({INCREMENTAL_BUILD_SQL}) i
full outer join ({FULL_REFRESH_BALANCES_SQL}) f on i.surrogate_key = f.surrogate_key
where i.surrogate_key is null or f.surrogate_key is null
   or i.financial_balance_usd is distinct from f.financial_balance_usd
   or i.amount_usd_daily_contribution_financial_balance is distinct from f.amount_usd_daily_contribution_financial_balance
"""
