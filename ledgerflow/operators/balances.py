"""Daily balances: signed contributions, the running balance and views of it.

The balance series is sparse: an organization has a row only on days with at
least one invoice.  Contributions are summed per (organization, UTC day) with
map-side partial aggregation before the shuffle, so a very large organization
is reduced to one row per day before its window is computed; every window is
partitioned by organization and sees at most one row per calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import balance_contribution, surrogate_key
from ledgerflow.functions.money import MONEY_DECIMAL, as_money
from ledgerflow.operators import duck
from ledgerflow.operators.staging import STAGED_INVOICES_SQL

ORG = "organization_id"
DAY = "date_day"
CONTRIBUTION = "amount_usd_daily_contribution_financial_balance"
BALANCE = "financial_balance_usd"
BALANCE_COLUMNS = ("surrogate_key", ORG, DAY, CONTRIBUTION, BALANCE)
CHANGE_COLUMNS = (ORG, DAY, BALANCE, "previous_financial_balance_usd", "pct_change_financial_balance")


def day_order() -> Window:
    """Each organization's rows in day order, an undated row last."""
    return Window.partitionBy(ORG).orderBy(F.col(DAY).asc_nulls_last())


def derived_key() -> dict[str, Column]:
    """The surrogate key of the daily fact, which follows from the organization and the day."""
    return {"surrogate_key": surrogate_key(ORG, DAY)}


def balance_contributions(staged: DataFrame) -> DataFrame:
    """Each staged invoice's signed USD effect on its organization's balance and its UTC day."""
    return staged.select(
        "invoice_id",
        ORG,
        "status",
        "amount_usd",
        F.to_date("created_at").alias(DAY),
        balance_contribution("status", "amount_usd").alias("contribution"),
    )


def _daily_sums(staged: DataFrame) -> DataFrame:
    """(organization, day, exact decimal contribution) with partial aggregation."""
    return (
        staged.select(
            ORG,
            F.to_date("created_at").alias(DAY),
            as_money(balance_contribution("status", "amount_usd")).alias("c"),
        )
        .groupBy(ORG, DAY)
        .agg(F.sum("c").alias("c"))
    )


def daily_contributions(staged: DataFrame) -> DataFrame:
    """Signed contributions summed per organization and UTC day, with a surrogate key."""
    return _daily_sums(staged).select(
        surrogate_key(ORG, DAY).alias("surrogate_key"),
        ORG,
        DAY,
        F.col("c").cast("double").alias(CONTRIBUTION),
    )


def running_balances(daily: DataFrame, contribution: Column | str = "c") -> DataFrame:
    """Add the running balance over ``daily`` rows of (organization, day, decimal contribution)."""
    c = F.col(contribution) if isinstance(contribution, str) else contribution
    running = day_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn(BALANCE, F.sum(c.cast("decimal(38,2)")).over(running).cast("double"))


def daily_balances(staged: DataFrame) -> DataFrame:
    """Running balance of every organization on every day it has invoices.

    The balance covers the organization's contributions on this and every
    earlier day; NULL contributions are skipped, and the balance is NULL only
    while no earlier-or-same day has a non-NULL contribution.
    """
    return running_balances(_daily_sums(staged)).select(
        surrogate_key(ORG, DAY).alias("surrogate_key"),
        ORG,
        DAY,
        F.col("c").cast("double").alias(CONTRIBUTION),
        BALANCE,
    )


def fractional_change(balance: str = BALANCE, previous: str = "previous_financial_balance_usd") -> Column:
    """The change relative to the previous balance, rounded to 4 places; NULL for a first row or a move from 0."""
    return F.round(F.when(F.col(previous) != 0, (F.col(balance) - F.col(previous)) / F.col(previous)), 4)


def balance_changes(balances: DataFrame) -> DataFrame:
    """Previous active day's balance and the fractional change, which keeps the sign of the previous balance as denominator."""
    previous = F.lag(BALANCE).over(day_order())
    return balances.select(ORG, DAY, BALANCE, previous.alias("previous_financial_balance_usd")).withColumn(
        "pct_change_financial_balance", fractional_change()
    )


def current_balance(balances: DataFrame) -> DataFrame:
    """Each organization's balance on its latest active day (an undated row counts as latest).

    Only each task's latest row of an organization is shuffled; no series is sorted.
    """
    place = F.coalesce(F.unix_date(DAY), F.lit(2**31 - 1))
    return balances.groupBy(ORG).agg(
        F.max_by(DAY, place).alias("last_active_day"),
        F.max_by(BALANCE, place).alias("current_financial_balance_usd"),
    )


def balance_as_of_date(balances: DataFrame, as_of_date) -> DataFrame:
    """Each organization's balance on its latest active day on or before ``as_of_date``."""
    latest_first = Window.partitionBy(ORG).orderBy(F.col(DAY).desc())
    return (
        balances.where(F.col(ORG).isNotNull() & (F.col(DAY) <= F.lit(as_of_date).cast("date")))
        .select(ORG, DAY, BALANCE, F.row_number().over(latest_first).alias("_rn"))
        .where(F.col("_rn") == 1)
        .select(ORG, F.col(DAY).alias("balance_day"), BALANCE)
    )


def total_balance_by_day(balances: DataFrame) -> DataFrame:
    """Company-wide balance for every calendar day, carrying balances across quiet days.

    Instead of expanding organizations by days, each balance row is turned
    into its change to the company totals (new balance minus the
    organization's previous one; one more organization when its first
    non-NULL balance appears).  Changes are summed per day with partial
    aggregation, accumulated in day order, and each day's totals are carried
    to the days up to the next day with a change.  The last two steps run
    over one row per active day, a size bounded by the date range.
    """
    rows = balances.where(F.col(ORG).isNotNull() & F.col(DAY).isNotNull())
    b = as_money(BALANCE)
    prev = F.lag(b).over(Window.partitionBy(ORG).orderBy(DAY))
    deltas = rows.select(
        DAY,
        (F.coalesce(b, F.lit(0).cast(MONEY_DECIMAL)) - F.coalesce(prev, F.lit(0).cast(MONEY_DECIMAL))).alias("d_total"),
        (b.isNotNull().cast("int") - prev.isNotNull().cast("int")).alias("d_count"),
        (F.coalesce(b > 0, F.lit(False)).cast("int") - F.coalesce(prev > 0, F.lit(False)).cast("int")).alias("d_positive"),
    )
    per_day = deltas.groupBy(DAY).agg(
        F.sum("d_total").alias("d_total"),
        F.sum("d_count").alias("d_count"),
        F.sum("d_positive").alias("d_positive"),
    )
    in_order = Window.orderBy(DAY)
    running = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_day.select(
        DAY,
        F.lead(DAY).over(in_order).alias("_next"),
        F.sum("d_total").over(running).alias("total"),
        F.sum("d_count").over(running).alias("n"),
        F.sum("d_positive").over(running).alias("n_pos"),
    )
    last_day = F.coalesce(F.date_sub("_next", 1), F.col(DAY))
    return totals.select(
        F.explode(F.sequence(F.col(DAY), last_day)).alias(DAY),
        F.col("total").cast("double").alias("total_balance_usd"),
        F.col("n").cast("bigint").alias("nb_organizations"),
        F.col("n_pos").cast("bigint").alias("nb_positive"),
    )


def top_balances(current: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` organizations with the highest current balance, ranked from 1.

    ``orderBy`` + ``limit`` plans as a per-partition top-k followed by one
    merge of at most ``k`` rows per partition, so no full sort is needed.
    """
    order = [F.col("current_financial_balance_usd").desc(), F.col(ORG).asc()]
    top = (
        current.where(F.col(ORG).isNotNull() & F.col("current_financial_balance_usd").isNotNull())
        .orderBy(*order)
        .limit(k)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank_position"),
        ORG,
        "current_financial_balance_usd",
        "last_active_day",
    )


_CONTRIBUTION_SQL = """
case when status in ('pending', 'awaiting_payment', 'open') then amount_usd
     when status in ('credited', 'refunded') then -amount_usd
     else 0.0 end
"""

# Reference SQL (DuckDB): signed contributions of every staged invoice.
BALANCE_CONTRIBUTIONS_SQL = f"""
select invoice_id, organization_id, status, amount_usd, cast(created_at as date) as date_day,
       {_CONTRIBUTION_SQL} as contribution
from ({STAGED_INVOICES_SQL}) stg
"""

_DAILY_SQL = f"""
select organization_id, date_day, sum(cast(contribution as decimal(28,2))) as c
from ({BALANCE_CONTRIBUTIONS_SQL}) contributions
group by organization_id, date_day
"""

_KEY_SQL = """
md5(coalesce(cast(organization_id as varchar), '_dbt_utils_surrogate_key_null_') || '-' ||
    coalesce(strftime(date_day, '%Y-%m-%d'), '_dbt_utils_surrogate_key_null_'))
"""

# Reference SQL (DuckDB): contributions per organization and day.
DAILY_CONTRIBUTIONS_SQL = f"""
select {_KEY_SQL} as surrogate_key, organization_id, date_day,
       cast(c as double) as amount_usd_daily_contribution_financial_balance
from ({_DAILY_SQL}) daily
"""

# Reference SQL (DuckDB): the daily balance fact.
DAILY_BALANCES_SQL = f"""
select {_KEY_SQL} as surrogate_key, organization_id, date_day,
       cast(c as double) as amount_usd_daily_contribution_financial_balance,
       cast(sum(c) over (partition by organization_id order by date_day asc nulls last
                         rows between unbounded preceding and current row) as double) as financial_balance_usd
from ({_DAILY_SQL}) daily
"""

# Reference SQL (DuckDB): previous balance and rounded change.
BALANCE_CHANGES_SQL = f"""
select organization_id, date_day, financial_balance_usd, previous_financial_balance_usd,
       {duck.round_exact("(financial_balance_usd - previous_financial_balance_usd) / nullif(previous_financial_balance_usd, 0)", 4)}
         as pct_change_financial_balance
from (
  select organization_id, date_day, financial_balance_usd,
         lag(financial_balance_usd) over (partition by organization_id order by date_day asc nulls last)
           as previous_financial_balance_usd
  from ({DAILY_BALANCES_SQL}) b
) t
"""

# Reference SQL (DuckDB): balance on each organization's latest active day.
CURRENT_BALANCE_SQL = f"""
select organization_id, date_day as last_active_day, financial_balance_usd as current_financial_balance_usd
from (
  select *, row_number() over (partition by organization_id order by date_day desc nulls first) as rn
  from ({DAILY_BALANCES_SQL}) b
) t
where rn = 1
"""

# Reference SQL (DuckDB): balance as of 2024-04-30.
BALANCE_AS_OF_DATE_SQL = f"""
select organization_id, date_day as balance_day, financial_balance_usd
from (
  select *, row_number() over (partition by organization_id order by date_day desc) as rn
  from ({DAILY_BALANCES_SQL}) b
  where organization_id is not null and date_day <= date '2024-04-30'
) t
where rn = 1
"""

# Reference SQL (DuckDB): company balance per calendar day, by brute force over
# every (day, organization) pair.
TOTAL_BALANCE_BY_DAY_SQL = f"""
with b as (
  select organization_id, date_day, financial_balance_usd
  from ({DAILY_BALANCES_SQL}) x
  where organization_id is not null and date_day is not null
),
days as (
  select cast(unnest(generate_series(min(date_day), max(date_day), interval 1 day)) as date) as date_day from b
),
balance_asof as (
  select d.date_day, o.organization_id,
         (select financial_balance_usd from b where b.organization_id = o.organization_id and b.date_day <= d.date_day
          order by b.date_day desc limit 1) as bal
  from days d, (select distinct organization_id from b) o
)
select date_day,
       cast(coalesce(sum(cast(bal as decimal(28,2))), 0) as double) as total_balance_usd,
       count(bal) as nb_organizations,
       count(*) filter (where bal > 0) as nb_positive
from balance_asof group by date_day
"""

# Reference SQL (DuckDB): the 100 highest current balances.
TOP_BALANCES_SQL = f"""
select cast(row_number() over (order by current_financial_balance_usd desc, organization_id) as integer) as rank_position,
       organization_id, current_financial_balance_usd, last_active_day
from ({CURRENT_BALANCE_SQL}) c
where organization_id is not null and current_financial_balance_usd is not null
order by current_financial_balance_usd desc, organization_id
limit 100
"""
