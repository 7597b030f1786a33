"""Balance-move alerts and reports over them and over the export ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators import duck
from ledgerflow.operators.balances import BALANCE_CHANGES_SQL, BALANCE_CONTRIBUTIONS_SQL, CHANGE_COLUMNS, DAY, ORG
from ledgerflow.session import checkpointed

PCT = "pct_change_financial_balance"
DEFAULT_THRESHOLD = 0.5


def balance_alerts(changes: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Organization-days whose rounded fractional change is strictly beyond ``threshold``.

    A first row or a move from 0 has a NULL change and never alerts.
    """
    return changes.where(F.abs(F.col(PCT)) > F.lit(threshold)).select(*CHANGE_COLUMNS)


def filter_date_range(df: DataFrame, start, end, column: str = DAY) -> DataFrame:
    """Rows whose day lies between ``start`` and ``end``, both inclusive."""
    start_col = start if hasattr(start, "_jc") else F.lit(start).cast("date")
    end_col = end if hasattr(end, "_jc") else F.lit(end).cast("date")
    return df.where(F.to_date(F.col(column)).between(start_col, end_col))


def alerts_for_period(alerts: DataFrame, start=None, end=None, *, as_of) -> DataFrame:
    """Alerts of a date range; each missing bound is yesterday relative to ``as_of`` (UTC)."""
    y = F.date_sub(F.to_date(F.lit(as_of).cast("timestamp")), 1)
    lo = y if start is None else F.lit(start).cast("date")
    hi = y if end is None else F.lit(end).cast("date")
    return filter_date_range(alerts, lo, hi)


def newest_first() -> list[Column]:
    """Order by day, newest first (an undated alert first), then organization."""
    return [F.col(DAY).desc_nulls_first(), F.col(ORG).asc_nulls_first()]


def alerts_newest_first(alerts: DataFrame) -> DataFrame:
    """All alerts in the order of ``newest_first``."""
    return alerts.orderBy(*newest_first())


def unsent_alerts(alerts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Alerts whose (organization, day) has no ledger row; an alert without organization is never sent before."""
    sent = ledger.select(ORG, DAY).distinct()
    return alerts.join(sent, [ORG, DAY], "left_anti")


def ledger_entries(alerts: DataFrame, run_id: str, exported_at) -> DataFrame:
    """Ledger rows recording ``alerts`` as sent by one export run (alerts without organization are not recorded)."""
    return alerts.where(F.col(ORG).isNotNull()).select(
        ORG,
        DAY,
        F.lit(run_id).alias("run_id"),
        F.lit(exported_at).cast("timestamp").alias("exported_at"),
    )


def export_run_id(as_of) -> str:
    """Name of the export run at ``as_of``: ``exp-YYYYMMDD``."""
    t = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    return f"exp-{t:%Y%m%d}"


def export_new_alerts(alerts: DataFrame, ledger_path: str, csv_path: str, as_of) -> DataFrame:
    """Export the alerts absent from the ledger at ``ledger_path`` and record them there.

    The new alerts are checkpointed first, so the ledger append cannot change
    them.  When nothing is new, no file is written and the ledger is left
    alone; otherwise the CSV (newest day first) is written before the ledger
    rows are appended, so a run that stops in between re-sends the same file
    on its rerun instead of losing it.
    """
    from ledgerflow.sources.storage import export_csv

    spark = alerts.sparkSession
    ledger = spark.read.parquet(ledger_path)
    new = checkpointed(unsent_alerts(alerts, ledger))
    if new.isEmpty():
        return new
    export_csv(new, csv_path, newest_first())
    ledger_entries(new, export_run_id(as_of), as_of).select(*ledger.columns).write.mode("append").parquet(ledger_path)
    return new


def alert_causes(alerts: DataFrame, contributions: DataFrame) -> DataFrame:
    """For every alert, the invoices of its day that moved the balance, and their shares of the move.

    ``contributions`` are those of ``balances.balance_contributions``.  A share is negative when the invoice
    worked against the move.  Repeated invoice rows repeat, since the balance counts them each time.
    """
    move = F.col("financial_balance_usd") - F.col("previous_financial_balance_usd")
    moved = alerts.select(F.col(ORG).alias("_org"), F.col(DAY).alias("_day"), PCT, move.alias("_move"))
    causes = contributions.where(F.col("contribution") != 0)
    same_day = F.col(ORG).eqNullSafe(F.col("_org")) & F.col(DAY).eqNullSafe(F.col("_day"))
    return causes.join(moved, same_day).select(
        ORG, DAY, PCT, "invoice_id", "status", F.col("contribution").alias("contribution_usd"),
        F.round(F.col("contribution") / F.round("_move", 2), 4).alias("share_of_move"),
    )


def alert_history_by_organization(alerts: DataFrame) -> DataFrame:
    """Per organization: number of alerts, ups and downs, first and last alert day, largest move."""
    return alerts.groupBy(ORG).agg(
        F.count(F.lit(1)).alias("nb_alerts"),
        F.count_if(F.col(PCT) > 0).alias("nb_increases"),
        F.count_if(F.col(PCT) < 0).alias("nb_decreases"),
        F.min(DAY).alias("first_alert_day"),
        F.max(DAY).alias("last_alert_day"),
        F.max(F.abs(PCT)).alias("max_abs_pct_change"),
    )


def daily_alert_counts(alerts: DataFrame) -> DataFrame:
    """Alerts per day, split into upward and downward moves."""
    return alerts.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("nb_alerts"),
        F.count_distinct(ORG).alias("nb_organizations"),
        F.count_if(F.col(PCT) > 0).alias("nb_increases"),
        F.count_if(F.col(PCT) < 0).alias("nb_decreases"),
    )


def _ledger_pairs(ledger: DataFrame) -> DataFrame:
    """Ledger rows with identical copies removed, summarized per (organization, day)."""
    return (
        ledger.select(ORG, DAY, "run_id", "exported_at")
        .dropDuplicates()
        .groupBy(ORG, DAY)
        .agg(
            F.count_distinct("run_id").alias("n_runs"),
            F.min("exported_at").alias("first_exported_at"),
            F.max("exported_at").alias("last_exported_at"),
        )
    )


def exported_alert_redeliveries(ledger: DataFrame) -> DataFrame:
    """Organization-days that two or more export runs sent."""
    return _ledger_pairs(ledger).where(F.col("n_runs") >= 2).select(
        ORG, DAY, "n_runs", "first_exported_at", "last_exported_at"
    )


def retracted_alerts(ledger: DataFrame, alerts: DataFrame, balances: DataFrame) -> DataFrame:
    """Alerts recorded as sent whose organization-day no longer alerts on current balances."""
    sent = _ledger_pairs(ledger)
    still = alerts.select(ORG, DAY)
    gone = sent.join(still, [sent[ORG].eqNullSafe(still[ORG]), sent[DAY].eqNullSafe(still[DAY])], "left_anti")
    bal = balances.select(ORG, DAY, F.col("financial_balance_usd").alias("current_financial_balance_usd"))
    return gone.join(bal, [ORG, DAY], "left").select(
        ORG,
        DAY,
        "first_exported_at",
        "last_exported_at",
        F.col("n_runs").alias("nb_sends"),
        "current_financial_balance_usd",
    )


# Reference SQL (DuckDB): alerts over the whole history.
BALANCE_ALERTS_SQL = f"""
select * from ({BALANCE_CHANGES_SQL}) c where abs(pct_change_financial_balance) > 0.5
"""

# Reference SQL (DuckDB): alerts from 2024-06-01 to yesterday of 2024-07-01 06:00.
ALERTS_IN_RANGE_SQL = f"""
select * from ({BALANCE_ALERTS_SQL}) a where date_day between date '2024-06-01' and date '2024-06-30'
"""

ALERTS_NEWEST_FIRST_SQL = f"""
select * from ({BALANCE_ALERTS_SQL}) a order by date_day desc nulls first, organization_id
"""

ALERT_HISTORY_BY_ORGANIZATION_SQL = f"""
select organization_id, count(*) as nb_alerts,
       count(*) filter (where pct_change_financial_balance > 0) as nb_increases,
       count(*) filter (where pct_change_financial_balance < 0) as nb_decreases,
       min(date_day) as first_alert_day, max(date_day) as last_alert_day,
       max(abs(pct_change_financial_balance)) as max_abs_pct_change
from ({BALANCE_ALERTS_SQL}) a group by organization_id
"""

DAILY_ALERT_COUNTS_SQL = f"""
select date_day, count(*) as nb_alerts, count(distinct organization_id) as nb_organizations,
       count(*) filter (where pct_change_financial_balance > 0) as nb_increases,
       count(*) filter (where pct_change_financial_balance < 0) as nb_decreases
from ({BALANCE_ALERTS_SQL}) a group by date_day
"""

EXPORTED_ALERT_REDELIVERIES_SQL = """
select organization_id, date_day, count(distinct run_id) as n_runs,
       min(exported_at) as first_exported_at, max(exported_at) as last_exported_at
from (select distinct organization_id, date_day, run_id, exported_at from alert_ledger) l
group by organization_id, date_day
having count(distinct run_id) >= 2
"""

RETRACTED_ALERTS_SQL = f"""
with sent as (
  select organization_id, date_day, min(exported_at) as first_exported_at, max(exported_at) as last_exported_at,
         count(distinct run_id) as nb_sends
  from (select distinct organization_id, date_day, run_id, exported_at from alert_ledger) l
  group by organization_id, date_day
),
alerts as ({BALANCE_ALERTS_SQL})
select s.organization_id, s.date_day, s.first_exported_at, s.last_exported_at, s.nb_sends,
       b.financial_balance_usd as current_financial_balance_usd
from sent s
left join (select organization_id, date_day, financial_balance_usd from ({BALANCE_CHANGES_SQL}) x) b
  on b.organization_id = s.organization_id and b.date_day = s.date_day
where not exists (select 1 from alerts a where a.organization_id is not distinct from s.organization_id
                                          and a.date_day is not distinct from s.date_day)
"""

# Reference SQL (DuckDB): the exported alerts of 2024-06-01 to 2024-06-30.
EXPORT_ALERTS_CSV_SQL = ALERTS_IN_RANGE_SQL

# Reference SQL (DuckDB): alerts of the range that no ledger row names.
EXPORT_NEW_ALERTS_SQL = f"""
select * from ({ALERTS_IN_RANGE_SQL}) a
where not exists (select 1 from alert_ledger l
                  where l.organization_id = a.organization_id and l.date_day = a.date_day)
"""

# Reference SQL (DuckDB): invoices behind each alert.
ALERT_CAUSES_SQL = f"""
select a.organization_id, a.date_day, a.pct_change_financial_balance, c.invoice_id, c.status, c.contribution as contribution_usd,
       {duck.round_exact("c.contribution / round(a.financial_balance_usd - a.previous_financial_balance_usd, 2)", 4)} as share_of_move
from ({BALANCE_ALERTS_SQL}) a join ({BALANCE_CONTRIBUTIONS_SQL}) c
  on a.organization_id is not distinct from c.organization_id and a.date_day is not distinct from c.date_day
where c.contribution <> 0
"""
