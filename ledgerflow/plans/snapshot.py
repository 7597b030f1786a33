"""Each organization's last stored balance, kept in a small table of its own.

An incremental refresh restarts every running sum from the last balance before its
cutoff.  For an organization that has been quiet for long, that balance lies in an old day
partition.  The snapshot holds it, so a refresh reads no day before the last
run's cutoff.  Every refresh stores a new version of the snapshot; whoever rewrites
older days calls ``forget_snapshot`` first, and the next refresh builds it anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.balances import BALANCE, DAILY_BALANCES_SQL, DAY, ORG
from ledgerflow.operators.incremental import INCREMENTAL_BUILD_SQL
from ledgerflow.sources.storage import read_version, write_version

SNAPSHOT = "latest_balances"
SNAPSHOT_COLUMNS = (ORG, "latest_day", "latest_balance_usd", "seed_day", "seed_balance_usd")
SNAPSHOT_SCHEMA = f"{ORG} long, latest_day date, latest_balance_usd double, seed_day date, seed_balance_usd double, cutoff_day date"


def balance_snapshot(balances: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per organization: its balance on its latest day, and on its latest day before ``cutoff``.

    Undated rows are skipped.  Both seed columns are NULL for an organization without a day before the cutoff.
    """
    before = F.when(F.col(DAY) < F.lit(cutoff), F.col(DAY))
    return balances.where(F.col(DAY).isNotNull()).groupBy(ORG).agg(
        F.max(DAY).alias("latest_day"),
        F.max_by(BALANCE, DAY).alias("latest_balance_usd"),
        F.max(before).alias("seed_day"),
        F.max_by(F.col(BALANCE), before).alias("seed_balance_usd"),
    ).withColumn("cutoff_day", F.lit(cutoff))


def seeds_and_later_days(snapshot: DataFrame, balances: DataFrame, cutoff: dt.date) -> DataFrame:
    """``(organization, day, balance)``: the seeds of a snapshot taken with ``cutoff``, and the stored days since then."""
    seeds = snapshot.where(F.col("seed_day").isNotNull()).select(
        ORG, F.col("seed_day").alias(DAY), F.col("seed_balance_usd").alias(BALANCE))
    return seeds.unionByName(balances.where(F.col(DAY) >= F.lit(cutoff)).select(ORG, DAY, BALANCE))


def stored_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest snapshot under ``root``; ``None`` when there is none, or it was forgotten."""
    snapshot = read_version(spark, f"{root.rstrip('/')}/{SNAPSHOT}", SNAPSHOT_SCHEMA)
    return None if snapshot is None or snapshot.isEmpty() else snapshot


def store_snapshot(snapshot: DataFrame, root: str) -> None:
    write_version(snapshot, f"{root.rstrip('/')}/{SNAPSHOT}")


def forget_snapshot(spark: SparkSession, root: str) -> None:
    """Call this before days are rewritten that the snapshot covers."""
    if stored_snapshot(spark, root) is not None:
        store_snapshot(spark.createDataFrame([], SNAPSHOT_SCHEMA), root)


# Reference SQL (DuckDB): the snapshot after the incremental build of 2024-07-04.
LATEST_BALANCE_SNAPSHOT_SQL = f"""
with cut as (select least(max(date_day), date '2024-07-02') as c from ({DAILY_BALANCES_SQL}) target)
select organization_id, max(date_day) as latest_day, arg_max_null(financial_balance_usd, date_day) as latest_balance_usd,
       max(date_day) filter (where date_day < c) as seed_day,
       arg_max_null(financial_balance_usd, date_day) filter (where date_day < c) as seed_balance_usd
from ({INCREMENTAL_BUILD_SQL}) b, cut where date_day is not null
group by organization_id
"""
