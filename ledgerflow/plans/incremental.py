"""Incremental runs over a warehouse folder, safe to stop and re-run.

A refresh of the stored daily fact:

1. finds the cutoff day (one scalar);
2. records the run (``as_of``, cutoff, ``pending``) as a new version of a small
   state table before writing anything, so a stop during this write leaves the last record in force;
3. restates every day from the cutoff onward, starting from the balances in the
   snapshot (``ledgerflow.plans.snapshot``), and replaces only those day partitions;
4. stores the next snapshot;
5. marks the run ``committed``.

When a run stops between 2 and 5, the next run, be it the same night's or a
later one, finds the pending state and uses the earlier of the recorded cutoff
and the fresh one, so partially rewritten days cannot move the cutoff forward
and unfinished days are finished.  Restated
days are recomputed from the source and from days before the cutoff, which
the run never writes, so a re-run writes exactly what one uninterrupted run
would have.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ledgerflow.operators import balances as bal
from ledgerflow.operators import incremental as inc
from ledgerflow.functions.parsing import parse_timestamp
from ledgerflow.operators.staging import stage_invoices
from ledgerflow.plans.build import ALERTS, BALANCES, build_downstream, stage_sources, table_path
from ledgerflow.plans.snapshot import (
    balance_snapshot,
    forget_snapshot,
    seeds_and_later_days,
    store_snapshot,
    stored_snapshot,
)
from ledgerflow.sources.storage import (
    finish_changes,
    read_stored,
    read_version,
    replace_partitions,
    table_exists,
    write_by_day,
    write_version,
)
from ledgerflow.sources.tables import RAW_INVOICE_COLUMNS, raw_invoice_schema
from ledgerflow.session import checkpointed

STATE = "_refresh_state"
STATE_SCHEMA = "as_of timestamp, cutoff_day date, status string"
MERGED_INVOICES = "raw_invoices"
CREATED_MONTH = "created_month"
CONTRIBUTIONS = "_daily_contributions"


def finish_stopped_writes(spark: SparkSession, root: str) -> None:
    """Finish partition changes that a stopped job left half done in any table under ``root``."""
    for name, column in ((MERGED_INVOICES, CREATED_MONTH), (CONTRIBUTIONS, bal.DAY), (BALANCES, bal.DAY), (ALERTS, bal.DAY)):
        finish_changes(spark, table_path(root, name), column)


def balance_schema(spark: SparkSession):
    """Schema of the daily fact, taken from its definition over an empty input."""
    empty = spark.createDataFrame([], raw_invoice_schema())
    return bal.daily_balances(stage_invoices(empty)).schema


def stored_balances(spark: SparkSession, root: str) -> DataFrame | None:
    path = table_path(root, BALANCES)
    if not table_exists(spark, path):
        return None
    return read_stored(spark, path, balance_schema(spark)).where(F.col("surrogate_key").isNotNull())


def _as_timestamp(as_of) -> dt.datetime:
    return as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))


def read_state(spark: SparkSession, root: str):
    """The last recorded refresh run, or ``None``."""
    state = read_version(spark, table_path(root, STATE), STATE_SCHEMA)
    return None if state is None else state.first()


def write_state(spark: SparkSession, root: str, as_of, cutoff, status: str) -> None:
    row = [(_as_timestamp(as_of), cutoff, status)]
    write_version(spark.createDataFrame(row, STATE_SCHEMA).coalesce(1), table_path(root, STATE))


def plan_cutoff(spark: SparkSession, root: str, fresh: dt.date | None) -> dt.date | None:
    """Cutoff of this run: ``fresh``, but no later than that of a run that never committed, whatever its run time was."""
    state = read_state(spark, root)
    if state is not None and state["status"] == "pending":
        recorded = state["cutoff_day"]
        if fresh is None or recorded is None:
            return None
        return min(recorded, fresh)
    return fresh


def restate_days(staged: DataFrame, target: DataFrame, cutoff: dt.date, known: DataFrame | None = None) -> DataFrame:
    """Rows to write for the touched day partitions (restated rows plus untouched rows of those days)."""
    restated = checkpointed(inc.restated_balances(staged, target, cutoff, known=known))
    return inc.touched_partition_rows(target, restated)


def refresh_balances(
    staged: DataFrame, root: str, as_of, lookback_hours: int = inc.DEFAULT_LOOKBACK_HOURS
) -> DataFrame:
    """Refresh the stored daily fact under ``root`` from ``staged`` invoices; returns the table read back.

    Builds the table in full when it is missing or empty.  Otherwise no stored day
    before the cutoff of the last run's snapshot is read.  Without a usable snapshot, the starting
    balances are searched in the older days, and the snapshot is built from the whole table.
    """
    spark = staged.sparkSession
    path = table_path(root, BALANCES)
    finish_stopped_writes(spark, root)
    target, snapshot = stored_balances(spark, root), stored_snapshot(spark, root)
    if target is None or snapshot is None:
        fresh = inc.cutoff_day(target, as_of, lookback_hours)
    else:
        fresh = inc.cutoff_day(snapshot, as_of, lookback_hours, "latest_day")
    cutoff = plan_cutoff(spark, root, fresh)
    write_state(spark, root, as_of, cutoff, "pending")
    taken = snapshot.first()["cutoff_day"] if snapshot is not None else None
    if cutoff is None:
        forget_snapshot(spark, root)
        write_by_day(bal.daily_balances(staged), path, within=bal.ORG, derived=bal.derived_key())
        known = stored_balances(spark, root)
    elif taken is not None and taken <= cutoff:
        known = seeds_and_later_days(snapshot, target, taken)
        replace_partitions(restate_days(staged, target, cutoff, known), path, bal.DAY, bal.ORG)
        known = seeds_and_later_days(snapshot, stored_balances(spark, root), taken)
    else:
        forget_snapshot(spark, root)
        replace_partitions(restate_days(staged, target, cutoff), path, bal.DAY, bal.ORG)
        known = stored_balances(spark, root)
    seed_before = cutoff or inc.cutoff_day(known, as_of, lookback_hours)
    if seed_before is not None:
        store_snapshot(balance_snapshot(known, seed_before), root)
    write_state(spark, root, as_of, cutoff, "committed")
    return stored_balances(spark, root)


def with_created_month(raw: DataFrame) -> DataFrame:
    """Add ``created_month``: first day of the UTC month of the parsed ``created_at`` (NULL when unparsed)."""
    return raw.withColumn(CREATED_MONTH, F.trunc(F.to_date(parse_timestamp("created_at")), "month"))


def stored_raw_invoices(spark: SparkSession, root: str) -> DataFrame | None:
    """The merged raw invoice table under ``root`` with its ``created_month`` partition column, or ``None``."""
    path = table_path(root, MERGED_INVOICES)
    if not table_exists(spark, path):
        return None
    schema = StructType(raw_invoice_schema().fields + [StructField(CREATED_MONTH, DateType())])
    table = spark.read.schema(schema).option("basePath", path).parquet(path)
    return table.where(F.coalesce(*(F.col(c).cast("string") for c in RAW_INVOICE_COLUMNS)).isNotNull())


def merge_raw_invoices(deliveries: DataFrame, root: str) -> DataFrame:
    """Merge delivered rows into the raw invoice table stored under ``root``; returns the merged table read back.

    ``deliveries`` are the rows loaded since the last merge, or all rows on the
    first one, which creates the table.  It is partitioned by creation month.
    Later merges rewrite only the touched months: those of the delivered rows and
    those holding an earlier version of a delivered invoice id (found by a semi
    join that reads only the id and month columns).  Every version of a delivered
    id is therefore inside the rewritten months, and rows of other ids in those
    months are carried over unchanged.  Months are few and large, so each task writes its share of
    every month and the merged rows are not shuffled again.
    """
    spark = deliveries.sparkSession
    path = table_path(root, MERGED_INVOICES)
    finish_changes(spark, path, CREATED_MONTH)
    arriving = deliveries.select(*RAW_INVOICE_COLUMNS)
    stored = stored_raw_invoices(spark, root)
    if stored is None:
        nothing = spark.createDataFrame([], arriving.schema)
        merged = with_created_month(inc.upsert_raw_invoices(arriving, nothing))
        merged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(CREATED_MONTH).parquet(path)
    else:
        earlier = earlier_versions(stored, arriving).select(CREATED_MONTH)
        months = inc.distinct_values(with_created_month(arriving).select(CREATED_MONTH).unionByName(earlier), CREATED_MONTH)
        kept = stored.where(inc.is_one_of(CREATED_MONTH, months)).select(*RAW_INVOICE_COLUMNS)
        merged = checkpointed(with_created_month(inc.upsert_raw_invoices(kept, arriving)))
        replace_partitions(mark_emptied(merged, CREATED_MONTH, months), path, CREATED_MONTH, arrange=False)
    return stored_raw_invoices(spark, root)


def earlier_versions(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    """Stored rows whose invoice id (NULL included) arrives again."""
    ids = arriving.select(F.col("invoice_id").alias("_id")).distinct()
    return stored.join(ids, F.col("invoice_id").eqNullSafe(F.col("_id")), "left_semi")


def mark_emptied(rows: DataFrame, column: str, values: list) -> DataFrame:
    """Add a row of NULLs for each partition value in ``values`` that no row holds any more.

    A dynamic partition overwrite replaces only partitions that receive rows.
    The mark makes it replace an emptied one too; readers of the table skip it.
    """
    emptied = set(values) - set(inc.distinct_values(rows, column))
    if not emptied:
        return rows
    marks = rows.sparkSession.createDataFrame([(v,) for v in emptied], StructType([StructField(column, DateType())]))
    return rows.unionByName(marks, allowMissingColumns=True)


def incremental_build(
    deliveries: DataFrame,
    raw_organizations: DataFrame,
    root: str,
    as_of,
    lookback_hours: int = inc.DEFAULT_LOOKBACK_HOURS,
) -> dict[str, DataFrame]:
    """Merge the raw invoice rows loaded since the last run, refresh balances from the cutoff on, rebuild the rest."""
    merged = merge_raw_invoices(deliveries, root)
    invoices, orgs = stage_sources(merged.select(*RAW_INVOICE_COLUMNS), raw_organizations)
    balances = refresh_balances(stage_invoices(merged, keep=(CREATED_MONTH,)), root, as_of, lookback_hours)
    models = {BALANCES: balances}
    models.update(build_downstream(invoices, orgs, balances, root, as_of))
    return models


def seed_balances(staged: DataFrame, root: str) -> DataFrame:
    """Store a first full daily fact under ``root`` (the state before any incremental run)."""
    forget_snapshot(staged.sparkSession, root)
    write_by_day(bal.daily_balances(staged), table_path(root, BALANCES), within=bal.ORG, derived=bal.derived_key())
    return stored_balances(staged.sparkSession, root)


def committed(spark: SparkSession, root: str) -> bool:
    """Whether the last recorded refresh finished."""
    state = read_state(spark, root)
    return state is None or state["status"] == "committed"

