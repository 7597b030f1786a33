"""Keeping the daily balance fact and the alerts current as invoice rows stream in.

State under ``root``:

- ``raw_invoices``: the merged invoice table (newest delivery of each id),
  partitioned by creation month;
- ``_daily_contributions``: per (organization, day) the exact sum of signed
  contributions, the number of non-NULL contributions and of invoices, and
  the last batch applied to the row; partitioned by day;
- ``_deltas``: each batch's signed changes, stored under its batch id;
- ``daily_balances`` and ``balance_alerts``, both partitioned by day.

Each micro-batch, in ``foreachBatch``:

1. reads the current versions of the batch's invoice ids (a semi join that
   touches only the id and month columns), computes the new versions with
   the same merge rule as ``upsert_raw_invoices``, and stores the signed
   difference per (organization, day) under the batch id;
2. merges the batch into the invoice table, rewriting touched months only;
3. adds the deltas to the touched days of the contribution table, skipping
   rows that already carry this batch id, so a replayed batch is not added
   twice; rows whose invoice count drops to 0 stay as markers, so a day
   partition never has to be emptied;
4. recomputes the balance series of the affected organizations from their
   contribution rows (one row per active day, never the raw invoices), and
   their alerts from these;
5. rewrites only the days of both tables where a row changed, however old; a day
   left without rows is replaced by a mark that readers skip.

Every table is changed so that a stop at any moment loses nothing, and the next
batch first finishes what a stopped one left half done.  A batch never reads the invoice
history but for the ids and months of its own invoices.  It does read the
contribution rows, so its cost still grows slowly with the number of active organization-days.  Because
the merge rule and the deltas do not depend on how rows were grouped into
batches, the final tables equal a full refresh over the base table and every
delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, LongType, StructField, StructType

from ledgerflow.functions import balance_contribution, surrogate_key
from ledgerflow.functions.money import MONEY_DECIMAL, as_money
from ledgerflow.operators import alerts as al
from ledgerflow.operators import balances as bal
from ledgerflow.operators import duck
from ledgerflow.operators import incremental as inc
from ledgerflow.operators.staging import stage_invoices
from ledgerflow.plans.build import ALERTS, BALANCES, table_path
from ledgerflow.plans.incremental import (
    CONTRIBUTIONS,
    balance_schema,
    earlier_versions,
    finish_stopped_writes,
    mark_emptied,
    merge_raw_invoices,
    stored_balances,
    stored_raw_invoices,
)
from ledgerflow.plans.snapshot import forget_snapshot
from ledgerflow.sources.storage import committed_output, read_stored, replace_partitions, table_exists, write_by_day
from ledgerflow.sources.tables import RAW_INVOICE_COLUMNS
from ledgerflow.streaming.arrivals import batch_folder, run_available
from ledgerflow.session import checkpointed

DELTAS = "_deltas"
ORG, DAY = bal.ORG, bal.DAY
SUM_DECIMAL = "decimal(38,2)"

def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind) for name, kind in fields])


CONTRIBUTION_SCHEMA = _schema(
    (ORG, LongType()), (DAY, DateType()), ("c_sum", DecimalType(38, 2)),
    ("n_nonnull", LongType()), ("n_rows", LongType()), ("last_batch", LongType()),
)
DELTA_SCHEMA = _schema(
    (ORG, LongType()), (DAY, DateType()), ("d_sum", DecimalType(38, 2)), ("d_nonnull", LongType()), ("d_rows", LongType()),
)


# ------------------------------------------------------------------ storage


def alerts_schema(spark: SparkSession) -> StructType:
    return al.balance_alerts(bal.balance_changes(spark.createDataFrame([], balance_schema(spark)))).schema


def latest_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The stored alerts."""
    path, schema = table_path(root, ALERTS), alerts_schema(spark)
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_stored(spark, path, schema).where(F.col(bal.BALANCE).isNotNull())


def stored_contributions(spark: SparkSession, root: str) -> DataFrame:
    return read_stored(spark, table_path(root, CONTRIBUTIONS), CONTRIBUTION_SCHEMA)


def current_balances(spark: SparkSession, root: str) -> DataFrame:
    return stored_balances(spark, root)


# ---------------------------------------------------------- contributions


def _signed_parts(raw: DataFrame, sign: int) -> DataFrame:
    staged = stage_invoices(raw)
    c = as_money(balance_contribution("status", "amount_usd"))
    return staged.select(
        ORG,
        F.to_date("created_at").alias(DAY),
        (F.coalesce(c, F.lit(0).cast(MONEY_DECIMAL)) * F.lit(sign)).alias("s"),
        (c.isNotNull().cast("bigint") * F.lit(sign)).alias("nn"),
        F.lit(sign).cast("bigint").alias("r"),
    )


def day_sums(parts: DataFrame) -> DataFrame:
    """Per (organization, day): summed contribution, non-NULL count and invoice count (partial aggregation)."""
    return parts.groupBy(ORG, DAY).agg(
        F.sum("s").cast(SUM_DECIMAL).alias("d_sum"),
        F.sum("nn").cast("bigint").alias("d_nonnull"),
        F.sum("r").cast("bigint").alias("d_rows"),
    )


def balances_from_contributions(contributions: DataFrame) -> DataFrame:
    """The daily balance rows of the given contribution rows (markers with no invoice dropped)."""
    live = contributions.where(F.col("n_rows") > 0)
    daily = live.select(
        ORG, DAY, F.when(F.col("n_nonnull") > 0, F.col("c_sum")).alias("c")
    )
    return bal.running_balances(daily).select(
        surrogate_key(ORG, DAY).alias("surrogate_key"),
        ORG,
        DAY,
        F.col("c").cast("double").alias(bal.CONTRIBUTION),
        bal.BALANCE,
    )


# ------------------------------------------------------------- initialize


def initialize(base_raw: DataFrame, root: str) -> None:
    """Build the merged invoices, contributions, balances and alerts of the base table if absent.

    Each step runs only when its table is missing, so a stopped start-up
    resumes where it stopped.
    """
    spark = base_raw.sparkSession
    finish_stopped_writes(spark, root)
    if stored_raw_invoices(spark, root) is None:
        merge_raw_invoices(base_raw, root)
    if not table_exists(spark, table_path(root, CONTRIBUTIONS)):
        merged = stored_raw_invoices(spark, root).select(*RAW_INVOICE_COLUMNS)
        sums = day_sums(_signed_parts(merged, 1)).select(
            ORG, DAY, F.col("d_sum").alias("c_sum"), F.col("d_nonnull").alias("n_nonnull"),
            F.col("d_rows").alias("n_rows"), F.lit(-1).cast("bigint").alias("last_batch"),
        )
        write_by_day(sums, table_path(root, CONTRIBUTIONS), within=ORG)
    if stored_balances(spark, root) is None:
        balances = balances_from_contributions(stored_contributions(spark, root))
        write_by_day(balances, table_path(root, BALANCES), within=ORG, derived=bal.derived_key())
    if not table_exists(spark, table_path(root, ALERTS)):
        write_by_day(al.balance_alerts(bal.balance_changes(current_balances(spark, root))), table_path(root, ALERTS), within=ORG)


# ----------------------------------------------------------------- batches


def batch_deltas(batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """The batch's signed changes per (organization, day), stored once under its batch id."""
    spark = batch.sparkSession
    path = batch_folder(table_path(root, DELTAS), batch_id)
    if not committed_output(spark, path):
        arriving = batch.select(*RAW_INVOICE_COLUMNS)
        old = earlier_versions(stored_raw_invoices(spark, root), arriving).select(*RAW_INVOICE_COLUMNS)
        new = inc.upsert_raw_invoices(old, arriving)
        deltas = day_sums(_signed_parts(old, -1).unionByName(_signed_parts(new, 1))).where(
            (F.col("d_sum") != 0) | (F.col("d_nonnull") != 0) | (F.col("d_rows") != 0)
        )
        deltas.write.mode("overwrite").parquet(path)
    return spark.read.schema(DELTA_SCHEMA).parquet(path)


def apply_deltas(deltas: DataFrame, batch_id: int, root: str) -> None:
    """Add the deltas to the touched days of the contribution table, once per batch."""
    spark = deltas.sparkSession
    days = inc.distinct_values(deltas, DAY)
    if not days:
        return
    current = stored_contributions(spark, root).where(inc.is_one_of(DAY, days))
    d = deltas.select(F.col(ORG).alias("_org"), F.col(DAY).alias("_day"), "d_sum", "d_nonnull", "d_rows")
    j = current.join(d, F.col(ORG).eqNullSafe(F.col("_org")) & F.col(DAY).eqNullSafe(F.col("_day")), "full_outer")
    fresh = F.col("last_batch").isNull() | (F.col("last_batch") < batch_id)
    apply = F.col("d_rows").isNotNull() & fresh
    zero = F.lit(0).cast(SUM_DECIMAL)
    updated = j.select(
        F.coalesce(ORG, "_org").alias(ORG),
        F.coalesce(DAY, "_day").alias(DAY),
        F.when(apply, F.coalesce("c_sum", zero) + F.col("d_sum")).otherwise(F.col("c_sum")).cast(SUM_DECIMAL).alias("c_sum"),
        F.when(apply, F.coalesce("n_nonnull", F.lit(0)) + F.col("d_nonnull")).otherwise(F.col("n_nonnull")).alias("n_nonnull"),
        F.when(apply, F.coalesce("n_rows", F.lit(0)) + F.col("d_rows")).otherwise(F.col("n_rows")).alias("n_rows"),
        F.when(apply, F.lit(batch_id)).otherwise(F.col("last_batch")).cast("bigint").alias("last_batch"),
    )
    replace_partitions(updated, table_path(root, CONTRIBUTIONS), DAY, ORG)


def _null_safe_semi(df: DataFrame, keys: DataFrame, col: str) -> DataFrame:
    k = keys.select(F.col(col).alias("_k"))
    return df.join(k, df[col].eqNullSafe(k["_k"]), "left_semi")


def _null_safe_anti(df: DataFrame, keys: DataFrame, col: str) -> DataFrame:
    k = keys.select(F.col(col).alias("_k"))
    return df.join(k, df[col].eqNullSafe(k["_k"]), "left_anti")


def restate_days(stored: DataFrame, fresh: DataFrame, orgs: DataFrame, path: str) -> None:
    """Put the organizations' ``fresh`` rows in place of their ``stored`` ones, on the days where one differs."""
    old = _null_safe_semi(stored, orgs, ORG)
    derived = {name: value for name, value in bal.derived_key().items() if name in stored.columns}
    facts = [c for c in stored.columns if c not in derived]
    both = old.select(*facts, F.lit(1).alias("_n")).unionByName(fresh.select(*facts, F.lit(-1).alias("_n")))
    changed = inc.distinct_values(both.groupBy(*facts).agg(F.sum("_n").alias("_n")).where("_n != 0"), DAY)
    if changed:
        in_days = inc.is_one_of(DAY, changed)
        rows = _null_safe_anti(stored.where(in_days), orgs, ORG).unionByName(fresh.where(in_days))
        replace_partitions(mark_emptied(checkpointed(rows), DAY, changed), path, DAY, ORG, derived=derived)


def restate_organizations(orgs: DataFrame, touched: list, root: str) -> None:
    """Recompute the balances and alerts of organizations whose contributions changed on the ``touched`` days.

    Neither balances nor moves before the first of these days can differ.
    """
    spark = orgs.sparkSession
    fresh = checkpointed(balances_from_contributions(_null_safe_semi(stored_contributions(spark, root), orgs, ORG)))
    since = F.lit(True) if None in touched or not touched else F.col(DAY) >= F.lit(min(touched))
    forget_snapshot(spark, root)
    restate_days(stored_balances(spark, root).where(since), fresh.where(since), orgs, table_path(root, BALANCES))
    alerts = al.balance_alerts(bal.balance_changes(fresh))
    restate_days(latest_alerts(spark, root).where(since), alerts.where(since), orgs, table_path(root, ALERTS))


def apply_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Fold one micro-batch of landed rows into the stored invoices, balances and alerts."""
    finish_stopped_writes(batch.sparkSession, root)
    deltas = batch_deltas(batch, batch_id, root)
    merge_raw_invoices(batch, root)
    apply_deltas(deltas, batch_id, root)
    orgs = checkpointed(deltas.select(ORG).distinct())
    restate_organizations(orgs, inc.distinct_values(deltas, DAY), root)


def maintain_balances(arrivals: DataFrame, base_raw: DataFrame, root: str, checkpoint: str):
    """Run the stream of landed rows through ``apply_batch`` until everything landed is processed."""
    initialize(base_raw, root)
    writer = arrivals.writeStream.foreachBatch(lambda df, batch_id: apply_batch(df, batch_id, root))
    return run_available(writer, checkpoint)


# Reference SQL (DuckDB): after the whole stream, balances and alerts equal a
# full refresh over the base table merged with every delivery.
STREAM_DAILY_BALANCES_SQL = inc.FULL_REFRESH_BALANCES_SQL
STREAM_BALANCE_ALERTS_SQL = duck.over_invoices(al.BALANCE_ALERTS_SQL, inc.UPSERT_RAW_INVOICES_SQL)
