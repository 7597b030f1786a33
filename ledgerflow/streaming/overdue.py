"""Reporting invoices that are still owed 30 days after their creation, while invoice rows stream in.

Time is the load time of the rows.  Each batch stores its rows under its batch id, moves
the clock on, and judges the invoices that may have changed: those with new rows, and
those whose 30 days ended since the clock of the batch before.  An invoice is always judged
from all its rows so far, so neither batch boundaries nor restarts change the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.functions.money import OWED_STATUSES
from ledgerflow.operators import duck
from ledgerflow.operators.staging import STAGED_INVOICES_SQL, stage_invoices
from ledgerflow.session import checkpointed
from ledgerflow.streaming.arrivals import batch_folder, run_available, write_batch
from ledgerflow.sources.storage import committed_parts

OVERDUE_HOURS = 30 * 24
ROWS_SCHEMA = "invoice_id string, loaded_at timestamp, status string, organization_id long, created_at timestamp, amount_usd double"
REPORT_SCHEMA = "invoice_id string, organization_id long, created_at timestamp, amount_usd double, overdue_at timestamp, settled_at timestamp"


def watched_rows(raw: DataFrame) -> DataFrame:
    """What is needed of each raw row: its id as delivered, and the staged values that decide."""
    names = StructType.fromDDL(ROWS_SCHEMA).fieldNames()
    staged = stage_invoices(raw.withColumn("raw_id", F.col("invoice_id")), keep=("raw_id", "loaded_at"))
    return staged.drop("invoice_id").withColumnRenamed("raw_id", "invoice_id").select(*names)


def _due(created_at: str = "created_at") -> Column:
    return F.col(created_at) + F.make_dt_interval(hours=F.lit(OVERDUE_HOURS))


def overdue_invoices(rows: DataFrame, now: dt.datetime) -> DataFrame:
    """Every invoice of ``rows``; ``overdue_at`` is NULL when it was never overdue up to ``now``.

    Of rows loaded together, the latest created counts, then the highest status, organization
    and amount.  The reported values are those that held when the invoice became overdue.
    """
    state = F.struct("created_at", "status", "organization_id", "amount_usd")
    states = rows.groupBy("invoice_id", "loaded_at").agg(F.max(state).alias("s")).select("invoice_id", "loaded_at", "s.*")
    of_invoice = Window.partitionBy("invoice_id")
    owed = F.coalesce(F.col("status").isin(*OWED_STATUSES), F.lit(False))
    until = F.lead("loaded_at").over(of_invoice.orderBy("loaded_at"))
    at = F.when(owed & F.col("created_at").isNotNull(), F.greatest("loaded_at", _due()))
    spans = states.select("*", owed.alias("owed"), at.alias("at"), until.alias("until"))
    held = F.when(F.when(F.col("until").isNull(), F.col("at") <= F.lit(now)).otherwise(F.col("at") < F.col("until")), F.col("at"))
    judged = spans.withColumn("at", held).withColumn("overdue_at", F.min("at").over(of_invoice))
    first = F.col("at") == F.col("overdue_at")
    return judged.groupBy("invoice_id", "overdue_at").agg(
        *[F.max(F.when(first, F.col(c))).alias(c) for c in ("organization_id", "created_at", "amount_usd")],
        F.min(F.when(~F.col("owed") & (F.col("loaded_at") > F.col("overdue_at")), F.col("loaded_at"))).alias("settled_at"),
    ).select(*StructType.fromDDL(REPORT_SCHEMA).fieldNames())


def _batches(spark: SparkSession, path: str, schema: str, below: int | None = None) -> DataFrame:
    """The rows of finished batches with their ``batch_id``, only of those before ``below`` when given."""
    found = [p for p in committed_parts(spark, path) if below is None or int(p.rsplit("=", 1)[1]) < below]
    typed = StructType.fromDDL(f"{schema}, batch_id long")
    return spark.read.schema(typed).option("basePath", path).parquet(*found) if found else spark.createDataFrame([], typed)


def apply_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Store a batch's rows and report the invoices that it, or the time that has passed, may have changed."""
    spark = batch.sparkSession
    rows_path, clock_path = f"{root}/rows", f"{root}/clock"
    write_batch(watched_rows(batch), rows_path, batch_id)
    before = _batches(spark, clock_path, "now timestamp", batch_id).agg(F.max("now")).first()[0]
    own = spark.read.schema(ROWS_SCHEMA).parquet(batch_folder(rows_path, batch_id))
    latest = own.agg(F.max("loaded_at")).first()[0]
    if latest is None:
        return
    now = max(latest, before) if before else latest
    rows = _batches(spark, rows_path, ROWS_SCHEMA, batch_id + 1).drop("batch_id")
    period = dt.timedelta(hours=OVERDUE_HOURS)
    ended = F.col("created_at") <= F.lit(now - period)
    if before:
        ended = ended & (F.col("created_at") > F.lit(before - period))
    affected = own.select("invoice_id").unionByName(rows.where(ended).select("invoice_id")).distinct()
    reports = overdue_invoices(rows.join(checkpointed(affected), "invoice_id", "left_semi"), now)
    write_batch(reports, f"{root}/reports", batch_id)
    write_batch(spark.createDataFrame([(now,)], "now timestamp"), clock_path, batch_id)


def watch_overdue(arrivals: DataFrame, root: str, checkpoint: str):
    """Run the stream of landed rows through ``apply_batch`` until everything landed is processed."""
    return run_available(arrivals.writeStream.foreachBatch(lambda df, batch_id: apply_batch(df, batch_id, root)), checkpoint)


def reported_overdue(spark: SparkSession, root: str) -> DataFrame:
    """Every invoice that was ever overdue: since when, as what, and when it was settled."""
    reports = _batches(spark, f"{root}/reports", REPORT_SCHEMA)
    newest = F.max("batch_id").over(Window.partitionBy("invoice_id"))
    current = reports.withColumn("newest", newest).where((F.col("batch_id") == F.col("newest")) & F.col("overdue_at").isNotNull())
    return current.select(*StructType.fromDDL(REPORT_SCHEMA).fieldNames())


# Reference SQL (DuckDB): every state of every invoice, and the first one that was overdue.
STREAM_OVERDUE_INVOICES_SQL = f"""
with rows as (
  select raw_id as id, loaded_at, status, organization_id, created_at, amount_usd
  from ({duck.over_invoices(duck.with_raw_columns(STAGED_INVOICES_SQL, "raw_id, loaded_at"),
                            "select *, invoice_id as raw_id from (select * from raw_invoices union all by name select * from invoice_arrivals) a")}) s
),
states as (
  select *, lead(loaded_at) over (partition by id order by loaded_at) as until
  from (select * from rows
        qualify row_number() over (partition by id, loaded_at order by created_at desc nulls last, status desc nulls last,
                                   organization_id desc nulls last, amount_usd desc nulls last) = 1) s
),
overdue as (
  select *, greatest(loaded_at, created_at + interval 720 hour) as overdue_at
  from states
  where status in ('pending', 'awaiting_payment', 'open') and created_at is not null
    and (greatest(loaded_at, created_at + interval 720 hour) < until
         or (until is null and created_at + interval 720 hour <= (select max(loaded_at) from rows)))
  qualify row_number() over (partition by id order by overdue_at) = 1
)
select id as invoice_id, organization_id, created_at, amount_usd, overdue_at,
       (select min(s.loaded_at) from states s where s.id = o.id and s.loaded_at > o.overdue_at
          and coalesce(s.status, '') not in ('pending', 'awaiting_payment', 'open')) as settled_at
from overdue o
"""
