"""Structured Streaming jobs over landed invoice files.

Every job reads newly landed files as a stream, keeps its progress in a
checkpoint folder, and writes each micro-batch idempotently: a batch's output
goes to a folder named after its batch id and is replaced when the batch is
replayed after a failure, so a restart neither loses nor doubles rows.  Jobs
run with ``availableNow`` by default (process what has landed, then stop),
which is how a scheduler drives them; a long-running trigger works the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.functions.parsing import parse_timestamp
from ledgerflow.operators import duck
from ledgerflow.operators import quality as q
from ledgerflow.operators.staging import STAGED_INVOICES_SQL, stage_invoices
from ledgerflow.sources.storage import committed_parts
from ledgerflow.sources.tables import RAW_INVOICE_COLUMNS, raw_invoice_schema

LATE_SECONDS = 48 * 3600


def landed_stream(spark: SparkSession, location: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw invoice rows landing as Parquet files.

    Reads the folder ``<location>/<name>`` when it exists, else the files
    ``<location>/<name>.parquet*``.  The schema is declared, never inferred.
    """
    reader = spark.readStream.schema(raw_invoice_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    base = location.rstrip("/")
    folder = f"{base}/{name}"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(folder).select(*RAW_INVOICE_COLUMNS)
    return reader.option("basePath", base).parquet(f"{base}/{name}.parquet*").select(*RAW_INVOICE_COLUMNS)


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing a previous attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows of the batches that ``write_batch`` finished under ``path`` (empty when there is none)."""
    batches = committed_parts(spark, path)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*batches).select(*schema.fieldNames())


def run_available(stream_writer, checkpoint: str):
    """Start a stream that processes everything landed so far, wait for it and return it."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# ------------------------------------------------------------------ append


# Batch id under which a caller stores the table's rows from before the stream.
INITIAL_BATCH = -1


def appended_before(spark: SparkSession, table_path: str, batch_id: int, rows: DataFrame) -> DataFrame | None:
    """Rows that other batches of the stream appended with a load time that ``rows`` also has.

    Copies share ``loaded_at``, so only earlier rows inside the batch's
    load-time range can be copies; the range is one scalar pair, applied as
    literals that Parquet row-group statistics prune on.  The table's
    initial rows (``INITIAL_BATCH``) and a failed earlier attempt of the
    same batch are not compared.
    """
    batches = committed_parts(spark, table_path)
    if not batches:
        return None
    lo, hi, nulls = rows.agg(F.min("loaded_at"), F.max("loaded_at"), F.count_if(F.col("loaded_at").isNull())).first()
    if lo is None and not nulls:
        return None
    in_range = F.col("loaded_at").between(F.lit(lo), F.lit(hi)) if lo is not None else F.lit(False)
    if nulls:
        in_range = in_range | F.col("loaded_at").isNull()
    stored = spark.read.schema(raw_invoice_schema()).option("basePath", table_path).parquet(*batches)
    others = (F.col("batch_id") != F.lit(INITIAL_BATCH)) & (F.col("batch_id") != F.lit(batch_id))
    return stored.where(others & in_range).select(*RAW_INVOICE_COLUMNS)


def append_arrivals(arrivals: DataFrame, table_path: str, checkpoint: str):
    """Append landed rows to a raw invoice table, each set of identical rows once.

    Each micro-batch keeps its distinct rows that no other batch of the
    stream has appended (a NULL-safe anti join on every column against
    ``appended_before``).  The check reads stored rows, not streaming
    state, so it is exact however far apart two copies land, and a
    replayed batch compares against the same earlier batches as its first
    attempt.  Rows re-sent with a new ``loaded_at`` are new deliveries and
    are kept.
    """
    cols = list(RAW_INVOICE_COLUMNS)

    def append(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        rows = df.select(*cols).dropDuplicates().persist()
        prior = appended_before(spark, table_path, batch_id, rows)
        if prior is not None:
            same = [rows[c].eqNullSafe(prior[c]) for c in cols]
            cond = same[0]
            for c in same[1:]:
                cond = cond & c
            fresh = rows.join(prior, cond, "left_anti")
        else:
            fresh = rows
        write_batch(fresh, table_path, batch_id)
        rows.unpersist()

    return run_available(arrivals.select(*cols).writeStream.foreachBatch(append), checkpoint)


# -------------------------------------------------------------- quarantine


def quarantine_arrivals(arrivals: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str):
    """Stage landed rows and route them: clean rows onward, failing rows with reasons to quarantine."""
    tagged = q.with_reasons(stage_invoices(arrivals, keep=("loaded_at",)))

    def route(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        failing = F.size("reasons") > 0
        write_batch(df.where(~failing).drop("reasons"), clean_path, batch_id)
        write_batch(
            df.where(failing).select(*q.QUARANTINE_COLUMNS, "loaded_at", "reasons"), quarantine_path, batch_id
        )
        df.unpersist()

    return run_available(tagged.writeStream.foreachBatch(route), checkpoint)


# ----------------------------------------------------------- hourly counts


def hourly_partials(rows: DataFrame) -> DataFrame:
    """Per load hour and invoice id: rows, unparsed creation times and late rows of one micro-batch."""
    created = parse_timestamp("created_at")
    lag = F.col("loaded_at").cast("double") - created.cast("double")
    return rows.groupBy(F.date_trunc("hour", "loaded_at").alias("window_start"), "invoice_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(created.isNull()).alias("n_unparsed"),
        F.count_if(lag > LATE_SECONDS).alias("n_late"),
    )


def track_hourly_counts(arrivals: DataFrame, path: str, checkpoint: str):
    """Store each micro-batch's partial counts per (load hour, invoice id) under its batch id.

    No streaming state is kept and no row is dropped for arriving late: a
    load hour may be completed by any later batch, and the monitor adds the
    partials up when it is read.
    """
    return run_available(
        arrivals.writeStream.foreachBatch(lambda df, batch_id: write_batch(hourly_partials(df), path, batch_id)),
        checkpoint,
    )


def hourly_arrival_counts(spark: SparkSession, path: str) -> DataFrame:
    """Hourly load monitor from the stored partials: one row per load hour with rows.

    Partials are first summed per (hour, invoice id), so each id counts once
    per hour however many batches carried it.
    """
    schema = "window_start timestamp, invoice_id string, n_rows bigint, n_unparsed bigint, n_late bigint"
    partials = read_batches(spark, path, StructType.fromDDL(schema))
    per_id = partials.groupBy("window_start", "invoice_id").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_unparsed").alias("n_unparsed"), F.sum("n_late").alias("n_late")
    )
    return per_id.groupBy("window_start").agg(
        F.sum("n_rows").cast("bigint").alias("nb_rows"),
        F.count("invoice_id").alias("nb_distinct_invoice_ids"),
        F.sum("n_unparsed").cast("bigint").alias("nb_unparsed_created"),
        F.sum("n_late").cast("bigint").alias("nb_late"),
    )


# ------------------------------------------------------------ reference SQL
# DuckDB statements over views named after the raw tables, stating the final
# tables after the whole stream has been processed.

STREAM_APPEND_ARRIVALS_SQL = """
select invoice_id, organization_id, status, amount, created_at, loaded_at from raw_invoices
union all
select invoice_id, organization_id, status, amount, created_at, loaded_at
from (select distinct * from invoice_arrivals) a
"""

STREAM_ARRIVAL_COUNTS_SQL = f"""
select date_trunc('hour', loaded_at) as window_start, count(*) as nb_rows,
       count(distinct invoice_id) as nb_distinct_invoice_ids,
       count(*) filter (where c is null) as nb_unparsed_created,
       count(*) filter (where epoch(loaded_at) - epoch(c) > {LATE_SECONDS}) as nb_late
from (select invoice_id, loaded_at, {duck.timestamp("created_at")} as c from invoice_arrivals) a
group by 1
"""

STREAM_QUARANTINE_ARRIVALS_SQL = duck.over_invoices(
    q.QUARANTINE_INVALID_INVOICES_SQL.replace("created_at, reasons\nfrom", "created_at, loaded_at, reasons\nfrom").replace(
        "from ({STAGED})".format(STAGED=STAGED_INVOICES_SQL), "from ({STAGED})".format(STAGED=duck.with_loaded_at(STAGED_INVOICES_SQL))
    ),
    "select * from invoice_arrivals",
)
