"""Alert files for delivery: one CSV file for each run, and a log that names only complete files."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.alerts import export_run_id, newest_first
from ledgerflow.operators.balances import CHANGE_COLUMNS, DAY
from ledgerflow.sources.storage import read_version, write_version

LOG_SCHEMA = "run_id string, period_start date, period_end date, row_count long, path string"


def _runs(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One run for each day of the range, named after the morning on which it was sent."""
    days = [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]
    rows = [(export_run_id(dt.datetime.combine(day + dt.timedelta(days=1), dt.time())), day) for day in days]
    return spark.createDataFrame(rows, f"run_id string, {DAY} date")


def write_daily_files(alerts: DataFrame, start: dt.date, end: dt.date, folder: str) -> DataFrame:
    """Write each day's alerts as a CSV file of its own, log the runs in ``folder`` and return the log.

    One job writes all files.  Every file starts with the header line, so a day without
    alerts has a file too.  The log is stored after that job has finished, hence a run that stops
    earlier logs nothing.  Repeating a run writes a new file and replaces its log row; the former
    file stays where it was until it is cleaned up.
    """
    spark = alerts.sparkSession
    runs = _runs(spark, start, end)
    line = F.to_csv(F.struct(*CHANGE_COLUMNS), {"dateFormat": "yyyy-MM-dd", "nullValue": "", "emptyValue": '""'})
    body = alerts.join(F.broadcast(runs), DAY).select("run_id", F.lit(1).alias("part"), line.alias("line"), *CHANGE_COLUMNS)
    header = runs.select("run_id", F.lit(0).alias("part"), F.lit(",".join(CHANGE_COLUMNS)).alias("line"))
    lines = header.unionByName(body, allowMissingColumns=True)
    attempt = f"{folder.rstrip('/')}/files/{uuid.uuid4().hex[:12]}"
    # The lines are complete CSV already: with a separator that they cannot hold, the writer leaves them as they are.
    lines.repartition("run_id").sortWithinPartitions("run_id", "part", *newest_first()).select("run_id", "line") \
        .write.option("sep", "\u0001").option("escapeQuotes", False).partitionBy("run_id").csv(attempt)
    written = spark.read.option("sep", "\u0001").schema("line string, run_id string").csv(attempt)
    counts = written.groupBy("run_id").agg((F.count(F.lit(1)) - 1).alias("row_count"))
    new = runs.join(counts, "run_id").select(
        "run_id", F.col(DAY).alias("period_start"), F.col(DAY).alias("period_end"), "row_count",
        F.concat(F.lit(f"{attempt}/run_id="), "run_id").alias("path"))
    log = delivery_log(spark, folder)
    kept = log.join(F.broadcast(runs), "run_id", "left_anti")
    write_version(kept.unionByName(new).coalesce(1), f"{folder.rstrip('/')}/log")
    return delivery_log(spark, folder)


def delivery_log(spark: SparkSession, folder: str) -> DataFrame:
    """The log: run, period, number of alerts and path of each complete file."""
    log = read_version(spark, f"{folder.rstrip('/')}/log", LOG_SCHEMA)
    return spark.createDataFrame([], LOG_SCHEMA) if log is None else log


def logged_file(spark: SparkSession, folder: str, run_id: str) -> str | None:
    """Where a logged run's file lies, to send it again without computing alerts; ``None`` for an unknown run."""
    row = delivery_log(spark, folder).where(F.col("run_id") == run_id).first()
    return None if row is None else row["path"]
