"""Writing models: views, whole tables, day-partitioned and clustered layouts, CSV.

Stored tables are Parquet folders.  A whole-table write replaces the folder.
``replace_partitions`` replaces only the partitions present in the written rows, which
is how incremental refreshes restate recent days without touching older ones, and
loses nothing when it is stopped.  Small tables that every run replaces are kept in
versions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Make a model queryable by ``name`` without storing it; returns the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def write_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` whole."""
    df.write.mode("overwrite").parquet(path)


def _arranged(df: DataFrame, keys: Sequence[str | None], derived: Mapping[str, Column]) -> DataFrame:
    """Range-partition rows by ``keys``; of a ``derived`` column only whether it is NULL is shuffled, not its value."""
    light = df.withColumns({name: F.col(name).isNotNull() for name in derived}) if derived else df
    rows = light.repartitionByRange(*filter(None, keys))
    return rows.withColumns({name: F.when(F.col(name), value) for name, value in derived.items()}) if derived else rows


def write_by_day(
    df: DataFrame, path: str, day: str = "date_day", within: str | None = None, touched_only: bool = False,
    derived: Mapping[str, Column] = MappingProxyType({}),
) -> None:
    """Write ``df`` partitioned by ``day``.

    Rows are range-partitioned by ``(day, within)`` first: each task then
    writes one or a few neighbouring days, so the table gets about one file
    per task instead of one per task and day, and a day far larger than the
    others is still split over several tasks.  With ``touched_only`` only the
    day partitions present in ``df`` are replaced (dynamic partition
    overwrite); otherwise the whole table is replaced.  ``derived`` columns follow from the others by the given
    expression and are computed after the shuffle.
    """
    spark = df.sparkSession
    mode = "dynamic" if touched_only else "static"
    prior = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        _arranged(df, (day, within), derived).write.mode("overwrite").partitionBy(day).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prior)


def write_clustered(df: DataFrame, path: str, key: str) -> None:
    """Replace the table at ``path`` with rows range-partitioned and sorted by ``key``.

    Each file then covers a narrow key range, so Parquet min/max statistics
    let point and range lookups on ``key`` skip most files and row groups.
    """
    df.repartitionByRange(key).sortWithinPartitions(key).write.mode("overwrite").parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table back with its declared schema and column order.

    A day-partitioned table lists its partition column last on disk; the
    declared schema restores the original order and types.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def export_csv(df: DataFrame, path: str, order: Sequence[Column] = ()) -> None:
    """Write ``df`` as one CSV file with a header line, replacing ``path``; rows are sorted by ``order``.

    Dates are ``YYYY-MM-DD`` and NULL is an empty field.  The rows are brought
    into one partition and sorted there, so the file keeps the order; an empty
    input still yields a header-only file.
    """
    out = df.repartition(1)
    if order:
        out = out.sortWithinPartitions(*order)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported CSV back by its header, typed by ``schema``."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _hadoop_path(spark: SparkSession, path: str):
    """A path and the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, none when it is missing."""
    hpath, fs = _hadoop_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def committed_output(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` finished: its job commit left the ``_SUCCESS`` marker."""
    hpath, fs = _hadoop_path(spark, f"{path.rstrip('/')}/_SUCCESS")
    return fs.exists(hpath)


def committed_parts(spark: SparkSession, path: str) -> list[str]:
    """The folders in ``path`` whose own write finished."""
    parts = [f"{path.rstrip('/')}/{name}" for name in _children(spark, path) if "=" in name]
    return [part for part in parts if committed_output(spark, part)]


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a complete table is stored at ``path``; what a stopped first write left does not count."""
    return committed_output(spark, path)


# --------------------------------------------- tables in versions and in parts


def _numbers(spark: SparkSession, path: str, name: str) -> list[int]:
    return sorted(int(child.removeprefix(f"{name}=")) for child in _children(spark, path) if child.startswith(f"{name}="))


def _write_next(df: DataFrame, path: str, name: str) -> None:
    number = max(_numbers(df.sparkSession, path, name), default=-1) + 1
    df.write.parquet(f"{path.rstrip('/')}/{name}={number}")


def write_version(df: DataFrame, path: str) -> None:
    """Store a new version of a small table beside the earlier ones.

    Readers take the newest complete version, so the one before it stays in force until
    the write has finished, and a stopped write changes nothing.
    """
    _write_next(df, path, "version")


def read_version(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The newest complete version of a table stored by ``write_version``, ``None`` when there is none."""
    for number in reversed(_numbers(spark, path, "version")):
        folder = f"{path.rstrip('/')}/version={number}"
        if committed_output(spark, folder):
            return spark.read.schema(schema).parquet(folder)
    return None


def append_part(df: DataFrame, path: str) -> None:
    """Add rows to a table that only grows; they count once their write has finished."""
    _write_next(df, path, "part")


def read_parts(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """All rows added by ``append_part``, ``None`` when there is no complete part."""
    parts = committed_parts(spark, path)
    return spark.read.schema(schema).parquet(*parts) if parts else None


# ------------------------------------------------- replacing whole partitions

CHANGES = "_changes"


def replace_partitions(
    rows: DataFrame, path: str, column: str, within: str | None = None, arrange: bool = True,
    derived: Mapping[str, Column] = MappingProxyType({}),
) -> None:
    """Replace the partitions of a stored table that ``rows`` hold, safe to stop at any moment.

    Rows are range-partitioned by ``(column, within)`` first, as in ``write_by_day``.  Without ``arrange`` they are written as they lie,
    which saves a shuffle where the partitions are few and large.

    A partition overwrite removes the old files before the new ones are in place.  The
    rows are therefore stored in a change folder first.  If the job stops after that,
    ``finish_changes`` puts them in place again; if it stops before, the table is untouched.
    """
    spark = rows.sparkSession
    finish_changes(spark, path, column)
    numbers = [int(name.split(".")[0]) for name in _children(spark, f"{path}/{CHANGES}")]
    folder = f"{path}/{CHANGES}/{max(numbers, default=-1) + 1}"
    (_arranged(rows, (column, within), derived) if arrange else rows).write.parquet(folder)
    _apply_change(spark, path, column, folder)
    hpath, fs = _hadoop_path(spark, folder)
    fs.delete(hpath, True)


def finish_changes(spark: SparkSession, path: str, column: str) -> None:
    """Put changes in place that a stopped ``replace_partitions`` had stored but not finished."""
    names = _children(spark, f"{path}/{CHANGES}")
    for name in sorted((n for n in names if n.isdigit() and f"{n}.applied" not in names), key=int):
        if committed_output(spark, f"{path}/{CHANGES}/{name}"):
            _apply_change(spark, path, column, f"{path}/{CHANGES}/{name}")


def _apply_change(spark: SparkSession, path: str, column: str, folder: str) -> None:
    writer = spark.read.parquet(folder).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(column).parquet(path)
    hpath, fs = _hadoop_path(spark, f"{folder}.applied")
    fs.create(hpath, True).close()
