"""Loading delivered CSV files into a raw table as untyped text."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


# Files whose first line is fetched at the same time.
PARALLEL_FILES = 16
# How fields are read, from files and from single records alike.
FIELD_OPTIONS = {
    "multiLine": "true", "escape": '"', "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# The rest of a quoted field up to its closing quote or the end of the line; "" stands for a quote.
_QUOTED = '[^"]*+(?:""[^"]*+)*+'
# Whole fields, then one whose closing quote is not on this line.  Only a quote that begins a field opens it.
_LEFT_OPEN = rf'(?:(?:"{_QUOTED}"[^,]*+|[^",][^,]*+)?+,)*+"{_QUOTED}\z'
# Whether a quoted field is open after a line that begins a record, and after one that begins inside a quoted field.
OPENS = rf"\A{_LEFT_OPEN}"
STAYS_OPEN = rf'\A{_QUOTED}(?:\z|"[^,]*+,{_LEFT_OPEN})'


class _File(NamedTuple):
    path: str
    header: tuple[str, ...]
    line_end: str
    splits: bool


def _describe(spark: SparkSession, file: str, task_bytes: int) -> _File:
    """The header of a file, also of a compressed one, and whether several tasks should read it; only its first line is read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(file)
    fs = path.getFileSystem(conf)
    stream = fs.open(path)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        source = stream if codec is None else codec.createInputStream(stream)
        scanner = jvm.java.util.Scanner(source, "UTF-8")
        line = scanner.findWithinHorizon(r"[^\r\n]*+(?:\r\n|\r|\n)?", 0) or ""
        if scanner.ioException() is not None:
            raise OSError(f"{file}: {scanner.ioException().toString()}")
    finally:
        stream.close()
    text = line.rstrip("\r\n")
    names = next(csv.reader([text.removeprefix("\ufeff")]), [])
    line_end = line[len(text):]
    splits = codec is None and line_end.endswith("\n") and fs.getFileStatus(path).getLen() > task_bytes
    return _File(file, tuple(n.strip().lower() for n in names), line_end, splits)


def _files_by_kind(spark: SparkSession, path: str | Sequence[str]) -> dict[tuple, list[str]]:
    """File paths under each distinct header (names in lower case), line end and way of reading."""
    files = sorted(unquote(file) for file in spark.read.text(path).inputFiles())
    task_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes"))
    with ThreadPoolExecutor(PARALLEL_FILES) as pool:
        described = list(pool.map(lambda file: _describe(spark, file, task_bytes), files))
    found = defaultdict(list)
    for file in described:
        found[file.header, file.line_end if file.splits else "", file.splits].append(file.path)
    return found


def _joined_lines(open_after: dict[str, list[tuple[int, bool]]]):
    """Put the lines of each record together; what a block holds of a record that crosses its edge comes as a piece."""

    def begins_open(file: str, block: int) -> bool:
        before = [is_open for start, is_open in open_after.get(file, ()) if start < block]
        return before[-1] if before else False

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, lines, is_open, first, header = None, [], False, True, False
        for batch in batches:
            out = []
            for file, block, line, opens, stays in zip(*(batch[c] for c in ("file", "block", "line", "opens", "stays")), strict=True):
                if (file, block) != at:
                    if lines:
                        out.append((*at, first, False, "\n".join(lines)))
                    at, lines, is_open, header = (file, block), [], begins_open(file, block), block == 0
                    first = not is_open
                if not line and not is_open:
                    continue
                lines.append(line)
                is_open = stays if is_open else opens
                if not is_open:
                    if not header:
                        out.append((file, block, first, True, "\n".join(lines)))
                    lines, first, header = [], True, False
            yield pd.DataFrame(out, columns=["file", "block", "first", "last", "record"])
        if lines:
            yield pd.DataFrame([(*at, first, False, "\n".join(lines))], columns=["file", "block", "first", "last", "record"])

    return join


def _records(spark: SparkSession, files: list[str], line_end: str) -> DataFrame:
    """The records of large files below their header as text, each file read by many tasks.

    Where a record ends depends on the quotes before it.  A first pass finds what each block of a
    file does to an open quoted field, so that the second knows how every block begins.
    """

    def lines() -> DataFrame:
        text = F.make_valid_utf8("value")
        text = F.regexp_replace(text, r"\r\z", "") if line_end == "\r\n" else text
        found = spark.read.option("lineSep", "\n").text(files).select(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), text.alias("line"))
        return found.withColumns({"opens": F.col("line").rlike(OPENS), "stays": F.col("line").rlike(STAYS_OPEN)})

    def block_effects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each block of a file: whether a quoted field is open after it, if none and if one was open before it."""
        effects: dict[tuple[str, int], tuple[bool, bool]] = {}
        for batch in batches:
            for file, block, opens, stays in zip(batch["file"], batch["block"], batch["opens"], batch["stays"], strict=True):
                closed, opened = effects.get((file, block), (False, True))
                effects[file, block] = (stays if closed else opens, stays if opened else opens)
        yield pd.DataFrame([(*at, *effect) for at, effect in effects.items()], columns=["file", "block", "opens", "stays"])

    matters = lines().where(F.col("opens") | ~F.col("stays")).drop("line")
    effects = matters.mapInPandas(block_effects, "file string, block long, opens boolean, stays boolean").collect()
    open_after: dict[str, list[tuple[int, bool]]] = defaultdict(list)
    for file, block, opens, stays in sorted(effects):
        before = open_after[file][-1][1] if open_after[file] else False
        open_after[file].append((block, stays if before else opens))

    def joined() -> DataFrame:
        return lines().mapInPandas(
            _joined_lines(dict(open_after)), "file string, block long, first boolean, last boolean, record string")

    whole = joined().where("first and last").select("record")
    if not any(is_open for blocks in open_after.values() for _, is_open in blocks):
        return whole
    same_file = Window.partitionBy("file").orderBy("block", "first")
    pieces = joined().where("not (first and last)")
    numbered = pieces.withColumn("number", F.sum(F.col("first").cast("long")).over(same_file))
    in_order = F.sort_array(F.collect_list(F.struct("block", "record")))
    return whole.unionByName(numbered.groupBy("file", "number").agg(F.array_join(in_order["record"], "\n").alias("record")).select("record"))


def ingest_raw_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    columns: Sequence[str],
    loaded_at=None,
) -> DataFrame:
    """Read CSV files with a header line as raw text rows stamped with their load time.

    Columns are matched to ``columns`` by the header of each file,
    case-insensitively, so files may order them differently; a missing column
    is NULL and extra columns are ignored.  No type inference, no trimming: each
    value is the exact text of its field and an empty field is NULL.
    ``loaded_at`` defaults to the time of the run, the same for all rows of one
    load.  Fields may hold line breaks.  Files larger than Spark gives to one task
    are read by several; compressed files, and those whose lines end in a lone
    carriage return, are read whole.
    """
    if loaded_at is None:
        stamp = F.current_timestamp()
    elif hasattr(loaded_at, "_jc"):
        stamp = loaded_at.cast("timestamp")
    else:
        stamp = F.lit(loaded_at).cast("timestamp")
    parts = [spark.createDataFrame([], StructType([StructField(c, StringType()) for c in columns]))]
    for (header, line_end, splits), files in _files_by_kind(spark, path).items():
        # Fields are named by place, since a header may repeat a name; the first one counts.
        schema = StructType([StructField(f"_{i}", StringType()) for i in range(len(header))])
        if splits:
            fields = ", ".join(f"{name} string" for name in schema.fieldNames())
            record = F.from_csv("record", fields, {**FIELD_OPTIONS, "lineSep": "\n"})
            rows = _records(spark, files, line_end).select(record.alias("row")).select("row.*")
        else:
            rows = spark.read.schema(schema).options(header=True, **FIELD_OPTIONS).csv(files)
        parts.append(rows.select(*(
            (F.col(f"_{header.index(c.lower())}") if c.lower() in header else F.lit(None).cast("string")).alias(c) for c in columns)))
    return reduce(DataFrame.unionByName, parts).select("*", stamp.alias("loaded_at"))
