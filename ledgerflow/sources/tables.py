"""Raw table layouts and readers.

The loader lands every source column as nullable text and adds ``loaded_at``.
Columns are always selected by name, never by position.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

# The fourteen columns of a delivered invoice file, in source order.
INVOICE_SOURCE_COLUMNS = (
    "invoice_id",
    "organization_id",
    "parent_invoice_id",
    "transaction_id",
    "type",
    "status",
    "payment_method",
    "amount",
    "currency",
    "fx_rate",
    "payment_amount",
    "payment_currency",
    "fx_rate_payment",
    "created_at",
)
# The six columns of a delivered organization file, in source order.
ORGANIZATION_SOURCE_COLUMNS = (
    "organization_id",
    "legal_entity_country_code",
    "count_total_contracts_active",
    "first_payment_date",
    "last_payment_date",
    "created_date",
)
LOADED_AT = "loaded_at"
RAW_INVOICE_COLUMNS = INVOICE_SOURCE_COLUMNS + (LOADED_AT,)
RAW_ORGANIZATION_COLUMNS = ORGANIZATION_SOURCE_COLUMNS + (LOADED_AT,)


def _text_schema(columns, with_loaded_at: bool) -> StructType:
    fields = [StructField(c, StringType(), True) for c in columns]
    if with_loaded_at:
        fields.append(StructField(LOADED_AT, TimestampType(), True))
    return StructType(fields)


def raw_invoice_schema(with_loaded_at: bool = True) -> StructType:
    """All-text schema of the raw invoice table."""
    return _text_schema(INVOICE_SOURCE_COLUMNS, with_loaded_at)


def raw_organization_schema(with_loaded_at: bool = True) -> StructType:
    """All-text schema of the raw organization table."""
    return _text_schema(ORGANIZATION_SOURCE_COLUMNS, with_loaded_at)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``location``.

    Accepts both ``<location>/<name>.parquet`` files and ``<location>/<name>``
    folders written by this library.
    """
    base = location.rstrip("/")
    try:
        return spark.read.parquet(f"{base}/{name}.parquet")
    except AnalysisException:
        return spark.read.parquet(f"{base}/{name}")


def scan_source(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read a raw source table by name and keep its declared columns, by name."""
    df = read_table(spark, location, name)
    columns = {
        "raw_invoices": RAW_INVOICE_COLUMNS,
        "invoice_arrivals": RAW_INVOICE_COLUMNS,
        "raw_organizations": RAW_ORGANIZATION_COLUMNS,
    }.get(name)
    if columns is None:
        return df
    return df.select(*columns)
