"""The stored history of every invoice, which grows with each load and never rewrites what it holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators.versions import invoice_versions, later_versions, with_valid_to
from ledgerflow.sources.storage import append_part, read_parts
from ledgerflow.sources.tables import raw_invoice_schema


def _stored_versions(spark: SparkSession, path: str) -> DataFrame | None:
    schema = invoice_versions(spark.createDataFrame([], raw_invoice_schema())).schema
    return read_parts(spark, path, schema)


def add_to_history(deliveries: DataFrame, path: str) -> None:
    """Append the versions that newly loaded rows bring to the history at ``path``, which the first call creates.

    Loads are added in load order.  Adding the same load again changes nothing, and a
    load whose write was stopped is not seen until it is added again.
    """
    known = _stored_versions(deliveries.sparkSession, path)
    append_part(invoice_versions(deliveries) if known is None else later_versions(known, deliveries), path)


def invoice_history(spark: SparkSession, path: str) -> DataFrame:
    """Every version of every invoice with the time span in which it was the newest.

    The rows with ``valid_from <= T`` and ``valid_to`` NULL or after T are the invoices as they stood at T.
    """
    return with_valid_to(_stored_versions(spark, path))
