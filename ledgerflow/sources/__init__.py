"""Reading the raw sources: stored raw tables and delivered CSV files."""

from ledgerflow.sources.tables import (
    INVOICE_SOURCE_COLUMNS,
    ORGANIZATION_SOURCE_COLUMNS,
    raw_invoice_schema,
    raw_organization_schema,
    read_table,
    scan_source,
)
from ledgerflow.sources.csv_ingest import ingest_raw_csv

__all__ = [
    "INVOICE_SOURCE_COLUMNS",
    "ORGANIZATION_SOURCE_COLUMNS",
    "ingest_raw_csv",
    "raw_invoice_schema",
    "raw_organization_schema",
    "read_table",
    "scan_source",
]
