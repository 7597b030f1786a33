"""Helpers of the tests: raw rows from a few fields, DuckDB views, and rows compared as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from ledgerflow.sources.tables import raw_invoice_schema, raw_organization_schema

RAW_TABLES = ("raw_invoices", "invoice_arrivals", "raw_organizations", "alert_ledger")


def invoice_row(**values) -> tuple:
    """A raw invoice row (all text) with the given fields; the rest NULL."""
    row = {f.name: None for f in raw_invoice_schema().fields}
    row.update(values)
    if isinstance(row["loaded_at"], str):
        row["loaded_at"] = dt.datetime.fromisoformat(row["loaded_at"])
    return tuple(row[f.name] for f in raw_invoice_schema().fields)


def raw_invoices(spark, rows):
    return spark.createDataFrame([invoice_row(**r) for r in rows], raw_invoice_schema())


def raw_organizations(spark, rows):
    schema = raw_organization_schema()
    out = []
    for r in rows:
        row = {f.name: None for f in schema.fields}
        row.update(r)
        out.append(tuple(row[f.name] for f in schema.fields))
    return spark.createDataFrame(out, schema)


def duck_views(source_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)
