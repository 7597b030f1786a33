"""DuckDB spellings of the staging parsers, used to write reference SQL.

Each reference query in this package is plain SQL over views named after the
raw tables.  These helpers spell the parsing rules of
``ledgerflow.functions.parsing`` in DuckDB so the SQL states the same rules.
"""

from __future__ import annotations

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
_FLOAT = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_ISO_TS = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?"
)
_ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def whole(c: str) -> str:
    return (
        f"(case when regexp_full_match(trim({c}), '{_DECIMAL}') "
        f"then try_cast(try_cast(trim({c}) as decimal(38,0)) as bigint) end)"
    )


def double(c: str) -> str:
    return f"(case when regexp_full_match(trim({c}), '{_FLOAT}') then try_cast(trim({c}) as double) end)"


def timestamp(c: str) -> str:
    t = f"trim({c})"
    local = f"try_cast(replace(regexp_extract({t}, '^([0-9-]{{10}}([ T][0-9:.]+)?)', 1), 'T', ' ') as timestamp)"
    offset = (
        f"(case when regexp_matches({t}, '[+-][0-9]{{2}}:[0-9]{{2}}$') "
        f"then (case when substr({t}, -6, 1) = '-' then -1 else 1 end) "
        f"* (cast(substr({t}, -5, 2) as int) * 60 + cast(substr({t}, -2, 2) as int)) else 0 end)"
    )
    return f"(case when regexp_full_match({t}, '{_ISO_TS}') then {local} - to_minutes({offset}) end)"


def date(c: str) -> str:
    return f"(case when regexp_full_match(trim({c}), '{_ISO_DATE}') then try_cast(trim({c}) as date) end)"


def round_exact(x: str, n: int) -> str:
    """Half-up rounding of a double as Spark does it: through its shortest decimal text."""
    return f"round(cast(cast({x} as varchar) as decimal(38,20)), {n})::double"


def over_invoices(sql: str, relation: str) -> str:
    """The same statement with the raw invoice view replaced by ``relation`` (a table name or a query)."""
    return sql.replace("from raw_invoices\n", f"from ({relation}) src\n")


def with_raw_columns(sql: str, columns: str) -> str:
    """A staged-invoice statement that also carries raw columns."""
    return sql.replace("created_at\nfrom (", f"created_at, {columns}\nfrom (").replace(
        "as created_at\n  from raw_invoices", f"as created_at, {columns}\n  from raw_invoices"
    )


def with_loaded_at(sql: str) -> str:
    """A staged-invoice statement that also carries the raw ``loaded_at`` column."""
    return with_raw_columns(sql, "loaded_at")
