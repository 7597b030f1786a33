"""Parsing of loader text into typed values.

Every raw column arrives as text.  Each parser trims spaces, accepts only the
documented shapes, and returns NULL for anything else, so one bad field never
fails a job.  Shapes are checked with a regular expression before Spark's own
cast, because the cast alone is more lenient (it reads ``NaN``, ``1d`` or a
bare year ``2024``).  Everything stays a JVM expression inside code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal notation: optional sign, digits with an optional fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# Decimal notation with an optional exponent.
FLOAT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# ISO date, optionally followed by a time (space or T), an optional fraction and
# an optional Z or +HH:MM / -HH:MM offset.
ISO_TIMESTAMP_TEXT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_whole_number(c: Column | str) -> Column:
    """Trimmed decimal text rounded half up to a 64-bit integer, else NULL.

    ``'2.0'`` is 2 and ``'00123'`` is 123; text beyond 64 bits is NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("decimal(38,0)").try_cast("bigint"))


def parse_double(c: Column | str) -> Column:
    """Trimmed decimal or exponent text as a double, else NULL (``'1,234.56'`` is NULL)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(FLOAT_TEXT), t.try_cast("double"))


def parse_timestamp(c: Column | str) -> Column:
    """ISO date or date-time text as a UTC timestamp, else NULL.

    An offset is converted to UTC; text without one is UTC (the session zone
    must be UTC, see ``ledgerflow.session.ensure_utc``); a bare date is
    midnight.  ``DD/MM/YYYY`` and other shapes are NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(ISO_TIMESTAMP_TEXT), t.try_cast("timestamp"))


def parse_date(c: Column | str) -> Column:
    """``YYYY-MM-DD`` text as a date, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(ISO_DATE_TEXT), t.try_cast("date"))
