"""Money arithmetic, balance signs and the daily surrogate key."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses whose amount is still owed and adds to an organization's balance.
OWED_STATUSES = ("pending", "awaiting_payment", "open")
# Statuses whose amount is given back and subtracts from the balance.
CREDIT_STATUSES = ("credited", "refunded")
# Exact decimal type used to add up cent amounts, so sums never depend on the
# order in which partitions are combined.
MONEY_DECIMAL = "decimal(28,2)"
# Text that stands for a NULL part of a surrogate key (the dbt_utils convention).
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, scale: int) -> Column:
    """Round half up (``F.round``, not banker's ``bround``)."""
    return F.round(_col(c), scale)


def usd_amount(amount: Column | str, fx_rate: Column | str) -> Column:
    """Local amount divided by the rate (local units per USD), rounded to cents.

    NULL when either side is NULL or the rate is 0.
    """
    rate = _col(fx_rate)
    return F.round(F.when(rate != 0, _col(amount) / rate), 2)


def as_money(c: Column | str) -> Column:
    """An amount in exact cents; NULL, like text that is no number, when it has more digits than ``MONEY_DECIMAL``."""
    return _col(c).try_cast(MONEY_DECIMAL)


def money_sum(c: Column | str) -> Column:
    """Exact sum of cent amounts as a double; NULL when every value is NULL."""
    return F.sum(as_money(c)).cast("double")


def balance_contribution(
    status: Column | str,
    amount_usd: Column | str,
    owed: Iterable[str] = OWED_STATUSES,
    credit: Iterable[str] = CREDIT_STATUSES,
) -> Column:
    """Signed effect of an invoice on its organization's balance.

    Owed statuses add the USD amount, credits subtract it, every other status
    (NULL and unknown text included) counts 0.  Matching is exact, so ``'Open'``
    and ``'pending '`` count 0.  A matching status with a NULL amount gives NULL.
    """
    s, a = _col(status), _col(amount_usd)
    return (
        F.when(s.isin(list(owed)), a)
        .when(s.isin(list(credit)), -a)
        .otherwise(F.lit(0.0))
    )


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text joined by ``-``; NULL parts use a placeholder."""
    texts = [F.coalesce(_col(p).cast("string"), F.lit(NULL_KEY_PART)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))
