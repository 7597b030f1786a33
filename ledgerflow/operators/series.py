"""Calculations that walk along a series in order and keep a small state.

Spark deals out and sorts the rows; each task walks through its part one series after
another and holds only the state of the current one, however long the series is.
"""

from __future__ import annotations

import datetime as dt
import math
from bisect import bisect_left, insort
from collections import deque
from collections.abc import Callable, Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators import duck
from ledgerflow.operators.balances import BALANCE, DAY, ORG
from ledgerflow.operators.incremental import UPSERT_RAW_INVOICES_SQL
from ledgerflow.operators.staging import STAGED_INVOICES_SQL

ARROW_TYPES = {
    "long": pa.int64(), "double": pa.float64(), "string": pa.string(), "date": pa.date32(), "timestamp": pa.timestamp("us", "UTC"),
}
# Days after which a move weighs half in what is usual.
HALF_LIFE_DAYS = 30
MIN_MOVES, MIN_SPREAD, MAX_SCORE = 10, 0.01, 3.0

OPEN_OR_PAID = ("paid", "pending", "awaiting_payment", "open")
DOUBLE_DAYS = 7
# Largest difference of two amounts billed for the same thing, as a part of the larger one.
DOUBLE_SHARE = Decimal("0.01")
# Days after which a series of invoices is cut into a new part, so that a busy organization is dealt over many tasks.
PART_DAYS = 28


def walk(df: DataFrame, keys: list[str], order: list[str], new_state: Callable, step: Callable, result: str) -> DataFrame:
    """Run ``step(state, row) -> result tuple or None`` over each series of ``df`` in order.

    ``keys`` name the series, ``new_state()`` starts one, and ``result`` is the DDL of what ``step`` returns.
    """
    schema = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (field.split() for field in result.split(", "))])
    at = [df.columns.index(k) for k in keys]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = state = None
        for batch in batches:
            found = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                series = tuple(row[k] for k in at)
                if state is None or series != current:
                    current, state = series, new_state()
                if (out := step(state, row)) is not None:
                    found.append(out)
            values = list(zip(*found, strict=True)) or [()] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(v, type=f.type) for v, f in zip(values, schema, strict=True)], schema=schema)

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, result)


# ---------------------------------------------------------- unusual moves


class UsualMoves:
    """Mean and spread of an organization's moves, in which older ones weigh less and less."""

    def __init__(self):
        self.balance = self.day = None
        self.count, self.weight, self.mean, self.squares = 0, 0.0, 0.0, 0.0

    def fade(self, day) -> None:
        share = 0.5 ** ((day - self.day).days / HALF_LIFE_DAYS)
        self.weight *= share
        self.squares *= share

    def add(self, move: float) -> None:
        self.count += 1
        self.weight += 1
        before = move - self.mean
        self.mean += before / self.weight
        self.squares += before * (move - self.mean)


def _judge(usual: UsualMoves, row: tuple) -> tuple | None:
    org, day, balance = row
    found = None
    if usual.day is not None:
        move = balance - usual.balance
        usual.fade(day)
        spread = math.sqrt(usual.squares / usual.weight) if usual.count else 0.0
        if usual.count >= MIN_MOVES and spread >= MIN_SPREAD and abs(score := (move - usual.mean) / spread) > MAX_SCORE:
            found = (org, day, move, usual.mean, spread, score)
        usual.add(move)
    usual.day, usual.balance = day, balance
    return found


def balance_anomalies(balances: DataFrame) -> DataFrame:
    """Moves that are unusual for the organization itself.

    A move is judged by all earlier ones of its organization, which weigh half as much for
    every ``HALF_LIFE_DAYS`` that they lie back.  It is reported when it is more than ``MAX_SCORE`` spreads
    away from their mean.  Later days never change a row.
    """
    days = balances.where(F.col(DAY).isNotNull() & F.col(BALANCE).isNotNull()).select(ORG, DAY, BALANCE)
    result = f"{ORG} long, {DAY} date, move_usd double, expected_move_usd double, spread_usd double, score double"
    return walk(days, [ORG], [DAY], UsualMoves, _judge, result)


# -------------------------------------------------------- double invoices


class RecentAmounts:
    """Amounts of the last days in order, each with its latest invoices of two different ids."""

    def __init__(self):
        self.amounts: list[Decimal] = []
        self.latest: dict[Decimal, list[tuple]] = {}
        self.added: deque[tuple] = deque()

    def add(self, amount: Decimal, created_at, invoice_id: str) -> None:
        if amount not in self.latest:
            insort(self.amounts, amount)
        others = [x for x in self.latest.get(amount, []) if x[1] != invoice_id]
        self.latest[amount] = [(created_at, invoice_id), *others[:1]]
        self.added.append((created_at, amount))

    def forget_before(self, created_at) -> None:
        while self.added and self.added[0][0] < created_at:
            _, amount = self.added.popleft()
            if amount in self.latest and self.latest[amount][0][0] < created_at:
                del self.latest[amount]
                self.amounts.pop(bisect_left(self.amounts, amount))

    def closest(self, amount: Decimal, invoice_id: str, since) -> tuple | None:
        """``(difference, created_at, invoice id, amount)`` of the closest amount that another invoice has."""
        at, best = bisect_left(self.amounts, amount), None
        for places in (range(at, len(self.amounts)), range(at - 1, -1, -1)):
            for place in places:
                other = self.amounts[place]
                difference = abs(other - amount)
                if difference > DOUBLE_SHARE * max(other, amount) or best and difference > best[0]:
                    break
                matches = [x for x in self.latest[other] if x[1] != invoice_id and x[0] >= since]
                if matches:
                    found = (difference, *matches[0], other)
                    if best is None or difference < best[0] or found[1:3] > best[1:3]:
                        best = found
                    break
        return best


def suspected_double_invoices(staged: DataFrame, raw_id: str = "raw_id") -> DataFrame:
    """Invoices that repeat an earlier one: same organization and currency, nearly the same amount, within a week.

    Each is reported once, with the earlier invoice whose amount is closest, of these the latest, then
    the one with the highest id.  ``raw_id`` names the column with the id as delivered.  The series of an
    organization and currency is cut every ``PART_DAYS``; a part begins with the last
    week of the one before, only to be compared with.
    """
    week = dt.timedelta(days=DOUBLE_DAYS)
    rows = staged.where(
        F.col("status").isin(*OPEN_OR_PAID) & (F.col("amount_local_currency") > 0) & F.col(ORG).isNotNull()
        & F.col("currency").isNotNull() & F.col("created_at").isNotNull() & F.col(raw_id).isNotNull())
    day = F.unix_date(F.to_date("created_at"))
    part, later = F.floor(day / PART_DAYS), F.floor((day + DOUBLE_DAYS) / PART_DAYS)
    dealt = rows.select(
        ORG, "currency", F.explode(F.array_distinct(F.array(part, later))).alias("part"), part.alias("own_part"),
        "created_at", F.col(raw_id).alias("id"), "amount_local_currency")

    def compare(recent: RecentAmounts, row: tuple) -> tuple | None:
        org, currency, in_part, own_part, created_at, invoice_id, value = row
        amount = Decimal(repr(value))
        recent.forget_before(created_at - week)
        found = recent.closest(amount, invoice_id, created_at - week) if in_part == own_part else None
        recent.add(amount, created_at, invoice_id)
        return found and (invoice_id, org, currency, value, created_at, found[2], float(found[3]), found[1])

    result = (f"invoice_id string, {ORG} long, currency string, amount_local_currency double, created_at timestamp, "
              "matched_invoice_id string, matched_amount double, matched_created_at timestamp")
    return walk(dealt, [ORG, "currency", "part"], ["created_at", "id"], RecentAmounts, compare, result)


# Reference SQL (DuckDB): every pair of an organization's invoices compared.
SUSPECTED_DOUBLE_INVOICES_SQL = f"""
with compared as (
  select raw_id as invoice_id, organization_id, currency, amount_local_currency, created_at,
         cast(cast(amount_local_currency as varchar) as decimal(30,8)) as amount, row_number() over () as n
  from ({duck.over_invoices(duck.with_raw_columns(STAGED_INVOICES_SQL, "raw_id"),
                            f"select *, invoice_id as raw_id from ({UPSERT_RAW_INVOICES_SQL}) u")}) s
  where status in ('paid', 'pending', 'awaiting_payment', 'open') and amount_local_currency > 0
    and organization_id is not null and currency is not null and created_at is not null
)
select l.invoice_id, l.organization_id, l.currency, l.amount_local_currency, l.created_at,
       e.invoice_id as matched_invoice_id, e.amount_local_currency as matched_amount, e.created_at as matched_created_at
from compared l join compared e
  on l.organization_id = e.organization_id and l.currency = e.currency and l.invoice_id <> e.invoice_id
  and e.created_at >= l.created_at - interval 168 hour
  and (e.created_at < l.created_at or (e.created_at = l.created_at and e.invoice_id < l.invoice_id))
  and 100 * abs(l.amount - e.amount) <= greatest(l.amount, e.amount)
qualify row_number() over (partition by l.n order by abs(l.amount - e.amount), e.created_at desc, e.invoice_id desc) = 1
"""
