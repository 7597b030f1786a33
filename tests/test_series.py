"""Unusual moves and double invoices against plain loops over all earlier rows."""

import datetime as dt
import math
import random

import pytest

from ledgerflow.operators import series

BALANCES = "organization_id long, date_day date, financial_balance_usd double"


def _expected(rows):
    """Every move judged by a loop over all earlier moves of its organization."""
    found = {}
    for org in {r[0] for r in rows}:
        days = sorted((d, b) for o, d, b in rows if o == org and d is not None and b is not None)
        moves = [(day, b - a) for (_, a), (day, b) in zip(days, days[1:], strict=False)]
        for i, (day, move) in enumerate(moves):
            weights = [0.5 ** ((day - d).days / 30) for d, _ in moves[:i]]
            if i < 10:
                continue
            mean = sum(w * m for w, (_, m) in zip(weights, moves, strict=False)) / sum(weights)
            spread = math.sqrt(sum(w * (m - mean) ** 2 for w, (_, m) in zip(weights, moves, strict=False)) / sum(weights))
            if spread >= 0.01 and abs((move - mean) / spread) > 3:
                found[org, day] = (move, mean, spread, (move - mean) / spread)
    return found


def test_unusual_moves_equal_a_plain_loop(spark):
    pick, start = random.Random(2), dt.date(2024, 1, 1)
    rows = []
    for org in (1, 2, 3, None):
        balance = 0.0 if org != 3 else 1e12
        for day in sorted(pick.sample(range(400), 150)):
            balance += pick.choice([0, 1, -1, 2.5, 300]) if org != 2 else 0
            rows.append((org, start + dt.timedelta(days=day), round(balance, 2)))
    rows += [(1, None, 5.0), (4, start, None), (4, start, 3.0)]
    got = {(r.organization_id, r.date_day): tuple(r)[2:] for r in series.balance_anomalies(spark.createDataFrame(rows, BALANCES)).collect()}
    want = _expected(rows)
    assert want and got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, rel=1e-6, abs=1e-6)


def test_no_move_without_balances(spark):
    assert series.balance_anomalies(spark.createDataFrame([], BALANCES)).collect() == []


def test_doubles_equal_all_pairs_across_parts(spark):
    pick, start = random.Random(4), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(f"{pick.randint(1, 250)}", pick.choice([1, 1, 1, 2]), pick.choice(["paid", "open", "void"]), pick.choice(["EUR", "eur", None]),
             pick.choice([100.0, 100.5, 101.0, 101.01, 99.0, 99.5, 50.0, 0.0]), start + dt.timedelta(hours=pick.randint(0, 2400)))
            for _ in range(600)]
    kind = "raw_id string, organization_id long, status string, currency string, amount_local_currency double, created_at timestamp"
    got = series.suspected_double_invoices(spark.createDataFrame(rows, kind)).collect()
    compared = [r for r in rows if r[2] != "void" and r[3] and r[4] > 0]
    want = []
    for r in compared:
        earlier = [e for e in compared if e[1] == r[1] and e[3] == r[3] and e[0] != r[0] and (e[5], e[0]) < (r[5], r[0])
                   and r[5] - e[5] <= dt.timedelta(days=7) and 100 * round(abs(e[4] - r[4]), 2) <= max(e[4], r[4])]
        if earlier:
            nearest = min(round(abs(e[4] - r[4]), 2) for e in earlier)
            e = max((e for e in earlier if round(abs(e[4] - r[4]), 2) == nearest), key=lambda e: (e[5], e[0]))
            want.append((r[0], r[1], r[3], r[4], r[5].replace(tzinfo=None), e[0], e[4], e[5].replace(tzinfo=None)))
    assert want and sorted(map(tuple, got)) == sorted(want)
