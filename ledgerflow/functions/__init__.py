"""Column expressions shared by all operators: text parsing, money and keys."""

from ledgerflow.functions.money import (
    balance_contribution,
    money_sum,
    round_half_up,
    surrogate_key,
    usd_amount,
)
from ledgerflow.functions.parsing import (
    parse_date,
    parse_double,
    parse_timestamp,
    parse_whole_number,
)

__all__ = [
    "balance_contribution",
    "money_sum",
    "parse_date",
    "parse_double",
    "parse_timestamp",
    "parse_whole_number",
    "round_half_up",
    "surrogate_key",
    "usd_amount",
]
