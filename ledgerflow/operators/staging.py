"""Staging: type raw invoice and organization text.

Staging keeps every raw row: nothing is dropped or deduplicated, so the data
checks downstream can see every defect.  Amounts become doubles, ids 64-bit
integers, times UTC timestamps; text that does not parse becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import (
    parse_date,
    parse_double,
    parse_timestamp,
    parse_whole_number,
    usd_amount,
)
from ledgerflow.operators import duck

STAGED_INVOICE_COLUMNS = (
    "invoice_id",
    "organization_id",
    "parent_invoice_id",
    "transaction_id",
    "type",
    "status",
    "payment_method",
    "amount_local_currency",
    "currency",
    "fx_rate",
    "amount_usd",
    "has_payment",
    "payment_amount",
    "payment_currency",
    "fx_rate_payment",
    "created_at",
)
STAGED_ORGANIZATION_COLUMNS = (
    "organization_id",
    "legal_entity_country_code",
    "count_total_contracts_active",
    "first_payment_date",
    "last_payment_date",
    "created_at",
)


def stage_invoices(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type raw invoice text into the sixteen staged columns, one row per raw row.

    ``keep`` names raw columns to carry along unchanged after the staged ones
    (``loaded_at`` for load monitoring).
    """
    amount = parse_double("amount")
    fx_rate = parse_double("fx_rate")
    payment_amount = parse_double("payment_amount")
    typed = raw.select(
        parse_whole_number("invoice_id").alias("invoice_id"),
        parse_whole_number("organization_id").alias("organization_id"),
        parse_whole_number("parent_invoice_id").alias("parent_invoice_id"),
        parse_whole_number("transaction_id").alias("transaction_id"),
        parse_whole_number("type").alias("type"),
        F.col("status"),
        F.col("payment_method"),
        amount.alias("amount_local_currency"),
        F.col("currency"),
        fx_rate.alias("fx_rate"),
        payment_amount.alias("payment_amount"),
        F.col("payment_currency"),
        parse_double("fx_rate_payment").alias("fx_rate_payment"),
        parse_timestamp("created_at").alias("created_at"),
        *[F.col(k) for k in keep],
    )
    return typed.select(
        *STAGED_INVOICE_COLUMNS[:10],
        usd_amount("amount_local_currency", "fx_rate").alias("amount_usd"),
        F.col("payment_amount").isNotNull().alias("has_payment"),
        *STAGED_INVOICE_COLUMNS[12:],
        *keep,
    )


def stage_organizations(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type raw organization text into the six staged columns, one row per raw row."""
    return raw.select(
        parse_whole_number("organization_id").alias("organization_id"),
        parse_whole_number("legal_entity_country_code").alias("legal_entity_country_code"),
        parse_whole_number("count_total_contracts_active").alias("count_total_contracts_active"),
        parse_date("first_payment_date").alias("first_payment_date"),
        parse_date("last_payment_date").alias("last_payment_date"),
        parse_timestamp("created_date").alias("created_at"),
        *[F.col(k) for k in keep],
    )


def convert_to_usd(staged: DataFrame) -> DataFrame:
    """Each staged invoice's amount in USD next to its local amount and rate."""
    return staged.select("invoice_id", "currency", "amount_local_currency", "fx_rate", "amount_usd")


def flag_has_payment(staged: DataFrame) -> DataFrame:
    """Which invoice rows carry a parseable payment amount (zero included)."""
    return staged.select("invoice_id", "payment_amount", "has_payment")


# Reference SQL (DuckDB): staged invoices over the view raw_invoices.
STAGED_INVOICES_SQL = f"""
select invoice_id, organization_id, parent_invoice_id, transaction_id, type, status, payment_method,
       amount_local_currency, currency, fx_rate,
       {duck.round_exact("case when fx_rate <> 0 then amount_local_currency / fx_rate end", 2)} as amount_usd,
       payment_amount is not null as has_payment,
       payment_amount, payment_currency, fx_rate_payment, created_at
from (
  select {duck.whole("invoice_id")} as invoice_id,
         {duck.whole("organization_id")} as organization_id,
         {duck.whole("parent_invoice_id")} as parent_invoice_id,
         {duck.whole("transaction_id")} as transaction_id,
         {duck.whole("type")} as type,
         status, payment_method,
         {duck.double("amount")} as amount_local_currency,
         currency,
         {duck.double("fx_rate")} as fx_rate,
         {duck.double("payment_amount")} as payment_amount,
         payment_currency,
         {duck.double("fx_rate_payment")} as fx_rate_payment,
         {duck.timestamp("created_at")} as created_at
  from raw_invoices
) typed
"""

# Reference SQL (DuckDB): staged organizations over the view raw_organizations.
STAGED_ORGANIZATIONS_SQL = f"""
select {duck.whole("organization_id")} as organization_id,
       {duck.whole("legal_entity_country_code")} as legal_entity_country_code,
       {duck.whole("count_total_contracts_active")} as count_total_contracts_active,
       {duck.date("first_payment_date")} as first_payment_date,
       {duck.date("last_payment_date")} as last_payment_date,
       {duck.timestamp("created_date")} as created_at
from raw_organizations
"""

CONVERT_TO_USD_SQL = f"""
select invoice_id, currency, amount_local_currency, fx_rate, amount_usd
from ({STAGED_INVOICES_SQL}) stg
"""

FLAG_HAS_PAYMENT_SQL = f"""
select invoice_id, payment_amount, has_payment
from ({STAGED_INVOICES_SQL}) stg
"""
