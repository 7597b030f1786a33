"""Exchange rates for invoices that came without a usable one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import usd_amount
from ledgerflow.operators import duck
from ledgerflow.operators.incremental import UPSERT_RAW_INVOICES_SQL
from ledgerflow.operators.staging import STAGED_INVOICES_SQL

# Currencies worth one US dollar.
DOLLAR_CURRENCIES = ("USD", "USDC")
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def currency_code() -> Column:
    """The currency without surrounding spaces and in upper case; NULL when blank."""
    code = F.translate(F.trim("currency"), LOWER, UPPER)
    return F.when(code != "", code)


def earlier_rates(staged: DataFrame) -> DataFrame:
    """``(code, created_at, earlier)``: for each currency and time without a usable rate, the last one not after it.

    Rates and questions are first reduced to one row for each currency and time.  A
    currency is then cut into hours, in which the last rate is looked up
    separately; an hour that begins without a rate takes the last one of the hours
    before it.  So no task holds a whole currency, only its list of hours.
    """
    code, usable = F.col("code"), F.col("fx_rate") > 0
    # At one time the highest invoice id gives the rate, then the highest rate; a missing id ranks lowest.
    offer = F.when(usable, F.struct("created_at", "invoice_id", "fx_rate"))
    times = (
        staged.select(currency_code().alias("code"), "created_at", "invoice_id", "fx_rate")
        .where(code.isNotNull() & ~code.isin(*DOLLAR_CURRENCIES) & F.col("created_at").isNotNull())
        .groupBy("code", "created_at")
        .agg(F.max(offer).alias("offer"), F.bool_or(~F.coalesce(usable, F.lit(False))).alias("asked"))
        .withColumn("hour", F.date_trunc("hour", "created_at"))
    )
    so_far = Window.partitionBy("code", "hour").orderBy("created_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = times.withColumn("within", F.last("offer", ignorenulls=True).over(so_far)).where("asked")
    before = Window.partitionBy("code").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = times.groupBy("code", "hour").agg(F.max("offer").alias("last"))
    carried = hours.select("code", "hour", F.last("last", ignorenulls=True).over(before).alias("carried"))
    return within.join(carried, ["code", "hour"]).select("code", "created_at", F.coalesce("within", "carried").alias("earlier"))


def fx_rate_as_of(staged: DataFrame) -> DataFrame:
    """Every invoice with the rate to use for it and where that came from.

    ``rate_source`` is ``own`` for a rate above 0, else ``fixed`` for dollar currencies, else
    ``earlier`` for the currency's last rate up to the invoice's time, else ``none``.
    Later invoices never change a row.
    """
    columns = ("invoice_id", "organization_id", "currency", "created_at", "amount_local_currency")
    own = F.coalesce(F.col("fx_rate") > 0, F.lit(False))
    rows = staged.withColumn("code", currency_code())
    fixed = F.coalesce(F.col("code").isin(*DOLLAR_CURRENCIES), F.lit(False))
    # Only rows that need an earlier rate have a key to join on.
    asked = rows.select(*columns, "fx_rate", F.when(~own & ~fixed, F.col("code")).alias("asked_code"), own.alias("own"), fixed.alias("fixed"))
    answers = earlier_rates(staged).select(F.col("code").alias("asked_code"), F.col("created_at").alias("asked_at"), "earlier")
    joined = asked.withColumn("asked_at", F.col("created_at")).join(answers, ["asked_code", "asked_at"], "left")
    source = F.when(F.col("own"), "own").when(F.col("fixed"), "fixed").when(F.col("earlier").isNotNull(), "earlier").otherwise("none")
    rate = F.when(F.col("own"), F.col("fx_rate")).when(F.col("fixed"), F.lit(1.0)).otherwise(F.col("earlier.fx_rate"))
    return joined.select(
        *columns, source.alias("rate_source"), rate.alias("fx_rate_used"), F.col("earlier.created_at").alias("rate_created_at")
    ).withColumn("amount_usd", usd_amount("amount_local_currency", "fx_rate_used"))


# Reference SQL (DuckDB): each missing rate looked up among all rows of its currency.
FX_RATE_AS_OF_SQL = f"""
with staged as (
  select *, nullif(upper(trim(currency)), '') as code, row_number() over () as n
  from ({duck.over_invoices(STAGED_INVOICES_SQL, UPSERT_RAW_INVOICES_SQL)}) s
),
asked as (
  select *, case when fx_rate > 0 then 'own' when code in ('USD', 'USDC') then 'fixed' end as known from staged
),
answers as (
  select a.n, o.created_at, o.fx_rate
  from asked a join asked o on a.known is null and a.code = o.code and o.fx_rate > 0 and o.created_at <= a.created_at
  qualify row_number() over (partition by a.n order by o.created_at desc, o.invoice_id desc nulls last, o.fx_rate desc) = 1
),
used as (
  select a.*, coalesce(a.known, case when w.n is null then 'none' else 'earlier' end) as rate_source,
         case a.known when 'own' then a.fx_rate when 'fixed' then 1.0 else w.fx_rate end as fx_rate_used,
         w.created_at as rate_created_at
  from asked a left join answers w on a.n = w.n
)
select invoice_id, organization_id, currency, created_at, amount_local_currency, rate_source, fx_rate_used, rate_created_at,
       {duck.round_exact("amount_local_currency / fx_rate_used", 2)} as amount_usd
from used
"""
