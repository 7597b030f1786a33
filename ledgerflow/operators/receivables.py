"""Money that organizations owe, and whether payments match what was invoiced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import usd_amount
from ledgerflow.functions.money import OWED_STATUSES, as_money
from ledgerflow.operators import duck
from ledgerflow.operators.balances import ORG
from ledgerflow.operators.incremental import UPSERT_RAW_INVOICES_SQL
from ledgerflow.operators.staging import STAGED_INVOICES_SQL

# Last day of age of each column but the last.
AGE_COLUMNS = {"owed_0_30_usd": 30, "owed_31_60_usd": 60, "owed_61_90_usd": 90, "owed_over_90_usd": None}


def receivables_aging(staged: DataFrame, as_of) -> DataFrame:
    """Per organization, the USD of unpaid invoices by age in days at ``as_of``; credits are not set off.

    Invoices dated after ``as_of`` count as new, undated ones have a column of their own, and
    an invoice without an amount counts but adds nothing.
    """
    day = F.to_date("created_at")
    age = F.datediff(F.to_date(F.lit(as_of).cast("timestamp")), day)
    owed, sums, low = as_money("amount_usd"), {}, None
    for name, high in AGE_COLUMNS.items():
        inside = F.lit(True) if low is None else age > low
        sums[name] = F.when(day.isNotNull() & inside & (F.lit(True) if high is None else age <= high), owed)
        low = high
    sums |= {"owed_undated_usd": F.when(day.isNull(), owed), "total_owed_usd": owed}
    return staged.where(F.col("status").isin(*OWED_STATUSES)).groupBy(ORG).agg(
        F.count(F.lit(1)).alias("nb_owed_invoices"),
        F.count_if(F.col("amount_usd").isNull()).alias("nb_without_amount"),
        F.min(day).alias("oldest_owed_day"),
        *[F.coalesce(F.sum(part).cast("double"), F.lit(0.0)).alias(name) for name, part in sums.items()],
    )


def payment_reconciliation(staged: DataFrame) -> DataFrame:
    """Per organization, the USD invoiced on paid invoices against the USD received for them.

    Internal invoices carry no payment and are left out.  Only invoices with both amounts are compared.
    """
    invoiced, received = as_money("amount_usd"), as_money(usd_amount("payment_amount", "fx_rate_payment"))
    both = F.col("has_payment") & invoiced.isNotNull() & received.isNotNull()
    paid = staged.where((F.col("status") == "paid") & ~F.col("payment_method").eqNullSafe("internal"))
    sums = paid.groupBy(ORG).agg(
        F.count(F.lit(1)).alias("nb_paid_invoices"),
        F.count_if(~F.col("has_payment")).alias("nb_without_payment"),
        F.count_if(F.col("has_payment") & ~both).alias("nb_not_comparable"),
        F.sum(F.when(both, invoiced)).alias("invoiced"),
        F.sum(F.when(both, received)).alias("received"),
    )
    return sums.select(
        ORG, "nb_paid_invoices", "nb_without_payment", "nb_not_comparable",
        F.col("invoiced").cast("double").alias("invoiced_usd"), F.col("received").cast("double").alias("received_usd"),
        (F.col("received") - F.col("invoiced")).cast("double").alias("difference_usd"),
    )


_CURRENT_INVOICES_SQL = duck.over_invoices(STAGED_INVOICES_SQL, UPSERT_RAW_INVOICES_SQL)

# Reference SQL (DuckDB): what is owed on 2024-07-04.
RECEIVABLES_AGING_SQL = f"""
with owed as (
  select organization_id, cast(created_at as date) as day, date '2024-07-04' - cast(created_at as date) as age,
         cast(amount_usd as decimal(28,2)) as usd
  from ({_CURRENT_INVOICES_SQL}) s where status in ('pending', 'awaiting_payment', 'open')
)
select organization_id, count(*) as nb_owed_invoices, count(*) filter (where usd is null) as nb_without_amount,
       min(day) as oldest_owed_day,
       cast(coalesce(sum(usd) filter (where age <= 30), 0) as double) as owed_0_30_usd,
       cast(coalesce(sum(usd) filter (where age between 31 and 60), 0) as double) as owed_31_60_usd,
       cast(coalesce(sum(usd) filter (where age between 61 and 90), 0) as double) as owed_61_90_usd,
       cast(coalesce(sum(usd) filter (where age > 90), 0) as double) as owed_over_90_usd,
       cast(coalesce(sum(usd) filter (where day is null), 0) as double) as owed_undated_usd,
       cast(coalesce(sum(usd), 0) as double) as total_owed_usd
from owed group by organization_id
"""

# Reference SQL (DuckDB): payments against invoices.
PAYMENT_RECONCILIATION_SQL = f"""
with paid as (
  select organization_id, has_payment, cast(amount_usd as decimal(28,2)) as invoiced,
         cast({duck.round_exact("case when fx_rate_payment <> 0 then payment_amount / fx_rate_payment end", 2)} as decimal(28,2)) as received
  from ({_CURRENT_INVOICES_SQL}) s where status = 'paid' and payment_method is distinct from 'internal'
),
marked as (select *, has_payment and invoiced is not null and received is not null as both_known from paid)
select organization_id, count(*) as nb_paid_invoices, count(*) filter (where not has_payment) as nb_without_payment,
       count(*) filter (where has_payment and not both_known) as nb_not_comparable,
       cast(sum(invoiced) filter (where both_known) as double) as invoiced_usd,
       cast(sum(received) filter (where both_known) as double) as received_usd,
       cast(sum(received - invoiced) filter (where both_known) as double) as difference_usd
from marked group by organization_id
"""
