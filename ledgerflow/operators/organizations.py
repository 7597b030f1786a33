"""Organization facts: invoice statistics, the organization dimension and roll-ups.

All statistics are one grouped aggregation per organization with map-side
partial aggregation, so the busiest organization is pre-reduced in every task
before the shuffle.  The newest invoice is a top-1-per-group window, which
Spark trims to one row per organization in each task before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import money_sum
from ledgerflow.operators import duck
from ledgerflow.operators.balances import CURRENT_BALANCE_SQL, ORG
from ledgerflow.operators.staging import STAGED_INVOICES_SQL, STAGED_ORGANIZATIONS_SQL

DEFAULT_TRAILING_DAYS = 30
LIFETIME_COLUMNS = (
    "first_invoice_created_at",
    "last_invoice_created_at",
    "total_nb_invoices",
    "total_nb_paid_invoices",
    "total_invoiced_amount_usd",
)
TRAILING_COLUMNS = ("nb_invoices_l30d", "nb_paid_invoices_l30d", "invoiced_amount_usd_l30d")
LAST_INVOICE_COLUMNS = (
    "last_invoice_id",
    "last_invoice_status",
    "last_invoice_payment_method",
    "last_invoice_amount_usd",
)
STATS_COLUMNS = (ORG,) + LIFETIME_COLUMNS + TRAILING_COLUMNS + LAST_INVOICE_COLUMNS


def _is_paid():
    return F.col("status") == "paid"


def _lifetime_measures():
    return [
        F.min("created_at").alias("first_invoice_created_at"),
        F.max("created_at").alias("last_invoice_created_at"),
        F.count(F.lit(1)).alias("total_nb_invoices"),
        F.count_if(_is_paid()).alias("total_nb_paid_invoices"),
        money_sum("amount_usd").alias("total_invoiced_amount_usd"),
    ]


def _trailing_measures(as_of, days: int):
    since = F.lit(as_of).cast("timestamp") - F.make_dt_interval(days=F.lit(days))
    recent = F.coalesce(F.col("created_at") > since, F.lit(False))
    return [
        F.count_if(recent).alias("nb_invoices_l30d"),
        F.count_if(recent & _is_paid()).alias("nb_paid_invoices_l30d"),
        money_sum(F.when(recent, F.col("amount_usd"))).alias("invoiced_amount_usd_l30d"),
    ]


def lifetime_invoice_stats(staged: DataFrame) -> DataFrame:
    """Per organization: first and last invoice time, counts and unsigned USD total."""
    return staged.groupBy(ORG).agg(*_lifetime_measures())


def trailing_invoice_stats(staged: DataFrame, as_of, days: int = DEFAULT_TRAILING_DAYS) -> DataFrame:
    """Per organization: count, paid count and USD total of invoices created after ``as_of - days``.

    There is no upper bound, so invoices dated after ``as_of`` count as recent.
    """
    return staged.groupBy(ORG).agg(*_trailing_measures(as_of, days))


def last_invoice(staged: DataFrame) -> DataFrame:
    """Each organization's newest invoice (an undated invoice counts as newest).

    Ties go to the highest invoice id, then status, method and amount.
    """
    newest_first = Window.partitionBy(ORG).orderBy(
        F.col("created_at").desc_nulls_first(),
        F.col("invoice_id").desc_nulls_last(),
        F.col("status").desc_nulls_last(),
        F.col("payment_method").desc_nulls_last(),
        F.col("amount_usd").desc_nulls_last(),
    )
    return (
        staged.where(F.col(ORG).isNotNull())
        .select(ORG, "invoice_id", "status", "payment_method", "amount_usd", "created_at")
        .withColumn("_rn", F.row_number().over(newest_first))
        .where(F.col("_rn") == 1)
        .select(
            ORG,
            F.col("invoice_id").alias("last_invoice_id"),
            F.col("status").alias("last_invoice_status"),
            F.col("payment_method").alias("last_invoice_payment_method"),
            F.col("amount_usd").alias("last_invoice_amount_usd"),
        )
    )


def organization_invoice_stats(staged: DataFrame, as_of, days: int = DEFAULT_TRAILING_DAYS) -> DataFrame:
    """Lifetime and trailing statistics and the newest invoice, in one pass over the invoices.

    The newest invoice is the greatest in the order of ``last_invoice``.  Invoices without an
    organization form a group that has no newest invoice.
    """
    parts = {"id": "invoice_id", "status": "status", "payment_method": "payment_method", "amount_usd": "amount_usd"}
    newest = F.max(F.struct(F.col("created_at").isNull().alias("undated"), "created_at", *parts.values())).alias("newest")
    stats = staged.groupBy(ORG).agg(*_lifetime_measures(), *_trailing_measures(as_of, days), newest)
    last = [F.when(F.col(ORG).isNotNull(), F.col(f"newest.{c}")).alias(f"last_invoice_{name}") for name, c in parts.items()]
    return stats.select("*", *last).select(*STATS_COLUMNS)


def dim_organizations(orgs: DataFrame, stats: DataFrame, current: DataFrame) -> DataFrame:
    """The organization table: one row per staged organization row with its invoice facts.

    Organizations without invoices get NULL invoice columns (counts included)
    and a NULL balance; invoices of unknown organizations do not appear.
    """
    cur = current.select(ORG, "current_financial_balance_usd")
    return (
        orgs.join(stats, ORG, "left")
        .join(cur, ORG, "left")
        .select(
            ORG,
            "legal_entity_country_code",
            "count_total_contracts_active",
            "first_payment_date",
            "last_payment_date",
            *STATS_COLUMNS[1:],
            "current_financial_balance_usd",
            "created_at",
        )
    )


def balance_by_country(dim: DataFrame) -> DataFrame:
    """Organizations, invoicing organizations, balances and invoiced totals per country."""
    return dim.groupBy("legal_entity_country_code").agg(
        F.count(F.lit(1)).alias("nb_organizations"),
        F.count("total_nb_invoices").alias("nb_invoicing_organizations"),
        money_sum("current_financial_balance_usd").alias("total_current_balance_usd"),
        money_sum("total_invoiced_amount_usd").alias("total_invoiced_amount_usd"),
        F.sum("count_total_contracts_active").alias("total_active_contracts"),
    )


def dormant_balances(dim: DataFrame, as_of) -> DataFrame:
    """Organizations with a non-zero balance and no invoice in the trailing window."""
    as_of_day = F.to_date(F.lit(as_of).cast("timestamp"))
    return dim.where(
        (F.col("current_financial_balance_usd") != 0) & (F.col("nb_invoices_l30d") == 0)
    ).select(
        ORG,
        "legal_entity_country_code",
        "current_financial_balance_usd",
        "last_invoice_created_at",
        F.datediff(as_of_day, F.to_date("last_invoice_created_at")).alias("days_since_last_invoice"),
    )


def orphan_invoice_balances(staged: DataFrame, orgs: DataFrame, current: DataFrame) -> DataFrame:
    """Invoices billed to organizations missing from the organization table.

    Invoices are aggregated per organization first (partial aggregation), so
    the anti join against the organization table sees one row per
    organization however many invoices it has.
    """
    known = orgs.where(F.col(ORG).isNotNull()).select(ORG).distinct()
    per_org = (
        staged.where(F.col(ORG).isNotNull())
        .groupBy(ORG)
        .agg(
            F.count(F.lit(1)).alias("nb_invoices"),
            money_sum("amount_usd").alias("total_amount_usd"),
            F.min("created_at").alias("first_invoice_created_at"),
            F.max("created_at").alias("last_invoice_created_at"),
        )
    )
    orphans = per_org.join(known, ORG, "left_anti")
    return orphans.join(current.select(ORG, "current_financial_balance_usd"), ORG, "left")


def latest_organization_versions(staged_with_load: DataFrame) -> DataFrame:
    """Each organization's most recently loaded version (staged columns plus ``loaded_at``)."""
    newest = Window.partitionBy(ORG).orderBy(
        F.col("loaded_at").desc_nulls_last(),
        F.col("count_total_contracts_active").desc_nulls_last(),
        F.col("last_payment_date").desc_nulls_last(),
        F.col("created_at").desc_nulls_last(),
        F.col("legal_entity_country_code").desc_nulls_last(),
        F.col("first_payment_date").desc_nulls_last(),
    )
    return (
        staged_with_load.where(F.col(ORG).isNotNull())
        .withColumn("_rn", F.row_number().over(newest))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


_STATS_SQL_TEMPLATE = """
with stg as ({staged}),
agg as (
  select organization_id,
         min(created_at) as first_invoice_created_at, max(created_at) as last_invoice_created_at,
         count(*) as total_nb_invoices,
         count(*) filter (where status = 'paid') as total_nb_paid_invoices,
         cast(sum(cast(amount_usd as decimal(28,2))) as double) as total_invoiced_amount_usd,
         count(*) filter (where created_at > timestamp '2024-06-01 00:00:00') as nb_invoices_l30d,
         count(*) filter (where created_at > timestamp '2024-06-01 00:00:00' and status = 'paid') as nb_paid_invoices_l30d,
         cast(sum(cast(amount_usd as decimal(28,2))) filter (where created_at > timestamp '2024-06-01 00:00:00') as double)
           as invoiced_amount_usd_l30d
  from stg group by organization_id
),
last as (
  select organization_id, invoice_id as last_invoice_id, status as last_invoice_status,
         payment_method as last_invoice_payment_method, amount_usd as last_invoice_amount_usd
  from (
    select *, row_number() over (partition by organization_id
                                 order by created_at desc nulls first, invoice_id desc nulls last,
                                          status desc nulls last, payment_method desc nulls last,
                                          amount_usd desc nulls last) as rn
    from stg where organization_id is not null
  ) t where rn = 1
)
"""

# Reference SQL (DuckDB): newest invoice per organization.
LAST_INVOICE_SQL = _STATS_SQL_TEMPLATE.format(staged=STAGED_INVOICES_SQL) + "select * from last"

# Reference SQL (DuckDB): lifetime statistics.
LIFETIME_INVOICE_STATS_SQL = _STATS_SQL_TEMPLATE.format(staged=STAGED_INVOICES_SQL) + """
select organization_id, first_invoice_created_at, last_invoice_created_at, total_nb_invoices,
       total_nb_paid_invoices, total_invoiced_amount_usd from agg
"""

# Reference SQL (DuckDB): trailing 30-day statistics as of 2024-07-01.
TRAILING_INVOICE_STATS_SQL = _STATS_SQL_TEMPLATE.format(staged=STAGED_INVOICES_SQL) + """
select organization_id, nb_invoices_l30d, nb_paid_invoices_l30d, invoiced_amount_usd_l30d from agg
"""

# Reference SQL (DuckDB): lifetime, trailing and newest-invoice statistics.
ORGANIZATION_INVOICE_STATS_SQL = _STATS_SQL_TEMPLATE.format(staged=STAGED_INVOICES_SQL) + """
select agg.*, last.last_invoice_id, last.last_invoice_status, last.last_invoice_payment_method,
       last.last_invoice_amount_usd
from agg left join last on agg.organization_id = last.organization_id
"""

# Reference SQL (DuckDB): the organization dimension.
DIM_ORGANIZATIONS_SQL = f"""
select o.organization_id, o.legal_entity_country_code, o.count_total_contracts_active,
       o.first_payment_date, o.last_payment_date,
       s.first_invoice_created_at, s.last_invoice_created_at, s.total_nb_invoices, s.total_nb_paid_invoices,
       s.total_invoiced_amount_usd, s.nb_invoices_l30d, s.nb_paid_invoices_l30d, s.invoiced_amount_usd_l30d,
       s.last_invoice_id, s.last_invoice_status, s.last_invoice_payment_method, s.last_invoice_amount_usd,
       c.current_financial_balance_usd, o.created_at
from ({STAGED_ORGANIZATIONS_SQL}) o
left join ({ORGANIZATION_INVOICE_STATS_SQL}) s on o.organization_id = s.organization_id
left join ({CURRENT_BALANCE_SQL}) c on o.organization_id = c.organization_id
"""

BALANCE_BY_COUNTRY_SQL = f"""
select legal_entity_country_code, count(*) as nb_organizations,
       count(total_nb_invoices) as nb_invoicing_organizations,
       cast(sum(cast(current_financial_balance_usd as decimal(28,2))) as double) as total_current_balance_usd,
       cast(sum(cast(total_invoiced_amount_usd as decimal(28,2))) as double) as total_invoiced_amount_usd,
       cast(sum(count_total_contracts_active) as bigint) as total_active_contracts
from ({DIM_ORGANIZATIONS_SQL}) d group by legal_entity_country_code
"""

DORMANT_BALANCES_SQL = f"""
select organization_id, legal_entity_country_code, current_financial_balance_usd, last_invoice_created_at,
       cast(date_diff('day', cast(last_invoice_created_at as date), date '2024-07-01') as integer)
         as days_since_last_invoice
from ({DIM_ORGANIZATIONS_SQL}) d
where current_financial_balance_usd <> 0 and nb_invoices_l30d = 0
"""

ORPHAN_INVOICE_BALANCES_SQL = f"""
with stg as ({STAGED_INVOICES_SQL}),
orgs as (select distinct organization_id from ({STAGED_ORGANIZATIONS_SQL}) o where organization_id is not null)
select s.organization_id, count(*) as nb_invoices,
       cast(sum(cast(amount_usd as decimal(28,2))) as double) as total_amount_usd,
       min(created_at) as first_invoice_created_at, max(created_at) as last_invoice_created_at,
       any_value(c.current_financial_balance_usd) as current_financial_balance_usd
from stg s
left join ({CURRENT_BALANCE_SQL}) c on c.organization_id = s.organization_id
where s.organization_id is not null and s.organization_id not in (select organization_id from orgs)
group by s.organization_id
"""

# Reference SQL (DuckDB): newest loaded version of each organization.
LATEST_ORGANIZATION_VERSIONS_SQL = f"""
select * exclude (rn) from (
  select *, row_number() over (partition by organization_id
                               order by loaded_at desc nulls last, count_total_contracts_active desc nulls last,
                                        last_payment_date desc nulls last, created_at desc nulls last,
                                        legal_entity_country_code desc nulls last,
                                        first_payment_date desc nulls last) as rn
  from (
    select {duck.whole("organization_id")} as organization_id,
           {duck.whole("legal_entity_country_code")} as legal_entity_country_code,
           {duck.whole("count_total_contracts_active")} as count_total_contracts_active,
           {duck.date("first_payment_date")} as first_payment_date,
           {duck.date("last_payment_date")} as last_payment_date,
           {duck.timestamp("created_date")} as created_at,
           loaded_at
    from raw_organizations
  ) o
  where organization_id is not null
) t where rn = 1
"""
