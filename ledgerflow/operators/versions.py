"""What was known when: invoice versions over time, and reports as they stood at an earlier run.

An invoice is delivered again when it changes, so every delivery holds from its load
time until the next delivery of the same invoice id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions import balance_contribution
from ledgerflow.functions.money import CREDIT_STATUSES, as_money
from ledgerflow.operators import duck
from ledgerflow.operators.alerts import DEFAULT_THRESHOLD, balance_alerts
from ledgerflow.operators.balances import _CONTRIBUTION_SQL, BALANCE, DAY, ORG, day_order, fractional_change
from ledgerflow.operators.staging import STAGED_INVOICES_SQL, stage_invoices
from ledgerflow.sources.tables import INVOICE_SOURCE_COLUMNS, LOADED_AT, RAW_INVOICE_COLUMNS

KEY = "invoice_id"
REPLACED_AT = "replaced_at"
# Hours from the end of a day to the alert run that reports it.
RUN_HOURS = 6
VERSION_COLUMNS = (*INVOICE_SOURCE_COLUMNS, "version", "valid_from")


def contributions_until_replaced(deliveries: DataFrame) -> DataFrame:
    """The contribution of each distinct raw row, with the load time of its invoice's next delivery (NULL for the newest).

    Rows without a load time were never known to any run and are left out.  Rows are typed
    before they are brought together by invoice, so that only a few short columns are sorted;
    a digest of the raw row tells copies from different rows.
    """
    row = F.unhex(F.md5(F.to_json(F.struct(*INVOICE_SOURCE_COLUMNS))))
    known = deliveries.where(F.col(LOADED_AT).isNotNull()).withColumns({"id": F.col(KEY), "_row": row})
    contributions = stage_invoices(known, keep=("id", LOADED_AT, "_row")).select(
        ORG, "id", "status", F.to_date("created_at").alias("own_day"), as_money(balance_contribution("status", "amount_usd")).alias("c"),
        LOADED_AT, F.unix_micros(LOADED_AT).alias("_at"), "_row")
    newest_first = Window.partitionBy("id").orderBy(F.col("_at").desc())
    copies = Window.partitionBy("id").orderBy(F.col("_at").desc(), "_row")
    is_copy = (F.lag("_at").over(copies) == F.col("_at")) & (F.lag("_row").over(copies) == F.col("_row"))
    distinct = contributions.withColumn("_copy", F.coalesce(is_copy, F.lit(False))).where(~F.col("_copy"))
    later = newest_first.rangeBetween(Window.unboundedPreceding, -1)
    return distinct.withColumn(REPLACED_AT, F.min(LOADED_AT).over(later)).drop("_at", "_row", "_copy")


def _first_night(loaded_at: str, run_hours: int) -> Column:
    """The first day whose alert run knows a row loaded at that time."""
    return F.date_add(F.to_date(F.col(loaded_at) - F.make_dt_interval(F.lit(0), F.lit(24 + run_hours))), 1)


def replay_nightly_alerts(
    deliveries: DataFrame, threshold: float = DEFAULT_THRESHOLD, run_hours: int = RUN_HOURS
) -> DataFrame:
    """The alerts that each night's run would have sent for its day, from only the rows loaded by then.

    No night is rebuilt.  Every delivery adds its contribution to the balance from the
    first night that knew it, and takes it away from the first night that knew the next
    delivery; it counts towards a day's previous balance from the day after its own
    at the earliest.  One running sum over these changes holds the previous balance
    of every night, and the day's own contributions as known that night make the move.
    """
    rows = contributions_until_replaced(deliveries).select(
        ORG, "own_day", F.coalesce("c", F.lit(0)).cast("decimal(28,2)").alias("c"), F.col("c").isNotNull().cast("long").alias("n"),
        _first_night(LOADED_AT, run_hours).alias("since"), _first_night(REPLACED_AT, run_hours).alias("until"),
    ).where(F.col("own_day").isNotNull() & ~F.col("since").eqNullSafe(F.col("until")))
    day, next_day = F.col("own_day"), F.date_add("own_day", 1)
    own = (F.col("since") <= day) & (F.col("until").isNull() | (F.col("until") > day))
    none, nothing = F.lit(0).cast("decimal(28,2)"), F.lit(0).cast("long")

    def change(at: Column, c: Column, n: Column, own_c: Column, own_n: Column, own_rows: Column) -> Column:
        parts = {DAY: at, "c": c, "n": n, "own_c": own_c, "own_n": own_n, "own_rows": own_rows}
        return F.struct(*[part.alias(name) for name, part in parts.items()])

    changes = F.array(
        change(F.greatest(next_day, "since"), F.col("c"), F.col("n"), none, nothing, nothing),
        F.when(F.col("until").isNotNull(), change(
            F.greatest(next_day, "until"), (-F.col("c")).cast("decimal(28,2)"), -F.col("n"), none, nothing, nothing)),
        F.when(own, change(day, none, nothing, F.col("c"), F.col("n"), F.lit(1).cast("long"))),
    )
    sums = [F.sum(f"x.{name}").alias(name) for name in ("c", "n", "own_c", "own_n", "own_rows")]
    daily = rows.select(ORG, F.explode(F.array_compact(changes)).alias("x")).groupBy(ORG, F.col(f"x.{DAY}").alias(DAY)).agg(*sums)
    running = day_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before, n_before = F.sum("c").over(running), F.sum("n").over(running)
    nights = daily.select(ORG, DAY, "own_rows", "own_c", "own_n", before.alias("before"), n_before.alias("n_before")).where("own_rows > 0")
    balances = nights.select(
        ORG, DAY,
        F.when(F.col("n_before") + F.col("own_n") > 0, F.col("before") + F.col("own_c")).cast("double").alias(BALANCE),
        F.when(F.col("n_before") > 0, F.col("before")).cast("double").alias("previous_financial_balance_usd"),
    )
    return balance_alerts(balances.withColumn("pct_change_financial_balance", fractional_change()), threshold)


MOVEMENTS = ("new_usd", "paid_usd", "credited_usd", "other_usd")


def monthly_roll_forward(deliveries: DataFrame, first_month: dt.date, months: int) -> DataFrame:
    """Each organization's balance month by month, explained by what happened to its invoices.

    Both balances of a month are those known at its start and at its end.  A delivery enters at the end of the
    month in which it was loaded, and leaves at the end of the month in which the next one was.  The
    difference goes to ``new_usd`` for invoices that no earlier month had, else to ``paid_usd`` or
    ``credited_usd`` when all of the invoice's newest rows have such a status, else to ``other_usd``.
    """
    enters, leaves = (F.trunc(c, "month") for c in (LOADED_AT, REPLACED_AT))
    c = F.coalesce("c", F.lit(0)).cast("decimal(28,2)")
    spans = contributions_until_replaced(deliveries).select(ORG, "id", "status", c.alias("c"), enters.alias("enters"), leaves.alias("leaves"),
                          F.min(enters).over(Window.partitionBy("id")).alias("first")).where(~F.col("enters").eqNullSafe(F.col("leaves")))
    entry = F.struct(F.col("enters").alias("month"), F.col("c"), F.lit(1).alias("n"))
    exit_ = F.when(F.col("leaves").isNotNull(), F.struct(
        F.col("leaves").alias("month"), (-F.col("c")).cast("decimal(28,2)").alias("c"), F.lit(-1).alias("n")))
    changes = spans.select(ORG, "id", "status", "first", F.explode(F.array_compact(F.array(entry, exit_))).alias("x")) \
        .select(ORG, "id", "status", "first", "x.*")
    newest = Window.partitionBy("id", "month")

    def all_have(*statuses: str) -> Column:
        has = F.coalesce(F.col("status").isin(*statuses), F.lit(False))
        return F.min(F.when(F.col("n") > 0, has)).over(newest)

    kind = F.when(F.col("month") == F.col("first"), "new_usd").when(all_have("paid"), "paid_usd") \
        .when(all_have(*CREDIT_STATUSES), "credited_usd").otherwise("other_usd")
    moved = changes.withColumn("kind", kind).select(
        ORG, "month", "c", "n", *[F.when(F.col("kind") == m, F.col("c")).alias(m) for m in MOVEMENTS])
    sums = moved.groupBy(ORG, "month").agg(*[F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in ("c", "n", *MOVEMENTS)])
    in_order = Window.partitionBy(ORG).orderBy("month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = sums.select("*", F.sum("c").over(so_far).alias("closing"), F.sum("n").over(so_far).alias("held"),
                         F.add_months(F.lead("month").over(in_order), -1).alias("until"))
    # A month in which nothing moved repeats the closing balance of the one before it.
    last_month = F.add_months(F.lit(first_month), months - 1)
    start, end = F.greatest(F.add_months("month", 1), F.lit(first_month)), F.least("until", last_month)
    quiet = F.when(start <= end, F.sequence(start, end, F.make_ym_interval(F.lit(0), F.lit(1))))
    shown = F.concat(F.array("month"), F.coalesce(quiet, F.array().cast("array<date>")))
    each_month = totals.select(
        ORG, "c", "n", *MOVEMENTS, "closing", "held", F.col("month").alias("moved_in"), F.explode(shown).alias("month"))

    def moved_now(name: str) -> Column:
        return F.when(F.col("month") == F.col("moved_in"), F.col(name)).otherwise(F.lit(0))

    either = (F.col("held") > 0) | (F.col("held") - moved_now("n") > 0)
    return each_month.where(either & F.col("month").between(F.lit(first_month), last_month)).select(
        "month", ORG, (F.col("closing") - moved_now("c")).cast("double").alias("opening_balance_usd"),
        *[moved_now(m).cast("double").alias(m) for m in MOVEMENTS], F.col("closing").cast("double").alias("closing_balance_usd"))


def invoice_versions(deliveries: DataFrame) -> DataFrame:
    """The rows of every delivery that changed its invoice, numbered per invoice id from 1 in load order.

    A delivery is the set of distinct rows of one id and load time.  It changes nothing
    when it has as many rows as the delivery before it and each of them stood there too.
    The sets are compared row by row with windows, so no set is gathered in one place.
    """
    by_key = Window.partitionBy(KEY)
    rows = deliveries.select(*RAW_INVOICE_COLUMNS).withColumn("_nth", F.dense_rank().over(by_key.orderBy(LOADED_AT))).dropDuplicates()
    earlier = F.lag("_nth").over(Window.partitionBy(*INVOICE_SOURCE_COLUMNS).orderBy("_nth"))
    compared = rows.withColumn("_stood", F.coalesce(earlier == F.col("_nth") - 1, F.lit(False)).cast("int"))
    here, before = (by_key.orderBy("_nth").rangeBetween(at, at) for at in (0, -1))
    n, n_before, n_stood = F.count(F.lit(1)).over(here), F.count(F.lit(1)).over(before), F.sum("_stood").over(here)
    changed = compared.withColumn("_changed", (n != n_before) | (n != n_stood)).where("_changed")
    return changed.select(
        *INVOICE_SOURCE_COLUMNS, F.dense_rank().over(by_key.orderBy(LOADED_AT)).cast("long").alias("version"),
        F.col(LOADED_AT).alias("valid_from"),
    )


def later_versions(known: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Versions that ``deliveries`` add to the ``known`` ones, numbered on from them.

    Deliveries up to an invoice's newest known version are part of the known versions already and add nothing.
    """
    arriving = deliveries.select(F.col(KEY).alias("_key")).distinct()
    of_arriving = known.join(arriving, F.col(KEY).eqNullSafe(F.col("_key")), "left_semi")
    newest = F.max("version").over(Window.partitionBy(KEY))
    last = of_arriving.withColumn("_newest", newest).where(F.col("version") == F.col("_newest"))
    numbers = last.groupBy(F.col(KEY).alias("_key")).agg(F.max("version").alias("_known"), F.max("valid_from").alias("_since"))
    same_key = F.col(KEY).eqNullSafe(F.col("_key"))
    new = deliveries.join(numbers, same_key, "left").where(F.col("_since").isNull() | (F.col(LOADED_AT) > F.col("_since")))
    start = last.select(*INVOICE_SOURCE_COLUMNS, F.col("valid_from").alias(LOADED_AT))
    versions = invoice_versions(start.unionByName(new.select(*RAW_INVOICE_COLUMNS))).join(numbers, same_key, "left")
    number = F.when(F.col("_known").isNull(), F.col("version")).otherwise(F.col("version") + F.col("_known") - 1)
    added = F.col("_known").isNull() | (F.col("version") > 1)
    return versions.where(added).withColumn("version", number).select(*VERSION_COLUMNS)


def with_valid_to(versions: DataFrame) -> DataFrame:
    """Add ``valid_to``: when the next version of the invoice began, NULL for the newest."""
    following = Window.partitionBy(KEY).orderBy("version").rangeBetween(1, 1)
    return versions.select(*VERSION_COLUMNS, F.min("valid_from").over(following).alias("valid_to"))


# ------------------------------------------------------------ reference SQL

_ALL_DELIVERIES = "select * from raw_invoices union all by name select * from invoice_arrivals"
_DISTINCT_ROWS = f"select *, invoice_id as raw_id from (select distinct * from ({_ALL_DELIVERIES}) d) e"

# Reference SQL (DuckDB): every night's balances rebuilt from the rows known to its run, by brute force.
REPLAY_NIGHTLY_ALERTS_SQL = f"""
with versions as (
  select organization_id, cast(created_at as date) as date_day, raw_id, loaded_at,
         cast({_CONTRIBUTION_SQL} as decimal(28,2)) as c
  from ({duck.over_invoices(duck.with_raw_columns(STAGED_INVOICES_SQL, "raw_id, loaded_at"), _DISTINCT_ROWS)}) s
),
nights as (select distinct date_day as night from versions where date_day is not null),
known as (
  select night, v.* from nights join versions v on v.loaded_at < night + interval 30 hour
  qualify v.loaded_at = max(v.loaded_at) over (partition by night, v.raw_id)
),
daily as (select night, organization_id, date_day, sum(c) as c from known group by all),
balances as (
  select night, organization_id, date_day,
         cast(sum(c) over (partition by night, organization_id order by date_day asc nulls last
                           rows between unbounded preceding and current row) as double) as financial_balance_usd
  from daily
),
moves as (
  select *, lag(financial_balance_usd) over (partition by night, organization_id order by date_day asc nulls last)
              as previous_financial_balance_usd
  from balances
),
changes as (
  select *, {duck.round_exact("(financial_balance_usd - previous_financial_balance_usd) / nullif(previous_financial_balance_usd, 0)", 4)}
              as pct_change_financial_balance
  from moves where date_day = night
)
select organization_id, date_day, financial_balance_usd, previous_financial_balance_usd, pct_change_financial_balance
from changes where abs(pct_change_financial_balance) > 0.5
"""

# Reference SQL (DuckDB): versions found by comparing each delivery's sorted list of rows with the one before.
INVOICE_VERSION_HISTORY_SQL = f"""
with rows as (select distinct * from ({_ALL_DELIVERIES}) d),
deliveries as (
  select invoice_id, loaded_at, list_sort(list(to_json(content))) as content
  from (select invoice_id, loaded_at, struct_pack({", ".join(f"{c} := {c}" for c in INVOICE_SOURCE_COLUMNS)}) as content from rows) r
  group by invoice_id, loaded_at
),
compared as (
  select *, lag(content) over (partition by invoice_id order by loaded_at) as previous from deliveries
),
versions as (
  select invoice_id, loaded_at, row_number() over w as version, lead(loaded_at) over w as valid_to
  from compared where content is distinct from previous window w as (partition by invoice_id order by loaded_at)
)
select {", ".join(f"r.{c}" for c in INVOICE_SOURCE_COLUMNS)}, v.version, v.loaded_at as valid_from, v.valid_to
from rows r join versions v on r.invoice_id is not distinct from v.invoice_id and r.loaded_at = v.loaded_at
"""

# Reference SQL (DuckDB): the invoices rebuilt as known at the start and at the end of each month of January to July 2024.
MONTHLY_ROLL_FORWARD_SQL = f"""
with versions as (
  select organization_id, raw_id as id, loaded_at, status, coalesce(cast({_CONTRIBUTION_SQL} as decimal(28,2)), 0) as c
  from ({duck.over_invoices(duck.with_raw_columns(STAGED_INVOICES_SQL, "raw_id, loaded_at"), _DISTINCT_ROWS)}) s
),
instants as (select cast(unnest(generate_series(date '2024-01-01', date '2024-08-01', interval 1 month)) as date) as instant),
states as (
  select instant, v.* from instants join versions v on v.loaded_at < instant
  qualify v.loaded_at = max(v.loaded_at) over (partition by instant, v.id)
),
kinds as (
  select e.instant, e.id,
         case when not exists (select 1 from states o where o.instant = e.instant - interval 1 month and o.id = e.id) then 'new'
              when bool_and(coalesce(e.status = 'paid', false)) then 'paid'
              when bool_and(coalesce(e.status in ('credited', 'refunded'), false)) then 'credited' else 'other' end as kind
  from states e group by e.instant, e.id
),
sides as (
  select instant as closes, organization_id, id, c, 1 as side from states where instant > date '2024-01-01'
  union all
  select cast(instant + interval 1 month as date), organization_id, id, c, -1 from states where instant < date '2024-08-01'
)
select cast(closes - interval 1 month as date) as month, organization_id,
       cast(coalesce(sum(c) filter (where side = -1), 0) as double) as opening_balance_usd,
       cast(coalesce(sum(c * side) filter (where kind = 'new'), 0) as double) as new_usd,
       cast(coalesce(sum(c * side) filter (where kind = 'paid'), 0) as double) as paid_usd,
       cast(coalesce(sum(c * side) filter (where kind = 'credited'), 0) as double) as credited_usd,
       cast(coalesce(sum(c * side) filter (where kind = 'other'), 0) as double) as other_usd,
       cast(coalesce(sum(c) filter (where side = 1), 0) as double) as closing_balance_usd
from sides s join kinds k on k.instant = s.closes and k.id is not distinct from s.id
group by closes, organization_id
"""
