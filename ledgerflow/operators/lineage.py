"""Invoice families: following parent links to the top of each chain.

The walk is pointer doubling over joins.  Every invoice holds a pointer
``(target, depth, kind)``; an unresolved pointer is replaced by the pointer of
its target, so each round doubles the distance covered and a chain of length
``L`` resolves in about ``log2(L)`` rounds, each one shuffle join.  A round in
which no pointer resolves proves that every remaining pointer runs into a
cycle: any finite chain still open always has a node exactly at the current
jump length from its end, and that node resolves in the next round.

Each round's pointers are checkpointed to the session's checkpoint folder, so
lineage stays one round deep and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import as_money
from ledgerflow.operators.staging import STAGED_INVOICES_SQL
from ledgerflow.session import checkpointed

TOP, MISSING, CYCLE, OPEN = "top", "missing", "cycle", "open"


def parent_links(staged: DataFrame) -> DataFrame:
    """One row per distinct non-NULL invoice id with its parent (smallest non-NULL parent that is not itself)."""
    p = F.col("parent_invoice_id")
    return (
        staged.where(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(F.min(F.when(p != F.col("invoice_id"), p)).alias("parent"))
    )


def _initial_pointers(links: DataFrame) -> DataFrame:
    """First pointers; most invoices have no parent, and only the others are joined."""
    links = checkpointed(links)
    tops = links.where(F.col("parent").isNull()).select(
        "invoice_id", F.col("invoice_id").alias("target"), F.lit(0).alias("depth"), F.lit(TOP).alias("kind")
    )
    ids = links.select(F.col("invoice_id").alias("_pid"))
    below = links.where(F.col("parent").isNotNull())
    known = F.col("_pid").isNotNull()
    return tops.unionByName(
        below.join(ids, below["parent"] == ids["_pid"], "left").select(
            "invoice_id",
            F.when(known, F.col("parent")).otherwise(F.col("invoice_id")).alias("target"),
            F.when(known, 1).otherwise(0).alias("depth"),
            F.when(known, OPEN).otherwise(MISSING).alias("kind"),
        )
    )


def _step(pointers: DataFrame) -> DataFrame:
    """Replace every open pointer by its target's pointer."""
    open_ = pointers.where(F.col("kind") == OPEN)
    done = pointers.where(F.col("kind") != OPEN)
    nxt = pointers.select(
        F.col("invoice_id").alias("_t"),
        F.col("target").alias("_target"),
        F.col("depth").alias("_depth"),
        F.col("kind").alias("_kind"),
    )
    stepped = open_.join(nxt, open_["target"] == nxt["_t"]).select(
        "invoice_id",
        F.col("_target").alias("target"),
        (F.col("depth") + F.col("_depth")).alias("depth"),
        F.col("_kind").alias("kind"),
    )
    return done.unionByName(stepped)


def invoice_root_parent(staged: DataFrame) -> DataFrame:
    """Each invoice id's family top, the number of steps to it, and how its chain ends.

    ``ends_in`` is ``'top'`` (root has no parent), ``'missing'`` (the chain
    reaches an id that is no invoice; root is the last existing invoice) or
    ``'cycle'`` (the chain loops; root and depth are NULL).
    """
    pointers = checkpointed(_initial_pointers(parent_links(staged)))
    n_open = pointers.where(F.col("kind") == OPEN).count()
    while n_open:
        pointers = checkpointed(_step(pointers))
        still_open = pointers.where(F.col("kind") == OPEN).count()
        if still_open == n_open:
            break
        n_open = still_open
    is_cycle = F.col("kind") == OPEN
    return pointers.select(
        "invoice_id",
        F.when(~is_cycle, F.col("target")).alias("root_invoice_id"),
        F.when(~is_cycle, F.col("depth")).cast("int").alias("depth"),
        F.when(is_cycle, CYCLE).otherwise(F.col("kind")).alias("ends_in"),
    )


def invoice_family_totals(roots: DataFrame, staged: DataFrame) -> DataFrame:
    """Per family top: distinct invoices, staged rows, USD total and deepest member.

    Rows are first reduced to one row per invoice id (partial aggregation),
    then joined to their root and summed per root, so a large family is
    combined in every task before its shuffle.
    """
    per_invoice = (
        staged.where(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum(as_money("amount_usd")).alias("amount"),
        )
    )
    members = roots.where(F.col("root_invoice_id").isNotNull()).select("invoice_id", "root_invoice_id", "depth")
    return (
        members.join(per_invoice, "invoice_id")
        .groupBy("root_invoice_id")
        .agg(
            F.count(F.lit(1)).alias("n_invoices"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("amount").cast("double").alias("total_amount_usd"),
            F.max("depth").cast("int").alias("max_depth"),
        )
    )


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the view raw_invoices: a recursive walk that stops
# before revisiting a node, then classifies how each walk ended.

INVOICE_ROOT_PARENT_SQL = f"""
with recursive nodes as (
  select invoice_id, min(case when parent_invoice_id <> invoice_id then parent_invoice_id end) as parent
  from ({STAGED_INVOICES_SQL}) s
  where invoice_id is not null
  group by invoice_id
),
walk(start, cur, depth, path) as (
  select invoice_id, invoice_id, 0, [invoice_id] from nodes
  union all
  select w.start, n.parent, w.depth + 1, list_append(w.path, n.parent)
  from walk w
  join nodes n on n.invoice_id = w.cur
  join nodes p on p.invoice_id = n.parent
  where not list_contains(w.path, n.parent)
),
ends as (select start, arg_max(cur, depth) as cur, max(depth) as depth from walk group by start),
classified as (
  select e.start, e.cur, e.depth,
         case when n.parent is null then 'top' when p.invoice_id is null then 'missing' else 'cycle' end as ends_in
  from ends e join nodes n on n.invoice_id = e.cur left join nodes p on p.invoice_id = n.parent
)
select start as invoice_id,
       case when ends_in <> 'cycle' then cur end as root_invoice_id,
       cast(case when ends_in <> 'cycle' then depth end as integer) as depth,
       ends_in
from classified
"""

INVOICE_FAMILY_TOTALS_SQL = f"""
with roots as ({INVOICE_ROOT_PARENT_SQL}),
rows_ as (select invoice_id, amount_usd from ({STAGED_INVOICES_SQL}) s where invoice_id is not null)
select r.root_invoice_id, count(distinct r.invoice_id) as n_invoices, count(*) as n_rows,
       cast(sum(cast(x.amount_usd as decimal(28,2))) as double) as total_amount_usd,
       max(r.depth) as max_depth
from roots r join rows_ x on x.invoice_id = r.invoice_id
where r.root_invoice_id is not null
group by r.root_invoice_id
"""
