"""Invoice families: the join-based walk against a brute-force walk."""

from sample_rows import raw_invoices

from ledgerflow.operators import lineage
from ledgerflow.operators.staging import stage_invoices


def brute_force_roots(parent_of: dict) -> dict:
    out = {}
    for node in parent_of:
        seen, cur, depth = {node}, node, 0
        while True:
            p = parent_of[cur]
            if p is None:
                out[node] = (cur, depth, "top")
                break
            if p not in parent_of:
                out[node] = (cur, depth, "missing")
                break
            if p in seen:
                out[node] = (None, None, "cycle")
                break
            seen.add(p)
            cur, depth = p, depth + 1
    return out


def _parents(rows) -> dict:
    parents: dict = {}
    for r in rows:
        if r.invoice_id is None:
            continue
        p = r.parent_invoice_id if r.parent_invoice_id != r.invoice_id else None
        cur = parents.get(r.invoice_id)
        parents[r.invoice_id] = p if cur is None else (cur if p is None else min(cur, p))
    return parents


def test_chains_missing_parents_and_cycles(spark):
    links = [("1", "1"), ("2", "1"), ("3", "2"), ("4", "3"), ("5", "99"), ("6", "5"), ("7", "8"), ("8", "9"),
             ("9", "7"), ("10", "7"), ("11", None), ("12", "12"), ("12", "11"), (None, "1"), ("13", "x")]
    rows = [dict(invoice_id=i, parent_invoice_id=p, loaded_at="2024-07-01 00:00:00") for i, p in links]
    staged = stage_invoices(raw_invoices(spark, rows))
    got = {r.invoice_id: (r.root_invoice_id, r.depth, r.ends_in) for r in lineage.invoice_root_parent(staged).collect()}
    want = brute_force_roots(_parents(staged.collect()))
    assert got == want
    assert got[4] == (1, 3, "top") and got[6] == (5, 1, "missing") and got[10] == (None, None, "cycle")
    assert got[12] == (11, 1, "top")


def test_long_chain_resolves(spark):
    rows = [dict(invoice_id=str(i), parent_invoice_id=str(i - 1) if i > 0 else None, loaded_at="2024-07-01 00:00:00")
            for i in range(40)]
    got = {r.invoice_id: r for r in lineage.invoice_root_parent(stage_invoices(raw_invoices(spark, rows))).collect()}
    assert got[39].root_invoice_id == 0 and got[39].depth == 39 and got[39].ends_in == "top"


def test_family_totals(spark):
    rows = [dict(invoice_id=i, parent_invoice_id=p, amount=a, fx_rate="1", loaded_at="2024-07-01 00:00:00")
            for i, p, a in [("1", None, "10"), ("2", "1", "5"), ("2", "1", "5"), ("3", "2", None), ("7", "8", "1"), ("8", "7", "1")]]
    staged = stage_invoices(raw_invoices(spark, rows))
    fam = lineage.invoice_family_totals(lineage.invoice_root_parent(staged), staged).collect()
    assert [(r.root_invoice_id, r.n_invoices, r.n_rows, r.total_amount_usd, r.max_depth) for r in fam] == [(1, 3, 4, 20.0, 2)]


def test_sample_tables_match_brute_force(spark, data_root):
    from ledgerflow.sources import scan_source

    staged = stage_invoices(scan_source(spark, "raw_invoices", f"{data_root}/sf0.001"))
    got = {r.invoice_id: (r.root_invoice_id, r.depth, r.ends_in) for r in lineage.invoice_root_parent(staged).collect()}
    assert got == brute_force_roots(_parents(staged.select("invoice_id", "parent_invoice_id").collect()))
