"""Replacement chains against a brute-force walk."""

import random

import pytest

from pyspark.sql import functions as F

from churnhouse import jobs
from churnhouse.operators import chains as chain_operators
from churnhouse.operators.chains import chain_summary, resolve_chains
from tests.conftest import data_dir


def brute_force(links):
    """links: id -> previous id (or None). Returns id -> (root, depth, dangling)."""
    out = {}
    for start in links:
        seen, node, depth = set(), start, 0
        while True:
            prev = links[node]
            if prev is None or prev not in links:
                out[start] = (node, depth, prev)
                break
            if node in seen:
                out[start] = (None, None, None)
                break
            seen.add(node)
            node, depth = prev, depth + 1
    return out


def brute_summary(links, chains):
    linked_to = {p for p in links.values() if p is not None and p in links}
    groups = {}
    for node, (root, depth, _) in chains.items():
        if root is None:
            continue
        g = groups.setdefault(root, [0, 0, 0])
        g[0] += 1
        g[1] = max(g[1], depth)
        g[2] += node not in linked_to
    return {r: tuple(v) for r, v in groups.items() if v[1] >= 1}


def synthetic_links(seed=7, n=3000):
    rng = random.Random(seed)
    links = {}
    for i in range(1, n + 1):
        r = rng.random()
        if r < 0.5:
            links[i] = None
        elif r < 0.8:
            links[i] = rng.randint(1, i - 1) if i > 1 else None  # points back: chains and branches
        elif r < 0.9:
            links[i] = n + 1000 + i  # names an absent invoice
        else:
            links[i] = rng.randint(1, n)  # may point forward: cycles become possible
    links[n + 1] = n + 1  # a self-loop
    # one long chain of 2,500 links
    base = n + 10
    for k in range(2500):
        links[base + k] = base + k - 1 if k else None
    return links


def test_resolve_chains_matches_brute_force(spark):
    links = synthetic_links()
    rows = [(k, v) for k, v in links.items()] + [(5, links[5])]  # a repeated row
    df = spark.createDataFrame(rows, "id_invoice bigint, id_invoice_old bigint")
    got = {r["id"]: (r["root"], r["depth"], r["dangling"]) for r in resolve_chains(df, "id_invoice", "id_invoice_old").collect()}
    want = brute_force(links)
    assert got == want
    assert any(v[0] is None for v in want.values())
    assert max(v[1] or 0 for v in want.values()) >= 2499
    summary = chain_summary(resolve_chains(df, "id_invoice", "id_invoice_old"), df, "id_invoice", "id_invoice_old")
    got_summary = {r["root"]: (r["members"], r["max_depth"], r["heads"]) for r in summary.collect()}
    assert got_summary == brute_summary(links, want)


def test_invoices_without_links_do_not_meet_in_one_task(spark, monkeypatch):
    kept, store = [], chain_operators.materialize
    monkeypatch.setattr(chain_operators, "materialize", lambda df: kept.append(store(df)) or kept[-1])
    old = F.when(F.col("id") % 50 == 1, F.col("id") - 1)
    found = resolve_chains(spark.range(20_000).select("id", old.alias("old")), "id", "old")
    assert found.count() == 20_000 and found.filter("depth = 1 and root = id - 1").count() == 400
    assert all(df.count() <= 800 for df in kept)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_chain_jobs_on_tables(spark, scale):
    source = data_dir(scale)
    raw = spark.read.parquet(f"{source}/invoice.parquet").select("id_invoice", "id_invoice_old").collect()
    links = {}
    for r in raw:
        if r["id_invoice"] is not None:
            links[r["id_invoice"]] = r["id_invoice_old"]
    want = brute_force(links)
    got = {
        r["id_invoice"]: (r["root_invoice_id"], r["depth"], r["dangling_previous_id"])
        for r in jobs.invoice_replacement_chains(spark, source).collect()
    }
    assert got == want
    summary = {
        r["root_invoice_id"]: (r["members"], r["max_depth"], r["heads"])
        for r in jobs.invoice_chain_summary(spark, source).collect()
    }
    assert summary == brute_summary(links, want)
