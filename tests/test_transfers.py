"""Transfer rings equal a union-find over the same edges."""

from __future__ import annotations

import os

import pytest

from ledgerspark import jobs
from ledgerspark.operators.components import connected_components
from tests.compare import duck
from tests.conftest import data_dir


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_components_of_built_graph(spark):
    # A path, a star with a busy hub, a cycle and an isolated self-loop.
    edges = [(1, 2), (2, 3), (3, 4), (4, 5), (10, 11), (10, 12), (10, 13), (10, 14),
             (20, 21), (21, 22), (22, 20), (30, 30), (5, 1)]
    df = spark.createDataFrame(edges, "u bigint, v bigint")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = _union_find([(u, v) for u, v in edges if u != v])
    assert got == want


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_transfer_rings(spark, name):
    root = os.path.join(data_dir(), name)
    con = duck(root)
    edges = con.execute("""
      WITH ledger AS (SELECT * FROM ledger_entries
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at) = 1)
      SELECT customer_id, destination_customer FROM ledger
      WHERE transaction_type = 'Transfer' AND customer_id <> destination_customer
        AND customer_id IN (SELECT customer_id FROM bank_customers)
        AND destination_customer IN (SELECT customer_id FROM bank_customers)""").fetchall()
    comp = _union_find(edges)
    size, inside = {}, {}
    for node, c in comp.items():
        size[c] = size.get(c, 0) + 1
    for u, _ in edges:
        inside[comp[u]] = inside.get(comp[u], 0) + 1
    want = {n: (c, size[c], inside[c]) for n, c in comp.items() if size[c] >= 2}
    got = {r.customer_id: (r.ring_id, r.ring_size, r.ring_transfers)
           for r in jobs.transfer_rings_job(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_transfer_reach_estimate(spark, name):
    root = os.path.join(data_dir(), name)
    con = duck(root)
    edges = set(con.execute("""
      WITH ledger AS (SELECT * FROM ledger_entries
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at) = 1)
      SELECT customer_id, destination_customer FROM ledger
      WHERE transaction_type = 'Transfer' AND customer_id <> destination_customer
        AND customer_id IN (SELECT customer_id FROM bank_customers)
        AND destination_customer IN (SELECT customer_id FROM bank_customers)""").fetchall())
    out = {}
    for u, v in edges:
        out.setdefault(u, set()).add(v)

    def reach(u, hops):
        seen, frontier = set(), {u}
        for _ in range(hops):
            frontier = {w for x in frontier for w in out.get(x, ())}
            seen |= frontier
        return seen

    got = {r.customer_id: r for r in jobs.transfer_reach_estimate_job(spark, root).collect()}
    assert set(got) == set(out)
    for u, r in got.items():
        assert r.direct == len(out[u])
        for hops, est in ((2, r.reach_2), (3, r.reach_3)):
            exact = len(reach(u, hops) - {u})
            assert abs(est - exact) <= max(2, 0.06 * exact)


def test_long_chain_is_one_component(spark):
    from ledgerspark.operators.components import connected_components

    n = 3000
    edges = spark.range(n).selectExpr("id AS u", "id + 1 AS v")
    found = connected_components(edges).collect()
    assert len(found) == n + 1
    assert {r.component for r in found} == {0}
