"""Households against a brute-force union-find over the same rows."""

from __future__ import annotations

from layerline.operators.components import connected_components
from layerline.plans.households import client_households, client_households_job
from layerline.plans.silver import SilverFrames


def brute_force(clients, links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, a in links:
        ra, rb = find(("c", c)), find(("a", a))
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for c in clients:
        groups.setdefault(find(("c", c)), []).append(c)
    out = {}
    for members in groups.values():
        for c in members:
            out[c] = (min(members), len(members))
    return out


def test_components_of_a_chain_and_a_star(spark):
    # a long chain 1-2-...-40 and a star around 100
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(500, 500), (3, 2)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert all(got[i] == 1 for i in range(1, 41))
    assert all(got[k] == 100 for k in range(100, 160))
    assert 500 not in got


def test_households_small(spark):
    clients = spark.createDataFrame([(c,) for c in [1, 2, 3, 4, 5, 6]], "client_id int")
    accounts = spark.createDataFrame([(a,) for a in [10, 11, 12]], "account_id int")
    disps = spark.createDataFrame(
        [(1, 10), (2, 10), (2, 11), (3, 11), (3, 11), (4, 99), (5, 12), (None, 12)],
        "client_id int, account_id int",
    )
    got = {r.client_id: (r.household_id, r.household_size) for r in client_households(clients, disps, accounts).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 1)}


def test_households_match_brute_force(spark, odd):
    s = SilverFrames(spark, odd)
    clients = [r[0] for r in s.table("clients").select("client_id").collect()]
    accounts = {r[0] for r in s.table("accounts").select("account_id").collect()}
    links = [(r[0], r[1]) for r in s.table("disps").select("client_id", "account_id").collect()
             if r[0] in set(clients) and r[1] in accounts]
    want = brute_force(clients, links)
    got = {r.client_id: (r.household_id, r.household_size) for r in client_households_job(spark, odd).collect()}
    assert got == want


def test_components_random_graph_with_a_hub(spark):
    import random

    rng = random.Random(7)
    edges = [(rng.randrange(3000), rng.randrange(3000)) for _ in range(1400)]
    edges += [(5000, rng.randrange(3000)) for _ in range(700)]  # one hub holds a third of the edges
    edges += [(i, i + 1) for i in range(6000, 6300)]  # and one long chain
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}

    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    members = {}
    for node in {n for e in edges for n in e if e[0] != e[1]}:
        members.setdefault(find(node), []).append(node)
    want = {n: min(ms) for ms in members.values() for n in ms}
    assert got == want
