"""Keyed merges obey their laws; components match a brute-force union-find."""

import datetime as dt
import itertools
import random

from starforge.operators.graph import connected_components, link_components
from starforge.operators.merge import latest_per_key, merge_latest, upsert_members


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_per_key_laws(spark):
    base = [(1, 10, 100, "a"), (1, 12, 101, "b"), (1, 12, 99, "c"), (2, 5, 7, "d"), (2, 5, 7, "d"), (3, 1, 1, None)]
    schema = "order_id long, ingested_at long, car_id long, v string"
    df = spark.createDataFrame(base, schema)
    latest = latest_per_key(df, "order_id", ["ingested_at", "car_id"])
    assert _rows(latest) == [(1, 12, 101, "b"), (2, 5, 7, "d"), (3, 1, 1, None)]
    parts = [spark.createDataFrame(base[i:i + 2], schema) for i in range(0, len(base), 2)]
    for order in itertools.permutations(range(3)):
        table = latest_per_key(parts[order[0]], "order_id", ["ingested_at", "car_id"])
        for i in order[1:] + (order[-1],):
            table = merge_latest(table, parts[i], "order_id", ["ingested_at", "car_id"])
        assert _rows(table) == _rows(latest)
    older = spark.createDataFrame([(1, 1, 500, "old")], schema)
    assert _rows(merge_latest(latest, older, "order_id", ["ingested_at", "car_id"])) == _rows(latest)


def test_upsert_members(spark):
    stamp = dt.datetime(2030, 1, 1)
    old = dt.datetime(2020, 1, 1)
    existing = spark.createDataFrame(
        [(1, "p1", "ann", old), (2, "p2", "bob", old), (7, "p1", "ann twin", old), (3, None, "nul", old)],
        "customer_id long, customer_phone string, customer_name string, loaded_at timestamp_ntz")
    updates = spark.createDataFrame([("p1", "ANN"), ("p9", "zed"), ("p5", "eve")],
                                    "customer_phone string, customer_name string")
    out = upsert_members(existing, updates, "customer_phone", "customer_id", {"customer_name": "customer_name"},
                         "loaded_at", stamp)
    assert _rows(out) == sorted([(1, "p1", "ANN", stamp), (2, "p2", "bob", old), (7, "p1", "ANN", stamp),
                                 (3, None, "nul", old), (8, "p5", "eve", stamp), (9, "p9", "zed", stamp)],
                                key=lambda t: tuple((x is None, str(x)) for x in t))


def _brute(nodes, memberships):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    groups = {}
    for n, g in memberships:
        groups.setdefault(g, []).append(n)
    for members in groups.values():
        for a in members[1:]:
            ra, rb = find(a), find(members[0])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: min(c) for c in comps.values() for n in c}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    nodes = [f"p{i:03d}" for i in range(120)]
    memberships = [(rng.choice(nodes), f"g{rng.randrange(60)}") for _ in range(150)]
    ndf = spark.createDataFrame([(n,) for n in nodes], "phone string")
    mdf = spark.createDataFrame(memberships, "phone string, grp string")
    got = {r["phone"]: r["component"] for r in connected_components(ndf, mdf, "phone", ["grp"]).collect()}
    assert got == _brute(nodes, memberships)


def test_long_chain_is_one_component(spark):
    order = list(range(300))
    random.Random(3).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (900, 901), (902, 902), (None, 5)], "a long, b long")
    got = {r["node"]: r["root"] for r in link_components(links, "a", "b").collect()}
    assert got == {**{n: 0 for n in range(1, 300)}, 901: 900}
    assert link_components(links.filter("a = b"), "a", "b").count() == 0
