import random

import pytest

from edgeloom.operators import components
from edgeloom.operators.components import connected_components
from edgeloom.plans import clusters as C


def brute_force(pairs, nodes=()):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    for n in nodes:
        find(n)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    return {n: min(g, key=lambda s: s.encode()) for g in groups.values() for n in g}


def _cc(spark, pairs, nodes=None):
    df = spark.createDataFrame(pairs, "a string, b string")
    nd = spark.createDataFrame([(n,) for n in nodes], "node string") if nodes is not None else None
    return {r.node: r.cluster for r in connected_components(df, nd).collect()}


def test_path_star_and_isolated(spark):
    pairs = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]     # a long path
    pairs += [("hub", f"x{i}") for i in range(30)]                  # a hot node
    pairs += [("p", "q"), ("q", "p"), ("r", "r")]                   # repeats and a loop
    got = _cc(spark, pairs, nodes=["lonely", "p"])
    assert got == brute_force(pairs, ["lonely", "p"])


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graphs(spark, seed):
    rnd = random.Random(seed)
    names = [f"v{rnd.randrange(10**6)}" for _ in range(300)]
    pairs = [(rnd.choice(names), rnd.choice(names)) for _ in range(260)]
    assert _cc(spark, pairs) == brute_force(pairs)


def test_hot_nodes(spark, monkeypatch):
    monkeypatch.setattr(components, "FREQUENT_ROWS", 5)
    pairs = [(f"a{i:02d}", "device") for i in range(40)] + [("a00", f"z{i:02d}") for i in range(40)] + [("b", "c")]
    assert _cc(spark, pairs) == brute_force(pairs)


def test_non_ascii_order_is_byte_order(spark):
    pairs = [("é", "z"), ("z", "Z"), ("😀", "a")]
    assert _cc(spark, pairs) == brute_force(pairs)


def test_identity_clusters_match_union_find(spark, data_root):
    tables = f"{data_root}/odd"
    pairs = [(r.a, r.b) for r in C.merge_graph(spark, tables).collect()]
    got = {r.node: r.cluster for r in C.identity_clusters(spark, tables).collect()}
    assert got == brute_force(pairs)
    sizes = {}
    for n, c in got.items():
        sizes.setdefault(c, []).append(n)
    expect = {}
    for members in sizes.values():
        k = len(members)
        ind = sum(1 for m in members if m.startswith("LV"))
        cnt, best = expect.get(k, (0, 0))
        expect[k] = (cnt + 1, max(best, ind))
    dist = {r.size: (r.clusters, r.max_individuals) for r in C.cluster_size_distribution(spark, tables).collect()}
    assert dist == expect


def test_household_clusters_match_union_find(spark, data_root):
    from edgeloom.plans.runs import run_feed

    tables = f"{data_root}/odd"
    rows = run_feed(spark, tables).collect()
    pairs, people = [], set()
    for r in rows:
        if r.individual_id is None or r.individual_id == "0":
            continue
        p = "I:" + r.individual_id
        people.add(p)
        if r.device_id is not None:
            pairs.append((p, "D:" + r.device_id))
        h = r.household_id
        if h is not None and len(h) == 49 and h.startswith("hY"):
            pairs.append((p, "H:" + h))
    label = brute_force(pairs, people)
    size = {}
    for p in people:
        size[label[p]] = size.get(label[p], 0) + 1
    got = {r.individual_id: (r.cluster, r.size) for r in C.household_clusters(spark, tables).collect()}
    assert got == {p[2:]: (label[p], size[label[p]]) for p in people}
