import random
from collections import Counter
from unittest import mock

import pytest

from edgeloom.operators import communities as module
from edgeloom.operators.communities import communities
from edgeloom.plans.clusters import cluster_communities, identity_clusters, merge_graph


def slow(links, rounds=10):
    """The same rounds over dictionaries."""
    label = {x: x for x, _ in links}

    def vote(node, neighbours):
        counts = Counter(label[n] for n in neighbours)
        top = [v for v, n in counts.items() if n == max(counts.values())]
        return label[node] if label.get(node) in top else min(top, key=str.encode)

    near = {}
    for x, y in links:
        near.setdefault(x, set()).add(y)
        near.setdefault(y, set()).add(x)
    owners = {x for x, _ in links}
    for _ in range(rounds):
        for side in (set(near) - owners, owners):
            label |= {n: vote(n, near[n]) for n in side}
    return label


def run(spark, links, **kw):
    return {r.node: r.community for r in communities(spark.createDataFrame(sorted(links), "owner string, thing string"), **kw).collect()}


def test_one_shared_device_does_not_join_two_groups(spark):
    links = {(f"x{g}{i}", f"y{g}{j}") for g in "ab" for i in range(3) for j in range(3)} | {("xa0", "shared"), ("xb2", "shared")}
    got = run(spark, links)
    assert len({got[f"xa{i}"] for i in range(3)}) == len({got[f"xb{i}"] for i in range(3)}) == 1
    assert set(got.values()) == {"xa0", "xb0"}


def test_matches_a_plain_version(spark):
    rnd = random.Random(7)
    links = {(f"x{rnd.randrange(30)}", f"y{min(rnd.randrange(30), rnd.randrange(30))}") for _ in range(90)}
    assert run(spark, links) == slow(links)


def test_ends_once_no_label_moves(spark):
    with mock.patch.object(module, "write_intermediate", wraps=module.write_intermediate) as write:
        assert run(spark, {("x1", "y"), ("x2", "y")}) == {"x1": "x1", "x2": "x1", "y": "x1"}
    # The links, then both sides in a round that moves labels and one that does not.
    assert write.call_count == 5


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_communities_stay_inside_clusters(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    rows = cluster_communities(spark, tables).collect()
    clusters = {r.node: r.cluster for r in identity_clusters(spark, tables).collect()}
    assert {r.node: r.cluster for r in rows} == clusters
    assert {r.node: r.community for r in rows} == slow({tuple(r) for r in merge_graph(spark, tables).collect()})
    assert all(clusters[r.community] == r.cluster for r in rows)
