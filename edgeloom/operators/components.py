"""Connected components of large undirected graphs as DataFrame rounds.

Alternating Large-Star and Small-Star steps (Kiveris, Lattanzi, Mirrokni,
Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond",
SoCC 2014) reach a forest of stars, one per component, centred on the
component's smallest node, in O(log^2 n) rounds.  Edges are kept as
(lo, hi) with lo < hi.  Per round:

* ``m(u)`` = the smallest of u and its smaller neighbours: a grouped min
  over edges keyed by ``hi``, aggregated partially before the shuffle;
* Large-Star joins each edge's ``lo`` to m and emits (m(lo), hi);
* Small-Star joins each edge's ``hi`` to m and emits (m(hi), lo), or
  (m(hi), hi) where lo is m(hi) itself.

It has converged when every ``hi`` has exactly one ``lo`` and no node is
both: then each component is one star whose centre, being smaller than
all its leaves, is the component's smallest node.

Every step emits at most one edge per input edge, so a
hot node (a device shared by millions) costs work linear in its degree.
The joins to m go through :func:`edgeloom.operators.joins.join_grouped`,
which deals the edges of hot nodes over many partitions.  Which nodes are
hot is counted together with the test for convergence.
Each round's edges are written to the shared folder, which cuts the
lineage and survives executor loss; the round before is then deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.operators.joins import FREQUENT_ROWS, join_grouped
from edgeloom.sources.workspace import remove_intermediate, write_intermediate


def _orient(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("lo"), F.greatest("a", "b").alias("hi"))


def _links(pairs: DataFrame) -> DataFrame:
    """Pairs as (lo, hi) edges between different nodes."""
    return _orient(pairs).where(F.col("lo") != F.col("hi"))


def _min_smaller(edges: DataFrame, node: str) -> DataFrame:
    """m(u) for every node u with a smaller neighbour: (``node``, m)."""
    return edges.groupBy(F.col("hi").alias(node)).agg(F.min("lo").alias("m"))


def _large_star(edges: DataFrame, hot: list) -> DataFrame:
    joined = join_grouped(edges, _min_smaller(edges, "lo"), "lo", "left", hot)
    # Repeated edges do not change Small-Star's result, so the distinct
    # waits for the end of the round.
    return _links(joined.select(F.coalesce("m", "lo").alias("a"), F.col("hi").alias("b")))


def _small_star(edges: DataFrame, hot: list) -> DataFrame:
    # Large-Star leaves every ``hi`` as it was, so the same nodes are hot.
    joined = join_grouped(edges, _min_smaller(edges, "hi"), "hi", frequent=hot)
    # The edge to m itself stands for m's link to ``hi``.
    other = F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo"))
    return _links(joined.select(F.col("m").alias("a"), other.alias("b"))).distinct()


def _state(edges: DataFrame) -> tuple[bool, list]:
    """Whether the edges are a star forest, and their hot nodes.

    In a star forest every ``hi`` has one ``lo``, and no ``lo`` is a ``hi``.
    One aggregation over both ends of every edge answers all questions.
    """
    ends = edges.select(
        F.inline(
            F.array(
                F.struct(F.col("hi").alias("n"), F.lit(1).alias("as_hi"), F.lit(0).alias("as_lo")),
                F.struct(F.col("lo").alias("n"), F.lit(0).alias("as_hi"), F.lit(1).alias("as_lo")),
            )
        )
    )
    per_node = ends.groupBy("n").agg(F.sum("as_hi").alias("his"), F.sum("as_lo").alias("los"))
    moving = (F.col("his") > 1) | ((F.col("his") > 0) & (F.col("los") > 0))
    found = per_node.agg(
        F.count_if(moving).alias("moving"),
        F.collect_list(F.when(F.greatest("his", "los") > FREQUENT_ROWS, F.col("n"))).alias("hot"),
    ).first()
    return found.moving == 0, found.hot


def connected_components(pairs: DataFrame, nodes: DataFrame | None = None, max_rounds: int = 100) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``pairs`` holds undirected edges as columns ``a`` and ``b``; ``nodes``
    (column ``node``) adds nodes without edges.  A node no edge joins to
    another is its own component.  Returns (node, cluster).  Node order is Spark's string
    order, byte order of the UTF-8 text.
    """
    pairs = pairs.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    spark = pairs.sparkSession
    # The input graph is computed once; a node linked only to itself stays
    # in this first table as an edge with equal ends.
    graph, _ = write_intermediate(_orient(pairs).distinct(), "components")
    edges, path = graph.where(F.col("lo") != F.col("hi")), None
    done, hot = _state(edges)
    for _ in range(max_rounds):
        if done:
            break
        edges, new_path = write_intermediate(_small_star(_large_star(edges, hot), hot), "components")
        # The previous round's table is no longer read: drop it, so the
        # rounds never hold more than two copies of the edges.
        if path is not None:
            remove_intermediate(spark, path)
        path = new_path
        done, hot = _state(edges)
    if not done:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    labels = edges.select(F.col("hi").alias("node"), F.col("lo").alias("cluster")).unionByName(
        edges.select(F.col("lo").alias("node"), F.col("lo").alias("cluster")).distinct()
    )
    # Self-linked and extra nodes that no edge reaches are their own cluster.
    others = graph.where(F.col("lo") == F.col("hi")).select(F.col("lo").alias("node"))
    if nodes is not None:
        others = others.unionByName(nodes.select("node").where(F.col("node").isNotNull()))
    alone = others.distinct().join(labels, "node", "left_anti")
    return labels.unionByName(alone.select("node", F.col("node").alias("cluster")))
