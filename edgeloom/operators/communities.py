"""Communities in a graph of owners and things, by spreading labels.

A shared device fuses people who have nothing else in common into one
connected component.  Label propagation (Raghavan, Albert and Kumara, 2007)
takes them apart: every node follows the majority of its neighbours.  Owners
and things take turns, so the labels cannot swing back and forth, and ties
have a fixed rule, so every run ends the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgeloom.sources.workspace import remove_intermediate, write_intermediate

ROUNDS = 10


def _follow(links: DataFrame, node: str, other: str, own: DataFrame, others: DataFrame) -> DataFrame:
    """The most common label in ``others`` among each node's links.

    On a tie the node keeps its label in ``own`` if it can, and else takes the
    smallest.  ``own`` and ``others`` have a node and its ``label``.  Votes are
    counted per label before they meet, so a node with very many links is
    never gathered in one task.  ``moved`` tells whether the label is new.
    """
    votes = links.join(others.select(other, "label"), other).select(
        node, "label", F.lit(1).alias("vote"), F.lit(False).alias("own")
    )
    votes = votes.unionByName(own.select(node, "label", F.lit(0).alias("vote"), F.lit(True).alias("own")))
    counted = votes.groupBy(node, "label").agg(F.sum("vote").alias("votes"), F.max("own").alias("own"))
    first = F.min(F.struct(-F.col("votes"), (~F.col("own")).alias("moved"), "label"))
    best = counted.groupBy(node).agg(first.alias("best"))
    return best.select(node, F.col("best.label").alias("label"), "best.moved")


def communities(links: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Label every node of ``links``, distinct pairs of ``owner`` and ``thing``.

    An owner starts with its own name as label.  In every round all things
    follow their owners, then all owners their things.  Once a round moves no
    label, later ones would not either, and it ends.  Returns (node,
    community).  The names of owners and things must differ.
    """
    links, links_path = write_intermediate(links, "communities")
    owners = links.select("owner", F.col("owner").alias("label")).distinct()
    things = links.select("thing", F.col("owner").alias("label")).limit(0)
    old: list[str] = []
    for _ in range(rounds):
        things, things_path = write_intermediate(_follow(links, "thing", "owner", things, owners), "communities")
        owners, owners_path = write_intermediate(_follow(links, "owner", "thing", owners, things), "communities")
        for path in old:
            remove_intermediate(links.sparkSession, path)
        old = [things_path, owners_path]
        if things.where("moved").isEmpty() and owners.where("moved").isEmpty():
            break
    remove_intermediate(links.sparkSession, links_path)
    return owners.select(F.col("owner").alias("node"), F.col("label").alias("community")).unionByName(
        things.select(F.col("thing").alias("node"), F.col("label").alias("community"))
    )
