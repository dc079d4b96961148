"""Identity clusters: the connected groups the edges and the feed imply.

Both graphs keep giant components: an all-zero device id that links
thousands of people makes one big cluster, which is the signal these
reports exist to show.  Component labels come from
:func:`edgeloom.operators.components.connected_components`, which goes over
numbers here, as names would take most of every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.functions import ids
from edgeloom.operators.communities import communities
from edgeloom.operators.components import connected_components
from edgeloom.operators.edges import EDGE_COLUMNS, NULL_NODES, OPT_OUT_NODE, merges
from edgeloom.operators.joins import frequent_values, join_grouped
from edgeloom.operators.node_numbers import number_nodes, to_names, to_numbers
from edgeloom.plans.runs import run_edges, run_feed
from edgeloom.sources.tables import SOR_EDGES, read_table
from edgeloom.sources.workspace import cut_lineage


def merge_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undirected merge links of the store and the run, as (a, b).

    Opt-outs and the made-up ``NMnull``/``MBnull`` nodes are left out.
    """
    store = read_table(spark, tables_dir, SOR_EDGES).select(*EDGE_COLUMNS)
    m = merges(store.unionByName(run_edges(spark, tables_dir))).where(
        (F.col("NodeXIdVal") != OPT_OUT_NODE) & ~F.col("NodeYIdVal").isin(*NULL_NODES)
    )
    return m.select(F.col("NodeXIdVal").alias("a"), F.col("NodeYIdVal").alias("b"))


def numbered_clusters(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The components of ``pairs`` by node numbers, and the nodes' numbers."""
    graph = cut_lineage(pairs.distinct(), "graph")
    numbers = number_nodes(graph)
    return connected_components(to_numbers(graph, numbers)), numbers


def identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node of the merge graph with its cluster's smallest node."""
    labels, numbers = numbered_clusters(merge_graph(spark, tables_dir))
    return to_names(labels, numbers, ["cluster", "node"], grouped=["cluster"])


def cluster_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many clusters have each size, and their most individuals."""
    labels, numbers = numbered_clusters(merge_graph(spark, tables_dir))
    individual = numbers.select(F.col("number").alias("node"), F.col("name").startswith(ids.X_PROVIDER).alias("individual"))
    per_cluster = labels.join(individual, "node").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.count_if("individual").alias("individuals")
    )
    return per_cluster.groupBy("size").agg(
        F.count(F.lit(1)).alias("clusters"), F.max("individuals").alias("max_individuals")
    )


def cluster_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node with its cluster and, within it, the community of
    individuals that share most of their cookies and devices."""
    graph = cut_lineage(merge_graph(spark, tables_dir).distinct(), "merge-graph")
    numbers = number_nodes(graph)
    links = cut_lineage(to_numbers(graph, numbers), "merge-graph")
    groups = communities(links.select(F.col("a").alias("owner"), F.col("b").alias("thing")))
    found = connected_components(links).join(groups, "node").select("node", "cluster", "community")
    return to_names(found, numbers, ["cluster", "community", "node"], grouped=["cluster", "community"])


def household_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Individuals joined through shared devices or real households.

    Nodes are ``I:`` + individual, ``D:`` + device and ``H:`` + household;
    the cluster is its component's smallest label, the size its number of
    individuals.
    """
    feed = run_feed(spark, tables_dir).where(
        F.col("individual_id").isNotNull() & (F.col("individual_id") != ids.OPT_OUT_INDIVIDUAL)
    )
    person = F.concat(F.lit("I:"), F.col("individual_id"))
    device = F.when(F.col("device_id").isNotNull(), F.concat(F.lit("D:"), F.col("device_id")))
    house = F.when(
        ids.household_shaped("household_id"), F.concat(F.lit("H:"), F.col("household_id"))
    )
    # A link to itself keeps a person without device and household.
    links = feed.select(
        person.alias("a"), F.explode(F.array(person, device, house)).alias("b")
    ).where(F.col("b").isNotNull())
    labels, numbers = numbered_clusters(links)
    people = numbers.where(F.col("name").startswith("I:")).select(
        F.col("number").alias("node"), F.expr("substring(name, 3)").alias("individual_id")
    )
    members = labels.join(people.select("node"), "node")
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    # Each cluster's name and size meet first, so its members are joined once.
    heads = sizes.join(numbers.select(F.col("number").alias("cluster"), "name"), "cluster")
    sized = join_grouped(members, heads, "cluster", frequent=frequent_values(labels, "cluster"))
    return sized.join(people, "node").select("individual_id", F.col("name").alias("cluster"), "size")
