"""Typed individual-to-cookie/device edges from parsed feed rows.

The plan is narrow and stays in whole-stage codegen: pack and split the
device and household into candidate pieces, explode them, classify each
piece, drop household pieces and missing individuals, and take one
``distinct`` over the eleven edge columns.  The distinct is the only
shuffle; it runs as a partial aggregate before the exchange, and its key
includes the Y id, so the opt-out individual (a hot key holding a tenth of
all lines) is spread over many reducers rather than one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.functions import ids

# The edge columns, in output order.  The first nine columns go into the
# files; date and type are directory names of the store.
EDGE_FILE_COLUMNS = [
    "NodeXProvider",
    "NodeXIdVal",
    "NodeXIdType",
    "LinkProvider",
    "LinkProviderType",
    "LinkProviderCustomVal",
    "NodeYProvider",
    "NodeYIdVal",
    "NodeYIdType",
]
EDGE_COLUMNS = EDGE_FILE_COLUMNS + ["date", "type"]
# The opt-out individual's X node.
OPT_OUT_NODE = ids.X_PROVIDER + ids.OPT_OUT_INDIVIDUAL
# Y nodes that missing devices or households produce.
NULL_NODES = [ids.COOKIE_PROVIDER + ids.MISSING_TEXT, ids.DEVICE_PROVIDER + ids.MISSING_TEXT]


def explode_pieces(feed: DataFrame, skip_missing: bool = False, keep_index: bool = False) -> DataFrame:
    """One row per candidate Y piece of each feed row, as column ``piece``.

    By default a missing side is packed as the text ``null``; with
    ``skip_missing`` it adds no piece.  ``keep_index`` adds the 1-based
    ``piece_index``.
    """
    if skip_missing:
        pieces = ids.present_pieces("device_id", "household_id")
    else:
        pieces = ids.split_pieces(ids.packed_ids("device_id", "household_id"))
    cols = [c for c in feed.columns]
    if keep_index:
        return feed.select(*cols, F.posexplode(pieces).alias("pos", "piece")).select(
            *cols, (F.col("pos") + 1).cast("int").alias("piece_index"), "piece"
        )
    return feed.select(*cols, F.explode(pieces).alias("piece"))


def classify_pieces(pairs: DataFrame) -> DataFrame:
    """Adds node_y_type, node_y_provider and node_y_id to exploded pieces."""
    return pairs.withColumns(
        {
            "node_y_type": ids.node_y_type("piece", "dataset_type"),
            "node_y_provider": ids.node_y_provider("piece", "dataset_type"),
        }
    ).withColumn("node_y_id", ids.node_key("node_y_provider", "piece"))


def edge_keys(feed: DataFrame, skip_missing: bool = False, keep: list[str] | None = None) -> DataFrame:
    """The varying parts of every edge of the feed rows, before the distinct.

    ``feed`` needs device_id, individual_id, household_id, dataset_type and
    feed_date (``yyyy-MM-dd`` text).  Returns individual_id, node_y_provider,
    node_y_type, piece and feed_date: every edge column is a function of
    these, so a distinct over them is a distinct over the edges while the
    shuffle carries no constant columns.  ``keep`` names extra columns of
    ``feed`` to carry along (such as the source file).
    """
    keep = keep or []
    pieces = explode_pieces(
        feed.select(*keep, "device_id", "individual_id", "household_id", "dataset_type", "feed_date")
        .where(F.col("individual_id").isNotNull()),
        skip_missing=skip_missing,
    )
    typed = classify_pieces(pieces).where(F.col("node_y_type") != ids.HOUSEHOLD_TYPE)
    return typed.select(*keep, "individual_id", "node_y_provider", "node_y_type", "piece", "feed_date")


def edges_from_keys(keys: DataFrame, *more: Column) -> DataFrame:
    """The eleven edge columns, in output order, from :func:`edge_keys`,
    followed by ``more`` columns."""
    return keys.select(
        F.lit(ids.X_PROVIDER).alias("NodeXProvider"),
        ids.node_key(F.lit(ids.X_PROVIDER), "individual_id").alias("NodeXIdVal"),
        F.lit(ids.X_TYPE).alias("NodeXIdType"),
        F.lit(ids.LINK_PROVIDER).alias("LinkProvider"),
        F.lit(ids.LINK_TYPE).alias("LinkProviderType"),
        ids.link_custom_value("individual_id").alias("LinkProviderCustomVal"),
        F.col("node_y_provider").alias("NodeYProvider"),
        ids.node_key("node_y_provider", "piece").alias("NodeYIdVal"),
        F.col("node_y_type").alias("NodeYIdType"),
        F.col("feed_date").alias("date"),
        ids.edge_type("individual_id").alias("type"),
        *more,
    )


def build_edges(feed: DataFrame, skip_missing: bool = False) -> DataFrame:
    """The distinct typed edges of a batch of feed rows (eleven columns).

    A missing individual gives no edge; an opt-out gives a ``detach`` edge
    and does not cancel merges of the same device.  The distinct spans the
    whole batch, across files, and includes the date.
    """
    return edges_from_keys(edge_keys(feed, skip_missing=skip_missing).distinct())


def merges(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("type") == ids.MERGE)


def detaches(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("type") == ids.DETACH)
