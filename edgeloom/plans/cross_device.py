"""What the standing links say across devices: which cookies and mobile
devices belong together, and who owns each of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.functions import ids
from edgeloom.plans.link_state import identity_graph_snapshot
from edgeloom.sources.buckets import save_bucketed
from edgeloom.sources.workspace import cut_lineage, fresh_dir

# An individual with more pairs than this has them made by several tasks.
SPLIT_PAIRS = 1_000_000


def save_link_tables(links: DataFrame, name: str, folder: str, buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The links to cookies and those to mobile devices as two tables,
    ``<name>_cookies`` and ``<name>_devices``, bucketed by individual."""
    sides = {"cookies": ids.COOKIE_PROVIDER, "devices": ids.DEVICE_PROVIDER}
    cookies, devices = (
        save_bucketed(
            links.where(F.col("NodeYIdVal").startswith(provider)).select("NodeXIdVal", "NodeYIdVal"),
            f"{name}_{side}",
            f"{folder}/{side}",
            "NodeXIdVal",
            buckets,
        )
        for side, provider in sides.items()
    )
    return cookies, devices


def pair_up(cookies: DataFrame, devices: DataFrame, split: int = SPLIT_PAIRS) -> DataFrame:
    """Every cookie and device with a common individual, and how many they share.

    Both tables hold distinct links and are bucketed by individual, so they
    meet without a shuffle.  Individuals with more than ``split`` pairs are
    dealt out by cookie instead, so none of them keeps a single task busy.
    """
    by = "NodeXIdVal"
    cookies = cookies.select(by, F.col("NodeYIdVal").alias("cookie"))
    devices = devices.select(by, F.col("NodeYIdVal").alias("device"))
    sizes = cookies.groupBy(by).agg(F.count("*").alias("cookies")).join(
        devices.groupBy(by).agg(F.count("*").alias("devices")), by
    )
    pairs = F.col("cookies") * F.col("devices")
    hot = cut_lineage(sizes.where(pairs > split).select(by, F.ceil(pairs / split).alias("parts")), "hot-individuals")
    if hot.isEmpty():
        met = cookies.join(devices, by)
    else:
        part = F.pmod(F.xxhash64("cookie"), F.col("parts")).alias("part")
        copies = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
        dealt = cookies.join(hot, by).select(by, "cookie", part).join(
            devices.join(hot, by).select(by, "device", copies), [by, "part"]
        )
        met = cookies.join(hot, by, "left_anti").join(devices, by).unionByName(dealt.drop("part"))
    return met.groupBy("cookie", "device").agg(F.count("*").alias("individuals"))


def owners(links: DataFrame) -> DataFrame:
    """For each cookie and device, the individual merged with it last.

    Ties go to the older link, then to the smaller id.  ``contenders`` counts
    all its links.  Grouping by merge date first keeps a device that millions
    share out of any single task.
    """
    by_date = links.groupBy("NodeYIdVal", "last_merged").agg(
        F.min(F.struct("since", "NodeXIdVal")).alias("first"), F.count("*").alias("links")
    )
    return by_date.groupBy("NodeYIdVal").agg(
        F.max_by("first.NodeXIdVal", "last_merged").alias("NodeXIdVal"),
        F.max("last_merged").alias("last_merged"),
        F.sum("links").alias("contenders"),
    )


def cross_device_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cross-device map over all links that hold after the run."""
    name = f"links_{uuid.uuid4().hex}"
    return pair_up(*save_link_tables(identity_graph_snapshot(spark, tables_dir), name, fresh_dir(spark, "links")))


def device_owner_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one owner of every cookie and device that still has a link."""
    return owners(identity_graph_snapshot(spark, tables_dir))
