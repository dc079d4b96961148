import pytest
from pyspark.sql import functions as F

from edgeloom.operators import joins
from edgeloom.operators.joins import join_grouped


@pytest.fixture
def small_skew_limits(spark):
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    for k, v in limits.items():
        spark.conf.set(k, v)
    yield
    for k in limits:
        spark.conf.unset(k)


def test_hot_key_is_split(spark, small_skew_limits):
    rows = spark.range(400_000, numPartitions=8).select(
        F.when(F.col("id") % 10 > 0, F.lit(7)).otherwise(F.col("id")).alias("k"), F.col("id").alias("v")
    )
    joined = join_grouped(rows, rows.groupBy("k").agg(F.min("v").alias("m")), "k")
    assert joined.agg(F.count("*"), F.sum("m")).first()[0] == 400_000
    counted = joined.select("k", "v", "m")
    counted.collect()
    assert "isSkew=true" in counted._jdf.queryExecution().executedPlan().toString() or "skew=true" in (
        counted._jdf.queryExecution().executedPlan().toString()
    )


def test_rows_and_nulls(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, v string")
    grouped = spark.createDataFrame([(1, 10), (None, 20)], "k int, m int")
    inner = {tuple(r) for r in join_grouped(rows, grouped, "k").collect()}
    assert inner == {(1, "a", 10), (1, "b", 10)}
    left = {tuple(r) for r in join_grouped(rows, grouped, "k", "left").collect()}
    assert left == {(1, "a", 10), (1, "b", 10), (2, "c", None), (None, "d", None)}


def test_frequent_key_is_dealt_over_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "FREQUENT_ROWS", 1000)
    limits = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    for k, v in limits.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(20_000).select(F.when(F.col("id") > 100, F.lit(7)).otherwise(F.col("id")).alias("k"), "id")
        frequent = joins.frequent_values(rows, "k")
        assert frequent == [7]
        grouped = rows.groupBy("k").agg(F.min("id").alias("m"))
        joined = join_grouped(rows, grouped, "k", "left", frequent)
        assert joined.columns == ["k", "id", "m"]
        counts = joined.agg(F.count("m"), F.count_distinct("id"), F.count_if((F.col("k") == 7) & (F.col("m") == 7)))
        assert tuple(counts.first()) == (20_000, 20_000, 19_900)
        largest = joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert largest < 10_000
    finally:
        for k in limits:
            spark.conf.unset(k)
