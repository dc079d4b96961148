import math

from pyspark.sql import functions as F

from edgeloom.operators.edges import merges
from edgeloom.operators.sketches import frequent_items
from edgeloom.plans import edge_reports as R
from edgeloom.plans.runs import run_edges, run_feed


def test_approx_distinct_within_five_percent(spark, data_root):
    tables = f"{data_root}/sf0.1"
    exact = {
        (r.date, r.NodeYIdType): (r.y, r.x)
        for r in run_edges(spark, tables).groupBy("date", "NodeYIdType").agg(
            F.count_distinct("NodeYIdVal").alias("y"), F.count_distinct("NodeXIdVal").alias("x")
        ).collect()
    }
    got = {(r.date, r.NodeYIdType): (r.y_nodes, r.individuals) for r in R.approx_distinct_nodes_daily(spark, tables).collect()}
    assert set(got) == set(exact)
    for k, (y, x) in exact.items():
        assert abs(got[k][0] - y) <= 0.05 * y and abs(got[k][1] - x) <= 0.05 * x


def test_degree_quantile_ranks(spark, data_root):
    tables = f"{data_root}/sf0.1"
    degrees = sorted(
        r.d for r in merges(run_edges(spark, tables)).groupBy("NodeXIdVal").agg(
            F.count_distinct("NodeYIdVal").alias("d")
        ).collect()
    )
    n = len(degrees)
    for r in R.approx_degree_quantiles(spark, tables).collect():
        target = math.ceil(r.q * n)
        lo = sum(1 for d in degrees if d < r.degree) + 1
        hi = sum(1 for d in degrees if d <= r.degree)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.q, r.degree)


def test_heavy_devices_bounds(spark, data_root):
    tables = f"{data_root}/sf0.1"
    feed = run_feed(spark, tables).where(F.col("device_id").isNotNull())
    n = feed.count()
    exact = {r.device_id: r["count"] for r in feed.groupBy("device_id").count().collect()}
    got = {r.device_id: r.est_rows for r in R.approx_heavy_devices(spark, tables).collect()}
    for d, c in exact.items():
        if c >= 0.01 * n:
            assert d in got
    for d, est in got.items():
        assert exact[d] >= 0.005 * n
        assert abs(est - exact[d]) <= 0.005 * n


def test_frequent_items_with_a_hot_key_over_many_partitions(spark):
    # A third of the rows carry one value; the rest are spread thin.
    rows = [("hot",) if i % 3 == 0 else (f"v{i % 997}",) for i in range(30000)]
    df = spark.createDataFrame(rows, "device_id string").repartition(16)
    got = {r.device_id: r.est_rows for r in frequent_items(df, "device_id", 0.01, 0.0025).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 10000) <= 0.0025 * 30000
