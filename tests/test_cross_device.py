import pytest

from edgeloom.plans import cross_device as X
from edgeloom.plans import cross_device_sql as S
from tests.oracle import assert_same, duck

CASES = [(X.cross_device_pairs, S.CROSS_DEVICE_PAIRS_SQL), (X.device_owner_map, S.DEVICE_OWNER_MAP_SQL)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, data_root, scale, query, sql):
    tables = f"{data_root}/{scale}"
    assert_same(query(spark, tables), duck(tables), sql)


def _tables(spark, tmp_path, name):
    # One individual holds most links.
    rows = [(f"LV{i % 40 if i % 3 else 0}", f"{'NM' if i % 2 else 'MB'}{i % 97}") for i in range(900)]
    links = spark.createDataFrame(sorted(set(rows)), "NodeXIdVal string, NodeYIdVal string")
    return links, X.save_link_tables(links, name, str(tmp_path), 4)


def test_bucketed_tables_join_without_exchange(spark, tmp_path):
    links, (cookies, devices) = _tables(spark, tmp_path, "joined_links")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = cookies.join(devices.withColumnRenamed("NodeYIdVal", "device"), "NodeXIdVal")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        plain = links.where("NodeYIdVal LIKE 'NM%'").join(
            links.where("NodeYIdVal LIKE 'MB%'").withColumnRenamed("NodeYIdVal", "device"), "NodeXIdVal"
        )
        assert joined.exceptAll(plain).isEmpty() and plain.exceptAll(joined).isEmpty()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_busy_individuals_are_split_without_loss(spark, tmp_path):
    _, (cookies, devices) = _tables(spark, tmp_path, "split_links")
    whole, split = X.pair_up(cookies, devices), X.pair_up(cookies, devices, split=50)
    assert whole.count() > 400
    assert whole.exceptAll(split).isEmpty() and split.exceptAll(whole).isEmpty()
