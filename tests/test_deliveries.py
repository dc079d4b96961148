import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from edgeloom.operators.asof import latest_event
from edgeloom.plans import deliveries as D
from edgeloom.plans import deliveries_sql as S
from tests.oracle import assert_same, duck

CASES = [
    (D.attempt_copies, S.ATTEMPT_COPIES_SQL),
    (D.output_file_runs, S.OUTPUT_FILE_RUNS_SQL),
    (D.delivery_gaps, S.DELIVERY_GAPS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, data_root, scale, query, sql):
    tables = f"{data_root}/{scale}"
    assert_same(query(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("inclusive", [False, True])
def test_as_of_join_matches_a_search(spark, inclusive):
    rnd = random.Random(5)
    # One key holds most rows and spans several partitions.
    key = lambda: rnd.choice(["hot"] * 8 + ["a", "b", None])
    rows = [(i, key(), rnd.choice([None, *range(40)])) for i in range(400)]
    events = [(rnd.choice([None, *range(40)]), rnd.randrange(5), key()) for _ in range(150)]
    out = latest_event(
        spark.createDataFrame(rows, "id int, k string, t int"), F.col("k"), "t",
        spark.createDataFrame(events, "at int, tag int, name string"), F.col("name"), "at", inclusive,
    ).collect()
    assert len(out) == len(rows)
    for r in out:
        same = [e for e in events if r.k is not None and e[2] == r.k and e[0] is not None]
        before = [e for e in same if r.t is not None and (e[0] < r.t or inclusive and e[0] == r.t)]
        assert (tuple(r.event) if r.event else None) == max(before, default=None)
        assert r.later_events == len(same) - len(before)


def test_gaps_of_each_type(spark):
    day = lambda n: dt.date(2024, 3, n)
    rows = [("Cookie", day(25)), ("Cookie", day(25)), ("Cookie", day(28)), ("cookie", day(31)), ("Mobile", day(30)), ("Mobile", None)]
    gaps = D.missing_days(spark.createDataFrame(rows, "dataset_type string, feed_date date"), dt.date(2024, 4, 1))
    assert sorted(tuple(r) for r in gaps.collect()) == [
        ("Cookie", day(26), day(27), 2), ("Cookie", day(29), day(31), 3), ("Mobile", day(31), day(31), 1)
    ]
