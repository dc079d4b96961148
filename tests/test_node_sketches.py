import datetime as dt
from collections import defaultdict

import pytest

from edgeloom.plans import node_sketches as N
from edgeloom.plans.runs import run_edges

SCHEMA = "date string, NodeXIdVal string, NodeYIdType string, NodeYIdVal string"


def exact(rows, days=30):
    """Distinct nodes of the days up to each date, counted in full."""
    seen = defaultdict(set)
    for date, x, y_type, y in rows:
        try:
            day = dt.datetime.strptime(date or "", "%Y-%m-%d").date()
        except ValueError:
            continue
        seen[day, "INDL"].add(x)
        seen[day, y_type].add(y)
    out = {}
    for until in {d for d, _ in seen}:
        for kind in {k for _, k in seen}:
            nodes = set().union(*(seen.get((until - dt.timedelta(i), kind), ()) for i in range(days)))
            if nodes:
                out[until.isoformat(), kind] = len(nodes)
    return out


def check(result, expected):
    got = {(r.date, r.node_type): r.nodes for r in result.collect()}
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in expected.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_are_close(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    columns = [c.split()[0] for c in SCHEMA.split(", ")]
    rows = spark.read.parquet(f"{tables}/sor_edges.parquet").select(*columns).unionAll(run_edges(spark, tables).select(*columns))
    check(N.rolling_node_counts(spark, tables), exact([tuple(r) for r in rows.collect()]))


def test_days_merge_and_late_rows_join_their_day(spark, tmp_path):
    first = [("2024-01-01", "a", "COOKIE", "c1"), ("2024-01-30", "a", "COOKIE", "c2"), ("2024-01-31", "b", "DEVICE", "d1")]
    late = [("2024-01-01", "a", "COOKIE", "c1"), ("2024-01-01", "z", "COOKIE", "c3"), ("2024-02-31", "x", "COOKIE", "c9"), (None, "x", "COOKIE", "c9")]
    for rows in (first, late):
        N.save_sketches(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "s"))
    check(N.rolling_nodes(spark, str(tmp_path / "s")), exact(first + late))
    # The edges are gone: only sketches answer.
    check(N.rolling_nodes(spark, str(tmp_path / "s"), 2), exact(first + late, 2))
