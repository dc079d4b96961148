import contextlib
import io
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from edgeloom.operators.edges import build_edges
from edgeloom.plans import edge_reports as R

H = "hY" + "q" * 47

FIELD = st.sampled_from(
    [None, "", "c1", "c2", "a::b", "::", "x::", H, "hYshort", "UNMATCHED", "unmatched", "null", " sp ", "é"]
)
INDIVIDUAL = st.sampled_from([None, "0", "XYa", "Xib", "z", "00"])
DATASET = st.sampled_from(["Cookie", "cookie", "Mobile", None])
DATE = st.sampled_from(["2024-01-01", "2024-01-02"])
ROW = st.tuples(FIELD, INDIVIDUAL, FIELD, DATASET, DATE)


def edges_by_rule(rows):
    """The edge rules written out directly in Python."""
    out = set()
    for device, individual, household, dataset, date in rows:
        device = device or None
        household = household or None
        if individual is None:
            continue
        if household == "UNMATCHED":
            if device is None:
                continue
            packed = device
        else:
            packed = (device if device is not None else "null") + "::" + (household if household is not None else "null")
        for piece in packed.split("::"):
            if len(piece) == 49 and piece.startswith("hY"):
                continue
            cookie = dataset == "Cookie"
            provider, kind = ("NM", "COOKIE") if cookie else ("MB", "DEVICE")
            out.add((
                "LV", "LV" + individual, "INDL", "LV", "DT", individual[:2], provider, provider + piece, kind,
                date, "detach" if individual == "0" else "merge",
            ))
    return out


SCHEMA = "device_id string, individual_id string, household_id string, dataset_type string, feed_date string"


def _feed(spark, rows):
    # Empty strings stand for missing values, as in a parsed line.
    clean = [tuple(None if v == "" else v for v in r) for r in rows]
    return spark.createDataFrame(clean, SCHEMA)


@settings(max_examples=25, deadline=None)
@given(st.lists(ROW, max_size=30), st.integers(min_value=0, max_value=10**6))
def test_edges_follow_the_rules_whatever_the_order_or_repeats(spark, rows, seed):
    got = [tuple(r) for r in build_edges(_feed(spark, rows)).collect()]
    assert len(got) == len(set(got))
    assert set(got) == edges_by_rule(rows)
    assert all(r[8] != "HOUSEH" for r in got)
    shuffled = rows + rows
    random.Random(seed).shuffle(shuffled)
    again = {tuple(r) for r in build_edges(_feed(spark, shuffled).repartition(3)).collect()}
    assert again == set(got)


def test_edge_plan_is_one_pushed_scan_and_one_hash_shuffle(spark, data_root):
    df = R.edge_build(spark, f"{data_root}/sf0.01")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    plan = buf.getvalue()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "StringStartsWith(object_key,stage/idgraph/incr/)" in plan
    assert "ReadSchema: struct<object_key:string,line:string>" in plan
    assert plan.count("hashpartitioning") == 1
