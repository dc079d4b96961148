import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from edgeloom.functions import ids
from edgeloom.functions.keys import key_token, strict_date


def tokens_by_rule(key, k):
    if key is None:
        return None
    parts = key.rstrip("_").split("_")
    return parts[-k] if len(parts) >= k else None


KEYS = st.text(alphabet="ab_/é1 ", max_size=12) | st.none()


@settings(max_examples=30, deadline=None)
@given(st.lists(KEYS, min_size=1, max_size=25))
def test_key_tokens_follow_the_rule(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    got = df.select("key", *[key_token("key", k).alias(f"t{k}") for k in (1, 2, 3, 4)]).collect()
    for row in got:
        for k in (1, 2, 3, 4):
            assert row[f"t{k}"] == tokens_by_rule(row.key, k), (row.key, k)


def test_strict_dates(spark):
    cases = {
        "20240229": dt.date(2024, 2, 29),
        "20240231": None,
        "2024-03-22": None,
        "202403": None,
        "202403011": None,
        "notadate": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.d for r in df.select("t", strict_date("t").alias("d")).collect()}
    assert got == cases


def test_pieces_and_types(spark):
    h = "hY" + "x" * 47
    rows = [
        ("c1", h, "Cookie"), ("c2", "UNMATCHED", "Cookie"), (None, "UNMATCHED", "Cookie"),
        (None, h, "cookie"), ("a::", None, None), ("c9", "unmatched", "Mobile"), ("a:", h, "Mobile"), (None, None, "Mobile"),
    ]
    df = spark.createDataFrame(rows, "d string, h string, t string")
    out = df.select(
        ids.split_pieces(ids.packed_ids("d", "h")).alias("p"),
        ids.present_pieces("d", "h").alias("q"),
        ids.node_y_type(F.lit(h), "t").alias("hh"),
        ids.node_y_type(F.lit("x"), "t").alias("yt"),
    ).collect()
    assert [r.p for r in out] == [["c1", h], ["c2"], None, ["null", h], ["a", "", "null"], ["c9", "unmatched"], ["a", ":" + h], ["null", "null"]]
    assert [r.q for r in out] == [["c1", h], ["c2"], None, [h], ["a", ""], ["c9", "unmatched"], ["a", ":" + h], None]
    assert {r.hh for r in out} == {"HOUSEH"}
    assert [r.yt for r in out] == ["COOKIE", "COOKIE", "COOKIE", "DEVICE", "DEVICE", "DEVICE", "DEVICE", "DEVICE"]
