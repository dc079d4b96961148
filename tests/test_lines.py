from edgeloom.sources.lines import parse_feed, with_key_fields

KEY = "stage/idgraph/incr/feed_incr_Cookie_20240101_001.tsv"


def test_key_fields_worked_out_once_per_file_match_the_parsed_feed(spark):
    # Made-up lines, one of them without a key.
    rows = [(KEY, 1, "a\tb\tc"), (KEY, 2, "a\tb\tc"), (KEY, 3, "a\tb"), (None, 1, "d\te\t")]
    lines = spark.createDataFrame(rows, "object_key string, line_no int, line string")
    feed = parse_feed(lines)
    got = sorted((r.line_no, r.device_id, r.household_id, r.feed_date, r.dataset_type) for r in feed.collect())
    assert got == [(1, "a", "c", "2024-01-01", "Cookie"), (1, "d", None, None, None), (2, "a", "c", "2024-01-01", "Cookie")]
    joined = with_key_fields(feed.drop("feed_date", "dataset_type"), lines.select("object_key").distinct())
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, joined.select(*feed.columns).collect())) == sorted(map(str, feed.collect()))
