import zlib

from edgeloom.llm import sharding as S


def test_curve_visits_neighbours():
    side = 1 << S.BITS
    order = S.curve_order(3)
    cells = [c for _, c in sorted(zip(order, range(len(order))))]
    assert sorted(order) == list(range(side**3))
    points = [(c // side**2, c // side % side, c % side) for c in cells]
    assert all(sum(abs(i - j) for i, j in zip(a, b)) == 1 for a, b in zip(points, points[1:]))


def check_shards(rows, n, shards=8):
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == n and set(slots) <= set(range(shards))
    sizes = [len(slots.get(s, [])) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())


def test_documents_are_dealt_evenly(spark, data_root):
    for tables in (f"{data_root}/sf0.001", f"{data_root}/odd"):
        docs = {r.doc_id: r.text for r in S.read_documents(spark, tables).collect()}
        rows = S.document_shards(spark, tables).collect()
        check_shards(rows, len(docs))
        assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {
            d: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t in docs.items()
        }


def test_odd_rows_and_clashing_names(spark):
    rows = [(i % 7 or None, "same" if i % 3 else None, None, None, i, i) for i in range(29)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, value int, size int")
    out = S.clustered(docs)
    assert out.columns == [*docs.columns, "shard", "slot"]
    check_shards(out.collect(), 29)
    assert S.clustered(docs.limit(0)).count() == 0


def test_shards_cover_few_values(spark):
    rows = [(i, str(i), f"src{i % 16:02d}", f"l{i // 16 % 16:02d}") for i in range(4096)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    ranges = S.shard(docs, ["source", "lang"], 16).groupBy("shard").agg({"source": "max", "lang": "max"})
    sources = S.shard(docs, ["source", "lang"], 16).select("shard", "source").distinct().count()
    assert ranges.count() == 16 and sources <= 16 * 6


def test_names_in_use_and_order_of_files(spark, tmp_path):
    rows = [(i, str(i % 50), f"s{i % 5}", "l", 7) for i in range(700)]
    out = S.clustered(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, shard int"))
    assert out.columns == ["doc_id", "text", "source", "lang", "shard_1", "shard", "slot"]
    out.write.parquet(f"{tmp_path}/out")
    files = sorted((tmp_path / "out").glob("*.parquet"))
    read = [r for f in files for r in spark.read.parquet(str(f)).collect()]
    check_shards(read, 700)
    assert {r.shard_1 for r in read} == {7} and [(r.shard, r.slot) for r in read] == sorted((r.shard, r.slot) for r in read)


def test_whole_rows_move_once(spark, data_root):
    docs = S.read_documents(spark, f"{data_root}/sf0.001")
    plan = S.clustered(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
