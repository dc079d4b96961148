from pathlib import Path

import corpus_pipeline as P
from edgeloom.llm import mixing
from edgeloom.llm.frames import read_documents
from edgeloom.sources.workspace import shared_root


def test_stages_pass_documents_on(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    docs = read_documents(spark, tables)
    columns, counts = docs.columns, [docs.count()]
    for i, (_, stage) in enumerate(P.STAGES):
        stage(spark, docs, tables).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        assert docs.columns == columns + ["shard", "slot"] * (i == len(P.STAGES) - 1)
        counts.append(docs.count())
    languages, unique, clean, mixed, sharded = counts[1:]
    assert counts[0] > languages > unique >= clean > 0 and mixed >= clean and sharded == mixed
    assert docs.select("doc_id").distinct().count() <= clean
    sizes = [r[1] for r in docs.groupBy("shard").count().collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1


def test_mixed_rows_are_written_in_order(spark, tmp_path):
    rows = [(i, f"text {i}", "big" if i % 10 else "small") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    planned = [r.doc_id for r in mixing.mix(docs).orderBy("mix.slot", "mix.place").collect()]
    P.mix_sources(spark, docs, "").write.parquet(f"{tmp_path}/mixed")
    files = sorted((tmp_path / "mixed").glob("*.parquet"))
    assert [r.doc_id for f in files for r in spark.read.parquet(str(f)).collect()] == planned


def test_a_run_leaves_no_more_than_its_last_stages_tables(spark, data_root):
    folder = Path(shared_root(spark)) / "edgeloom"
    before = set(folder.glob("*"))
    result = P.run(spark, f"{data_root}/odd")
    left = sorted(p.name.split("-")[0] for p in set(folder.glob("*")) - before)
    assert left.count("corpus") == 1 and set(left) == {"corpus", "sharding", "numbering"}
    assert result.count() > 0
