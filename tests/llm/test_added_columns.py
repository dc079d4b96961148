import pytest

from edgeloom.llm import decontamination, language, personal_data, quality, repeats, toxicity


def add_found(docs):
    items = docs.sparkSession.createDataFrame([("i", "some words")], "item_id string, text string")
    return decontamination.find_contamination(docs, items)


CASES = [
    ("spans", personal_data.personal_data),
    ("quality", quality.judged),
    ("toxicity", lambda docs: toxicity.scored(docs, toxicity.ToxicityModel({}))),
    ("language", lambda docs: language.identified(docs, language.learn_filters(docs))),
    ("kept", repeats.remove_repeats),
    ("found", add_found),
]


@pytest.mark.parametrize("name,operator", CASES, ids=[n for n, _ in CASES])
def test_input_columns_keep_their_values(spark, tmp_path, name, operator):
    rows = [(1, "some words here", "en", 7), (2, None, None, 7)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, {name} int")
    operator(docs).write.parquet(f"{tmp_path}/out")
    out = spark.read.parquet(f"{tmp_path}/out")
    assert out.columns == ["doc_id", "text", "lang", f"{name}_1", name]
    assert sorted((r.doc_id, r[f"{name}_1"]) for r in out.collect()) == [(1, 7), (2, 7)]
