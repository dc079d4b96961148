import numpy as np
from pyspark.sql import functions as F

from edgeloom.llm import language as L

# Made-up training text: common words of two languages in varied order.
EN = "the night was long and they were thinking about what the others would bring home".split()
DE = "die nacht war lang und sie dachten darüber nach was die anderen nach hause bringen würden".split()


def sentences(words, n):
    rng = np.random.default_rng(len(words))
    return [" ".join(rng.choice(words, 12)) for _ in range(n)]


def corpus(spark):
    rows = [(t, "en") for t in sentences(EN, 60)] + [(t, "de") for t in sentences(DE, 40)]
    return spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(rows)], "doc_id long, text string, lang string")


def test_filters_decide_and_odd_texts_are_defined(spark):
    filters = L.learn_filters(corpus(spark))
    assert filters.languages == ["en", "de"]
    assert filters.identify("They were THINKING about the night")[0] == "en"
    assert filters.identify("sie dachten nach")[0] == "de"
    for text in (None, "", "123 -- 4", "\n"):
        assert filters.identify(text) == ("und", 0.0)
    assert filters.identify("жжжж") == ("en", 0.0)


def test_each_ngram_of_a_language_is_found(spark):
    filters = L.learn_filters(corpus(spark))
    a, b = L.positions(L.ngram_hashes("die nacht war lang", filters.letters))
    assert (filters.masks[a] & filters.masks[b] & np.uint64(2) > 0).all()


def test_long_texts_are_read_in_chunks(monkeypatch):
    letters, text = L.letter_table(), "Straße und Äpfel, 12 mal " * 30
    whole = L.ngram_hashes(text, letters)
    monkeypatch.setattr(L, "CHUNK", 7)
    assert sorted(L.ngram_hashes(text, letters).tolist()) == sorted(whole.tolist())


def test_held_out_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = L.predicted_languages(spark, tables)
    docs = L.read_documents(spark, tables).select("doc_id", "lang")
    right = got.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97


def test_only_told_languages_stay(spark):
    docs = corpus(spark).withColumn("language", F.lit(1))
    extra = spark.createDataFrame(
        [(None, None, None, 1), (900, "...", "en", 1), (901, "was die anderen würden", None, 1)], docs.schema
    )
    kept = L.keep_identified(docs.union(extra))
    assert kept.columns == docs.columns and kept.count() == 101
    assert kept.where("doc_id = 901").first().lang == "de"
    assert L.keep_identified(docs.limit(0)).count() == 0


def test_texts_like_no_language_stay(spark):
    rows = [(900, "жжжж", "ru"), (901, "жжжж", None), (902, "12 -- 3", "ru")]
    extra = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = L.keep_identified(corpus(spark).union(extra))
    assert {r.doc_id: r.lang for r in kept.where("doc_id >= 900").collect()} == {900: "ru", 901: None}
    unlabelled = extra.withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in L.keep_identified(unlabelled).collect()} == {900, 901}


def test_rare_languages_are_learned_from_a_small_sample(spark):
    rare = [(1000 + i, t, "xx") for i, t in enumerate(sentences("ŋalu meŋi torŋa wiŋeli".split(), 5))]
    docs = corpus(spark).union(spark.createDataFrame(rare, "doc_id long, text string, lang string"))
    filters = L.learn_filters(docs, sample_documents=1)
    assert filters.identify("torŋa meŋi")[0] == "xx" and filters.identify("torŋa meŋi")[1] > 0.5


def test_more_languages_than_a_mask_word_has_bits(spark):
    # Made-up languages, each with three words of letters of its own.
    own = {f"l{i:03}": [chr(0x4E00 + 8 * i + k) * 2 + chr(0x4E01 + 8 * i + k) * 2 for k in range(3)] for i in range(150)}
    rows = [(" ".join(words), lang) for lang, words in own.items() for _ in range(2)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, lang string")
    filters = L.learn_filters(docs)
    assert len(filters.languages) == 150
    assert {lang: filters.identify(words[1])[0] for lang, words in own.items()} == {lang: lang for lang in own}
