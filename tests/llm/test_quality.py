import random
import re

from edgeloom.llm import quality as Q


def slow_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    dup = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    n = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated)
    return *n, n[0] < 10 or 100 * n[4] > 20 * n[0]


def test_counts_match_brute_force(spark, tmp_path):
    rnd = random.Random(6)
    texts = [None, "", " \n\n ", "a\x1cb\xa0c\x85d", "same\nsame\n same\nsame"]
    for _ in range(200):
        texts.append("".join(rnd.choice(["a", "b", "é#", "c|", "dd"]) + rnd.choice(" \n\t") for _ in range(rnd.randrange(70))))
    texts += [" ".join("".join(rnd.choices("abcdefgh", k=5)) for _ in range(80)) for _ in range(20)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = Q.quality_report(spark, str(tmp_path)).collect()
    assert {r.doc_id: tuple(r)[1:-1] for r in rows} == {i: slow_counts(t) for i, t in enumerate(texts)}
    assert not any(r.kept and r.base_failed for r in rows) and any(r.kept for r in rows)


def test_order_changes_no_verdict(spark, data_root):
    docs = Q.read_documents(spark, f"{data_root}/odd").select("doc_id", "text")
    measured = Q.measure_rules(docs, 200)
    assert set(measured) == set(Q.RULES) and all(0 <= share <= 1 for _, share in measured.values())
    one, other = (
        {(r.doc_id, r.quality.kept) for r in Q.judged(docs, order).collect()}
        for order in (Q.rule_order(measured), list(reversed(Q.rule_order(measured))))
    )
    assert one == other


def test_best_value_runs_first():
    measured = dict.fromkeys(Q.RULES, (1.0, 0.1)) | {"capitals": (0.1, 0.1), "few words": (0.001, 0.0)}
    order = Q.rule_order(measured)
    assert order[0] == "capitals" and order[-1] == "few words"


def test_empty_table(spark):
    assert Q.judged(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_filter_agrees_and_stops_early(spark, data_root, monkeypatch):
    docs = Q.read_documents(spark, f"{data_root}/odd").select("doc_id", "text")
    order = Q.rule_order(Q.measure_rules(docs, 200))
    kept = {r.doc_id for r in Q.judged(docs, order).where("quality.kept").collect()}
    assert {r.doc_id for r in Q.keep_good(docs, order).collect()} == kept
    # Short texts never reach the second rule, which would fail.
    monkeypatch.setattr(Q, "RULES", {"few words": Q.RULES["few words"], "broken": lambda t: 1 / 0})
    assert Q.keep_good(spark.createDataFrame([(1, "too short")], "doc_id long, text string"), ["few words", "broken"]).count() == 0
