import hashlib
import random
import re

from edgeloom.llm import decontamination as D

ITEMS = [
    (1, "The quick brown fox jumps over the lazy dog, and then it sleeps all day."),
    (2, "alpha beta gamma delta alpha beta gamma delta alpha beta gamma delta"),
    (11, "over the lazy dog and then it sleeps all day in the sun"),
    (3, "Kurz und gut"),
    (4, "gut"),
    (5, " ... "),
    (6, None),
    (7, "a a a a a a a a a a a a"),
]


def slow_report(text, items):
    def words(t):
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)

    doc, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            for j in range(len(doc) - n + 1):
                if doc[j : j + n] == w[i : i + n]:
                    hit |= set(range(j, j + n))
                    found.add(str(item_id))
    joined = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(doc), len(hit), len(found), joined, bool(hit)


def made_up_texts():
    rnd = random.Random(5)
    pool = [w for _, t in ITEMS if t for w in t.split()]
    texts = [None, "", "...", "gut", "GUT!", "nothing here", "é" * 20]
    texts += [" ".join(rnd.choices(pool, k=rnd.randrange(1, 40))) for _ in range(40)]
    for _ in range(60):
        item = rnd.choice([t for _, t in ITEMS if t]).split()
        a = rnd.randrange(len(item))
        texts.append(" ".join(rnd.choices(pool, k=4) + item[a : a + rnd.randrange(5, 20)] + rnd.choices(pool, k=4)))
    return texts


def test_report_matches_brute_force(spark, tmp_path):
    texts = made_up_texts()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in D.contamination_report(spark, str(tmp_path)).collect()}
    assert got == {i: slow_report(t, ITEMS) for i, t in enumerate(texts)}


def test_blocks_find_the_same(spark):
    docs = spark.createDataFrame(list(enumerate(made_up_texts())), "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    whole = {r.doc_id: r.found for r in D.find_contamination(docs, items).collect()}
    split = {r.doc_id: r.found for r in D.find_contamination(docs, items, block_bytes=80).collect()}
    assert whole == split


def test_removal_leaves_no_match(spark):
    items = [i for i in ITEMS if i[0] in (1, 2, 11)]
    filler = " ".join(f"w{i}" for i in range(40))
    texts = [filler + ". " + ITEMS[0][1] + " " + filler, ITEMS[0][1], filler, None, "", ITEMS[1][1][:20] + filler]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, cut long")
    out = D.remove_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert out.columns == docs.columns
    rows = {r.doc_id: r.text for r in out.collect()}
    assert set(rows) == {0, 2, 3, 4, 5}
    assert all(rows[i] == texts[i] for i in (2, 3, 4, 5))
    assert slow_report(rows[0], items)[1] == 0 and filler in rows[0]


def test_removal_does_not_depend_on_blocks(spark):
    a, b, own = ([f"{c}{i}" for i in range(30)] for c in "abw")
    items = [(1, " ".join(a)), (2, " ".join(b)), (3, " ".join(a[20:] + own[:8]))]
    texts = [
        " ".join(a[:12] + own[:16] + b[:12]),  # 30 % of the words in each of two items
        " ".join(own[10:] + a[15:] + own[:8] + own[10:]),  # two items' passages overlap
        " ".join(own[10:] + a[:5] + b[:15] + a[5:12] + own[10:]),  # a passage closes up once another is cut
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (D.BLOCK_BYTES, 1):
        out = {r.doc_id: r.text.split() for r in D.remove_contamination(docs, table, block_bytes=block_bytes).collect()}
        assert out == {1: own[10:] * 2, 2: own[10:] * 2}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert D.find_contamination(docs, items).count() == 0
    one = spark.createDataFrame([(1, "some text")], docs.schema)
    assert [r.text for r in D.remove_contamination(one, items).collect()] == ["some text"]
