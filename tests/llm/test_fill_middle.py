import hashlib
import random
import re

from edgeloom.llm import fill_middle as M


def slow(doc_id, text, seed=42):
    """The same rearrangement, one text at a time."""
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(units)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def check(docs, **options):
    done = M.fill_middle(docs, **options)
    rows = done.select("doc_id", "text", "middle.*", M.restore(done.middle.output, done.middle.form).alias("back")).collect()
    for r in rows:
        assert tuple(r)[2:7] == slow(r.doc_id, r.text), (r.doc_id, r.text)
        assert r.back == (r.text or "")
    return rows


def test_matches_a_plain_version_and_turns_back(spark, monkeypatch):
    monkeypatch.setattr(M, "SLICE_BYTES", 500)
    rnd = random.Random(3)
    texts = [None, "", " ", "\n\n  x", "a ", "<P>", "a <S> b", "<", "<P <M", "\x00 \x01", "é 漢字　字 \u2028z", "x" * 3000]
    texts += ["".join(rnd.choices(["a", "Bé", "<", "P>", "\U0001f600", " ", "  ", "\n", "\x0b"], k=rnd.randrange(60))) for _ in range(800)]
    rows = check(spark.createDataFrame([*enumerate(texts), (None, "no id"), (5, "a b"), (5, "a b")], "doc_id long, text string"))
    assert {r.form for r in rows} == {"plain", "psm", "spm"} and len(rows) == len(texts) + 3


def test_whole_documents(spark, data_root):
    for tables in (f"{data_root}/sf0.001", f"{data_root}/odd"):
        rows = M.middle_report(spark, tables).collect()
        texts = {r.doc_id: r.text or "" for r in M.read_documents(spark, tables).collect()}
        assert rows and all(r.restored_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in rows)


def test_very_long_text(spark):
    docs = spark.createDataFrame([(1, "word " * 400_000), (2, " " * 2_000_000), (3, "x" * 2_000_000)], "doc_id long, text string")
    check(docs)


def test_empty_table_and_clashing_name(spark):
    docs = spark.createDataFrame([(1, "a b c", 7)], "doc_id long, text string, middle int")
    assert M.fill_middle(docs).columns == ["doc_id", "text", "middle_1", "middle"]
    assert M.fill_middle(docs).first().middle_1 == 7
    assert M.fill_middle(docs.limit(0)).count() == 0
