import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from edgeloom.llm import repeats as R


@pytest.mark.parametrize("text", [b"", b"a", b"banana", b"a" * 300, b"ab" * 100 + b"\xff" + b"ab" * 90, b"\0\0a\0\0"])
def test_suffix_array_and_prefixes(text):
    rnd = random.Random(7)
    for data in [text, *(text + bytes(rnd.choices(b"ab", k=40)) for _ in range(5))]:
        order = R.suffix_array(np.frombuffer(data, np.uint8))
        expected = sorted(range(len(data)), key=lambda i: data[i:])
        assert order.tolist() == expected
        shared = R.common_prefixes(np.frombuffer(data, np.uint8), order).tolist()
        for i, j, n in zip(expected, expected[1:], shared[1:]):
            assert data[i : i + n] == data[j : j + n] and data[i + n : i + n + 1] != data[j + n : j + n + 1]


def test_regions_cover_every_window_and_follow_the_text():
    rnd = random.Random(8)
    core = bytes(rnd.choices(range(97, 123), k=900))
    seen = {}
    for data in (core, b"xx" + core, b"z" * 1500 + core[100:700]):
        anchor, start, windows = R.anchors(data)
        covered = [s + i for s, n in zip(start.tolist(), windows.tolist()) for i in range(n)]
        assert covered == list(range(len(data) - R.MIN_BYTES + 1)) and windows.max() <= R.MAX_REGION
        for v, s, n in zip(anchor.tolist(), start.tolist(), windows.tolist()):
            for i in range(s, s + n):
                assert seen.setdefault(data[i : i + R.MIN_BYTES], v) == v


def slow_report(texts):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 399):
            if count[d[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        kept = bytes(c for c, g in zip(d, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        out.append((len(d), len(d) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return out


def made_up_texts():
    rnd = random.Random(5)

    def prose(n):
        return "".join(rnd.choices("abcdefgh éß\n", k=n))

    shared = [prose(n) for n in (380, 420, 700, 1500)]
    texts = [None, "", "short", "a" * 399, "b" * 400, "c" * 401, "xyz" * 400, shared[2], shared[2], prose(3000)]
    for _ in range(40):
        passage = rnd.choice(shared)
        cut = rnd.randrange(60)
        texts.append(prose(rnd.randrange(300)) + passage[cut : len(passage) - rnd.randrange(60)] + prose(rnd.randrange(300)))
    return texts


@pytest.mark.parametrize("regions", [2000, 3])
def test_report_matches_brute_force(spark, tmp_path, monkeypatch, regions):
    # Three regions to a shard make hot anchors take the merging path.
    monkeypatch.setattr(R, "SHARD_REGIONS", regions)
    texts = made_up_texts()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in R.repeats_report(spark, str(tmp_path)).collect()}
    assert [got[i] for i in range(len(texts))] == slow_report(texts)


def test_equal_rows_missing_ids_and_no_rows(spark):
    text = "".join(random.Random(1).choices("abcdef", k=450))
    docs = spark.createDataFrame([(None, text, 1), (None, text, 1), (None, None, 1), (5, text[30:80], 1)], "doc_id long, text string, a int")
    rows = R.remove_repeats(docs).collect()
    assert sorted((r.doc_id or 0, len(r.kept.bytes)) for r in rows) == [(0, 0), (0, 0), (0, 0), (5, 50)]
    assert R.remove_repeats(docs.limit(0)).count() == 0
