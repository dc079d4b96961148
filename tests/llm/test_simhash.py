import random

import pytest
import xxhash

from edgeloom.llm import simhash


def slow_fingerprint(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words, word = [], ""
    for c in low + " ":
        if c in " \t\n\x0b\x0c\r":
            words += [word] if word else []
            word = ""
        else:
            word += c
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(fps):
    """doc_id -> smallest reachable id, for {doc_id: fingerprint}."""
    group = {d: d for d in fps}
    changed = True
    while changed:
        changed = False
        for a in fps:
            for b in fps:
                if (fps[a] ^ fps[b]).bit_count() <= 3 and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


TEXTS = ["", None, " \t\n", "one", "Two Words", "a b c", "A  b\x0bC", "É é\xa0x y z", "tic tac " * 90]


def test_fingerprint_matches_the_rule():
    rnd = random.Random(4)
    texts = TEXTS + [" ".join(rnd.choices(["a", "Bee", "c,", "dé"], k=n)) for n in range(1, 60)]
    for t in texts:
        assert simhash.fingerprint(t) % 2**64 == slow_fingerprint(t)


def test_close_pairs_match_brute_force(spark):
    rnd = random.Random(9)
    values = {0, 2**64 - 1}
    for _ in range(60):
        base = rnd.getrandbits(64)
        values.add(base)
        for k in (1, 2, 3, 3, 4, 5):
            flipped = base
            for b in rnd.sample(range(64), k):
                flipped ^= 1 << b
            values.add(flipped)
    signed = [v - 2**64 if v >> 63 else v for v in values]
    got = {(r.a, r.b) for r in simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fp long")).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 3}


@pytest.fixture
def corpus(spark, tmp_path):
    rnd = random.Random(2)
    rows = [(i, t) for i, t in enumerate(TEXTS)]
    for i in range(8):
        words = [f"w{rnd.randrange(900)}" for _ in range(300)]
        for _ in range(3):
            rows.append((len(rows), " ".join(words)))
            words[rnd.randrange(300)] = "edit"
    rows += [rows[-1]]
    docs = spark.createDataFrame([(d, t, "x", "y") for d, t in rows], "doc_id long, text string, fp string, first string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path), dict(rows), docs


def test_groups_match_brute_force(spark, corpus):
    path, rows, _ = corpus
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.duplicate_groups(spark, path).collect()}
    fps = {d: slow_fingerprint(t) for d, t in rows.items()}
    groups = slow_groups(fps)
    assert got == {d: (f"{fps[d]:016x}", groups[d]) for d in rows}


def test_one_of_each_group_stays(spark, corpus):
    _, rows, docs = corpus
    groups = slow_groups({d: slow_fingerprint(t) for d, t in rows.items()})
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_missing_ids_and_empty_table(spark):
    schema = "doc_id long, text string"
    one = simhash.keep_one_of_each(spark.createDataFrame([(None, "a b c d"), (5, "a b c d"), (None, "a b c d")], schema))
    assert [r.doc_id for r in one.collect()] == [5]
    assert simhash.keep_one_of_each(spark.createDataFrame([], schema)).count() == 0
