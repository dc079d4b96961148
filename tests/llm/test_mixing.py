import itertools
import random

import pytest

from edgeloom.llm import mixing as M
from edgeloom.llm.numbering import running_total


@pytest.mark.parametrize("seed", range(5))
def test_every_prefix_is_within_a_block(seed):
    rnd = random.Random(seed)
    weights = [rnd.random() ** 3 + 1e-6 for _ in range(rnd.randrange(1, 30))]
    shares, count = M.whole_shares(weights), [0] * len(weights)
    total = sum(shares)
    for t, s in enumerate(itertools.islice(M.deal(shares, count), 30_000), 1):
        count[s] += 1
        assert all(abs(n * total - share * t) < total for n, share in zip(count, shares))


def test_plan_follows_the_schedule():
    shares = M.whole_shares([0.9, 0.1, 1e-5])
    slots = M.plan_slots([9000, 40, 1], shares)
    assert sorted(itertools.chain(*slots)) == list(range(sum(map(len, slots))))
    order = {slot: s for s, own in enumerate(slots) for slot in own}
    assert [order[i] for i in range(len(order))] == list(itertools.islice(M.deal(shares, [0, 0, 0]), len(order)))
    assert len(slots[0]) >= 9000 and len(slots[1]) >= 40 and len(slots[2]) == 1


def test_plan_is_short_at_any_size():
    for scale in (1, 10**4, 10**8):
        counts = {"web": 700 * scale, "books": 40 * scale, "code": 3 * scale, "": 1}
        weights = M.source_weights(counts, None)
        plans, size = M.plan_sources(counts, weights, None)
        slots = sorted(itertools.chain(*(p["slots"] for p in plans.values())))
        assert slots == list(range(len(slots))) and len(slots) <= 2 * M.BLOCKS
        taken, total = {s: p["taken"] for s, p in plans.items()}, sum(p["taken"] for p in plans.values())
        assert all(taken[s] >= n for s, n in counts.items())
        # Every source ends within a block of its share.
        assert all(abs(taken[s] - weights[s] * total / sum(weights.values())) <= size + 2 for s in counts)


def test_small_sources_are_spread(spark):
    rows = [(i, "t", "big", 5) for i in range(3000)] + [(i, "t", s, 6) for s in ("tiny", None) for i in range(7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix int")
    out = M.mix(docs, {"big": 1.0, "tiny": 0.002, "": 0.001}, block=100).collect()
    assert {(r.doc_id, r.source, r.mix_1) for r in out} == {(r[0], r[2], r[3]) for r in rows}
    places = [(r.mix.slot, r.mix.place) for r in out]
    assert len(places) == len(set(places)) and {s for s, _ in places} == set(range(30))
    tiny = sorted(r.mix.slot for r in out if r.source == "tiny")
    assert len(tiny) == 7 and all(b - a in (4, 5) for a, b in zip(tiny, tiny[1:]))


def test_mixture_is_whole_and_balanced(spark):
    sizes = {"big": 400, "small": 37, None: 5}
    rows = [(i, "t", s, 0) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))] + [(0, "t", "big", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int")
    weights = {"big": 0.6, "small": 0.3, "": 0.1}
    out = M.mix(docs, weights, block=4).collect()
    assert {(r.doc_id, r.source) for r in out} == {(r[0], r[2]) for r in rows}
    places = [(r.mix.slot, r.mix.place) for r in out]
    assert len(places) == len(set(places))
    blocks = {}
    for r in out:
        blocks.setdefault(r.mix.slot, set()).add(r.source or "")
    assert sorted(blocks) == list(range(len(blocks))) and all(len(b) == 1 for b in blocks.values())
    seen = dict.fromkeys(weights, 0)
    for t in range(len(blocks)):
        seen[next(iter(blocks[t]))] += 1
        assert all(abs(seen[s] - w * (t + 1)) < 1 + 1e-9 for s, w in weights.items())
    first_pass = [r for r in out if r.mix["pass"] == 0]
    assert len(first_pass) == len(rows)


def test_weights_must_cover_all_sources(spark):
    docs = spark.createDataFrame([(1, "a", "x")], "doc_id long, text string, source string")
    with pytest.raises(ValueError):
        M.mix(docs, {"y": 1.0})
    assert M.mix(docs.limit(0)).count() == 0


def test_running_totals(spark):
    rnd = random.Random(3)
    ordered = sorted({(rnd.randrange(20), rnd.randrange(4)) for _ in range(500)})
    totals = running_total(spark.createDataFrame(ordered, "a int, b int"), ["a", "b"], "b", "t").collect()
    assert {(r.a, r.b): r.t for r in totals} == {k: sum(b for _, b in ordered[:i]) for i, k in enumerate(ordered)}


def test_numbers_are_gapless_in_each_source(spark):
    rows = [(i % 90 or None, str(i % 7), "big" if i % 9 else "small") for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    numbered, counts = M.number_by_source(docs, "source", "n")
    found = {s: [] for s in counts}
    for r in numbered.collect():
        found[r.source].append(r.n)
    assert counts == {"big": 444, "small": 56}
    assert all(sorted(n) == list(range(counts[s])) for s, n in found.items())
