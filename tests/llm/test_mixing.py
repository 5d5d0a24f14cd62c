"""Mixes of small made-up sources."""

import math
from collections import defaultdict

from event_tiers.llm import mixing

FIELDS = "doc_id long, source string, size long, weight double, target string, piece string"


def targets(sizes, weights, share, most):
    """Deal the words by weight; what a full source cannot take is dealt again until none is above its limit."""
    out, full, left = {}, set(), share * sum(sizes.values())
    while len(full) < len(sizes):
        free = {s: left * weights[s] / sum(weights[x] for x in sizes if x not in full) for s in sizes if s not in full}
        over = {s for s in free if free[s] > most * sizes[s]}
        if not over:
            return out | free
        out |= {s: most * sizes[s] for s in over}
        left -= sum(out[s] for s in over)
        full |= over
    return out


def mix(spark, rows, weights, **how):
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], FIELDS)
    table = spark.createDataFrame(list(weights.items()), "source string, source_weight int")
    return mixing.mix_sources(docs, table, **how).collect()


def test_targets_are_met_to_the_word(spark):
    rows = [(i, f"s{i % 7}" if i % 3 else "hot", i * 37 % 400, 1.0) for i in range(900)] + [(1000 + i, None, 5, None) for i in range(9)]
    rows += [(2000, "empty", 0, 1.0), (None, "hot", 11, 1.0), (2001, "hot", 7, 0.0)]
    weights = {s: 1 + i % 3 for i, s in enumerate(["empty", "hot", None, *[f"s{n}" for n in range(7)]])}
    got = mix(spark, rows, weights)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    want = targets(sizes, weights, 1.5, 2.0)
    assert len(got) == len(rows)
    for r in got:
        assert math.isclose(r["target"], want[r["source"]], abs_tol=1e-6) and r["source_size"] == sizes[r["source"]]
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in sizes)
    assert sorted(map(str, got)) == sorted(map(str, mix(spark, rows, weights)))


def test_whole_passes_come_first_and_heavier_documents_are_likelier(spark):
    rows = [(i, "a" if i < 4000 else "b", 1, 4.0 if i % 2 else 1.0) for i in range(8000)]
    got = [r for r in mix(spark, rows, {"a": 1, "b": 3}, share=0.8) if r["source"] == "a"]
    assert sum(r["taken"] for r in got) == 1600
    heavy = sum(r["taken"] for r in got if r["doc_id"] % 2)
    assert 1100 < heavy < 1350
    again = [r["taken"] for r in mix(spark, rows, {"a": 1, "b": 1}, share=1.3)]
    assert set(again) == {1, 2}


def test_no_rows_and_words(spark):
    assert mix(spark, [], {"a": 1}) == []
    texts = [None, "", " \t\n", "one", " é è  two\x0bthree "]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(mixing.word_count("text")).collect()
    assert [r[0] for r in rows] == [0, 0, 0, 1, 3]
