"""Repairs of made-up conversations against all possible edits tried state by state."""

import hashlib
import random

import pytest

from event_tiers.llm import conversations

FIELDS = "conv_id long, turn long, role string, text string, place string, step int"
NEXT = {0: 2, 1: 2, 2: 3, 3: 2}
FITS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        core = (text or "").strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not core else "duplicate" if (role, text) in seen else None if core[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def repaired(rows):
    """Cost, letters and lines of the cheapest repair; each state keeps its whole best history."""

    def insert(best):
        for _ in range(2):
            for state, (cost, letters, lines) in list(best.items()):
                end = NEXT[state]
                way = (cost + 5, letters + "I", lines + (("", "", "user:", "assistant:")[end],))
                best[end] = min(best.get(end, way), way)
        return best

    best = {0: (0, "", ())}
    for (role, text), fault in zip(rows, faults(rows)):
        after = {}
        for state, (cost, letters, lines) in insert(best).items():
            ways = [(state, (cost + 2, letters + "D", lines))]
            if fault not in ("blank", "duplicate"):
                cost += 5 if fault else 0
                ways.append((NEXT[state], (cost + 1, letters + "R", lines + (("user:" if NEXT[state] == 2 else "assistant:") + text,))))
                if (state, (role or "")[:1]) in FITS:
                    ways.append((FITS[state, role[:1]], (cost, letters + "K", lines + (role + ":" + text,))))
            for end, way in ways:
                after[end] = min(after.get(end, way), way)
        best = after
    cost, letters, lines = min(way for state, way in insert(best).items() if state in (0, 3))
    return cost, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None


def check(spark, talks):
    rows = [(c, t, role, text, "x", 1) for c, talk in talks.items() for t, (role, text) in enumerate(talk)]
    random.Random(0).shuffle(rows)
    done, found = conversations.repair(spark.createDataFrame(rows, FIELDS))
    hashes = {r["conversation"]: r["sha256"] for r in conversations.digests(done).collect()}
    got = {r["conv_id"]: r for r in found.collect()}
    assert len(got) == len(talks)
    for c, talk in talks.items():
        row, wrong = got[c], faults(talk)
        assert (row["cost"], row["audit"], hashes.get(row["conversation"])) == repaired(talk), talk
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [wrong.count(f) for f in ("blank", "duplicate", "truncated")]
        starts = [(role or "")[:1] for role, _ in talk]
        assert row["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(starts, starts[1:]))
    return got


def made_up(draw, turns):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    texts = ["Yes.", "No!", "And then", "Why?", " ", None, "Go on. \n", "é?"]
    return [(draw.choice(roles), draw.choice(texts) if draw.random() < 0.3 else f"w{draw.random()}.") for _ in range(turns)]


def test_short_conversations(spark):
    draw = random.Random(1)
    check(spark, {c: made_up(draw, draw.randrange(1, 9)) for c in range(300)} | {None: made_up(draw, 5)})


def test_one_conversation_over_many_tasks(spark, monkeypatch):
    """Most turns belong to one conversation, whose stretches lie in several tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        draw = random.Random(2)
        got = check(spark, {0: made_up(draw, 3000)} | {c: made_up(draw, 4) for c in range(1, 50)})
        assert len(got[0]["audit"]) >= 3000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_gaps_missing_turns_and_no_rows(spark):
    rows = [(1, None, "user", "a.", "x", 1), (1, 3, "assistant", "b.", "x", 1), (1, 7, "user", "c.", "x", 1), (1, 7, "user", "c.", "x", 1), (2, None, "user", "a.", "x", 1)]
    _, found = conversations.repair(spark.createDataFrame(rows, FIELDS))
    assert {r["conv_id"]: (r["gaps"], r["duplicate"], r["audit"]) for r in found.collect()} == {1: (3, 1, "KKDD"), 2: (0, 0, "D")}
    done, found = conversations.repair(spark.createDataFrame([], FIELDS))
    assert done.count() == found.count() == conversations.digests(done).count() == 0


@pytest.mark.parametrize("code", range(12))
def test_edits_of_one_turn_start_and_end_in_every_reachable_state(code):
    assert {start for start, _ in conversations.EDITS[code]} == {0, 1, 2, 3}
