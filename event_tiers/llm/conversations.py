"""Repair of conversations at least cost, by Hirschberg's divide and conquer.

A well-formed conversation has an optional system turn and then user and
assistant turns by turns, or nothing at all.  A turn can be kept, given another
role (R) or deleted (D), and empty turns can be inserted (I).  What came before
a turn matters only through four states, so the cheapest edits of a stretch are
a table of 4 x 4 costs.  Costs run forward from the stretch's start and backward
from its end, meet in the middle and fix the state there; then both halves are
solved alike.  That takes no memory beyond the turns themselves.

Turns are dealt over tasks by their order, so one conversation may span many
tasks: first every stretch of a task becomes one table, then the states between
stretches are found from these tables, and then each stretch is solved alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from event_tiers.llm.storage import stored

SPACE = " \t\n\x0b\x0c\r"
ROLES = ("system", "user", "assistant")
INITIALS = "sua"

REROLE, DELETE, INSERT, CUT = 1, 2, 5, 5
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEVER = 1 << 60
#: What a turn allows: it may stay, stay at a price (cut short), or must go.
SOUND, SHORT, FAULTY = range(3)


def reply(state: int) -> int:
    return ASSISTANT if state == USER else USER


def fits(state: int, initial: str) -> int | None:
    """The state after a turn with this role, if it may come next."""
    after = {"s": SYSTEM if state == START else None, "u": USER if state != USER else None, "a": ASSISTANT if state == USER else None}
    return after.get(initial)


def edits(code: int) -> dict[tuple[int, int], tuple[int, str, str]]:
    """For each pair of states around a turn the cheapest edits: cost, letters, and the initials of new roles.

    Among equally cheap edits the letters lowest in ASCII order win.  ``code`` is 3 * role + what the turn allows.
    """
    initial, fate = (INITIALS + "?")[code // 3], code % 3
    best: dict[tuple[int, int], tuple[int, str, str]] = {}
    for start in range(4):
        state, cost, letters, roles = start, 0, "", ""
        for _ in range(3):
            options = [(DELETE, "D", "-", state)]
            if fate != FAULTY:
                price = CUT if fate == SHORT else 0
                options.append((price + REROLE, "R", "  ua"[reply(state)], reply(state)))
                if fits(state, initial) is not None:
                    options.append((price, "K", "-", fits(state, initial)))
            for more, letter, role, end in options:
                found = (cost + more, letters + letter, roles + role)
                best[start, end] = min(best.get((start, end), found), found)
            state = reply(state)
            cost, letters, roles = cost + INSERT, letters + "I", roles + "  ua"[state]
    return best


def table(found: dict[tuple[int, int], tuple[int, str, str]]) -> tuple:
    """Costs from each state to each, with the order of their letters among those from the same state."""
    rows = []
    for start in range(4):
        order = sorted((found[start, end][1], end) for end in range(4) if (start, end) in found)
        rank = {end: i for i, (_, end) in enumerate(order)}
        rows.append(tuple((found[start, end][0], rank[end]) if end in rank else (NEVER, 4) for end in range(4)))
    return tuple(rows)


EDITS = [edits(code) for code in range(12)]
TABLES = [table(found) for found in EDITS]
#: After the last turn: what is inserted to end with an assistant turn, or nothing if nothing came.
ENDING = {START: (0, "", ""), SYSTEM: (2 * INSERT, "II", "ua"), USER: (INSERT, "I", "a"), ASSISTANT: (0, "", "")}
END = table({(state, ASSISTANT): found for state, found in ENDING.items()})


def remembered(function: Callable, most: int = 1 << 16) -> Callable:
    """``function`` with its latest results kept.  Unlike functools.cache it travels to the executors by value."""
    known = {}

    def call(*given):
        if given not in known:
            if len(known) >= most:
                known.clear()
            known[given] = function(*given)
        return known[given]

    return call


def entered(state: int) -> tuple:
    return tuple((0, 0) if s == state else (NEVER, 4) for s in range(4))


@remembered
def forward(costs: tuple, step: tuple) -> tuple[int, tuple]:
    """Least costs after one more step, less their minimum, and this minimum; letters stay in order."""
    best = []
    for end in range(4):
        ways = [(costs[s][0] + step[s][end][0], costs[s][1], step[s][end][1]) for s in range(4)]
        best.append(min(way for way in ways))
    order = sorted((rank, last, end) for end, (cost, rank, last) in enumerate(best) if cost < NEVER)
    place = {end: i for i, (_, _, end) in enumerate(order)}
    low = min(cost for cost, _, _ in best)
    return low, tuple((best[end][0] - low, place[end]) if end in place else (NEVER, 4) for end in range(4))


@remembered
def backward(step: tuple, ahead: tuple) -> tuple:
    """Least costs from before ``step`` to the end, less their minimum."""
    costs = [min(NEVER, *(step[s][end][0] + ahead[end] for end in range(4))) for s in range(4)]
    return tuple(c if c == NEVER else c - min(costs) for c in costs)


def crossings(steps: Sequence[tuple], start: int, end: int) -> np.ndarray:
    """The state after each step on the cheapest way from ``start`` to ``end``, lowest letters first."""
    states = np.zeros(len(steps), np.int8)
    open_ = [(0, len(steps), start, end)]
    while open_:
        low, high, start, end = open_.pop()
        if high - low == 1:
            states[low] = end
            continue
        middle = (low + high) // 2
        costs = entered(start)
        for i in range(low, middle):
            costs = forward(costs, steps[i])[1]
        ahead = tuple(0 if s == end else NEVER for s in range(4))
        for i in range(high - 1, middle - 1, -1):
            ahead = backward(steps[i], ahead)
        meet = min(range(4), key=lambda s: (costs[s][0] + ahead[s], costs[s][1]))
        open_ += [(low, middle, start, meet), (middle, high, meet, end)]
    return states


def joined(steps: Sequence[tuple]) -> tuple:
    """Several steps as one."""
    rows = []
    for state in range(4):
        costs, total = entered(state), 0
        for step in steps:
            low, costs = forward(costs, step)
            total += low
        rows.append(tuple((c if c == NEVER else c + total, rank) for c, rank in costs))
    return tuple(rows)


def ordered_turns(rows: DataFrame) -> DataFrame:
    """The turns with ``place``, a number that rises in the order of conversation and turn.

    Turns of equal number (null first) follow by role, then text.  ``fault`` is
    'blank', 'duplicate' (role and text were there before), 'truncated' (the text
    does not end with a full stop, exclamation or question mark) or null.
    """
    order = ["conv_id", "turn", "role", "head", "hash", "copy"]
    keyed = rows.select("conv_id", "turn", "role", "text", F.left("text", F.lit(64)).alias("head"), F.xxhash64("text").alias("hash"))
    keyed = keyed.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    end = F.right(F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE)), F.lit(1))
    turns = stored(
        keyed.select("conv_id", "turn", "role", "text", end.alias("end"), F.monotonically_increasing_id().alias("place")), "turns"
    )
    first = turns.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    first = first.select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("end") == "", "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("end").isin(*".!?"), "truncated")
    return turns.join(first, "place", "left").select("place", "conv_id", "turn", "role", "text", fault.alias("fault"))


def turn_code(role: Column, fault: Column) -> Column:
    initial = F.left(F.coalesce(role, F.lit("")), F.lit(1))
    kind = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fate = F.when(fault.isin("blank", "duplicate"), FAULTY).when(fault == "truncated", SHORT).otherwise(SOUND)
    return (kind * 3 + fate).cast("byte")


def stretch_tables(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One table of costs for each stretch, and how many neighbours in it break the order of roles."""
    for batch in batches:
        batch["costs"] = [np.array(joined([TABLES[c] for c in codes]), np.int64).ravel() for codes in batch["codes"]]
        batch["breaks"] = [breaks(np.asarray(codes)) for codes in batch["codes"]]
        batch["first"], batch["last"] = batch["codes"].str[0], batch["codes"].str[-1]
        yield batch.drop(columns="codes")


def breaks(codes: np.ndarray) -> int:
    """Neighbours other than system and user, user and assistant, assistant and user."""
    pairs = codes[:-1] // 3 * 4 + codes[1:] // 3
    return int(np.isin(pairs, [1, 6, 9], invert=True).sum())


def stretch_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For every stretch of a conversation the states around it, and what is added after the last."""
    for batch in batches:
        out = []
        for stretches in batch["stretches"]:
            steps = [tuple(tuple(map(tuple, row)) for row in np.reshape(s["costs"], (4, 4, 2)).tolist()) for s in stretches]
            after = crossings([*steps, END], START, ASSISTANT)[:-1].tolist()
            for i, (s, enter, leave) in enumerate(zip(stretches, [START, *after], after)):
                wrong = s["breaks"] + (breaks(np.array([stretches[i - 1]["last"], s["first"]])) if i else 0)
                added = ENDING[leave][2] if i == len(steps) - 1 else ""
                out.append((s["stretch"], stretches[0]["stretch"], wrong, enter, leave, added))
        yield pd.DataFrame(out, columns=["stretch", "conversation", "breaks", "enter", "leave", "added"])


def stretch_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The letters and new roles of every turn's edits."""
    for batch in batches:
        letters, roles = [], []
        for codes, enter, leave, added in zip(batch["codes"], batch["enter"], batch["leave"], batch["added"]):
            after = crossings([TABLES[c] for c in codes], enter, leave)
            found = [EDITS[c][before, now] for c, before, now in zip(codes, [enter, *after[:-1]], after)]
            letters.append([f[1] for f in found])
            roles.append([f[2] for f in found])
            letters[-1][-1] += "I" * len(added)
            roles[-1][-1] += added
        yield batch[["stretch", "conversation", "breaks"]].assign(letters=letters, roles=roles)


def repair(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of all conversations in ``rows`` (conv_id, turn, role, text).

    Costs: another role 1, deletion 2, insertion 5, a truncated turn that stays
    5.  Blank and duplicate turns must go.  Roles count by their first letter;
    a null role or text counts as an empty one, a null conv_id is a conversation
    of its own.  Further columns are ignored.  ``rows`` must give the same rows
    in the same order when read again, as stored tables do.

    Returns the edits in order (conversation, place, step, edit K, R, D or I,
    role, text; deleted turns keep theirs) and one row per conversation:
    conversation, conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit.
    """
    turns = stored(ordered_turns(rows), "turn-faults")
    stretch = F.shiftright("place", 33)
    inside = F.sort_array(F.collect_list(F.struct("place", turn_code(F.col("role"), F.col("fault")).alias("code"))))
    stretches = turns.groupBy("conv_id", stretch.alias("task")).agg(F.min("place").alias("stretch"), inside.alias("turns"))
    stretches = stored(stretches.select("conv_id", "stretch", F.col("turns.code").alias("codes")), "stretches")

    costs = stretches.select("stretch", "conv_id", "codes").mapInPandas(
        stretch_tables, f"stretch long, conv_id {dict(rows.dtypes)['conv_id']}, costs array<long>, breaks long, first byte, last byte"
    )
    together = F.sort_array(F.collect_list(F.struct("stretch", "costs", "breaks", "first", "last"))).alias("stretches")
    states = costs.groupBy("conv_id").agg(together).select("stretches").mapInPandas(
        stretch_states, "stretch long, conversation long, breaks long, enter int, leave int, added string"
    )
    plan = stretches.join(states, "stretch").select("stretch", "conversation", "breaks", "codes", "enter", "leave", "added").mapInPandas(
        stretch_edits, "stretch long, conversation long, breaks long, letters array<string>, roles array<string>"
    )
    plan = stored(plan, "turn-edits")

    each = plan.select("stretch", "conversation", F.posexplode(F.arrays_zip("letters", "roles")).alias("at", "e"))
    each = each.select((F.col("stretch") + F.col("at")).alias("place"), "conversation", "e.*")
    each = each.join(turns, "place").select("*", F.posexplode(F.split("letters", "")).alias("step", "edit")).where("edit != ''")
    new = F.substring("roles", F.col("step") + 1, F.lit(1))
    role = F.when(new == "u", "user").when(new == "a", "assistant").otherwise(F.col("role"))
    text = F.when(F.col("edit") != "I", F.col("text")).otherwise("")
    done = each.select("conversation", "place", "step", "edit", role.alias("role"), text.alias("text"))
    return done, summaries(turns, plan)


def summaries(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cost and letters of its repair."""
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    missing = F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")
    faults = turns.groupBy("conv_id").agg(
        F.min("place").alias("conversation"), F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"),
        count("blank"), count("duplicate"), count("truncated"),
    )
    audit = plan.groupBy("conversation").agg(
        F.sum("breaks").alias("illegal"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("stretch", F.array_join("letters", "").alias("a")))), lambda s: s["a"]), "").alias("audit"),
    )
    letters = plan.select(F.posexplode("letters").alias("at", "letters"), "stretch").where("letters != 'D'")
    stay = letters.where(F.col("letters").rlike("[KR]")).select((F.col("stretch") + F.col("at")).alias("place"))
    kept = turns.where("fault = 'truncated'").join(stay, "place", "left_semi").groupBy("conv_id").count()
    kept = kept.select(F.col("conv_id").alias("cut_id"), F.col("count").alias("cut"))
    times = lambda letter: F.length("audit") - F.length(F.replace("audit", F.lit(letter)))
    cost = times("R") * REROLE + times("D") * DELETE + times("I") * INSERT + F.coalesce("cut", F.lit(0)) * CUT
    joined = faults.join(audit, "conversation").join(kept, F.col("conv_id").eqNullSafe(F.col("cut_id")), "left")
    return joined.select("conversation", "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", cost.cast("long").alias("cost"), "audit")


def line_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each conversation's lines, joined by newlines; the lines come in order and are not kept."""
    now, digest = None, None
    for batch in batches:
        out = []
        for conversation, line in zip(batch["conversation"], batch["line"]):
            if conversation != now:
                if digest:
                    out.append((now, digest.hexdigest()))
                now, digest = conversation, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
        yield pd.DataFrame(out, columns=["conversation", "sha256"])
    if digest:
        yield pd.DataFrame([(now, digest.hexdigest())], columns=["conversation", "sha256"])


def digests(done: DataFrame) -> DataFrame:
    """conversation and the SHA-256 of its repaired turns as lines of ``role:text``; emptied ones have no row.

    A hash is made in order, so one task reads a whole conversation, row by row.
    """
    line = F.concat(F.coalesce("role", F.lit("")), F.lit(":"), F.coalesce("text", F.lit("")))
    lines = done.where("edit != 'D'").select("conversation", "place", "step", line.alias("line")).repartition("conversation")
    lines = lines.sortWithinPartitions("conversation", "place", "step").select("conversation", "line")
    return lines.mapInPandas(line_digests, "conversation long, sha256 string")
