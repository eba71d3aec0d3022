"""Conversation repair against an exhaustive search over all edits, on made-up chat turns."""

from __future__ import annotations

import hashlib
import heapq
import re
from collections import defaultdict

import numpy as np

from kerbside.llm import turns

SCHEMA = "conv_id long, turn long, role string, text string, first string, initial string"
WHITE = " \t\n\x0b\x0c\r"


def cheapest(rows):
    """(cost, edits, repaired rows): try all edits, cheapest and then smallest letters first."""
    wanted = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    names = {"u": "user", "a": "assistant"}
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, letters, at, last, out = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            return cost, letters, out
        if (at, last) in seen:
            continue
        seen.add((at, last))
        for letter in wanted[last]:
            if letter in names:
                heapq.heappush(queue, (cost + 3, letters + "I", at, letter, (*out, (names[letter], ""))))
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(queue, (cost + 4, letters + "D", at + 1, last, out))
            if fault in ("blank", "duplicate"):
                continue
            extra = 3 * (fault == "truncated")
            if role[:1] in wanted[last]:
                heapq.heappush(queue, (cost + extra, letters + "K", at + 1, role[:1], (*out, (role, text))))
            for letter in wanted[last]:
                if letter in names:
                    heapq.heappush(queue, (cost + 3 + extra, letters + "R", at + 1, letter, (*out, (names[letter], text))))
    raise AssertionError("no edits lead to a sound conversation")


def plain_repair(rows):
    by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        by_id[conv_id].append((turn, " " if role is None else role, " " if text is None else text))
    out = {}
    for conv_id, own in by_id.items():
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
        seen, marked = set(), []
        for _, role, text in own:
            core = text.rstrip(WHITE)
            fault = ("blank" if not core else "duplicate" if (role, text) in seen
                     else "truncated" if core[-1] not in ".!?" else "")
            seen.add((role, text))
            marked.append((role, text, fault))
        cost, letters, repaired = cheapest(marked)
        dated = {t for t, _, _ in own if t is not None}
        faults = [f for _, _, f in marked]
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
        text = "\n".join(f"{r}:{t}" for r, t in repaired)
        out[conv_id] = (max(dated) - min(dated) + 1 - len(dated) if dated else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
                        illegal, cost, letters, hashlib.sha256(text.encode()).hexdigest())
    return out


def made_up(seed: int, conversations: int):
    """Short chats with missing, repeated, blank, cut and misattributed turns, all invented."""
    rng = np.random.default_rng(seed)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "Well", "\t ", "", None, "Ünd?\n", "é"]
    rows = []
    for conv_id in range(conversations):
        for turn in range(rng.integers(1, 9)):
            role = rng.choice(len(roles), p=[.35, .35, .12, .08, .05, .05])
            row = (conv_id, None if rng.random() < .05 else int(turn + rng.integers(0, 2)), roles[role],
                   texts[rng.integers(len(texts))] if rng.random() < .5 else f"Turn {rng.integers(1000)}.")
            rows += [row] * (2 if rng.random() < .1 else 1)
    return rows


def repaired(spark, rows):
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    return {r.conv_id: tuple(r)[1:] for r in turns.repair(table).collect()}


def test_repair_is_the_cheapest(spark):
    rows = made_up(1, 1500) + [(None, 3, "user", "Who?"), (None, 1, "assistant", "Me.")]
    assert repaired(spark, rows) == plain_repair(rows)


def test_state_crosses_batches_and_spills(spark, monkeypatch):
    rows = [(1, t, ("user", "assistant", "user", "system")[t * t % 7 % 4], f"Line {t % 400}" + "." * (t % 3)) for t in range(3000)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    try:
        assert repaired(spark, rows) == plain_repair(rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    monkeypatch.setattr(turns, "SPILL", 16)
    steps, trail = list(range(100)), turns.Trail()
    for step in steps:
        trail.append(step)
    assert list(trail.backwards()) == steps[::-1]


def test_sound_and_empty_tables(spark):
    sound = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello!")]
    assert repaired(spark, sound)[1][:-1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert repaired(spark, [(1, 0, "system", "Be kind.")])[1][5:7] == (4, "D")
    assert turns.repair(spark.createDataFrame([], SCHEMA)).count() == 0
    assert all(not re.search("[^DIKR]", r[6]) for r in repaired(spark, made_up(2, 20)).values())
