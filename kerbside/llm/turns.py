"""Repair of damaged conversations by the cheapest edits, streamed in order of turns.

A conversation is sound when its roles read ``(system)? (user assistant)+``, or when it is empty.  Edits
are D (delete a row, 4), R (give it the role user or assistant, 3), K (keep it, 0) and I (insert an empty
user or assistant row, 3); a truncated row that stays costs 3 more.  Blank rows and repeats must go.
Among the cheapest edits, those whose letters come first in ASCII order win.

Rows are repartitioned by conversation and sorted by turn, so each task streams whole conversations.  For
every way the roles can stand (nothing yet, after system, user or assistant) it carries the cost of the
best edits so far, their rank in letter order and the running hash of the repaired text, across Arrow
batches.  What each row decided is two bytes; beyond ``SPILL`` rows these go to a temporary file.  So
memory doesn't grow with a conversation, except for its own letters in the result.

Which rows repeat an earlier one is found before, by grouping on a hash of role and text.

Null roles and texts count as one space.  Null turns come first; rows of equal turn are taken in order of
role and text.  Rows without a conversation id form one conversation.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import tempfile
from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.text import WHITE

INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
SPILL = 1 << 20
# From the best standing, 13 buys whatever another one could still reach; those dearer than that are dropped.
HOPELESS = 16

START, SYSTEM, USER, ASSISTANT = range(4)
# The role that follows when a user or assistant row is wanted, for each way the roles can stand.
FOLLOWING = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
PREFIX = {USER: b"user:", ASSISTANT: b"assistant:"}
# What can happen at a row, in letter order.  None of them begins another, so the first difference decides.
MOVES = ("D", "IK", "IR", "K", "R")

OUTPUT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def _last_mark(text: Column) -> Column:
    return F.substring(F.rtrim(text, F.lit(WHITE)), -1, 1)


def marked_turns(rows: DataFrame) -> DataFrame:
    """Rows with nulls replaced, their role's initial, and whether they are blank, truncated or repeats."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    rows = rows.select("conv_id", "turn", role.alias("role"), text.alias("text"),
                       F.sha1(F.concat(F.sha1(role), text)).alias("digest"))
    # The first place of every row that occurs more than once; null turns come first, as -infinity would.
    place = F.struct(F.col("turn").isNotNull().alias("dated"), F.coalesce("turn", F.lit(0)).alias("turn"))
    firsts = rows.groupBy(F.col("conv_id").alias("f_conv"), F.col("digest").alias("f_digest")).agg(
        F.min(place).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    found = rows.join(firsts, F.col("conv_id").eqNullSafe(F.col("f_conv")) & (F.col("digest") == F.col("f_digest")), "left")
    mark = _last_mark(F.col("text"))
    return found.select(
        "conv_id", "turn", F.col("role").cast("binary").alias("role"), F.col("text").cast("binary").alias("text"),
        F.substring("role", 1, 1).alias("initial"), (mark == "").alias("blank"),
        (~mark.isin(".", "!", "?")).alias("truncated"),
        F.coalesce(place > F.col("first"), F.lit(False)).alias("later"), F.col("first").isNotNull().alias("copied"))


class Steps:
    """The repair's decisions, remembered: few different ones occur, so each row costs one lookup."""

    def __init__(self) -> None:
        self.known: dict[tuple, int] = {}
        self.steps: list[tuple] = []

    def take(self, standing: tuple, initial: str, must_go: bool, truncated: bool) -> int:
        """Number of the step that a row of this kind takes from ``standing``.

        ``standing`` holds (state, cost above the least, rank in letter order).
        """
        key = standing, initial if initial in ("s", "u", "a") else "", must_go, truncated
        if key not in self.known:
            self.known[key] = len(self.steps)
            self.steps.append(self._step(*key))
        return self.known[key]

    @staticmethod
    def _options(state: int, initial: str, must_go: bool, extra: int) -> Iterator[tuple[int, int, int]]:
        """(move, cost, next state) of everything that can happen to a row."""
        yield 0, DELETE, state
        if must_go:
            return
        if initial == "s" and state == START:
            yield 3, extra, SYSTEM
        for move, cost, before in ((3, 0, state), (1, INSERT, FOLLOWING[state])):
            after = FOLLOWING[before]
            if initial == {USER: "u", ASSISTANT: "a"}[after]:
                yield move, cost + extra, after
            yield move + 1, cost + REROLE + extra, after

    def _step(self, standing: tuple, initial: str, must_go: bool, truncated: bool) -> tuple:
        """(standing after, least cost added, moves), moves being (state, state before, move)."""
        best: dict[int, tuple] = {}
        for state, cost, rank in standing:
            for move, price, after in self._options(state, initial, must_go, TRUNCATED if truncated else 0):
                option = cost + price, rank, move, state
                if after not in best or option < best[after]:
                    best[after] = option
        least = min(option[0] for option in best.values())
        best = {state: option for state, option in best.items() if option[0] <= least + HOPELESS}
        order = {option[1:3]: n for n, option in enumerate(sorted(best.values(), key=lambda o: o[1:3]))}
        after = tuple((state, o[0] - least, order[o[1:3]]) for state, o in sorted(best.items()))
        return after, least, tuple((state, o[3], o[2]) for state, o in sorted(best.items()))


class Trail:
    """The step number of every row, read backwards at the end; long trails lie in a temporary file."""

    def __init__(self) -> None:
        self.recent, self.file = array("H"), None

    def append(self, step: int) -> None:
        self.recent.append(step)
        if len(self.recent) == SPILL:
            self.file = self.file or tempfile.TemporaryFile()
            self.recent.tofile(self.file)
            self.recent = array("H")

    def backwards(self) -> Iterator[int]:
        yield from reversed(self.recent)
        if self.file:
            size = SPILL * self.recent.itemsize
            for start in range(self.file.tell() - size, -1, -size):
                self.file.seek(start)
                block = array("H")
                block.frombytes(self.file.read(size))
                yield from reversed(block)
            self.file.close()


class Conversation:
    """One conversation while its rows stream by."""

    def __init__(self, conv_id, steps: Steps):
        self.conv_id, self.steps, self.trail = conv_id, steps, Trail()
        self.standing, self.cost = ((START, 0, 0),), 0
        self.hashes = {START: hashlib.sha256()}
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first = self.last = self.before = self.initial = None

    def add(self, turn: int | None, role: bytes, text: bytes, initial: str, blank: bool, truncated: bool, later: bool,
            copied: bool) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1
        # Within a turn equal rows are neighbours.
        row = (turn, role, text) if copied else None
        repeat = not blank and (later or (copied and row == self.before))
        cut = truncated and not blank and not repeat
        self.before = row
        self.blank += blank
        self.duplicate += repeat
        self.truncated += cut
        if self.initial is not None:
            self.illegal += self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        step = self.steps.take(self.standing, initial, blank or repeat, cut)
        self.trail.append(step)
        self.standing, added, moves = self.steps.steps[step]
        self.cost += added
        hashes = {}
        for after, state, move in moves:
            known = self.hashes[state]
            if move:
                known = known.copy()
                for part in self._written(state, after, MOVES[move], role, text):
                    known.update(part)
            hashes[after] = known
        self.hashes = hashes

    @staticmethod
    def _written(state: int, after: int, move: str, role: bytes, text: bytes) -> Iterator[bytes]:
        """What a move adds to the repaired text; all rows but the first follow a line break."""
        if move[0] == "I":
            yield b"\n" if state != START else b""
            yield PREFIX[FOLLOWING[state]]
        yield b"\n" if state != START or move[0] == "I" else b""
        yield role + b":" if move[-1] == "K" else PREFIX[after]
        yield text

    def result(self) -> tuple:
        """The output row: close the conversation, then follow the cheapest edits back to its start."""
        ends = [(cost + (INSERT if state == USER else 0), rank, state)
                for state, cost, rank in self.standing if state != SYSTEM]
        extra, _, state = min(ends)
        digest, letters = self.hashes[state], []
        if state == USER:
            digest = digest.copy()
            digest.update(b"\n" + PREFIX[ASSISTANT])
            letters.append("I")
        for step in self.trail.backwards():
            _, state, move = next(m for m in self.steps.steps[step][2] if m[0] == state)
            letters.append(MOVES[move][::-1])
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.cost + extra,
                "".join(letters)[::-1], digest.hexdigest())


def repair(rows: DataFrame) -> DataFrame:
    """One row per conversation of (conv_id, turn, role, text): its faults, the edits and the repaired hash.

    ``gaps`` counts turns missing between the first and the last; ``blank``, ``duplicate`` and ``truncated``
    count each row by its first fault; ``illegal`` counts neighbouring roles that shouldn't follow each other;
    ``repaired_sha256`` is the hash of the repaired ``role:text`` rows, one a line.
    """
    kind = rows.schema["conv_id"].dataType.simpleString()
    names = ["conv_id"] + [part.split()[0] for part in OUTPUT.split(", ")]

    def repaired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps, current = Steps(), None
        for batch in batches:
            done = []
            for conv_id, known, turn, *rest in zip(*(batch[c].tolist() for c in batch.columns)):
                if current is None or conv_id != current.conv_id:
                    if current is not None:
                        done.append(current.result())
                    current = Conversation(conv_id, steps)
                current.add(turn if known else None, *rest)
            if done:
                yield frame(done)
        if current is not None:
            yield frame([current.result()])

    def frame(done: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(done, columns=names)
        return out.assign(conv_id=out["conv_id"].astype(object))

    ordered = marked_turns(rows).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    # Ids travel as text and turns with a flag: pandas would turn whole numbers with nulls into floats.
    plain = ordered.select(F.col("conv_id").cast("string"), F.col("turn").isNotNull().alias("dated"),
                           F.coalesce("turn", F.lit(0)).alias("turn"), "role", "text", "initial", "blank",
                           "truncated", "later", "copied")
    return plain.mapInPandas(repaired, "conv_id string, " + OUTPUT).withColumn("conv_id", F.col("conv_id").cast(kind))
