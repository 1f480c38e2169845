"""Repair of conversations whose turns do not alternate.

A whole conversation is an optional system turn and then pairs of a user and an
assistant turn, or nothing.  Each turn can be kept (K), given the role that its
place needs (R) or deleted (D), and empty turns can be inserted (I).  Blank turns
and repeats of an earlier turn are always deleted; a turn cut short costs more
unless it goes.  The cheapest edits are found, and among equally cheap ones those
whose letters come first in ASCII.

Rows are dealt by conversation and sorted by turn, and one pass reads them as a
stream.  Between two rows it keeps at most four states (nothing yet, after the
system, a user or an assistant turn), each with the cheapest way to it and the
hash of the repaired text so far.  How each state was reached takes four bytes a
row.  Those of long conversations go to the session's shared folder in parts and
are read back from the last to the first, so memory does not grow with a
conversation.

Null roles and texts count as one space.  Turns without a number come first; rows
of equal number are ordered by role and text.  A null conversation id is one
conversation.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.session import fresh_folder

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
CUT_SHORT = 3
HELD_ROWS = 1 << 20

WHITE_SPACE = "\t\n\v\f\r "
FAULTS = ("blank", "duplicate", "truncated")

# States between turns, by the last one's role; what must follow, and the state after it.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEEDS = {_EMPTY: "user", _SYSTEM: "user", _USER: "assistant", _ASSISTANT: "user"}
_AFTER = {"user": _USER, "assistant": _ASSISTANT}
_LETTERS = (DELETE, KEEP, REROLE)

RESULT = ("conv string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


@cache
def _moves(initial: str, goes: bool) -> list[tuple[int, int, str, int, tuple[str, ...], str | None]]:
    """What can be done about a row whose role starts with ``initial``; only deleting it if it ``goes``.

    Each entry has the states before and after, the letters, their cost, the
    roles of inserted turns and the row's new role (empty: its own; None: deleted).
    """
    found = [(state, state, DELETE, COSTS[DELETE], (), None) for state in _NEEDS]
    for start in () if goes else _NEEDS:
        state, roles = start, ()
        if start == _EMPTY and initial == "s":
            found.append((start, _SYSTEM, KEEP, COSTS[KEEP], roles, ""))
        for _ in range(3):
            need = _NEEDS[state]
            letter, role = (KEEP, "") if need.startswith(initial or " ") else (REROLE, need)
            found.append((start, _AFTER[need], INSERT * len(roles) + letter,
                          COSTS[INSERT] * len(roles) + COSTS[letter], roles, role))
            state, roles = _AFTER[need], (*roles, need)
    return found


@dataclass
class _Way:
    """The cheapest way to a state: its cost, its letters' rank among the states' and the text's hash."""

    cost: int
    rank: int
    text: hashlib._Hash
    empty: bool

    def extended(self, cost: int, rank: int, turns: list[bytes]) -> _Way:
        text = self.text.copy()
        if turns:
            text.update((b"" if self.empty else b"\n") + b"\n".join(turns))
        return _Way(cost, rank, text, self.empty and not turns)


class Repair:
    """The state of one conversation between two of its rows."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self.ways = {_EMPTY: _Way(0, 0, hashlib.sha256(), True)}
        self.steps, self.parts = bytearray(), []
        self.counts = dict.fromkeys((*FAULTS, "illegal"), 0)
        self.first = self.last = self.initial = None
        self.turns = 0

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        """Take the next row in."""
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.turns += turn != self.last
            self.last = turn
        if fault:
            self.counts[fault] += 1
        if self.initial is not None:
            self.counts["illegal"] += self.initial + role[:1] not in ("su", "ua", "au")
        self.initial = role[:1]

        found: dict[int, tuple] = {}
        for start, to, letters, cost, roles, name in _moves(role[:1], fault in ("blank", "duplicate")):
            way = self.ways.get(start)
            if way is None:
                continue
            if name is not None and fault:
                cost += CUT_SHORT
            # No state's letters begin with those of another, so ranks decide before the new letters.
            key = way.cost + cost, way.rank, letters
            if to not in found or key < found[to][0]:
                found[to] = key, start, roles, name
        # A deletion and an insertion make up for any other state, so dearer ones are out.
        most = min(x[0][0] for x in found.values()) + COSTS[DELETE] + COSTS[INSERT]
        states = sorted((x for x in found if found[x][0][0] <= most), key=lambda x: found[x][0][1:])
        row, ways, body = bytearray(4), {}, text.encode()
        for rank, to in enumerate(states):
            (cost, _, letters), start, roles, name = found[to]
            row[to] = start | len(roles) << 2 | _LETTERS.index(letters[-1]) << 4
            turns = [f"{x}:".encode() for x in roles]
            if name is not None:
                turns.append(f"{name or role}:".encode() + body)
            ways[to] = self.ways[start].extended(cost, rank, turns)
        self.ways = ways
        self.steps += row
        if len(self.steps) >= 4 * HELD_ROWS:
            self._spill()

    def _spill(self) -> None:
        path = f"{self.folder}/steps-{uuid.uuid4().hex}"
        system, place = fs.FileSystem.from_uri(path)
        system.create_dir(place.rsplit("/", 1)[0], recursive=True)
        with system.open_output_stream(place) as out:
            out.write(bytes(self.steps))
        self.parts.append(path)
        self.steps = bytearray()

    def _steps_back(self) -> Iterator[bytes]:
        """The remembered steps in parts, the last one first."""
        yield bytes(self.steps)
        for path in reversed(self.parts):
            system, place = fs.FileSystem.from_uri(path)
            with system.open_input_stream(place) as file:
                yield file.read()

    def result(self) -> tuple:
        """Gaps, counts, cost, the letters of all edits in order and the hash of the repaired text."""
        endings = []
        for state, way in self.ways.items():
            roles = {_EMPTY: (), _SYSTEM: ("user", "assistant"), _USER: ("assistant",), _ASSISTANT: ()}[state]
            endings.append((way.cost + COSTS[INSERT] * len(roles), way.rank, state, roles))
        cost, _, state, roles = min(endings)
        text = self.ways[state].extended(cost, 0, [f"{x}:".encode() for x in roles]).text.hexdigest()
        letters = [INSERT * len(roles)]
        for part in self._steps_back():
            for at in range(len(part) - 4, -1, -4):
                step = part[at + state]
                letters.append(INSERT * (step >> 2 & 3) + _LETTERS[step >> 4])
                state = step & 3
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return (gaps, *self.counts.values(), cost, "".join(reversed(letters)), text)


def turn_fault(text: Column, repeated: Column) -> Column:
    """The first fault of a turn: ``blank``, ``duplicate``, ``truncated`` or an empty text."""
    body = F.rtrim(text, F.lit(WHITE_SPACE))
    return (F.when(body == "", "blank").when(repeated, "duplicate")
            .when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise(""))


def repair_conversations(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", present: Column | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and their cost.

    Returns the id, ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and
    ``truncated`` (turns by first fault), ``illegal`` (neighbours that may not follow
    each other), ``cost``, ``audit`` (the edits' letters in order) and
    ``repaired_sha256`` (of the repaired turns as ``role:text`` lines).  Rows where
    ``present`` is false do not count, but their conversations are returned.
    """
    space, there = F.lit(" "), F.lit(True) if present is None else present
    turns = rows.select(F.col(conv_col).cast("string").alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(role_col, space).alias("role"), F.coalesce(text_col, space).alias("text"),
                        there.alias("present"))
    # The rows move once: both orders, by content for repeats and then by turn, are sorts within a partition.
    alike = Window.partitionBy("conv", "present", "role", F.md5("text")).orderBy("turn")
    ordered = (turns.repartition("conv").withColumn("repeated", F.row_number().over(alike) > 1)
               .sortWithinPartitions("conv", "turn", "role", "text", "repeated")
               .select("conv", F.col("turn").cast("string").alias("turn"), "role", "text", "present",
                       turn_fault(F.col("text"), F.col("repeated")).alias("fault")))
    folder = fresh_folder(rows.sparkSession, "repairs")

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [x.split(" ")[0] for x in RESULT.split(", ")]
        name, state = None, None
        for batch in batches:
            done = []
            for conv, turn, role, text, counts, fault in batch.itertuples(index=False, name=None):
                if state is None or conv != name:
                    if state is not None:
                        done.append((name, *state.result()))
                    name, state = conv, Repair(folder)
                if counts:
                    state.add(None if turn is None else int(turn), role, text, fault)
            yield pd.DataFrame(done, columns=names)
        if state is not None:
            yield pd.DataFrame([(name, *state.result())], columns=names)

    kind = rows.schema[conv_col].dataType
    return ordered.mapInPandas(repair, RESULT).withColumn("conv", F.col("conv").cast(kind)) \
        .withColumnRenamed("conv", conv_col)
