"""Repair chat transcripts whose turns are empty, repeated, cut off or out of order, at the least cost.

A transcript is sound if its roles are an optional system message and then user and
assistant in turn, and if no message is blank or repeats an earlier one. Each message
is kept, given another role or deleted, and missing ones are inserted empty; dynamic
programming finds the cheapest such edits.

Spark brings the rows of a conversation together and sorts them. A task then reads
them as a stream: what the search knows of the rows so far is four costs and their
order, whatever the length, and is carried from one Arrow batch to the next. Rows and
the search's way back (four bytes a row) wait until their conversation ends, those of
a giant conversation in temporary files of the task.
"""

from __future__ import annotations

import functools
import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What an edit costs. A message that is cut off costs more unless it is deleted.
RENAMED, DELETED, INSERTED, CUT_OFF = 3, 4, 3, 3

#: Where a sound transcript may stand: before its first message, or after one of these roles.
BEGIN, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {BEGIN: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
_ROLE = {USER: "user", ASSISTANT: "assistant"}

#: Messages still to insert at the end; never more than two pay off between others either.
_MISSING = {BEGIN: 0, ASSISTANT: 0, USER: 1, SYSTEM: 2}

#: Characters of a conversation's rows that a task holds before it writes them to a temporary file.
IN_MEMORY = 16_000_000

#: Rows whose way back is read at once.
_STRETCH = 1 << 16

EDITS = "conv_id string, place long, turn string, was string, role string, text string, edit string, fault string, cost int"

#: Per place that can be reached: its cost above the least one, and its rank among all by the edits' letters.
Costs = tuple[tuple[int, int] | None, ...]
_FIRST: Costs = ((0, 0), None, None, None)


def _insert(place: int) -> int:
    """The place after the only message that may be inserted here."""
    return _NEXT[place].get("u", ASSISTANT)


@functools.lru_cache(maxsize=100_000)
def _step(costs: Costs, initial: str, fault: str) -> tuple[Costs, int, bytes]:
    """Take in one message: the costs after it, how much the least one rose, and the way back.

    The way back has one byte per place: the place before (2 bits), the messages
    inserted first (2 bits) and the edit (2 bits, as an index of "DKR").
    """
    found: dict[int, tuple[int, tuple[int, str], int]] = {}
    for before, known in enumerate(costs):
        if known is None:
            continue
        place = before
        for inserted in range(3):
            ways = [("D", place, DELETED)]
            if fault in ("", "truncated"):
                more = CUT_OFF if fault else 0
                ways += [("K", _NEXT[place][initial], more)] if initial in _NEXT[place] else []
                ways += [("R", _NEXT[place][r], RENAMED + more) for r in "ua" if r in _NEXT[place]]
            for edit, after, cost in ways:
                # Of equal costs, the edits whose letters come first; different ways there never are each other's beginning.
                way = (known[0] + inserted * INSERTED + cost, (known[1], "I" * inserted + edit), before | inserted << 2 | "DKR".index(edit) << 4)
                found[after] = min(way, found.get(after, way))
            place = _insert(place)
    least = min(way[0] for way in found.values())
    order = sorted(way[1] for way in found.values())
    new = tuple((found[p][0] - least, order.index(found[p][1])) if p in found else None for p in range(4))
    return new, least, bytes(found[p][2] if p in found else 0 for p in range(4))


class _Conversation:
    """The rows of one conversation, which are held until all are there."""

    def __init__(self, conv_id: str | None):
        self.conv_id, self.costs, self.count, self.held, self.size = conv_id, _FIRST, 0, [], 0
        self.rows = tempfile.SpooledTemporaryFile(max_size=1)
        self.back = tempfile.SpooledTemporaryFile(max_size=4 << 20)

    def add(self, rows: list[tuple]) -> None:
        """Take in (turn, role, text, fault) rows."""
        ways = []
        for _, role, _, fault in rows:
            self.costs, _, way = _step(self.costs, role[:1], fault)
            ways.append(way)
        self.back.write(b"".join(ways))
        self.count += len(rows)
        self.held += rows
        self.size += sum(len(row[2]) for row in rows)
        if self.size > IN_MEMORY:
            pickle.dump(self.held, self.rows)
            self.held, self.size = [], 0

    def _stretches(self) -> Iterator[list[tuple]]:
        end = self.rows.tell()
        self.rows.seek(0)
        while self.rows.tell() < end:
            yield pickle.load(self.rows)
        yield self.held

    def _trace(self) -> int:
        """Go back from the cheapest end and write, over each row's way back, its edit, inserts and place; returns the last place."""
        ends = [(known[0] + INSERTED * _MISSING[p], (known[1], "I" * _MISSING[p]), p) for p, known in enumerate(self.costs) if known]
        last = place = min(ends)[2]
        for start in reversed(range(0, self.count, _STRETCH)):
            self.back.seek(4 * start)
            ways = bytearray(self.back.read(4 * min(_STRETCH, self.count - start)))
            for k in reversed(range(0, len(ways), 4)):
                way = ways[k + place]
                ways[k], ways[k + 1] = way, place
                place = way & 3
            self.back.seek(4 * start)
            self.back.write(ways)
        return last

    def edits(self) -> Iterator[list[tuple]]:
        """The cheapest edits in order, as rows of ``EDITS``."""
        last = self._trace()
        self.back.seek(0)
        number = 0
        for rows in self._stretches():
            out = []
            ways = self.back.read(4 * len(rows))
            for k, (turn, role, text, fault) in enumerate(rows):
                way, place = ways[4 * k], ways[4 * k + 1]
                at, edit = way & 3, "DKR"[way >> 4]
                for _ in range(way >> 2 & 3):
                    at = _insert(at)
                    out.append((self.conv_id, number, None, None, _ROLE[at], "", "I", "", INSERTED))
                    number += 1
                cost = DELETED if edit == "D" else (CUT_OFF if fault else 0) + (RENAMED if edit == "R" else 0)
                now = {"D": None, "K": role}.get(edit, _ROLE.get(place))
                out.append((self.conv_id, number, turn, role, now, text, edit, fault, cost))
                number += 1
            yield out
        out, at = [], last
        for _ in range(_MISSING[last]):
            at = _insert(at)
            out.append((self.conv_id, number, None, None, _ROLE[at], "", "I", "", INSERTED))
            number += 1
        yield out


def _runs(ids: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where each run of equal ids begins and ends; None equals None."""
    cuts = [0, *(np.flatnonzero(ids[1:] != ids[:-1]) + 1).tolist(), len(ids)]
    return zip(cuts, cuts[1:])


def _edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in EDITS.split(", ")]
    current, ready = None, []

    def out() -> pd.DataFrame:
        frame = pd.DataFrame(ready, columns=names)
        ready.clear()
        return frame

    for batch in batches:
        ids = batch["conv_id"].to_numpy(object)
        rows = list(zip(*(batch[c].to_numpy(object) for c in ("turn", "role", "text", "fault"))))
        for start, end in _runs(ids):
            if current is None or current.conv_id != ids[start]:
                for some in current.edits() if current else ():
                    ready += some
                    if len(ready) >= 10_000:
                        yield out()
                current = _Conversation(ids[start])
            current.add(rows[start:end])
    for some in current.edits() if current else ():
        ready += some
        yield out()


def edit_script(messages: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound, one row each, in order within a conversation.

    ``messages`` has conv_id, turn, role and text; other columns are left out.
    Messages are taken by turn, null turns first, and equal turns by role and
    text. Null roles and texts count as one space, and rows without a conv_id as
    one conversation. A message's first fault counts: ``blank``, ``duplicate`` (role
    and text were there before) or ``truncated`` (no ``.``, ``!`` or ``?`` at its end);
    the first two must be deleted. Of equally cheap edits, those whose letters come
    first in the alphabet are chosen.

    Returns conv_id, place (from 0), turn, was (the old role), role (null if
    deleted), text, edit (D deleted, I inserted, K kept, R role changed), fault
    (empty if none) and cost. The rows of a conversation stay together and in
    order, so that ``summarize`` can read them as they come.
    """
    kinds = {name: messages.schema[name].dataType for name in ("conv_id", "turn")}
    filled = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = messages.select("conv_id", "turn", *filled).repartition("conv_id")
    # The rows are where this window wants them, so it sorts but does not shuffle.
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(again, "duplicate")
    fault = fault.when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise("")
    ordered = rows.withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text")
    # As text, large ids and null turns pass through pandas unchanged.
    plain = ordered.select(*(F.col(c).cast("string").alias(c) for c in kinds), "role", "text", "fault")
    return plain.mapInPandas(_edit, EDITS).withColumns({name: F.col(name).cast(kind) for name, kind in kinds.items()})


def repaired(messages: DataFrame) -> DataFrame:
    """The sound conversations: conv_id, turn (numbered anew from 0), role and text. Those with nothing to keep are gone."""
    kept = edit_script(messages).where("edit != 'D'")
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("place")) - 1
    return kept.select("conv_id", number.cast("long").alias("turn"), "role", "text")


class _Summary:
    """Counts and digests of one conversation's edits, read in order."""

    def __init__(self, conv_id: str | None):
        self.conv_id, self.turns, self.last, self.low, self.high = conv_id, 0, None, 0, 0
        self.faults, self.illegal, self.before, self.cost = dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, None, 0
        self.audit, self.digest, self.first = [], hashlib.sha256(), True

    def add(self, turn: str | None, was: str | None, role: str | None, text: str, edit: str, fault: str, cost: int) -> None:
        self.audit.append(edit)
        self.cost += cost
        if edit != "I":
            if turn is not None and turn != self.last:
                self.low, self.high = (int(turn) if self.last is None else self.low), int(turn)
                self.turns, self.last = self.turns + 1, turn
            if fault:
                self.faults[fault] += 1
            self.illegal += self.before is not None and self.before + was[:1] not in ("su", "ua", "au")
            self.before = was[:1]
        if edit != "D":
            self.digest.update(f"{'' if self.first else chr(10)}{role}:{text}".encode())
            self.first = False

    def row(self) -> tuple:
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def summarize(edits: DataFrame) -> DataFrame:
    """One row per conversation of an ``edit_script``, whose rows must come as it returns them.

    gaps counts missing turn numbers; blank, duplicate and truncated the faults;
    illegal the neighbours that may not follow each other by their old roles; cost
    all edits. audit has the edits' letters, and repaired_sha256 is the digest of
    the sound conversation's ``role:text`` lines.
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    kind = edits.schema["conv_id"].dataType
    wanted = ["turn", "was", "role", "text", "edit", "fault", "cost"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for batch in batches:
            done, ids = [], batch["conv_id"].to_numpy(object)
            rows = list(zip(*(batch[c].to_numpy(object) for c in wanted)))
            for start, end in _runs(ids):
                if current is None or current.conv_id != ids[start]:
                    done += [current.row()] if current else []
                    current = _Summary(ids[start])
                for row in rows[start:end]:
                    current.add(*row)
            yield pd.DataFrame(done, columns=names)
        if current:
            yield pd.DataFrame([current.row()], columns=names)

    plain = edits.select(*(F.col(c).cast("string").alias(c) for c in ("conv_id", "turn")), *wanted[1:])
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    found = plain.mapInPandas(run, f"conv_id string, {counts}, audit string, repaired_sha256 string")
    return found.withColumn("conv_id", F.col("conv_id").cast(kind))
