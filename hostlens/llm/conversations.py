"""Find faults in the structure of conversations, and repair them at the least cost.

A repaired conversation is empty, or turns of user and assistant take
turns after at most one of the system. The cheapest edits come from a shortest
path over the turns. A path's weight is one integer: its high digits are the cost
and its low digits, padded with zeros at the end, spell the edits, so that
the plain minimum of two integers also settles ties.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
_WHITE = " \t\n\x0b\x0c\r"

# In letter order, from 1: zero ends the list of edits.
_DIGIT = {edit: n for n, edit in enumerate(sorted(COSTS), 1)}
_DIGIT_BITS = 3
# What may follow: at the start, after a system turn, after the user and after the assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_DUE = {_START: "user", _SYSTEM: "user", _USER: "assistant", _ASSISTANT: "user"}
_AFTER = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
_LEGAL = {"su", "ua", "au"}


@dataclass(frozen=True)
class Turn:
    """One turn and its first fault: `blank`, `duplicate`, `truncated` or none."""

    role: str
    text: str
    fault: str = ""


def find_faults(turns: Iterable[tuple[str, str]]) -> list[Turn]:
    """Mark turns without text, those that repeat an earlier one, and those that end without a full stop, `!` or `?`."""
    seen, out = set(), []
    for role, text in turns:
        said = text.rstrip(_WHITE)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else ""
        seen.add((role, text))
        out.append(Turn(role, text, fault))
    return out


def can_follow(state: int, role: str) -> bool:
    return role[:1] == _DUE[state][0] or (state == _START and role[:1] == "s")


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that repair the turns; of equally cheap ones, the first in letter order."""
    # Room for every path that can win: none costs more than to delete all turns and insert two.
    width = _DIGIT_BITS * (2 * len(turns) + 8)
    letters, none = (1 << width) - 1, None

    def led(edit: str, rest: int | None, more: int = 0) -> int | None:
        """The weight of a path that begins with this edit."""
        if rest is None:
            return None
        return (rest & ~letters) + ((COSTS[edit] + more) << width) | _DIGIT[edit] << width - _DIGIT_BITS | (rest & letters) >> _DIGIT_BITS

    def least(*weights: int | None) -> int | None:
        return min((w for w in weights if w is not None), default=None)

    def with_inserts(found: list[int | None]) -> list[int | None]:
        user, assistant = found[_USER], found[_ASSISTANT]
        user, assistant = least(user, led(INSERT, assistant)), least(assistant, led(INSERT, user))
        return [least(found[_START], led(INSERT, user)), least(found[_SYSTEM], led(INSERT, user)), user, assistant]

    rest = with_inserts([0, none, none, 0])
    for turn in reversed(turns):
        more = TRUNCATED_COST if turn.fault == "truncated" else 0
        found = []
        for state, due in _DUE.items():
            options = [led(DELETE, rest[state])]
            if turn.fault not in ("blank", "duplicate"):
                options.append(led(REROLE, rest[_AFTER[due[0]]], more))
                if can_follow(state, turn.role):
                    options.append(led(KEEP, rest[_AFTER[turn.role[0]]], more))
            found.append(least(*options))
        rest = with_inserts(found)
    edits, best = "", rest[_START]
    spelled = {digit: edit for edit, digit in _DIGIT.items()}
    for at in range(width - _DIGIT_BITS, -1, -_DIGIT_BITS):
        digit = best >> at & (1 << _DIGIT_BITS) - 1
        if not digit:
            break
        edits += spelled[digit]
    return best >> width, edits


def apply_edits(turns: list[Turn], edits: str) -> list[tuple[str, str]]:
    """The roles and texts that the edits leave."""
    out, state, left = [], _START, iter(turns)
    for edit in edits:
        turn = None if edit == INSERT else next(left)
        if edit != DELETE:
            role = turn.role if edit == KEEP else _DUE[state]
            out.append((role, turn.text if turn else ""))
            state = _AFTER[role[0]]
    return out


def missing_turns(numbers: list[int | None]) -> int:
    """How many numbers between the first and the last are not there."""
    known = {n for n in numbers if n is not None}
    return max(known) - min(known) + 1 - len(known) if known else 0


_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired array<struct<role:string,text:string>>"
_ARROW_REPAIRED = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Report the faults of each conversation and repair it.

    Turns are taken in order of `turn`, those without a number first; among
    equal numbers, role and text decide. Returns for each `conv_id`: `gaps` (missing
    turn numbers), how many turns are `blank`, `duplicate` or `truncated`, each
    by its first fault, `illegal` (neighbouring roles that may not follow each
    other), the `cost` of the repair, its edits as letters in `audit`, and the
    `repaired` turns.

    A null role or text counts as one space. Turns without a `conv_id` are
    one conversation. An empty table gives no rows. A conversation is held by
    one task at a time.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text")))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        id_type = first.schema.field("conv_id").type

        def report(found: list[tuple]) -> pa.RecordBatch:
            names = ["conv_id", *(field.split()[0] for field in _REPORT.split(", "))]
            kinds = [id_type, *[pa.int64()] * 6, pa.string(), _ARROW_REPAIRED]
            return pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*found), kinds)], names)

        found, held = [], 0
        for conv_id, group in groupby(rows(chain([first], batches)), key=lambda row: row[0]):
            _, numbers, roles, texts = zip(*group)
            marked = find_faults(zip(roles, texts))
            faults = [sum(t.fault == fault for t in marked) for fault in ("blank", "duplicate", "truncated")]
            illegal = sum(a[:1] + b[:1] not in _LEGAL for a, b in pairwise(roles))
            cost, edits = cheapest_edits(marked)
            left = [{"role": role, "text": text} for role, text in apply_edits(marked, edits)]
            found.append((conv_id, missing_turns(numbers), *faults, illegal, cost, edits, left))
            held += len(numbers)
            if held >= 10_000:
                yield report(found)
                found, held = [], 0
        if found:
            yield report(found)

    filled = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    ordered = filled.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(repaired, f"conv_id {kind}, {_REPORT}")
