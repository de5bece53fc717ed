"""Repair of conversations whose turns were lost, doubled, emptied, cut off or given to the wrong role.

A sound conversation is an optional system turn and then pairs of a user's and an assistant's
turn, or nothing at all.  The cheapest edits that lead there are found by iterative-deepening A*:
a depth-first search tries edits in the order of their initials under a bound on the total cost,
remembers the states that failed, and starts again with the next possible bound.  The first
path that ends well is therefore the cheapest and, among equally cheap ones, the first in order.

Conversations are streamed turn by turn.  The search runs over ``BLOCK`` turns at a time, once
for each role that the last turn before and after them may have; edits on which all ways to go
on agree are given out at once.  So the length of a conversation bounds neither time nor memory.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
# From any role, so much at most leads to where the conversation can go on like from any other.
DETOUR = 3 * INSERT_COST + DELETE_COST
BLOCK = 16
WHITE = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}  # the role after each; "" stands for the start
SOUND_ENDS = ("", "a")

EDITS_DDL = "conv_id long, edit string, cost long, turn long, old_role string, fault string, role string, text string"
REPORT_DDL = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
              "audit string, repaired_sha256 string")


class Turn(NamedTuple):
    number: int | None
    role: str
    text: str
    fault: str | None


def least_cost(initial: str, fault: str | None) -> int:
    """What a turn costs at least, whatever is around it."""
    return DELETE_COST if fault else 0 if initial in ("s", "u", "a") else min(REROLE_COST, DELETE_COST)


def steps(turns: tuple, at: int, last: str) -> Iterator[tuple[str, int, int, str]]:
    """The edits possible at turn ``at`` after role ``last``: initial, cost, next turn, next role."""
    due = FOLLOWS[last]
    if at < len(turns):
        yield DELETE, DELETE_COST, at + 1, last
    yield INSERT, INSERT_COST, at, due
    if at < len(turns):
        initial, fault = turns[at]
        if fault in (None, "truncated"):
            cut = TRUNCATED_COST if fault else 0
            if initial == due or (initial == "s" and last == ""):
                yield KEEP, cut, at + 1, initial
            yield REROLE, cut + REROLE_COST, at + 1, due


@lru_cache(maxsize=200_000)
def cheapest(turns: tuple, start: str, ends: tuple) -> tuple[int, str] | None:
    """Cost and initials of the edits of ``turns`` that lead from role ``start`` to one of ``ends``.

    ``turns`` holds the initial of each turn's role and its fault.  None if no edits lead there.
    """
    rest = [0] * (len(turns) + 1)
    for i in range(len(turns) - 1, -1, -1):
        rest[i] = rest[i + 1] + least_cost(*turns[i])
    edits, bound = [], rest[0]
    # Deleting every turn and inserting two reaches each role that can be reached at all.
    while bound <= DELETE_COST * len(turns) + 2 * INSERT_COST:
        failed, beyond = {}, [INSERT_COST]

        def search(at: int, last: str, left: int) -> bool:
            if left < rest[at]:
                beyond.append(rest[at] - left)
                return False
            if at == len(turns) and last in ends:
                return True
            if failed.get((at, last), -1) >= left:
                return False
            for edit, cost, then, role in steps(turns, at, last):
                edits.append(edit)
                if search(then, role, left - cost):
                    return True
                edits.pop()
            failed[at, last] = left
            return False

        if search(0, start, bound):
            return bound, "".join(edits)
        bound += min(beyond)
    return None


def extended(ways: dict[str, tuple[int, str]], turns: tuple, ends: tuple) -> tuple[int, str] | None:
    """The cheapest of ``ways`` (cost and edits by last role) to go on over ``turns`` to one of ``ends``."""
    found = [(cost + more[0], edits + more[1]) for last, (cost, edits) in ways.items() if (more := cheapest(turns, last, ends))]
    return min(found, default=None)


def repaired(turns: Iterator[Turn]) -> Iterator[tuple]:
    """The edits of one conversation in order: initial, cost, turn, old role, fault, new role and text."""
    ways, waiting, block, last = {"": (0, "")}, deque(), [], ""

    def given_out(edits: str) -> Iterator[tuple]:
        nonlocal last
        for edit in edits:
            if edit == INSERT:
                last = FOLLOWS[last]
                yield edit, INSERT_COST, None, None, None, ROLES[last], ""
                continue
            turn = waiting.popleft()
            cut = TRUNCATED_COST if turn.fault == "truncated" else 0
            if edit == DELETE:
                yield edit, DELETE_COST, turn.number, turn.role, turn.fault, None, None
            elif edit == KEEP:
                last = turn.role[:1]
                yield edit, cut, turn.number, turn.role, turn.fault, turn.role, turn.text
            else:
                last = FOLLOWS[last]
                yield edit, cut + REROLE_COST, turn.number, turn.role, turn.fault, ROLES[last], turn.text

    for turn in turns:
        if len(block) == BLOCK:
            ways = {end: way for end in FOLLOWS if (way := extended(ways, tuple(block), (end,)))}
            least = min(cost for cost, _ in ways.values())
            ways = {end: way for end, way in ways.items() if way[0] <= least + DETOUR}
            agreed = commonprefix([edits for _, edits in ways.values()])
            yield from given_out(agreed)
            ways, block = {end: (cost, edits[len(agreed):]) for end, (cost, edits) in ways.items()}, []
        block.append((turn.role[:1], turn.fault))
        waiting.append(turn)
    yield from given_out(extended(ways, tuple(block), SOUND_ENDS)[1])


def judged(rows: Iterator[tuple]) -> Iterator[Turn]:
    """The turns of one conversation with the first fault of each: blank, duplicate or truncated."""
    seen = set()
    for _, number, role, text in rows:
        said = text.strip(WHITE)
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        fault = "blank" if not said else "duplicate" if key in seen else None if said[-1] in ".!?" else "truncated"
        seen.add(key)
        yield Turn(number, role, text, fault)


def by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """The rows of each conversation in turn, from batches that list them one after the other."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=lambda row: row[0])


def in_batches(rows: Iterator[tuple], ddl: str, size: int = 1000) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in ddl.split(", ")]
    types = [pa.string() if field.endswith("string") else pa.int64() for field in ddl.split(", ")]
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def repair(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation of ``turns`` (conv_id, turn, role, text), in order.

    One row per edit: Delete, Insert, Keep or Rerole by its initial, its cost, the turn that it
    concerns with its old role and fault, and the role and text that stand there afterwards
    (null for a deleted turn).  The kept, changed and inserted rows are the repaired conversation.

    A null role or text counts as one space.  Turns come by number, null first; equal numbers by
    role and text, so repeated rows stand side by side.  Rows without conv_id form one conversation.
    """
    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conv, *edit) for conv, own in by_conversation(batches) for edit in repaired(judged(own)))
        return in_batches(rows, EDITS_DDL)

    filled = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(
        F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))
    return filled.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(edits, EDITS_DDL)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, what the repair costs, its edits and a hash of the result.

    ``gaps`` counts missing turn numbers, ``illegal`` the neighbours that no sound conversation
    has, ``audit`` lists the edits' initials.  The hash is over ``role:text`` lines.
    """
    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches((report(conv, edits) for conv, edits in by_conversation(batches)), REPORT_DDL)

    # Edits of a conversation follow one another in one partition.
    return repair(turns).mapInArrow(reports, REPORT_DDL)


def report(conv: int | None, edits: Iterator[tuple]) -> tuple:
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    audit, digest, lines = [], hashlib.sha256(), 0
    first = latest = before = None
    numbers = illegal = total = 0
    for _, edit, cost, number, old_role, fault, role, text in edits:
        audit.append(edit)
        total += cost
        if edit != INSERT:
            illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
            before = old_role[:1]
            if fault:
                faults[fault] += 1
            if number is not None:
                first = number if first is None else first
                numbers, latest = numbers + (number != latest), number
        if edit != DELETE:
            digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
            lines += 1
    gaps = 0 if first is None else latest - first + 1 - numbers
    return conv, gaps, *faults.values(), illegal, total, "".join(audit), digest.hexdigest()
