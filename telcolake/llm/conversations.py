"""Repairing the structure of conversations with the cheapest edits.

A sound conversation has a system turn at most at its start, then pairs of a user and an assistant turn. Turns can be
deleted, given the other role, or inserted. Iterative deepening A* finds the cheapest edits: a depth-first search tries
edits in ASCII order within a bound on their cost, and the bound grows until a path fits, so the first path found is the
smallest of the cheapest. What failed within a bound is remembered and never tried again within the same or less.
"""

from __future__ import annotations

import hashlib
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
LEFT_TRUNCATED = 5  # added for a truncated turn that stays

# What the turns before a place end with. A conversation may end at its start or after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_MAY_END = (START, ASSISTANT)
_LEGAL_PAIRS = {"su", "ua", "au"}
# Turns that are searched before those to their left, so that the work grows with the turns, not with their square.
STRETCH = 32

WHITE_SPACE = " \t\n\v\f\r"
RESULT = {"conv_id": "long", "gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long",
          "cost": "long", "audit": "string", "repaired_sha256": "string"}
WRITTEN_AT_ONCE = 1000


def _next_role(state: int) -> str:
    return "a" if state == USER else "u"


class EditSearch:
    """The cheapest edits for turns given as ``(initial of the role, fault)``; ``fault`` is None for sound turns."""

    def __init__(self, turns: list):
        self._turns = turns
        self._least = [[0] * 4 for _ in range(len(turns) + 1)]  # lower bounds on the cost from each place and state on
        self._exact: set = set()  # places where they are the cost itself

    def _edits(self, at: int, state: int):
        """The edits possible at a place, in ASCII order: ``(edit, cost, next place, next state)``."""
        turn = self._turns[at] if at < len(self._turns) else None
        wanted = _next_role(state)
        if turn:
            yield DELETE, COST[DELETE], at + 1, state
        yield INSERT, COST[INSERT], at, _AFTER[wanted]
        if turn and turn[1] not in ("blank", "duplicate"):
            extra = LEFT_TRUNCATED if turn[1] else 0
            if turn[0] == wanted or (turn[0] == "s" and state == START):
                yield KEEP, COST[KEEP] + extra, at + 1, _AFTER[turn[0]]
            if turn[0] != wanted:
                yield REROLE, COST[REROLE] + extra, at + 1, _AFTER[wanted]

    def _fits(self, at: int, state: int, bound: int, path: list, first: bool = False) -> bool:
        """Whether edits from here on fit in ``bound``; ``path`` then has them, last first, up to where costs are known."""
        if self._least[at][state] > bound:
            return False
        if not first and (at, state) in self._exact:
            path.append((None, at, state))
            return True
        if at == len(self._turns) and state in _MAY_END:
            return True
        failed = []
        for edit, cost, place, after in self._edits(at, state):
            if self._fits(place, after, bound - cost, path):
                path.append((edit, place, after))
                return True
            failed.append(cost + self._least[place][after])
        self._least[at][state] = min(failed)
        return False

    def _deepen(self, at: int, state: int) -> list:
        """The edits from here to the next place with known costs, under bounds that grow from the least cost."""
        path: list = []
        while not self._fits(at, state, self._least[at][state], path, first=True):
            pass
        return path[::-1]

    def cheapest(self) -> tuple[int, str]:
        """The least cost, and the smallest string of edits that has it."""
        end = len(self._turns)
        while end:
            start = (end - 1) // STRETCH * STRETCH
            cost = min(self._least[end])
            for at in range(end - 1, start - 1, -1):
                cost += COST[DELETE] if self._turns[at][1] else 0  # faulty turns cost a deletion at least
                self._least[at] = [cost] * 4
            if start:
                for state in range(4):
                    self._deepen(start, state)
                self._exact |= {(start, state) for state in range(4)}
            end = start
        at, state, edits, on = 0, START, [], True
        while on:
            on = False
            for edit, place, after in self._deepen(at, state):
                if edit is None:
                    at, state, on = place, after, True
                else:
                    edits.append(edit)
        return self._least[0][START], "".join(edits)


def faults(turns: list) -> list:
    """The first fault of each turn ``(role, text)``: ``blank``, ``duplicate`` of an earlier turn, ``truncated`` or None."""
    seen, found = set(), []
    for role, text in turns:
        last = text.rstrip(WHITE_SPACE)[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated")
        seen.add((role, text))
    return found


def edited(turns: list, edits: str) -> list:
    """The turns ``(role, text)`` after ``edits``; inserted ones have an empty text."""
    left, out, state = iter(turns), [], START
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(left)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = {"u": "user", "a": "assistant"}[_next_role(state)]
        out.append((role, text))
        state = _AFTER[role[0]]
    return out


def _repair(conv_id: int | None, numbers: list, turns: list) -> tuple:
    """The row of ``RESULT`` for one conversation's turn numbers and its turns ``(role, text)``."""
    found = faults(turns)
    initials = [role[:1] for role, _ in turns]
    cost, edits = EditSearch(list(zip(initials, found))).cheapest()
    known = {n for n in numbers if n is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    illegal = sum(a + b not in _LEGAL_PAIRS for a, b in zip(initials, initials[1:]))
    digest = hashlib.sha256()
    for i, (role, text) in enumerate(edited(turns, edits)):
        digest.update(f"{chr(10) if i else ''}{role}:{text}".encode("utf-8", "replace"))
    return (conv_id, gaps, *map(found.count, ("blank", "duplicate", "truncated")), illegal, cost, edits, digest.hexdigest())


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row of ``RESULT`` per ``conv_id`` of ``conversations``: what is wrong with its turns and how to repair them.

    ``turns`` has ``conv_id, turn, role, text``, taken by ``turn``, NULL first, then by role and text. NULL roles and
    texts count as empty; a role goes by its first letter. Turns with a NULL ``conv_id`` form one conversation.
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours that may not follow each other, and ``audit`` has the
    edits' initials. ``repaired_sha256`` is the digest of the repaired ``role:text`` lines. Conversations without turns
    need no edits. One task reads a whole conversation, since its edits depend on one another; sorting spills to disk,
    and only one conversation is held at a time.
    """
    kinds = {"long": pa.int64(), "string": pa.string()}

    def table(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kinds[kind]) for column, kind in zip(zip(*rows), RESULT.values())], names=list(RESULT))

    def repair(batches):
        rows = chain.from_iterable(zip(*[c.to_pylist() for c in batch.columns]) for batch in batches)
        out = []
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            own = [row for row in own if row[1]]
            out.append(_repair(conv_id, [row[2] for row in own], [row[3:] for row in own]))
            if len(out) == WRITTEN_AT_ONCE:
                yield table(out)
                out = []
        if out:
            yield table(out)

    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    given = turns.select("conv_id", F.lit(True).alias("given"), F.col("turn").cast("long"), text("role"), text("text"))
    every = conversations.select("conv_id", F.lit(False).alias("given")).distinct()
    return (
        given.unionByName(every, allowMissingColumns=True).repartition("conv_id")
        .sortWithinPartitions("conv_id", "given", "turn", "role", "text")
        .mapInArrow(repair, ", ".join(f"{name} {kind}" for name, kind in RESULT.items())))
