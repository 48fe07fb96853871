"""Repair conversations with the cheapest edits of their turns.

A repaired conversation is empty or has an optional system turn and then pairs of user and assistant turns; roles are told by their initials. Every
turn is kept, given another role or deleted, and empty turns can be inserted. Blank and repeated turns must go; truncated
ones cost more unless they go.

A table of costs, filled from the last turn to the first, tells which edits can be part of a cheapest repair. Each such
edit is an arc from one (turn, role before) to another. Among equally cheap repairs the one whose edits, written as
their initials, come first in the alphabet is chosen by prefix doubling: arcs are ranked by the next 1, 2, 4, ...
initials on the way from them, each time from two ranks of half the length, and a pointer from each arc leads as far
ahead. The pointers then lay out the chosen path.

Turns are taken by ``turn``, nulls first, then by role and text. A null role or text counts as one space.
Repeated rows are repeated turns. Other columns may have any name. A task keeps a few numbers for each turn of a
conversation; texts beyond some megabytes wait in a temporary file of the task until the edits are known.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, groupby
from operator import itemgetter
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = b" \t\n\r\v\f"
RELABEL, DELETE, INSERT, CUT = 1, 2, 5, 5
EDITS = "DIKR"
LEGAL = {"su", "ua", "au"}
#: Which turn came last: none, system, user or assistant. The next role that a repair lacks, and the state after it.
MISSING = ("user", "user", "assistant", "user")
AFTER_MISSING = np.array([2, 2, 3, 2])
#: The state after keeping a turn with a given initial; -1 where it cannot stand.
AFTER = {"s": (1, -1, -1, -1), "u": (2, 2, -1, 2), "a": (-1, -1, 3, -1)}
NOWHERE = (-1, -1, -1, -1)
TURNS_AT_ONCE = 20_000
TEXT_IN_MEMORY = 64 << 20


@dataclass
class Conversation:
    """What is known of a conversation before it is repaired."""

    conv_id: int
    roles: list[str] = field(default_factory=list)
    lengths: list[int] = field(default_factory=list)
    faults: list[str] = field(default_factory=list)
    turns: list[int] = field(default_factory=list)

    def read(self, rows: Iterator[tuple], texts: SpooledTemporaryFile) -> Conversation:
        """Take in the rows one by one and put their texts aside."""
        seen = set()
        for _, turn, role, text in rows:
            full = text.encode()
            content, mark = full.strip(SPACE), hashlib.blake2b(role.encode() + b"\0" + full, digest_size=16).digest()
            self.faults.append("blank" if not content else "duplicate" if mark in seen
                               else "truncated" if content[-1:] not in (b".", b"!", b"?") else "")
            seen.add(mark)
            self.roles.append(role)
            self.lengths.append(len(full))
            if turn is not None and turn not in self.turns[-1:]:
                self.turns.append(turn)
            texts.write(full)
        return self

    def measures(self) -> dict[str, int]:
        pairs = zip(self.roles, self.roles[1:])
        return {"gaps": self.turns[-1] - self.turns[0] + 1 - len(self.turns) if self.turns else 0,
                **{fault: self.faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
                "illegal": sum(a[:1] + b[:1] not in LEGAL for a, b in pairs)}


def least_costs(conversation: Conversation) -> np.ndarray:
    """The cost of repairing what follows, for each number of turns passed and each state."""
    costs = [(0, 2 * INSERT, INSERT, 0)]
    for role, fault in zip(reversed(conversation.roles), reversed(conversation.faults)):
        after = costs[-1]
        none, system, user, assistant = (c + DELETE for c in after)
        if fault not in ("blank", "duplicate"):
            extra = CUT if fault else 0
            to_user, to_assistant = after[2] + extra + RELABEL, after[3] + extra + RELABEL
            none, system, user, assistant = min(none, to_user), min(system, to_user), min(user, to_assistant), min(assistant, to_user)
            if role[:1] == "s":
                none = min(none, after[1] + extra)
            elif role[:1] == "u":
                kept = after[2] + extra
                none, system, assistant = min(none, kept), min(system, kept), min(assistant, kept)
            elif role[:1] == "a":
                user = min(user, after[3] + extra)
        user, assistant = min(user, assistant + INSERT), min(assistant, user + INSERT)
        costs.append((min(none, user + INSERT), min(system, user + INSERT), user, assistant))
    return np.array(costs[::-1])


def audits(conversations: list[Conversation]) -> list[tuple[int, str]]:
    """The cost of the cheapest repair of each conversation, and its edits' initials."""
    costs = [least_costs(c) for c in conversations]
    first = np.cumsum([0, *map(len, costs)])[:-1]  # each conversation has a row of states more than turns
    cost = np.concatenate(costs)
    n = len(cost)
    last = np.zeros(n, bool)
    last[first[1:] - 1] = last[-1] = True
    # For each row, edit (as in EDITS) and state: the state that it leads to, and its price.
    ahead, price = np.full((n, 4, 4), -1), np.zeros((n, 4, 4), np.int64)
    ahead[:, 1], price[:, 1] = AFTER_MISSING, INSERT
    turns = np.flatnonzero(~last)
    faults = np.array([f for c in conversations for f in c.faults], "U9")
    initials = np.array([r[:1] for c in conversations for r in c.roles], "U1")
    extra = np.where(faults == "truncated", CUT, 0)[:, None]
    ahead[turns, 0], price[turns, 0] = np.arange(4), DELETE
    ahead[turns, 2], price[turns, 2] = NOWHERE, extra
    for initial, after in AFTER.items():
        ahead[turns[initials == initial], 2] = after
    ahead[turns, 3], price[turns, 3] = AFTER_MISSING, extra + RELABEL
    ahead[turns[(faults == "blank") | (faults == "duplicate")], 2:] = -1
    # Arcs are edits on a cheapest way. Nodes are (row, state), numbered 4 * row + state.
    row, edit, state = np.nonzero(ahead >= 0)
    to_row, to_state = row + (edit != 1), ahead[row, edit, state]
    cheapest = cost[row, state] == price[row, edit, state] + cost[to_row, to_state]
    begin, end, letter = (4 * row + state)[cheapest], (4 * to_row + to_state)[cheapest], edit[cheapest] + 1
    return [(int(cost[f, 0]), audit) for f, audit in zip(first, least_paths(4 * n, begin, end, letter, 4 * first))]


def least_paths(n_nodes: int, begin: np.ndarray, end: np.ndarray, letter: np.ndarray, starts: np.ndarray) -> Iterator[str]:
    """The alphabetically least way from each start until no arc goes on, as initials of ``EDITS``.

    The arcs of one node have different letters.
    """
    stop = len(letter)  # an arc that every way ends in

    def least(rank: np.ndarray) -> np.ndarray:
        """The arc of least rank at each node."""
        chosen = np.full(n_nodes, stop)
        by_rank = np.argsort(-rank[:-1], kind="stable")
        chosen[begin[by_rank]] = by_rank
        return chosen

    rank = np.append(letter, 0)
    pointers = [np.append(least(rank)[end], stop)]
    while (pointers[-1] != stop).any():
        ahead = pointers[-1]
        rank = np.unique(rank * (stop + 6) + rank[ahead], return_inverse=True)[1]
        pointers.append(ahead[ahead])
    first, spelled = least(rank)[starts], np.append(letter - 1, 4)
    for arc in first:
        levels = next(i for i, pointer in enumerate(pointers) if pointer[arc] == stop)
        path = np.array([arc])
        for pointer in reversed(pointers[:levels]):
            path = np.stack([path, pointer[path]], axis=1).ravel()
        yield "".join(EDITS[i] for i in spelled[path[path != stop]])


def repaired(conversation: Conversation, audit: str, texts: SpooledTemporaryFile) -> Iterator[tuple[str, str]]:
    """Role and text of each turn after the edits; reads the conversation's texts from where ``texts`` stands."""
    state, rows = 0, zip(conversation.roles, conversation.lengths)
    for edit in audit:
        role, text = MISSING[state], ""
        if edit != "I":
            own, length = next(rows)
            text = texts.read(length).decode()
            if edit == "D":
                continue
            if edit == "K":
                role = own
        yield role, text
        state = AFTER[role[:1]][state]


def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Conversation, int, str, Iterator[tuple[str, str]]]]:
    """Each conversation with the cost and the initials of its edits and its repaired turns, to be used one after the other."""
    rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
    waiting: list[Conversation] = []
    texts, turns = SpooledTemporaryFile(TEXT_IN_MEMORY), 0

    def finished() -> Iterator[tuple]:
        texts.seek(0)
        for conversation, (cost, audit) in zip(waiting, audits(waiting)):
            start = texts.tell()
            yield conversation, cost, audit, repaired(conversation, audit, texts)
            texts.seek(start + sum(conversation.lengths))
        waiting.clear()
        texts.seek(0)
        texts.truncate()

    for conv_id, own in groupby(rows, key=itemgetter(0)):
        waiting.append(Conversation(conv_id).read(own, texts))
        turns += len(waiting[-1].roles)
        if turns > TURNS_AT_ONCE:
            turns = 0
            yield from finished()
    if waiting:
        yield from finished()


def in_order(conversations: DataFrame) -> DataFrame:
    """Whole conversations, one after the other, with their turns in order."""
    return (conversations.selectExpr("CAST(conv_id AS BIGINT) conv_id", "CAST(turn AS BIGINT) turn",
                                     "coalesce(role, ' ') role", "coalesce(text, ' ') text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))


def repair(conversations: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``place`` from 0, ``role`` and ``text``."""

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conversation, _, _, turns in solved(batches):
            for start, own in groupby(enumerate(turns), key=lambda item: item[0] // 1_000):
                own = [turn for _, turn in own]
                yield pa.RecordBatch.from_pydict({
                    "conv_id": pa.array([conversation.conv_id] * len(own), pa.int64()),
                    "place": pa.array(range(1_000 * start, 1_000 * start + len(own)), pa.int64()),
                    "role": [role for role, _ in own], "text": [text for _, text in own]})

    return in_order(conversations).mapInArrow(written, "conv_id BIGINT, place BIGINT, role STRING, text STRING")


def audit(conversations: DataFrame) -> DataFrame:
    """Per conversation its faults, the ``cost`` and initials (``audit``) of its edits, and a digest of what they give.

    ``gaps`` counts the numbers missing between its first and last turn, ``illegal`` the neighbouring roles that may not
    follow each other, and ``blank``, ``duplicate`` and ``truncated`` the turns with that fault first. The digest is the
    SHA-256 of the repaired turns, written ``role:text`` and joined by line ends.
    """
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        for conversation, cost, edits, turns in solved(batches):
            digest, between = hashlib.sha256(), ""
            for role, text in turns:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            rows.append({"conv_id": conversation.conv_id, **conversation.measures(), "cost": cost, "audit": edits,
                         "repaired_sha256": digest.hexdigest()})
            if len(rows) == 1_000:
                yield pa.RecordBatch.from_pylist(rows)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    return in_order(conversations).mapInArrow(
        written, f"conv_id BIGINT, {', '.join(f'{n} BIGINT' for n in numbers)}, audit STRING, repaired_sha256 STRING")
