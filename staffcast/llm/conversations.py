"""Repair of broken chat conversations at the least cost.

A sound conversation is an optional system message followed by one or more exchanges
of a user's and an assistant's message.  Messages get lost, repeated, emptied or cut
off, so the repair keeps, relabels, deletes and inserts messages until the roles fit.

The repairs of the first messages are items of a weighted deduction system: an item and
one more edit make the next item, at the sum of their costs.  An agenda gives out items
in order of cost and edits, so the first complete repair that it gives out is the best
(Knuth, 1977).  Long conversations go through the agenda in windows of messages.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffcast.operators.joins import bounded_broadcast

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
# What leaving a truncated message in costs, whatever its role.
TRUNCATED_COST = 3

# Messages that go through the agenda together.
WINDOW = 256
SPACE = " \t\n\v\f\r"

# Where a repaired conversation stands: what its last message is.
START, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (START, ASSISTANT)
FOLLOWS = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("a", USER): ASSISTANT, ("u", ASSISTANT): USER}
LEGAL_NEIGHBOURS = ("su", "ua", "au")


def _next_role(state: int) -> str:
    return "assistant" if state == USER else "user"


class Message(NamedTuple):
    turn: int | None
    role: str
    text: str
    repeated: bool


class Repair(NamedTuple):
    """A repair of all messages so far that ends in ``state``.

    ``edits`` and ``messages`` hold only what is still open: edits on which not all
    repairs agree, and for each of them the edit, role and text of its message.
    """

    state: int
    cost: int
    edits: str
    messages: list[tuple[str, str, str]]


@lru_cache(maxsize=1 << 14)
def lightest_repairs(begun: tuple[tuple[int, int, str], ...], kinds: tuple[tuple[str, str], ...], last: bool) -> list[tuple[int, int, int, str]]:
    """The lightest continuation of each repair in ``begun`` (state, cost, edits) over more messages.

    ``kinds`` holds the first letter of each message's role, and its fault.  Returns the
    number of the begun repair, the state, cost and edits: one row for each state that
    can be reached, or only the best complete repair if these are the ``last`` messages.
    """
    agenda = [(cost, edits, 0, state, number) for number, (state, cost, edits) in enumerate(begun)]
    heapify(agenda)
    finished, found = set(), []
    while agenda:
        cost, edits, at, state, number = heappop(agenda)
        if (at, state) in finished:
            continue
        finished.add((at, state))
        if at == len(kinds):
            if not last or state in COMPLETE:
                found.append((number, state, cost, edits))
                if last:
                    break
        else:
            role, fault = kinds[at]
            heappush(agenda, (cost + COSTS[DELETE], edits + DELETE, at + 1, state, number))
            if fault not in ("blank", "duplicate"):
                left_in = cost + (TRUNCATED_COST if fault == "truncated" else 0)
                other = FOLLOWS[_next_role(state)[0], state]
                heappush(agenda, (left_in + COSTS[REROLE], edits + REROLE, at + 1, other, number))
                if (role, state) in FOLLOWS:
                    heappush(agenda, (left_in + COSTS[KEEP], edits + KEEP, at + 1, FOLLOWS[role, state], number))
        heappush(agenda, (cost + COSTS[INSERT], edits + INSERT, at, FOLLOWS[_next_role(state)[0], state], number))
    return found


def _apply(state: int, edits: str, window: list[Message]) -> Iterator[tuple[str, str, str]]:
    """The edit, role and text of each message that ``edits`` pass over or insert."""
    messages = iter(window)
    for edit in edits:
        role, text = (_next_role(state), "") if edit == INSERT else next(messages)[1:3]
        if edit == REROLE:
            role = _next_role(state)
        if edit != DELETE:
            state = FOLLOWS[role[0], state]
        yield edit, role, text


class Conversation:
    """Faults and repair of one conversation, message by message."""

    def __init__(self) -> None:
        self.faults = {"": 0, "blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.turns = self.cost = 0
        self._first: int | None = None
        self._before: Message | None = None
        self._repairs = [Repair(START, 0, "", [])]

    @property
    def gaps(self) -> int:
        """Turns that are missing between the first and the last."""
        return 0 if self._first is None else self._before.turn - self._first + 1 - self.turns

    def repair(self, messages: Iterator[Message]) -> Iterator[tuple[str, str, str]]:
        """Edit, role and text of every message, deleted ones included."""
        window: list[Message] = []
        kinds: list[tuple[str, str]] = []
        for message in messages:
            if len(window) == WINDOW:
                yield from self._settle(window, kinds, last=False)
                window, kinds = [], []
            window.append(message)
            kinds.append((message.role[:1], self._note(message)))
        yield from self._settle(window, kinds, last=True)

    def _note(self, message: Message) -> str:
        """Count what is wrong with a message, and return its own fault."""
        text, before = message.text.rstrip(SPACE), self._before
        if not text:
            fault = "blank"
        elif message.repeated or message == before:
            fault = "duplicate"
        else:
            fault = "" if text[-1] in ".!?" else "truncated"
        self.faults[fault] += 1
        if before is not None:
            self.illegal += before.role[:1] + message.role[:1] not in LEGAL_NEIGHBOURS
        if message.turn is not None:
            if self._first is None:
                self._first = message.turn
            self.turns += before is None or before.turn != message.turn
        self._before = message
        return fault

    def _settle(self, window: list[Message], kinds: list[tuple[str, str]], last: bool) -> list[tuple[str, str, str]]:
        """Take in a window and return the messages on whose edits all repairs agree."""
        begun = tuple(repair[:3] for repair in self._repairs)
        repairs = []
        for number, state, cost, edits in lightest_repairs(begun, tuple(kinds), last):
            source = self._repairs[number]
            added = _apply(source.state, edits[len(source.edits) :], window)
            repairs.append(Repair(state, cost, edits, [*source.messages, *added]))
        agreed = len(os.path.commonprefix([repair.edits for repair in repairs]))
        settled = repairs[0].messages[:agreed]
        self._repairs = [r._replace(edits=r.edits[agreed:], messages=r.messages[agreed:]) for r in repairs]
        self.cost = min(repair.cost for repair in repairs)
        return settled


def _per_conversation(messages: DataFrame, found: Callable[[Iterator[Message]], Iterator[tuple]], schema: str) -> DataFrame:
    """The rows that ``found`` makes of each conversation's messages in order of turn."""
    text = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = messages.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *text)
    rows = rows.withColumns({"k1": F.xxhash64("role", "text"), "k2": F.xxhash64(F.lit(1), "role", "text")})
    same = ["conv_id", "k1", "k2"]
    said = rows.groupBy(*same).agg(F.min("turn").alias("first"), F.count("turn").alias("with_turn"), F.count("*").alias("n"))
    said = bounded_broadcast(said.filter("n > 1").select(*(F.col(c).alias(f"said_{c}") for c in same), "first", "with_turn", "n"))
    matches = [F.col(c).eqNullSafe(F.col(f"said_{c}")) for c in same]
    # Messages without a turn come first.
    later = F.col("turn").isNotNull() & ((F.col("turn") > F.col("first")) | (F.col("with_turn") < F.col("n")))
    rows = rows.join(said, matches, "left").select("conv_id", "turn", "role", "text", F.coalesce(later, F.lit(False)).alias("repeated"))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    names = [part.split()[0] for part in schema.split(", ")]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        out: list[tuple] = []
        for conv_id, group in groupby(stream, key=lambda row: row[0]):
            for row in found(Message(*row[1:]) for row in group):
                out.append((conv_id, *row))
                if len(out) == 1024:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in out], schema=types)
                    out = []
        if out:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in out], schema=types)

    arrow = {"long": pa.int64(), "string": pa.string()}
    types = pa.schema([(name, arrow[part.split()[1]]) for name, part in zip(names, schema.split(", "), strict=True)])
    return ordered.mapInArrow(search, schema)


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns the messages of the repaired conversations: ``conv_id``, ``place`` (from 0),
    ``edit`` (K kept, R given another role, I inserted), ``role`` and ``text``.

    Messages stand in order of turn, those without one first, equal turns by role and
    text.  A null role or text counts as one space, and rows without ``conv_id`` are one
    conversation.  Blank messages, and those whose role and text were there before, are
    always deleted.  Of equally cheap repairs, that whose edits are first in the alphabet
    is taken.  A conversation can be left without messages.  Other columns are ignored.
    """

    def repaired(rows: Iterator[Message]) -> Iterator[tuple]:
        kept = (message for message in Conversation().repair(rows) if message[0] != DELETE)
        return ((place, *message) for place, message in enumerate(kept))

    return _per_conversation(messages, repaired, "conv_id long, place long, edit string, role string, text string")


def inspect_conversations(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation, from the same input.

    Returns one row for each ``conv_id`` of ``conversations``, also for those without
    messages: ``gaps`` (missing turns), messages that are ``blank``, else ``duplicate``,
    else ``truncated`` (without an end mark), ``illegal`` pairs of neighbouring roles, the
    repair's ``cost``, its edits in order as ``audit``, and ``repaired_sha256`` of the
    repaired messages as lines of ``role:text``.
    """

    def inspected(rows: Iterator[Message]) -> Iterator[tuple]:
        conversation, digest, audit, line = Conversation(), hashlib.sha256(), [], ""
        for edit, role, text in conversation.repair(rows):
            audit.append(edit)
            if edit != DELETE:
                digest.update(f"{line}{role}:{text}".encode())
                line = "\n"
        faults = (conversation.faults[f] for f in ("blank", "duplicate", "truncated"))
        yield conversation.gaps, *faults, conversation.illegal, conversation.cost, "".join(audit), digest.hexdigest()

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    columns = ["conv_id long", *(f"{c} long" for c in counts), "audit string", "repaired_sha256 string"]
    found = _per_conversation(messages, inspected, ", ".join(columns)).withColumnRenamed("conv_id", "found_id")
    every = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    return every.join(found, F.col("conv_id").eqNullSafe(F.col("found_id")), "left").select(
        "conv_id",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
