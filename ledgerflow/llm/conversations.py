"""Repair of damaged conversations at the least cost.

A repaired conversation has an optional system message and then user and
assistant messages in turn, or nothing at all.  Every message is kept, given
another role or deleted, and empty messages can be inserted.  The cheapest
edits win, among equals those whose initials come first in the alphabet.

Both rules are one comparison of whole numbers.  A path's weight carries its
cost in the high digits and the initials of its edits in low digits of fixed
width, first edit first, with zeros after the last one.  Messages are taken in
order; for each role that the repaired conversation may end with, the smallest
weight so far is kept.

Messages stream through in order and weights never hold more than a block of
them: between blocks the few paths left swap their initials for their rank.  A
conversation of any length so needs little memory, and time in proportion.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
UNFINISHED = 5      # added for a truncated message that stays
# For the initial of the last role so far ("" at the start): the roles that may follow, the one to give or insert first.
FOLLOWERS = {"": "us", "s": "u", "u": "a", "a": "u"}
WHOLE = ("", "a")   # what a repaired conversation may end with
ROLES = {"u": "user", "a": "assistant"}

BLOCK = 32                          # messages between two settlements
WIDTH = BLOCK * len(FOLLOWERS) + 8  # letters of a block, insertions included
_SPACE = " \t\n\x0b\x0c\r"


class Repair:
    """The cheapest edits of one conversation, message by message."""

    def __init__(self) -> None:
        self._best = {"": (0, 0)}   # last role -> (weight, letters used)
        self._settled: list[list[tuple[int, str]]] = []
        self._open = 0

    @staticmethod
    def _with(path: tuple[int, int], letter: str, cost: int) -> tuple[int, int]:
        weight, used = path
        return weight + (cost << 8 * WIDTH) + (ord(letter) << 8 * (WIDTH - 1 - used)), used + 1

    def _insert(self) -> None:
        for _ in FOLLOWERS:
            for last, path in list(self._best.items()):
                self._offer(self._best, FOLLOWERS[last][0], self._with(path, INSERT, COST[INSERT]))

    @staticmethod
    def _offer(best: dict, last: str, path: tuple[int, int]) -> None:
        best[last] = min(path, best.get(last, path))

    def add(self, initial: str, must_go: bool, truncated: bool) -> None:
        """Take the next message by its role's initial."""
        if self._open == BLOCK:
            self._settle()
        self._open += 1
        self._insert()
        after: dict[str, tuple[int, int]] = {}
        for last, path in self._best.items():
            self._offer(after, last, self._with(path, DELETE, COST[DELETE]))
            if not must_go:
                extra = UNFINISHED * truncated
                self._offer(after, FOLLOWERS[last][0], self._with(path, REROLE, COST[REROLE] + extra))
                if initial and initial in FOLLOWERS[last]:
                    self._offer(after, initial, self._with(path, KEEP, COST[KEEP] + extra))
        self._best = after

    @staticmethod
    def _letters(weight: int) -> bytes:
        return (weight & ((1 << 8 * WIDTH) - 1)).to_bytes(WIDTH, "big").rstrip(b"\0")

    def _settle(self) -> None:
        """Replace the initials so far by the rank of each path among those left."""
        ranked = sorted(self._best, key=lambda last: self._letters(self._best[last][0]))
        self._settled.append([self._cut(self._best[last][0]) for last in ranked])
        self._best = {last: ((self._best[last][0] >> 8 * WIDTH << 8 * WIDTH) + (rank + 1 << 8 * (WIDTH - 1)), 1)
                      for rank, last in enumerate(ranked)}
        self._open = 0

    def _cut(self, weight: int) -> tuple[int, str]:
        """A path's rank after the block before, and its letters since."""
        letters = self._letters(weight)
        if self._settled:
            return letters[0] - 1, letters[1:].decode()
        return 0, letters.decode()

    def finish(self) -> tuple[int, str]:
        """The least cost and the initials of its edits."""
        self._insert()
        weight = min(self._best[last] for last in WHOLE if last in self._best)[0]
        rank, letters = self._cut(weight)
        parts = [letters]
        for block in reversed(self._settled):
            rank, letters = block[rank]
            parts.append(letters)
        return weight >> 8 * WIDTH, "".join(reversed(parts))


def _messages(rows: DataFrame) -> DataFrame:
    return rows.select("conv_id", F.col("turn").cast("long"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.md5("text").alias("mark"))


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go through messages sorted by conversation and turn; one row per conversation."""
    found: dict[str, list] = {}
    key, state = None, None

    def close() -> None:
        cost, audit = state["repair"].finish()
        gaps = state["high"] - state["low"] + 1 - state["turns"] if state["turns"] else 0
        row = {"conv_id": key, "gaps": gaps, **state["counts"], "cost": cost, "audit": audit}
        for name, value in row.items():
            found.setdefault(name, []).append(value)

    for batch in batches:
        found.clear()
        for conv_id, turn, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "fault"))):
            if state is None or conv_id != key:
                if state is not None:
                    close()
                key = conv_id
                state = {"repair": Repair(), "low": turn, "high": turn, "turns": 0, "before": None,
                         "counts": {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}}
            if turn is not None:
                state["turns"] += turn != state["high"] or not state["turns"]
                state["low"], state["high"] = (turn if state["low"] is None else state["low"]), turn
            if fault:
                state["counts"][fault] += 1
            if state["before"] is not None:
                state["counts"]["illegal"] += state["before"] + initial not in ("su", "ua", "au")
            state["before"] = initial
            state["repair"].add(initial, fault in ("blank", "duplicate"), fault == "truncated")
        if found:
            yield pa.RecordBatch.from_pydict(found, _PLAN_SCHEMA)
    found.clear()
    if state is not None:
        close()
        yield pa.RecordBatch.from_pydict(found, _PLAN_SCHEMA)


_PLAN_SCHEMA = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])
_PLAN_COLUMNS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def plan_repairs(rows: DataFrame) -> DataFrame:
    """Faults and cheapest edits of each conversation in ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``; ``gaps`` in the turn numbers; messages that are
    ``blank``, a ``duplicate`` of an earlier one, or ``truncated`` (without a
    closing mark), each counted under its first fault; ``illegal``
    neighbours; the ``cost`` and, in ``audit``, the initials of the edits
    (keep, rerole, delete, insert).

    Messages go by turn, those without one first, ties by role and a digest of
    the text.  A null role or text counts as empty, so repeated rows are
    duplicates and null texts blank.  Rows without a ``conv_id`` form a
    conversation of their own; an empty table gives no rows; other columns are
    ignored.
    """
    kept = F.rtrim("text", F.lit(_SPACE))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "mark").orderBy(F.asc_nulls_first("turn"))) > 1
    messages = (_messages(rows)
                .select("conv_id", "turn", "role", "mark", F.right(kept, F.lit(1)).alias("last"))
                .repartition("conv_id").withColumn("again", again))
    fault: Column = (F.when(F.col("last") == "", "blank").when(F.col("again"), "duplicate")
                     .when(~F.col("last").isin(*".!?"), "truncated"))
    return (messages.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "mark")
            .select(F.col("conv_id").cast("long"), "turn", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"))
            .mapInArrow(_plan, _PLAN_COLUMNS))


def repaired_messages(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The messages of each conversation after the edits of :func:`plan_repairs`.

    Returns ``conv_id``, ``place`` (from 0), ``edit``, ``role`` and ``text``.
    A conversation's messages follow each other in one partition, in order.
    """
    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, last = "", 0, 0, ""
        for batch in batches:
            out: list[tuple] = []

            def put(letter: str, role: str, text: str) -> None:
                nonlocal place, last
                out.append((conv_id, place, letter, role, text))
                place, last = place + 1, role[0]

            def inserted() -> None:
                nonlocal at
                while audit[at:at + 1] == INSERT:
                    put(INSERT, ROLES[FOLLOWERS[last][0]], "")
                    at += 1

            for conv_id, plan, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text"))):
                if plan is not None:
                    audit, at, place, last = plan, 0, 0, ""
                else:
                    letter, at = audit[at], at + 1
                    if letter == REROLE:
                        role = ROLES[FOLLOWERS[last][0]]
                    if letter != DELETE:
                        put(letter, role, text)
                inserted()
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in out], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
    nothing = F.lit(None).cast("string")
    heads = plans.select("conv_id", "audit", F.lit(None).cast("long").alias("turn"), nothing.alias("role"), nothing.alias("text"), nothing.alias("mark"))
    lines = _messages(rows).select(F.col("conv_id").cast("long"), nothing.alias("audit"), "turn", "role", "text", "mark")
    return (heads.union(lines).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), F.asc_nulls_first("turn"), "role", "mark")
            .select("conv_id", "audit", "role", "text")
            .mapInArrow(edit, "conv_id long, place long, edit string, role string, text string"))


def conversation_digests(messages: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of its lines ``role:text``, for messages in order as :func:`repaired_messages` returns them."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, running = None, None
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text"))):
                if place == 0:
                    if running is not None:
                        done.append((key, running.hexdigest()))
                    key, running = conv_id, hashlib.sha256()
                running.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())],
                                             ["conv_id", "sha256"])
        if running is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.int64()), pa.array([running.hexdigest()])], ["conv_id", "sha256"])

    return messages.select("conv_id", "place", "role", "text").mapInArrow(digest, "conv_id long, sha256 string")
