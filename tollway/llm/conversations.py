"""Repairing the structure of conversations with the cheapest edits.

A repaired conversation is empty, or has an optional system row and then pairs
of a user and an assistant row. Keeping a row is free, giving it the other role
costs 1, deleting it 2, and a row that stays although its text breaks off costs
5 more. Inserting a row costs 5 and so never pays: deleting the row that would
be its partner costs 2, and if nothing but a system row is left, deleting that
costs another 2. The search therefore makes one edit for each row.

The edits are the path of least weight through a graph with a node for each row
and for each role that the rows kept so far may end with. A weight is one
integer: its high digits hold the cost, and each row's letter has its own place
among the low digits, so that of equally cheap edits those whose letters come
first win. Rows are read as a stream; letters leave the weights every ``PLACES``
rows, and only the order of the paths' earlier letters is carried on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollway.session import ship_package

REROLE, DELETE, BROKEN_OFF = 1, 2, 5
#: Rows whose letters a weight holds, and bits of a letter.
PLACES, BITS = 64, 3
LETTERS = "\0DIKR"
SPACES = " \t\n\v\f\r"

_RANK = PLACES * BITS
_COST = _RANK + BITS
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The roles after which a row of a role may stand, by initial.
BEFORE = {"s": (SYSTEM, (NOTHING,)), "u": (USER, (NOTHING, SYSTEM, ASSISTANT)), "a": (ASSISTANT, (USER,))}


class Repair:
    """The cheapest edits of the rows so far, by the role of the last row kept.

    Each path has its weight, its earlier letters as a chain of integers, and
    the hash of its rows, so that no row has to be held.
    """

    def __init__(self):
        self.paths = {NOTHING: (0, None, hashlib.sha256())}
        self.n_rows = 0

    def add(self, role: str, text: str, fault: str | None) -> None:
        place = BITS * (PLACES - 1 - self.n_rows % PLACES)
        found = {}

        def edit(start: int, end: int, letter: str, cost: int, new_role: str | None) -> None:
            weight = self.paths[start][0] + (cost << _COST) + (LETTERS.index(letter) << place)
            if end not in found or weight < found[end][0]:
                found[end] = weight, start, new_role

        for start in self.paths:
            edit(start, start, "D", DELETE, None)
            if fault in ("blank", "duplicate"):
                continue
            extra = BROKEN_OFF if fault else 0
            for initial, name in (("s", None), ("u", "user"), ("a", "assistant")):
                end, before = BEFORE[initial]
                if start in before and role[:1] == initial:
                    edit(start, end, "K", extra, role)
                elif start in before and name:
                    edit(start, end, "R", REROLE + extra, name)
        self.paths = {end: self._follow(*way, text) for end, way in found.items()}
        self.n_rows += 1
        if not self.n_rows % PLACES:
            self._put_letters_away()

    def _follow(self, weight: int, start: int, role: str | None, text: str) -> tuple:
        _, earlier, rows = self.paths[start]
        if role is not None:
            rows = rows.copy()
            rows.update(f"{'' if start == NOTHING else chr(10)}{role}:{text}".encode())
        return weight, earlier, rows

    def _put_letters_away(self) -> None:
        low = {end: weight % (1 << _COST) for end, (weight, _, _) in self.paths.items()}
        ranks = {letters: rank for rank, letters in enumerate(sorted(set(low.values())))}
        self.paths = {
            end: ((weight >> _COST << _COST) + (ranks[low[end]] << _RANK), (earlier, low[end] % (1 << _RANK)), rows)
            for end, (weight, earlier, rows) in self.paths.items()
        }

    def result(self) -> tuple[int, str, str]:
        """The least cost, its letters, and the hash of the repaired rows."""
        weight, earlier, rows = min((self.paths[end] for end in (NOTHING, ASSISTANT) if end in self.paths), key=lambda path: path[0])
        parts = [weight % (1 << _RANK)]
        while earlier:
            earlier, letters = earlier
            parts.append(letters)
        audit = "".join(LETTERS[part >> BITS * place & 7] for part in reversed(parts) for place in reversed(range(PLACES)))
        return weight >> _COST, audit.rstrip("\0"), rows.hexdigest()


class Conversation:
    """Faults and repair of one conversation's rows."""

    def __init__(self):
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.repair = Repair()
        self.first = self.last = self.role = None
        self.turns = self.illegal = 0

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        body = text.rstrip(SPACES)
        fault = "blank" if not body else "duplicate" if seen else None if body[-1] in ".!?" else "truncated"
        if fault:
            self.faults[fault] += 1
        if self.role is not None:
            self.illegal += self.role[:1] + role[:1] not in ("su", "ua", "au")
        self.role = role
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        self.repair.add(role, text, fault)

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return gaps, *self.faults.values(), self.illegal, *self.repair.result()


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
NO_ROWS = Conversation().row()


def _in_order(rows: DataFrame) -> DataFrame:
    """The rows by conversation and turn; a null role or text counts as one space."""
    filled = [F.coalesce(F.col(n).cast("string"), F.lit(" ")).alias(n) for n in ("role", "text")]
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), *filled).repartition("conv_id")


def repair_conversations(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest edits for each ``conv_id`` of ``rows``, which also
    have ``turn``, ``role`` and ``text``.

    Rows go by turn, those without one first, and at one turn by role and text.
    ``gaps`` counts missing turns and ``illegal`` neighbours whose roles don't
    follow each other. A row is ``blank``, or else a ``duplicate`` of an earlier
    one, or else ``truncated`` if no mark ends its text; blank ones and
    duplicates are deleted. ``cost`` and ``audit`` are the cost and the initials
    of the edits (Delete, Keep, Rerole) and ``repaired_sha256`` the hash of the
    repaired ``role:text`` lines. Rows without a ``conv_id`` are a conversation
    too. The ids in ``conversations`` are listed even if they have no rows.
    """
    ship_package(rows.sparkSession)
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    ordered = _in_order(rows).withColumn("seen", F.row_number().over(same) > 1).sortWithinPartitions("conv_id", "turn", "role", "text", "seen")
    fields = [rows.schema["conv_id"], *(T.StructField(n, T.LongType()) for n in COUNTS), T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())]
    id_type = None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nonlocal id_type
        own, now = None, None

        def out(done: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*done)) or [[]] * len(fields)
            types = [id_type, *[pa.int64()] * len(COUNTS), pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [f.name for f in fields])

        for batch in batches:
            id_type, done = batch.column("conv_id").type, []
            for conv, *row in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "turn", "role", "text", "seen")), strict=True):
                if now is None or conv != own:
                    if now:
                        done.append((own, *now.row()))
                    own, now = conv, Conversation()
                now.add(*row)
            yield out(done)
        if now:
            yield out([(own, *now.row())])

    found = ordered.mapInArrow(run, T.StructType(fields))
    if conversations is None:
        return found
    empty = dict(zip([f.name for f in fields[1:]], NO_ROWS, strict=True))
    every = conversations.select(F.col("conv_id").alias("id")).distinct()
    both = every.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left")
    return both.select(F.col("id").alias("conv_id"), *(F.coalesce(n, F.lit(v)).alias(n) for n, v in empty.items()))


def repaired_rows(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """The rows that stay after the edits in ``repairs``, the result of
    ``repair_conversations``, with their new roles and their ``place``."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = _in_order(rows).withColumn("row", F.row_number().over(order) - 1)
    edits = repairs.select(F.col("conv_id").alias("id"), F.posexplode(F.split("audit", "")).alias("at", "edit")).where("edit in ('K', 'R')")
    kept = placed.join(edits, F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("row") == F.col("at")))
    speaks = ~((F.col("edit") == "K") & F.col("role").startswith("s"))
    so_far = Window.partitionBy("conv_id").orderBy("row")
    odd = F.sum(speaks.cast("int")).over(so_far) % 2 == 1
    role = F.when(F.col("edit") == "K", F.col("role")).when(odd, "user").otherwise("assistant")
    return kept.select("conv_id", F.row_number().over(so_far).alias("place"), "turn", role.alias("role"), "text")
