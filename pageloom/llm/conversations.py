"""Repair of conversations whose turns are missing, repeated, cut off or in the wrong role.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn.  Each conversation is sorted by turn within one task and read from its end:
a cost for each state of that grammar is carried from turn to turn and from batch to batch,
and one byte per turn remembers the best edit in every state.  Following these bytes from
the first turn on gives the cheapest edits.  Turns that wait for this are kept in memory up
to a limit and in a temporary file beyond it, so memory is bounded for any length.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pageloom.functions.jsonudf import ship_package

WHITE_SPACE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
SOUND_PAIRS = ("su", "ua", "au")

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_WANTED = ("user", "user", "assistant", "user")
_MAY_END = (0, 3)
_AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)
_LETTERS = DELETE + INSERT + KEEP + REROLE
_HELD_BYTES = 16 << 20

EDIT_COLUMNS = "position long, edit string, turn long, fault string, old_role string, role string, text string"
AUDIT_COLUMNS = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                 "audit string, repaired_sha256 string")


@lru_cache(maxsize=None)
def best_edits(costs: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """Costs before a turn from the costs after it, with the best edit in each state.

    Costs are relative to the least of them, so that few different ones occur.  The edits
    take two bits each.  Of equally cheap edits the one with the smaller letter is chosen.
    """
    kept = TRUNCATED_COST if fault == "truncated" else 0
    wanted = [_AFTER[state, role[0]] for state, role in enumerate(_WANTED)]
    options = []
    for state, after in enumerate(wanted):
        found = {DELETE: DELETE_COST + costs[state]}
        if fault not in ("blank", "duplicate"):
            found[REROLE] = REROLE_COST + kept + costs[after]
            if (state, initial) in _AFTER:
                found[KEEP] = kept + costs[_AFTER[state, initial]]
        options.append(found)
    before = [min(found.values()) for found in options]
    for _ in options:
        for state, after in enumerate(wanted):
            options[state][INSERT] = INSERT_COST + before[after]
            before[state] = min(options[state].values())
    chosen = [min(found, key=lambda edit: (found[edit], edit)) for found in options]
    return (tuple(cost - min(before) for cost in before),
            sum(_LETTERS.index(edit) << 2 * state for state, edit in enumerate(chosen)))


class _Held:
    """Rows to be read again in reverse; all but the last ones wait in a temporary file."""

    def __init__(self) -> None:
        self._rows: list[tuple] = []
        self._size, self._file, self._starts = 0, None, []

    def add(self, row: tuple, size: int) -> None:
        self._rows.append(row)
        self._size += size + 200
        if self._size > _HELD_BYTES:
            self._file = self._file or tempfile.TemporaryFile()
            self._starts.append(self._file.tell())
            pickle.dump(self._rows, self._file)
            self._rows, self._size = [], 0

    def reversed(self) -> Iterator[tuple]:
        yield from reversed(self._rows)
        for start in reversed(self._starts):
            self._file.seek(start)
            yield from reversed(pickle.load(self._file))
        if self._file:
            self._file.close()


def edits(turns: Iterable[tuple]) -> Iterator[tuple]:
    """The cheapest edits of each conversation in order, from its turns in reverse order.

    Takes ``conv_id, turn, role, text, fault`` and gives ``conv_id`` with the columns of
    ``EDIT_COLUMNS``.
    """
    for conv_id, rows in groupby(turns, itemgetter(0)):
        costs, held = _AT_END, _Held()
        for _, turn, role, text, fault in rows:
            costs, chosen = best_edits(costs, (role or "")[:1], fault)
            held.add((chosen, turn, role, text, fault), len(text or ""))
        state, position = 0, 0

        def inserted() -> tuple:
            return conv_id, position, INSERT, None, None, None, _WANTED[state], ""

        for chosen, turn, role, text, fault in held.reversed():
            while (edit := _LETTERS[chosen >> 2 * state & 3]) == INSERT:
                position += 1
                yield inserted()
                state = _AFTER[state, _WANTED[state][0]]
            position += 1
            new_role = {KEEP: role, REROLE: _WANTED[state], DELETE: None}[edit]
            yield conv_id, position, edit, turn, fault, role, new_role, text
            if new_role:
                state = _AFTER[state, new_role[0]]
        while state not in _MAY_END:
            position += 1
            yield inserted()
            state = _AFTER[state, _WANTED[state][0]]


def audits(edited: Iterable[tuple]) -> Iterator[tuple]:
    """Faults, cost and digest of each conversation from its edits in order.

    Gives ``conv_id`` with the columns of ``AUDIT_COLUMNS``.
    """
    price = {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}
    for conv_id, rows in groupby(edited, itemgetter(0)):
        faults = dict.fromkeys((None, "blank", "duplicate", "truncated"), 0)
        first = last = before = None
        numbers = illegal = cost = 0
        audit, digest, separator = bytearray(), hashlib.sha256(), ""
        for _, _, edit, turn, fault, old_role, role, text in rows:
            audit += edit.encode()
            cost += price[edit] + TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
            if edit != INSERT:
                faults[fault] += 1
                initial = (old_role or "")[:1]
                illegal += before is not None and before + initial not in SOUND_PAIRS
                before = initial
                if turn is not None and turn != last:
                    first, last, numbers = turn if first is None else first, turn, numbers + 1
            if edit != DELETE:
                digest.update(f"{separator}{role}:{text}".encode())
                separator = "\n"
        gaps = last - first + 1 - numbers if numbers else 0
        yield (conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost,
               audit.decode(), digest.hexdigest())


def _sorted_turns(conversations: DataFrame) -> DataFrame:
    """Turns with their fault, each conversation in one task from its last turn to its first.

    Rows of one turn are taken by role, then by text; rows without a turn number come first.
    """
    rest = F.rtrim("text", F.lit(WHITE_SPACE))
    # The window finds its rows together already, so no task ever holds the texts it has seen.
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    fault = (F.when(F.coalesce(rest, F.lit("")) == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.right(rest, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return (conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
            .repartition("conv_id").withColumn("copy", copy)
            .withColumn("fault", fault)
            .sortWithinPartitions("conv_id", F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"),
                                  F.desc("copy"))
            .drop("copy"))


def _streamed(turns: DataFrame, steps, columns: str) -> DataFrame:
    """The rows that ``steps`` makes of a task's sorted turns, in batches of bounded size."""
    ship_package(turns.sparkSession)
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, {columns}"
    names = ["conv_id", *(column.split()[0] for column in columns.split(", "))]
    types = {"long": pa.int64(), "string": pa.string()}
    fields = [types[column.split()[1]] for column in columns.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[pa.DataType] = []

        def rows() -> Iterator[tuple]:
            for batch in batches:
                ids[:] = [batch.schema.field("conv_id").type]
                yield from zip(*(column.to_pylist() for column in batch.columns))

        def packed(held: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*held), [*ids, *fields])], names)

        held, size = [], 0
        for row in steps(rows()):
            held.append(row)
            size += 200 + len(row[-1] or "")
            if size > _HELD_BYTES:
                yield packed(held)
                held, size = [], 0
        if held:
            yield packed(held)

    return turns.mapInArrow(run, schema)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per edit that makes each conversation sound at the least cost, in order.

    Takes ``conv_id, turn, role, text``; other columns are ignored.  ``edit`` keeps a turn (K),
    gives it another role (R), deletes it (D) or inserts an empty one (I).  The repaired
    conversation are the rows with a ``role``, by ``position``.  ``fault`` is the first that
    applies: ``blank`` (null or white space), ``duplicate`` (role and text occur earlier in the
    conversation) or ``truncated`` (not ending in . ! or ?).  The first two must be deleted.
    Repeated rows are duplicates, turns with a null role are rewritten or deleted, and turns
    with a null number come first.  An empty table gives an empty one.
    """
    return _streamed(_sorted_turns(conversations), edits, EDIT_COLUMNS)


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation and what its repair costs, one row for each.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring turns whose roles cannot
    follow each other, ``audit`` holds the edits of ``repair_conversations`` and
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    """
    return _streamed(_sorted_turns(conversations), lambda turns: audits(edits(turns)), AUDIT_COLUMNS)
