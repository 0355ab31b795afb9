"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A good conversation is empty, or a system turn that may be missing and then user
and assistant turns by turns, the last one the assistant's. Each broken one gets
the cheapest edits that lead there, found by depth-first branch and bound.

A conversation may hold a large part of all turns. Turns are therefore put into
one order over the whole table and cut into pieces. For a piece in the midst of
a conversation, the search gives the cheapest edits for every role that may
stand before it and every role it may end on. A conversation's pieces are then
joined in order, by their costs and edits alone.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from roadpulse.llm.columns import SPACES, wide_hash

# Turns in one piece: 2 ** PIECE_BITS.
PIECE_BITS = 10
# Answers for the roles and faults of conversations up to this length are kept for the next ones that have the same.
USUAL_TURNS = 64
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5

# Which roles may follow which, by their initials; nothing stands before the first turn.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
# What is missing at the end of a conversation after each role: its cost and edits.
ENDINGS = {"": (0, ""), "a": (0, ""), "u": (INSERT, "I"), "s": (2 * INSERT, "II")}
WHOLE = "end"
FAULTS = {"blank": "b", "duplicate": "d", "truncated": "t"}
COUNTS = ["gaps", *FAULTS, "illegal", "cost"]


class Repair(NamedTuple):
    """`reports` has a row for each conversation, `turns` one for each turn that stands in a repaired one."""

    reports: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> Repair:
    """The faults of every conversation, and the conversations with the cheapest edits made.

    Turns are taken in the order of their numbers, nulls first, equal ones by
    role and text. A turn is `blank`, or else a `duplicate` of an earlier one
    with its role and text, or else `truncated`, if it doesn't end on a full
    stop, exclamation or question mark. `gaps` are numbers missing between the
    first and the last, `illegal` neighbours whose roles can't follow each other.

    Edits are Keep, Rerole (1) to user or assistant, Delete (2), which blank and
    repeated turns need, and Insert (5) of an empty turn; a truncated turn that
    stays costs 5 more. `audit` has the initials of the edits in order: of
    equally cheap ones, those first in ASCII order.

    `turns` holds (conv_id, place, edit, role, text) in the order of `place`.
    Null roles and texts count as one space, turns without conversation as one
    of their own; an empty table gives empty ones. Other columns are left out.
    """
    rows = turns.select(
        F.col(conv_id).alias("conv"), F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text")
    )
    # The beginning of a text and its hash give the same order everywhere without whole texts as bounds.
    order = ["conv", "turn", "role", F.left("text", F.lit(64)), F.xxhash64("text")]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    piece = F.shiftright("place", PIECE_BITS).alias("piece")
    judged = placed.join(_first_copies(placed), "place", "left").select("conv", "turn", "place", piece, F.left("role", F.lit(1)).alias("initial"), _fault().alias("fault"))
    pieces, reports, edits = (_schema(placed.schema["conv"], others) for others in (PIECE, REPORT, EDIT))
    searched = judged.groupBy("piece").applyInArrow(_search_piece(to_arrow_schema(pieces)), pieces)
    chosen = searched.repartition("conv").sortWithinPartitions("conv", "start").mapInArrow(_join_pieces(to_arrow_schema(reports)), reports).checkpoint()
    parts = chosen.select("conv", F.explode("parts").alias("part")).select("conv", "part.*")
    repaired = parts.mapInArrow(_edit_places(to_arrow_schema(edits)), edits).join(placed.select("place", "role", "text"), "place", "left").select(
        F.col("conv").alias(conv_id),
        # Two turns at most are inserted before another.
        (F.col("place") * 4 + F.col("nth")).alias("place"),
        "edit",
        F.coalesce("new_role", "role").alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"),
    )
    return Repair(chosen.select(F.col("conv").alias(conv_id), *COUNTS, "audit"), repaired)


def _first_copies(placed: DataFrame) -> DataFrame:
    """The places of turns that no earlier one equals."""
    return placed.groupBy("conv", *wide_hash(F.struct("role", "text"))).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))


def _fault() -> Column:
    """The initial of a turn's first fault, or nothing."""
    ended = F.rtrim("text", F.lit(SPACES))
    return (
        F.when(ended == "", FAULTS["blank"])
        .when(F.col("first").isNull(), FAULTS["duplicate"])
        .when(~F.right(ended, F.lit(1)).isin(".", "!", "?"), FAULTS["truncated"])
        .otherwise(" ")
    )


PIECE = (
    "start long, faults string, illegal long, first string, last string, numbers long, low long, high long,"
    " options array<struct<before: string, after: string, cost: long, audit: string>>"
)
REPORT = ", ".join(f"{name} long" for name in COUNTS) + ", audit string, parts array<struct<start: long, audit: string, last: string>>"
EDIT = "place long, nth int, edit string, new_role string"


def _schema(conv: StructField, others: str) -> StructType:
    return StructType([conv, *StructType.fromDDL(others).fields])


@functools.lru_cache(maxsize=1 << 14)
def cheapest_edits(initials: tuple[str, ...], faults: str, before: str, after: str = WHOLE) -> tuple[int, str] | None:
    """Least cost and edits for turns with these initials and faults, after one role and up to another.

    Depth first, with the most promising edit first. What the remaining turns
    cost at least is worked out from the end; no prefix is followed that can't
    beat the best solution so far, or that is no better than another one that
    came to the same place.
    """
    ends = ENDINGS if after == WHOLE else {after: (0, "")}
    least = _least_costs(initials, faults, ends)
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, str], tuple[int, str]] = {}
    stack = [(0, before, 0, "")]
    while stack:
        at, last, cost, audit = stack.pop()
        bound = cost + least[at][last]
        if bound == float("inf") or best and (bound > best[0] or bound == best[0] and audit > best[1][: len(audit)]):
            continue
        if reached.get((at, last), (cost + 1, "")) <= (cost, audit):
            continue
        reached[at, last] = cost, audit
        if at == len(initials):
            if last in ends:
                found = cost + ends[last][0], audit + ends[last][1]
                best = min(best or found, found)
            continue
        steps = [(cost + more + least[to][role], edit, to, role, cost + more) for edit, more, to, role in _edits(at, last, initials, faults)]
        stack += [(to, role, total, audit + edit) for _, edit, to, role, total in sorted(steps, reverse=True)]
    return best


def _edits(at: int, last: str, initials: tuple[str, ...], faults: str) -> Iterator[tuple[str, int, int, str]]:
    """What can be done with a turn: the edit, its cost, the next turn to look at and the last role then."""
    new = FOLLOWS[last][-1]
    yield "D", DELETE, at + 1, last
    yield "I", INSERT, at, new
    if faults[at] not in "bd":
        stays = TRUNCATED * (faults[at] == "t")
        yield "R", REROLE + stays, at + 1, new
        if initials[at] and initials[at] in FOLLOWS[last]:
            yield "K", stays, at + 1, initials[at]


def _least_costs(initials: tuple[str, ...], faults: str, ends: dict[str, tuple[int, str]]) -> list[dict[str, float]]:
    """For every turn and last role before it, the least that edits from there to the end cost."""
    least = [{role: ends[role][0] if role in ends else float("inf") for role in FOLLOWS}]
    for at in reversed(range(len(initials))):
        here = dict.fromkeys(FOLLOWS, float("inf"))
        # Inserted turns lead from role to role before the same turn: two rounds pass on what follows both.
        for _ in range(3):
            for role in FOLLOWS:
                here[role] = min(more + (here if to == at else least[-1])[then] for _, more, to, then in _edits(at, role, initials, faults))
        least.append(here)
    return least[::-1]


def _search_piece(schema: pa.Schema) -> Callable[[pa.Table], pa.Table]:
    """Each conversation's part of a piece, with the cheapest edits for all roles that may stand around it."""

    def search(piece: pa.Table) -> pa.Table:
        rows = piece.sort_by("place")
        convs, turns, places, initials, faults = (rows[name].to_pylist() for name in ("conv", "turn", "place", "initial", "fault"))
        found = []
        for _, own in itertools.groupby(range(len(convs)), key=convs.__getitem__):
            own = list(own)
            a, b = own[0], own[-1] + 1
            pattern, marks = tuple(initials[a:b]), "".join(faults[a:b])
            # What neither begins nor ends the piece is a whole conversation.
            ways = [("", WHOLE)] if 0 < a and b < len(convs) else itertools.product(FOLLOWS, FOLLOWS)
            answer = cheapest_edits if b - a <= USUAL_TURNS else cheapest_edits.__wrapped__
            answers = {way: answer(pattern, marks, *way) for way in ways}
            numbers = [t for t in turns[a:b] if t is not None]
            found.append(
                {
                    "conv": convs[a],
                    "start": places[a],
                    "faults": marks,
                    "illegal": sum(map(_illegal, pattern, pattern[1:])),
                    "first": pattern[0],
                    "last": pattern[-1],
                    "numbers": len(set(numbers)),
                    "low": min(numbers, default=None),
                    "high": max(numbers, default=None),
                    "options": [dict(zip(("before", "after", "cost", "audit"), (*way, *best))) for way, best in answers.items() if best],
                }
            )
        return pa.Table.from_pylist(found, schema)

    return search


def _illegal(one: str, other: str) -> bool:
    return one + other not in ("su", "ua", "au")


def _join_pieces(schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reports = (_report(conv, pieces) for conv, pieces in _by_conversation(batches))
        while block := list(itertools.islice(reports, 1000)):
            yield pa.RecordBatch.from_pylist(block, schema)

    return join


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    """Rows in order, conversation by conversation; batches are read as they are needed."""
    return itertools.groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["conv"])


def _report(conv: object, pieces: Iterable[dict]) -> dict:
    """One conversation's figures, from its pieces in order."""
    # By the last role so far: the cost, the edits, and the parts that they come from as a chain.
    ways: dict[str, tuple] = {"": (0, "", None)}
    low = high = last = None
    sums = dict.fromkeys(["numbers", "illegal", *FAULTS], 0)
    for piece in pieces:
        longer: dict[str, tuple] = {}
        for option in piece["options"]:
            if option["before"] in ways:
                cost, audit, parts = ways[option["before"]]
                way = cost + option["cost"], audit + option["audit"], (parts, piece["start"], option)
                longer[option["after"]] = min(longer.get(option["after"], way), way, key=_cost_and_audit)
        ways = longer
        for name, mark in FAULTS.items():
            sums[name] += piece["faults"].count(mark)
        sums["illegal"] += piece["illegal"] + (last is not None and _illegal(last, piece["first"]))
        last = piece["last"]
        if piece["numbers"]:
            # A number on both sides of a cut is one.
            sums["numbers"] += piece["numbers"] - (high == piece["low"])
            low, high = piece["low"] if low is None else low, piece["high"]
    endings = {**ENDINGS, WHOLE: (0, "")}
    whole = {role: (cost + endings[role][0], audit + endings[role][1], parts) for role, (cost, audit, parts) in ways.items()}
    role = min(whole, key=lambda role: _cost_and_audit(whole[role]))
    cost, audit, parts = whole[role]
    chosen, ending = [], endings[role][1]
    while parts:
        parts, start, option = parts
        chosen.append({"start": start, "audit": option["audit"] + ending, "last": "a" if ending or option["after"] == WHOLE else option["after"]})
        ending = ""
    gaps = 0 if low is None else high - low + 1 - sums.pop("numbers")
    return {"conv": conv, "gaps": gaps, **sums, "cost": cost, "audit": audit, "parts": chosen}


def _cost_and_audit(way: tuple) -> tuple[int, str]:
    return way[:2]


def _edit_places(schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row for each turn that stays or is new, at the place of the turn that it is or stands before."""

    def edits(part: dict) -> Iterator[dict]:
        place, nth, left = part["start"], 0, len(part["audit"]) - part["audit"].count("D")
        for edit in part["audit"]:
            if edit != "D":
                left -= 1
                # Users and assistants take turns, so the last role gives all others that an edit can set.
                role = ROLES["ua"[(part["last"] == "a") ^ left % 2]] if edit in "IR" else None
                yield {"conv": part["conv"], "place": place, "nth": nth if edit == "I" else 3, "edit": edit, "new_role": role}
            place, nth = (place, nth + 1) if edit == "I" else (place + 1, 0)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([row for part in batch.to_pylist() for row in edits(part)], schema)

    return place


def conversation_digests(turns: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """The SHA-256 of every conversation's lines `role:text`, in order, joined by line feeds.

    A digest can only be taken from the first line to the last. Sorted lines
    stream through it, so that a long conversation takes time but no memory.
    """
    lines = turns.select(F.col(conv_id).alias("conv"), "place", F.concat_ws(":", "role", "text").alias("line"))
    schema = _schema(lines.schema["conv"], "sha256 string")
    arrow = to_arrow_schema(schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, rows in _by_conversation(batches):
            found = hashlib.sha256(next(rows)["line"].encode())
            for row in rows:
                found.update(b"\n" + row["line"].encode())
            yield pa.RecordBatch.from_pylist([{"conv": conv, "sha256": found.hexdigest()}], arrow)

    digests = lines.repartition("conv").sortWithinPartitions("conv", "place").mapInArrow(digest, schema)
    return digests.withColumnRenamed("conv", conv_id)
