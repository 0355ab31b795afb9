"""Repaired conversations against a plain search over all edits, on made-up turns."""

from __future__ import annotations

import collections
import functools
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from roadpulse.llm import conversations
from roadpulse.llm.conversations import conversation_digests, repair_conversations

WHITE = " \t\n\v\f\r"


def expected(rows):
    """The report and the repaired lines of one conversation's (turn, role, text), by trying every edit."""
    rows = sorted(((t, *(" " if x is None else x for x in rest)) for t, *rest in rows), key=lambda row: (row[0] is not None, row[0] or 0, row[1:]))
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(WHITE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))

    @functools.cache
    def best(at, last, inserted=0):
        """Least (cost, edits) with the lines that they give, after a turn of the role `last`."""
        ways = [(0, "", ())] if at == len(rows) and last in ("", "a") else []
        new = "a" if last == "u" else "u"
        line = {"u": "user:", "a": "assistant:"}[new]
        if inserted < 3:
            ways.append(_then(5, "I", line, best(at, new, inserted + 1)))
        if at < len(rows):
            _, role, text = rows[at]
            ways.append(_then(2, "D", None, best(at + 1, last)))
            if faults[at] not in ("blank", "duplicate"):
                more = 5 * (faults[at] == "truncated")
                ways.append(_then(1 + more, "R", line + text, best(at + 1, new)))
                if role[:1] == new or role[:1] == "s" and last == "":
                    ways.append(_then(more, "K", f"{role}:{text}", best(at + 1, role[0])))
        return min(ways, default=(10**6, "", ()))

    cost, audit, lines = best(0, "")
    numbers = {t for t, _, _ in rows if t is not None}
    initials = [role[:1] for _, role, _ in rows]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
    }, list(lines)


def _then(cost, edit, line, rest):
    return cost + rest[0], edit + rest[1], ((line,) if line is not None else ()) + rest[2]


@pytest.mark.parametrize("piece_bits", [10, 2])
def test_cheapest_repairs(spark, monkeypatch, piece_bits):
    """Also with pieces of four turns, as if most conversations were too long for one."""
    monkeypatch.setattr(conversations, "PIECE_BITS", piece_bits)
    rng = random.Random(6)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", None, "", "USER"], ["One.", "Two!", "three", "Four? \n", "", None, " \t", "Fünf.\u0085", "x" * 5000 + "."]
    rows = []
    for conv in [None, *range(150)]:
        for turn in range(rng.choice([1, 2, 3, 5, 9, 14])):
            rows.append((conv, rng.choice([turn, turn, turn * 2, None]), rng.choice(roles[: rng.choice([4, 9])]), f"{turn}. Yes." if rng.random() < 0.6 else rng.choice(texts), "x"))
    by_conv = collections.defaultdict(list)
    for conv, turn, role, text, _ in rows:
        by_conv[conv].append((turn, role, text))
    # The last column's name is also used inside.
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(5)
    repair = repair_conversations(frame)
    reports = {r.conv_id: r.asDict() for r in repair.reports.collect()}
    lines = collections.defaultdict(list)
    for r in repair.turns.orderBy("place").collect():
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repair.turns).collect()}
    assert reports.keys() == by_conv.keys()
    for conv, turns in by_conv.items():
        report, repaired = expected(turns)
        assert {k: reports[conv][k] for k in report} == report and lines[conv] == repaired
        assert digests.get(conv) == (hashlib.sha256("\n".join(repaired).encode()).hexdigest() if repaired else None)


def test_no_turns(spark):
    repair = repair_conversations(spark.createDataFrame([], "conv_id string, turn int, role string, text string"))
    assert repair.reports.isEmpty() and repair.turns.isEmpty() and conversation_digests(repair.turns).isEmpty()


def test_long_conversation(spark):
    """One conversation over several pieces: every third turn is the wrong one's."""
    turns = spark.range(5000).select(
        F.lit("long").alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"), F.format_string("%d.", "id").alias("text")
    )
    report = repair_conversations(turns.withColumn("role", F.when(F.col("turn") % 1000 == 7, "user").otherwise(F.col("role")))).reports.first()
    assert (report.cost, report.illegal, report.gaps) == (5, 10, 0) and report.audit.count("R") == 5 and len(report.audit) == 5000
