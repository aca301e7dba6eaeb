"""Repaired conversations, against a search through all sequences of edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from baristat.llm import conversations
from baristat.llm.conversations import repair_conversations, repair_summaries

SCHEMA = "conv_id bigint, turn bigint, role string, text string, edit string"


def plain_repair(turns):
    """Cheapest cost, audit letters and roles by a search that knows nothing of states or weights."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if (audit, roles) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((audit, roles))
        if 2 * at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, roles
        if audit.count("I") < 3:
            for role in "ua":
                heapq.heappush(heap, (cost + 5, audit + "I", at, roles + role))
        if 2 * at < len(turns):
            initial, mark = turns[2 * at : 2 * at + 2]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, roles))
            if mark != "x":
                extra = 5 if mark == "-" else 0
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(heap, (cost + extra + 1, audit + "R", at + 1, roles + role))


def made_up_turns(rng, longest):
    return "".join(rng.choice("suuaaa?") + rng.choice("...-x") for _ in range(rng.randrange(longest)))


def test_edits_are_the_cheapest():
    rng = random.Random(1)
    for _ in range(400):
        turns = made_up_turns(rng, 8)
        assert conversations.edits(turns) == plain_repair(turns)[:2]


def test_parts_of_a_conversation_join_to_the_same_edits(monkeypatch):
    rng = random.Random(2)
    cases = [made_up_turns(rng, 40) for _ in range(200)]
    whole = [conversations.edits(turns) for turns in cases]
    monkeypatch.setattr(conversations, "BLOCK", 3)
    conversations.crossings.cache_clear()
    assert [conversations.edits(turns) for turns in cases] == whole
    conversations.crossings.cache_clear()


def made_up_chats():
    """Invented turns with every fault, null and unknown roles, repeated rows and one long conversation."""
    rng = random.Random(3)
    rows = []
    for conv in [*range(60), None]:
        for turn in range(rng.randrange(1, 8) if conv else 900):
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None])
            text = rng.choice([None, "", " \n", "Cut off", "Yes.", "No!\n", f"Really {turn}?", "Same words.", "x" * 5000 + "."])
            rows += [(conv, rng.choice([turn, turn, turn + 1, None]), role, text, "old")] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def plain_summary(rows):
    rows = sorted(((t is not None, t or 0, r or "", x or "") for _, t, r, x, _ in rows))
    marks, faults, seen = "", [], set()
    for _, _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role, text))
        faults.append(fault)
        marks += (role[:1] or "?") + {"truncated": "-", None: "."}.get(fault, "x")
    initials = marks[::2]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    numbers = {t for known, t, _, _ in rows if known}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, audit = conversations.edits(marks) if len(rows) > 8 else plain_repair(marks)[:2]
    lines, at = [], 0
    for edit in audit:
        due = "assistant" if lines and lines[-1].startswith("user:") else "user"
        if edit == "I":
            lines.append(f"{due}:")
            continue
        _, _, role, text = rows[at]
        at += 1
        if edit != "D":
            lines.append(f"{role if edit == 'K' else due}:{text}")
    counts = [faults.count(fault) for fault in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("partitions", [3, 40])
def test_summaries_equal_plain_python(spark, partitions):
    """With 40 partitions the long conversation lies in many of them."""
    rows = made_up_chats()
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        found = repair_summaries(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    expected = {conv: plain_summary([r for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}
    assert {r[0]: tuple(r[1:]) for r in found} == expected


def test_repaired_turns_alternate_and_keep_their_columns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", ""), (1, 2, "user", "Still there?", ""), (1, 3, "assistant", "Yes.", "")], SCHEMA)
    repaired = repair_conversations(turns)
    assert repaired.columns == ["conv_id", "turn", "role", "text", "place", "edit", "cost", "fault", "out_of_order"]
    assert [tuple(r)[1:4] + (r["edit"], r["out_of_order"]) for r in repaired.orderBy("place").collect()] == [
        (0, "user", "Hi.", "D", False), (2, "user", "Still there?", "K", True), (3, "assistant", "Yes.", "K", False),
    ]
    assert repair_conversations(turns.limit(0)).count() == 0
    assert repair_summaries(repair_conversations(turns.limit(0))).count() == 0
