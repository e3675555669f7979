"""Conversation repair against trying every edit; all turns are made up for the test."""
import hashlib
import random
import re

import pytest

from pageloom.llm import conversations
from pageloom.llm.conversations import audit_conversations, repair_conversations


def _turns():
    rng = random.Random(8)
    rows = [(conv, turn if rng.random() < 0.95 else None, rng.choice(["system", "user", "assistant", "user", "tool", None]),
             rng.choice(["Yes.", "No!", "and so", "Why? \n", " \t", "", None, "Good."]))
            for conv in range(120) for turn in range(rng.randrange(1, 6))]
    return rows + [(500, 3, "user", "Hi."), (500, 3, "user", "Hi."), (501, 0, "user", "x" * 300_000 + "."),
                   (502, 9, "system", "Be kind."), (503, None, None, None)]


def _faults(rows):
    seen = set()
    for _, _, role, text in rows:
        rest = (text or "").strip(" \t\n\x0b\f\r")
        yield ("blank" if not rest else "duplicate" if (role, text) in seen
               else "truncated" if rest[-1] not in ".!?" else None)
        seen.add((role, text))


def _cheapest(rows, faults):
    """The cheapest edits of all, the first of them in the alphabet."""
    best = (99, "", [])

    def extend(i, cost, edits, lines):
        nonlocal best
        if cost > best[0]:
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(line[0][:1] or "?" for line in lines)):
            best = min(best, (cost, edits, lines))
        for role in ("user", "assistant"):
            if cost + 2 <= best[0] and len(edits) < 2 * len(rows) + 3:
                extend(i, cost + 2, edits + "I", [*lines, (role, "")])
        if i == len(rows):
            return
        _, _, old, text = rows[i]
        extend(i + 1, cost + 3, edits + "D", lines)
        if faults[i] not in ("blank", "duplicate"):
            late = faults[i] == "truncated"
            extend(i + 1, cost + late, edits + "K", [*lines, (old or "", text)])
            for role in ("user", "assistant"):
                extend(i + 1, cost + 2 + late, edits + "R", [*lines, (role, text)])

    best = (3 * len(rows), "D" * len(rows), [])
    extend(0, 0, "", [])
    return best


@pytest.fixture(params=[16 << 20, 300])
def held_bytes(request, monkeypatch):
    """With room for one or two turns only, the others wait in a file."""
    monkeypatch.setattr(conversations, "_HELD_BYTES", request.param)


def test_repairs_are_the_cheapest(spark, held_bytes):
    table = spark.createDataFrame([(*r, 1) for r in _turns()], "conv_id long, turn int, role string, text string, edit int")
    found = {r.conv_id: r for r in audit_conversations(table).collect()}
    edits = repair_conversations(table).collect()
    groups = {}
    for row in _turns():
        groups.setdefault(row[0], []).append(row)
    assert found.keys() == groups.keys()
    for conv, rows in groups.items():
        rows.sort(key=lambda r: (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] is not None, r[3] or ""))
        faults = list(_faults(rows))
        cost, audit, lines = _cheapest(rows, faults)
        turns = [r[1] for r in rows if r[1] is not None]
        initials = [(r[2] or "")[:1] for r in rows]
        text = "\n".join(f"{role}:{text}" for role, text in lines)
        assert tuple(found[conv])[1:] == (
            max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, faults.count("blank"),
            faults.count("duplicate"), faults.count("truncated"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256(text.encode()).hexdigest()), rows
        own = sorted((e for e in edits if e.conv_id == conv), key=lambda e: e.position)
        assert "".join(e.edit for e in own) == audit
        assert [(e.role, e.text) for e in own if e.role] == lines


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert audit_conversations(empty).count() == repair_conversations(empty).count() == 0
