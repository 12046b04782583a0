"""Repair of conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import heapq

import numpy as np
import pytest

from tunecast.llm import conversations, edit_paths

SPACES = " \t\n\x0b\x0c\r"
COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")


def plain_repair(rows):
    """(gaps, ..., digest) of one conversation of (turn, role, text), from the cheapest and then least string of edits."""
    faults, seen = [], set()
    for _, role, text in rows:
        said = text.strip(SPACES)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:  # roles so far: "" at the start, else the initial of the last one
        cost, audit, at, last, out = heapq.heappop(queue)
        if at == len(rows) and last in ("", "a"):
            break
        if (at, last) in done:
            continue
        done.add((at, last))
        following = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + 5, audit + "I", at, following[0], (*out, f"{following}:")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, last, out))
            if faults[at] not in ("blank", "duplicate"):
                more = cost + 5 * (faults[at] == "truncated")
                heapq.heappush(queue, (more + 1, audit + "R", at + 1, following[0], (*out, f"{following}:{text}")))
                if role[:1] == following[0] or (role[:1] == "s" and not last):
                    heapq.heappush(queue, (more, audit + "K", at + 1, role[0], (*out, f"{role}:{text}")))
    turns = {t for t, *_ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:], strict=False)]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


@pytest.fixture(scope="module")
def made_up(spark):
    """Conversations made up for the test: every mix of roles and faults, some long."""
    rng = np.random.default_rng(7)
    texts = ["Yes.", "No!", "Well?", "cut off", "", " \n", "Same.", "end. ", "x", "Ünï…"]
    rows = []
    for conv in range(400):
        length = int(rng.integers(1, 12)) if conv % 50 else 300
        turn = 0
        for _ in range(length):
            turn += int(rng.integers(1, 3))
            role = rng.choice(["user", "assistant", "system", "tool", ""], p=[0.42, 0.42, 0.08, 0.05, 0.03])
            text = str(rng.choice(texts)) if rng.random() < 0.5 else f"Number {turn}."
            rows += [(conv, turn, str(role), text)] * (2 if rng.random() < 0.1 else 1)
    return rows


@pytest.mark.parametrize("piece_bits", [17, 3])
def test_repairs_equal_a_search(spark, made_up, monkeypatch, piece_bits):
    monkeypatch.setattr(conversations, "_PIECE_BITS", piece_bits)
    df = spark.createDataFrame(made_up, "conv long, turn long, role string, text string").repartition(3)
    edits = conversations.repair_conversations(df, "conv", "turn", "role", "text")
    got = {r.conv: tuple(r[c] for c in COLUMNS) for r in conversations.report(edits, df.select("conv")).collect()}
    by_conv = {}
    for conv, *row in made_up:
        by_conv.setdefault(conv, []).append(tuple(row))
    assert got.keys() == by_conv.keys()
    for conv, rows in by_conv.items():
        assert got[conv] == plain_repair(rows), rows


def test_edits_show_the_repaired_turns(spark):
    # A conversation made up for the test.
    rows = [("c", 0, "user", "Hi."), ("c", 1, "user", "Are you there?"), ("c", 2, "assistant", ""), ("c", 3, "assistant", "Yes."), ("c", 9, "user", "Bye.")]
    df = spark.createDataFrame(rows, "text string, turn int, conv string, at string")
    edits = conversations.repair_conversations(df, "text", "turn", "conv", "at").orderBy("at", "step").collect()
    assert [(r.edit, r.role, r.text) for r in edits] == [
        ("K", "user", "Hi."), ("R", "assistant", "Are you there?"), ("D", None, None), ("R", "user", "Yes."), ("R", "assistant", "Bye.")]


def test_nulls_ties_and_conversations_without_rows(spark):
    rows = [(None, None, None, None), (1, None, "user", "First."), (1, 5, "assistant", "Second."), (1, 5, "assistant", "Second."), (2, None, "user", "First."), (2, 0, "user", "First.")]
    df = spark.createDataFrame(rows, "conv long, turn long, role string, text string")
    wanted = spark.createDataFrame([(None,), (1,), (2,), (3,), (3,)], "conv long")
    got = {r.conv: tuple(r[c] for c in COLUMNS[:-1]) for r in conversations.report(conversations.repair_conversations(df, "conv", "turn", "role", "text"), wanted).collect()}
    assert got == {None: (0, 1, 0, 0, 0, 2, "D"), 1: (0, 0, 1, 0, 1, 2, "KKD"), 2: (0, 0, 1, 0, 1, 4, "DD"), 3: (0, 0, 0, 0, 0, 0, "")}
    assert conversations.repair_conversations(df.where("conv = 9"), "conv", "turn", "role", "text").count() == 0


def test_long_parts_cost_the_same_as_their_rows():
    kinds = np.random.default_rng(1).integers(0, 12, 1000)
    costs, after = edit_paths.span_costs(kinds, np.full(1000, 1000)), edit_paths.END
    for at in range(999, -1, -1):
        after = (edit_paths.STEPS[kinds[at]] + after).min(axis=1)
        assert ((costs[at] + edit_paths.END).min(axis=1) == after).all()
