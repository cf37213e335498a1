"""Conversation repair against all possible edits of short conversations."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from cyclestar.llm.conversation_repair import repair, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, fault string, step string"
VALID = re.compile(r"(s?(ua)+)?")


def faults_of(turns: list[tuple]) -> list[str | None]:
    out = []
    for i, turn in enumerate(turns):
        said = turn[1].rstrip(" \t\n\x0b\x0c\r")
        out.append("blank" if not said else "duplicate" if turn in turns[:i] else
                   None if said[-1] in ".!?" else "truncated")
    return out


def cheapest(turns: list[tuple]) -> tuple:
    """(cost, audit, repaired turns), trying every edit of every turn and up to two insertions anywhere."""
    given = [("I", role, "", 5) for role in ("user", "assistant")]
    gap = [[], *([i] for i in given), *([i, j] for i in given for j in given)]
    columns = []
    for (role, text), fault in zip(turns, faults_of(turns)):
        extra = 5 if fault == "truncated" else 0
        options = [("D", None, text, 2)]
        if fault not in ("blank", "duplicate"):
            options += [("K", role, text, extra), ("R", "user", text, 1 + extra), ("R", "assistant", text, 1 + extra)]
        columns += [gap, [[option] for option in options]]
    best = None
    for choice in itertools.product(*columns, gap):
        edits = [edit for part in choice for edit in part]
        if not VALID.fullmatch("".join(role[:1] for _, role, _, _ in edits if role is not None)):
            continue
        key = (sum(edit[3] for edit in edits), "".join(edit[0] for edit in edits),
               [(role, text) for kind, role, text, _ in edits if kind != "D"])
        best = min(best, key) if best else key
    return best


def test_equals_all_edits(spark):
    rng = random.Random(3)
    roles, texts = ["user", "assistant", "system", "tool"], ["Yes.", "No!", "cut", " ", "Ünd? \n"]
    conversations = {i: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.choice([1, 2, 3, 3]))]
                     for i in range(60)}
    rows = [(i, number, *turn, "x", "y") for i, turns in conversations.items() for number, turn in enumerate(turns)]
    rng.shuffle(rows)
    got = {row.conv_id: row for row in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == set(conversations)
    for i, turns in conversations.items():
        cost, audit, repaired = cheapest(turns)
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode()).hexdigest()
        assert (got[i].cost, got[i].audit, got[i].repaired_sha256) == (cost, audit, digest), turns
        faults = faults_of(turns)
        assert [got[i][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in
                                                                           ("blank", "duplicate", "truncated")]
        pairs = [a[0][0] + b[0][0] for a, b in zip(turns, turns[1:])]
        assert got[i].illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)


def test_ties_compare_whole_histories():
    """Long conversations against a search that keeps every survivor's edits as text."""
    rng = random.Random(11)
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    given = {"": "u", "s": "u", "u": "a", "a": "u"}
    for _ in range(200):
        turns = [{"conv_id": 1, "turn": i, "role": rng.choice(["user", "assistant", "system", "x"]), "text": "",
                  "fault": rng.choice([None, None, "truncated", "blank"]), "illegal": False} for i in range(40)]
        best = {"": (0, "")}
        for turn in turns:
            new = {}
            for last, (cost, audit) in best.items():
                for base, role, letters in ((cost, last, audit), (cost + 5, given[last], audit + "I")):
                    extra = 5 if turn["fault"] == "truncated" else 0
                    options = [(role, 2, "D")]
                    if turn["fault"] != "blank":
                        options.append((given[role], 1 + extra, "R"))
                        if turn["role"][0] in follows[role]:
                            options.append((turn["role"][0], extra, "K"))
                    for end, more, letter in options:
                        new[end] = min(new.get(end, (1 << 30, "")), (base + more, letters + letter))
            best = new
        ends = [best[s] for s in ("", "a") if s in best] + [(c + 5, a + "I") for c, a in [best["u"]] if "u" in best]
        edits = list(repair(iter(turns)))
        assert (sum(e["cost"] for e in edits), "".join(e["edit"][0] for e in edits)) == min(ends)


def test_certain_edits_leave_early():
    """A clean conversation is repaired while it is read, with few turns held."""
    read = 0

    def turns():
        nonlocal read
        for i in range(10_000):
            read = i
            yield {"conv_id": 1, "turn": i, "role": ("user", "assistant")[i % 2], "text": "a.", "fault": None,
                   "illegal": False}

    waiting = [read - edit["turn"] for edit in repair(turns())]
    assert len(waiting) == 10_000 and max(waiting) < 20


def test_gaps_nulls_and_empty_tables(spark):
    rows = [(1, None, "user", "Hi.", "", ""), (1, 3, "assistant", "Yes.", "", ""), (1, 7, None, "So.", "", ""),
            (1, 7, "user", None, "", ""), (2, None, None, None, "", ""), (None, 1, "user", "Hi.", "", "")]
    got = {row.conv_id: row for row in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[1].gaps, got[1].audit, got[1].blank) == (3, "KKDD", 1)
    assert (got[2].gaps, got[2].audit, got[2].cost) == (0, "D", 2)
    assert got[None].audit == "D"
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []


def test_repaired_turns_keep_their_texts(spark):
    rows = [(1, 0, "assistant", "One.", "", ""), (1, 1, "assistant", "Two.", "", "")]
    edits = repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("step").collect()
    assert [(e.step, e.edit, e.turn, e.role, e.text) for e in edits] == [
        (0, "Rerole", 0, "user", "One."), (1, "Keep", 1, "assistant", "Two.")]
