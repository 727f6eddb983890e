"""Conversation repair against all possible edits, and against a plain account of the faults."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from fareline.llm.conversation_repair import repair_report, shared_pairs
from fareline.llm.repair_grammar import LETTERS, cheapest_edits, grammar_matrices

SCHEMA = "conv_id long, turn long, role string, text string, cost string, audit string"
LEGAL = re.compile("(s?(ua)+)?")


def roles_after(edits: str, letters: str) -> str | None:
    """The role initials that edits give, or None if they are not legal."""
    size, out, at = len(edits) - edits.count("D"), "", 0
    for edit in edits:
        if edit == "K":
            out += letters[at].lower()
        elif edit in "RI":
            out += "ua"[(len(out) - size) % 2]
        at += edit != "I"
    return out if LEGAL.fullmatch(out) else None


def brute_force(letters: str) -> tuple[int, str]:
    found = []
    for kinds in itertools.product("KRD", repeat=len(letters)):
        if any(k != "D" and x == "x" for k, x in zip(kinds, letters, strict=True)):
            continue
        cut = sum(3 for k, x in zip(kinds, letters, strict=True) if k != "D" and x.isupper())
        for inserts in itertools.product(range(3), repeat=len(letters) + 1):
            edits = "".join("I" * n + k for n, k in zip(inserts, [*kinds, ""], strict=True))
            if roles_after(edits, letters) is not None:
                found.append((cut + 4 * kinds.count("D") + 3 * kinds.count("R") + 3 * sum(inserts), edits))
    return min(found)


def test_cheapest_edits_match_all_edits():
    known = grammar_matrices([])
    short = ["".join(x) for size in range(3) for x in itertools.product(LETTERS, repeat=size)]
    longer = ["".join(random.Random(i).choices(LETTERS, k=3)) for i in range(90)]
    for letters in short + longer:
        assert cheapest_edits(letters, known) == brute_force(letters), letters


def test_shared_pairs_do_not_change_repairs(spark):
    rng = random.Random(3)
    sequences = ["".join(rng.choices(LETTERS, [9, 90, 90, 2, 1, 9, 9, 1, 9], k=rng.randrange(60))) for _ in range(200)]
    packed, rules = shared_pairs(spark.createDataFrame([(s,) for s in sequences], "letters string"))
    known, plain = grammar_matrices(rules), grammar_matrices([])
    found = packed.collect()
    assert len(found) == 200 and len(rules) > 40 and sum(len(r.packed) for r in found) * 2 < sum(map(len, sequences))
    for row in found:
        assert cheapest_edits(row.packed, known) == cheapest_edits(row.letters, plain)


def plain_report(turns: list[tuple]) -> tuple:
    """Faults and repair of one conversation whose turns are given in order."""
    turns = [(t, " " if role is None else role, " " if text is None else text) for _, t, role, text in turns]
    counts, letters = dict.fromkeys(["blank", "duplicate", "truncated"], 0), ""
    for i, (_, role, text) in enumerate(turns):
        seen = (role, text) in [t[1:] for t in turns[:i]]
        end = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not end else "duplicate" if seen else "truncated" if end[-1] not in ".!?" else None
        if fault:
            counts[fault] += 1
        letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
        letters += "x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, edits = cheapest_edits(letters, grammar_matrices([]))
    lines, at = [], 0
    initials = roles_after(edits, letters)
    for edit in edits:
        if edit != "D":
            name = turns[at][1] if edit == "K" else {"u": "user", "a": "assistant"}[initials[len(lines)]]
            lines.append(f"{name}:{'' if edit == 'I' else turns[at][2]}")
        at += edit != "I"
    return (gaps, *counts.values(), illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_report_matches_a_plain_account(spark):
    # Made-up chat turns with random faults.
    rng = random.Random(5)
    conversations = {None: [(None, 0, "user", "Hello."), (None, 1, "assistant", "Hi.")], 1: [(1, None, None, None), (1, 3, "user", "")]}
    for conv in range(2, 60):
        size = rng.randrange(1, 12) if conv != 9 else 9000
        conversations[conv] = [
            (conv, turn, rng.choice(["user", "assistant", "system", "tool", "", None]) if rng.random() < 0.2 else ("user", "assistant")[turn % 2], rng.choice(["Yes.", "No?", "why", " \n", "é!\n", None, "x" * 9000 + "."]) if rng.random() < 0.3 else f"{conv} {turn}!")
            for turn in sorted(rng.sample(range(size + 3), size))
        ]
    rows = [(*turn, "clash", "clash") for turns in conversations.values() for turn in turns]
    rng.shuffle(rows)
    more = spark.createDataFrame([(2,), (77,)], "conv_id long")
    found = {r[0]: tuple(r[1:]) for r in repair_report(spark.createDataFrame(rows, SCHEMA), more).collect()}
    wanted = {conv: plain_report(turns) for conv, turns in conversations.items()}
    assert found == wanted | {77: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}


def test_repeated_rows_are_duplicates_and_empty_tables_give_nothing(spark):
    rows = [(1, 0, "user", "Hello.", "", "")] * 3 + [(1, 1, "assistant", "Hi.", "", "")]
    found = repair_report(spark.createDataFrame(rows, SCHEMA)).collect()[0]
    assert (found.duplicate, found.audit, found.cost) == (2, "KDDK", 8)
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
