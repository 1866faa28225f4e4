"""Conversation repair against a plain search over all edits, on made-up conversations."""

import functools
import random

import pytest

from starhouse.llm import turns

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def slow_repair(rows: list[tuple[str, str]]) -> dict:
    """Counts, cheapest edits and repaired turns of ordered (role, text) rows."""
    faults, seen = [], set()
    for role, text in rows:
        fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else "" if text.strip()[-1] in ".!?" else "truncated"
        faults.append(fault)
        seen.add((role, text))

    @functools.cache
    def best(i: int, last: str, inserts: int):
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []

        def go(cost, letter, i, last, inserts, turn):
            rest = best(i, last, inserts)
            if rest:
                found.append((cost + rest[0], letter + rest[1], turn + rest[2]))

        if inserts < 2:
            for role in "ua":
                if role in NEXT[last]:
                    go(2, "I", i, role, inserts + 1, ((turns.NAMES[role], ""),))
        if i < len(rows):
            go(3, "D", i + 1, last, 0, ())
            if faults[i] not in ("blank", "duplicate"):
                short, (role, text) = faults[i] == "truncated", rows[i]
                if role[:1] and role[:1] in NEXT[last]:
                    go(short, "K", i + 1, role[:1], 0, (rows[i],))
                for new in "ua":
                    if new in NEXT[last]:
                        go(2 + short, "R", i + 1, new, 0, ((turns.NAMES[new], text),))
        return min(found, default=None)

    cost, audit, left = best(0, "", 0)
    pairs = [a[:1] + b[:1] for (a, _), (b, _) in zip(rows, rows[1:])]
    counts = {f: faults.count(f) for f in ("blank", "duplicate", "truncated")}
    return counts | {"illegal": sum(p not in turns.LEGAL for p in pairs), "cost": cost, "audit": audit, "turns": list(left)}


@pytest.mark.parametrize("part_turns", [3, turns.PART_TURNS])
def test_repair_equals_a_search_over_all_edits(spark, part_turns):
    rng = random.Random(5)
    made = {}
    for conv in range(150):
        roles = rng.choices(["user", "assistant", "system", "tool", None, ""], [9, 9, 2, 1, 1, 1], k=rng.randint(1, 14))
        texts = rng.choices(["Yes.", "No!", "cut sh", "ok?  \n", " \t", "", None, "one.", "two.", "three."], k=len(roles))
        made[conv] = [(rng.choice([None, i, i, i, i + 2]), r, t) for i, (r, t) in enumerate(zip(roles, texts))]
    made[None] = [(0, "user", "Hello."), (1, "assistant", "Hello.")]
    made[999] = [(7, "user", "Again.")] * 50
    rows = [(conv, *turn, "other") for conv, all_turns in made.items() for turn in all_turns]
    rng.shuffle(rows)
    found = {r["conv_id"]: r for r in turns.repair(spark.createDataFrame(rows, SCHEMA), part_turns=part_turns).collect()}
    assert set(found) == set(made)
    for conv, all_turns in made.items():
        plain = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in all_turns]
        plain.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
        numbers = [t for t, _, _ in plain if t is not None]
        expected = slow_repair([row[1:] for row in plain])
        expected["gaps"] = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        got = found[conv].asDict() | {"turns": [tuple(t) for t in found[conv]["turns"]]}
        assert {k: got[k] for k in expected} == expected


def test_long_conversation_and_empty_table(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", f"Number {i}.", None) for i in range(5000)]
    found = turns.repair(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.cost, r.illegal, r.gaps) for r in found] == [(4, 0, 0)]
    assert found[0].audit == "I" + "K" * 5000 + "I" and len(found[0].turns) == 5002
    assert turns.repair(spark.createDataFrame([], SCHEMA)).count() == 0
