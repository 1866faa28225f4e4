"""Repair of conversations whose turns do not alternate.

A conversation should be an optional system turn followed by pairs of a user and an
assistant turn.  Its turns are aligned (Wagner and Fischer) to every feasible length
of that pattern, within a band (Ukkonen) set by the cheapest alignment so far, and
the edit scripts traced back are compared.

Long conversations are cut into parts of PART_TURNS turns.  A part is aligned once
for each role it may follow and end with, in parallel with all others; only these
few scripts a part, not the turns, come together to choose the cheapest chain.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.llm.staging import stage

PART_TURNS = 64
#: Cost of each edit: delete, insert, keep, give another role.  A truncated turn that stays costs one more.
DELETE, INSERT, KEEP, REROLE = 3, 2, 0, 2
NEVER = 1 << 60
SPACE = "\t\n\x0b\x0c\r "
NAMES = {"u": "user", "a": "assistant"}
#: Pairs of role initials that may stand side by side.
LEGAL = {"su", "ua", "au"}
PART = {
    "key": "string", "part": "long", "marks": "string", "kept": "array<struct<role: string, text: string>>", "initials": "string",
    "illegal": "long", "blank": "long", "duplicate": "long", "truncated": "long",
}


def _drift(x: int) -> int:
    """Least cost of making a script's output longer (x > 0) or shorter than its input."""
    return INSERT * x if x > 0 else -DELETE * x


def aligned(turns: str, target: str, limit: int) -> tuple[int, str] | None:
    """Cheapest script from ``turns`` to ``target``, the least in ASCII order, if it costs at most ``limit``.

    Turns are role initials, in upper case if truncated.  No script ends in an insert.
    """
    n, m = len(turns), len(target)
    band = [k for k in range(-n, m + 1) if _drift(k) + _drift(m - n - k) <= limit]
    if not band:
        return None
    low, width = band[0], band[-1] - band[0] + 1
    # costs[i][k]: from turn i and target letter i + low + k on, to the end.
    costs = [[NEVER] * (width + 1) for _ in range(n + 1)]
    costs[n][m - n - low] = 0
    for i in range(n - 1, -1, -1):
        here, after = costs[i], costs[i + 1]
        initial, short = turns[i].lower(), turns[i].isupper()
        for k in range(min(width - 1, m - i - low), max(-1, -i - low - 1), -1):
            best = DELETE + after[k - 1] if k else NEVER
            j = i + low + k
            if j < m:
                if target[j] == initial:
                    best = min(best, KEEP + short + after[k])
                elif target[j] != "s":
                    best = min(best, REROLE + short + after[k])
                if target[j] != "s":
                    best = min(best, INSERT + here[k + 1])
            here[k] = best
    if not 0 <= -low < width or costs[0][-low] > limit:
        return None
    i, k, script = 0, -low, []
    while i < n:
        left, j = costs[i][k], i + low + k
        if k and left == DELETE + costs[i + 1][k - 1]:
            script.append("D")
            i, k = i + 1, k - 1
        elif j < m and target[j] != "s" and left == INSERT + costs[i][k + 1]:
            script.append("I")
            k += 1
        else:
            script.append("K" if target[j] == turns[i].lower() else "R")
            i += 1
    return costs[0][-low], "".join(script)


@functools.lru_cache(maxsize=50_000)
def scripts(turns: str) -> list[tuple[str, str, int, str]]:
    """(role before, last role after, cost, script) of the cheapest way from each role to each role.

    Roles are initials; '' stands before a conversation's first turn.
    """
    n = len(turns)
    found = [(role, role, DELETE * n, "D" * n) for role in ("", "s", "u", "a")]
    for first, before in (("s", ("",)), ("u", ("", "s", "a")), ("a", ("u",))):
        if first == "s" and "s" not in turns.lower():
            continue
        pattern = ("s" if first == "s" else "") + ("au" if first == "a" else "ua") * (2 * n + 4)
        for last in ("s", "u", "a"):
            best = (DELETE * n + 2 * INSERT, "~")
            for size in sorted(range(1, 3 * n + 3), key=lambda size: _drift(size - n)):
                if _drift(size - n) > best[0]:
                    break
                if pattern[size - 1] == last:
                    best = min(best, aligned(turns, pattern[:size], best[0]) or best)
            if best[1] != "~":
                found += [(role, last, *best) for role in before]
    return found


def woven(marks: str, script: str) -> str:
    """``script`` of the turns that may stay, with a D for every turn that has to go, as early as possible."""
    out, at = [], 0
    for mark in marks:
        if mark == "D":
            out.append("D")
            continue
        while script[at] == "I":
            out.append("I")
            at += 1
        out.append(script[at])
        at += 1
    return "".join(out) + script[at:]


def repaired(before: str, turns: str, script: str) -> tuple[list[str | None], list[int | None]]:
    """New role (None: its own) and place among ``turns`` (None: inserted) of every turn left by ``script``."""
    roles, places, at = [], [], 0
    for edit in script:
        if edit in "IR":
            before = "a" if before == "u" else "u"
        elif edit == "K":
            before = turns[at].lower()
        if edit != "D":
            roles.append(None if edit == "K" else NAMES[before])
            places.append(None if edit == "I" else at)
        at += edit != "I"
    return roles, places


class _Part:
    """Turns next to each other, as they are read."""

    def __init__(self, key: str, number: int):
        self.key, self.number, self.size = key, number, 0
        self.marks, self.kept, self.initials, self.illegal = [], [], "", 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}

    def add(self, role: str, text: str, fault: str, copies: int) -> None:
        self.size += 1
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        if self.initials:
            self.illegal += self.initials[-1] + initial not in LEGAL
        self.illegal += copies - 1
        self.initials = (self.initials or initial)[0] + initial
        stays = fault in ("", "truncated")
        self.faults["duplicate" if stays else fault] += copies - stays
        if stays:
            self.faults["truncated"] += fault != ""
            self.marks.append(initial.upper() if fault else initial)
            self.kept.append({"role": role, "text": text})
        self.marks.append("D" * (copies - stays))

    def row(self) -> tuple:
        return self.key, self.number, "".join(self.marks), self.kept, self.initials, self.illegal, *self.faults.values()


def _parts(frames: Iterator[pd.DataFrame], part_turns: int) -> Iterator[pd.DataFrame]:
    """Parts of the conversations of a sorted partition, numbered in its order."""
    part, number = None, TaskContext.get().partitionId() << 33
    for frame in frames:
        done = []
        for key, *turn in zip(*(frame[c] for c in ("key", "role", "text", "fault", "copies"))):
            if part is None or part.key != key or part.size == part_turns:
                done += [part.row()] if part else []
                part, number = _Part(key, number), number + 1
            part.add(*turn)
        yield pd.DataFrame(done, columns=list(PART))
    if part:
        yield pd.DataFrame([part.row()], columns=list(PART))


def _chosen(parts: list) -> Iterator[tuple]:
    """The cheapest chain of scripts through a conversation's parts, the least in ASCII order."""
    # From every role on, to the end: the closing inserts, then the best script of each part.
    onward = {"": (0, ""), "a": (0, ""), "u": (INSERT, "I"), "s": (2 * INSERT, "II")}
    closing, steps = {role: script for role, (_, script) in onward.items()}, []
    costs = {role: cost for role, (cost, _) in onward.items()}
    for part in reversed(parts):
        best = {}
        for before, last, cost, script in scripts(part.marks.replace("D", "")):
            best[before] = min(best.get(before, (NEVER,)), (cost + costs[last], script, last, cost))
        steps.append(best)
        costs = {role: step[0] for role, step in best.items()}
    before, initials = "", ""
    for part, best in zip(parts, reversed(steps)):
        _, script, last, cost = best[before]
        if part is parts[-1]:
            cost, script = cost + INSERT * len(closing[last]), script + closing[last]
        turns = part.marks.replace("D", "")
        edge = bool(initials) and initials[-1] + part.initials[0] not in LEGAL
        yield part.part, cost + DELETE * part.marks.count("D"), woven(part.marks, script), part.illegal + edge, *repaired(before, turns, script)
        before, initials = last, part.initials


def _choose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Scripts for the parts of a partition sorted by conversation and part."""
    columns, parts = ["part", "cost", "audit", "illegal", "roles", "places"], []
    for frame in frames:
        done = []
        for row in frame.itertuples(index=False):
            if parts and parts[-1].key != row.key:
                done += _chosen(parts)
                parts = []
            parts.append(row)
        yield pd.DataFrame(done, columns=columns)
    if parts:
        yield pd.DataFrame(list(_chosen(parts)), columns=columns)


def repair(
    conversations: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text",
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits that repair it, and the repaired turns.

    Turns are taken by ``turn_column``, NULL first, then role and text.  ``gaps``
    counts the turn numbers missing between the first and the last.  ``blank``,
    ``duplicate`` (role and text seen earlier in the conversation) and ``truncated``
    (no sentence end) count turns by their first fault; ``illegal`` counts neighbours
    whose roles may not follow each other.  ``audit`` has a letter per edit: K keep,
    R change the role, D delete, I insert an empty turn.  ``turns`` holds (role, text).
    NULL roles and texts are read as one space, and a NULL id is a conversation of
    its own.  Other columns are not read; an empty table gives no row.
    """
    key = F.to_json(F.struct(F.col(id_column).alias("id"))).alias("key")
    turns = conversations.select(
        key, F.col(turn_column).alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(n) for c, n in ((role_column, "role"), (text_column, "text")))
    )
    # Copies of a turn become one row before they are shuffled.
    turns = turns.groupBy(*turns.columns).agg(F.count("*").alias("copies"))
    seen = Window.partitionBy("key", "role", "text").orderBy("turn")
    turns = turns.withColumn("fault", _fault(F.row_number().over(seen) > 1))
    # A range of sorted turns a task: a long conversation is spread over several.
    ordered = turns.repartitionByRange("key", "turn", "role").sortWithinPartitions("key", "turn", "role", "text")
    parts = stage(ordered.mapInPandas(functools.partial(_parts, part_turns=part_turns), ", ".join(map(" ".join, PART.items()))), "turns")
    edits = parts.select("key", "part", "marks", "initials", "illegal").repartition("key").sortWithinPartitions("key", "part").mapInPandas(
        _choose, "part long, cost long, audit string, illegal long, roles array<string>, places array<int>"
    )
    left = F.transform(
        F.arrays_zip("roles", "places"),
        lambda t: F.struct(
            F.coalesce(t["roles"], F.get("kept", t["places"])["role"]).alias("role"),
            F.coalesce(F.get("kept", t["places"])["text"], F.lit("")).alias("text"),
        ),
    )
    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    repaired_parts = parts.drop("illegal").join(edits, "part").withColumn("turns", left)
    found = repaired_parts.groupBy("key").agg(
        *(F.sum(c).alias(c) for c in counts), F.sort_array(F.collect_list(F.struct("part", "audit", "turns"))).alias("parts")
    )
    missing = F.max(turn_column) - F.min(turn_column) + 1 - F.count_distinct(turn_column)
    gaps = conversations.groupBy(id_column).agg(F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"))
    return gaps.select(F.col(id_column).alias("id"), "gaps", key).join(found, "key").select(
        F.col("id").alias(id_column), "gaps", *counts, F.array_join("parts.audit", "").alias("audit"), F.flatten("parts.turns").alias("turns")
    )


def _fault(repeated: Column) -> Column:
    """First fault of a turn: blank, duplicate, truncated or '' for none."""
    rest = F.rtrim("text", F.lit(SPACE))
    return (
        F.when(rest == "", "blank").when(repeated, "duplicate").when(F.right(rest, F.lit(1)).isin(".", "!", "?"), "").otherwise("truncated")
    )
