"""Conversation repair against trying every sequence of edits, on turns made up for the test."""

import hashlib
import random
import re
from functools import lru_cache

from cardmart.llm.dialogues import repair_plans, repair_report, repaired_turns

TURNS = "conv_id long, turn long, role string, text string, audit string"
NEXT = {"": "user", "system": "user", "user": "assistant", "assistant": "user"}


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        bare = text.strip(" \t\n\x0b\f\r")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(turns, found):
    """Least cost and first audit over all sequences of edits, with the turns that they leave."""
    @lru_cache(maxsize=None)
    def rest(at, last, inserted):
        options = [(0, "", ())] if at == len(turns) and last in ("", "assistant") else []

        def take(cost, edit, onward, *left):
            if onward:
                options.append((cost + onward[0], edit + onward[1], (*left, *onward[2])))

        if inserted < 2:
            take(3, "I", rest(at, NEXT[last], inserted + 1), (NEXT[last], ""))
        if at < len(turns):
            role, text = turns[at]
            extra = 3 if found[at] == "truncated" else 0
            take(4, "D", rest(at + 1, last, 0))
            if found[at] not in ("blank", "duplicate"):
                take(3 + extra, "R", rest(at + 1, NEXT[last], 0), (NEXT[last], text))
                if role == NEXT[last] or (role, last) == ("system", ""):
                    take(extra, "K", rest(at + 1, role, 0), (role, text))
        return min(options) if options else None

    return rest(0, "", 0)


def conversations():
    rng = random.Random(8)
    for conv in range(300):
        turns = [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]), rng.choice(["Yes.", "No!", "And then", " \n", "", "Ça?\t"]))
                 for _ in range(rng.randint(1, 9))]
        yield conv, turns


def test_repairs_equal_trying_everything(spark):
    wanted, rows, left = {}, [], {}
    for conv, turns in conversations():
        rows += [(conv, 3 * at if at else None, role, text, "extra") for at, (role, text) in enumerate(turns)]
        found = faults(turns)
        cost, audit, repaired = cheapest(tuple(turns), tuple(found))
        initials = [role[0] for role, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
        numbers = [3 * at for at in range(1, len(turns))]
        gaps = numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0
        lines = "\n".join(f"{role}:{text}" for role, text in repaired)
        wanted[conv] = (gaps, *map(found.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(lines.encode()).hexdigest())
        left[conv] = list(repaired)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired))
    docs = spark.createDataFrame(rows, TURNS).repartition(4)
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(docs).collect()}
    assert got == wanted

    turns = repaired_turns(docs, repair_plans(docs, block=100)).orderBy("conv_id", "turn").collect()
    for conv, repaired in left.items():
        assert [(r.role, r.text) for r in turns if r.conv_id == conv] == repaired


def test_nulls_and_empty_tables(spark):
    rows = [(1, None, None, None, None), (1, None, "user", "Hello.", None), (None, 2, "user", "Lost.", None)]
    (row,) = repair_report(spark.createDataFrame(rows, TURNS)).collect()
    assert (row.conv_id, row.gaps, row.blank, row.audit, row.cost) == (1, 0, 1, "DKI", 7)
    assert repair_report(spark.createDataFrame([], TURNS)).count() == 0
