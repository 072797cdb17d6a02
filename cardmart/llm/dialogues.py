"""Repair of chat conversations with damaged turns.

A sound conversation is empty, or an optional system turn and then user and
assistant in turn, ending with the assistant. Damaged ones are mended by the
cheapest edits: keep a turn, give it another role, delete it, or insert an
empty one. Blank and repeated turns are always deleted.

The least cost to the end is found for every place and every role that may come
next. Often several edit sequences cost the same; then the one whose initials
sort first is taken. Edits that keep to a least cost link the places into paths, and the
paths are ranked by their first letter, then their first two, four, eight and
so on, each time from the ranks and pointers of half that length. The ranks
choose where a path starts, and the doubled pointers lay it out, for all
conversations of a block at once.

Paths need a few numbers of each turn, not its text. The texts are read once
more in order, as a stream, so the length of a conversation is not bound by
a task's memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.llm.storage import WORD_BREAKS, let_workers_import, stored

#: What an edit costs. A truncated turn that stays costs ``TRUNCATED`` more.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
NEVER = 1 << 40
#: Stands for a null turn number, which comes before all others.
UNNUMBERED = -(1 << 63)
#: Rows that a task hands on at once.
ROWS = 2_000

#: What comes next: the system turn; a user turn; a user turn or the end; an assistant turn.
SYSTEM, USER, USER_OR_END, ASSISTANT = range(4)
#: For each of these, the state after the turn it waits for.
AFTER = np.array([USER, ASSISTANT, ASSISTANT, USER_OR_END])
#: For each of these, the initial of the role it waits for.
AWAITED = np.frombuffer(b"suua", dtype=np.uint8)
#: Edits by their initials in ASCII order; 0 stands for the end.
EDITS = np.frombuffer(b"\0DIKR", dtype=np.uint8)

REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)


def least_costs(keep: np.ndarray, delete_only: np.ndarray, truncated: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The least cost to a sound end, by place (one more than turns for each conversation) and what comes next.

    ``keep`` has the initial of each turn's role. Places are worked from the
    last to the first, those equally far from their end together.
    """
    costs = np.full((len(keep) + len(sizes), 4), NEVER, dtype=np.int64)
    ends = starts + sizes + np.arange(len(sizes))
    by_size = np.argsort(-sizes, kind="stable")
    longest_first = -sizes[by_size]
    for back in range(int(sizes.max(initial=0)) + 1):
        convs = by_size[: np.searchsorted(longest_first, -back, side="right")]
        places = ends[convs] - back
        if back == 0:
            here = np.full((len(convs), 4), NEVER, dtype=np.int64)
            here[:, USER_OR_END] = 0
        else:
            turns, later = places - convs, costs[places + 1]
            here = np.minimum(DELETE + later, _taken(keep[turns], delete_only[turns], truncated[turns], later).min(axis=0))
        here[:, ASSISTANT] = np.minimum(here[:, ASSISTANT], INSERT + here[:, USER_OR_END])
        for state in (USER, USER_OR_END):
            here[:, state] = np.minimum(here[:, state], INSERT + here[:, ASSISTANT])
        costs[places] = np.minimum(here, NEVER)
    return costs


def _taken(keep: np.ndarray, delete_only: np.ndarray, truncated: np.ndarray, later: np.ndarray) -> np.ndarray:
    """The cost of keeping a turn, and of giving it the role awaited, by turn and what comes next."""
    onward = later[:, AFTER] + TRUNCATED * truncated[:, None]
    kept = np.where((keep[:, None] == AWAITED) & ~delete_only[:, None], onward, NEVER)
    reroled = np.where((AWAITED != ord("s")) & ~delete_only[:, None], REROLE + onward, NEVER)
    return np.stack([kept, reroled])


def least_audits(keep: np.ndarray, delete_only: np.ndarray, truncated: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """For each conversation its least cost and, of the cheapest edits, the initials that sort first.

    ``keep``, ``delete_only`` and ``truncated`` describe the turns, one
    conversation after the other; ``sizes`` has the turns of each.
    """
    starts = np.cumsum(sizes) - sizes
    costs = least_costs(keep, delete_only, truncated, starts, sizes)
    firsts = starts + np.arange(len(sizes))
    is_end = np.zeros(len(costs), dtype=bool)
    is_end[firsts + sizes] = True
    places = np.flatnonzero(~is_end)

    # The first letter of the best path from each node, and the node that it leads to.
    letter, onward = np.zeros(costs.shape, dtype=np.int64), np.arange(costs.size).reshape(costs.shape)
    states = np.arange(4)
    kept, reroled = _taken(keep, delete_only, truncated, costs[places + 1])
    inserted = np.where(states == SYSTEM, NEVER, INSERT + costs[:, AFTER])

    def choose(rows: np.ndarray, edit: int, cost: np.ndarray, to: np.ndarray) -> None:
        chosen = (cost == costs[rows]) & (cost < NEVER)
        letter[rows] = np.where(chosen, edit, letter[rows])
        onward[rows] = np.where(chosen, to, onward[rows])

    # From the last letter to the first, so that the first stays.
    choose(places, 4, reroled, 4 * (places[:, None] + 1) + AFTER)
    choose(places, 3, kept, 4 * (places[:, None] + 1) + AFTER)
    choose(np.arange(len(costs)), 2, inserted, 4 * np.arange(len(costs))[:, None] + AFTER)
    choose(places, 1, DELETE + costs[places + 1], 4 * (places[:, None] + 1) + states)

    letter, jumps = letter.ravel(), [onward.ravel()]
    rank = letter
    while letter[jumps[-1]].any():
        ahead = jumps[-1]
        rank = np.unique(rank * (int(rank.max()) + 1) + rank[ahead], return_inverse=True)[1]
        jumps.append(ahead[ahead])

    # A path begins with a system turn or without one: the cheaper, else the one of lower rank.
    system, plain = 4 * firsts + SYSTEM, 4 * firsts + USER_OR_END
    flat = costs.ravel()
    begins = np.where((flat[system] < flat[plain]) | ((flat[system] == flat[plain]) & (rank[system] < rank[plain])), system, plain)
    node, length = begins.copy(), np.zeros(len(sizes), dtype=np.int64)
    for power in range(len(jumps) - 1, -1, -1):
        further = letter[jumps[power][node]] > 0
        node, length = np.where(further, jumps[power][node], node), length + (further << power)
    length += letter[begins] > 0

    owner = np.repeat(np.arange(len(sizes)), length)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(length) - length, length)
    node = begins[owner]
    for power, jump in enumerate(jumps):
        node = np.where((step >> power) & 1, jump[node], node)
    audit = EDITS[letter[node]].tobytes().decode("ascii")
    ends = np.cumsum(length)
    return flat[begins], [audit[a:b] for a, b in zip(ends - length, ends, strict=True)]


def _report(turns: pd.DataFrame) -> pd.DataFrame:
    """One row for each conversation of ``turns``, which holds whole conversations."""
    turns = turns.sort_values(["conv_id", "turn", "role", "same"], kind="stable", ignore_index=True)
    ids, conv, sizes = np.unique(turns["conv_id"].to_numpy(), return_inverse=True, return_counts=True)
    initial = turns["initial"].to_numpy(dtype=np.uint8)
    blank = turns["blank"].to_numpy(dtype=bool)
    duplicate = turns.duplicated(["conv_id", "role", "same"]).to_numpy() & ~blank
    truncated = turns["truncated"].to_numpy(dtype=bool) & ~blank & ~duplicate
    pairs = initial[:-1].astype(int) * 256 + initial[1:]
    sound = np.isin(pairs, [256 * ord(a) + ord(b) for a, b in ("su", "ua", "au")])
    illegal = np.append(False, ~sound & (conv[1:] == conv[:-1]))
    numbered = turns[turns["turn"] != UNNUMBERED].groupby("conv_id")["turn"]
    gaps = (numbered.max() - numbered.min() + 1 - numbered.nunique()).reindex(ids, fill_value=0)
    cost, audit = least_audits(initial, blank | duplicate, truncated, sizes)

    def count(rows: np.ndarray) -> np.ndarray:
        return np.bincount(conv, weights=rows, minlength=len(ids)).astype("int64")

    return pd.DataFrame({
        "conv_id": ids, "gaps": gaps.to_numpy(dtype="int64"), "blank": count(blank), "duplicate": count(duplicate),
        "truncated": count(truncated), "illegal": count(illegal), "cost": cost, "audit": audit})


def _in_order(conversations: DataFrame) -> DataFrame:
    """The columns that count, without nulls; ``same`` is equal for equal texts and orders turns of one number and role."""
    return conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.coalesce(F.col("turn").cast("long"), F.lit(UNNUMBERED)).alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    ).withColumn("same", F.xxhash64("text", F.octet_length("text")))


def repair_plans(conversations: DataFrame, block: int = 50_000) -> DataFrame:
    """One row per conversation: its faults, the least cost of its repair, and the initials of the edits as ``audit``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns play no part. Turns come in the order of ``turn``, null first. Each
    turn has one fault at most: ``blank`` without a printing character,
    ``duplicate`` with the role and text of an earlier turn, ``truncated``
    without a mark at its end. ``illegal`` counts neighbours whose roles don't
    follow each other, ``gaps`` the numbers missing between the first turn and
    the last. A null role or text counts as one space. Rows without ``conv_id`` belong
    to no conversation and are left out; an empty table gives no rows.

    A task plans whole conversations of about ``block`` turns at once, from some 40 bytes of each turn.
    """
    let_workers_import(conversations.sparkSession)
    bare = F.rtrim("text", F.lit(WORD_BREAKS))
    known = _in_order(conversations).select(
        "conv_id", "turn", "role", "same", F.pmod(F.ascii("role"), F.lit(256)).alias("initial"),
        (F.length(bare) == 0).alias("blank"), (~F.right(bare, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    parts = 1 + conversations.count() // block
    return known.groupBy(F.pmod(F.xxhash64("conv_id"), F.lit(parts))).applyInPandas(_report, REPORT)


def _repaired(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, str | None, str | None]]:
    """``conv_id``, role and text of every repaired turn in order, and a row without role after each conversation.

    Each conversation comes as a row with its audit as ``text``, followed by its turns.
    """
    conv, audit, at, awaited = None, "", 0, USER_OR_END

    def awaited_role() -> str:
        return "assistant" if awaited == ASSISTANT else "user"

    def inserted() -> Iterator[tuple[int, str, str]]:
        nonlocal at, awaited
        while audit[at : at + 1] == "I":
            yield conv, awaited_role(), ""
            at, awaited = at + 1, int(AFTER[awaited])

    for batch in batches:
        for conv_id, is_turn, role, text in zip(batch["conv_id"], batch["is_turn"], batch["role"], batch["text"], strict=True):
            yield from inserted()
            if not is_turn:
                if conv is not None:
                    yield conv, None, None
                conv, audit, at, awaited = conv_id, text, 0, USER_OR_END
                continue
            edit, at = audit[at], at + 1
            if edit != "D":
                role = awaited_role() if edit == "R" else role
                awaited = USER if role[0] == "s" else int(AFTER[awaited])
                yield conv, role, text
    yield from inserted()
    if conv is not None:
        yield conv, None, None


def _with_plans(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation in one partition: first its audit, then its turns in order."""
    turns = _in_order(conversations).withColumn("is_turn", F.lit(True))
    first = plans.select("conv_id", F.lit(False).alias("is_turn"), F.lit(UNNUMBERED).alias("turn"), F.lit("").alias("role"),
                         F.lit(0).cast("long").alias("same"), F.col("audit").alias("text"))
    return turns.unionByName(first).repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "same").select(
        "conv_id", "is_turn", "role", "text")


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` from 0, ``role`` and ``text`` of the conversations after the edits of :func:`repair_plans`.

    A conversation whose turns are all deleted has no rows.
    """
    def mend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn, rows = 0, []
        for conv, role, text in _repaired(batches):
            if role is None:
                turn = 0
                continue
            rows.append((conv, turn, role, text))
            turn += 1
            if len(rows) == ROWS:
                yield pd.DataFrame(rows, columns=["conv_id", "turn", "role", "text"])
                rows = []
        yield pd.DataFrame(rows, columns=["conv_id", "turn", "role", "text"])

    return _with_plans(conversations, plans).mapInPandas(mend, "conv_id long, turn long, role string, text string")


def repaired_hashes(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, the hash of the repaired conversation's lines ``role:text``."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, lines, rows = hashlib.sha256(), 0, []
        for conv, role, text in _repaired(batches):
            if role is not None:
                found.update((("\n" if lines else "") + f"{role}:{text}").encode("utf-8", "replace"))
                lines += 1
                continue
            rows.append((conv, found.hexdigest()))
            found, lines = hashlib.sha256(), 0
            if len(rows) == ROWS:
                yield pd.DataFrame(rows, columns=["conv_id", "repaired_sha256"])
                rows = []
        yield pd.DataFrame(rows, columns=["conv_id", "repaired_sha256"])

    return _with_plans(conversations, plans).mapInPandas(digest, "conv_id long, repaired_sha256 string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """The plans of :func:`repair_plans` with the hash of every repaired conversation."""
    plans = stored(repair_plans(conversations), "repair-plans")
    return plans.join(repaired_hashes(conversations, plans), "conv_id")
