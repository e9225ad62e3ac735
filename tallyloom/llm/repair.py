"""Repair the structure of conversations with the fewest, cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn.  Turns can be kept, given another role or
deleted, and empty turns can be inserted.  Among the cheapest edits the one
whose letters come first in ASCII order wins, so a result never depends on the
order of the search.

The search is a depth-first branch-and-bound.  A node is a number of turns dealt
with and the last role written.  Each node remembers the best way to it found so
far, and a way that is worse, or that cannot end near the best end known, is not
followed.  A conversation is searched a stretch at a time, so memory and time do
not depend on its length; cost and letters of a stretch add to those before it,
and equally cheap ways over the same turns never begin with one another, which
makes that exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = "\\x20\\x09-\\x0D"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
# The last role written: none yet, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
# The role that must come next, and the state it leads to.
NEXT = {START: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
# Edits that complete a conversation.
CLOSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
# No state saves more than this on the turns to come compared with another.
STATE_ADVANTAGE = 10
STRETCH = 16
WRITTEN_ROWS = 1000

PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
REPAIRED = "conv_id long, place long, role string, text string"


def _kept(state: int, initial: str) -> int | None:
    """State after keeping a turn with this role initial, if it may stand there."""
    if initial == "s":
        return SYSTEM if state == START else None
    role, after = NEXT[state]
    return after if initial == role[0] else None


def _search(turns: list[tuple[str, str]], entries: dict[int, tuple[int, str]]) -> dict[int, tuple[int, str]]:
    """Cheapest (cost, letters) per state after ``turns``, from those in ``entries`` before them."""
    size = len(turns)
    # Least cost of the turns from each on: what their faults cost whatever comes before.
    bound = [0] * (size + 1)
    for i in range(size - 1, -1, -1):
        bound[i] = bound[i + 1] + {BLANK: DELETE, DUPLICATE: DELETE, TRUNCATED: min(DELETE, UNFINISHED)}.get(turns[i][1], 0)
    best = {(0, state): way for state, way in entries.items()}
    stack = [(way, 0, state) for state, way in sorted(entries.items(), key=lambda entry: entry[1], reverse=True)]
    incumbent = float("inf")
    while stack:
        way, i, state = stack.pop()
        if way > best[i, state] or way[0] + bound[i] > incumbent + STATE_ADVANTAGE:
            continue
        if i == size:
            incumbent = min(incumbent, way[0])
            continue
        (cost, letters), (initial, fault), after = way, turns[i], NEXT[state][1]
        ways = [((cost + DELETE, letters + "D"), i + 1, state), ((cost + INSERT, letters + "I"), i, after)]
        if fault not in (BLANK, DUPLICATE):
            unfinished = UNFINISHED if fault == TRUNCATED else 0
            ways.append(((cost + REROLE + unfinished, letters + "R"), i + 1, after))
            if (kept := _kept(state, initial)) is not None:
                ways.append(((cost + unfinished, letters + "K"), i + 1, kept))
        for branch in ways:  # the cheapest is likely last and is followed first
            node = branch[1:]
            if node not in best or branch[0] < best[node]:
                best[node] = branch[0]
                stack.append(branch)
    return {state: way for (i, state), way in best.items() if i == size}


def cheapest_edits(turns: Iterable[tuple[str, str]], stretch: int = STRETCH) -> tuple[int, str]:
    """Cost and letters of the best repair of turns given as (role initial, fault)."""
    total, settled, ways, held = 0, [], {START: (0, "")}, []

    def advance() -> None:
        nonlocal total, ways
        ways = _search(held, ways)
        held.clear()
        # What all remaining ways share is settled.
        common, least = commonprefix([letters for _, letters in ways.values()]), min(cost for cost, _ in ways.values())
        settled.append(common)
        total += least
        ways = {state: (cost - least, letters[len(common):]) for state, (cost, letters) in ways.items()}

    for turn in turns:
        held.append(turn)
        if len(held) == stretch:
            advance()
    if held:
        advance()
    cost, letters = min((cost + INSERT * CLOSING[state], letters + "I" * CLOSING[state]) for state, (cost, letters) in ways.items())
    return total + cost, "".join(settled) + letters


def apply_edits(turns: Iterable[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """The repaired (role, text) turns that the letters of ``audit`` make of ``turns``."""
    state, rest = START, iter(turns)
    for letter in audit:
        role, after = NEXT[state]
        if letter == "I":
            yield role, ""
        else:
            own, text = next(rest)
            if letter == "D":
                continue
            if letter == "K":
                role, after = own, _kept(state, own[:1])
            yield role, text
        state = after


def _whole(column: str) -> Column:
    return F.coalesce(column, F.lit(" ")).alias(column)


def _sorted(turns: DataFrame, *first: Column) -> DataFrame:
    """Each conversation's turns in order, in one partition."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.asc_nulls_first("turn"), "role", "tie")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, WRITTEN_ROWS):
            yield from batch.slice(at, WRITTEN_ROWS).to_pylist()


def _batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == WRITTEN_ROWS:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema=schema)


def plan_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (conv_id, turn, role, text), and its cheapest repair.

    Per conv_id: gaps (turn numbers missing between the first and the last),
    how many turns are blank, duplicate (role and text seen earlier) or truncated
    (no full stop, exclamation or question mark at the end), each by its first
    fault; illegal (neighbours whose roles may not follow each other); cost and
    audit, the letters of the edits: K keep, R other role, D delete, I insert.

    Turns go by ``turn``, nulls first, ties by role and a hash of the text.
    Null roles and texts count as one space.  A repeated row is a duplicate turn.
    Null conv_ids make up one conversation.  Other columns are ignored; an empty
    table gives an empty result.
    """
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), _whole("role"), _whole("text"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    marked = turns.withColumn("copy", copy).select(
        "conv_id", "turn", "role", F.xxhash64("text").alias("tie"), "copy",
        F.when(~F.col("text").rlike(f"[^{SPACES}]"), BLANK)
        .when(F.col("copy") > 1, DUPLICATE)
        .when(~F.col("text").rlike(f"[.!?][{SPACES}]*\\z"), TRUNCATED).alias("fault"),
    )
    schema = pa.schema([(name, pa.string() if name == "audit" else pa.int64()) for name in
                        ("conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit")])

    def plan(conv_id: int, rows: Iterable[dict]) -> dict:
        faults, illegal, first, last, distinct, before = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}, 0, None, None, 0, None

        def seen() -> Iterator[tuple[str, str]]:
            nonlocal illegal, first, last, distinct, before
            for row in rows:
                initial, fault, turn = row["role"][:1], row["fault"], row["turn"]
                if fault:
                    faults[fault] += 1
                if before is not None and before + initial not in ("su", "ua", "au"):
                    illegal += 1
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
                before = initial
                yield initial, fault

        cost, audit = cheapest_edits(seen())
        gaps = 0 if first is None else last - first + 1 - distinct
        return {"conv_id": conv_id, "gaps": gaps, **faults, "illegal": illegal, "cost": cost, "audit": audit}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_rows(batches), key=lambda row: row["conv_id"])
        yield from _batches((plan(conv_id, rows) for conv_id, rows in conversations), schema)

    return _sorted(marked).mapInArrow(run, PLAN)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that ``plans`` make of ``turns``: (conv_id, place, role, text), each conversation in order.

    ``plans`` comes from ``plan_repairs`` over the same turns; inserted turns
    have an empty text.  Turns pass through as a stream.
    """
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), _whole("role"), _whole("text"))
    turns = turns.withColumn("tie", F.xxhash64("text"))
    led = turns.unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def repaired(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, own in groupby(rows, key=lambda row: row["conv_id"]):
            audit = next(own)["audit"]
            for place, (role, text) in enumerate(apply_edits(((row["role"], row["text"]) for row in own), audit)):
                yield {"conv_id": conv_id, "place": place, "role": role, "text": text}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(repaired(_rows(batches)), schema)

    return _sorted(led, F.col("audit").isNull()).mapInArrow(run, REPAIRED)


def digest_turns(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): digest of each conversation's ``role:text`` lines, joined by line feeds.

    Takes what ``repaired_turns`` returns, in its order.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

    def digests(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, own in groupby(rows, key=lambda row: row["conv_id"]):
            digest = sha256()
            for row in own:
                digest.update(f"{chr(10) if row['place'] else ''}{row['role']}:{row['text']}".encode())
            yield {"conv_id": conv_id, "repaired_sha256": digest.hexdigest()}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(digests(_rows(batches)), schema)

    return repaired.mapInArrow(run, "conv_id long, repaired_sha256 string")
