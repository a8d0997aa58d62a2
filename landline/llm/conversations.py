"""Repair of chat conversations whose turns are blank, repeated or out of order.

A sound conversation is empty or an optional system turn followed by pairs of a user and an assistant
turn. Edits of a turn: Keep (free), Rerole to user or assistant (2), Delete (3); Insert adds an empty
user or assistant turn (2). Blank and duplicate turns must go; a truncated turn that stays costs 1.
The cheapest edits are found by dynamic programming over what the conversation may go on with.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landline.session import materialize

WHITE_SPACE = " \t\n\v\f\r"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

ROLES = "sua"  # initials of the roles; any other role is number 3
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES, ACCEPTED = range(4), (0, 3)
#: The state after the user or assistant turn that each state allows, and that turn's role.
ONWARD = (2, 2, 3, 2)
ONWARD_ROLE = ("user", "user", "assistant", "user")
#: The state after keeping a turn with a role of ROLES, where it is allowed.
KEPT = ({0: 1, 1: 2}, {1: 2}, {2: 3}, {1: 2})

_AUDITS = pa.schema([
    *((name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
    ("audit", pa.string()),
])
_TURNS = pa.schema([
    ("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string()),
])
_DIGESTS = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
ROWS_AT_ONCE = 10_000
SHORT = 64


def _with_inserts(costs: list[float]) -> tuple[float, ...]:
    """Costs per state when empty turns may come first."""
    user = min(costs[2], INSERT_COST + costs[3])
    assistant = min(costs[3], INSERT_COST + costs[2])
    return min(costs[0], INSERT_COST + user), min(costs[1], INSERT_COST + user), user, assistant


def _choices(turn: int, state: int, after: tuple[float, ...], here: tuple[float, ...] | None = None) -> Iterator[tuple[str, int, float]]:
    """Edits allowed in ``state``, by initial: the edit, the next state and the cost to the end.

    ``after`` holds the costs behind ``turn``; with the costs ``here``, before it, Insert is listed too.
    """
    role, fault = turn & 3, turn >> 2
    yield "D", state, DELETE_COST + after[state]
    if here:
        yield "I", ONWARD[state], INSERT_COST + here[ONWARD[state]]
    if fault in (BLANK, DUPLICATE):
        return
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    if role in KEPT[state]:
        yield "K", KEPT[state][role], extra + after[KEPT[state][role]]
    yield "R", ONWARD[state], extra + REROLE_COST + after[ONWARD[state]]


def _before(turn: int, after: tuple[float, ...]) -> tuple[float, ...]:
    """Cheapest cost to the end from before ``turn``, per state, given the costs behind it."""
    return _with_inserts([min(cost for _, _, cost in _choices(turn, state, after)) for state in STATES])


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of ``turns``; of equally cheap ones, the ASCII-least.

    A byte per turn holds its role and fault. Costs to the end are kept only at every n-th turn, n
    being the square root of their number; the walk from the start recomputes them block by block.
    """
    size = max(1, math.isqrt(len(turns)))
    end = costs = _with_inserts([0 if s in ACCEPTED else math.inf for s in STATES])
    checkpoints = {len(turns): end}
    for place in range(len(turns) - 1, -1, -1):
        costs = _before(turns[place], costs)
        if place % size == 0:
            checkpoints[place] = costs
    state, edits = 0, []
    for first in range(0, len(turns), size):
        last = min(first + size, len(turns))
        block = [checkpoints[last]]
        for place in range(last - 1, first - 1, -1):
            block.append(_before(turns[place], block[-1]))
        for place in range(first, last):
            after, here = block[last - place - 1], block[last - place]
            edit = "I"
            while edit == "I":
                edit, state, _ = next(c for c in _choices(turns[place], state, after, here) if c[2] == here[state])
                edits.append(edit)
    while end[state]:
        edits.append("I")
        state = ONWARD[state]
    return int(costs[0]), "".join(edits)


def _spark(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'bigint'}" for f in schema)


def _batched(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, ROWS_AT_ONCE)):
        columns = [pa.array(values, field.type) for values, field in zip(zip(*held, strict=True), schema, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, pa.RecordBatch]]:
    """Consecutive rows of one conversation within a batch, with its id."""
    for batch in batches:
        if batch.num_rows:
            ids, known = batch["conv_id"].fill_null(0).to_numpy(), batch["conv_id"].is_valid().to_numpy(zero_copy_only=False)
            starts = np.flatnonzero((ids[1:] != ids[:-1]) | (known[1:] != known[:-1])) + 1
            for first, last in pairwise([0, *starts.tolist(), batch.num_rows]):
                yield batch["conv_id"][first].as_py(), batch.slice(first, last - first)


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[pa.RecordBatch]]]:
    for conv_id, stretches in groupby(_stretches(batches), key=itemgetter(0)):
        yield conv_id, (rows for _, rows in stretches)


short_edits = lru_cache(maxsize=100_000)(cheapest_edits)


def audit_turns(turns: np.ndarray, days: np.ndarray, known: np.ndarray) -> tuple[int | str, ...]:
    """The audit of one conversation from its turns' bytes and numbers, in order; ``known`` numbers are not NULL."""
    roles, faults = turns & 3, turns >> 2
    pairs = {r + f for r, f in ("su", "ua", "au")}
    legal = np.array([[a + b in pairs for b in ROLES + "?"] for a in ROLES + "?"])
    numbers = days[known]
    gaps = int(numbers[-1]) - int(numbers[0]) - int((np.diff(numbers) != 0).sum()) if len(numbers) else 0
    plan = short_edits if len(turns) <= SHORT else cheapest_edits
    cost, audit = plan(turns.tobytes())
    counts = np.bincount(faults, minlength=4)
    return (gaps, *counts[BLANK:].tolist(), int((~legal[roles[:-1], roles[1:]]).sum()), cost, audit)


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns with what orders and compares them; a NULL role or text is one space."""
    return conversations.select(
        F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    ).withColumn("digest", F.md5("text"))


def _role_number(role: Column) -> Column:
    found = F.instr(F.lit(ROLES), F.substring(role, 1, 1))
    return F.when((role != "") & (found > 0), found - 1).otherwise(len(ROLES))


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """Faults of every conversation and the edits that repair it most cheaply.

    ``conversations`` has ``conv_id, turn, role, text``; turns are taken by number, NULL first, then
    by role. Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``: missing turn
    numbers, turns by their first fault, neighbours whose roles cannot follow each other, the cost and
    the initials of the edits. Equal rows are merged before they are shuffled, and a conversation
    reaches a task as a byte per turn, never with its texts.
    """
    ending = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    fault = F.when(ending == "", BLANK).when(~F.substring(ending, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    distinct = _turns(conversations).groupBy(
        "conv_id", "turn", "role", "digest", (4 * fault + _role_number(F.col("role"))).cast("tinyint").alias("code")
    ).agg(F.count(F.lit(1)).alias("copies"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    rows = distinct.withColumn("repeats", earlier).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "digest"
    ).select("conv_id", "turn", "code", "repeats", "copies")

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, parts in _by_conversation(batches):
            codes, turns, known = [], [], []
            for part in parts:
                code = part["code"].to_numpy(zero_copy_only=False).astype(np.uint8)
                copies = part["copies"].to_numpy()
                repeats = part["repeats"].to_numpy(zero_copy_only=False)
                again = np.where(code >> 2 == BLANK, code, code & 3 | DUPLICATE << 2)
                every = np.repeat(again, copies)
                firsts = (np.cumsum(copies) - copies)[~repeats]
                every[firsts] = code[~repeats]
                codes.append(every)
                turns.append(part["turn"].fill_null(0).to_numpy())
                known.append(part["turn"].is_valid().to_numpy(zero_copy_only=False))
            yield conv_id, *audit_turns(*map(np.concatenate, (codes, turns, known)))

    return rows.mapInArrow(lambda batches: _batched(audit(batches), _AUDITS), _spark(_AUDITS))


def repair_conversations(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of every conversation after the edits listed in ``audits``.

    Returns ``conv_id, position, edit, role, text``, in order within each task: kept and reroled turns
    with their texts, and inserted ones with an empty text. Texts stream through, one at a time.
    """
    edits = audits.select("conv_id", F.col("audit").alias("text"))
    rows = _turns(conversations).unionByName(edits, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("digest").isNotNull(), F.col("turn").asc_nulls_first(), "role", "digest"
    ).select("conv_id", "role", "text")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, parts in _by_conversation(batches):
            turns = (turn for part in parts for turn in zip(part["role"].to_pylist(), part["text"].to_pylist(), strict=True))
            state, position = 0, 0
            for edit in next(turns)[1]:
                role, text = (ONWARD_ROLE[state], "") if edit == "I" else next(turns)
                if edit == "D":
                    continue
                if edit == "R":
                    role = ONWARD_ROLE[state]
                state = KEPT[state][ROLES.index(role[0])]
                yield conv_id, position, edit, role, text
                position += 1

    return rows.mapInArrow(lambda batches: _batched(repair(batches), _TURNS), _spark(_TURNS))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines; ``turns`` as :func:`repair_conversations` returns them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, parts in _by_conversation(batches):
            digest, separator = hashlib.sha256(), b""
            for part in parts:
                for role, text in zip(part["role"].to_pylist(), part["text"].to_pylist(), strict=True):
                    digest.update(separator + f"{role}:{text}".encode())
                    separator = b"\n"
            yield conv_id, digest.hexdigest()

    return turns.mapInArrow(lambda batches: _batched(digest(batches), _DIGESTS), _spark(_DIGESTS))


def conversation_report(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Faults, edits and the digest of the repaired turns of every conversation.

    One row per ``conv_id`` of ``ids`` (default: those of ``conversations``). A conversation without
    turns, or of which nothing is left, has an empty audit or no repaired turn, and the digest of an
    empty text. Columns: those of :func:`audit_conversations` and ``repaired_sha256``.
    """
    audits = materialize(audit_conversations(conversations))
    digests = conversation_digests(repair_conversations(conversations, audits))
    every = (ids or audits).select(F.col("conv_id").cast("bigint").alias("id")).distinct()
    report = every.join(audits, F.col("id").eqNullSafe(audits["conv_id"]), "left").drop("conv_id")
    report = report.join(digests, F.col("id").eqNullSafe(digests["conv_id"]), "left")
    counts = [F.coalesce(f.name, F.lit(0)).alias(f.name) for f in _AUDITS if f.type == pa.int64() and f.name != "conv_id"]
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return report.select(
        F.col("id").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"),
    )
