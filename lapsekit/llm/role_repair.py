"""Repair the order of roles in conversations at the lowest cost, and render them for training.

A legal conversation may start with a system message; then user and assistant take turns, user
first. Each turn can open a message of its own or of another role (relabel), join the message
before it (merge), or have an empty message inserted before it. Dynamic programming over the role
of the current message finds the cheapest way through.

Turns are range-partitioned in order, so a conversation of any length spreads over tasks. What a
stretch of turns costs from each role to each role is a small matrix; matrices of neighbouring
stretches combine, which tells every task in which role its first and last conversation enter and
leave it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsekit.session import checkpoint_root

ROLES = ("", "system", "user", "assistant")
#: Which message may follow one of each role; 0 is the start.
FOLLOWS = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
MERGE, INSERT, RELABEL, NAME_UNKNOWN = 2, 3, 4, 1
NEVER = 1 << 60
PARTITION_BYTES = 32 << 20
OUT = "conv_id long, turn long, role string, action string, cost long, rendered string"


def _moves(role: int) -> list[tuple[int, int, int, str, int]]:
    """Ways to place a turn of this role: from, to, cost, action and inserted role."""
    moves = {}
    for to in (1, 2, 3):
        named, action = (0, "keep") if role == to else (RELABEL if role else NAME_UNKNOWN, "relabel")
        for start in range(4):
            ways = [(named, action, 0)] if to in FOLLOWS[start] else []
            ways += [(named + MERGE, "merge", 0)] if start == to else []
            ways += [(named + INSERT, "insert", x) for x in FOLLOWS[start] if to in FOLLOWS[x]]
            if ways:
                moves[start, to] = min(ways, key=lambda x: x[0])
    return [(start, to, *way) for (start, to), way in moves.items()]


MOVES = [_moves(x) for x in range(4)]


def _number(role: str | None) -> int:
    name = (role or "").strip().lower()
    return ROLES.index(name) if name in ROLES else 0


def repair(roles: list[int], start: int = 0, end: int | None = None) -> list[tuple[int, str, int, int]]:
    """The cheapest way through from role `start` (to role `end`): of each turn its role, action, inserted role and cost."""
    costs, steps = {start: 0}, []
    for role in roles:
        after: dict[int, int] = {}
        step = {}
        for move in MOVES[role]:
            total = costs.get(move[0], NEVER) + move[2]
            if total < after.get(move[1], NEVER):
                after[move[1]], step[move[1]] = total, move
        costs = after
        steps.append(step)
    at = min(costs, key=lambda x: (costs[x], x)) if end is None else end
    way = []
    for step in reversed(steps):
        start, to, cost, action, inserted = step[at]
        way.append((to, action, inserted, cost))
        at = start
    return way[::-1]


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return groupby(rows, key=lambda row: row["conv_id"])


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cost matrices of a partition's first and last conversation."""
    found = []
    for conv_id, rows in _conversations(batches):
        matrix = [{x: 0} for x in range(4)]
        for row in rows:
            part = row["part"]
            for i, costs in enumerate(matrix):
                after: dict[int, int] = {}
                for start, to, cost, *_ in MOVES[_number(row["role"])]:
                    after[to] = min(after.get(to, NEVER), costs.get(start, NEVER) + cost)
                matrix[i] = after
        flat = [costs.get(x, NEVER) for costs in matrix for x in range(4)]
        found = found[:1] + [{"part": part, "conv_id": conv_id, "costs": flat}]
    if found:
        yield pa.RecordBatch.from_pylist(found, pa.schema({"part": pa.int32(), "conv_id": pa.int64(), "costs": pa.list_(pa.int64())}))


def _passages(edges: list) -> dict[tuple[int, int | None], tuple[int, int | None, bool]]:
    """For stretches at the edge of a partition: the role before, the last role, and whether more follows."""
    found = {}
    for conv_id, stretches in groupby(edges, key=lambda x: x["conv_id"]):
        parts = list(stretches)
        costs, steps = {0: 0}, []
        for x in parts:
            ways = {to: min((cost + x["costs"][start * 4 + to], start) for start, cost in costs.items()) for to in range(1, 4)}
            steps.append(ways)
            costs = {to: cost for to, (cost, _) in ways.items() if cost < NEVER}
        at = min(costs, key=lambda x: (costs[x], x))
        for i in reversed(range(len(parts))):
            before = steps[i][at][1]
            found[parts[i]["part"], conv_id] = before, at, i + 1 < len(parts)
            at = before
    return found


def _render(passages: dict):
    def piece(before: int, role: int, action: str, inserted: int, text: str | None) -> str:
        text = (text or "").replace("<|", "< |")  # a text cannot end its own message
        if action == "merge":
            return f"\n{text}"
        gap = f"<|{ROLES[inserted]}|>\n<|end|>\n" if inserted else ""
        return f"{'<|end|>' + chr(10) if before else ''}{gap}<|{ROLES[role]}|>\n{text}"

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conv_id, group in _conversations(batches):
            rows = list(group)
            before, last, more = passages.get((rows[0]["part"], conv_id), (0, None, False))
            way = repair([_number(x["role"]) for x in rows], before, last)
            for row, (role, action, inserted, cost) in zip(rows, way):
                text = piece(before, role, action, inserted, row["text"])
                out.append((conv_id, row["turn"], ROLES[role], action, cost, text))
                before = role
            if not more:
                out[-1] = (*out[-1][:-1], out[-1][-1] + "<|end|>\n")
            if len(out) > 5000:
                yield _batch(out)
                out = []
        if out:
            yield _batch(out)

    return render


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays(
        [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=["conv_id", "turn", "role", "action", "cost", "rendered"]
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Repair the roles of all conversations and render every turn.

    Returns one row per distinct turn: conv_id, turn, role (repaired), action (keep, relabel, merge,
    insert: an empty message goes before it), cost, and rendered. The rendered turns of a
    conversation, in order of turn, are its training text.

    Rows that repeat exactly are one turn. Turns with the same number are ordered by a hash of role
    and text; those without a number come first. Unknown and missing roles take the cheapest role.
    Rows without a conv_id are one conversation. A null text is empty. Other columns are not read.
    """
    checkpoint_root(conversations.sparkSession)
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text").distinct()
    size = conversations.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = "conv_id", "turn", F.xxhash64("role", "text")
    ordered = turns.repartitionByRange(size // PARTITION_BYTES + 1, *order).sortWithinPartitions(*order).checkpoint()
    ordered = ordered.withColumn("part", F.spark_partition_id())
    edges = ordered.select("conv_id", "role", "part").mapInArrow(_edges, "part int, conv_id long, costs array<long>").collect()
    edges = sorted(edges, key=lambda x: x["part"])  # stable: the first conversation of a partition stays first
    return ordered.mapInArrow(_render(_passages(edges)), OUT)
