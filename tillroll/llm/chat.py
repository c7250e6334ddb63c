"""Chat formatting with minimum-cost role repair.

A legal conversation has an optional system turn and then user and assistant
turns in alternation, ending with the assistant. Others are repaired at the
least cost: neighbouring turns are merged, roles relabelled, or empty turns
inserted. The choice is a shortest path over the automaton of legal turns.
Long conversations are cut into blocks: each block's table of path costs, from
every state to every state, is found on its own, and the tables chain up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.session import stored
from tillroll.sources.tables import read_table

ROLES = ("system", "user", "assistant")
#: States: before the first turn, then the role of the last turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, INSERT, RELABEL, NAME = 1, 2, 3, 1
FAR = 1 << 40


def _steps(role: int) -> list[list[tuple[int, tuple[int, ...]]]]:
    """For a turn of ``role`` (0: unknown), by state before and after: the least cost, and the empty turns inserted first."""
    table = []
    for before in range(4):
        row = []
        for after in range(4):
            name = 0 if after == role else NAME if not role else RELABEL
            ways = [(FAR, ())]
            if after and after == before:
                ways.append((MERGE + name, ()))
            if after in NEXT[before]:
                ways.append((name, ()))
            ways += [(INSERT + name, (x,)) for x in NEXT[before] if x != SYSTEM and after in NEXT[x]]
            row.append(min(ways))
        table.append(row)
    return table


STEPS = [_steps(role) for role in range(4)]
#: Cost of ending in each state, and the empty turns that then close the conversation.
ENDINGS = [(0, ()), (2 * INSERT, (USER, ASSISTANT)), (INSERT, (ASSISTANT,)), (0, ())]


def role_number(role: str | None) -> int:
    role = (role or "").strip().lower()
    return ROLES.index(role) + 1 if role in ROLES else 0


def forward(costs: list[int], role: int) -> list[int]:
    """Least costs of each state after a turn, from those before it."""
    return [min(costs[b] + STEPS[role][b][a][0] for b in range(4)) for a in range(4)]


def best_path(roles: list[int], first: int, last: int) -> list[int]:
    """States after each turn on a cheapest way from ``first`` to ``last``; ties take the smaller state."""
    costs = [[0 if s == first else FAR for s in range(4)]]
    for role in roles:
        costs.append(forward(costs[-1], role))
    path = [last]
    for i in range(len(roles) - 1, 0, -1):
        path.append(min(range(4), key=lambda b: (costs[i][b] + STEPS[roles[i]][b][path[-1]][0], b)))
    return path[::-1]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


_BLOCK = [("conv_id", pa.int64()), ("block", pa.int64())]
COSTS = pa.schema([*_BLOCK, ("costs", pa.list_(pa.int64()))])
ROUTES = pa.schema([*_BLOCK, ("before", pa.int32()), ("after", pa.int32()), ("last", pa.bool_()), ("cost", pa.int64())])
RENDERED = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("cost", pa.int64()), ("roles", pa.list_(pa.string())), ("text", pa.string())])


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _block_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def made() -> Iterator[dict]:
        for (conv, block), turns in groupby(_rows(batches), lambda r: (r["conv_id"], r["block"])):
            table = [[0 if a == b else FAR for a in range(4)] for b in range(4)]
            for turn in turns:
                role = role_number(turn["role"])
                table = [forward(row, role) for row in table]
            yield {"conv_id": conv, "block": block, "costs": [min(c, FAR) for row in table for c in row]}

    yield from _batches(made(), COSTS)


def _routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block of a conversation the states it starts and ends in, and at the last one the total cost."""

    def made() -> Iterator[dict]:
        for conv, blocks in groupby(_rows(batches), lambda r: r["conv_id"]):
            blocks = [(b["block"], [b["costs"][i : i + 4] for i in range(0, 16, 4)]) for b in blocks]
            costs = [[0, FAR, FAR, FAR]]
            for _, table in blocks:
                costs.append([min(costs[-1][b] + table[b][a] for b in range(4)) for a in range(4)])
            after = min(range(1, 4), key=lambda s: costs[-1][s] + ENDINGS[s][0])
            total = costs[-1][after] + ENDINGS[after][0]
            for i in range(len(blocks) - 1, -1, -1):
                number, table = blocks[i]
                before = min(range(4), key=lambda b: (costs[i][b] + table[b][after], b))
                yield {"conv_id": conv, "block": number, "before": before, "after": after, "last": i == len(blocks) - 1, "cost": total}
                after = before

    yield from _batches(made(), ROUTES)


def _rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def made() -> Iterator[dict]:
        for (conv, block), turns in groupby(_rows(batches), lambda r: (r["conv_id"], r["block"])):
            turns = list(turns)
            state, ends = turns[0]["before"], turns[0]["after"]
            roles = [role_number(t["role"]) for t in turns]
            parts, said = [], []

            def say(role: int, text: str) -> None:
                parts.append(("<|end|>\n" if parts or turns[0]["before"] else "") + f"<|{ROLES[role - 1]}|>\n{text}")
                said.append(ROLES[role - 1])

            for turn, role, after in zip(turns, roles, best_path(roles, state, ends), strict=True):
                text = (turn["text"] or "").replace("<|", "<||")
                cost, empty = STEPS[role][state][after]
                for x in empty:
                    say(x, "")
                if after == state and not empty:
                    parts.append("\n" + text)
                else:
                    say(after, text)
                state = after
            if turns[0]["last"]:
                for x in ENDINGS[state][1]:
                    say(x, "")
                parts.append("<|end|>\n")
            yield {"conv_id": conv, "part": block, "cost": turns[0]["cost"], "roles": said, "text": "".join(parts)}

    yield from _batches(made(), RENDERED, 100)


def repair_roles(turns: DataFrame, block: int = 1024) -> DataFrame:
    """Conversations with legal roles, as text: conv_id, part, cost, roles, text.

    ``turns`` holds conv_id, turn, role and text. Equal rows count once; rows
    of one turn number follow each other by role and text, and rows without a
    number come last. Unknown and null roles are given one at a low cost; null
    texts are empty. A ``<|`` in a text is written ``<||``, so that no text can
    end its turn or open another; removing one bar after each ``<`` that bars follow gives it back. Turns without a conv_id form one conversation, whose
    conv_id is null. A conversation gives one row for each ``block`` turn
    numbers that it uses, and its parts joined in order are the whole text;
    nearly all have one. cost is the whole conversation's.
    """
    number = F.coalesce(F.floor(F.col("turn") / block), F.lit(1 << 60)).cast("long")
    rows = turns.select(F.col("conv_id").cast("long"), number.alias("block"), "turn", "role", "text").distinct()
    rows = stored(rows.repartition("conv_id", "block"))
    order = [F.col("turn").asc_nulls_last(), "role", "text"]
    costs = rows.drop("text").repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", *order[:2])
    costs = costs.mapInArrow(_block_costs, from_arrow_schema(COSTS))
    routes = costs.repartition("conv_id").sortWithinPartitions("conv_id", "block")
    routes = routes.mapInArrow(_routes, from_arrow_schema(ROUTES))
    same = F.expr("r.conv_id <=> w.conv_id AND r.block = w.block")
    placed = rows.alias("r").join(routes.alias("w"), same).select("r.*", "before", "after", "last", "cost").repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", *order)
    return placed.mapInArrow(_rendered, from_arrow_schema(RENDERED))


def repaired_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation of the table, repaired and rendered."""
    return repair_roles(read_table(spark, root, "conversations"))
