"""Repairing conversations whose messages are missing, repeated, empty, cut off or out of turn.

The cheapest edits that restore the order ``system? (user assistant)+`` are found by
dynamic programming over four states: the last role kept, or none. Going backwards, a
vector holds the cost of finishing from each state. Only every square root of n-th
vector is stored; going forwards, the vectors between two of these are computed again,
and among the edits that still reach the least cost the first in ASCII order is taken.

Messages are sorted by conversation over the whole table and travel in blocks, so a
conversation with a third of all messages is cut over many tasks. The parts of such a
conversation are tied together by small tables: the cost from each state to each other
one per part, then the vectors at the borders of parts, then the states there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from adpulse.session import RunTables, materialize

#: States: nothing kept yet, then the role of the last message. Bits of a message's code follow.
START, SYSTEM, USER, ASSISTANT = range(4)
BLANK, REPEATED, CUT = 4, 8, 16
#: The role that may be inserted, or given to a message, in each state.
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
DELETE, INSERT, REROLE, LEFT_CUT = 3, 2, 2, 1
NEVER = 1 << 50
#: Cost of finishing after the last message: an open question needs an answer, a lone system message both.
FINISH = [0, 2 * INSERT, INSERT, 0]

SPACE = " \t\n\x0b\f\r"
_PART = "block long, at_start boolean, conv_key string, codes binary, last_turn long, last_role long"
_REPAIRED = """part long, n_parts long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long,
    edits string, messages array<struct<role: string, text: string>>"""


def _keep(state: int, code: int) -> int | None:
    """The state after keeping a message as it is, if its role fits."""
    role = code & 3
    return role if role and (role == NEXT[state] or (role == SYSTEM and state == START)) else None


def _with_inserts(cost: list[int]) -> list[int]:
    """Costs if messages may be inserted first."""
    user, assistant = min(cost[USER], INSERT + cost[ASSISTANT]), min(cost[ASSISTANT], INSERT + cost[USER])
    return [min(cost[START], INSERT + user), min(cost[SYSTEM], INSERT + user), user, assistant]


def step_back(code: int, after: list[int]) -> list[int]:
    """Cost of finishing from each state before a message, given those after it."""
    cost = [DELETE + c for c in after]
    if not code & (BLANK | REPEATED):
        left = LEFT_CUT if code & CUT else 0
        for state in range(4):
            kept = _keep(state, code)
            cost[state] = min(cost[state], left + REROLE + after[NEXT[state]], NEVER if kept is None else left + after[kept])
    return _with_inserts(cost)


def cheapest_edits(codes: bytes, state: int, end: list[int], last: bool = True) -> Iterator[tuple[str, int, int]]:
    """Edit, message number and state after it; the number of an insert is that of the next message.

    ``end`` is the cost of finishing after these messages; unless they are the ``last``, more follow.
    """
    n, width = len(codes), isqrt(len(codes)) + 1
    marks, cost = {n: end}, end
    for i in range(n - 1, 0, -1):
        cost = step_back(codes[i], cost)
        if i % width == 0:
            marks[i] = cost
    for low in range(0, n, width):
        high = min(n, low + width)
        costs = [marks[high]]
        for i in range(high - 1, low - 1, -1):
            costs.append(step_back(codes[i], costs[-1]))
        for i in range(low, high):
            now, after = costs[high - i], costs[high - i - 1]
            while now[state] != DELETE + after[state] and now[state] == INSERT + now[NEXT[state]]:
                state = NEXT[state]
                yield "I", i, state
            if now[state] == DELETE + after[state]:
                yield "D", i, state
                continue
            kept = _keep(state, codes[i])
            fits = kept is not None and now[state] == (LEFT_CUT if codes[i] & CUT else 0) + after[kept]
            state = kept if fits else NEXT[state]
            yield "K" if fits else "R", i, state
    while last and end[state]:
        state = NEXT[state]
        yield "I", n, state


def _pack(batches):
    """One row per batch of sorted messages; a message equal to the one before it is marked as repeated."""
    before = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = list(zip(*(batch[c].to_pylist() for c in ("conv_key", "turn", "role", "text"))))
        codes = [c | REPEATED * (a == b) for c, a, b in zip(batch["code"].to_pylist(), [before, *rows[:-1]], rows)]
        before = rows[-1]
        batch = batch.set_column(batch.schema.get_field_index("code"), "code", pa.array(codes, pa.int32()))
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_batch(batch)
        yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["messages"])


def _conversations(data: bytes) -> list[tuple[pa.Table, bytes]]:
    """The conversations of a block, in order, with their messages' codes."""
    table = pa.ipc.open_stream(data).read_all()
    found, start = [], 0
    for _, rows in groupby(table["conv_key"].to_pylist()):
        length = sum(1 for _ in rows)
        part = table.slice(start, length)
        found.append((part, bytes(part["code"].to_pylist())))
        start += length
    return found


def _borders(batches):
    """First and last conversation of each block: the only ones that can go on in another block."""
    for batch in batches:
        for k in range(batch.num_rows):
            found = _conversations(batch["messages"][k].as_py())
            for at_start, (part, codes) in ((True, found[0]), (False, found[-1]))[:len(found)]:
                yield pa.RecordBatch.from_pylist([{
                    "block": batch["block"][k].as_py(), "at_start": at_start, "conv_key": part["conv_key"][0].as_py(),
                    "codes": codes, "last_turn": part["turn"][-1].as_py(), "last_role": codes[-1] & 3}],
                    schema=pa.schema({"block": pa.int64(), "at_start": pa.bool_(), "conv_key": pa.string(),
                                      "codes": pa.binary(), "last_turn": pa.int64(), "last_role": pa.int64()}))


def _add(batch: pa.RecordBatch, name: str, values: list, kind: pa.DataType) -> pa.RecordBatch:
    return batch.append_column(name, pa.array(values, kind))


def _crossings(batches):
    """Per part the cost from each state at its start to each state at its end, 16 numbers."""
    for batch in batches:
        costs = []
        for codes in batch["codes"].to_pylist():
            columns = []
            for state in range(4):
                cost = [0 if s == state else NEVER for s in range(4)]
                for code in reversed(codes):
                    cost = step_back(code, cost)
                columns.append(cost)
            costs.append([min(NEVER, columns[t][s]) for s in range(4) for t in range(4)])
        yield _add(batch, "costs", costs, pa.list_(pa.int64()))


def _ends(parts: pa.Table) -> pa.Table:
    """The vector at the end of each part of one conversation, from the last part to the first."""
    parts = parts.sort_by("block")
    end, ends = FINISH, []
    for costs in reversed(parts["costs"].to_pylist()):
        ends.append(end)
        end = [min(costs[4 * s + t] + end[t] for t in range(4)) for s in range(4)]
    return pa.table({"block": parts["block"], "at_start": parts["at_start"], "end": pa.array(ends[::-1], pa.list_(pa.int64()))})


def _exits(batches):
    """The state in which each part ends, for each state in which it may start."""
    for batch in batches:
        exits = []
        for codes, end in zip(batch["codes"].to_pylist(), batch["end"].to_pylist()):
            exits.append([[state, *(s for _, _, s in cheapest_edits(codes, state, end, last=False))][-1] for state in range(4)])
        yield _add(batch, "exits", exits, pa.list_(pa.int64()))


def _entries(parts: pa.Table) -> pa.Table:
    """The state in which each part of one conversation starts, from the first part to the last."""
    parts = parts.sort_by("block")
    state, states = START, []
    for exits in parts["exits"].to_pylist():
        states.append(state)
        state = exits[state]
    n = len(states)
    return pa.table({"block": parts["block"], "at_start": parts["at_start"], "state": pa.array(states, pa.int64()),
                     "part": pa.array(range(n), pa.int64()), "n_parts": pa.array([n] * n, pa.int64())})


_ALONE = {"state": START, "end": FINISH, "part": 0, "n_parts": 1, "turn_before": None, "role_before": None}


def _repair(part: pa.Table, codes: bytes, tie: dict) -> dict:
    roles, texts = part["role"].to_pylist(), part["text"].to_pylist()
    edits, messages, cost = [], [], 0
    for edit, i, state in cheapest_edits(codes, tie["state"], tie["end"], tie["part"] == tie["n_parts"] - 1):
        edits.append(edit)
        if edit == "D":
            cost += DELETE
            continue
        if edit != "I" and codes[i] & CUT:
            cost += LEFT_CUT
        cost += 0 if edit == "K" else INSERT if edit == "I" else REROLE
        messages.append({"role": roles[i] if edit == "K" else NAMES[state], "text": "" if edit == "I" else texts[i]})
    kinds = [c & 3 for c in codes]
    before = kinds[:-1] if tie["role_before"] is None else [tie["role_before"], *kinds[:-1]]
    turns = [t for t in (tie["turn_before"], *part["turn"].to_pylist()) if t is not None]
    return {"part": tie["part"], "n_parts": tie["n_parts"], "gaps": sum(max(0, b - a - 1) for a, b in zip(turns, turns[1:])),
            "blank": sum(c & BLANK > 0 for c in codes), "duplicate": sum(c & (BLANK | REPEATED) == REPEATED for c in codes),
            "truncated": sum(c & (BLANK | REPEATED | CUT) == CUT for c in codes),
            "illegal": sum(pair not in LEGAL for pair in zip(before, kinds[len(kinds) - len(before):])),
            "cost": cost, "edits": "".join(edits), "messages": messages}


def _repairer(id_type: pa.DataType):
    text = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
    longs = ("part", "n_parts", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema({"conv_id": id_type, **dict.fromkeys(longs, pa.int64()), "edits": pa.string(), "messages": text})

    def repair(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                found = _conversations(batch["messages"][k].as_py())
                ties = {0 if t["at_start"] else len(found) - 1: t for t in batch["ties"][k].as_py() or []}
                yield pa.RecordBatch.from_pylist([{"conv_id": part["conv_id"][0].as_py(), **_repair(part, codes, ties.get(i, _ALONE))}
                                                  for i, (part, codes) in enumerate(found)], schema=schema)
    return repair


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The repaired conversations of ``messages`` (``conv_id, turn`` integer, ``role, text``), and what was wrong.

    Messages are taken by turn, those without one first, ties by role and text. Each counts for its first
    fault: ``blank`` (no character but white space), ``duplicate`` (role and text seen earlier in the
    conversation) or ``truncated`` (last character that is no white space is none of ``.!?``). ``illegal``
    counts neighbours whose roles, by their initials, do not follow each other; ``gaps`` the turns missing
    between the first and the last.

    Edits are Keep (cost 0), Rerole to user or assistant (2), Delete (3; blank and duplicate messages must go)
    and Insert of an empty user or assistant message (2); a truncated message that stays adds 1. ``edits``
    holds the initials of the cheapest ones that leave ``system? (user assistant)+`` or nothing, ties by the
    first in ASCII order. ``messages`` holds what they leave.

    Returns one row per conversation; one that spans blocks of the sorted table comes in ``n_parts`` rows,
    numbered by ``part``, whose counts add up and whose edits and messages follow each other. A null role
    or text counts as one space, rows without ``conv_id`` as one conversation. Other columns are ignored.
    """
    spark = messages.sparkSession
    text = F.coalesce(F.col("text"), F.lit(" "))
    role = F.coalesce(F.col("role"), F.lit(" "))
    stripped = F.rtrim("text", F.lit(SPACE))
    initial = F.substring("role", 1, 1)
    code = (F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
            + F.when(stripped == "", BLANK).otherwise(0) + F.when(F.col("later"), REPEATED).otherwise(0)
            + F.when(F.substring(stripped, -1, 1).isin(".", "!", "?"), 0).otherwise(CUT))
    rows = (messages.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
            .withColumns({"message": F.xxhash64("role", "text"), "place": F.struct(F.col("turn").isNotNull(), "turn")}))
    first = rows.groupBy(F.col("conv_id").alias("conv"), F.col("message").alias("hash")).agg(F.min("place").alias("first"))
    order = ["conv_id", "turn", "role", "text"]
    sorted_rows = (rows.join(first, F.expr("conv_id <=> conv AND message = hash")).select(*order, (F.col("place") > F.col("first")).alias("later"))
                   .select(*order, F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("conv_key"), code.cast("int").alias("code"))
                   .repartitionByRange(*order).sortWithinPartitions(*order))
    with RunTables(spark) as tables:
        blocks = tables.store(sorted_rows.mapInArrow(_pack, "messages binary")
                              .withColumn("block", F.monotonically_increasing_id()), "message-blocks")
        conversation = Window.partitionBy("conv_key")
        borders = tables.store(blocks.mapInArrow(_borders, _PART), "borders")
        spanning = borders.groupBy("conv_key").agg(F.count("block").alias("n")).where("n > 1").select("conv_key")
        parts = tables.store(
            borders.join(spanning, "conv_key", "left_semi").select(
                "block", "at_start", "conv_key", "codes",
                F.lag("last_turn").over(conversation.orderBy("block")).alias("turn_before"),
                F.lag("last_role").over(conversation.orderBy("block")).alias("role_before")), "spanning-parts")
        costs = parts.select("block", "at_start", "conv_key", "codes").mapInArrow(
            _crossings, "block long, at_start boolean, conv_key string, codes binary, costs array<long>")
        ends = tables.store(costs.drop("codes").groupBy("conv_key").applyInArrow(
            _ends, "block long, at_start boolean, end array<long>"), "ends")
        exits = parts.join(ends, ["block", "at_start"]).select("block", "at_start", "conv_key", "codes", "end").mapInArrow(
            _exits, "block long, at_start boolean, conv_key string, codes binary, end array<long>, exits array<long>")
        entries = exits.select("block", "at_start", "conv_key", "exits").groupBy("conv_key").applyInArrow(
            _entries, "block long, at_start boolean, state long, part long, n_parts long")
        ties = (entries.join(ends, ["block", "at_start"])
                .join(parts.select("block", "at_start", "turn_before", "role_before"), ["block", "at_start"])
                .groupBy("block").agg(F.collect_list(F.struct(
                    "at_start", "state", "end", "part", "n_parts", "turn_before", "role_before")).alias("ties")))
        id_type = messages.schema["conv_id"].dataType
        repaired = blocks.join(ties, "block", "left").mapInArrow(
            _repairer(to_arrow_type(id_type)), f"conv_id {id_type.simpleString()}, {_REPAIRED}")
        return materialize(repaired, "repaired-conversations")
