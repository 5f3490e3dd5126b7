"""Repaired conversations against a search over all edits; the chats are made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from adpulse.llm.conversation_repair import FINISH, START, cheapest_edits
from adpulse.llm.queries import conversation_repairs

SCHEMA = "part int, conv_id long, turn int, role string, text string"
SPACE = " \t\n\x0b\f\r"


def search(rows):
    """Cheapest edits by Dijkstra's search over (message, roles so far), the first in ASCII order."""
    queue, done = [(0, "", 0, "", "")], set()
    while queue:
        cost, edits, i, last, out = heapq.heappop(queue)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return cost, edits, out
        following = "a" if last == "u" else "u"
        name = {"u": "user", "a": "assistant"}[following]
        if i < len(rows):
            role, text, fault = rows[i]
            extra = fault == "truncated"
            heapq.heappush(queue, (cost + 3, edits + "D", i + 1, last, out))
            if fault not in ("blank", "duplicate"):
                heapq.heappush(queue, (cost + 2 + extra, edits + "R", i + 1, following, f"{out}\n{name}:{text}"))
                if role[:1] == following or (role[:1] == "s" and not last):
                    heapq.heappush(queue, (cost + extra, edits + "K", i + 1, role[0], f"{out}\n{role}:{text}"))
        heapq.heappush(queue, (cost + 2, edits + "I", i, following, f"{out}\n{name}:"))


def brute_force(rows):
    out = []
    for conv in {r[1] for r in rows}:
        mine = sorted(((t, r or " " if r is None else r, " " if x is None else x) for _, c, t, r, x in rows if c == conv),
                      key=lambda m: (m[0] is not None, m[0] or 0, m[1], m[2]))
        seen, judged = set(), []
        for _, role, text in mine:
            end = text.rstrip(SPACE)[-1:]
            judged.append((role, text, "blank" if not end else "duplicate" if (role, text) in seen
                           else "truncated" if end not in ".!?" else ""))
            seen.add((role, text))
        turns = {t for t, _, _ in mine if t is not None}
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        faults = [sum(f == kind for *_, f in judged) for kind in ("blank", "duplicate", "truncated")]
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        cost, edits, text = search(judged)
        out.append((conv, gaps, *faults, illegal, cost, edits, hashlib.sha256(text[1:].encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_chats(seed, chats, length):
    rng = random.Random(seed)
    texts = ["Hi there.", "Yes!", "Why? ", "cut off", "", " \n", None, "Fine.\x0b", "été", "a.b"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    return [(7, rng.choice([conv, conv, None]) if conv == 0 else conv, rng.choice([i, i, i + 2, None]), rng.choice(roles), rng.choice(texts))
            for conv in range(chats) for i in range(rng.randint(1, length))]


@pytest.mark.parametrize("block", [10000, 3])
def test_equals_search_over_all_edits(spark, block):
    rows = made_up_chats(block, 40, 14)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", block)
    try:
        got = conversation_repairs(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((tuple(r) for r in got), key=str) == brute_force(rows)


def test_long_conversation_keeps_few_vectors():
    codes = bytes([2, 3] * 20000)
    assert "".join(e for e, _, _ in cheapest_edits(codes, START, FINISH)) == "K" * 40000


def test_empty_table(spark):
    assert conversation_repairs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_edits_leave_the_wanted_order():
    rng = random.Random(1)
    for _ in range(300):
        codes = bytes(rng.randrange(32) for _ in range(rng.randint(1, 30)))
        states = "".join(" sua"[s] for e, _, s in cheapest_edits(codes, START, FINISH) if e != "D")
        assert re.fullmatch("(s?(ua)+)?", states)
