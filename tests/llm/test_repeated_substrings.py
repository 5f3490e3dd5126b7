"""Removal of repeated byte strings against a brute-force version, and suffix arrays against sorting."""

import os
import random

import pytest

from adpulse.llm import repeated_substrings as rs
from adpulse.llm.suffix_array import suffix_array
from adpulse.session import checkpoint_root

SCHEMA = "place long, text string, doc_id long, kept string"


def brute_force(rows, length):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            window = data[i:i + length]
            if window in seen:
                gone[i:i + length] = [True] * length
            seen.add(window)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc_id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=str)


def check(spark, rows, length):
    df = spark.createDataFrame([(0, text, doc_id, "x") for doc_id, text in rows], SCHEMA)
    got = [tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in rs.remove_repeated_substrings(df.repartition(5), length).collect()]
    assert sorted(got, key=str) == brute_force(rows, length)


def passages(seed):
    rng = random.Random(seed)

    def text(n):
        return "".join(rng.choice("abcdefgh é\n") for _ in range(n))

    shared = [text(n) for n in (30, 60, 90, 400)]
    rows = [(i, "".join(rng.choice(shared)[rng.randrange(20):] + text(rng.randrange(40)) for _ in range(rng.randrange(5)))) for i in range(60)]
    rows += [(i, rows[i - 60][1]) for i in range(60, 75)]
    return rows + [(80, None), (81, ""), (82, "-" * 3000), (83, "ab" * 700 + "-" * 200), (84, "\0" * 90), (None, rows[5][1] + "tail")]


@pytest.mark.parametrize("many", [4096, 2])
def test_equals_brute_force(spark, monkeypatch, many):
    monkeypatch.setattr(rs, "MANY_STRETCHES", many)
    monkeypatch.setattr(rs, "BLOCK_BYTES", 2000)
    check(spark, passages(many), 40)


def test_texts_are_written_once(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    docs = spark.createDataFrame([(0, "ab" * 90, 1, "x"), (0, "ab" * 90, 2, "x")], SCHEMA)
    assert {r.n_removed for r in rs.remove_repeated_substrings(docs).collect()} == {80 + 98, 180}
    assert [name.rsplit("-", 1)[0] for name in set(os.listdir(root)) - before] == ["byte-blocks"]


def test_empty_table(spark):
    assert rs.remove_repeated_substrings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_suffix_array_equals_sorting():
    rng = random.Random(3)
    for _ in range(2000):
        text = [rng.randrange(rng.choice([1, 2, 3, 10])) for _ in range(rng.randint(0, 40))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i, t=text: t[i:])


def test_hashes_tell_runs_apart():
    import numpy as np
    data = np.frombuffer(b"abcabcabdabcabc", np.uint8)
    for length in (1, 3, 5, 7):
        hashes = rs.hash_runs(data, length).tolist()
        runs = [bytes(data[i:i + length]) for i in range(len(data) - length + 1)]
        assert len(hashes) == len(runs)
        assert {(a == b) == (x == y) for a, x in zip(hashes, runs) for b, y in zip(hashes, runs)} == {True}
