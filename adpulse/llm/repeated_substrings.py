"""Removing byte strings that the corpus already has further up, found with suffix arrays.

A window is ``length`` consecutive bytes of one text. Each window is tied to an anchor,
the run of ``GRAM`` bytes in it with the smallest hash, so equal windows have equal
anchors at equal places. Neighbouring windows share their anchor; together they form a
stretch of text. Equal windows can only lie in stretches of the same anchor.

Texts travel in blocks of a few megabytes. Each block first asks which of its anchors
other blocks have too. Stretches with such an anchor are then dealt by it, each distinct
one once per block. Tasks build a suffix array over the distinct stretches of an anchor,
read as words of eight bytes counted from the anchor. Suffixes that share all whole words
of a window are neighbours there; of those that share the whole window, all but the
earliest one are repeats.

An anchor with very many different stretches, say the start of a notice that stands in a
third of all texts, would fill one task. Its windows are dealt one by one instead, by a
hash of the whole window, so that each meets only its equals.
"""

from __future__ import annotations

from itertools import groupby
from struct import unpack_from

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.suffix_array import suffix_array
from adpulse.llm.words import mix, slices
from adpulse.session import materialize

GRAM, WORD = 24, 8
BLOCK_BYTES = 2 << 20
#: Text whose stretches one task compares.
RANGE_BYTES = 8 << 20
#: Different stretches of one anchor, summed over blocks, beyond which its windows are dealt one by one.
MANY_STRETCHES = 4096
LAST_ID = np.iinfo(np.int64).max

_LETTERS = mix(np.arange(1, 257, dtype=np.uint64))
_STEP = 0x9E3779B97F4A7C15
_PLACE = np.uint64(0xFFFFFFFF)

_BLOCK = "ids array<long>, lengths array<long>, texts binary, size long"
_QUESTION = pa.schema({"block": pa.int64(), "hash_range": pa.int32(), "anchors": pa.binary(), "counts": pa.binary()})
_STRETCH = pa.schema({"hash_range": pa.int32(), "anchor": pa.int64(), "stretch": pa.binary(), "at": pa.int32(),
                      "windows": pa.int32(), "doc_id": pa.int64(), "block": pa.int64(), "place": pa.int64()})


def _pack(batches):
    """Blocks of whole texts in id order, compressed; rows without an id come last."""
    for batch in batches:
        batch = batch.take(pc.sort_indices(batch["doc_id"], null_placement="at_end"))
        for part in slices(batch["text"], BLOCK_BYTES):
            lengths = np.diff(part.offsets)
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch["doc_id"].slice(part.first, len(lengths)).to_pylist()], pa.list_(pa.int64())),
                 pa.array([lengths.tolist()], pa.list_(pa.int64())),
                 pa.array([pa.compress(part.data.tobytes(), "zstd", asbytes=True)], pa.binary()), pa.array([len(part.data)], pa.int64())],
                ["ids", "lengths", "texts", "size"])


def hash_runs(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` bytes, built up from runs of 1, 2, 4, ... bytes."""
    runs, size, out, done = _LETTERS[data], 1, None, 0
    while True:
        if length & size:
            if out is None:
                out = runs
            else:
                n = len(data) - done - size + 1
                out = out[:n] * np.uint64(pow(_STEP, size, 1 << 64)) + runs[done:done + n]
            done += size
        if done == length:
            return mix(out)
        n = len(runs) - size
        runs, size = runs[:n] * np.uint64(pow(_STEP, size, 1 << 64)) + runs[size:], 2 * size


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:len(values) - step], values[step:])
        covered += step
    return values


class _Block:
    """A block's texts, and the stretches of windows that share an anchor."""

    def __init__(self, row: dict, length: int):
        self.id, self.length = row["block"], length
        self.ids = [LAST_ID if i is None else i for i in row["ids"]]
        self.text = pa.decompress(row["texts"], row["size"], "zstd", asbytes=True)
        self.data = np.frombuffer(self.text, np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum(row["lengths"], dtype=np.int64)])
        self.starts = self.sizes = self.at = np.zeros(0, np.int64)
        self.anchors = np.zeros(0, np.uint64)
        n = len(self.data) - length + 1
        if n > 0:
            grams = hash_runs(self.data, GRAM)
            found = _smallest(grams & ~_PLACE | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1) & _PLACE
            inside = np.zeros(len(self.data) + 1, np.int8)
            long = np.diff(self.offsets) >= length
            inside[self.offsets[:-1][long]] += 1
            inside[self.offsets[1:][long] - length + 1] -= 1
            inside = np.cumsum(inside[:n], dtype=np.int8) > 0
            new = np.ones(n + 1, bool)
            new[1:-1] = (found[1:] != found[:-1]) | (inside[1:] != inside[:-1])
            edges = np.flatnonzero(new)
            used = inside[edges[:-1]]
            self.starts, self.sizes = edges[:-1][used], np.diff(edges)[used]
            places = found[self.starts].astype(np.int64)
            # the smallest hashes are small: mixed again, they spread over all ranges
            self.anchors, self.at = mix(grams[places]), places - self.starts
        # the first of equal stretches stands for all of the block
        first: dict[bytes, int] = {}
        ends = self.starts + self.sizes + length - 1
        self.first = np.array([first.setdefault(self.text[a:b], k) for k, (a, b) in enumerate(zip(self.starts.tolist(), ends.tolist()))],
                              np.int64)
        self.copy = self.first != np.arange(len(self.first))

    def questions(self, ranges: int) -> pa.RecordBatch:
        """Distinct anchors per range of hashes, and how many different stretches each has here."""
        anchors, counts = np.unique(self.anchors[~self.copy], return_counts=True)
        cuts = np.searchsorted(_range(anchors, ranges), np.arange(ranges + 1))
        rows = [{"block": self.id, "hash_range": k, "anchors": anchors[a:b].tobytes(), "counts": counts[a:b].astype(np.uint32).tobytes()}
                for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
        return pa.RecordBatch.from_pylist(rows, schema=_QUESTION)

    def shared(self, answers: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        """Stretches to compare as a whole, and windows to compare one by one."""
        anchors, where = np.unique(self.anchors[~self.copy], return_inverse=True)
        totals = np.frombuffer(b"".join(a["totals"] for a in sorted(answers, key=lambda a: a["hash_range"])), np.uint32)
        totals, mine = totals[where] if len(anchors) else totals, np.flatnonzero(~self.copy)
        apart = mine[totals > MANY_STRETCHES]
        windows = np.repeat(self.starts[apart] - np.concatenate([[0], np.cumsum(self.sizes[apart])[:-1]]), self.sizes[apart]) \
            + np.arange(self.sizes[apart].sum()) if len(apart) else np.zeros(0, np.int64)
        return mine[(totals > 1) & (totals <= MANY_STRETCHES)], windows

    def doc_of(self, places: np.ndarray) -> np.ndarray:
        return np.array(self.ids, np.int64)[np.searchsorted(self.offsets, places, "right") - 1]

    def stretches(self, answers: list[dict], ranges: int) -> pa.RecordBatch:
        whole, windows = self.shared(answers)
        hashes = hash_runs(self.data, self.length)[windows] if len(windows) else np.zeros(0, np.uint64)
        _, once = np.unique(hashes, return_index=True)
        starts, sizes = self.starts[whole], self.sizes[whole]
        keys = np.concatenate([self.anchors[whole], hashes[once]])
        places = np.concatenate([starts, windows[once]])
        texts = [self.text[a:b] for a, b in zip(starts.tolist(), (starts + sizes + self.length - 1).tolist())]
        return pa.RecordBatch.from_arrays(
            [pa.array(_range(keys, ranges).astype(np.int32)), pa.array(keys.view(np.int64)), pa.array(texts + [b""] * len(once), pa.binary()),
             pa.array(np.concatenate([self.at[whole], np.zeros(len(once), np.int64)]).astype(np.int32)),
             pa.array(np.concatenate([sizes, np.ones(len(once), np.int64)]).astype(np.int32)), pa.array(self.doc_of(places)),
             pa.array(np.full(len(keys), self.id, np.int64)), pa.array(places)], schema=_STRETCH)

    def repeats(self, answers: list[dict], found: list[dict]) -> np.ndarray:
        """True for each window start that the corpus has earlier."""
        out = np.zeros(len(self.data) + 1, bool)
        for row in found:
            out[row["place"]:row["place"] + row["windows"]] = np.frombuffer(row["repeats"], bool)
        windows = self.shared(answers)[1]
        if len(windows):
            _, once, where = np.unique(hash_runs(self.data, self.length)[windows], return_index=True, return_inverse=True)
            out[windows] = out[windows[once]][where] | (np.arange(len(windows)) != once[where])
        copies = np.flatnonzero(self.copy)
        if len(copies):
            edges = np.zeros(len(out) + 1, np.int32)
            np.add.at(edges, self.starts[copies], 1)
            np.add.at(edges, self.starts[copies] + self.sizes[copies], -1)
            out |= np.cumsum(edges[:-1]) > 0
        return out

    def cleaned(self, repeats: np.ndarray) -> pa.RecordBatch:
        edges = np.zeros(len(self.data) + 1, np.int32)
        starts = np.flatnonzero(repeats)
        edges[starts] += 1
        edges[starts + self.length] -= 1
        removed = np.cumsum(edges[:-1]) > 0
        gone, spans, kept = [], [], []
        for a, b in zip(self.offsets[:-1], self.offsets[1:]):
            mine = removed[a:b]
            gone.append(int(mine.sum()))
            spans.append(int(mine[:1].sum() + (mine[1:] & ~mine[:-1]).sum()))
            kept.append(self.data[a:b][~mine].tobytes() if gone[-1] else self.text[a:b])
        return pa.RecordBatch.from_arrays(
            [pa.array([None if i == LAST_ID else i for i in self.ids], pa.int64()), pa.array(np.diff(self.offsets)),
             pa.array(gone, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def _range(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return (((hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)).astype(np.int64)


def _totals(table: pa.Table) -> pa.Table:
    """For each asked anchor the number of different stretches, summed over all blocks."""
    anchors = [np.frombuffer(x, np.uint64) for x in table["anchors"].to_pylist()]
    counts = np.concatenate([np.frombuffer(x, np.uint32) for x in table["counts"].to_pylist()])
    _, where = np.unique(np.concatenate(anchors), return_inverse=True)
    totals = np.minimum(np.bincount(where, counts), MANY_STRETCHES + 1).astype(np.uint32)[where]
    cuts = np.cumsum([len(a) for a in anchors])[:-1]
    return pa.table({"block": table["block"], "hash_range": table["hash_range"],
                     "totals": pa.array([t.tobytes() for t in np.split(totals, cuts)], pa.binary())})


def repeated_windows(stretches: list[tuple[bytes, tuple]], length: int) -> list[bytearray]:
    """For each distinct stretch the windows that stand earlier in another one.

    A stretch comes with the place of its anchor in it and its earliest place in the corpus.
    """
    words, where, found = [], [], []
    whole = (length - WORD + 1) // WORD
    for k, (stretch, (at, *_)) in enumerate(stretches):
        found.append(bytearray(len(stretch) - length + 1))
        first = at % WORD
        count = (len(stretch) - first) // WORD
        words += unpack_from(f"<{count}Q", stretch, first)
        words.append(-1)
        where += [(k, first + WORD * i) for i in range(count - whole + 1)]
        where += [None] * min(whole, count + 1)
    starts = [i for i in suffix_array(words) if where[i]]
    for _, alike in groupby(starts, key=lambda i: words[i:i + whole]):
        alike = [where[i] for i in alike]
        if len(alike) == 1:
            continue
        for head in range(WORD):
            earliest: dict[bytes, tuple] = {}
            for k, i in alike:
                i -= head
                if 0 <= i < len(found[k]):
                    stretch, (_, doc, block, place) = stretches[k]
                    window, here = stretch[i:i + length], (doc, block, place + i, k, i)
                    other = earliest.setdefault(window, here)
                    if other is not here:
                        earliest[window], (*_, k2, i2) = (other, here) if other < here else (here, other)
                        found[k2][i2] = 1
    return found


def _comparer(length: int):
    def compare(table: pa.Table) -> pa.Table:
        """Per stretch one byte for each of its windows: whether it stands earlier elsewhere."""
        table = table.sort_by([(c, "ascending") for c in ("anchor", "doc_id", "block", "place")])
        rows = list(zip(*(table[c].to_pylist() for c in ("anchor", "stretch", "windows", "at", "doc_id", "block", "place"))))
        out = []
        for _, same in groupby(rows, key=lambda r: r[0]):
            distinct: dict[bytes, tuple] = {}
            order = []
            for _, stretch, windows, *place in same:
                order.append((stretch, windows, stretch in distinct))
                distinct.setdefault(stretch, tuple(place))
            found = {} if len(distinct) == 1 else dict(zip(distinct, repeated_windows(list(distinct.items()), length)))
            out += [b"\1" * windows if copy else bytes(found.get(stretch) or windows) for stretch, windows, copy in order]
        return pa.table({"block": table["block"], "place": table["place"], "windows": table["windows"], "repeats": pa.array(out, pa.binary())})
    return compare


def _blocks(batches, length: int):
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            yield row, _Block(row, length)


def remove_repeated_substrings(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` (``doc_id`` integer, ``text``) without the bytes of strings that stand earlier in the corpus.

    Each byte covered by a string of ``length`` bytes (more than 24) that also starts earlier, in a smaller
    id or further up in the same text, is removed; strings are judged on the input and never cross texts.
    Returns one row per input row: ``doc_id, n_bytes, n_removed, n_spans`` (runs removed) and ``kept``, the
    remaining bytes, which may begin or end within a character.

    A null text is an empty one. Rows without an id count as later than all others; rows that share an id
    have the order of the table. Other columns are ignored.

    The compressed texts are written under the checkpoint root. The search runs when the result is read,
    so store a result that is used more than once.
    """
    if length <= GRAM:
        raise ValueError(f"length must be more than {GRAM}")
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    blocks = materialize(rows.mapInArrow(_pack, _BLOCK).withColumn("block", F.monotonically_increasing_id()), "byte-blocks")
    size = blocks.agg(F.sum("size")).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + size // RANGE_BYTES)

    def ask(batches):
        for _, block in _blocks(batches, length):
            yield block.questions(ranges)

    def stretch(batches):
        for row, block in _blocks(batches, length):
            yield block.stretches(row["totals"] or [], ranges)

    def clean(batches):
        for row, block in _blocks(batches, length):
            yield block.cleaned(block.repeats(row["totals"] or [], row["found"] or []))

    asked = blocks.mapInArrow(ask, "block long, hash_range int, anchors binary, counts binary")
    totals = (asked.groupBy("hash_range").applyInArrow(_totals, "block long, hash_range int, totals binary")
              .groupBy("block").agg(F.collect_list(F.struct("hash_range", "totals")).alias("totals")))
    # Both uses stand in one plan, so that the texts are shuffled once and not written a second time.
    known = blocks.join(totals, "block", "left")
    dealt = known.mapInArrow(stretch, "hash_range int, anchor long, stretch binary, at int, windows int, doc_id long, block long, place long")
    found = (dealt.groupBy("hash_range").applyInArrow(_comparer(length), "block long, place long, windows int, repeats binary")
             .where(F.expr("instr(hex(repeats), '1') > 0"))
             .groupBy("block").agg(F.collect_list(F.struct("place", "windows", "repeats")).alias("found")))
    return known.join(found, "block", "left").mapInArrow(
        clean, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
