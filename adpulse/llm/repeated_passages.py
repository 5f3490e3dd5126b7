"""Removing word passages that an earlier document already has.

A window is ``length`` consecutive words of one document. Each word covered by a
window that also starts in a document with a smaller id is removed.

Windows are searched by levels of doubling length (7 and 13 words for 13). At each
level a window stands for its smallest part of that level's length, so equal
windows have equal parts and far fewer distinct ones are compared than there are
windows. Only windows whose part repeats between documents go on to twice that
length, until the full length is reached or none is left.

Texts travel in blocks of a few megabytes. A block asks once for each distinct
part it holds, however many of its documents share it; the questions are dealt
by hash, and each answer is one byte. So a passage found in a third of all
documents weighs no more than one entry per block, and any task holds one block
or one range of hashes.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.words import (WHITE_SPACE, TextSlice, letter_codes, sequences, slices, split_words, within_text)
from adpulse.session import materialize

BLOCK_BYTES = 4 << 20
#: Text whose windows one task compares.
RANGE_BYTES = 32 << 20
SHORTEST_PART = 5
LAST_ID = np.iinfo(np.int64).max

_BLOCK = "ids array<long>, lengths array<int>, texts binary, size long"
_QUESTION = "block long, hash_range int, parts binary, first_ids binary"
_ANSWER = "block long, hash_range int, repeated binary"
_CLEANED = "doc_id long, n_words long, n_removed long, text string"


def part_lengths(length: int) -> list[int]:
    """The levels of a search: each at most twice the one before, the last the full length."""
    lengths = [length]
    while -(-lengths[0] // 2) >= SHORTEST_PART:
        lengths.insert(0, -(-lengths[0] // 2))
    return lengths


def _pack(batches):
    """Blocks of whole texts in id order, compressed; rows without an id come last."""
    for batch in batches:
        order = pc.sort_indices(batch["doc_id"], null_placement="at_end")
        batch = batch.take(order)
        for part in slices(batch["text"], BLOCK_BYTES):
            lengths = np.diff(part.offsets).astype(np.int32)
            ids = batch["doc_id"].slice(part.first, len(lengths))
            yield pa.RecordBatch.from_pylist([{
                "ids": ids.to_pylist(), "lengths": lengths.tolist(), "size": len(part.data),
                "texts": pa.compress(part.data.tobytes(), "zstd", asbytes=True)}],
                schema=pa.schema({"ids": pa.list_(pa.int64()), "lengths": pa.list_(pa.int32()), "texts": pa.binary(),
                                  "size": pa.int64()}))


def smallest_parts(hashes: np.ndarray, length: int, part: int) -> np.ndarray:
    """For each window of ``length`` words the smallest hash among its runs of ``part`` words."""
    out, covered, wanted = sequences(hashes, part), 1, length - part + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        out = np.minimum(out[:len(out) - step], out[step:])
        covered += step
    return out


class _Distinct:
    """The distinct values of an array in rising order, with where each is first and last seen."""

    def __init__(self, values: np.ndarray):
        order = np.argsort(values, kind="stable")
        ranked = values[order]
        new = np.ones(len(values), bool)
        new[1:] = ranked[1:] != ranked[:-1]
        starts = np.flatnonzero(new)
        self.values = ranked[starts]
        self.first = order[starts]
        self.last = order[np.append(starts[1:], len(values)) - 1] if len(values) else starts
        self.index = np.empty(len(values), np.int64)
        self.index[order] = np.cumsum(new) - 1


class _Block:
    """One block's texts and the windows that are still candidates."""

    def __init__(self, row: dict, length: int):
        self.id, self.ids, self.length = row["block"], row["ids"], length
        data = pa.decompress(row["texts"], row["size"], "zstd", asbytes=True)
        self.offsets = np.concatenate([[0], np.cumsum(row["lengths"], dtype=np.int64)])
        self.data = data
        self.words = split_words(TextSlice(0, np.frombuffer(data, np.uint8), self.offsets),
                                 letter_codes(WHITE_SPACE, lower=False))
        self.open = np.flatnonzero(within_text(self.words.offsets, length))
        self.text_of = np.repeat(np.arange(len(self.ids)), np.diff(self.words.offsets))

    def parts(self, part: int) -> _Distinct:
        return _Distinct(smallest_parts(self.words.hashes, self.length, part)[self.open])

    def narrow(self, part: int, answers: list[dict]) -> None:
        """Keep the windows whose part repeats: in a smaller id at the full length, else in any other."""
        found = self.parts(part)
        bits = b"".join(a["repeated"] for a in sorted(answers, key=lambda a: a["hash_range"]))
        repeated = np.frombuffer(bits, np.uint8).astype(bool)[found.index]
        texts = self.text_of[self.open]
        if part == self.length:
            repeated |= self._ids()[texts] > self._ids()[texts[found.first]][found.index]
        else:
            repeated |= (texts[found.first] != texts[found.last])[found.index]
        self.open = self.open[repeated]

    def _ids(self) -> np.ndarray:
        return np.array([LAST_ID if i is None else i for i in self.ids], np.int64)

    def questions(self, part: int, ranges: int) -> list[dict]:
        found = self.parts(part)
        where = ((found.values >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        cuts = np.searchsorted(where, np.arange(ranges + 1, dtype=np.uint64))
        first = self._ids()[self.text_of[self.open][found.first]] if part == self.length else None
        return [{"block": self.id, "hash_range": k, "parts": found.values[a:b].tobytes(),
                 "first_ids": None if first is None else first[a:b].tobytes()}
                for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]

    def cleaned(self) -> pa.RecordBatch:
        edges = np.zeros(len(self.words.hashes) + 1, np.int32)
        edges[self.open] += 1
        edges[self.open + self.length] -= 1
        removed = np.cumsum(edges[:-1]) > 0
        texts, gone = [], []
        for k in range(len(self.ids)):
            words = self.data[self.offsets[k]:self.offsets[k + 1]].split()
            mine = removed[self.words.offsets[k]:self.words.offsets[k + 1]]
            gone.append(int(mine.sum()))
            texts.append(b" ".join(compress(words, ~mine) if gone[-1] else words))
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids, pa.int64()), pa.array(np.diff(self.words.offsets), pa.int64()), pa.array(gone, pa.int64()),
             pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])


def _blocks(batches, length: int, lengths: list[int]):
    """Blocks with their answers so far applied; one at a time, whatever a batch holds."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = batch.slice(k, 1).to_pylist()[0]
            block = _Block(row, length)
            for level, part in enumerate(lengths):
                block.narrow(part, row[f"answers{level}"] or [])
            yield block


def _asker(length: int, known: list[int], part: int, ranges: int):
    schema = pa.schema({"block": pa.int64(), "hash_range": pa.int32(), "parts": pa.binary(), "first_ids": pa.binary()})

    def ask(batches):
        for block in _blocks(batches, length, known):
            yield pa.RecordBatch.from_pylist(block.questions(part, ranges), schema=schema)
    return ask


def _answer(table: pa.Table) -> pa.Table:
    """Per asked part one byte: whether another block has it too, or has it in a smaller id."""
    parts = [np.frombuffer(x, np.uint64) for x in table["parts"].to_pylist()]
    found = _Distinct(np.concatenate(parts))
    if table["first_ids"].null_count:
        repeated = (found.first != found.last)[found.index]
    else:
        ids = np.concatenate([np.frombuffer(x, np.int64) for x in table["first_ids"].to_pylist()])
        smallest = np.full(len(found.values), LAST_ID)
        np.minimum.at(smallest, found.index, ids)
        repeated = smallest[found.index] < ids
    cuts = np.cumsum([len(p) for p in parts])[:-1]
    return pa.table({"block": table["block"], "hash_range": table["hash_range"],
                     "repeated": pa.array([r.tobytes() for r in np.split(repeated, cuts)], pa.binary())})


def remove_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` (``doc_id`` integer, ``text``) without words of passages seen in a smaller id.

    Words are separated by ASCII white space and compared as written. Windows are
    judged on the input, not on what is left. Returns one row per input row:
    ``doc_id, n_words, n_removed, text``, the text being the words kept, joined by
    one space.

    A null or blank text has no words and comes back empty. Rows without an id
    count as later than all others; rows that share an id count as one document,
    so they never remove each other's words. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    packed = rows.mapInArrow(_pack, _BLOCK).withColumn("block", F.monotonically_increasing_id())
    blocks = materialize(packed, "text-blocks")
    size = blocks.agg(F.sum("size")).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + size // RANGE_BYTES)
    known: list[int] = []
    for level, part in enumerate(part_lengths(length)):
        asked = blocks.mapInArrow(_asker(length, known, part, ranges), _QUESTION)
        answers = materialize(asked.groupBy("hash_range").applyInArrow(_answer, _ANSWER)
                               .where(F.expr("length(repeated) > 0")), "answers")
        per_block = answers.groupBy("block").agg(
            F.collect_list(F.struct("hash_range", "repeated")).alias(f"answers{level}"))
        blocks = blocks.join(per_block, "block", "left")
        known.append(part)

    def clean(batches, done=tuple(known)):
        for block in _blocks(batches, length, list(done)):
            yield block.cleaned()

    return blocks.mapInArrow(clean, _CLEANED)
