"""Finding benchmark passages in documents, also slightly edited ones.

If a passage of m characters occurs with at most e edits, it shares at least
``m + 1 - q * (e + 1)`` of its character q-grams with that place (the q-gram lemma), and
all of them lie on diagonals ``place in text - place in passage`` at most e apart.
So shared q-grams are counted in bands of diagonals that overlap by half, only bands
that reach the bound are looked at, and an alignment within the band decides.

Long stretches that repeat a few characters, such as rulers and rows of dots, would share
q-grams with every such passage at every place. No passage reaches from one end of such a
stretch to the other, so its middle is left out: what can be found in it, the ends show too.

The benchmark is the query set: it is read in blocks of a fixed size, and each block is
compared with all documents in one pass that shuffles nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.words import mix, slices

GRAM = 10
#: Edits allowed per character of a passage.
EDIT_SHARE = 0.08
#: Characters of the benchmark that one pass over the documents looks for.
BLOCK_CHARS = 4 << 20
#: Bits of the table that rules out most q-grams of a text at once.
SIEVE_BITS = 22
#: Stretches that repeat so many characters or fewer are cut short, with a character in the gap that no text has.
LONGEST_PERIOD = 16
MARK = "\U0010FFFF"


def plain(text: str | None) -> str:
    """Lower case, with single spaces."""
    return " ".join((text or "").lower().split())


def gram_hashes(text: str) -> np.ndarray:
    """A hash of the ``GRAM`` characters at each place."""
    letters = mix(np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64) + np.uint64(1))
    sums, size = letters, 1
    while size < GRAM:
        step = min(size, GRAM - size)
        factor = np.uint64(pow(0x9E3779B97F4A7C15, step, 1 << 64))
        n = max(0, len(sums) - step)
        # a run of size + step characters: its first size ones, then its last step ones
        tail = sums[step:] if step == size else _runs(letters, step)[size:size + n]
        sums, size = sums[:n] * factor + tail[:n], size + step
    return sums


def _runs(letters: np.ndarray, size: int) -> np.ndarray:
    out = letters[:max(0, len(letters) - size + 1)]
    for k in range(1, size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + letters[k:len(letters) - size + 1 + k]
    return out


def may_repeat(text: str, reach: int) -> bool:
    """False if ``without_middles`` has nothing to leave out.

    What it shortens is so long that it covers one of the places looked at here, where its characters come again at once.
    """
    return any(text.find(text[k:k + LONGEST_PERIOD], k + 1, k + 2 * LONGEST_PERIOD) >= 0 for k in range(0, len(text), 2 * reach))


def without_middles(text: str, reach: int) -> tuple[str, list[tuple[int, int]]]:
    """``text`` without the middles of long stretches that repeat up to ``LONGEST_PERIOD`` characters.

    ``reach`` characters stay at either end, with a mark between them that no passage holds. Also returns where the
    marks are, and how many characters each stands for.
    """
    if len(text) <= 2 * reach + 2 * LONGEST_PERIOD or not may_repeat(text, reach):
        return text, []
    letters = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    middles, done = [], 0
    for period in range(1, LONGEST_PERIOD + 1):
        differ = np.flatnonzero(np.concatenate([[True], letters[period:] != letters[:-period], [True]]))
        long = np.flatnonzero(np.diff(differ) > 2 * reach + 2 * LONGEST_PERIOD)
        middles += [(int(differ[k]) + reach + period, int(differ[k + 1]) - reach - 1 + period - 1) for k in long]
    parts, marks, length = [], [], 0
    for start, end in sorted(middles):
        start = max(start, done)
        if end > start:
            parts += [text[done:start], MARK]
            length += start - done + 1
            marks.append((length - 1, end - start - 1))
            done = end
    return "".join([*parts, text[done:]]), marks


class Passages:
    """One block of the benchmark, indexed by q-gram."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        self.texts = [t for _, t in items]
        lengths = np.array([len(t) for t in self.texts])
        self.edits = np.minimum((lengths * EDIT_SHARE).astype(int), lengths // GRAM - 1)
        self.reach = int((lengths + 5 * self.edits + 3).max()) + LONGEST_PERIOD
        self.bound = lengths + 1 - GRAM * (self.edits + 1)
        hashes = [gram_hashes(t) for t in self.texts]
        item = np.repeat(np.arange(len(items)), [len(h) for h in hashes])
        place = np.concatenate([np.arange(len(h)) for h in hashes])
        hashes = np.concatenate(hashes)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.item, self.place = hashes[order], item[order], place[order]
        self.sieve = np.zeros(1 << SIEVE_BITS, bool)
        self.sieve[hashes >> np.uint64(64 - SIEVE_BITS)] = True

    def candidates(self, text: str) -> Iterator[tuple[int, int]]:
        """(item, first diagonal) of the bands with enough shared q-grams."""
        hashes = gram_hashes(text)
        at = np.flatnonzero(self.sieve[hashes >> np.uint64(64 - SIEVE_BITS)])
        low = np.searchsorted(self.hashes, hashes[at], "left")
        n = np.searchsorted(self.hashes, hashes[at], "right") - low
        hit = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        item, diagonal = self.item[hit], np.repeat(at, n) - self.place[hit] + len(text)
        width = self.edits[item] + 1
        half = diagonal // width
        # a band covers two halves, so any run of diagonals within the edits lies in one
        bands, count = np.unique(np.concatenate([item << 40 | half, item << 40 | (half - 1)]), return_counts=True)
        item = bands >> 40
        good = count >= self.bound[item]
        for i, h in zip(item[good].tolist(), (bands[good] & ((1 << 40) - 1)).tolist()):
            yield i, h * (int(self.edits[i]) + 1) - len(text)

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """(item id, place, edits) of each passage in ``text``; near places of one passage count once."""
        text, marks = without_middles(text, self.reach)
        found: dict[int, list[tuple[int, int]]] = {}
        for i, diagonal in self.candidates(text):
            allowed = int(self.edits[i])
            edits, place = align(self.texts[i], text, diagonal - allowed, 4 * allowed + 2)
            if edits <= allowed and all(abs(place - p) > allowed for _, p in found.get(i, [])):
                found.setdefault(i, []).append((edits, place))
        return [(self.ids[i], place + sum(left_out for at, left_out in marks if at < place), edits)
                for i, places in found.items() for edits, place in places]


def align(passage: str, text: str, first: int, width: int) -> tuple[int, int]:
    """Least edits that turn ``passage`` into a part of ``text``, and about where that part starts.

    Only alignments on diagonals ``first`` to ``first + width`` count.
    """
    low = max(0, first)
    exact = text.find(passage, low, max(0, first + width) + len(passage))
    if exact >= 0:
        return 0, exact
    letters = np.frombuffer(passage.encode("utf-32-le", "replace"), np.uint32)
    part = np.zeros(len(passage) + width, np.uint32)
    inside = np.frombuffer(text[low:max(0, first + len(part))].encode("utf-32-le", "replace"), np.uint32)
    part[low - first:low - first + len(inside)] = inside
    # edits up to each diagonal less its number, so that skipping characters of the text costs nothing
    row = -np.arange(width + 1)
    for k, letter in enumerate(letters.tolist()):
        new = row.copy()
        new[:-1] += part[k:k + width] != letter
        new[-1] += letter != 0
        np.minimum(new[:-1], row[1:] + 2, out=new[:-1])
        row = np.minimum.accumulate(new)
    row = row + np.arange(width + 1)
    best = int(row.argmin())
    return int(row[best]), max(0, first + best)


def _blocks(benchmark: DataFrame) -> Iterator[Passages]:
    items, size = [], 0
    for row in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        text = plain(row.text)
        if len(text) >= GRAM:
            items.append((row.item_id, text))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield Passages(items)
            items, size = [], 0
    if items:
        yield Passages(items)


def _in_batch(passages: Passages, column: pa.Array) -> Iterator[tuple[int, list[tuple[int, int, int]]]]:
    """Row number and finds of the texts of a column that hold any passage."""
    for part in slices(column):
        data = part.data.tobytes()
        for k, (a, b) in enumerate(zip(part.offsets[:-1], part.offsets[1:])):
            text = plain(data[a:b].decode())
            if len(text) >= GRAM and (found := passages.find(text)):
                yield part.first + k, found


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, place, edits``: each passage of ``benchmark`` (``item_id, text``) in ``docs``.

    Texts are compared in lower case with single spaces; ``place`` counts characters of
    that form. Passages under ten characters are too short to tell and never found, nor is
    anything in null or empty texts. In a long stretch that repeats a few characters, a passage of the
    same kind is reported near its ends only. Repeated rows on either side give repeated finds.
    """
    schema = "doc_id long, item_id long, place long, edits long"
    result = docs.sparkSession.createDataFrame([], schema)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    for passages in _blocks(benchmark):
        def search(batches, passages=passages):
            for batch in batches:
                ids = batch["doc_id"]
                found = [(ids[row].as_py(), *f) for row, finds in _in_batch(passages, batch["text"]) for f in finds]
                columns = list(zip(*found)) or [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema.replace(" long", "").split(", "))
        result = result.unionByName(rows.mapInArrow(search, schema))
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text holds a passage of ``benchmark``; columns are unchanged."""
    for passages in _blocks(benchmark):
        def clean(batches, passages=passages):
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[row for row, _ in _in_batch(passages, batch[text])]] = False
                yield batch.filter(pa.array(keep))
        docs = docs.mapInArrow(clean, docs.schema)
    return docs
