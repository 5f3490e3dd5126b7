"""Splitting and hashing the words of Arrow text columns with numpy.

The helpers here run inside Spark tasks, on one slice of a batch at a time.
A slice is a run of whole texts: its UTF-8 bytes, and the offsets at which
each text starts. Words are hashed to 64 bits, equal words to equal values
on every machine; sequences of words are hashed from their word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Every ASCII character but digits and lower-case letters.
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


@dataclass
class TextSlice:
    """Texts ``first`` to ``first + len(offsets) - 1`` of a column."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


@dataclass
class Words:
    """Words of a slice: byte ranges, hashes, and the word offset of each text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into runs of whole texts; a null text is an empty one."""
    column = column.cast(pa.large_string()).fill_null("")
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else [0]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + max_bytes, "right")) - 1)
        yield TextSlice(low, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
        low = high


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def letter_codes(separators: bytes, lower: bool) -> np.ndarray:
    """A 64-bit code per byte value, 0 for separators; ``lower`` folds A-Z into a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    if lower:
        codes[0x41:0x5B] = codes[0x61:0x7B]
        separators = bytes(b for b in separators if not 0x41 <= b < 0x5B)
    codes[list(separators)] = 0
    return codes


_powers: dict[str, np.ndarray] = {}


def _power_table(kind: str, step: np.uint64, n: int) -> np.ndarray:
    table = _powers.get(kind)
    if table is None or len(table) < n:
        factors = np.full(max(n, SLICE_BYTES), step, np.uint64)
        factors[0] = 1
        table = _powers[kind] = np.multiply.accumulate(factors)
        if n > 4 * SLICE_BYTES:  # one very long text: do not keep its table
            _powers.pop(kind)
    return table


def split_words(part: TextSlice, codes: np.ndarray) -> Words:
    """Find and hash the words of a slice; a word never crosses the end of its text."""
    n = len(part.data)
    letters = codes[part.data]
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = letters != 0
    edge = np.zeros(n + 1, bool)
    edge[part.offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    letters *= _power_table("up", _STEP, n)[:n]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(letters, out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * _power_table("down", _STEP_INVERSE, n)[starts]
    return Words(starts, ends, mix(hashes), np.searchsorted(starts, part.offsets))


def sequences(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of ``size`` consecutive words, text borders ignored."""
    n = max(0, len(hashes) - size + 1)
    out = hashes[:n] + np.uint64(size)
    for k in range(1, size):
        out = out * _STEP + hashes[k:n + k]
    return mix(out)


def within_text(offsets: np.ndarray, size: int) -> np.ndarray:
    """True for each of ``sequences(...)`` that lies in one text."""
    n = max(0, int(offsets[-1]) - size + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return text[:n] == text[size - 1:size - 1 + n]


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text, sorted, and the offset of each text's set.

    A text with fewer than ``size`` words, but at least one, has its whole
    word sequence as its only shingle; a text without words has an empty set.
    """
    counts = np.diff(words.offsets)
    sizes = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    values = np.empty(offsets[-1], np.uint64)
    values[np.repeat(counts >= size, sizes)] = sequences(words.hashes, size)[within_text(words.offsets, size)]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        short = words.hashes[words.offsets[i]:words.offsets[i + 1]]
        values[offsets[i]] = sequences(short, len(short))[0]
    for low, high in zip(offsets[:-1], offsets[1:]):
        values[low:high].sort()
    first = np.ones(len(values), bool)
    first[1:] = values[1:] != values[:-1]
    first[offsets[:-1][sizes > 0]] = True
    return values[first], np.concatenate([[0], np.cumsum(first)])[offsets]
