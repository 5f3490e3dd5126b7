"""Packing documents into training sequences of a fixed length.

Sequences are filled best-fit: each document, longest first, goes where it leaves
the least room. Two documents of one source or of one duplicate cluster never share a
sequence, so a sequence stays varied and shows no text twice. Open sequences are kept
in order of the room they have left, each with a bitmap of its sources and one of its
clusters; the search starts at the tightest fit and moves on until both bitmaps allow.

Documents are first cut into pieces no longer than a sequence. Pieces are dealt to packing groups
by hash, and each group is packed by itself in one task. Groups have a fixed number of pieces, so
a task never holds more than these, however long the documents are; the number of groups grows
with the corpus, and at most the last few sequences of each stay partly empty. Sources and
clusters of any size are spread over all groups.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pieces that one task packs, about.
GROUP_PIECES = 4096
BATCH_BYTES = 4 << 20
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_PACKED = "sequence string, slot int, doc_id long, first_word long, n_words long, text string"


def best_fit(pieces: list[tuple[int, int, int]], capacity: int) -> list[list[int]]:
    """Indexes of ``pieces`` (length, source, cluster) per sequence, longest pieces first."""
    bits: dict[tuple[str, int], int] = {}
    shared = {c for c, n in Counter(c for _, _, c in pieces).items() if n > 1}
    sequences: list[list[int]] = []
    bitmaps: list[tuple[int, int]] = []
    rooms: list[tuple[int, int]] = []
    for k in sorted(range(len(pieces)), key=lambda k: (-pieces[k][0], k)):
        length, source, cluster = pieces[k]
        s = 1 << bits.setdefault(("source", source), len(bits)) if source is not None else 0
        c = 1 << bits.setdefault(("cluster", cluster), len(bits)) if cluster in shared else 0
        at = bisect_left(rooms, (length, -1))
        while at < len(rooms) and (bitmaps[rooms[at][1]][0] & s or bitmaps[rooms[at][1]][1] & c):
            at += 1
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            room, number = capacity, len(sequences)
            sequences.append([])
            bitmaps.append((0, 0))
        sequences[number].append(k)
        bitmaps[number] = (bitmaps[number][0] | s, bitmaps[number][1] | c)
        if room > length:
            insort(rooms, (room - length, number))
    return sequences


def _cutter(capacity: int):
    schema = pa.schema({"doc_id": pa.int64(), "source": pa.int64(), "cluster": pa.int64(), "first_word": pa.int64(),
                        "n_words": pa.int64(), "text": pa.string()})

    def cut(batches):
        """Pieces of at most ``capacity`` words, each up to where the next one's first word begins."""
        for batch in batches:
            pieces, size = [], 0
            for k in range(batch.num_rows):
                doc_id, source, cluster, text = (batch[c][k].as_py() for c in ("doc_id", "source", "cluster", "text"))
                text = (text or "").encode()
                words = [word.start() for word in _WORD.finditer(text)]
                ends = [*words[capacity::capacity], len(text)]
                pieces += [(doc_id, source, cluster, first, min(capacity, len(words) - first), text[start:end].decode())
                           for first, start, end in zip(range(0, len(words), capacity), [0, *ends], ends)]
                size += len(text)
                if pieces and (size > BATCH_BYTES or k == batch.num_rows - 1):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces), schema.types)], schema=schema)
                    pieces, size = [], 0
    return cut


def _packer(capacity: int):
    def pack(table: pa.Table) -> pa.Table:
        group = table["group"][0].as_py()
        table = table.sort_by([("doc_id", "ascending"), ("first_word", "ascending")])
        sequences = best_fit(list(zip(*(table[c].to_pylist() for c in ("n_words", "source", "cluster")))), capacity)
        places = [(f"{group}-{number}", slot, k) for number, own in enumerate(sequences) for slot, k in enumerate(own)]
        names, slots, order = zip(*places)
        packed = table.take(pa.array(order)).select(["doc_id", "first_word", "n_words", "text"])
        return packed.add_column(0, "sequence", pa.array(names)).add_column(1, "slot", pa.array(slots, pa.int32()))
    return pack


def pack_documents(docs: DataFrame, capacity: int = 2048, source: str | None = "source", cluster: str | None = None) -> DataFrame:
    """Sequences of at most ``capacity`` words: ``sequence, slot, doc_id, first_word, n_words, text``.

    Returns one row per piece. A document longer than a sequence is cut into pieces of full
    length and a rest. Words are separated by white space, which stays as it is: a piece ends
    where the first word of the next begins, and a document's pieces in order are its exact text.
    ``cluster`` names a column that is equal for duplicates; without it, equal texts are.
    ``source=None`` lets documents of one source meet, which fills sequences better where
    few sources hold most documents.

    Null and blank texts have nothing to pack and give no row. Rows without a source
    count as one source. Repeated rows are packed as documents of one cluster.
    """
    together = F.col(cluster) if cluster else F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       (F.xxhash64(source) if source else F.lit(None).cast("long")).alias("source"),
                       F.xxhash64(together).alias("cluster"), F.col("text").alias("text"))
    # a piece more per document than its bytes need, at an average of eight bytes a word
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("bytes")).first()
    groups = 1 + (size.n + (size.bytes or 0) // (8 * capacity)) // GROUP_PIECES
    pieces = rows.mapInArrow(_cutter(capacity), "doc_id long, source long, cluster long, first_word long, n_words long, text string")
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "cluster", "first_word"), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(_packer(capacity), _PACKED)
