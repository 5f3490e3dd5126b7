"""How far the sources of each language differ in the words they use.

Terms are counted inside each task with numpy. A term of up to 8 bytes becomes one
64-bit word, one of up to 16 bytes two of them; these are radix-sorted, and equal
neighbours are counted as runs. Longer terms lie in buckets of their own, one per
power of two, and are sorted as bytes. The sorts keep the order of texts, and texts
are in order of their source, so one pass over the runs gives both occurrences and
documents per source.

Spark adds up the runs. Shares of terms are whole billionths, computed without
rounding, so every sum is the same in any order. Sources are compared in blocks:
a task holds one range of terms of two blocks of sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.words import TextSlice, slices
from adpulse.session import RunTables, materialize

SLICE_BYTES = 4 << 20
#: Terms and sources that a task compares at once: a matrix of at most about 4 MB.
RANGE_TERMS, BLOCK_SOURCES = 1024, 256

#: Lower-cased letters and all bytes beyond ASCII; 0 for what separates terms.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[0x41:0x5B] += 0x20
_LETTERS[[*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0
#: Masks that keep the first 0 to 8 bytes of a 64-bit word.
_HEAD = np.array([((1 << 64) - 1) ^ ((1 << 8 * (8 - k)) - 1) for k in range(9)], np.uint64)

_COUNTS = pa.schema({"lang": pa.string(), "source": pa.string(), "term": pa.string(), "n": pa.int64(), "docs": pa.int64()})


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """Stable order of rows by their 64-bit words, the first word weighing most, 16 bits at a time."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _strings(table: np.ndarray) -> pa.Array:
    """Rows of zero-padded bytes as strings."""
    used = table != 0
    offsets = np.concatenate([[0], np.cumsum(used.sum(axis=1))]).astype(np.int32)
    return pa.StringArray.from_buffers(len(table), pa.py_buffer(offsets), pa.py_buffer(table[used]))


def _runs(changed: np.ndarray, texts: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place, length and number of texts of each run of one term in one group."""
    new = np.ones(len(texts), bool)
    new[1:] = changed | (groups[1:] != groups[:-1])
    starts = np.flatnonzero(new)
    new[1:] |= texts[1:] != texts[:-1]
    return starts, np.diff(np.append(starts, len(texts))), np.add.reduceat(new.astype(np.int64), starts)


def count_terms(part: TextSlice, groups: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Terms of a slice with their group, occurrences and texts; ``groups`` holds a rising number per text."""
    size = len(part.data)
    letters = np.zeros(size + 16, np.uint8)
    letters[:size] = _LETTERS[part.data]
    inside = np.zeros(size + 2, bool)
    inside[1:-1] = letters[:size] != 0
    border = np.zeros(size + 1, bool)
    border[part.offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | border[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | border[1:])) + 1
    lengths = ends - starts
    texts = np.searchsorted(part.offsets, starts, "right") - 1
    eight = np.ndarray((size + 9,), ">u8", letters, strides=(1,))
    for low, high in ((1, 8), (9, 16)):
        mine = np.flatnonzero((lengths >= low) & (lengths <= high))
        if len(mine):
            words = [eight[starts[mine] + k].astype(np.uint64) & _HEAD[np.minimum(lengths[mine] - k, 8)] for k in range(0, high, 8)]
            order = radix_order(words)
            words = [w[order] for w in words]
            texts_of = texts[mine][order]
            changed = np.any([w[1:] != w[:-1] for w in words], axis=0)
            first, n, docs = _runs(changed, texts_of, groups[texts_of])
            table = np.stack([w[first] for w in words], axis=1).astype(">u8").view(np.uint8)
            yield _strings(table), groups[texts_of[first]], n, docs
    long = np.flatnonzero(lengths > 16)
    widths = 1 << np.ceil(np.log2(lengths[long])).astype(np.int64)
    data = letters.tobytes() if len(long) else b""
    for width in np.unique(widths):
        mine = long[widths == width]
        terms = np.array([data[a:b] for a, b in zip(starts[mine], ends[mine])], f"S{width}")
        order = np.argsort(terms, kind="stable")
        terms, texts_of = terms[order], texts[mine][order]
        first, n, docs = _runs(terms[1:] != terms[:-1], texts_of, groups[texts_of])
        yield pa.array(terms[first].tolist(), pa.binary()).cast(pa.string()), groups[texts_of[first]], n, docs


def _count(batches):
    for batch in batches:
        batch = batch.take(pc.sort_indices(batch, sort_keys=[("lang", "ascending"), ("source", "ascending")]))
        if not batch.num_rows:
            continue
        keys = [batch["lang"], batch["source"]]
        new = np.ones(batch.num_rows, bool)
        new[1:] = np.any([pc.not_equal(k[1:], k[:-1]).to_numpy(zero_copy_only=False) for k in keys], axis=0)
        rows, groups = np.flatnonzero(new), np.cumsum(new) - 1
        for part in slices(batch["text"], SLICE_BYTES):
            for terms, found, n, docs in count_terms(part, groups[part.first:part.first + len(part.offsets) - 1]):
                where = pa.array(rows[found])
                yield pa.RecordBatch.from_arrays([*(k.take(where) for k in keys), terms, pa.array(n), pa.array(docs)],
                                                 schema=_COUNTS)


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` per ``lang, source, term``; nulls count as empty strings.

    A term is a run of ASCII letters and characters beyond ASCII; A-Z is lower-cased, nothing else.
    """
    empty = F.lit("")
    rows = docs.select(*[F.coalesce(F.col(c), empty).alias(c) for c in ("text", "lang", "source")])
    return (rows.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(count: str, total: str, terms: str) -> Column:
    """1 + floor(10^9 * (count + 5) / (total + 5 * terms)) in three steps, each within 64 bits."""
    whole = f"({total} + 5 * {terms})"
    rest, parts = f"({count} + 5)", []
    for weight in (1000000, 1000, 1):
        parts.append(f"{weight}L * ((1000 * {rest}) div {whole})")
        rest = f"((1000 * {rest}) % {whole})"
    return F.expr("1 + " + " + ".join(parts))


def _distances(key: tuple, rows: pa.Table) -> pa.Table:
    """Summed differences between sources of two blocks over one range of terms."""
    lang, _, low, high = (k.as_py() for k in key)
    is_base = pc.is_null(rows["term"])
    base, cells = rows.filter(is_base), rows.filter(pc.invert(is_base))
    names, terms = base["source"].combine_chunks(), cells["term"].combine_chunks().dictionary_encode()
    zero, block = base["share"].to_numpy(), base["block"].to_numpy()
    shares = np.repeat(zero[:, None], len(terms.dictionary), axis=1)
    shares[pc.index_in(cells["source"], names).to_numpy(), terms.indices.to_numpy()] = cells["share"].to_numpy()
    nowhere = base["range_terms"][0].as_py() - len(terms.dictionary)
    ones, others, values = [], [], []
    for k in np.flatnonzero(block == low):
        rest = np.flatnonzero(block == high)
        rest = rest[rest > k] if low == high else rest
        ones.append(np.full(len(rest), k))
        others.append(rest)
        values.append(np.abs(shares[rest] - shares[k]).sum(axis=1) + nowhere * np.abs(zero[rest] - zero[k]))
    ones, others, values = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (ones, others, values))
    return pa.table({"lang": pa.array([lang] * len(ones), pa.string()), "source": names.take(pa.array(ones)),
                     "item": names.take(pa.array(others)), "value": pa.array(values)})


def source_divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Distances between sources, and the terms that set each source apart: ``lang, source, part, item, value, rank``.

    ``docs`` has ``text, lang, source``; nulls count as empty strings, repeated rows as documents
    of their own, other columns are ignored. Each language keeps the terms found in at least
    ``min_docs`` of its documents. A source's share of a kept term is ``1 + floor(10^9 * (n + 5) /
    (N + 5 * V))``, with ``n`` of the source's ``N`` occurrences of the ``V`` kept terms.

    ``part`` is ``pair`` for the summed difference of shares to each other source of the language
    (0 if it keeps no terms), and ``term`` for the ``top_terms`` terms that the source has a larger
    share of than its language. Ranks start at 1, the largest value first, ties by ``item``.
    An empty table gives no rows.
    """
    with RunTables(docs.sparkSession) as tables:
        counts = tables.store(term_counts(docs), "term-counts")
        kept = tables.store(counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
                            .where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")
        cells = tables.store(counts.drop("docs").join(kept, ["lang", "term"]), "kept-counts")
        groups = (docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
                  .join(cells.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                  .join(kept.groupBy("lang").agg(F.count("term").alias("terms"), F.sum("lang_n").alias("lang_total")), "lang", "left")
                  .fillna(0, ["total", "terms", "lang_total"]))
        groups = tables.store(groups, "sources")
        langs = groups.groupBy("lang").agg(F.first("terms").alias("terms"), F.count("source").alias("sources"))
        layout = langs.select("lang", (1 + F.expr(f"terms div {RANGE_TERMS}")).alias("ranges"),
                              (1 + F.expr(f"sources div {BLOCK_SOURCES}")).alias("blocks"))
        shares = cells.join(groups, ["lang", "source"]).select(
            "lang", "source", "term", _share("n", "total", "terms").alias("share"),
            _share("lang_n", "lang_total", "terms").alias("lang_share"))

        by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        apart = (shares.where("share > lang_share")
                 .select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))
                 .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms))

        hashed = F.pmod(F.xxhash64("term"), "ranges").alias("range")
        ranges = (kept.join(layout, "lang").select("lang", hashed).groupBy("lang", "range").agg(F.count("range").alias("range_terms"))
                  .unionByName(layout.select("lang", F.lit(-1).cast("long").alias("range"), F.lit(0).cast("long").alias("range_terms"))))
        absent = F.when(F.col("terms") > 0, _share("0", "total", "greatest(terms, 1)")).otherwise(0)
        base = groups.join(ranges, "lang").select("lang", "source", "range", "range_terms", F.lit(None).cast("string").alias("term"),
                                                  absent.alias("share"))
        filled = (shares.join(layout, "lang").select("lang", "source", hashed, "term", "share", F.lit(0).cast("long").alias("range_terms"))
                  .unionByName(base).join(layout.select("lang", "blocks"), "lang")
                  .withColumn("block", F.pmod(F.xxhash64("source"), "blocks"))
                  .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
                  .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
        sums = (filled.select("lang", "range", "low", "high", "source", "term", "share", "range_terms", "block")
                .groupBy("lang", "range", "low", "high")
                .applyInArrow(_distances, "lang string, source string, item string, value long")
                .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
        sums = tables.store(sums, "distances")
        pairs = (sums.unionByName(sums.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
                 .withColumn("rank", F.row_number().over(by_value)))
        found = pairs.withColumn("part", F.lit("pair")).unionByName(apart.withColumn("part", F.lit("term")))
        return materialize(found.select("lang", "source", "part", "item", "value", "rank"), "source-divergence")
