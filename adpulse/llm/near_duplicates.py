"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

Each text becomes its set of distinct word shingles. Texts with equal sets are
one class, so copies cost one row however many there are. Per class, the minima
of ``BANDS * ROWS`` hash functions are cut into bands, and classes that agree on
a whole band become candidates: at 80 % similarity a pair misses every band with
a probability of about one in 80,000.

Candidates are not paired up. Each band's members are tied to their smallest one,
the connected groups of these ties are dealt to tasks, and each task compares its
texts: the low two bits of every minimum, packed into words, give a similarity
estimate by counting bits and correcting for chance agreement. Pairs that may reach
the wanted similarity, and are not connected yet, are decided on their full sets.

A group too large for one task is compared in two steps. First it is dealt to parts
twice, by different hashes, and each part is compared in itself, which connects
most of a group of near copies at a cost that grows with its size. Then only texts
with a band whose members are not all connected are compared between parts, and
those of the group's largest cluster only with texts outside it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.words import WHITE_SPACE, letter_codes, mix, shingle_sets, slices, split_words
from adpulse.operators.graph import connected_components
from adpulse.session import RunTables, materialize

BANDS, ROWS = 48, 7
MINIMA = BANDS * ROWS
#: Estimates this far below the wanted similarity are still checked: more than four standard errors.
SLACK = 0.12
#: Shingles that one task compares with each other, or with as many of another part.
PART_SHINGLES = 1 << 18

_MULTIPLIERS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def minima(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per hash function (rows) and text (columns) the smallest hash of the text's shingles."""
    out = np.zeros((MINIMA, len(offsets) - 1), np.uint32)
    filled = np.diff(offsets) > 0
    if filled.any():
        short = (values >> np.uint64(32)).astype(np.uint32)
        for k, multiplier in enumerate(_MULTIPLIERS):
            out[k, filled] = np.minimum.reduceat(short * multiplier, offsets[:-1][filled])
    return out


def band_keys(smallest: np.ndarray) -> np.ndarray:
    """One 64-bit key per text and band; equal keys mean equal minima in that band."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)[:, None] + np.zeros(smallest.shape[1], np.uint64)
    for row in range(ROWS):
        keys = mix(keys + smallest[row::ROWS])
    return keys.T


def pack_low_bits(smallest: np.ndarray) -> np.ndarray:
    """Two bits of each minimum as two bit planes: texts x 2 x 64-bit words.

    The low bits of a minimum depend only on those of its shingle, so they are taken after mixing.
    """
    mixed = mix(smallest.T.astype(np.uint64))
    planes = [np.packbits(((mixed >> bit) & np.uint64(1)).astype(np.uint8), axis=1) for bit in (np.uint64(0), np.uint64(1))]
    width = -(-planes[0].shape[1] // 8) * 8
    padded = np.zeros((smallest.shape[1], 2, width), np.uint8)
    for k, plane in enumerate(planes):
        padded[:, k, :plane.shape[1]] = plane
    return padded.view(np.uint64)


def estimate(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one packed text with others; a quarter of different minima agree by chance."""
    differ = (one[0] ^ others[:, 0]) | (one[1] ^ others[:, 1])
    agree = 1 - np.bitwise_count(differ).sum(axis=1) / MINIMA
    return (agree - 0.25) / 0.75


def _sketcher(shingle_words: int):
    def sketch(batches):
        codes = letter_codes(WHITE_SPACE, lower=True)
        for batch in batches:
            for part in slices(batch["text"]):
                values, offsets = shingle_sets(split_words(part, codes), shingle_words)
                sizes = np.diff(offsets)
                sums = np.zeros((2, len(values) + 1), np.uint64)
                np.cumsum(mix(values), out=sums[0, 1:])
                np.cumsum(mix(values ^ np.uint64(0x5555555555555555)), out=sums[1, 1:])
                prints = (sums[:, offsets[1:]] - sums[:, offsets[:-1]]).view(np.int64)
                keys = band_keys(minima(values, offsets)).reshape(-1).view(np.int64)
                bands = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS), pa.array(keys))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(part.first, len(sizes)), pa.array(sizes.astype(np.int64)),
                     pa.array(prints[0]), pa.array(prints[1]), bands],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands"])
    return sketch


def _linker(shingle_words: int, percent: int):
    """Links between texts of one task: enough to connect all that are connected."""
    def link(table: pa.Table) -> pa.Table:
        codes = letter_codes(WHITE_SPACE, lower=True)
        table = table.sort_by("component").combine_chunks()
        ids, components, parts, labels = (table[c].to_numpy() for c in ("doc_id", "component", "part", "label"))
        across = table["low"][0].as_py() != table["high"][0].as_py()
        sets, packed = [], []
        for piece in slices(table["text"].combine_chunks() if table["text"].num_chunks != 1 else table["text"].chunk(0)):
            values, offsets = shingle_sets(split_words(piece, codes), shingle_words)
            packed.append(pack_low_bits(minima(values, offsets)))
            sets += [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        packed = np.concatenate(packed)
        names, compact = np.unique(np.concatenate(sets), return_inverse=True)
        sizes = np.array([len(s) for s in sets])
        sets = np.split(compact, np.cumsum(sizes)[:-1])
        mine = np.zeros(len(names), bool)
        root = np.unique(labels, return_inverse=True)[1]
        found = []
        first = np.searchsorted(components, components)
        for i in range(len(ids)):
            low = first[i]
            open_ = root[low:i] != root[i]
            if across:
                open_ &= parts[low:i] != parts[i]
            others = low + np.flatnonzero(open_)
            near = estimate(packed[i], packed[others])
            likely = near >= percent / 100 - SLACK
            if not likely.any():
                continue
            mine[sets[i]] = True
            for j in others[likely][np.argsort(-near[likely], kind="stable")]:
                if root[j] != root[i]:
                    shared = int(np.count_nonzero(mine[sets[j]]))
                    if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                        found.append((ids[i], ids[j]))
                        root[root == root[i]] = root[j]
            mine[sets[i]] = False
        src, dst = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"src": src, "dst": dst})
    return link


def _parts(n_shingles: Column) -> Column:
    return F.ceil(n_shingles / PART_SHINGLES).cast("int")


def _deal_groups(members: DataFrame) -> DataFrame:
    """Deal candidate groups to tasks: small groups share one, large ones are cut into parts, in two ways."""
    whole = members.agg(F.sum("n_shingles")).first()[0] or 0
    large = F.col("parts") > 1
    dealt = members.withColumn("deal", F.explode(F.when(large, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    part = F.when(large, F.pmod(F.xxhash64("id", "deal"), F.col("parts"))).otherwise(0).cast("int")
    return dealt.select(
        "component", F.col("id").alias("doc_id"), F.col("id").alias("label"), part.alias("part"),
        F.when(large, F.col("component")).alias("group"),
        F.when(large, F.col("deal")).otherwise(F.pmod(F.xxhash64("component"), F.lit(1 + whole // PART_SHINGLES))).alias("cell"),
        part.alias("low"), part.alias("high"))


def _unsettled(members: DataFrame, banded: DataFrame) -> DataFrame:
    """Those of ``members`` that share a band with one of another ``label``."""
    placed = banded.join(members.select("id", "label"), "id")
    mixed = placed.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    return members.join(placed.join(mixed, "band", "left_semi").select("id").distinct(), "id", "left_semi")


def _deal_across(members: DataFrame) -> DataFrame:
    """Deal groups so that any two texts meet in a task (``low``, ``high``), but for two of the group's largest cluster.

    The parts of that cluster are numbered after all others.
    """
    clusters = members.groupBy("component", "label").agg(F.sum("n_shingles").alias("size"))
    groups = clusters.groupBy("component").agg(
        F.max_by("label", F.struct("size", "label")).alias("largest"), _parts(F.max("size")).alias("inner"),
        _parts(F.sum("size") - F.max("size")).alias("outer"))
    inside = F.col("label") == F.col("largest")
    place = F.xxhash64("id")
    part = F.when(inside, F.col("outer") + F.pmod(place, F.col("inner"))).otherwise(F.pmod(place, F.col("outer"))).cast("int")
    last = F.when(inside, F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1
    return members.join(groups, "component").select(
        "component", F.col("id").alias("doc_id"), "label", part.alias("part"),
        F.explode(F.sequence(F.lit(0), last)).alias("other")).select(
        "component", "doc_id", "label", "part", F.col("component").alias("group"), F.lit(0).cast("long").alias("cell"),
        F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every row of ``docs`` (``doc_id`` integer, ``text``).

    Words are separated by ASCII white space; A-Z count as a-z. Two documents are
    linked if their shingle sets overlap by at least ``percent`` of their union.
    Returns ``doc_id, n_shingles, component_id, kept``: the set's size, the smallest
    id reachable over links, and whether the document is that one.

    Null, empty and blank texts have an empty set and are linked with nothing. A row
    without an id cannot be named by others: its component is null and it is kept.
    Rows that share an id share its group. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").alias("text"))
    with RunTables(docs.sparkSession) as tables:
        sketches = tables.store(rows.mapInArrow(_sketcher(shingle_words), _SKETCH), "sketches")
        classes = tables.store(
            sketches.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
            .groupBy("set_a", "set_b", "n_shingles")
            .agg(F.min("doc_id").alias("id"), F.min_by("bands", "doc_id").alias("bands")), "shingle-sets")
        banded = classes.select("id", F.explode("bands").alias("band"))
        leaders = tables.store(banded.groupBy("band").agg(F.min("id").alias("leader"), F.max("id").alias("last"))
                               .where("leader < last").select("band", "leader"), "band-leaders")
        ties = (banded.join(leaders, "band").where("id != leader")
                .select(F.col("id").alias("src"), F.col("leader").alias("dst")).distinct())
        candidates = connected_components(ties)
        sized = tables.store(candidates.join(classes.groupBy("id").agg(F.sum("n_shingles").alias("n_shingles")), "id"),
                             "candidate-groups")
        parts = tables.store(sized.groupBy("component").agg(_parts(F.sum("n_shingles")).alias("parts")), "group-parts")
        members = tables.store(sized.join(parts, "component"), "group-members")

        def links(placed: DataFrame) -> DataFrame:
            return tables.store(rows.join(placed, "doc_id").groupBy("group", "cell", "low", "high")
                                .applyInArrow(_linker(shingle_words, percent), "src long, dst long"), "links")

        # texts are dealt by id whatever the number of candidates, so that the plan is the same at every size
        inner = links(tables.store(_deal_groups(members), "placements").hint("shuffle_hash"))
        known = connected_components(inner).withColumnRenamed("component", "label")
        large = tables.store(members.where("parts > 1").join(known, "id", "left")
                             .withColumn("label", F.coalesce("label", "id")), "large-groups")
        rest = tables.store(_unsettled(large, banded), "unsettled")
        across = links(tables.store(_deal_across(rest), "placements"))
        labels = connected_components(inner.unionByName(across))
        named = classes.join(labels, "id", "left").select(
            "set_a", "set_b", "n_shingles", F.coalesce("component", "id").alias("component_id"))
        grouped = sketches.drop("bands").join(named, ["set_a", "set_b", "n_shingles"], "left")
        component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
        return materialize(grouped.select("doc_id", "n_shingles", component.alias("component_id"))
                           .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))),
                           "near-duplicates")
