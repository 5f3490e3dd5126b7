"""Dealing documents to shards on a consistent-hash ring with bounded loads.

Every shard stands at many points of a ring, and a document belongs to the first
shard clockwise from its own place. No shard takes more than its bound, slightly
above the mean: what does not fit goes on clockwise to the next shard with room.
So sizes are nearly equal, and a change of the shard count moves few documents
beyond those the new shard takes.

The ring has a fixed number of places. Spark adds up the bytes per place; this
table, never longer than the ring, is all that is needed to settle the overflow.
Documents are then joined with their place's shard and numbered within their
place, so no task ever holds a shard.
"""

from __future__ import annotations

from bisect import bisect_left
from hashlib import blake2b

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLACE_BITS = 14
PLACES = 1 << PLACE_BITS
POINTS_PER_SHARD = 64


def ring_points(shards: int) -> list[tuple[int, int]]:
    """(place, shard) of every shard's points, clockwise."""
    def place(shard: int, point: int) -> int:
        return int.from_bytes(blake2b(f"{shard}/{point}".encode(), digest_size=8).digest(), "big") % PLACES
    return sorted((place(s, p), s) for s in range(shards) for p in range(POINTS_PER_SHARD))


def settle(loads: dict[int, int], shards: int, headroom: float) -> list[int]:
    """The shard of each place of the ring, given the bytes at the places that have any.

    The largest places choose first, so that small ones fill the gaps. A place for
    which no shard has room goes to the emptiest.
    """
    points = ring_points(shards)
    bound = (1 + headroom) * sum(loads.values()) / shards
    full = [0] * shards
    chosen = [0] * PLACES
    for place in sorted(range(PLACES), key=lambda p: (-loads.get(p, 0), p)):
        size = loads.get(place, 0)
        start = bisect_left(points, (place, -1))
        clockwise = (points[(start + k) % len(points)][1] for k in range(len(points)))
        shard = next((s for s in clockwise if full[s] + size <= bound), full.index(min(full)))
        full[shard] += size
        chosen[place] = shard
    return chosen


def assign_shards(docs: DataFrame, size: Column, shards: int = 16, headroom: float = 0.002,
                  keys: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    ``size`` is a document's load; shards take at most ``1 + headroom`` times the mean,
    as far as single documents and places allow. A document's place depends on ``keys``
    alone, nulls included, so rows equal in all of them share a place and a shard.
    Existing columns of these names are replaced.
    """
    spark = docs.sparkSession
    place = F.shiftrightunsigned(F.xxhash64(*[F.col(k) for k in keys]), 64 - PLACE_BITS).cast("int")
    # the document's columns travel in one struct, so that no name can clash
    rows = docs.select(F.struct("*").alias("doc"), place.alias("ring_place"))
    per_place = docs.select(place.alias("ring_place"), size.alias("load")).groupBy("ring_place").agg(
        F.sum("load").alias("load"), F.count(F.lit(1)).alias("n"))
    found = {r.ring_place: (r.load, r.n) for r in per_place.collect()}  # at most PLACES rows
    chosen = settle({p: load or 0 for p, (load, _) in found.items()}, shards, headroom)
    taken, first = [0] * shards, []
    for p, shard in enumerate(chosen):
        first.append(taken[shard])
        taken[shard] += found.get(p, (0, 0))[1]
    entries = " ".join(f"{s},{f}" for s, f in zip(chosen, first))
    plan = (spark.range(1).select(F.posexplode(F.split(F.lit(entries), " ")).alias("ring_place", "entry"))
            .select("ring_place", F.split("entry", ",")[0].cast("int").alias("shard"),
                    F.split("entry", ",")[1].cast("long").alias("before")))
    in_place = Window.partitionBy("ring_place").orderBy(*[F.col("doc")[k] for k in keys if k != "text"])
    return rows.join(F.broadcast(plan), "ring_place").select(
        *[F.col("doc")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")], "shard",
        (F.col("before") + F.row_number().over(in_place) - 1).alias("slot"))
