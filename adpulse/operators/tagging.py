"""Counting tags per key (nothing, a primary id, a user) over identified events.

Plan: one scan of the log explodes each identified event into its distinct
tags and pending tags, which are immediately counted per (key, tag); this
partial aggregate is what crosses the shuffle. The counted rows then meet a
single *resolution* table built from the lookups: stop-word tags map to
nothing, pending app tags to ``APP`` + the dictionary name, pending cell tags to
``BS`` + each district of the cell. Plain tags pass through; unresolved
pending tags are dropped. A last aggregate adds up rows that resolved to the
same tag. Every lookup is joined once, against aggregated rows.

Counts per key have many rows, so there only tags that need a lookup take this way.
The others come from a scan of their own columns, and are counted with one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.ids import has_device_id
from adpulse.functions.tags import APP_PENDING, CELL_COLUMN, CELL_PENDING, PROFILE_TAGGERS, PENDING, event_tags
from adpulse.operators.geo import with_cell
from adpulse.session import tune

#: Taggers whose tags need no lookup.
PLAIN_TAGGERS = ("ad_slot", "channel", "device", "area")


def drop_stop_words(words: DataFrame, stop: DataFrame, column: str = "word") -> DataFrame:
    """Remove rows whose ``column`` equals a stop word exactly (case and spaces count)."""
    lookup = stop.select(F.col("word").alias(column)).distinct()
    return words.join(lookup, column, "left_anti")


def resolution_table(names: DataFrame | None = None, stop: DataFrame | None = None,
                     cells: DataFrame | None = None) -> DataFrame | None:
    """``pending, tag`` rows: what a pending or stop tag becomes (NULL tag: dropped)."""
    parts = []
    if stop is not None:
        parts.append(stop.select(F.concat(F.lit("K"), F.col("word")).alias("pending"),
                                 F.lit(None).cast("string").alias("tag")))
    if names is not None:
        parts.append(names.select(F.concat(F.lit(APP_PENDING), F.col("appid")).alias("pending"),
                                  F.concat(F.lit("APP"), F.col("appname")).alias("tag")))
    if cells is not None:
        pieces = F.array_distinct(F.filter(F.split(F.col("value"), ",", -1), lambda p: p != ""))
        parts.append(cells.select(F.concat(F.lit(CELL_PENDING), F.col("key")).alias("pending"),
                                  F.explode(pieces).alias("piece"))
                     .select("pending", F.concat(F.lit("BS"), F.col("piece")).alias("tag")))
    if not parts:
        return None
    table = parts[0]
    for p in parts[1:]:
        table = table.unionByName(p)
    return table.distinct()


def tag_counts(log: DataFrame, keys: Sequence[str] = (), taggers: Sequence[str] = PROFILE_TAGGERS,
               names: DataFrame | None = None, stop: DataFrame | None = None,
               cells: DataFrame | None = None) -> DataFrame:
    """Rows carrying each tag, per ``keys``, over events with at least one device id.

    ``log`` is canonical and must contain the ``keys`` columns. ``names``
    (``appid, appname``) resolves pending app tags, ``stop`` (``word``) drops
    stop-word keyword tags and ``cells`` (``key, value``) resolves pending cell
    tags into business-district tags. Returns ``*keys, tag, count``.
    """
    tune(log.sparkSession)
    keys = list(keys)
    plain = [t for t in taggers if t in PLAIN_TAGGERS]
    if keys and 0 < len(plain) < len(taggers):
        # no two taggers give the same tag, so their counts need no adding up
        looked_up = [t for t in taggers if t not in PLAIN_TAGGERS]
        return tag_counts(log, keys, plain).unionByName(tag_counts(log, keys, looked_up, names, stop, cells))
    rows = log.where(has_device_id())
    if "business" in taggers:
        rows = with_cell(rows, out=CELL_COLUMN, only_in_box=True)
    exploded = (rows
                .select(*keys, F.explode(event_tags(taggers)).alias("tag")))
    counted = exploded.groupBy(*keys, "tag").agg(F.count(F.lit(1)).alias("n"))
    resolution = resolution_table(names, stop, cells)
    if resolution is None:
        final = counted.where(~F.col("tag").startswith(PENDING))
        return final.select(*keys, "tag", F.col("n").alias("count"))
    joined = counted.join(resolution, counted["tag"] == resolution["pending"], "left")
    resolved = (F.when(joined["pending"].isNull() & ~counted["tag"].startswith(PENDING), counted["tag"])
                .otherwise(resolution["tag"]))
    out = joined.select(*[counted[k] for k in keys], resolved.alias("tag"), counted["n"])
    return (out.where(F.col("tag").isNotNull())
            .groupBy(*keys, "tag").agg(F.sum("n").cast("bigint").alias("count")))


def events_per_tag(counts: DataFrame) -> DataFrame:
    """``tag, events`` from un-keyed ``tag_counts`` output."""
    return counts.select("tag", F.col("count").alias("events"))
