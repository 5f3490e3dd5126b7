"""Merging device ids into users.

Two ids belong to one user when they appear on the same event, directly or
through a chain of events. The id graph links each event's primary id (its
first id) to every id of the event; its connected components are the users,
each keyed by its smallest id. Placeholder ids (an all-zero MAC, say) are
kept, so they can merge unrelated people into one giant user; the sizes
report exists to spot that.

Aggregations that need the user of an event are done per primary id first
and only then joined with the id -> user table, so the join carries one
row per distinct primary id instead of one per event.

Reports that count users, or name them only at the end, work on numbers
(``merged_users``): a device id is a long text that does not compress, and it
would cross every shuffle with each event and each tag of its user.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.ids import device_ids, device_ids_with_kind, device_numbers, id_number, primary_device_number
from adpulse.operators.cuts import cut_vertices
from adpulse.operators.graph import connected_components
from adpulse.session import materialize


def identified_events(log: DataFrame, keep: tuple[str, ...] = ("sessionid",), ids: Column | None = None) -> DataFrame:
    """Events with at least one device id: ``keep`` columns, ``primary_id`` and ``ids`` (texts unless given otherwise)."""
    with_ids = log.select(*[F.col(c) for c in keep], (device_ids() if ids is None else ids).alias("ids"))
    return (with_ids.where(F.size("ids") > 0)
            .select(*keep, F.get(F.col("ids"), 0).alias("primary_id"), "ids"))


def identity_edges(events: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs: an event's primary id and each of its ids, itself included."""
    pairs = F.transform("ids", lambda x: F.struct(F.col("primary_id").alias("src"), x.alias("dst")))
    return events.select(F.inline(pairs)).distinct()


def resolve_identities(events: DataFrame) -> DataFrame:
    """``id, user_key`` for every distinct id; ``user_key`` is the smallest id of its user."""
    labels = connected_components(identity_edges(events))
    return labels.select("id", F.col("component").alias("user_key"))


class NumberedIds(NamedTuple):
    """The distinct device ids of a log, ``names`` (``id, name``), each with a number ``id`` of its own under ``seed``."""
    names: DataFrame
    seed: int

    def events(self, log: DataFrame) -> DataFrame:
        """``primary_id, ids`` of every identified event, as numbers."""
        return identified_events(log, keep=(), ids=device_numbers(self.seed))

    def primary_id(self) -> Column:
        """The number of an event's primary id (NULL when it has none)."""
        return primary_device_number(self.seed)


def number_device_ids(log: DataFrame) -> NumberedIds:
    """Give every device id of the canonical ``log`` a number; no two ids share one."""
    names = log.select(F.inline(device_ids_with_kind())).distinct()
    for seed in count():
        numbered = materialize(names.select(id_number(F.col("name"), F.col("kind"), seed).alias("id"), "name"), "device-ids")
        if numbered.groupBy("id").agg(F.count(F.lit(1)).alias("names")).where("names > 1").isEmpty():
            return NumberedIds(numbered, seed)


def merged_users(log: DataFrame) -> tuple[DataFrame, NumberedIds]:
    """``resolve_identities`` in numbers, and the device ids behind them.

    A ``user_key`` is the number of one of the user's ids, not of the smallest; ``user_names`` has that one.
    """
    ids = number_device_ids(log)
    return resolve_identities(ids.events(log)), ids


def named_ids(labels: DataFrame, names: DataFrame) -> DataFrame:
    """``id, user_key`` with the device id in place of its number."""
    return labels.join(names, "id").select(F.col("name").alias("id"), "user_key")


def user_names(labels: DataFrame, names: DataFrame) -> DataFrame:
    """``user_key, name``: the smallest device id of every user whose key is a number."""
    return named_ids(labels, names).groupBy("user_key").agg(F.min("id").alias("name"))


def user_of_primary(labels: DataFrame) -> DataFrame:
    """The id -> user table keyed for joining events by their primary id."""
    return labels.select(F.col("id").alias("primary_id"), "user_key")


def component_sizes(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Per user: number of distinct ids and number of events (repeats included)."""
    ids = labels.groupBy("user_key").agg(F.count(F.lit(1)).alias("ids"))
    per_primary = events.groupBy("primary_id").agg(F.count(F.lit(1)).alias("n"))
    ev = (per_primary.join(user_of_primary(labels), "primary_id")
          .groupBy("user_key").agg(F.sum("n").cast("bigint").alias("events")))
    return ids.join(ev, "user_key", "left").select(
        "user_key", "ids", F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"))


def reach_by_area(events: DataFrame, labels: DataFrame, dims=("provincename", "cityname")) -> DataFrame:
    """Per area: distinct merged users with an event there, and the events."""
    per_primary = events.groupBy(*dims, "primary_id").agg(F.count(F.lit(1)).alias("n"))
    joined = per_primary.join(user_of_primary(labels), "primary_id")
    return joined.groupBy(*dims).agg(F.count_distinct("user_key").alias("users"),
                                     F.sum("n").cast("bigint").alias("events"))


def approx_id_reach(log: DataFrame, dims=("provincename", "cityname"), rsd: float = 0.01) -> DataFrame:
    """Per area: approximate distinct device ids (HyperLogLog++) and the exact event count.

    One pass: each row is exploded into its ids (a row without ids stays as
    one NULL entry), the first entry of a row counts the event. No identity
    merge, no exact distinct, and sketches merge partially inside each task.
    """
    exploded = log.select(*dims, F.posexplode_outer(device_ids()).alias("pos", "id"))
    return exploded.groupBy(*dims).agg(
        F.approx_count_distinct("id", rsd).alias("ids_approx"),
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("events"))


def component_members(vertices: DataFrame, labels: DataFrame, column: str = "name") -> DataFrame:
    """Per component holding at least one vertex row: the sorted values of ``column``.

    Duplicates are kept and NULL values left out (an empty array when all
    are NULL). ``vertices`` has ``id`` and ``column``; ``labels`` is the
    output of ``connected_components``.
    """
    return (vertices.select("id", column).join(labels, "id")
            .groupBy("component")
            .agg(F.sort_array(F.collect_list(column)).alias(f"{column}s")))


def person_groups(persons: DataFrame, labels: DataFrame) -> DataFrame:
    """Per component holding at least one person: member names sorted, NULL names left out."""
    return component_members(persons, labels, "name")


def giant_user_cores(events: DataFrame) -> DataFrame:
    """Ids without which their user falls apart: ``id, user_key, user_ids, pieces, largest_piece``.

    The ids of an event stay linked when one is taken out. A ring through them has the same
    effect as linking each to all others, with one edge per id.
    """
    rings = (events.select(F.sort_array(F.array_distinct("ids")).alias("ids")).where(F.size("ids") > 1).distinct()
             .select("ids", F.posexplode("ids").alias("place", "src"))
             .select("src", F.expr("ids[(place + 1) % size(ids)]").alias("dst")))
    return (cut_vertices(rings)
            .select("id", F.col("component").alias("user_key"), F.col("vertices").alias("user_ids"), "pieces", "largest_piece"))


def split_users(events: DataFrame, labels: DataFrame, placeholders: DataFrame) -> DataFrame:
    """Users merged anew without ``placeholders`` (column ``id``): ``id, old_key, new_key`` for every id.

    ``labels`` is the id -> user table of the same events. ``new_key`` is the smallest id of the new user,
    and NULL for a placeholder.
    """
    pairs = (events.select(F.sort_array(F.array_distinct("ids")).alias("ids")).where(F.size("ids") > 1).distinct()
             .select("ids", F.explode("ids").alias("src")).select("src", F.explode("ids").alias("dst")).where("src < dst").distinct())
    for end in ("src", "dst"):
        pairs = pairs.join(placeholders.select(F.col("id").alias(end)), end, "left_anti")
    real = labels.select("id").join(placeholders, "id", "left_anti")
    return (labels.join(connected_components(pairs, real), "id", "left")
            .select("id", F.col("user_key").alias("old_key"), F.col("component").alias("new_key")))


def name_split_users(split: DataFrame, names: DataFrame) -> DataFrame:
    """``split_users`` of numbers with device ids in their place, the smallest id of a user as its key."""
    named = materialize(split.join(names, "id").select("name", "old_key", "new_key"), "split-users")
    # a new user lies within one old user, so the old user's smallest id is the smallest of its parts'
    parts = named.groupBy("old_key", "new_key").agg(F.min("name").alias("new_name"))
    old = parts.groupBy("old_key").agg(F.min("new_name").alias("old_name"))
    keys = parts.join(old, "old_key").select(F.col("old_key").alias("o"), F.col("new_key").alias("n"), "old_name", "new_name")
    return (named.join(keys, (named["old_key"] == keys["o"]) & named["new_key"].eqNullSafe(keys["n"]))
            .select(F.col("name").alias("id"), F.col("old_name").alias("old_key"),
                    F.when(F.col("new_key").isNotNull(), F.col("new_name")).alias("new_key")))
