"""User profiles: merged device ids with, per tag, the number of the user's events carrying it.

Events get their user first, through the id -> user table, and tags are counted
per (user, tag) right away: an event crosses that join as one row of short columns,
its tags would cross it as many. Counts that are kept per primary id, because users
still change, are attached to users later. Only then is each user folded into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.ids import has_device_id, primary_device_id
from adpulse.operators.identity import user_of_primary


def events_of_users(log: DataFrame, labels: DataFrame, primary_id: Column | None = None) -> DataFrame:
    """The canonical ``log`` with each event's ``user_key``; events without a device id are left out.

    ``primary_id`` is the event's primary id as ``labels`` has it, where that is not its text.
    """
    events = log.where(has_device_id()).withColumn("primary_id", primary_device_id() if primary_id is None else primary_id)
    return events.join(user_of_primary(labels), "primary_id").drop("primary_id")


def user_tag_counts(primary_counts: DataFrame, labels: DataFrame) -> DataFrame:
    """``user_key, tag, count`` from per-primary-id tag counts and the id -> user table.

    An id may have several counts of a tag, and ids missing in ``labels`` are left out.
    """
    return (primary_counts.join(user_of_primary(labels), "primary_id")
            .groupBy("user_key", "tag").agg(F.sum("count").cast("bigint").alias("count")))


def user_profiles(user_counts: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per user: sorted distinct ids and a tag -> count map."""
    tags = (user_counts.groupBy("user_key")
            .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("tag", "count")))).alias("tags")))
    ids = labels.groupBy("user_key").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    return ids.join(tags, "user_key").select("user_key", "ids", "tags")


def audience_sizes(user_counts: DataFrame) -> DataFrame:
    """Per tag: how many users carry it and the events behind it."""
    return user_counts.groupBy("tag").agg(F.count(F.lit(1)).alias("users"),
                                          F.sum("count").cast("bigint").alias("events"))
