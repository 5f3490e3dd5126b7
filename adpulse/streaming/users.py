"""Merged users kept current batch by batch, and the audit of how they change.

The id -> user table (``labels``) is carried from batch to batch. New events
enter the component search as their own edges plus one link from each id seen
before to its user's key. A user's other ids stay out of it, so a batch that
touches a user of a million ids searches no more than the batch itself holds.

A micro-batch of several days numbers all ids once, in their own order. The days
then move numbers, and the stored users and changes get their ids back at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.operators.graph import connected_components, number_vertices
from adpulse.operators.identity import identified_events
from adpulse.schema import ANY_LOG_SCHEMA
from adpulse.session import RunTables
from adpulse.sources.logs import normalize_log
from adpulse.streaming.snapshots import read_snapshot, write_snapshot

LABELS = "id string, user_key string"
NUMBERED_LABELS = "id bigint, user_key bigint"
NUMBERED_CHANGES = "day string, old_key bigint, new_key bigint, users_merged bigint, ids_before bigint, ids_after bigint"


def merge_users(labels: DataFrame, edges: DataFrame, tables: RunTables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fold new id edges into the users: ``(labels, moves, added)``.

    ``edges`` is the output of ``identity_edges``. ``moves`` holds ``old_key,
    new_key`` for every earlier user that the edges touch (equal when the key
    stays), ``added`` the ids not seen before with their ``user_key``.
    """
    edges = tables.store(edges, "new-edges")
    ids = edges.select(F.col("dst").alias("id")).distinct()
    links = tables.store(labels.join(ids, "id").select(F.col("user_key").alias("src"), F.col("id").alias("dst")), "links")
    found = connected_components(links.unionByName(edges)).withColumnRenamed("component", "user_key")
    old_keys = links.select(F.col("src").alias("id")).distinct()
    moves = tables.store(found.join(old_keys, "id").select(F.col("id").alias("old_key"), F.col("user_key").alias("new_key")),
                         "moves")
    # an old key that the batch itself does not name is in the search too, but not new
    added = tables.store(found.join(links.select(F.col("dst").alias("id")), "id", "left_anti")
                         .join(old_keys, "id", "left_anti"), "added")
    kept = (labels.join(moves, labels["user_key"] == moves["old_key"], "left")
            .select("id", F.coalesce("new_key", "user_key").alias("user_key")))
    return kept.unionByName(added.select("id", "user_key")), moves, added


def user_changes(labels: DataFrame, moves: DataFrame, added: DataFrame) -> DataFrame:
    """Earlier users that gained ids: their key before and after, users united, ids before and after.

    ``labels`` is the table before the batch; ``moves`` and ``added`` come from ``merge_users``.
    """
    before = (labels.join(moves, labels["user_key"] == moves["old_key"])
              .groupBy("old_key", "new_key").agg(F.count(F.lit(1)).alias("ids_before")))
    sizes = (before.select("new_key", F.lit(1).alias("old_users"), F.col("ids_before").alias("ids"))
             .unionByName(added.select(F.col("user_key").alias("new_key"), F.lit(0).alias("old_users"), F.lit(1).alias("ids")))
             .groupBy("new_key").agg(F.sum("old_users").alias("users_merged"), F.sum("ids").alias("ids_after")))
    return (before.join(sizes, "new_key").where("ids_after > ids_before")
            .select("old_key", "new_key", "users_merged", "ids_before", "ids_after"))


def _translated(rows: DataFrame, lookup: DataFrame, source: str, target: str, *columns: str) -> DataFrame:
    """``rows`` with the values of ``columns`` replaced: ``source`` of ``lookup`` by its ``target``."""
    order = rows.columns
    for column in columns:
        found = lookup.select(F.col(source).alias(column), F.col(target).alias("__found"))
        rows = rows.join(found, column).withColumn(column, F.col("__found")).drop("__found")
    return rows.select(order)


def process_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Add one micro-batch, day by day in ascending order, to the stored users and their audit table.

    A micro-batch that brings several days is audited as one batch per day, named by
    the day (the first ten characters of ``requestdate``). Writes the users after the
    last day and the changes of all days under this batch id, so a replay replaces both.
    """
    spark = batch.sparkSession
    root = state_dir.rstrip("/")
    with RunTables(spark) as tables:
        dated = normalize_log(batch).withColumn("day", F.substring("requestdate", 1, 10))
        pairs = F.transform("ids", lambda x: F.struct("day", F.col("primary_id").alias("src"), x.alias("dst")))
        named = tables.store(identified_events(dated, keep=("day",)).select(F.inline(pairs)).distinct(), "day-edges")
        stored = (read_snapshot(spark, f"{root}/labels", batch_id - 1) if batch_id
                  else spark.createDataFrame([], LABELS))
        # an event's ids include its primary id, and a user's ids its key
        numbers = number_vertices(stored.select("id").unionByName(named.select(F.col("dst").alias("id"))), tables)
        edges = tables.store(_translated(named, numbers, "id", "n", "src", "dst"), "numbered-edges")
        labels = (tables.store(_translated(stored, numbers, "id", "n", "id", "user_key"), "labels") if batch_id
                  else spark.createDataFrame([], NUMBERED_LABELS))
        changes = spark.createDataFrame([], NUMBERED_CHANGES)
        for (day,) in edges.select("day").distinct().orderBy("day").collect():
            before = labels
            merged, moves, added = merge_users(before, edges.where(F.col("day") == day).select("src", "dst"), tables)
            labels = tables.store(merged, "labels")
            changes = changes.unionByName(user_changes(before, moves, added).select(F.lit(day).alias("day"), "*"))
        write_snapshot(_translated(labels, numbers, "n", "id", "id", "user_key"), f"{root}/labels", batch_id)
        changes = _translated(tables.store(changes, "changes"), numbers, "n", "id", "old_key", "new_key")
        write_snapshot(changes, f"{root}/changes", batch_id)


def start(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
          available_now: bool = False) -> StreamingQuery:
    """Start auditing users over typed-log Parquet files landing in ``source_dir``, whole days in order."""
    rows = spark.readStream.schema(ANY_LOG_SCHEMA).parquet(source_dir)
    writer = (rows.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda b, i: process_batch(b, i, state_dir)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str) -> DataFrame:
    """Process every file present now, stop, and return the audit table so far."""
    start(spark, source_dir, state_dir, checkpoint_dir, available_now=True).awaitTermination()
    changes = spark.read.parquet(f"{state_dir.rstrip('/')}/changes")
    return changes.drop("batch").select(F.col("day").alias("batch"), "old_key", "new_key",
                                        "users_merged", "ids_before", "ids_after")
