"""User profiles kept current as ad log files arrive.

State, written per micro-batch under ``<state>/<table>/batch=<id>``:

* ``labels``: every device id seen so far with its user key (a snapshot);
* ``counts``: the batch's tag counts per primary id (a delta; the current
  counts are the sum over batches);
* ``profiles``: one row per user (sorted ids, tag -> count map), a snapshot
  in which only the users the batch touched are rebuilt.

Users are merged as in ``streaming.users``: the component search sees the
new events' edges and one link per id seen before, never a user's other ids.
When a new event links two users, the merged user takes the smaller key and
the other key disappears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.ids import primary_device_id
from adpulse.functions.tags import PROFILE_TAGGERS
from adpulse.operators import identity
from adpulse.operators import profiles as prof
from adpulse.operators.tagging import tag_counts
from adpulse.schema import ANY_LOG_SCHEMA
from adpulse.session import RunTables
from adpulse.sources.logs import normalize_log
from adpulse.streaming.snapshots import read_latest, read_snapshot, write_snapshot
from adpulse.streaming.users import LABELS, merge_users


def _stored_counts(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The tag counts per primary id of every batch up to ``batch_id``, not yet added up."""
    return spark.read.parquet(f"{root}/counts").where(F.col("batch") <= batch_id).drop("batch")


def process_batch(batch: DataFrame, batch_id: int, state_dir: str, names: DataFrame,
                  stop: DataFrame, cells: DataFrame | None = None) -> None:
    """Fold one batch of typed log rows into the stored labels, counts and profiles.

    Writes, for this batch id: the new labels snapshot, the batch's tag-count
    delta, and the profiles snapshot, in which only the users the batch
    touched are rebuilt; every other user's row is carried over unchanged.
    A later batch without the state of the one before it is an error.
    """
    spark = batch.sparkSession
    root = state_dir.rstrip("/")
    batch = batch.persist()  # read by the count and the identity steps
    try:
        log = normalize_log(batch)
        prev_labels, prev_profiles = spark.createDataFrame([], LABELS), None
        if batch_id > 0:
            prev_labels = read_snapshot(spark, f"{root}/labels", batch_id - 1)
            prev_profiles = read_snapshot(spark, f"{root}/profiles", batch_id - 1)

        taggers = list(PROFILE_TAGGERS) + (["business"] if cells is not None else [])
        keyed = log.withColumn("primary_id", primary_device_id())
        delta = tag_counts(keyed, ["primary_id"], taggers, names=names, stop=stop, cells=cells)
        write_snapshot(delta, f"{root}/counts", batch_id)

        edges = identity.identity_edges(identity.identified_events(log, keep=()))
        with RunTables(spark) as tables:
            labels, moves, added = merge_users(prev_labels, edges, tables)
            write_snapshot(labels, f"{root}/labels", batch_id)
            touched = moves.select(F.col("new_key").alias("user_key")).unionByName(added.select("user_key")).distinct()
            local = tables.store(read_snapshot(spark, f"{root}/labels", batch_id).join(touched, "user_key", "left_semi"),
                                 "touched-users")
            # the counts are added up once, per user; other users' ids are not in ``local``
            rebuilt = prof.user_profiles(prof.user_tag_counts(_stored_counts(spark, root, batch_id), local), local)
            if prev_profiles is not None:
                stale = moves.select(F.col("old_key").alias("user_key"))
                rebuilt = prev_profiles.join(stale, "user_key", "left_anti").unionByName(rebuilt)
            write_snapshot(rebuilt, f"{root}/profiles", batch_id)
    finally:
        batch.unpersist()


def start(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
          names: DataFrame, stop: DataFrame, cells: DataFrame | None = None,
          max_files_per_trigger: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Start keeping profiles over typed-log Parquet files landing in ``source_dir``."""
    reader = spark.readStream.schema(ANY_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source_dir)
    writer = (rows.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda b, i: process_batch(b, i, state_dir, names, stop, cells)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
        names: DataFrame, stop: DataFrame, cells: DataFrame | None = None,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file present now, stop, and return the current profiles."""
    query = start(spark, source_dir, state_dir, checkpoint_dir, names, stop, cells,
                  max_files_per_trigger, available_now=True)
    query.awaitTermination()
    return result(spark, state_dir)


def result(spark: SparkSession, state_dir: str) -> DataFrame:
    """The profiles as of the last finished micro-batch."""
    return read_latest(spark, f"{state_dir.rstrip('/')}/profiles")
