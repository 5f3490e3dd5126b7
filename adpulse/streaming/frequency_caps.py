"""Which device ids have seen enough of an advertiser's ads, kept current while the log streams in.

An impression counts for a while, 24 hours unless told otherwise. An id is capped for an
advertiser while at least ``limit`` of their impressions count. Events arrive in order of time.

Written per micro-batch, under ``<state>/<table>/batch=<id>``:

* ``periods``: capped periods that changed in it; those that can still grow are marked ``open``;
* ``recent``: per id and advertiser the last ``limit - 1`` impressions that still count.

What no longer counts is forgotten, so the state holds one day of ids, however long the stream
runs. A replayed micro-batch overwrites its own tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.ids import device_ids
from adpulse.functions.times import moment
from adpulse.operators.audience import IMPRESSION_SQL
from adpulse.schema import ANY_LOG_SCHEMA
from adpulse.session import RunTables
from adpulse.sources.logs import normalize_log
from adpulse.streaming.snapshots import read_snapshot, write_snapshot

LIMIT, VALID = 3, "24 hours"
KEYS = ["id", "advertisersid"]


def impressions(log: DataFrame, limit: int) -> DataFrame:
    """``id, advertisersid, seen_at``: at most ``limit`` rows per second, as more make no difference."""
    rows = log.where(IMPRESSION_SQL).select("advertisersid", moment(F.col("requestdate")).alias("seen_at"),
                                            F.explode(F.array_distinct(device_ids())).alias("id"))
    return (rows.where("seen_at IS NOT NULL").groupBy(*KEYS, "seen_at").agg(F.count(F.lit(1)).alias("n"))
            .select(*KEYS, "seen_at", F.explode(F.expr(f"sequence(1L, least(n, {limit}L))")).alias("copy")).drop("copy"))


def capped_periods(seen: DataFrame, growing: DataFrame, limit: int, valid: str) -> DataFrame:
    """Longest unbroken periods ``capped_at, free_at`` per id and advertiser.

    ``seen`` holds impressions with ``is_new``, false for those of earlier batches; ``growing`` earlier periods.
    An impression caps the id until the ``limit``-th last one stops counting; periods that meet are one.
    """
    in_order = Window.partitionBy(*KEYS).orderBy("seen_at", "is_new")
    until = F.lag("seen_at", limit - 1).over(in_order) + F.expr(f"INTERVAL {valid}") if limit > 1 else F.col("seen_at") + F.expr(f"INTERVAL {valid}")
    pieces = (seen.withColumn("free_at", until).where("is_new AND free_at > seen_at")
              .select(*KEYS, F.col("seen_at").alias("capped_at"), "free_at").unionByName(growing))
    by_start = Window.partitionBy(*KEYS).orderBy("capped_at", "free_at")
    before = F.max("free_at").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    return (pieces.withColumn("new", F.coalesce(F.col("capped_at") > before, F.lit(True)).cast("int"))
            .withColumn("period", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*KEYS, "period").agg(F.min("capped_at").alias("capped_at"), F.max("free_at").alias("free_at")).drop("period"))


def process_batch(batch: DataFrame, batch_id: int, state_dir: str, limit: int = LIMIT, valid: str = VALID) -> None:
    """Add one micro-batch to the capped periods and to the impressions that still count."""
    spark, root = batch.sparkSession, state_dir.rstrip("/")
    with RunTables(spark) as tables:
        seen = impressions(normalize_log(batch), limit).withColumn("is_new", F.lit(True))
        growing = spark.createDataFrame([], "id string, advertisersid int, capped_at timestamp_ntz, free_at timestamp_ntz")
        if batch_id:
            growing = read_snapshot(spark, f"{root}/periods", batch_id - 1).where("open").drop("open")
            seen = seen.unionByName(read_snapshot(spark, f"{root}/recent", batch_id - 1).withColumn("is_new", F.lit(False)))
        seen = tables.store(seen, "impressions")
        now = seen.agg(F.max("seen_at").alias("now")).select("now").scalar()
        # a period that ends this very second can still be continued in it
        still = F.coalesce(F.col("free_at") >= now, F.lit(True))
        write_snapshot(capped_periods(seen, growing, limit, valid).withColumn("open", still), f"{root}/periods", batch_id)
        latest = Window.partitionBy(*KEYS).orderBy(F.desc("seen_at"))
        counting = seen.where(F.col("seen_at") + F.expr(f"INTERVAL {valid}") > now)
        write_snapshot(counting.withColumn("k", F.row_number().over(latest)).where(F.col("k") < limit).select(*KEYS, "seen_at"),
                       f"{root}/recent", batch_id)


def start(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str, limit: int = LIMIT, valid: str = VALID,
          available_now: bool = False) -> StreamingQuery:
    """Start capping over typed-log Parquet files landing in ``source_dir`` in order of time."""
    rows = spark.readStream.schema(ANY_LOG_SCHEMA).parquet(source_dir)
    writer = (rows.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda b, i: process_batch(b, i, state_dir, limit, valid)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str, limit: int = LIMIT, valid: str = VALID) -> DataFrame:
    """Process every file present now, stop, and return all periods."""
    start(spark, source_dir, state_dir, checkpoint_dir, limit, valid, available_now=True).awaitTermination()
    return periods(spark, state_dir)


def capped_now(spark: SparkSession, state_dir: str) -> DataFrame:
    """The ids that are capped as of the last micro-batch, and until when if they see no more ads."""
    found = spark.read.parquet(f"{state_dir.rstrip('/')}/periods")
    last = found.agg(F.max("batch").alias("last")).select("last").scalar()
    return found.where("open").where(F.col("batch") == last).drop("batch", "open")


def periods(spark: SparkSession, state_dir: str) -> DataFrame:
    """All capped periods so far, past and present."""
    ended = spark.read.parquet(f"{state_dir.rstrip('/')}/periods").where("NOT open").drop("batch", "open")
    return ended.unionByName(capped_now(spark, state_dir))
