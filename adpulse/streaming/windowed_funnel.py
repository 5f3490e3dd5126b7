"""The exclusive funnel per hour of event time, each hour issued once while log files arrive.

Files count one after the other, by name. The cut-off for a file is the latest event
time in all files before it, minus an allowed delay; an event whose hour ended by then is
late. Late events and events without a usable time go to a table of their own.

Written per micro-batch, under ``<state>/<table>/batch=<id>``:

* ``hours``: sums of the hours that were open, those that are ``final`` now and are thereby issued marked;
* ``aside``: late and undated events, with their file and its cut-off.

However many files a micro-batch brings, the result is the same, and a replayed
micro-batch overwrites its own tables, so a restart neither loses nor repeats events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.metrics import EXCLUSIVE_METRICS, finalize_partials, metric_partials
from adpulse.functions.times import moment
from adpulse.operators.ingest import parse_log
from adpulse.schema import LOG_FIELDS
from adpulse.streaming.snapshots import read_snapshot, write_snapshot

DELAY = "24 hours"
LINES = "file_name string, line_no bigint, line string"


def file_cut_offs(events: DataFrame, latest: DataFrame, delay: str = DELAY) -> DataFrame:
    """``file_name, cut_off`` (NULL before any dated event), from events with ``file_name, moment``.

    ``latest`` has one row with the latest time of all earlier files, NULL if there are none.
    The running maximum goes over one row per file.
    """
    before = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    newest = events.groupBy("file_name").agg(F.max("moment").alias("newest"))
    seen = F.greatest(F.max("newest").over(before), latest.select("latest").scalar())
    return newest.select("file_name", (seen - F.expr(f"INTERVAL {delay}")).alias("cut_off"))


def process_batch(lines: DataFrame, batch_id: int, state_dir: str, delay: str = DELAY) -> None:
    """Count the lines of whole files, issue the hours that are final now, and set late events aside.

    Lines are counted per file and hour first. These few rows give the cut-offs and the sums of
    all hours, so the lines are only gone through once more, to parse those that are set aside.
    """
    root = state_dir.rstrip("/")
    events = (parse_log(lines, keep=("file_name", "line")).withColumn("moment", moment(F.col("requestdate")))
              .withColumn("hour", F.date_trunc("hour", "moment").cast("timestamp_ntz")))
    sums = [*metric_partials("exclusive"), F.max("moment").alias("latest")]
    counted = events.groupBy("file_name", "hour").agg(*sums)
    known = (read_snapshot(lines.sparkSession, f"{root}/hours", batch_id - 1).where("NOT final").drop("final") if batch_id
             else counted.where("false").drop("file_name"))
    cut_offs = file_cut_offs(counted.select("file_name", F.col("latest").alias("moment")),
                             known.agg(F.max("latest").alias("latest")), delay)
    late = F.coalesce(F.expr("hour + INTERVAL 1 HOUR <= cut_off"), F.col("hour").isNull())
    # the cut-offs are kept too, so that their size is known when the lines are joined with them
    kept = (lines, counted, cut_offs)
    try:
        for table in kept:
            table.persist()
        hours = (counted.join(cut_offs, "file_name").where(~late).drop("file_name", "cut_off").unionByName(known)
                 .groupBy("hour").agg(*[F.sum(m).alias(m) for m in EXCLUSIVE_METRICS], F.max("latest").alias("latest")))
        # the hour of the latest event is never final, so the open hours keep that time
        newest = F.max("latest").over(Window.partitionBy())
        final = F.expr("hour + INTERVAL 1 HOUR") <= newest - F.expr(f"INTERVAL {delay}")
        write_snapshot(hours.withColumn("final", final), f"{root}/hours", batch_id)
        aside = events.select("file_name", "line", "hour").join(cut_offs, "file_name").where(late)
        write_snapshot(parse_log(aside, keep=("file_name", "cut_off")).select("file_name", *LOG_FIELDS, "cut_off"), f"{root}/aside", batch_id)
    finally:
        for table in reversed(kept):
            table.unpersist()


def start(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str, delay: str = DELAY,
          available_now: bool = False) -> StreamingQuery:
    """Start the report over tables of log lines (``file_name, line_no, line``) landing in ``source_dir``.

    The lines of one log file arrive in one table file, and files in ascending order of name.
    """
    lines = spark.readStream.schema(LINES).parquet(source_dir)
    writer = (lines.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda b, i: process_batch(b, i, state_dir, delay)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str, delay: str = DELAY) -> None:
    """Process every file present now and stop."""
    start(spark, source_dir, state_dir, checkpoint_dir, delay, available_now=True).awaitTermination()


def issued(spark: SparkSession, state_dir: str, closed: bool = False) -> DataFrame:
    """The funnel of the hours issued so far; once the stream is ``closed``, also of those left open."""
    hours = spark.read.parquet(f"{state_dir.rstrip('/')}/hours")
    if closed:
        last = hours.agg(F.max("batch").alias("last")).select("last").scalar()
        hours = hours.where(F.col("final") | (F.col("batch") == last))
    else:
        hours = hours.where("final")
    return hours.select(F.date_format("hour", "yyyy-MM-dd HH").alias("hour"), *finalize_partials("exclusive"))


def set_aside(spark: SparkSession, state_dir: str) -> DataFrame:
    """Late and undated events so far: ``file_name, cut_off`` and the columns of the log."""
    return spark.read.parquet(f"{state_dir.rstrip('/')}/aside").drop("batch")
