"""Continuous ingestion: raw log files landing in a folder become the typed Parquet log.

A file source picks up each new file once (its log of seen files lives in
the checkpoint folder). Each micro-batch holds whole files, so line numbers
are assigned exactly as in batch ingestion; the typed rows and the dropped
lines are written as that batch's snapshot folders. A replayed batch
overwrites its own folders, so a restart neither loses nor duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.operators.ingest import dropped_lines, parse_log
from adpulse.sources.logs import number_lines, read_log
from adpulse.streaming.snapshots import write_snapshot


def start(spark: SparkSession, source_dir: str, out_dir: str, quarantine_dir: str, checkpoint_dir: str,
          max_files_per_trigger: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Start ingesting text files (plain or compressed) that land in ``source_dir``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(source_dir).select(F.col("_metadata.file_path").alias("file_name"),
                                         F.col("_metadata.file_block_start").alias("block_start"),
                                         F.col("value").alias("line"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        lines = number_lines(batch.withColumn("row_id", F.monotonically_increasing_id())).persist()
        try:
            write_snapshot(parse_log(lines, keep=("file_name",)), out_dir, batch_id)
            write_snapshot(dropped_lines(lines), quarantine_dir, batch_id)
        finally:
            lines.unpersist()

    writer = raw.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(sink)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run(spark: SparkSession, source_dir: str, out_dir: str, quarantine_dir: str, checkpoint_dir: str,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest every file present now, stop, and return the whole typed log so far."""
    query = start(spark, source_dir, out_dir, quarantine_dir, checkpoint_dir, max_files_per_trigger,
                  available_now=True)
    query.awaitTermination()
    return read_log(spark, out_dir)
