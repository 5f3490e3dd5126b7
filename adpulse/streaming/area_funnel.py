"""The exclusive province / city funnel kept current while log files arrive.

Spark's streaming aggregation keeps the running partial sums per area in
its state store (checkpointed with the source offsets), and every
micro-batch hands the complete, small result table to a sink that writes it
as that batch's snapshot. Late events simply add to their area: there is
no event-time cut-off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.metrics import finalize_partials, metric_partials
from adpulse.schema import ANY_LOG_SCHEMA, AREA_KEYS
from adpulse.sources.logs import normalize_log
from adpulse.streaming.snapshots import read_latest, write_snapshot


def start(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
          max_files_per_trigger: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Start the live funnel over typed-log Parquet files landing in ``source_dir``."""
    reader = spark.readStream.schema(ANY_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    log = normalize_log(reader.parquet(source_dir))
    partial = log.groupBy(*AREA_KEYS).agg(*metric_partials("exclusive"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        final = batch.select(*AREA_KEYS, *finalize_partials("exclusive"))
        write_snapshot(final, out_dir, batch_id)

    writer = (partial.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(sink))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file present now, stop, and return the current funnel."""
    query = start(spark, source_dir, out_dir, checkpoint_dir, max_files_per_trigger, available_now=True)
    query.awaitTermination()
    return result(spark, out_dir)


def result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The funnel as of the last finished micro-batch."""
    return read_latest(spark, out_dir)
