"""Versioned result tables written by streaming micro-batches.

A snapshot lives in ``<root>/batch=<id>``. Writing a batch overwrites only
its own folder, so a replayed batch replaces what its first attempt left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def snapshot_path(root: str, batch_id: int) -> str:
    """Folder of one batch's snapshot."""
    return f"{root.rstrip('/')}/batch={batch_id}"


def write_snapshot(df: DataFrame, root: str, batch_id: int) -> None:
    """Write (or, for a replayed batch, rewrite) one batch's snapshot."""
    df.write.mode("overwrite").parquet(snapshot_path(root, batch_id))


def read_snapshot(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The snapshot of one batch; an error if it is missing."""
    return spark.read.parquet(snapshot_path(root, batch_id))


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest snapshot under ``root`` (without the ``batch`` column)."""
    all_batches = spark.read.parquet(root)
    newest = all_batches.agg(F.max("batch")).collect()[0][0]
    return all_batches.where(F.col("batch") == newest).drop("batch")
