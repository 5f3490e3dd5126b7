"""Writers for logs, reports and profiles, and the key-value store connectors.

File sinks default to Spark's ``errorifexists`` mode, so an existing output
is never overwritten by accident; pass ``mode`` to change that.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_log(log: DataFrame, path: str, codec: str = "snappy",
              partition_by: Sequence[str] | None = None, mode: str = "errorifexists") -> None:
    """Write a typed log as Parquet with the given codec.

    With ``partition_by`` the rows go into ``col=value`` directories. They
    are first shuffled with Spark's ``rebalance`` hint on the partition
    columns: adaptive execution then sizes the write tasks from the real
    data, splitting a directory that holds a third of all rows over many
    tasks and merging small directories into few, so neither a hot
    directory nor a swarm of tiny files results.
    """
    writer_df = log
    if partition_by:
        writer_df = log.hint("rebalance", *partition_by)
    writer = writer_df.write.mode(mode).option("compression", codec)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json(report: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a report as a single JSON-lines part file.

    ``repartition(1)`` (not ``coalesce``) keeps the report's own aggregation
    parallel and only moves the finished, small result into one writer task.
    """
    report.repartition(1).write.mode(mode).json(path)


def write_jdbc(report: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append a report to a database table; a rerun appends the rows again."""
    report.write.mode("append").jdbc(url, table, properties=dict(properties or {}))


def report_lines(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One text line per report row: keys, then every other column as a double.

    Numbers print as doubles (``3.0``, ``1.0E7``); a NULL key prints as
    ``null``. Columns are joined by commas with no quoting or header.
    """
    key_set = set(keys)
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys]
    parts += [F.coalesce(F.col(c).cast("double").cast("string"), F.lit("null"))
              for c in report.columns if c not in key_set]
    return report.select(F.concat_ws(",", *parts).alias("value"))


def write_report_text(report: DataFrame, path: str, keys: Sequence[str] | None = None,
                      mode: str = "errorifexists") -> None:
    """Write ``report_lines`` as text files. Keys default to the non-numeric columns."""
    if keys is None:
        keys = [f.name for f in report.schema.fields
                if not isinstance(f.dataType, T.NumericType)] or report.columns[:1]
    report_lines(report, keys).write.mode(mode).text(path)


def sorted_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles with ``ids`` sorted and ``tags`` map entries sorted by tag."""
    return profiles.select(
        "user_key",
        F.array_sort("ids").alias("ids"),
        F.map_from_entries(F.array_sort(F.map_entries("tags"))).alias("tags"))


def write_profiles(profiles: DataFrame, path: str, fmt: str = "json", mode: str = "errorifexists") -> None:
    """Write one record per user (JSON lines or Parquet) with ids and tags sorted."""
    sorted_profiles(profiles).write.mode(mode).format(fmt).save(path)


def upsert_lookup(current: DataFrame, updates: DataFrame, key: str = "key") -> DataFrame:
    """Merge new pairs into a dictionary: updated keys take the new value, others stay."""
    kept = current.join(updates.select(key), key, "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def push_lookup(pairs: DataFrame, connect: Callable[[], object], key: str = "key", value: str = "value") -> None:
    """Send each (key, value) pair to an external key-value store.

    ``connect`` builds a client with ``set(key, value)`` and ``close()``; it is
    called once per partition on the executors, so one connection serves a
    whole partition. Setting a key twice is harmless, so retried tasks do no
    damage.
    """
    def push(rows):
        client = connect()
        try:
            for row in rows:
                client.set(row[key], row[value])
        finally:
            client.close()

    pairs.select(key, value).foreachPartition(push)
