"""Locating the input tables of a data folder.

A data folder holds one Parquet table per input, named ``<table>.parquet``:
``adlog`` (typed log), ``adlog_lines`` (raw lines), ``app_dict_lines``,
``stopword_lines``, ``geo_responses``, ``kv_snapshot``, ``persons`` and
``person_links``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.session import tune
from adpulse.sources.logs import read_log


def table_path(base: str, name: str) -> str:
    """Path of one input table inside a data folder."""
    return f"{base.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table. Also applies the planner settings the queries need."""
    tune(spark)
    return spark.read.parquet(table_path(base, name))


def log(spark: SparkSession, base: str) -> DataFrame:
    """The typed ad log of a folder, in canonical form (no NULLs)."""
    tune(spark)
    return read_log(spark, table_path(base, "adlog"))
