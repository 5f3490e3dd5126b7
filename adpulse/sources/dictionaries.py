"""Dictionary inputs: the app dictionary file, the stop-word file and the key-value store snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def app_dict_entries(lines: DataFrame, key_index: int = 4, name_index: int = 1,
                     line_col: str = "line", order_col: str = "line_no") -> DataFrame:
    """Every usable dictionary line as ``appid, appname, line_no``.

    Lines are split at tabs with empty fields kept; lines with fewer than
    five fields (blank lines included) are skipped. Id and name are taken
    as written: untrimmed and case-sensitive. A header line is data like any other.
    """
    fields = F.split(F.col(line_col), "\t", -1)
    return (lines.select(fields.alias("f"), F.col(order_col).alias("line_no"))
            .where(F.size("f") >= 5)
            .select(F.get("f", key_index).alias("appid"), F.get("f", name_index).alias("appname"),
                    "line_no"))


def parse_app_dict(lines: DataFrame, key_index: int = 4, name_index: int = 1) -> DataFrame:
    """App id -> name, the listing with the largest line number winning."""
    return (app_dict_entries(lines, key_index, name_index)
            .groupBy("appid")
            .agg(F.max_by("appname", "line_no").alias("appname")))


def stop_words(lines: DataFrame, word_col: str = "word") -> DataFrame:
    """Distinct stop words, each whole line as written (untrimmed, case kept)."""
    return lines.select(F.col(word_col).alias("word")).where(F.col("word").isNotNull()).distinct()


def kv_pairs(snapshot: DataFrame) -> DataFrame:
    """The key-value store snapshot as ``key, value``."""
    return snapshot.select("key", "value")


def read_app_dict(spark, path, key_index: int = 4, name_index: int = 1) -> DataFrame:
    """Read a tab-separated app dictionary file (or folder) into ``appid, appname``.

    Line numbers decide which listing of a repeated id wins (the last one);
    files are ordered by path.
    """
    from adpulse.sources.logs import read_text_lines
    lines = read_text_lines(spark, path)
    ordered = lines.select("line", F.struct("file_name", "line_no").alias("line_no"))
    return parse_app_dict(ordered, key_index, name_index)


def read_stopwords(spark, path) -> DataFrame:
    """Read a stop-word file: each whole line, untrimmed, is one word."""
    return stop_words(spark.read.text(path).select(F.col("value").alias("word")))


def load_app_dict(spark, path, text: bool = False, key_index: int = 4) -> DataFrame:
    """App id -> name: from a dictionary file with ``text``, else from a table of its lines."""
    if text:
        return read_app_dict(spark, path, key_index)
    return parse_app_dict(spark.read.parquet(path), key_index)
