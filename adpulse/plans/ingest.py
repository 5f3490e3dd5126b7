"""Ingestion: raw comma-separated log lines into the typed Parquet log.

Queries return DataFrames over a data folder's ``adlog_lines`` table; the
``*_job`` functions run ingestion path to path. The SQL constants restate the
parsing rules in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse import schema as S
from adpulse.functions.parsing import DOUBLE_TEXT, EDGE_CONTROL, INT_TEXT
from adpulse.operators import ingest as ops
from adpulse.operators.funnel import funnel_report
from adpulse.plans import tables
from adpulse.session import scratch_path
from adpulse.sources import sinks
from adpulse.sources.logs import number_lines, read_lines, read_lines_table, read_log, read_raw_text


def _sql_field(index: int) -> str:
    return f"coalesce(string_split(line, ',')[{index + 1}], '')"


def _sql_int(text: str) -> str:
    return (f"coalesce(CASE WHEN regexp_full_match({text}, '{INT_TEXT}') "
            f"THEN TRY_CAST({text} AS INTEGER) END, 0)")


def _sql_trim(text: str) -> str:
    return f"regexp_replace({text}, '{EDGE_CONTROL}', '', 'g')"


def _sql_double(text: str) -> str:
    trimmed = _sql_trim(text)
    return (f"coalesce(CASE WHEN regexp_full_match({trimmed}, '{DOUBLE_TEXT}') "
            f"THEN TRY_CAST(regexp_replace({trimmed}, '[fFdD]$', '') AS DOUBLE) END, 0.0)")


def _sql_typed(name: str, index: int) -> str:
    text = _sql_field(index)
    kind = S.type_name(name)
    if kind == "int":
        return f"{_sql_int(text)} AS \"{name}\""
    if kind == "double":
        return f"{_sql_double(text)} AS \"{name}\""
    return f"{text} AS \"{name}\""


def _sql_unreadable(name: str, index: int) -> str:
    text = f"string_split(line, ',')[{index + 1}]"
    if S.type_name(name) == "int":
        ok = f"(regexp_full_match({text}, '{INT_TEXT}') AND TRY_CAST({text} AS INTEGER) IS NOT NULL)"
    else:
        trimmed = _sql_trim(text)
        ok = f"regexp_full_match({trimmed}, '{DOUBLE_TEXT}')"
    return f"count_if({text} <> '' AND NOT {ok})"


# Lines with at least 85 comma-separated fields, typed field by field.
PARSED_LOG_SQL = ("SELECT " + ",\n  ".join(_sql_typed(n, i) for i, n in enumerate(S.LOG_FIELDS))
                  + "\nFROM adlog_lines WHERE len(string_split(line, ',')) >= 85")

# Lines ingestion drops, with their field counts.
DROPPED_LINES_SQL = """
SELECT file_name, line_no, CAST(len(string_split(line, ',')) AS INTEGER) AS field_count, line
FROM adlog_lines WHERE len(string_split(line, ',')) < 85
"""

# Lines read, kept, dropped and wide per source file.
FILE_AUDIT_SQL = """
SELECT file_name, count(*) AS lines,
       count_if(len(string_split(line, ',')) >= 85) AS kept,
       count_if(len(string_split(line, ',')) < 85) AS dropped,
       count_if(len(string_split(line, ',')) > 85) AS wide
FROM adlog_lines GROUP BY file_name
"""

# Unreadable non-empty numeric fields per column, one row per numeric column.
PARSE_ERRORS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS \"column\", {i} AS position, '{S.type_name(n)}' AS type, "
    f"{_sql_unreadable(n, i)} AS bad FROM adlog_lines WHERE len(string_split(line, ',')) >= 85"
    for i, n in enumerate(S.LOG_FIELDS) if n in S.NUM_FIELDS_SET)

# The exclusive area funnel computed straight from the raw lines.
AREA_FUNNEL_FROM_LINES_SQL = f"""
WITH log AS ({PARSED_LOG_SQL})
SELECT provincename, cityname,
count_if(requestmode = 1 AND processnode IN (1, 2, 3)) AS raw_requests,
count_if(requestmode = 1 AND processnode IN (2, 3)) AS valid_requests,
count_if(requestmode = 1 AND processnode = 3) AS ad_requests,
count_if(iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0) AS bids,
count_if(iseffective = 1 AND isbilling = 1 AND iswin = 1 AND NOT (isbid = 1 AND adorderid <> 0)) AS wins,
sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND NOT (isbid = 1 AND adorderid <> 0)
    THEN winprice ELSE 0.0 END) / 1000.0 AS spend,
sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND NOT (isbid = 1 AND adorderid <> 0)
    THEN adpayment ELSE 0.0 END) / 1000.0 AS cost,
count_if(requestmode = 2 AND iseffective = 1) AS impressions,
count_if(requestmode = 3 AND iseffective = 1) AS clicks
FROM log GROUP BY provincename, cityname
"""


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_lines_table(spark, tables.table_path(base, "adlog_lines"))


# ---- queries -------------------------------------------------------------

def parsed_log(spark: SparkSession, base: str) -> DataFrame:
    """The typed 85-column log parsed from the folder's raw lines."""
    return ops.parse_log(_lines(spark, base))


def dropped_lines(spark: SparkSession, base: str) -> DataFrame:
    """Raw lines ingestion drops (fewer than 85 fields), with their origin and field count."""
    return ops.dropped_lines(_lines(spark, base))


def file_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per source file: lines read, kept, dropped, and kept lines with extra fields."""
    return ops.file_audit(_lines(spark, base))


def parse_errors(spark: SparkSession, base: str) -> DataFrame:
    """Per numeric column: non-empty raw values that could not be read and became 0."""
    return ops.parse_errors(_lines(spark, base))


def area_funnel_from_lines(spark: SparkSession, base: str) -> DataFrame:
    """Exclusive area funnel straight from raw lines: parse and aggregate in one plan."""
    return funnel_report(ops.parse_log(_lines(spark, base)), S.AREA_KEYS, "exclusive")


def canonical_log(spark: SparkSession, base: str) -> DataFrame:
    """The folder's typed log rewritten in canonical form (fixed schema, no NULLs)."""
    return tables.log(spark, base)


def log_partitioned_by_area(spark: SparkSession, base: str) -> DataFrame:
    """Write the typed log into province / city directories and read it back.

    The written copy lives in a fresh folder under the session's checkpoint
    root; the returned DataFrame reads it, so filters on the area columns
    prune directories.
    """
    out = scratch_path(spark, "log-by-area")
    sinks.write_log(tables.log(spark, base), out, partition_by=list(S.AREA_KEYS))
    return read_log(spark, out)


def ingested_partitioned(spark: SparkSession, base: str) -> DataFrame:
    """Ingest raw lines into province / city directories and read the result back."""
    out = scratch_path(spark, "ingest-by-area")
    sinks.write_log(ops.parse_log(_lines(spark, base)), out, partition_by=list(S.AREA_KEYS))
    return read_log(spark, out)


# ---- jobs ----------------------------------------------------------------

def ingest_lines_job(lines: DataFrame, out_path: str, codec: str = "snappy",
                     partition_by: list[str] | None = None, quarantine_path: str | None = None,
                     mode: str = "errorifexists") -> None:
    """Write the typed log (optionally partitioned) and, if asked, the dropped lines.

    ``lines`` holds ``file_name, line_no, line``. The quarantine table is
    written beside the log so every input line is accounted for.
    """
    sinks.write_log(ops.parse_log(lines), out_path, codec=codec, partition_by=partition_by, mode=mode)
    if quarantine_path:
        ops.dropped_lines(lines).write.mode(mode).parquet(quarantine_path)


def ingest_text_job(spark: SparkSession, text_path: str, out_path: str, codec: str = "snappy",
                    partition_by: list[str] | None = None, quarantine_path: str | None = None,
                    mode: str = "errorifexists") -> None:
    """Ingest raw log files (plain or bzip2) into the typed Parquet log.

    Lines are parsed as they are read, with no shuffle. Only the dropped lines
    are given their line numbers, for the quarantine table.
    """
    raw = read_raw_text(spark, text_path)
    sinks.write_log(ops.parse_log(raw), out_path, codec=codec, partition_by=partition_by, mode=mode)
    if quarantine_path:
        numbered = number_lines(ops.short_lines(raw), splits_of=raw, keep=("field_count",))
        numbered.select("file_name", "line_no", "field_count", "line").write.mode(mode).parquet(quarantine_path)


def area_funnel_from_lines_job(spark: SparkSession, lines_path: str, out_path: str,
                               mode: str = "errorifexists", text: bool = False) -> None:
    """Exclusive area funnel from raw lines (log files with ``text``), written as comma-joined text."""
    lines = read_lines(spark, lines_path, text)
    report = funnel_report(ops.parse_log(lines), S.AREA_KEYS, "exclusive")
    sinks.write_report_text(report, out_path, keys=list(S.AREA_KEYS), mode=mode)
