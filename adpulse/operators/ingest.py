"""Raw log lines -> typed log, plus the audit and quarantine views of ingestion.

A line is split at every comma, empty fields kept (quotes are data, so a
quoted comma adds a field). Lines with fewer than 85 fields are dropped;
extra trailing fields are ignored. Strings are taken as they are; int and
double fields follow the JVM number grammar and become 0 when unreadable.
Everything here is a projection, filter or one-pass aggregate, so Spark runs
ingestion as a single scan stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse import schema as S
from adpulse.functions.parsing import DOUBLE_PATTERN, EDGE_CONTROL, INT_PATTERN, hex_double

FIELDS = "fields"
FIELD_COUNT = "field_count"
HEX_DOUBLES = "hex_doubles"
DOUBLE_FIELDS = [i for i, name in enumerate(S.LOG_FIELDS) if S.type_name(name) == "double"]


def split_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the comma-split ``fields`` array and its size ``field_count``."""
    fields = F.split(F.coalesce(F.col(line_col), F.lit("")), ",", -1)
    return lines.withColumn(FIELDS, fields).withColumn(FIELD_COUNT, F.size(F.col(FIELDS)).cast("int"))


def _typed_field_sql(name: str, index: int) -> str:
    """SQL for one typed field of the split line (the rules of ``functions.parsing``)."""
    raw = f"get({FIELDS}, {index})"
    kind = S.type_name(name)
    if kind == "int":
        return (f"coalesce(CASE WHEN {raw} RLIKE '{INT_PATTERN}' THEN try_cast({raw} AS INT) END, 0) "
                f"AS `{name}`")
    if kind == "double":
        trimmed = f"regexp_replace({raw}, '{_sql_escape(EDGE_CONTROL)}', '')"
        return (f"coalesce(CASE WHEN {trimmed} RLIKE '{_sql_escape(DOUBLE_PATTERN)}' "
                f"THEN try_cast(regexp_replace({trimmed}, '[fFdD]$', '') AS DOUBLE) END, "
                f"get({HEX_DOUBLES}, {DOUBLE_FIELDS.index(index)}), 0.0D) AS `{name}`")
    return f"{raw} AS `{name}`"


def _unreadable_sql(name: str, index: int) -> str:
    """SQL: the field is non-empty but not a valid number of its column's type."""
    raw = f"get({FIELDS}, {index})"
    if S.type_name(name) == "int":
        ok = f"({raw} RLIKE '{INT_PATTERN}' AND try_cast({raw} AS INT) IS NOT NULL)"
    else:
        trimmed = f"regexp_replace({raw}, '{_sql_escape(EDGE_CONTROL)}', '')"
        ok = f"({trimmed} RLIKE '{_sql_escape(DOUBLE_PATTERN)}')"
    return f"({raw} <> '' AND NOT {ok})"


def _sql_escape(pattern: str) -> str:
    return pattern.replace("\\", "\\\\").replace("'", "\\'")


def parse_log(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed 85-column log from raw lines; lines with fewer than 85 fields are dropped.

    ``keep`` names input columns (such as ``file_name``) to carry along in
    front of the log columns.
    """
    split = split_lines(lines, line_col).where(F.col(FIELD_COUNT) >= S.NUM_FIELDS)
    # hexadecimal doubles are so rare that only lines that may hold one are searched for them
    doubles = F.transform(F.array(*[F.get(FIELDS, F.lit(i)) for i in DOUBLE_FIELDS]), lambda text: hex_double(text))
    split = split.withColumn(HEX_DOUBLES, F.when(F.lower(line_col).contains("0x"), doubles))
    exprs = [f"`{k}`" for k in keep] + [_typed_field_sql(n, i) for i, n in enumerate(S.LOG_FIELDS)]
    return split.selectExpr(*exprs)


def short_lines(lines: DataFrame) -> DataFrame:
    """Lines with too few fields, with their ``field_count``; other columns stay."""
    return split_lines(lines).where(F.col(FIELD_COUNT) < S.NUM_FIELDS).drop(FIELDS)


def dropped_lines(lines: DataFrame) -> DataFrame:
    """Lines that ingestion drops: file_name, line_no, field_count, line."""
    return short_lines(lines).select("file_name", "line_no", FIELD_COUNT, "line")


def file_audit(lines: DataFrame) -> DataFrame:
    """Per source file: lines read, kept, dropped, and kept lines with extra fields."""
    n = F.col(FIELD_COUNT)
    return (split_lines(lines)
            .groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(n >= S.NUM_FIELDS).alias("kept"),
                 F.count_if(n < S.NUM_FIELDS).alias("dropped"),
                 F.count_if(n > S.NUM_FIELDS).alias("wide")))


def parse_errors(lines: DataFrame) -> DataFrame:
    """Per numeric column, how many non-empty kept fields were unreadable (set to 0).

    All 37 counts come from one aggregation pass over the kept lines; the
    single result row is then turned into one row per column.
    """
    kept = split_lines(lines).where(F.col(FIELD_COUNT) >= S.NUM_FIELDS)
    counts = [F.expr(f"count_if({_unreadable_sql(name, index)})").alias(f"bad_{name}")
              for index, name in enumerate(S.LOG_FIELDS) if name in S.NUM_FIELDS_SET]
    totals = kept.agg(*counts)
    entries = [F.struct(F.lit(name).alias("column"), F.lit(index).alias("position"),
                        F.lit(S.type_name(name)).alias("type"),
                        F.coalesce(F.col(f"bad_{name}"), F.lit(0)).cast("bigint").alias("bad"))
               for index, name in enumerate(S.LOG_FIELDS) if name in S.NUM_FIELDS_SET]
    return totals.select(F.inline(F.array(*entries)))
