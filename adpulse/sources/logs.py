"""Reading the ad log, as raw text lines or as typed Parquet.

The typed log is always handed on in its canonical form: the 85 columns of
``adpulse.schema`` in order, with their fixed types, ``long`` (never the
legacy ``longT``), and no NULLs: a missing string is '' and a missing number
is 0. Later operators rely on that and never test for NULL themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse import schema as S


def _canonical_sql(sources: list[T.StructField], name: str) -> str:
    """SQL for one canonical column: the first source with a value, in the right type, else '' or 0."""
    kind = S.type_name(name)
    default = {"int": "0", "double": "0.0D", "string": "''"}[kind]
    same = {"int": T.IntegerType, "double": T.DoubleType, "string": T.StringType}[kind]
    values = [f"`{s.name}`" if isinstance(s.dataType, same) else f"try_cast(`{s.name}` AS {kind.upper()})" for s in sources]
    return f"coalesce({', '.join([*values, default])}) AS `{name}`"


def normalize_log(log: DataFrame) -> DataFrame:
    """Bring a typed log from any writer into the canonical layout.

    Accepts ``longT`` for ``long`` (also side by side), casts every column to its fixed type,
    turns NULL into '' or 0 and drops columns outside the layout. A column the
    input lacks entirely is filled with '' or 0. Only a projection is added,
    so column pruning and filters still reach the scan. The projection is
    handed over as SQL text in one call, which keeps building it cheap.
    """
    fields = {f.name: f for f in log.schema.fields}
    names = {name: [name, *(old for old, new in S.LEGACY_NAMES.items() if new == name)] for name in S.LOG_FIELDS}
    return log.selectExpr(*[_canonical_sql([fields[n] for n in own if n in fields], name) for name, own in names.items()])


def read_log(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a typed ad log (flat or in partition directories) in canonical form.

    Partition directories written by ``write_log(..., partition_by=...)`` are
    read back with their values as strings (no type inference), so ``001``
    stays ``001`` and an empty value, stored as the default partition, becomes ''.
    """
    paths = [path] if isinstance(path, str) else list(path)
    raw = spark.read.parquet(*paths)
    # A folder may mix files with the current and the legacy name of a column, while Spark
    # takes the schema from one of them: both names are read, absent ones as NULL.
    present = set(raw.columns)
    fields = [T.StructField(absent, S.field_type(new), True) for old, new in S.LEGACY_NAMES.items()
              for absent in {old, new} - present if present & {old, new}]
    retyped = bool(fields)
    for f in raw.schema.fields:
        name = S.LEGACY_NAMES.get(f.name, f.name)
        dtype = f.dataType
        if name in S.LOG_FIELDS and S.type_name(name) == "string" and not isinstance(dtype, T.StringType):
            # a partition column whose values were inferred as numbers: keep the text
            dtype, retyped = T.StringType(), True
        fields.append(T.StructField(f.name, dtype, True))
    if retyped:
        raw = spark.read.schema(T.StructType(fields)).parquet(*paths)
    return normalize_log(raw)


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of raw log lines: file_name, line_no, line."""
    return spark.read.parquet(path).select("file_name", "line_no", "line")


def read_lines(spark: SparkSession, path: str, text: bool = False) -> DataFrame:
    """Raw log lines ready for parsing: from log files with ``text``, else from a table of lines."""
    return read_raw_text(spark, path) if text else read_lines_table(spark, path)


def read_text_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read raw log files (plain or compressed, e.g. ``.bz2``) as lines.

    Returns ``file_name, line_no, line``. ``line_no`` is 1-based within each
    file. It is derived without sending a file through one task: each split of
    a file numbers its own lines, and a small per-split count table gives each
    split its starting offset.
    """
    return number_lines(read_raw_text(spark, path))


def read_raw_text(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw log lines with what ``number_lines`` needs: ``file_name, block_start, row_id, line``."""
    paths = [path] if isinstance(path, str) else list(path)
    return (spark.read.text(paths)
            .select(F.col("_metadata.file_path").alias("file_name"),
                    F.col("_metadata.file_block_start").alias("block_start"),
                    F.monotonically_increasing_id().alias("row_id"),
                    F.col("value").alias("line")))


def number_lines(raw: DataFrame, splits_of: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Give each line its 1-based position within its file.

    ``raw`` holds ``file_name, block_start, row_id, line`` where ``row_id``
    increases with the line's position inside its split. Splits are counted
    (one small row per split), their starting offsets are a running sum over
    the splits of one file, and each line adds its position in the split.
    ``raw`` may be a selection of the lines of ``splits_of``; ``keep`` names more columns to return.
    """
    splits = ((raw if splits_of is None else splits_of).groupBy("file_name", "block_start")
              .agg(F.min("row_id").alias("first_row"), F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "block_start", "first_row",
                            F.coalesce(F.sum("n").over(w), F.lit(0)).alias("offset"))
    return (raw.join(offsets, ["file_name", "block_start"])
            .select("file_name",
                    (F.col("offset") + F.col("row_id") - F.col("first_row") + 1).alias("line_no"),
                    "line", *keep))
