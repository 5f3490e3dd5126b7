"""App-name resolution and per-app reports.

Rows that lack an ``appname`` take the name the dictionary gives their
``appid``. Rather than joining every log row with the dictionary, the log is
first reduced to one partial row per (given name, looked-up id); only those
few rows meet the dictionary, and a second small aggregation sums them per
resolved name. A hot app therefore never crosses the shuffle as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.metrics import merge_partials, metric_partials


def has_app(log: DataFrame) -> DataFrame:
    """Rows with a non-empty ``appid`` or ``appname``."""
    return log.where((F.col("appid") != "") | (F.col("appname") != ""))


def _lookup_id() -> Column:
    return F.when(F.col("appname") == "", F.col("appid"))


def resolve_app_name(log: DataFrame, names: DataFrame, default: str | None = "unknown") -> DataFrame:
    """Fill an empty ``appname`` from the dictionary, row by row.

    Rows with a name keep it; others take the mapped name of their
    ``appid``, else ``default``. The dictionary is broadcast only when its
    size is proven small; otherwise the join shuffles (and adaptive
    execution splits a hot app id).
    """
    lookup = names.select(F.col("appid").alias("__id"), F.col("appname").alias("__mapped"))
    joined = log.join(lookup, log["appid"] == lookup["__id"], "left")
    name = F.when(F.col("appname") != "", F.col("appname")).otherwise(
        F.coalesce(F.col("__mapped"), F.lit(default).cast("string")))
    return joined.withColumn("appname", name).drop("__id", "__mapped")


def app_report(log: DataFrame, names: DataFrame, default: str | None = "unknown",
               rules: str = "exclusive", dims: tuple[str, ...] = ()) -> DataFrame:
    """Funnel metrics per resolved app name; apps sharing a name merge.

    ``names`` maps ``appid`` to ``appname`` (the parsed dictionary, or the
    key-value store as ``appid, appname``). A row's name is its own
    ``appname`` when non-empty, else the mapped name of its ``appid``, else
    ``default`` (``None`` puts all misses in one NULL group). ``dims`` adds
    further grouping columns (such as province and city) after the name.
    """
    partial = (has_app(log)
               .groupBy(F.col("appname").alias("given"), _lookup_id().alias("lookup_id"), *dims)
               .agg(*metric_partials(rules)))
    lookup = names.select(F.col("appid").alias("lookup_id"), F.col("appname").alias("mapped"))
    resolved = partial.join(lookup, "lookup_id", "left")
    name = F.when(F.col("given") != "", F.col("given")).otherwise(
        F.coalesce(F.col("mapped"), F.lit(default).cast("string")))
    return resolved.groupBy(name.alias("appname"), *dims).agg(*merge_partials(rules))


def funnel_with_totals(log: DataFrame, names: DataFrame, default: str = "unknown",
                       dims: tuple[str, ...] = ("provincename", "cityname", "client")) -> DataFrame:
    """Exclusive funnel per area, app name and operating system, with every subtotal and the grand total.

    A column that a row sums over is NULL, which no real value is; rows without an app have the name ''.
    The log is reduced to one row per combination before names are looked up and totals are formed,
    so the sixteen groupings never multiply its events.
    """
    app_id = F.when(F.col("appname") == "", F.col("appid"))
    partial = log.groupBy(F.col("appname").alias("given"), app_id.alias("lookup_id"), *dims).agg(*metric_partials("exclusive"))
    lookup = names.select(F.col("appid").alias("lookup_id"), F.col("appname").alias("mapped"))
    name = (F.when(F.col("given") != "", F.col("given")).when(F.col("lookup_id") == "", "")
            .otherwise(F.coalesce("mapped", F.lit(default))))
    keys = [*dims[:2], "appname", *dims[2:]]
    return partial.join(lookup, "lookup_id", "left").withColumn("appname", name).cube(*keys).agg(*merge_partials("exclusive"))


def name_resolution(log: DataFrame, names: DataFrame) -> DataFrame:
    """For rows without a name but with an id: per id, its dictionary name and row count."""
    counts = (log.where((F.col("appname") == "") & (F.col("appid") != ""))
              .groupBy("appid").agg(F.count(F.lit(1)).alias("rows")))
    lookup = names.select("appid", F.col("appname").alias("dict_name"))
    return counts.join(lookup, "appid", "left").select("appid", "dict_name", "rows")


def name_coverage(log: DataFrame, names: DataFrame) -> DataFrame:
    """One row: how many rows are dropped, named, resolved (hit) or unresolved (miss)."""
    cls = (F.when(F.col("appname") != "", F.lit("named"))
           .when(F.col("appid") == "", F.lit("dropped"))
           .otherwise(F.lit("lookup")))
    per = log.groupBy(cls.alias("cls"), _lookup_id().alias("lookup_id")).agg(F.count(F.lit(1)).alias("n"))
    lookup = names.select(F.col("appid").alias("lookup_id"), F.lit(True).alias("found"))
    joined = per.join(lookup, "lookup_id", "left")

    def total(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")

    looked = F.col("cls") == "lookup"
    return joined.agg(total(F.col("cls") == "dropped").alias("dropped"),
                      total(F.col("cls") == "named").alias("named"),
                      total(looked & F.col("found").isNotNull()).alias("hit"),
                      total(looked & F.col("found").isNull()).alias("miss"))


def dictionary_conflicts(entries: DataFrame) -> DataFrame:
    """App ids listed on two or more lines, with their names in order of first appearance.

    ``entries`` is ``appid, appname, line_no`` (one row per usable line).
    Returns ``appid, listings, names, current``, ``current`` being the name on
    the largest line number.
    """
    per_name = (entries.groupBy("appid", "appname")
                .agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_seen"),
                     F.max("line_no").alias("last_seen")))
    ordered = F.array_sort(F.collect_list(F.struct("first_seen", "appname")))
    return (per_name.groupBy("appid")
            .agg(F.sum("n").cast("bigint").alias("listings"),
                 F.transform(ordered, lambda s: s["appname"]).alias("names"),
                 F.max_by("appname", "last_seen").alias("current"))
            .where(F.col("listings") >= 2))
