"""App dictionary queries: parsing, conflicts, store loading and per-app funnels."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import apps as ops
from adpulse.operators import ingest as ingest_ops
from adpulse.plans import tables
from adpulse.plans.ingest import PARSED_LOG_SQL
from adpulse.plans.reports import CANONICAL_LOG_SQL, EXCLUSIVE_METRICS_SQL
from adpulse.sources import dictionaries, sinks
from adpulse.sources.logs import read_lines, read_lines_table

# The app dictionary: tab-split lines with at least five fields; field 4 is
# the id and field 1 the name; the largest line number wins.
APP_DICT_SQL = """
WITH e AS (
  SELECT string_split(line, chr(9)) AS f, line_no FROM app_dict_lines
)
SELECT f[5] AS appid, arg_max(f[2], line_no) AS appname
FROM e WHERE len(f) >= 5 GROUP BY f[5]
"""

APP_DICT_CONFLICTS_SQL = """
WITH e AS (
  SELECT f[5] AS appid, f[2] AS appname, line_no
  FROM (SELECT string_split(line, chr(9)) AS f, line_no FROM app_dict_lines) WHERE len(f) >= 5
), n AS (
  SELECT appid, appname, count(*) AS c, min(line_no) AS first_seen, max(line_no) AS last_seen
  FROM e GROUP BY appid, appname
)
SELECT appid, sum(c)::BIGINT AS listings, list(appname ORDER BY first_seen) AS names,
       arg_max(appname, last_seen) AS current
FROM n GROUP BY appid HAVING sum(c) >= 2
"""

LOAD_APP_DICT_SQL = f"""
WITH d AS ({APP_DICT_SQL})
SELECT appid AS key, appname AS value FROM d
UNION ALL
SELECT key, value FROM kv_snapshot WHERE key NOT IN (SELECT appid FROM d)
"""



def _app_funnel_sql(source: str, names: str, default: str, dims: str = "") -> str:
    keys = "appname" + (f", {dims}" if dims else "")
    extra = "".join(f"coalesce({d}, '') AS {d}, " for d in dims.split(", ") if d)
    return f"""
WITH raw AS ({source}),
log AS (
  SELECT coalesce(appid, '') AS appid, coalesce(appname, '') AS appname,
         coalesce(requestmode, 0) AS requestmode, coalesce(processnode, 0) AS processnode,
         coalesce(iseffective, 0) AS iseffective, coalesce(isbilling, 0) AS isbilling,
         coalesce(isbid, 0) AS isbid, coalesce(iswin, 0) AS iswin, coalesce(adorderid, 0) AS adorderid,
         {extra}coalesce(winprice, 0.0) AS winprice, coalesce(adpayment, 0.0) AS adpayment
  FROM raw
), names AS ({names}),
named AS (
  SELECT CASE WHEN log.appname <> '' THEN log.appname ELSE coalesce(names.name, {default}) END AS appname,
         log.* EXCLUDE (appname)
  FROM log LEFT JOIN names ON names.id = log.appid
  WHERE log.appid <> '' OR log.appname <> ''
)
SELECT {keys}, {EXCLUSIVE_METRICS_SQL} FROM named GROUP BY {keys}
"""


APP_FUNNEL_TYPED_SQL = _app_funnel_sql("SELECT * FROM adlog",
                                       f"SELECT appid AS id, appname AS name FROM ({APP_DICT_SQL})",
                                       "'unknown'")
APP_FUNNEL_FROM_LINES_SQL = _app_funnel_sql(PARSED_LOG_SQL,
                                            f"SELECT appid AS id, appname AS name FROM ({APP_DICT_SQL})",
                                            "'unknown'")
APP_FUNNEL_FROM_STORE_SQL = _app_funnel_sql(PARSED_LOG_SQL,
                                            "SELECT key AS id, value AS name FROM kv_snapshot",
                                            "NULL")

# Exclusive funnel per resolved app name within each province and city.
APP_AREA_FUNNEL_SQL = _app_funnel_sql("SELECT * FROM adlog",
                                      f"SELECT appid AS id, appname AS name FROM ({APP_DICT_SQL})",
                                      "'unknown'", "provincename, cityname")

FUNNEL_WITH_TOTALS_SQL = f"""
WITH d AS ({APP_DICT_SQL}), log AS ({CANONICAL_LOG_SQL.replace("FROM adlog", ", coalesce(appid, '') AS appid, coalesce(appname, '') AS given FROM adlog")}),
named AS (SELECT log.*, CASE WHEN given <> '' THEN given WHEN log.appid = '' THEN '' ELSE coalesce(d.appname, 'unknown') END AS appname
          FROM log LEFT JOIN d ON d.appid = log.appid)
SELECT provincename, cityname, appname, client, {EXCLUSIVE_METRICS_SQL}
FROM named GROUP BY CUBE (provincename, cityname, appname, client)
"""

APP_NAME_RESOLUTION_SQL = f"""
WITH d AS ({APP_DICT_SQL})
SELECT l.appid, d.appname AS dict_name, count(*) AS rows
FROM adlog l LEFT JOIN d ON d.appid = l.appid
WHERE coalesce(l.appname, '') = '' AND coalesce(l.appid, '') <> ''
GROUP BY l.appid, d.appname
"""

APP_NAME_COVERAGE_SQL = f"""
WITH d AS ({APP_DICT_SQL}),
l AS (SELECT coalesce(appid, '') AS appid, coalesce(appname, '') AS appname FROM adlog)
SELECT count_if(l.appid = '' AND l.appname = '') AS dropped,
       count_if(l.appname <> '') AS named,
       count_if(l.appname = '' AND l.appid <> '' AND d.appid IS NOT NULL) AS hit,
       count_if(l.appname = '' AND l.appid <> '' AND d.appid IS NULL) AS miss
FROM l LEFT JOIN d ON d.appid = l.appid
"""


def _dict_lines(spark: SparkSession, base: str) -> DataFrame:
    return tables.table(spark, base, "app_dict_lines")


def app_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """App id -> name from the dictionary file, the last listing winning."""
    return dictionaries.parse_app_dict(_dict_lines(spark, base))


def dictionary_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """App ids listed on several dictionary lines, with their names in order and the current one."""
    return ops.dictionary_conflicts(dictionaries.app_dict_entries(_dict_lines(spark, base)))


def store_after_app_load(spark: SparkSession, base: str) -> DataFrame:
    """The key-value store after loading the dictionary: new names replace old values."""
    updates = app_dictionary(spark, base).select(F.col("appid").alias("key"), F.col("appname").alias("value"))
    return sinks.upsert_lookup(tables.table(spark, base, "kv_snapshot").select("key", "value"), updates)


def app_funnel_typed(spark: SparkSession, base: str) -> DataFrame:
    """Exclusive funnel per resolved app name from the typed log and the dictionary file."""
    return ops.app_report(tables.log(spark, base), app_dictionary(spark, base), default="unknown")


def app_area_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Exclusive funnel per resolved app name and area (province, city as stored).

    Shows where each app's requests, wins and spend come from; the per-app
    report is its sum over areas.
    """
    return ops.app_report(tables.log(spark, base), app_dictionary(spark, base), default="unknown",
                          dims=("provincename", "cityname"))


def funnel_with_totals(spark: SparkSession, base: str) -> DataFrame:
    """Exclusive funnel by province, city, app and operating system, with all subtotals and the grand total."""
    return ops.funnel_with_totals(tables.log(spark, base), app_dictionary(spark, base))


def _parsed_lines(spark: SparkSession, base: str) -> DataFrame:
    return ingest_ops.parse_log(read_lines_table(spark, tables.table_path(base, "adlog_lines")))


def app_funnel_from_lines(spark: SparkSession, base: str) -> DataFrame:
    """Exclusive funnel per app name from raw lines, names filled from the dictionary file."""
    return ops.app_report(_parsed_lines(spark, base), app_dictionary(spark, base), default="unknown")


def _store_names(spark: SparkSession, base: str) -> DataFrame:
    kv = tables.table(spark, base, "kv_snapshot")
    return kv.select(F.col("key").alias("appid"), F.col("value").alias("appname"))


def app_funnel_from_store(spark: SparkSession, base: str) -> DataFrame:
    """Exclusive funnel per app name from raw lines, names filled from the key-value store.

    Ids the store does not know form one group whose name is NULL.
    """
    return ops.app_report(_parsed_lines(spark, base), _store_names(spark, base), default=None)


def app_name_resolution(spark: SparkSession, base: str) -> DataFrame:
    """For rows without a name: per app id, its dictionary name (or NULL) and its row count."""
    return ops.name_resolution(tables.log(spark, base), app_dictionary(spark, base))


def app_name_coverage(spark: SparkSession, base: str) -> DataFrame:
    """One row counting rows dropped (no id, no name), named, resolved and unresolved."""
    return ops.name_coverage(tables.log(spark, base), app_dictionary(spark, base))


# ---- jobs ----------------------------------------------------------------

def load_app_dictionary_job(spark: SparkSession, dict_lines_path: str, store_path: str, out_path: str,
                            connect: Callable[[], object] | None = None, text: bool = False) -> DataFrame:
    """Merge the dictionary into the stored key-value table and push the new pairs.

    With ``text`` the dictionary is read from its tab-separated file.

    Writes the store's new contents to ``out_path`` (a new table, so the old
    snapshot stays readable) and, when ``connect`` is given, sets every
    dictionary pair in the external store.
    """
    updates = (dictionaries.load_app_dict(spark, dict_lines_path, text)
               .select(F.col("appid").alias("key"), F.col("appname").alias("value")))
    merged = sinks.upsert_lookup(spark.read.parquet(store_path).select("key", "value"), updates)
    merged.write.parquet(out_path)
    if connect is not None:
        sinks.push_lookup(updates, connect)
    return spark.read.parquet(out_path)


def app_funnel_text_job(spark: SparkSession, lines_path: str, dict_lines_path: str, out_path: str,
                        mode: str = "errorifexists", text: bool = False) -> None:
    """Per-app funnel from raw lines with dictionary names, as comma-joined text.

    With ``text`` both inputs are plain files, else tables of their lines.
    """
    log = ingest_ops.parse_log(read_lines(spark, lines_path, text))
    names = dictionaries.load_app_dict(spark, dict_lines_path, text)
    sinks.write_report_text(ops.app_report(log, names, "unknown"), out_path, keys=["appname"], mode=mode)


def app_funnel_store_text_job(spark: SparkSession, lines_path: str, store_path: str, out_path: str,
                              mode: str = "errorifexists", text: bool = False) -> None:
    """Per-app funnel from raw lines with store names (misses print as null), as text."""
    log = ingest_ops.parse_log(read_lines(spark, lines_path, text))
    kv = spark.read.parquet(store_path)
    names = kv.select(F.col("key").alias("appid"), F.col("value").alias("appname"))
    sinks.write_report_text(ops.app_report(log, names, None), out_path, keys=["appname"], mode=mode)
