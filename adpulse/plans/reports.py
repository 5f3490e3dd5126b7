"""Funnel and count reports over the typed ad log.

Each query takes a session and a data folder and returns the report as a
DataFrame; the ``*_job`` functions run the same report path to path and write
it to its sink (comma-joined text, a single JSON-lines file or a database
table). The SQL constants state each report in plain SQL over the raw tables;
the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.times import moment_sql
from adpulse.operators.funnel import area_counts, funnel_report, funnel_rules_diff
from adpulse.operators.outliers import hourly_outliers as find_outliers
from adpulse.plans import tables
from adpulse.schema import AREA_KEYS
from adpulse.sources import sinks
from adpulse.sources.logs import read_log

# The canonical log in SQL: NULL strings become '' and NULL numbers 0.
CANONICAL_LOG_SQL = """
SELECT substr(coalesce(requestdate, ''), 1, 13) AS hour, coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
       coalesce(mediatype, 0) AS mediatype, coalesce(channelid, '') AS channelid,
       coalesce(client, 0) AS client, coalesce(networkmannername, '') AS networkmannername,
       coalesce(adspacetype, 0) AS adspacetype,
       coalesce(requestmode, 0) AS requestmode, coalesce(processnode, 0) AS processnode,
       coalesce(iseffective, 0) AS iseffective, coalesce(isbilling, 0) AS isbilling,
       coalesce(isbid, 0) AS isbid, coalesce(iswin, 0) AS iswin,
       coalesce(adorderid, 0) AS adorderid,
       coalesce(winprice, 0.0) AS winprice, coalesce(adpayment, 0.0) AS adpayment
FROM adlog
"""

# The nine exclusive metrics in SQL, in report column order.
EXCLUSIVE_METRICS_SQL = """
count_if(requestmode = 1 AND processnode IN (1, 2, 3)) AS raw_requests,
count_if(requestmode = 1 AND processnode IN (2, 3)) AS valid_requests,
count_if(requestmode = 1 AND processnode = 3) AS ad_requests,
count_if(iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0) AS bids,
count_if(iseffective = 1 AND isbilling = 1 AND iswin = 1
         AND NOT (isbid = 1 AND adorderid <> 0)) AS wins,
sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1
         AND NOT (isbid = 1 AND adorderid <> 0) THEN winprice ELSE 0.0 END) / 1000.0 AS spend,
sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1
         AND NOT (isbid = 1 AND adorderid <> 0) THEN adpayment ELSE 0.0 END) / 1000.0 AS cost,
count_if(requestmode = 2 AND iseffective = 1) AS impressions,
count_if(requestmode = 3 AND iseffective = 1) AS clicks
"""


def _exclusive_by(keys: str) -> str:
    return f"WITH log AS ({CANONICAL_LOG_SQL}) SELECT {keys}, {EXCLUSIVE_METRICS_SQL} FROM log GROUP BY {keys}"


AREA_FUNNEL_EXCLUSIVE_SQL = _exclusive_by("provincename, cityname")
FUNNEL_BY_MEDIA_TYPE_SQL = _exclusive_by("mediatype")
FUNNEL_BY_CHANNEL_SQL = _exclusive_by("channelid")
FUNNEL_BY_OS_SQL = _exclusive_by("client")
FUNNEL_BY_NETWORK_SQL = _exclusive_by("networkmannername")
FUNNEL_BY_PROVINCE_SQL = _exclusive_by("provincename")
FUNNEL_BY_AD_SLOT_SQL = _exclusive_by("adspacetype")
FUNNEL_BY_HOUR_SQL = _exclusive_by("hour")

AREA_FUNNEL_INDEPENDENT_SQL = f"""
WITH log AS ({CANONICAL_LOG_SQL})
SELECT provincename, cityname,
  count_if(requestmode = 1 AND processnode >= 2) AS valid_requests,
  count_if(requestmode = 1 AND processnode = 3) AS ad_requests,
  count_if(iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0) AS bids,
  count_if(iseffective = 1 AND isbilling = 1 AND iswin = 1) AS wins,
  count_if(requestmode = 2 AND iseffective = 1) AS impressions,
  count_if(requestmode = 3 AND iseffective = 1) AS clicks,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN adpayment ELSE 0.0 END) / 1000.0 AS cost,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN winprice ELSE 0.0 END) / 1000.0 AS spend
FROM log GROUP BY provincename, cityname
"""

FUNNEL_RULES_DIFF_SQL = f"""
WITH log AS ({CANONICAL_LOG_SQL})
SELECT provincename, cityname,
  count_if(requestmode = 1 AND processnode >= 2) AS valid_requests_ind,
  count_if(requestmode = 1 AND processnode IN (2, 3)) AS valid_requests_exc,
  count_if(iseffective = 1 AND isbilling = 1 AND iswin = 1) AS wins_ind,
  count_if(iseffective = 1 AND isbilling = 1 AND iswin = 1
           AND NOT (isbid = 1 AND adorderid <> 0)) AS wins_exc,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN winprice ELSE 0.0 END) / 1000.0 AS spend_ind,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1
           AND NOT (isbid = 1 AND adorderid <> 0) THEN winprice ELSE 0.0 END) / 1000.0 AS spend_exc,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN adpayment ELSE 0.0 END) / 1000.0 AS cost_ind,
  sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1
           AND NOT (isbid = 1 AND adorderid <> 0) THEN adpayment ELSE 0.0 END) / 1000.0 AS cost_exc
FROM log GROUP BY provincename, cityname
"""

AREA_COUNTS_SQL = f"""
WITH log AS ({CANONICAL_LOG_SQL})
SELECT provincename, cityname, count(*) AS count FROM log GROUP BY provincename, cityname
"""

HOURLY_OUTLIERS_SQL = f"""
WITH r AS (SELECT coalesce(provincename, '') AS provincename, date_trunc('hour', {moment_sql('requestdate')}) AS hour, requestmode FROM adlog),
c AS (SELECT provincename, hour, count(*) AS n FROM r WHERE requestmode = 1 AND hour IS NOT NULL GROUP BY ALL),
h AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM c),
g AS (SELECT p.provincename, h.hour, coalesce(n, 0) AS requests FROM (SELECT DISTINCT provincename FROM r) p CROSS JOIN h
      LEFT JOIN c ON c.provincename = p.provincename AND c.hour = h.hour),
u AS (SELECT *, median(requests) OVER (PARTITION BY provincename) AS usual FROM g),
s AS (SELECT *, median(abs(requests - usual)) OVER (PARTITION BY provincename) AS spread FROM u)
SELECT provincename, strftime(hour, '%Y-%m-%d %H') AS hour, requests, usual, spread
FROM s WHERE abs(requests - usual) > 5 * greatest(spread, 1)
"""


# ---- queries -------------------------------------------------------------

def area_funnel_exclusive(spark: SparkSession, base: str) -> DataFrame:
    """Exclusive funnel per province and city, as stored (no trimming)."""
    return funnel_report(tables.log(spark, base), AREA_KEYS, "exclusive")


def area_funnel_independent(spark: SparkSession, base: str) -> DataFrame:
    """Independent-rules funnel per province and city (a winning bid counts twice)."""
    return funnel_report(tables.log(spark, base), AREA_KEYS, "independent")


def funnel_by_media_type(spark: SparkSession, base: str) -> DataFrame:
    """Exclusive funnel per media type."""
    return funnel_report(tables.log(spark, base), ["mediatype"], "exclusive")


def funnel_by_channel(spark: SparkSession, base: str) -> DataFrame:
    """Exclusive funnel per channel id."""
    return funnel_report(tables.log(spark, base), ["channelid"], "exclusive")


def funnel_by_os(spark: SparkSession, base: str) -> DataFrame:
    """Exclusive funnel per operating-system code."""
    return funnel_report(tables.log(spark, base), ["client"], "exclusive")


def funnel_by_network(spark: SparkSession, base: str) -> DataFrame:
    """Exclusive funnel per network type as logged."""
    return funnel_report(tables.log(spark, base), ["networkmannername"], "exclusive")


def funnel_by_province(spark: SparkSession, base: str) -> DataFrame:
    """Exclusive funnel per province as stored."""
    return funnel_report(tables.log(spark, base), ["provincename"], "exclusive")


def funnel_by_ad_slot(spark: SparkSession, base: str) -> DataFrame:
    """Exclusive funnel per ad slot type code."""
    return funnel_report(tables.log(spark, base), ["adspacetype"], "exclusive")


def funnel_by_hour(spark: SparkSession, base: str) -> DataFrame:
    """Exclusive funnel per hour of the event ('2026-03-01 05'); late events count in the hour they happened."""
    hours = tables.log(spark, base).withColumn("hour", F.substring("requestdate", 1, 13))
    return funnel_report(hours, ["hour"], "exclusive")


def hourly_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Hours in which a province sent far more or far fewer requests than usual."""
    return find_outliers(tables.log(spark, base))


def area_rules_diff(spark: SparkSession, base: str) -> DataFrame:
    """Independent vs exclusive valid requests, wins, spend and cost per area."""
    return funnel_rules_diff(tables.log(spark, base), AREA_KEYS)


def area_event_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events per province and city, repeats included."""
    return area_counts(tables.log(spark, base), AREA_KEYS)


# ---- jobs: the same reports written to their sinks -----------------------

def area_counts_json_job(spark: SparkSession, log_path: str, out_path: str, mode: str = "errorifexists") -> None:
    """Count events per area and write one JSON-lines file."""
    sinks.write_json(area_counts(read_log(spark, log_path), AREA_KEYS), out_path, mode=mode)


def area_counts_db_job(spark: SparkSession, log_path: str, url: str, table: str,
                       properties: dict | None = None) -> None:
    """Count events per area and append the rows to a database table."""
    sinks.write_jdbc(area_counts(read_log(spark, log_path), AREA_KEYS), url, table, properties)


def area_funnel_db_job(spark: SparkSession, log_path: str, url: str, table: str,
                       properties: dict | None = None) -> None:
    """Independent-rules area funnel appended to a database table."""
    sinks.write_jdbc(funnel_report(read_log(spark, log_path), AREA_KEYS, "independent"),
                     url, table, properties)


def area_funnel_text_job(spark: SparkSession, log_path: str, out_path: str, mode: str = "errorifexists") -> None:
    """Exclusive area funnel written as comma-joined text lines."""
    sinks.write_report_text(funnel_report(read_log(spark, log_path), AREA_KEYS, "exclusive"),
                            out_path, mode=mode)
