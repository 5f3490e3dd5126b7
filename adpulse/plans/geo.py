"""Geography queries: points to geocode, geohash cells, answers and the cell dictionary."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.geo import geohash_sql
from adpulse.operators import geo as ops
from adpulse.operators.nearest import nearest_answers
from adpulse.plans import tables
from adpulse.session import materialize
from adpulse.sources import sinks
from adpulse.sources.logs import read_log

_DEC = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"

# Distinct in-box log points with their event counts.
LOG_POINTS_SQL = f"""
WITH l AS (SELECT coalesce(lat, '') AS lat, coalesce(long, '') AS long FROM adlog)
SELECT lat, long, count(*) AS events FROM l
WHERE regexp_full_match(lat, '{_DEC}') AND regexp_full_match(long, '{_DEC}')
  AND CAST(lat AS DOUBLE) > 3 AND CAST(lat AS DOUBLE) < 54
  AND CAST(long AS DOUBLE) > 73 AND CAST(long AS DOUBLE) < 136
GROUP BY lat, long
"""

POINT_CELLS_SQL = f"""
SELECT lat, long, {geohash_sql('lat', 'long')} AS geohash FROM ({LOG_POINTS_SQL})
"""

_INNER = "substr(body, 30, length(body) - 30)"
_WELL_FORMED = (f"(starts_with(body, 'renderReverse&&renderReverse(') AND ends_with(body, ')') "
                f"AND length(body) >= 30 AND CASE WHEN json_valid({_INNER}) "
                f"THEN json_type({_INNER}) = 'OBJECT' ELSE false END)")

_BUSINESS = f"""
  CASE WHEN status = 200 AND {_WELL_FORMED} THEN
    coalesce(nullif(json_extract_string({_INNER}, '$.result.business'), ''),
             nullif(json_extract_string({_INNER}, '$.pois[0].tag'), ''))
  END"""

# Business text per response (NULL when none).
RESPONSE_BUSINESS_SQL = f"""
SELECT lat, long, status, fetched_at, {_BUSINESS} AS business
FROM geo_responses
"""

FAILED_RESPONSES_SQL = f"""
SELECT lat, long, status, fetched_at,
  CASE WHEN status <> 200 THEN 'status' WHEN NOT {_WELL_FORMED} THEN 'malformed' ELSE 'empty' END AS reason
FROM (SELECT *, {_BUSINESS} AS business FROM geo_responses)
WHERE business IS NULL
"""

BUSINESS_DICTIONARY_SQL = f"""
WITH b AS ({RESPONSE_BUSINESS_SQL}),
a AS (SELECT lat, long, arg_max(business, (fetched_at, business)) AS business
      FROM b WHERE business IS NOT NULL GROUP BY lat, long),
p AS (SELECT a.lat, a.long, a.business FROM a JOIN ({LOG_POINTS_SQL}) pts USING (lat, long))
SELECT {geohash_sql('p.lat', 'p.long')} AS geohash, arg_max(business, (lat, long)) AS business
FROM p GROUP BY 1
"""

POINTS_MISSING_SQL = f"""
SELECT * FROM ({LOG_POINTS_SQL}) p
WHERE NOT EXISTS (SELECT 1 FROM geo_responses r WHERE r.status = 200 AND r.lat = p.lat AND r.long = p.long)
"""

NEAREST_DISTRICT_SQL = f"""
WITH a AS (SELECT lat, long, arg_max(business, (fetched_at, business)) AS business FROM ({RESPONSE_BUSINESS_SQL}) r
           WHERE business IS NOT NULL GROUP BY lat, long),
p AS (SELECT lat, long, radians(lat::DOUBLE) AS y, radians(long::DOUBLE) AS x, business FROM ({LOG_POINTS_SQL}) LEFT JOIN a USING (lat, long)),
pairs AS (SELECT p.lat, p.long, {{'d': 2 * 6371000 * asin(sqrt(sin((p.y - q.y) / 2) ** 2 + cos(p.y) * cos(q.y) * sin((p.x - q.x) / 2) ** 2)),
                                 'lat': q.lat, 'long': q.long, 'business': q.business}} AS m
          FROM p LEFT JOIN (FROM p WHERE business IS NOT NULL) q ON true WHERE p.business IS NULL)
SELECT lat, long, best.lat AS near_lat, best.long AS near_long, best.business, best.d AS distance_m
FROM (SELECT lat, long, min(m) AS best FROM pairs GROUP BY lat, long)
"""

BUSINESS_STORE_SQL = f"""
WITH d AS ({BUSINESS_DICTIONARY_SQL})
SELECT geohash AS key, business AS value FROM d
UNION ALL
SELECT key, value FROM kv_snapshot WHERE key NOT IN (SELECT geohash FROM d)
"""


def _points(spark: SparkSession, base: str) -> DataFrame:
    return ops.log_points(tables.log(spark, base))


def _responses(spark: SparkSession, base: str) -> DataFrame:
    return tables.table(spark, base, "geo_responses")


def distinct_points(spark: SparkSession, base: str) -> DataFrame:
    """In-box (lat, long) pairs of the log, compared as strings, with event counts."""
    return _points(spark, base)


def point_cells(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct in-box point with its 8-character geohash cell."""
    return ops.with_geohash(_points(spark, base).select("lat", "long"))


def response_business(spark: SparkSession, base: str) -> DataFrame:
    """Each geocoder response with its business text (NULL when none)."""
    return ops.with_business(_responses(spark, base)).select("lat", "long", "status", "fetched_at", "business")


def cell_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Geohash cell -> business text, from the answered in-box log points."""
    return ops.business_dictionary(_points(spark, base), _responses(spark, base))


def nearest_known_district(spark: SparkSession, base: str) -> DataFrame:
    """Each point without a usable answer with the district of the nearest point that has one."""
    return nearest_answers(_points(spark, base), ops.point_answers(_responses(spark, base)))


def points_missing_response(spark: SparkSession, base: str) -> DataFrame:
    """In-box log points without a status-200 answer: the ones still to geocode."""
    return ops.points_missing_response(_points(spark, base), _responses(spark, base))


def failed_responses(spark: SparkSession, base: str) -> DataFrame:
    """Answers that yield no business text, with the reason (status, malformed, empty)."""
    return ops.failed_responses(_responses(spark, base))


def store_after_cell_load(spark: SparkSession, base: str) -> DataFrame:
    """The key-value store with every answered cell set to its business text."""
    cells = cell_dictionary(spark, base).select(F.col("geohash").alias("key"), F.col("business").alias("value"))
    return sinks.upsert_lookup(tables.table(spark, base, "kv_snapshot").select("key", "value"), cells)


# ---- jobs ----------------------------------------------------------------

def quarantine_responses_job(spark: SparkSession, responses_path: str, out_path: str,
                             mode: str = "errorifexists") -> None:
    """Write the responses that yield no business, with the reason, to a quarantine table."""
    ops.failed_responses(spark.read.parquet(responses_path)).write.mode(mode).parquet(out_path)


def business_store_job(spark: SparkSession, log_path: str, responses_path: str, store_path: str,
                       out_path: str, fetch: Callable[[str, str], tuple[int, str]] | None = None,
                       connect: Callable[[], object] | None = None) -> DataFrame:
    """Build the cell dictionary and merge it into the key-value store.

    With ``fetch``, points that have no status-200 answer yet are geocoded
    first, once each, and their answers join the stored ones. The merged store
    is written to ``out_path`` and, with ``connect``, each cell pair is pushed
    to the external store.
    """
    points = ops.log_points(read_log(spark, log_path))
    responses = spark.read.parquet(responses_path).select("lat", "long", "status", "body", "fetched_at")
    if fetch is not None:
        # written once, so no later step can call the geocoder a second time
        fresh = materialize(ops.geocode_points(ops.points_missing_response(points, responses), fetch),
                            "geocoded")
        responses = responses.unionByName(fresh)
    cells = materialize(ops.business_dictionary(points, responses)
                        .select(F.col("geohash").alias("key"), F.col("business").alias("value")),
                        "cell-dictionary")
    merged = sinks.upsert_lookup(spark.read.parquet(store_path).select("key", "value"), cells)
    merged.write.parquet(out_path)
    if connect is not None:
        sinks.push_lookup(cells, connect)
    return spark.read.parquet(out_path)
