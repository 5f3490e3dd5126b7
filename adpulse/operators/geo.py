"""Geography: log points, geohash cells, geocoder answers and the cell dictionary.

Every step is a filter, a projection or a keyed aggregate. Distinct points
are an aggregate on (lat, long) with a count, so each point is geocoded at
most once however many events share it; the per-point and per-cell choices
use ``max_by`` so they combine partially inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions import geo, jsonp
from adpulse.session import tune


def log_points(log: DataFrame) -> DataFrame:
    """Distinct in-box (lat, long) string pairs of a canonical log, with event counts."""
    return (log.where(geo.in_box(F.col("lat"), F.col("long")))
            .groupBy("lat", "long").agg(F.count(F.lit(1)).alias("events")))


def with_cell(df: DataFrame, precision: int = 8, out: str = "geohash", only_in_box: bool = False) -> DataFrame:
    """Add the geohash cell of each row's (lat, long) strings (NULL when not decimal).

    The work is staged in three projections (decimal values, axis indexes,
    text) so each intermediate is computed once per row rather than inlined
    into every bit of the hash. With ``only_in_box`` rows outside the box get NULL.
    """
    tmp = ["__lat", "__long", "__x", "__y"]
    staged = (df.withColumn("__lat", geo.decimal_value(F.col("lat")))
              .withColumn("__long", geo.decimal_value(F.col("long"))))
    staged = (staged.withColumn("__x", geo.lon_index(F.col("__long"), precision))
              .withColumn("__y", geo.lat_index(F.col("__lat"), precision)))
    cell = geo.geohash_of_indexes(F.col("__x"), F.col("__y"), precision)
    if only_in_box:
        la, lo = F.col("__lat"), F.col("__long")
        box = (la > geo.LAT_MIN) & (la < geo.LAT_MAX) & (lo > geo.LONG_MIN) & (lo < geo.LONG_MAX)
        cell = F.when(box, cell)
    return staged.withColumn(out, F.when(F.col("__x").isNotNull() & F.col("__y").isNotNull(), cell)).drop(*tmp)


def with_geohash(points: DataFrame, precision: int = 8, out: str = "geohash") -> DataFrame:
    """Add the geohash cell of each point's numeric (lat, long)."""
    return with_cell(points, precision, out)


def with_districts(log: DataFrame, cells: DataFrame, precision: int = 8) -> DataFrame:
    """Attach the business districts of each event's geohash cell (NULL when none).

    ``cells`` is ``key, value`` (a store snapshot) or ``geohash, business``.
    Adds ``geohash`` (in-box events only) and ``districts``, the distinct
    non-empty comma-separated pieces of the cell's value.
    """
    if "key" in cells.columns:
        cells = cells.select(F.col("key").alias("geohash"), F.col("value").alias("business"))
    pieces = F.array_distinct(F.filter(F.split(F.col("business"), ",", -1), lambda p: p != ""))
    lookup = cells.select("geohash", pieces.alias("districts"))
    located = with_cell(log, precision, "geohash", only_in_box=True)
    return located.join(lookup, "geohash", "left")


def with_business(responses: DataFrame, nested_pois: bool = False) -> DataFrame:
    """Add ``business`` (NULL when the answer has none) to each geocoder response."""
    tune(responses.sparkSession)
    return responses.withColumn("business", jsonp.business_text(F.col("status"), F.col("body"), nested_pois))


def failed_responses(responses: DataFrame) -> DataFrame:
    """Responses without a business, with the reason: 'status', 'malformed' or 'empty'."""
    tune(responses.sparkSession)
    business = jsonp.business_text(F.col("status"), F.col("body"))
    return (responses.select("lat", "long", "status", "fetched_at",
                             jsonp.failure_reason(F.col("status"), F.col("body"), business).alias("reason"))
            .where(F.col("reason").isNotNull()))


def point_answers(responses: DataFrame) -> DataFrame:
    """Per point, the business of its latest-fetched answer that has one (ties: greatest text)."""
    answered = with_business(responses).where(F.col("business").isNotNull())
    return (answered.groupBy("lat", "long")
            .agg(F.max_by("business", F.struct("fetched_at", "business")).alias("business")))


def business_dictionary(points: DataFrame, responses: DataFrame, precision: int = 8) -> DataFrame:
    """Geohash cell -> business text, from the answered log points.

    When several answered points share a cell, the greatest (lat, long)
    string pair decides.
    """
    answers = point_answers(responses).join(points.select("lat", "long"), ["lat", "long"], "left_semi")
    cells = with_geohash(answers, precision)
    return (cells.groupBy("geohash")
            .agg(F.max_by("business", F.struct("lat", "long")).alias("business")))


def points_missing_response(points: DataFrame, responses: DataFrame) -> DataFrame:
    """Points with no status-200 answer yet (an empty 200 answer still counts as answered)."""
    ok = responses.where(F.col("status") == 200).select("lat", "long")
    return points.join(ok, ["lat", "long"], "left_anti")


RESPONSE_SCHEMA = T.StructType([
    T.StructField("lat", T.StringType()), T.StructField("long", T.StringType()),
    T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])


def geocode_points(points: DataFrame, fetch: Callable[[str, str], tuple[int, str]]) -> DataFrame:
    """Ask a geocoder about each point once and return its answers as response rows.

    ``fetch(lat, long)`` returns ``(status, body)``; it runs on the executors,
    a batch of points at a time, so the calls spread over the cluster.
    ``points`` must already be distinct. They are dealt out first, as few points would
    otherwise sit in one partition and be asked one after another.
    """
    spark = points.sparkSession

    def ask(batches):
        import datetime

        import pandas as pd
        for pdf in batches:
            statuses, bodies, times = [], [], []
            for lat, long in zip(pdf["lat"], pdf["long"]):
                status, body = fetch(lat, long)
                statuses.append(int(status))
                bodies.append(body)
                times.append(datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None))
            yield pd.DataFrame({"lat": pdf["lat"], "long": pdf["long"], "status": statuses,
                                "body": bodies, "fetched_at": pd.to_datetime(times)})

    dealt = points.select("lat", "long").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return dealt.mapInPandas(ask, RESPONSE_SCHEMA)
