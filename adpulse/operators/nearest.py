"""The nearest answered point for each point without an answer, by great-circle distance.

Points are dealt to square cells and compared with the answered points of the nine cells
around them. An answered point outside these is at least one cell away, so a match closer
than that is final. Points without one go on to cells four times as wide, until a cell
covers the whole box. Most points are settled in the first steps, where cells hold few others.
"""

from __future__ import annotations

from math import pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.geo import decimal_value
from adpulse.session import RunTables, materialize

EARTH_M = 6371000.0
#: Width of the smallest cells in degrees, about 1 km, and how often it grows fourfold.
CELL, STEPS = 0.01, 8

MATCH = "struct<distance_m: double, near_lat: string, near_long: string, business: string>"


def distance_m(lat: Column, long: Column, other_lat: Column, other_long: Column) -> Column:
    """Great-circle distance in metres between points given in radians."""
    half = F.pow(F.sin((lat - other_lat) / 2), 2) + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin((long - other_long) / 2), 2)
    return 2 * EARTH_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _placed(points: DataFrame, prefix: str = "") -> DataFrame:
    return points.withColumns({f"{prefix}y": F.radians(decimal_value(F.col(f"{prefix}lat"))),
                               f"{prefix}x": F.radians(decimal_value(F.col(f"{prefix}long")))})


def nearest_answers(points: DataFrame, answers: DataFrame) -> DataFrame:
    """``lat, long, near_lat, near_long, business, distance_m`` for every point that has no answer.

    ``points`` and ``answers`` (with ``business``) hold distinct pairs of decimal strings within the box of the log.
    Ties take the smallest ``near_lat``, then ``near_long``, as strings; without any answer all four are NULL.
    """
    with RunTables(points.sparkSession) as tables:
        answers = answers.join(points.select("lat", "long"), ["lat", "long"], "left_semi")
        known = tables.store(_placed(answers.select(F.col("lat").alias("near_lat"), F.col("long").alias("near_long"), "business"), "near_"), "answers")
        left = _placed(points.select("lat", "long").join(answers, ["lat", "long"], "left_anti")).withColumn("best", F.lit(None).cast(MATCH))
        left, found = tables.store(left, "unanswered"), None
        for step in range(STEPS if not known.isEmpty() else 0):
            width = CELL * 4**step * pi / 180
            row, column = F.floor(F.col("y") / width), F.floor(F.col("x") / width)
            asked = (left.drop("best").withColumn("row", F.explode(F.array(row - 1, row, row + 1)))
                     .withColumn("column", F.explode(F.array(column - 1, column, column + 1))))
            cells = known.select("near_lat", "near_long", "business", "near_y", "near_x", F.floor(F.col("near_y") / width).alias("row"),
                                 F.floor(F.col("near_x") / width).alias("column"))
            match = F.struct(distance_m(F.col("y"), F.col("x"), F.col("near_y"), F.col("near_x")).alias("distance_m"),
                             "near_lat", "near_long", "business")
            best = asked.join(cells, ["row", "column"]).groupBy("lat", "long").agg(F.min(match).alias("best"))
            judged = tables.store(left.drop("best").join(best, ["lat", "long"], "left"), "matches")
            # one cell further east or west is nearer the closer a point is to the pole
            reach = EARTH_M * F.asin(F.sin(F.lit(min(width, pi / 2))) * F.cos("y"))
            final = F.lit(True) if step == STEPS - 1 else F.coalesce(F.col("best.distance_m") < reach, F.lit(False))
            settled = judged.where(final)
            found = settled if found is None else found.unionByName(settled)
            left = judged.where(~final)
            if left.isEmpty():
                break
        found = left if found is None else found
        return materialize(found.select("lat", "long", "best.near_lat", "best.near_long", "best.business", "best.distance_m"), "nearest")
