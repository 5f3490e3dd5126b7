"""Distinct device ids over any run of days, answered from one small summary per area and day.

A summary is a theta sketch: summaries of different days can be united and intersected, and
estimates stay within about 1 % of the ids on either side however many there are. Each day's
summaries are a table partition of their own, so new days leave the old ones alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.ids import device_ids

#: Sketches keep up to 2^14 hashes: 0.8 % standard error, exact below that many ids.
LOG_HASHES = 14


def daily_sketches(log: DataFrame, area: str = "provincename") -> DataFrame:
    """``area, day, ids``: the device ids of an area's events of one day, as a sketch.

    A day is the first ten characters of ``requestdate``. An area without ids on a day has an empty sketch.
    """
    return (log.select(F.col(area).alias("area"), F.substring("requestdate", 1, 10).alias("day"), F.explode_outer(device_ids()).alias("id"))
            .groupBy("area", "day").agg(F.theta_sketch_agg("id", LOG_HASHES).alias("ids")))


def add_days(sketches: DataFrame, path: str) -> None:
    """Add the summaries of new days to the stored ones; a day that is stored already is an error.

    Every day is written to a folder of its own, and no other is touched.
    """
    spark = sketches.sparkSession
    if _exists(spark, path):
        again = sketches.select("day").distinct().join(stored_days(spark, path), "day", "left_semi").first()
        if again is not None:
            raise ValueError(f"day {again.day!r} is stored already")
    sketches.hint("rebalance", "day").write.partitionBy("day").mode("append").parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def stored_days(spark: SparkSession, path: str) -> DataFrame:
    """The summaries stored so far."""
    # an empty day comes back as NULL, because folders cannot have an empty name
    stored = spark.read.schema("area string, ids binary, day string").parquet(path)
    return stored.withColumn("day", F.coalesce("day", F.lit("")))


def reach_over_days(sketches: DataFrame) -> DataFrame:
    """``area, first_day, last_day, reach, returned`` for every area and run of days.

    ``reach`` estimates the ids seen from the first to the last day, ``returned`` those seen on both. The
    sketches of a run are united day by day, so a run costs one union more than the run that ends a day earlier.
    """
    days = sketches.agg(F.collect_set("day").alias("days")).select("days").scalar()
    grid = sketches.select("area").distinct().withColumn("day", F.explode(days))
    filled = grid.join(sketches, ["area", "day"], "left")
    first = filled.select("area", F.col("day").alias("first_day"), F.col("ids").alias("first_ids"))
    runs = first.join(filled, "area").where("first_day <= day")
    so_far = Window.partitionBy("area", "first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    united = F.theta_sketch_estimate(F.theta_union_agg("ids", LOG_HASHES).over(so_far))
    both = F.theta_sketch_estimate(F.theta_intersection("first_ids", "ids"))
    return runs.select("area", "first_day", F.col("day").alias("last_day"), F.coalesce(united, F.lit(0)).cast("long").alias("reach"),
                       F.coalesce(both, F.lit(0)).cast("long").alias("returned"))
