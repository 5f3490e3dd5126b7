"""Hours in which an area's requests are far from what is usual there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.times import moment


def hourly_outliers(log: DataFrame, area: str = "provincename", times: float = 5) -> DataFrame:
    """``area, hour, requests, usual, spread`` of every hour that stands out.

    Hours run from the first request anywhere to the last; an area without requests in an hour has 0 then.
    ``usual`` is the median of an area's hours and ``spread`` the median distance from it; an hour stands out
    if it differs by more than ``times`` the spread, which counts as 1 at least. Requests are counted per
    hour before anything else, so medians see one row per area and hour.
    """
    counts = (log.where("requestmode = 1").withColumn("hour", F.date_trunc("hour", moment(F.col("requestdate"))).cast("timestamp_ntz"))
              .where("hour IS NOT NULL").groupBy(area, "hour").agg(F.count(F.lit(1)).alias("requests")))
    hours = counts.agg(F.expr("sequence(min(hour), max(hour), INTERVAL 1 HOUR)").alias("hours")).select("hours").scalar()
    filled = (log.select(area).distinct().withColumn("hour", F.explode(hours)).join(counts, [area, "hour"], "left")
              .fillna(0, ["requests"]))
    of_area = Window.partitionBy(area)
    return (filled.withColumn("usual", F.median("requests").over(of_area))
            .withColumn("spread", F.median(F.abs(F.col("requests") - F.col("usual"))).over(of_area))
            .where(F.abs(F.col("requests") - F.col("usual")) > times * F.greatest("spread", F.lit(1.0)))
            .select(area, F.date_format("hour", "yyyy-MM-dd HH").alias("hour"), "requests", "usual", "spread"))
