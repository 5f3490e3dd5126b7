"""Visits: runs of a user's events without a long pause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.operators.audience import CLICK_SQL, IMPRESSION_SQL
from adpulse.operators.identity import user_of_primary

COUNTS = ("events", "impressions", "clicks")


def _merge(runs: DataFrame, keys: list[str], pause: str) -> DataFrame:
    """Unite runs of the same ``keys`` with at most ``pause`` between them."""
    in_order = Window.partitionBy(*keys).orderBy("started")
    new = F.coalesce(F.col("started") > F.lag("ended").over(in_order) + F.expr(f"INTERVAL {pause}"), F.lit(True))
    return (runs.withColumn("new", new.cast("int")).withColumn("visit", F.sum("new").over(in_order))
            .groupBy(*keys, "visit").agg(F.min("started").alias("started"), F.max("ended").alias("ended"),
                                         *[F.sum(c).alias(c) for c in COUNTS]).drop("visit"))


def user_sessions(events: DataFrame, labels: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """``user_key, started, ended, events, impressions, clicks`` per visit.

    ``events`` is the canonical log with ``primary_id`` and ``moment``; rows without either do not count. A visit
    ends when more than ``pause`` passes without an event. Events of one second are counted first, then united
    within each day. Only the few runs of a day are left to be united across days, so a user merged from
    millions of people never has more than a day's seconds sorted in one task.
    """
    seconds = (events.where("primary_id IS NOT NULL AND moment IS NOT NULL").groupBy("primary_id", "moment")
               .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.expr(IMPRESSION_SQL)).alias("impressions"),
                    F.count_if(F.expr(CLICK_SQL)).alias("clicks"))
               .join(user_of_primary(labels), "primary_id")
               .groupBy("user_key", F.col("moment").alias("started")).agg(*[F.sum(c).alias(c) for c in COUNTS])
               .withColumns({"ended": F.col("started"), "day": F.to_date("started")}))
    return _merge(_merge(seconds, ["user_key", "day"], pause), ["user_key"], pause)
