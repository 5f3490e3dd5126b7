"""Funnel reports: the nine (or eight) metrics per group of a typed log.

One ``groupBy(...).agg(...)`` does every metric in a single pass; Spark plans
it as a partial aggregate before the shuffle and a final one after, so a hot
group (one app or one city holding a third of the rows) is pre-summed inside
each task and never moves as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.metrics import metric_aggregate_map, metric_aggregates


def funnel_report(log: DataFrame, dims: Sequence[str], rules: str = "exclusive") -> DataFrame:
    """Metrics per distinct value of ``dims`` over a canonical log.

    ``rules`` is ``"exclusive"`` (raw, valid and ad requests, bids, wins,
    spend, cost, impressions, clicks) or ``"independent"`` (valid and ad
    requests, bids, wins, impressions, clicks, cost, spend). Every row counts,
    repeated rows included, and groups whose metrics are all zero stay.
    """
    return log.groupBy(*dims).agg(*metric_aggregates(rules))


def funnel_rules_diff(log: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Both rule sets side by side per group, to audit double-counted wins.

    Columns ``valid_requests``, ``wins``, ``spend`` and ``cost`` appear with an
    ``_ind`` (independent) and an ``_exc`` (exclusive) suffix, computed in one
    aggregation pass.
    """
    ind = metric_aggregate_map("independent", "_ind")
    exc = metric_aggregate_map("exclusive", "_exc")
    wanted = []
    for name in ("valid_requests", "wins", "spend", "cost"):
        wanted.append(ind[name])
        wanted.append(exc[name])
    return log.groupBy(*dims).agg(*wanted)


def area_counts(log: DataFrame, dims: Sequence[str] = ("provincename", "cityname")) -> DataFrame:
    """Events per group, repeats included; the count column is ``count``."""
    return log.groupBy(*dims).agg(F.count(F.lit(1)).alias("count"))
