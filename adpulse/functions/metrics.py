"""Funnel metrics as aggregate expressions over the canonical (NULL-free) log.

Two rule sets exist for the same nine measures.

``exclusive`` treats the auction as one decision per event: an event that is
a qualifying bid is not also counted as a win, so spend and cost only cover
wins that were not bids. ``independent`` tests each measure on its own, so a
winning bid counts both as a bid and as a win. Requests differ too: the
exclusive rules count only process nodes 1-3, the independent ones any node
from 2 up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXCLUSIVE_METRICS = ("raw_requests", "valid_requests", "ad_requests", "bids", "wins",
                     "spend", "cost", "impressions", "clicks")

INDEPENDENT_METRICS = ("valid_requests", "ad_requests", "bids", "wins",
                       "impressions", "clicks", "cost", "spend")

MONEY_METRICS = frozenset({"spend", "cost"})


# A qualifying bid and a paid win, as SQL conditions over the canonical log.
BID_SQL = "(iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0)"
WIN_SQL = "(iseffective = 1 AND isbilling = 1 AND iswin = 1)"


def metric_condition_sql(rules: str) -> dict[str, str]:
    """The row condition behind each metric under ``rules``, as SQL text."""
    common = {
        "ad_requests": "(requestmode = 1 AND processnode = 3)",
        "bids": BID_SQL,
        "impressions": "(requestmode = 2 AND iseffective = 1)",
        "clicks": "(requestmode = 3 AND iseffective = 1)",
    }
    if rules == "exclusive":
        paid = f"({WIN_SQL} AND NOT {BID_SQL})"
        return {"raw_requests": "(requestmode = 1 AND processnode IN (1, 2, 3))",
                "valid_requests": "(requestmode = 1 AND processnode IN (2, 3))",
                "wins": paid, "spend": paid, "cost": paid, **common}
    if rules == "independent":
        return {"valid_requests": "(requestmode = 1 AND processnode >= 2)",
                "wins": WIN_SQL, "spend": WIN_SQL, "cost": WIN_SQL, **common}
    raise ValueError(f"unknown rules: {rules!r}")


_PRICE = {"spend": "winprice", "cost": "adpayment"}


def _metric_sql(name: str, cond: str, divide: bool) -> str:
    if name in _PRICE:
        total = f"sum(CASE WHEN {cond} THEN {_PRICE[name]} ELSE 0.0D END)"
        return f"{total} / 1000.0D" if divide else total
    return f"count_if({cond})"


def metric_aggregate_map(rules: str, suffix: str = "") -> dict[str, Column]:
    """Metric name -> aggregate column, in the report's column order.

    Counts are ``count_if``; money is the sum of the raw price over the
    qualifying rows, divided by 1000 once at the end. Each aggregate is
    given to Spark as SQL text.
    """
    cond = metric_condition_sql(rules)
    order = EXCLUSIVE_METRICS if rules == "exclusive" else INDEPENDENT_METRICS
    return {name: F.expr(_metric_sql(name, cond[name], True)).alias(name + suffix) for name in order}


def metric_aggregates(rules: str, suffix: str = "") -> list[Column]:
    """The aggregates of ``metric_aggregate_map`` as a list in column order."""
    return list(metric_aggregate_map(rules, suffix).values())


def metric_partials(rules: str) -> list[Column]:
    """Per-group partial sums that ``merge_partials`` can add up later.

    Money stays in raw units (not divided) so partial results can be summed
    across groups and batches without rounding twice.
    """
    cond = metric_condition_sql(rules)
    order = EXCLUSIVE_METRICS if rules == "exclusive" else INDEPENDENT_METRICS
    return [F.expr(_metric_sql(name, cond[name], False)).alias(name) for name in order]


def merge_partials(rules: str) -> list[Column]:
    """Aggregates that combine ``metric_partials`` rows into final metrics."""
    order = EXCLUSIVE_METRICS if rules == "exclusive" else INDEPENDENT_METRICS
    out = []
    for name in order:
        if name in MONEY_METRICS:
            out.append((F.sum(name) / 1000.0).alias(name))
        else:
            out.append(F.sum(name).cast("bigint").alias(name))
    return out


def finalize_partials(rules: str) -> list[Column]:
    """Final metric columns from one already-complete ``metric_partials`` row per group."""
    order = EXCLUSIVE_METRICS if rules == "exclusive" else INDEPENDENT_METRICS
    return [((F.col(n) / 1000.0) if n in MONEY_METRICS else F.col(n).cast("bigint")).alias(n)
            for n in order]
