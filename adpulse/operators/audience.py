"""Audience reports: how often people see ads, what they click and whom they resemble.

People are merged users (``operators.identity``). Events are reduced per
primary device id before they meet the id -> user table wherever the report
allows it, so a placeholder id on many events costs one row in that join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.ids import kind_of_number
from adpulse.functions.metrics import WIN_SQL
from adpulse.operators.identity import number_device_ids, user_of_primary
from adpulse.session import materialize

IMPRESSION_SQL = "(requestmode = 2 AND iseffective = 1)"
CLICK_SQL = "(requestmode = 3 AND iseffective = 1)"


def advertiser_frequency(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Per advertiser and number of impressions: the users who saw exactly that many.

    ``events`` is the canonical log with ``primary_id``; events without one do not count.
    """
    per_id = events.where(IMPRESSION_SQL).groupBy("advertisersid", "primary_id").agg(F.count(F.lit(1)).alias("n"))
    per_user = (per_id.join(user_of_primary(labels), "primary_id")
                .groupBy("advertisersid", "user_key").agg(F.sum("n").alias("frequency")))
    return per_user.groupBy("advertisersid", "frequency").agg(F.count(F.lit(1)).alias("users"))


def click_attribution(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Every click with the user's latest impression of the same advertiser up to that moment.

    The search runs over distinct moments, not events: first within a day, then
    over one row per earlier day, so a user merged from many people never
    brings more than a day's seconds into one window.
    """
    users = user_of_primary(labels)
    who = ["user_key", "advertisersid"]
    clicks = (events.where(CLICK_SQL)
              .select("primary_id", "advertisersid", "sessionid", F.col("requestdate").alias("click_date"))
              .join(users, "primary_id").drop("primary_id"))
    seen = (events.where(IMPRESSION_SQL).where("requestdate <> ''")
            .select("primary_id", "advertisersid", "requestdate").distinct()
            .join(users, "primary_id").select(*who, F.col("requestdate").alias("moment"), "requestdate"))
    asked = clicks.select(*who, F.col("click_date").alias("moment"), F.lit(None).cast("string").alias("requestdate"))
    moments = (seen.unionByName(asked).groupBy(*who, "moment").agg(F.max("requestdate").alias("seen"))
               .withColumn("day", F.substring("moment", 1, 10)))
    so_far = Window.partitionBy(*who, "day").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*who).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (moments.groupBy(*who, "day").agg(F.max("seen").alias("last"))
               .select(*who, "day", F.max("last").over(before).alias("earlier")))
    latest = (moments.withColumn("today", F.max("seen").over(so_far)).join(earlier, [*who, "day"])
              .select(*who, F.col("moment").alias("click_date"),
                      F.coalesce("today", "earlier").alias("impression_date")))
    return (clicks.join(latest, [*who, "click_date"])
            .select("user_key", "advertisersid", "sessionid", "click_date", "impression_date"))


def clicking_users(events: DataFrame, labels: DataFrame) -> DataFrame:
    """``user_key`` of every user with at least one click among ``events``."""
    ids = events.where(CLICK_SQL).select("primary_id").distinct()
    return ids.join(user_of_primary(labels), "primary_id").select("user_key").distinct()


def tag_shares(user_tags: DataFrame, clickers: DataFrame, labels: DataFrame) -> DataFrame:
    """Per tag: ``users`` and ``clickers`` carrying it, beside the totals ``all_users`` and ``all_clickers``."""
    marked = user_tags.join(clickers.withColumn("clicked", F.lit(1)), "user_key", "left")
    # a user's key is the smallest of its ids, so each user has exactly one such row
    all_users = labels.where("id = user_key").agg(F.count(F.lit(1)))
    return (marked.groupBy("tag").agg(F.count(F.lit(1)).alias("users"), F.count("clicked").alias("clickers"))
            .select("*", all_users.scalar().alias("all_users"),
                    clickers.agg(F.count(F.lit(1))).scalar().alias("all_clickers")))


def clicker_tag_index(shares: DataFrame) -> DataFrame:
    """Per tag: its share among clickers as a percentage of its share among all users."""
    index = F.expr("100 * (clickers / nullif(all_clickers, 0)) / (users / all_users)")
    return shares.select("tag", "users", "clickers", index.alias("click_index"))


def lookalike_users(user_tags: DataFrame, clickers: DataFrame, labels: DataFrame) -> DataFrame:
    """Users outside ``clickers``, most similar first: ``user_key, score, tags``.

    A tag weighs the logarithm of how much more common it is among the
    clickers than among everyone (one imagined user with and one without the
    tag keep rare tags from dominating); a user's score is the mean weight of
    the user's tags. Without clickers there is nobody to resemble and no row.
    """
    lift = F.expr("ln((clickers + 1) / (all_clickers + 2) / ((users + 1) / (all_users + 2)))")
    weights = (tag_shares(user_tags, clickers, labels).where("all_clickers > 0")
               .select("tag", lift.alias("weight")))
    # Stored first: its real size then decides between a broadcast and a join whose common tags can be split.
    weights = materialize(weights, "tag-weights")
    return (user_tags.join(weights, "tag").groupBy("user_key")
            .agg(F.avg("weight").alias("score"), F.count(F.lit(1)).alias("tags"))
            .join(clickers, "user_key", "left_anti")
            .orderBy(F.desc("score"), "user_key"))


def audience_overlap(user_tags: DataFrame, labels: DataFrame, share: float = 0.01) -> DataFrame:
    """For every two tags that at least ``share`` of all users carry: how many users carry both.

    ``user_tags`` has each ``user_key, tag`` once. ``lift`` is 1 when two tags are independent. Users with
    the same sizeable tags are counted first, and each such set then gives its pairs. At most the mean
    number of tags per user divided by ``share`` tags are sizeable, which bounds the sets and the result.
    """
    everyone = labels.where("id = user_key").agg(F.count(F.lit(1)))
    sizes = (user_tags.groupBy("tag").agg(F.count(F.lit(1)).alias("users")).select("*", everyone.scalar().alias("everyone"))
             .where(F.col("users") / F.col("everyone") >= share))
    sizes = materialize(sizes, "audience-sizes")
    sets = (user_tags.join(sizes.select("tag"), "tag").groupBy("user_key").agg(F.sort_array(F.collect_list("tag")).alias("tags"))
            .groupBy("tags").agg(F.count(F.lit(1)).alias("n")))
    both = (sets.select("n", "tags", F.explode("tags").alias("tag_a")).select("n", "tag_a", F.explode("tags").alias("tag_b"))
            .where("tag_a < tag_b").groupBy("tag_a", "tag_b").agg(F.sum("n").alias("users_both")))
    first = sizes.select(F.col("tag").alias("tag_a"), F.col("users").alias("users_a"), "everyone")
    second = sizes.select(F.col("tag").alias("tag_b"), F.col("users").alias("users_b"))
    return (both.join(first, "tag_a").join(second, "tag_b")
            .select("tag_a", "tag_b", "users_a", "users_b", "users_both",
                    F.expr("users_both * everyone / (users_a * users_b)").alias("lift")))


def id_sharing(events: DataFrame) -> DataFrame:
    """Per device id: its events, the other ids it occurs with, and the most of these of one kind.

    ``events`` has ``ids`` as numbers, and so has the result. Equal id sets are
    counted first; each then gives its pairs, at most the square of the number
    of id columns, one for both directions. An id paired with itself carries its events.
    """
    sets = events.select(F.array_distinct("ids").alias("ids")).groupBy("ids").agg(F.count(F.lit(1)).alias("n"))
    pairs = (sets.select("n", "ids", F.explode("ids").alias("id")).select("n", "id", F.explode("ids").alias("other"))
             .where("id <= other").groupBy("id", "other").agg(F.sum("n").alias("n")))
    both = pairs.select(F.expr("""inline(IF(id = other, array(struct(id, other, n)),
                                            array(struct(id, other, n), struct(other AS id, id AS other, n))))"""))
    itself = F.col("id") == F.col("other")
    kinds = (both.groupBy("id", kind_of_number(F.col("other")).alias("kind"))
             .agg(F.max(F.when(itself, F.col("n"))).alias("events"), F.count_if(~itself).alias("linked")))
    return kinds.groupBy("id").agg(F.max("events").alias("events"), F.sum("linked").alias("linked_ids"),
                                   F.max("linked").alias("most_of_a_kind"))


def name_shared_ids(sharing: DataFrame, names: DataFrame) -> DataFrame:
    """``id_sharing`` with the device ids in place of their numbers."""
    return sharing.join(names, "id").select(F.col("name").alias("id"), "events", "linked_ids", "most_of_a_kind")


def device_id_sharing(log: DataFrame) -> DataFrame:
    """``id_sharing`` of every device id of the canonical ``log``."""
    ids = number_device_ids(log)
    return name_shared_ids(id_sharing(ids.events(log)), ids.names)


def win_price_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per ad platform and slot type: won auctions and their 10th, 50th and 90th percentile price.

    The quantiles come from mergeable sketches: each is a price that was paid,
    its rank off by at most ``1 / accuracy`` of the group's wins.
    """
    wins = log.where(WIN_SQL).where("NOT isnan(winprice)")
    found = (wins.groupBy("adplatformproviderid", "adspacetype")
             .agg(F.count(F.lit(1)).alias("wins"),
                  F.percentile_approx("winprice", [0.1, 0.5, 0.9], accuracy).alias("p")))
    return found.select("adplatformproviderid", "adspacetype", "wins",
                        *[(F.get("p", i) / 1000).alias(name) for i, name in enumerate(("p10", "p50", "p90"))])


def channel_steps(events: DataFrame, labels: DataFrame) -> DataFrame:
    """How often people move between ad platforms on the way to a click: ``source, target, steps``.

    A person's impressions and clicks of one advertiser are put in order of time, impressions first within a
    second, by platform. Each click ends a path, and what follows the last click is a path without one; paths
    run from 'start' through the platforms to 'click' or 'lost'. Equal events of a second are counted before
    they are put in order, and order is found within days first, so a user merged from many people never
    brings more than a day's seconds into one window.
    """
    who = ["user_key", "advertisersid"]
    place = F.struct("requestdate", "is_click", "platform")
    moments = (events.where(f"requestdate <> '' AND ({IMPRESSION_SQL} OR {CLICK_SQL})")
               .withColumns({"is_click": F.expr(CLICK_SQL), "platform": F.expr(f"IF({CLICK_SQL}, 0, adplatformproviderid)")})
               .groupBy("primary_id", "advertisersid", "requestdate", "is_click", "platform").agg(F.count(F.lit(1)).alias("n"))
               .join(user_of_primary(labels), "primary_id")
               .groupBy(*who, "requestdate", "is_click", "platform").agg(F.sum("n").alias("n"))
               .select(*who, F.substring("requestdate", 1, 10).alias("day"), place.alias("place"), "n"))
    by_day = Window.partitionBy(*who).orderBy("day")
    days = (moments.groupBy(*who, "day").agg(F.min("place").alias("first"))
            .select(*who, "day", F.lead("first").over(by_day).alias("next_day"), F.lag("first").over(by_day).isNull().alias("first_day")))
    in_day = Window.partitionBy(*who, "day").orderBy("place")
    linked = (moments.select("*", F.lead("place").over(in_day).alias("later"), F.lag("place").over(in_day).isNull().alias("first"))
              .join(days, [*who, "day"]).withColumn("next", F.coalesce("later", "next_day")))
    here, there = (f"IF({p}.is_click, 'click', CAST({p}.platform AS STRING))" for p in ("place", "next"))
    leaving = "IF(place.is_click, 'start', CAST(place.platform AS STRING))"
    steps = F.expr(f"""array(
        struct({leaving} AS source, {here} AS target, n - 1 AS steps),
        struct({leaving} AS source, IF(next IS NULL, 'lost', {there}) AS target, IF(next IS NULL AND place.is_click, 0L, 1L) AS steps),
        struct('start' AS source, {here} AS target, IF(first AND first_day, 1L, 0L) AS steps))""")
    return linked.select(F.inline(steps)).where("steps > 0").groupBy("source", "target").agg(F.sum("steps").alias("steps"))


def _removal_effects(steps: pd.DataFrame) -> pd.DataFrame:
    """Solve the chain once: its inverse tells how often each state is visited from each other one."""
    platforms = sorted(set(steps["target"]) - {"click", "lost"}, key=int)
    states = {name: k for k, name in enumerate(["start", *platforms])}
    counts, clicks = np.zeros((len(states), len(states))), np.zeros(len(states))
    totals = np.zeros(len(states))
    for source, target, n in steps.itertuples(index=False):
        totals[states[source]] += n
        if target == "click":
            clicks[states[source]] += n
        elif target != "lost":
            counts[states[source], states[target]] += n
    totals = np.maximum(totals, 1)
    visits = np.linalg.inv(np.eye(len(states)) - counts / totals[:, None])
    reach = visits @ (clicks / totals)
    # a path lost at a platform is one that would have gone on to a click from there
    effect = visits[0, 1:] / np.diag(visits)[1:] * reach[1:] / reach[0] if clicks.sum() else np.full(len(platforms), np.nan)
    return pd.DataFrame({"adplatformproviderid": [int(p) for p in platforms], "impressions": counts.sum(axis=0)[1:].astype("int64"),
                         "removal_effect": effect, "clicks_lost": effect * clicks.sum()})


def channel_removal_effect(steps: DataFrame) -> DataFrame:
    """Per ad platform: its impressions, and the share and number of clicks that would be lost without it.

    ``steps`` is the output of ``channel_steps``: at most one row per pair of platforms, solved in one task.
    Without any click the effects are NULL.
    """
    schema = "adplatformproviderid int, impressions bigint, removal_effect double, clicks_lost double"
    found = steps.groupBy().applyInPandas(_removal_effects, schema)
    return found.select("adplatformproviderid", "impressions", *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("removal_effect", "clicks_lost")])
