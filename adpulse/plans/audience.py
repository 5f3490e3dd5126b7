"""Audience queries: ad frequency, click attribution, targeting tags, look-alikes, shared ids and win prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.ids import device_ids_sql, has_device_id, primary_device_id
from adpulse.functions.times import moment, moment_sql
from adpulse.operators import audience as ops
from adpulse.operators import identity, reach, sessions
from adpulse.plans import tables
from adpulse.plans.identity import RESOLVE_IDENTITIES_SQL, resolve_identities
from adpulse.plans.tags import USER_TAG_COUNTS_SQL, user_tag_counts
from adpulse.session import materialize, scratch_path

# Every identified event with its user.
_USER_EVENTS_SQL = f"""
SELECT u.user_key, coalesce(advertisersid, 0) AS advertisersid, coalesce(sessionid, '') AS sessionid,
       coalesce(requestdate, '') AS requestdate, requestmode, iseffective
FROM adlog JOIN ({RESOLVE_IDENTITIES_SQL}) u ON u.id = ({device_ids_sql()})[1]
"""

ADVERTISER_FREQUENCY_SQL = f"""
WITH per_user AS (
  SELECT advertisersid, user_key, count(*) AS frequency FROM ({_USER_EVENTS_SQL})
  WHERE requestmode = 2 AND iseffective = 1 GROUP BY advertisersid, user_key
)
SELECT advertisersid, frequency, count(*) AS users FROM per_user GROUP BY advertisersid, frequency
"""

CLICK_ATTRIBUTION_SQL = f"""
WITH e AS MATERIALIZED ({_USER_EVENTS_SQL}),
c AS (SELECT row_number() OVER () AS n, * FROM e WHERE requestmode = 3 AND iseffective = 1),
i AS (SELECT * FROM e WHERE requestmode = 2 AND iseffective = 1 AND requestdate <> '')
SELECT any_value(c.user_key), any_value(c.advertisersid), any_value(c.sessionid),
       any_value(c.requestdate) AS click_date, max(i.requestdate) AS impression_date
FROM c LEFT JOIN i ON i.user_key = c.user_key AND i.advertisersid = c.advertisersid AND i.requestdate <= c.requestdate
GROUP BY c.n
"""

USER_SESSIONS_SQL = f"""
WITH e AS (SELECT *, {moment_sql('requestdate')} AS t FROM ({_USER_EVENTS_SQL})),
n AS (SELECT *, coalesce(t > lag(t) OVER w + INTERVAL 30 MINUTE, true) AS new FROM e WHERE t IS NOT NULL WINDOW w AS (PARTITION BY user_key ORDER BY t)),
v AS (SELECT *, sum(new::INT) OVER (PARTITION BY user_key ORDER BY t ROWS UNBOUNDED PRECEDING) AS visit FROM n)
SELECT user_key, min(t) AS started, max(t) AS ended, count(*) AS events, count(*) FILTER (requestmode = 2 AND iseffective = 1) AS impressions,
       count(*) FILTER (requestmode = 3 AND iseffective = 1) AS clicks
FROM v GROUP BY user_key, visit
"""

CLICKER_TAG_INDEX_SQL = f"""
WITH t AS ({USER_TAG_COUNTS_SQL}),
c AS (SELECT DISTINCT user_key FROM ({_USER_EVENTS_SQL}) WHERE requestmode = 3 AND iseffective = 1),
n AS (SELECT (SELECT count(DISTINCT user_key) FROM t) AS everyone, (SELECT count(*) FROM c) AS clicking)
SELECT tag, count(*) AS users, count(c.user_key) AS clickers,
       100 * (count(c.user_key) / nullif(any_value(clicking), 0)) / (count(*) / any_value(everyone)) AS click_index
FROM t LEFT JOIN c USING (user_key), n GROUP BY tag
"""

DEVICE_ID_SHARING_SQL = f"""
WITH r AS (SELECT {device_ids_sql()} AS ids FROM adlog),
held AS (SELECT id, count(*) AS events FROM (SELECT unnest(ids) AS id FROM r) GROUP BY id),
pairs AS (SELECT DISTINCT id, other FROM (SELECT id, unnest(ids) AS other FROM (SELECT ids, unnest(ids) AS id FROM r))
          WHERE id <> other),
kinds AS (SELECT id, split_part(other, ':', 1) AS kind, count(*) AS n FROM pairs GROUP BY ALL)
SELECT held.id, any_value(events) AS events, coalesce(sum(n), 0)::BIGINT AS linked_ids, coalesce(max(n), 0) AS most_of_a_kind
FROM held LEFT JOIN kinds USING (id) GROUP BY held.id
"""

# Device ids that occur with this many others of one kind stand for no device.
PLACEHOLDER_KINDS = 5

SPLIT_USERS_SQL = f"""
WITH RECURSIVE bad AS MATERIALIZED (SELECT id FROM ({DEVICE_ID_SHARING_SQL}) WHERE most_of_a_kind >= {PLACEHOLDER_KINDS}),
held AS (SELECT n, id FROM (SELECT n, unnest(ids) AS id FROM (SELECT row_number() OVER () AS n, {device_ids_sql()} AS ids FROM adlog))
         WHERE id NOT IN (SELECT id FROM bad)),
e AS MATERIALIZED (SELECT DISTINCT a.id AS src, b.id AS dst FROM held a JOIN held b USING (n)),
reach(id, other) AS (
  SELECT src, dst FROM e
  UNION
  SELECT reach.id, e.dst FROM reach JOIN e ON e.src = reach.other
)
SELECT u.id, any_value(u.user_key) AS old_key, min(reach.other) AS new_key
FROM ({RESOLVE_IDENTITIES_SQL}) u LEFT JOIN reach ON reach.id = u.id GROUP BY u.id
"""

AUDIENCE_OVERLAP_SQL = f"""
WITH t AS MATERIALIZED ({USER_TAG_COUNTS_SQL}),
n AS (SELECT count(DISTINCT user_key) AS everyone FROM ({RESOLVE_IDENTITIES_SQL})),
s AS (SELECT tag, count(*) AS users, any_value(everyone) AS everyone FROM t, n GROUP BY tag HAVING count(*) * 100 >= any_value(everyone)),
k AS (SELECT user_key, tag, users, everyone FROM t JOIN s USING (tag))
SELECT a.tag AS tag_a, b.tag AS tag_b, any_value(a.users) AS users_a, any_value(b.users) AS users_b, count(*) AS users_both,
       count(*) * any_value(a.everyone) / (any_value(a.users) * any_value(b.users)) AS lift
FROM k a JOIN k b ON a.user_key = b.user_key AND a.tag < b.tag GROUP BY a.tag, b.tag
"""


def _events(spark: SparkSession, base: str, primary_id: Column | None = None) -> DataFrame:
    primary_id = primary_device_id() if primary_id is None else primary_id
    return tables.log(spark, base).where(has_device_id()).withColumn("primary_id", primary_id)


def advertiser_frequency(spark: SparkSession, base: str) -> DataFrame:
    """How many people saw each advertiser's ads once, twice and so on."""
    return ops.advertiser_frequency(_events(spark, base), resolve_identities(spark, base))


def click_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Each identified click with the latest earlier impression of the same user and advertiser."""
    return ops.click_attribution(_events(spark, base), resolve_identities(spark, base))


def user_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Each user's visits: runs of events without a pause of more than 30 minutes."""
    events = _events(spark, base).withColumn("moment", moment(F.col("requestdate")))
    return sessions.user_sessions(events, resolve_identities(spark, base))


def channel_removal_effect(spark: SparkSession, base: str) -> DataFrame:
    """The clicks that would be lost without each ad platform, all impressions before a click considered."""
    return ops.channel_removal_effect(ops.channel_steps(_events(spark, base), resolve_identities(spark, base)))


def reach_over_any_days(spark: SparkSession, base: str) -> DataFrame:
    """Device ids per province over every run of days, answered from stored daily summaries alone."""
    stored = scratch_path(spark, "daily-reach")
    reach.add_days(reach.daily_sketches(tables.log(spark, base)), stored)
    return reach.reach_over_days(reach.stored_days(spark, stored)).withColumnRenamed("area", "provincename")


def clicker_tag_index(spark: SparkSession, base: str) -> DataFrame:
    """How much more common each profile tag is among people who click than among everyone."""
    labels, ids = identity.merged_users(tables.log(spark, base))
    clickers = ops.clicking_users(_events(spark, base, ids.primary_id()), labels)
    return ops.clicker_tag_index(ops.tag_shares(user_tag_counts(spark, base, labels, ids.primary_id()), clickers, labels))


def lookalike_users(spark: SparkSession, base: str, advertiser: int | None = None) -> DataFrame:
    """People who have not clicked an advertiser's ads, those most like its clickers first.

    Without ``advertiser`` the one with the most clicks is taken (the smallest id among equals).
    """
    labels, ids = identity.merged_users(tables.log(spark, base))
    events = _events(spark, base, ids.primary_id())
    if advertiser is None:
        clicks = events.where(ops.CLICK_SQL).groupBy("advertisersid").count()
        busiest = clicks.orderBy(F.desc("count"), "advertisersid").first()
        advertiser = busiest.advertisersid if busiest else None
    clickers = materialize(ops.clicking_users(events.where(F.col("advertisersid") == F.lit(advertiser)), labels), "clickers")
    user_tags = materialize(user_tag_counts(spark, base, labels, ids.primary_id()).select("user_key", "tag"), "user-tags")
    found = ops.lookalike_users(user_tags, clickers, labels).join(identity.user_names(labels, ids.names), "user_key")
    return (found.select(F.lit(advertiser).cast("int").alias("advertisersid"), F.col("name").alias("user_key"), "score", "tags")
            .orderBy(F.desc("score"), "user_key"))


def device_id_sharing(spark: SparkSession, base: str) -> DataFrame:
    """How widely each device id is shared, to find placeholders that merge strangers."""
    return ops.device_id_sharing(tables.log(spark, base))


def split_giant_users(spark: SparkSession, base: str, most: int = PLACEHOLDER_KINDS) -> DataFrame:
    """Which user each device id belongs to, before and after placeholder ids stop linking people.

    An id that occurs with ``most`` or more others of one kind is a placeholder. These ids are kept for
    review, with their counts, in a table ``placeholder-ids-*`` in the checkpoint folder.
    """
    log = tables.log(spark, base)
    labels, ids = identity.merged_users(log)
    events = ids.events(log)
    placeholders = materialize(ops.id_sharing(events).where(F.col("most_of_a_kind") >= most), "placeholder-numbers")
    materialize(ops.name_shared_ids(placeholders, ids.names), "placeholder-ids")
    return identity.name_split_users(identity.split_users(events, labels, placeholders.select("id")), ids.names)


def audience_overlap(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """How many users every two sizeable tag audiences have in common."""
    labels, ids = identity.merged_users(tables.log(spark, base))
    user_tags = materialize(user_tag_counts(spark, base, labels, ids.primary_id()).select("user_key", "tag"), "user-tags")
    return ops.audience_overlap(user_tags, labels, share)


def win_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Low, typical and high prices of won auctions per ad platform and slot type."""
    return ops.win_price_quantiles(tables.log(spark, base))
