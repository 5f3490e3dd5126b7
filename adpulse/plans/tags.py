"""Tag queries: per-tagger counts, all tags, per primary id, per user, audiences and profiles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.geo import geohash_sql
from adpulse.functions.ids import device_ids_sql, primary_device_id
from adpulse.functions.parsing import EDGE_CONTROL
from adpulse.functions.tags import PROFILE_TAGGERS
from adpulse.operators import identity
from adpulse.operators import profiles as prof
from adpulse.operators.tagging import events_per_tag, tag_counts
from adpulse.plans import tables
from adpulse.plans.apps import APP_DICT_SQL, app_dictionary
from adpulse.sources import dictionaries

_DEC = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"

_ROWS_SQL = f"""
SELECT row_number() OVER () AS rid, ({device_ids_sql()})[1] AS primary_id,
  coalesce(adspacetype, 0) AS adspacetype, coalesce(adspacetypename, '') AS adspacetypename,
  coalesce(adplatformproviderid, 0) AS adplatformproviderid,
  coalesce(appid, '') AS appid, coalesce(appname, '') AS appname,
  coalesce(client, 0) AS client, coalesce(device, '') AS device,
  coalesce(networkmannername, '') AS networkmannername, coalesce(ispname, '') AS ispname,
  coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
  coalesce(keywords, '') AS keywords, coalesce(lat, '') AS lat, coalesce(long, '') AS long
FROM adlog WHERE len({device_ids_sql()}) > 0
"""

_TAGGER_SQL = {
    "ad_slot": """
  SELECT rid, 'LC' || printf('%02d', adspacetype) AS tag FROM l WHERE adspacetype > 0
  UNION ALL SELECT rid, 'LN' || adspacetypename FROM l WHERE adspacetypename <> ''""",
    "channel": """
  SELECT rid, 'CN' || CAST(adplatformproviderid AS VARCHAR) AS tag FROM l WHERE adplatformproviderid > 0""",
    "app": """
  SELECT rid, 'APP' || d.appname AS tag FROM l JOIN d ON d.appid = l.appid WHERE l.appname = ''""",
    "device": """
  SELECT rid, CASE client WHEN 1 THEN 'D00010001' WHEN 2 THEN 'D00010002' WHEN 3 THEN 'D00010003'
                          ELSE 'D00010004' END AS tag FROM l
  UNION ALL SELECT rid, 'DN' || device FROM l WHERE device <> ''
  UNION ALL SELECT rid, CASE upper(networkmannername) WHEN 'WIFI' THEN 'D00020001' WHEN '4G' THEN 'D00020002'
                          WHEN '3G' THEN 'D00020003' WHEN '2G' THEN 'D00020004' ELSE 'D00020005' END FROM l
  UNION ALL SELECT rid, CASE ispname WHEN '移动' THEN 'D00030001' WHEN '联通' THEN 'D00030002'
                          WHEN '电信' THEN 'D00030003' ELSE 'D00030004' END FROM l""",
    "area": """
  SELECT rid, 'ZP' || provincename AS tag FROM l WHERE provincename <> ''
  UNION ALL SELECT rid, 'ZC' || cityname FROM l WHERE cityname <> ''""",
    "keyword": f"""
  SELECT rid, 'K' || w AS tag FROM (
    SELECT rid, regexp_replace(unnest(string_split(keywords, '|')), '{EDGE_CONTROL}', '', 'g') AS w FROM l)
  WHERE length(w) BETWEEN 4 AND 7 AND w NOT IN (SELECT word FROM stopword_lines)""",
    "business": f"""
  SELECT rid, 'BS' || piece AS tag FROM (
    SELECT rid, unnest(string_split(kv_snapshot.value, ',')) AS piece
    FROM (SELECT rid, CASE WHEN regexp_full_match(lat, '{_DEC}') AND regexp_full_match(long, '{_DEC}')
                  AND TRY_CAST(lat AS DOUBLE) > 3 AND TRY_CAST(lat AS DOUBLE) < 54
                  AND TRY_CAST(long AS DOUBLE) > 73 AND TRY_CAST(long AS DOUBLE) < 136
                  THEN {geohash_sql('TRY_CAST(lat AS DOUBLE)', 'TRY_CAST(long AS DOUBLE)')} END AS cell FROM l) c
    JOIN kv_snapshot ON kv_snapshot.key = c.cell)
  WHERE piece <> ''""",
}


def _row_tags_sql(taggers) -> str:
    body = "\n  UNION ALL ".join(_TAGGER_SQL[t].strip() for t in taggers)
    return (f"WITH l AS ({_ROWS_SQL}), d AS ({APP_DICT_SQL}), "
            f"t AS ({body}), rt AS (SELECT DISTINCT rid, tag FROM t) ")


def _per_tag_sql(taggers) -> str:
    return _row_tags_sql(taggers) + "SELECT tag, count(*) AS events FROM rt GROUP BY tag"


AD_SLOT_TAGS_SQL = _per_tag_sql(["ad_slot"])
CHANNEL_TAGS_SQL = _per_tag_sql(["channel"])
APP_TAGS_SQL = _per_tag_sql(["app"])
DEVICE_TAGS_SQL = _per_tag_sql(["device"])
AREA_TAGS_SQL = _per_tag_sql(["area"])
KEYWORD_TAGS_SQL = _per_tag_sql(["keyword"])
BUSINESS_TAGS_SQL = _per_tag_sql(["business"])
EVENT_TAGS_SQL = _per_tag_sql(PROFILE_TAGGERS)

PRIMARY_ID_PROFILES_SQL = (_row_tags_sql(list(PROFILE_TAGGERS) + ["business"])
                           + "SELECT l.primary_id, rt.tag, count(*) AS count FROM rt JOIN l USING (rid) "
                             "GROUP BY l.primary_id, rt.tag")


def _user_tags_sql(users_sql: str) -> str:
    return (_row_tags_sql(PROFILE_TAGGERS)
            + f", u AS ({users_sql}) SELECT u.user_key, rt.tag, count(*) AS count "
              "FROM rt JOIN l USING (rid) JOIN u ON u.id = l.primary_id GROUP BY u.user_key, rt.tag")


def user_tags_sql(users_sql: str) -> str:
    """Per-user tag counts in SQL, given SQL for the id -> user table."""
    return _user_tags_sql(users_sql)


def _stop(spark: SparkSession, base: str) -> DataFrame:
    return dictionaries.stop_words(tables.table(spark, base, "stopword_lines"))


def _cells(spark: SparkSession, base: str) -> DataFrame:
    return dictionaries.kv_pairs(tables.table(spark, base, "kv_snapshot"))


def _per_tag(spark: SparkSession, base: str, taggers, **lookups) -> DataFrame:
    return events_per_tag(tag_counts(tables.log(spark, base), (), taggers, **lookups))


def ad_slot_tag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events per ad-slot tag (slot type code and slot name)."""
    return _per_tag(spark, base, ["ad_slot"])


def channel_tag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events per ad platform provider tag."""
    return _per_tag(spark, base, ["channel"])


def app_tag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events per app tag, named from the dictionary for events without an app name."""
    return _per_tag(spark, base, ["app"], names=app_dictionary(spark, base))


def device_tag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events per device tag: operating system, model, network type and carrier."""
    return _per_tag(spark, base, ["device"])


def area_tag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events per province and city tag."""
    return _per_tag(spark, base, ["area"])


def keyword_tag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events per keyword tag, stop words and words of unsuitable length left out."""
    return _per_tag(spark, base, ["keyword"], stop=_stop(spark, base))


def business_tag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events per business-district tag of the event's geohash cell in the key-value store."""
    return _per_tag(spark, base, ["business"], cells=_cells(spark, base))


def event_tag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Events per tag over all profile taggers combined."""
    return _per_tag(spark, base, PROFILE_TAGGERS, names=app_dictionary(spark, base), stop=_stop(spark, base))


def _counts_per(key: str, log: DataFrame, spark: SparkSession, base: str, with_business: bool = False) -> DataFrame:
    taggers = list(PROFILE_TAGGERS) + (["business"] if with_business else [])
    cells = _cells(spark, base) if with_business else None
    return tag_counts(log, [key], taggers, names=app_dictionary(spark, base), stop=_stop(spark, base), cells=cells)


def primary_id_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Tag counts per primary device id (business tags included), without merging users."""
    log = tables.log(spark, base).withColumn("primary_id", primary_device_id())
    return _counts_per("primary_id", log, spark, base, with_business=True)


def _labels(spark: SparkSession, base: str) -> DataFrame:
    return identity.resolve_identities(identity.identified_events(tables.log(spark, base), keep=()))


def user_tag_counts(spark: SparkSession, base: str, labels: DataFrame | None = None, primary_id: Column | None = None) -> DataFrame:
    """One row per (user, tag) with the number of the user's events carrying it.

    ``labels`` is the id -> user table, for callers that already have it, and
    ``primary_id`` an event's primary id as that table has it (its text by default).
    """
    events = prof.events_of_users(tables.log(spark, base), labels or _labels(spark, base), primary_id)
    return _counts_per("user_key", events, spark, base)


def tag_audience_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Per tag: how many merged users carry it and the events behind it."""
    labels, ids = identity.merged_users(tables.log(spark, base))
    return prof.audience_sizes(user_tag_counts(spark, base, labels, ids.primary_id()))


def _profiles(log: DataFrame, count_tags: Callable[[DataFrame], DataFrame]) -> DataFrame:
    labels, ids = identity.merged_users(log)
    counts = count_tags(prof.events_of_users(log, labels, ids.primary_id()))
    found = prof.user_profiles(counts, identity.named_ids(labels, ids.names))
    return found.withColumn("user_key", F.get("ids", F.lit(0)))


def user_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Per merged user: sorted ids and the tag -> event-count map."""
    return _profiles(tables.log(spark, base), lambda events: _counts_per("user_key", events, spark, base))


def user_profiles_with_business(spark: SparkSession, base: str) -> DataFrame:
    """User profiles whose tags also include business districts of each event's cell."""
    return _profiles(tables.log(spark, base), lambda events: _counts_per("user_key", events, spark, base, with_business=True))


def _users_sql() -> str:
    from adpulse.plans.identity import RESOLVE_IDENTITIES_SQL
    return RESOLVE_IDENTITIES_SQL


# Per-user tag counts, users being the merged device-id components.
USER_TAG_COUNTS_SQL = _user_tags_sql(_users_sql())

TAG_AUDIENCE_SQL = (f"SELECT tag, count(*) AS users, sum(count)::BIGINT AS events "
                    f"FROM ({USER_TAG_COUNTS_SQL}) GROUP BY tag")


# ---- jobs ----------------------------------------------------------------

def user_profiles_job(spark: SparkSession, log_path: str, dict_path: str, stop_path: str, out_path: str,
                      store_path: str | None = None, fmt: str = "json", mode: str = "errorifexists",
                      dict_id_field: int = 4) -> None:
    """Profiles path to path: typed log + dictionary file + stop-word file -> one record per user.

    ``dict_path`` and ``stop_path`` are the raw text files; ``dict_id_field``
    is the position of the app id in the dictionary (0 in some editions); with
    ``store_path`` (a key-value snapshot table) business-district tags are
    added from each event's geohash cell. Ids and tags are written sorted.
    """
    from adpulse.sources import sinks
    from adpulse.sources.logs import read_log
    log = read_log(spark, log_path)
    names = dictionaries.read_app_dict(spark, dict_path, dict_id_field)
    stop = dictionaries.read_stopwords(spark, stop_path)
    cells = dictionaries.kv_pairs(spark.read.parquet(store_path)) if store_path else None
    taggers = list(PROFILE_TAGGERS) + (["business"] if cells is not None else [])
    profiles = _profiles(log, lambda events: tag_counts(events, ["user_key"], taggers, names=names, stop=stop, cells=cells))
    sinks.write_profiles(profiles, out_path, fmt=fmt, mode=mode)
