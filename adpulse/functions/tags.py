"""Per-event tag expressions.

A tag is a short prefix followed by a value, with no separator. Each tagger
is a function returning an array column of the tags it gives one event of
the canonical log; empty entries are NULL and removed later. Taggers that
need a lookup (the app dictionary, the key-value store of geohash cells)
emit a *pending tag* instead, a marker-prefixed key that a join resolves
after the events have been pre-aggregated, so the lookup tables meet a few
aggregated rows instead of every event.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.parsing import EDGE_CONTROL

# Prefix of a pending tag; no real tag starts with it.
PENDING = "\u0001"
APP_PENDING = PENDING + "A:"
CELL_PENDING = PENDING + "G:"

# Operating system codes 1, 2, 3 and anything else.
OS_TAGS = ("D00010001", "D00010002", "D00010003", "D00010004")
# Network types (upper-cased) WIFI, 4G, 3G, 2G and anything else.
NETWORK_TAGS = (("WIFI", "D00020001"), ("4G", "D00020002"), ("3G", "D00020003"), ("2G", "D00020004"))
NETWORK_OTHER = "D00020005"
# Carriers: China Mobile, China Unicom, China Telecom, and anything else.
CARRIER_TAGS = (("移动", "D00030001"), ("联通", "D00030002"), ("电信", "D00030003"))
CARRIER_OTHER = "D00030004"

# Keywords shorter or longer than this (in code points) are not tagged.
KEYWORD_MIN, KEYWORD_MAX = 4, 7


def _c(name: str) -> Column:
    return F.col(name)


def _tag_if(cond: Column, prefix: str, value: Column) -> Column:
    return F.when(cond, F.concat(F.lit(prefix), value))


def ad_slot_tags() -> Column:
    """``LC`` + slot type (at least two digits) when > 0; ``LN`` + slot name when non-empty."""
    return F.array(
        F.when(_c("adspacetype") > 0, F.format_string("LC%02d", _c("adspacetype"))),
        _tag_if(_c("adspacetypename") != "", "LN", _c("adspacetypename")))


def channel_tags() -> Column:
    """``CN`` + ad platform provider id when > 0."""
    return F.array(_tag_if(_c("adplatformproviderid") > 0, "CN", _c("adplatformproviderid").cast("string")))


def device_tags() -> Column:
    """Operating system, device model, network type and carrier; three always present."""
    client = _c("client")
    os_tag = (F.when(client == 1, OS_TAGS[0]).when(client == 2, OS_TAGS[1])
              .when(client == 3, OS_TAGS[2]).otherwise(OS_TAGS[3]))
    net = F.upper(_c("networkmannername"))
    net_tag = F.lit(NETWORK_OTHER)
    for value, tag in reversed(NETWORK_TAGS):
        net_tag = F.when(net == value, tag).otherwise(net_tag)
    isp = _c("ispname")
    isp_tag = F.lit(CARRIER_OTHER)
    for value, tag in reversed(CARRIER_TAGS):
        isp_tag = F.when(isp == value, tag).otherwise(isp_tag)
    return F.array(os_tag, _tag_if(_c("device") != "", "DN", _c("device")), net_tag, isp_tag)


def area_tags() -> Column:
    """``ZP`` + province and ``ZC`` + city, each when non-empty, as stored."""
    return F.array(_tag_if(_c("provincename") != "", "ZP", _c("provincename")),
                   _tag_if(_c("cityname") != "", "ZC", _c("cityname")))


def keyword_tags() -> Column:
    """``K`` + each distinct trimmed keyword of suitable length.

    Keywords are split at ``|`` and trimmed of code points up to U+0020.
    Stop words are removed afterwards by a join, since the stop list is data.
    """
    words = F.transform(F.split(_c("keywords"), r"\|", -1), lambda w: F.regexp_replace(w, EDGE_CONTROL, ""))
    kept = F.filter(words, lambda w: (F.length(w) >= KEYWORD_MIN) & (F.length(w) <= KEYWORD_MAX))
    return F.transform(F.array_distinct(kept), lambda w: F.concat(F.lit("K"), w))


def app_pending(include_named: bool = False) -> Column:
    """Pending tag for the dictionary name of the event's app, for events without a name.

    With ``include_named`` an event that has a name is tagged ``APP`` + that name.
    """
    pending = _tag_if(_c("appname") == "", APP_PENDING, _c("appid"))
    if include_named:
        pending = F.when(_c("appname") != "", F.concat(F.lit("APP"), _c("appname"))).otherwise(pending)
    return F.array(pending)


CELL_COLUMN = "__cell"


def cell_pending() -> Column:
    """Pending tag for the event's geohash cell, for events inside the bounding box.

    Reads the ``__cell`` column, which ``operators.geo.with_cell(...,
    only_in_box=True)`` adds before tagging.
    """
    return F.array(_tag_if(_c(CELL_COLUMN).isNotNull(), CELL_PENDING, _c(CELL_COLUMN)))


TAGGERS = {
    "ad_slot": ad_slot_tags,
    "channel": channel_tags,
    "app": app_pending,
    "app_named": lambda: app_pending(include_named=True),
    "device": device_tags,
    "area": area_tags,
    "keyword": keyword_tags,
    "business": cell_pending,
}

# The taggers behind user profiles (business districts are opt-in).
PROFILE_TAGGERS = ("ad_slot", "channel", "app", "device", "area", "keyword")


def event_tags(taggers) -> Column:
    """The distinct tags and pending tags of one event for the chosen taggers."""
    return F.array_distinct(F.array_compact(F.concat(*[TAGGERS[t]() for t in taggers])))
