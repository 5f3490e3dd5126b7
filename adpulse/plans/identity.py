"""Identity and graph queries: device ids, the id graph, merged users, people components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.functions.ids import device_ids_sql
from adpulse.operators import identity as ops
from adpulse.operators.graph import connected_components
from adpulse.plans import tables

# Identified events: device ids in priority order and the primary id.
EVENT_IDS_SQL = f"""
SELECT coalesce(sessionid, '') AS sessionid, ids[1] AS primary_id, ids
FROM (SELECT sessionid, {device_ids_sql()} AS ids FROM adlog) WHERE len(ids) > 0
"""

IDENTITY_EDGES_SQL = f"""
SELECT DISTINCT primary_id AS src, unnest(ids) AS dst FROM ({EVENT_IDS_SQL})
"""

# Connected components by reachability: each id collects every id it can reach.
RESOLVE_IDENTITIES_SQL = f"""
WITH RECURSIVE e AS (
  SELECT src, dst FROM ({IDENTITY_EDGES_SQL}) UNION SELECT dst, src FROM ({IDENTITY_EDGES_SQL})
), reach(id, other) AS (
  SELECT DISTINCT src, src FROM e
  UNION
  SELECT reach.id, e.dst FROM reach JOIN e ON e.src = reach.other
)
SELECT id, min(other) AS user_key FROM reach GROUP BY id
"""

COMPONENT_SIZES_SQL = f"""
WITH u AS ({RESOLVE_IDENTITIES_SQL}),
ev AS (SELECT primary_id FROM ({EVENT_IDS_SQL}))
SELECT u.user_key, (SELECT count(*) FROM u u2 WHERE u2.user_key = u.user_key) AS ids, count(*) AS events
FROM ev JOIN u ON u.id = ev.primary_id GROUP BY u.user_key
"""

REACH_BY_AREA_SQL = f"""
WITH u AS ({RESOLVE_IDENTITIES_SQL}),
ev AS (SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
              ({device_ids_sql()})[1] AS primary_id FROM adlog)
SELECT provincename, cityname, count(DISTINCT u.user_key) AS users, count(*) AS events
FROM ev JOIN u ON u.id = ev.primary_id GROUP BY provincename, cityname
"""

# Exact distinct ids per area (the approximate query must stay within 5% or 2 of it).
EXACT_ID_REACH_SQL = f"""
WITH r AS (SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname,
                  {device_ids_sql()} AS ids FROM adlog)
SELECT provincename, cityname,
       (SELECT count(DISTINCT x) FROM (SELECT unnest(r2.ids) AS x FROM r r2
         WHERE r2.provincename = r.provincename AND r2.cityname = r.cityname)) AS ids_exact,
       count(*) AS events
FROM r GROUP BY provincename, cityname
"""

PERSON_COMPONENTS_SQL = """
WITH RECURSIVE v AS (
  SELECT id FROM persons UNION SELECT src FROM person_links UNION SELECT dst FROM person_links
), e AS (
  SELECT src, dst FROM person_links UNION SELECT dst, src FROM person_links
), reach(id, other) AS (
  SELECT id, id FROM v
  UNION
  SELECT reach.id, e.dst FROM reach JOIN e ON e.src = reach.other
)
SELECT id, min(other) AS component FROM reach GROUP BY id
"""

PERSON_GROUPS_SQL = f"""
WITH c AS ({PERSON_COMPONENTS_SQL})
SELECT c.component, coalesce(list(p.name ORDER BY p.name) FILTER (WHERE p.name IS NOT NULL), []) AS names
FROM persons p JOIN c USING (id) GROUP BY c.component
"""


def _events(spark: SparkSession, base: str, keep=("sessionid",)) -> DataFrame:
    return ops.identified_events(tables.log(spark, base), keep)


def event_device_ids(spark: SparkSession, base: str) -> DataFrame:
    """Every event with at least one device id: its ids in priority order and its primary id."""
    return _events(spark, base)


def identity_edges(spark: SparkSession, base: str) -> DataFrame:
    """The id graph: each event's primary id linked to each of its ids."""
    return ops.identity_edges(_events(spark, base))


def resolve_identities(spark: SparkSession, base: str) -> DataFrame:
    """Every device id with its user, users being the connected components of the id graph."""
    return ops.resolve_identities(_events(spark, base))


def component_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Per user: distinct ids and events, to spot giant users merged through placeholder ids."""
    events = _events(spark, base)
    return ops.component_sizes(events, ops.resolve_identities(events))


def giant_user_cores(spark: SparkSession, base: str) -> DataFrame:
    """The device ids that hold a merged user together, and what it would fall into without each."""
    return ops.giant_user_cores(_events(spark, base, keep=()))


def reach_by_area(spark: SparkSession, base: str) -> DataFrame:
    """Per province and city: distinct merged users with an event there, and the events."""
    events = _events(spark, base, keep=("provincename", "cityname"))
    return ops.reach_by_area(events, ops.resolve_identities(events))


def approx_reach_by_area(spark: SparkSession, base: str) -> DataFrame:
    """Per province and city: approximate distinct device ids (no merging) and the exact event count."""
    return ops.approx_id_reach(tables.log(spark, base))


def _person_labels(spark: SparkSession, base: str) -> DataFrame:
    persons = tables.table(spark, base, "persons")
    links = tables.table(spark, base, "person_links")
    return connected_components(links, vertices=persons.select("id"))


def person_components(spark: SparkSession, base: str) -> DataFrame:
    """Every vertex of the people graph with its component (smallest reachable id)."""
    return _person_labels(spark, base)


def person_groups(spark: SparkSession, base: str) -> DataFrame:
    """Each component holding a person, with its members' names sorted."""
    persons = tables.table(spark, base, "persons").select("id", "name")
    return ops.person_groups(persons, _person_labels(spark, base))
