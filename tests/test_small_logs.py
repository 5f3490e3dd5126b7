"""Reports over a few made-up events whose results can be read off the rows."""

import pytest

from adpulse.functions.ids import primary_device_id
from adpulse.operators import apps, geo, identity
from adpulse.operators.tagging import events_per_tag, tag_counts
from adpulse.sources.logs import normalize_log


@pytest.fixture(scope="module")
def log(spark):
    columns = "imei string, mac string, provincename string, cityname string, appid string, appname string, lat string, long string"
    return normalize_log(spark.createDataFrame([
        ("a", "m", "P", "C", "1", "", "39.9", "116.4"),
        ("b", "m", "P", "C", "1", "", "39.9", "116.4"),
        ("b", "", "P", "D", "2", "", "31.2", "121.5"),
        ("c", "", "P", "C", "1", "Given", "0", "116.4"),
        ("", "", "P", "C", "", "", "31.2", "121.5"),
        ("", "", None, None, "1", None, None, None),
    ], columns)).cache()


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_users_by_size_and_area(log):
    events = identity.identified_events(log, keep=("provincename", "cityname"))
    labels = identity.resolve_identities(events)
    assert _rows(identity.component_sizes(events, labels)) == [("IM:A", 3, 3), ("IM:C", 1, 1)]
    assert _rows(identity.reach_by_area(events, labels)) == [("P", "C", 2, 3), ("P", "D", 1, 1)]


def test_names_looked_up_for_unnamed_apps(spark, log):
    names = spark.createDataFrame([("1", "Reader"), ("3", "Unused")], "appid string, appname string")
    got = {tuple(r) for r in apps.name_resolution(log, names).collect()}
    assert got == {("1", "Reader", 3), ("2", None, 1)}


def test_points_without_a_good_answer(spark, log):
    good = 'renderReverse&&renderReverse({"status":0,"result":{"business":"Centre"}})'
    answers = spark.createDataFrame([("39.9", "116.4", 200, good), ("31.2", "121.5", 500, "")],
                                    "lat string, long string, status int, body string").selectExpr(
        "*", "timestamp '2026-03-01 00:00:00' AS fetched_at")
    missing = geo.points_missing_response(geo.log_points(log), answers)
    assert [(r.lat, r.long) for r in missing.collect()] == [("31.2", "121.5")]


def test_district_tags(spark, log):
    cells = geo.with_geohash(geo.log_points(log)).where("lat = '39.9'").selectExpr("geohash AS key", "'Centre,,Park,Park' AS value")
    total = tag_counts(log, (), ["business"], cells=cells)
    assert _rows(events_per_tag(total)) == [("BSCentre", 2), ("BSPark", 2)]
    per_id = tag_counts(log.withColumn("primary_id", primary_device_id()), ["primary_id"], ["area", "business"], cells=cells)
    assert _rows(per_id.where("primary_id = 'IM:B'")) == [
        ("IM:B", "BSCentre", 1), ("IM:B", "BSPark", 1), ("IM:B", "ZCC", 1), ("IM:B", "ZCD", 1), ("IM:B", "ZPP", 2)]
