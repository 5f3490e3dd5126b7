"""Hand-written rows for rules that ordinary logs rarely touch. All values are made up for the tests."""

import datetime
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from adpulse.functions.geo import decimal_value
from adpulse.functions.jsonp import business_text, failure_reason
from adpulse.functions.parsing import parse_double, parse_int
from adpulse.operators.geo import geocode_points
from adpulse.operators.ingest import parse_errors, parse_log
from adpulse.operators.tagging import tag_counts
from adpulse.plans import reports
from adpulse.schema import LOG_FIELDS
from adpulse.sources.logs import normalize_log, read_log, read_raw_text
from adpulse.streaming.profiles import process_batch


def test_geocoder_answers(spark):
    cases = {
        '{"result":{"business":"East,West"}}': ("East,West", None),
        '{"result":{"business":"East\\u00e9"}}': ("Easté", None),
        '\n {"result":{"business":"A"}} \n': ("A", None),
        '{"result":{"business":[]},"pois":[{"tag":"cafe"}]}': ("cafe", None),
        '{"result":{"business":12},"pois":[{"tag":"cafe"}]}': ("cafe", None),
        '{"result":{"business":false},"pois":[{"tag":"cafe"}]}': ("cafe", None),
        '{"result":{"business":""},"pois":[{"tag":7}]}': (None, "empty"),
        '{"result":{"business":"A"}}}': (None, "malformed"),
        '{"result":{"business":"A"}} {"x":1}': (None, "malformed"),
        '{"result":{"business":"A"}},{"x":1}': (None, "malformed"),
        "{'result':{'business':'A'}}": (None, "malformed"),
        '{"a":1,"a":2,"result":{"business":"A","business":"B"}}': ("B", None),
        '["A"]': (None, "malformed"),
        '"A"': (None, "malformed"),
        "": (None, "malformed"),
    }
    rows = [(k, 200, f"renderReverse&&renderReverse({text})") for k, text in enumerate(cases)]
    df = spark.createDataFrame(rows, "k int, status int, body string").withColumn(
        "business", business_text(F.col("status"), F.col("body")))
    got = df.select("k", "business", failure_reason(F.col("status"), F.col("body"), F.col("business")).alias("why"))
    assert {list(cases)[r.k]: (r.business, r.why) for r in got.collect()} == cases


def test_numbers_end_where_the_text_ends(spark):
    df = spark.createDataFrame([("1",), ("1\r",), ("1\n",)], "t string")
    got = df.select("t", parse_int(F.col("t")).alias("i"), parse_double(F.col("t")).alias("d"),
                    decimal_value(F.col("t")).alias("c")).collect()
    assert [tuple(r)[1:] for r in got] == [(1, 1.0, 1.0), (None, 1.0, None), (None, 1.0, None)]


def test_hexadecimal_doubles_need_a_binary_exponent(spark):
    good = ["0x1p3", "-0X1.8P-1", "0x.8p1", "0x00.000p5", "0x1.fffffffffffffp1023", "0x1p-1074", "+0xABC.DEFp+2", "0x123456789abcdef0123p0"]
    bad = ["0x10", "0x1.8", "0xp3", "0x.p3", "1p3", "0x1p", "0x1p1.5", "0xg"]
    texts = [*good, "\t0x1p3d ", "0x1p99999999999", *bad]
    want = [*(float.fromhex(t) for t in good), 8.0, float("inf"), *[None] * len(bad)]
    df = spark.createDataFrame(enumerate(texts), "k int, t string")
    assert [r.d for r in df.select("k", parse_double(F.col("t")).alias("d")).orderBy("k").collect()] == want
    line = F.concat_ws(",", *[F.when(F.lit(name in ("adprice", "adxrate", "pw")), F.col("t")).otherwise("") for name in LOG_FIELDS]).alias("line")
    rows = parse_log(df.select("k", line), keep=("k",)).orderBy("k").collect()
    assert [(r.adprice, r.adxrate, r.pw) for r in rows] == [(w or 0.0, w or 0.0, 0) for w in want]
    errors = {r.column: r.bad for r in parse_errors(df.select(line)).collect() if r.bad}
    assert errors == {"adprice": len(bad), "adxrate": len(bad), "pw": len(texts)}


def test_an_empty_app_id_in_the_dictionary_gives_a_tag(spark):
    log = normalize_log(spark.createDataFrame([("", "", "a"), ("x", "", "b")], "appid string, appname string, imei string"))
    names = spark.createDataFrame([("", "Nameless")], "appid string, appname string")
    assert [tuple(r) for r in tag_counts(log, taggers=["app"], names=names).collect()] == [("APPNameless", 1)]


def test_mixed_longitude_columns(spark, tmp_out):
    path = os.path.join(tmp_out, "log")
    for name, value in (("long", "100.1"), ("longT", "100.2"), ("long", "100.3")):
        spark.createDataFrame([("s", value)], f"sessionid string, {name} string").write.mode("append").parquet(path)
    assert sorted(r.long for r in read_log(spark, path).select("long").collect()) == ["100.1", "100.2", "100.3"]


def test_text_is_parsed_without_a_shuffle(spark, tmp_out):
    with open(os.path.join(tmp_out, "a.log"), "w") as f:
        f.write(",".join(["x"] * 85) + "\nshort\n")
    plan = parse_log(read_raw_text(spark, tmp_out))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("FileScan") == 1


def test_a_later_batch_needs_the_state_before_it(spark, tmp_out):
    batch = spark.createDataFrame([("s", "a")], "sessionid string, imei string")
    empty = spark.createDataFrame([], "appid string, appname string")
    with pytest.raises(AnalysisException):
        process_batch(batch, 5, tmp_out, empty, spark.createDataFrame([], "word string"))


def test_geocoder_calls_are_spread_and_made_once(spark):
    points = spark.createDataFrame([(str(i), "1") for i in range(40)], "lat string, long string").coalesce(1)
    got = geocode_points(points, lambda lat, long: (200, lat)).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(int(r.lat) for r in got) == list(range(40)) and len({r.task for r in got}) > 1
    assert all(isinstance(r.fetched_at, datetime.datetime) for r in got)


def test_hourly_funnel_counts_late_events_in_their_hour(spark, tmp_out):
    rows = [("2026-03-01 05:59:59", 1, 3, 0), ("2026-03-01 05:00:00", 2, 0, 1), ("2026-02-27 05:10:00", 1, 1, 0), (None, 3, 0, 1)]
    (spark.createDataFrame(rows, "requestdate string, requestmode int, processnode int, iseffective int")
     .write.parquet(os.path.join(tmp_out, "adlog.parquet")))
    got = {r.hour: (r.raw_requests, r.valid_requests, r.ad_requests, r.impressions, r.clicks)
           for r in reports.funnel_by_hour(spark, tmp_out).collect()}
    assert got == {"2026-03-01 05": (1, 1, 1, 1, 0), "2026-02-27 05": (1, 0, 0, 0, 0), "": (0, 0, 0, 0, 1)}
