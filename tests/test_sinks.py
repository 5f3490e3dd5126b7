import json
import os

from pyspark.sql import functions as F

from adpulse.operators.funnel import funnel_report
from adpulse.plans import apps, reports
from adpulse.sources import sinks
from adpulse.sources.logs import normalize_log
from tests.helpers import assert_same_rows, part_files, spark_rows


def _funnel_rows(spark):
    cols = ("requestmode int, processnode int, iseffective int, isbilling int, isbid int, adorderid int, "
            "iswin int, winprice double, adpayment double")
    # made-up events covering each funnel rule, for the test
    rows = [(1, 1, 0, 0, 0, 0, 0, 0.0, 0.0), (1, 2, 1, 1, 1, 7, 0, 0.0, 0.0), (1, 3, 1, 1, 1, 7, 1, 2000.0, 1000.0),
            (1, 4, 1, 1, 1, 0, 1, 3000.0, 1500.0), (2, 0, 1, 1, 0, 0, 1, 500.0, 250.0),
            (3, 0, 1, 0, 0, 0, 1, 9000.0, 9000.0), (2, 0, 0, 1, 1, 7, 1, 9000.0, 9000.0)]
    df = spark.createDataFrame(rows, cols).withColumn("provincename", F.lit("P")).withColumn("cityname", F.lit("C"))
    return normalize_log(df.withColumn("sessionid", F.lit("s")))


def test_rule_sets_and_text_line(spark, tmp_out):
    log = _funnel_rows(spark)
    exc = funnel_report(log, ["provincename", "cityname"], "exclusive").collect()[0]
    assert (exc.raw_requests, exc.valid_requests, exc.ad_requests, exc.bids, exc.wins) == (3, 2, 1, 2, 2)
    assert (exc.spend, exc.cost, exc.impressions, exc.clicks) == (3.5, 1.75, 1, 1)
    ind = funnel_report(log, ["provincename", "cityname"], "independent").collect()[0]
    assert (ind.valid_requests, ind.ad_requests, ind.bids, ind.wins) == (3, 1, 2, 3)
    assert (ind.impressions, ind.clicks, ind.cost, ind.spend) == (1, 1, 2.75, 5.5)
    out = os.path.join(tmp_out, "text")
    sinks.write_report_text(funnel_report(log, ["provincename", "cityname"]), out, keys=["provincename", "cityname"])
    lines = [line for f in part_files(out) for line in open(f).read().splitlines()]
    assert lines == ["P,C,3.0,2.0,1.0,2.0,2.0,3.5,1.75,1.0,1.0"]


def test_null_key_prints_null(spark):
    report = spark.createDataFrame([(None, 3, 1e7)], "appname string, n bigint, spend double")
    assert sinks.report_lines(report, ["appname"]).collect()[0].value == "null,3.0,1.0E7"


def test_json_single_file(spark, sf_small, tmp_out):
    out = os.path.join(tmp_out, "json")
    reports.area_counts_json_job(spark, os.path.join(sf_small, "adlog.parquet"), out)
    files = part_files(out)
    assert len(files) == 1
    rows = [json.loads(line) for line in open(files[0])]
    total = sum(r["count"] for r in rows)
    assert total == spark.read.parquet(os.path.join(sf_small, "adlog.parquet")).count()


def test_jdbc_append_on_embedded_derby(spark, sf_small):
    url = "jdbc:derby:memory:adpulse_reports;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    log_path = os.path.join(sf_small, "adlog.parquet")
    reports.area_counts_db_job(spark, log_path, url, "AREA_COUNTS", props)
    want = reports.area_event_counts(spark, sf_small)
    back = spark.read.jdbc(url, "AREA_COUNTS", properties=props)
    assert_same_rows(spark_rows(back.select(want.columns)), spark_rows(want))
    reports.area_funnel_db_job(spark, log_path, url, "AREA_FUNNEL", props)
    reports.area_funnel_db_job(spark, log_path, url, "AREA_FUNNEL", props)
    funnel = reports.area_funnel_independent(spark, sf_small)
    back = spark.read.jdbc(url, "AREA_FUNNEL", properties=props)
    assert_same_rows(spark_rows(back.select(funnel.columns)), 2 * spark_rows(funnel))


class FileStore:
    """A key-value client that appends each set to a file (stands in for a remote store)."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"{os.getpid()}-{id(self)}.tsv")
        self.fh = open(self.path, "a")

    def set(self, key, value):
        self.fh.write(f"{key}\t{value}\n")

    def close(self):
        self.fh.close()


def test_push_and_upsert(spark, sf_small, tmp_out):
    folder = os.path.join(tmp_out, "kv")
    os.makedirs(folder)
    store = apps.load_app_dictionary_job(
        spark, os.path.join(sf_small, "app_dict_lines.parquet"), os.path.join(sf_small, "kv_snapshot.parquet"),
        os.path.join(tmp_out, "store"), connect=lambda: FileStore(folder))
    pushed = {}
    for name in os.listdir(folder):
        for line in open(os.path.join(folder, name)):
            k, v = line.rstrip("\n").split("\t", 1)
            pushed[k] = v
    names = {r.appid: r.appname for r in apps.app_dictionary(spark, sf_small).collect()}
    assert pushed == names
    stored = {r.key: r.value for r in store.collect()}
    assert all(stored[k] == v for k, v in names.items())
    old = spark.read.parquet(os.path.join(sf_small, "kv_snapshot.parquet")).collect()
    assert all(stored[r.key] == r.value for r in old if r.key not in names)


def test_profiles_json_sorted(spark, tmp_out):
    profiles = spark.createDataFrame([("A", ["B", "A"], {"z": 1, "a": 2})],
                                     "user_key string, ids array<string>, tags map<string,bigint>")
    out = os.path.join(tmp_out, "profiles")
    sinks.write_profiles(profiles, out)
    lines = [line for f in part_files(out) for line in open(f).read().splitlines() if line]
    line = json.loads(lines[0])
    assert line["ids"] == ["A", "B"] and list(line["tags"]) == ["a", "z"]


def test_profiles_job_from_text_files(spark, sf_small, tmp_out):
    from adpulse.plans import tags
    dict_file = os.path.join(tmp_out, "apps.tsv")
    stop_file = os.path.join(tmp_out, "stop.txt")
    lines = spark.read.parquet(os.path.join(sf_small, "app_dict_lines.parquet")).orderBy("line_no").collect()
    with open(dict_file, "w") as fh:
        fh.write("\n".join(r.line for r in lines) + "\n")
    words = spark.read.parquet(os.path.join(sf_small, "stopword_lines.parquet")).orderBy("line_no").collect()
    with open(stop_file, "w") as fh:
        fh.write("\n".join(r.word for r in words) + "\n")
    out = os.path.join(tmp_out, "profiles")
    tags.user_profiles_job(spark, os.path.join(sf_small, "adlog.parquet"), dict_file, stop_file, out)
    records = [json.loads(line) for f in part_files(out) for line in open(f).read().splitlines() if line]
    want = tags.user_profiles(spark, sf_small)
    got = {(r["user_key"], tuple(r["ids"]), tuple(sorted(r["tags"].items()))) for r in records}
    assert all(list(r["tags"]) == sorted(r["tags"]) for r in records)
    exp = {(r.user_key, tuple(r.ids), tuple(sorted(r.tags.items()))) for r in want.collect()}
    assert got == exp


def test_row_level_lookups(spark):
    from adpulse.operators.apps import resolve_app_name
    from adpulse.operators.geo import with_districts
    log = normalize_log(spark.createDataFrame(
        [("1", "a1", "", "39.90", "116.38"), ("2", "a9", "", "abc", "1"), ("3", "a1", "Own", "39.90", "116.38")],
        "sessionid string, appid string, appname string, lat string, long string"))
    names = spark.createDataFrame([("a1", "Reader")], "appid string, appname string")
    got = {r.sessionid: r.appname for r in resolve_app_name(log, names).collect()}
    assert got == {"1": "Reader", "2": "unknown", "3": "Own"}
    cells = spark.createDataFrame([("wx4fbr96", "A,B,,A")], "key string, value string")
    placed = {r.sessionid: (r.geohash, r.districts) for r in with_districts(log, cells).collect()}
    assert placed == {"1": ("wx4fbr96", ["A", "B"]), "2": (None, None), "3": ("wx4fbr96", ["A", "B"])}
