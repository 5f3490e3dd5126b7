from adpulse.operators import apps as ops
from adpulse.plans import apps, reports
from adpulse.sources import dictionaries
from tests.helpers import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    (apps.app_dictionary, apps.APP_DICT_SQL),
    (apps.dictionary_conflicts, apps.APP_DICT_CONFLICTS_SQL),
    (apps.store_after_app_load, apps.LOAD_APP_DICT_SQL),
    (apps.app_funnel_typed, apps.APP_FUNNEL_TYPED_SQL),
    (apps.app_funnel_from_lines, apps.APP_FUNNEL_FROM_LINES_SQL),
    (apps.app_funnel_from_store, apps.APP_FUNNEL_FROM_STORE_SQL),
    (apps.app_name_resolution, apps.APP_NAME_RESOLUTION_SQL),
    (apps.app_name_coverage, apps.APP_NAME_COVERAGE_SQL),
    (apps.app_area_funnel, apps.APP_AREA_FUNNEL_SQL),
]


def test_app_queries_match_sql(spark, sf_mid, odd_dir):
    for base in (sf_mid, odd_dir):
        con = duck(base)
        for query, sql in CASES:
            assert_same_rows(spark_rows(query(spark, base)), duck_rows(con, sql))


def _log(spark, rows):
    from pyspark.sql import functions as F
    from adpulse.sources.logs import normalize_log
    df = spark.createDataFrame(rows, "appid string, appname string, requestmode int, processnode int")
    return normalize_log(df.withColumn("sessionid", F.lit("s")))


def test_names_last_listing_wins(spark):
    # made-up dictionary lines and events for the test
    lines = spark.createDataFrame(
        [(1, "1\tOld\tp\tc\tapp1"), (2, "2\tReader\tp\tc\tapp1\t1.0"), (3, "3\tShort\tp"), (4, "")],
        "line_no long, line string")
    names = dictionaries.parse_app_dict(lines)
    assert sorted(map(tuple, names.collect())) == [("app1", "Reader")]
    log = _log(spark, [("app1", "Own", 1, 1), ("app1", "", 1, 2), ("app9", "", 1, 3), ("", "", 1, 3),
                       (None, None, 1, 1)])
    typed = {r.appname: r.raw_requests for r in ops.app_report(log, names, "unknown").collect()}
    assert typed == {"Own": 1, "Reader": 1, "unknown": 1}
    stored = {r.appname: r.raw_requests for r in ops.app_report(log, names, None).collect()}
    assert stored == {"Own": 1, "Reader": 1, None: 1}
    cov = ops.name_coverage(log, names).collect()[0].asDict()
    assert cov == {"dropped": 2, "named": 1, "hit": 1, "miss": 1}
    conflicts = ops.dictionary_conflicts(dictionaries.app_dict_entries(lines)).collect()
    assert [(r.appid, r.listings, r.names, r.current) for r in conflicts] == [
        ("app1", 2, ["Old", "Reader"], "Reader")]


def test_text_dictionary_layouts(spark, tmp_out):
    import os
    from adpulse.sources.dictionaries import read_app_dict, read_stopwords
    # made-up dictionary and stop-word files for the test
    path = os.path.join(tmp_out, "apps.tsv")
    with open(path, "w") as fh:
        fh.write("id0\tOld\tp\tc\tapp1\n\nid0\tNew\tp\tc\tapp1\t2.0\nid1\t Spaced\tp\tc\tapp2\nshort\tline\n")
    by_field4 = {r.appid: r.appname for r in read_app_dict(spark, path).collect()}
    assert by_field4 == {"app1": "New", "app2": " Spaced"}
    by_field0 = {r.appid: r.appname for r in read_app_dict(spark, path, key_index=0).collect()}
    assert by_field0 == {"id0": "New", "id1": " Spaced"}
    stop_path = os.path.join(tmp_out, "stop.txt")
    with open(stop_path, "w") as fh:
        fh.write("about\nAbout\nabout\nmusic \n\n")
    assert sorted(r.word for r in read_stopwords(spark, stop_path).collect()) == ["", "About", "about", "music "]


def test_funnel_with_totals(spark, sf_small, odd_dir):
    for base in (sf_small, odd_dir):
        rows = spark_rows(apps.funnel_with_totals(spark, base))
        assert_same_rows(rows, duck_rows(duck(base), apps.FUNNEL_WITH_TOTALS_SQL))
        by_area = [(*r[:2], *r[4:]) for r in rows if None not in r[:2] and r[2:4] == (None, None)]
        assert_same_rows(by_area, spark_rows(reports.area_funnel_exclusive(spark, base)))
        by_app = [(r[2], *r[4:]) for r in rows if r[2] and r[:2] == (None, None) and r[3] is None]
        assert_same_rows(by_app, spark_rows(apps.app_funnel_typed(spark, base)))
