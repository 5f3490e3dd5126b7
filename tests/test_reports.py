from adpulse.operators.outliers import hourly_outliers as find_outliers
from adpulse.plans import reports
from adpulse.sources.logs import normalize_log
from tests.helpers import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    (reports.area_funnel_exclusive, reports.AREA_FUNNEL_EXCLUSIVE_SQL),
    (reports.area_funnel_independent, reports.AREA_FUNNEL_INDEPENDENT_SQL),
    (reports.funnel_by_media_type, reports.FUNNEL_BY_MEDIA_TYPE_SQL),
    (reports.funnel_by_channel, reports.FUNNEL_BY_CHANNEL_SQL),
    (reports.funnel_by_os, reports.FUNNEL_BY_OS_SQL),
    (reports.funnel_by_network, reports.FUNNEL_BY_NETWORK_SQL),
    (reports.funnel_by_province, reports.FUNNEL_BY_PROVINCE_SQL),
    (reports.funnel_by_ad_slot, reports.FUNNEL_BY_AD_SLOT_SQL),
    (reports.area_rules_diff, reports.FUNNEL_RULES_DIFF_SQL),
    (reports.area_event_counts, reports.AREA_COUNTS_SQL),
]


def test_reports_match_sql(spark, sf_mid, odd_dir):
    for base in (sf_mid, odd_dir):
        con = duck(base)
        for query, sql in CASES:
            assert_same_rows(spark_rows(query(spark, base)), duck_rows(con, sql))


def test_exclusive_columns(spark, sf_small):
    df = reports.area_funnel_exclusive(spark, sf_small)
    assert [f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields] == [
        "provincename:string", "cityname:string", "raw_requests:bigint", "valid_requests:bigint",
        "ad_requests:bigint", "bids:bigint", "wins:bigint", "spend:double", "cost:double",
        "impressions:bigint", "clicks:bigint"]


def test_null_and_spaced_areas_are_their_own_groups(spark):
    from adpulse.operators.funnel import area_counts, funnel_report
    from adpulse.sources.logs import normalize_log
    # made-up events with missing, empty and space-padded area names, for the test
    rows = [("a", None, "C", 1, 3), ("b", "", "C", 1, 3), ("c", "X ", "C", 1, 2), ("d", "X", "C", None, None),
            ("d", "X", "C", None, None)]
    log = normalize_log(spark.createDataFrame(
        rows, "sessionid string, provincename string, cityname string, requestmode int, processnode int"))
    counts = {(r.provincename, r.cityname): r["count"] for r in area_counts(log).collect()}
    assert counts == {("", "C"): 2, ("X ", "C"): 1, ("X", "C"): 2}
    funnel = {(r.provincename, r.cityname): (r.raw_requests, r.valid_requests, r.ad_requests)
              for r in funnel_report(log, ["provincename", "cityname"]).collect()}
    assert funnel == {("", "C"): (2, 2, 2), ("X ", "C"): (1, 1, 0), ("X", "C"): (0, 0, 0)}


def test_hourly_outliers(spark, sf_mid, odd_dir):
    for base in (sf_mid, odd_dir):
        assert_same_rows(spark_rows(reports.hourly_outliers(spark, base)), duck_rows(duck(base), reports.HOURLY_OUTLIERS_SQL))


def test_planted_outliers_are_found(spark):
    # 20 made-up hours with 10 requests each in p, but 40 in one and none in another; q sends 3 requests in all
    sent = {h: 10 for h in range(20)} | {5: 40, 7: 0}
    rows = [("p", f"2026-03-01 {h:02}:30:00", 1) for h, n in sent.items() for _ in range(n)]
    rows += [("q", "2026-03-01 07:00:00", 1)] * 3 + [("q", "2026-03-01 07:00:00", 2)] * 50 + [("p", "2026-03-01 25:00:00", 1)] * 50
    log = normalize_log(spark.createDataFrame(rows, "provincename string, requestdate string, requestmode int"))
    assert sorted(tuple(r) for r in find_outliers(log).collect()) == [
        ("p", "2026-03-01 05", 40, 10.0, 0.0), ("p", "2026-03-01 07", 0, 10.0, 0.0)]
