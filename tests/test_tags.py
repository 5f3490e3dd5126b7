from pyspark.sql import functions as F

from adpulse.operators.tagging import tag_counts
from adpulse.plans import tags
from adpulse.sources.logs import normalize_log
from tests.helpers import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    (tags.ad_slot_tag_counts, tags.AD_SLOT_TAGS_SQL),
    (tags.channel_tag_counts, tags.CHANNEL_TAGS_SQL),
    (tags.app_tag_counts, tags.APP_TAGS_SQL),
    (tags.device_tag_counts, tags.DEVICE_TAGS_SQL),
    (tags.area_tag_counts, tags.AREA_TAGS_SQL),
    (tags.keyword_tag_counts, tags.KEYWORD_TAGS_SQL),
    (tags.business_tag_counts, tags.BUSINESS_TAGS_SQL),
    (tags.event_tag_counts, tags.EVENT_TAGS_SQL),
    (tags.primary_id_profiles, tags.PRIMARY_ID_PROFILES_SQL),
]


def test_tag_queries_match_sql(spark, sf_mid, odd_dir):
    for base in (sf_mid, odd_dir):
        con = duck(base)
        for query, sql in CASES:
            assert_same_rows(spark_rows(query(spark, base)), duck_rows(con, sql))


def test_user_tags_match_sql(spark, sf_small, odd_dir):
    for base in (sf_small, odd_dir):
        con = duck(base)
        want = duck_rows(con, tags.USER_TAG_COUNTS_SQL)
        got = spark_rows(tags.user_tag_counts(spark, base))
        assert_same_rows(got, want)
        profiles = tags.user_profiles(spark, base).collect()
        flat = [(p.user_key, t, c) for p in profiles for t, c in p.tags.items()]
        assert_same_rows(flat, want)
        for p in profiles:
            assert p.ids == sorted(set(p.ids)) and p.user_key == p.ids[0]
        audience = {r.tag: (r.users, r.events) for r in tags.tag_audience_sizes(spark, base).collect()}
        events = {r.tag: r.events for r in tags.event_tag_counts(spark, base).collect()}
        assert {t: e for t, (_, e) in audience.items()} == events


def test_hand_tags(spark):
    cols = ("sessionid string, imei string, adspacetype int, adspacetypename string, "
            "adplatformproviderid int, client int, device string, networkmannername string, "
            "ispname string, provincename string, cityname string, keywords string, appid string, appname string")
    # made-up events for the test
    rows = [("1", "x", 3, "banner", 100001, 2, "m1", "Wifi", "联通", "P", "", " music |music|car|football|about|家庭教育",
             "a1", ""),
            ("2", "y", 0, "", 0, 0, "", "", "", "", "", "", "", ""),
            ("3", "z", 123, "", -1, 9, "", "4g", " 移动", "", "", "", "a2", "Named"),
            ("4", "", 9, "", 0, 0, "", "", "", "", "", "", "", "")]
    log = normalize_log(spark.createDataFrame(rows, cols))
    names = spark.createDataFrame([("a1", "Reader"), ("a2", "Other")], "appid string, appname string")
    stop = spark.createDataFrame([("about",), ("music ",)], "word string")
    got = {(r.tag, r["count"]) for r in tag_counts(log, (), names=names, stop=stop).collect()}
    assert got == {("LC03", 1), ("LNbanner", 1), ("CN100001", 1), ("D00010002", 1), ("DNm1", 1),
                   ("D00020001", 1), ("D00030002", 1), ("ZPP", 1), ("Kmusic", 1), ("K家庭教育", 1),
                   ("APPReader", 1), ("D00010004", 2), ("D00020005", 1), ("D00030004", 2),
                   ("LC123", 1), ("D00020002", 1)}
    per_session = tag_counts(log.withColumn("k", F.col("sessionid")), ["k"], names=names, stop=stop)
    assert per_session.where(F.col("k") == "4").count() == 0


def test_drop_stop_words_is_exact(spark):
    from adpulse.operators.tagging import drop_stop_words
    # made-up keywords and stop words for the test
    words = spark.createDataFrame([("about",), ("About",), ("music",), ("music ",), ("news",)], "word string")
    stop = spark.createDataFrame([("about",), ("music ",), ("",)], "word string")
    assert sorted(r.word for r in drop_stop_words(words, stop).collect()) == ["About", "music", "news"]
