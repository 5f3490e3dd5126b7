import math
from collections import defaultdict

import pytest

from adpulse.functions.ids import device_ids_sql, primary_device_id
from adpulse.functions.times import moment
from adpulse.operators import audience as ops
from adpulse.operators import reach
from adpulse.operators.sessions import user_sessions
from adpulse.plans import audience as plans
from adpulse.sources.logs import normalize_log
from tests.helpers import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    (plans.advertiser_frequency, plans.ADVERTISER_FREQUENCY_SQL),
    (plans.click_attribution, plans.CLICK_ATTRIBUTION_SQL),
    (plans.clicker_tag_index, plans.CLICKER_TAG_INDEX_SQL),
    (plans.device_id_sharing, plans.DEVICE_ID_SHARING_SQL),
    (plans.user_sessions, plans.USER_SESSIONS_SQL),
    (plans.split_giant_users, plans.SPLIT_USERS_SQL),
    (plans.audience_overlap, plans.AUDIENCE_OVERLAP_SQL),
]


def test_audience_queries_match_sql(spark, sf_small, odd_dir):
    for base in (sf_small, odd_dir):
        con = duck(base)
        for query, sql in CASES:
            assert_same_rows(spark_rows(query(spark, base)), duck_rows(con, sql))


def _events(spark, rows):
    """Made-up events: device id, advertiser, mode, time and session."""
    log = normalize_log(spark.createDataFrame(
        [(*r, 1) for r in rows],
        "imei string, mac string, advertisersid int, requestmode int, requestdate string, sessionid string, iseffective int"))
    return log.withColumn("primary_id", primary_device_id())


def test_clicks_take_the_latest_earlier_impression(spark):
    events = _events(spark, [
        ("a", "", 1, 2, "2026-03-01 10:00:00", "i1"),
        ("b", "", 1, 2, "2026-03-02 09:00:00", "i2"),
        ("b", "", 1, 2, "2026-03-02 11:00:00", "i3"),
        ("b", "", 1, 2, "", "undated"),
        ("a", "", 1, 3, "2026-03-02 08:00:00", "yesterday"),
        ("a", "", 1, 3, "2026-03-02 11:00:00", "same second"),
        ("a", "", 1, 3, "2026-03-02 11:00:00", "same second"),
        ("b", "", 1, 3, "2026-03-05 00:00:00", "days later"),
        ("b", "", 1, 3, "2026-02-28 00:00:00", "too early"),
        ("b", "", 1, 3, "", "undated click"),
        ("b", "", 2, 3, "2026-03-05 00:00:00", "other advertiser"),
        ("c", "", 1, 3, "2026-03-05 00:00:00", "other user"),
    ])
    labels = spark.createDataFrame([("IM:A", "IM:A"), ("IM:B", "IM:A"), ("IM:C", "IM:C")], "id string, user_key string")
    got = sorted((r.sessionid, r.impression_date) for r in ops.click_attribution(events, labels).collect())
    assert got == [
        ("days later", "2026-03-02 11:00:00"), ("other advertiser", None), ("other user", None),
        ("same second", "2026-03-02 11:00:00"), ("same second", "2026-03-02 11:00:00"),
        ("too early", None), ("undated click", None), ("yesterday", "2026-03-01 10:00:00")]


def test_lookalikes_rank_by_shared_tags(spark):
    # made-up users: u1 and u2 clicked, u3 shares their rare tag, u4 does not
    tags = spark.createDataFrame([("u1", "all"), ("u1", "rare"), ("u2", "all"), ("u2", "rare"), ("u3", "all"),
                                  ("u3", "rare"), ("u4", "all"), ("u4", "other")], "user_key string, tag string")
    labels = spark.createDataFrame([(u, u) for u in ("u1", "u2", "u3", "u4")], "id string, user_key string")
    clickers = spark.createDataFrame([("u1",), ("u2",)], "user_key string")
    got = ops.lookalike_users(tags, clickers, labels).collect()
    assert [(r.user_key, r.tags) for r in got] == [("u3", 2), ("u4", 2)]
    weight = lambda clicked, users: math.log((clicked + 1) / 4 / ((users + 1) / 6))
    assert math.isclose(got[0].score, (weight(2, 4) + weight(2, 3)) / 2)
    assert ops.lookalike_users(tags, clickers.limit(0), labels).count() == 0


def test_lookalikes_cover_everyone_who_did_not_click(spark, sf_small):
    got = plans.lookalike_users(spark, sf_small).collect()
    advertiser = got[0].advertisersid
    users = duck(sf_small).execute(
        f"SELECT user_key, bool_or(requestmode = 3 AND iseffective = 1 AND advertisersid = {advertiser}) "
        f"FROM ({plans._USER_EVENTS_SQL}) GROUP BY user_key").fetchall()
    assert sorted(r.user_key for r in got) == sorted(u for u, clicked in users if not clicked)
    assert [r.score for r in got] == sorted((r.score for r in got), reverse=True)


def test_win_price_quantiles_are_close_in_rank(spark, sf_mid, odd_dir):
    for base in (sf_mid, odd_dir):
        prices = {}
        for platform, slot, price in duck(base).execute(
                "SELECT coalesce(adplatformproviderid, 0), coalesce(adspacetype, 0), coalesce(winprice, 0) / 1000 FROM adlog "
                "WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND NOT isnan(coalesce(winprice, 0))").fetchall():
            prices.setdefault((platform, slot), []).append(price)
        got = plans.win_price_quantiles(spark, base).collect()
        assert {(r.adplatformproviderid, r.adspacetype): r.wins for r in got} == {k: len(v) for k, v in prices.items()}
        for r in got:
            paid = prices[r.adplatformproviderid, r.adspacetype]
            for share, price in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
                assert price in paid
                assert sum(p < price for p in paid) <= (share + 0.01) * len(paid)
                assert sum(p <= price for p in paid) >= (share - 0.01) * len(paid)


def test_visits_end_after_more_than_half_an_hour(spark):
    day = "2026-03-0"
    times = {"a": ["1 10:00:00", "1 10:30:00", "1 11:00:01", "1 23:45:00", "2 00:15:00", "2 00:15:00", "2 00:45:00", "3 12:00:00"],
             "b": ["1 10:15:00"]}
    events = _events(spark, [(i, "", 1, 2, day + t, "s") for i, ts in times.items() for t in ts] + [("a", "", 1, 3, "2026-02-30 10:00:00", "no such day")])
    labels = spark.createDataFrame([("IM:A", "IM:A"), ("IM:B", "IM:A")], "id string, user_key string")
    got = user_sessions(events.withColumn("moment", moment(events["requestdate"])), labels).collect()
    assert sorted((str(r.started)[8:], str(r.ended)[8:], r.events, r.impressions) for r in got) == [
        ("01 10:00:00", "01 10:30:00", 3, 3), ("01 11:00:01", "01 11:00:01", 1, 1), ("01 23:45:00", "02 00:45:00", 4, 4),
        ("03 12:00:00", "03 12:00:00", 1, 1)]


def test_removal_effect_of_a_chain_solved_by_hand(spark):
    # paths of one made-up advertiser: 7 -> click, 7 -> 8 -> click, 8 -> lost
    rows = [("a", 7, 2, "1"), ("a", 0, 3, "2"), ("a", 7, 2, "3"), ("a", 8, 2, "4"), ("a", 0, 3, "5"), ("b", 8, 2, "1")]
    log = normalize_log(spark.createDataFrame([(i, p, m, f"2026-03-0{d} 10:00:00", 1) for i, p, m, d in rows],
                                              "imei string, adplatformproviderid int, requestmode int, requestdate string, iseffective int"))
    labels = spark.createDataFrame([("IM:A", "IM:A"), ("IM:B", "IM:B")], "id string, user_key string")
    steps = ops.channel_steps(log.withColumn("primary_id", primary_device_id()), labels)
    got = {r.adplatformproviderid: (r.impressions, r.removal_effect, r.clicks_lost) for r in ops.channel_removal_effect(steps).collect()}
    assert got == {7: (2, pytest.approx(0.75), pytest.approx(1.5)), 8: (2, pytest.approx(0.5), pytest.approx(1.0))}
    assert [(r.removal_effect, r.clicks_lost) for r in ops.channel_removal_effect(steps.where("target <> 'click'")).collect()] == [(None, None)] * 2


def test_channel_steps_equal_a_replay(spark, odd_dir):
    users = {r.id: r.user_key for r in plans.resolve_identities(spark, odd_dir).collect()}
    paths, want = defaultdict(list), defaultdict(int)
    for ids, *event in duck(odd_dir).execute(f"""
            SELECT {device_ids_sql()}, coalesce(advertisersid, 0), requestdate, requestmode = 3, coalesce(adplatformproviderid, 0)
            FROM adlog WHERE requestmode IN (2, 3) AND iseffective = 1 AND requestdate <> ''""").fetchall():
        if ids:
            paths[users[ids[0]], event[0]].append((event[1], event[2], 0 if event[2] else event[3]))
    for events in paths.values():
        at = "start"
        for _, click, platform in sorted(events):
            to = "click" if click else str(platform)
            want[at, to] += 1
            at = "start" if click else to
        if at != "start":
            want[at, "lost"] += 1
    steps = ops.channel_steps(plans._events(spark, odd_dir), plans.resolve_identities(spark, odd_dir))
    assert {(r.source, r.target): r.steps for r in steps.collect()} == want


def test_reach_over_days_is_exact_for_few_ids(spark, odd_dir):
    ids = defaultdict(set)
    for province, day, found in duck(odd_dir).execute(f"""
            SELECT coalesce(provincename, ''), substr(coalesce(requestdate, ''), 1, 10), {device_ids_sql()} FROM adlog""").fetchall():
        ids[province, day] |= set(found)
    days = sorted({d for _, d in ids})
    want = [(p, a, b, len(set().union(*(ids.get((p, d), set()) for d in days if a <= d <= b))), len(ids.get((p, a), set()) & ids.get((p, b), set())))
            for p in {p for p, _ in ids} for a in days for b in days if a <= b]
    assert_same_rows(spark_rows(plans.reach_over_any_days(spark, odd_dir)), want)


def test_reach_of_many_ids_stays_within_its_error(spark, tmp_out):
    rows = spark.range(120000).selectExpr("CAST(id AS STRING) AS imei", "'p' AS provincename",
                                          "explode(IF(id % 3 = 0, array('2026-03-01', '2026-03-02'), array('2026-03-02'))) AS requestdate")
    stored = f"{tmp_out}/days"
    sketches = reach.daily_sketches(normalize_log(rows))
    reach.add_days(sketches.where("day = '2026-03-01'"), stored)
    reach.add_days(sketches.where("day = '2026-03-02'"), stored)
    with pytest.raises(ValueError, match="stored already"):
        reach.add_days(sketches.where("day = '2026-03-02'"), stored)
    got = {(r.first_day[-1], r.last_day[-1]): (r.reach, r.returned) for r in reach.reach_over_days(reach.stored_days(spark, stored)).collect()}
    for days, united, both in (("11", 40000, 40000), ("12", 120000, 40000), ("22", 120000, 120000)):
        assert got[tuple(days)] == (pytest.approx(united, rel=0.05), pytest.approx(both, abs=0.05 * united))
