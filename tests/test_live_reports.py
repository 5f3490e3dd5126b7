"""Live reports against a replay in plain Python, with restarts between deliveries."""

import random
from collections import defaultdict
from datetime import datetime, timedelta

from adpulse.schema import LOG_FIELDS
from adpulse.sources.logs import normalize_log
from adpulse.streaming import frequency_caps, windowed_funnel
from tests.helpers import assert_same_rows, spark_rows

START = datetime(2026, 3, 1)
DAY = timedelta(hours=24)


def _line(date, **fields):
    row = dict.fromkeys(LOG_FIELDS, "") | {"requestdate": date} | fields
    return ",".join(row[c] for c in LOG_FIELDS)


def _made_up_files(seed):
    """Lines of hourly files: events of the hour, late ones of up to three days before, and unusable dates."""
    rng = random.Random(seed)
    files = []
    for hour in range(0, 120, 6):
        dates = [START + timedelta(hours=hour - rng.choice([0, 0, 0, 20, 30, 72]), seconds=rng.randrange(3600)) for _ in range(30)]
        files.append((f"log-{hour:03}", [str(d) for d in dates] + ["", "2026-02-30 10:00:00", "2026-03-01"]))
    return files


def test_each_hour_is_issued_once_and_late_events_are_set_aside(spark, tmp_out):
    files = _made_up_files(1)
    land, state, ckpt = (f"{tmp_out}/{n}" for n in ("land", "state", "ckpt"))
    issued = []
    for delivery in (files[:1], files[1:9], files[9:], []):
        if delivery:
            lines = [(name, k, _line(d, requestmode="1", processnode="1")) for name, dates in delivery for k, d in enumerate(dates)]
            spark.createDataFrame([*lines, (delivery[0][0], 99, "short")], windowed_funnel.LINES).repartition("file_name").write.mode("append").parquet(land)
        windowed_funnel.run(spark, land, state, ckpt)
        issued.append({r.hour: r.raw_requests for r in windowed_funnel.issued(spark, state).collect()})
    assert len(issued[0]) < len(issued[1]) < len(issued[2])
    assert issued[0].items() <= issued[1].items() <= issued[2].items() and issued[2] == issued[3]

    latest, counted, aside = None, defaultdict(int), []
    for name, dates in files:
        seen = []
        for text in dates:
            try:
                date = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                aside.append((name, text))
                continue
            seen.append(date)
            if latest and date.replace(minute=0, second=0) + timedelta(hours=1) <= latest - DAY:
                aside.append((name, text))
            else:
                counted[text[:13]] += 1
        latest = max([*seen, latest or seen[0]])
    assert {r.hour: r.raw_requests for r in windowed_funnel.issued(spark, state, closed=True).collect()} == counted
    assert sorted((r.file_name, r.requestdate) for r in windowed_funnel.set_aside(spark, state).collect()) == sorted(aside)


def test_late_events_are_found_without_a_shuffle_of_all_lines(spark, tmp_out, monkeypatch):
    write, plans = windowed_funnel.write_snapshot, {}

    def planned(table, root, batch):
        write(table, root, batch)
        plans[root.rpartition("/")[2]] = table._jdf.queryExecution().executedPlan().toString()

    monkeypatch.setattr(windowed_funnel, "write_snapshot", planned)
    land, state, ckpt = (f"{tmp_out}/{n}" for n in ("land", "state", "ckpt"))
    # made-up lines: a late one that comes twice, an undated one, a short one and a missing one
    late = _line("2026-03-01 10:00:00", sessionid="late", winprice="1.5", requestmode="x")
    rows = [("a", k, _line("2026-03-05 10:00:00", sessionid=f"{k * k:x}")) for k in range(2000)]
    rows += [("b", 1, late), ("b", 1, late), ("b", 2, _line("", sessionid="undated")), ("b", 3, "short"), ("b", 4, None)]
    spark.createDataFrame(rows, windowed_funnel.LINES).repartition("file_name").write.parquet(land)
    broadcast_up_to = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")  # less than the lines take, more than the cut-offs
    try:
        windowed_funnel.run(spark, land, state, ckpt)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_up_to)
    aside = windowed_funnel.set_aside(spark, state)
    assert aside.columns == ["file_name", *LOG_FIELDS, "cut_off"]
    assert sorted((r.file_name, r.sessionid, r.winprice, r.requestmode, str(r.cut_off)) for r in aside.collect()) == [
        *[("b", "late", 1.5, 0, "2026-03-04 10:00:00")] * 2, ("b", "undated", 0.0, 0, "2026-03-04 10:00:00")]
    assert "BroadcastHashJoin" in plans["aside"] and "SortMergeJoin" not in plans["aside"]


def _replay(events, limit):
    """Capped periods from all impressions of each id and advertiser."""
    seen, out = defaultdict(list), []
    for imei, advertiser, date in events:
        seen[f"IM:{imei.upper()}", advertiser].append(datetime.fromisoformat(date))
    for key, times in seen.items():
        times.sort()
        periods = []
        for first, last in zip(times, times[limit - 1:]):
            if first + DAY > last:
                if periods and last <= periods[-1][1]:
                    periods[-1][1] = max(periods[-1][1], first + DAY)
                else:
                    periods.append([last, first + DAY])
        out += [(*key, a.isoformat(), b.isoformat()) for a, b in periods]
    return out


def test_caps_equal_a_replay_and_old_impressions_are_forgotten(spark, tmp_out):
    rng = random.Random(4)
    events = sorted(((rng.choice("abc"), rng.choice([1, 2]), str(START + timedelta(hours=rng.randrange(0, 400, 4)))) for _ in range(220)),
                    key=lambda e: e[2])
    # a period that ends in the very second in which it is continued
    events += [("z", 1, str(START + timedelta(days=d))) for d in (20, 20, 20, 21, 21, 21)]
    for limit in (3, 1):
        land, state, ckpt = (f"{tmp_out}/{n}{limit}" for n in ("land", "state", "ckpt"))
        for low, high in ((0, 60), (60, 61), (61, 150), (150, 222), (222, 226)):
            rows = [(*e, 2, 1) for e in events[low:high]]
            normalize_log(spark.createDataFrame(rows, "imei string, advertisersid int, requestdate string, requestmode int, iseffective int")) \
                .write.mode("append").parquet(land)
            got = frequency_caps.run(spark, land, state, ckpt, limit)
            assert_same_rows(spark_rows(got), _replay(events[:high], limit))
    recent = spark.read.parquet(f"{tmp_out}/state3/recent/batch=4").collect()
    assert {(r.id, str(r.seen_at)) for r in recent} == {("IM:Z", "2026-03-22 00:00:00")} and len(recent) == 2
    assert [r.id for r in frequency_caps.capped_now(spark, f"{tmp_out}/state3").collect()] == ["IM:Z"]
