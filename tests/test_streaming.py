import os


from adpulse.operators.funnel import funnel_report
from adpulse.schema import AREA_KEYS
from adpulse.session import RunTables
from adpulse.sources.logs import normalize_log
from adpulse.streaming import area_funnel, ingest, profiles, users
from tests.helpers import assert_same_rows, spark_rows


def _log(spark, rows):
    cols = "sessionid string, provincename string, cityname string, requestmode int, processnode int, imei string, mac string"
    df = normalize_log(spark.createDataFrame(rows, cols))
    return df




def test_area_funnel_survives_restart(spark, tmp_out):
    land = os.path.join(tmp_out, "land")
    os.makedirs(land)
    # made-up events arriving in three batches, for the test
    batches = [
        [("a", "P", "C", 1, 3, "", ""), ("b", "P", "C", 1, 3, "", ""), ("b", "P", "C", 1, 3, "", "")],
        [("c", None, "C", 1, 2, "", ""), ("d", "P ", "C", 2, 0, "", "")],
        [("e", "P", "C", 1, 1, "", ""), ("f", "", "", 0, 4, "", "")],
    ]
    out, ckpt = os.path.join(tmp_out, "out"), os.path.join(tmp_out, "ckpt")
    everything = None
    for i, rows in enumerate(batches):
        df = _log(spark, rows)
        everything = df if everything is None else everything.unionByName(df)
        df.coalesce(1).write.parquet(os.path.join(land, f"b{i}"))
        for f in os.listdir(os.path.join(land, f"b{i}")):
            if f.startswith("part-"):
                os.link(os.path.join(land, f"b{i}", f), os.path.join(land, f"{i}-{f}"))
        got = area_funnel.run(spark, land + "/*.parquet", out, ckpt)
        assert_same_rows(spark_rows(got), spark_rows(funnel_report(everything, AREA_KEYS)))


def test_ingest_stream_counts_each_line_once(spark, tmp_out):
    land = os.path.join(tmp_out, "land")
    os.makedirs(land)
    good = ",".join(["s"] + [""] * 84)
    with open(os.path.join(land, "a.log"), "w") as fh:
        fh.write("\n".join([good, "short", good]) + "\n")
    out, q, ckpt = (os.path.join(tmp_out, n) for n in ("out", "q", "ckpt"))
    assert ingest.run(spark, land, out, q, ckpt).count() == 2
    with open(os.path.join(land, "b.log"), "w") as fh:
        fh.write(good + "\n")
    assert ingest.run(spark, land, out, q, ckpt).count() == 3
    assert ingest.run(spark, land, out, q, ckpt).count() == 3
    dropped = spark.read.parquet(q).collect()
    assert [(os.path.basename(r.file_name), r.line_no, r.field_count) for r in dropped] == [("a.log", 2, 1)]


def test_profiles_merge_users_across_batches(spark, tmp_out):
    land = os.path.join(tmp_out, "land")
    os.makedirs(land)
    names = spark.createDataFrame([], "appid string, appname string")
    stop = spark.createDataFrame([], "word string")
    state, ckpt = os.path.join(tmp_out, "state"), os.path.join(tmp_out, "ckpt")

    def add(i, rows):
        df = _log(spark, rows)
        df.coalesce(1).write.parquet(os.path.join(land, f"d{i}"))
        for f in os.listdir(os.path.join(land, f"d{i}")):
            if f.startswith("part-"):
                os.link(os.path.join(land, f"d{i}", f), os.path.join(land, f"{i}-{f}"))
        return {r.user_key: (r.ids, dict(r.tags)) for r in
                profiles.run(spark, land + "/*.parquet", state, ckpt, names, stop).collect()}

    first = add(0, [("1", "P", "C", 1, 1, "x", ""), ("2", "P", "C", 1, 1, "", "m")])
    assert set(first) == {"IM:X", "MC:M"}
    second = add(1, [("3", "P", "C", 1, 1, "y", "m")])
    # the new event links x's user? no: it links y and m, so m's user becomes IM:Y's
    assert set(second) == {"IM:X", "IM:Y"}
    assert second["IM:Y"][0] == ["IM:Y", "MC:M"] and second["IM:Y"][1]["ZPP"] == 2
    third = add(2, [("4", "P", "C", 1, 1, "x", "m")])
    assert set(third) == {"IM:X"}
    assert third["IM:X"][0] == ["IM:X", "IM:Y", "MC:M"] and third["IM:X"][1]["ZCC"] == 4


def test_user_audit_follows_merges(spark, tmp_out):
    land, state, ckpt = (os.path.join(tmp_out, n) for n in ("land", "state", "ckpt"))

    def deliver(rows):
        # made-up events: day, imei, mac
        df = normalize_log(spark.createDataFrame(rows, "requestdate string, imei string, mac string"))
        df.write.mode("append").parquet(land)
        return sorted(tuple(r) for r in users.run(spark, land, state, ckpt).collect())

    assert deliver([("2026-03-01 10:00:00", "b", ""), ("2026-03-01 11:00:00", "c", "m"), ("2026-03-01", "", "")]) == []
    second = [("2026-03-02", "IM:B", "IM:A", 1, 1, 3), ("2026-03-03", "IM:A", "IM:A", 2, 3, 5),
              ("2026-03-03", "IM:C", "IM:A", 2, 2, 5)]
    # two days at once: b meets m2, which a holds too; then a and m meet; repeats change nothing
    assert deliver([("2026-03-03 00:00:00", "a", "m"), ("2026-03-03 00:00:00", "a", "m"),
                    ("2026-03-02 23:00:00", "b", "m2"), ("2026-03-02 01:00:00", "a", "m2")]) == second
    assert deliver([("2026-03-04 00:00:00", "b", "m"), ("2026-03-04 00:00:00", "z", "")]) == second
    labels = {r.id: r.user_key for r in spark.read.parquet(state + "/labels/batch=2").collect()}
    assert labels == {"IM:A": "IM:A", "IM:B": "IM:A", "IM:C": "IM:A", "MC:M": "IM:A", "MC:M2": "IM:A", "IM:Z": "IM:Z"}


def test_known_ids_of_a_user_stay_out_of_the_search(spark, monkeypatch):
    searched = []
    search = users.connected_components
    monkeypatch.setattr(users, "connected_components", lambda e: searched.append(e.count()) or search(e))
    labels = spark.range(1000).selectExpr("format_string('MC:%04d', id) AS id", "'MC:0000' AS user_key")
    edges = spark.createDataFrame([("IM:A", "IM:A"), ("IM:A", "MC:0500")], "src string, dst string")
    with RunTables(spark) as tables:
        merged, _, _ = users.merge_users(labels, edges, tables)
        assert {(r.user_key, r["count"]) for r in merged.groupBy("user_key").count().collect()} == {("IM:A", 1001)}
    assert searched == [3]


def test_days_of_a_batch_move_numbers(spark, tmp_out, monkeypatch):
    kinds, store = {}, users.RunTables.store
    monkeypatch.setattr(users.RunTables, "store",
                        lambda self, df, name: kinds.update({name: {t for _, t in df.dtypes}}) or store(self, df, name))
    # made-up device ids for the test: the second day links the users of the first
    rows = [("2026-01-01", "a", ""), ("2026-01-01", "", "m"), ("2026-01-02", "a", "m")]
    users.process_batch(spark.createDataFrame(rows, "requestdate string, imei string, mac string"), 0, tmp_out)
    changes = spark.read.parquet(f"{tmp_out}/changes").select("day", "old_key", "new_key", "users_merged", "ids_before", "ids_after")
    assert sorted(tuple(r) for r in changes.collect()) == [("2026-01-02", "IM:A", "IM:A", 2, 1, 2), ("2026-01-02", "MC:M", "IM:A", 2, 1, 2)]
    labels = spark.read.parquet(f"{tmp_out}/labels").select("id", "user_key")
    assert sorted(tuple(r) for r in labels.collect()) == [("IM:A", "IM:A"), ("MC:M", "IM:A")]
    assert kinds["labels"] == kinds["moves"] == {"bigint"}
