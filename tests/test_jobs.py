"""Path-to-path jobs: each writes its sink, and what it wrote equals the query's rows."""

import os

from adpulse.plans import apps, geo, ingest, reports, tags
from adpulse.sources.sinks import report_lines
from tests.helpers import assert_same_rows, part_files, spark_rows


def _lines(path):
    return sorted(line for f in part_files(path) for line in open(f).read().splitlines())


def _expected(df, keys):
    return sorted(r.value for r in report_lines(df, keys).collect())


def test_text_reports(spark, sf_small, tmp_out):
    t = lambda name: os.path.join(sf_small, f"{name}.parquet")
    out = os.path.join(tmp_out, "area")
    reports.area_funnel_text_job(spark, t("adlog"), out)
    assert _lines(out) == _expected(reports.area_funnel_exclusive(spark, sf_small), ["provincename", "cityname"])
    out = os.path.join(tmp_out, "lines")
    ingest.area_funnel_from_lines_job(spark, t("adlog_lines"), out)
    assert _lines(out) == _expected(ingest.area_funnel_from_lines(spark, sf_small), ["provincename", "cityname"])
    out = os.path.join(tmp_out, "apps")
    apps.app_funnel_text_job(spark, t("adlog_lines"), t("app_dict_lines"), out)
    assert _lines(out) == _expected(apps.app_funnel_from_lines(spark, sf_small), ["appname"])
    out = os.path.join(tmp_out, "store")
    apps.app_funnel_store_text_job(spark, t("adlog_lines"), t("kv_snapshot"), out)
    got = _lines(out)
    assert got == _expected(apps.app_funnel_from_store(spark, sf_small), ["appname"])
    assert any(line.startswith("null,") for line in got)


class CallLog:
    """A key-value client writing each set to a file (stands in for a remote store)."""

    def __init__(self, folder):
        self.fh = open(os.path.join(folder, f"{os.getpid()}-{id(self)}.tsv"), "a")

    def set(self, key, value):
        self.fh.write(f"{key}\t{value}\n")

    def close(self):
        self.fh.close()


def test_geo_jobs(spark, sf_small, tmp_out):
    t = lambda name: os.path.join(sf_small, f"{name}.parquet")
    quarantine = os.path.join(tmp_out, "failed")
    geo.quarantine_responses_job(spark, t("geo_responses"), quarantine)
    assert spark.read.parquet(quarantine).count() == geo.failed_responses(spark, sf_small).count()

    pushed = os.path.join(tmp_out, "pushed")
    os.makedirs(pushed)

    asked = os.path.join(tmp_out, "asked")
    os.makedirs(asked)

    # made-up geocoder answer for every point asked, for the test
    def fetch(lat, long):
        with open(os.path.join(asked, f"{os.getpid()}.txt"), "a") as fh:
            fh.write(f"{lat},{long}\n")
        return 200, 'renderReverse&&renderReverse({"result":{"business":"NEW"}})'

    store = geo.business_store_job(spark, t("adlog"), t("geo_responses"), t("kv_snapshot"),
                                   os.path.join(tmp_out, "store"), fetch=fetch,
                                   connect=lambda: CallLog(pushed))
    missing = geo.points_missing_response(spark, sf_small).count()
    before = geo.cell_dictionary(spark, sf_small).count()
    values = {r.key: r.value for r in store.collect()}
    sent = {}
    for name in os.listdir(pushed):
        for line in open(os.path.join(pushed, name)):
            k, v = line.rstrip("\n").split("\t", 1)
            sent[k] = v
    assert all(values[k] == v for k, v in sent.items())
    assert len(sent) >= before
    calls = [line for name in os.listdir(asked) for line in open(os.path.join(asked, name)).read().split()]
    assert len(calls) == len(set(calls)) == missing
    if missing:
        assert "NEW" in set(sent.values())


def test_command_line_runs_a_job(sf_small, tmp_out):
    import json
    import subprocess
    import sys
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = os.path.join(tmp_out, "cli-counts")
    subprocess.run([sys.executable, "-m", "adpulse", "--master", "local[2]", "area-counts-json",
                    "--log", os.path.join(sf_small, "adlog.parquet"), "--out", out],
                   cwd=root, check=True, timeout=600, capture_output=True)
    rows = [json.loads(line) for f in part_files(out) for line in open(f).read().splitlines() if line]
    assert len(part_files(out)) == 1 and sum(r["count"] for r in rows) > 0


def test_jobs_read_text_files(spark, sf_small, tmp_out):
    t = lambda name: os.path.join(sf_small, f"{name}.parquet")
    logs, dictionary, stop = (os.path.join(tmp_out, n) for n in ("logs", "apps.tsv", "stop.txt"))
    spark.read.parquet(t("adlog_lines")).select("line").write.text(logs)

    def write(path, table, column):
        rows = spark.read.parquet(t(table)).orderBy("line_no").collect()
        with open(path, "w") as fh:
            fh.writelines(r[column] + "\n" for r in rows)

    write(dictionary, "app_dict_lines", "line")
    write(stop, "stopword_lines", "word")
    for job, inputs, query, keys in (
            (ingest.area_funnel_from_lines_job, [logs], ingest.area_funnel_from_lines, ["provincename", "cityname"]),
            (apps.app_funnel_text_job, [logs, dictionary], apps.app_funnel_from_lines, ["appname"]),
            (apps.app_funnel_store_text_job, [logs, t("kv_snapshot")], apps.app_funnel_from_store, ["appname"])):
        out = os.path.join(tmp_out, job.__name__)
        job(spark, *inputs, out, text=True)
        assert _lines(out) == _expected(query(spark, sf_small), keys)
    store = apps.load_app_dictionary_job(spark, dictionary, t("kv_snapshot"), os.path.join(tmp_out, "store"), text=True)
    assert_same_rows(spark_rows(store), spark_rows(apps.store_after_app_load(spark, sf_small)))

    # the dictionary edition with the id in the first field gives the same profiles
    moved = os.path.join(tmp_out, "moved.tsv")
    with open(dictionary) as old, open(moved, "w") as new:
        for line in old:
            f = line.rstrip("\n").split("\t")
            new.write("\t".join([f[4], *f[1:]] if len(f) > 4 else f) + "\n")
    out = os.path.join(tmp_out, "profiles")
    tags.user_profiles_job(spark, t("adlog"), moved, stop, out, t("kv_snapshot"), fmt="parquet", dict_id_field=0)
    got = spark_rows(spark.read.parquet(out))
    assert_same_rows(got, spark_rows(tags.user_profiles_with_business(spark, sf_small)))


def test_business_tags_only_add_to_profiles(spark, sf_small):
    plain = {r.user_key: (r.ids, r.tags) for r in tags.user_profiles(spark, sf_small).collect()}
    rich = {r.user_key: (r.ids, r.tags) for r in tags.user_profiles_with_business(spark, sf_small).collect()}
    assert any(t.startswith("BS") for _, found in rich.values() for t in found)
    assert plain == {k: (ids, {t: n for t, n in found.items() if not t.startswith("BS")}) for k, (ids, found) in rich.items()}
