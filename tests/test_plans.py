"""Plan checks: no Python in the hot path, lookups broadcast after pre-aggregation."""

import re

from adpulse.operators.profiles import user_tag_counts
from adpulse.plans import apps, geo, identity, ingest, reports, tags
from adpulse.streaming import profiles as live_profiles
from adpulse.streaming.snapshots import write_snapshot


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation(spark, sf_small):
    queries = [reports.area_funnel_exclusive, reports.area_rules_diff, ingest.parsed_log, ingest.parse_errors,
               apps.app_funnel_typed, apps.app_funnel_from_store, geo.cell_dictionary, geo.failed_responses,
               identity.event_device_ids, identity.approx_reach_by_area, tags.event_tag_counts]
    for q in queries:
        plan = _plan(q(spark, sf_small))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, q.__name__


def test_app_names_join_after_pre_aggregation(spark, sf_small):
    plan = _plan(apps.app_funnel_typed(spark, sf_small))
    assert "BroadcastHashJoin" in plan
    join_at = plan.index("BroadcastHashJoin")
    # the log side of the join is already aggregated
    assert "HashAggregate" in plan[join_at:].split("BroadcastExchange")[0]


def test_tags_counted_before_lookup(spark, sf_small):
    plan = _plan(tags.event_tag_counts(spark, sf_small))
    join_at = plan.index("BroadcastHashJoin")
    log_side = plan[join_at:].split("BroadcastExchange")[0]
    assert log_side.index("HashAggregate") < log_side.index("Generate")


def test_user_tags_are_shuffled_once_they_have_their_user(spark, sf_small):
    labels = spark.createDataFrame([("IM:1", "IM:1")], "id string, user_key string")
    plan = _plan(tags.user_tag_counts(spark, sf_small, labels))
    assert re.search(r"hashpartitioning\(user_key#\d+, tag#\d+", plan)
    assert not re.search(r"hashpartitioning\(primary_id#\d+, tag#\d+", plan)


def test_stored_counts_are_added_up_once(spark, tmp_out):
    for batch, count in enumerate([2, 3, 100]):
        counts = spark.createDataFrame([("IM:1", "T", count), ("IM:2", "T", count), ("IM:3", "T", 7)], "primary_id string, tag string, count long")
        write_snapshot(counts, f"{tmp_out}/counts", batch)
    labels = spark.createDataFrame([("IM:1", "IM:1"), ("IM:2", "IM:1")], "id string, user_key string")
    got = user_tag_counts(live_profiles._stored_counts(spark, tmp_out, 1), labels)
    assert [tuple(r) for r in got.collect()] == [("IM:1", "T", 10)]
    assert not re.search(r"hashpartitioning\(primary_id#\d+, tag#\d+", _plan(got))
