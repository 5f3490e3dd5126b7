"""Property checks on generated logs: rule-set invariants and independence from partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adpulse.operators.funnel import funnel_report, funnel_rules_diff
from adpulse.sources.logs import normalize_log
from tests.helpers import assert_same_rows, spark_rows

CODES = st.sampled_from([-1, 0, 1, 2, 3, 4])
ROW = st.tuples(st.sampled_from(["P", "Q", ""]), st.sampled_from(["C", "D "]), CODES, CODES, CODES, CODES,
                CODES, st.sampled_from([0, 7]), CODES, st.sampled_from([0.0, 500.0, 1234.5]),
                st.sampled_from([0.0, 250.0]))
SCHEMA = ("provincename string, cityname string, requestmode int, processnode int, iseffective int, "
          "isbilling int, isbid int, adorderid int, iswin int, winprice double, adpayment double")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=40))
def test_rule_invariants(spark, rows):
    log = normalize_log(spark.createDataFrame(rows, SCHEMA))
    keys = ["provincename", "cityname"]
    for r in funnel_rules_diff(log, keys).collect():
        assert r.wins_exc <= r.wins_ind
        assert r.valid_requests_exc <= r.valid_requests_ind
        assert r.spend_exc <= r.spend_ind + 1e-9
    for r in funnel_report(log, keys, "exclusive").collect():
        assert r.raw_requests >= r.valid_requests >= r.ad_requests
    many = funnel_report(log.repartition(7), keys, "exclusive")
    one = funnel_report(log.coalesce(1), keys, "exclusive")
    assert_same_rows(spark_rows(many), spark_rows(one))
