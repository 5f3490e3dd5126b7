"""Users merged on numbers instead of device ids: same users, and no id text in the merge."""

import pytest

from adpulse.functions import ids
from adpulse.operators import identity
from adpulse.plans import audience, tags
from adpulse.sources.logs import normalize_log

# made-up events: a and b share m, c is alone and clicks
EVENTS = [("a", "m", 2, 7), ("b", "m", 2, 7), ("b", "", 2, 7), ("c", "", 3, 7), ("", "", 3, 7)]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("numbered"))
    tables = {
        "adlog": spark.createDataFrame([(*e, 1, "P") for e in EVENTS], "imei string, mac string, requestmode int, advertisersid int, iseffective int, provincename string"),
        "app_dict_lines": spark.createDataFrame([(1, "0\tReader\t\t\tapp1")], "line_no long, line string"),
        "stopword_lines": spark.createDataFrame([(1, "word")], "line_no long, word string"),
        "kv_snapshot": spark.createDataFrame([("wx4g0000", "Centre")], "key string, value string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("query, column, want", [
    (audience.split_giant_users, "new_key", {"IM:A", "IM:C"}),
    (tags.user_profiles_with_business, "user_key", {"IM:A", "IM:C"}),
    (audience.lookalike_users, "user_key", {"IM:A"}),
    (audience.audience_overlap, "users_both", {2}),
    (tags.tag_audience_sizes, "users", {2}),
    (audience.clicker_tag_index, "clickers", {1}),
])
def test_ids_are_merged_as_numbers(spark, base, monkeypatch, query, column, want):
    kinds, merge = set(), identity.connected_components

    def watched(edges, *rest):
        kinds.update(kind for _, kind in edges.dtypes)
        return merge(edges, *rest)

    monkeypatch.setattr(identity, "connected_components", watched)
    assert {r[column] for r in query(spark, base).collect()} == want
    assert kinds == {"bigint"}


def test_ids_with_one_number_get_others(spark, monkeypatch):
    log = normalize_log(spark.createDataFrame([("a", "m"), ("b", ""), ("c", "")], "imei string, mac string"))
    number = ids.id_number

    def clashing(name, kind, seed):
        return number(name.substr(1, 3) if seed < 2 else name, kind, seed)

    for module in (ids, identity):
        monkeypatch.setattr(module, "id_number", clashing)
    labels, numbered = identity.merged_users(log)
    assert numbered.seed == 2
    named = identity.named_ids(labels, numbered.names).join(identity.user_names(labels, numbered.names), "user_key")
    assert sorted((r.id, r.name) for r in named.collect()) == [("IM:A", "IM:A"), ("IM:B", "IM:B"), ("IM:C", "IM:C"), ("MC:M", "IM:A")]
