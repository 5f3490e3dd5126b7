import random

from pyspark.sql import functions as F

from adpulse.operators import identity as ops
from adpulse.operators.graph import connected_components, large_star, small_star, smallest_neighbours
from adpulse.plans import identity as plans
from adpulse.session import RunTables
from adpulse.sources.logs import normalize_log
from tests.helpers import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    (plans.event_device_ids, plans.EVENT_IDS_SQL),
    (plans.identity_edges, plans.IDENTITY_EDGES_SQL),
    (plans.resolve_identities, plans.RESOLVE_IDENTITIES_SQL),
    (plans.component_sizes, plans.COMPONENT_SIZES_SQL),
    (plans.reach_by_area, plans.REACH_BY_AREA_SQL),
    (plans.person_components, plans.PERSON_COMPONENTS_SQL),
    (plans.person_groups, plans.PERSON_GROUPS_SQL),
]


def test_identity_queries_match_sql(spark, sf_small, odd_dir):
    for base in (sf_small, odd_dir):
        con = duck(base)
        for query, sql in CASES:
            assert_same_rows(spark_rows(query(spark, base)), duck_rows(con, sql))


def test_approx_reach_within_bounds(spark, sf_mid, odd_dir):
    for base in (sf_mid, odd_dir):
        exact = {(r[0], r[1]): (r[2], r[3]) for r in duck(base).execute(plans.EXACT_ID_REACH_SQL).fetchall()}
        got = plans.approx_reach_by_area(spark, base).collect()
        assert len(got) == len(exact)
        for r in got:
            ids, events = exact[(r.provincename, r.cityname)]
            assert r.events == events
            assert abs(r.ids_approx - ids) <= max(2, 0.05 * ids)
            if ids == 0:
                assert r.ids_approx == 0


def _union_find(edges, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def test_components_equal_union_find(spark):
    rnd = random.Random(3)
    chain = [(i, i + 1) for i in range(200, 260)]            # a long chain
    cycle = [(300, 301), (301, 302), (302, 300)]
    hub = [(1000, i) for i in range(1001, 1100)]             # a hub
    noise = [(rnd.randrange(2000, 2300), rnd.randrange(2000, 2300)) for _ in range(250)]
    loops = [(5, 5), (7, 7)]
    edges = chain + cycle + hub + noise + loops + [(b, a) for a, b in chain[:10]]
    vertices = {v for e in edges for v in e} | {42, 43}
    df = spark.createDataFrame(edges, "src long, dst long")
    verts = spark.createDataFrame([(v,) for v in sorted(vertices)], "id long")
    got = {r.id: r.component for r in connected_components(df, verts).collect()}
    assert got == _union_find(edges, vertices)


def test_two_bridged_stars_and_a_pair(spark):
    edges = [(10, 11), (10, 12), (30, 12), (30, 31), (31, 30), (70, 80)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {10: 10, 11: 10, 12: 10, 30: 10, 31: 10, 70: 70, 80: 70}
    empty = spark.createDataFrame([], "src long, dst long")
    assert connected_components(empty).count() == 0


def test_rounds_carry_numbers_of_open_components_only(spark, monkeypatch):
    rounds, store = [], RunTables.store

    def noted(self, df, name):
        table = store(self, df, name)
        if name == "cc-edges":
            rounds.append((set(dict(table.dtypes).values()), table.count()))
        return table

    monkeypatch.setattr(RunTables, "store", noted)
    pairs = [(f"a{i}", f"b{i}") for i in range(30)]
    chain = [(f"c{i}", f"c{i + 1}") for i in range(6)]
    labels = connected_components(spark.createDataFrame(pairs + chain + [("d", "d"), ("e", None)], "src string, dst string"))
    want = _union_find(pairs + chain, {v for e in pairs + chain for v in e} | {"d", "e"})
    assert {r.id: r.component for r in labels.collect()} == want
    assert rounds[0] == ({"bigint"}, 36)
    assert len(rounds) > 1 and all(kinds == {"bigint"} and size <= 12 for kinds, size in rounds[1:])


def test_hub_joins_are_split(spark):
    """With half of all edges on one hub, both joins of a round split the hub's partition."""
    wanted = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
              "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
              "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
              "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        row = spark.range(0, 60000, numPartitions=8)
        to_hub = row.select((F.col("id") + 10).alias("v"), F.lit(1).cast("long").alias("u"))
        from_hub = row.select(F.lit(10**7).cast("long").alias("v"), (F.col("id") + 10).alias("u"))
        with RunTables(spark) as tables:
            for edges, step in ((to_hub, large_star), (from_hub, small_star)):
                e = tables.store(edges, "edges")
                joined = step(e, tables.store(smallest_neighbours(e), "smallest"))
                joined.collect()
                assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_users_merge_transitively(spark):
    # made-up device ids for the test
    rows = [("1", "a", "", "m1", "", ""), ("2", "", "b", "M1", "", ""), ("3", "", "B", "", "c", ""),
            ("4", "", "", "", "", "a"), ("5", "", "", "", "", ""), ("6", "1p", "", "", "", ""),
            ("7", "21", "", "", "", "")]
    df = spark.createDataFrame(rows, "sessionid string, imei string, idfa string, mac string, "
                                     "androidid string, imeimd5 string")
    events = ops.identified_events(normalize_log(df))
    assert events.count() == 6
    labels = {r.id: r.user_key for r in ops.resolve_identities(events).collect()}
    assert labels == {"IM:A": "AD:C", "MC:M1": "AD:C", "DF:B": "AD:C", "AD:C": "AD:C",
                      "IMM:A": "IMM:A", "IM:1P": "IM:1P", "IM:21": "IM:21"}
    first = events.where(F.col("sessionid") == "1").collect()[0]
    assert first.primary_id == "IM:A" and first.ids == ["IM:A", "MC:M1"]


def test_component_members_keep_duplicates(spark):
    from adpulse.operators.identity import component_members
    # made-up people for the test
    people = spark.createDataFrame([(1, "b"), (2, "a"), (3, "b"), (9, None), (7, None)], "id long, name string")
    labels = connected_components(spark.createDataFrame([(1, 2), (2, 3), (9, 10)], "src long, dst long"),
                                  vertices=people.select("id"))
    got = {r.component: r.names for r in component_members(people, labels).collect()}
    assert got == {1: ["a", "b", "b"], 9: [], 7: []}


def _pieces(sets):
    """The groups of ids that share sets, transitively."""
    groups = []
    for ids in map(set, sets):
        apart = [g for g in groups if not g & ids]
        groups = [*apart, ids.union(*(g for g in groups if g & ids))]
    return groups


def test_cores_equal_taking_each_id_out(spark):
    rnd = random.Random(1)
    # made-up id sets for the test: sparse enough for chains, rings and hubs, with repeats inside a set
    sets = [[str(rnd.randrange(60)) for _ in range(rnd.choice((1, 2, 2, 3, 4)))] for _ in range(32)]
    want = set()
    for user in _pieces(sets):
        for i in user:
            left = [s for s in ([j for j in s if j != i] for s in sets if s[0] in user) if s]
            pieces = _pieces(left)
            if len(pieces) > 1:
                want.add((i, min(user), len(user), len(pieces), max(map(len, pieces))))
    assert len(want) > 5
    events = spark.createDataFrame([(s,) for s in sets], "ids array<string>")
    assert {tuple(r) for r in ops.giant_user_cores(events).collect()} == want
    assert ops.giant_user_cores(events.where("size(ids) = 1")).isEmpty()


def test_core_search_moves_numbers(spark, monkeypatch):
    kinds, store = {}, RunTables.store
    monkeypatch.setattr(RunTables, "store", lambda self, df, name: kinds.update({name: {t for _, t in df.dtypes}}) or store(self, df, name))
    # made-up id sets for the test: b joins three others
    events = spark.createDataFrame([(["b", x],) for x in "acd"], "ids array<string>")
    assert [tuple(r) for r in ops.giant_user_cores(events).collect()] == [("b", "a", 4, 3, 1)]
    assert kinds["cut-arcs"] == {"bigint"}


def test_approx_reach_on_hand_rows(spark):
    # made-up events, some without any device id, for the test
    rows = [("1", "P", "C", "a", ""), ("2", "P", "C", "A", "m"), ("3", "P", "C", "", ""), ("4", "Q", "", "", ""),
            ("5", None, None, "b", "m")]
    log = normalize_log(spark.createDataFrame(rows, "sessionid string, provincename string, cityname string, "
                                                    "imei string, mac string"))
    got = {(r.provincename, r.cityname): (r.ids_approx, r.events) for r in ops.approx_id_reach(log).collect()}
    assert got == {("P", "C"): (2, 3), ("Q", ""): (0, 1), ("", ""): (2, 1)}
