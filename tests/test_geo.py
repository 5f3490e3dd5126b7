import os

from pyspark.sql import functions as F

from adpulse.functions import geo
from adpulse.operators import geo as ops
from adpulse.operators.nearest import nearest_answers
from adpulse.plans import geo as plans
from tests.helpers import assert_same_rows, duck, duck_rows, spark_rows

CASES = [
    (plans.distinct_points, plans.LOG_POINTS_SQL),
    (plans.point_cells, plans.POINT_CELLS_SQL),
    (plans.response_business, plans.RESPONSE_BUSINESS_SQL),
    (plans.failed_responses, plans.FAILED_RESPONSES_SQL),
    (plans.cell_dictionary, plans.BUSINESS_DICTIONARY_SQL),
    (plans.points_missing_response, plans.POINTS_MISSING_SQL),
    (plans.store_after_cell_load, plans.BUSINESS_STORE_SQL),
]


def test_geo_queries_match_sql(spark, sf_mid, odd_dir):
    for base in (sf_mid, odd_dir):
        con = duck(base)
        for query, sql in CASES:
            assert_same_rows(spark_rows(query(spark, base)), duck_rows(con, sql))


def _bisect(lat, lon, precision=8):
    alphabet = geo.GEOHASH_ALPHABET
    lo = [-90.0, 90.0]
    ln = [-180.0, 180.0]
    bits = []
    for i in range(precision * 5):
        rng, v = (ln, lon) if i % 2 == 0 else (lo, lat)
        mid = (rng[0] + rng[1]) / 2
        if v >= mid:
            bits.append(1)
            rng[0] = mid
        else:
            bits.append(0)
            rng[1] = mid
    return "".join(alphabet[int("".join(map(str, bits[i:i + 5])), 2)] for i in range(0, len(bits), 5))


def test_geohash_equals_bisection(spark):
    import random
    rnd = random.Random(7)
    pts = [(39.90, 116.38), (45.0, 90.0), (0.0, 0.0), (-90.0, -180.0), (89.9999999, 179.9999999)]
    pts += [(rnd.uniform(-90, 90), rnd.uniform(-180, 180)) for _ in range(3000)]
    # cell corners and points just next to them
    step_lat, step_lon = 180 / 2 ** 20, 360 / 2 ** 20
    for k in range(1, 200):
        a, b = -90 + k * 997 * step_lat, -180 + k * 1999 * step_lon
        pts += [(a, b), (a - 1e-12, b - 1e-12), (a + 1e-12, b + 1e-12)]
    df = spark.createDataFrame(pts, "lat double, long double")
    got = df.select("lat", "long", geo.geohash(F.col("lat"), F.col("long")).alias("g")).collect()
    for r in got:
        assert r.g == _bisect(r.lat, r.long), (r.lat, r.long)


def test_box_is_strict(spark):
    # made-up coordinate strings, some malformed, for the test
    rows = [("39.9", "116.4"), ("3", "100"), ("54", "100"), ("", "100"), ("abc", "100"), ("10", "73"),
            ("10", "136"), ("3.0001", "135.9999"), ("NaN", "100"), ("null", "100"), (None, "100")]
    df = spark.createDataFrame(rows, "lat string, long string")
    inside = [(r.lat, r.long) for r in df.where(geo.in_box(F.col("lat"), F.col("long"))).collect()]
    assert inside == [("39.9", "116.4"), ("3.0001", "135.9999")]


def test_geocode_each_missing_point_once(spark, tmp_out):
    # made-up geocoder: records every call in a file per process
    calls = os.path.join(tmp_out, "calls")
    os.makedirs(calls)

    def fetch(lat, lon):
        with open(os.path.join(calls, f"{os.getpid()}.txt"), "a") as fh:
            fh.write(f"{lat},{lon}\n")
        return 200, 'renderReverse&&renderReverse({"result":{"business":"Z' + lat + '"}})'

    points = spark.createDataFrame([("30.1", "100.1", 3), ("30.2", "100.2", 1)], "lat string, long string, events long")
    answers = ops.geocode_points(points, fetch)
    got = sorted((r.lat, r.status) for r in answers.collect())
    assert got == [("30.1", 200), ("30.2", 200)]
    asked = []
    for name in os.listdir(calls):
        asked += open(os.path.join(calls, name)).read().split()
    assert sorted(asked) == ["30.1,100.1", "30.2,100.2"]


def test_nearest_known_district(spark, sf_small, odd_dir):
    for base in (sf_small, odd_dir):
        assert_same_rows(spark_rows(plans.nearest_known_district(spark, base)), duck_rows(duck(base), plans.NEAREST_DISTRICT_SQL))


def test_nearest_answer_across_cells_and_ties(spark):
    points = [("30.0", "100.0"), ("30.00", "100.0"), ("30.0099", "100.0"), ("30.0101", "100.0"), ("50.0", "130.0"), ("29.99", "100.0")]
    answers = spark.createDataFrame([("30.0", "100.0", "a"), ("30.0101", "100.0", "b"), ("12.0", "80.0", "not in the log")],
                                    "lat string, long string, business string")
    df = spark.createDataFrame(points, "lat string, long string")
    got = {r.lat: (r.business, round(r.distance_m)) for r in nearest_answers(df, answers).collect()}
    assert got == {"30.00": ("a", 0), "30.0099": ("b", 22), "50.0": ("b", 3346594), "29.99": ("a", 1112)}
    assert {tuple(r)[2:] for r in nearest_answers(df, answers.where("false")).collect()} == {(None,) * 4}
