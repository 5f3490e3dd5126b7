from pyspark.sql import functions as F

from adpulse.llm.bounded_ring import assign_shards, settle

SCHEMA = "doc_id long, text string, shard string, before int"


def test_sizes_are_bounded_and_slots_have_no_gaps(spark):
    rows = [(i, "x" * (1 + i * 37 % 90), "old", 5) for i in range(4000)] + [(None, None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    size = F.length(F.coalesce("text", F.lit(""))) + 1
    got = assign_shards(df.withColumn("size", size), F.col("size"), shards=8).collect()
    assert len(got) == len(rows)
    shards = [[r for r in got if r.shard == s] for s in range(8)]
    mean = sum(r["size"] for r in got) / 8
    for own in shards:
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert 0.97 * mean < sum(r["size"] for r in own) < 1.01 * mean
    assert {(r.doc_id, r.before) for r in got} == {(r[0], r[3]) for r in rows}
    assert assign_shards(df.limit(0), F.lit(1)).count() == 0


def test_a_new_shard_moves_few_places():
    loads = {p: 1 + p % 7 for p in range(0, 1 << 14, 3)}
    before, after = settle(loads, 10, 0.25), settle(loads, 11, 0.25)
    moved = sum(loads[p] for p in loads if before[p] != after[p]) / sum(loads.values())
    assert moved < 0.25
