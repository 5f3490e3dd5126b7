import os

from adpulse.session import RunTables, checkpoint_root, local_path, materialize


def test_round_tables_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    table = materialize(spark.range(10).withColumnRenamed("id", "x"), "probe")
    files = [local_path(f) for f in table.inputFiles()]
    prefix = local_path(root).rstrip("/") + "/probe-"
    assert files and all(f.startswith(prefix) for f in files)
    assert sorted(r.x for r in table.collect()) == list(range(10))


def test_run_tables_are_removed_after_the_run(spark):
    with RunTables(spark) as tables:
        stored = tables.store(spark.range(5), "scratch")
        folder = local_path(tables.paths[0])
        assert stored.count() == 5 and os.path.isdir(folder)
    assert not os.path.exists(folder)
