import os
import random

import pytest

import corpus_pipeline
from adpulse.session import checkpoint_root


def test_stages_take_effect_on_what_the_one_before_kept(spark, tmp_out):
    rnd = random.Random(1)
    # invented words, texts, labels and benchmark items
    words = ["".join(rnd.choice("aeiourstln") for _ in range(rnd.randrange(2, 9))) for _ in range(150)]
    text = lambda n: " ".join(rnd.choice(words) for _ in range(n)) + "."
    item = text(40)
    rows = [(i, text(80) + "\nRead more on our site.", "en", f"s{i % 2}") for i in range(60)]
    rows += [(100, rows[5][1], "en", "s1"), (101, text(50) + " " + item, "en", "s0"), (102, "$#% QX" * 60, "en", "s0"),
             (103, None, None, None), (104, "", "en", "s0")]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(tmp_out, "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(
        os.path.join(tmp_out, "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(tmp_out, "benchmark.parquet"))

    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tmp_out)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    assert 102 not in left["quality"] and {100, 101, 103, 104} <= set(left["quality"])
    assert "site" not in left["boilerplate"][3] and left["boilerplate"][103] is None
    assert 5 in left["near duplicates"] and 100 not in left["near duplicates"]
    assert set(left["benchmark leaks"]) == set(left["near duplicates"]) - {101}
    packed = {r.doc_id for r in corpus_pipeline.run(spark, tmp_out).collect()}
    assert packed == {i for i, t in left["benchmark leaks"].items() if t}


def test_a_failed_run_goes_on_and_a_finished_one_leaves_its_result(spark, tmp_out, monkeypatch):
    spark.range(5).write.parquet(os.path.join(tmp_out, "documents.parquet"))
    calls = []

    def first(spark, docs, folder):
        calls.append("first")
        return docs.where("id > 0")

    def second(spark, docs, folder):
        calls.append("second")
        if calls.count("second") == 1:
            raise RuntimeError("made-up failure for the test")
        return docs.where("id > 1")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("stage one", first), ("stage two", second)])
    resume = os.path.join(tmp_out, "resume")
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, tmp_out, resume)
    assert corpus_pipeline.run(spark, tmp_out, resume).count() == 3
    assert calls == ["first", "second", "second"]

    assert corpus_pipeline.run(spark, tmp_out).count() == 3
    left = os.listdir(checkpoint_root(spark).removeprefix("file:"))
    assert not [name for name in left if name.startswith("stage-one")] and any(name.startswith("stage-two") for name in left)
