import random

from adpulse.llm import packing

SCHEMA = "doc_id long, text string, source string, cluster long, group string"


def test_every_word_once_and_no_conflicts(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 150)
    rnd = random.Random(2)
    rows = [(i, rnd.choice(["", "\n  "]) + "".join(f"w{rnd.randrange(9)}" + rnd.choice([" ", "\n\n", "\t", "é  "]) for _ in range(rnd.choice([1, 5, 20, 40, 99, 100, 101, 730]))),
             rnd.choice(["a", "a", "b", "c", None]), rnd.randrange(200), "g") for i in range(500)]
    rows += [(900, None, "a", 1, "g"), (901, " \n", "a", 1, None), (None, "no id", "b", 2, "g"), rows[3], rows[3]]
    df = spark.createDataFrame(rows, SCHEMA)
    got = packing.pack_documents(df, capacity=100, cluster="cluster").collect()
    by_id = {r[0]: r for r in rows}
    sequences, texts = {}, {}
    for r in got:
        sequences.setdefault(r.sequence, []).append(r)
        texts.setdefault(r.doc_id, []).append(r)
        assert r.n_words == len(r.text.split())
    for own in sequences.values():
        assert sum(r.n_words for r in own) <= 100
        for column in (2, 3):
            values = [by_id[r.doc_id][column] for r in own]
            assert len(set(values)) == len(values)
        assert sorted(r.slot for r in own) == list(range(len(own)))
    for i, row in by_id.items():
        copies = 3 if i == rows[3][0] else 1
        pieces = sorted(texts.get(i, []), key=lambda r: r.first_word)[::copies]
        assert "".join(r.text for r in pieces) == (row[1] if (row[1] or "").split() else "")
    assert packing.pack_documents(df.limit(0)).count() == 0


def test_takes_the_tightest_sequence_without_conflict():
    # rooms after the first two: 3 and 5; the third piece fits both, but shares its source with the tighter
    assert packing.best_fit([(7, 1, 1), (5, 2, 2), (3, 1, 3)], 10) == [[0], [1, 2]]
    assert packing.best_fit([(7, 1, 1), (5, 2, 2), (3, 3, 3)], 10) == [[0, 2], [1]]
    assert packing.best_fit([(7, 1, 1), (5, 2, 2), (3, 3, 1)], 10) == [[0], [1, 2]]
