import random

from adpulse.llm import repeated_passages as rp

SCHEMA = "doc_id long, text string, block string, ids int"


def brute_force(rows, length):
    """Compare each window with those of all documents with a smaller id."""
    key = lambda i: (i is None, i or 0)
    words = [(i, (t or "").encode().split()) for i, t, *_ in rows]
    first = {}
    for i, w in words:
        for k in range(len(w) - length + 1):
            g = tuple(w[k:k + length])
            first[g] = min(first.get(g, key(i)), key(i))
    out = []
    for i, w in words:
        gone = {k + j for k in range(len(w) - length + 1) if first[tuple(w[k:k + length])] < key(i) for j in range(length)}
        out.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(out, key=str)


def made_up_rows(seed, n=60):
    """Invented texts over a small vocabulary, with shared passages, copies and odd rows."""
    rnd = random.Random(seed)
    text = lambda n: [rnd.choice(["la", "lé", "lo", "LA"]) + str(rnd.randrange(40)) for _ in range(n)]
    shared = [text(rnd.randrange(8, 60)) for _ in range(5)]
    rows = []
    for _ in range(n):
        words = text(rnd.randrange(0, 50))
        for _ in range(rnd.randrange(3)):
            at = rnd.randrange(len(words) + 1)
            words[at:at] = rnd.choice(shared)[rnd.randrange(4):]
        rows.append(rnd.choice([" ", "\n", "  "]).join(words))
    rows += [rows[0], rows[1], rows[1], None, "", " \t", "again " * 3000]
    rnd.shuffle(rows)
    ids = rnd.sample(range(-50, 500), len(rows))
    out = [(i, t, "x", 1) for i, t in zip(ids, rows)]
    return out + [out[3], (None, out[4][1], "x", 1)]


def result(df):
    return sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in df.collect()), key=str)


def test_equals_comparing_all_windows(spark, monkeypatch):
    for length, seed in ((13, 1), (3, 2), (25, 3)):
        rows = made_up_rows(seed)
        df = spark.createDataFrame(rows, SCHEMA).repartition(5)
        assert result(rp.remove_repeated_passages(df, length)) == brute_force(rows, length)


def test_empty_table(spark):
    assert rp.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_levels_at_most_double():
    assert rp.part_lengths(13) == [7, 13]
    assert rp.part_lengths(50) == [7, 13, 25, 50]
    assert rp.part_lengths(3) == [3]
