import random

import numpy as np

from adpulse.llm import near_duplicates as nd

SCHEMA = "doc_id long, text string, part string, component string"


def shingles(text, size):
    words = (text or "").encode().lower().split()
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def brute_force(rows, size, percent=80):
    """Smallest id reachable over all pairs that are similar enough."""
    sets = {i: shingles(t, size) for i, t, *_ in rows}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i], label[i] == i) for i in sets}


def made_up_rows(seed=5):
    """Invented texts: three originals with copies that differ in ever more words, and odd rows."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(6))
    rows = []
    for _ in range(3):
        original = [word() for _ in range(120)]
        for edits in [0, 0, 1, 2, 3, 4, 6, 8, 10, 12, 15, 30]:
            copy = list(original)
            for at in rnd.sample(range(120), edits):
                copy[at] = word()
            rows.append(" ".join(copy))
    rows += [None, "", " \n\t ", "one", "ONE", "one two", "One  two", "x " * 5000]
    rnd.shuffle(rows)
    return [(i * 3 - 20, t, "p", "c") for i, t in enumerate(rows)]


def result(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_groups_equal_comparing_all_pairs(spark):
    rows = made_up_rows()
    assert result(nd.near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle_words=2)) == brute_force(rows, 2)


def test_large_groups_are_cut_into_parts(spark, monkeypatch):
    monkeypatch.setattr(nd, "PART_SHINGLES", 500)
    rows = made_up_rows(8)
    assert result(nd.near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle_words=2)) == brute_force(rows, 2)


def test_rows_without_id_and_empty_table(spark):
    same = " ".join(f"w{i}" for i in range(20))
    rows = [(4, same, "", ""), (None, same, "", ""), (9, same, "", ""), (9, same, "", "")]
    got = nd.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or -1, r.component_id, r.kept) for r in got) == [
        (-1, None, True), (4, 4, True), (9, 4, False), (9, 4, False)]
    assert nd.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_estimate_corrects_for_chance_agreement():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    for shared in (0, 1000, 1800):
        one, two = pool[:2000], np.concatenate([pool[:shared], pool[2000:2000 + 2000 - shared]])[:2000]
        true = len(np.intersect1d(one, two)) / len(np.union1d(one, two))
        packed = nd.pack_low_bits(nd.minima(np.concatenate([one, two]), np.array([0, len(one), len(one) + len(two)])))
        assert abs(nd.estimate(packed[0], packed[1:])[0] - true) < 0.12


def test_only_the_largest_cluster_is_not_compared_with_itself(spark, monkeypatch):
    monkeypatch.setattr(nd, "PART_SHINGLES", 40)
    label = lambda i: 0 if i < 60 else i // 4                     # a large cluster and ten small ones
    members = spark.createDataFrame([(7, i, label(i), 10) for i in range(100)], "component long, id long, label long, n_shingles long")
    tasks = {}
    for r in nd._deal_across(members).collect():
        tasks.setdefault((r.low, r.high), []).append(r)
    met = {(a.doc_id, b.doc_id) for (low, high), rows in tasks.items() for a in rows for b in rows
           if a.doc_id < b.doc_id and (low == high or a.part != b.part)}
    assert met == {(a, b) for a in range(100) for b in range(a + 1, 100) if b >= 60}


def test_short_texts_at_the_limit_reach_the_exact_test():
    rnd = np.random.default_rng(4)
    for shared, extra in ((4, 1), (8, 2)):
        sets = rnd.integers(0, 1 << 64, (3000, shared + extra), np.uint64)
        offsets = np.arange(3001)
        longer = nd.pack_low_bits(nd.minima(sets.reshape(-1), offsets * (shared + extra)))
        shorter = nd.pack_low_bits(nd.minima(sets[:, :shared].reshape(-1), offsets * shared))
        assert all(nd.estimate(a, b[None])[0] >= 0.8 - nd.SLACK for a, b in zip(longer, shorter))
