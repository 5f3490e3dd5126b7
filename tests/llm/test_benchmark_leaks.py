import random
import time

from adpulse.llm import benchmark_leaks as bl

SCHEMA = "doc_id long, text string, item_id string, edits int"


def edit(rnd, text, n):
    """Change, drop or add ``n`` letters."""
    letters = list(text)
    for _ in range(n):
        at = rnd.randrange(1, len(letters) - 1)
        letters[at:at + 1] = rnd.choice([["q"], [], [letters[at], "q"]])
    return "".join(letters)


def test_exact_and_edited_passages_are_found_and_others_not(spark):
    rnd = random.Random(6)
    # invented words
    prose = lambda n: " ".join("".join(rnd.choice("abdeéghinorst") for _ in range(rnd.randrange(2, 9))) for _ in range(n))
    items = [(k, prose(30)) for k in range(12)] + [(90, None), (91, "short"), (92, "")]
    docs, want = [], set()
    for k, (_, item) in enumerate(items[:12]):
        edits = int(len(item) * bl.EDIT_SHARE) * (k % 3) // 2
        docs.append((k, prose(60) + " " + edit(rnd, item, edits).upper().replace(" ", "\n  ", 3) + " " + prose(40)))
        want.add((k, k))
        docs.append((100 + k, prose(60) + item[:len(item) // 2] + prose(20)))
        docs.append((200 + k, item if k else None))
        want |= {(200 + k, k)} if k else set()
    docs += [(300, ""), (301, prose(20000)), (302, items[3][1] + prose(50) + items[3][1])]
    want.add((302, 3))
    df = spark.createDataFrame([(*d, "x", 1) for d in docs], SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = bl.find_benchmark_passages(df, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    assert sum(r.doc_id == 302 for r in found) == 2
    clean = bl.drop_contaminated(df, benchmark)
    assert clean.schema == df.schema
    assert {r.doc_id for r in clean.collect()} == {d for d, _ in docs} - {d for d, _ in want}


def test_benchmark_in_several_blocks_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(bl, "BLOCK_CHARS", 10)
    # made-up sentences
    items = spark.createDataFrame([(1, "what is the answer to this"), (2, "name three rivers of asia")], "item_id long, text string")
    docs = spark.createDataFrame([(5, "x what is the answer to this name three rivers of asia", "", 0)], SCHEMA)
    assert {(r.item_id, r.place, r.edits) for r in bl.find_benchmark_passages(docs, items).collect()} == {(1, 2, 0), (2, 29, 0)}
    assert bl.drop_contaminated(docs, items).count() == 0
    assert bl.drop_contaminated(docs, items.limit(0)).count() == 1
    assert bl.find_benchmark_passages(docs.limit(0), items).count() == 0


def test_equal_runs_hash_equally():
    a, b = bl.gram_hashes("xy0123456789z"), bl.gram_hashes("0123456789")
    assert a[2] == b[0] and len(a) == 4 and len(set(a.tolist())) == 4


def edit_distance_inside(passage, text):
    """Least edits that turn ``passage`` into any part of ``text``."""
    row = [0] * (len(text) + 1)
    for k, letter in enumerate(passage, 1):
        new = [k]
        for j, other in enumerate(text):
            new.append(min(row[j] + (letter != other), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_alignment_equals_a_full_table():
    rnd = random.Random(9)
    word = lambda n: "".join(rnd.choice("ab c") for _ in range(n))
    for _ in range(200):
        passage, text = word(rnd.randint(10, 30)), word(rnd.randint(0, 80))
        edits, _ = bl.align(passage, text, -len(passage), len(passage) + len(text))
        assert edits == edit_distance_inside(passage, text)


def test_repetitive_texts_equal_a_full_search():
    rnd = random.Random(7)
    items = [(k, rnd.choice(["-", "- ", "+--"]) * rnd.randint(10, 30) + " what follows the ruler " + "." * rnd.randint(0, 40)) for k in range(8)]
    items += [(90, "=" * 60), (91, "ab" * 30)]
    passages = bl.Passages([(i, bl.plain(t)) for i, t in items])
    for _ in range(60):
        text = bl.plain("".join(rnd.choice(["-" * rnd.randint(1, 900), "- " * 400, "." * 500, "=" * 800, "ab" * 500, "some words ",
                                            edit(rnd, items[rnd.randrange(8)][1], rnd.randrange(6))]) for _ in range(4)))
        found = {i for i, _, _ in passages.find(text)}
        assert found == {i for i, t, e in zip(passages.ids, passages.texts, passages.edits) if edit_distance_inside(t, text) <= e}


def test_only_texts_that_may_repeat_are_searched_for_long_repetitions(monkeypatch):
    rnd, reach = random.Random(8), 40
    prose = " ".join("".join(rnd.choice("abdeghinorst") for _ in range(rnd.randrange(2, 9))) for _ in range(300))
    assert not bl.may_repeat(prose, reach)
    texts = []
    for period in range(1, bl.LONGEST_PERIOD + 1):
        # just long enough to be cut, at any place
        ruler = ("".join(map(chr, range(0x61, 0x61 + period))) * 200)[:2 * reach + 2 * bl.LONGEST_PERIOD + period]
        texts += [prose[:k] + ruler + prose[k:] for k in range(0, 2 * reach, 7)]
    found = [bl.without_middles(t, reach) for t in texts]
    monkeypatch.setattr(bl, "may_repeat", lambda *_: True)
    assert found == [bl.without_middles(t, reach) for t in texts] and any(marks for _, marks in found)


def test_repeated_rows_are_found_repeatedly(spark):
    # made-up sentences
    items = spark.createDataFrame([(1, "name three rivers of asia")] * 2, "item_id long, text string")
    docs = spark.createDataFrame([(5, "name three rivers off asia")] * 2 + [(6, None)], "doc_id long, text string")
    assert [(r.doc_id, r.item_id, r.edits) for r in bl.find_benchmark_passages(docs, items).collect()] == [(5, 1, 1)] * 4


def test_places_after_a_long_ruler_and_its_cost():
    passages = bl.Passages([(1, "-" * 150 + " the title under the ruler"), (2, "name three rivers of asia")])
    text = "-" * 1_000_000 + " the title under the ruler. name three rivers of asia"
    start = time.perf_counter()
    found = {i: place for i, place, _ in passages.find(text)}
    assert found == {1: 999_850, 2: 1_000_028} and time.perf_counter() - start < 5
