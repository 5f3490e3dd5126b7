import math
import random
from collections import Counter, defaultdict

from adpulse.llm import perplexity_filter as pf
from adpulse.session import RunTables

SCHEMA = "doc_id long, text string, lang string, row string"


def plain_model(texts):
    """Interpolated modified Kneser-Ney probabilities in plain Python: (context, character) -> log p."""
    n = pf.ORDER
    counts = {n: Counter(p[i:i + n] for t in texts for p in [pf.START + (t or "")] for i in range(len(p) - n + 1))}
    for k in range(n - 1, 0, -1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    size = len(counts[1]) + 1
    discounts, contexts = {}, {}
    for k, table in counts.items():
        n1, n2, n3, n4 = (sum(c == x for c in table.values()) for x in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
        raw = [1 - 2 * y * n2 / n1 if n1 else 0.5, 2 - 3 * y * n3 / n2 if n2 else 1, 3 - 4 * y * n4 / n3 if n3 else 1.5]
        discounts[k] = [min(max(d, 0.1), i + 0.9) for i, d in enumerate(raw)]
        contexts[k] = defaultdict(list)
        for g, c in table.items():
            contexts[k][g[:-1]].append(c)

    def p(gram):
        k = len(gram)
        if k == 0:
            return 1 / size
        seen = contexts[k].get(gram[:-1])
        if not seen:
            return p(gram[1:])
        take = lambda c: discounts[k][min(c, 3) - 1]
        c = counts[k].get(gram, 0)
        return (c - take(c) if c else 0) / sum(seen) + sum(map(take, seen)) / sum(seen) * p(gram[1:])
    return p


def made_up_texts(seed, n, letters="abcdeé f.\n"):
    rnd = random.Random(seed)
    return ["".join(rnd.choices(letters, range(1, len(letters) + 1), k=rnd.randrange(1, 60))) for _ in range(n)]


def test_scores_equal_plain_python_in_one_or_more_shards(spark, monkeypatch):
    train, test = made_up_texts(1, 80), made_up_texts(2, 30)
    p = plain_model(train)
    want = [sum(math.log(p((pf.START + t)[i:i + pf.ORDER])) for i in range(len(t))) for t in test]
    docs = spark.createDataFrame([(i, t, "x", "r") for i, t in enumerate(test)], SCHEMA)
    for bound in (pf.SHARD_GRAMS, 700):
        monkeypatch.setattr(pf, "SHARD_GRAMS", bound)
        with RunTables(spark) as tables:
            model = pf.train(tables, spark.createDataFrame([(t,) for t in train], "text string"))
            got = {r.doc_id: (r.log_p, r.n_chars) for r in pf.log_likelihoods(docs, model).collect()}
        for i, t in enumerate(test):
            assert got[i][1] == len(t) and math.isclose(got[i][0], want[i], rel_tol=1e-4), t


def test_junk_goes_and_unseen_good_text_stays(spark):
    rnd = random.Random(3)
    # invented words; the junk is made up, too
    words = {"a": ["la", "mora", "tin", "sole", "vara"], "b": ["grü", "stock", "wald", "bärn"]}
    good = lambda lang: " ".join(rnd.choice(words[lang]) for _ in range(40)) + "."
    junk = lambda: " ".join(rnd.choice(["$$#", "XK!!", "0x9%"]) + rnd.choice("qzj") for _ in range(40))
    rows = [(i, good("ab"[i % 2]), "ab"[i % 2], "r") for i in range(400)]
    rows += [(1000 + i, junk(), rnd.choice(["a", "b", None]), "r") for i in range(50)]
    rows += [(2000, None, "a", "r"), (2001, "", None, "r"), (None, good("a"), "a", None), (2002, good("a") * 500, "a", "r")]
    df = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, 1, 0) for i in range(200)] + [(1000, 0, 0), (1001, 1, 1), (None, 1, None)],
                                   "doc_id long, quality int, toxic int")
    kept = pf.keep_likely_documents(df, labels, quantile=0.99)
    assert kept.columns == df.columns
    ids = {r.doc_id for r in kept.collect()}
    assert not [i for i in ids if i and 1000 <= i < 1050]
    assert len([i for i in range(200, 400) if i in ids]) >= 194
    assert {None, 2000, 2001, 2002} <= ids
    assert pf.judge_documents(df, labels.limit(0)).where("NOT kept").count() == 0
    assert pf.keep_likely_documents(df.limit(0), labels).count() == 0


def test_insults_in_ordinary_prose_are_found_in_one_or_more_shards(spark, monkeypatch):
    rnd = random.Random(5)
    # invented words, and invented insults among them
    words = ["".join(rnd.choices("aeioulmnrst", k=rnd.randrange(2, 8))) for _ in range(60)]
    prose = lambda: [rnd.choice(words) for _ in range(150)]
    toxic = lambda: " ".join(rnd.choice(["zwackbold", "quibfug"]) if k == 40 else w for k, w in enumerate(prose()))
    rows = [(i, toxic() if i % 4 == 0 else " ".join(prose()), "a", "r") for i in range(400)]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int")
    results = []
    for bound in (pf.SHARD_GRAMS, 4000):
        monkeypatch.setattr(pf, "SHARD_GRAMS", bound)
        judged = pf.judge_documents(spark.createDataFrame(rows, SCHEMA), labels).collect()
        results.append({r.doc_id: r.toxicity for r in judged})
        kept = {r.doc_id for r in judged if r.kept}
        assert not [i for i in range(0, 400, 4) if i in kept]
        assert len([i for i in range(200, 400) if i % 4 and i in kept]) >= 135
    assert all(math.isclose(results[0][i], results[1][i], rel_tol=1e-3, abs_tol=1e-3) for i in results[0])
