import math
import random
from collections import Counter, defaultdict

import xxhash

from adpulse.llm.site_boilerplate import drop_site_boilerplate

SCHEMA = "id int, source string, text string, site string, hashes int, n_lines string"


def test_lines_above_the_share_go(spark):
    rows = [(i, "a", f"menu\nown line {i}\n\nfooter {i % 2}\nmenu", "s", 1, "x") for i in range(10)]
    rows += [(20, "b", "menu\nonce", "s", 1, "x"), (21, "b", None, "s", 1, "x"), (22, None, "", None, None, None)]
    rows += [(30 + i, None, f"menu\nbye\nwhat only page {i} of these says", "s", 1, "x") for i in range(4)]
    rows += [(40 + i, "copies", "menu\nbye" + "\n" * i, "s", 1, "x") for i in range(3)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.id: (r.text, r.n_lines, r.n_dropped) for r in drop_site_boilerplate(df, share=0.5).collect()}
    assert got[0] == ("own line 0\n\nfooter 0", 5, 2)          # "footer 0" is on exactly half of the pages
    assert got[20] == ("menu\nonce", 2, 0)                       # too few pages of that site have it
    assert got[21] == (None, 0, 0) and got[22] == ("", 1, 0)
    assert got[30] == ("what only page 0 of these says", 3, 2)   # pages without a site are one site
    assert got[40] == ("menu\nbye", 2, 0)                        # copies that differ in blank lines
    assert len(got) == len(rows)
    assert set(drop_site_boilerplate(df).columns) == {*df.columns, "n_dropped"}
    assert drop_site_boilerplate(df.limit(0)).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    rows = [(i, "a", "menu\nthe same story", "s", 1, "x") for i in range(30)]
    rows += [(100 + i, "a", f"menu\nstory {i}", "s", 1, "x") for i in range(9)]
    got = {r.id: r.text for r in drop_site_boilerplate(spark.createDataFrame(rows, SCHEMA), share=0.5).collect()}
    assert got[0] == got[29] == "the same story" and got[104] == "story 4"


def test_near_copies_on_a_small_site_keep_their_article(spark):
    # made-up pages: 17 articles with one menu, and three copies of an article that differ in a date line
    article = "\n".join(f"Paragraph {k} of the article that was copied with another date." for k in range(8))
    rows = [(i, "a", "Home\nNews\n" + "\n".join(f"Article {i} says this in line {k}." for k in range(6)), "s", 1, "x") for i in range(17)]
    rows += [(50 + i, "a", f"Home\nNews\n2 March 20{i}\n{article}", "s", 1, "x") for i in range(3)]
    got = {r.id: r.text for r in drop_site_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[50] == f"2 March 200\n{article}" and got[52] == f"2 March 202\n{article}"
    assert got[0] == rows[0][2].removeprefix("Home\nNews\n")


def brute_force(rows, share, min_pages):
    sites, out = defaultdict(set), {}
    for _, site, text in rows:
        sites[site].add(text)
    bad = {}
    for site, texts in sites.items():
        pages = []
        for text in texts:
            lines = {x for x in text.split("\n") if x.strip()}
            hashes = {x: xxhash.xxh64_intdigest(x.encode(), 42) for x in lines}
            pages.append((lines, min(lines, key=lambda x: -math.log(((hashes[x] >> 11) + 0.5) / 2**53) / len(x), default=None)))
        for line in {x for lines, _ in pages for x in lines}:
            marks = Counter(mark for lines, mark in pages if line in lines)
            n = sum(marks.values())
            if n > share * len(texts) and n * n / sum(c * c for c in marks.values()) >= min_pages:
                bad.setdefault(site, set()).add(line)
    for i, site, text in rows:
        out[i] = "\n".join(x for x in text.split("\n") if x not in bad.get(site, ()))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(8)
    stock = ["menu", "a longer line that many pages have", "x", " ", "", "footer é", *(f"story {k} " * rng.randint(1, 9) for k in range(25))]
    rows = [(i, rng.choice("ab"), "\n".join(rng.choice(stock[:rng.choice([6, 31])]) for _ in range(rng.randint(1, 9)))) for i in range(150)]
    df = spark.createDataFrame([(i, site, text, "s", 1, "x") for i, site, text in rows], SCHEMA)
    for share, least in ((0.05, 3), (0.2, 2)):
        got = {r.id: r.text for r in drop_site_boilerplate(df, share=share, min_pages=least).collect()}
        assert got == brute_force(rows, share, least)
