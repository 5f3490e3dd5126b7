import random

from adpulse.llm.url_filter import Rule, best_threshold, judge_urls

RULES = [Rule("org", "/", "allow"), Rule("shop.org", "/deals/", "block"), Rule("biz", "/x", "block")]
SCHEMA = "page_id int, url string, host string, score string"


def made_up_url(rnd, kind, end):
    word = lambda letters, n: "".join(rnd.choice(letters) for _ in range(n))
    name = word("aeioulmnr", 9) if kind == "good" else word("xzqkvw0123456789-", 14)
    return f"http://{name}.{end}/x{name[::-1]}"


def test_rules_decide_first(spark):
    urls = {None: ("", "", None), "no host": ("", "", None), "https://A.B.ORG?q=/": ("a.b.org", "", None),
            "ftp://News.Org/a?b#c": ("news.org", "/a", "org/"), "http://m.shop.org/deals/1": ("m.shop.org", "/deals/1", "shop.org/deals/"),
            "http://xshop.org/deals/1": ("xshop.org", "/deals/1", "org/"), "//x.org/": ("", "", None),
            "http://biz/xy#?": ("biz", "/xy", "biz/x"), "a://b://c/d": ("b:", "//c/d", None)}
    got = judge_urls(spark.createDataFrame([(i, u, "h", "s") for i, u in enumerate(urls)], SCHEMA), RULES).collect()
    assert {list(urls)[r.page_id]: (r.host, r.path, r.rule) for r in got} == urls
    verdicts = {r.rule: r.verdict for r in got if r.rule}
    assert verdicts == {"org/": "allow", "shop.org/deals/": "block", "biz/x": "block"}
    assert judge_urls(spark.createDataFrame([], SCHEMA), RULES).count() == 0


def test_models_tell_unseen_urls_apart(spark):
    rnd = random.Random(4)
    rows = [(i, made_up_url(rnd, "good", "org"), "", "") for i in range(300)]
    rows += [(1000 + i, made_up_url(rnd, "bad", "biz"), "", "") for i in range(300)]
    rows += [(2000 + i, made_up_url(rnd, "good", "net"), "", "") for i in range(100)]
    rows += [(3000 + i, made_up_url(rnd, "bad", "net"), "", "") for i in range(100)]
    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(rows, SCHEMA), RULES).collect()}
    right = sum(got[2000 + i] == "allow" for i in range(100)) + sum(got[3000 + i] == "block" for i in range(100))
    assert right >= 190


def test_threshold_needs_both_kinds():
    assert best_threshold([(1, True, 5)]) == float("-inf")
    assert 0.02 <= best_threshold([(-3, False, 5), (0, False, 1), (4, True, 9)]) <= 0.08
