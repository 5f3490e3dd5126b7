"""Divergence of sources against a brute-force version with Python's own numbers."""

import re
from collections import Counter

import pytest

from adpulse.llm import source_divergence as sd
from adpulse.llm.source_divergence import source_divergence

SCHEMA = "n_chars int, text string, lang string, source string, term string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, min_docs, top):
    docs, counts, out = {}, {}, []
    for _, text, lang, source, _ in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        docs.setdefault(lang or "", Counter()).update(set(terms))
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(terms)
    for lang, sources in counts.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(found, kept=kept):
            total = sum(found[t] for t in kept)
            return {t: 1 + 10**9 * (found[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = shares(sum(sources.values(), Counter()))
        mine = {s: shares(found) for s, found in sources.items()}
        for s, p in mine.items():
            pair = [(sum(abs(p[t] - q[t]) for t in kept), o) for o, q in mine.items() if o != s]
            term = [(p[t] - whole[t], t) for t in kept if sources[s][t] and p[t] > whole[t]]
            for part, found, last in (("pair", pair, None), ("term", term, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:last]
                out += [(lang, s, part, item, value, k) for k, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


ROWS = [
    (1, "The cat sat. The CAT ran!", "en", "a", "x"),
    (2, "a cat, straßenbahnhaltestelle cat " * 40, "en", "b", "x"),
    (3, "straßenbahnhaltestelle donaudampfschiff the the", "en", "b", None),
    (3, "straßenbahnhaltestelle donaudampfschiff the the", "en", "b", None),
    (4, "abcdefgh abcdefghi abcdefghijklmnop abcdefghijklmnopq " + "z" * 5000, "en", "c", ""),
    (5, "ABCDEFGH abcdefghi1abcdefghijklmnop_abcdefghijklmnopq " + "Z" * 5000 + "É é 漢字", "en", None, ""),
    (6, None, "en", "silent", ""), (7, "", "fr", "a", ""), (8, "Le chat", "fr", "b", ""), (9, "zero", None, None, None),
    (10, "Le chat le", "fr", "c", ""), (11, "adjacent", "en", "a", ""), (12, "text", "en", "a", ""), (13, "", "xx", "a", ""), (14, "", "xx", "b", "")]


@pytest.mark.parametrize("blocks", [256, 1])
def test_equals_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(sd, "BLOCK_SOURCES", blocks)
    monkeypatch.setattr(sd, "RANGE_TERMS", 4)
    for min_docs, top in ((1, 50), (2, 2)):
        got = source_divergence(spark.createDataFrame(ROWS, SCHEMA), min_docs, top)
        assert sorted(tuple(r) for r in got.collect()) == brute_force(ROWS, min_docs, top)


def test_nothing_gives_nothing(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_radix_order_is_stable_and_sorts_by_all_words():
    import numpy as np
    rng = np.random.default_rng(5)
    words = [rng.integers(0, 3, 500).astype(np.uint64) << np.uint64(40), rng.integers(0, 1 << 63, 500).astype(np.uint64) >> np.uint64(60)]
    assert sd.radix_order(words).tolist() == sorted(range(500), key=lambda k: (words[0][k], words[1][k]))
