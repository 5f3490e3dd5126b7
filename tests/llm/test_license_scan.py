import re

from adpulse.llm.license_scan import PHRASES, scan_licenses

SCHEMA = "doc_id long, text string, row string, label int"


def phrase_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for p, label in PHRASES.items() for w in [p.split()] for i in range(len(words))
             if words[i:i + len(w)] == w]
    places = [i for i, _ in found]
    return (len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found})))


def test_phrases_equal_plain_search_and_notices_add_labels(spark):
    texts = {
        None: "", "": "", "...": "", "nothing here": "",
        "Released under the MIT License.": "mit",
        "See the Apache-License; or the MIT\nlicense, GNU General Public License": "apache,gpl,mit",
        "GNU General Public, License cc\tBY cc by-nc": "cc-by,gpl",
        "licensed under the Apache License, Version 2.0": "apache,apache-2.0",
        "Licensed under our Apache License, version 2.0": "apache,apache-2.0",
        "Licensed, under\nCC BY-NC 4.0": "cc-by,cc-by-nc-4.0",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published": "gpl",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published": "lgpl",
        "you may redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "lgpl",
        "any person any person any person any person any person of charge of charge of charge of charge": "",
        "of the of the under the license to any person": "",
        "mit license " * 3000: "mit",
    }
    rows = [(k, t, "x", 1) for k, t in enumerate(texts)] + [(4, list(texts)[4], "x", 1), (None, list(texts)[4], None, None)]
    got = scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        text = rows[r.doc_id if r.doc_id is not None else 4][1]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == phrase_places(text), text
        assert r.labels == texts[text], text
        assert 0 <= r.score <= 1 and (r.score > 0) == (r.labels != "")
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
