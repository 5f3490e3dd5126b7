"""Finding licence notices in texts by diagonal voting.

Notices are short word templates. Every pair of neighbouring words of a text is
looked up among the templates' pairs; a hit votes for the diagonal ``place in text -
place in template``. A notice that stands in the text unchanged puts all its votes
on one diagonal, and one with words added or missing on neighbouring ones. So Spark joins
the pairs with the template table, counts votes per diagonal and merges close diagonals.
A merged span is verified: each place of the template counts once, however often its
words are repeated nearby, and of templates that match at the same place only the best
stays. So a notice of one licence is not taken for its near twin of another.

The phrases that name a licence are templates too, but must be complete.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.words import NOT_ALPHANUMERIC, letter_codes, sequences, slices, split_words, within_text

#: Phrases that name a licence, as words, with the label they give.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Sentences that licences ask to be put into works, as words, with the label they give.
NOTICES = {  # of up to 64 words, one bit each
    "licensed under the apache license version 2 0": "apache-2.0",
    "you may not use this file except in compliance with the license": "apache-2.0",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}
#: Votes of diagonals at most this far apart count together.
DRIFT = 2
#: Spans that start at most this many words apart are readings of the same words.
SAME_PLACE = 4
#: Share of a notice's word pairs that a span must have.
MIN_SHARE = 0.7
#: Stands for a document itself among the word pairs and brings its id, so that texts without any hit stay.
DOCUMENT = 0


def _pairs(text: str) -> list[int]:
    column = pa.array([text])
    words = split_words(next(slices(column)), letter_codes(NOT_ALPHANUMERIC, lower=True))
    return sequences(words.hashes, 2).view(np.int64).tolist()


def template_pairs(spark: SparkSession) -> DataFrame:
    """``pair, template, label, phrase, place, pairs``: one row per word pair of each template."""
    rows = [(DOCUMENT, "", "", False, 0, 1)]
    for phrase, texts in ((True, PHRASES), (False, NOTICES)):
        for text, label in texts.items():
            pairs = _pairs(text)
            rows += [(pair, text, label, phrase, place, len(pairs)) for place, pair in enumerate(pairs)]
    return spark.createDataFrame(rows, "pair long, template string, label string, phrase boolean, place int, pairs int")


def _text_pairs(batches):
    codes = letter_codes(NOT_ALPHANUMERIC, lower=True)
    for batch in batches:
        rows, ids = batch["row"].to_numpy(), batch["doc_id"]
        for part in slices(batch["text"]):
            words = split_words(part, codes)
            counts = np.diff(words.offsets)
            own = rows[part.first:part.first + len(counts)]
            text = np.repeat(np.arange(len(counts)), counts)
            place = np.arange(len(text)) - words.offsets[text]
            keep = np.flatnonzero(within_text(words.offsets, 2))
            pairs = sequences(words.hashes, 2)[keep].view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([own, own[text[keep]]])),
                 pa.array(np.concatenate([np.full(len(own), DOCUMENT), pairs])),
                 pa.array(np.concatenate([counts, place[keep]]).astype(np.int32)),
                 pa.concat_arrays([ids.slice(part.first, len(own)), pa.nulls(len(keep), ids.type)])], ["row", "pair", "at", "doc_id"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices per row of ``docs`` (``doc_id``, ``text``).

    Words are runs of digits, a-z and characters beyond ASCII, after A-Z became a-z.
    Returns ``doc_id, n_words, n_base`` (places of phrases), ``first_word, last_word``
    (their smallest and largest word number, from 0), ``base_labels``, ``labels`` (also of
    notices; both distinct, sorted, joined by commas) and ``score`` (the largest share of
    a template found). A null text has no words; without any find, the word numbers
    are null, the labels empty and the score 0. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    pairs = rows.mapInArrow(_text_pairs, "row long, pair long, at int, doc_id long")
    # few pairs meet a template; dealt by row once, they need no other shuffle
    diagonal = (pairs.join(F.broadcast(template_pairs(spark)), "pair").repartition("row")
                .groupBy("row", "template", "label", "phrase", "pairs", (F.col("at") - F.col("place")).alias("start"))
                .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("places"), F.max("doc_id").alias("doc_id")))
    close = Window.partitionBy("row", "template").orderBy("start").rangeBetween(-DRIFT, DRIFT)
    places = F.when(F.col("phrase"), F.col("places")).otherwise(F.bit_or("places").over(close))
    spans = diagonal.withColumn("share", F.bit_count(places) / F.col("pairs"))
    notice = ~F.col("phrase") & (F.col("template") != "")
    nearby = Window.partitionBy("row").orderBy("start").rangeBetween(-SAME_PLACE, SAME_PLACE)
    best = F.max(F.when(notice, F.struct("share", "pairs"))).over(nearby)
    spans = spans.withColumn("best", F.coalesce(F.struct("share", "pairs") >= best, F.lit(False)))
    base = F.col("phrase") & (F.col("share") == 1)
    found = base | (notice & F.col("best") & (F.col("share") >= MIN_SHARE))
    names = lambda test: F.array_join(F.sort_array(F.collect_set(F.when(test, F.col("label")))), ",")
    return spans.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max(F.when(F.col("template") == "", F.col("start"))).cast("long").alias("n_words"),
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        names(base).alias("base_labels"), names(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("share"))), F.lit(0.0)).alias("score")).drop("row")
