"""Judging URLs by rules and, where no rule fits, by character language models.

URLs that a rule accepts or blocks train two models of character sequences. A model
mixes the shares of a character after the last two, the last one and no characters,
trusting longer contexts the more often they were seen (Witten-Bell smoothing). An
unruled URL is scored by the difference of its mean log-likelihoods under the two
models, and blocked below a threshold that best separates the ruled URLs.

Characters are folded into a small alphabet, so the counts have a fixed size: they
are summed up by Spark and the finished tables, under a megabyte each, go to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.session import materialize

ALPHABET = "\n abcdefghijklmnopqrstuvwxyz0123456789-_./:?&=%#~+"
SIZE = len(ALPHABET)
#: Scores are grouped to this width to find the threshold.
SCORE_STEP = 0.02


@dataclass(frozen=True)
class Rule:
    """Accept or block a host, its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return (F.concat(F.lit("."), host).endswith("." + self.host)) & path.startswith(self.path)


def url_parts(url: str) -> tuple[Column, Column]:
    """Host (A-Z as a-z) and path of a column; both empty for null or without ``://``."""
    rest = F.when(F.col(url).contains("://"), F.regexp_replace(F.col(url), r"(?s)^.*?://", ""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _letters(urls: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All URLs as letter numbers, each after two line starts, and where each begins."""
    folded = ["\n\n" + (u or "").lower() for u in urls]
    table = np.full(128, 1, np.int64)
    for number, letter in enumerate(ALPHABET):
        table[ord(letter)] = number
    points = np.frombuffer("".join(folded).encode("utf-32-le", "replace"), np.uint32)
    return np.where(points < 128, table[np.minimum(points, 127)], 1), np.cumsum([0] + [len(u) for u in folded])


def _triples(letters: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each letter with the two before it, and the URL it belongs to."""
    triple = (letters[:-2] * SIZE + letters[1:-1]) * SIZE + letters[2:]
    url = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    within = url[:-2] == url[2:]
    return triple[within], url[:-2][within]


def _count(batches):
    for batch in batches:
        for accepted in (True, False):
            urls = [u for u, a in zip(batch["url"].to_pylist(), batch["accepted"].to_pylist()) if a is accepted]
            if urls:
                counts = np.bincount(_triples(*_letters(urls))[0])
                seen = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array([accepted] * len(seen)), pa.array(seen), pa.array(counts[seen])],
                                                 ["accepted", "triple", "n"])


def log_likelihoods(counts: np.ndarray) -> np.ndarray:
    """Smoothed log-probability of each letter after the two before it, from counts of triples."""
    chance = np.full(SIZE, 1 / SIZE)
    for table in (counts.sum((0, 1)), counts.sum(0), counts):
        total = table.sum(-1, keepdims=True)
        kinds = (table > 0).sum(-1, keepdims=True)
        chance = (table + kinds * chance) / np.maximum(total + kinds, 1) + np.where(total == 0, chance, 0)
    return np.log(chance)


def _scorer(difference: np.ndarray):
    def score(batches):
        for batch in batches:
            triples, url = _triples(*_letters(batch["url"].to_pylist()))
            length = np.bincount(url, minlength=batch.num_rows)
            sums = np.bincount(url, difference[triples], batch.num_rows)
            columns = dict(zip(batch.schema.names, batch.columns)) | {"score": pa.array(sums / np.maximum(length, 1))}
            yield pa.RecordBatch.from_pydict(columns)
    return score


def best_threshold(steps: list[tuple[int, bool, int]]) -> float:
    """The score that separates accepted from blocked with the least sum of both error shares.

    ``steps`` holds (score step, accepted, number). Without one of the two kinds
    there is nothing to tell apart, and everything passes.
    """
    totals = {kind: sum(n for _, a, n in steps if a is kind) for kind in (True, False)}
    if not all(totals.values()):
        return float("-inf")
    error, best = 1.0, (1.0, float("-inf"))
    present = sorted({s for s, _, _ in steps})
    for step, following in zip(present, present[1:] + present[-1:]):
        error += sum((1 if a else -1) * n / totals[a] for s, a, n in steps if s == step)
        best = min(best, (error, (step + 1 + following) / 2 * SCORE_STEP))  # half way to the next scores
    return best[1]


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages`` (``page_id``, ``url``).

    The longest fitting rule decides, and ``rule`` names it. Other URLs are blocked if
    their score lies below the threshold; a null or empty URL scores 0. If rules
    accept or block no URL at all, there are no models to compare and the rest passes.
    """
    host, path = url_parts("url")
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = r.fits(F.col("host"), F.col("path"))
        rule, verdict = F.when(fits, r.name).otherwise(rule), F.when(fits, r.verdict == "allow").otherwise(verdict)
    ruled = parts.select("*", rule.alias("rule"), verdict.alias("accepted"))
    counts = np.zeros((2, SIZE ** 3))
    summed = (ruled.where("accepted IS NOT NULL").select("url", "accepted")
              .mapInArrow(_count, "accepted boolean, triple long, n long")
              .groupBy("accepted", "triple").agg(F.sum("n").alias("n")))
    for row in summed.collect():  # at most 2 * SIZE ** 3 rows
        counts[int(row.accepted), row.triple] = row.n
    blocked, accepted = (log_likelihoods(c.reshape(SIZE, SIZE, SIZE)).ravel() for c in counts)
    schema = "page_id long, url string, host string, path string, rule string, accepted boolean, score double"
    scored = materialize(ruled.withColumn("page_id", F.col("page_id").cast("long"))
                         .mapInArrow(_scorer(accepted - blocked), schema), "url-scores")
    steps = (scored.where("accepted IS NOT NULL")
             .groupBy(F.floor(F.col("score") / SCORE_STEP).alias("step"), "accepted").agg(F.count(F.lit(1)).alias("n")))
    threshold = best_threshold([(r.step, r.accepted, r.n) for r in steps.collect()])  # scores lie within a few units
    passes = F.coalesce("accepted", F.col("score") >= threshold)
    return scored.select("page_id", "host", "path", "rule", F.when(passes, "allow").otherwise("block").alias("verdict"), "score")
