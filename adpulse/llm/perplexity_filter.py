"""Rejecting documents that a language model of trusted text finds unlikely, and toxic ones.

The model is an interpolated n-gram model over characters with modified Kneser-Ney
smoothing (Chen and Goodman, 1999): the highest order uses how often an n-gram occurs in
trusted text, lower orders in how many different contexts it occurs, and three discounts
move probability from rare n-grams to unseen ones. Characters serve all languages and keep
spelling, case and symbols in view.

Counts, discounts and probabilities are Spark joins and aggregates over n-gram tables. To
score documents, the finished table is cut into shards of a bounded number of n-grams. All
n-grams that one character needs share the two characters before it, which decide the
shard, so each shard can score its characters in one pass over the documents, and a
document's log-probability is the sum over the shards.

Perplexity differs between languages. So each language has its own limit, a quantile of
the perplexities of its trusted documents.

A few insults in ordinary prose hardly move the perplexity of a text. So a second model of
the same kind is trained on toxic documents, and the gain of a word is how much more likely
its characters are in that model than in the trusted one, as a logarithm. A text is as toxic
as its word with the largest gain, and here, too, trusted documents set each language's limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.words import mix, slices
from adpulse.session import RunTables, materialize

ORDER = 4
START = "\n" * (ORDER - 1)
#: n-grams that one pass over the documents looks up; a shard takes about 16 bytes for each.
SHARD_GRAMS = 2_000_000
SLICE_BYTES = 1 << 20
#: Thai and Lao, Burmese, Khmer: written without blanks between words, as is East Asian text.
UNSPACED = [(0x0E00, 0x0F00), (0x1000, 0x10A0), (0x1780, 0x1800)]


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each after ``START``, and where each begins."""
    points = np.frombuffer("".join(START + t for t in texts).encode("utf-32-le", "replace"), np.uint32)
    return points, np.cumsum([0] + [len(t) + len(START) for t in texts])


def suffix_hashes(points: np.ndarray) -> list[np.ndarray]:
    """Per length 1 to ``ORDER`` a hash of the characters that end at each place."""
    codes = mix(points.astype(np.uint64) + np.uint64(1))
    sums, out = codes, [codes]
    for length in range(1, ORDER):
        sums = sums.copy()
        sums[length:] += codes[:-length] * np.uint64(pow(0x9E3779B97F4A7C15, length, 1 << 64))
        out.append(sums + np.uint64(length))
    return out


def _scored_places(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """All places but those of ``START``."""
    inside = np.ones(len(points), bool)
    for k in range(len(START)):
        inside[starts[:-1] + k] = False
    return np.flatnonzero(inside)


def _text_slices(column: pa.Array):
    for part in slices(column, SLICE_BYTES):
        data = part.data.tobytes()
        yield part.first, [data[a:b].decode() for a, b in zip(part.offsets[:-1], part.offsets[1:])]


def _count(batches):
    for batch in batches:
        for toxic in (False, True):
            for _, texts in _text_slices(batch.filter(pc.equal(batch["toxic"], toxic))["text"]):
                points, starts = _letters(texts)
                places = _scored_places(points, starts)
                _, first, n = np.unique(suffix_hashes(points)[-1][places], return_index=True, return_counts=True)
                whole = points.tobytes()
                grams = [whole[4 * (p - ORDER + 1):4 * (p + 1)].decode("utf-32-le") for p in places[first]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams, pa.string()), pa.array(np.full(len(n), toxic)), pa.array(n)], ["gram", "toxic", "n"])


def _smoothed(tables: RunTables, counts: DataFrame, lower: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """One order's ``gram, p`` and, per context, the weight ``backoff`` of the order below."""
    by_count = {r.n: r.kinds for r in counts.where("n <= 4").groupBy("n").agg(F.count(F.lit(1)).alias("kinds")).collect()}
    n1, n2, n3, n4 = (by_count.get(k, 0) for k in (1, 2, 3, 4))
    usual = n1 / (n1 + 2 * n2) if n1 and n2 else 0.5
    discounts = [1 - 2 * usual * n2 / n1 if n1 else 0.5, 2 - 3 * usual * n3 / n2 if n2 else 1.0,
                 3 - 4 * usual * n4 / n3 if n3 else 1.5]
    one, two, more = (min(max(d, 0.1), k + 0.9) for k, d in enumerate(discounts))
    discount = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
    context = F.expr("substring(gram, 1, length(gram) - 1)")
    rows = counts.select("gram", "n", context.alias("context"), discount.alias("discount"))
    contexts = tables.store(rows.groupBy("context").agg(
        F.sum("n").alias("total"), (F.sum("discount") / F.sum("n")).alias("backoff")), "contexts")
    joined = rows.join(contexts, "context")
    if lower is None:
        joined = joined.withColumn("below", F.lit(1.0 / (counts.count() + 1)))
    else:
        below = lower.select(F.col("gram").alias("suffix"), F.col("p").alias("below"))
        joined = joined.join(below, F.expr("substring(gram, 2)") == F.col("suffix"))
    p = (F.col("n") - F.col("discount")) / F.col("total") + F.col("backoff") * F.col("below")
    return tables.store(joined.select("gram", p.alias("p")), "ngrams"), contexts.select(F.col("context").alias("gram"), "backoff")


def count_ngrams(tables: RunTables, texts: DataFrame) -> DataFrame:
    """``gram, toxic, n`` of ``texts`` (``text, toxic``), for n-grams of the highest order."""
    counts = texts.mapInArrow(_count, "gram string, toxic boolean, n long")
    return tables.store(counts.groupBy("gram", "toxic").agg(F.sum("n").alias("n")), "counts")


def train(tables: RunTables, texts: DataFrame) -> DataFrame:
    """The model of ``texts`` (``text``)."""
    return smooth(tables, count_ngrams(tables, texts.select("text", F.lit(False).alias("toxic"))))


def smooth(tables: RunTables, highest: DataFrame) -> DataFrame:
    """The model as ``gram, is_context, value``: log-probabilities, and log-weights of contexts."""
    counts = [highest.select("gram", "n")]
    while len(counts) < ORDER:
        shorter = counts[0].groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(F.count(F.lit(1)).alias("n"))
        counts.insert(0, tables.store(shorter, "counts"))
    lower, parts = None, []
    for level in counts:
        lower, contexts = _smoothed(tables, level, lower)
        parts += [lower.select("gram", F.lit(False).alias("is_context"), F.log("p").alias("value")),
                  contexts.select("gram", F.lit(True).alias("is_context"), F.log("backoff").alias("value"))]
    return tables.store(reduce(DataFrame.unionByName, parts), "model")


class Shard:
    """The n-grams of one shard in a table sorted by hash, with an index by leading bits."""

    def __init__(self, rows: pa.Table, number: int, shards: int):
        self.number, self.shards = number, shards
        grams, context = rows["gram"].to_pylist(), rows["is_context"].to_numpy()
        lengths = np.array([len(g) for g in grams], np.int64)
        points = np.frombuffer("".join(grams).encode("utf-32-le"), np.uint32)
        ends = np.cumsum(lengths) - 1
        by_length = np.vstack(suffix_hashes(np.append(points, np.uint32(0)).astype(np.uint32)))
        keys = np.where(lengths > 0, by_length[np.maximum(lengths - 1, 0), np.maximum(ends, 0)], np.uint64(0))
        keys = mix(keys ^ np.where(context, np.uint64(1 << 63), np.uint64(0)))
        order = np.argsort(keys)
        self.keys = np.append(keys[order], np.uint64(2**64 - 1))
        self.values = np.append(rows["value"].to_numpy()[order], 0).astype(np.float32)
        self.bits = np.uint64(64 - max(8, int(len(keys)).bit_length()))
        self.begin = np.searchsorted(self.keys[:-1], np.arange(1 << (64 - int(self.bits)), dtype=np.uint64) << self.bits)

    def look_up(self, hashes: np.ndarray, context: bool) -> tuple[np.ndarray, np.ndarray]:
        """Which are known, and their values (0 for unknown ones)."""
        keys = mix(hashes ^ np.uint64((1 << 63) if context else 0))
        at = self.begin[keys >> self.bits]
        late = np.flatnonzero(self.keys[at] < keys)
        while len(late):
            at[late] += 1
            late = late[self.keys[at[late]] < keys[late]]
        known = self.keys[at] == keys
        return known, np.where(known, self.values[at], np.float32(0))

    def log_probabilities(self, points: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Of the characters at ``places``: the longest known n-gram, and the weights of longer contexts."""
        hashes = suffix_hashes(points)
        if self.shards > 1:
            before = points.astype(np.int64)
            places = places[(before[places - 2] * 31 + before[places - 1]) % self.shards == self.number]
        out = np.zeros(len(points), np.float32)
        for length in range(ORDER, 0, -1):
            known, value = self.look_up(hashes[length - 1][places], context=False)
            out[places] += value
            places = places[~known]
            before = hashes[length - 2][places - 1] if length > 1 else np.zeros(len(places), np.uint64)
            out[places] += self.look_up(before, context=True)[1]
        out[places] += np.float32(-np.log(0x110000))  # never seen: any character
        return out


def _word_gains(points: np.ndarray, starts: np.ndarray, gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sum of ``gains`` over each word with the blank after it, and where each text's words begin.

    Characters of scripts that put no blanks between words count as words. ``START`` has
    gain 0, so every text has a word that gains nothing.
    """
    blank = (points == 0x20) | ((points >= 0x09) & (points <= 0x0D))
    single = points >= 0x2E80
    for low, high in UNSPACED:
        single |= (points >= low) & (points < high)
    begins = single.copy()
    begins[1:] |= blank[:-1] | single[:-1]
    begins[starts[:-1]] = True
    edges = np.flatnonzero(begins)
    return np.add.reduceat(gains, edges), np.searchsorted(edges, starts)


def _shards(models: list[DataFrame]) -> Iterator[list[Shard]]:
    """The models in parts of about ``SHARD_GRAMS`` rows; n-grams without two characters before the last are in each."""
    shards = 1 + sum(model.count() for model in models) // SHARD_GRAMS
    pair = F.when(F.col("is_context"), F.expr("right(gram, 2)")).when(F.length("gram") > 2, F.expr("substring(gram, -3, 2)"))
    shard = F.when(F.length(pair) == 2, (F.ascii(pair) * 31 + F.ascii(F.substring(pair, 2, 1))) % shards)
    for k in range(shards):
        yield [Shard(model.where(shard.isNull() | (shard == k)).toArrow(), k, shards) for model in models]


def log_likelihoods(docs: DataFrame, model: DataFrame, toxic: DataFrame | None = None) -> DataFrame:
    """``doc_id, lang, n_chars, log_p, toxicity`` for every row of ``docs``.

    ``toxicity`` is the largest gain of a word in the model ``toxic``, 0 if no word gains.
    """
    models = [model] if toxic is None else [model, toxic]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("lang").cast("string").alias("lang"), F.col("text").alias("text"))
    several = sum(m.count() for m in models) >= SHARD_GRAMS
    if several:
        rows = materialize(rows, "numbered-documents")  # each pass must see the same row numbers
    passes = []
    for shards in _shards(models):
        def look(batches, shards=shards):
            for batch in batches:
                for first, texts in _text_slices(batch["text"]):
                    points, starts = _letters(texts)
                    places = _scored_places(points, starts)
                    values = [shard.log_probabilities(points, places).astype(np.float64) for shard in shards]
                    gains, words = _word_gains(points, starts, values[-1] - values[0])
                    if not several:  # nothing to add from other shards: the largest is enough
                        gains, words = np.maximum.reduceat(gains, words[:-1]), np.arange(len(words))
                    own = [batch[c].slice(first, len(texts)) for c in ("row", "doc_id", "lang")]
                    yield pa.RecordBatch.from_arrays(
                        [*own, pa.array(np.diff(starts) - len(START)), pa.array(np.add.reduceat(values[0], starts[:-1])),
                         pa.ListArray.from_arrays(pa.array(words.astype(np.int32)), pa.array(gains.astype(np.float32)))],
                        ["row", "doc_id", "lang", "n_chars", "log_p", "gains"])
        scores = rows.mapInArrow(look, "row long, doc_id long, lang string, n_chars long, log_p double, gains array<float>")
        # each pass is written before the next shard is fetched: one shard at a time is in memory
        passes.append(materialize(scores, "shard-scores") if several else scores)
    scored = reduce(DataFrame.unionByName, passes)
    if several:
        scored = scored.groupBy("row", "doc_id", "lang", "n_chars").agg(
            F.sum("log_p").alias("log_p"), F.collect_list("gains").alias("parts")).withColumn("gains", F.aggregate(
                F.slice("parts", 2, len(passes)), F.get("parts", F.lit(0)), lambda a, b: F.zip_with(a, b, lambda x, y: x + y)))
    return scored.select("doc_id", "lang", "n_chars", "log_p", F.array_max("gains").alias("toxicity"))


def judge_documents(docs: DataFrame, labels: DataFrame, quantile: float = 0.995,
                    margin: float = 1.1, toxic_margin: float = 1.5) -> DataFrame:
    """``doc_id, lang, n_chars, perplexity, toxicity, kept`` for every row of ``docs`` (``doc_id, lang, text``).

    Documents that ``labels`` (``doc_id, quality, toxic``) call good and not toxic are trusted: all
    of them train the model, and ``quantile`` of their perplexities in a language, times
    ``margin``, is the limit for that language; the margin makes up for the model knowing
    these texts. A language without trusted documents takes the quantile of all.
    Documents called toxic train the second model; the limit of ``toxicity`` is
    found in the same way, with ``toxic_margin``.

    Null and empty texts have no perplexity and are kept, and so is everything if no
    document is trusted. Rows without a language form one of their own.
    """
    labelled = (labels.where("quality = 1 OR toxic = 1").groupBy("doc_id")
                .agg(F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic")))
    with RunTables(docs.sparkSession) as tables:
        # texts are dealt by id whatever the size of the labels, so that the plan is the same at every size
        counts = count_ngrams(tables, docs.select("doc_id", "text").join(labelled.hint("shuffle_hash"), "doc_id").select("text", "toxic"))
        model, toxic = (smooth(tables, counts.where(F.col("toxic") == kind)) for kind in (False, True))
        perplexity = F.when(F.col("n_chars") > 0, F.exp(-F.col("log_p") / F.col("n_chars")))
        scored = materialize(log_likelihoods(docs, model, toxic).withColumn("perplexity", perplexity).drop("log_p"), "perplexities")
    known = scored.join(labelled.where("NOT toxic"), "doc_id", "left_semi")
    limits = [(margin * F.percentile_approx("perplexity", quantile, 10000)).alias("limit"),
              (toxic_margin * F.percentile_approx("toxicity", quantile, 10000)).alias("toxic_limit")]
    by_language = known.groupBy(F.col("lang").alias("language")).agg(*limits)
    overall = known.agg(*limits).toDF("overall", "toxic_overall")
    within = lambda value, own, all_: F.coalesce(F.col(value) <= F.coalesce(own, all_), F.lit(True))
    return (scored.join(by_language, F.col("lang").eqNullSafe(F.col("language")), "left").join(F.broadcast(overall))
            .select("doc_id", "lang", "n_chars", "perplexity", "toxicity",
                    (within("perplexity", "limit", "overall") & within("toxicity", "toxic_limit", "toxic_overall")).alias("kept")))


def keep_likely_documents(docs: DataFrame, labels: DataFrame, quantile: float = 0.995,
                          margin: float = 1.1, toxic_margin: float = 1.5) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` has a text that ``judge_documents`` rejects."""
    judged = materialize(judge_documents(docs, labels, quantile, margin, toxic_margin).where("NOT kept").select("doc_id"), "unlikely-documents")
    return docs.join(judged.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)
