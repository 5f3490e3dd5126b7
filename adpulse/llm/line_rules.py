"""Quality rules that judge lines first and then the document.

Each line is tested alone: does it end like a sentence, does it look like a menu
or a table row, is it a known notice, is it shouted or full of symbols? Lines that
fail are removed, and a document that loses too much of its text is rejected.
Everything is a built-in Spark expression on one row; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WHITE_SPACE_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Latin, Greek, East Asian, Indic, Arabic, Armenian, Ethiopic, Burmese, Khmer and Tibetan marks that end a sentence.
SENTENCE_ENDS = ".!?…:;\u037E\u3002\uFF01\uFF1F\uFF0E\uFF61\uFF1A\uFF1B\u0964\u0965\u061F\u06D4\u061B\u0589\u1362\u1367\u104B\u17D4\u0F0D"
#: What may follow a sentence's end: closing quotes and brackets, white space, no-break and ideographic spaces.
AFTER_END = "\"'”’»)]\u300D\u300F\uFF09\u3011\u300B\u3009" + WHITE_SPACE_CHARS + "\u00A0\u3000"
#: Three or more separators of a menu or a table row.
NAVIGATION = r"([|»•›>].*){3}"
#: Notices that pages repeat; lower case.
NOTICES = r"(cookie|javascript|privacy policy|terms of (use|service)|all rights reserved|lorem ipsum)"
#: A line is a notice if it has one of these per so many characters, and an article about them is not.
NOTICE_CHARS = 300
#: Five exclamation marks or more: a shouted line.
SHOUTED = r"(!.*){5}"
#: Lines without any of these need none of the tests on marks.
ANY_MARK = r"[|»•›>!#*$%&<]"
MAX_SYMBOL_SHARE = 0.05


def count_symbols(text: Column) -> Column:
    return F.size(F.split(text, f"[{SYMBOLS}]", -1)) - 1


def has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def line_passes(line: Column) -> Column:
    """Whether a line is running text; lines without a word pass."""
    notice = F.lower(line).rlike(NOTICES) & (F.regexp_count(F.lower(line), F.lit(NOTICES)) * NOTICE_CHARS >= F.length(line))
    marked = line.rlike(NAVIGATION) | line.rlike(SHOUTED) | (count_symbols(line) > MAX_SYMBOL_SHARE * F.length(line))
    last = F.substring(F.rtrim(line, F.lit(AFTER_END)), -1, 1)
    return ~has_word(line) | ((last != "") & F.contains(F.lit(SENTENCE_ENDS), last) & ~(line.rlike(ANY_MARK) & marked) & ~notice)


def _window_hashes(words: Column) -> Column:
    """A hash per run of three words; ``words`` is a plain column."""
    last = F.size(words) - 3
    windows = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(last < 1, F.array().cast("array<bigint>")).otherwise(windows)


def apply_line_rules(docs: DataFrame, text: str = "text", max_loss: float = 0.5) -> DataFrame:
    """``docs`` with line-cleaned text, counts and a verdict.

    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (of the
    given text), ``clean_text`` (lines that pass), ``lost`` (share of
    characters removed) and ``kept``: false if more than ``max_loss`` was lost.
    A null text counts as empty, loses nothing and is kept; existing columns of these
    names are replaced, and all other columns and rows stay.
    """
    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text", "lost", "kept")
    hashes = "_".join(["hashes", *docs.columns])  # a name that no column has
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(whole, "\n", -1)
    with_word = F.filter(lines, has_word)
    counted = docs.select(
        *[c for c in docs.columns if c not in added],
        F.length(whole).alias("lost"),
        count_symbols(whole).cast("long").alias("n_symbols"),
        (F.size(with_word) - F.size(F.array_distinct(with_word))).cast("long").alias("n_dup_lines"),
        F.array_join(F.filter(lines, line_passes), "\n").alias("clean_text"),
        F.when(has_word(whole), F.split(F.btrim(whole, F.lit(WHITE_SPACE_CHARS)), WHITE_SPACE, -1))
        .otherwise(F.array().cast("array<string>")).alias("n_words"))
    # Repeated windows: only texts with equal hashes sort them, with their places.
    hashed = counted.withColumn(hashes, _window_hashes(F.col("n_words")))
    ranked = hashed.withColumn(hashes, F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes),
        F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, k: F.coalesce(F.get(hashes, k)["h"] == x["h"], F.lit(False))
    places = ranked.withColumn("n_repeat_words", F.sort_array(F.transform(
        F.filter(hashes, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"]))).drop(hashes)
    covered = F.transform("n_repeat_words", lambda p, k: F.least(
        F.lit(3), F.coalesce(F.get(F.col("n_repeat_words"), k + 1) - p, F.lit(3))))
    return places.withColumns({
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(0).cast("long")),
        "n_words": F.size("n_words").cast("long"),
        "word_chars": F.length(F.array_join("n_words", "")).cast("long"),
        "lost": F.when(F.col("lost") > 0, 1 - F.length("clean_text") / F.col("lost")).otherwise(0.0),
    }).withColumn("kept", F.col("lost") <= max_loss)
