"""Removing lines that repeat across the pages of one site.

A line's share is the number of a site's pages that contain it over the number
of the site's pages. Lines above a share are boilerplate (menus, notices, footers)
and are dropped from every page of that site.

Copies of one page must not turn its lines into boilerplate, or every copy would lose its
whole text. Pages with equal texts count once. For near copies, each page is marked with
one of its lines, drawn by a hash with a chance in proportion to its length: near copies
mostly draw the same line, different articles with the same menu do not. A line is
boilerplate only if the marks of its pages are as varied as those of a few different pages.

Copies are merged, and pages counted per (site, line hash), with aggregates that
Spark starts in each task, so a site with a third of all pages is no hot key.
What is left, a site's boilerplate, is short by definition: a page has few lines,
and each of these is on a fixed share of the pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.session import materialize


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _has_word(line: Column) -> Column:
    return line.rlike(r"[^\x20\x09-\x0D]")


def _mark(lines: Column) -> Column:
    """The hash of one line, drawn with a chance in proportion to its length and equally on every page."""
    def draw(line: Column) -> Column:
        number = F.xxhash64(line)
        chance = (F.shiftrightunsigned(number, 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-F.ln(chance) / F.length(line)).alias("rank"), number.alias("hash"))
    return F.array_min(F.transform(lines, draw))["hash"]


def boilerplate_lines(pages: DataFrame, site: str, text: str, share: float, min_pages: int) -> DataFrame:
    """Per site the hashes of its boilerplate lines: ``site, hashes``."""
    lines = F.array_distinct(F.filter(_lines(F.col(text)), _has_word))
    page = pages.select(F.col(site).alias("site"), F.xxhash64(text).alias("page"),
                        F.transform(lines, lambda line: F.xxhash64(line)).alias("lines"),
                        _mark(lines).alias("mark")).dropDuplicates(["site", "page"])
    totals = page.groupBy("site").agg(F.count(F.lit(1)).alias("total"))
    # n pages with different marks count n times, n pages with the same mark once
    varied = F.pow(F.sum("n"), F.lit(2)) / F.sum(F.pow("n", F.lit(2)))
    found = (page.select("site", "mark", F.explode("lines").alias("hash"))
             .groupBy("site", "hash", "mark").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("site", "hash").agg(F.sum("n").alias("n"), varied.alias("varied"))
             .where(F.col("varied") >= min_pages))
    return (found.alias("f").join(totals.alias("t"), F.expr("f.site <=> t.site"))
            .where(F.col("n") > share * F.col("total"))
            .groupBy("f.site").agg(F.collect_list("hash").alias("hashes")))


def drop_site_boilerplate(pages: DataFrame, site: str = "source", text: str = "text",
                          share: float = 0.05, min_pages: int = 3) -> DataFrame:
    """``pages`` with boilerplate lines removed from ``text``, and ``n_lines, n_dropped`` added.

    A line is boilerplate if more than ``share`` of its site's pages, and at least
    ``min_pages`` different ones, contain it exactly. Pages of a site with equal texts, and so
    repeated rows, count as one page; near copies do not count as different ones. Lines without a word are neither counted nor
    dropped. All rows and columns are kept; pages without a site form a site of their
    own, and a null text stays null with 0 lines.
    """
    known = materialize(boilerplate_lines(pages, site, text, share, min_pages), "boilerplate")
    joined = pages.join(known, pages[site].eqNullSafe(known["site"]), "left")
    lines = _lines(pages[text])
    kept = F.when(known["hashes"].isNull(), lines).otherwise(
        F.filter(lines, lambda line: ~(_has_word(line) & F.array_contains(known["hashes"], F.xxhash64(line)))))
    split = joined.select(*[pages[c] for c in pages.columns if c not in ("n_lines", "n_dropped")],
                          F.when(pages[text].isNotNull(), F.size(lines)).otherwise(0).cast("long").alias("n_lines"),
                          kept.alias("n_dropped"))
    return split.withColumns({text: F.when(F.col(text).isNotNull(), F.array_join("n_dropped", "\n")),
                              "n_dropped": F.when(F.col(text).isNotNull(), F.col("n_lines") - F.size("n_dropped"))
                              .otherwise(0).cast("long")})
