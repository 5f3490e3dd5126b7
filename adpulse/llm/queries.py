"""The corpus operators applied to the tables of a data folder, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.benchmark_leaks import find_benchmark_passages
from adpulse.llm.bounded_ring import assign_shards
from adpulse.llm.conversation_repair import repair_conversations
from adpulse.llm.license_scan import scan_licenses
from adpulse.llm.line_rules import apply_line_rules
from adpulse.llm.near_duplicates import near_duplicates
from adpulse.llm.packing import pack_documents
from adpulse.llm.perplexity_filter import judge_documents
from adpulse.llm.repeated_passages import remove_repeated_passages
from adpulse.llm.repeated_substrings import remove_repeated_substrings
from adpulse.llm.site_boilerplate import drop_site_boilerplate
from adpulse.llm.source_divergence import source_divergence
from adpulse.llm.url_filter import Rule, judge_urls

#: Known good and bad parts of the web: host, start of the path, verdict.
URL_RULES = [
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group per document, on shingles of two words."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=2)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that more than a twentieth of their source's documents share."""
    cleaned = drop_site_boilerplate(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "source", "n_lines", "n_dropped", "text")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents dealt to 16 shards of nearly equal bytes; a document weighs its UTF-8 bytes plus one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    dealt = assign_shards(docs, F.col("size"), keys=("doc_id", "text_crc32"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document what is left without 13-word passages that an earlier document has."""
    cleaned = remove_repeated_passages(_table(spark, folder, "documents"), length=13)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict per document; very short or very repetitive ones fail whatever their lines."""
    judged = apply_line_rules(_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (F.col("kept") & ~failed).alias("kept"), "lost")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices per document."""
    return scan_licenses(_table(spark, folder, "documents"))


def document_perplexities(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity and verdict per document, from a model of the documents labelled good."""
    return judge_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def benchmark_passages_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, exact or slightly edited."""
    return find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 words."""
    return pack_documents(_table(spark, folder, "documents"))


def source_term_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words are from other sources of its language, and its 50 most typical terms."""
    return source_divergence(_table(spark, folder, "documents"), min_docs=30, top_terms=50)


def conversation_repairs(messages: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits, and a hash of the repaired ``role:text`` lines."""
    faults = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    lines = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"])), "\n")
    parts = repair_conversations(messages).withColumn("lines", F.when(F.size("messages") > 0, lines)).drop("messages")
    in_order = F.array_sort(F.collect_list(F.struct("part", "edits", "lines")))
    spanning = (parts.where("n_parts > 1").groupBy("conv_id").agg(*[F.sum(c).alias(c) for c in faults], in_order.alias("parts"))
                .select("conv_id", *faults, F.array_join("parts.edits", "").alias("edits"), F.array_join("parts.lines", "\n").alias("lines")))
    whole = parts.where("n_parts = 1").select(spanning.columns)
    return whole.unionByName(spanning).select("conv_id", *faults, F.col("edits").alias("audit"),
                                              F.sha2(F.coalesce("lines", F.lit("")), 256).alias("repaired_sha256"))


def repeated_substring_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document what is left without strings of 100 bytes that stand earlier in the corpus."""
    cleaned = remove_repeated_substrings(_table(spark, folder, "documents"), length=100)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
